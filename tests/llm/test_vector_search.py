"""Exact top-k search against brute force."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest

from tripstar.llm import vector_search


def brute_force(rows, every, k):
    whole = {i: [math.floor(1024 * x) for x in v] for i, v in rows
             if v is not None and all(x is not None and math.isfinite(x) for x in v)}
    want = []
    for q in whole:
        if q % every == 0:
            scores = [(-sum(a * b for a, b in zip(whole[q], v, strict=True)), i) for i, v in whole.items()
                      if i != q and len(v) == len(whole[q])]
            want += [(q, rank, i, -s) for rank, (s, i) in enumerate(sorted(scores)[:k], 1)]
    return sorted(want)


@pytest.mark.parametrize("spread", [1, 16])
def test_matches_brute_force(spark, monkeypatch, spread):
    monkeypatch.setattr(vector_search, "SPREAD", spread)
    monkeypatch.setattr(vector_search, "LEAF", 8)
    rng = random.Random(3)
    rows = [(i, [rng.gauss(0, 1) for _ in range(6)]) for i in range(800)]
    rows += [(i, [0.5, 0.25, 0, 0, 0, 1.0]) for i in range(800, 1100)]  # one very common vector
    rows += [(2000, None), (2010, [1.0, None, 0, 0, 0, 0]), (2020, [math.nan] * 6), (2030, [math.inf] * 6),
             (2040, [1.0, 2.0]), (2041, [1.0, -2.0]), (2050, [0.0] * 6), (2060, [1e6, -1e6, 3e5, 0, 0, 0])]
    df = spark.createDataFrame([(i, v and [x if x is None else float(x) for x in v], 0) for i, v in rows], "vec_id bigint, embedding array<double>, floor int")
    got = vector_search.top_products(df, "id % 10 = 0")
    assert sorted(map(tuple, got.collect())) == brute_force(rows, 10, 10)


def test_few_rows(spark):
    schema = "vec_id bigint, embedding array<float>"
    assert vector_search.top_products(spark.createDataFrame([], schema), "id % 10 = 0").count() == 0
    one = spark.createDataFrame([(0, [1.0])], schema)
    assert vector_search.top_products(one, "id % 10 = 0").count() == 0


def test_queries_skip_shards_that_cannot_win(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "SPREAD", 1)
    searched = []
    search = vector_search._search

    def counted(rows, k):
        searched.append(rows.where("floor IS NOT NULL").count())
        searched.append(rows.where("floor IS NULL").select("shard").distinct().count())
        return search(rows, k)

    monkeypatch.setattr(vector_search, "_search", counted)
    rng = random.Random(4)
    middles = [[rng.gauss(0, 3) for _ in range(4)] for _ in range(20)]
    rows = [(i, [m + rng.gauss(0, 0.1) for m in middles[i % 20]]) for i in range(1500)]
    got = vector_search.top_products(spark.createDataFrame(rows, "vec_id bigint, embedding array<double>"), "id % 11 = 0")
    assert sorted(map(tuple, got.collect())) == brute_force(rows, 11, 10)
    queries, shards, others, _ = searched
    assert shards > 20
    assert others < queries * (shards - 1) / 3


def test_a_third_of_all_vectors_in_one_place():
    rows = [np.array([1.0, 2.0])] * 500 + [np.array([float(i), -1.0]) for i in range(1000)] + [np.zeros(3)]
    cells = vector_search.Cells(rows, 16)
    cell, far = cells.place(np.array(rows[:1500]))
    assert len(set(cell.tolist())) > 8
    assert (far >= 0).all()
    assert cells.place(np.ones((2, 5)))[0].tolist() == [0, 0]
