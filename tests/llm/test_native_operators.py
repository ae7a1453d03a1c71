"""Exact deduplication, mixing and sharding against plain Python over small tables."""

from __future__ import annotations

import hashlib
from collections import Counter, defaultdict

import pytest

from tripstar.llm import exact_dedup, mixing, queries, sharding

SCHEMA = "doc_id bigint, text string, source string, size int, row string, doc string"


def frame(spark, rows):
    return spark.createDataFrame([(*r, 1, "x", None) for r in rows], SCHEMA)


def test_exact_duplicates(spark):
    texts = [None, "", " ", "a", "A", "a ", "é", "é"] + ["hot"] * 300 + ["b", "b"] + ["x" * 200000] * 2
    rows = [(i, t, "s") for i, t in enumerate(texts)]
    rows += [(3, "a", "s"), (None, "b", "s"), (None, "only", "s")]
    df = frame(spark, rows)
    ids = defaultdict(list)
    for i, t, _ in rows:
        ids[t or ""].append(i)
    got = exact_dedup.duplicate_groups(df).collect()
    assert len(got) == len(rows)
    assert sum(r.kept for r in got) == len(ids)
    for r in got:
        text = next(t or "" for i, t, _ in rows if i == r.doc_id
                    and hashlib.sha256((t or "").encode()).hexdigest() == r.text_sha256)
        best = max((i for i in ids[text] if i is not None), default=None)
        assert (r.keep_id, r.group_size) == (best, len(ids[text]))
        assert not r.kept or r.doc_id == best
    kept = exact_dedup.keep_one(df)
    assert kept.columns == df.columns
    assert Counter(r.text or "" for r in kept.collect()) == Counter(list(ids))


def plain_targets(sizes: dict, weights: dict, share: float, cap: float) -> dict:
    """Share by weight, fix what exceeds its cap, share the rest again."""
    targets, room = {}, share * sum(sizes.values())
    while len(targets) < len(sizes):
        open_ = [s for s in sizes if s not in targets]
        unit = room / sum(weights[s] for s in open_)
        full = [s for s in open_ if unit * weights[s] > cap * sizes[s]]
        for s in full or open_:
            targets[s] = cap * sizes[s] if full else unit * weights[s]
            room -= targets[s]
    return targets


@pytest.mark.parametrize("share", [0.3, 1.5, 2.0, 3.0])
def test_mix_meets_its_targets(spark, share):
    sources = ["b", "a", None, "é", "", "Z"]
    counts = [400, 20, 60, 90, 1, 30]
    rows, i = [], 0
    for s, n in zip(sources, counts, strict=True):
        for _ in range(n):
            i += 1
            rows.append((i, " ".join(["w"] * (i % 13)) + "\t\r\n", s))
    rows += [(9000, None, "none"), (9001, "", "none"), (None, "a b", "a")]
    df = frame(spark, rows)
    size = {r[0]: len((r[1] or "").split()) for r in rows}
    per_source = defaultdict(int)
    for i, _, s in rows:
        per_source[s] += size[i]
    names = sorted((s for s in per_source if s is not None), key=lambda s: s.encode()) + [None]
    targets = plain_targets(per_source, {s: (5, 2, 1)[k % 3] for k, s in enumerate(names)}, share, 2.0)
    got = mixing.schedule(df, share=share).collect()
    again = mixing.schedule(df.repartition(3), share=share).collect()
    assert sorted(map(str, got)) == sorted(map(str, again))
    taken, source = defaultdict(int), {r[0]: r[2] for r in rows}
    for r in got:
        s = source[r.doc_id]
        assert (r.size, r.source_size) == (size[r.doc_id], per_source[s])
        assert r.target == pytest.approx(targets[s])
        assert r.taken == len(r.positions) * r.size and len(r.positions) <= 2
        assert all(0 <= p <= 1 for p in r.positions)
        taken[s] += r.taken
    for s, target in targets.items():
        assert abs(taken[s] - target) <= 7
    mixed = mixing.mix(df, share=share)
    assert mixed.columns == df.columns
    assert Counter(r.doc_id for r in mixed.collect()) == Counter(
        {r.doc_id: len(r.positions) for r in got if r.positions})


def test_sources_follow_their_schedules(spark):
    df = frame(spark, [(i, "w " * 10, "early" if i % 2 else "late") for i in range(2000)])
    order = [r.source for r in mixing.mix(df, schedules=((3, 1), (1, 3)), share=1.0).collect()]
    first = Counter(order[:500])
    assert first["early"] / 500 == pytest.approx(11 / 16, abs=0.05)


@pytest.mark.parametrize("limit", [50, 1000, 10**9])
def test_shards_fit_their_limit(spark, limit):
    rows = [(i, "é" * (i % 40), "s") for i in range(500)] + [(1000, None, "s"), (1001, "x" * 5000, "s")]
    rows += [(2000, "y" * 30, "s")] * 5
    got = sharding.assign_shards(frame(spark, rows), limit).collect()
    assert Counter(r.doc_id for r in got) == Counter(r[0] for r in rows)
    shards = defaultdict(list)
    for r in got:
        shards[r.shard].append(r)
    for members in shards.values():
        total = sum(r.n_bytes for r in members)
        assert {(r.shard_bytes, r.shard_rows) for r in members} == {(total, len(members))}
        assert total <= limit or len({r.doc_id for r in members}) == 1
    names = sorted(shards)
    assert not any(b.startswith(a) for a, b in zip(names, names[1:], strict=False))
    # No two halves that would fit together were split.
    for name in names:
        if name:
            parent = [r for n in names if n.startswith(name[:-1]) for r in shards[n]]
            assert sum(r.n_bytes for r in parent) > limit


def test_shards_are_written(spark, scratch):
    rows = [(i, "w" * 20, "s") for i in range(200)]
    sharding.write_shards(frame(spark, rows), f"{scratch}/shards", 500)
    back = spark.read.parquet(f"{scratch}/shards")
    assert back.count() == 200
    assert all(r[1] <= 25 for r in back.groupBy("shard").count().collect())


def test_document_shards_are_stored(spark, sf0001):
    found = queries.document_shards(spark, sf0001)
    assert all("/shard=s" in f for f in found.inputFiles())
    want = sharding.assign_shards(spark.read.parquet(f"{sf0001}/documents.parquet"))
    assert found.columns == want.columns
    assert sorted(found.collect()) == sorted(want.collect())


def test_empty_tables(spark):
    empty = frame(spark, [])
    assert exact_dedup.duplicate_groups(empty).count() == 0
    assert exact_dedup.keep_one(empty).count() == 0
    assert mixing.schedule(empty).count() == 0
    assert mixing.mix(empty).count() == 0
    assert sharding.assign_shards(empty).count() == 0


def test_documents_with_a_column_named_shard_come_back_whole(spark, scratch):
    rows = [(i, "text " * i, f"own {i}", i) for i in range(200)]
    df = spark.createDataFrame(rows, "doc_id bigint, text string, shard string, shard_3 int")
    sharding.write_shards(df, f"{scratch}/shards", 5_000)
    assert sorted(spark.read.parquet(f"{scratch}/shards").select(*df.columns).collect()) == sorted(df.collect())
    found = sharding.stored_shards(spark, f"{scratch}/shards", df.schema)
    assert {r.doc_id: r.n_bytes for r in found.collect()} == {i: len(t) for i, t, *_ in rows}
    assert len({r.shard for r in found.collect()}) > 10
