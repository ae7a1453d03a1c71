"""Removal of repeated passages against a plain search of all windows."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest

from tripstar.llm import substring_dedup


def brute_force(rows, width):
    order = {None: float("inf")}
    texts = [(order.get(i, i), (t or "").encode()) for i, t, *_ in rows]
    first = {}
    for i, t in texts:
        for a in range(len(t) - width + 1):
            w = t[a:a + width]
            first[w] = min(i, first.get(w, i))
    out = []
    for i, t in texts:
        gone = np.zeros(len(t), bool)
        for a in range(len(t) - width + 1):
            if first[t[a:a + width]] < i:
                gone[a:a + width] = True
        edges = np.flatnonzero(np.diff(gone, prepend=False, append=False)).tolist()
        out.append((None if i == float("inf") else i, len(t), list(zip(edges[::2], edges[1::2], strict=True)),
                    bytes(b for b, g in zip(t, gone, strict=True) if not g)))
    return sorted(out, key=str)


def invented_rows(seed: int, count: int):
    """Texts made up of a few shared passages, with changes and odd cases."""
    rng = random.Random(seed)
    words = ["the", "of", "é", "an", "thing", "wörd", "x", "\0", "\n"]
    passages = [" ".join(rng.choice(words) for _ in range(rng.randint(8, 60))) for _ in range(6)]
    rows = [(5, None, 0), (900, "", 0), (901, "short", 0), (902, "a" * 49, 0), (903, "a" * 50, 0), (904, "a" * 130, 0),
            (905, "ab" * 3000, 0), (906, "ab" * 25, 0), (None, passages[0], 0), (None, passages[0], 0),
            (7, passages[1], 0), (7, passages[1], 0), (907, "\0" * 60, 0), (908, "\0" * 70 + "x", 0)]
    for i in rng.sample(range(10, 800), count):
        parts = []
        for _ in range(rng.randint(1, 4)):
            text = rng.choice(passages)
            if rng.random() < 0.5:
                a = rng.randrange(len(text))
                text = text[:a] + rng.choice("abc") + text[a + 1:]
            parts.append(text[rng.randrange(10):])
        rows.append((i, rng.choice(["", " ", "|"]).join(parts), 0))
    return rows


@pytest.mark.parametrize(("width", "group_bytes"), [(50, 4000), (50, 1 << 20), (32, 4000), (77, 9000)])
def test_matches_brute_force(spark, width, group_bytes):
    rows = invented_rows(width, 60)
    df = spark.createDataFrame(rows, "doc_id bigint, text string, group int")
    got = substring_dedup.remove_repeats(df, width, group_bytes=group_bytes).collect()
    assert sorted(((r.doc_id, r.n_bytes, [tuple(s) for s in r.removed], bytes(r.kept)) for r in got),
                  key=str) == brute_force(rows, width)


def test_empty_tables(spark):
    df = spark.createDataFrame([], "doc_id bigint, text string")
    assert substring_dedup.remove_repeats(df).count() == 0
    short = spark.createDataFrame([(1, None), (2, "x")], "doc_id bigint, text string")
    assert sorted(bytes(r.kept) for r in substring_dedup.remove_repeats(short).collect()) == [b"", b"x"]


@pytest.mark.parametrize(("width", "crowd"), [(50, 0), (50, 4), (32, 4), (100, 2)])
def test_anchors_with_many_segments(spark, width, crowd):
    rows = invented_rows(width + 1, 60)
    df = spark.createDataFrame(rows, "doc_id bigint, text string, group int")
    got = substring_dedup.remove_repeats(df, width, group_bytes=4000, crowd=crowd).collect()
    assert sorted(((r.doc_id, r.n_bytes, [tuple(s) for s in r.removed], bytes(r.kept)) for r in got),
                  key=str) == brute_force(rows, width)


def test_a_common_phrase_does_not_meet_in_one_task(spark):
    # Texts made up for this test: one phrase, with different words around it each time.
    rng = random.Random(3)
    phrase = "all rights reserved by the owners of"
    rows = [(i, f"{rng.getrandbits(160):x} {phrase} {rng.getrandbits(160):x}") for i in range(3000)]
    table = spark.createDataFrame(rows, "doc_id bigint, text string").toArrow()
    sizes = []
    for crowd in (10_000, 100):
        group = substring_dedup.Group(table.set_column(1, "text", table.column("text").cast(pa.binary())), 50)
        hashes, several, runs = group.distinct_anchors()
        marks = substring_dedup.Anchors(hashes, substring_dedup._anchor_notes(several, runs)).marks(crowd)
        _, found, _, crowded = group.segments(*marks.T)
        sizes.append(np.unique(found[~crowded], return_counts=True)[1].max(initial=0))
    assert sizes[0] > 500
    assert sizes[1] < 200


def shuffled_rows(node) -> int:
    """Rows that all exchanges of an executed plan wrote."""
    name = node.getClass().getSimpleName()
    if name == "AdaptiveSparkPlanExec":
        return shuffled_rows(node.executedPlan())
    if name.endswith("QueryStageExec"):
        return shuffled_rows(node.plan())
    if name == "ReusedExchangeExec":
        return 0
    rows = node.metrics().apply("shuffleRecordsWritten").value() if name == "ShuffleExchangeExec" else 0
    children = node.children()
    return rows + sum(shuffled_rows(children.apply(i)) for i in range(children.size()))


def test_blocks_grow_less_than_with_the_square_of_the_text(spark):
    # Random letters made up for this test: every group has anchors in every region.
    rng = random.Random(4)
    rows = [(i, "".join(rng.choices("abcdefgh", k=2000))) for i in range(1024)]
    table = spark.createDataFrame(rows, "doc_id bigint, text string")
    sent = []
    for docs in (256, 1024):
        found = substring_dedup.remove_repeats(table.where(f"doc_id < {docs}"), group_bytes=8000)
        assert not any(r.removed for r in found.collect())
        sent.append(shuffled_rows(found._jdf.queryExecution().executedPlan()))
    # Four times the text: 16 times the blocks if each group sent one to each part, 8 times by way of bands.
    assert sent[1] < 10 * sent[0]
