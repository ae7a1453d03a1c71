"""Near-duplicate groups against all pairs compared by brute force."""

from __future__ import annotations

import random

import pytest
import xxhash

from tripstar.llm import simhash
from tripstar.llm.components import connected_components

MASK = (1 << 64) - 1


def plain_fingerprint(text: str | None, n: int = 3) -> int:
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    for blank in "\t\n\x0b\x0c\r":
        lowered = lowered.replace(blank, " ")
    words = [w for w in lowered.split(" ") if w]
    if not words:
        return 0
    shingles = [" ".join(words[i:i + n]) for i in range(max(1, len(words) - n + 1))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(nodes: dict[int, int], max_bits: int) -> dict[int, int]:
    parent = {n: n for n in nodes}

    def root(n):
        while parent[n] != n:
            n = parent[n]
        return n

    for a in nodes:
        for b in nodes:
            if a < b and (nodes[a] ^ nodes[b]).bit_count() <= max_bits:
                ra, rb = sorted((root(a), root(b)))
                parent[rb] = ra
    return {n: root(n) for n in nodes}


def test_groups_match_brute_force(spark):
    rng = random.Random(1)
    words = ["one", "Two", "three", "vier", "fünf", "SIX", " wide", "a b", "x"]
    base = " ".join(rng.choice(words) for _ in range(400))
    texts = [None, "", " \t\n", "one", "one two", "ONE TWO", "one two three", "É é", "x " * 30000, base, base]
    for _ in range(30):  # near copies: a few changed words in a long text
        copy = base.split(" ")
        for _ in range(rng.randint(1, 3)):
            copy[rng.randrange(len(copy))] = rng.choice(words)
        texts.append("\r\n".join(copy))
    rows = [(i * 7 + 1, t, "x", 1) for i, t in enumerate(texts)]
    rows.append(rows[5])
    df = spark.createDataFrame(rows, "doc_id bigint, text string, fp string, node int")
    got = simhash.near_duplicates(df).collect()
    fps = {i: plain_fingerprint(t) for i, t, *_ in rows}
    groups = plain_components(fps, 3)
    assert sorted((r.doc_id, r.fingerprint, r.component_id) for r in got) == sorted(
        (i, f"{fps[i]:016x}", groups[i]) for i, *_ in rows)
    kept = {r.doc_id for r in simhash.keep_one(df).collect()}
    assert kept == set(groups.values())
    assert simhash.keep_one(df).columns == df.columns


@pytest.mark.parametrize(("crowd", "blocks"), [(256, (5, 8, 16)), (2, (5, 8, 16)), (2, (5,)), (1, ())])
def test_links_connect_crowded_fingerprints(spark, crowd, blocks):
    rng = random.Random(2)
    centres = [rng.getrandbits(64) for _ in range(3)]
    values = set()
    for _ in range(60):
        v = rng.choice(centres)
        for _ in range(rng.randint(0, 5)):
            v ^= 1 << rng.randrange(64)
        values.add(v)
    nodes = {i: v for i, v in enumerate(sorted(values))}
    df = spark.createDataFrame([(i, simhash._signed(v)) for i, v in nodes.items()], "node bigint, fp bigint")
    found = simhash.links(df, 3, crowd, blocks).distinct()
    assert all((nodes[r.u] ^ nodes[r.v]).bit_count() <= 3 for r in found.collect())
    groups = {r.vertex: r.component for r in connected_components(found).collect()}
    assert {i: groups.get(i, i) for i in nodes} == plain_components(nodes, 3)


def test_empty_table(spark):
    df = spark.createDataFrame([], "doc_id bigint, text string")
    assert simhash.near_duplicates(df).count() == 0
    assert simhash.keep_one(df).count() == 0


def test_components_of_a_long_chain(spark):
    rows = [(i + 1, i) for i in range(500)] + [(900, 900), (None, 3), (701, 700), (700, 701)]
    edges = spark.createDataFrame(rows, "u bigint, v bigint")
    got = {r.vertex: r.component for r in connected_components(edges).collect()}
    assert got == {**{i: 0 for i in range(1, 501)}, 701: 700}


def test_texts_that_share_an_id_are_not_lost(spark):
    text = " ".join(f"word{i}" for i in range(300))
    rows = [(1, text), (2, text + " end"), (2, "something else entirely"), (3, text), (None, text)]
    kept = simhash.keep_one(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert sorted((r.doc_id or 0, r.text) for r in kept) == sorted((i or 0, t) for i, t in rows if i != 3)
