"""The trie's figures equal those of a plain tree of dictionaries."""

from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict

import pytest

from tripstar.llm import prefix_trie


def plain_trie(talks: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    members, ends = defaultdict(list), defaultdict(list)
    for conv, turns in sorted(talks.items()):
        ends[tuple(turns)].append(conv)
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv)
    children = defaultdict(list)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    leaves, saved = {}, {}
    for node in sorted(members, key=len, reverse=True):
        words = len(re.findall(r"[^\x20\x09-\x0D]+", node[-1][1])) if node else 0
        leaves[node] = sum(leaves[c] for c in children[node]) or 1
        saved[node] = sum(saved[c] for c in children[node]) + (len(members[node]) - 1) * words
    return sorted((members[n][0], len(n), members[n[:-1]][0] if n else None, len(members[n]), len(children[n]), leaves[n],
                   saved[n], hashlib.sha256(",".join(map(str, ends[n])).encode()).hexdigest()) for n in members)


@pytest.mark.parametrize("last_chains", [1 << 20, 3])
def test_trie_equals_plain_tree(spark, monkeypatch, last_chains):
    # Conversations made up for this test: one in three is the same, and one is very long.
    monkeypatch.setattr(prefix_trie, "LAST_CHAINS", last_chains)
    rng = random.Random(3)
    talks = {i: [(rng.choice(["user", ""]), rng.choice(["a", "a b", "", "c  d e"])) for _ in range(rng.randint(0, 5))]
             for i in range(-3, 150)}
    for i in range(0, 150, 3):
        talks[i] = [("user", "hello there"), ("assistant", "hello"), ("user", "bye")]
    talks[77] = [("user", "go on")] * (300 if last_chains > 3 else 20)
    rows = [(None, 1, "user", "nobody's", 0), *(
        (c, n if n else None, role or None, text or None, 0) for c, t in talks.items() for n, (role, text) in enumerate(t))]
    rng.shuffle(rows)
    turns = spark.createDataFrame(rows, "conv_id bigint, turn int, role string, text string, depth int").repartition(5)
    members = spark.createDataFrame([(c,) for c in talks], "conv_id bigint")
    got = prefix_trie.conversation_trie(turns, members)
    assert sorted(map(tuple, got.collect()), key=lambda r: r[:2]) == plain_trie(talks)


def test_no_conversations(spark):
    turns = spark.createDataFrame([], "conv_id bigint, turn int, role string, text string")
    assert prefix_trie.conversation_trie(turns).count() == 0
