"""Suffix sorting of a collection against sorted() and direct comparison."""

from __future__ import annotations

import random

import numpy as np
import pytest

from tripstar.llm import suffixes


def collection(seed: int, count: int, alphabet: bytes, most: int):
    rng = random.Random(seed)
    strings = [bytes(rng.choice(alphabet) for _ in range(rng.randint(1, most))) for _ in range(count)]
    strings += [s[rng.randrange(len(s)):] or s for s in strings]
    rows = np.zeros((len(strings), most), np.uint8)
    for i, s in enumerate(strings):
        rows[i, :len(s)] = np.frombuffer(s, np.uint8)
    return strings, rows, np.array([len(s) for s in strings])


@pytest.mark.parametrize(("alphabet", "most"), [(b"a", 9), (b"ab", 12), (b"\0ab\xff", 20), (bytes(range(200)), 8)])
def test_matches_sorted_suffixes(alphabet, most):
    strings, rows, lengths = collection(4, 60, alphabet, most)
    before, shared = suffixes.sort_suffixes(rows, lengths)
    plain = sorted(s[i:] for s in strings for i in range(len(s) + 1))
    want = [0]
    for a, b in zip(plain, plain[1:], strict=False):
        want.append(next((i for i, (x, y) in enumerate(zip(a, b, strict=False)) if x != y), min(len(a), len(b))))
    assert shared.tolist() == want
    assert np.count_nonzero(before == 0) == len(strings)


@pytest.mark.parametrize("width", [1, 3, 5])
def test_least_owner(width):
    strings, rows, lengths = collection(9, 80, b"abc", 9)
    owners = np.random.default_rng(1).permutation(len(strings)) * 10
    got = suffixes.least_owner(rows, lengths, owners, width)
    best = {}
    for s, owner in zip(strings, owners.tolist(), strict=True):
        for i in range(len(s) - width + 1):
            best[s[i:i + width]] = min(owner, best.get(s[i:i + width], owner))
    for row, s in zip(got.tolist(), strings, strict=True):
        for i, value in enumerate(row):
            assert value == best.get(s[i:i + width] if i + width <= len(s) else b"", np.iinfo(np.int64).max)
