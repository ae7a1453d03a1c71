"""Sort all suffixes of many short strings, one symbol per string and round.

The strings are read from their ends. Each round puts one more symbol before
the current suffix of every string and inserts the longer suffixes into the
sorted list of all shorter ones. Only two sequences are kept, and each round
passes over them in order: the symbol before each suffix (the Burrows-Wheeler
transform of the collection) and the length of the prefix that each suffix
shares with the one before it.
"""

from __future__ import annotations

import numpy as np


class _RangeMinimum:
    """Smallest value of ranges of a byte array."""

    def __init__(self, values: np.ndarray, longest: int) -> None:
        self.levels, step = [values], 1
        while 2 * step <= longest:
            last = self.levels[-1]
            self.levels.append(np.minimum(last[:-step], last[step:]))
            step *= 2

    def __call__(self, first: np.ndarray, end: np.ndarray) -> np.ndarray:
        level = np.frexp((end - first).astype(np.float64))[1] - 1
        out = np.empty(len(first), np.uint8)
        for k in np.unique(level).tolist():
            at = level == k
            table = self.levels[k]
            out[at] = np.minimum(table[first[at]], table[end[at] - (1 << k)])
        return out


def _insert(values: np.ndarray, stay: np.ndarray) -> np.ndarray:
    out = np.zeros(len(stay), values.dtype)
    out[stay] = values
    return out


def sort_suffixes(strings: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Transform and common prefixes of a collection.

    ``strings`` holds one string per row (bytes, filled up on the right) of at
    most 254 symbols. Returns the symbol before each suffix in sorted order
    (as a code from 1; 0 at a string's start) and the length of the prefix
    shared with the suffix before it. The empty suffixes come first, in the order
    of the strings.
    """
    count = len(strings)
    used = np.zeros(256, bool)
    used[np.unique(strings)] = True
    codes = np.cumsum(used).astype(np.uint8)  # UTF-8 has fewer than 255 different bytes
    before, shared = np.zeros(count, np.uint8), np.zeros(count, np.uint8)
    place = np.arange(count)
    for done in range(int(lengths.max(initial=0))):
        grow = np.flatnonzero(lengths > done)
        at = place[grow]
        before[at] = codes[strings[grow, lengths[grow] - 1 - done]]
        owner = np.full(len(before), -1, np.int32)
        owner[at] = grow
        # Suffixes with a symbol before them, in the order they get with that symbol.
        order = np.argsort(before, kind="stable")[np.count_nonzero(before == 0):]
        symbols, owners = before[order], owner[order]
        new = np.flatnonzero(owners >= 0)
        follows = np.r_[False, symbols[1:] == symbols[:-1], False]  # same first symbol as the one before
        left, right = new[follows[new]], new[follows[new + 1]]
        ranges = [(order[left - 1] + 1, order[left] + 1), (order[right] + 1, order[right + 1] + 1)]
        longest = max(int((b - a).max(initial=1)) for a, b in ranges)
        least = _RangeMinimum(shared, longest)
        stay = np.ones(len(before) + len(new), bool)
        stay[count + new] = False
        values = [least(a, b) + 1 for a, b in ranges]
        before, shared = _insert(before, stay), _insert(shared, stay)
        shared[count + left], shared[count + right + 1] = values
        place[owners[new]] = count + new
    return before, shared


def least_owner(strings: np.ndarray, lengths: np.ndarray, owners: np.ndarray, width: int) -> np.ndarray:
    """Smallest owner of each ``width`` symbols in a collection of strings.

    Returns a row for each string and a column for each offset: the smallest of
    ``owners`` over all strings that hold the same ``width`` symbols anywhere.
    Offsets where fewer symbols follow get the largest integer.
    """
    before, shared = sort_suffixes(strings, lengths)
    count, none = len(strings), np.iinfo(np.int64).max
    # The place that each suffix has with the symbol before it.
    longer = np.full(len(before), -1)
    order = np.argsort(before, kind="stable")[np.count_nonzero(before == 0):]
    longer[order] = count + np.arange(len(order))
    found = np.full((count, max(1, strings.shape[1] - width + 1)), -1)
    owner_at = np.full(len(before), none)
    place, rows = np.arange(count), np.arange(count)
    for length in range(1, int(lengths.max(initial=0)) + 1):
        keep = lengths[rows] >= length
        rows, place = rows[keep], longer[place[keep]]
        if length >= width:
            found[rows, lengths[rows] - length] = place
            owner_at[place] = owners[rows]
    # Suffixes that share at least the width stand next to each other.
    starts = np.flatnonzero(shared < width)
    least = np.minimum.reduceat(owner_at, starts)
    group = np.cumsum(shared < width) - 1
    return np.where(found >= 0, least[group[found]], none)
