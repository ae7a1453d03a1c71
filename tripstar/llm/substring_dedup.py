"""Remove passages that an earlier document already has, byte for byte.

A byte goes if it is covered by a string of ``width`` bytes that also starts in
a document with a smaller id. Strings are judged on the input, so the result
doesn't depend on any order of removal.

All strings of that width can't be compared at 100 TB, so they are brought
together by content. Of each window of ``width`` bytes, the 24 bytes with the
smallest hash are its anchor. Equal windows have equal anchors, and the windows
that share one stand next to each other, so they form one short segment.

1. Documents are dealt into groups of some MB. Each group sends the hashes of
   its anchors, dealt by hash, and learns which occur in more than one document.
2. For those only, each group sends the segments. Where one anchor has several
   different segments, the suffixes of these segments are sorted as one
   collection (:mod:`tripstar.llm.suffixes`), and equal windows are those that
   share a prefix of the full width. The group learns which windows of its
   segments occur in a smaller document.
3. An anchor in a very common phrase has ever more segments as the corpus grows.
   Its windows are dealt by a hash of all their bytes instead, each once per
   group, so that no task gets all of them.
4. Each group removes what these windows cover.

Anchors, segments and windows travel as packed blocks, by way of bands: a band
takes in about as many groups as there are bands. A group sends a block to each
region of the hashes, its band keeps one of equal strings, and sends a block to
each part of the region. The answers come back the same way. So the number of
blocks grows with the power 1.5 of the text and not with its square, and a
passage that very many documents share reaches its part once per band.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripstar.llm.batches import share_package
from tripstar.llm.suffixes import least_owner

WIDTH = 50
ANCHOR = 24
# Text in a group of documents, and text whose anchors form one part.
GROUP_BYTES = 8 << 20
# Text whose anchors are searched at once, and strings sorted at once.
SLICE_BYTES = 1 << 20
COLLECTION = 8192
# Segments of one anchor that are compared in one place.
CROWD = 4096
# Leading bits of a hash that are sent. Anchors taken for one are compared for nothing; the result is the same.
HASH_BITS = 48
CODEC = pa.Codec("zstd", compression_level=3)
NO_ID = np.iinfo(np.int64).max
ONE, TWO = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)


def _hashes(data: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the :data:`ANCHOR` bytes (a multiple of eight) from each position on."""
    eight = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    count = len(data) - ANCHOR + 1
    mixed = eight[:count] * ONE
    for start in range(8, ANCHOR, 8):
        mixed ^= mixed >> np.uint64(32)
        mixed += eight[start:start + count]
        mixed *= TWO
    return mixed ^ mixed >> np.uint64(29)


def anchors(data: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of windows of one text with the same anchor: first, last and the anchor's hash."""
    if len(data) < width:
        return (np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.uint64))
    hashes = _hashes(data)
    # Leading half of the hash and the position: the smallest is the leftmost of equal ones.
    keys = hashes & np.uint64(0xFFFFFFFF00000000) | np.arange(len(hashes), dtype=np.uint64)
    places, size, step = width - ANCHOR + 1, keys, 1
    while 2 * step <= places:
        size = np.minimum(size[:-step], size[step:])
        step *= 2
    if step < places:
        size = np.minimum(size[:len(keys) - places + 1], size[places - step:])
    at = size & np.uint64(0xFFFFFFFF)
    first = np.flatnonzero(np.r_[True, at[1:] != at[:-1]])
    # The smallest hashes all begin alike; mixed again, they spread evenly over the parts.
    found = hashes[at[first].astype(np.int64)]
    found = (found ^ found >> np.uint64(32)) * TWO
    return first, np.r_[first[1:], len(at)] - 1, _leading(found ^ found >> np.uint64(32))


def _leading(hashes: np.ndarray) -> np.ndarray:
    return hashes >> np.uint64(64 - HASH_BITS)


class Group:
    """The documents of one group, their anchors and their segments."""

    def __init__(self, table: pa.Table, width: int) -> None:
        """``table`` has ``doc_id`` and ``text`` (binary)."""
        table = table.select(["doc_id", "text"]).sort_by("doc_id")
        self.width = width
        self.doc_ids = table.column("doc_id").combine_chunks()
        self.order = self.doc_ids.fill_null(NO_ID).to_numpy()  # a document without an id comes last
        texts = pc.fill_null(table.column("text"), b"")
        sizes = pc.binary_length(texts).to_numpy().astype(np.int64)
        self.ends = np.cumsum(sizes)
        self.starts = self.ends - sizes
        self.data = np.frombuffer(b"".join(texts.to_pylist()) + bytes(2 * width), np.uint8)
        runs = []
        first_doc = 0
        while first_doc < len(sizes):
            # Search the anchors of some documents at once, then drop windows that cross their borders.
            last_doc = max(first_doc + 1, int(np.searchsorted(self.ends, self.starts[first_doc] + SLICE_BYTES)))
            start, end = int(self.starts[first_doc]), int(self.ends[last_doc - 1])
            runs.append(self._runs(first_doc, last_doc, start, end))
            first_doc = last_doc
        self.first, self.last, self.hash, self.doc = (np.concatenate(x) for x in zip(*runs, strict=True))

    def _runs(self, first_doc: int, last_doc: int, start: int, end: int):
        first, last, found = anchors(self.data[start:end], self.width)
        # A run may reach over several documents: cut it at each start of one and end it before the border.
        borders = self.starts[first_doc:last_doc] - start
        borders = borders[(borders > 0) & (borders < (last[-1] + 1 if len(last) else 0))]
        at = np.searchsorted(first, borders, side="right") - 1
        inner = first[at] != borders
        first_all = np.concatenate([first, borders[inner]])
        order = np.argsort(first_all, kind="stable")
        first_all, found = first_all[order], np.concatenate([found, found[at[inner]]])[order]
        last_all = np.r_[first_all[1:], last[-1] + 1 if len(last) else 0][:len(first_all)] - 1
        doc = first_doc + np.searchsorted(self.ends[first_doc:last_doc] - start, first_all, side="right")
        last_all = np.minimum(last_all, self.ends[doc] - start - self.width)
        good = last_all >= first_all
        return first_all[good] + start, last_all[good] + start, found[good], doc[good]

    def distinct_anchors(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Distinct hashes in ascending order, whether two documents here have each, and its runs."""
        by_hash = np.argsort(self.hash, kind="stable")
        hashes, ids = self.hash[by_hash], self.order[self.doc[by_hash]]
        starts = np.flatnonzero(np.r_[True, hashes[1:] != hashes[:-1]]) if len(hashes) else np.empty(0, np.int64)
        ends = np.r_[starts[1:], len(hashes)][:len(starts)] - 1
        self.anchor = np.empty(len(hashes), np.int64)
        self.anchor[by_hash] = np.cumsum(np.r_[False, hashes[1:] != hashes[:-1]]) if len(hashes) else 0
        return hashes[starts], ids[starts] != ids[ends], ends - starts + 1

    def segments(self, shared: np.ndarray, crowded: np.ndarray) -> tuple[np.ndarray, ...]:
        """Distinct segments of the anchors marked in ``shared``, in order of their hashes.

        Returns their bytes (length first, filled up with zeros), hashes, the
        smallest document id that has each, and whether its anchor is ``crowded``.
        """
        self.runs = np.flatnonzero(shared[self.anchor])
        first, last = self.first[self.runs], self.last[self.runs]
        longest = 2 * self.width - ANCHOR
        rows = np.empty((len(first), longest + 1), np.uint8)
        rows[:, 0] = last - first + self.width
        rows[:, 1:] = np.lib.stride_tricks.sliding_window_view(self.data, longest)[first]
        rows[:, 1:][np.arange(longest) >= rows[:, :1]] = 0
        merged, self.segment = Strings(self.hash[self.runs], rows, self.order[self.doc[self.runs]]).merge()
        self.least = merged.least
        crowd = np.empty(len(merged.hashes), bool)
        crowd[self.segment] = crowded[self.anchor[self.runs]]
        return merged.texts, merged.hashes, merged.least, crowd

    def covered(self, earlier: np.ndarray) -> np.ndarray:
        """Mark each byte that goes; ``earlier`` marks windows of segments found in a smaller document."""
        change = np.zeros(len(self.data) + 1, np.int32)
        if len(self.runs):
            marks = earlier[self.segment] | (self.order[self.doc[self.runs]] > self.least[self.segment])[:, None]
            offsets = np.arange(marks.shape[1])
            first = self.first[self.runs]
            marks &= offsets <= (self.last[self.runs] - first)[:, None]
            run, offset = np.nonzero(marks)
            starts = first[run] + offset  # each window belongs to one run, so no start repeats
            change[starts] += 1
            change[starts + self.width] -= 1
        return np.cumsum(change)[:len(self.data)] > 0


def _as_strings(rows: np.ndarray) -> np.ndarray:
    """Rows as byte strings, which sort and compare quickly; the length in front tells zeros apart."""
    return np.ascontiguousarray(rows).view(f"S{rows.shape[1]}").ravel()


def _cuts(hashes: np.ndarray, first: int, count: int, parts: int) -> np.ndarray:
    """Where each of ``count`` parts from ``first`` on starts in ascending hashes, and their end."""
    borders = [(p << HASH_BITS) // parts for p in range(first + 1, first + count)]
    return np.r_[0, np.searchsorted(hashes, np.array(borders, np.uint64)), len(hashes)]


def _hash_bytes(hashes: np.ndarray) -> bytes:
    """Ascending hashes as distances, all first bytes before all second ones; the leading bytes are mostly zero."""
    steps = np.diff(hashes, prepend=np.uint64(0)).astype("<u8")
    return steps.view(np.uint8).reshape(-1, 8)[:, :HASH_BITS // 8].T.tobytes()


def _read_hashes(data: bytes, count: int) -> np.ndarray:
    steps = np.zeros((count, 8), np.uint8)
    steps[:, :HASH_BITS // 8] = np.frombuffer(data, np.uint8, count * HASH_BITS // 8).reshape(-1, count).T
    return np.cumsum(steps.view("<u8").ravel(), dtype=np.uint64)


def _pack(hashes: np.ndarray, *values: np.ndarray) -> bytes:
    data = b"".join([_hash_bytes(hashes), *(v.tobytes() for v in values)])
    return np.array([len(hashes), len(data)], "<u4").tobytes() + CODEC.compress(data, asbytes=True)


def _unpack(block: bytes) -> tuple[int, np.ndarray, bytes]:
    """Number of strings in a block, their hashes, and the bytes of their values."""
    count, size = np.frombuffer(block, "<u4", 2).tolist()
    data = CODEC.decompress(block[8:], size, asbytes=True)
    return count, _read_hashes(data, count), data[count * HASH_BITS // 8:]


class Anchors:
    """Anchors in order of their hashes within each sender, and a note for each (:func:`_anchor_notes`)."""

    def __init__(self, hashes: np.ndarray, notes: np.ndarray) -> None:
        self.hashes, self.notes = hashes, notes

    @classmethod
    def read(cls, blocks: list[bytes]) -> tuple[list[int], Anchors]:
        counts, hashes, notes = zip(*map(_unpack, blocks), strict=True)
        return list(counts), cls(np.concatenate(hashes), np.frombuffer(b"".join(notes), np.uint8))

    def pack(self, places: slice) -> bytes:
        return _pack(self.hashes[places], self.notes[places])

    def merge(self) -> tuple[Anchors, np.ndarray]:
        """The different anchors, and which of them each one here is."""
        hashes, item, senders = np.unique(self.hashes, return_inverse=True, return_counts=True)
        several = np.bincount(item, self.notes >= 128, len(hashes)) > 0
        runs = np.bincount(item, np.ldexp(1.0, self.notes & 127), len(hashes))
        return Anchors(hashes, _anchor_notes(several | (senders > 1), runs)), item

    def marks(self, crowd: int) -> np.ndarray:
        """Whether several documents have each anchor, and whether it has more than about ``crowd`` runs."""
        merged, item = self.merge()
        return np.stack([merged.notes >= 128, np.ldexp(1.0, merged.notes & 127) > crowd], axis=1)[item]

    def pass_on(self, merged: Anchors, item: np.ndarray, marks: np.ndarray) -> np.ndarray:
        """Marks of the anchors here from those of the merged ones."""
        return marks[item]


class Strings:
    """Strings in order of their hashes within each sender, and the least document id that has each.

    A row of ``texts`` is the length of a string and its bytes, filled up with zeros.
    """

    def __init__(self, hashes: np.ndarray, texts: np.ndarray, least: np.ndarray) -> None:
        self.hashes, self.texts, self.least = hashes, texts, least

    @classmethod
    def read(cls, blocks: list[bytes], longest: int) -> tuple[list[int], Strings]:
        counts, hashes, values = zip(*map(_unpack, blocks), strict=True)
        least = [np.frombuffer(v, "<i8", n) for n, v in zip(counts, values, strict=True)]
        lengths = [np.frombuffer(v, np.uint8, n, 8 * n) for n, v in zip(counts, values, strict=True)]
        texts = np.zeros((sum(counts), longest + 1), np.uint8)
        texts[:, 0] = np.concatenate(lengths)
        texts[:, 1:][np.arange(longest) < texts[:, :1]] = np.concatenate(
            [np.frombuffer(v, np.uint8, -1, 9 * n) for n, v in zip(counts, values, strict=True)])
        return list(counts), cls(np.concatenate(hashes), texts, np.concatenate(least))

    def pack(self, places: slice) -> bytes:
        texts = self.texts[places]
        used = np.arange(texts.shape[1] - 1) < texts[:, :1]
        return _pack(self.hashes[places], self.least[places], texts[:, 0], texts[:, 1:][used])

    def merge(self) -> tuple[Strings, np.ndarray]:
        """The different strings in order of their hashes, and which of them each one here is.

        The order doesn't depend on that of the senders.
        """
        length = self.texts.shape[1]
        words = np.zeros((len(self.texts), -(-length // 8) * 8), np.uint8)
        words[:, :length] = self.texts
        keys = np.zeros(len(words), np.uint64)
        for word in words.view("<u8").T:
            keys = (keys ^ keys >> np.uint64(32)) * TWO + word
        order = np.lexsort((keys, self.hashes))
        new = self._differs(order, self.texts)
        if (new & ~self._differs(order, keys[:, None]) & ~self._differs(order, self.hashes[:, None])).any():
            # Different strings with the same keys may alternate.
            order = np.lexsort((_as_strings(self.texts), self.hashes))
            new = self._differs(order, self.texts)
        starts = np.flatnonzero(np.r_[True, new])[:len(order)]
        item = np.empty(len(order), np.int64)
        item[order] = np.repeat(np.arange(len(starts)), np.diff(np.r_[starts, len(order)]))
        first = order[starts]
        return Strings(self.hashes[first], self.texts[first], np.minimum.reduceat(self.least[order], starts)), item

    @staticmethod
    def _differs(order: np.ndarray, values: np.ndarray) -> np.ndarray:
        values = values[order]
        return (values[1:] != values[:-1]).any(axis=1)

    def pass_on(self, merged: Strings, item: np.ndarray, marks: np.ndarray) -> np.ndarray:
        """Marks of the strings here from those of the merged ones; an earlier sender has all windows of its strings."""
        return marks[item] | (self.least > merged.least[item])[:, None]


def _anchor_notes(several: np.ndarray, runs: np.ndarray) -> np.ndarray:
    """A byte for each anchor: the power of two in its number of runs, and 128 if several documents have it."""
    return (np.frexp(runs.astype(np.float64))[1] - 1 + 128 * several).astype(np.uint8)


def _blocks(items: Anchors | Strings, places: range, parts: int, offset: int = 0) -> pa.Table:
    """A block for each of the ``places`` among ``parts`` that has items; ``offset`` is added to its number."""
    cuts = _cuts(items.hashes, places.start, len(places), parts)
    full = np.flatnonzero(cuts[1:] > cuts[:-1])
    return pa.table({"place": pa.array((full + places.start + offset).astype(np.int32)),
                     "block": pa.array([items.pack(slice(cuts[p], cuts[p + 1])) for p in full.tolist()], pa.binary())})


def _answer(marks: np.ndarray, counts: list[int]) -> pa.Array:
    """Marks of all strings, packed for each block."""
    ends = np.cumsum(counts).tolist()
    return pa.array([np.packbits(marks[e - n:e]).tobytes() for e, n in zip(ends, counts, strict=True)], pa.binary())


def _read_answers(answers: pa.Table, hashes: np.ndarray, places: range, parts: int, marks_each: int,
                  offset: int = 0) -> np.ndarray:
    """A row of marks for each of ascending ``hashes``, put together from the answers to :func:`_blocks`."""
    cuts = _cuts(hashes, places.start, len(places), parts)
    out = np.zeros((len(hashes), marks_each), bool)
    for place, packed in zip(answers.column("place").to_pylist(), answers.column("marks").to_pylist(), strict=True):
        if place - offset in places:
            a, b = cuts[place - offset - places.start:][:2]
            found = np.unpackbits(np.frombuffer(packed, np.uint8), count=(b - a) * marks_each)
            out[a:b] = found.reshape(-1, marks_each)
    return out


def earlier_windows(rows: np.ndarray, hashes: np.ndarray, ids: np.ndarray, width: int) -> np.ndarray:
    """For each window of each segment, whether a document before ``ids`` has it."""
    offsets = 2 * width - ANCHOR - width + 1
    merged, segment = Strings(hashes, rows, ids).merge()
    hashes, least = merged.hashes, merged.least
    found = np.repeat(least[:, None], offsets, axis=1)
    # Only where an anchor has several different segments can parts of them be equal.
    same = hashes[1:] == hashes[:-1]
    order = np.flatnonzero((np.r_[False, same] | np.r_[same, False])[:len(hashes)])
    first = 0
    while first < len(order):
        end = min(first + COLLECTION, len(order))
        # An anchor's segments stay together.
        while end < len(order) and hashes[order[end]] == hashes[order[end - 1]]:
            end += 1
        chosen = order[first:end]
        texts = merged.texts[chosen]
        found[chosen] = least_owner(np.ascontiguousarray(texts[:, 1:]), texts[:, 0].astype(np.int64),
                                    least[chosen], width)[:, :offsets]
        first = end
    return found[segment] < ids[:, None]


def _sort_windows(data: np.ndarray, at: np.ndarray, width: int) -> tuple[np.ndarray, ...]:
    """Bring equal windows of ``data`` together.

    Returns the order of the windows that start ``at``, their bytes and hashes in
    that order, and where the next different one starts. The hashes ascend;
    only the bytes decide what is equal.
    """
    hashes = _hashes(data)
    keys = hashes[at]
    for start in [*range(ANCHOR, width - ANCHOR, ANCHOR), width - ANCHOR]:
        keys = (keys ^ keys >> np.uint64(32)) * TWO + hashes[at + start]
    keys = (keys ^ keys >> np.uint64(32)) * ONE
    keys ^= keys >> np.uint64(32)
    windows = np.lib.stride_tricks.sliding_window_view(data, width)
    order = np.argsort(keys, kind="stable")
    texts, sorted_keys = windows[at[order]], keys[order]
    differs = (texts[1:] != texts[:-1]).any(axis=1)
    if (differs & (sorted_keys[1:] == sorted_keys[:-1])).any():
        # Different windows with the same hash may alternate.
        order = np.lexsort((_as_strings(windows[at]), keys))
        texts = windows[at[order]]
        differs = (texts[1:] != texts[:-1]).any(axis=1)
    return order, texts, sorted_keys, np.flatnonzero(np.r_[True, differs])


class Windows:
    """The different windows of segments, in order of their hashes."""

    def __init__(self, rows: np.ndarray, least: np.ndarray, width: int) -> None:
        """``rows`` and ``least`` as :meth:`Group.segments` returns them."""
        self.segment_least, longest = least, rows.shape[1] - 1
        self.window = np.full((len(rows), longest - width + 1), -1)
        self.texts, self.hashes, self.least = np.empty((0, width + 1), np.uint8), np.empty(0, np.uint64), least[:0]
        if len(rows):
            segment, offset = np.nonzero(np.arange(longest - width + 1) <= rows[:, :1].astype(np.int64) - width)
            order, texts, hashes, starts = _sort_windows(rows[:, 1:].ravel(), segment * longest + offset, width)
            self.texts = np.insert(texts[starts], 0, width, axis=1)  # as in Strings
            self.hashes = _leading(hashes[starts])
            self.least = np.minimum.reduceat(least[segment[order]], starts)
            self.window[segment[order], offset[order]] = np.repeat(
                np.arange(len(starts)), np.diff(np.r_[starts, len(order)]))

    def earlier(self, marks: np.ndarray) -> np.ndarray:
        """For each window of each segment, whether a document before the segment's has it.

        ``marks`` tells which different windows a smaller document of another group has.
        """
        if not len(self.window):
            return np.zeros(self.window.shape, bool)
        return (self.window >= 0) & (marks[self.window] | (self.least[self.window] < self.segment_least[:, None]))


def remove_repeats(docs: DataFrame, width: int = WIDTH, id_col: str = "doc_id", text_col: str = "text",
                   group_bytes: int = GROUP_BYTES, crowd: int = CROWD) -> DataFrame:
    """Take repeated passages out of all documents but the one with the smallest id.

    Returns one row per document: ``doc_id``, ``n_bytes``, ``removed`` (the
    removed runs as an array of ``start`` and ``end``, in bytes) and ``kept`` (the
    remaining bytes, which may cut a character in two).

    A NULL text counts as empty, and a text shorter than ``width`` stays whole.
    Rows with the same id don't remove anything from each other; a
    document without an id counts as the last one. An empty table gives an empty
    result. ``width`` is from 32 to 100. ``crowd`` is about how many segments of one
    anchor are compared in one task; it doesn't change the result.
    """
    share_package(docs.sparkSession)
    total = docs.agg(F.sum(F.octet_length(text_col))).first()[0] or 0
    groups = max(1, math.ceil(total / group_bytes))
    side = math.isqrt(groups - 1) + 1  # of bands, of groups in a band, of regions, and of parts in a region
    regions, parts = range(side), side * side
    longest, offsets = 2 * width - ANCHOR, width - ANCHOR + 1
    dealt = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).cast("binary").alias("text"),
                        F.pmod(F.xxhash64(id_col), F.lit(groups)).cast("int").alias("group"))

    def read(region: int, table: pa.Table, anchors: bool) -> tuple[list[int], Anchors | Strings, int]:
        """Blocks, and how many marks each string gets. Windows have regions of their own, after those of segments."""
        blocks = table.column("block").to_pylist()
        if anchors:
            return *Anchors.read(blocks), 2
        return (*Strings.read(blocks, longest), offsets) if region < side else (*Strings.read(blocks, width), 1)

    def ask(blocks: DataFrame, anchors: bool) -> DataFrame:
        """Send the blocks of each group and region to the parts by way of bands, and bring back the marks."""

        def merge(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
            band, region = (k.as_py() for k in key)
            merged, _ = read(region, table, anchors)[1].merge()
            return _add(_blocks(merged, _inner(region), parts, region // side * parts), band=band)

        def judge(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
            region = key[0].as_py() // side
            counts, items, each = read(region, table, anchors)
            if anchors:
                found = items.marks(crowd)
            elif region < side:
                found = earlier_windows(items.texts, items.hashes, items.least, width)
            else:
                merged, item = items.merge()
                found = merged.least[item] < items.least
            return _add(pa.table({"band": table.column("band"), "place": table.column("place"),
                                  "marks": _answer(found.ravel(), [n * each for n in counts])}), region=region)

        def split(key: tuple[pa.Scalar, ...], table: pa.Table, answers: pa.Table) -> pa.Table:
            region = key[1].as_py()
            counts, items, each = read(region, table, anchors)
            merged, item = items.merge()
            found = _read_answers(answers, merged.hashes, _inner(region), parts, each, region // side * parts)
            found = items.pass_on(merged, item, found)
            return pa.table({"group": table.column("group"), "place": table.column("place"),
                             "marks": _answer(found.ravel(), [n * each for n in counts])})

        def _inner(region: int) -> range:
            return range(region % side * side, (region % side + 1) * side)

        by_band = blocks.groupBy("band", "place")
        judged = (by_band.applyInArrow(merge, "place int, block binary, band int")
                  .groupBy("place").applyInArrow(judge, "band int, place int, marks binary, region int"))
        return by_band.cogroup(judged.groupBy("band", "region")).applyInArrow(
            split, "group int, place int, marks binary")

    def send_anchors(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        hashes, several, runs = Group(table, width).distinct_anchors()
        group = key[0].as_py()
        return _add(_blocks(Anchors(hashes, _anchor_notes(several, runs)), regions, side), group=group,
                    band=group // side)

    def segments(group: Group, answers: pa.Table) -> tuple[np.ndarray, ...]:
        hashes, _, _ = group.distinct_anchors()
        return group.segments(*_read_answers(answers, hashes, regions, side, 2).T)

    def send_segments(key: tuple[pa.Scalar, ...], table: pa.Table, answers: pa.Table) -> pa.Table:
        rows, hashes, ids, crowded = segments(Group(table, width), answers)
        windows = Windows(rows[crowded], ids[crowded], width)
        whole = _blocks(Strings(hashes[~crowded], rows[~crowded], ids[~crowded]), regions, side)
        single = _blocks(Strings(windows.hashes, windows.texts, windows.least), regions, side, side)
        group = key[0].as_py()
        return _add(pa.concat_tables([whole, single]), group=group, band=group // side)

    def cut(key: tuple[pa.Scalar, ...], table: pa.Table, answers: pa.Table) -> pa.Table:
        group = Group(table, width)
        rows, hashes, least, crowded = segments(group, answers.filter(pc.field("kind") == 0))
        found = answers.filter(pc.field("kind") == 1)
        windows = Windows(rows[crowded], least[crowded], width)
        earlier = np.empty((len(rows), offsets), bool)
        earlier[~crowded] = _read_answers(found, hashes[~crowded], regions, side, offsets)
        earlier[crowded] = windows.earlier(_read_answers(found, windows.hashes, regions, side, 1, side).ravel())
        gone = group.covered(earlier)
        spans, kept = [], []
        for a, b in zip(group.starts.tolist(), group.ends.tolist(), strict=True):
            mark = gone[a:b]
            edges = np.flatnonzero(np.diff(mark, prepend=False, append=False)).tolist() if mark.any() else []
            spans.append([{"start": s, "end": e} for s, e in zip(edges[::2], edges[1::2], strict=True)])
            kept.append(group.data[a:b][~mark].tobytes())
        return pa.table({"doc_id": group.doc_ids, "n_bytes": pa.array(group.ends - group.starts),
                         "removed": pa.array(spans, removed_type), "kept": pa.array(kept, pa.binary())})

    removed_type = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
    blocks = "place int, block binary, group int, band int"
    several = ask(dealt.groupBy("group").applyInArrow(send_anchors, blocks), anchors=True)
    earlier = ask(dealt.groupBy("group").cogroup(several.groupBy("group")).applyInArrow(send_segments, blocks),
                  anchors=False)
    answers = several.withColumn("kind", F.lit(0)).union(earlier.withColumn("kind", F.lit(1)))
    return dealt.groupBy("group").cogroup(answers.groupBy("group")).applyInArrow(
        cut, "doc_id bigint, n_bytes bigint, removed array<struct<start: bigint, end: bigint>>, kept binary")


def _add(table: pa.Table, **values: int) -> pa.Table:
    """``table`` with a column for each value."""
    for name, value in values.items():
        table = table.append_column(name, pa.array(np.full(len(table), value, np.int32)))
    return table
