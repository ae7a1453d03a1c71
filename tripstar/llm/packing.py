"""Pack documents into training sequences along a space-filling curve.

Each document is a point: its token ids are counted in hashed buckets, and the
counts are projected to a few random directions. A Hilbert curve through these
points puts similar documents near each other. Documents are sorted along the curve
and laid one after the other into sequences of equal length, cut where a
sequence ends, so a sequence holds documents that resemble each other.

Only the end of a partition is shorter than a sequence. It is cut into
lengths that are powers of two, which need no padding either.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripstar.llm.batches import share_package, slices
from tripstar.llm.bpe import byte_symbols
from tripstar.session import run_dir

# How byte-level vocabularies of this kind cut a text before merging; no match is ever taken back.
PIECES = r"'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"
TEXT_BYTES = 4 << 20
SEQUENCE = 1024
BUCKETS = 1024
DIMENSIONS = 4
BITS = 12

Piece = tuple[int | None, int, memoryview, int]


class ByteEncoder:
    """Encodes texts with a byte-level vocabulary in the JSON format of the ``tokenizers`` library.

    The ids are those of that library. Merges have to be listed in the order of the ids
    they make, as they are where a vocabulary was trained and not edited.
    """

    def __init__(self, vocabulary: str) -> None:
        data = json.loads(vocabulary)
        self.special = {t["content"]: t["id"] for t in data["added_tokens"]}
        byte = {symbol: i for i, symbol in enumerate(byte_symbols())}
        ranks = {bytes(byte[c] for c in token): i for token, i in data["model"]["vocab"].items()
                 if token not in self.special}
        self.encoding = tiktoken.Encoding("vocabulary", pat_str=PIECES, mergeable_ranks=ranks,
                                          special_tokens=self.special)

    def encode(self, text: str) -> np.ndarray:
        """Token ids of a text; special tokens written out in it get their own ids."""
        return self.encoding.encode_to_numpy(text, allowed_special="all")


def hilbert_keys(points: np.ndarray, bits: int) -> np.ndarray:
    """Place on the Hilbert curve of each row of whole coordinates below ``2 ** bits``.

    Rows whose keys follow each other are neighbours in the grid. The coordinates
    are turned in place, one bit at a time, until their interleaved bits are the key.
    """
    x = points.T.astype(np.int64)
    for bit in range(bits - 1, 0, -1):
        below = (1 << bit) - 1
        for axis in x:
            high = (axis >> bit & 1).astype(bool)
            swap = np.where(high, 0, (x[0] ^ axis) & below)
            x[0] ^= np.where(high, below, swap)
            if axis is not x[0]:
                axis ^= swap
    x = np.bitwise_xor.accumulate(x)
    turn = np.zeros_like(x[0])
    for bit in range(bits - 1, 0, -1):
        turn ^= np.where(x[-1] >> bit & 1, (1 << bit) - 1, 0)
    x ^= turn
    key = np.zeros_like(turn)
    for bit in range(bits - 1, -1, -1):
        for axis in x:
            key = key << 1 | axis >> bit & 1
    return key


def curve_places(counts: np.ndarray) -> np.ndarray:
    """Place on the curve of each row of bucket counts, by direction and not by length."""
    directions = np.random.default_rng(0).standard_normal((counts.shape[1], DIMENSIONS))
    points = counts @ directions
    points /= np.maximum(np.linalg.norm(points, axis=1, keepdims=True), 1e-9)
    return hilbert_keys(np.minimum((points + 1) / 2 * (1 << BITS), (1 << BITS) - 1).astype(np.int64), BITS)


def lay(pieces: Iterable[Piece], sizes: Iterable[int], first: int) -> tuple[list[tuple], list[Piece]]:
    """Lay pieces into sequences of the given sizes, numbered from ``first``.

    Returns rows of (document, start, ids, tokens of the document, sequence, offset)
    and the pieces that are left over. The ids of rows are copied to bytes, because
    Arrow never frees a memory view that it made an array of.
    """
    rows, pending = [], list(reversed(list(pieces)))
    for number, size in enumerate(sizes, first):
        offset = 0
        while offset < size:
            doc, start, ids, tokens = pending.pop()
            taken = min(len(ids) // 4, size - offset)
            rows.append((doc, start, bytes(ids[:4 * taken]), tokens, number, offset))
            if 4 * taken < len(ids):
                pending.append((doc, start + taken, ids[4 * taken:], tokens))
            offset += taken
    return rows, pending[::-1]


def _encode(docs: DataFrame, vocabulary: str, end_id: int) -> DataFrame:
    """Token ids of each document, with the end id, and its place on the curve."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = ByteEncoder(shared.value)
        for batch in slices(batches, 1, TEXT_BYTES):
            ids = [np.append(encoder.encode(t or ""), end_id) for t in batch.column(1).to_pylist()]
            # A bucket is the hash of a token id.
            counts = np.array([np.bincount(i * 2654435761 % (1 << 32) >> 22, minlength=BUCKETS) for i in ids])
            narrow = "<u2" if max(int(i.max()) for i in ids) < 1 << 16 else "<u4"
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(curve_places(counts)), pa.array([len(i) for i in ids], pa.int64()),
                 pa.array([i.astype(narrow).tobytes() for i in ids], pa.binary())], ["doc_id", "place", "n", "ids"])

    return docs.mapInArrow(run, "doc_id bigint, place bigint, n bigint, ids binary")


def pack_documents(docs: DataFrame, vocabulary: str, end_id: int, length: int = SEQUENCE, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """Pack whole documents into sequences of ``length`` tokens, similar ones together.

    ``vocabulary`` is the content of a vocabulary file (see :class:`ByteEncoder`).
    ``end_id`` follows the ids of each document; a NULL or empty text is just that
    id. Returns one row per piece of a document: ``doc_id``, ``start`` (its
    document's ids before it), ``length``, ``ids`` (little-endian, 32 bits each),
    ``doc_tokens``, ``sequence_id`` and ``offset`` (where it lies in the sequence).
    Every id lies in exactly one piece and every sequence is filled from 0 without
    gaps. At most ten sequences of each partition are shorter, with a power of two as length.

    Rows that repeat are packed as often as they come, also if they share an id or have
    none; an empty table gives an empty result. Other columns are not read.
    """
    spark = docs.sparkSession
    share_package(spark)
    # Stored, so that sorting by range doesn't encode everything twice.
    stored = run_dir(spark, "packing")
    (_encode(docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).alias("text")), vocabulary, end_id)
     .write.option("compression", "zstd").parquet(stored))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, pending = TaskContext.get().partitionId() << 33, []

        def table(rows: list[tuple]) -> pa.RecordBatch:
            doc, start, ids, tokens, sequence, offset = zip(*rows, strict=True)
            return pa.RecordBatch.from_arrays(
                [pa.array(doc, pa.int64()), pa.array(start, pa.int64()), pa.array([len(i) // 4 for i in ids], pa.int64()),
                 pa.array(ids, pa.binary()), *(pa.array(c, pa.int64()) for c in (tokens, sequence, offset))],
                ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"])

        for batch in slices(batches, 2, TEXT_BYTES):
            for doc, n, ids in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                wide = np.frombuffer(ids, f"<u{len(ids) // n}").astype("<u4")
                pending.append((doc, 0, memoryview(wide.tobytes()), n))
            full = sum(len(p[2]) for p in pending) // (4 * length)
            rows, pending = lay(pending, [length] * full, number)
            number += full
            if rows:
                yield table(rows)
        left = sum(len(p[2]) for p in pending) // 4
        if left:
            yield table(lay(pending, [1 << b for b in range(left.bit_length() - 1, -1, -1) if left >> b & 1], number)[0])

    return (spark.read.parquet(stored).repartitionByRange("place", "doc_id").sortWithinPartitions("place", "doc_id", "ids")
            .select("doc_id", "n", "ids").mapInArrow(
                run, "doc_id bigint, start bigint, length bigint, ids binary, doc_tokens bigint, "
                     "sequence_id bigint, offset bigint"))
