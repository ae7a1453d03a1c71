"""Token files: concatenated token ids with compact document boundaries.

A token file is one block of bytes, in this order (all numbers little-endian):

* magic ``TOK1``; bytes per id (2 or 4); number of low bits; two bytes unused;
* number of documents (32 bits), number of ids (64 bits), number of samples
  (32 bits), number of bytes of the high part (32 bits);
* samples: position of every 256th set bit in the high part (32 bits each);
* high part and low part of the boundaries;
* the token ids of all documents.

The boundaries are the documents' end offsets in Elias-Fano form: the low bits
of each are stored as they are, and the high bits as one set bit per document
at position ``high + index``. That takes about two bits and the low bits per
document, and the samples let any single offset be found without reading the
others.

Files are stored as rows of a Parquet table, together with their documents'
ids. So they lie wherever Spark can write, and a task that is lost half-way
leaves no half-written file.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tripstar.llm.batches import share_package, slices
from tripstar.llm.bpe import WordCutter, byte_symbols

HEADER = struct.Struct("<4sBBHIQII")
SAMPLE = 256
# A file is closed when it has this many ids; a longer document makes a file of its own.
FILE_IDS = 4 << 20
# Text encoded at once, and words remembered by a task.
TEXT_BYTES = 2 << 20
KNOWN_WORDS = 600_000


def pack(ids: bytes, lengths: np.ndarray, width: int) -> bytes:
    """A token file from the ids of all documents (``width`` bytes each) and their numbers."""
    ends = np.cumsum(lengths, dtype=np.int64)
    count, total = len(ends), int(ends[-1]) if len(ends) else 0
    low = max(0, (total // count).bit_length() - 1) if count else 0
    places = (ends >> low) + np.arange(count)
    high = np.zeros((total >> low) + count + 1, np.uint8)
    high[places] = 1
    lows = (ends[:, None] >> np.arange(low) & 1).astype(np.uint8)
    samples = places[::SAMPLE].astype("<u4")
    high_bytes = np.packbits(high, bitorder="little").tobytes()
    return b"".join([HEADER.pack(b"TOK1", width, low, 0, count, total, len(samples), len(high_bytes)),
                     samples.tobytes(), high_bytes, np.packbits(lows, bitorder="little").tobytes(), ids])


class TokenFile:
    """Reads one token file."""

    def __init__(self, data: bytes) -> None:
        magic, width, self.low, _, self.count, self.total, samples, high = HEADER.unpack_from(data)
        if magic != b"TOK1":
            raise ValueError("not a token file")
        at = HEADER.size
        self.samples = np.frombuffer(data, "<u4", samples, at)
        at += 4 * samples
        self.high = np.frombuffer(data, np.uint8, high, at)
        at += high
        self.lows = np.frombuffer(data, np.uint8, (self.count * self.low + 7) // 8, at)
        at += len(self.lows)
        self.all_ids = np.frombuffer(data, f"<u{width}", self.total, at)

    def end(self, i: int) -> int:
        """Offset after the last id of document ``i``."""
        if i < 0:
            return 0
        # From the nearest sample before it, count set bits on to the one of this document.
        place, missing = int(self.samples[i // SAMPLE]), i % SAMPLE
        at = place // 8
        missing += int(self.high[at] & ((1 << place % 8) - 1)).bit_count()
        while (found := int(self.high[at]).bit_count()) <= missing:
            missing -= found
            at += 1
        place = 8 * at + int(np.flatnonzero(np.unpackbits(self.high[at:at + 1], bitorder="little"))[missing])
        first = i * self.low
        bits = int.from_bytes(self.lows[first // 8:(first + self.low + 7) // 8].tobytes(), "little") >> first % 8
        return place - i << self.low | bits & (1 << self.low) - 1

    def ends(self) -> np.ndarray:
        """The end offsets of all documents."""
        places = np.flatnonzero(np.unpackbits(self.high, bitorder="little"))
        bits = np.unpackbits(self.lows, count=self.count * self.low, bitorder="little").reshape(self.count, self.low)
        return (places - np.arange(self.count) << self.low) + bits.astype(np.int64) @ (1 << np.arange(self.low))

    def ids(self, i: int) -> np.ndarray:
        """The token ids of document ``i``."""
        return self.all_ids[self.end(i - 1):self.end(i)]


class Known(dict):
    """Remembers what a function returns; a new key is passed to it when it is first looked up."""

    def __init__(self, find: Callable[[str], bytes]) -> None:
        super().__init__()
        self.find = find

    def __missing__(self, key: str) -> bytes:
        found = self[key] = self.find(key)
        return found


class WordEncoder:
    """Encodes texts with the ``tokenizers`` library, each distinct word once.

    For byte-level vocabularies with word ends, which only take white space as a
    separator. Each piece of a new word goes to the library's model directly:
    passing whole texts through the library takes several times as long.
    """

    def __init__(self, tokenizer: str, width: int) -> None:
        self.library = Tokenizer.from_str(tokenizer)
        self.special = {t.content: i for i, t in self.library.get_added_tokens_decoder().items()}
        self.cutter = WordCutter(self.special, tokenizer)
        self.symbols = dict(enumerate(byte_symbols()))
        self.id_bytes = [i.to_bytes(width, "little") for i in range(max(self.library.get_vocab().values()) + 1)]
        self.tokenize = self.library.model.tokenize
        self.forget()

    def forget(self) -> None:
        """Start anew, with the special tokens as the only known words."""
        self.words = Known(self._word)
        self.words.update((" " + t, self.id_bytes[i]) for t, i in self.special.items())

    def _word(self, word: str) -> bytes:
        pieces = self.cutter.pieces(word)
        if len(pieces) > 1:
            return b"".join(map(self.words.__getitem__, pieces))  # a piece is a word too
        text = word if word.isascii() and word.isalnum() else (
            pieces[0].encode().decode("latin-1").translate(self.symbols))
        return b"".join([self.id_bytes[t.id] for t in self.tokenize(text)])

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text, one after the other."""
        if len(self.words) > KNOWN_WORDS:
            self.forget()
        return [b"".join(map(self.words.__getitem__, self.cutter.cut(t))) for t in texts]


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int, id_col: str = "doc_id",
                      text_col: str = "text", file_ids: int = FILE_IDS) -> None:
    """Encode whole texts and write them as token files, in ascending order of ids.

    ``path`` is a new folder and ``tokenizer`` the content of a vocabulary file of
    the ``tokenizers`` library (see :class:`WordEncoder`). ``end_id`` follows the
    ids of each document; a NULL or empty text is just that id.
    """
    size = max(Tokenizer.from_str(tokenizer).get_vocab_size(), end_id + 1)
    width = 2 if size <= 1 << 16 else 4
    share_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer)
    end = end_id.to_bytes(width, "little")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, number = WordEncoder(shared.value, width), TaskContext.get().partitionId(), 0
        ids, texts, held = [], [], 0

        def close() -> pa.RecordBatch:
            lengths = np.array([len(t) // width for t in texts], np.int64)
            return pa.RecordBatch.from_arrays(
                [pa.array([part], pa.int32()), pa.array([number], pa.int32()), pa.array([int(lengths.sum())]),
                 pa.array([ids], pa.list_(pa.int64())), pa.array([pack(b"".join(texts), lengths, width)], pa.binary())],
                ["part", "number", "n_ids", "doc_ids", "file"])

        for batch in slices(batches, 1, TEXT_BYTES):
            encoded = encoder.encode([t or "" for t in batch.column(1).to_pylist()])
            for doc_id, text in zip(batch.column(0).to_pylist(), encoded, strict=True):
                if ids and held + len(text) // width >= file_ids:
                    yield close()
                    ids, texts, held, number = [], [], 0, number + 1
                ids.append(doc_id)
                texts.append(text + end)
                held += len(text) // width + 1
        if ids:
            yield close()

    (docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).alias("text"))
     .repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
     .mapInArrow(run, "part int, number int, n_ids bigint, doc_ids array<bigint>, file binary")
     .write.option("compression", "zstd").parquet(path))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """One row per document of the token files in ``path``.

    ``doc_id``, ``start`` (number of ids of all documents before it),
    ``n_tokens`` (with the end id) and ``ids_crc32`` (CRC-32 of its ids as
    little-endian 32-bit integers).
    """
    share_package(spark)
    files = spark.read.parquet(path)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, number, doc_ids, data in zip(*(batch.column(i) for i in range(4)), strict=True):
                file = TokenFile(data.as_py())
                ends = file.ends()
                starts = np.r_[0, ends[:-1]]
                ids = memoryview(file.all_ids.astype("<u4").tobytes())
                sums = [zlib.crc32(ids[4 * a:4 * b]) for a, b in zip(starts.tolist(), ends.tolist(), strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([part.as_py()] * len(ends), pa.int32()), pa.array([number.as_py()] * len(ends), pa.int32()),
                     doc_ids.values, pa.array(starts), pa.array(ends - starts), pa.array(sums, pa.int64())],
                    ["part", "number", "doc_id", "first", "n_tokens", "ids_crc32"])

    rows = files.select("part", "number", "doc_ids", "file").mapInArrow(
        run, "part int, number int, doc_id bigint, first bigint, n_tokens bigint, ids_crc32 bigint")
    # One row per file, so this running sum is short.
    before = Window.orderBy("part", "number").rowsBetween(Window.unboundedPreceding, -1)
    offsets = files.select("part", "number", F.coalesce(F.sum("n_ids").over(before), F.lit(0)).alias("before"))
    return (rows.join(offsets, ["part", "number"])
            .select("doc_id", (F.col("before") + F.col("first")).alias("start"), "n_tokens", "ids_crc32"))
