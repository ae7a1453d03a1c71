"""Near-duplicate documents by SimHash fingerprints that differ in few bits.

A document's fingerprint has 64 bits: bit i is set when more than half of the
hashes of its word shingles have it set. Two documents are linked when their
fingerprints differ in at most ``max_bits`` bits, and groups are the connected
components of those links.

Links are found without comparing all documents. The 64 bits are cut into
blocks; two fingerprints with at most d differing bits agree on all blocks but
d at most, so each fingerprint is filed under every choice of the agreeing
blocks, and only fingerprints filed together are compared. Where very many
fingerprints are filed together (large groups of near copies), they are filed
again under finer blocks instead, and finally under the neighbouring
fingerprints themselves, which links them exactly with a number of rows
proportional to theirs.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripstar.llm.batches import share_package, slices, utf8_values
from tripstar.llm.components import connected_components
from tripstar.session import shared_dir

SEED = 42
# Numbers of blocks tried in turn; later ones only for crowded fingerprints.
BLOCKS = (5, 8, 16)
# Fingerprints that may be compared pairwise within one filing place.
CROWD = 256


def fingerprint(text: bytes, shingle_words: int) -> int:
    """SimHash of one UTF-8 text, as an unsigned 64-bit integer.

    A-Z are lower-cased; words are separated by blanks, tabs and line ends. A
    text with fewer words than a shingle is one shingle; one without words has
    fingerprint 0.
    """
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    digest = xxhash.xxh64_intdigest
    if len(words) <= shingle_words:
        return digest(joined, SEED)
    ends = np.cumsum([len(w) + 1 for w in words]).tolist()
    starts = [0, *ends[:-shingle_words]]
    counts = np.zeros(64, np.int64)
    hashes = np.fromiter((digest(joined[a:b - 1], SEED)
                          for a, b in zip(starts, ends[shingle_words - 1:], strict=True)),
                         ">u8", len(starts))
    for part in range(0, len(hashes), 1 << 16):
        bits = np.unpackbits(hashes[part:part + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1)
        counts += bits.sum(axis=0, dtype=np.int32)
    return int.from_bytes(np.packbits(2 * counts > len(hashes)).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle_words: int, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """``doc_id`` and ``fp`` (the fingerprint as a signed bigint) of each document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 1):
            values = [fingerprint(t, shingle_words) for t in utf8_values(batch.column(1))]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(np.array(values, np.uint64).view(np.int64))],
                ["doc_id", "fp"])

    share_package(docs.sparkSession)
    return (docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).alias("text"))
            .mapInArrow(run, "doc_id bigint, fp bigint"))


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def _masks(blocks: int, max_bits: int) -> list[int]:
    """Bit masks of every choice of ``blocks - max_bits`` blocks of the 64 bits."""
    cuts = [64 * i // blocks for i in range(blocks + 1)]
    block = [((1 << (b - a)) - 1) << a for a, b in zip(cuts, cuts[1:], strict=False)]
    return [_signed(sum(chosen)) for chosen in combinations(block, blocks - max_bits)]


def _filed(fps: DataFrame, masks: list[int]) -> DataFrame:
    places = F.array(*[F.struct(F.lit(i).alias("mask"), F.col("fp").bitwiseAND(F.lit(m)).alias("bits"))
                       for i, m in enumerate(masks)])
    return fps.select("node", "fp", F.explode(places).alias("at")).select("node", "fp", "at.mask", "at.bits")


def _neighbour_links(fps: DataFrame, max_bits: int) -> DataFrame:
    """Links that connect the same fingerprints as all pairs within ``max_bits``.

    Each fingerprint is filed under every value within ``far`` bits of it,
    marked near if within ``near`` bits, where near + far = ``max_bits``. All
    that are filed under a value with a near one are linked to that one.
    """
    near = max_bits // 2
    far = max_bits - near
    found = fps.select("node", F.col("fp").alias("place"), F.lit(0).alias("flips"), F.lit(-1).alias("last"))
    levels = [found]
    for n in range(1, far + 1):
        found = (found.withColumn("bit", F.explode(F.sequence(F.lit(0), F.lit(63))))
                 .where("bit > last")
                 .select("node", F.expr("place ^ shiftleft(1L, bit)").alias("place"),
                         F.lit(n).alias("flips"), F.col("bit").alias("last")))
        levels.append(found)
    filed = reduce(DataFrame.union, levels)
    hubs = filed.where(F.col("flips") <= near).groupBy("place").agg(F.min("node").alias("hub"))
    return (filed.join(hubs, "place").where("node <> hub")
            .select(F.col("node").alias("u"), F.col("hub").alias("v")))


def links(fps: DataFrame, max_bits: int, crowd: int = CROWD,
          blocks: tuple[int, ...] = BLOCKS) -> DataFrame:
    """Pairs ``u``, ``v`` of nodes that connect all fingerprints within ``max_bits``.

    ``fps`` has ``node`` (bigint) and ``fp`` (bigint), each fingerprint once.
    Every returned pair differs in at most ``max_bits`` bits, and fingerprints
    that close to each other are connected, directly or over other pairs.
    """
    found = []
    for parts in (n for n in blocks if n > max_bits):
        filed = _filed(fps, _masks(parts, max_bits))
        crowded = (filed.groupBy("mask", "bits").agg(F.count(F.lit(1)).alias("n"))
                   .where(F.col("n") > crowd).select("mask", "bits").checkpoint())
        some = not crowded.isEmpty()
        quiet = filed.join(crowded, ["mask", "bits"], "left_anti") if some else filed
        a, b = quiet.alias("a"), quiet.alias("b")
        found.append(a.join(b, (F.col("a.mask") == F.col("b.mask")) & (F.col("a.bits") == F.col("b.bits"))
                            & (F.col("a.node") < F.col("b.node"))
                            & (F.bit_count(F.col("a.fp").bitwiseXOR(F.col("b.fp"))) <= max_bits))
                     .select(F.col("a.node").alias("u"), F.col("b.node").alias("v")))
        if not some:
            return reduce(DataFrame.union, found)
        # Two close fingerprints that never met in a quiet place share only
        # crowded ones, so both are among the rows kept here.
        fps = filed.join(crowded, ["mask", "bits"], "left_semi").select("node", "fp").distinct().checkpoint()
    return reduce(DataFrame.union, [*found, _neighbour_links(fps, max_bits)])


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group documents whose fingerprints are linked by at most ``max_bits`` bits.

    Returns one row per document: ``doc_id``, ``fingerprint`` (16 lower-case
    hex digits) and ``component_id``, the smallest document id reachable over
    links, itself included.

    NULL and empty texts, and texts of white space only, have fingerprint zero
    and are linked like any other. Repeated rows are returned as often as they
    come. A document without an id gets the component of its fingerprint. An
    empty table gives an empty result.
    """
    shared_dir(docs.sparkSession)
    fps = fingerprints(docs, shingle_words, id_col, text_col).checkpoint()
    # Equal fingerprints count once from here on, under their smallest id.
    nodes = fps.groupBy("fp").agg(F.min("doc_id").alias("node")).checkpoint()
    groups = connected_components(links(nodes.where("node IS NOT NULL"), max_bits))
    resolved = (nodes.join(groups, nodes["node"] == groups["vertex"], "left")
                .select("fp", F.coalesce("component", "node").alias("component_id")))
    return (fps.join(resolved, "fp")
            .select("doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id"))


def keep_one(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """The documents without near copies: of each group the smallest id stays.

    Columns are returned as they came. Rows without an id stay, and so do rows whose id
    several different texts share, as the id can't tell which of them is the copy.
    """
    groups = near_duplicates(docs, shingle_words, max_bits)
    dropped = (groups.groupBy("doc_id")
               .agg(F.min("component_id").alias("stays"), F.min("fingerprint").alias("first"), F.max("fingerprint").alias("last"))
               .where("stays <> doc_id AND first = last").select("doc_id"))
    return docs.join(dropped, "doc_id", "left_anti")
