"""Cut documents into shards of bounded size by extendible hashing.

A document belongs to the bucket named by the leading bits of its id's hash.
Starting from one bucket for everything, only buckets above the byte limit are
split, each on its next bit, until every shard fits. Shards thus keep their
documents when others split, and neither a sort nor a fixed shard count is
needed.

The splitting works on a histogram, whose size follows the number of shards
and not of documents: one pass counts the bytes under each prefix of a few more
bits than an even split would need; only buckets that are still too large at
that depth are counted again under longer prefixes.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripstar.operators import lookup
from tripstar.session import shared_dir

SHARD_BYTES = 128 << 20
# Bits counted in one pass beyond those of an even split.
SPARE_BITS = 5


def _prefix(bits: Column, depth: int | Column) -> Column:
    """The first ``depth`` of 64 hash bits, written as 0s and 1s."""
    return F.substring(bits, F.lit(1), F.lit(depth) if isinstance(depth, int) else depth)


def directory(rows: DataFrame, max_bytes: int) -> DataFrame:
    """Shard of every counted hash prefix.

    ``rows`` has ``bits`` (64 hash bits as a string) and ``bytes``. Returns
    ``prefix``, ``shard`` (the leading part of the prefix that names the shard),
    ``shard_bytes`` and ``shard_rows``. Every row starts with exactly one
    ``prefix``. Rows with the same hash can't be told apart and share a shard,
    so only such a shard may exceed the limit.
    """
    total = rows.agg(F.sum("bytes")).first()[0] or 0
    low, high = 0, min(64, max(0, math.ceil(math.log2(max(1, total / max_bytes)))) + SPARE_BITS)
    done = []
    while True:
        cells = (rows.groupBy(_prefix(F.col("bits"), high).alias("prefix"))
                 .agg(F.sum("bytes").alias("bytes"), F.count(F.lit(1)).alias("rows"),
                      F.min("bits").alias("first"), F.max("bits").alias("last")).checkpoint())
        # Every bucket on the way from the coarsest prefix to the counted ones.
        buckets = (cells.select("*", F.explode(F.sequence(F.lit(low), F.lit(high))).alias("depth"))
                   .groupBy(_prefix(F.col("prefix"), F.col("depth")).alias("shard"), "depth")
                   .agg(F.sum("bytes").alias("shard_bytes"), F.sum("rows").alias("shard_rows"),
                        F.min("first").alias("first"), F.max("last").alias("last")))
        fits = ((F.col("shard_bytes") <= max_bytes) | (F.col("first") == F.col("last"))).alias("fits")
        buckets = buckets.select("shard", "depth", "shard_bytes", "shard_rows", fits)
        # A prefix belongs to the first bucket on its way that fits.
        ways = cells.select("prefix", F.explode(F.sequence(F.lit(low), F.lit(high))).alias("depth"))
        found = (ways.withColumn("shard", _prefix(F.col("prefix"), F.col("depth")))
                 .join(buckets.where("fits"), ["shard", "depth"])
                 .groupBy("prefix").agg(F.min(F.struct("depth", "shard", "shard_bytes", "shard_rows")).alias("at"))
                 .select("prefix", "at.shard", "at.shard_bytes", "at.shard_rows").checkpoint())
        done.append(found)
        large = cells.join(found, "prefix", "left_anti").select("prefix").checkpoint()
        if large.isEmpty():
            return reduce(DataFrame.union, done)
        rows = (rows.withColumn("prefix", _prefix(F.col("bits"), high))
                .join(large, "prefix", "left_semi").select("bits", "bytes"))
        low, high = high, min(64, high + SPARE_BITS)


def assign_shards(docs: DataFrame, max_bytes: int = SHARD_BYTES, id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """The shard of every document, by the UTF-8 bytes of its text.

    Returns one row per document: ``doc_id``, ``n_bytes``, ``shard`` (its hash
    prefix as 0s and 1s, empty if one shard holds everything), ``shard_bytes``
    and ``shard_rows``.

    A NULL text has no bytes. A document above the limit gets a shard of its
    own, and rows that repeat an id stay in one shard; no other shard exceeds
    the limit. An empty table gives an empty result.
    """
    shared_dir(docs.sparkSession)
    rows = docs.select(F.col(id_col).alias("doc_id"),
                       F.coalesce(F.octet_length(text_col), F.lit(0)).cast("bigint").alias("bytes"),
                       F.lpad(F.bin(F.xxhash64(id_col)), 64, "0").alias("bits")).checkpoint()
    found = directory(rows.select("bits", "bytes"), max_bytes)
    depths = [r[0] for r in found.select(F.length("prefix")).distinct().collect()]
    # Prefixes of different lengths come from different passes; each row starts with one of them.
    return reduce(DataFrame.union, [
        rows.withColumn("prefix", _prefix(F.col("bits"), depth))
        .join(found.where(F.length("prefix") == depth), "prefix")
        .select("doc_id", F.col("bytes").alias("n_bytes"), "shard", "shard_bytes", "shard_rows")
        for depth in sorted(depths)] or [rows.select(
            "doc_id", F.col("bytes").alias("n_bytes"), F.lit("").alias("shard"),
            F.col("bytes").alias("shard_bytes"), F.col("bytes").alias("shard_rows"))])


def shard_column(columns: list[str]) -> str:
    """Name of the column that the folders of shards are named by; no column of the documents begins with it."""
    name = "shard"
    while any(c.lower().startswith(name) for c in columns):
        name += "_of"
    return name


def write_shards(docs: DataFrame, path: str, max_bytes: int = SHARD_BYTES, id_col: str = "doc_id",
                 text_col: str = "text") -> None:
    """Write ``docs`` to the new folder ``path``, each shard into a folder of its own.

    Tasks take ranges of the hash whose prefixes name the shards, so each writes
    few shards and about as much as the others. Rows are stored as they come, with all
    columns, also if they repeat, have no text or share an id; an empty table leaves
    an empty folder.
    """
    shared_dir(docs.sparkSession)
    column = shard_column(docs.columns)
    bits = F.lpad(F.bin(F.xxhash64(id_col)), 64, "0")
    rows = docs.select(bits.alias("bits"), F.coalesce(F.octet_length(text_col), F.lit(0)).cast("bigint").alias("bytes"))
    shards = directory(rows.checkpoint(), max_bytes).select("shard").distinct().checkpoint()
    names = []
    # Only the shards' names are sent to the texts; each text's hash starts with one of them.
    for depth in sorted(r[0] for r in shards.select(F.length("shard")).distinct().collect()):
        names.append(f"{column}_{depth}")
        some = shards.where(F.length("shard") == depth).select(F.col("shard").alias(names[-1]))
        docs = lookup(docs, some, _prefix(bits, depth) == F.col(names[-1]))
    (docs.withColumn(column, F.concat(F.lit("s"), F.coalesce(*names, F.lit("")))).drop(*names)
     .repartitionByRange(F.xxhash64(id_col)).write.partitionBy(column).parquet(path))


def stored_shards(spark: SparkSession, path: str, schema: T.StructType, id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """The columns of :func:`assign_shards`, from the shards that :func:`write_shards` has written.

    ``schema`` is that of the documents.
    """
    column = shard_column(schema.names)
    stored = (spark.read.schema(T.StructType([*schema.fields, T.StructField(column, T.StringType())])).parquet(path)
              .select(F.col(id_col).alias("doc_id"),
                      F.coalesce(F.octet_length(text_col), F.lit(0)).cast("bigint").alias("n_bytes"),
                      F.expr(f"substring({column}, 2)").alias("shard")))
    # One row per shard.
    sizes = (stored.groupBy(F.col("shard").alias("of"))
             .agg(F.sum("n_bytes").alias("shard_bytes"), F.count(F.lit(1)).alias("shard_rows")).checkpoint())
    return (lookup(stored, sizes, F.col("shard") == F.col("of"), "inner")
            .select("doc_id", "n_bytes", "shard", "shard_bytes", "shard_rows"))
