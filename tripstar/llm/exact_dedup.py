"""Exact duplicate documents, with very frequent texts kept out of the shuffle.

Texts are compared by SHA-256. A frequency sketch (Misra-Gries counters, which
Spark merges over all partitions) names every digest that may hold more than
one row in :data:`HEAVY_SHARE`; an exact count verifies them. The verified ones
are at most :data:`HEAVY_SHARE` digests, so they are broadcast and their rows
are resolved where they are read. All other digests go through an ordinary
shuffle, where no group can hold more than that share of the rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripstar.session import shared_dir

# A digest is heavy when it holds more than one row in this many.
HEAVY_SHARE = 500
# Counters of the sketch: its error is below 3.5 rows in this many.
COUNTERS = 2048


def _digest(text_col: str) -> Column:
    return F.unhex(F.sha2(F.coalesce(F.col(text_col).cast("string"), F.lit("")).cast("binary"), 256))


def heavy_digests(rows: DataFrame) -> DataFrame:
    """Digests of more than one row in :data:`HEAVY_SHARE`, at most that many.

    ``rows`` has ``digest`` and ``at`` (what decides which row stays). Returns
    ``digest``, ``n`` (its exact number of rows) and ``best`` (the largest ``at``).
    """
    short = F.xxhash64("digest")
    total, top = rows.select(short.alias("short")).agg(
        F.count(F.lit(1)), F.expr(f"approx_top_k(short, {HEAVY_SHARE}, {COUNTERS})")).first()
    names = [item["item"] for item in top or []]
    counted = rows.where(short.isin(names)) if names else rows.limit(0)
    return (counted.groupBy("digest").agg(F.count(F.lit(1)).alias("n"), F.max("at").alias("best"))
            .where(F.col("n") * HEAVY_SHARE > total))


def duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Say of every document which of the equal texts stays.

    Returns one row per document: ``doc_id``, ``keep_id`` (largest id of the
    documents with the same text), ``group_size``, ``kept`` and ``text_sha256``.

    A NULL text counts as empty; texts are equal when they are identical
    without any change. Of repeated rows with the same id and text exactly one
    is kept; a row without an id stays only if no equal text has one. An
    empty table gives an empty result.
    """
    shared_dir(docs.sparkSession)
    # The row number only breaks ties between repeated ids; it is stored, so it stays the same.
    rows = (docs.select(F.col(id_col).alias("doc_id"), _digest(text_col).alias("digest"))
            .withColumn("at", F.struct("doc_id", F.monotonically_increasing_id().alias("row")))
            .select("digest", "at").checkpoint())
    heavy = heavy_digests(rows).checkpoint()
    at_once = rows.join(F.broadcast(heavy), "digest")
    equal = Window.partitionBy("digest")
    shuffled = (rows.join(F.broadcast(heavy), "digest", "left_anti")
                .select("digest", "at", F.count(F.lit(1)).over(equal).alias("n"),
                        F.max("at").over(equal).alias("best")))
    return (at_once.select(shuffled.columns).union(shuffled)
            .select(F.col("at.doc_id").alias("doc_id"), F.col("best.doc_id").alias("keep_id"),
                    F.col("n").alias("group_size"), (F.col("at") == F.col("best")).alias("kept"),
                    F.lower(F.hex("digest")).alias("text_sha256")))


def keep_one(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents with each text once; the largest id of equal texts stays.

    Columns are returned as they came. Rows that repeat both id and text are
    returned once.
    """
    groups = duplicate_groups(docs, id_col, text_col)
    tally = (groups.groupBy("doc_id", F.unhex("text_sha256").alias("digest"))
             .agg(F.max("kept").alias("kept"), F.count(F.lit(1)).alias("repeats")).checkpoint())
    whole = docs.select(F.struct("*").alias("doc"))
    key = (F.col(f"doc.{id_col}").eqNullSafe(F.col("doc_id")) & (_digest(f"doc.{text_col}") == F.col("digest")))
    kept = whole.join(tally.where("kept AND repeats = 1"), key, "left_semi")
    repeated = tally.where("kept AND repeats > 1")
    if not repeated.isEmpty():
        once = (whole.join(repeated, key).groupBy("doc_id", "digest")
                .agg(F.first("doc").alias("doc")).select("doc"))
        kept = kept.union(once)
    return kept.select("doc.*")
