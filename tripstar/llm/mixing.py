"""Mix sources to target weights, with weights that change during training.

Each source has a weight at the start of training and one at its end, with a
straight line between. The integral over the whole run gives the source's
target (words to take); a target stops at ``cap`` times what the source has,
and the excess is shared among the others by weight.

The documents of a source are taken in a fixed pseudo-random order, lap after
lap, until the target is met. The words taken before a copy say when the
source's integrated weight reaches it: that time is the copy's position, and
the mix is the copies sorted by position over all sources.

Running sums over a source are taken in two levels (buckets of a source, then
rows of a bucket). Of n rows, a source has at most sqrt(n) buckets, each of
about sqrt(n) rows at most, so no task gets a whole source, whatever its share.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripstar.session import shared_dir

# Weight of each source at the start and at the end of training, given to the
# sources in turn. Their means are 5, 2 and 1.
SCHEDULES = ((6.0, 4.0), (2.0, 2.0), (0.5, 1.5))
WORD = r"[^\x20\x09-\x0D]+"


def source_targets(sources: DataFrame, schedules: Sequence[tuple[float, float]] = SCHEDULES,
                   share: float = 1.5, cap: float = 2.0) -> DataFrame:
    """Add ``target`` (double) and ``drift`` to one row per source.

    ``sources`` has ``source`` and ``source_size``; it is small, as it has no
    more rows than there are sources. Sources take the schedules in turn, in
    code point order with NULL last. All targets together are ``share`` times
    all sizes, unless every source is at its cap.
    """
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    pick = F.element_at(F.array(*[F.struct(F.lit((a + b) / 2).alias("weight"), F.lit((b - a) / (a + b)).alias("drift"))
                                  for a, b in schedules]), (turn % len(schedules) + 1).cast("int"))
    weighted = (sources.select("source", "source_size", pick.alias("pick"))
                .select("source", "source_size", "pick.*", (F.lit(cap) * F.col("source_size")).alias("most")))
    # In the order in which growing shares reach their caps, the first source
    # that stays below its cap fixes what one unit of weight gets.
    order = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    left = (F.lit(share) * F.sum("source_size").over(everything)
            - F.coalesce(F.sum("most").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0)))
    unit = left / F.sum("weight").over(order.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    below = weighted.withColumn("unit", unit).withColumn("turn", F.row_number().over(order))
    first = F.min(F.when(F.col("unit") * F.col("weight") <= F.col("most"),
                         F.struct("turn", "unit"))).over(everything)
    return (below.withColumn("first", first)
            .select("source", "source_size", "drift",
                    F.coalesce(F.least("most", F.col("first.unit") * F.col("weight")), "most").alias("target")))


def schedule(docs: DataFrame, schedules: Sequence[tuple[float, float]] = SCHEDULES, share: float = 1.5,
             cap: float = 2.0, id_col: str = "doc_id", text_col: str = "text",
             source_col: str = "source", with_rows: bool = False) -> DataFrame:
    """How often and when the mix takes each document.

    Returns one row per document: ``doc_id``, ``size`` (its words),
    ``source_size`` and ``target`` (of its source), ``taken`` (words of all
    copies) and ``positions`` (for each copy a number from 0 to 1, when training
    reaches it; up to ``cap`` copies); with ``with_rows`` also ``doc``, the whole
    input row.

    A NULL text has no words, and a document without words takes up no room. A
    NULL source is a source of its own. The order depends on ids only, so
    reruns agree; repeated ids are told apart by size. An empty table gives an
    empty result.
    """
    shared_dir(docs.sparkSession)
    doc = [F.struct("*").alias("doc")] if with_rows else []
    sized = docs.select(F.col(id_col).alias("doc_id"), F.col(source_col).alias("source"),
                        F.coalesce(F.regexp_count(F.col(text_col), F.lit(WORD)), F.lit(0)).cast("bigint").alias("size"),
                        F.xxhash64(F.col(id_col)).alias("shuffled"), *doc)
    slim = sized.drop("doc").checkpoint()
    buckets = math.ceil(math.sqrt(slim.count()))
    # A key that is never NULL, so that the sums below and the join share one shuffle.
    cell = [F.coalesce(F.concat(F.lit("="), "source"), F.lit("")).alias("key"),
            F.expr(f"shiftrightunsigned(shuffled, 33) * {buckets} div 2147483648").alias("bucket")]
    cells = slim.select("source", "size", *cell).groupBy("source", "key", "bucket").agg(F.sum("size").alias("size"))
    cells = cells.checkpoint()
    targets = source_targets(cells.groupBy("source").agg(F.sum("size").alias("source_size")), schedules, share, cap)
    before = Window.partitionBy("key").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (cells.select("key", "bucket", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("offset"))
               .join(targets.select(F.coalesce(F.concat(F.lit("="), "source"), F.lit("")).alias("key"),
                                    "source_size", "target", "drift"), "key"))
    within = (Window.partitionBy("key", "bucket").orderBy("shuffled", "doc_id", "size")
              .rowsBetween(Window.unboundedPreceding, -1))
    placed = ((sized if with_rows else slim).select("*", *cell)
              .withColumn("inner", F.coalesce(F.sum("size").over(within), F.lit(0)))
              .join(offsets, ["key", "bucket"])
              .withColumn("middle", F.col("offset") + F.col("inner") + F.col("size") / 2)
              .withColumn("laps", F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size")))
                          .otherwise(F.lit(0))))
    # Whole laps take every document once; the last, partial lap those whose middle it reaches.
    rest = F.floor(F.col("target") - F.col("laps") * F.col("source_size"))
    copies = (F.col("laps") + (F.col("middle") < rest).cast("bigint")).cast("int")
    slope = 1 - F.col("drift")

    def position(copy):
        met = F.least(F.lit(1.0), (copy * F.col("source_size") + F.col("middle")) / F.col("target"))
        return 2 * met / (slope + F.sqrt(slope * slope + 4 * F.col("drift") * met))

    return (placed.withColumn("copies", copies)
            .select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"),
                    F.when(F.col("copies") > 0, F.transform(F.sequence(F.lit(0), F.col("copies") - 1), position))
                    .otherwise(F.array().cast("array<double>")).alias("positions"), *(["doc"] if with_rows else [])))


def mix(docs: DataFrame, **options) -> DataFrame:
    """The mixed documents in training order: a row for every copy taken.

    Columns are returned as they came; ``options`` are those of :func:`schedule`.
    """
    return (schedule(docs, with_rows=True, **options)
            .select("doc_id", "doc", F.explode("positions").alias("position"))
            .orderBy("position", "doc_id").select("doc.*"))
