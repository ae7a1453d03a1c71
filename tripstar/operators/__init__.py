"""Reusable DataFrame operators: size-checked lookups, orphan and fan-out
counting, top-k, dense surrogate keys and multiset comparison.

Design rules kept throughout:

* A side is broadcast only after its row count was checked against a bound;
  beyond the bound the join is left to Spark's shuffle strategies (with
  adaptive execution splitting skewed partitions).
* Fan-out is counted from key multiplicities, never by materialising the
  multiplied rows.
* Nothing whole passes through the driver: only row counts and one-row
  aggregates are collected.
"""

from __future__ import annotations

import weakref

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Largest dimension we broadcast, in rows. The zone list has a few hundred rows
# and a calendar one row per day; a million rows of either is tens of MB.
BROADCAST_MAX_ROWS = 1_000_000

# Row counts known without counting (frames generated with a known size), and
# bounds already counted: both per frame object.
_known_rows: weakref.WeakKeyDictionary = weakref.WeakKeyDictionary()
_at_most: weakref.WeakKeyDictionary = weakref.WeakKeyDictionary()


def record_rows(df: DataFrame, rows: int) -> DataFrame:
    """Record that ``df`` has exactly ``rows`` rows (known from how it was built)."""
    _known_rows[df] = rows
    return df


def fits_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> bool:
    """True when ``df`` has at most ``max_rows`` rows.

    Uses a recorded row count when there is one; otherwise counts at most
    ``max_rows + 1`` rows once and remembers the answer for this frame.
    """
    if df in _known_rows:
        return _known_rows[df] <= max_rows
    seen = _at_most.setdefault(df, {})
    if max_rows not in seen:
        seen[max_rows] = df.limit(max_rows + 1).count() <= max_rows
    return seen[max_rows]


def lookup(fact: DataFrame, dim: DataFrame, on: Column, how: str = "left",
           small: bool | None = None) -> DataFrame:
    """Join a large frame to a dimension, broadcasting the dimension when it fits.

    ``small`` is the caller's size verdict for the dimension this frame was
    derived from (by projection, filter or grouping, which never add rows);
    without it the frame itself is checked.
    """
    if small is None:
        small = fits_broadcast(dim)
    return fact.join(F.broadcast(dim) if small else dim, on, how)


def key_counts(dim: DataFrame, key: str, name: str, count_col: str) -> DataFrame:
    """Distinct keys of ``dim`` with the number of rows carrying each key.

    NULL keys are dropped: a NULL never matches in an equi-join.
    """
    return (dim.where(F.col(key).isNotNull())
            .groupBy(F.col(key).alias(name))
            .agg(F.count(F.lit(1)).alias(count_col)))


def top_k(df: DataFrame, k: int, *order: Column) -> DataFrame:
    """The first ``k`` rows of ``df`` under ``order``; planned as a top-k, not a full sort."""
    return df.orderBy(*order).limit(k)


def count_rows(df: DataFrame, name: str) -> DataFrame:
    """One row with the row count of ``df`` under ``name``."""
    return df.agg(F.count(F.lit(1)).alias(name))


def dense_keys(df: DataFrame, key: str, file_col: str, index_col: str,
               key_base: int = 0) -> DataFrame:
    """Add ``key``: ``key_base`` + 1..N, dense over all rows, from file positions.

    Rows are numbered by (file, position in file). One metadata-only pass
    counts each file's rows; a running sum in path order, one row per file,
    gives the offsets, which are joined back to the scan. They are cached, so
    Spark knows their real size when it picks the join. No sort or
    single-partition window touches the rows themselves. The key depends only on
    the input files, so a rerun over the same files gives the same keys.
    """
    earlier = Window.orderBy("_file").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (df.groupBy(F.col(file_col).alias("_file")).agg(F.count(F.lit(1)).alias("_rows"))
               .select("_file", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_offset"))
               .cache())
    offsets.count()
    keyed = df.join(offsets, df[file_col] == offsets["_file"], "inner")
    return keyed.withColumn(
        key, (F.lit(key_base) + F.col("_offset") + F.col(index_col) + 1).cast("bigint")
    ).drop("_file", "_offset")


def multiset_difference_counts(a: DataFrame, b: DataFrame) -> dict[str, int]:
    """Rows of each side and rows missing from the other, as multisets, in one pass.

    Both sides are stacked with a side tag and grouped by every column (NULL
    equals NULL); identical rows collapse before the shuffle.
    """
    tagged = (a.withColumn("_side", F.lit(0))
              .unionByName(b.select(*a.columns).withColumn("_side", F.lit(1))))
    per_row = tagged.groupBy(*a.columns).agg(
        F.count_if(F.col("_side") == 0).alias("_a"),
        F.count_if(F.col("_side") == 1).alias("_b"))
    row = per_row.agg(
        F.coalesce(F.sum("_a"), F.lit(0)).alias("rows_a"),
        F.coalesce(F.sum("_b"), F.lit(0)).alias("rows_b"),
        F.coalesce(F.sum(F.greatest(F.col("_a") - F.col("_b"), F.lit(0))), F.lit(0)).alias("only_a"),
        F.coalesce(F.sum(F.greatest(F.col("_b") - F.col("_a"), F.lit(0))), F.lit(0)).alias("only_b"),
    ).first()
    return {k: int(row[k]) for k in ("rows_a", "rows_b", "only_a", "only_b")}
