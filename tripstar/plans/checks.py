"""Data-quality checks that reconcile each warehouse layer with the one below.

Each check returns a small DataFrame of measures; the pass condition is stated
in its docstring and evaluated by :func:`build_check_report`.

At scale the fact is the only large input, so the fact-side measures of all
checks come from one scan (:func:`fact_profile`): the dimension keys are
reduced to (key, copies) tables, checked for size and broadcast, and one
aggregation counts rows, distances, orphans per role and the rows the four
dimension lookups would produce. The trip-key uniqueness check runs on its own.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripstar.functions import round2
from tripstar.operators import count_rows, fits_broadcast, key_counts, lookup

# Each orphan role: (role name, fact key column, dimension, dimension key).
ROLES = (
    ("pickup_zone", "pickup_zone_key", "zone", "zone_key"),
    ("dropoff_zone", "dropoff_zone_key", "zone", "zone_key"),
    ("pickup_date", "pickup_date_key", "date", "date_key"),
    ("dropoff_date", "dropoff_date_key", "date", "date_key"),
)

# Sums may differ by float rounding only; compared after rounding to cents.
SUM_TOLERANCE = 0.01


def check_zone_keys(dim_zone: DataFrame) -> DataFrame:
    """Rows and distinct non-NULL zone keys of ``dim_zone``; passes when equal."""
    return dim_zone.agg(F.count(F.lit(1)).alias("zone_rows"),
                        F.count_distinct("zone_key").alias("distinct_zone_keys"))


def check_date_keys(dim_date: DataFrame) -> DataFrame:
    """Rows, distinct date keys, first and last day of ``dim_date``; passes when
    rows equal distinct keys."""
    return dim_date.agg(F.count(F.lit(1)).alias("date_rows"),
                        F.count_distinct("date_key").alias("distinct_date_keys"),
                        F.min("date_day").alias("first_date"),
                        F.max("date_day").alias("last_date"))


def check_trip_keys(fact: DataFrame) -> DataFrame:
    """Fact rows and distinct non-NULL trip keys; passes when equal.

    Keys are counted exactly as bits of bitmaps, one bitmap per range of keys.
    The keys of a build are dense, so each task sends a few bitmaps to the
    shuffle instead of its keys.
    """
    ranges = fact.groupBy(F.bitmap_bucket_number("trip_key").alias("_range")).agg(
        F.count(F.lit(1)).alias("_rows"),
        F.bitmap_count(F.bitmap_construct_agg(F.bitmap_bit_position("trip_key"))).alias("_keys"))
    return ranges.agg(
        F.coalesce(F.sum("_rows"), F.lit(0)).alias("fact_rows"),
        F.coalesce(F.sum(F.when(F.col("_range").isNotNull(), F.col("_keys"))), F.lit(0)).alias("distinct_trip_keys"))


def check_raw_vs_fact(trips: DataFrame, fact: DataFrame) -> DataFrame:
    """Raw rows and fact rows; passes when equal (nothing dropped or added)."""
    return count_rows(trips, "raw_rows").crossJoin(count_rows(fact, "fact_rows"))


def _orphans(fact: DataFrame, fact_key: str, dim: DataFrame, dim_key: str,
             name: str) -> DataFrame:
    keys = dim.select(F.col(dim_key).alias("_k"))
    missing = lookup(fact.select(fact_key), keys, F.col(fact_key) == F.col("_k"),
                     "left_anti", small=fits_broadcast(dim))
    return count_rows(missing, name)


def check_pickup_zone_orphans(fact: DataFrame, dim_zone: DataFrame) -> DataFrame:
    """Fact rows whose pickup zone key is NULL or unlisted; passes at 0."""
    return _orphans(fact, "pickup_zone_key", dim_zone, "zone_key", "missing_pickup_zone")


def check_dropoff_zone_orphans(fact: DataFrame, dim_zone: DataFrame) -> DataFrame:
    """Fact rows whose dropoff zone key is NULL or unlisted; passes at 0."""
    return _orphans(fact, "dropoff_zone_key", dim_zone, "zone_key", "missing_dropoff_zone")


def check_pickup_date_orphans(fact: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Fact rows whose pickup date key is NULL or not in the calendar; passes at 0."""
    return _orphans(fact, "pickup_date_key", dim_date, "date_key", "missing_pickup_date")


def check_dropoff_date_orphans(fact: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Fact rows whose dropoff date key is NULL or not in the calendar; passes at 0.

    Only NULL dropoff times produce these; they are reported, not corrected.
    """
    return _orphans(fact, "dropoff_date_key", dim_date, "date_key", "missing_dropoff_date")


def fact_profile(fact: DataFrame, dim_zone: DataFrame, dim_date: DataFrame) -> DataFrame:
    """One row of fact-side measures from a single scan of the fact.

    Columns: ``fact_rows``, ``distance_count``, ``distance_sum``,
    ``rows_after_joins`` (rows of the four left lookups: the product of each
    role's matching dimension rows, at least one), and per role
    ``<role>_orphans`` and ``<role>_null_keys``.
    """
    copies = {"zone": key_counts(dim_zone, "zone_key", "_k", "_copies"),
              "date": key_counts(dim_date, "date_key", "_k", "_copies")}
    small = {"zone": fits_broadcast(dim_zone), "date": fits_broadcast(dim_date)}
    out = fact.select(*sorted({c for _, c, _, _ in ROLES}), "trip_distance")
    for role, fact_key, dim, _ in ROLES:
        d = copies[dim].select(F.col("_k").alias(f"_{role}_k"),
                               F.col("_copies").alias(f"_{role}_copies"))
        out = lookup(out, d, out[fact_key] == d[f"_{role}_k"], "left", small=small[dim])
    fanout: Column = F.lit(1).cast("bigint")
    aggs = [F.count(F.lit(1)).alias("fact_rows"),
            F.count("trip_distance").alias("distance_count"),
            F.sum("trip_distance").alias("distance_sum")]
    for role, fact_key, _, _ in ROLES:
        c = F.col(f"_{role}_copies")
        fanout = fanout * F.coalesce(c, F.lit(1))
        aggs.append(F.count_if(c.isNull()).alias(f"{role}_orphans"))
        aggs.append(F.count_if(F.col(fact_key).isNull()).alias(f"{role}_null_keys"))
    aggs.append(F.sum(fanout).cast("bigint").alias("rows_after_joins"))
    return out.agg(*aggs)


def orphan_breakdown(fact: DataFrame, dim_zone: DataFrame, dim_date: DataFrame) -> DataFrame:
    """All four orphan checks in one pass, split into NULL-key and unknown-key orphans.

    One row per role ('pickup_zone', 'dropoff_zone', 'pickup_date',
    'dropoff_date'), zeros when clean.
    """
    prof = fact_profile(fact, dim_zone, dim_date)
    rows = F.array(*[
        F.struct(F.lit(role).alias("role"),
                 F.col(f"{role}_orphans").alias("orphan_rows"),
                 F.col(f"{role}_null_keys").alias("null_key_rows"),
                 (F.col(f"{role}_orphans") - F.col(f"{role}_null_keys")).alias("unknown_key_rows"))
        for role, _, _, _ in ROLES])
    return prof.select(F.explode(rows).alias("_r")).select("_r.*")


def check_join_fanout(fact: DataFrame, dim_zone: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Fact rows and rows after looking up both zones and both dates; passes when equal.

    The looked-up row count is computed from key multiplicities, so a zone
    listed twice shows up without the multiplied rows being built.
    """
    return fact_profile(fact, dim_zone, dim_date).select("fact_rows", "rows_after_joins")


def check_aggregate_grain(summary: DataFrame) -> DataFrame:
    """Number of (day, zone) pairs held by more than one summary row; passes at 0."""
    dup = (summary.groupBy("pickup_date_key", "pickup_zone_key")
           .agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1))
    return count_rows(dup, "duplicate_groups")


def _fact_totals(fact: DataFrame) -> DataFrame:
    return fact.agg(F.count(F.lit(1)).alias("fact_trip_count"),
                    F.count("trip_distance").alias("fact_distance_count"),
                    round2(F.sum("trip_distance")).alias("fact_distance_sum"))


def _summary_totals(summary: DataFrame) -> DataFrame:
    return summary.agg(F.sum("trip_count").cast("bigint").alias("aggregate_trip_count"),
                       F.sum("distance_count").cast("bigint").alias("aggregate_distance_count"),
                       round2(F.sum("distance_sum")).alias("aggregate_distance_sum"))


def check_aggregate_totals(fact: DataFrame, summary: DataFrame) -> DataFrame:
    """Trip count, distance count and rounded distance sum from fact and summary.

    Passes when each pair is equal (sums within rounding).
    """
    return _fact_totals(fact).crossJoin(_summary_totals(summary)).select(
        "fact_trip_count", "aggregate_trip_count", "fact_distance_count",
        "aggregate_distance_count", "fact_distance_sum", "aggregate_distance_sum")


def profile_distance_nulls(fact: DataFrame) -> DataFrame:
    """Fact rows in total, with a distance, with a NULL distance and with zero distance."""
    return fact.agg(
        F.count(F.lit(1)).alias("fact_rows"),
        F.count("trip_distance").alias("rows_with_distance"),
        F.count_if(F.col("trip_distance").isNull()).alias("rows_with_null_distance"),
        F.count_if(F.col("trip_distance") == 0).alias("rows_with_zero_distance"),
    )


def _borough_month_side(measures: DataFrame, dim_zone: DataFrame, dim_date: DataFrame,
                        prefix: str) -> DataFrame:
    dates = dim_date.select(F.col("date_key").alias("_dk"), "year", "month")
    zones = dim_zone.select(F.col("zone_key").alias("_zk"),
                            F.col("Borough").alias("pickup_borough"))
    j = lookup(measures, dates, measures["pickup_date_key"] == dates["_dk"], "left",
               small=fits_broadcast(dim_date))
    j = lookup(j, zones, j["pickup_zone_key"] == zones["_zk"], "left",
               small=fits_broadcast(dim_zone))
    return j.groupBy("year", "month", "pickup_borough").agg(
        F.sum("trip_count").cast("bigint").alias(f"{prefix}_trip_count"),
        F.sum("distance_count").cast("bigint").alias(f"{prefix}_distance_count"),
        F.sum("distance_sum").alias(f"{prefix}_distance_sum"))


def reconcile_borough_month(fact: DataFrame, summary: DataFrame, dim_zone: DataFrame,
                            dim_date: DataFrame) -> DataFrame:
    """Trips, distance counts and sums per year, month and pickup borough, summary
    beside fact.

    Both sides keep unmatched rows with NULL attributes and group on raw labels.
    Groups are paired null-safely on all three keys with a full outer join; an
    unpaired group has NULL measures on the missing side. The fact side is
    first reduced to per-(day, zone) partial sums, so the lookups never touch
    individual trips. They are worked out here rather than by the summary's own
    build, whose faults would otherwise be on both sides and stay unseen.
    """
    fact_partial = fact.groupBy("pickup_date_key", "pickup_zone_key").agg(
        F.count(F.lit(1)).alias("trip_count"),
        F.count_if(F.col("trip_distance").isNotNull()).alias("distance_count"),
        F.sum("trip_distance").alias("distance_sum"))
    a = _borough_month_side(summary, dim_zone, dim_date, "aggregate").alias("a")
    f = _borough_month_side(fact_partial, dim_zone, dim_date, "fact").alias("f")
    keys = ("year", "month", "pickup_borough")
    cond = None
    for k in keys:
        term = F.col(f"a.{k}").eqNullSafe(F.col(f"f.{k}"))
        cond = term if cond is None else cond & term
    joined = a.join(f, cond, "full")
    return joined.select(
        *[F.coalesce(F.col(f"a.{k}"), F.col(f"f.{k}")).alias(k) for k in keys],
        "aggregate_trip_count", "fact_trip_count",
        "aggregate_distance_count", "fact_distance_count",
        round2("aggregate_distance_sum").alias("aggregate_distance_sum"),
        round2("fact_distance_sum").alias("fact_distance_sum"),
    ).orderBy(F.asc_nulls_last("year"), F.asc_nulls_last("month"),
              F.asc_nulls_last("pickup_borough"))


REPORT_SCHEMA = T.StructType([
    T.StructField("check_name", T.StringType(), False),
    T.StructField("passed", T.BooleanType(), False),
    T.StructField("null_key_only", T.BooleanType(), False),
])


def sums_close(a, b) -> bool:
    """Two sums agree to the cent (NULL only equals NULL)."""
    if a is None or b is None:
        return a is None and b is None
    return abs(round(a, 2) - round(b, 2)) <= SUM_TOLERANCE + 1e-9


def fact_measures(fact: DataFrame, dim_zone: DataFrame, dim_date: DataFrame) -> dict:
    """What the build checks need of the fact, or of one month of it, as plain values.

    One scan for everything but the trip keys (:func:`fact_profile`). Months
    have key ranges of their own, so the measures of a whole fact are the sums
    of its months' (:func:`add_measures`).
    """
    return {"distinct_trip_keys": check_trip_keys(fact).first()["distinct_trip_keys"],
            **fact_profile(fact, dim_zone, dim_date).first().asDict()}


def add_measures(parts: Iterable[dict]) -> dict:
    """Sum the measures of several months; a NULL sum counts only if all are NULL."""
    total: dict = {}
    for part in parts:
        for name, value in part.items():
            if value is not None or name not in total:
                total[name] = value if total.get(name) is None else total[name] + value
    return total


def table_measures(dim_zone: DataFrame, dim_date: DataFrame, summary: DataFrame) -> dict:
    """What the build checks need of the dimensions and the summary, as plain values.

    Both dimensions are counted in one job; the summary is grouped by its grain
    once for both the duplicate-grain count and the totals.
    """
    keys = (dim_zone.select(F.lit("zone").alias("_dim"), F.col("zone_key").alias("_key"))
            .unionByName(dim_date.select(F.lit("date").alias("_dim"), F.col("date_key").alias("_key"))))
    dims = {r["_dim"]: r for r in keys.groupBy("_dim").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("_key").alias("keys")).collect()}
    per_grain = summary.groupBy("pickup_date_key", "pickup_zone_key").agg(
        F.count(F.lit(1)).alias("_rows"), F.sum("trip_count").alias("_trips"),
        F.sum("distance_count").alias("_dist_n"), F.sum("distance_sum").alias("_dist"))
    totals = per_grain.agg(
        F.coalesce(F.sum("_rows"), F.lit(0)).alias("summary_rows"),
        F.count_if(F.col("_rows") > 1).alias("duplicate_groups"),
        F.coalesce(F.sum("_trips"), F.lit(0)).cast("bigint").alias("aggregate_trip_count"),
        F.coalesce(F.sum("_dist_n"), F.lit(0)).cast("bigint").alias("aggregate_distance_count"),
        F.sum("_dist").alias("aggregate_distance_sum")).first()
    return {"zone_rows": dims["zone"]["rows"] if "zone" in dims else 0,
            "distinct_zone_keys": dims["zone"]["keys"] if "zone" in dims else 0,
            "date_rows": dims["date"]["rows"] if "date" in dims else 0,
            "distinct_date_keys": dims["date"]["keys"] if "date" in dims else 0,
            **totals.asDict()}


def check_measures(raw_rows: int, dim_zone: DataFrame, dim_date: DataFrame,
                   fact: DataFrame, summary: DataFrame) -> dict:
    """Every measure the build checks need, as plain values; only one-row results reach the driver."""
    return {"raw_rows": raw_rows, **table_measures(dim_zone, dim_date, summary),
            **fact_measures(fact, dim_zone, dim_date)}


def report_rows(m: dict) -> list[tuple[str, bool, bool]]:
    """(check_name, passed, null_key_only) for each build check, from its measures."""
    rows = [
        ("zone_keys", m["zone_rows"] == m["distinct_zone_keys"], False),
        ("date_keys", m["date_rows"] == m["distinct_date_keys"], False),
        ("trip_keys", m["fact_rows"] == m["distinct_trip_keys"], False),
        ("raw_vs_fact", m["raw_rows"] == m["fact_rows"], False),
    ]
    for role, _, _, _ in ROLES:
        orphans, nulls = m[f"{role}_orphans"], m[f"{role}_null_keys"]
        rows.append((f"{role}_orphans", orphans == 0, orphans > 0 and orphans == nulls))
    rows += [
        ("join_fanout", m["fact_rows"] == m["rows_after_joins"], False),
        ("aggregate_grain", m["duplicate_groups"] == 0, False),
        ("aggregate_totals",
         m["fact_rows"] == m["aggregate_trip_count"]
         and m["distance_count"] == m["aggregate_distance_count"]
         and sums_close(m["distance_sum"], m["aggregate_distance_sum"]), False),
    ]
    return rows


def build_check_report(raw_rows: int, dim_zone: DataFrame, dim_date: DataFrame,
                       fact: DataFrame, summary: DataFrame) -> DataFrame:
    """One pass/fail row per build check, in the order a rebuild runs them.

    ``raw_rows`` is the raw trip count the fact must equal. ``null_key_only``
    marks a failed orphan check whose orphans all have NULL keys: a strict
    rebuild accepts those.
    """
    m = check_measures(raw_rows, dim_zone, dim_date, fact, summary)
    return fact.sparkSession.createDataFrame(report_rows(m), REPORT_SCHEMA)


CONTROL_TOTALS_SCHEMA = T.StructType([
    T.StructField("raw_rows", T.LongType(), False),
    T.StructField("fact_rows", T.LongType(), False),
    T.StructField("zone_rows", T.LongType(), False),
    T.StructField("distinct_zone_keys", T.LongType(), False),
    T.StructField("date_rows", T.LongType(), False),
    T.StructField("summary_rows", T.LongType(), False),
    T.StructField("duplicate_summary_grains", T.LongType(), False),
    T.StructField("aggregate_trip_count", T.LongType(), False),
    T.StructField("aggregate_distance_sum", T.DoubleType(), True),
    T.StructField("unmatched_pickup_zone", T.LongType(), False),
    T.StructField("unmatched_dropoff_zone", T.LongType(), False),
    T.StructField("unmatched_pickup_date", T.LongType(), False),
    T.StructField("unmatched_dropoff_date", T.LongType(), False),
    T.StructField("rows_after_joins", T.LongType(), False),
])


def control_figures(m: dict) -> tuple:
    """The values of a run report, in the order of its columns, from the measures of a build."""
    dist = m["aggregate_distance_sum"]
    return (m["raw_rows"], m["fact_rows"], m["zone_rows"], m["distinct_zone_keys"],
            m["date_rows"], m["summary_rows"], m["duplicate_groups"],
            m["aggregate_trip_count"], None if dist is None else round(dist, 2),
            m["pickup_zone_orphans"], m["dropoff_zone_orphans"],
            m["pickup_date_orphans"], m["dropoff_date_orphans"], m["rows_after_joins"])


def control_totals(raw_rows: int, dim_zone: DataFrame, dim_date: DataFrame,
                   fact: DataFrame, summary: DataFrame) -> DataFrame:
    """The run report of one build: its control totals in one row.

    Raw and fact rows, zone rows and distinct keys, calendar days, summary
    rows and duplicate summary grains, the summary's summed trips and
    distance (rounded to cents), fact rows without a pickup or dropoff zone
    or date, and the rows after looking up all four roles. These are the
    figures to record with every build and to compare between builds.
    """
    m = check_measures(raw_rows, dim_zone, dim_date, fact, summary)
    return fact.sparkSession.createDataFrame([control_figures(m)], CONTROL_TOTALS_SCHEMA)
