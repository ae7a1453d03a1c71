"""The star schema: zone and date dimensions, the trip fact and the day-by-zone summary.

The fact keeps one row per raw trip; nothing is cleaned, filtered or
deduplicated, so every quality problem stays visible to the checks. The
summary keeps sums and counts (not means) so coarser means can be recombined
exactly.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripstar.functions import date_key, strict_int, weekday_name
from tripstar.operators import dense_keys, fits_broadcast, lookup, record_rows
from tripstar.sources import (
    ROW_INDEX,
    SOURCE_FILE,
    SOURCE_PATH,
    TRIP_MODEL_COLUMNS,
    match_columns,
    model_trips,
)

SUMMARY_KEYS = ("pickup_date_key", "pickup_zone_key")
SUMMARY_COLUMNS = SUMMARY_KEYS + ("trip_count", "distance_sum", "distance_count")

DIM_DATE_SCHEMA = T.StructType([
    T.StructField("date_key", T.IntegerType()),
    T.StructField("date_day", T.DateType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("month", T.IntegerType()),
    T.StructField("day", T.IntegerType()),
    T.StructField("weekday", T.StringType()),
])


def build_dim_zone(zones: DataFrame) -> DataFrame:
    """One row per zone-list row, repeats kept; the key cast strictly to int.

    Labels are copied unchanged: no trimming, case change, Unicode
    normalisation or NULL replacement, and no row for unknown zones.
    """
    return zones.select(
        strict_int("LocationID", "LocationID").alias("zone_key"),
        F.col("Borough"), F.col("Zone"), F.col("service_zone"),
    )


def trip_date_bounds(trips: DataFrame) -> tuple[date | None, date | None]:
    """Smallest and largest calendar date over all pickup and dropoff times.

    One scan of the two time columns; ``least``/``greatest`` skip NULLs, so
    a trip with one time still counts. Returns (None, None) without times.
    """
    row = trips.agg(
        F.min(F.least(F.to_date("tpep_pickup_datetime"),
                      F.to_date("tpep_dropoff_datetime"))).alias("lo"),
        F.max(F.greatest(F.to_date("tpep_pickup_datetime"),
                         F.to_date("tpep_dropoff_datetime"))).alias("hi"),
    ).first()
    return row["lo"], row["hi"]


def calendar(spark: SparkSession, first: date | None, last: date | None) -> DataFrame:
    """Every day from ``first`` to ``last``, both included, as ``dim_date`` rows.

    Generated from ``spark.range`` so its size (days in the span) is known
    before any join uses it; empty when either bound is missing.
    """
    if first is None or last is None:
        return record_rows(spark.createDataFrame([], DIM_DATE_SCHEMA), 0)
    n_days = (last - first).days + 1
    parts = max(1, min(64, n_days // 50_000))
    days = spark.range(0, n_days, 1, parts).select(
        F.date_add(F.lit(first), F.col("id").cast("int")).alias("date_day"))
    return record_rows(days.select(
        date_key("date_day").alias("date_key"),
        F.col("date_day"),
        F.year("date_day").alias("year"),
        F.month("date_day").alias("month"),
        F.dayofmonth("date_day").alias("day"),
        weekday_name("date_day").alias("weekday"),
    ), n_days)


def build_dim_date(trips: DataFrame) -> DataFrame:
    """Gap-free calendar from the earliest to the latest trip date.

    Stray dates stretch the range, as they do in the data; days without trips
    are included.
    """
    first, last = trip_date_bounds(trips)
    return calendar(trips.sparkSession, first, last)


def build_fact_trip(trips: DataFrame, key_base: int = 0, keyed: bool = True) -> DataFrame:
    """One fact row per raw trip row, with a surrogate key and date keys.

    ``trips`` is a raw trip frame; when it carries file positions
    (``source_path``, ``row_index`` from :func:`tripstar.sources.read_trips`)
    the ``trip_key`` is dense, ``key_base`` + 1..N in file order, else it is
    ``key_base`` + a unique id. Identical raw rows get different keys. A
    ``source_month`` tag on the input is carried over. No dimension is read.

    With ``keyed=False`` the key is left out: jobs that only aggregate the
    fact then skip the per-file numbering pass.
    """
    typed = model_trips(trips)
    if not keyed:
        keyed_trips = typed
    elif SOURCE_PATH in typed.columns and ROW_INDEX in typed.columns:
        keyed_trips = dense_keys(typed, "trip_key", SOURCE_PATH, ROW_INDEX, key_base)
    else:
        keyed_trips = typed.withColumn(
            "trip_key",
            (F.lit(key_base) + F.monotonically_increasing_id() + 1).cast("bigint"))
    cols = [
        F.col("PULocationID").alias("pickup_zone_key"),
        F.col("DOLocationID").alias("dropoff_zone_key"),
        date_key("tpep_pickup_datetime").alias("pickup_date_key"),
        date_key("tpep_dropoff_datetime").alias("dropoff_date_key"),
        "passenger_count", "trip_distance", "fare_amount", "total_amount",
        "tpep_pickup_datetime", "tpep_dropoff_datetime",
    ]
    if keyed:
        cols.insert(0, F.col("trip_key"))
    if "source_month" in typed.columns:
        cols.append("source_month")
    return keyed_trips.select(*cols)


def build_day_zone_aggregate(fact: DataFrame) -> DataFrame:
    """Trips, distance sum and distance count per pickup day and pickup zone.

    NULL is a value of each key. A group with no distance has sum NULL and
    count 0. Partial aggregation before the shuffle collapses hot zones.
    """
    return fact.groupBy(*SUMMARY_KEYS).agg(
        F.count(F.lit(1)).alias("trip_count"),
        F.sum("trip_distance").alias("distance_sum"),
        F.count("trip_distance").alias("distance_count"),
    )


def merge_summaries(*summaries: DataFrame) -> DataFrame:
    """Combine day-by-zone summaries (or partial sums) into one.

    Counts add up; a sum stays NULL only if no side has one. Equal to building
    the summary over all underlying trips at once.
    """
    stacked = summaries[0].select(*SUMMARY_COLUMNS)
    for s in summaries[1:]:
        stacked = stacked.unionByName(s.select(*SUMMARY_COLUMNS))
    return stacked.groupBy(*SUMMARY_KEYS).agg(
        F.sum("trip_count").cast("bigint").alias("trip_count"),
        F.sum("distance_sum").alias("distance_sum"),
        F.sum("distance_count").cast("bigint").alias("distance_count"),
    )


def _role_zone(dim_zone: DataFrame, role: str) -> DataFrame:
    return dim_zone.select(
        F.col("zone_key").alias(f"_{role}_zone_key"),
        F.col("Borough").alias(f"{role}_borough"),
        F.col("Zone").alias(f"{role}_zone"),
    )


def _role_date(dim_date: DataFrame, role: str) -> DataFrame:
    return dim_date.select(
        F.col("date_key").alias(f"_{role}_date_key"),
        F.col("date_day").alias(f"{role}_date"),
        F.col("weekday").alias(f"{role}_weekday"),
    )


def trip_star_view(fact: DataFrame, dim_zone: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Each fact row with zone labels and dates for both roles.

    Four left lookups; each dimension is broadcast after its size check. A key
    listed twice in a dimension multiplies the row, an unmatched or NULL key
    keeps it once with NULL attributes.
    """
    zones_small, dates_small = fits_broadcast(dim_zone), fits_broadcast(dim_date)
    out = fact
    for role in ("pickup", "dropoff"):
        z = _role_zone(dim_zone, role)
        out = lookup(out, z, out[f"{role}_zone_key"] == z[f"_{role}_zone_key"], small=zones_small)
        d = _role_date(dim_date, role)
        out = lookup(out, d, out[f"{role}_date_key"] == d[f"_{role}_date_key"], small=dates_small)
    return out.select(
        "pickup_zone_key", "dropoff_zone_key", "passenger_count", "trip_distance",
        "fare_amount", "total_amount", "tpep_pickup_datetime", "tpep_dropoff_datetime",
        "pickup_borough", "pickup_zone", "dropoff_borough", "dropoff_zone",
        "pickup_date", "pickup_weekday", "dropoff_date", "dropoff_weekday",
    )


def stable_trip_keys(trips: DataFrame) -> DataFrame:
    """Raw trips with ``source_file`` and a ``trip_key`` fixed by file and position.

    ``trips`` must carry positions (``read_trips(..., with_position=True)``).
    The key is ``<file path>#<row index>``: it does not change on rerun or when
    other files are added or removed, files of the same name in different
    folders get different keys, and so do identical rows.
    """
    typed = match_columns(trips, (("VendorID", "int"),) + TRIP_MODEL_COLUMNS,
                          keep=(SOURCE_FILE, SOURCE_PATH, ROW_INDEX))
    return typed.select(
        F.col(SOURCE_FILE).alias("source_file"),
        F.concat_ws("#", F.col(SOURCE_PATH), F.col(ROW_INDEX).cast("string")).alias("trip_key"),
        "VendorID", "tpep_pickup_datetime", "tpep_dropoff_datetime",
        "PULocationID", "DOLocationID", "passenger_count", "trip_distance",
        "fare_amount", "total_amount",
    )
