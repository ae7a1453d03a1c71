"""Profiling of the raw trip and zone files before any build.

These jobs read the raw files in place. Trips are grouped by pickup id before
any zone lookup, so the per-trip work is a single hash aggregation on an
integer key (partial aggregation absorbs hot zones); the lookups and label
grouping then run on a few hundred rows. Join fan-out is computed from key
multiplicities instead of materialising the multiplied rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripstar.functions import round2
from tripstar.operators import count_rows, fits_broadcast, key_counts, lookup, top_k


def raw_row_count(trips: DataFrame) -> DataFrame:
    """One row: ``trip_count``, every raw row counted, repeats and dirt included."""
    return count_rows(trips, "trip_count")


def preview_rows(df: DataFrame, n: int = 10) -> DataFrame:
    """Any ``n`` unchanged rows of a raw source, all columns as stored."""
    return df.limit(n)


def pickup_time_range(trips: DataFrame) -> DataFrame:
    """One row: earliest and latest non-NULL pickup time, stray values included."""
    return trips.agg(F.min("tpep_pickup_datetime").alias("first_pickup"),
                     F.max("tpep_pickup_datetime").alias("last_pickup"))


def distinct_pickup_locations(trips: DataFrame) -> DataFrame:
    """One row: exact number of distinct non-NULL pickup zone ids."""
    return trips.agg(F.count_distinct("PULocationID").alias("location_count"))


def pickup_counts(trips: DataFrame) -> DataFrame:
    """Trips per pickup id (NULL is a group): the input of every pickup ranking."""
    return trips.groupBy("PULocationID").agg(F.count(F.lit(1)).alias("trip_count"))


def top_pickup_locations(trips: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` pickup ids with the most raw trips, busiest first."""
    return top_k(pickup_counts(trips), k,
                 F.desc("trip_count"), F.asc_nulls_last("PULocationID"))


def top_pickup_locations_distance(trips: DataFrame, k: int = 10) -> DataFrame:
    """The busiest ``k`` pickup ids with trip count and rounded mean distance."""
    grouped = trips.groupBy("PULocationID").agg(
        F.count(F.lit(1)).alias("trip_count"),
        round2(F.avg("trip_distance")).alias("avg_distance"))
    return top_k(grouped, k, F.desc("trip_count"), F.asc_nulls_last("PULocationID"))


def _zone_labels(zones: DataFrame) -> DataFrame:
    return zones.select(F.col("LocationID").alias("_loc"), "Borough", "Zone")


def top_zones_left(trips: DataFrame, zones: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` busiest (pickup id, borough, zone) groups, unmatched ids kept.

    Each trip pairs with every zone row of its id (a zone listed twice doubles
    its trips); a trip with an unknown or NULL id stays once with NULL labels.
    """
    counts = pickup_counts(trips)
    labels = _zone_labels(zones)
    joined = lookup(counts, labels, counts["PULocationID"] == labels["_loc"], "left",
                    small=fits_broadcast(zones))
    grouped = joined.groupBy("PULocationID", "Borough", "Zone").agg(
        F.sum("trip_count").cast("bigint").alias("trip_count"))
    return top_k(grouped, k, F.desc("trip_count"), F.asc_nulls_last("PULocationID"),
                 F.asc_nulls_last("Borough"), F.asc_nulls_last("Zone"))


def top_zones_inner(trips: DataFrame, zones: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` busiest (borough, zone name) groups over trips whose id is listed.

    Different ids with the same borough and name merge; labels compare exactly
    as stored.
    """
    counts = pickup_counts(trips)
    labels = _zone_labels(zones)
    joined = lookup(counts, labels, counts["PULocationID"] == labels["_loc"], "inner",
                    small=fits_broadcast(zones))
    grouped = joined.groupBy("Borough", "Zone").agg(
        F.sum("trip_count").cast("bigint").alias("trip_count"))
    return top_k(grouped, k, F.desc("trip_count"),
                 F.asc_nulls_last("Borough"), F.asc_nulls_last("Zone"))


def raw_unmatched_zones(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """One row: trips whose pickup id is NULL or not in the zone list."""
    ids = zones.select(F.col("LocationID").alias("_loc"))
    missing = lookup(trips.select("PULocationID"), ids,
                     F.col("PULocationID") == F.col("_loc"), "left_anti",
                     small=fits_broadcast(zones))
    return count_rows(missing, "unmatched_count")


def raw_join_row_counts(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """One row: trips before and after a left lookup of the pickup zone.

    ``rows_after`` sums, per trip, the number of zone rows with its id (at
    least one), which equals the row count of the left join without building it.
    """
    mult = key_counts(zones, "LocationID", "_loc", "_copies")
    joined = lookup(trips.select("PULocationID"), mult,
                    F.col("PULocationID") == F.col("_loc"), "left",
                    small=fits_broadcast(zones))
    return joined.agg(
        F.count(F.lit(1)).alias("rows_before"),
        F.sum(F.coalesce(F.col("_copies"), F.lit(1))).cast("bigint").alias("rows_after"),
    )


def raw_profile(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Every one-row exploration figure from a single scan of the trips.

    Columns: ``trip_count``, ``first_pickup``, ``last_pickup``,
    ``location_count``, ``unmatched_count``, ``rows_before`` and
    ``rows_after``. The zone list is reduced to (id, copies), checked for size
    and broadcast, so unmatched ids and the left lookup's row count come from
    the same pass as the counts and the time range.
    """
    mult = key_counts(zones, "LocationID", "_loc", "_copies")
    joined = lookup(trips.select("PULocationID", "tpep_pickup_datetime"), mult,
                    F.col("PULocationID") == F.col("_loc"), "left",
                    small=fits_broadcast(zones))
    return joined.agg(
        F.count(F.lit(1)).alias("trip_count"),
        F.min("tpep_pickup_datetime").alias("first_pickup"),
        F.max("tpep_pickup_datetime").alias("last_pickup"),
        F.count_distinct("PULocationID").alias("location_count"),
        F.count_if(F.col("_copies").isNull()).alias("unmatched_count"),
        F.count(F.lit(1)).alias("rows_before"),
        F.sum(F.coalesce(F.col("_copies"), F.lit(1))).cast("bigint").alias("rows_after"),
    )


_REPORT_SCHEMA = T.StructType([
    T.StructField("section", T.StringType(), False),
    T.StructField("item", T.StringType(), True),
    T.StructField("value", T.StringType(), True),
])


def explore_raw_sources(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """The whole exploration run as one long report: (section, item, value).

    Sections: row counts, pickup time range, distinct pickup ids, the busiest ids
    with mean distance, both rankings of zones (unlisted ids kept, and listed
    ones only), unmatched ids, join fan-out, ten rows of either source as JSON,
    and their schemas, stacked as text so one table holds the run. Every one-row
    figure comes from one scan (:func:`raw_profile`).
    """
    spark = trips.sparkSession
    p = raw_profile(trips, zones).first()

    def text(v) -> str | None:
        return None if v is None else str(v)

    lines = [
        ("trip_rows", "trip_count", text(p["trip_count"])),
        ("zone_rows", "zone_count", text(zones.count())),
        ("pickup_time_range", "first_pickup", text(p["first_pickup"])),
        ("pickup_time_range", "last_pickup", text(p["last_pickup"])),
        ("distinct_pickup_locations", "location_count", text(p["location_count"])),
        ("unmatched_pickup_ids", "unmatched_count", text(p["unmatched_count"])),
        ("join_row_counts", "rows_before", text(p["rows_before"])),
        ("join_row_counts", "rows_after", text(p["rows_after"])),
    ]
    lines += [(f"schema_{name}", f.name, f.dataType.simpleString())
              for name, df in (("trips", trips), ("zones", zones))
              for f in df.schema.fields]
    tables = {
        "top_pickup_locations": (top_pickup_locations_distance(trips), "PULocationID"),
        "top_zones_left": (top_zones_left(trips, zones), "PULocationID"),
        "top_zones_inner": (top_zones_inner(trips, zones), "Zone"),
        "preview_trips": (preview_rows(trips), None),
        "preview_zones": (preview_rows(zones), None),
    }
    report = spark.createDataFrame(lines, _REPORT_SCHEMA)
    for section, (df, item) in tables.items():
        report = report.unionByName(df.select(
            F.lit(section).alias("section"),
            (F.col(item) if item else F.lit(None)).cast("string").alias("item"),
            F.to_json(F.struct("*"), {"ignoreNullFields": "false"}).alias("value")))
    return report


def trips_without_dropoff_time(trips: DataFrame) -> DataFrame:
    """Raw trips with a NULL dropoff time, all columns unchanged.

    These are the trips whose dropoff date key is NULL in the fact, and so the
    orphans the dropoff-date check reports and accepts.
    """
    return trips.where(F.col("tpep_dropoff_datetime").isNull())
