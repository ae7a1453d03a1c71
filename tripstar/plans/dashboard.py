"""The datasets behind the trip dashboard.

The dashboard reads only the day-by-zone summary and the dimensions: one row
per summary row with readable labels (:func:`dashboard_base`), from which the
headline figures, the daily line, the borough bars and the top zones are small
aggregations. Only these final small results are meant to leave Spark.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripstar.functions import UNKNOWN_DASHBOARD_LABEL, ratio
from tripstar.operators import fits_broadcast, lookup, top_k


def dashboard_base(summary: DataFrame, dim_zone: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Summary rows with pickup date and borough and zone labels.

    One row per summary row and matching zone row (a zone listed twice gives
    two). A missing day gives a NULL date; a NULL or unmatched label becomes
    'Unknown' before any grouping, so it merges with a real 'Unknown'.
    """
    dates = dim_date.select(F.col("date_key").alias("_dk"), F.col("date_day").alias("pickup_date"))
    zones = dim_zone.select(F.col("zone_key").alias("_zk"), "Borough", "Zone")
    j = lookup(summary, dates, summary["pickup_date_key"] == dates["_dk"], "left",
               small=fits_broadcast(dim_date))
    j = lookup(j, zones, j["pickup_zone_key"] == zones["_zk"], "left",
               small=fits_broadcast(dim_zone))
    return j.select(
        "pickup_date",
        F.coalesce("Borough", F.lit(UNKNOWN_DASHBOARD_LABEL)).alias("borough"),
        F.coalesce("Zone", F.lit(UNKNOWN_DASHBOARD_LABEL)).alias("pickup_zone"),
        "trip_count", "distance_sum", "distance_count",
    )


def dashboard_kpis(base: DataFrame) -> DataFrame:
    """Total trips (0 when empty) and the distance-weighted mean distance, unrounded."""
    return base.agg(
        F.coalesce(F.sum("trip_count"), F.lit(0)).cast("bigint").alias("total_trips"),
        ratio(F.sum("distance_sum"), F.sum("distance_count")).alias("average_distance"),
    )


def trips_per_day(base: DataFrame) -> DataFrame:
    """Trips per pickup date, ascending; rows without a date are left out."""
    return (base.where(F.col("pickup_date").isNotNull())
            .groupBy("pickup_date")
            .agg(F.sum("trip_count").cast("bigint").alias("trip_count"))
            .orderBy("pickup_date"))


def trips_per_borough(base: DataFrame) -> DataFrame:
    """Trips per borough label, busiest first."""
    return (base.groupBy("borough")
            .agg(F.sum("trip_count").cast("bigint").alias("trip_count"))
            .orderBy(F.desc("trip_count"), F.asc("borough")))


def top_pickup_zones(base: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` busiest pickup zone labels over the whole period.

    Zones sharing a name merge across boroughs; names compare exactly as stored.
    """
    grouped = base.groupBy("pickup_zone").agg(
        F.sum("trip_count").cast("bigint").alias("trip_count"))
    return top_k(grouped, k, F.desc("trip_count"), F.asc("pickup_zone"))


def dashboard_datasets(base: DataFrame, k: int = 20) -> DataFrame:
    """All dashboard datasets stacked in one long table.

    Columns: ``dataset`` ('kpis', 'trips_per_day', 'trips_per_borough',
    'top_pickup_zones'), ``label`` (borough or zone), ``pickup_date``,
    ``trip_count`` and ``average_distance`` (only for 'kpis').
    """
    kpis = dashboard_kpis(base).select(
        F.lit("kpis").alias("dataset"), F.lit(None).cast("string").alias("label"),
        F.lit(None).cast("date").alias("pickup_date"),
        F.col("total_trips").alias("trip_count"), "average_distance")
    daily = trips_per_day(base).select(
        F.lit("trips_per_day").alias("dataset"), F.lit(None).cast("string").alias("label"),
        "pickup_date", "trip_count", F.lit(None).cast("double").alias("average_distance"))
    boroughs = trips_per_borough(base).select(
        F.lit("trips_per_borough").alias("dataset"), F.col("borough").alias("label"),
        F.lit(None).cast("date").alias("pickup_date"), "trip_count",
        F.lit(None).cast("double").alias("average_distance"))
    zones = top_pickup_zones(base, k).select(
        F.lit("top_pickup_zones").alias("dataset"), F.col("pickup_zone").alias("label"),
        F.lit(None).cast("date").alias("pickup_date"), "trip_count",
        F.lit(None).cast("double").alias("average_distance"))
    return kpis.unionByName(daily).unionByName(boroughs).unionByName(zones)
