"""Reports per month: trips and means per borough or zone.

Two families answer the same question from different layers and on purpose
give different totals on dirty data:

* ``pickup_borough_month`` / ``dropoff_borough_month`` read the fact and keep
  only trips whose zone and date exist in the dimensions (inner lookups);
* ``summary_borough_month`` / ``summary_zone_month`` read the day-by-zone
  summary and keep every trip (left lookups), labelling a missing borough or
  zone after grouping.

Fact-based reports first collapse the fact to one row per (zone key, date key)
with partial sums, then look up the dimensions on that small result, so the
per-trip work is one hash aggregation and nothing else.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripstar.functions import UNKNOWN_MONTH_LABEL, ratio, round2, weekday_name
from tripstar.operators import fits_broadcast, lookup, top_k


def _month_order(count_col: str, label_col: str) -> list[Column]:
    return [F.asc_nulls_last("year"), F.asc_nulls_last("month"),
            F.desc(count_col), F.asc_nulls_last(label_col)]


def _fact_role_month(fact: DataFrame, dim_zone: DataFrame, dim_date: DataFrame,
                     role: str, measure: str, label: str, mean_name: str) -> DataFrame:
    zone_key, date_key = f"{role}_zone_key", f"{role}_date_key"
    partial = (fact
               .where(F.col(zone_key).isNotNull() & F.col(date_key).isNotNull())
               .groupBy(zone_key, date_key)
               .agg(F.count(F.lit(1)).alias("_n"),
                    F.sum(measure).alias("_sum"),
                    F.count(measure).alias("_cnt")))
    zones = dim_zone.select(F.col("zone_key").alias("_zk"), F.col("Borough").alias(label))
    dates = dim_date.select(F.col("date_key").alias("_dk"), "year", "month")
    joined = lookup(partial, zones, partial[zone_key] == zones["_zk"], "inner",
                    small=fits_broadcast(dim_zone))
    joined = lookup(joined, dates, joined[date_key] == dates["_dk"], "inner",
                    small=fits_broadcast(dim_date))
    return (joined.groupBy(label, "year", "month")
            .agg(F.sum("_n").cast("bigint").alias("trip_count"),
                 round2(ratio(F.sum("_sum"), F.sum("_cnt"))).alias(mean_name))
            .orderBy(*_month_order("trip_count", label)))


def pickup_borough_month(fact: DataFrame, dim_zone: DataFrame,
                         dim_date: DataFrame) -> DataFrame:
    """Trips and mean distance per pickup borough, year and month, from the fact.

    Only trips whose pickup zone and pickup date exist in the dimensions count;
    a zone listed twice counts its trips twice. NULL borough is a group; the
    mean skips NULL distances and is rounded to two decimals.
    """
    return _fact_role_month(fact, dim_zone, dim_date, "pickup", "trip_distance",
                            "pickup_borough", "avg_distance")


def dropoff_borough_month(fact: DataFrame, dim_zone: DataFrame,
                          dim_date: DataFrame) -> DataFrame:
    """Trips and mean total amount per dropoff borough and dropoff month.

    Only trips whose dropoff zone and dropoff date exist count; refunds
    (negative totals) are included in the mean.
    """
    return _fact_role_month(fact, dim_zone, dim_date, "dropoff", "total_amount",
                            "dropoff_borough", "avg_total_amount")


def _summary_month(summary: DataFrame, dim_zone: DataFrame, dim_date: DataFrame,
                   label_src: str, label: str) -> DataFrame:
    dates = dim_date.select(F.col("date_key").alias("_dk"), "year", "month")
    zones = dim_zone.select(F.col("zone_key").alias("_zk"), F.col(label_src).alias("_label"))
    joined = lookup(summary, dates, summary["pickup_date_key"] == dates["_dk"], "left",
                    small=fits_broadcast(dim_date))
    joined = lookup(joined, zones, joined["pickup_zone_key"] == zones["_zk"], "left",
                    small=fits_broadcast(dim_zone))
    grouped = joined.groupBy("year", "month", "_label").agg(
        F.sum("trip_count").cast("bigint").alias("trip_count"),
        round2(ratio(F.sum("distance_sum"), F.sum("distance_count"))).alias("avg_distance"),
    )
    return grouped.select(
        "year", "month",
        F.coalesce(F.col("_label"), F.lit(UNKNOWN_MONTH_LABEL)).alias(label),
        "trip_count", "avg_distance",
    )


def summary_borough_month(summary: DataFrame, dim_zone: DataFrame,
                          dim_date: DataFrame) -> DataFrame:
    """Trips and mean distance per year, month and pickup borough, from the summary.

    Every summary row counts: an unmatched day gives NULL year and month, an
    unmatched zone a NULL borough. The mean is recombined from sums and counts
    (never a mean of means). A NULL borough is shown as 'Ukendt' after grouping,
    so a real 'Ukendt' borough stays a separate row.
    """
    return (_summary_month(summary, dim_zone, dim_date, "Borough", "pickup_borough")
            .orderBy(*_month_order("trip_count", "pickup_borough")))


def summary_zone_month(summary: DataFrame, dim_zone: DataFrame,
                       dim_date: DataFrame, k: int = 20) -> DataFrame:
    """The first ``k`` rows of trips and mean distance per year, month and zone name.

    Zones sharing a name merge, across boroughs too. Rows are ordered by year
    and month (missing last) and then by trips, so the earliest months fill
    the result: this is a month-ordered listing, not a top-k by trips.
    """
    grouped = _summary_month(summary, dim_zone, dim_date, "Zone", "pickup_zone")
    return top_k(grouped, k, *_month_order("trip_count", "pickup_zone"))


def trips_between_zones(fact: DataFrame, dim_zone: DataFrame) -> DataFrame:
    """Trips, mean distance and mean total amount from each pickup zone to each dropoff zone.

    One row per pair of zone keys in the fact, with both zones' labels as stored;
    NULL and unlisted keys have none. A zone listed twice with the same labels
    counts once; with different labels the pair has a row for each.
    """
    pairs = fact.groupBy("pickup_zone_key", "dropoff_zone_key").agg(
        F.count(F.lit(1)).alias("trip_count"), F.avg("trip_distance").alias("avg_distance"),
        F.avg("total_amount").alias("avg_total_amount"))
    small = fits_broadcast(dim_zone)
    for role in ("pickup", "dropoff"):
        labels = dim_zone.select(F.col("zone_key").alias(f"_{role}"), F.col("Borough").alias(f"{role}_borough"),
                                 F.col("Zone").alias(f"{role}_zone")).distinct()
        pairs = lookup(pairs, labels, F.col(f"{role}_zone_key") == F.col(f"_{role}"), "left", small=small)
    return pairs.select("pickup_zone_key", "dropoff_zone_key", "pickup_borough", "pickup_zone", "dropoff_borough",
                        "dropoff_zone", "trip_count", "avg_distance", "avg_total_amount")


def trips_per_hour_of_day(fact: DataFrame) -> DataFrame:
    """Trips and mean distance per weekday and pickup hour; trips without a pickup time are left out."""
    return (fact.where("tpep_pickup_datetime IS NOT NULL")
            .groupBy(weekday_name(F.to_date("tpep_pickup_datetime")).alias("weekday"),
                     F.hour("tpep_pickup_datetime").alias("pickup_hour"))
            .agg(F.count(F.lit(1)).alias("trip_count"), F.avg("trip_distance").alias("avg_distance")))
