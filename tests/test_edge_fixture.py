"""A hand-built twelve-trip, seven-zone warehouse with known answers.

The zones include a shared name (2 and 4), a literal 'Unknown' borough (5),
NULL labels (6) and an unused zone (7). The trips include an exact repeat,
NULL and zero distances, a refund, trips across a month and a year boundary,
NULL times, an unlisted zone (99) and a NULL zone.
"""

from __future__ import annotations

from datetime import date, datetime

import pytest
from pyspark.sql import types as T

from tripstar.plans import analyses, checks, dashboard, explore, model

ZONES = [
    (1, "North", "Alder", "Core"),
    (2, "North", "Birch", "Core"),
    (3, "South", "Cedar", "Outer"),
    (4, "South", "Birch", "Outer"),
    (5, "Unknown", "N/A", "N/A"),
    (6, None, None, None),
    (7, "East", "Dune", "Outer"),
]


def ts(text: str | None):
    return datetime.fromisoformat(text) if text else None


TRIPS = [
    ("2025-01-01 08:00:00", "2025-01-01 08:20:00", 1, 2, 1, 2.0, 10.0, 12.0),
    ("2025-01-01 08:00:00", "2025-01-01 08:20:00", 1, 2, 1, 2.0, 10.0, 12.0),
    ("2025-01-01 09:00:00", "2025-01-01 09:10:00", 1, 3, None, None, 5.0, 6.0),
    ("2025-01-02 10:00:00", "2025-01-02 10:30:00", 1, 3, 2, 8.0, 30.0, 36.0),
    ("2025-01-02 11:00:00", "2025-01-02 11:01:00", 2, 2, 1, 0.0, -3.0, -4.0),
    ("2025-01-31 23:50:00", "2025-02-01 00:10:00", 4, 1, 1, 5.0, 20.0, 24.0),
    ("2024-12-31 23:55:00", "2025-01-01 00:05:00", 3, 99, 3, 1.5, 8.0, 10.0),
    ("2025-01-03 12:00:00", None, 3, 1, 1, 3.0, 14.0, 16.0),
    ("2025-01-03 13:00:00", "2025-01-03 13:15:00", 99, 1, 1, 4.0, 16.0, 20.0),
    (None, "2025-01-04 07:00:00", 2, 3, 1, 1.0, 6.0, 8.0),
    ("2025-01-05 14:00:00", "2025-01-05 14:05:00", 5, 5, 0, None, 4.0, 5.0),
    ("2025-01-05 15:00:00", "2025-01-05 15:25:00", 6, None, 2, 6.0, 22.0, 28.0),
]

TRIP_SCHEMA = T.StructType([
    T.StructField("tpep_pickup_datetime", T.TimestampNTZType()),
    T.StructField("tpep_dropoff_datetime", T.TimestampNTZType()),
    T.StructField("PULocationID", T.IntegerType()),
    T.StructField("DOLocationID", T.IntegerType()),
    T.StructField("passenger_count", T.LongType()),
    T.StructField("trip_distance", T.DoubleType()),
    T.StructField("fare_amount", T.DoubleType()),
    T.StructField("total_amount", T.DoubleType()),
])
ZONE_SCHEMA = "LocationID int, Borough string, Zone string, service_zone string"


@pytest.fixture(scope="module")
def star(spark):
    trips = spark.createDataFrame([(ts(a), ts(b), *rest) for a, b, *rest in TRIPS], TRIP_SCHEMA)
    zones = spark.createDataFrame(ZONES, ZONE_SCHEMA)
    dim_zone = model.build_dim_zone(zones)
    dim_date = model.build_dim_date(trips)
    fact = model.build_fact_trip(trips).cache()
    summary = model.build_day_zone_aggregate(fact).cache()
    return trips, zones, dim_zone, dim_date, fact, summary


def one(df):
    rows = df.collect()
    assert len(rows) == 1
    return rows[0]


def test_exploration(star):
    trips, zones, *_ = star
    r = one(explore.pickup_time_range(trips))
    assert r["first_pickup"] == datetime(2024, 12, 31, 23, 55)
    assert r["last_pickup"] == datetime(2025, 1, 31, 23, 50)
    assert one(explore.distinct_pickup_locations(trips))["location_count"] == 7
    assert one(explore.raw_unmatched_zones(trips, zones))["unmatched_count"] == 1


def test_build_sizes(star):
    _, _, dim_zone, dim_date, fact, summary = star
    assert dim_zone.count() == 7
    assert dim_date.count() == 33
    r = one(checks.check_date_keys(dim_date))
    assert (r["first_date"], r["last_date"]) == (date(2024, 12, 31), date(2025, 2, 1))
    assert fact.count() == 12
    assert summary.count() == 10


def test_trip_keys_unique_for_identical_rows(star):
    fact = star[4]
    r = one(checks.check_trip_keys(fact))
    assert r["fact_rows"] == r["distinct_trip_keys"] == 12


def test_orphans(star):
    _, _, dim_zone, dim_date, fact, _ = star
    assert one(checks.check_pickup_zone_orphans(fact, dim_zone))[0] == 1
    assert one(checks.check_dropoff_zone_orphans(fact, dim_zone))[0] == 2
    assert one(checks.check_pickup_date_orphans(fact, dim_date))[0] == 1
    assert one(checks.check_dropoff_date_orphans(fact, dim_date))[0] == 1
    rows = {r["role"]: r for r in checks.orphan_breakdown(fact, dim_zone, dim_date).collect()}
    assert rows["pickup_zone"]["null_key_rows"] == 0
    assert rows["pickup_zone"]["unknown_key_rows"] == 1
    assert rows["dropoff_zone"]["null_key_rows"] == 1
    assert rows["dropoff_zone"]["unknown_key_rows"] == 1


def test_fanout_grain_totals_profile(star):
    _, _, dim_zone, dim_date, fact, summary = star
    r = one(checks.check_join_fanout(fact, dim_zone, dim_date))
    assert r["fact_rows"] == r["rows_after_joins"] == 12
    assert one(checks.check_aggregate_grain(summary))[0] == 0
    t = one(checks.check_aggregate_totals(fact, summary))
    assert t["fact_trip_count"] == t["aggregate_trip_count"] == 12
    assert t["fact_distance_count"] == t["aggregate_distance_count"] == 10
    assert t["fact_distance_sum"] == t["aggregate_distance_sum"] == 32.5
    p = one(checks.profile_distance_nulls(fact))
    assert tuple(p) == (12, 10, 2, 1)


def test_reconcile_pairs_every_group(star):
    _, _, dim_zone, dim_date, fact, summary = star
    rows = checks.reconcile_borough_month(fact, summary, dim_zone, dim_date).collect()
    assert len(rows) == 6
    for r in rows:
        assert r["aggregate_trip_count"] == r["fact_trip_count"]
        assert r["aggregate_distance_count"] == r["fact_distance_count"]
        assert r["aggregate_distance_sum"] == r["fact_distance_sum"]


def test_pickup_borough_month(star):
    _, _, dim_zone, dim_date, fact, _ = star
    got = {(r["year"], r["month"], r["pickup_borough"]): (r["trip_count"], r["avg_distance"])
           for r in analyses.pickup_borough_month(fact, dim_zone, dim_date).collect()}
    assert got == {
        (2024, 12, "South"): (1, 1.5),
        (2025, 1, "North"): (5, 3.0),
        (2025, 1, "South"): (2, 4.0),
        (2025, 1, "Unknown"): (1, None),
        (2025, 1, None): (1, 6.0),
    }


def test_dropoff_borough_month(star):
    _, _, dim_zone, dim_date, fact, _ = star
    got = {(r["year"], r["month"], r["dropoff_borough"]): (r["trip_count"], r["avg_total_amount"])
           for r in analyses.dropoff_borough_month(fact, dim_zone, dim_date).collect()}
    assert got == {
        (2025, 1, "North"): (4, 10.0),
        (2025, 1, "South"): (3, 16.67),
        (2025, 1, "Unknown"): (1, 5.0),
        (2025, 2, "North"): (1, 24.0),
    }


def test_summary_borough_month_recombines_means(star):
    _, _, dim_zone, dim_date, _, summary = star
    rows = analyses.summary_borough_month(summary, dim_zone, dim_date).collect()
    got = {(r["year"], r["month"], r["pickup_borough"]): (r["trip_count"], r["avg_distance"])
           for r in rows}
    assert got == {
        (2024, 12, "South"): (1, 1.5),
        (2025, 1, "North"): (5, 3.0),
        (2025, 1, "South"): (2, 4.0),
        (2025, 1, "Ukendt"): (2, 5.0),
        (2025, 1, "Unknown"): (1, None),
        (None, None, "North"): (1, 1.0),
    }
    assert (rows[-1]["year"], rows[-1]["month"]) == (None, None)


def test_summary_zone_month(star):
    _, _, dim_zone, dim_date, _, summary = star
    rows = analyses.summary_zone_month(summary, dim_zone, dim_date).collect()
    got = {(r["year"], r["month"], r["pickup_zone"]): (r["trip_count"], r["avg_distance"])
           for r in rows}
    assert got == {
        (2024, 12, "Cedar"): (1, 1.5),
        (2025, 1, "Alder"): (4, 4.0),
        (2025, 1, "Birch"): (2, 2.5),
        (2025, 1, "Ukendt"): (2, 5.0),
        (2025, 1, "Cedar"): (1, 3.0),
        (2025, 1, "N/A"): (1, None),
        (None, None, "Birch"): (1, 1.0),
    }


def test_dashboard(star):
    _, _, dim_zone, dim_date, _, summary = star
    base = dashboard.dashboard_base(summary, dim_zone, dim_date)
    k = one(dashboard.dashboard_kpis(base))
    assert k["total_trips"] == 12
    assert k["average_distance"] == pytest.approx(3.25)
    daily = [(r["pickup_date"], r["trip_count"]) for r in dashboard.trips_per_day(base).collect()]
    assert daily == [(date(2024, 12, 31), 1), (date(2025, 1, 1), 3), (date(2025, 1, 2), 2),
                     (date(2025, 1, 3), 2), (date(2025, 1, 5), 2), (date(2025, 1, 31), 1)]
    boroughs = {r["borough"]: r["trip_count"] for r in dashboard.trips_per_borough(base).collect()}
    assert boroughs == {"North": 6, "South": 3, "Unknown": 3}
    zones = {r["pickup_zone"]: r["trip_count"] for r in dashboard.top_pickup_zones(base).collect()}
    assert zones == {"Alder": 4, "Birch": 3, "Cedar": 2, "Unknown": 2, "N/A": 1}


def test_empty_dashboard_kpis(spark):
    base = spark.createDataFrame([], "pickup_date date, borough string, pickup_zone string, "
                                     "trip_count bigint, distance_sum double, distance_count bigint")
    k = one(dashboard.dashboard_kpis(base))
    assert k["total_trips"] == 0
    assert k["average_distance"] is None


def test_empty_calendar(spark):
    trips = spark.createDataFrame([], TRIP_SCHEMA)
    assert model.build_dim_date(trips).count() == 0
