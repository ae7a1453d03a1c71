"""Each check reports a corrupted warehouse, not only a clean one.

Every case corrupts one table of the twelve-trip edge warehouse the way a
faulty build could: a repeated zone, a repeated calendar day or trip key, a
lost fact row, a summary appended to itself, a missing summary row.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.test_edge_fixture import TRIP_SCHEMA, TRIPS, ZONE_SCHEMA, ZONES, ts
from tripstar.plans import checks, model, warehouse


@pytest.fixture(scope="module")
def good(spark):
    trips = spark.createDataFrame([(ts(a), ts(b), *rest) for a, b, *rest in TRIPS], TRIP_SCHEMA)
    zones = spark.createDataFrame(ZONES, ZONE_SCHEMA)
    fact = model.build_fact_trip(trips).cache()
    summary = model.build_day_zone_aggregate(fact).cache()
    return trips, model.build_dim_zone(zones), model.build_dim_date(trips), fact, summary


def report(trips, dim_zone, dim_date, fact, summary) -> dict[str, bool]:
    rows = checks.build_check_report(trips.count(), dim_zone, dim_date, fact, summary).collect()
    return {r["check_name"]: r["passed"] for r in rows}


def test_clean_build_fails_only_orphan_checks(good):
    passed = report(*good)
    failed = {k for k, v in passed.items() if not v}
    assert failed == {"pickup_zone_orphans", "dropoff_zone_orphans",
                      "pickup_date_orphans", "dropoff_date_orphans"}


def test_repeated_zone(good):
    trips, dim_zone, dim_date, fact, summary = good
    doubled = dim_zone.unionByName(dim_zone.where("zone_key = 1"))
    r = checks.check_zone_keys(doubled).first()
    assert (r["zone_rows"], r["distinct_zone_keys"]) == (8, 7)
    # Four trips pick up and three drop off at zone 1: each gains one row.
    f = checks.check_join_fanout(fact, doubled, dim_date).first()
    assert (f["fact_rows"], f["rows_after_joins"]) == (12, 19)
    passed = report(trips, doubled, dim_date, fact, summary)
    assert not passed["zone_keys"] and not passed["join_fanout"]


def test_repeated_day_and_trip_key(good):
    trips, dim_zone, dim_date, fact, summary = good
    days = dim_date.unionByName(dim_date.limit(1))
    r = checks.check_date_keys(days).first()
    assert r["date_rows"] == r["distinct_date_keys"] + 1
    keys = fact.unionByName(fact.limit(1))
    r = checks.check_trip_keys(keys).first()
    assert r["fact_rows"] == r["distinct_trip_keys"] + 1


def test_lost_fact_row(good):
    trips, dim_zone, dim_date, fact, summary = good
    fewer = fact.where(F.col("trip_key") != 1)
    r = checks.check_raw_vs_fact(trips, fewer).first()
    assert (r["raw_rows"], r["fact_rows"]) == (12, 11)
    assert not report(trips, dim_zone, dim_date, fewer, summary)["raw_vs_fact"]


def test_summary_appended_to_itself(good, scratch):
    trips, dim_zone, dim_date, fact, summary = good
    doubled = summary.unionByName(summary)
    assert checks.check_aggregate_grain(doubled).first()[0] == 10
    t = checks.check_aggregate_totals(fact, doubled).first()
    assert (t["fact_trip_count"], t["aggregate_trip_count"]) == (12, 24)
    passed = report(trips, dim_zone, dim_date, fact, doubled)
    assert not passed["aggregate_grain"] and not passed["aggregate_totals"]
    path = f"{scratch}/summary"
    doubled.write.parquet(path)
    r = warehouse.check_rerun(summary, path).first()
    assert r["aggregate_rows"] == r["rows_after_rerun_check"] == 10


def test_missing_summary_row(good):
    _, dim_zone, dim_date, fact, summary = good
    without_december = summary.where(F.col("pickup_date_key") != 20241231)
    rows = checks.reconcile_borough_month(fact, without_december, dim_zone, dim_date).collect()
    december = [r for r in rows if (r["year"], r["month"]) == (2024, 12)]
    assert len(december) == 1
    assert december[0]["aggregate_trip_count"] is None
    assert december[0]["fact_trip_count"] == 1
