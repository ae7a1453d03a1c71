"""Invariants of the build on random small trip sets, and a brute-force report.

Trips are drawn with NULL and zero distances, NULL times and zones, unknown
zone ids and times across month ends; the zone list may repeat an id.
"""

from __future__ import annotations

from collections import defaultdict
from datetime import datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.test_edge_fixture import TRIP_SCHEMA, ZONE_SCHEMA
from tripstar.plans import analyses, model

START = datetime(2025, 1, 30, 12, 0)

times = st.one_of(st.none(), st.integers(0, 6 * 24).map(lambda h: START + timedelta(hours=h)))
zone_ids = st.one_of(st.none(), st.integers(1, 5))
distances = st.one_of(st.none(), st.just(0.0), st.integers(1, 40).map(lambda q: q / 4))
trip = st.tuples(times, times, zone_ids, zone_ids, st.one_of(st.none(), st.integers(0, 4)),
                 distances, st.just(10.0), st.just(12.0))
zone_rows = st.lists(st.tuples(st.integers(1, 4), st.sampled_from(["North", "South", None])),
                     min_size=1, max_size=6)

SETTINGS = settings(max_examples=8, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])


def frames(spark, trips, zones):
    t = spark.createDataFrame(trips, TRIP_SCHEMA)
    z = spark.createDataFrame([(i, b, f"Z{i}", "Core") for i, b in zones], ZONE_SCHEMA)
    return t, z


@SETTINGS
@given(trips=st.lists(trip, min_size=0, max_size=25))
def test_rows_are_conserved(spark, trips):
    t, _ = frames(spark, trips, [(1, "North")])
    fact = model.build_fact_trip(t)
    summary = model.build_day_zone_aggregate(fact)
    r = fact.agg(F.count(F.lit(1)).alias("n"), F.count_distinct("trip_key").alias("k"),
                 F.count("trip_distance").alias("d")).first()
    s = summary.agg(F.sum("trip_count").alias("n"), F.sum("distance_count").alias("d")).first()
    assert r["n"] == r["k"] == len(trips)
    assert (s["n"] or 0) == len(trips)
    assert (s["d"] or 0) == r["d"] == sum(x[5] is not None for x in trips)


@SETTINGS
@given(trips=st.lists(trip, min_size=0, max_size=25))
def test_calendar_has_no_gaps(spark, trips):
    t, _ = frames(spark, trips, [(1, "North")])
    days = [r["date_day"] for r in model.build_dim_date(t).orderBy("date_day").collect()]
    dates = {d.date() for x in trips for d in (x[0], x[1]) if d is not None}
    if not dates:
        assert days == []
        return
    assert days[0] == min(dates) and days[-1] == max(dates)
    assert all((b - a).days == 1 for a, b in zip(days, days[1:]))


def brute_force_summary_report(trips, zones):
    """Trips and mean distance per (year, month, borough), summary semantics.

    Every trip counts once per zone row of its pickup id (once, with no
    borough, when the id is NULL or unlisted).
    """
    by_zone = defaultdict(list)
    for i, borough in zones:
        by_zone[i].append(borough)
    groups = defaultdict(lambda: [0, 0.0, 0])
    for pickup, _, pu, *_rest in trips:
        distance = _rest[2]
        ym = (pickup.year, pickup.month) if pickup is not None else (None, None)
        for borough in by_zone.get(pu, [None]) if pu is not None else [None]:
            g = groups[(*ym, borough)]
            g[0] += 1
            if distance is not None:
                g[1] += distance
                g[2] += 1
    return {(y, m, b if b is not None else "Ukendt"):
            (n, half_away(s / c) if c else None) for (y, m, b), (n, s, c) in groups.items()}


def half_away(x: float) -> float:
    """Two decimals, halves away from zero, on the binary value of x * 100."""
    return float(Decimal(x * 100).quantize(Decimal(1), rounding=ROUND_HALF_UP)) / 100


@SETTINGS
@given(trips=st.lists(trip, min_size=1, max_size=25), zones=zone_rows)
def test_summary_report_matches_brute_force(spark, trips, zones):
    t, z = frames(spark, trips, zones)
    fact = model.build_fact_trip(t)
    report = analyses.summary_borough_month(
        model.build_day_zone_aggregate(fact), model.build_dim_zone(z), model.build_dim_date(t))
    got = {(r["year"], r["month"], r["pickup_borough"]): (r["trip_count"], r["avg_distance"])
           for r in report.collect()}
    assert got == brute_force_summary_report(trips, zones)


@SETTINGS
@given(trips=st.lists(trip, min_size=1, max_size=25))
def test_partitioning_changes_nothing(spark, trips):
    t, _ = frames(spark, trips, [(1, "North")])
    one = model.build_day_zone_aggregate(model.build_fact_trip(t.coalesce(1)))
    many = model.build_day_zone_aggregate(model.build_fact_trip(t.repartition(7)))
    cols = ["pickup_date_key", "pickup_zone_key", "trip_count", "distance_count"]
    assert one.select(*cols).exceptAll(many.select(*cols)).count() == 0
    assert many.select(*cols).exceptAll(one.select(*cols)).count() == 0


@SETTINGS
@given(first=st.lists(trip, min_size=0, max_size=15), second=st.lists(trip, min_size=0, max_size=15))
def test_merged_summaries_equal_the_summary_of_all_rows(spark, first, second):
    def summary(rows):
        t, _ = frames(spark, rows, [(1, "North")])
        return model.build_day_zone_aggregate(model.build_fact_trip(t, keyed=False))

    merged = model.merge_summaries(summary(first), summary(second))
    whole = summary(first + second).select(*merged.columns)
    got = {(r[0], r[1]): (r[2], None if r[3] is None else round(r[3], 6), r[4])
           for r in merged.collect()}
    want = {(r[0], r[1]): (r[2], None if r[3] is None else round(r[3], 6), r[4])
            for r in whole.collect()}
    assert got == want
