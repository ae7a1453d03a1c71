"""Jobs over the twelve-trip warehouse with their whole results written out."""

from __future__ import annotations

import json
from collections import Counter
from datetime import date

from tests import test_edge_fixture
from tripstar.plans import checks, dashboard, explore, model


star = test_edge_fixture.star


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_rankings_and_counts(star):
    trips, zones, *_ = star
    assert rows(explore.raw_row_count(trips)) == [(12,)]
    assert rows(explore.top_pickup_locations(trips)) == [
        (1, 4), (2, 2), (3, 2), (4, 1), (5, 1), (6, 1), (99, 1)]
    assert rows(explore.top_pickup_locations_distance(trips)) == [
        (1, 4, 4.0), (2, 2, 0.5), (3, 2, 2.25), (4, 1, 5.0), (5, 1, None), (6, 1, 6.0), (99, 1, 4.0)]
    assert rows(explore.top_zones_left(trips, zones)) == [
        (1, "North", "Alder", 4), (2, "North", "Birch", 2), (3, "South", "Cedar", 2), (4, "South", "Birch", 1),
        (5, "Unknown", "N/A", 1), (6, None, None, 1), (99, None, None, 1)]
    assert rows(explore.top_zones_inner(trips, zones)) == [
        ("North", "Alder", 4), ("North", "Birch", 2), ("South", "Cedar", 2), ("South", "Birch", 1),
        ("Unknown", "N/A", 1), (None, None, 1)]
    assert rows(explore.raw_join_row_counts(trips, zones)) == [(12, 12)]
    twice = zones.union(zones.where("LocationID = 1"))
    assert rows(explore.raw_join_row_counts(trips, twice)) == [(12, 16)]


def test_star_view(star):
    _, _, dim_zone, dim_date, fact, _ = star
    view = model.trip_star_view(fact, dim_zone, dim_date).select(
        "pickup_borough", "pickup_zone", "dropoff_borough", "dropoff_zone", "pickup_date", "pickup_weekday",
        "dropoff_date", "dropoff_weekday", "total_amount")
    jan = [date(2025, 1, d) for d in range(6)[1:]]
    assert Counter(rows(view)) == Counter([
        ("North", "Alder", "North", "Birch", jan[0], "Wednesday", jan[0], "Wednesday", 12.0),
        ("North", "Alder", "North", "Birch", jan[0], "Wednesday", jan[0], "Wednesday", 12.0),
        ("North", "Alder", "South", "Cedar", jan[0], "Wednesday", jan[0], "Wednesday", 6.0),
        ("North", "Alder", "South", "Cedar", jan[1], "Thursday", jan[1], "Thursday", 36.0),
        ("North", "Birch", "North", "Birch", jan[1], "Thursday", jan[1], "Thursday", -4.0),
        ("South", "Birch", "North", "Alder", date(2025, 1, 31), "Friday", date(2025, 2, 1), "Saturday", 24.0),
        ("South", "Cedar", None, None, date(2024, 12, 31), "Tuesday", jan[0], "Wednesday", 10.0),
        ("South", "Cedar", "North", "Alder", jan[2], "Friday", None, None, 16.0),
        (None, None, "North", "Alder", jan[2], "Friday", jan[2], "Friday", 20.0),
        ("North", "Birch", "South", "Cedar", None, None, jan[3], "Saturday", 8.0),
        ("Unknown", "N/A", "Unknown", "N/A", jan[4], "Sunday", jan[4], "Sunday", 5.0),
        (None, None, None, None, jan[4], "Sunday", jan[4], "Sunday", 28.0),
    ])


def test_control_totals(star):
    trips, _, dim_zone, dim_date, fact, summary = star
    assert rows(checks.control_totals(trips.count(), dim_zone, dim_date, fact, summary)) == [
        (12, 12, 7, 7, 33, 10, 0, 12, 32.5, 1, 2, 1, 1, 12)]


def test_reconciliation(star):
    _, _, dim_zone, dim_date, fact, summary = star
    sides = [(2024, 12, "South", 1, 1, 1.5), (2025, 1, "North", 5, 4, 12.0), (2025, 1, "South", 2, 2, 8.0),
             (2025, 1, "Unknown", 1, 0, None), (2025, 1, None, 2, 2, 10.0), (None, None, "North", 1, 1, 1.0)]
    assert rows(checks.reconcile_borough_month(fact, summary, dim_zone, dim_date)) == [
        (y, m, b, n, n, c, c, s, s) for y, m, b, n, c, s in sides]


def test_reconciliation_sees_a_faulty_summary_build(star, monkeypatch):
    _, _, dim_zone, dim_date, fact, _ = star
    real = model.build_day_zone_aggregate
    monkeypatch.setattr(model, "build_day_zone_aggregate", lambda f: real(f.where("trip_distance > 0")))
    faulty = model.build_day_zone_aggregate(fact)
    found = checks.reconcile_borough_month(fact, faulty, dim_zone, dim_date)
    assert found.where("NOT aggregate_trip_count <=> fact_trip_count").count() > 0


def test_dashboard_datasets(star):
    _, _, dim_zone, dim_date, _, summary = star
    got = rows(dashboard.dashboard_datasets(dashboard.dashboard_base(summary, dim_zone, dim_date)))
    days = {(12, 31): 1, (1, 1): 3, (1, 2): 2, (1, 3): 2, (1, 5): 2, (1, 31): 1}
    assert Counter(got) == Counter([
        ("kpis", None, None, 12, 3.25),
        *[("trips_per_day", None, date(2024 if m == 12 else 2025, m, d), n, None) for (m, d), n in days.items()],
        *[("trips_per_borough", b, None, n, None) for b, n in (("North", 6), ("South", 3), ("Unknown", 3))],
        *[("top_pickup_zones", z, None, n, None)
          for z, n in (("Alder", 4), ("Birch", 3), ("Cedar", 2), ("Unknown", 2), ("N/A", 1))],
    ])


def test_exploration_report(star):
    trips, zones, *_ = star
    report = rows(explore.explore_raw_sources(trips, zones))
    single = {(s, i): v for s, i, v in report}
    assert single[("trip_rows", "trip_count")] == "12"
    assert single[("zone_rows", "zone_count")] == "7"
    assert single[("pickup_time_range", "first_pickup")] == "2024-12-31 23:55:00"
    assert single[("pickup_time_range", "last_pickup")] == "2025-01-31 23:50:00"
    assert single[("distinct_pickup_locations", "location_count")] == "7"
    assert single[("unmatched_pickup_ids", "unmatched_count")] == "1"
    assert single[("join_row_counts", "rows_after")] == "12"
    assert single[("schema_zones", "Borough")] == "string"
    assert json.loads(single[("top_pickup_locations", "3")]) == {
        "PULocationID": 3, "trip_count": 2, "avg_distance": 2.25}
    assert json.loads(single[("top_zones_left", "99")]) == {
        "PULocationID": 99, "Borough": None, "Zone": None, "trip_count": 1}
    assert json.loads(single[("top_zones_inner", "Alder")]) == {"Borough": "North", "Zone": "Alder", "trip_count": 4}
    sizes = Counter(s for s, _, _ in report)
    assert (sizes["preview_trips"], sizes["preview_zones"], sizes["schema_trips"]) == (10, 7, 8)
    previews = [json.loads(v) for s, _, v in report if s == "preview_zones"]
    assert {"LocationID": 6, "Borough": None, "Zone": None, "service_zone": None} in previews
