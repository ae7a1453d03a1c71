"""Zone pairs, hours, arrival delays, and taking in a further month."""

from __future__ import annotations

from collections import Counter
from datetime import datetime

from tests import test_edge_fixture
from tests.test_edge_fixture import TRIP_SCHEMA, ZONE_SCHEMA, ZONES
from tripstar import runs, streaming
from tripstar.plans import analyses, incremental, warehouse

star = test_edge_fixture.star


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_trips_between_zones(star):
    _, _, dim_zone, _, fact, _ = star
    got = Counter(rows(analyses.trips_between_zones(fact, dim_zone)))
    assert got == Counter([
        (1, 2, "North", "Alder", "North", "Birch", 2, 2.0, 12.0),
        (1, 3, "North", "Alder", "South", "Cedar", 2, 8.0, 21.0),
        (2, 2, "North", "Birch", "North", "Birch", 1, 0.0, -4.0),
        (4, 1, "South", "Birch", "North", "Alder", 1, 5.0, 24.0),
        (3, 99, "South", "Cedar", None, None, 1, 1.5, 10.0),
        (3, 1, "South", "Cedar", "North", "Alder", 1, 3.0, 16.0),
        (99, 1, None, None, "North", "Alder", 1, 4.0, 20.0),
        (2, 3, "North", "Birch", "South", "Cedar", 1, 1.0, 8.0),
        (5, 5, "Unknown", "N/A", "Unknown", "N/A", 1, None, 5.0),
        (6, None, None, None, None, None, 1, 6.0, 28.0),
    ])
    same = analyses.trips_between_zones(fact, dim_zone.union(dim_zone.where("zone_key = 1")))
    assert Counter(rows(same)) == got


def test_trips_per_hour_of_day(star):
    got = {r[:2]: r[2:] for r in rows(analyses.trips_per_hour_of_day(star[4]))}
    assert got == {("Wednesday", 8): (2, 2.0), ("Wednesday", 9): (1, None), ("Thursday", 10): (1, 8.0),
                   ("Thursday", 11): (1, 0.0), ("Friday", 23): (1, 5.0), ("Tuesday", 23): (1, 1.5),
                   ("Friday", 12): (1, 3.0), ("Friday", 13): (1, 4.0), ("Sunday", 14): (1, None), ("Sunday", 15): (1, 6.0)}


def test_delay_bands(spark, sf0001):
    at = datetime(2026, 3, 2, 12)
    delays = [(at, d) for d in (None, datetime(2026, 3, 2, 12, 1), at, datetime(2026, 3, 2, 11, 59, 1),
                                datetime(2026, 3, 2, 11, 59), datetime(2026, 3, 2, 11), datetime(2026, 3, 1, 12))]
    events = spark.createDataFrame(delays, "received_at timestamp_ntz, tpep_dropoff_datetime timestamp_ntz")
    assert dict(rows(streaming.delay_bands(events))) == {"unknown": 2, "seconds": 2, "minutes": 1, "hours": 1, "days": 1}
    streamed = dict(rows(runs.stream_late_events(spark, sf0001)))
    assert sum(streamed.values()) == runs.stream_dedup(spark, sf0001).count()


def test_take_in_a_month(spark, scratch, tmp_path):
    # Trips made up for this test: one comes again in the next file, twice.
    old, late, new = (datetime(2026, 3, 31, 23), datetime(2026, 3, 31, 22), datetime(2026, 4, 1, 9))
    march = [(old, old, 1, 2, 1, 2.0, 10.0, 12.0), (old, None, None, 2, None, None, 5.0, 6.0)]
    april = [march[0], march[0], march[1], (late, late, 1, 2, 1, 1.0, 3.0, 4.0), (new, new, 3, 1, 1, 1.0, 3.0, 4.0),
             (new, new, 3, 1, 1, 1.0, 3.0, 4.0), (None, new, 3, 1, 1, 1.0, 3.0, 4.0)]
    for name, trips in (("march", march), ("april", april)):
        spark.createDataFrame(trips, TRIP_SCHEMA).write.parquet(f"{tmp_path}/{name}.parquet")
    spark.createDataFrame(ZONES, ZONE_SCHEMA).write.parquet(f"{tmp_path}/zones.parquet")
    warehouse.rebuild_warehouse(spark, scratch, f"{tmp_path}/zones.parquet", {"2026-03": f"{tmp_path}/march.parquet"})
    before = warehouse.read_published(spark, scratch, "aggregate_trip_day_zone")
    for _ in range(2):
        report, per_day = incremental.take_in_month(spark, scratch, f"{tmp_path}/april.parquet", "2026-04", TRIP_SCHEMA)
        assert report.first()["rows_outside_month"] == 4
        assert sorted(rows(per_day), key=str) == [(20260331, 4, 3, 1), (20260401, 2, 0, 2), (None, 1, 0, 1)]
        after = warehouse.read_published(spark, scratch, "aggregate_trip_day_zone")
        assert warehouse.read_published(spark, scratch, "fact_trip").count() == 6
        assert rows(incremental.restated_figures(before, after)) == [(20260331, 1, 1, 2, 2.0, 3.0)]
    # A file that was delivered whole before leaves the month it replaces empty.
    for month, left in (("2026-05", 6), ("2026-04", 2)):
        incremental.take_in_month(spark, scratch, f"{tmp_path}/march.parquet", month, TRIP_SCHEMA)
        assert warehouse.read_published(spark, scratch, "fact_trip").count() == left
    assert rows(warehouse.read_published(spark, scratch, "aggregate_trip_day_zone").exceptAll(before)) == []


def test_only_days_of_the_new_file_are_compared(spark):
    days = [datetime(2026, 4, 3, 5), datetime(2026, 4, 2, 23), datetime(2009, 1, 1), None]
    batch = spark.createDataFrame([(d,) for d in days], "TPEP_pickup_datetime timestamp_ntz")
    loaded = [*days, datetime(2026, 4, 1, 23, 59, 59), datetime(2026, 4, 4), datetime(2009, 1, 2), datetime(2015, 1, 1)]
    fact = spark.createDataFrame([(d,) for d in loaded], "tpep_pickup_datetime timestamp_ntz")
    assert Counter(rows(fact.where(incremental.pickup_days(batch)))) == Counter((d,) for d in days)
