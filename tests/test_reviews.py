"""Fare outliers, vendor gaps, busiest moments, restored builds and settled months."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows, duckdb_rows
from tripstar import runs, streaming
from tripstar.plans import checks, reviews, warehouse


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize(("job", "sql"), [
    (runs.fare_outliers, reviews.FARE_OUTLIERS_SQL), (runs.vendor_day_gaps, reviews.VENDOR_DAY_GAPS_SQL),
    (runs.busiest_moment_per_day, reviews.BUSIEST_MOMENT_SQL)])
def test_reports_equal_their_sql(spark, sf001, folder, job, sql):
    data_dir = sf001.replace("sf0.01", folder)
    got = job(spark, data_dir)
    columns, want = duckdb_rows(data_dir, sql)
    assert got.columns == columns
    assert want
    assert_same_rows(got.collect(), want)


def test_median_of_a_large_group_with_ties(spark):
    values = [*range(40_000), *[12_345] * 5_001]
    df = spark.createDataFrame([(None, float(v)) for v in values], "k int, v double").repartition(4)
    want = sorted(values)[len(values) // 2]
    assert reviews.exact_medians(df, ["k"], "v", "m").collect() == [(None, float(want))]


def test_restored_build_is_published_only_if_it_matches(spark, sf0001, scratch):
    zones, trips = f"{sf0001}/zone_lookup.parquet", {"2026-03": f"{sf0001}/trip_records.parquet"}
    warehouse.rebuild_warehouse(spark, f"{scratch}/lost", zones, trips)
    recorded = warehouse.run_report(spark, f"{scratch}/lost").first().asDict()
    changed = {**recorded, "fact_rows": recorded["fact_rows"] + 1}
    got = warehouse.restore_warehouse(spark, f"{scratch}/new", zones, trips, changed).collect()
    assert [r["figure"] for r in got] == checks.CONTROL_TOTALS_SCHEMA.names
    assert [r["figure"] for r in got if not r["matches"]] == ["fact_rows"]
    with pytest.raises(warehouse.NoPublishedBuild):
        warehouse.find_build(spark, f"{scratch}/new")
    assert warehouse.restore_warehouse(spark, f"{scratch}/new", zones, trips, recorded).where("NOT matches").count() == 0
    assert warehouse.run_report(spark, f"{scratch}/new").first().asDict() == recorded


def test_settled_month_stands_when_events_arrive_later(spark, sf0001, scratch):
    events = spark.read.parquet(f"{sf0001}/trip_events.parquet").where("tpep_pickup_datetime IS NOT NULL")
    trips = spark.read.parquet(f"{sf0001}/trip_records.parquet")
    events.where("event_id % 2 = 0").write.parquet(f"{scratch}/in")
    seen = []
    for late in (False, True):
        if late:
            events.where("event_id % 2 = 1").write.mode("append").parquet(f"{scratch}/in")
        streaming.start_day_zone(streaming.event_stream(spark, f"{scratch}/in"), f"{scratch}/out").awaitTermination()
        streaming.settle_month(trips, "2026-03", f"{scratch}/out") if not late else None
        table = streaming.read_settled(spark, f"{scratch}/out")
        march = table.where("pickup_date_key BETWEEN 20260301 AND 20260331")
        seen.append(march.where("trip_count > 0").drop("streamed_trip_count").collect())
        assert table.agg(F.sum("streamed_trip_count")).first()[0] == spark.read.parquet(
            f"{scratch}/in").select("event_id").distinct().count()
    assert_same_rows(*seen)
    assert sum(r["trip_count"] for r in seen[0]) == trips.where(
        "date_format(tpep_pickup_datetime, 'yyyy-MM') = '2026-03'").count()
