"""The physical plans are the ones meant to scale.

Dimensions are broadcast, nothing runs Python per row, no window gathers the
fact into one partition, filters and column pruning reach the Parquet scan,
and fact-based reports aggregate before they look anything up.
"""

from __future__ import annotations

from tripstar import runs


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_reports_broadcast_dimensions_and_aggregate_first(spark, sf0001):
    text = plan(runs.pickup_borough_month(spark, sf0001))
    assert "BroadcastHashJoin" in text
    assert "SortMergeJoin" not in text
    assert "PythonUDF" not in text and "EvalPython" not in text
    scan = [line for line in text.splitlines() if "FileScan parquet" in line][0]
    assert "ReadSchema: struct<tpep_pickup_datetime:timestamp_ntz,trip_distance:double," \
           "PULocationID:int>" in scan
    assert "IsNotNull(PULocationID)" in scan


def test_checks_scan_the_fact_once_with_broadcast_lookups(spark, sf0001):
    text = plan(runs.orphan_breakdown(spark, sf0001))
    assert text.count("BroadcastHashJoin") == 4
    trip_scans = [line for line in text.splitlines()
                  if "FileScan parquet" in line and "trip_records" in line]
    assert len(trip_scans) == 1
    assert "SortMergeJoin" not in text


def test_fact_keys_without_a_window_over_rows(spark, sf0001):
    for df in (runs.check_trip_keys(spark, sf0001), runs.check_raw_vs_fact(spark, sf0001)):
        text = plan(df)
        # The only window runs over one row per file, and its result is cached.
        assert text.index("InMemoryRelation") < text.index("Window")
        assert "BroadcastHashJoin" in text


def test_trip_keys_are_counted_before_the_shuffle(spark, sf0001):
    text = plan(runs.check_trip_keys(spark, sf0001))
    assert "partial_bitmap_construct_agg" in text
    assert "hashpartitioning(trip_key" not in text


def test_top_k_is_not_a_full_sort(spark, sf0001):
    text = plan(runs.top_pickup_locations(spark, sf0001))
    assert "TakeOrderedAndProject" in text
