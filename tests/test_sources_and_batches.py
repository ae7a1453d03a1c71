"""Source checks, schema description, batch validation and stable keys."""

from __future__ import annotations

from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tripstar import runs, sources
from tripstar.plans import incremental, model


def test_check_sources_counts(spark, sf0001):
    got = {r["source"]: r["row_count"] for r in runs.check_sources(spark, sf0001).collect()}
    assert got == {"trip_records": 3000, "zone_lookup": 266}


def test_check_sources_failures(spark, sf0001, tmp_path):
    good = f"{sf0001}/zone_lookup.parquet"
    with pytest.raises(sources.SourceError, match="'trips'"):
        sources.check_sources(spark, {"zones": good, "trips": str(tmp_path / "missing.parquet")})
    empty_file = tmp_path / "zero.parquet"
    empty_file.write_bytes(b"")
    with pytest.raises(sources.SourceError, match="zero bytes"):
        sources.check_sources(spark, {"trips": str(empty_file)})
    no_rows = tmp_path / "no_rows.parquet"
    pq.write_table(pa.table({"LocationID": pa.array([], pa.int32())}), no_rows)
    with pytest.raises(sources.SourceError, match="no rows"):
        sources.check_sources(spark, {"zones": str(no_rows)})


def test_describe_sources(spark, sf001):
    rows = runs.describe_sources(spark, sf001).collect()
    trips = [(r["position"], r["column_name"], r["data_type"])
             for r in rows if r["source"] == "trip_records"]
    assert trips[:5] == [(1, "VendorID", "int"), (2, "tpep_pickup_datetime", "timestamp_ntz"),
                         (3, "tpep_dropoff_datetime", "timestamp_ntz"),
                         (4, "passenger_count", "bigint"), (5, "trip_distance", "double")]
    assert trips[-1] == (19, "Airport_fee", "double")
    zones = [(r["column_name"], r["data_type"]) for r in rows if r["source"] == "zone_lookup"]
    assert zones == [("LocationID", "int"), ("Borough", "string"), ("Zone", "string"),
                     ("service_zone", "string")]


@pytest.mark.parametrize("bad", ["x7", "2.5"])
def test_zone_key_must_be_whole_number(spark, tmp_path, bad):
    # A zone file made up for this test, with one id that is not a whole number.
    path = tmp_path / "zones.csv"
    path.write_text(f"LocationID,Borough,Zone,service_zone\n1,North,Alder,Core\n{bad},S,B,O\n")
    dim = model.build_dim_zone(sources.read_source(spark, str(path)))
    with pytest.raises(Exception, match="whole"):
        dim.collect()


def test_zone_key_from_csv_text(spark, tmp_path):
    # A zone file made up for this test: whole numbers written as text.
    path = tmp_path / "zones.csv"
    path.write_text("LocationID,Borough,Zone,service_zone\n1,North,Alder,Core\n2,,,\n")
    rows = model.build_dim_zone(sources.read_source(spark, str(path))).collect()
    assert [(r["zone_key"], r["Borough"]) for r in rows] == [(1, "North"), (2, None)]


def test_schema_diff(spark, sf001):
    rows = {r["column_name"]: r for r in runs.batch_schema_diff(spark, sf001).collect()}
    assert rows["Airport_fee"]["batch_name"] == "airport_fee"
    assert rows["Airport_fee"]["status"] == "same"
    assert rows["passenger_count"]["status"] == "type_changed"
    assert (rows["passenger_count"]["expected_type"], rows["passenger_count"]["batch_type"]) == (
        "bigint", "double")
    assert rows["cbd_congestion_fee"]["status"] == "new"
    assert rows["cbd_congestion_fee"]["expected_type"] is None
    assert sum(r["status"] == "same" for r in rows.values()) == 18


def test_validate_batch_against_pandas(spark, sf001):
    pdf = pq.read_table(f"{sf001}/incoming_trips.parquet").to_pandas()
    pickup = pdf["tpep_pickup_datetime"]
    outside = pickup.notna() & ((pickup < "2026-04-01") | (pickup >= "2026-05-01"))
    r = runs.validate_batch(spark, sf001).first()
    assert r["batch_rows"] == len(pdf)
    assert r["rows_without_pickup"] == int(pickup.isna().sum())
    assert r["rows_outside_month"] == int(outside.sum())
    assert r["missing_columns"] == []
    assert r["changed_types"] == ["passenger_count"]
    assert r["new_columns"] == ["cbd_congestion_fee"]
    q = runs.quarantine_out_of_month(spark, sf001)
    reasons = Counter(x["reason"] for x in q.select("reason").collect())
    assert reasons["missing_pickup"] == r["rows_without_pickup"]
    assert reasons["outside_month"] == r["rows_outside_month"]


def test_validate_batch_missing_column(spark, sf0001):
    batch = spark.read.parquet(f"{sf0001}/incoming_trips.parquet").drop("fare_amount")
    expected = spark.read.parquet(f"{sf0001}/trip_records.parquet").schema
    r = incremental.validate_batch(batch, "2026-04", expected).first()
    assert r["missing_columns"] == ["fare_amount"]


def test_month_bounds_wrap_the_year():
    from datetime import date
    assert incremental.month_bounds("2025-12") == (date(2025, 12, 1), date(2026, 1, 1))


def test_stable_keys(spark, sf001):
    both = runs.stable_trip_key(spark, sf001)
    r = both.agg(F.count(F.lit(1)).alias("n"), F.count_distinct("trip_key").alias("d"),
                 F.count_if(F.col("trip_key").isNull()).alias("nulls")).first()
    assert r["n"] == r["d"] and r["nulls"] == 0
    alone = model.stable_trip_keys(
        sources.read_trips(spark, f"{sf001}/trip_records.parquet", with_position=True))
    from_both = both.where(F.col("source_file") == "trip_records.parquet")
    assert alone.exceptAll(from_both).count() == 0
    assert from_both.exceptAll(alone).count() == 0
    dupes = (alone.groupBy(*[c for c in alone.columns if c not in ("trip_key", "source_file")])
             .agg(F.count_distinct("trip_key").alias("keys"), F.count(F.lit(1)).alias("rows"))
             .where("rows > 1"))
    assert dupes.count() > 0
    assert dupes.where("keys != rows").count() == 0


def test_preview_is_a_sub_multiset(spark, odd_dir):
    table = spark.read.parquet(f"{odd_dir}/trip_records.parquet")
    preview = runs.preview_rows(spark, odd_dir)
    assert preview.schema == table.schema
    rows = preview.collect()
    assert len(rows) == 10
    assert preview.exceptAll(table).count() == 0


def test_batch_overlap_with_hot_repeated_row(spark):
    from datetime import datetime

    from tests.test_edge_fixture import TRIP_SCHEMA
    # Trips made up for this test: row a repeats 60 times in the new file (a
    # third of it), row n has NULLs that must equal NULLs, row b is new only.
    t = datetime(2026, 3, 31, 23, 0)
    a = (t, t, 1, 2, 1, 2.0, 10.0, 12.0)
    n = (t, None, None, 2, None, None, 5.0, 6.0)
    b = (t, t, 3, 4, 1, 1.0, 7.0, 8.0)
    loaded = spark.createDataFrame([a, a, n, (t, t, 9, 9, 1, 1.0, 1.0, 1.0)], TRIP_SCHEMA)
    new = spark.createDataFrame([a] * 60 + [n] * 3 + [b] * 117, TRIP_SCHEMA).repartition(5)
    got = Counter(tuple(r) for r in incremental.batch_overlap(new, loaded).collect())
    assert got == {a: 60, n: 3}


def test_exploration_report_agrees_with_the_jobs(spark, odd_dir):
    report = {(r["section"], r["item"]): r["value"]
              for r in runs.explore_raw_sources(spark, odd_dir).collect()}
    assert report[("trip_rows", "trip_count")] == str(runs.raw_row_count(spark, odd_dir).first()[0])
    tr = runs.pickup_time_range(spark, odd_dir).first()
    assert report[("pickup_time_range", "first_pickup")] == str(tr["first_pickup"])
    assert report[("distinct_pickup_locations", "location_count")] == str(
        runs.distinct_pickup_locations(spark, odd_dir).first()[0])
    assert report[("unmatched_pickup_ids", "unmatched_count")] == str(
        runs.raw_unmatched_zones(spark, odd_dir).first()[0])
    jc = runs.raw_join_row_counts(spark, odd_dir).first()
    assert report[("join_row_counts", "rows_after")] == str(jc["rows_after"])
    top = runs.top_pickup_locations_distance(spark, odd_dir).collect()
    assert sum(1 for k in report if k[0] == "top_pickup_locations") == len(top)


def test_dense_keys_over_files_with_one_name(spark, sf0001, sf001):
    from tripstar.operators import dense_keys

    # Two files with the same name in different folders: numbered by full path.
    trips = model.model_trips(sources.read_trips(
        spark, [f"{sf0001}/trip_records.parquet", f"{sf001}/trip_records.parquet"],
        with_position=True))
    n = trips.count()
    dense = dense_keys(trips, "k", sources.SOURCE_PATH, sources.ROW_INDEX, key_base=100)
    r = dense.agg(F.min("k"), F.max("k"), F.count_distinct("k")).first()
    assert tuple(r) == (101, 100 + n, n)
    again = dense_keys(trips.repartition(3), "k", sources.SOURCE_PATH, sources.ROW_INDEX, key_base=100)
    assert dense.exceptAll(again).count() == 0


def test_stable_keys_of_files_with_one_name(spark, sf0001, sf001):
    def keys(*folders):
        files = [sources.read_trips(spark, f"{f}/trip_records.parquet", with_position=True) for f in folders]
        return [model.stable_trip_keys(f).select("trip_key") for f in files]

    small, large = keys(sf0001, sf001)
    assert small.intersect(large).count() == 0
    assert small.distinct().count() == small.count()
    assert keys(sf0001)[0].exceptAll(small).count() == 0


def test_tables_are_found_by_uri_as_files_and_folders(spark, sf0001, tmp_path):
    zones = spark.read.parquet(f"{sf0001}/zone_lookup.parquet")
    trips = spark.read.parquet(f"{sf0001}/trip_records.parquet")
    zones.write.parquet(f"{tmp_path}/zone_lookup")
    trips.repartition(3).write.parquet(f"{tmp_path}/trip_records.parquet")
    for folder in (f"{tmp_path}", f"file://{tmp_path}"):
        assert (runs.raw_join_row_counts(spark, folder).collect()
                == runs.raw_join_row_counts(spark, sf0001).collect())


def test_built_tables_keep_their_readers(spark, sf0001):
    first = runs.build_day_zone_aggregate(spark, sf0001)
    second = runs.build_day_zone_aggregate(spark, sf0001)
    assert first.count() == second.count() == runs.current_table(spark, sf0001, "aggregate_trip_day_zone").count()
    assert set(second.inputFiles()) == set(
        runs.current_table(spark, sf0001, "aggregate_trip_day_zone").inputFiles())
    assert not set(first.inputFiles()) & set(second.inputFiles())


def test_overlap_shuffles_each_file_once(spark, sf0001):
    plan = runs.batch_overlap(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1
    assert "Join" not in plan
