"""All-or-nothing publication, reruns, monthly loads and build comparison."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows
from tripstar.plans import checks, incremental, model, warehouse
from tripstar.sources import SourceError

MARCH, APRIL = "2026-03", "2026-04"


def paths(folder: str) -> dict[str, str]:
    return {t: f"{folder}/{t}.parquet"
            for t in ("trip_records", "zone_lookup", "incoming_trips")}


def summary_rows(df):
    return df.select(*model.SUMMARY_COLUMNS).collect()


def test_rebuild_publishes_and_rerun_replaces(spark, sf0001, scratch):
    p = paths(sf0001)
    first = warehouse.rebuild_warehouse(spark, scratch, p["zone_lookup"],
                                        {MARCH: p["trip_records"]})
    counts = {r["table_name"]: r["row_count"] for r in first.collect()}
    assert counts["fact_trip"] == spark.read.parquet(p["trip_records"]).count()
    m1 = warehouse.find_build(spark, scratch)
    warehouse.rebuild_warehouse(spark, scratch, p["zone_lookup"], {MARCH: p["trip_records"]})
    m2 = warehouse.find_build(spark, scratch)
    assert m2.build_id > m1.build_id
    for table in warehouse.TABLES:
        assert warehouse.read_table(spark, m2, table).count() == counts[table]
    assert_same_rows(summary_rows(warehouse.read_table(spark, m1, "aggregate_trip_day_zone")),
                     summary_rows(warehouse.read_table(spark, m2, "aggregate_trip_day_zone")))


def test_failed_build_leaves_previous_readable(spark, sf0001, scratch, tmp_path):
    p = paths(sf0001)
    warehouse.rebuild_warehouse(spark, scratch, p["zone_lookup"], {MARCH: p["trip_records"]})
    before = warehouse.find_build(spark, scratch)
    expected = summary_rows(warehouse.read_published(spark, scratch, "aggregate_trip_day_zone"))
    # A zone file whose id is not a number, made up for this test: the dimension
    # build fails after the month's fact is already written.
    bad = tmp_path / "bad_zones.csv"
    bad.write_text("LocationID,Borough,Zone,service_zone\n1,North,Alder,Core\nx7,South,Birch,Outer\n")
    with pytest.raises(Exception):
        warehouse.rebuild_warehouse(spark, scratch, str(bad), {MARCH: p["trip_records"]})
    after = warehouse.find_build(spark, scratch)
    assert after.build_id == before.build_id
    assert_same_rows(summary_rows(warehouse.read_published(spark, scratch,
                                                           "aggregate_trip_day_zone")), expected)


def test_strict_build_refuses_failed_checks(spark, sf0001, scratch):
    p = paths(sf0001)
    # The zone list repeats one zone, so the zone-key check fails.
    with pytest.raises(warehouse.BuildError):
        warehouse.rebuild_warehouse(spark, scratch, p["zone_lookup"],
                                    {MARCH: p["trip_records"]}, strict=True)
    with pytest.raises(warehouse.NoPublishedBuild):
        warehouse.find_build(spark, scratch)


def test_missing_source_stops_build(spark, sf0001, scratch):
    p = paths(sf0001)
    with pytest.raises(SourceError):
        warehouse.rebuild_warehouse(spark, scratch, p["zone_lookup"],
                                    {MARCH: f"{sf0001}/no_such_file.parquet"})
    with pytest.raises(warehouse.NoPublishedBuild):
        warehouse.read_published(spark, scratch, "aggregate_trip_day_zone")


def test_load_month_equals_full_rebuild_and_is_idempotent(spark, sf0001, scratch, tmp_path):
    p = paths(sf0001)
    warehouse.rebuild_warehouse(spark, scratch, p["zone_lookup"], {MARCH: p["trip_records"]})
    a = warehouse.find_build(spark, scratch)
    months = incremental.load_month(spark, scratch, p["incoming_trips"], APRIL)
    got = {r["source_month"]: (r["raw_rows"], r["fact_rows"]) for r in months.collect()}
    n_march = spark.read.parquet(p["trip_records"]).count()
    n_april = spark.read.parquet(p["incoming_trips"]).count()
    assert got == {MARCH: (n_march, n_march), APRIL: (n_april, n_april)}
    b = warehouse.find_build(spark, scratch)

    full_root = str(tmp_path / "full")
    full = incremental.rebuild_multi_month(
        spark, full_root, p["zone_lookup"],
        {MARCH: p["trip_records"], APRIL: p["incoming_trips"]})
    assert_same_rows(summary_rows(warehouse.read_table(spark, b, "aggregate_trip_day_zone")),
                     summary_rows(full))
    full_dates = warehouse.read_published(spark, full_root, "dim_date")
    assert_same_rows(warehouse.read_table(spark, b, "dim_date").collect(), full_dates.collect())

    incremental.load_month(spark, scratch, p["incoming_trips"], APRIL)
    c = warehouse.find_build(spark, scratch)
    same = {r["table_name"]: r for r in incremental.compare_builds(spark, b, c).collect()}
    for table, r in same.items():
        assert r["only_in_a"] == 0 and r["only_in_b"] == 0, table
    keys_b = warehouse.read_table(spark, b, "fact_trip").select("trip_key")
    keys_c = warehouse.read_table(spark, c, "fact_trip").select("trip_key")
    assert keys_b.exceptAll(keys_c).count() == 0

    diff = {r["table_name"]: r for r in incremental.compare_builds(spark, a, b).collect()}
    assert diff["fact_trip"]["only_in_a"] == 0
    assert diff["fact_trip"]["only_in_b"] == n_april
    assert diff["dim_zone"]["only_in_a"] == diff["dim_zone"]["only_in_b"] == 0


def test_fact_keys_unique_across_months(spark, sf0001, scratch):
    p = paths(sf0001)
    warehouse.rebuild_warehouse(spark, scratch, p["zone_lookup"],
                                {MARCH: p["trip_records"], APRIL: p["incoming_trips"]})
    fact = warehouse.read_published(spark, scratch, "fact_trip")
    r = fact.agg(F.count(F.lit(1)).alias("n"), F.count_distinct("trip_key").alias("d"),
                 F.count_if(F.col("trip_key").isNull()).alias("nulls")).first()
    assert r["n"] == r["d"] and r["nulls"] == 0
    months = {row["source_month"] for row in fact.select("source_month").distinct().collect()}
    assert months == {MARCH, APRIL}


def test_check_rerun_does_not_double(spark, sf0001, scratch):
    trips = spark.read.parquet(f"{sf0001}/trip_records.parquet")
    summary = model.build_day_zone_aggregate(model.build_fact_trip(trips, keyed=False))
    r = warehouse.check_rerun(summary, f"{scratch}/aggregate").first()
    assert r["aggregate_rows"] == r["rows_after_rerun_check"] == summary.count()


def test_published_tables_answer_sql(spark, sf0001, scratch):
    p = paths(sf0001)
    warehouse.rebuild_warehouse(spark, scratch, p["zone_lookup"], {MARCH: p["trip_records"]})
    warehouse.register_views(spark, scratch)
    n = spark.sql("SELECT COUNT(*) FROM fact_trip").first()[0]
    assert n == spark.read.parquet(p["trip_records"]).count()
    assert spark.sql("SELECT SUM(trip_count) FROM aggregate_trip_day_zone").first()[0] == n


def reports(spark, root):
    return {b["build_id"]: {r["check_name"]: (r["passed"], r["null_key_only"])
                            for r in warehouse.check_report(spark, root, b["build_id"]).collect()}
            for b in warehouse.list_builds(spark, root).collect()}


def test_check_results_are_stored_with_each_build(spark, sf0001, scratch):
    p = paths(sf0001)
    warehouse.rebuild_warehouse(spark, scratch, p["zone_lookup"], {MARCH: p["trip_records"]})
    first = reports(spark, scratch)
    # The zone list repeats one zone.
    assert [r["zone_keys"] for r in first.values()] == [(False, False)]
    incremental.load_month(spark, scratch, p["incoming_trips"], APRIL)
    both = reports(spark, scratch)
    assert len(both) == 2 and first.items() <= both.items()
    m = warehouse.find_build(spark, scratch)
    tables = {t: warehouse.read_table(spark, m, t) for t in warehouse.TABLES}
    raw = sum(spark.read.parquet(p[t]).count() for t in ("trip_records", "incoming_trips"))
    direct = checks.build_check_report(raw, *tables.values())
    assert both[m.build_id] == {r["check_name"]: (r["passed"], r["null_key_only"]) for r in direct.collect()}
    assert len(both[m.build_id]) == 11


def test_loads_that_overlap_keep_both_months(spark, sf0001, scratch, monkeypatch):
    p = paths(sf0001)
    warehouse.rebuild_warehouse(spark, scratch, p["zone_lookup"], {MARCH: p["trip_records"]})
    real, calls = warehouse.verify, []

    def load_another_month_first(*args):
        calls.append(args)
        if len(calls) == 1:
            incremental.load_month(spark, scratch, p["incoming_trips"], "2026-05")
        return real(*args)

    monkeypatch.setattr(warehouse, "verify", load_another_month_first)
    incremental.load_month(spark, scratch, p["incoming_trips"], APRIL)
    m = warehouse.find_build(spark, scratch)
    assert sorted(m.months) == [MARCH, APRIL, "2026-05"]
    assert warehouse.read_table(spark, m, "fact_trip").count() == sum(v.fact_rows for v in m.months.values())


def test_the_build_published_last_is_shown(spark, sf0001, scratch, monkeypatch):
    p = paths(sf0001)
    real, calls = warehouse.verify, []

    def publish_another_build_first(*args):
        calls.append(args)
        if len(calls) == 1:
            warehouse.rebuild_warehouse(spark, scratch, p["zone_lookup"], {APRIL: p["incoming_trips"]})
        return real(*args)

    monkeypatch.setattr(warehouse, "verify", publish_another_build_first)
    warehouse.rebuild_warehouse(spark, scratch, p["zone_lookup"], {MARCH: p["trip_records"]})
    assert list(warehouse.find_build(spark, scratch).months) == [MARCH]


def test_every_file_of_a_month_is_checked(spark, sf0001, scratch, tmp_path):
    p = paths(sf0001)
    empty = f"{tmp_path}/empty.parquet"
    spark.read.parquet(p["trip_records"]).limit(0).write.parquet(empty)
    with pytest.raises(SourceError):
        warehouse.rebuild_warehouse(spark, scratch, p["zone_lookup"], {MARCH: [p["trip_records"], empty]})
    # Files of one month may differ in their columns.
    warehouse.rebuild_warehouse(spark, scratch, p["zone_lookup"], {MARCH: [p["trip_records"], p["incoming_trips"]]})
    m = warehouse.find_build(spark, scratch)
    assert m.row_counts["fact_trip"] == m.months[MARCH].raw_rows == sum(
        spark.read.parquet(p[t]).count() for t in ("trip_records", "incoming_trips"))


def test_a_month_never_leaves_its_keys(spark, sf0001, scratch, monkeypatch):
    p = paths(sf0001)
    monkeypatch.setattr(warehouse, "MONTH_KEYS", 100)
    with pytest.raises(warehouse.BuildError):
        warehouse.rebuild_warehouse(spark, scratch, p["zone_lookup"], {MARCH: p["trip_records"]})
    with pytest.raises(warehouse.NoPublishedBuild):
        warehouse.find_build(spark, scratch)


def test_list_and_read_earlier_builds(spark, sf0001, scratch):
    p = paths(sf0001)
    warehouse.rebuild_warehouse(spark, scratch, p["zone_lookup"], {MARCH: p["trip_records"]})
    first = warehouse.find_build(spark, scratch)
    incremental.load_month(spark, scratch, p["incoming_trips"], APRIL)
    builds = warehouse.list_builds(spark, scratch).collect()
    assert [b["build_id"] for b in builds][1] == first.build_id
    n_march = spark.read.parquet(p["trip_records"]).count()
    n_april = spark.read.parquet(p["incoming_trips"]).count()
    assert [b["fact_trip_rows"] for b in builds] == [n_march + n_april, n_march]
    earlier = warehouse.find_build(spark, scratch, first.build_id)
    assert warehouse.read_table(spark, earlier, "fact_trip").count() == n_march
    with pytest.raises(warehouse.NoPublishedBuild):
        warehouse.find_build(spark, scratch, "no-such-build")
