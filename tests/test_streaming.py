"""Streaming jobs: restarts lose nothing and count nothing twice.

The event table is staged as several files in received order, the way a queue
lands deliveries, and the jobs run in separate runs over a growing folder: a
run processes what has arrived and stops, the next run resumes from the
checkpoint. Redeliveries straddle the runs.
"""

from __future__ import annotations

import os
import random
from datetime import timedelta

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from tests.compare import assert_same_rows
from tripstar import streaming

N_FILES = 6


def staged_files(source: str, landing: str) -> list:
    table = pq.read_table(source)
    table = table.take(pc.sort_indices(table, sort_keys=[("received_at", "ascending")]))
    step = -(-table.num_rows // N_FILES)
    return [(f"{landing}/part-{i:03d}.parquet", table.slice(i * step, step))
            for i in range(N_FILES)]


def run_in_stages(spark, source: str, landing: str, start):
    """Land the files in three groups; after each group run ``start`` to completion."""
    files = staged_files(source, landing)
    schema = spark.read.parquet(source).schema
    for group in (files[:2], files[2:4], files[4:]):
        for path, part in group:
            pq.write_table(part, path)
            # A second apart: files of the same time are read in any order.
            time = 1_700_000_000 + int(path[-11:-8])
            os.utime(path, (time, time))
        stream = streaming.event_stream(spark, landing, schema, max_files_per_trigger=1)
        queries = start(stream)
        for q in queries if isinstance(queries, list) else [queries]:
            q.awaitTermination()
            assert q.exception() is None


def batch_valid(spark, source):
    validated = streaming.validate_events(spark.read.parquet(source))
    return validated.where("is_valid").drop("is_valid", "reason")


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_trip_summary_across_restarts(spark, tmp_path, folder):
    from tests.conftest import data_root
    source = f"{data_root()}/{folder}/trip_events.parquet"
    landing, out = tmp_path / "landing", str(tmp_path / "out")
    landing.mkdir()
    run_in_stages(spark, source, str(landing),
                  lambda s: streaming.start_trip_summary(s, out))
    got = streaming.read_day_zone(spark, out)
    want = streaming.day_zone_counts(streaming.earliest_deliveries(batch_valid(spark, source)))
    assert_same_rows(got.collect(), want.select(*got.columns).collect())

    events = spark.read.parquet(source)
    schema = streaming.validate_events(events).schema
    quarantined = streaming.read_quarantine(spark, out, schema)
    invalid = streaming.validate_events(events).where(~F.col("is_valid"))
    assert_same_rows(quarantined.select(*invalid.columns).collect(), invalid.collect())
    validated = streaming.read_validated(spark, out, schema)
    assert validated.count() == events.count()


def test_dedup_keeps_earliest_delivery_across_restarts(spark, tmp_path, odd_dir):
    source = f"{odd_dir}/trip_events.parquet"
    landing, out = tmp_path / "landing", str(tmp_path / "out")
    landing.mkdir()

    def start(stream):
        valid = streaming.validate_events(stream).where("is_valid").drop("is_valid", "reason")
        return streaming.start_dedup(valid, out)

    run_in_stages(spark, source, str(landing), start)
    got = streaming.read_dedup(spark, out)
    want = streaming.earliest_deliveries(batch_valid(spark, source)).select(*got.columns)
    assert got.count() == got.select("event_id").distinct().count()
    assert_same_rows(got.collect(), want.collect())


def test_validation_reasons(spark):
    rows = [
        (1, "2026-03-01 10:00:00", None, 5),
        (2, "2026-03-01 10:00:00", "2026-03-01 09:00:00", None),
        (3, "2026-03-01 10:00:00", "2099-01-01 00:00:00", 5),
        (4, "2026-03-01 10:00:00", "2026-03-01 10:00:00", 5),
        (5, "2026-03-01 10:00:00", None, None),
    ]
    df = spark.createDataFrame(rows, "event_id bigint, r string, p string, PULocationID int").select(
        "event_id", F.to_timestamp_ntz("r").alias("received_at"),
        F.to_timestamp_ntz("p").alias("tpep_pickup_datetime"), "PULocationID")
    got = {r["event_id"]: (r["is_valid"], r["reason"])
           for r in streaming.validate_events(df).collect()}
    assert got == {
        1: (False, "missing_pickup_time"),
        2: (False, "missing_pickup_zone"),
        3: (False, "pickup_after_receipt"),
        4: (True, None),
        5: (False, "missing_pickup_time"),
    }


def test_read_day_zone_before_any_commit(spark, tmp_path):
    assert streaming.read_day_zone(spark, str(tmp_path)).count() == 0


def test_hot_event_reduces_to_its_earliest_delivery(spark, sf0001):
    # Deliveries made up for this test: event -1 takes a third of all rows,
    # redelivered at shuffled times; two deliveries share its earliest instant.
    rng = random.Random(5)
    base = batch_valid(spark, f"{sf0001}/trip_events.parquet").limit(400)
    rows = [r.asDict() for r in base.collect()]
    hot = dict(rows[0], event_id=-1, trip_distance=1.25)
    times = [hot["received_at"].replace(microsecond=0) + timedelta(seconds=rng.randint(0, 10_000))
             for _ in range(200)]
    first = min(times)
    deliveries = [dict(hot, received_at=t) for t in times]
    deliveries.append(dict(hot, received_at=first, trip_distance=None))
    events = spark.createDataFrame(rows + deliveries, base.schema).repartition(4)
    got = streaming.earliest_per_batch(events).where("event_id = -1").collect()
    assert len(got) == 1
    assert (got[0]["received_at"], got[0]["trip_distance"]) == (first, 1.25)
    reduced = streaming.earliest_per_batch(events)
    want = streaming.earliest_deliveries(events).select(*reduced.columns)
    assert_same_rows(reduced.collect(), want.collect())


def test_a_backlog_comes_in_several_batches_from_any_path(spark, tmp_path, sf0001):
    events = spark.read.parquet(f"{sf0001}/trip_events.parquet")
    events.repartition(4).write.parquet(f"{tmp_path}/in")
    stream = streaming.event_stream(spark, f"file://{tmp_path}/in", max_bytes_per_trigger=1)
    query = streaming.start_validation(stream, f"{tmp_path}/out")
    query.awaitTermination()
    assert len(list((tmp_path / "out/validated").glob("batch=*"))) >= 4
    schema = streaming.validate_events(events).schema
    assert streaming.read_validated(spark, f"{tmp_path}/out", schema).count() == events.count()
    one_file = streaming.event_stream(spark, f"file://{sf0001}/trip_events.parquet")
    streaming.start_validation(one_file, f"{tmp_path}/single").awaitTermination()
    assert streaming.read_validated(spark, f"{tmp_path}/single", schema).count() == events.count()


def test_old_versions_of_a_table_are_removed(spark, tmp_path, sf0001, monkeypatch):
    monkeypatch.setattr(streaming, "KEPT_VERSIONS", 2)
    events = spark.read.parquet(f"{sf0001}/trip_events.parquet").where("tpep_pickup_datetime IS NOT NULL")
    events.repartition(4).write.parquet(f"{tmp_path}/in")
    stream = streaming.event_stream(spark, f"{tmp_path}/in", max_files_per_trigger=1)
    streaming.start_delay_bands(stream, f"{tmp_path}/out").awaitTermination()
    assert len(list((tmp_path / "out/delay_bands/versions").iterdir())) == 2
    total = streaming.read_delay_bands(spark, f"{tmp_path}/out").agg({"event_count": "sum"}).first()[0]
    assert total == events.select("event_id").distinct().count()


def test_files_may_be_read_in_any_order(spark, tmp_path, odd_dir):
    source, landing, out = f"{odd_dir}/trip_events.parquet", tmp_path / "landing", str(tmp_path / "out")
    landing.mkdir()
    for n, (path, part) in enumerate(reversed(staged_files(source, str(landing)))):
        pq.write_table(part, path)
        os.utime(path, (1_700_000_000 + n, 1_700_000_000 + n))
    events = streaming.event_stream(spark, str(landing), max_files_per_trigger=1)
    valid = streaming.validate_events(events).where("is_valid").drop("is_valid", "reason")
    for start in (streaming.start_dedup, streaming.start_day_zone, streaming.start_delay_bands):
        start(valid, out).awaitTermination()
    first = streaming.earliest_deliveries(batch_valid(spark, source))
    for got, want in ((streaming.read_dedup(spark, out), first),
                      (streaming.read_day_zone(spark, out), streaming.day_zone_counts(first)),
                      (streaming.read_delay_bands(spark, out), streaming.delay_bands(first))):
        assert_same_rows(got.collect(), want.select(*got.columns).collect())


def test_a_version_is_added_up_in_several_tasks(spark, tmp_path, sf0001, monkeypatch):
    task = F.udf(lambda: TaskContext.get().partitionId(), "int").asNondeterministic()
    add = streaming._add_day_zones
    monkeypatch.setattr(streaming, "_add_day_zones", lambda *tables: add(*tables).withColumn("task", task()))
    events = streaming.event_stream(spark, f"{sf0001}/trip_events.parquet")
    valid = streaming.validate_events(events).where("is_valid").drop("is_valid", "reason")
    streaming.start_day_zone(valid, str(tmp_path)).awaitTermination()
    table = streaming.read_day_zone(spark, str(tmp_path))
    assert table.select("task").distinct().count() > 1
    assert len(table.inputFiles()) == 1
