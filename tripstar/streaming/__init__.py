"""Trip events as a stream: validate, deduplicate and keep a day-by-zone table.

A queue delivers finished-trip events; some are delivered again later (same
``event_id``), some arrive days late, and a few are broken. The jobs here run
as Structured Streaming queries over a folder the queue's deliveries land in:

* :func:`start_validation` separates valid deliveries from invalid ones and
  keeps the invalid ones in a quarantine output, with the failed rule;
* :func:`start_dedup` keeps each event once, as its earliest delivery,
  however late a redelivery comes and in whatever order files are read;
* :func:`start_day_zone` keeps trips per pickup day and zone, by event time, so
  a late event updates its own day;
* :func:`start_trip_summary` runs validation with quarantine and the day-by-zone
  table together: the whole streaming job.

Every query keeps its progress and state in a checkpoint folder, so a stopped
query resumes where it left off: no event is lost or counted twice, including
redeliveries that straddle a restart. Outputs written per micro-batch are
keyed by the batch id and overwritten on replay, which makes them exactly-once.

An event's earliest delivery may be read after a later one, as files are taken
by modification time and not by what they hold. Tables over events are therefore
kept with retractions: Spark's streaming state remembers each event's deliveries,
and when an earlier one arrives, the delivery counted so far is subtracted and
the new one added. A micro-batch costs as much as its own events, however long
the history is.
"""

from __future__ import annotations

import re
from collections.abc import Callable

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tripstar.functions import date_key
from tripstar.plans import model
from tripstar.session import new_id
from tripstar.sources import folder_entries, newest_version, path_kind, remove_folder

# Validation rules, in the order they are tested; the first failure is the reason.
REASONS = ("missing_pickup_time", "missing_pickup_zone", "pickup_after_receipt")

# Files of a micro-batch: enough to fill a cluster, little enough for each task's memory.
BATCH_BYTES = 10 << 30


def event_stream(spark: SparkSession, path: str, schema: T.StructType | None = None,
                 max_files_per_trigger: int | None = None,
                 max_bytes_per_trigger: int = BATCH_BYTES) -> DataFrame:
    """Stream the Parquet files of ``path`` (a folder, or one file) in arrival order.

    The schema is taken from the files unless given. A backlog is taken in
    micro-batches of about ``max_bytes_per_trigger`` (or of that many files), so
    that memory doesn't grow with it. A single file is streamed as its folder
    filtered to that file's name.
    """
    if schema is None:
        schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    else:
        reader = reader.option("maxBytesPerTrigger", str(max_bytes_per_trigger))
    if path_kind(spark, path) == "file":
        path, name = path.rsplit("/", 1) if "/" in path else (".", path)
        reader = reader.option("pathGlobFilter", name)
    return reader.parquet(path)


def validate_events(events: DataFrame) -> DataFrame:
    """Add ``is_valid`` and ``reason`` to each delivery (batch or stream).

    Valid: pickup time present, pickup zone present, pickup not after
    receipt. ``reason`` names the first failed rule, NULL when valid. Other
    oddities (negative distance, unknown zone, missing dropoff) do not
    invalidate an event.
    """
    pickup, zone, received = (F.col("tpep_pickup_datetime"), F.col("PULocationID"),
                              F.col("received_at"))
    reason: Column = (F.when(pickup.isNull(), F.lit(REASONS[0]))
                      .when(zone.isNull(), F.lit(REASONS[1]))
                      .when(pickup > received, F.lit(REASONS[2])))
    return events.withColumn("reason", reason).select(
        *events.columns, F.col("reason").isNull().alias("is_valid"), "reason")


def day_zone_counts(events: DataFrame, weight: Column | int = 1) -> DataFrame:
    """Trips, distance sum and distance count per pickup day and zone.

    ``events`` holds each event once; distances are summed as delivered,
    negatives included. ``weight`` is -1 for an event to take back.
    """
    return (events
            .groupBy(date_key("tpep_pickup_datetime").alias("pickup_date_key"),
                     F.col("PULocationID").alias("pickup_zone_key"))
            .agg(F.sum(F.lit(weight)).alias("trip_count"),
                 F.sum(F.col("trip_distance") * weight).alias("distance_sum"),
                 F.sum(F.when(F.col("trip_distance").isNull(), 0).otherwise(weight)).alias("distance_count")))


def _add_day_zones(counted: DataFrame, change: DataFrame) -> DataFrame:
    """A day-by-zone table with the changes of a micro-batch added."""
    return model.merge_summaries(counted, change).where("trip_count != 0").withColumn(
        "distance_sum", F.when(F.col("distance_count") != 0, F.col("distance_sum")))


def _checkpoint(out_root: str, name: str) -> str:
    return f"{out_root}/_checkpoints/{name}"


def _trigger(writer, available_now: bool, interval: str | None):
    if available_now:
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=interval or "30 seconds")


def start_validation(events: DataFrame, out_root: str, available_now: bool = True,
                     interval: str | None = None) -> StreamingQuery:
    """Validate a delivery stream; write all deliveries and the quarantine.

    ``<out_root>/validated`` holds every delivery with ``is_valid`` and
    ``reason``; ``<out_root>/quarantine`` holds the invalid ones. Each
    micro-batch writes into its own folder, replaced on replay.
    """
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        part = f"batch={batch_id:012d}"
        batch.write.mode("overwrite").parquet(f"{out_root}/validated/{part}")
        batch.where(~F.col("is_valid")).write.mode("overwrite").parquet(
            f"{out_root}/quarantine/{part}")
        batch.unpersist()

    writer = (validate_events(events).writeStream.foreachBatch(write_batch)
              .option("checkpointLocation", _checkpoint(out_root, "validation")))
    return _trigger(writer, available_now, interval).start()


def _read_batches(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    if path_kind(spark, path) is None:
        return spark.createDataFrame([], schema)
    return spark.read.parquet(path).drop("batch")


def read_validated(spark: SparkSession, out_root: str, schema: T.StructType) -> DataFrame:
    """Every delivery the validation stream has processed, with its verdict."""
    return _read_batches(spark, f"{out_root}/validated", schema)


def read_quarantine(spark: SparkSession, out_root: str, schema: T.StructType) -> DataFrame:
    """The invalid deliveries the validation stream has set aside."""
    return _read_batches(spark, f"{out_root}/quarantine", schema)


def delivery_order(columns: list[str]) -> list[str]:
    """Columns that order an event's deliveries: ``received_at`` first.

    Deliveries received at the same instant are ordered by their remaining
    columns in table order, NULLs last, so the choice of the earliest
    delivery never depends on the order rows arrive in.
    """
    return ["received_at"] + [c for c in columns if c not in ("event_id", "received_at")]


def _first_per_event(columns: list[str]) -> Callable:
    """A function for ``mapInArrow`` that leaves a partition one row per event, its earliest delivery.

    Every Arrow batch is cut down with a vectorised sort, then the reduced
    batches are merged the same way, so memory is bounded by the distinct events
    of a partition. The function is made here so that it travels to the
    executors by value.
    """
    sort_keys = [("event_id", "ascending")] + [(c, "ascending") for c in delivery_order(columns)]

    def first_per_event(table: pa.Table) -> pa.Table:
        table = table.sort_by(sort_keys, null_placement="at_end")
        n = table.num_rows
        if n <= 1:
            return table
        ids = table.column("event_id")
        changed = pc.not_equal(ids.slice(1), ids.slice(0, n - 1)).combine_chunks()
        return table.filter(pa.concat_arrays([pa.array([True]), changed]))

    def reduce_partition(batches):
        reduced = [first_per_event(pa.Table.from_batches([b])) for b in batches if b.num_rows]
        if reduced:
            yield from first_per_event(pa.concat_tables(reduced)).to_batches()

    return reduce_partition


def earliest_per_batch(valid_events: DataFrame) -> DataFrame:
    """Within each micro-batch, keep each event's earliest delivery.

    Partitions are reduced twice: as they come, so that the shuffle by
    ``event_id`` carries at most one row per event and input partition however
    often an event was redelivered, and again after the shuffle, where all rows
    of an event meet.
    """
    reduce_partition = _first_per_event(valid_events.columns)
    partitions = int(valid_events.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    schema = valid_events.schema
    return (valid_events.mapInArrow(reduce_partition, schema)
            .repartition(partitions, "event_id")
            .mapInArrow(reduce_partition, schema))


def earliest_deliveries(valid_events: DataFrame) -> DataFrame:
    """Each event once, as its earliest delivery (batch).

    Deliveries are ordered as in :func:`delivery_order`; each sort key is
    paired with its NULL flag so that NULLs sort last.

    Settles what micro-batches have stored, and recounts stored deliveries
    (repairs, audits). ``min_by`` over a struct of the columns runs with partial
    aggregation, so a hot event id is reduced before the shuffle.
    """
    cols = [c for c in valid_events.columns if c != "event_id"]
    rank = F.struct(*[x for c in delivery_order(valid_events.columns)
                      for x in (F.col(c).isNull(), F.col(c))])
    first = F.min_by(F.struct(*cols), rank).alias("_first")
    return (valid_events.groupBy("event_id").agg(first)
            .select("event_id", *[F.col(f"_first.{c}").alias(c) for c in cols]))


# Stored micro-batches are merged ten at a time, so few folders are left to read.
MERGE = 10
_SPAN = re.compile(r"batches-(\d+)-(\d+)")


def _span(first: int, last: int) -> str:
    """Folder of the deliveries of micro-batches ``first`` to ``last``."""
    return f"batches-{first:012d}-{last:012d}"


def stored_spans(spark: SparkSession, folder: str) -> list[str]:
    """The fewest complete folders that hold every stored micro-batch once, oldest first."""
    ends: dict[int, list[int]] = {}
    for first, last in (map(int, m.groups()) for m in map(_SPAN.fullmatch, folder_entries(spark, folder)) if m):
        ends.setdefault(first, []).append(last)
    spans, at = [], 0
    while at in ends:
        complete = (_span(at, last) for last in sorted(ends[at], reverse=True))
        found = next((name for name in complete if path_kind(spark, f"{folder}/{name}/_SUCCESS")), None)
        if found is None:
            break
        spans.append(found)
        at = int(_SPAN.fullmatch(found).group(2)) + 1
    return spans


def start_dedup(valid_events: DataFrame, out_root: str, available_now: bool = True,
                interval: str | None = None) -> StreamingQuery:
    """Store deliveries under ``<out_root>/deliveries``; :func:`read_dedup` returns each event once.

    A micro-batch stores at most one delivery per event and input partition.
    Every tenth micro-batch merges the last ten folders into one with each event
    once, every hundredth merges ten of those, and so on: a delivery is rewritten
    once for every digit of the number of micro-batches, and no more than nine
    folders of each size are read. Merged folders that this query has written since
    it was started are removed at the next merge, when readers who had
    opened them are done. A replayed micro-batch replaces its own folders.
    """
    folder, schema = f"{out_root}/deliveries", valid_events.schema
    written: set[str] = set()
    merged: list[str] = []

    def write_batch(batch: DataFrame, number: int) -> None:
        def store(deliveries: DataFrame, first: int) -> None:
            name = _span(first, number)
            deliveries.write.mode("overwrite").parquet(f"{folder}/{name}")
            written.add(name)

        store(batch.mapInArrow(_first_per_event(schema.names), schema), number)
        # Merged in a session of its own, where small results become few files.
        spark, size = batch.sparkSession.newSession(), MERGE
        while (number + 1) % size == 0:
            step = size // MERGE
            parts = [_span(n, n + step - 1) for n in range(number + 1 - size, number + 1, step)]
            stored = spark.read.schema(schema).parquet(*[f"{folder}/{part}" for part in parts])
            store(earliest_deliveries(stored), number + 1 - size)
            while merged:
                remove_folder(spark, f"{folder}/{merged.pop()}")
            merged.extend(written.intersection(parts))
            size *= MERGE

    writer = (valid_events.writeStream.foreachBatch(write_batch)
              .option("checkpointLocation", _checkpoint(out_root, "deliveries")))
    return _trigger(writer, available_now, interval).start()


def read_dedup(spark: SparkSession, out_root: str) -> DataFrame:
    """Each event that :func:`start_dedup` has processed, as its earliest delivery."""
    folder = f"{out_root}/deliveries"
    stored = spark.read.parquet(*[f"{folder}/{name}" for name in stored_spans(spark, folder)])
    return earliest_deliveries(stored).select(*stored.columns)


def _event_history(valid_events: DataFrame) -> DataFrame:
    """The deliveries of each event that has a new one, from Spark's streaming state.

    ``deliveries`` has one entry per micro-batch that delivered the event, marked
    with that micro-batch's time. Entries compare by :func:`delivery_order`.
    """
    entry = [x for c in delivery_order(valid_events.columns)
             for x in (F.col(c).isNull().alias(f"no_{c}"), F.col(c))]
    return (earliest_per_batch(valid_events)
            .select("event_id", F.struct(*entry, F.current_timestamp().alias("read_at")).alias("delivery"))
            .groupBy("event_id").agg(F.collect_list("delivery").alias("deliveries")))


def _changes(history: DataFrame, columns: list[str]) -> DataFrame:
    """Deliveries that count from this micro-batch on (``weight`` 1) and those that no longer do (-1)."""
    newest = F.array_max(F.transform("deliveries", lambda d: d["read_at"]))
    before = F.array_min(F.filter("deliveries", lambda d: d["read_at"] < F.col("newest")))
    change = F.explode(F.array(F.struct(F.lit(1).alias("weight"), F.col("now").alias("delivery")),
                               F.struct(F.lit(-1).alias("weight"), F.col("before").alias("delivery"))))
    return (history.withColumn("newest", newest)
            .select("event_id", F.array_min("deliveries").alias("now"), before.alias("before"))
            .where(F.col("before").isNull() | (F.col("now") != F.col("before")))
            .select("event_id", change.alias("change")).where("change.delivery IS NOT NULL")
            .select("change.weight", *[c if c == "event_id" else F.col(f"change.delivery.{c}").alias(c) for c in columns]))


# Versions of a table that stay for readers who have just opened them.
KEPT_VERSIONS = 10


def _start_table(valid_events: DataFrame, count: Callable[[DataFrame, Column], DataFrame],
                 add: Callable[[DataFrame, DataFrame], DataFrame], out_root: str, name: str,
                 available_now: bool, interval: str | None) -> StreamingQuery:
    """Keep a small table over events, each counted once, by its earliest delivery.

    Each micro-batch writes a version: the one before, with what changed added.
    ``count`` counts weighted events and ``add`` adds such counts to a table. The
    versions are numbered like the micro-batches, so a replayed one starts from the
    same version again and replaces what it had written. Older versions that this query
    has written since it was started are removed.
    """
    folder, written = f"{out_root}/{name}/versions", []

    def write_batch(history: DataFrame, number: int) -> None:
        spark = history.sparkSession
        table = count(_changes(history, valid_events.columns), F.col("weight"))
        before = spark.read.parquet(f"{folder}/{number - 1:012d}") if number else table.limit(0)
        path = f"{folder}/{number:012d}"
        # Dealt anew, so that only the finished rows meet in one task and not the sums of all partitions.
        add(before, table).repartition(1).write.mode("overwrite").parquet(path)
        written.append(path)
        if len(written) > KEPT_VERSIONS:
            remove_folder(spark, written.pop(0))

    writer = (_event_history(valid_events).writeStream.outputMode("update").foreachBatch(write_batch)
              .option("checkpointLocation", _checkpoint(out_root, name)))
    return _trigger(writer, available_now, interval).start()


def _read_table(spark: SparkSession, out_root: str, name: str, schema: str) -> DataFrame:
    """The newest complete version of a streamed table, empty before any."""
    newest = newest_version(spark, f"{out_root}/{name}/versions")
    return spark.read.parquet(newest) if newest else spark.createDataFrame([], schema)


DAY_ZONE_SCHEMA = ("pickup_date_key int, pickup_zone_key int, "
                   "trip_count bigint, distance_sum double, distance_count bigint")


def start_day_zone(valid_events: DataFrame, out_root: str, available_now: bool = True,
                   interval: str | None = None) -> StreamingQuery:
    """Keep the day-by-zone table of valid, deduplicated events up to date.

    Each event counts once, as its earliest delivery (:func:`earliest_deliveries`).
    The table is bounded by days times zones, not by the number of events.
    """
    return _start_table(valid_events, day_zone_counts, _add_day_zones, out_root, "day_zone", available_now, interval)


def read_day_zone(spark: SparkSession, out_root: str) -> DataFrame:
    """The day-by-zone table as of the last micro-batch (empty before any)."""
    return _read_table(spark, out_root, "day_zone", DAY_ZONE_SCHEMA)


def settle_month(trips: DataFrame, month: str, out_root: str) -> None:
    """Store the figures of a month's complete trip file, to stand in for the streamed ones.

    Only trips with a pickup in ``month`` ('yyyy-MM') count. Settling a month again replaces its figures.
    """
    in_month = F.date_format("tpep_pickup_datetime", "yyyy-MM") == month
    fact = model.build_fact_trip(trips.where(in_month), keyed=False)
    model.build_day_zone_aggregate(fact).write.parquet(f"{out_root}/settled/{month}/{new_id()}")


def read_settled(spark: SparkSession, out_root: str) -> DataFrame:
    """The day-by-zone table with settled months as settled and all other days as streamed.

    ``streamed_trip_count`` is what the stream has for the same day and zone, now: events that
    arrive later change it, but no figure of a settled month. A pair that only the stream
    has gets no trips there.
    """
    settled, months = spark.createDataFrame([], DAY_ZONE_SCHEMA), folder_entries(spark, f"{out_root}/settled")
    for month in months:
        newest = newest_version(spark, f"{out_root}/settled/{month}")
        settled = settled.union(spark.read.parquet(newest).select(*settled.columns)) if newest else settled
    keys, figures = model.SUMMARY_KEYS, model.SUMMARY_COLUMNS[2:]
    sides = [df.select(*keys, *[(F.col(c) if side == own else F.lit(None)).alias(f"{own}_{c}")
                                for own in ("settled", "streamed") for c in figures])
             for side, df in (("settled", settled), ("streamed", read_day_zone(spark, out_root)))]
    both = sides[0].union(sides[1]).groupBy(*keys).agg(
        *[F.max(c).alias(c) for c in sides[0].columns if c not in keys])
    is_settled = F.floor(F.col("pickup_date_key") / 100).isin([int(m.replace("-", "")) for m in months])
    chosen = {c: F.when(is_settled, F.col(f"settled_{c}")).otherwise(F.col(f"streamed_{c}")) for c in figures}
    return both.select(*keys, F.coalesce(chosen["trip_count"], F.lit(0)).alias("trip_count"),
                       chosen["distance_sum"].alias("distance_sum"),
                       F.coalesce(chosen["distance_count"], F.lit(0)).alias("distance_count"),
                       F.coalesce("streamed_trip_count", F.lit(0)).alias("streamed_trip_count"))


def delay_bands(events: DataFrame, weight: Column | int = 1) -> DataFrame:
    """Events per band of delay between dropoff and receipt.

    ``seconds`` is under a minute, ``minutes`` under an hour, ``hours`` under a
    day and ``days`` anything longer; ``unknown`` has no dropoff time, or one
    after receipt. ``weight`` is -1 for an event to take back.
    """
    received, finished = F.col("received_at"), F.col("tpep_dropoff_datetime")
    band = F.when(finished.isNull() | (finished > received), "unknown")
    for name, limit in (("seconds", "1 minute"), ("minutes", "1 hour"), ("hours", "24 hours")):
        band = band.when(received < finished + F.expr(f"interval {limit}"), name)
    return events.groupBy(band.otherwise("days").alias("delay_band")).agg(F.sum(F.lit(weight)).alias("event_count"))


def _add_delay_bands(counted: DataFrame, change: DataFrame) -> DataFrame:
    """A delay table with the changes of a micro-batch added."""
    return (counted.unionByName(change).groupBy("delay_band").agg(F.sum("event_count").alias("event_count"))
            .where("event_count != 0"))


def start_delay_bands(valid_events: DataFrame, out_root: str, available_now: bool = True,
                      interval: str | None = None) -> StreamingQuery:
    """Count valid events per delay band, each once, by its earliest delivery."""
    return _start_table(valid_events, delay_bands, _add_delay_bands, out_root, "delay_bands", available_now, interval)


def read_delay_bands(spark: SparkSession, out_root: str) -> DataFrame:
    """Events per delay band as of the last micro-batch (empty before any)."""
    return _read_table(spark, out_root, "delay_bands", "delay_band string, event_count bigint")


def start_trip_summary(events: DataFrame, out_root: str, available_now: bool = True,
                       interval: str | None = None) -> list[StreamingQuery]:
    """The whole streaming job: quarantine invalid deliveries and keep the table.

    Two queries over the same delivery stream, each with its own checkpoint:
    validation (all deliveries and the quarantine) and the day-by-zone table
    over valid deliveries, each event counted once. Stopping and restarting
    them later resumes both without loss or double counting.
    """
    validation = start_validation(events, out_root, available_now, interval)
    valid = validate_events(events).where(F.col("is_valid")).drop("is_valid", "reason")
    table = start_day_zone(valid, out_root, available_now, interval)
    return [validation, table]
