"""Loading further monthly trip files: validate, compare, load and rebuild.

A new monthly file may drift from the loaded one (a renamed or retyped
column, an added one), carry late rows of the previous month and repeat rows
already delivered. These jobs find such rows and columns before loading, load
a month into a published warehouse without rewriting the other months, and
compare two builds table by table.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripstar.functions import date_key, null_safe_on
from tripstar.operators import multiset_difference_counts
from tripstar.plans import model, warehouse
from tripstar.session import new_id
from tripstar.sources import TRIP_MODEL_COLUMNS, model_trips, read_trips


def month_bounds(month: str) -> tuple[date, date]:
    """First day of ``month`` ('yyyy-MM') and first day of the next month."""
    year, mon = (int(x) for x in month.split("-"))
    start = date(year, mon, 1)
    end = date(year + (mon == 12), mon % 12 + 1, 1)
    return start, end


def _schema_by_lower(schema: T.StructType) -> dict[str, T.StructField]:
    return {f.name.lower(): f for f in schema.fields}


_DIFF_SCHEMA = T.StructType([
    T.StructField("column_name", T.StringType(), False),
    T.StructField("batch_name", T.StringType(), True),
    T.StructField("expected_type", T.StringType(), True),
    T.StructField("batch_type", T.StringType(), True),
    T.StructField("status", T.StringType(), False),
])


def schema_diff_rows(batch: T.StructType, expected: T.StructType) -> list[tuple]:
    """(column_name, batch_name, expected_type, batch_type, status) per column name.

    Names match ignoring case; status is 'missing', 'new', 'type_changed' or
    'same'. A spelling that differs only in case is 'same' unless the type
    differs.
    """
    b, e = _schema_by_lower(batch), _schema_by_lower(expected)
    rows = []
    for key in sorted(set(b) | set(e)):
        bf, ef = b.get(key), e.get(key)
        b_type = bf.dataType.simpleString() if bf else None
        e_type = ef.dataType.simpleString() if ef else None
        if ef is None:
            status = "new"
        elif bf is None:
            status = "missing"
        elif b_type != e_type:
            status = "type_changed"
        else:
            status = "same"
        rows.append((ef.name if ef else bf.name, bf.name if bf else None,
                     e_type, b_type, status))
    return rows


def batch_schema_diff(batch: DataFrame, expected: DataFrame) -> DataFrame:
    """Column-by-column comparison of a new file's schema with the loaded file's."""
    rows = schema_diff_rows(batch.schema, expected.schema)
    return batch.sparkSession.createDataFrame(rows, _DIFF_SCHEMA)


def _string_array(values: Sequence[str]):
    return F.array(*[F.lit(v) for v in values]).cast("array<string>")


def validate_batch(batch: DataFrame, month: str, expected: T.StructType) -> DataFrame:
    """One row describing a new monthly file before it is loaded.

    Counts all rows, rows without a pickup time and rows whose pickup lies
    outside ``month``; lists expected columns the batch lacks, columns whose
    type changed and columns the batch adds (sorted, empty when none). The
    counts take one scan of the pickup column.
    """
    start, end = month_bounds(month)
    diff = schema_diff_rows(batch.schema, expected)
    pickup = F.col(_pickup_name(batch))
    outside = pickup.isNotNull() & (
        (pickup < F.lit(start).cast("timestamp_ntz")) | (pickup >= F.lit(end).cast("timestamp_ntz")))
    return batch.agg(
        F.count(F.lit(1)).alias("batch_rows"),
        F.count_if(pickup.isNull()).alias("rows_without_pickup"),
        F.count_if(outside).alias("rows_outside_month"),
    ).select(
        "batch_rows", "rows_without_pickup", "rows_outside_month",
        _string_array(sorted(r[0] for r in diff if r[4] == "missing")).alias("missing_columns"),
        _string_array(sorted(r[0] for r in diff if r[4] == "type_changed")).alias("changed_types"),
        _string_array(sorted(r[0] for r in diff if r[4] == "new")).alias("new_columns"),
    )


def _pickup_name(df: DataFrame) -> str:
    for c in df.columns:
        if c.lower() == "tpep_pickup_datetime":
            return c
    raise KeyError("tpep_pickup_datetime")


def quarantine_out_of_month(batch: DataFrame, month: str) -> DataFrame:
    """Rows of a new file whose pickup is missing or outside ``month``, with a reason.

    All columns are kept unchanged, repeats included; ``reason`` is
    'missing_pickup' or 'outside_month'.
    """
    start, end = month_bounds(month)
    pickup = F.col(_pickup_name(batch))
    # Filtered on the column itself, so that the scan can skip row groups inside the month.
    return batch.where(pickup.isNull() | (pickup < F.lit(start).cast("timestamp_ntz"))
                       | (pickup >= F.lit(end).cast("timestamp_ntz"))).withColumn(
        "reason", F.when(pickup.isNull(), F.lit("missing_pickup")).otherwise(F.lit("outside_month")))


MODEL_NAMES = tuple(name for name, _ in TRIP_MODEL_COLUMNS)


def mark_delivered(new: DataFrame, loaded: DataFrame) -> DataFrame:
    """The model columns of every new row, with ``delivered``: whether some loaded row equals it.

    NULL equals NULL and values compare exactly. Both files are stacked and
    grouped by the eight columns once. Repeats collapse before that one shuffle,
    so no row is hot however often it occurs; each group is then repeated as
    often as it stands in the new file.
    """
    stacked = (model_trips(new).select(*MODEL_NAMES, F.lit(1).alias("_new"))
               .unionByName(model_trips(loaded).select(*MODEL_NAMES, F.lit(0).alias("_new"))))
    groups = stacked.groupBy(*MODEL_NAMES).agg(F.sum("_new").alias("_times"), F.count(F.lit(1)).alias("_all"))
    return (groups.where("_times > 0").withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_times"))))
            .select(*MODEL_NAMES, (F.col("_all") > F.col("_times")).alias("delivered")))


def batch_overlap(new: DataFrame, loaded: DataFrame) -> DataFrame:
    """Rows of a new file that equal some loaded row on all eight model columns.

    A repeated new row appears as often as it occurs; a new row matching several
    loaded rows appears once.
    """
    return mark_delivered(new, loaded).where("delivered").drop("delivered")


def merge_summary_partials(*summaries: DataFrame) -> DataFrame:
    """Combine day-by-zone summaries of separate files as if built from all at once."""
    return model.merge_summaries(*summaries)


def load_month(spark: SparkSession, root: str, batch_path: str | Sequence[str],
               month: str, strict: bool = False) -> DataFrame:
    """Add or replace one month in the published warehouse.

    The batch's columns are matched by name ignoring case and cast to the
    model's types; columns the model lacks are not loaded. The month's fact,
    summary and calendar are written to new folders (other months' folders are
    reused as they are), checked together with the other months, and published
    with the results. Loading the same month again replaces it with identical
    content, keys included. A load of another month may run at the same time: the
    warehouse then holds both. Returns one row per month now in the warehouse.
    """
    raw_rows = warehouse.check_month_files(spark, {month: batch_path})
    months = _load(spark, root, batch_path, month, raw_rows, strict).months
    return spark.createDataFrame([(m, v.raw_rows, v.fact_rows) for m, v in sorted(months.items())],
                                 "source_month string, raw_rows bigint, fact_rows bigint")


def _load(spark: SparkSession, root: str, batch_path: str | Sequence[str], month: str,
          raw_rows: Mapping[str, int], strict: bool) -> warehouse.Build:
    """Write, check and publish one month, which may be empty."""
    load_id = new_id()
    current = warehouse.find_build(spark, root)
    loaded = warehouse.write_month_loads(spark, root, {month: batch_path}, load_id, raw_rows)
    build = warehouse.Build(root, load_id, current.zones_id, {**current.months, **loaded})
    warehouse.verify(spark, build, strict)
    warehouse.publish(spark, build, loaded, replaces_all=False)
    return build


# Most ranges of days that a scan is asked for; beyond it, neighbouring ranges are joined.
MAX_RANGES = 100


def pickup_days(batch: DataFrame) -> Column:
    """A condition on the pickup time that holds for every day on which ``batch`` has a pickup.

    Successive days make one range, so that the scan it is pushed to can skip files and
    row groups of other days. Only the days reach the driver, at most one for each
    in the calendar. A missing pickup time counts as a day.
    """
    pickup = F.to_date(_pickup_name(batch))
    days = [r[0] for r in batch.select(pickup).distinct().collect()]
    known = sorted(d for d in days if d)
    gaps = sorted(range(1, len(known)), key=lambda i: known[i] - known[i - 1], reverse=True)[:MAX_RANGES - 1]
    cuts = [0, *sorted(i for i in gaps if (known[i] - known[i - 1]).days > 1), len(known)]
    time = F.col("tpep_pickup_datetime")
    wanted = time.isNull() if None in days else F.lit(False)
    for start, end in zip(cuts, cuts[1:]):
        if start < end:
            first, after = (F.lit(d).cast("timestamp_ntz") for d in (known[start], known[end - 1] + timedelta(days=1)))
            wanted = wanted | ((time >= first) & (time < after))
    return wanted


def take_in_month(spark: SparkSession, root: str, batch_path: str | Sequence[str], month: str,
                  expected: T.StructType, strict: bool = False) -> tuple[DataFrame, DataFrame]:
    """Take in a new monthly file: report on it, set aside trips already delivered and load the rest.

    First the report on the file as it came (:func:`validate_batch` against the
    schema ``expected``) is stored, in ``<root>/intake/<id>/report``. The file's rows are
    then stored beside it in ``trips``, those that equal a trip of another month in the
    warehouse in ``delivered=true``. Of the other months only days that occur in the
    new file are read. The remaining rows are loaded with the checks of
    :func:`load_month` and replace whatever the month held before, also when
    none remain. An earlier load of the same month doesn't count as delivered, so taking in
    a file again changes nothing.

    Returns the report and, per pickup date, how many rows were set aside and loaded.
    """
    batch = read_trips(spark, batch_path)
    folder = f"{root}/intake/{new_id()}"
    validate_batch(batch, month, expected).write.parquet(f"{folder}/report")
    build = warehouse.find_build(spark, root)
    others = [m for m in build.months if m != month]
    columns = ", ".join(f"{name} {kind}" for name, kind in TRIP_MODEL_COLUMNS)
    loaded = spark.createDataFrame([], columns)
    if others:
        loaded = (warehouse.read_parts(spark, build, "fact_trip", others).where(pickup_days(batch))
                  .withColumnsRenamed({"pickup_zone_key": "PULocationID", "dropoff_zone_key": "DOLocationID"}))
    mark_delivered(batch, loaded).write.partitionBy("delivered").parquet(f"{folder}/trips")
    marked = spark.read.schema(f"{columns}, delivered boolean").parquet(f"{folder}/trips")
    rest = f"{folder}/trips/delivered=false"
    remaining = marked.where("NOT delivered").count()
    if not remaining:
        spark.createDataFrame([], columns).write.parquet(rest)
    _load(spark, root, rest, month, {month: remaining}, strict)
    per_day = marked.groupBy(date_key("tpep_pickup_datetime").alias("pickup_date_key")).agg(
        F.count(F.lit(1)).alias("batch_rows"),
        F.count_if("delivered").alias("already_delivered_rows"),
        F.count_if(~F.col("delivered")).alias("loaded_rows"))
    return spark.read.parquet(f"{folder}/report"), per_day


def restated_figures(before: DataFrame, after: DataFrame) -> DataFrame:
    """Day-by-zone figures of already published days that a later load changed.

    ``before`` and ``after`` are two versions of the summary. One row per pair of
    a published day and a zone whose trip count differs; a pair that is new on
    such a day had 0 trips and no distance before.
    """
    days = before.select("pickup_date_key").where("pickup_date_key IS NOT NULL").distinct()
    old = before.select(*[F.col(c).alias(f"_{c}") for c in model.SUMMARY_COLUMNS])
    paired = after.join(days, "pickup_date_key", "left_semi").join(
        old, (F.col("pickup_date_key") == F.col("_pickup_date_key"))
        & F.col("pickup_zone_key").eqNullSafe(F.col("_pickup_zone_key")), "left")
    was = F.coalesce("_trip_count", F.lit(0))
    return paired.where(F.col("trip_count") != was).select(
        "pickup_date_key", "pickup_zone_key", was.alias("trip_count_before"),
        F.col("trip_count").alias("trip_count_after"), F.col("_distance_sum").alias("distance_sum_before"),
        F.col("distance_sum").alias("distance_sum_after"))


def rebuild_multi_month(spark: SparkSession, root: str, zone_path: str,
                        trip_files: Mapping[str, str | Sequence[str]],
                        strict: bool = False) -> DataFrame:
    """Full rebuild over several monthly files with drifting schemas.

    Publishes all four tables at once and returns the published day-by-zone
    summary, which equals merging the files' separate summaries.
    """
    warehouse.rebuild_warehouse(spark, root, zone_path, trip_files, strict)
    return warehouse.read_published(spark, root, "aggregate_trip_day_zone")


_COMPARE_SCHEMA = "table_name string, rows_a bigint, rows_b bigint, only_in_a bigint, only_in_b bigint"

# Relative tolerance for summary sums, which depend on summation order.
SUM_RELATIVE_TOLERANCE = 1e-9


def _summary_only_counts(a: DataFrame, b: DataFrame) -> tuple[int, int]:
    """Multiset differences of two summaries, sums compared within a relative tolerance.

    Rows pair up on keys and counts; within such a group the i-th smallest sum
    of one side pairs with the i-th of the other.
    """
    exact = ["pickup_date_key", "pickup_zone_key", "trip_count", "distance_count"]
    w = Window.partitionBy(*exact).orderBy(F.asc_nulls_first("distance_sum"))

    def ranked(df: DataFrame, side: str) -> DataFrame:
        r = df.select(*exact, "distance_sum").withColumn("_occ", F.row_number().over(w))
        return r.select(*[F.col(c).alias(f"{side}_{c}") for c in r.columns])

    ra, rb = ranked(a, "a"), ranked(b, "b")
    keys = exact + ["_occ"]
    joined = ra.join(rb, null_safe_on([ra[f"a_{k}"] for k in keys],
                                      [rb[f"b_{k}"] for k in keys]), "full")
    sa, sb = F.col("a_distance_sum"), F.col("b_distance_sum")
    same_sum = (sa.isNull() & sb.isNull()) | (
        F.abs(sa - sb) <= F.lit(SUM_RELATIVE_TOLERANCE) * F.greatest(F.abs(sa), F.abs(sb)))
    paired = F.col("a__occ").isNotNull() & F.col("b__occ").isNotNull() & F.coalesce(same_sum, F.lit(False))
    row = joined.agg(
        F.count_if(F.col("a__occ").isNotNull() & ~paired).alias("only_a"),
        F.count_if(F.col("b__occ").isNotNull() & ~paired).alias("only_b"),
    ).first()
    return row["only_a"], row["only_b"]


def _compare_facts(spark: SparkSession, a: warehouse.Build, b: warehouse.Build) -> tuple[int, int, int, int]:
    """Fact rows of both builds and their multiset differences.

    Month folders are written once, so a month both builds read from the
    same folder holds the same rows in both: it is counted from the table of loads
    and only the other months are compared row by row, without trip key and
    month tag.
    """
    shared = {m for m, v in a.months.items()
              if m in b.months and b.months[m].load_id == v.load_id}
    rows_a = sum(v.fact_rows for v in a.months.values())
    rows_b = sum(v.fact_rows for v in b.months.values())

    def differing(m: warehouse.Build) -> DataFrame | None:
        months = set(m.months) - shared
        return warehouse.read_parts(spark, m, "fact_trip", months).drop("trip_key", "source_month") if months else None

    da, db = differing(a), differing(b)
    if da is None and db is None:
        return rows_a, rows_b, 0, 0
    if da is None or db is None:
        present = da if da is not None else db
        n = present.count()
        return rows_a, rows_b, (n if da is not None else 0), (n if db is not None else 0)
    d = multiset_difference_counts(da, db)
    return rows_a, rows_b, d["only_a"], d["only_b"]


def compare_builds(spark: SparkSession, a: warehouse.Build, b: warehouse.Build) -> DataFrame:
    """Row counts and multiset differences of two builds, table by table.

    Fact rows are compared without the surrogate key and the month tag, and
    only for months the builds hold in different folders; summary sums
    within a relative 1e-9.
    """
    out = []
    for table in warehouse.TABLES:
        ta, tb = warehouse.read_table(spark, a, table), warehouse.read_table(spark, b, table)
        if table == "fact_trip":
            out.append(("fact_trip", *_compare_facts(spark, a, b)))
            continue
        if table == "aggregate_trip_day_zone":
            only_a, only_b = _summary_only_counts(ta, tb)
            rows = [m.row_counts[table] if table in m.row_counts else t.count()
                    for m, t in ((a, ta), (b, tb))]
            out.append((table, *rows, only_a, only_b))
        else:
            d = multiset_difference_counts(ta, tb)
            out.append((table, d["rows_a"], d["rows_b"], d["only_a"], d["only_b"]))
    return spark.createDataFrame(out, _COMPARE_SCHEMA)
