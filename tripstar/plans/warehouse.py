"""All-or-nothing warehouse builds and reading the published build.

Layout under a warehouse root (any folder the cluster shares)::

    fact_trip/source_month=<m>/load_id=<id>/                 trips of one monthly load
    aggregate_trip_day_zone/source_month=<m>/load_id=<id>/   their day-by-zone summary
    dim_date/source_month=<m>/load_id=<id>/                  the days they span
    dim_zone/load_id=<id>/                                   the zone list of a full rebuild
    loads/build_id=<id>/                                     the loads that a build has published

Data folders are written once and never changed. A build becomes visible when its
rows appear in the table of loads, which is its last step and a single file, so
readers see all of a build or nothing of it; a build that fails before leaves only
folders that nobody reads.

The warehouse holds the newest full rebuild and, of every month loaded after it,
the newest load. Loads of different months therefore never undo each other, also
when they overlap. Summary and calendar are put together from the months' parts
when they are read. The table of loads also keeps the results of each build's checks.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripstar.plans import checks, model
from tripstar.session import new_id
from tripstar.sources import check_sources, path_kind, read_source, read_trips

TABLES = ("dim_zone", "dim_date", "fact_trip", "aggregate_trip_day_zone")
NO_MONTH = "unspecified"
# Trip keys set aside for each month; a load with more trips is refused.
MONTH_KEYS = 10**12

LOADS_SCHEMA = """
    published string, replaces_all boolean, zones_id string, source_month string, load_id string,
    raw_rows bigint, fact_rows bigint, measures map<string, double>, row_counts map<string, bigint>,
    report array<struct<check_name: string, passed: boolean, null_key_only: boolean>>"""


class BuildError(RuntimeError):
    """A build was stopped before publication."""


class NoPublishedBuild(RuntimeError):
    """The warehouse has no completely published build."""


@dataclass
class MonthLoad:
    """One monthly load: its rows, and what the checks have measured of them."""

    load_id: str
    raw_rows: int
    fact_rows: int
    measures: dict = field(default_factory=dict)


@dataclass
class Build:
    """The loads that make up the warehouse after one build."""

    root: str
    build_id: str
    zones_id: str
    months: dict[str, MonthLoad]
    row_counts: dict[str, int] = field(default_factory=dict)
    report: list[tuple[str, bool, bool]] = field(default_factory=list)
    totals: dict = field(default_factory=dict)


def write_table(df: DataFrame, path: str) -> None:
    """Write ``df`` as Parquet at ``path``, replacing any previous content."""
    df.write.mode("overwrite").parquet(path)


def read_loads(spark: SparkSession, root: str) -> DataFrame:
    """Every monthly load ever published, with its build's check results and row counts."""
    if not path_kind(spark, f"{root}/loads"):
        raise NoPublishedBuild(f"no published build under {root}")
    return spark.read.schema(f"{LOADS_SCHEMA}, build_id string").parquet(f"{root}/loads")


def find_build(spark: SparkSession, root: str, build_id: str | None = None) -> Build:
    """The warehouse as it is now, or as it was after an earlier build.

    Raises :class:`NoPublishedBuild` when there is no such build. The table of loads
    has one row per load, so it is small enough to be looked through here.
    """
    build, months = None, {}
    for row in read_loads(spark, root).orderBy("published").collect():
        if build and row["published"] != build["published"]:
            if build["build_id"] == build_id:
                break
            if row["replaces_all"]:
                months = {}
        build = row
        measures = {k: v if k == "distance_sum" or v is None else int(v) for k, v in row["measures"].items()}
        months[row["source_month"]] = MonthLoad(row["load_id"], row["raw_rows"], row["fact_rows"], measures)
    if not build or build_id not in (None, build["build_id"]):
        raise NoPublishedBuild(f"build {build_id or ''} was not published under {root}")
    return Build(root, build["build_id"], build["zones_id"], months, build["row_counts"],
                 [tuple(r) for r in build["report"]])


def publish(spark: SparkSession, build: Build, months: Iterable[str], replaces_all: bool) -> None:
    """Make a build's new ``months`` visible by adding them to the table of loads."""
    published = new_id()
    rows = [(published, replaces_all, build.zones_id, month, load.load_id, load.raw_rows, load.fact_rows,
             {k: None if v is None else float(v) for k, v in load.measures.items()}, build.row_counts, build.report)
            for month, load in build.months.items() if month in months]
    spark.createDataFrame(rows, LOADS_SCHEMA).coalesce(1).write.parquet(f"{build.root}/loads/build_id={build.build_id}")


def _builds(spark: SparkSession, root: str) -> DataFrame:
    """One row per published build."""
    return read_loads(spark, root).groupBy("published", "build_id").agg(
        F.first("row_counts").alias("row_counts"), F.first("report").alias("report"))


def check_report(spark: SparkSession, root: str, build_id: str | None = None) -> DataFrame:
    """The check results stored with a published build, by default the newest.

    Columns as :func:`tripstar.plans.checks.build_check_report`. They are those of
    the time of publication, whatever has been built since.
    """
    return spark.createDataFrame(find_build(spark, root, build_id).report, checks.REPORT_SCHEMA)


def check_reports(spark: SparkSession, root: str) -> DataFrame:
    """The check results stored with every published build, numbered from 1 in order of publication."""
    number = F.row_number().over(Window.orderBy("published")).alias("build_number")
    return _builds(spark, root).select(number, F.explode("report").alias("check")).select("build_number", "check.*")


def list_builds(spark: SparkSession, root: str) -> DataFrame:
    """Every published build, newest first, with its tables' row counts.

    Columns: ``build_id`` and one ``<table>_rows`` column per table.
    """
    return _builds(spark, root).orderBy(F.desc("published")).select(
        "build_id", *[F.col("row_counts")[t].alias(f"{t}_rows") for t in TABLES])


def read_parts(spark: SparkSession, build: Build, table: str, months: Iterable[str] | None = None) -> DataFrame:
    """Rows of ``table`` as loaded for each of ``months`` (by default all), with their ``source_month``."""
    paths = [month_dir(build.root, table, m, build.months[m].load_id)
             for m in sorted(build.months if months is None else months)]
    return spark.read.option("basePath", f"{build.root}/{table}").parquet(*paths).drop("load_id")


def read_table(spark: SparkSession, build: Build, table: str) -> DataFrame:
    """Read one table of a build.

    The summary adds up the months' summaries. The calendar runs from the first
    to the last day of any month, without gaps between them.
    """
    if table == "dim_zone":
        return spark.read.parquet(f"{build.root}/dim_zone/load_id={build.zones_id}")
    if table == "dim_date":
        days = read_parts(spark, build, "dim_date").agg(F.min("date_day"), F.max("date_day")).first()
        return model.calendar(spark, *days)
    if table == "fact_trip":
        return read_parts(spark, build, "fact_trip")
    if table == "aggregate_trip_day_zone":
        return model.merge_summaries(read_parts(spark, build, table))
    raise KeyError(table)


def read_published(spark: SparkSession, root: str, table: str) -> DataFrame:
    """Rows of ``table`` in the newest completely published build.

    The build is looked up once, so the returned frame keeps reading the same
    loads even if newer ones are published meanwhile.
    """
    return read_table(spark, find_build(spark, root), table)


def run_report(spark: SparkSession, root: str) -> DataFrame:
    """The control totals of the newest published build, to be kept outside the warehouse."""
    build = find_build(spark, root)
    return checks.control_totals(sum(v.raw_rows for v in build.months.values()),
                                 *[read_table(spark, build, table) for table in TABLES])


def register_views(spark: SparkSession, root: str) -> Build:
    """Register the newest published build's tables as temporary views.

    ``dim_zone``, ``dim_date``, ``fact_trip`` and ``aggregate_trip_day_zone``
    then answer ad hoc ``spark.sql`` queries; all four come from the same
    build, looked up once. Returns that build.
    """
    build = find_build(spark, root)
    for table in TABLES:
        read_table(spark, build, table).createOrReplaceTempView(table)
    return build


def month_trips(spark: SparkSession, month: str, paths: str | Sequence[str]) -> DataFrame:
    """Raw trips of one monthly file with positions and its ``source_month``.

    Columns are matched by name ignoring case and cast to the model's types,
    so files whose schemas drift (a renamed or retyped column, an added one)
    read as one source.
    """
    files = [paths] if isinstance(paths, str) else paths
    frames = [model.model_trips(read_trips(spark, f, with_position=True)) for f in files]
    return reduce(DataFrame.unionByName, frames).withColumn("source_month", F.lit(month))


def month_key_base(month: str) -> int:
    """First trip key of a monthly load: keys of different months never overlap.

    ``yyyy-MM`` maps to (year * 12 + month) * :data:`MONTH_KEYS`. A load without a
    month starts at 0.
    """
    if month == NO_MONTH:
        return 0
    year, mon = (int(x) for x in month.split("-"))
    return (year * 12 + mon) * MONTH_KEYS


def month_dir(root: str, table: str, month: str, load_id: str) -> str:
    """Folder of one monthly load of ``table``; its path carries the month and load."""
    return f"{root}/{table}/source_month={month}/load_id={load_id}"


def write_month_loads(spark: SparkSession, root: str,
                      trip_files: Mapping[str, str | Sequence[str]], load_id: str,
                      raw_rows: Mapping[str, int] | None = None) -> dict[str, MonthLoad]:
    """Write the fact, summary and calendar of each monthly file under ``load_id``.

    Each month is written straight into its own folder, so no partitioned
    write has to sort rows by month. Keys are dense per month from that
    month's key base. The fact is written in one pass over the raw file; its
    row count and date bounds are observed during that write (the observation
    sits in the write's own stage, whose per-task metrics Spark applies once
    per partition). Files are sorted by pickup time, so a reader who wants
    certain days skips the rest. The summary comes from one pass over the stored
    fact. ``raw_rows`` are the raw files' row counts when the source check
    already counted them; otherwise each file is counted on its own, so the
    build checks always compare two independent counts.
    """
    loads = {}
    for month, paths in trip_files.items():
        obs = Observation(f"load {month} {load_id}")
        fact = model.build_fact_trip(month_trips(spark, month, paths),
                                     key_base=month_key_base(month))
        fact_dir = month_dir(root, "fact_trip", month, load_id)
        (fact.drop("source_month")
         .observe(obs,
                  F.count(F.lit(1)).alias("rows"),
                  F.min(F.least(F.to_date("tpep_pickup_datetime"),
                                F.to_date("tpep_dropoff_datetime"))).alias("lo"),
                  F.max(F.greatest(F.to_date("tpep_pickup_datetime"),
                                   F.to_date("tpep_dropoff_datetime"))).alias("hi"))
         .sortWithinPartitions("tpep_pickup_datetime")
         .write.mode("overwrite").parquet(fact_dir))
        write_table(model.build_day_zone_aggregate(spark.read.parquet(fact_dir)),
                    month_dir(root, "aggregate_trip_day_zone", month, load_id))
        seen = obs.get
        write_table(model.calendar(spark, seen.get("lo"), seen.get("hi")), month_dir(root, "dim_date", month, load_id))
        if int(seen.get("rows") or 0) >= MONTH_KEYS:
            raise BuildError(f"month {month} has more trips than the {MONTH_KEYS} keys of a month")
        raw = (raw_rows or {}).get(month)
        loads[month] = MonthLoad(
            load_id=load_id,
            raw_rows=raw if raw is not None else read_trips(spark, paths).count(),
            fact_rows=int(seen.get("rows") or 0))
    return loads


_COUNTS_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType(), False),
    T.StructField("row_count", T.LongType(), False),
])


def verify(spark: SparkSession, build: Build, strict: bool) -> None:
    """Check a build's stored tables and note the results in it.

    Month folders never change after they are checked, so only new months
    are read; the others' measures are added up from the table of loads, and the work
    of a monthly load grows with the month, not with the warehouse. With
    ``strict`` a failed check raises, except orphan checks whose orphans all have
    NULL keys.
    """
    tables = {t: read_table(spark, build, t) for t in ("dim_zone", "dim_date", "aggregate_trip_day_zone")}
    for month, load in build.months.items():
        if not load.measures:
            fact = spark.read.parquet(month_dir(build.root, "fact_trip", month, load.load_id))
            load.measures = checks.fact_measures(fact, tables["dim_zone"], tables["dim_date"])
    build.totals = {"raw_rows": sum(v.raw_rows for v in build.months.values()),
                    **checks.table_measures(*tables.values()),
                    **checks.add_measures(v.measures for v in build.months.values())}
    build.report = checks.report_rows(build.totals)
    build.row_counts = {"dim_zone": build.totals["zone_rows"], "dim_date": build.totals["date_rows"],
                        "fact_trip": build.totals["fact_rows"],
                        "aggregate_trip_day_zone": build.totals["summary_rows"]}
    failed = [name for name, passed, null_only in build.report if not passed and not null_only]
    if strict and failed:
        raise BuildError(f"build {build.build_id} not published; failed checks: {failed}")


def check_month_files(spark: SparkSession, trip_files: Mapping[str, str | Sequence[str]],
                      **others: str) -> dict[str, int]:
    """Check every source file of every month, and ``others``; raw rows per month."""
    named = {(month, n): path for month, paths in trip_files.items()
             for n, path in enumerate([paths] if isinstance(paths, str) else paths, 1)}
    counted = check_sources(spark, {**others, **{f"trips {m} ({n})": p for (m, n), p in named.items()}})
    rows = {r["source"]: r["row_count"] for r in counted.collect()}
    return {month: sum(rows[f"trips {m} ({n})"] for m, n in named if m == month) for month in trip_files}


def prepare_rebuild(spark: SparkSession, root: str, zone_path: str,
                    trip_files: Mapping[str, str | Sequence[str]], strict: bool = False) -> Build:
    """Write and check every table of a full rebuild, without publishing it."""
    raw_rows = check_month_files(spark, trip_files, zone_lookup=zone_path)
    build_id = new_id()
    write_table(model.build_dim_zone(read_source(spark, zone_path)), f"{root}/dim_zone/load_id={build_id}")
    build = Build(root, build_id, build_id, write_month_loads(spark, root, trip_files, build_id, raw_rows))
    verify(spark, build, strict)
    return build


def rebuild_warehouse(spark: SparkSession, root: str, zone_path: str,
                      trip_files: Mapping[str, str | Sequence[str]],
                      strict: bool = False) -> DataFrame:
    """Rebuild the whole warehouse from raw files and publish it all or nothing.

    ``trip_files`` maps each file's month ('yyyy-MM', or ``NO_MONTH``) to its
    path(s); files whose schemas drift are matched by name ignoring case. The
    sources are checked first; then ``dim_zone``, ``dim_date``, ``fact_trip``
    and ``aggregate_trip_day_zone`` are written, checked and published.
    Returns one row per published table with its row count; the check results are
    stored with the build (:func:`check_report`). A rerun publishes a new build;
    nothing is appended to a previous one.
    """
    build = prepare_rebuild(spark, root, zone_path, trip_files, strict)
    publish(spark, build, build.months, replaces_all=True)
    return spark.createDataFrame([(t, build.row_counts[t]) for t in TABLES], _COUNTS_SCHEMA)


_RESTORED_SCHEMA = "figure string, recorded double, restored double, matches boolean"


def restore_warehouse(spark: SparkSession, root: str, zone_path: str,
                      trip_files: Mapping[str, str | Sequence[str]], recorded: Mapping[str, float | None]) -> DataFrame:
    """Rebuild a lost warehouse from the raw files, and publish it only if nothing has changed.

    ``recorded`` is the lost warehouse's run report (a row of
    :func:`tripstar.plans.checks.control_totals`), kept outside it. Returns every
    figure as recorded and as restored, and whether they match: counts exactly, the
    distance within a relative 1e-9, as its sum depends on the order of the
    trips. If one differs, the new build is not published.
    """
    build = prepare_rebuild(spark, root, zone_path, trip_files)
    rows = []
    for figure, new in zip(checks.CONTROL_TOTALS_SCHEMA.names, checks.control_figures(build.totals), strict=True):
        old = recorded[figure]
        same = old == new if None in (old, new) else abs(old - new) <= (
            1e-9 * abs(old) if figure.endswith("_sum") else 0)
        rows.append((figure, *[None if v is None else float(v) for v in (old, new)], same))
    if all(row[-1] for row in rows):
        publish(spark, build, build.months, replaces_all=True)
    return spark.createDataFrame(rows, _RESTORED_SCHEMA)


def check_rerun(summary: DataFrame, path: str) -> DataFrame:
    """Write the summary twice to the same place; row counts after each write.

    Both equal the number of distinct (day, zone) pairs: the second write
    replaces the first instead of appending.
    """
    spark = summary.sparkSession
    write_table(summary, path)
    first = spark.read.parquet(path).count()
    write_table(summary, path)
    second = spark.read.parquet(path).count()
    return spark.createDataFrame(
        [(first, second)], "aggregate_rows bigint, rows_after_rerun_check bigint")
