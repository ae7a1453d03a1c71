"""Ready-to-run jobs over a folder of raw tables.

Each function takes a session and a data folder (see :mod:`tripstar.tables`),
binds the raw tables to a job and returns its result as a DataFrame. Jobs that
must write (table builds, warehouse rebuilds, monthly loads, streams) write
under the cluster's shared folder (``spark.checkpoint.dir``) and return what
they stored, read back.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from tripstar import sources, streaming
from tripstar.plans import (
    analyses,
    checks,
    dashboard,
    explore,
    incremental,
    model,
    reviews,
    warehouse,
)
from tripstar.session import new_id, run_dir, shared_dir
from tripstar.tables import (
    EVENTS,
    INCOMING,
    INCOMING_MONTH,
    PAST,
    PAST_DAYS,
    TRIPS,
    TRIPS_MONTH,
    ZONES,
    Star,
)


def _star(spark: SparkSession, data_dir: str) -> Star:
    return Star(spark, data_dir)


def tables_dir(spark: SparkSession, data_dir: str) -> str:
    """Folder for the tables built from ``data_dir``."""
    digest = hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:12]
    return f"{shared_dir(spark)}/tripstar/tables-{digest}"


def _store(df: DataFrame, data_dir: str, table: str) -> DataFrame:
    """Make ``df`` the current version of a built table and read it back.

    Each version has a folder of its own, so whoever reads an earlier one isn't
    disturbed, and the current one is only replaced when the new one is complete.
    """
    path = f"{tables_dir(df.sparkSession, data_dir)}/{table}/{new_id()}"
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def current_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """The version of a built table (such as ``fact_trip``) that was stored last."""
    return spark.read.parquet(sources.newest_version(spark, f"{tables_dir(spark, data_dir)}/{table}"))


# Exploration of the raw files.

def describe_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Columns and Spark SQL types of the raw trip and zone files, as read."""
    s = _star(spark, data_dir)
    return sources.describe_schema(spark, {TRIPS: s.trips, ZONES: s.zones})


def check_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count of each raw source; fails on a missing, empty or zero-row source."""
    s = _star(spark, data_dir)
    return sources.check_sources(spark, {TRIPS: s.path(TRIPS), ZONES: s.path(ZONES)})


def explore_raw_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole exploration run over the raw trip and zone files."""
    s = _star(spark, data_dir)
    return explore.explore_raw_sources(s.trips, s.zones)


def raw_row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of the loaded trip file, every row counted."""
    return explore.raw_row_count(_star(spark, data_dir).trips)


def preview_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Any ten unchanged rows of the loaded trip file."""
    return explore.preview_rows(_star(spark, data_dir).trips)


def pickup_time_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Earliest and latest pickup time in the loaded trip file."""
    return explore.pickup_time_range(_star(spark, data_dir).trips)


def distinct_pickup_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of distinct pickup zone ids in the loaded trip file."""
    return explore.distinct_pickup_locations(_star(spark, data_dir).trips)


def top_pickup_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten pickup zone ids with the most trips."""
    return explore.top_pickup_locations(_star(spark, data_dir).trips)


def top_pickup_locations_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten busiest pickup zone ids with their mean distance."""
    return explore.top_pickup_locations_distance(_star(spark, data_dir).trips)


def top_zones_left(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty busiest (pickup id, borough, zone) groups, unlisted ids kept."""
    s = _star(spark, data_dir)
    return explore.top_zones_left(s.trips, s.zones)


def top_zones_inner(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty busiest (borough, zone) groups over trips with a listed pickup id."""
    s = _star(spark, data_dir)
    return explore.top_zones_inner(s.trips, s.zones)


def raw_unmatched_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips whose pickup zone id is NULL or not in the zone list."""
    s = _star(spark, data_dir)
    return explore.raw_unmatched_zones(s.trips, s.zones)


def raw_join_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trip rows before and after looking up the pickup zone."""
    s = _star(spark, data_dir)
    return explore.raw_join_row_counts(s.trips, s.zones)


# Building the star schema (each build replaces its table).

def build_dim_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and store the zone dimension, replacing the previous one."""
    s = _star(spark, data_dir)
    return _store(s.dim_zone, data_dir, "dim_zone")


def build_dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and store the gap-free calendar, replacing the previous one."""
    s = _star(spark, data_dir)
    return _store(s.dim_date, data_dir, "dim_date")


def build_fact_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and store the trip fact with surrogate keys, replacing the previous one."""
    s = _star(spark, data_dir)
    return _store(s.fact, data_dir, "fact_trip")


def build_day_zone_aggregate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and store the day-by-zone summary, replacing the previous one."""
    s = _star(spark, data_dir)
    return _store(s.summary, data_dir, "aggregate_trip_day_zone")


def trip_star_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each fact row with zone labels and dates for pickup and dropoff."""
    s = _star(spark, data_dir)
    return model.trip_star_view(s.fact_measures, s.dim_zone, s.dim_date)


def stable_trip_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stable keys over the loaded and the incoming monthly file together."""
    s = _star(spark, data_dir)
    files = [s.path(TRIPS), s.path(INCOMING)]
    keyed = [model.stable_trip_keys(sources.read_trips(spark, f, with_position=True))
             for f in files]
    return keyed[0].unionByName(keyed[1])


# Checks.

def check_zone_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zone dimension rows against distinct zone keys."""
    return checks.check_zone_keys(_star(spark, data_dir).dim_zone)


def check_date_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar rows against distinct date keys, with its first and last day."""
    return checks.check_date_keys(_star(spark, data_dir).dim_date)


def check_trip_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact rows against distinct trip keys."""
    return checks.check_trip_keys(_star(spark, data_dir).fact)


def check_raw_vs_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw trip rows against fact rows."""
    s = _star(spark, data_dir)
    return checks.check_raw_vs_fact(s.trips, s.fact)


def check_pickup_zone_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact rows whose pickup zone is NULL or not listed."""
    s = _star(spark, data_dir)
    return checks.check_pickup_zone_orphans(s.fact_measures, s.dim_zone)


def check_dropoff_zone_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact rows whose dropoff zone is NULL or not listed."""
    s = _star(spark, data_dir)
    return checks.check_dropoff_zone_orphans(s.fact_measures, s.dim_zone)


def check_pickup_date_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact rows whose pickup date is NULL or not in the calendar."""
    s = _star(spark, data_dir)
    return checks.check_pickup_date_orphans(s.fact_measures, s.dim_date)


def check_dropoff_date_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact rows whose dropoff date is NULL or not in the calendar."""
    s = _star(spark, data_dir)
    return checks.check_dropoff_date_orphans(s.fact_measures, s.dim_date)


def orphan_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """All four orphan counts, split into NULL-key and unknown-key orphans."""
    s = _star(spark, data_dir)
    return checks.orphan_breakdown(s.fact_measures, s.dim_zone, s.dim_date)


def check_join_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact rows against rows after looking up both zones and both dates."""
    s = _star(spark, data_dir)
    return checks.check_join_fanout(s.fact_measures, s.dim_zone, s.dim_date)


def check_aggregate_grain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Day-by-zone pairs held by more than one row of the stored summary."""
    return checks.check_aggregate_grain(build_day_zone_aggregate(spark, data_dir))


def check_aggregate_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trip count, distance count and distance sum of the fact and the stored summary."""
    return checks.check_aggregate_totals(_star(spark, data_dir).fact_measures,
                                         build_day_zone_aggregate(spark, data_dir))


def profile_distance_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact rows with a distance, a NULL distance and a zero distance."""
    return checks.profile_distance_nulls(_star(spark, data_dir).fact_measures)


def check_rerun(spark: SparkSession, data_dir: str) -> DataFrame:
    """Builds the summary twice into the same table and counts it after each build.

    The table has its own folder, so the check never replaces files that the
    summary build's result is still reading.
    """
    s = _star(spark, data_dir)
    return warehouse.check_rerun(
        s.summary, f"{tables_dir(spark, data_dir)}/rerun_check/aggregate_trip_day_zone")


def reconcile_borough_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures of the stored summary and the fact side by side per year, month and borough."""
    s = _star(spark, data_dir)
    return checks.reconcile_borough_month(s.fact_measures, build_day_zone_aggregate(spark, data_dir),
                                          s.dim_zone, s.dim_date)


def build_check_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """One pass or fail line per build check."""
    s = _star(spark, data_dir)
    return checks.build_check_report(s.trips.count(), s.dim_zone, s.dim_date, s.fact, s.summary)


# Reports.

def pickup_borough_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips and mean distance per pickup borough and month, from the fact."""
    s = _star(spark, data_dir)
    return analyses.pickup_borough_month(s.fact_measures, s.dim_zone, s.dim_date)


def dropoff_borough_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips and mean total amount per dropoff borough and month, from the fact."""
    s = _star(spark, data_dir)
    return analyses.dropoff_borough_month(s.fact_measures, s.dim_zone, s.dim_date)


def summary_borough_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips and mean distance per month and pickup borough, from the summary."""
    s = _star(spark, data_dir)
    return analyses.summary_borough_month(s.summary, s.dim_zone, s.dim_date)


def summary_zone_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first twenty rows of trips per month and zone name, from the summary."""
    s = _star(spark, data_dir)
    return analyses.summary_zone_month(s.summary, s.dim_zone, s.dim_date)


def trips_between_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips and means from each pickup zone to each dropoff zone."""
    s = _star(spark, data_dir)
    return analyses.trips_between_zones(s.fact_measures, s.dim_zone)


def trips_per_hour_of_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips and mean distance per weekday and pickup hour."""
    return analyses.trips_per_hour_of_day(_star(spark, data_dir).fact_measures)


def fare_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips whose fare per mile lies far outside that of their zone pair."""
    return reviews.fare_outliers(_star(spark, data_dir).trips)


def vendor_day_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days of the months before on which a vendor has far fewer trips than it should."""
    past = sources.read_trips(spark, _star(spark, data_dir).path(PAST))
    return reviews.vendor_day_gaps(past, *PAST_DAYS)


def busiest_moment_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most trips under way at the same moment of each day, and when."""
    return reviews.busiest_moment_per_day(_star(spark, data_dir).trips)


# Dashboard.

def _base(spark: SparkSession, data_dir: str) -> DataFrame:
    s = _star(spark, data_dir)
    return dashboard.dashboard_base(s.summary, s.dim_zone, s.dim_date)


def dashboard_base(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summary rows with pickup date and readable labels, for the dashboard."""
    return _base(spark, data_dir)


def dashboard_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total trips and the distance-weighted mean distance."""
    return dashboard.dashboard_kpis(_base(spark, data_dir))


def trips_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips per pickup date."""
    return dashboard.trips_per_day(_base(spark, data_dir))


def trips_per_borough(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips per pickup borough label."""
    return dashboard.trips_per_borough(_base(spark, data_dir))


def top_pickup_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty busiest pickup zone names."""
    return dashboard.top_pickup_zones(_base(spark, data_dir))


# Warehouse builds.

def _rebuild(spark: SparkSession, data_dir: str, root: str) -> DataFrame:
    s = _star(spark, data_dir)
    return warehouse.rebuild_warehouse(spark, root, s.path(ZONES),
                                       {TRIPS_MONTH: s.path(TRIPS)})


def rebuild_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild into a new warehouse folder; row count of each published table."""
    return _rebuild(spark, data_dir, run_dir(spark, "warehouse"))


def read_published_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a build, then read its day-by-zone summary as readers see it."""
    root = run_dir(spark, "warehouse")
    _rebuild(spark, data_dir, root)
    return warehouse.read_published(spark, root, "aggregate_trip_day_zone")


def dashboard_datasets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a build, then compute every dashboard dataset from what was published."""
    root = run_dir(spark, "warehouse")
    _rebuild(spark, data_dir, root)
    m = warehouse.find_build(spark, root)
    base = dashboard.dashboard_base(warehouse.read_table(spark, m, "aggregate_trip_day_zone"),
                                    warehouse.read_table(spark, m, "dim_zone"),
                                    warehouse.read_table(spark, m, "dim_date"))
    return dashboard.dashboard_datasets(base)


# Monthly loads.

def _incoming(spark: SparkSession, data_dir: str) -> DataFrame:
    return sources.read_trips(spark, _star(spark, data_dir).path(INCOMING))


def validate_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the incoming April file against the loaded file's schema."""
    s = _star(spark, data_dir)
    return incremental.validate_batch(_incoming(spark, data_dir), INCOMING_MONTH,
                                      s.trips.schema)


def batch_schema_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Column-by-column schema comparison of the incoming file with the loaded one."""
    s = _star(spark, data_dir)
    return incremental.batch_schema_diff(_incoming(spark, data_dir), s.trips)


def batch_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of the incoming file already delivered in the loaded file."""
    s = _star(spark, data_dir)
    return incremental.batch_overlap(_incoming(spark, data_dir), s.trips)


def quarantine_out_of_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of the incoming file with a missing or out-of-month pickup."""
    return incremental.quarantine_out_of_month(_incoming(spark, data_dir), INCOMING_MONTH)


def merge_summary_partials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the summaries built separately from the loaded and the incoming file."""
    s = _star(spark, data_dir)
    incoming_fact = model.build_fact_trip(_incoming(spark, data_dir), keyed=False)
    return incremental.merge_summary_partials(
        s.summary, model.build_day_zone_aggregate(incoming_fact))


def _month_files(s: Star) -> dict[str, str]:
    return {TRIPS_MONTH: s.path(TRIPS), INCOMING_MONTH: s.path(INCOMING)}


def rebuild_multi_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild over both monthly files read as one source; the published summary."""
    s = _star(spark, data_dir)
    return incremental.rebuild_multi_month(spark, run_dir(spark, "warehouse"),
                                           s.path(ZONES), _month_files(s))


def load_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build March from the loaded file, then load the incoming file as April."""
    s = _star(spark, data_dir)
    root = run_dir(spark, "warehouse")
    _rebuild(spark, data_dir, root)
    return incremental.load_month(spark, root, s.path(INCOMING), INCOMING_MONTH)


def compare_builds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the March-only build with the build after loading April."""
    s = _star(spark, data_dir)
    root = run_dir(spark, "warehouse")
    _rebuild(spark, data_dir, root)
    before = warehouse.find_build(spark, root)
    incremental.load_month(spark, root, s.path(INCOMING), INCOMING_MONTH)
    after = warehouse.find_build(spark, root)
    return incremental.compare_builds(spark, before, after)


def published_check_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish March, then load April; the check results stored with both builds."""
    s = _star(spark, data_dir)
    root = run_dir(spark, "warehouse")
    _rebuild(spark, data_dir, root)
    incremental.load_month(spark, root, s.path(INCOMING), INCOMING_MONTH)
    return warehouse.check_reports(spark, root)


def monthly_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Take in the incoming file as April: per pickup date, rows set aside and rows loaded."""
    s = _star(spark, data_dir)
    root = run_dir(spark, "warehouse")
    _rebuild(spark, data_dir, root)
    _, per_day = incremental.take_in_month(spark, root, s.path(INCOMING), INCOMING_MONTH, s.trips.schema)
    return per_day


def restated_figures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Figures of March days that loading the April file changed."""
    s = _star(spark, data_dir)
    root = run_dir(spark, "warehouse")
    _rebuild(spark, data_dir, root)
    before = warehouse.read_published(spark, root, "aggregate_trip_day_zone")
    incremental.load_month(spark, root, s.path(INCOMING), INCOMING_MONTH)
    return incremental.restated_figures(before, warehouse.read_published(spark, root, "aggregate_trip_day_zone"))


def restore_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build March and April, keep the run report, and restore both months from the raw files alone."""
    s = _star(spark, data_dir)
    lost, report = run_dir(spark, "warehouse"), run_dir(spark, "run-report")
    _rebuild(spark, data_dir, lost)
    incremental.load_month(spark, lost, s.path(INCOMING), INCOMING_MONTH)
    warehouse.run_report(spark, lost).write.parquet(report)
    return warehouse.restore_warehouse(spark, run_dir(spark, "warehouse"), s.path(ZONES), _month_files(s),
                                       spark.read.parquet(report).first().asDict())


# Streaming over the trip events.

def _events(spark: SparkSession, data_dir: str) -> DataFrame:
    return streaming.event_stream(spark, _star(spark, data_dir).path(EVENTS))


def _valid_events(spark: SparkSession, data_dir: str) -> DataFrame:
    validated = streaming.validate_events(_events(spark, data_dir))
    return validated.where("is_valid").drop("is_valid", "reason")


def _finish(queries) -> None:
    for q in queries:
        q.awaitTermination()
        if q.exception() is not None:
            raise q.exception()


def stream_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream every delivery through validation; all deliveries with their verdict."""
    events = _events(spark, data_dir)
    out = run_dir(spark, "stream")
    _finish([streaming.start_validation(events, out)])
    return streaming.read_validated(spark, out, streaming.validate_events(events).schema)


def stream_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream valid deliveries through deduplication; each event's earliest delivery."""
    out = run_dir(spark, "stream")
    _finish([streaming.start_dedup(_valid_events(spark, data_dir), out)])
    return streaming.read_dedup(spark, out)


def stream_day_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream valid deliveries into the day-by-zone table; its final content."""
    out = run_dir(spark, "stream")
    _finish([streaming.start_day_zone(_valid_events(spark, data_dir), out)])
    return streaming.read_day_zone(spark, out)


def stream_trip_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the whole streaming job (quarantine and table); the stored table."""
    out = run_dir(spark, "stream")
    _finish(streaming.start_trip_summary(_events(spark, data_dir), out))
    return streaming.read_day_zone(spark, out)


def stream_late_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream valid events into counts per arrival delay; the final counts."""
    out = run_dir(spark, "stream")
    _finish([streaming.start_delay_bands(_valid_events(spark, data_dir), out)])
    return streaming.read_delay_bands(spark, out)


def settle_streamed_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the events, then settle March by its complete trip file; the settled table."""
    out = run_dir(spark, "stream")
    _finish([streaming.start_day_zone(_valid_events(spark, data_dir), out)])
    streaming.settle_month(_star(spark, data_dir).trips, TRIPS_MONTH, out)
    return streaming.read_settled(spark, out)


def control_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """The control totals of a build over the loaded trip file."""
    s = _star(spark, data_dir)
    return checks.control_totals(s.trips.count(), s.dim_zone, s.dim_date, s.fact, s.summary)


def raw_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """The loaded trip file as stored: every row and column, schema from the file."""
    return _star(spark, data_dir).trips


def trip_model_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """The eight model columns of the loaded trip file, typed as the warehouse stores them."""
    return sources.model_trips(_star(spark, data_dir).trips)


def trips_without_dropoff_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw trips whose dropoff time is missing: the rows behind dropoff-date orphans."""
    return explore.trips_without_dropoff_time(_star(spark, data_dir).trips)
