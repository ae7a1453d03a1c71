"""Binding of a folder of raw tables to the warehouse's inputs.

A data folder holds one Parquet file (or folder) per raw table:

* ``trip_records``: the loaded monthly trip file;
* ``zone_lookup``: the zone list;
* ``incoming_trips``: the next monthly file, with a drifted schema;
* ``trip_events``: finished-trip events as a queue delivers them;
* ``past_trips``: trips of the months before, as the vendors delivered them.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from tripstar.plans import model
from tripstar.sources import path_kind, read_source, read_trips

TRIPS = "trip_records"
ZONES = "zone_lookup"
INCOMING = "incoming_trips"
EVENTS = "trip_events"
PAST = "past_trips"

# Month of each monthly file, as 'yyyy-MM'.
TRIPS_MONTH = "2026-03"
INCOMING_MONTH = "2026-04"
# First and last day that the trips of the months before cover.
PAST_DAYS = (date(2025, 12, 1), date(2026, 2, 28))


def table_path(spark: SparkSession, data_dir: str, name: str) -> str:
    """Path of raw table ``name`` in ``data_dir``: a ``.parquet`` file or folder, or a plain folder.

    Any store that Spark reads is looked at, not only local disks. A table that
    isn't there gets its ``.parquet`` path, so that reading it says what is missing.
    """
    base = data_dir.rstrip("/")
    plain = f"{base}/{name}"
    return plain if not path_kind(spark, f"{plain}.parquet") and path_kind(spark, plain) else f"{plain}.parquet"


@dataclass
class Star:
    """Lazily built star schema over one folder of raw tables.

    The frames are plans, not stored tables: Catalyst prunes each job down to
    the columns it reads. The calendar's bounds are computed once (one scan
    of the two time columns) when first needed.
    """

    spark: SparkSession
    data_dir: str

    def path(self, name: str) -> str:
        return table_path(self.spark, self.data_dir, name)

    @cached_property
    def trips(self) -> DataFrame:
        return read_trips(self.spark, self.path(TRIPS))

    @cached_property
    def positioned_trips(self) -> DataFrame:
        return read_trips(self.spark, self.path(TRIPS), with_position=True)

    @cached_property
    def zones(self) -> DataFrame:
        return read_source(self.spark, self.path(ZONES))

    @cached_property
    def dim_zone(self) -> DataFrame:
        return model.build_dim_zone(self.zones)

    @cached_property
    def dim_date(self) -> DataFrame:
        return model.build_dim_date(self.trips)

    @cached_property
    def fact(self) -> DataFrame:
        return model.build_fact_trip(self.positioned_trips)

    @cached_property
    def fact_measures(self) -> DataFrame:
        """The fact without its surrogate key, for jobs that only aggregate it."""
        return model.build_fact_trip(self.trips, keyed=False)

    @cached_property
    def summary(self) -> DataFrame:
        return model.build_day_zone_aggregate(self.fact_measures)
