"""tripstar: a Spark warehouse for taxi-trip records.

The package turns raw monthly trip files and a zone list into a star schema
(``dim_zone``, ``dim_date``, ``fact_trip``) and a day-by-zone summary
(``aggregate_trip_day_zone``), checks every layer against the one below,
publishes each rebuild all or nothing, loads further months incrementally,
and keeps a day-by-zone table up to date from a stream of trip events.

Every job is a function from DataFrames to a DataFrame, so Catalyst plans the
whole chain; reading and writing happen only at the edges (``sources``,
``plans.warehouse``, ``plans.incremental`` and ``streaming``).
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
