"""The warehouse's jobs, each a function from DataFrames to a DataFrame.

* ``model``: the star schema and the day-by-zone summary.
* ``explore``: profiling of the raw files before any build.
* ``checks``: data-quality checks that reconcile each layer with the one below.
* ``analyses``: borough and zone reports per month.
* ``dashboard``: the datasets behind the dashboard.
* ``warehouse``: all-or-nothing rebuilds and reading the published build.
* ``incremental``: validating and loading further monthly files.
"""
