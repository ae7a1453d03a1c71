"""Comparison of Spark results with DuckDB results, as multisets of rows."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb

RAW_TABLES = ("trip_records", "zone_lookup", "incoming_trips", "trip_events", "past_trips")


def duckdb_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    try:
        for t in RAW_TABLES:
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
        cur = con.execute(sql)
        cols = [d[0] for d in cur.description]
        return cols, cur.fetchall()
    finally:
        con.close()


def _norm(v, digits: int):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def normalise(rows, digits: int = 6) -> Counter:
    return Counter(tuple(_norm(v, digits) for v in r) for r in rows)


def assert_same_rows(spark_rows, oracle_rows, digits: int = 6, ordered: bool = False) -> None:
    got = [tuple(r) for r in spark_rows]
    want = [tuple(r) for r in oracle_rows]
    assert len(got) == len(want), f"row counts differ: {len(got)} != {len(want)}"
    if ordered:
        for i, (a, b) in enumerate(zip(got, want)):
            assert normalise([a], digits) == normalise([b], digits), f"row {i}: {a} != {b}"
        return
    g, w = normalise(got, digits), normalise(want, digits)
    if g != w:
        only_g = list((g - w).elements())[:5]
        only_w = list((w - g).elements())[:5]
        raise AssertionError(f"rows differ; only in Spark: {only_g}; only in SQL: {only_w}")
