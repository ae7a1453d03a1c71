"""Column expressions shared by the jobs.

All are built from ``pyspark.sql.functions`` so they stay inside whole-stage
code generation; none is a Python UDF.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Label shown for a NULL borough or zone in the month reports.
UNKNOWN_MONTH_LABEL = "Ukendt"
# Label shown for a NULL or unmatched borough or zone on the dashboard.
UNKNOWN_DASHBOARD_LABEL = "Unknown"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def date_key(ts: str | Column) -> Column:
    """Calendar date of a timestamp or date as a ``yyyymmdd`` integer; NULL stays NULL.

    Integer arithmetic on the date parts, so no string is formatted per row.
    """
    d = F.to_date(col(ts))
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def weekday_name(d: str | Column) -> Column:
    """Full English day name ('Monday' ... 'Sunday')."""
    return F.date_format(col(d), "EEEE")


def round2(x: str | Column) -> Column:
    """Round to two decimals, halves away from zero.

    Rounds the scaled binary value (``round(x * 100) / 100``) rather than the
    shortest decimal text of ``x``, so a mean such as 2.675 (stored as
    2.67499...) gives 2.67, as SQL engines that round doubles numerically do.
    """
    return F.round(col(x) * 100, 0) / 100


def ratio(numerator: str | Column, denominator: str | Column) -> Column:
    """``numerator / denominator`` as a double, NULL when the denominator is 0 or NULL."""
    return F.try_divide(col(numerator).cast("double"),
                        F.nullif(col(denominator), F.lit(0)).cast("double"))


def strict_int(x: str | Column, what: str = "value") -> Column:
    """Cast to a 32-bit integer, failing the job on anything not a whole number.

    NULL stays NULL; text that is not a number, a fraction, or a value outside
    the integer range raises an error instead of becoming NULL.
    """
    c = col(x)
    as_double = c.try_cast("double")
    bad = c.isNotNull() & (
        as_double.isNull()
        | (as_double != F.floor(as_double))
        | (as_double > F.lit(2147483647))
        | (as_double < F.lit(-2147483648))
    )
    return F.when(bad, F.raise_error(F.concat(
        F.lit(f"{what} is not a whole 32-bit number: "), c.cast("string")))
    ).otherwise(as_double.cast("int"))


def null_safe_on(left_cols: Sequence[Column], right_cols: Sequence[Column]) -> Column:
    """Join condition where NULL equals NULL on every key pair."""
    cond = None
    for a, b in zip(left_cols, right_cols, strict=True):
        term = a.eqNullSafe(b)
        cond = term if cond is None else cond & term
    return cond
