"""Scalar column expressions shared by the jobs.

All are compositions of built-in functions, so they stay inside whole-stage
code generation.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Reference date of the recency feature.
RECENCY_AS_OF = _dt.date(2026, 1, 1)


def normalized_country(col: str | Column) -> Column:
    """Country with surrounding white space removed, in upper case."""
    return F.upper(F.trim(F.col(col) if isinstance(col, str) else col))


def line_amount(price: str = "unit_price", quantity: str = "quantity") -> Column:
    """Exact money of a sales line: decimal price times integer quantity."""
    return F.col(price) * F.col(quantity)


def as_money(col: str | Column) -> Column:
    """Exact decimal money returned as double (after summing, never before)."""
    return (F.col(col) if isinstance(col, str) else col).cast("double")


def month_start(col: str | Column) -> Column:
    """First day of the calendar month of a timestamp or date."""
    c = F.col(col) if isinstance(col, str) else col
    return F.trunc(c.cast("date"), "month")


def _micros_of_day(ts: Column) -> Column:
    return (
        F.hour(ts).cast("long") * 3_600_000_000
        + F.minute(ts).cast("long") * 60_000_000
        + (F.date_part(F.lit("SECOND"), ts) * 1_000_000).cast("long")
    )


def elapsed_days(start: str | Column, end: str | Column) -> Column:
    """Whole days from ``start`` to ``end`` as floored elapsed time.

    Works on dates and wall-clock timestamps and does not depend on the
    session time zone: 23:00 to 01:00 the next day is 0 days, noon to the
    midnight before is -1 day.  Equal to ``floor((end - start) / 1 day)``.
    """
    s = (F.col(start) if isinstance(start, str) else start).cast("timestamp_ntz")
    e = (F.col(end) if isinstance(end, str) else end).cast("timestamp_ntz")
    days = F.datediff(e.cast("date"), s.cast("date")).cast("long")
    return days - F.when(_micros_of_day(e) < _micros_of_day(s), F.lit(1)).otherwise(F.lit(0))


def sanitize_feature_name(col: str | Column) -> Column:
    """Replace the characters ``[``, ``]`` and ``<`` by ``_`` in a feature name."""
    c = F.col(col) if isinstance(col, str) else col
    return F.translate(c, "[]<", "___")


def sanitize_name(name: str) -> str:
    """Driver-side twin of :func:`sanitize_feature_name` for column names."""
    for ch in "[]<":
        name = name.replace(ch, "_")
    return name


def coerce_numeric(col: str | Column) -> Column:
    """The value as double, or null where it cannot be read as a number."""
    return (F.col(col) if isinstance(col, str) else col).try_cast("double")


def parse_date(col: str | Column, fmt: str = "yyyy-MM-dd") -> Column:
    """Text in ``fmt`` as a date; text in another form fails the query."""
    return F.to_date(F.col(col) if isinstance(col, str) else col, fmt)


def columns_of_type(df, *types: type) -> list[str]:
    """Names of the columns whose Spark type is one of ``types``, in order."""
    return [f.name for f in df.schema.fields if isinstance(f.dataType, types)]
