"""Column expressions shared by the operators. All stay inside the JVM."""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from starloom import params
from starloom.sources.schemas import AVERAGE, MONEY


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def prefix(c: str | Column, length: int) -> Column:
    """Leading `length` characters of a string, as stored (blanks count)."""
    return F.substring(col(c), 1, length)


def month_label(d: str | Column) -> Column:
    """The `yyyyMM` label of a date."""
    return F.date_format(col(d), "yyyyMM")


def member_type(revenue_type: str | Column) -> Column:
    """Product member type a revenue type refers to, by its first letter."""
    first = F.substring(col(revenue_type), 1, 1)
    return (F.when(first == F.lit(params.TYPE_SALES[0]), F.lit(params.TYPE_SALES))
            .when(first == F.lit(params.TYPE_RENTAL[0]), F.lit(params.TYPE_RENTAL)))


def money(c: str | Column) -> Column:
    return col(c).cast(MONEY)


def average(total: str | Column, count: str | Column) -> Column:
    """`total / count` rounded half-up to six places; null when count is 0."""
    return F.round(F.try_divide(col(total), col(count)), 6).cast(AVERAGE)


def date_lit(d: _dt.date) -> Column:
    return F.lit(d).cast("date")


def ts_lit(t: _dt.datetime) -> Column:
    """A timestamp without time zone, parsed from its wall-clock text so the
    session and process time zones play no part."""
    return F.to_timestamp_ntz(F.lit(t.strftime("%Y-%m-%d %H:%M:%S.%f")), F.lit("yyyy-MM-dd HH:mm:ss.SSSSSS"))


def differs(left: Sequence[Column], right: Sequence[Column]) -> Column:
    """True when any pair of columns differs, comparing nulls as values."""
    out = F.lit(False)
    for a, b in zip(left, right):
        out = out | ~a.eqNullSafe(b)
    return out
