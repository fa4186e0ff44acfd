"""Row filters of the gold step."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changelake.functions.dates import as_date
from changelake.schemas import CANCELLED


def is_paid(
    exclude=(CANCELLED,), release_col: str = "release_date", status_col: str = "purchase_status"
) -> Column:
    """A release date and a status that is not NULL and not exactly one of ``exclude``.

    Comparison is exact: case and spaces count, unknown codes pass. Refunds pass by default.
    """
    status = F.col(status_col)
    return F.col(release_col).isNotNull() & status.isNotNull() & ~status.isin(*exclude)


def paid(df: DataFrame, exclude=(CANCELLED,), release_col: str = "release_date") -> DataFrame:
    """Keep the rows that count towards GMV."""
    return df.where(is_paid(exclude, release_col))


def _bound(value) -> Column | None:
    if value is None:
        return None
    if isinstance(value, Column):
        return value
    if isinstance(value, (dt.date, str)):
        return F.lit(as_date(value))
    raise TypeError(f"unsupported date bound: {value!r}")


def in_period(df: DataFrame, column: str, start=None, end=None) -> DataFrame:
    """Keep rows with ``start <= column <= end``; a missing bound is open. NULL dates are dropped."""
    c = F.col(column)
    cond = c.isNotNull()
    lo, hi = _bound(start), _bound(end)
    if lo is not None:
        cond = cond & (c >= lo)
    if hi is not None:
        cond = cond & (c <= hi)
    return df.where(cond)
