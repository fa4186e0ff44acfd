"""Date and time-zone column functions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from changelake.schemas import BUSINESS_TZ


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def previous_day(instant, zone: str = BUSINESS_TZ) -> Column:
    """Calendar date of an instant in ``zone``, minus one day (the "D-1" that ends a period).

    Independent of the session time zone; a NULL instant gives NULL.
    """
    local = F.convert_timezone(None, F.lit(zone), _col(instant))
    return F.date_sub(F.to_date(local), 1)


def run_date_minus_one(zone: str = BUSINESS_TZ) -> Column:
    """Yesterday in ``zone`` at the time the query runs; fixed once per query."""
    return previous_day(F.current_timestamp(), zone)


def lake_partition(business_date) -> Column:
    """The ``yyyyMM`` lake partition number of a date, as bigint."""
    d = _col(business_date)
    return (F.year(d) * 100 + F.month(d)).cast("long")


def arrival_date(arrival_ts) -> Column:
    """The date part of an arrival time."""
    return F.to_date(_col(arrival_ts))


def month_start(d) -> Column:
    """First day of the month of a date."""
    return F.trunc(_col(d), "month")


def local_noon_deadline(d, zone: str = BUSINESS_TZ) -> Column:
    """The instant of 12:00 on the day after ``d`` in ``zone``."""
    nxt = F.date_add(_col(d), 1)
    return F.make_timestamp(
        F.year(nxt), F.month(nxt), F.dayofmonth(nxt), F.lit(12), F.lit(0), F.lit(0), F.lit(zone)
    )


def as_date(value) -> dt.date | None:
    """Accept a ``date``, ``datetime`` or ISO text for a date parameter."""
    if value is None or isinstance(value, dt.date) and not isinstance(value, dt.datetime):
        return value
    if isinstance(value, dt.datetime):
        return value.date()
    return dt.date.fromisoformat(str(value))


def as_timestamp(value) -> dt.datetime | None:
    """Accept a ``datetime``, ``date`` or ISO text for an arrival-time parameter."""
    if value is None or isinstance(value, dt.datetime):
        return value
    if isinstance(value, dt.date):
        return dt.datetime(value.year, value.month, value.day)
    return dt.datetime.fromisoformat(str(value))


def ntz_literal(value) -> Column:
    """A timestamp-without-zone literal for comparing with arrival times."""
    return F.lit(as_timestamp(value)).cast("timestamp_ntz")
