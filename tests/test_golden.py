import datetime as dt

import pytest

import golden
from changelake.schemas import CANCELLED, REFUNDED


def _rows(df):
    return sorted(((r["date"].isoformat(), r["subsidiary"], r["gmv"]) for r in df.collect()),
                  key=lambda t: (t[0], t[1] is None, t[1] or ""))


def _expected(column):
    return [(d, s, vals[column]) for d, s, *vals in golden.EXPECTED]


def test_default_period_end_is_yesterday_in_sao_paulo(spark):
    from zoneinfo import ZoneInfo

    from changelake.functions.dates import run_date_minus_one

    got = spark.range(1).select(run_date_minus_one().alias("d")).first()["d"]
    local_today = dt.datetime.now(ZoneInfo("America/Sao_Paulo")).date()
    assert got == local_today - dt.timedelta(days=1)
