"""Versioned tables, GMV entries and a lake that is kept current from changes."""

import datetime as dt

import pytest

from changelake import schemas
from changelake.jobs.storage import late_backfill_run
from changelake.plans.gold import daily_gmv
from changelake.session import reliable_checkpoint

D = dt.date


def rows(spark, *given):
    return spark.createDataFrame(list(given), schemas.DAILY_GMV)


def read(table, version=None):
    return sorted(tuple(r) for r in table.read(version).select("date", "gmv").collect())


def dates(table):
    return sorted(value for _, value in table.partitions(table.current()))


def test_lineage_is_cut_by_a_parquet_table(spark):
    rows = reliable_checkpoint(spark.range(5))
    assert rows.count() == 5 and rows.inputFiles() and all(f.endswith(".parquet") for f in rows.inputFiles())
