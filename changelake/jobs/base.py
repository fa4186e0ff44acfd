"""Shared loading and parameter defaults of the jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from changelake.functions.dates import run_date_minus_one
from changelake.lake import read_logs, read_table
from changelake.plans.silver import silver_from_logs
from changelake.schemas import DEFAULT_PERIOD_START

# The default reporting period: from this date through yesterday in Sao Paulo.
PERIOD_START = DEFAULT_PERIOD_START


def period_end():
    """Default end of the reporting period: the day before the run date in Sao Paulo."""
    return run_date_minus_one()


def logs(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    return read_logs(spark, root)


def silver(spark: SparkSession, root: str, **kwargs) -> DataFrame:
    """The silver table built from the lake's change logs."""
    return silver_from_logs(read_logs(spark, root), **kwargs)


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_table(spark, root, name)


# DuckDB SQL for the default period end, used by the reference SQL of the jobs.
PERIOD_END_SQL = "(CAST(timezone('America/Sao_Paulo', now()) AS DATE) - 1)"
