"""Reading the tables of a lake root with their declared schemas.

A lake root holds one Parquet table per name: ``<root>/<name>.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from changelake import schemas


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one table of the lake with its declared schema (no inference)."""
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(root, name))


def read_logs(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The three change logs, by name."""
    return {name: read_table(spark, root, name) for name in schemas.LOGS}
