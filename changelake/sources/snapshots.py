"""Whole-table Parquet snapshots and named tables."""

from __future__ import annotations

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from changelake.schemas import PURCHASE_CLEAN


def write_snapshot(df: DataFrame, path: str) -> None:
    """Replace the snapshot at ``path`` with ``df`` (Spark's overwrite: a rerun never doubles)."""
    df.write.mode("overwrite").parquet(path)


def read_snapshot(spark: SparkSession, path: str, schema: StructType | None = PURCHASE_CLEAN) -> DataFrame:
    """Read a snapshot with its declared schema (columns, order and types as written)."""
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(path)


def stored_schemas(spark: SparkSession, path: str) -> list[StructType]:
    """The schemas of a table's files: one that covers all of them, or each where types disagree."""
    try:
        return [spark.read.option("mergeSchema", "true").parquet(path).schema]
    except (PySparkException, Py4JJavaError) as err:
        if "MERGE_SCHEMAS" not in str(err):
            raise
    each = {(found := spark.read.parquet(file).schema).json(): found for file in spark.read.parquet(path).inputFiles()}
    return list(each.values())


def publish(df: DataFrame, name: str, path: str | None = None) -> DataFrame:
    """Create or replace the session table ``name`` from ``df`` and return it as read by name.

    With ``path`` the rows are first saved as a Parquet snapshot there, so later readers see a
    stored table rather than recomputing the query.
    """
    spark = df.sparkSession
    source = df
    if path is not None:
        write_snapshot(df, path)
        source = read_snapshot(spark, path, df.schema)
    source.createOrReplaceTempView(name)
    return spark.table(name)
