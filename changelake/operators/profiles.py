"""Profiles of raw change logs: NULLs, duplicates, versions per key, orphans, schema drift."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def null_profile(df: DataFrame, log: str) -> DataFrame:
    """Per column: rows, NULL count and NULL share. One scan, one aggregated row, then unpivoted."""
    aggs = [F.count(F.lit(1)).alias("__rows")] + [
        F.count_if(F.col(c).isNull()).alias(f"__n{i}") for i, c in enumerate(df.columns)
    ]
    one = df.agg(*aggs)
    pairs = ", ".join(f"'{c}', __n{i}" for i, c in enumerate(df.columns))
    long = one.selectExpr("__rows", f"stack({len(df.columns)}, {pairs}) AS (column_name, nulls)")
    return long.select(
        F.lit(log).alias("log"),
        "column_name",
        F.col("__rows").alias("row_count"),
        F.col("nulls").cast("long").alias("nulls"),
        F.try_divide(F.col("nulls").cast("double"), F.col("__rows").cast("double")).alias("null_fraction"),
    )


def duplicate_rows(df: DataFrame, log: str) -> DataFrame:
    """Rows, distinct rows and exact duplicates of a log.

    Rows are grouped on every column (NULL equal to NULL), which is a map-side-combined aggregate;
    the second aggregate then reads one row per distinct row.
    """
    grouped = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("__m"))
    return grouped.agg(
        F.sum("__m").cast("long").alias("row_count"), F.count(F.lit(1)).alias("distinct_rows")
    ).select(
        F.lit(log).alias("log"),
        F.coalesce("row_count", F.lit(0)).alias("row_count"),
        "distinct_rows",
        (F.coalesce("row_count", F.lit(0)) - F.col("distinct_rows")).alias("duplicate_rows"),
    )


def key_versions(df: DataFrame, keys: list[str], log: str) -> DataFrame:
    """Histogram of rows per key: one row per (log, versions) with the number of such keys."""
    per_key = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("versions"))
    return per_key.groupBy("versions").agg(F.count(F.lit(1)).alias("keys")).select(
        F.lit(log).alias("log"), "versions", "keys"
    )


def log_freshness(df: DataFrame, log: str, ts: str = "transaction_datetime") -> DataFrame:
    """Latest arrival, rows and rows without arrival time."""
    return df.agg(
        F.max(ts).alias("latest_arrival"),
        F.count(F.lit(1)).alias("row_count"),
        F.count_if(F.col(ts).isNull()).alias("no_arrival"),
    ).select(F.lit(log).alias("log"), "latest_arrival", "row_count", "no_arrival")


def orphan_keys(side: DataFrame, keys: list[str], parent: DataFrame, parent_keys: list[str], log: str) -> DataFrame:
    """Keys of ``side`` with no row in ``parent`` (NULL never matches), with their row counts.

    Rows of both sides meet in one aggregation, so no task holds keys for it and for a join as well.
    """
    present = parent.select(*[F.col(p).alias(k) for p, k in zip(parent_keys, keys)], F.lit(None).alias("__side")).dropna(subset=keys)
    both = side.select(*keys, F.lit(1).alias("__side")).unionByName(present)
    counts = both.groupBy(*keys).agg(F.count("__side").alias("log_rows"), F.count("*").alias("__rows"))
    orphans = counts.where("log_rows = __rows")
    return orphans.select(
        F.lit(log).alias("log"),
        F.col(keys[0]).alias("record_id"),
        F.col(keys[1]).alias("record_partition"),
        "log_rows",
    )


def schema_drift(spark: SparkSession, found: StructType, declared: StructType, log: str) -> DataFrame:
    """Column-by-column comparison of a found schema with the declared one.

    Works on schema metadata (the Parquet footers), never on rows.
    """
    d = {f.name: f.dataType.simpleString() for f in declared.fields}
    g = {f.name: f.dataType.simpleString() for f in found.fields}
    names = list(d) + [n for n in g if n not in d]
    rows = []
    for n in names:
        dt_, ft = d.get(n), g.get(n)
        if dt_ is None:
            status = "extra"
        elif ft is None:
            status = "missing"
        elif dt_ != ft:
            status = "type_mismatch"
        else:
            status = "ok"
        rows.append((log, n, dt_, ft, status))
    return spark.createDataFrame(
        rows, "log string, column_name string, declared_type string, found_type string, status string"
    )


def union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)
