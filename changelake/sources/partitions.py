"""Date-partitioned gold tables: write, skip already-written dates, read.

Layout: ``<path>/<by>=<value>/part-*.parquet``. A date counts as written only when its partition
holds rows; an empty directory left by a crashed writer is written again.
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from changelake.functions.dates import as_date
from changelake.schemas import DAILY_GMV
from changelake.session import reliable_checkpoint


def write_partitions(df: DataFrame, path: str, by: str = "date", mode: str = "overwrite") -> None:
    """Write one partition per value of ``by`` present in ``df``, one file per partition.

    Rows are hash-partitioned on ``by`` first, so every date is written by a single task; the
    explicit partition count keeps adaptive execution from folding a small gold table into one
    writer that would then create every partition alone.
    """
    (
        df.repartition(_writers(df), F.col(by))
        .sortWithinPartitions(by)
        .write.mode(mode)
        # A full write replaces all earlier partitions, whatever the session's overwrite mode.
        .option("partitionOverwriteMode", "static")
        .partitionBy(by)
        .parquet(path)
    )


def read_partitions(
    spark: SparkSession,
    path: str,
    start=None,
    end=None,
    by: str = "date",
    schema: StructType = DAILY_GMV,
) -> DataFrame:
    """All partitions as one table with ``by`` first, optionally limited to [start, end].

    The bounds are partition filters, so only the partitions in range are listed and read.
    """
    df = spark.read.schema(schema).parquet(path)
    if start is not None:
        df = df.where(F.col(by) >= F.lit(as_date(start)))
    if end is not None:
        df = df.where(F.col(by) <= F.lit(as_date(end)))
    return df.select(by, *[c for c in schema.fieldNames() if c != by])


def written_dates(spark: SparkSession, path: str, by: str = "date", schema: StructType = DAILY_GMV) -> DataFrame:
    """Distinct partition values holding at least one row; none when the root does not exist."""
    try:
        return spark.read.schema(schema).parquet(path).select(by).distinct()
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err):
            return spark.createDataFrame([], f"{by} {schema[by].dataType.simpleString()}")
        raise


def write_missing_partitions(
    df: DataFrame,
    path: str,
    by: str = "date",
    listed: DataFrame | None = None,
    schema: StructType = DAILY_GMV,
) -> DataFrame:
    """Append partitions only for values of ``by`` not already written; return the rows added.

    A value is already written when its partition under ``path`` holds rows, or when ``listed``
    (a lake listing with ``partition_date`` and ``size_bytes``) shows it with a non-zero size.
    Existing partitions are never changed, and a rerun with the same input adds nothing. The rows
    to add are checkpointed before the append, so the returned DataFrame stays what this call
    added rather than being recomputed against the grown table.
    """
    spark = df.sparkSession
    present = written_dates(spark, path, by, schema)
    if listed is not None:
        present = present.unionByName(
            listed.where(F.col("size_bytes") > 0).select(F.col("partition_date").alias(by))
        )
    # The set of written dates is bounded by the calendar (one row per day), never by the data.
    new_rows = reliable_checkpoint(df.join(F.broadcast(present.distinct()), on=by, how="left_anti"))
    write_partitions(new_rows, path, by, mode="append")
    return new_rows


def list_partitions(spark: SparkSession, path: str, by: str = "date") -> DataFrame:
    """The partitions under ``path`` with the size of their data files and when the newest was written.

    Columns as ``missing_partitions`` takes them: ``partition_date``, ``written_at``, ``size_bytes``. A
    partition without data files has size 0 and the time its folder last changed. A missing root gives
    no rows. Spark lists the files; the root alone is listed here, for folders that hold none.
    """
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    store = folder.getFileSystem(spark._jsc.hadoopConfiguration())
    folders = [
        (part.getPath().getName(), dt.datetime.fromtimestamp(part.getModificationTime() / 1000, dt.timezone.utc))
        for part in (store.listStatus(folder) if store.exists(folder) else [])
        if part.isDirectory()
    ]
    found = spark.createDataFrame(folders, "folder string, changed_at timestamp")
    found = found.withColumn("partition_date", F.expr("try_cast(substring_index(folder, '=', -1) as date)"))
    found = found.where(F.col("partition_date").isNotNull() & F.startswith("folder", F.lit(f"{by}=")))
    if not folders:
        return found.select("partition_date", F.col("changed_at").alias("written_at"), F.lit(0).cast("long").alias("size_bytes"))
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path).where("length > 0")
    sizes = files.groupBy(F.element_at(F.split("path", "/"), -2).alias("folder")).agg(
        F.max("modificationTime").alias("newest"), F.sum("length").alias("size")
    )
    return found.join(sizes, "folder", "left").select(
        "partition_date", F.coalesce("newest", "changed_at").alias("written_at"), F.coalesce("size", F.lit(0)).alias("size_bytes")
    )


def _writers(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def date_span(start, end) -> list[dt.date]:
    """Every date from ``start`` to ``end`` inclusive."""
    s, e = as_date(start), as_date(end)
    return [s + dt.timedelta(days=i) for i in range((e - s).days + 1)]
