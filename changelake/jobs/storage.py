"""Storage jobs: CSV logs, named tables, Parquet snapshots, gold partitions and bronze landing.

Every job writes under a new folder of the session's checkpoint root (or the path it is given)
and returns what it reads back, so the result shows what the sink really holds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from changelake import schemas
from changelake.functions.dates import ntz_literal
from changelake.jobs import base
from changelake.jobs.gold import DAILY_GMV_SQL, PAID_SQL, daily_gmv_sql
from changelake.jobs.silver import PURCHASE_CLEAN_SQL
from changelake.plans import gold as gold_plan
from changelake.plans import pipeline
from changelake.session import work_dir
from changelake.sources.csv_logs import read_csv_log, write_csv_log
from changelake.sources.landing import land_by_arrival_date
from changelake.sources.partitions import (
    date_span,
    read_partitions,
    write_missing_partitions as append_missing,
    write_partitions,
)
from changelake.sources.snapshots import publish, read_snapshot, write_snapshot
from changelake.sources.versions import VersionedTable

REPROCESS_START, REPROCESS_END = "2026-03-01", "2026-03-31"
LANDED_THROUGH = "2026-06-30"
BACKFILL_CUTOFF = "2026-06-01 00:00:00"

CSV_EXPORT_SQL = "SELECT * FROM product_item"
TABLE_REPLACE_SQL = PURCHASE_CLEAN_SQL
PARQUET_SNAPSHOT_SQL = PURCHASE_CLEAN_SQL
PARQUET_SCAN_SQL = PURCHASE_CLEAN_SQL
PARTITIONED_WRITE_SQL = DAILY_GMV_SQL
_WRITTEN_SQL = "SELECT partition_date FROM gold_partition WHERE size_bytes > 0"
WRITE_MISSING_PARTITIONS_SQL = f"SELECT * FROM ({DAILY_GMV_SQL}) WHERE date NOT IN ({_WRITTEN_SQL})"
MEDALLION_DAILY_RUN_SQL = WRITE_MISSING_PARTITIONS_SQL
REPROCESS_PARTITIONS_SQL = (
    f"SELECT * FROM ({daily_gmv_sql(where=PAID_SQL)}) "
    f"WHERE date BETWEEN DATE '{REPROCESS_START}' AND DATE '{REPROCESS_END}'"
)
PARTITIONED_READ_SQL = REPROCESS_PARTITIONS_SQL
BRONZE_PARTITIONED_LANDING_SQL = (
    f"SELECT * FROM purchase WHERE transaction_date IS NULL OR transaction_date > DATE '{LANDED_THROUGH}'"
)
LATE_BACKFILL_RUN_SQL = f"""
WITH k AS (SELECT purchase_id, purchase_partition FROM purchase WHERE transaction_datetime >= TIMESTAMP '{BACKFILL_CUTOFF}'
           UNION SELECT purchase_id, purchase_partition FROM purchase_extra_info
           WHERE transaction_datetime >= TIMESTAMP '{BACKFILL_CUTOFF}'),
s AS (SELECT DISTINCT p.release_date AS date FROM purchase p
      JOIN k ON p.purchase_id = k.purchase_id AND p.purchase_partition = k.purchase_partition
      WHERE p.release_date IS NOT NULL)
SELECT g.* FROM ({DAILY_GMV_SQL}) g WHERE g.date IN (SELECT date FROM s)
"""


def csv_export(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Write the three logs as CSV (header, no index column, replacing earlier files).

    Returns the item log read back with its declared schema.
    """
    target = target or work_dir(spark, "bronze-csv")
    for name, df in base.logs(spark, root).items():
        write_csv_log(df, f"{target}/{name}")
    return read_csv_log(spark, f"{target}/product_item", schemas.PRODUCT_ITEM)


def table_replace(spark: SparkSession, root: str, name: str = "purchase_clean") -> DataFrame:
    """Create or replace the named silver table and return it as read by name."""
    return publish(base.silver(spark, root), name, work_dir(spark, name))


def parquet_snapshot(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Overwrite the silver Parquet snapshot and return it as read back."""
    target = target or work_dir(spark, "silver")
    write_snapshot(base.silver(spark, root), target)
    return read_snapshot(spark, target)


def parquet_scan(spark: SparkSession, root: str, snapshot: str | None = None) -> DataFrame:
    """Read the silver snapshot for the gold step; writes one first when no path is given."""
    if snapshot is None:
        snapshot = work_dir(spark, "silver")
        write_snapshot(base.silver(spark, root), snapshot)
    return read_snapshot(spark, snapshot)


def partitioned_write(spark: SparkSession, root: str, gold: str | None = None) -> DataFrame:
    """Write daily GMV (default period) as one partition per date; return all partitions read back."""
    gold = gold or work_dir(spark, "gold")
    write_partitions(gold_plan.daily_gmv(base.silver(spark, root, columns=gold_plan.GMV_INPUT),
                                         base.PERIOD_START, base.period_end()), gold)
    return read_partitions(spark, gold)


def write_missing_partitions(spark: SparkSession, root: str, gold: str | None = None) -> DataFrame:
    """Append gold partitions for dates not yet written (per the lake listing and ``gold``).

    Returns the rows this call added.
    """
    gold = gold or work_dir(spark, "gold")
    gmv = gold_plan.daily_gmv(base.silver(spark, root, columns=gold_plan.GMV_INPUT), base.PERIOD_START, base.period_end())
    return append_missing(gmv, gold, listed=base.table(spark, root, "gold_partition"))


def gold_table(spark: SparkSession) -> VersionedTable:
    """A new gold table with a partition for each date, in a work folder of its own."""
    path = work_dir(spark, "gold")
    return VersionedTable(spark, path.rpartition("/")[2].replace("-", "_"), path, schemas.DAILY_GMV, schemas.DAILY_GMV["date"])


def reprocess_partitions(spark: SparkSession, root: str, dates=None, gold: VersionedTable | None = None) -> DataFrame:
    """Rebuild the chosen gold dates from current silver (default: March 2026)."""
    wanted = dates if dates is not None else date_span(REPROCESS_START, REPROCESS_END)
    gmv = gold_plan.daily_gmv(base.silver(spark, root, columns=gold_plan.GMV_INPUT))
    return pipeline.rebuild_dates(gmv, gold or gold_table(spark), wanted)


def partitioned_read(spark: SparkSession, root: str, start=REPROCESS_START, end=REPROCESS_END,
                     gold: str | None = None) -> DataFrame:
    """Gold rows of [start, end], read by partition from gold written with no period limit."""
    if gold is None:
        gold = work_dir(spark, "gold")
        write_partitions(gold_plan.daily_gmv(base.silver(spark, root, columns=gold_plan.GMV_INPUT)), gold)
    return read_partitions(spark, gold, start, end)


def bronze_partitioned_landing(spark: SparkSession, root: str, landed_through=LANDED_THROUGH,
                               bronze: str | None = None) -> DataFrame:
    """Land rows of arrival dates after ``landed_through`` into bronze tables by arrival date.

    All three logs are landed; the purchase rows appended are returned.
    """
    bronze = bronze or work_dir(spark, "bronze")
    appended = {}
    for name, df in base.logs(spark, root).items():
        appended[name] = land_by_arrival_date(df, f"{bronze}/{name}", schemas.LOGS[name], landed_through)
    return appended["purchase"]


def medallion_daily_run(spark: SparkSession, root: str, start=base.PERIOD_START, end=None,
                        lake: str | None = None) -> DataFrame:
    """Logs to silver to gold for the period, adding only dates not yet written; returns what it adds."""
    lake = lake or work_dir(spark, "lake")
    return pipeline.run_pipeline(
        base.logs(spark, root), f"{lake}/silver", f"{lake}/gold", start,
        end if end is not None else base.period_end(), listed=base.table(spark, root, "gold_partition"),
    )


def daily_gold_run(spark: SparkSession, root: str, day=None, gold: str | None = None) -> DataFrame:
    """One release date's GMV (default yesterday in Sao Paulo), written if its partition is missing."""
    gold = gold or work_dir(spark, "gold")
    day_col = base.period_end() if day is None else day
    return pipeline.run_day(base.logs(spark, root), gold, day_col, listed=base.table(spark, root, "gold_partition"))


def late_backfill_run(spark: SparkSession, root: str, cutoff=BACKFILL_CUTOFF, start=base.PERIOD_START, end=None,
                      gold: VersionedTable | None = None) -> DataFrame:
    """Rebuild exactly the gold dates touched by rows that arrived at or after ``cutoff``."""
    end = end if end is not None else base.period_end()
    return pipeline.backfill(base.logs(spark, root), gold or gold_table(spark), ntz_literal(cutoff), start, end)
