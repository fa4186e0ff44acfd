"""Monitoring jobs: landed volume, GMV deltas, partition freshness, stale dates, alert list."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changelake.functions.dates import ntz_literal
from changelake.jobs import base
from changelake.jobs.gold import daily_gmv_sql
from changelake.jobs.gold import PAID_SQL
from changelake.operators import monitors
from changelake.plans import gold as gold_plan
from changelake.schemas import BUSINESS_TZ, PURCHASE_KEY
from changelake.session import work_dir
from changelake.sources.snapshots import write_snapshot

FRESHNESS_START = "2025-01-01"
FRESHNESS_AS_OF = dt.datetime(2026, 12, 7, 12, 0, tzinfo=dt.timezone.utc)
STALE_CUTOFF = "2026-06-01 00:00:00"

WEEKDAY_VOLUME_SQL = """
WITH c AS (SELECT transaction_date AS date, COUNT(*) AS row_count FROM purchase
           WHERE transaction_date IS NOT NULL GROUP BY 1),
d AS (SELECT CAST(unnest(generate_series(MIN(date), MAX(date), INTERVAL 1 DAY)) AS DATE) AS date FROM c),
f AS (SELECT d.date, coalesce(c.row_count, 0) AS row_count FROM d LEFT JOIN c USING (date)),
b AS (SELECT *, AVG(row_count) OVER (PARTITION BY dayofweek(date) ORDER BY date
                                     ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS baseline FROM f)
SELECT date, row_count, baseline, CASE WHEN baseline <> 0 THEN row_count / baseline END AS ratio,
       coalesce(row_count < 0.5 * baseline, false) AS alert
FROM b
"""
GMV_MOVING_AVERAGE_SQL = f"""
WITH g AS ({daily_gmv_sql(where=PAID_SQL)}),
t AS (SELECT date, SUM(coalesce(CAST(ROUND(ROUND(gmv, 2) * 100) AS BIGINT), 0)) AS c FROM g GROUP BY date),
d AS (SELECT CAST(unnest(generate_series(MIN(date), MAX(date), INTERVAL 1 DAY)) AS DATE) AS date FROM t),
f AS (SELECT d.date, coalesce(t.c, 0) AS c FROM d LEFT JOIN t USING (date)),
a AS (SELECT date, c / 100.0 AS gmv,
             CAST(SUM(c) OVER w7 AS DOUBLE) / NULLIF(COUNT(*) OVER w7, 0) / 100.0 AS avg_7,
             CAST(SUM(c) OVER w30 AS DOUBLE) / NULLIF(COUNT(*) OVER w30, 0) / 100.0 AS avg_30
      FROM f WINDOW w7 AS (ORDER BY date ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING),
                    w30 AS (ORDER BY date ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING))
SELECT date, gmv, avg_7, avg_30,
       coalesce(avg_7 IS NOT NULL AND abs(gmv - avg_7) > 0.5 * avg_7, false) AS alert_7,
       coalesce(avg_30 IS NOT NULL AND abs(gmv - avg_30) > 0.5 * avg_30, false) AS alert_30
FROM a
"""
PARTITION_FRESHNESS_SQL = f"""
WITH d AS (SELECT CAST(unnest(generate_series(DATE '{FRESHNESS_START}',
                 CAST(timezone('America/Sao_Paulo', TIMESTAMPTZ '2026-12-07 12:00:00+00') AS DATE), INTERVAL 1 DAY)) AS DATE) AS date),
dl AS (SELECT date, timezone('America/Sao_Paulo', CAST(date + 1 AS TIMESTAMP) + INTERVAL 12 HOUR) AS deadline FROM d),
j AS (SELECT dl.date, dl.deadline, g.written_at, g.size_bytes FROM dl LEFT JOIN gold_partition g ON g.partition_date = dl.date
      WHERE dl.deadline <= TIMESTAMPTZ '2026-12-07 12:00:00+00')
SELECT date, CASE WHEN size_bytes IS NULL THEN 'missing' WHEN size_bytes = 0 THEN 'empty' ELSE 'late' END AS reason,
       written_at
FROM j WHERE size_bytes IS NULL OR size_bytes = 0 OR written_at IS NULL OR written_at > deadline
"""
LATE_BACKFILL_SQL = f"""
WITH k AS (SELECT purchase_id, purchase_partition FROM purchase WHERE transaction_datetime >= TIMESTAMP '{STALE_CUTOFF}'
           UNION SELECT purchase_id, purchase_partition FROM purchase_extra_info
           WHERE transaction_datetime >= TIMESTAMP '{STALE_CUTOFF}')
SELECT DISTINCT p.release_date AS date FROM purchase p
JOIN k ON p.purchase_id = k.purchase_id AND p.purchase_partition = k.purchase_partition
WHERE p.release_date IS NOT NULL
"""
MONITORING_RUN_SQL = f"""
SELECT 'volume' AS monitor, date, CAST(row_count AS DOUBLE) AS observed, baseline AS expected
FROM ({WEEKDAY_VOLUME_SQL}) WHERE alert
UNION ALL SELECT 'gmv_7', date, gmv, avg_7 FROM ({GMV_MOVING_AVERAGE_SQL}) WHERE alert_7
UNION ALL SELECT 'gmv_30', date, gmv, avg_30 FROM ({GMV_MOVING_AVERAGE_SQL}) WHERE alert_30
UNION ALL SELECT 'freshness', date, CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE) FROM ({PARTITION_FRESHNESS_SQL})
"""


def _instant(value) -> F.Column:
    """A UTC instant literal built from parts, independent of the session time zone."""
    v = value.astimezone(dt.timezone.utc)
    return F.make_timestamp(F.lit(v.year), F.lit(v.month), F.lit(v.day), F.lit(v.hour), F.lit(v.minute),
                            F.lit(v.second), F.lit("UTC"))


def weekday_volume(spark: SparkSession, root: str, min_ratio: float = 0.5) -> DataFrame:
    """Each arrival day's purchase rows against earlier same weekdays; alert on sharp drops."""
    return monitors.volume_monitor(base.table(spark, root, "purchase"), min_ratio=min_ratio)


def gmv_moving_average(spark: SparkSession, root: str, tolerance: float = 0.5) -> DataFrame:
    """Each day's GMV against the previous 7 and 30 days' means."""
    gold = gold_plan.daily_gmv(base.silver(spark, root, columns=gold_plan.GMV_INPUT))
    return monitors.delta_monitor(gold, (7, 30), tolerance)


def partition_freshness(spark: SparkSession, root: str, start=FRESHNESS_START, as_of=FRESHNESS_AS_OF,
                        zone: str = BUSINESS_TZ) -> DataFrame:
    """Dates whose gold partition did not hold rows by noon of the next day."""
    listing = base.table(spark, root, "gold_partition")
    return monitors.missing_partitions(listing, start, _instant(as_of), zone)


def late_backfill(spark: SparkSession, root: str, cutoff=STALE_CUTOFF) -> DataFrame:
    """Gold dates affected by log rows that arrived at or after ``cutoff``."""
    logs = base.logs(spark, root)
    return monitors.stale_dates(logs["purchase"], logs["purchase_extra_info"], ntz_literal(cutoff), PURCHASE_KEY)


def alert_list(spark: SparkSession, root: str) -> DataFrame:
    """The union of volume, GMV-delta and freshness alerts, one row per alert."""
    vol = weekday_volume(spark, root).where("alert").select(
        F.lit("volume").alias("monitor"), "date", F.col("row_count").cast("double").alias("observed"),
        F.col("baseline").alias("expected"),
    )
    gmv = gmv_moving_average(spark, root)
    g7 = gmv.where("alert_7").select(F.lit("gmv_7").alias("monitor"), "date", F.col("gmv").alias("observed"),
                                     F.col("avg_7").alias("expected"))
    g30 = gmv.where("alert_30").select(F.lit("gmv_30").alias("monitor"), "date", F.col("gmv").alias("observed"),
                                       F.col("avg_30").alias("expected"))
    fresh = partition_freshness(spark, root).select(
        F.lit("freshness").alias("monitor"), "date", F.lit(None).cast("double").alias("observed"),
        F.lit(None).cast("double").alias("expected"),
    )
    return vol.unionByName(g7).unionByName(g30).unionByName(fresh)


def monitoring_run(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Daily health report: write the alert list and return it as stored."""
    target = target or work_dir(spark, "alerts")
    write_snapshot(alert_list(spark, root), target)
    return spark.read.parquet(target)
