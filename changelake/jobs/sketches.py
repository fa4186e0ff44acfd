"""Approximate summaries and reproducible samples of the purchase data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changelake.functions.dates import month_start
from changelake.jobs import base
from changelake.jobs.faults import h_sql
from changelake.jobs.silver import PURCHASE_CLEAN_SQL
from changelake.operators import sketches
from changelake.operators.filters import paid

APPROX_TOP_BUYERS_SQL = """
SELECT buyer_id, CAST(COUNT(*) AS DOUBLE) AS rows_estimate, COUNT(*) / (SELECT COUNT(*) FROM purchase) AS share_estimate
FROM purchase WHERE buyer_id IS NOT NULL GROUP BY buyer_id
HAVING COUNT(*) >= 0.01 * (SELECT COUNT(*) FROM purchase)
"""
STRATIFIED_AUDIT_SAMPLE_SQL = f"""
SELECT CAST(date_trunc('month', release_date) AS DATE) AS stratum_month, subsidiary, purchase_id, purchase_status,
       purchase_total_value, transaction_datetime
FROM ({PURCHASE_CLEAN_SQL}) WHERE {h_sql('audit')} % 100 = 0
"""


def approx_distinct_buyers_daily(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct paying buyers per release date and subsidiary."""
    s = paid(base.silver(spark, root, columns=["buyer_id", "release_date", "purchase_status", "subsidiary"]))
    return sketches.approx_distinct(
        s, [F.col("release_date").alias("date"), "subsidiary"], "buyer_id", name="buyers_estimate"
    )


def approx_value_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median and tail percentiles of paid purchase values per subsidiary."""
    s = paid(base.silver(spark, root, columns=["purchase_total_value", "release_date", "purchase_status", "subsidiary"]))
    return sketches.approx_quantiles(s.where(F.col("purchase_total_value").isNotNull()), ["subsidiary"], "purchase_total_value")


def approx_top_buyers(spark: SparkSession, root: str, min_share: float = 0.01) -> DataFrame:
    """Buyers holding at least ``min_share`` of purchase log rows, with their row counts."""
    return sketches.heavy_hitters(base.table(spark, root, "purchase"), "buyer_id", min_share)


def stratified_audit_sample(spark: SparkSession, root: str) -> DataFrame:
    """A reproducible 1% audit sample of current purchases, equal rate in every month and subsidiary."""
    s = sketches.hash_sample(base.silver(spark, root))
    return s.select(
        month_start("release_date").alias("stratum_month"), "subsidiary", "purchase_id", "purchase_status",
        "purchase_total_value", "transaction_datetime",
    )
