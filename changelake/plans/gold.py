"""Gold: daily gross merchandise value (GMV) and its variants, from the silver table."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from changelake.functions.dates import month_start
from changelake.functions.money import cents, cents_to_amount
from changelake.operators.aggregates import daily_total
from changelake.operators.filters import in_period, paid
from changelake.schemas import CANCELLED

GOLD_COLUMNS = ["date", "subsidiary", "gmv"]
# Silver columns the daily GMV reads; the rest are pruned before any shuffle.
GMV_INPUT = ["release_date", "purchase_status", "purchase_total_value", "subsidiary"]


def daily_gmv(
    silver: DataFrame,
    start=None,
    end=None,
    exclude=(CANCELLED,),
    date_col: str = "release_date",
) -> DataFrame:
    """GMV per (date, subsidiary) over paid rows whose release date lies in [start, end].

    ``exclude`` lists the status codes that do not count (cancelled by default; add refunded to
    leave refunds out). ``date_col`` sets the grain: release date, or the arrival date for the
    documented alternative. Subsidiary is grouped as stored, NULL as its own group.
    """
    rows = paid(silver, exclude)
    if date_col == "release_date":
        rows = in_period(rows, "release_date", start, end)
    return daily_total(rows, date_col=date_col).select(*GOLD_COLUMNS)


def ordered_gmv(gold: DataFrame) -> DataFrame:
    """Gold as published: date ascending, then subsidiary by code point with NULL last."""
    return gold.orderBy(F.col("date").asc_nulls_last(), F.col("subsidiary").asc_nulls_last())


def monthly_by_subsidiary(silver: DataFrame) -> DataFrame:
    """GMV and paid purchases per release month and subsidiary, plus one total row per month.

    The month totals are summed from the per-subsidiary groups (exact bigint cents), so the input
    is aggregated once and nothing is expanded row by row.
    """
    groups = (
        paid(silver)
        .groupBy(month_start("release_date").alias("month"), "subsidiary")
        .agg(F.sum(cents("purchase_total_value")).alias("c"), F.count(F.lit(1)).alias("purchases"))
    )
    totals = groups.groupBy("month").agg(
        F.sum("c").alias("c"), F.sum("purchases").alias("purchases")
    )
    by_sub = groups.select("month", "subsidiary", F.lit(False).alias("is_total"), "c", "purchases")
    by_month = totals.select(
        "month", F.lit(None).cast("string").alias("subsidiary"), F.lit(True).alias("is_total"),
        "c", "purchases",
    )
    return by_sub.unionByName(by_month).select(
        "month", "subsidiary", "is_total", cents_to_amount("c").alias("gmv"),
        F.col("purchases").cast("long").alias("purchases"),
    )


def monthly_by_producer(silver: DataFrame) -> DataFrame:
    """GMV, paid purchases and units per release month and producer (NULL producer a group)."""
    return (
        paid(silver)
        .groupBy(month_start("release_date").alias("month"), "producer_id")
        .agg(
            cents_to_amount(F.sum(cents("purchase_total_value"))).alias("gmv"),
            F.count(F.lit(1)).alias("purchases"),
            F.sum(F.col("item_quantity").cast("long")).alias("units"),
        )
    )


def monthly_by_product(silver: DataFrame) -> DataFrame:
    """Units, paid purchases and GMV per release month and product (NULL product a group)."""
    return (
        paid(silver)
        .groupBy(month_start("release_date").alias("month"), "product_id")
        .agg(
            F.sum(F.col("item_quantity").cast("long")).alias("units"),
            F.count(F.lit(1)).alias("purchases"),
            cents_to_amount(F.sum(cents("purchase_total_value"))).alias("gmv"),
        )
    )


def top_products(silver: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` products with the highest GMV over all paid rows, ranked from 1.

    Ties go to the smaller product id. Per-product sums are reduced map-side; only the global
    top ``k`` (a bounded ``TakeOrderedAndProject``) is brought together.
    """
    per_product = (
        paid(silver)
        .where(F.col("product_id").isNotNull())
        .groupBy("product_id")
        .agg(F.sum(cents("purchase_total_value")).alias("c"))
        .where(F.col("c").isNotNull())
    )
    top = per_product.orderBy(F.col("c").desc(), F.col("product_id").asc()).limit(k)
    w = Window.orderBy(F.col("c").desc(), F.col("product_id").asc())
    return top.select(
        F.row_number().over(w).alias("rank"), "product_id", cents_to_amount("c").alias("gmv")
    )


def refund_rate(silver: DataFrame) -> DataFrame:
    """Refunded share of paid GMV per release month and subsidiary (NULL subsidiary a group).

    Paid rows are those counting towards GMV (refunds included); ``refund_share`` is the refunded
    cents over all paid cents, NULL when the paid sum is NULL or zero.
    """
    c = cents("purchase_total_value")
    refunded = F.col("purchase_status") == F.lit("REEMBOLSADA")
    g = (
        paid(silver)
        .groupBy(month_start("release_date").alias("month"), "subsidiary")
        .agg(
            F.count(F.lit(1)).alias("paid_purchases"),
            F.count_if(refunded).alias("refunded_purchases"),
            F.sum(c).alias("paid_c"),
            F.sum(F.when(refunded, c)).alias("refunded_c"),
        )
    )
    return g.select(
        "month", "subsidiary", "paid_purchases", "refunded_purchases",
        cents_to_amount("paid_c").alias("paid_gmv"),
        cents_to_amount(F.coalesce("refunded_c", F.lit(0))).alias("refunded_gmv"),
        F.try_divide(F.coalesce("refunded_c", F.lit(0)).cast("double"), F.col("paid_c").cast("double")).alias("refund_share"),
    )
