"""Gold jobs: paid filters, daily GMV and its variants, monthly and product breakdowns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changelake.jobs import base
from changelake.jobs.silver import LATEST_CROSS_PARTITION_SQL, PURCHASE_CLEAN_SQL, PURCHASE_ORDER_SQL, latest_sql, silver_sql
from changelake.operators.aggregates import partition_values, row_counts, share, total_of
from changelake.operators.filters import in_period, paid
from changelake.plans import gold as plan
from changelake.plans.gold import GMV_INPUT
from changelake.schemas import CANCELLED, REFUNDED

# Paid rows: a release date and a status that is not NULL and not exactly 'CANCELADA'.
PAID_SQL = "release_date IS NOT NULL AND purchase_status IS NOT NULL AND purchase_status <> 'CANCELADA'"
# Exact cent sum of the purchase totals, as double.
GMV_SUM_SQL = "CAST(SUM(CAST(ROUND(purchase_total_value, 2) AS DECIMAL(18,2))) AS DOUBLE)"
DEFAULT_PERIOD_SQL = f"release_date BETWEEN DATE '{base.PERIOD_START}' AND {base.PERIOD_END_SQL}"


def daily_gmv_sql(silver: str = PURCHASE_CLEAN_SQL, where: str = f"{PAID_SQL} AND {DEFAULT_PERIOD_SQL}",
                  date_col: str = "release_date") -> str:
    return (
        f"WITH s AS ({silver}) SELECT {date_col} AS date, subsidiary, {GMV_SUM_SQL} AS gmv "
        f"FROM s WHERE {where} GROUP BY {date_col}, subsidiary"
    )


PAID_FILTER_SQL = f"WITH s AS ({PURCHASE_CLEAN_SQL}) SELECT * FROM s WHERE {PAID_SQL}"
DATE_RANGE_FILTER_SQL = f"WITH s AS ({PURCHASE_CLEAN_SQL}) SELECT * FROM s WHERE {DEFAULT_PERIOD_SQL}"
DAILY_GMV_SQL = daily_gmv_sql()
GMV_SORTED_SQL = DAILY_GMV_SQL + " ORDER BY date, subsidiary NULLS LAST"
DISTINCT_DATES_SQL = f"SELECT DISTINCT date FROM ({DAILY_GMV_SQL}) ORDER BY date"
DAILY_GMV_EXCLUDING_REFUNDS_SQL = daily_gmv_sql(
    where=f"{PAID_SQL} AND purchase_status <> 'REEMBOLSADA' AND {DEFAULT_PERIOD_SQL}"
)
DAILY_GMV_BY_ARRIVAL_DATE_SQL = daily_gmv_sql(where=PAID_SQL, date_col="transaction_date")
DAILY_GMV_UNIQUE_PURCHASE_SQL = daily_gmv_sql(silver=silver_sql(LATEST_CROSS_PARTITION_SQL))
# Lifecycle order: stage first (started 0, refunded 2, anything else 1), then arrival order.
LIFECYCLE_ORDER_SQL = (
    "CASE WHEN purchase_status = 'INICIADA' THEN 0 WHEN purchase_status = 'REEMBOLSADA' THEN 2 "
    "ELSE 1 END DESC, " + PURCHASE_ORDER_SQL
)
DAILY_GMV_LIFECYCLE_ORDER_SQL = daily_gmv_sql(
    silver=silver_sql(latest_sql("purchase", "purchase_id, purchase_partition", LIFECYCLE_ORDER_SQL))
)
LAYER_ROW_COUNTS_SQL = f"""
SELECT 'purchase' AS table_name, COUNT(*) AS row_count FROM purchase
UNION ALL SELECT 'product_item', COUNT(*) FROM product_item
UNION ALL SELECT 'purchase_extra_info', COUNT(*) FROM purchase_extra_info
UNION ALL SELECT 'purchase_clean', COUNT(*) FROM ({PURCHASE_CLEAN_SQL})
UNION ALL SELECT 'daily_gmv', COUNT(*) FROM ({DAILY_GMV_SQL})
"""
MONTHLY_GMV_BY_SUBSIDIARY_SQL = f"""
WITH s AS ({PURCHASE_CLEAN_SQL}), p AS (SELECT date_trunc('month', release_date)::DATE AS month, *
                                       FROM s WHERE {PAID_SQL})
SELECT month, subsidiary, false AS is_total, {GMV_SUM_SQL} AS gmv, COUNT(*) AS purchases
FROM p GROUP BY month, subsidiary
UNION ALL
SELECT month, NULL, true, {GMV_SUM_SQL}, COUNT(*) FROM p GROUP BY month
"""
GMV_BY_PRODUCER_MONTHLY_SQL = f"""
WITH s AS ({PURCHASE_CLEAN_SQL})
SELECT date_trunc('month', release_date)::DATE AS month, producer_id, {GMV_SUM_SQL} AS gmv,
       COUNT(*) AS purchases, CAST(SUM(item_quantity) AS BIGINT) AS units
FROM s WHERE {PAID_SQL} GROUP BY 1, 2
"""
UNITS_BY_PRODUCT_MONTHLY_SQL = f"""
WITH s AS ({PURCHASE_CLEAN_SQL})
SELECT date_trunc('month', release_date)::DATE AS month, product_id,
       CAST(SUM(item_quantity) AS BIGINT) AS units, COUNT(*) AS purchases, {GMV_SUM_SQL} AS gmv
FROM s WHERE {PAID_SQL} GROUP BY 1, 2
"""
TOP_PRODUCTS_BY_GMV_SQL = f"""
WITH s AS ({PURCHASE_CLEAN_SQL}),
g AS (SELECT product_id, SUM(CAST(ROUND(purchase_total_value, 2) AS DECIMAL(18,2))) AS c
      FROM s WHERE {PAID_SQL} AND product_id IS NOT NULL GROUP BY product_id HAVING c IS NOT NULL)
SELECT CAST(row_number() OVER (ORDER BY c DESC, product_id) AS INTEGER) AS rank, product_id,
       CAST(c AS DOUBLE) AS gmv
FROM g QUALIFY rank <= 10
"""
FINAL_STATUS_MIX_SQL = f"""
WITH s AS ({PURCHASE_CLEAN_SQL})
SELECT purchase_status, COUNT(*) AS purchases, 100.0 * COUNT(*) / (SELECT COUNT(*) FROM s) AS pct
FROM s GROUP BY purchase_status
"""


def _gmv_silver(spark: SparkSession, root: str, **kwargs) -> DataFrame:
    """Silver limited to the columns daily GMV reads (the item log is then skipped)."""
    return base.silver(spark, root, columns=GMV_INPUT, **kwargs)


def paid_filter(spark: SparkSession, root: str, exclude=(CANCELLED,)) -> DataFrame:
    """Silver rows that count as paid: a release date and a status not in ``exclude``."""
    return paid(base.silver(spark, root), exclude)


def date_range_filter(spark: SparkSession, root: str, start=base.PERIOD_START, end=None) -> DataFrame:
    """Silver rows whose release date lies in the reporting period, both ends included."""
    return in_period(base.silver(spark, root), "release_date", start, end if end is not None else base.period_end())


def daily_gmv(spark: SparkSession, root: str, start=base.PERIOD_START, end=None,
              exclude=(CANCELLED,), order: str = "arrival", unique_purchase: bool = False) -> DataFrame:
    """GMV per release date and subsidiary over the reporting period."""
    silver = _gmv_silver(spark, root, order=order, unique_purchase=unique_purchase)
    return plan.daily_gmv(silver, start, end if end is not None else base.period_end(), exclude)


def gmv_sorted(spark: SparkSession, root: str) -> DataFrame:
    """Daily GMV in publication order: date, then subsidiary with NULL last."""
    return plan.ordered_gmv(daily_gmv(spark, root))


def distinct_dates(spark: SparkSession, root: str) -> DataFrame:
    """The distinct dates of daily GMV, ascending; they drive the per-date export."""
    return partition_values(daily_gmv(spark, root), "date")


def layer_row_counts(spark: SparkSession, root: str) -> DataFrame:
    """Row counts of each raw log, of silver and of gold (default period)."""
    logs = base.logs(spark, root)
    return row_counts(
        {
            **logs,
            "purchase_clean": base.silver(spark, root),
            "daily_gmv": daily_gmv(spark, root),
        }
    )


def daily_gmv_lifecycle_order(spark: SparkSession, root: str) -> DataFrame:
    """Daily GMV with purchase versions ranked by lifecycle stage before arrival."""
    return daily_gmv(spark, root, order="lifecycle")


def daily_gmv_unique_purchase(spark: SparkSession, root: str) -> DataFrame:
    """Daily GMV after the cross-partition reduction: one purchase row per purchase id."""
    return daily_gmv(spark, root, unique_purchase=True)


def daily_gmv_excluding_refunds(spark: SparkSession, root: str) -> DataFrame:
    """Daily GMV that also leaves refunded purchases out."""
    return daily_gmv(spark, root, exclude=(CANCELLED, REFUNDED))


def daily_gmv_by_arrival_date(spark: SparkSession, root: str) -> DataFrame:
    """Daily GMV on the arrival date of the winning purchase row, no period limit."""
    silver = base.silver(spark, root, columns=[*GMV_INPUT, "transaction_date"])
    return plan.daily_gmv(silver, date_col="transaction_date")


def monthly_gmv_by_subsidiary(spark: SparkSession, root: str) -> DataFrame:
    """Monthly GMV and paid purchases per subsidiary, with a total row per month."""
    return plan.monthly_by_subsidiary(_gmv_silver(spark, root))


def gmv_by_producer_monthly(spark: SparkSession, root: str) -> DataFrame:
    """Monthly GMV, paid purchases and units per producer."""
    return plan.monthly_by_producer(base.silver(spark, root))


def units_by_product_monthly(spark: SparkSession, root: str) -> DataFrame:
    """Units, paid purchases and GMV per product and release month."""
    return plan.monthly_by_product(base.silver(spark, root))


def top_products_by_gmv(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The ``k`` products with the highest GMV over all paid purchases."""
    return plan.top_products(base.silver(spark, root), k)


def final_status_mix(spark: SparkSession, root: str) -> DataFrame:
    """Share of current purchase records by final status as stored."""
    groups = (
        base.silver(spark, root, columns=["purchase_status"])
        .groupBy("purchase_status")
        .agg(F.count(F.lit(1)).alias("purchases"))
    )
    total = total_of(groups, F.sum("purchases"))
    return groups.select("purchase_status", "purchases", share("purchases", total).alias("pct"))


REFUND_RATE_MONTHLY_SQL = f"""
WITH s AS ({PURCHASE_CLEAN_SQL}),
p AS (SELECT date_trunc('month', release_date)::DATE AS month, subsidiary, purchase_status,
             CAST(ROUND(purchase_total_value, 2) AS DECIMAL(18,2)) AS v FROM s WHERE {PAID_SQL})
SELECT month, subsidiary, COUNT(*) AS paid_purchases,
       COUNT(*) FILTER (WHERE purchase_status = 'REEMBOLSADA') AS refunded_purchases,
       CAST(SUM(v) AS DOUBLE) AS paid_gmv,
       CAST(coalesce(SUM(v) FILTER (WHERE purchase_status = 'REEMBOLSADA'), 0) AS DOUBLE) AS refunded_gmv,
       CAST(coalesce(SUM(v) FILTER (WHERE purchase_status = 'REEMBOLSADA'), 0) AS DOUBLE)
         / NULLIF(CAST(SUM(v) AS DOUBLE), 0) AS refund_share
FROM p GROUP BY 1, 2
"""


def refund_rate_monthly(spark: SparkSession, root: str) -> DataFrame:
    """Refunded share of paid GMV per release month and subsidiary."""
    silver = base.silver(spark, root, columns=GMV_INPUT)
    return plan.refund_rate(silver)
