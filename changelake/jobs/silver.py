"""Silver jobs: latest versions per key, the enrichment joins and the current-state table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changelake.jobs import base
from changelake.operators.joins import enrich, lookup_range
from changelake.plans import silver as plan
from changelake.plans.pipeline import publish_silver
from changelake.schemas import ITEM_KEY, PURCHASE_KEY
from changelake.session import work_dir

# Tie-break order of each log's versions: arrival time, then the other columns in table order.
PURCHASE_ORDER_SQL = (
    "transaction_datetime DESC NULLS LAST, buyer_id DESC NULLS LAST, prod_item_id DESC NULLS LAST, "
    "order_date DESC NULLS LAST, release_date DESC NULLS LAST, producer_id DESC NULLS LAST, "
    "prod_item_partition DESC NULLS LAST, purchase_total_value DESC NULLS LAST, "
    "purchase_status DESC NULLS LAST, transaction_date DESC NULLS LAST"
)
ITEM_ORDER_SQL = (
    "transaction_datetime DESC NULLS LAST, product_id DESC NULLS LAST, "
    "item_quantity DESC NULLS LAST, purchase_value DESC NULLS LAST, transaction_date DESC NULLS LAST"
)
EXTRA_ORDER_SQL = (
    "transaction_datetime DESC NULLS LAST, subsidiary DESC NULLS LAST, "
    "transaction_date DESC NULLS LAST"
)


def latest_sql(table: str, keys: str, order: str) -> str:
    """DuckDB SQL keeping the first row per key under ``order``."""
    return (
        f"SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER "
        f"(PARTITION BY {keys} ORDER BY {order}) AS rn FROM {table}) WHERE rn = 1"
    )


LATEST_PURCHASE_SQL = latest_sql("purchase", "purchase_id, purchase_partition", PURCHASE_ORDER_SQL)
LATEST_PRODUCT_ITEM_SQL = latest_sql(
    "product_item", "prod_item_id, prod_item_partition", ITEM_ORDER_SQL
)
LATEST_EXTRA_INFO_SQL = latest_sql(
    "purchase_extra_info", "purchase_id, purchase_partition", EXTRA_ORDER_SQL
)
LATEST_CROSS_PARTITION_SQL = latest_sql(
    f"({LATEST_PURCHASE_SQL})",
    "purchase_id",
    PURCHASE_ORDER_SQL.replace(
        "prod_item_partition DESC NULLS LAST",
        "purchase_partition DESC NULLS LAST, prod_item_partition DESC NULLS LAST",
    ),
)

SILVER_SELECT_SQL = """
SELECT p.purchase_id, p.buyer_id, p.producer_id, p.prod_item_id, p.order_date, p.release_date,
       p.purchase_status, p.purchase_total_value, i.product_id, i.item_quantity, i.purchase_value,
       x.subsidiary, p.transaction_datetime, p.transaction_date
FROM p
LEFT JOIN i ON p.prod_item_id = i.prod_item_id AND p.prod_item_partition = i.prod_item_partition
LEFT JOIN x ON p.purchase_id = x.purchase_id AND p.purchase_partition = x.purchase_partition
"""


def silver_sql(purchase_sql: str = LATEST_PURCHASE_SQL) -> str:
    """DuckDB SQL of the silver table over a given reduced-purchase query."""
    return (
        f"WITH p AS ({purchase_sql}), i AS ({LATEST_PRODUCT_ITEM_SQL}), "
        f"x AS ({LATEST_EXTRA_INFO_SQL}) {SILVER_SELECT_SQL}"
    )


PURCHASE_CLEAN_SQL = silver_sql()
SILVER_PROJECTION_SQL = PURCHASE_CLEAN_SQL

JOIN_PRODUCT_ITEM_SQL = f"""
WITH p AS ({LATEST_PURCHASE_SQL}), i AS ({LATEST_PRODUCT_ITEM_SQL})
SELECT p.purchase_id, p.purchase_partition, p.prod_item_id, p.prod_item_partition,
       i.product_id, i.item_quantity, i.purchase_value
FROM p LEFT JOIN i
  ON p.prod_item_id = i.prod_item_id AND p.prod_item_partition = i.prod_item_partition
"""

JOIN_EXTRA_INFO_SQL = f"""
WITH p AS ({LATEST_PURCHASE_SQL}), x AS ({LATEST_EXTRA_INFO_SQL})
SELECT p.purchase_id, p.purchase_partition, x.subsidiary
FROM p LEFT JOIN x ON p.purchase_id = x.purchase_id AND p.purchase_partition = x.purchase_partition
"""

PRODUCER_LOOKUP_SQL = """
SELECT d.product_id, r.producer_id
FROM (SELECT DISTINCT product_id FROM product_item) d
JOIN producer_product_range r ON d.product_id BETWEEN r.product_id_from AND r.product_id_to
"""


def latest_purchase(spark: SparkSession, root: str) -> DataFrame:
    """The last-arrived row of each purchase record."""
    return plan.latest_purchases(base.table(spark, root, "purchase"))


def latest_product_item(spark: SparkSession, root: str) -> DataFrame:
    """The last-arrived row of each item record."""
    return plan.latest_items(base.table(spark, root, "product_item"))


def latest_extra_info(spark: SparkSession, root: str) -> DataFrame:
    """The last-arrived row of each purchase's extra data."""
    return plan.latest_extra_info(base.table(spark, root, "purchase_extra_info"))


def latest_cross_partition(spark: SparkSession, root: str) -> DataFrame:
    """One purchase row per purchase id across lake partitions (the documented second reduction)."""
    return plan.unique_purchases(latest_purchase(spark, root))


def silver_projection(spark: SparkSession, root: str) -> DataFrame:
    """The joined latest rows projected to the 14 silver columns."""
    return base.silver(spark, root)


def join_product_item(spark: SparkSession, root: str) -> DataFrame:
    """Latest purchases enriched with product, quantity and unit value of the latest item."""
    p = latest_purchase(spark, root).select(*PURCHASE_KEY, *ITEM_KEY)
    return enrich(p, latest_product_item(spark, root), ITEM_KEY, plan.ITEM_COLUMNS, spread=True)


def join_extra_info(spark: SparkSession, root: str) -> DataFrame:
    """Latest purchases enriched with the subsidiary of the latest extra info."""
    p = latest_purchase(spark, root).select(*PURCHASE_KEY)
    return enrich(p, latest_extra_info(spark, root), PURCHASE_KEY, plan.EXTRA_COLUMNS)


def producer_lookup(spark: SparkSession, root: str) -> DataFrame:
    """The producer owning each product id of the item log; fails on unknown or ambiguous ids."""
    products = base.table(spark, root, "product_item").select("product_id").distinct()
    ranges = base.table(spark, root, "producer_product_range")
    return resolve_producers(products, ranges)


def resolve_producers(products: DataFrame, ranges: DataFrame) -> DataFrame:
    """Map each distinct ``product_id`` to exactly one owning producer or fail the job."""
    matched = lookup_range(
        products, ranges, "product_id", "product_id_from", "product_id_to", ["producer_id"]
    )
    per_product = matched.groupBy("product_id").agg(
        F.count("producer_id").alias("owners"), F.max("producer_id").alias("producer_id")
    )
    checked = F.when(
        F.col("product_id").isNull() | (F.col("owners") != 1),
        F.raise_error(
            F.concat(
                F.lit("product without exactly one owning producer range: "),
                F.coalesce(F.col("product_id").cast("string"), F.lit("NULL")),
            )
        ),
    ).otherwise(F.col("producer_id"))
    return per_product.select("product_id", checked.cast("long").alias("producer_id"))


def purchase_clean(spark: SparkSession, root: str, snapshot: str | None = None) -> DataFrame:
    """Build silver, overwrite its Parquet snapshot and return the snapshot as read back.

    Row counts of the three logs and of silver are gathered while the snapshot is written (no
    extra pass) and logged.
    """
    return publish_silver(base.logs(spark, root), snapshot or work_dir(spark, "silver"))


def silver_sql_over(purchase_src: str, item_src: str, extra_src: str) -> str:
    """DuckDB SQL of the silver table over three given log queries."""
    p = latest_sql(purchase_src, "purchase_id, purchase_partition", PURCHASE_ORDER_SQL)
    i = latest_sql(item_src, "prod_item_id, prod_item_partition", ITEM_ORDER_SQL)
    x = latest_sql(extra_src, "purchase_id, purchase_partition", EXTRA_ORDER_SQL)
    return f"WITH p AS ({p}), i AS ({i}), x AS ({x}) {SILVER_SELECT_SQL}"
