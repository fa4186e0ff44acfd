"""Profiling jobs over the raw change logs and the current purchase records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from changelake import schemas
from changelake.jobs import base
from changelake.jobs.silver import LATEST_PURCHASE_SQL, PURCHASE_ORDER_SQL
from changelake.operators import profiles
from changelake.operators.aggregates import share, total_of
from changelake.operators.latest import distinct_versions
from changelake.plans.silver import latest_purchases
from changelake.schemas import APPROVED, ITEM_KEY, LOG_KEYS, PURCHASE_KEY, REFUNDED, STARTED

PURCHASE_COLS_SQL = ", ".join(schemas.PURCHASE.fieldNames())
ITEM_COLS_SQL = ", ".join(schemas.PRODUCT_ITEM.fieldNames())
EXTRA_COLS_SQL = ", ".join(schemas.PURCHASE_EXTRA_INFO.fieldNames())
ASC_ORDER_SQL = PURCHASE_ORDER_SQL.replace("DESC NULLS LAST", "ASC NULLS FIRST")


def _log_union_sql(template: str) -> str:
    return " UNION ALL ".join(template.format(log=n) for n in schemas.LOGS)


NULL_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{log}' AS log, '{c}' AS column_name, COUNT(*) AS row_count, "
    f"COUNT(*) - COUNT({c}) AS nulls, (COUNT(*) - COUNT({c})) / COUNT(*) AS null_fraction FROM {log}"
    for log, s in schemas.LOGS.items()
    for c in s.fieldNames()
)
DUPLICATE_ROW_REPORT_SQL = _log_union_sql(
    "SELECT '{log}' AS log, (SELECT COUNT(*) FROM {log}) AS row_count, "
    "(SELECT COUNT(*) FROM (SELECT DISTINCT * FROM {log})) AS distinct_rows, "
    "(SELECT COUNT(*) FROM {log}) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM {log})) AS duplicate_rows"
)
KEY_VERSION_SKEW_SQL = " UNION ALL ".join(
    f"SELECT '{log}' AS log, versions, COUNT(*) AS keys FROM "
    f"(SELECT COUNT(*) AS versions FROM {log} GROUP BY {', '.join(k)}) GROUP BY versions"
    for log, k in LOG_KEYS.items()
)
LOG_FRESHNESS_SQL = _log_union_sql(
    "SELECT '{log}' AS log, MAX(transaction_datetime) AS latest_arrival, COUNT(*) AS row_count, "
    "COUNT(*) - COUNT(transaction_datetime) AS no_arrival FROM {log}"
)
ORPHAN_SIDE_ROWS_SQL = """
SELECT 'product_item' AS log, prod_item_id AS record_id, prod_item_partition AS record_partition,
       COUNT(*) AS log_rows
FROM product_item i
WHERE NOT EXISTS (SELECT 1 FROM purchase p WHERE p.prod_item_id = i.prod_item_id
                                              AND p.prod_item_partition = i.prod_item_partition)
GROUP BY prod_item_id, prod_item_partition
UNION ALL
SELECT 'purchase_extra_info', purchase_id, purchase_partition, COUNT(*)
FROM purchase_extra_info x
WHERE NOT EXISTS (SELECT 1 FROM purchase p WHERE p.purchase_id = x.purchase_id
                                              AND p.purchase_partition = x.purchase_partition)
GROUP BY purchase_id, purchase_partition
"""
PURCHASES_MISSING_SIDE_ROWS_SQL = f"""
WITH l AS ({LATEST_PURCHASE_SQL}),
f AS (SELECT purchase_id, purchase_partition, prod_item_id,
        NOT EXISTS (SELECT 1 FROM product_item i WHERE i.prod_item_id = l.prod_item_id
                      AND i.prod_item_partition = l.prod_item_partition) AS missing_item,
        NOT EXISTS (SELECT 1 FROM purchase_extra_info x WHERE x.purchase_id = l.purchase_id
                      AND x.purchase_partition = l.purchase_partition) AS missing_extra
      FROM l)
SELECT * FROM f WHERE missing_item OR missing_extra
"""
STATUS_TRANSITIONS_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM purchase WHERE transaction_datetime IS NOT NULL),
o AS (SELECT lag(purchase_status) OVER w AS from_status, purchase_status AS to_status,
             row_number() OVER w AS n
      FROM d WINDOW w AS (PARTITION BY purchase_id, purchase_partition ORDER BY {ASC_ORDER_SQL}))
SELECT from_status, to_status, COUNT(*) AS transitions FROM o WHERE n > 1 GROUP BY 1, 2
"""
CORRECTION_REPORT_SQL = """
SELECT purchase_id, purchase_partition, purchase_status, COUNT(*) AS versions,
       MIN(purchase_total_value) AS min_total, MAX(purchase_total_value) AS max_total
FROM (SELECT DISTINCT * FROM purchase)
GROUP BY purchase_id, purchase_partition, purchase_status HAVING COUNT(*) >= 2
"""
CROSS_PARTITION_IDS_SQL = """
SELECT purchase_id, list_sort(list_distinct(list(purchase_partition))) AS partitions, COUNT(*) AS row_count
FROM purchase GROUP BY purchase_id
HAVING COUNT(DISTINCT purchase_partition) >= 2
"""
FAULT_DETECTION_SQL = f"""
WITH m AS (SELECT {PURCHASE_COLS_SQL}, COUNT(*) AS m FROM purchase GROUP BY ALL),
k AS (SELECT purchase_id, purchase_partition,
             MAX(m) > 1 AS has_duplicate,
             COUNT(*) > COUNT(DISTINCT coalesce(purchase_status, chr(0) || 'null')) AS has_correction,
             coalesce(MAX(CASE WHEN purchase_status = 'INICIADA' THEN transaction_datetime END)
               > MIN(CASE WHEN purchase_status IS NOT NULL AND purchase_status <> 'INICIADA'
                          THEN transaction_datetime END), false) AS has_late_start
      FROM m GROUP BY purchase_id, purchase_partition),
f AS (SELECT k.*, EXISTS (SELECT 1 FROM purchase o WHERE o.purchase_id = k.purchase_id
                            AND o.purchase_partition IS NOT NULL
                            AND o.purchase_partition IS DISTINCT FROM k.purchase_partition) AS in_two_partitions
      FROM k)
SELECT * FROM f WHERE has_duplicate OR has_correction OR has_late_start OR in_two_partitions
"""
LOST_TO_LATE_START_SQL = f"""
WITH w AS ({LATEST_PURCHASE_SQL}),
p AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY purchase_id, purchase_partition
        ORDER BY {PURCHASE_ORDER_SQL}) AS rn FROM purchase
        WHERE purchase_status IN ('APROVADA', 'REEMBOLSADA') AND release_date IS NOT NULL) WHERE rn = 1)
SELECT w.purchase_id, w.purchase_partition, p.release_date AS lost_release_date,
       p.purchase_total_value AS lost_value, p.transaction_datetime AS paid_arrival,
       w.transaction_datetime AS start_arrival
FROM w JOIN p ON w.purchase_id = p.purchase_id AND w.purchase_partition IS NOT DISTINCT FROM p.purchase_partition
WHERE w.purchase_status = 'INICIADA'
"""
RELEASE_LAG_PROFILE_SQL = f"""
WITH l AS ({LATEST_PURCHASE_SQL}), r AS (SELECT CAST(release_date - order_date AS INTEGER) AS lag_days
                                         FROM l WHERE order_date IS NOT NULL AND release_date IS NOT NULL)
SELECT lag_days, COUNT(*) AS purchases, 100.0 * COUNT(*) / (SELECT COUNT(*) FROM r) AS pct
FROM r GROUP BY lag_days
"""
ARRIVAL_LAG_PROFILE_SQL = """
SELECT purchase_status, CAST(transaction_date - coalesce(release_date, order_date) AS INTEGER) AS lag_days,
       COUNT(*) AS row_count
FROM purchase
WHERE transaction_date IS NOT NULL AND coalesce(release_date, order_date) IS NOT NULL
GROUP BY 1, 2
"""
BUYER_REPEAT_RATE_SQL = f"""
WITH l AS ({LATEST_PURCHASE_SQL}), b AS (SELECT DISTINCT buyer_id, purchase_id FROM l WHERE buyer_id IS NOT NULL),
n AS (SELECT buyer_id, COUNT(*) AS n FROM b GROUP BY buyer_id)
SELECT COUNT(*) AS buyers, COUNT(*) FILTER (WHERE n >= 2) AS repeat_buyers,
       (COUNT(*) FILTER (WHERE n >= 2)) / COUNT(*) AS repeat_share,
       MAX(n) / (SELECT COUNT(DISTINCT purchase_id) FROM b) AS top_buyer_share
FROM n
"""


def null_profile(spark: SparkSession, root: str) -> DataFrame:
    """Rows, NULL count and NULL share of every column of the three logs."""
    return profiles.union_all([profiles.null_profile(df, n) for n, df in base.logs(spark, root).items()])


def duplicate_row_report(spark: SparkSession, root: str) -> DataFrame:
    """Rows, distinct rows and exact duplicates in each log."""
    return profiles.union_all([profiles.duplicate_rows(df, n) for n, df in base.logs(spark, root).items()])


def key_version_skew(spark: SparkSession, root: str) -> DataFrame:
    """Histogram of rows per record key in each log, exposing hot keys before reduction."""
    return profiles.union_all(
        [profiles.key_versions(df, LOG_KEYS[n], n) for n, df in base.logs(spark, root).items()]
    )


def log_freshness(spark: SparkSession, root: str) -> DataFrame:
    """Latest arrival time, row count and rows without arrival time per log."""
    return profiles.union_all([profiles.log_freshness(df, n) for n, df in base.logs(spark, root).items()])


def orphan_side_rows(spark: SparkSession, root: str) -> DataFrame:
    """Item and extra-info records whose purchase never landed in the purchase log."""
    logs = base.logs(spark, root)
    p = logs["purchase"]
    return profiles.orphan_keys(logs["product_item"], ITEM_KEY, p, ITEM_KEY, "product_item").unionByName(
        profiles.orphan_keys(logs["purchase_extra_info"], PURCHASE_KEY, p, PURCHASE_KEY, "purchase_extra_info")
    )


def purchases_missing_side_rows(spark: SparkSession, root: str) -> DataFrame:
    """Current purchase records with no item or no extra-info record (silver fills NULLs)."""
    logs = base.logs(spark, root)
    latest = latest_purchases(logs["purchase"]).select(*PURCHASE_KEY, *ITEM_KEY)
    extra_keys = logs["purchase_extra_info"].select(*PURCHASE_KEY).distinct().withColumn("__x", F.lit(True))
    item_keys = logs["product_item"].select(*ITEM_KEY).distinct().withColumn("__i", F.lit(True))
    flagged = latest.join(extra_keys, PURCHASE_KEY, "left").join(item_keys, ITEM_KEY, "left").select(
        "purchase_id", "purchase_partition", "prod_item_id",
        F.col("__i").isNull().alias("missing_item"), F.col("__x").isNull().alias("missing_extra"),
    )
    return flagged.where(F.col("missing_item") | F.col("missing_extra"))


def status_transitions(spark: SparkSession, root: str) -> DataFrame:
    """Counts of status changes between consecutive distinct versions in arrival order."""
    p = base.table(spark, root, "purchase").where(F.col("transaction_datetime").isNotNull())
    versions, w = distinct_versions(p, PURCHASE_KEY)
    pairs = versions.select(
        F.lag("purchase_status").over(w).alias("from_status"),
        F.col("purchase_status").alias("to_status"),
        F.row_number().over(w).alias("__n"),
    ).where(F.col("__n") > 1)
    return pairs.groupBy("from_status", "to_status").agg(F.count(F.lit(1)).alias("transitions"))


def correction_report(spark: SparkSession, root: str) -> DataFrame:
    """Purchase records with several distinct versions under the same status."""
    distinct = base.table(spark, root, "purchase").dropDuplicates()
    return (
        distinct.groupBy("purchase_id", "purchase_partition", "purchase_status")
        .agg(
            F.count(F.lit(1)).alias("versions"),
            F.min("purchase_total_value").alias("min_total"),
            F.max("purchase_total_value").alias("max_total"),
        )
        .where(F.col("versions") >= 2)
    )


def cross_partition_ids(spark: SparkSession, root: str) -> DataFrame:
    """Purchase ids stored under two or more lake partitions."""
    return (
        base.table(spark, root, "purchase")
        .groupBy("purchase_id")
        .agg(
            F.sort_array(F.collect_set("purchase_partition")).alias("partitions"),
            F.count(F.lit(1)).alias("row_count"),
        )
        .where(F.size("partitions") >= 2)
    )


def fault_detection(spark: SparkSession, root: str) -> DataFrame:
    """Flags per purchase record for the change-log faults visible in its rows."""
    p = base.table(spark, root, "purchase")
    status, ts = F.col("purchase_status"), F.col("transaction_datetime")
    rows = p.groupBy(*p.columns).agg(F.count(F.lit(1)).alias("__m"))
    per_key = rows.groupBy(*PURCHASE_KEY).agg(
        (F.max("__m") > 1).alias("has_duplicate"),
        (F.count(F.lit(1)) > F.size(F.collect_set(F.struct(status)))).alias("has_correction"),
        F.coalesce(
            F.max(F.when(status == STARTED, ts))
            > F.min(F.when(status.isNotNull() & (status != STARTED), ts)),
            F.lit(False),
        ).alias("has_late_start"),
    )
    partitions_of_id = F.count("purchase_partition").over(Window.partitionBy("purchase_id"))
    flagged = per_key.withColumn(
        "in_two_partitions",
        F.when(F.col("purchase_partition").isNull(), partitions_of_id >= 1).otherwise(partitions_of_id >= 2),
    )
    return flagged.where(
        F.col("has_duplicate") | F.col("has_correction") | F.col("has_late_start") | F.col("in_two_partitions")
    ).select(*PURCHASE_KEY, "has_duplicate", "has_correction", "has_late_start", "in_two_partitions")


def lost_to_late_start(spark: SparkSession, root: str) -> DataFrame:
    """Paid purchases that fell out of GMV because their started event arrived last.

    One aggregation per key finds both the latest version and the latest paid version: the
    version order is a struct whose ordering equals the tie rule (NULLs lowest).
    """
    p = base.table(spark, root, "purchase")
    order_cols = ["transaction_datetime", *[c for c in p.columns if c not in PURCHASE_KEY and c != "transaction_datetime"]]
    version = F.struct(*order_cols)
    paid_row = p["purchase_status"].isin(APPROVED, REFUNDED) & p["release_date"].isNotNull()
    per_key = p.groupBy(*PURCHASE_KEY).agg(
        F.max(version).alias("w"), F.max(F.when(paid_row, version)).alias("p")
    )
    lost = per_key.where((F.col("w.purchase_status") == STARTED) & F.col("p").isNotNull())
    return lost.select(
        *PURCHASE_KEY,
        F.col("p.release_date").alias("lost_release_date"),
        F.col("p.purchase_total_value").alias("lost_value"),
        F.col("p.transaction_datetime").alias("paid_arrival"),
        F.col("w.transaction_datetime").alias("start_arrival"),
    )


def release_lag_profile(spark: SparkSession, root: str) -> DataFrame:
    """Distribution of days from order to payment release over current purchase records."""
    latest = latest_purchases(base.table(spark, root, "purchase"))
    lags = latest.where(F.col("order_date").isNotNull() & F.col("release_date").isNotNull()).select(
        F.datediff("release_date", "order_date").alias("lag_days")
    )
    groups = lags.groupBy("lag_days").agg(F.count(F.lit(1)).alias("purchases"))
    total = total_of(groups, F.sum("purchases"))
    return groups.select("lag_days", "purchases", share("purchases", total).alias("pct"))


def arrival_lag_profile(spark: SparkSession, root: str) -> DataFrame:
    """Days from the business date (release, else order) to arrival, per status."""
    p = base.table(spark, root, "purchase")
    ref = F.coalesce("release_date", "order_date")
    return (
        p.where(F.col("transaction_date").isNotNull() & ref.isNotNull())
        .groupBy("purchase_status", F.datediff("transaction_date", ref).alias("lag_days"))
        .agg(F.count(F.lit(1)).alias("row_count"))
    )


def buyer_repeat_rate(spark: SparkSession, root: str) -> DataFrame:
    """Distinct buyers, repeat buyers and the top buyer's share of distinct purchases."""
    latest = latest_purchases(base.table(spark, root, "purchase"))
    pairs = latest.where(F.col("buyer_id").isNotNull()).select("buyer_id", "purchase_id").distinct()
    per_buyer = pairs.groupBy("buyer_id").agg(F.count(F.lit(1)).alias("n"))
    purchases = total_of(pairs, F.count_distinct("purchase_id"))
    return per_buyer.agg(
        F.count(F.lit(1)).alias("buyers"),
        F.count_if(F.col("n") >= 2).alias("repeat_buyers"),
        F.max("n").alias("__top"),
    ).select(
        "buyers", "repeat_buyers",
        F.try_divide(F.col("repeat_buyers").cast("double"), F.col("buyers").cast("double")).alias("repeat_share"),
        F.try_divide(F.col("__top").cast("double"), purchases.cast("double")).alias("top_buyer_share"),
    )

