"""Declared schemas, record keys and code lists of the purchase change logs.

Each change-log row is a full image of one record version. There is no operation flag or
sequence number: the arrival time ``transaction_datetime`` orders versions.
"""

from __future__ import annotations

from pyspark.sql import types as T

ARRIVAL_TS = "transaction_datetime"
ARRIVAL_DATE = "transaction_date"

PURCHASE = T.StructType(
    [
        T.StructField("purchase_id", T.LongType()),
        T.StructField("buyer_id", T.LongType()),
        T.StructField("prod_item_id", T.LongType()),
        T.StructField("order_date", T.DateType()),
        T.StructField("release_date", T.DateType()),
        T.StructField("producer_id", T.LongType()),
        T.StructField("purchase_partition", T.LongType()),
        T.StructField("prod_item_partition", T.LongType()),
        T.StructField("purchase_total_value", T.DoubleType()),
        T.StructField("purchase_status", T.StringType()),
        T.StructField(ARRIVAL_TS, T.TimestampNTZType()),
        T.StructField(ARRIVAL_DATE, T.DateType()),
    ]
)

PRODUCT_ITEM = T.StructType(
    [
        T.StructField("prod_item_id", T.LongType()),
        T.StructField("prod_item_partition", T.LongType()),
        T.StructField("product_id", T.LongType()),
        T.StructField("item_quantity", T.IntegerType()),
        T.StructField("purchase_value", T.DoubleType()),
        T.StructField(ARRIVAL_TS, T.TimestampNTZType()),
        T.StructField(ARRIVAL_DATE, T.DateType()),
    ]
)

PURCHASE_EXTRA_INFO = T.StructType(
    [
        T.StructField("purchase_id", T.LongType()),
        T.StructField("purchase_partition", T.LongType()),
        T.StructField("subsidiary", T.StringType()),
        T.StructField(ARRIVAL_TS, T.TimestampNTZType()),
        T.StructField(ARRIVAL_DATE, T.DateType()),
    ]
)

PRODUCER_PRODUCT_RANGE = T.StructType(
    [
        T.StructField("producer_id", T.LongType()),
        T.StructField("product_id_from", T.LongType()),
        T.StructField("product_id_to", T.LongType()),
    ]
)

GOLD_PARTITION = T.StructType(
    [
        T.StructField("partition_date", T.DateType()),
        T.StructField("written_at", T.TimestampType()),
        T.StructField("size_bytes", T.LongType()),
    ]
)

PURCHASE_CLEAN = T.StructType(
    [
        T.StructField("purchase_id", T.LongType()),
        T.StructField("buyer_id", T.LongType()),
        T.StructField("producer_id", T.LongType()),
        T.StructField("prod_item_id", T.LongType()),
        T.StructField("order_date", T.DateType()),
        T.StructField("release_date", T.DateType()),
        T.StructField("purchase_status", T.StringType()),
        T.StructField("purchase_total_value", T.DoubleType()),
        T.StructField("product_id", T.LongType()),
        T.StructField("item_quantity", T.IntegerType()),
        T.StructField("purchase_value", T.DoubleType()),
        T.StructField("subsidiary", T.StringType()),
        T.StructField(ARRIVAL_TS, T.TimestampNTZType()),
        T.StructField(ARRIVAL_DATE, T.DateType()),
    ]
)

DAILY_GMV = T.StructType(
    [
        T.StructField("date", T.DateType()),
        T.StructField("subsidiary", T.StringType()),
        T.StructField("gmv", T.DoubleType()),
    ]
)

# The three change logs, by table name.
LOGS = {
    "purchase": PURCHASE,
    "product_item": PRODUCT_ITEM,
    "purchase_extra_info": PURCHASE_EXTRA_INFO,
}

# All tables of a lake root, by table name.
TABLES = {
    **LOGS,
    "producer_product_range": PRODUCER_PRODUCT_RANGE,
    "gold_partition": GOLD_PARTITION,
}

# Record key of each change log: an id plus its lake partition (yyyyMM of the order date).
PURCHASE_KEY = ["purchase_id", "purchase_partition"]
ITEM_KEY = ["prod_item_id", "prod_item_partition"]
LOG_KEYS = {
    "purchase": PURCHASE_KEY,
    "product_item": ITEM_KEY,
    "purchase_extra_info": PURCHASE_KEY,
}

# Purchase status codes, kept in the source system's language:
# started, approved, cancelled, refunded.
STARTED = "INICIADA"
APPROVED = "APROVADA"
CANCELLED = "CANCELADA"
REFUNDED = "REEMBOLSADA"
STATUS_CODES = (STARTED, APPROVED, CANCELLED, REFUNDED)

# Subsidiary codes: domestic and international sales.
SUBSIDIARIES = ("nacional", "internacional")

# Time zone of the business calendar (the reporting day ends at midnight in Sao Paulo).
BUSINESS_TZ = "America/Sao_Paulo"

# First day of the default reporting period.
DEFAULT_PERIOD_START = "2026-01-01"
