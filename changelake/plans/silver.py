"""Silver: the current-state purchase table (``purchase_clean``).

Each change log is reduced on its own to the latest version per key; the reduced purchases are
left-joined to the reduced extra info on the purchase key and to the reduced items on the item
key. The extra-info join runs first: both sides are already hash-partitioned on the purchase key
by their reductions, so it adds no shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changelake import schemas
from changelake.functions.dates import ntz_literal
from changelake.operators.joins import enrich
from changelake.operators.latest import latest_by_key
from changelake.schemas import ARRIVAL_TS, ITEM_KEY, PURCHASE_KEY

SILVER_COLUMNS = schemas.PURCHASE_CLEAN.fieldNames()
ITEM_COLUMNS = ["product_id", "item_quantity", "purchase_value"]
EXTRA_COLUMNS = ["subsidiary"]


def latest_purchases(purchase: DataFrame, order: str = "arrival") -> DataFrame:
    """Latest version of each purchase record (purchase_id, purchase_partition)."""
    return latest_by_key(purchase, PURCHASE_KEY, order=order)


def latest_items(product_item: DataFrame) -> DataFrame:
    """Latest version of each item record (prod_item_id, prod_item_partition)."""
    return latest_by_key(product_item, ITEM_KEY)


def latest_extra_info(extra: DataFrame) -> DataFrame:
    """Latest version of each purchase's extra data (purchase_id, purchase_partition)."""
    return latest_by_key(extra, PURCHASE_KEY)


def unique_purchases(latest: DataFrame) -> DataFrame:
    """Second reduction: one row per purchase_id across lake partitions, latest arrival first."""
    return latest_by_key(latest, ["purchase_id"])


def build_silver(
    purchase: DataFrame,
    product_item: DataFrame | None,
    extra: DataFrame,
    order: str = "arrival",
    unique_purchase: bool = False,
    columns: list[str] | None = None,
) -> DataFrame:
    """The silver table from the three change logs.

    ``order`` picks the purchase version rule ("arrival" or "lifecycle"); ``unique_purchase``
    applies the second, cross-partition reduction. ``columns`` limits the output; a side log none of
    whose columns is asked for is not read at all (the left join cannot change the row set because
    reduced side rows are unique per key).
    """
    wanted = list(columns) if columns else SILVER_COLUMNS
    p = latest_purchases(purchase, order)
    if unique_purchase:
        p = unique_purchases(p)
    if product_item is None and any(c in ITEM_COLUMNS for c in wanted):
        raise ValueError("item columns requested without the product_item log")
    return join_latest(p, product_item and latest_items(product_item), latest_extra_info(extra), wanted)


def join_latest(purchases: DataFrame, items: DataFrame | None, extra: DataFrame, columns: list[str]) -> DataFrame:
    """The silver table from logs that are already reduced to the latest row of each record."""
    joined = purchases
    if any(c in EXTRA_COLUMNS for c in columns):
        joined = enrich(joined, extra, PURCHASE_KEY, EXTRA_COLUMNS)
    if any(c in ITEM_COLUMNS for c in columns):
        joined = enrich(joined, items, ITEM_KEY, ITEM_COLUMNS, spread=True)
    return joined.select(*columns)


def silver_from_logs(logs: dict[str, DataFrame], **kwargs) -> DataFrame:
    return build_silver(logs["purchase"], logs.get("product_item"), logs["purchase_extra_info"], **kwargs)


def arrived_before(logs: dict[str, DataFrame], as_of) -> dict[str, DataFrame]:
    """Each log limited to rows that arrived strictly before ``as_of`` (NULL arrivals left out).

    The predicate reaches the Parquet scan as a pushed filter.
    """
    cutoff = ntz_literal(as_of)
    return {name: df.where(F.col(ARRIVAL_TS) < cutoff) for name, df in logs.items()}


def silver_as_of(logs: dict[str, DataFrame], as_of, **kwargs) -> DataFrame:
    """The silver table as it stood at a past arrival time."""
    return silver_from_logs(arrived_before(logs, as_of), **kwargs)
