"""Latest version per record key.

A change log holds many full row images per key. The current version is the row with the greatest
arrival time (NULL ranking lowest); ties break on the remaining columns in table order, each
descending with NULLs last, so the choice is deterministic and independent of input order or
partitioning. The whole winning row is kept: nothing is filled from older versions.

Plan shape: ``row_number`` over the key, filtered to 1, lets Catalyst insert a partial
``WindowGroupLimit`` before the shuffle, so at most one row per key and input split crosses the
network however many versions, duplicates or replays a hot key carries.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from changelake.schemas import ARRIVAL_TS, REFUNDED, STARTED

_RANK = "__version_rank"


def version_order(
    df: DataFrame, keys: list[str], ts: str = ARRIVAL_TS, newest_first: bool = True
) -> list[Column]:
    """Sort order of versions within a key: arrival time, then every other column in table order.

    ``newest_first`` gives descending order with NULLs last (the latest first); otherwise the
    exact reverse, ascending with NULLs first (the oldest first).
    """
    rest = [c for c in df.columns if c not in keys and c != ts]
    cols = [ts, *rest]
    if newest_first:
        return [F.col(c).desc_nulls_last() for c in cols]
    return [F.col(c).asc_nulls_first() for c in cols]


def lifecycle_stage(status="purchase_status") -> Column:
    """Stage of a purchase status: exactly 'INICIADA' 0, exactly 'REEMBOLSADA' 2, anything else 1."""
    s = F.col(status) if isinstance(status, str) else status
    return F.when(s == F.lit(STARTED), 0).when(s == F.lit(REFUNDED), 2).otherwise(1)


def latest_by_key(
    df: DataFrame,
    keys: list[str],
    order: str = "arrival",
    ts: str = ARRIVAL_TS,
) -> DataFrame:
    """One row per key: the latest version.

    ``order="arrival"`` ranks by arrival time alone (then the tie-break columns).
    ``order="lifecycle"`` ranks by purchase status stage first, so a late-arriving started event
    cannot displace an approval or refund.
    """
    ordering = version_order(df, keys, ts)
    if order == "lifecycle":
        ordering = [lifecycle_stage().desc(), *ordering]
    elif order != "arrival":
        raise ValueError(f"unknown version order: {order!r}")
    w = Window.partitionBy(*keys).orderBy(*ordering)
    return df.withColumn(_RANK, F.row_number().over(w)).where(F.col(_RANK) == 1).drop(_RANK)


def number_versions(
    df: DataFrame, keys: list[str], name: str = "version", ts: str = ARRIVAL_TS
) -> DataFrame:
    """Number each key's versions from 1, oldest first (arrival ascending, tie columns ascending)."""
    w = Window.partitionBy(*keys).orderBy(*version_order(df, keys, ts, newest_first=False))
    return df.withColumn(name, F.row_number().over(w))


def distinct_versions(df: DataFrame, keys: list[str], ts: str = ARRIVAL_TS) -> tuple[DataFrame, Window]:
    """Rows without exact duplicates, and the window of each key's versions, oldest first.

    Duplicates are combined before anything is moved to its key, so that a record delivered over and
    over reaches its window once per version.
    """
    return df.dropDuplicates(), Window.partitionBy(*keys).orderBy(*version_order(df, keys, ts, newest_first=False))
