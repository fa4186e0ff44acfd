"""Enrichment joins and range lookups."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def enrich(left: DataFrame, right: DataFrame, keys: list[str], columns: list[str], spread: bool = False) -> DataFrame:
    """Left equi-join adding ``columns`` of ``right`` (unique per key) to every ``left`` row.

    NULL key parts never match. With ``spread``, rows that have one are dealt out by their other
    columns, so that very many of them do not meet in one task; leave it off where ``left`` is already
    partitioned on the keys. Both sides grow with the data, so no broadcast is forced.
    """
    if not spread:
        return left.join(right.select(*keys, *columns), on=keys, how="left").select(*left.columns, *columns)
    place = F.when(_all_not_null(keys), F.lit(0).cast("long")).otherwise(F.xxhash64(*left.columns))
    side = right.select(*keys, *columns, F.lit(0).cast("long").alias("__place"))
    joined = left.withColumn("__place", place).join(side, on=[*keys, "__place"], how="left")
    return joined.select(*left.columns, *columns)


def _all_not_null(cols: list[str]):
    return reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in cols])


def lookup_range(
    df: DataFrame,
    ranges: DataFrame,
    value: str,
    lo: str,
    hi: str,
    columns: list[str],
) -> DataFrame:
    """Left join each row of ``df`` to every range with ``lo <= value <= hi`` (both inclusive).

    Works alike for any number and width of ranges. A range is filed under blocks of the smallest
    power of two above its width, of which it touches two at most; each distinct value looks into its
    block of every size. The matches are joined back by value.
    """
    r = ranges.select(F.col(lo).alias("__lo"), F.col(hi).alias("__hi"), *columns).where("__lo <= __hi")
    r = r.withColumn("__size", F.length(F.bin(F.col("__hi") - F.col("__lo"))))
    block = lambda c: F.expr(f"shiftright(cast({c} as bigint), __size)")
    r = r.withColumn("__block", F.explode(F.array_distinct(F.array(block("__lo"), block("__hi")))))
    values = df.select(F.col(value).cast("long").alias("__value")).where("__value is not null").distinct()
    looks = values.withColumn("__size", F.explode(F.sequence(F.lit(1), F.lit(63)))).withColumn("__block", block("__value"))
    found = looks.join(r, ["__size", "__block"]).where("__value between __lo and __hi").select("__value", *columns)
    return df.join(found, F.col(value) == F.col("__value"), "left").drop("__value")


def rejoin_by_key(rows: DataFrame, per_key: DataFrame, keys: list[str], how: str = "left") -> DataFrame:
    """Attach per-key results back to the rows they were computed from.

    Keys match NULL-safely, because a NULL key part forms its own group in the per-key
    reduction. The key columns are taken from ``rows``.
    """
    renamed = per_key.select(*[F.col(k).alias(f"__key_{k}") for k in keys],
                             *[c for c in per_key.columns if c not in keys])
    cond = reduce(lambda a, b: a & b, [rows[k].eqNullSafe(renamed[f"__key_{k}"]) for k in keys])
    return rows.join(renamed, cond, how).drop(*[f"__key_{k}" for k in keys])
