"""Grouped totals, row counts and shares."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changelake.functions.money import cents, cents_to_amount


def daily_total(
    df: DataFrame,
    date_col: str = "release_date",
    dims: tuple[str, ...] = ("subsidiary",),
    value: str = "purchase_total_value",
    name: str = "gmv",
    date_alias: str = "date",
) -> DataFrame:
    """Exact cent sum of ``value`` per date and dimensions; NULL dimension values form a group.

    Each amount is rounded to cents and summed as bigint cents (partial aggregation before the
    shuffle, so a hot day or subsidiary costs one row per input split), then returned as double.
    """
    return df.groupBy(F.col(date_col).alias(date_alias), *dims).agg(
        cents_to_amount(F.sum(cents(value))).alias(name)
    )


def row_counts(tables: dict[str, DataFrame], name_col: str = "table_name") -> DataFrame:
    """One row per named table with its row count."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias(name_col), "row_count"
        )
        for name, df in tables.items()
    ]
    return reduce(DataFrame.unionByName, parts)


def partition_values(df: DataFrame, by: str = "date") -> DataFrame:
    """The distinct values of ``by``, ascending."""
    return df.select(by).distinct().orderBy(F.col(by).asc_nulls_last())


def share(part: Column | str, total: Column) -> Column:
    """100 x part / total as double; NULL when total is 0 or NULL."""
    p = F.col(part) if isinstance(part, str) else part
    return F.try_divide(p.cast("double") * F.lit(100.0), total.cast("double"))


def total_of(df: DataFrame, expr: Column) -> Column:
    """A scalar subquery evaluating one aggregate over ``df``, usable in any expression.

    Spark runs it once as its own small job and inlines the value, so no row of ``df`` is joined
    or collected to compute a share of the total.
    """
    return df.select(expr).scalar()
