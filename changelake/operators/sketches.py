"""Approximate and sampled summaries that stay cheap on very large inputs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changelake.functions.hashing import bucket
from changelake.operators.aggregates import total_of


def approx_distinct(df: DataFrame, by: list, column: str, log_size: int = 12, name: str = "estimate") -> DataFrame:
    """HyperLogLog estimate of distinct non-NULL ``column`` values per group.

    Each group's sketch is a fixed-size register array merged map-side, so a group of any size
    costs the same to shuffle. With 2^12 registers small groups are exact and every group is within a
    few percent.
    """
    return df.groupBy(*by).agg(F.hll_sketch_estimate(F.hll_sketch_agg(column, log_size)).cast("double").alias(name))


def approx_quantiles(df: DataFrame, by: list, column: str, quantiles=(0.5, 0.9, 0.99),
                     accuracy: int = 10_000, names=("p50", "p90", "p99")) -> DataFrame:
    """Greenwald-Khanna percentiles per group with exact row counts.

    Results are values present in the group; the rank error is at most ``1/accuracy`` of the
    group size.
    """
    pct = F.percentile_approx(column, list(quantiles), accuracy)
    agg = df.groupBy(*by).agg(F.count(F.lit(1)).alias("n"), pct.alias("__q"))
    return agg.select(*by, "n", *[F.col("__q")[i].alias(n) for i, n in enumerate(names)])


def heavy_hitters(df: DataFrame, column: str, min_share: float = 0.01, name: str = "rows_estimate") -> DataFrame:
    """Values of ``column`` holding at least ``min_share`` of all rows, with their counts.

    Counts are exact: a grouped count is combined map-side, so the shuffle carries one row per
    distinct value and input split however hot a value is. The total is a scalar subquery.
    """
    total = total_of(df, F.count(F.lit(1)))
    counts = df.where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("__n"))
    return counts.where(F.col("__n") >= F.lit(min_share) * total).select(
        column,
        F.col("__n").cast("double").alias(name),
        (F.col("__n") / total.cast("double")).alias("share_estimate"),
    )


def hash_sample(df: DataFrame, salt: str = "audit", modulus: int = 100, key: str = "purchase_id") -> DataFrame:
    """A reproducible sample: rows whose salted id hash is 0 mod ``modulus``.

    Every stratum is sampled at the same rate, and the choice depends only on the id.
    """
    return df.where(bucket(salt, modulus, key) == 0)
