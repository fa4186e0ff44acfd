"""Volume, GMV-delta, freshness and staleness monitors.

Monitors work on calendars of days. Counts are aggregated from the data first (map-side
combined), so every window below runs over one row per calendar day, a size bounded by the
period and never by the data volume.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from changelake.functions.dates import local_noon_deadline
from changelake.functions.money import cents
from changelake.schemas import ARRIVAL_TS, BUSINESS_TZ


def calendar(bounds: DataFrame, start: str = "lo", end: str = "hi", name: str = "date") -> DataFrame:
    """One row per date between the two date columns of a one-row frame (both included)."""
    return bounds.select(F.explode(F.sequence(F.col(start), F.col(end))).alias(name))


def volume_monitor(df: DataFrame, date_col: str = "transaction_date", min_ratio: float = 0.5) -> DataFrame:
    """Each day's rows against the mean of earlier same weekdays; alert below ``min_ratio``."""
    dated = df.where(F.col(date_col).isNotNull())
    counts = dated.groupBy(F.col(date_col).alias("date")).agg(F.count(F.lit(1)).alias("row_count"))
    days = calendar(counts.agg(F.min("date").alias("lo"), F.max("date").alias("hi")))
    filled = days.join(counts, "date", "left").select(
        "date", F.coalesce("row_count", F.lit(0)).alias("row_count")
    )
    w = Window.partitionBy(F.dayofweek("date")).orderBy("date").rowsBetween(Window.unboundedPreceding, -1)
    baseline = F.avg(F.col("row_count").cast("double")).over(w)
    out = filled.withColumn("baseline", baseline)
    return out.select(
        "date",
        F.col("row_count").cast("long").alias("row_count"),
        "baseline",
        F.when(F.col("baseline") != 0, F.col("row_count") / F.col("baseline")).alias("ratio"),
        F.coalesce(F.col("row_count") < F.lit(min_ratio) * F.col("baseline"), F.lit(False)).alias("alert"),
    )


def day_totals(gold: DataFrame) -> DataFrame:
    """Day GMV in cents summed over subsidiaries (NULL sums as 0), on a zero-filled calendar."""
    per_day = gold.groupBy("date").agg(F.sum(F.coalesce(cents("gmv"), F.lit(0))).alias("c"))
    days = calendar(per_day.agg(F.min("date").alias("lo"), F.max("date").alias("hi")))
    return days.join(per_day, "date", "left").select("date", F.coalesce("c", F.lit(0)).alias("c"))


def delta_monitor(gold: DataFrame, days=(7, 30), tolerance: float = 0.5) -> DataFrame:
    """Each day's GMV against the mean of the previous ``n`` calendar days, for each ``n``."""
    totals = day_totals(gold)
    order = F.unix_date("date")
    out = totals.select("date", "c", (F.col("c") / F.lit(100.0)).alias("gmv"))
    cols = ["date", "gmv"]
    for n in days:
        w = Window.orderBy(order).rangeBetween(-n, -1)
        avg = F.try_divide(F.sum("c").over(w).cast("double"), F.count(F.lit(1)).over(w).cast("double")) / F.lit(100.0)
        out = out.withColumn(f"avg_{n}", avg)
        cols.append(f"avg_{n}")
    for n in days:
        a = F.col(f"avg_{n}")
        out = out.withColumn(
            f"alert_{n}", F.coalesce(a.isNotNull() & (F.abs(F.col("gmv") - a) > F.lit(tolerance) * a), F.lit(False))
        )
        cols.append(f"alert_{n}")
    return out.select(*cols)


def missing_partitions(listing: DataFrame, start, as_of: Column, zone: str = BUSINESS_TZ) -> DataFrame:
    """Dates whose partition did not hold rows by noon of the next day in ``zone``.

    ``listing`` has ``partition_date``, ``written_at`` and ``size_bytes``. Dates are checked from
    ``start`` through the last date whose deadline is at or before ``as_of``.
    """
    last_local = F.to_date(F.convert_timezone(None, F.lit(zone), as_of))
    days = listing.sparkSession.range(1).select(
        F.explode(F.sequence(F.lit(start).cast("date"), last_local)).alias("date")
    ).where(local_noon_deadline("date", zone) <= as_of)
    joined = days.join(
        listing.select(F.col("partition_date").alias("date"), "written_at", "size_bytes"), "date", "left"
    )
    deadline = local_noon_deadline("date", zone)
    reason = (
        F.when(F.col("size_bytes").isNull(), F.lit("missing"))
        .when(F.col("size_bytes") == 0, F.lit("empty"))
        .when(F.col("written_at").isNull() | (F.col("written_at") > deadline), F.lit("late"))
    )
    return joined.select("date", reason.alias("reason"), "written_at").where(F.col("reason").isNotNull())


def stale_dates(purchase: DataFrame, extra: DataFrame, cutoff: Column, keys: list[str],
                date_col: str = "release_date", ts: str = ARRIVAL_TS) -> DataFrame:
    """Release dates touched by any version of a key that changed at or after ``cutoff``.

    A key changed when a purchase or extra-info row arrived at or after the cutoff. Every
    non-NULL release date on any purchase version of such a key is stale, so dates a purchase
    moved away from are rebuilt too.
    """
    changed = (
        purchase.where(F.col(ts) >= cutoff).select(*keys)
        .unionByName(extra.where(F.col(ts) >= cutoff).select(*keys))
        .distinct()
    )
    touched = purchase.join(changed, keys, "left_semi")
    return touched.where(F.col(date_col).isNotNull()).select(F.col(date_col).alias("date")).distinct()
