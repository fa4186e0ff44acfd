"""Audits of published GMV against the raw logs: what counts and why, who comes back, which texts vary."""

from __future__ import annotations

import logging
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from changelake import schemas
from changelake.functions.money import cents, cents_to_amount
from changelake.jobs import base
from changelake.jobs.gold import PAID_SQL
from changelake.jobs.silver import LATEST_PURCHASE_SQL, PURCHASE_CLEAN_SQL, PURCHASE_ORDER_SQL
from changelake.operators.aggregates import total_of
from changelake.operators.latest import latest_by_key
from changelake.plans.gold import GMV_INPUT, daily_gmv
from changelake.session import reliable_checkpoint

log = logging.getLogger(__name__)

# Any Unicode white space, also within a text.
_SPACES = r"[\s\x85\p{Z}]+"

GMV_RECONCILIATION_SQL = f"""
WITH l AS ({LATEST_PURCHASE_SQL}),
a AS (SELECT purchase_partition, COUNT(*) AS n, COALESCE(SUM(CAST(ROUND(purchase_total_value, 2) AS DECIMAL(18,2))), 0) AS v,
             COUNT(*) FILTER (purchase_total_value IS NULL) AS z FROM purchase GROUP BY 1),
k AS (SELECT purchase_partition, purchase_total_value,
        CASE WHEN release_date IS NULL THEN 'unreleased' WHEN purchase_status IS NULL THEN 'no_status'
             WHEN purchase_status = 'CANCELADA' THEN 'cancelled'
             WHEN release_date NOT BETWEEN DATE '{base.PERIOD_START}' AND {base.PERIOD_END_SQL} THEN 'outside_period'
             ELSE 'counted' END AS outcome FROM l),
o AS (SELECT purchase_partition, outcome, COUNT(*) AS n,
             COALESCE(SUM(CAST(ROUND(purchase_total_value, 2) AS DECIMAL(18,2))), 0) AS v,
             COUNT(*) FILTER (purchase_total_value IS NULL) AS z FROM k GROUP BY 1, 2),
t AS (SELECT purchase_partition, SUM(n) AS n, SUM(v) AS v, SUM(z) AS z FROM o GROUP BY 1)
SELECT purchase_partition, outcome, n AS row_count, CAST(v AS DOUBLE) AS value, z AS no_value FROM o
UNION ALL
SELECT a.purchase_partition, 'superseded', CAST(a.n - t.n AS BIGINT), CAST(a.v - t.v AS DOUBLE), CAST(a.z - t.z AS BIGINT)
FROM a JOIN t ON a.purchase_partition IS NOT DISTINCT FROM t.purchase_partition WHERE a.n > t.n
"""

BUYER_COHORT_RETENTION_SQL = f"""
WITH p AS (SELECT buyer_id, date_trunc('month', release_date)::DATE AS m, purchase_total_value
           FROM ({LATEST_PURCHASE_SQL}) WHERE buyer_id IS NOT NULL AND {PAID_SQL}),
f AS (SELECT buyer_id, MIN(m) AS cohort FROM p GROUP BY 1),
s AS (SELECT cohort, COUNT(*) AS cohort_buyers FROM f GROUP BY 1)
SELECT cohort, CAST(date_diff('month', cohort, m) AS INTEGER) AS months_after, ANY_VALUE(cohort_buyers) AS cohort_buyers,
       COUNT(DISTINCT buyer_id) AS buyers, COUNT(DISTINCT buyer_id) / ANY_VALUE(cohort_buyers) AS retention,
       CAST(COALESCE(SUM(CAST(ROUND(purchase_total_value, 2) AS DECIMAL(18,2))), 0) AS DOUBLE) AS gmv
FROM p JOIN f USING (buyer_id) JOIN s USING (cohort) GROUP BY 1, 2
"""

_CENTS_SQL = "SUM(CAST(ROUND(purchase_total_value, 2) AS DECIMAL(18,2)))"
GMV_SETTLEMENT_SQL = f"""
WITH v AS (SELECT *, lead(transaction_datetime) OVER (PARTITION BY purchase_id, purchase_partition
                ORDER BY {PURCHASE_ORDER_SQL.replace("DESC NULLS LAST", "ASC NULLS FIRST")}) AS replaced
           FROM purchase WHERE transaction_datetime IS NOT NULL),
g AS (SELECT DISTINCT date_trunc('month', release_date)::DATE AS month, k::INTEGER AS k
      FROM purchase, range(31) r(k) WHERE release_date IS NOT NULL),
o AS (SELECT date_trunc('month', release_date)::DATE AS month, k, {_CENTS_SQL} AS x
      FROM (SELECT * FROM v WHERE {PAID_SQL}), range(31) r(k)
      WHERE transaction_datetime < release_date + (k + 1)::INTEGER
        AND (replaced IS NULL OR replaced >= release_date + (k + 1)::INTEGER) GROUP BY 1, 2),
f AS (SELECT date_trunc('month', release_date)::DATE AS month, {_CENTS_SQL} AS x FROM ({LATEST_PURCHASE_SQL}) WHERE {PAID_SQL} GROUP BY 1)
SELECT g.month, g.k AS days_after, CAST(COALESCE(o.x, 0) AS DOUBLE) AS gmv_known, CAST(COALESCE(f.x, 0) AS DOUBLE) AS gmv_final,
       CAST(COALESCE(o.x, 0) AS DOUBLE) / NULLIF(CAST(f.x AS DOUBLE), 0) AS settled
FROM g LEFT JOIN o ON g.month = o.month AND g.k = o.k LEFT JOIN f ON g.month = f.month
"""


def _totals() -> list:
    value = cents("purchase_total_value")
    return [
        F.count(F.lit(1)).alias("row_count"),
        F.coalesce(F.sum(value), F.lit(0)).alias("value"),
        F.count_if(F.col("purchase_total_value").isNull()).alias("no_value"),
    ]


def gmv_reconciliation(spark: SparkSession, root: str, start=base.PERIOD_START, end=None) -> DataFrame:
    """Why each purchase log row does or does not count in GMV, per lake partition and outcome.

    Superseded rows are all rows less the latest ones, so the log is never joined with itself. A difference
    between the counted value and the total of daily GMV is logged as an error.
    """
    purchase = base.table(spark, root, "purchase")
    released, status = F.col("release_date"), F.col("purchase_status")
    end = end if end is not None else base.period_end()
    end = F.lit(end).cast("date") if isinstance(end, str) else end
    outcome = (
        F.when(released.isNull(), "unreleased")
        .when(status.isNull(), "no_status")
        .when(status == schemas.CANCELLED, "cancelled")
        .when((released < F.lit(start).cast("date")) | (released > end), "outside_period")
        .otherwise("counted")
    )
    latest = latest_by_key(purchase, schemas.PURCHASE_KEY).withColumn("outcome", outcome)
    current = latest.groupBy("purchase_partition", "outcome").agg(*_totals())
    sums = ["row_count", "value", "no_value"]
    landed = purchase.groupBy("purchase_partition").agg(*_totals())
    left = landed.unionByName(current.select("purchase_partition", *((-F.col(c)).alias(c) for c in sums)))
    superseded = left.groupBy("purchase_partition").agg(*(F.sum(c).alias(c) for c in sums)).where("row_count > 0")
    rows = reliable_checkpoint(current.unionByName(superseded.withColumn("outcome", F.lit("superseded"))))
    gmv = daily_gmv(base.silver(spark, root, columns=GMV_INPUT), start, end)
    published = total_of(gmv, F.coalesce(F.sum(cents("gmv")), F.lit(0)))
    gap = rows.where("outcome = 'counted'").agg(F.coalesce(F.sum("value"), F.lit(0)) - published).first()[0]
    if gap:
        log.error("counted value differs from daily GMV by %s cents", gap)
    return rows.select("purchase_partition", "outcome", "row_count", cents_to_amount("value").alias("value"), "no_value")


def buyer_cohort_retention(spark: SparkSession, root: str) -> DataFrame:
    """How many buyers of each first month pay again in later months, and their GMV."""
    latest = latest_by_key(base.table(spark, root, "purchase"), schemas.PURCHASE_KEY)
    paid = latest.where("buyer_id is not null").where(PAID_SQL)
    # One row per buyer and month first, so that a reseller with very many purchases stays small.
    months = paid.groupBy("buyer_id", F.trunc("release_date", "month").alias("month")).agg(
        F.coalesce(F.sum(cents("purchase_total_value")), F.lit(0)).alias("value")
    )
    first = months.groupBy("buyer_id").agg(F.min("month").alias("cohort"))
    after = F.months_between("month", "cohort").cast("int").alias("months_after")
    rows = months.join(first, "buyer_id").groupBy("cohort", after).agg(F.count("*").alias("buyers"), F.sum("value").alias("value"))
    sizes = first.groupBy("cohort").agg(F.count("*").alias("cohort_buyers"))
    return rows.join(sizes, "cohort").select(
        "cohort",
        "months_after",
        "cohort_buyers",
        "buyers",
        (F.col("buyers") / F.col("cohort_buyers")).alias("retention"),
        cents_to_amount("value").alias("gmv"),
    )


def gmv_settlement(spark: SparkSession, root: str, max_days: int = 30) -> DataFrame:
    """GMV of each release month as known 0 to ``max_days`` days after each release date, and as known now.

    States are taken at midnight, so only a record's last version of each arrival day can count; a hot
    record shrinks to one row per day before its versions are lined up. Each version adds its value on the
    first day that shows it and takes it back on the day that replaces it.
    """
    purchase = base.table(spark, root, "purchase")
    arrived = F.to_date(schemas.ARRIVAL_TS)
    daily = latest_by_key(purchase.withColumn("arrived", arrived), [*schemas.PURCHASE_KEY, "arrived"])
    by_day = Window.partitionBy(*schemas.PURCHASE_KEY).orderBy(F.col("arrived").asc_nulls_first())
    versions = daily.select(
        "release_date",
        "purchase_status",
        "arrived",
        F.coalesce(cents("purchase_total_value"), F.lit(0)).alias("value"),
        F.lead("arrived").over(by_day).alias("replaced"),
        F.lead(F.lit(True)).over(by_day).isNull().alias("last"),
    ).where(PAID_SQL)
    never = F.lit(max_days + 1)
    shown = F.greatest(F.datediff("arrived", "release_date"), F.lit(0))
    hidden = F.greatest(F.coalesce(F.datediff("replaced", "release_date"), never), F.lit(0))
    known = F.when(F.col("arrived").isNotNull(), F.col("value")).otherwise(0)
    nothing = F.lit(0).cast("long")

    def change(day, by, final=nothing):
        return F.struct(day.alias("days_after"), by.cast("long").alias("known"), final.cast("long").alias("final"))

    month = F.trunc("release_date", "month").alias("month")
    changes = versions.select(
        month,
        F.inline(
            F.array(
                change(F.coalesce(shown, F.lit(0)), known),
                change(hidden, -known),
                change(F.lit(0), nothing, F.when(F.col("last"), F.col("value")).otherwise(0)),
            )
        ),
    ).where(F.col("days_after") <= max_days)
    days = F.explode(F.sequence(F.lit(0), F.lit(max_days))).alias("days_after")
    months = purchase.where("release_date is not null").select(month).distinct()
    grid = months.select("month", days, nothing.alias("known"), nothing.alias("final"))
    sums = changes.unionByName(grid).groupBy("month", "days_after").agg(F.sum("known").alias("known"), F.sum("final").alias("final"))
    whole = Window.partitionBy("month")
    rows = sums.select(
        "month",
        "days_after",
        cents_to_amount(F.sum("known").over(whole.orderBy("days_after"))).alias("gmv_known"),
        cents_to_amount(F.sum("final").over(whole)).alias("gmv_final"),
    )
    return rows.withColumn("settled", F.try_divide("gmv_known", "gmv_final"))


REVERSAL_TIMING_SQL = """
WITH r AS (SELECT purchase_id, purchase_status AS s, transaction_datetime AS t FROM purchase WHERE transaction_datetime IS NOT NULL),
a AS (SELECT purchase_id, MIN(t) AS t FROM r WHERE s = 'APROVADA' GROUP BY 1),
b AS (SELECT a.purchase_id, MIN(r.t) AS t FROM a JOIN r USING (purchase_id)
      WHERE r.s IN ('REEMBOLSADA', 'CANCELADA') AND r.t >= a.t GROUP BY 1),
h AS (SELECT date_diff('day', a.t::DATE, COALESCE(b.t, (SELECT MAX(t) FROM r))::DATE) AS days, b.t IS NOT NULL AS back
      FROM a LEFT JOIN b USING (purchase_id)),
d AS (SELECT days, COUNT(*) FILTER (back) AS reversed, SUM(COUNT(*)) OVER (ORDER BY days DESC) AS at_risk FROM h GROUP BY 1)
SELECT days::INTEGER AS days, at_risk::BIGINT AS at_risk, reversed, product(1 - reversed / at_risk) OVER (ORDER BY days) AS kept_share
FROM d WHERE reversed > 0
"""

PRODUCT_CROSS_SELL_SQL = f"""
WITH b AS (SELECT DISTINCT buyer_id, product_id FROM ({PURCHASE_CLEAN_SQL})
           WHERE {PAID_SQL} AND buyer_id IS NOT NULL AND product_id IS NOT NULL),
n AS (SELECT product_id, COUNT(*) AS buyers FROM b GROUP BY 1),
p AS (SELECT x.product_id, y.product_id AS other_product_id, COUNT(*) AS common_buyers
      FROM b x JOIN b y ON x.buyer_id = y.buyer_id AND x.product_id < y.product_id GROUP BY 1, 2)
SELECT p.product_id, other_product_id, n.buyers, m.buyers AS other_buyers, common_buyers,
       common_buyers * (SELECT COUNT(DISTINCT buyer_id) FROM b) / (n.buyers * m.buyers) AS lift
FROM p JOIN n ON p.product_id = n.product_id JOIN n m ON other_product_id = m.product_id
"""

# A buyer with more products than this meets itself in several tasks.
BASKET_BLOCK = 1000


def reversal_timing(spark: SparkSession, root: str) -> DataFrame:
    """How long after approval purchases are refunded or cancelled, open ones counted as far as they are seen.

    ``kept_share`` is the Kaplan-Meier estimate of purchases that last longer than ``days``.
    """
    status = F.col("purchase_status")
    rows = base.table(spark, root, "purchase").where("transaction_datetime is not null")
    approved = rows.where(status == schemas.APPROVED).groupBy("purchase_id").agg(F.min("transaction_datetime").alias("start"))
    back = rows.where(status.isin(schemas.REFUNDED, schemas.CANCELLED)).select("purchase_id", "transaction_datetime")
    ended = approved.join(back, "purchase_id").where("transaction_datetime >= start")
    ended = ended.groupBy("purchase_id").agg(F.min("transaction_datetime").alias("end"))
    seen = F.coalesce("end", total_of(rows, F.max("transaction_datetime")))
    histories = approved.join(ended, "purchase_id", "left").select(F.datediff(seen, "start").alias("days"), F.col("end").isNotNull().alias("back"))
    # One row per length, as many as the log has days at most.
    lengths = histories.groupBy("days").agg(F.count("*").alias("n"), F.count_if("back").alias("reversed"))
    lengths = lengths.withColumn("at_risk", F.sum("n").over(Window.orderBy(F.desc("days")))).where("reversed > 0")
    kept = F.product(1 - F.col("reversed") / F.col("at_risk")).over(Window.orderBy("days"))
    return lengths.select("days", "at_risk", "reversed", kept.alias("kept_share"))


def product_cross_sell(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of products with common buyers, and how much more often than by chance they have them."""
    silver = base.silver(spark, root, columns=["buyer_id", "product_id", "release_date", "purchase_status"])
    paid = silver.where(PAID_SQL).dropna(subset=["buyer_id", "product_id"])
    baskets = reliable_checkpoint(paid.select("buyer_id", "product_id").distinct())
    sizes = baskets.groupBy("buyer_id").agg(F.ceil(F.count("*") / BASKET_BLOCK).cast("int").alias("blocks"))
    placed = baskets.join(sizes, "buyer_id")
    one = placed.select("buyer_id", "product_id", F.pmod(F.hash("product_id"), "blocks").alias("block"))
    every = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block")
    other = placed.select("buyer_id", F.col("product_id").alias("other_product_id"), every)
    pairs = one.join(other, ["buyer_id", "block"]).where("product_id < other_product_id")
    pairs = pairs.groupBy("product_id", "other_product_id").agg(F.count("*").alias("common_buyers"))
    buyers = baskets.groupBy("product_id").agg(F.count("*").alias("buyers"))
    others = buyers.select(F.col("product_id").alias("other_product_id"), F.col("buyers").alias("other_buyers"))
    everyone = total_of(sizes, F.count("*"))
    lift = F.col("common_buyers") * everyone / (F.col("buyers") * F.col("other_buyers"))
    return pairs.join(buyers, "product_id").join(others, "other_product_id").select(
        "product_id", "other_product_id", "buyers", "other_buyers", "common_buyers", lift.alias("lift")
    )


def subsidiary_text_variants(spark: SparkSession, root: str) -> DataFrame:
    """Stored status and subsidiary texts that are a known code but for case or white space."""
    parts = []
    for table, column, codes in (
        ("purchase", "purchase_status", schemas.STATUS_CODES),
        ("purchase_extra_info", "subsidiary", schemas.SUBSIDIARIES),
    ):
        texts = base.table(spark, root, table).groupBy(F.col(column).alias("stored_text")).agg(F.count("*").alias("row_count"))
        # Only A to Z change case: translate leaves other letters alone.
        letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
        bare = F.translate(F.regexp_replace("stored_text", _SPACES, ""), letters, letters.lower())
        known = F.coalesce(*(F.when(bare == code.lower(), code) for code in codes))
        found = texts.withColumn("known_code", known).where("known_code is not null and stored_text != known_code")
        parts.append(found.select(F.lit(column).alias("column_name"), "stored_text", "known_code", "row_count"))
    return reduce(DataFrame.unionByName, parts)
