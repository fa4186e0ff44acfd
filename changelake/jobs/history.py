"""History jobs: past states, restatements, change feeds, version histories and upserts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changelake import schemas
from changelake.functions.dates import ntz_literal
from changelake.functions.money import cents, cents_to_amount
from changelake.jobs import base
from changelake.jobs.gold import PAID_SQL
from changelake.jobs.silver import LATEST_PURCHASE_SQL, PURCHASE_CLEAN_SQL, PURCHASE_ORDER_SQL, latest_sql, silver_sql_over
from changelake.operators.filters import paid
from changelake.operators.history import change_feed, merge_latest, version_history
from changelake.operators.latest import latest_by_key
from changelake.plans import gold as gold_plan
from changelake.plans.silver import arrived_before, silver_as_of as silver_at, silver_from_logs
from changelake.schemas import ARRIVAL_TS, LOG_KEYS, PURCHASE_KEY
from changelake.session import work_dir
from changelake.sources.snapshots import read_snapshot, write_snapshot

# Default point in arrival time for the as-of, restatement, change-feed and upsert jobs.
DEFAULT_CUTOFF = "2026-06-01 00:00:00"


def _before(table: str, cutoff: str = DEFAULT_CUTOFF) -> str:
    return f"(SELECT * FROM {table} WHERE transaction_datetime < TIMESTAMP '{cutoff}')"


SILVER_AS_OF_SQL = silver_sql_over(_before("purchase"), _before("product_item"), _before("purchase_extra_info"))
_DECIMAL_GMV_SQL = "SUM(CAST(ROUND(purchase_total_value, 2) AS DECIMAL(18,2)))"
GOLD_RESTATEMENT_SQL = f"""
WITH t AS (SELECT release_date AS date, subsidiary, {_DECIMAL_GMV_SQL} AS g FROM ({SILVER_AS_OF_SQL})
           WHERE {PAID_SQL} GROUP BY 1, 2),
n AS (SELECT release_date AS date, subsidiary, {_DECIMAL_GMV_SQL} AS g FROM ({PURCHASE_CLEAN_SQL})
      WHERE {PAID_SQL} GROUP BY 1, 2)
SELECT coalesce(n.date, t.date) AS date, CASE WHEN n.date IS NULL THEN t.subsidiary ELSE n.subsidiary END AS subsidiary,
       CAST(t.g AS DOUBLE) AS gmv_then, CAST(n.g AS DOUBLE) AS gmv_now,
       CAST(coalesce(n.g, 0) - coalesce(t.g, 0) AS DOUBLE) AS delta
FROM n FULL OUTER JOIN t ON n.date = t.date AND n.subsidiary IS NOT DISTINCT FROM t.subsidiary
WHERE t.g IS DISTINCT FROM n.g OR (t.date IS NULL) <> (n.date IS NULL)
"""
_ASC_SQL = PURCHASE_ORDER_SQL.replace("DESC NULLS LAST", "ASC NULLS FIRST")
PURCHASE_HISTORY_SCD2_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM purchase WHERE transaction_datetime IS NOT NULL)
SELECT *, CAST(row_number() OVER w AS INTEGER) AS version, lead(transaction_datetime) OVER w AS valid_to,
       row_number() OVER w = COUNT(*) OVER (PARTITION BY purchase_id, purchase_partition) AS is_current
FROM d WINDOW w AS (PARTITION BY purchase_id, purchase_partition ORDER BY {_ASC_SQL})
"""
_DIFF_SQL = " OR ".join(f"a.{c} IS DISTINCT FROM b.{c}" for c in schemas.PURCHASE.fieldNames())
PURCHASE_CHANGE_FEED_SQL = f"""
WITH b AS ({latest_sql(_before("purchase"), "purchase_id, purchase_partition", PURCHASE_ORDER_SQL)}),
a AS ({LATEST_PURCHASE_SQL})
SELECT a.*, CASE WHEN b.purchase_id IS NULL THEN 'insert' ELSE 'update' END AS change_type
FROM a LEFT JOIN b ON a.purchase_id = b.purchase_id AND a.purchase_partition IS NOT DISTINCT FROM b.purchase_partition
WHERE b.purchase_id IS NULL OR {_DIFF_SQL}
"""
SILVER_UPSERT_BATCH_SQL = PURCHASE_CLEAN_SQL


def silver_as_of(spark: SparkSession, root: str, as_of=DEFAULT_CUTOFF) -> DataFrame:
    """The current-state table as it stood at a past arrival time."""
    return silver_at(base.logs(spark, root), as_of)


def gold_restatement(spark: SparkSession, root: str, cutoff=DEFAULT_CUTOFF) -> DataFrame:
    """Daily GMV as known at ``cutoff`` against now, for the (date, subsidiary) groups that differ.

    Both sides are exact cent sums per group; the full outer join matches subsidiaries NULL-safely
    and runs over one row per group, never over purchase rows.
    """
    logs = base.logs(spark, root)
    cols = gold_plan.GMV_INPUT

    def per_group(silver: DataFrame, side: str) -> DataFrame:
        return paid(silver).groupBy(
            F.col("release_date").alias(f"{side}_date"), F.col("subsidiary").alias(f"{side}_sub")
        ).agg(F.sum(cents("purchase_total_value")).alias(f"{side}_c"), F.lit(True).alias(f"{side}_has"))

    then = per_group(silver_from_logs(arrived_before(logs, cutoff), columns=cols), "t")
    now = per_group(silver_from_logs(logs, columns=cols), "n")
    cond = (F.col("t_date") == F.col("n_date")) & F.col("t_sub").eqNullSafe(F.col("n_sub"))
    joined = now.join(then, cond, "full")
    differs = ~F.col("t_c").eqNullSafe(F.col("n_c")) | (F.col("t_has").isNull() != F.col("n_has").isNull())
    return joined.where(differs).select(
        F.coalesce("n_date", "t_date").alias("date"),
        F.when(F.col("n_has").isNull(), F.col("t_sub")).otherwise(F.col("n_sub")).alias("subsidiary"),
        cents_to_amount("t_c").alias("gmv_then"),
        cents_to_amount("n_c").alias("gmv_now"),
        cents_to_amount(F.coalesce("n_c", F.lit(0)) - F.coalesce("t_c", F.lit(0))).alias("delta"),
    )


def purchase_history_scd2(spark: SparkSession, root: str) -> DataFrame:
    """Version history of every purchase record with validity intervals."""
    return version_history(base.table(spark, root, "purchase"), PURCHASE_KEY)


def purchase_change_feed(spark: SparkSession, root: str, t1=DEFAULT_CUTOFF, t2=None) -> DataFrame:
    """Purchase records whose current version changed between arrival times ``t1`` and ``t2``."""
    p = base.table(spark, root, "purchase")
    before = F.col(ARRIVAL_TS) < ntz_literal(t1)
    after = None if t2 is None else F.col(ARRIVAL_TS) < ntz_literal(t2)
    return change_feed(p, PURCHASE_KEY, before, after)


def silver_upsert_batch(spark: SparkSession, root: str, cutoff=DEFAULT_CUTOFF, state: str | None = None) -> DataFrame:
    """Initial load up to ``cutoff``, then the rest of the logs merged in as one upsert batch.

    Each log's latest-per-key state is stored as Parquet; the batch (rows at or after the cutoff,
    or without arrival time) is merged into it and the merged state is stored as the next
    version. Silver is republished from the merged states.
    """
    state = state or work_dir(spark, "state")
    logs = base.logs(spark, root)
    cut = ntz_literal(cutoff)
    merged = {}
    for name, df in logs.items():
        keys = LOG_KEYS[name]
        initial = f"{state}/{name}/v=0"
        write_snapshot(latest_by_key(df.where(F.col(ARRIVAL_TS) < cut), keys), initial)
        stored = read_snapshot(spark, initial, schemas.LOGS[name])
        batch = df.where(~(F.col(ARRIVAL_TS) < cut) | F.col(ARRIVAL_TS).isNull())
        nxt = f"{state}/{name}/v=1"
        write_snapshot(merge_latest(stored, batch, keys), nxt)
        merged[name] = read_snapshot(spark, nxt, schemas.LOGS[name])
    return silver_from_logs(merged)
