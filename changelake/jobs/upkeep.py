"""Jobs on a lake that is kept current: GMV entries, published versions, and taking a bad batch back."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DateType, StructField, StructType

from changelake import schemas
from changelake.functions.dates import ntz_literal
from changelake.functions.money import cents_to_amount, exact_sum
from changelake.jobs import base
from changelake.operators.journal import gmv_journal
from changelake.plans.upkeep import Lake
from changelake.schemas import ARRIVAL_TS, LOGS
from changelake.session import reliable_checkpoint, work_dir
from changelake.sources.versions import VersionedTable, values_of

BATCH_START, BATCH_END = "2025-11-28 00:00:00", "2025-11-29 00:00:00"
ARRIVAL_MONTH = StructField("arrival_month", DateType())
IMPORTED_GOLD = StructType([*schemas.DAILY_GMV, StructField("imported", BooleanType())])


def new_name(path: str) -> str:
    """A table name from the last part of a work folder's path, which is unique."""
    return path.rpartition("/")[2].replace("-", "_")


def gmv_adjustment_journal(spark: SparkSession, root: str) -> DataFrame:
    """Signed GMV entries by arrival day; per date and subsidiary they add up to daily GMV."""
    logs = base.logs(spark, root)
    entries = gmv_journal(logs["purchase"], logs["purchase_extra_info"]).where("cents != 0 or purchases != 0")
    return entries.select("posted_on", "date", "subsidiary", cents_to_amount("cents").alias("amount"), "purchases")


def version_report(table: VersionedTable) -> DataFrame:
    """Rows and value of every version of a silver table, and which one its name shows."""
    total = exact_sum("purchase_total_value").alias("total_value")
    rows = [
        table.read(v).agg(F.count("*").alias("row_count"), total).select(
            F.lit(v).alias("version"), "row_count", "total_value", F.lit(v == table.current()).alias("is_current")
        )
        for v in table.versions()
    ]
    return reduce(DataFrame.unionByName, rows)


class StoredLogs:
    """The three logs as versioned tables by month of arrival, with a quarantine beside each."""

    def __init__(self, spark: SparkSession, name: str, root: str):
        table = lambda part, schema: VersionedTable(spark, f"{name}_{part}", f"{root}/{part}", schema, ARRIVAL_MONTH, gathered=False)
        self.logs = {log: table(f"log_{log}", schema) for log, schema in LOGS.items()}
        self.quarantine = {log: table(f"quarantined_{log}", schema) for log, schema in LOGS.items()}

    def store(self, logs: dict[str, DataFrame]) -> None:
        """Store whole logs."""
        for name, rows in logs.items():
            self.logs[name].publish(rows.withColumn(ARRIVAL_MONTH.name, F.trunc(ARRIVAL_TS, "month")))

    def rows(self) -> dict[str, DataFrame]:
        return {name: table.read().select(*LOGS[name].names) for name, table in self.logs.items()}

    def take_out(self, start, end) -> dict[str, DataFrame]:
        """Move rows that arrived from ``start`` until before ``end`` to the quarantine; return those there.

        Only the months in question are rewritten. A run that stopped half-way may be repeated.
        """
        inside = F.coalesce((F.col(ARRIVAL_TS) >= ntz_literal(start)) & (F.col(ARRIVAL_TS) < ntz_literal(end)), F.lit(False))
        for name, table in self.logs.items():
            batch = reliable_checkpoint(table.read().where(inside))
            if not (months := values_of(batch, table.by.name)):
                continue
            aside = self.quarantine[name]
            aside.publish(aside.read(values=months).where(~inside).unionByName(batch), months)
            table.publish(table.read(values=months).where(~inside), months)
        return {name: table.read().where(inside).select(*LOGS[name].names) for name, table in self.quarantine.items()}


def roll_back(lake: Lake, stored: StoredLogs, start, end) -> DataFrame:
    """Take a batch out of the logs and restore silver and gold as if it had never landed.

    A second run finds nothing to take out and changes nothing.
    Returns the groups of gold that changed, with their GMV and purchases before and after.
    """
    lake.follow()
    before = lake.gold.current()
    lake.recompute(changed=stored.take_out(start, end), logs=stored.rows())
    lake.follow()
    return lake.gold_changes(before, lake.gold.current())


def batch_rollback_run(spark: SparkSession, root: str, start=BATCH_START, end=BATCH_END) -> DataFrame:
    """Store the logs, silver and gold, then take the batch of an arrival window back out of all of them."""
    path = work_dir(spark, "lake")
    lake, stored = Lake(spark, new_name(path), path), StoredLogs(spark, new_name(path), path)
    stored.store(base.logs(spark, root))
    lake.absorb(stored.rows())
    return roll_back(lake, stored, start, end)


def read_dated_folders(spark: SparkSession, root: str) -> DataFrame:
    """Gold in an older layout: a folder per date, named by it, whose files hold all columns."""
    return spark.read.schema(schemas.DAILY_GMV).option("recursiveFileLookup", "true").parquet(root)


def import_gold(old: DataFrame, gmv: DataFrame, gold: VersionedTable) -> DataFrame:
    """Take over published GMV rows as they are, and add the dates that they lack from ``gmv``.

    Dates that ``gold`` already holds stay as they are, so a second run adds nothing.
    """
    taken = old.select(*schemas.DAILY_GMV.names, F.lit(True).alias("imported"))
    computed = gmv.join(F.broadcast(old.select("date").distinct()), "date", "left_anti").withColumn("imported", F.lit(False))
    rows = taken.unionByName(computed).join(F.broadcast(gold.read().select("date").distinct()), "date", "left_anti")
    rows = reliable_checkpoint(rows)
    if dates := values_of(rows, "date"):
        gold.publish(rows, dates)
    return gold.read().select(*IMPORTED_GOLD.names)
