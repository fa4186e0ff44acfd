"""Landing raw change-log rows into a bronze table partitioned by arrival date."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from changelake.functions.dates import as_date
from changelake.session import reliable_checkpoint
from changelake.sources.partitions import written_dates


def land_by_arrival_date(
    log: DataFrame,
    path: str,
    schema: StructType,
    landed_through=None,
    by: str = "transaction_date",
) -> DataFrame:
    """Append rows of arrival dates not yet landed; return the rows appended.

    Dates up to ``landed_through`` count as landed (by default the latest date already under
    ``path``), and so does any date whose partition already holds rows, including the NULL-date
    partition. Landed partitions are never rewritten.
    """
    spark = log.sparkSession
    # One row per landed date: bounded by the calendar, not by the data. Fixed before dates are added.
    present = reliable_checkpoint(written_dates(spark, path, by, schema))
    if landed_through is None:
        bound = present.agg(F.max(by).alias("m")).scalar()
    else:
        bound = F.lit(as_date(landed_through))

    def unlanded(rows: DataFrame) -> DataFrame:
        return rows.join(F.broadcast(present), rows[by].eqNullSafe(present[by]), "left_anti")

    fresh = unlanded(log.where(F.col(by).isNull() | F.coalesce(F.col(by) > bound, F.lit(True))))
    # Rebalancing gives a day as many writers as its size calls for.
    fresh.hint("rebalance", F.col(by)).write.mode("append").partitionBy(by).parquet(path)
    return unlanded(spark.read.schema(schema).parquet(path)).select(*log.columns)
