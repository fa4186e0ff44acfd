"""Streaming count of landed rows per change log and arrival hour."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changelake import schemas
from changelake.schemas import ARRIVAL_TS
from changelake.streaming.sources import log_stream, run_available


def arrival_hour(ts: str = ARRIVAL_TS) -> F.Column:
    """Arrival time truncated to the hour, kept without time zone."""
    t = F.col(ts)
    return F.make_timestamp_ntz(F.year(t), F.month(t), F.dayofmonth(t), F.hour(t), F.lit(0), F.lit(0))


def arrival_volume(
    spark: SparkSession,
    landing: dict[str, str],
    out_path: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Rows per (log, arrival hour) over everything landed; NULL arrivals form a NULL hour.

    The three streams are unioned into one stateful aggregation (no watermark, so late rows are
    always counted). The state is one row per log and hour; each batch replaces the published
    table with the complete result.
    """
    parts = [
        log_stream(spark, landing[name], name, max_files_per_trigger).select(
            F.lit(name).alias("log"), arrival_hour().alias("hour")
        )
        for name in schemas.LOGS
    ]
    counts = reduce(DataFrame.unionByName, parts).groupBy("log", "hour").agg(F.count(F.lit(1)).alias("row_count"))

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(out_path)

    run_available(counts.writeStream.outputMode("complete").foreachBatch(on_batch), checkpoint)
    return spark.read.parquet(out_path)
