"""Streaming validation of landed purchase rows with a quarantine sink."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changelake import schemas
from changelake.operators.quality import annotate, landing_rules
from changelake.streaming.sources import log_stream, run_available


def _write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Replace the ``batch=<id>`` partition only, so a retried batch leaves the same rows."""
    (
        df.withColumn("batch", F.lit(batch_id).cast("long"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch")
        .parquet(path)
    )


def quarantine_stream(
    spark: SparkSession,
    landing: str,
    valid_path: str,
    quarantine_path: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Validate purchase rows as they land; passing rows go to ``valid_path``, failing rows (with
    the failed rule names) to ``quarantine_path``. Returns the quarantine as stored.
    """
    rules = landing_rules()

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        # Both sinks read the landed files: a scan costs less than keeping all rows of a batch unpacked.
        annotated = annotate(batch, rules)
        _write_batch(annotated.where(F.size("failed_rules") == 0).drop("failed_rules"), valid_path, batch_id)
        _write_batch(annotated.where(F.size("failed_rules") > 0), quarantine_path, batch_id)

    stream = log_stream(spark, landing, "purchase", max_files_per_trigger)
    run_available(stream.writeStream.foreachBatch(on_batch), checkpoint)
    cols = [*schemas.PURCHASE.fieldNames(), "failed_rules"]
    return spark.read.parquet(quarantine_path).select(*cols)
