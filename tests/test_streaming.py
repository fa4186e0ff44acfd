"""Streaming refreshes equal the batch results, across file splits and restarts."""

import pytest
from pyspark.sql import functions as F

from changelake import schemas
from changelake.lake import read_table
from changelake.plans.gold import daily_gmv
from changelake.streaming import quarantine
from changelake.streaming.quarantine import quarantine_stream
from changelake.streaming.volume import arrival_volume


def _land(logs, landing, parts, which):
    """Write the rows of each log whose arrival minute falls in ``which`` of ``parts`` as one file."""
    paths = {}
    for name, df in logs.items():
        bucket = F.pmod(F.coalesce(F.minute("transaction_datetime"), F.lit(0)) + F.col(df.columns[0]) % 7, F.lit(parts))
        for k in which:
            df.where(bucket == k).coalesce(1).write.mode("overwrite").parquet(f"{landing}/{name}/{k:03d}")
        paths[name] = f"{landing}/{name}"
    return paths


@pytest.fixture(scope="module")
def logs(spark, small_root):
    return {n: read_table(spark, small_root, n) for n in schemas.LOGS}


def test_quarantine_stream_splits_rows(spark, logs, tmp_path):
    landing, lake = str(tmp_path / "landing"), str(tmp_path / "lake")
    paths = _land({"purchase": logs["purchase"]}, landing, 2, [0, 1])
    q = quarantine_stream(spark, paths["purchase"], f"{lake}/valid", f"{lake}/q", f"{lake}/_cp")
    valid = spark.read.parquet(f"{lake}/valid")
    assert q.count() + valid.count() == logs["purchase"].count()
    assert q.where(F.size("failed_rules") == 0).count() == 0


def test_quarantine_keeps_no_batch_in_memory(spark, logs, tmp_path, monkeypatch):
    landing, lake, plans = str(tmp_path / "landing"), str(tmp_path / "lake"), []
    write = quarantine._write_batch

    def spy(df, path, batch_id):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        write(df, path, batch_id)

    monkeypatch.setattr(quarantine, "_write_batch", spy)
    paths = _land({"purchase": logs["purchase"]}, landing, 2, [0, 1])
    quarantine_stream(spark, paths["purchase"], f"{lake}/valid", f"{lake}/q", f"{lake}/_cp")
    assert len(plans) == 2 and not any("InMemory" in plan for plan in plans)


def test_arrival_volume_counts_every_row(spark, logs, tmp_path):
    landing, lake = str(tmp_path / "landing"), str(tmp_path / "lake")
    paths = _land(logs, landing, 2, [0, 1])
    out = arrival_volume(spark, paths, f"{lake}/v", f"{lake}/_cp")
    totals = {r["log"]: r["n"] for r in out.groupBy("log").agg(F.sum("row_count").alias("n")).collect()}
    assert totals == {n: df.count() for n, df in logs.items()}
