"""Write behaviour of the lake sinks: idempotent appends, replacements, pruning and CSV text."""

import datetime as dt
import os

import pytest

from changelake import schemas
from changelake.sources.landing import land_by_arrival_date
from changelake.sources.partitions import (
    list_partitions,
    read_partitions,
    write_missing_partitions,
    write_partitions,
)
from changelake.jobs.gold import daily_gmv
from changelake.lake import read_table

D = dt.date


def _gold(spark, rows):
    return spark.createDataFrame(rows, schemas.DAILY_GMV)


def _read(spark, path):
    return sorted((r["date"], r["subsidiary"], r["gmv"]) for r in read_partitions(spark, path).collect())


def test_missing_partitions_are_added_once(spark, tmp_path):
    gold = str(tmp_path / "gold")
    first = _gold(spark, [(D(2026, 1, 1), "nacional", 10.0), (D(2026, 1, 2), None, 5.0)])
    assert first.count() == 2
    assert write_missing_partitions(first, gold).count() == 2
    changed = _gold(spark, [(D(2026, 1, 1), "nacional", 99.0), (D(2026, 1, 3), "nacional", 1.0)])
    added = write_missing_partitions(changed, gold)
    assert [(r["date"], r["gmv"]) for r in added.collect()] == [(D(2026, 1, 3), 1.0)]
    assert write_missing_partitions(changed, gold).count() == 0
    assert _read(spark, gold) == [(D(2026, 1, 1), "nacional", 10.0), (D(2026, 1, 2), None, 5.0),
                                  (D(2026, 1, 3), "nacional", 1.0)]


def test_listed_empty_partitions_are_refilled(spark, tmp_path):
    gold = str(tmp_path / "gold")
    listed = spark.createDataFrame(
        [(D(2026, 1, 1), dt.datetime(2026, 1, 2, 9), 0), (D(2026, 1, 2), dt.datetime(2026, 1, 3, 9), 100)],
        schemas.GOLD_PARTITION,
    )
    rows = _gold(spark, [(D(2026, 1, 1), "nacional", 1.0), (D(2026, 1, 2), "nacional", 2.0)])
    added = write_missing_partitions(rows, gold, listed=listed)
    assert [r["date"] for r in added.collect()] == [D(2026, 1, 1)]


def test_partition_read_prunes(spark, tmp_path):
    gold = str(tmp_path / "gold")
    write_missing_partitions(_gold(spark, [(D(2026, 3, d), "a", float(d)) for d in range(1, 6)]), gold)
    df = read_partitions(spark, gold, "2026-03-02", "2026-03-03")
    assert df.columns == ["date", "subsidiary", "gmv"]
    assert sorted(r["gmv"] for r in df.collect()) == [2.0, 3.0]
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(date" in plan


def test_bronze_landing_appends_new_dates_once(spark, small_root, tmp_path):
    p = read_table(spark, small_root, "purchase")
    bronze = str(tmp_path / "bronze")
    first = land_by_arrival_date(p, bronze, schemas.PURCHASE, "2026-06-30")
    expected = p.where("transaction_date IS NULL OR transaction_date > DATE '2026-06-30'").count()
    assert first.count() == expected
    assert land_by_arrival_date(p, bronze, schemas.PURCHASE).count() == 0
    assert os.path.isdir(os.path.join(bronze, "transaction_date=__HIVE_DEFAULT_PARTITION__")) == (
        p.where("transaction_date IS NULL").count() > 0
    )


def test_full_write_drops_old_dates_and_listing_shows_them(spark, tmp_path):
    gold = str(tmp_path / "gold")
    assert list_partitions(spark, gold).count() == 0
    write_partitions(_gold(spark, [(D(2026, 1, 1), "a", 1.0), (D(2026, 1, 2), "a", 2.0)]), gold)
    write_partitions(_gold(spark, [(D(2026, 1, 1), "a", 3.0)]), gold)
    assert _read(spark, gold) == [(D(2026, 1, 1), "a", 3.0)]
    os.mkdir(f"{gold}/date=2025-12-31")
    listed = {r["partition_date"]: r["size_bytes"] for r in list_partitions(spark, gold).collect()}
    assert listed.pop(D(2025, 12, 31)) == 0 and listed.keys() == {D(2026, 1, 1)} and listed[D(2026, 1, 1)] > 0
