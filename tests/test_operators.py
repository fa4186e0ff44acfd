"""Properties of the reductions, quality split, lookups and sketches."""

import datetime as dt

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from changelake import schemas
from changelake.jobs import sketches
from changelake.lake import read_table
from changelake.functions.money import exact_sum
from changelake.operators import profiles
from changelake.operators.joins import enrich, lookup_range
from changelake.operators.sketches import approx_distinct
from changelake.operators.latest import latest_by_key
from changelake.plans.silver import silver_from_logs
from changelake.jobs.silver import resolve_producers
from changelake.testing import normalise, spark_rows


def _same(a, b):
    return normalise(spark_rows(a)) == normalise(spark_rows(b.select(*a.columns)))


def test_latest_ignores_order_split_and_duplicates(spark, small_root):
    p = read_table(spark, small_root, "purchase")
    base = latest_by_key(p, schemas.PURCHASE_KEY)
    shuffled = p.unionByName(p).repartition(7, F.rand(3)).orderBy(F.rand(5))
    assert _same(base, latest_by_key(shuffled, schemas.PURCHASE_KEY))
    assert _same(base, latest_by_key(base, schemas.PURCHASE_KEY))
    assert base.groupBy(*schemas.PURCHASE_KEY).count().where("count > 1").count() == 0


def test_lifecycle_order_keeps_payment(spark):
    # Made-up versions of one purchase: the started event arrives last.
    rows = [
        (1, 1, 1, dt.date(2026, 1, 1), dt.date(2026, 1, 2), 1, 202601, 202601, 10.0, "APROVADA",
         dt.datetime(2026, 1, 1, 10), dt.date(2026, 1, 1)),
        (1, 1, 1, dt.date(2026, 1, 1), None, 1, 202601, 202601, 10.0, "INICIADA",
         dt.datetime(2026, 1, 9, 10), dt.date(2026, 1, 9)),
    ]
    p = spark.createDataFrame(rows, schemas.PURCHASE)
    assert latest_by_key(p, schemas.PURCHASE_KEY).first()["purchase_status"] == "INICIADA"
    assert latest_by_key(p, schemas.PURCHASE_KEY, order="lifecycle").first()["purchase_status"] == "APROVADA"


def test_producer_lookup_fails_on_unknown_or_null(spark):
    ranges = spark.createDataFrame([(1001, 1, 10), (1002, 11, 20)], schemas.PRODUCER_PRODUCT_RANGE)
    ok = resolve_producers(spark.createDataFrame([(5,), (11,)], "product_id bigint"), ranges)
    assert sorted(map(tuple, ok.collect())) == [(5, 1001), (11, 1002)]
    for bad in ([(5,), (99,)], [(5,), (None,)]):
        with pytest.raises(PySparkException):
            resolve_producers(spark.createDataFrame(bad, "product_id bigint"), ranges).collect()


def test_range_lookup_takes_any_width(spark):
    rows = [(1, 1, 1), (2, 2, 100_000), (3, 100_001, 2**61), (4, -50, -3)]
    ranges = spark.createDataFrame(rows, schemas.PRODUCER_PRODUCT_RANGE)
    wanted = {1: 1, 2: 2, 100_000: 2, 100_001: 3, 2**61: 3, 2**61 + 1: None, 0: None, -3: 4, -50: 4, -51: None, None: None}
    values = spark.createDataFrame([(v,) for v in wanted] * 2, "product_id bigint")
    found = lookup_range(values, ranges, "product_id", "product_id_from", "product_id_to", ["producer_id"])
    assert sorted(map(tuple, found.collect()), key=str) == sorted([*wanted.items()] * 2, key=str)


def test_join_keeps_rows_without_a_key(spark):
    left = spark.createDataFrame([(None, 1)] * 5 + [(7, 2)], "k int, v int")
    right = spark.createDataFrame([(7, "a")], "k int, name string")
    for spread in (False, True):
        found = sorted(map(tuple, enrich(left, right, ["k"], ["name"], spread).collect()), key=str)
        assert found == [(7, 2, "a")] + [(None, 1, None)] * 5


def test_bad_amounts_do_not_stop_a_sum(spark):
    rows = [(1.5,), (float("nan"),), (float("inf"),), (1e300,), (None,)]
    assert spark.createDataFrame(rows, "v double").agg(exact_sum("v")).first()[0] == 1.5


def test_distinct_estimates_hold_in_small_groups(spark):
    rows = spark.range(30_000).selectExpr("id % 2000 as g", "id as buyer")
    found = approx_distinct(rows, ["g"], "buyer").where("abs(estimate - 15) > 0.75")
    assert found.count() == 0


def test_sketches_within_tolerance(spark, small_root):
    logs = {n: read_table(spark, small_root, n) for n in schemas.LOGS}
    silver = silver_from_logs(logs)
    paid = silver.where("release_date IS NOT NULL AND purchase_status IS NOT NULL AND purchase_status <> 'CANCELADA'")
    exact = {(r[0], r[1]): r[2] for r in paid.groupBy("release_date", "subsidiary")
             .agg(F.count_distinct("buyer_id")).collect()}
    est = {(r["date"], r["subsidiary"]): r["buyers_estimate"]
           for r in sketches.approx_distinct_buyers_daily(spark, small_root).collect()}
    assert set(est) == set(exact)
    assert all(abs(est[k] - exact[k]) <= 0.05 * exact[k] for k in exact)
    q = sketches.approx_value_quantiles(spark, small_root).collect()
    values = paid.where("purchase_total_value IS NOT NULL")
    for row in q:
        group = sorted(v[0] for v in values.where(F.col("subsidiary").eqNullSafe(F.lit(row["subsidiary"])))
                       .select("purchase_total_value").collect())
        assert row["n"] == len(group)
        for p_name, qv in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99)):
            target = -(-int(qv * len(group) * 1000) // 1000)
            ranks = [i + 1 for i, v in enumerate(group) if v == row[p_name]]
            assert ranks and min(abs(r - target) for r in ranks) <= max(1, 0.01 * len(group))


def test_orphan_keys_are_found_without_a_join(spark):
    side = spark.createDataFrame([(1, 1), (1, 1), (2, 1), (None, 1), (3, None)], "k long, part long")
    parent = spark.createDataFrame([(2, 1), (2, 1), (None, 1), (3, None), (4, 1)], "k long, part long")
    found = profiles.orphan_keys(side, ["k", "part"], parent, ["k", "part"], "side")
    assert {tuple(r)[1:] for r in found.collect()} == {(1, 1, 2), (None, 1, 1), (3, None, 1)}
    assert "Join" not in found._jdf.queryExecution().toString()
