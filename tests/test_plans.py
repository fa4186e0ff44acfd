"""Plan shapes that matter at scale."""

from changelake.jobs import gold, history, silver


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_latest_uses_partial_group_limit(spark, small_root):
    plan = _plan(silver.latest_purchase(spark, small_root))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_gmv_skips_item_log(spark, small_root):
    plan = _plan(gold.daily_gmv(spark, small_root))
    assert "product_item.parquet" not in plan
    assert "purchase_extra_info.parquet" in plan


def test_as_of_filter_reaches_scan(spark, small_root):
    plan = _plan(history.silver_as_of(spark, small_root))
    assert "PushedFilters: [IsNotNull(transaction_datetime), LessThan(transaction_datetime" in plan


def test_no_python_in_plans(spark, small_root):
    for df in (silver.silver_projection(spark, small_root), gold.monthly_gmv_by_subsidiary(spark, small_root),
               history.purchase_history_scd2(spark, small_root)):
        plan = _plan(df)
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan and "FlatMapGroupsInPandas" not in plan
