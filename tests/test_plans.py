"""Physical plans: filters reach the scan, columns are pruned, models stay in the JVM."""

from basketry import commands
from basketry.plans import models


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_snapshot_filter_pushed_down(spark, sf001):
    plan = _plan(commands.scan_snapshot(spark, sf001))
    assert "PushedFilters: [IsNotNull(load_date), EqualTo(load_date" in plan


def test_fact_scan_reads_only_needed_columns(spark, sf001):
    plan = _plan(models.kpi_orders_by_dow(commands._marts(spark, sf001)[1]))
    assert "ReadSchema: struct<order_id:bigint,reordered:int,product_id:bigint>" in plan \
        or "ReadSchema: struct<order_id:bigint,product_id:bigint,reordered:int>" in plan
    assert "eval_set" not in plan


def test_models_have_no_python_udfs(spark, sf001):
    _, fact, fact_items, dim = commands._marts(spark, sf001)
    for df in (fact, models.kpi_products_reorder(fact_items, dim), commands.dq_suite(spark, sf001),
               commands.run_ledger(spark, sf001)):
        plan = _plan(df)
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_small_dimensions_are_broadcast(spark, sf001):
    df = commands._marts(spark, sf001)[3]
    df.collect()
    final = df._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in final and "SortMergeJoin" not in final


def test_quality_suite_has_no_cartesian_product(spark, sf001):
    plan = _plan(commands.dq_suite(spark, sf001))
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_dashboard_levels_repeat_cells_and_not_orders(spark, sf001):
    repeated = [line for line in _plan(commands.dashboard_cube(spark, sf001)).splitlines() if "Expand" in line]
    assert repeated and not any("order_id" in line or "user_id" in line for line in repeated)
