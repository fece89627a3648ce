"""Steps that hold a task's rows in memory get tasks by the number of rows."""

import pytest

from basketry.operators import spreading
from basketry.plans import histories, metrics, models, reports
from tests.fixtures import f1_layer


@pytest.fixture
def tables(spark):
    orders = spark.range(200).selectExpr("id order_id", "id % 9 user_id", "cast(id as int) order_number", "1 order_dow",
                                         "2 order_hour_of_day", "cast(null as decimal(18,6)) days_since_prior_order")
    items = spark.range(1000).selectExpr("id % 200 order_id", "id % 7 product_id", "1 add_to_cart_order", "0 reordered")
    return orders, items


def test_joined_lines_have_tasks_by_their_number(spark, tables, monkeypatch):
    few = models.fact_order_items(*tables)
    rows_per_task = 1000 // (4 * spark.sparkContext.defaultParallelism)
    monkeypatch.setattr(spreading, "ROWS_PER_TASK", rows_per_task)
    many = models.fact_order_items(*tables)
    assert many.rdd.getNumPartitions() >= 1000 // rows_per_task > few.rdd.getNumPartitions()
    assert sorted(many.collect()) == sorted(few.collect()) and many.count() == 1000


@pytest.fixture
def labelled(spark, tables):
    return models.fact_order_items(*tables).selectExpr(
        "*", "product_id % 3 aisle_id", "'shelf' aisle", "product_id % 2 department_id", "'room' department")


def test_aisles_count_orders_without_repeating_lines(spark, labelled):
    tasks = 4 * spark.sparkContext.defaultParallelism
    report = reports.reorder_rate_by_aisle(labelled, tasks)
    assert "Expand" not in report._jdf.queryExecution().executedPlan().toString()
    lines = labelled.collect()
    assert {(r.aisle_id, r.lines, r.orders, r.products) for r in report.collect()} == {
        (aisle, len(own), len({x.order_id for x in own}), len({x.product_id for x in own}))
        for aisle in range(3) for own in [[x for x in lines if x.aisle_id == aisle]]}


def test_shoppers_lines_have_tasks_by_their_number(spark, labelled):
    tasks = 4 * spark.sparkContext.defaultParallelism
    many = histories.reorder_rate_by_user_and_department(labelled, tasks)
    assert many.rdd.getNumPartitions() >= tasks
    assert sorted(many.collect()) == sorted(histories.reorder_rate_by_user_and_department(labelled).collect())


def test_counted_orders_have_tasks_by_their_number(spark, monkeypatch):
    monkeypatch.setattr(spreading, "ROWS_PER_TASK", 5 / (4 * spark.sparkContext.defaultParallelism))
    totals = metrics.layer_row_totals(f1_layer(spark))
    plan = totals._jdf.queryExecution().optimizedPlan().toString()
    assert any("RepartitionByExpression" in line and "order_hour_of_day" in line for line in plan.splitlines())
    assert {row.layer: row.rows for row in totals.collect()}["marts"] == 5 + 9 + 4
