"""The ten checks on clean and dirty hand-made baskets."""

from dataclasses import replace

import pytest

from basketry.operators import any_null, duplicate_key_groups, orphan_rows, outside_domain
from basketry.plans import quality
from tests.fixtures import f1_layer, f2_layer


def _inputs(raw):
    return quality.QualityInputs(raw.orders, raw.items, raw.products)


def test_clean_fixture_passes_with_small_minimums(spark):
    rows = quality.quality_suite(_inputs(f1_layer(spark)), (5, 9, 4)).orderBy("position").collect()
    assert [r.status for r in rows] == ["PASS"] * 10
    assert [r.position for r in rows] == list(range(1, 11))


def test_dirty_fixture_metrics(spark):
    rows = quality.quality_suite(_inputs(f2_layer(spark))).orderBy("position").collect()
    assert [r.metric_value for r in rows] == [10, 13, 5, 3, 1, 1, 2, 1, 3, 2]
    assert all(r.status == "FAIL" for r in rows)
    assert rows[8].details == "order_id not found in raw.orders"


def test_keys_that_hardly_repeat_are_dealt_before_they_are_counted(spark):
    raw = f2_layer(spark)
    many = replace(_inputs(raw), tasks=4 * spark.sparkContext.defaultParallelism)
    suite = quality.quality_suite(many).orderBy("position")
    assert suite.collect() == quality.quality_suite(_inputs(raw)).orderBy("position").collect()
    for position in (7, 8):
        plan = quality.check_metrics(many, [position])._jdf.queryExecution().executedPlan().toString()
        dealing = plan.partition("REPARTITION_BY_NUM")[2]
        assert dealing and "Aggregate" not in dealing


def test_operators_agree_with_metrics(spark):
    raw = f2_layer(spark)
    assert any_null(raw.products, ["product_id", "aisle_id", "department_id"]).count() == 1
    assert outside_domain(raw.items, "reordered", [0, 1]).count() == 2
    assert orphan_rows(raw.items, raw.orders, "order_id").count() == 3
    assert duplicate_key_groups(raw.orders, ["order_id"]).count() == 2


def test_empty_tables(spark):
    raw = f1_layer(spark)
    empty = quality.QualityInputs(raw.orders.limit(0), raw.items.limit(0), raw.products.limit(0))
    rows = quality.quality_suite(empty).orderBy("position").collect()
    assert [r.metric_value for r in rows] == [0] * 10
    assert [r.status for r in rows] == ["FAIL"] * 3 + ["PASS"] * 7


def test_failure_summary_order_and_limit(spark):
    results = quality.quality_suite(_inputs(f2_layer(spark)))
    row = quality.failure_summary(results).first()
    assert row.failed_checks == 10
    parts = row.summary.split(" | ")
    assert parts[0] == "raw.orders row count below expected minimum: 10"
    assert parts[6] == "raw.orders has duplicate order_id groups: 2"
    assert parts[9] == "invalid reordered values found: 2"


def test_gate_reads_stored_rows(spark):
    import datetime as dt
    results = quality.quality_suite(_inputs(f1_layer(spark)), (5, 9, 4))
    audit = quality.audit_rows(results, "r1", dt.datetime(2026, 1, 1))
    ok = quality.gate_decision(audit, "r1").first()
    assert ok.passed and ok.failed_checks == 0 and ok.message == ""
    missing = quality.gate_decision(audit, "other").first()
    assert not missing.passed
    with pytest.raises(quality.QualityGateError):
        quality.enforce_gate(missing)
