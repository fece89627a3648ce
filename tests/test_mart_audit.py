"""Checked marts: each check on tables with known faults, and publishing only what passes."""

import pytest

from basketry.plans import jobs, mart_audit, quality, repair
from basketry.plans.ledger import RunContext, run_ledger
from basketry.session import fresh_folder
from basketry.sources.tables import read_raw_layer


def test_every_check_counts_its_faults(spark):
    fact = spark.createDataFrame([(1, 2), (1, 2), (None, 1), (None, 1), (3, 0)], "order_id long, items_in_order long")
    lines = spark.createDataFrame([(1, 5), (1, 5), (1, None), (3, 8), (3, 8), (3, 9), (None, 6), (4, 6)],
                                  "order_id long, product_id long")
    dim = spark.createDataFrame([(5, "tea", "pantry"), (5, "tea", "pantry"), (6, None, "pantry"), (7, "tea", None),
                                 (None, None, None)], "product_id long, aisle string, department string")
    by_dow = spark.createDataFrame([(4,), (4,)], "total_orders long")
    rates = spark.createDataFrame([(0.5,), (1.0,), (1.5,)], "product_reorder_rate double")
    found = dict(mart_audit.mart_metrics(fact, lines, dim, by_dow, rates).collect())
    assert found == {1: 2, 2: 2, 3: 1, 4: 4, 5: 3, 6: 1, 7: 3, 8: 1}
    empty = [df.limit(0) for df in (fact, lines, dim, by_dow, rates)]
    assert dict(mart_audit.mart_metrics(*empty).collect()) == dict.fromkeys(range(1, 9), 0)


def test_faulty_marts_stay_unpublished_and_repaired_ones_go_live(spark, sf0001):
    raw = read_raw_layer(spark, sf0001)
    wh = jobs.Warehouse(spark, fresh_folder(spark, "wh"))
    failed, passed = RunContext("marts"), RunContext("marts")
    with pytest.raises(quality.QualityGateError, match="unique_key"):
        mart_audit.publish_checked_marts(wh, raw, failed)
    assert not wh.store.published() and mart_audit.mart_check_results(wh, failed.run_id).count() == 8
    repair.repair_raw_layer(wh, raw, RunContext("repair"))
    limits = [0, 0, 0, 10**6, 10**6, 0, 0, 0]  # unknown products and labels are allowed here
    results = mart_audit.publish_checked_marts(wh, repair.repaired_layer(wh, raw), passed, limits)
    assert {row.status for row in results.collect()} == {"PASS"}
    assert {*jobs.MART_TABLES, *jobs.KPI_TABLES} <= set(wh.store.published())
    status = {row.run_id: row.status for row in run_ledger(wh.events.read()).collect()}
    assert (status[failed.run_id], status[passed.run_id]) == ("FAILED", "SUCCESS")
