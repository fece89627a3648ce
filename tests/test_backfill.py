"""Backfill of many dates against the single-date job, and independence of dates."""

import pytest
from pyspark.sql import functions as F

from basketry.plans import backfill, jobs, models
from basketry.plans.ledger import run_ledger
from basketry.session import fresh_folder
from basketry.sources.tables import RawLayer


@pytest.fixture(scope="module")
def dumps(spark, sf0001):
    return RawLayer(*(spark.read.parquet(f"{sf0001}/{name}.parquet") for name in (
        "snapshot_orders", "snapshot_items", "snapshot_products", "aisles", "departments")))


@pytest.fixture(scope="module")
def days(dumps):
    return sorted(row.load_date for row in dumps.orders.select("load_date").distinct().collect())


def history(wh):
    return sorted(map(tuple, backfill.read_history(wh, "kpi_orders_by_dow", models.KPI_ORDERS_BY_DOW_SCHEMA).collect()), key=str)


def test_dates_pass_or_fail_on_their_own_rows(spark, dumps, days):
    wh = jobs.Warehouse(spark, fresh_folder(spark, "wh"))
    backfill.backfill(wh, dumps, days, (1, 1, 1))
    expected, failed = [], []
    for day in days:
        alone = jobs.Warehouse(spark, fresh_folder(spark, "alone"))
        raw = RawLayer(*(df.where(F.col("load_date") == F.lit(day)).drop("load_date") for df in (
            dumps.orders, dumps.items, dumps.products)), dumps.aisles, dumps.departments)
        statuses = {row.step: row.status for row in jobs.gated_refresh(alone, raw, minimums=(1, 1, 1)).collect()}
        if statuses["all"] == "SUCCESS":
            expected += [(day, *row) for row in alone.store.read("kpi_orders_by_dow").collect()]
        else:
            failed.append(day)
    # The dump that was cut short has lines without orders.
    assert len(failed) == 1 and len(expected) >= 7 * (len(days) - 1)
    found = history(wh)
    assert [row[:3] for row in found] == [row[:3] for row in sorted(expected, key=str)]
    for one, other in zip(found, sorted(expected, key=str)):
        assert one[3:] == pytest.approx(other[3:])
    assert wh.read_audit().groupBy("run_id").count().select("count").distinct().collect() == [(10,)]
    masters = run_ledger(wh.events.read()).where("step = 'all'").collect()
    assert {row.load_date: row.status for row in masters} == {
        day: "FAILED" if day in failed else "SUCCESS" for day in days}
    assert len(wh.store.published()) == 8 * (len(days) - 1)


def test_order_of_dates_does_not_matter_and_failures_keep_what_is_stored(spark, dumps, days):
    wh = jobs.Warehouse(spark, fresh_folder(spark, "wh"))
    backfill.backfill(wh, dumps, days[:1], (10**9, 1, 1))
    assert history(wh) == []
    backfill.backfill(wh, dumps, [days[3]], (1, 1, 1))
    backfill.backfill(wh, dumps, [days[1], days[0]], (1, 1, 1))
    before = history(wh)
    backfill.backfill(wh, dumps, [days[1]], (1, 1, 1))
    assert [row[:3] for row in history(wh)] == [row[:3] for row in before]
    backfill.backfill(wh, dumps, [days[0]], (10**9, 1, 1))
    assert [row[:3] for row in history(wh)] == [row[:3] for row in before] and {row[0] for row in before} == {*days[:2], days[3]}
