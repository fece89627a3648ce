"""Stored tables switch atomically and survive failed writes; landing round trips exactly."""

import pytest
from pyspark.sql import functions as F

from basketry.plans import jobs
from basketry.plans.publish import Buckets, TableStore
from basketry.session import fresh_folder
from tests.fixtures import f1_layer


def test_failed_write_keeps_previous_version(spark):
    store = TableStore(spark, fresh_folder(spark, "store"))
    store.write("t", spark.range(3))
    bad = spark.range(5).select((F.lit(1) / (F.col("id") - 2)).cast("int").alias("id"))
    with pytest.raises(Exception):
        store.write("t", bad)
    assert store.read("t").count() == 3


def test_tables_publish_together(spark):
    store = TableStore(spark, fresh_folder(spark, "store"))
    a = store.stage("a", spark.range(2))
    assert store.current_path("a") is None
    b = store.stage("b", spark.range(4))
    store.publish([a, b])
    assert (store.read("a").count(), store.read("b").count()) == (2, 4)


def test_failed_gate_publishes_nothing_and_audits_ten_rows(spark):
    wh = jobs.Warehouse(spark, fresh_folder(spark, "wh"))
    raw = f1_layer(spark)
    out = {r.step: r for r in jobs.gated_refresh(wh, raw, run_id="m1").collect()}
    assert out["data_quality"].status == "FAILED" and out["all"].status == "FAILED"
    assert set(out) == {"data_quality", "all"}
    assert wh.store.published() == {}
    assert wh.read_audit().count() == 10
    ok = {r.step: r for r in jobs.gated_refresh(wh, raw, run_id="m2", minimums=(5, 9, 4)).collect()}
    assert [ok[s].status for s in ("data_quality", "staging", "marts", "kpis", "all")] == ["SUCCESS"] * 5
    assert ok["staging"].rows_loaded_staging == 18 and ok["marts"].rows_loaded_marts == 18
    kpi = wh.store.read("kpi_orders_by_dow").collect()
    assert [r.order_dow for r in kpi] == [0, 1, None]


def test_rerun_after_stop_equals_uninterrupted(spark):
    raw = f1_layer(spark)
    wh = jobs.Warehouse(spark, fresh_folder(spark, "wh"))
    from basketry.plans import models, quality
    from basketry.plans.ledger import RunContext, run_ledger
    master = RunContext("all")
    wh.events.start(master)
    gate = RunContext("data_quality", parent_run_id=master.run_id)
    jobs.run_data_quality(wh, quality.QualityInputs(raw.orders, raw.items, raw.products), gate, (5, 9, 4))
    wh.events.start(RunContext("staging", parent_run_id=master.run_id))
    wh.store.stage("stg_orders", models.stg_orders(raw.orders))
    assert wh.store.published() == {}
    resumed = jobs.resume_after_stop(wh, raw, minimums=(5, 9, 4)).collect()
    clean = jobs.Warehouse(spark, fresh_folder(spark, "clean"))
    jobs.gated_refresh(clean, raw, minimums=(5, 9, 4))
    assert resumed == clean.store.read("kpi_orders_by_dow").collect()
    assert run_ledger(wh.events.read()).where(F.col("run_id") == master.run_id).first().status == "RUNNING"


def test_clustered_write_keeps_rows_and_serves_lookups(spark, sf001):
    from basketry import commands
    stored = commands.clustered_write(spark, sf001)
    fact_items = commands.fact_order_items(spark, sf001)
    assert stored.exceptAll(fact_items).count() == 0 and fact_items.exceptAll(stored).count() == 0
    some_order = fact_items.groupBy("order_id").count().orderBy(F.desc("count")).first().order_id
    lookup = stored.where(F.col("order_id") == some_order)
    assert lookup.count() == fact_items.where(F.col("order_id") == some_order).count()
    assert "EqualTo(order_id" in lookup._jdf.queryExecution().executedPlan().toString()


def test_bucketed_tables_are_joined_without_a_shuffle(spark):
    rows = spark.range(1000).select((F.col("id") % 90).alias("order_id"), F.col("id").alias("line"))
    orders = spark.range(100).select(F.col("id").alias("order_id"), (F.col("id") * 2).alias("hour"))
    store = TableStore(spark, fresh_folder(spark, "buckets"))
    store.write("lines", rows, Buckets(("order_id",), 4))
    store.write("orders", orders, Buckets(("order_id",), 4))
    # Another session has its own catalogue and knows only the stored files.
    for table in spark.catalog.listTables():
        if table.name.startswith("stored_"):
            spark.sql(f"DROP TABLE {table.name}")
    lines, known = store.read("lines"), store.read("orders")
    assert sorted(lines.collect()) == sorted(rows.collect())
    joined = lines.hint("merge").join(known, "order_id").groupBy("order_id").agg(F.count("*").alias("n"))
    assert "Exchange" not in joined._jdf.queryExecution().executedPlan().toString()
    assert sum(row.n for row in joined.collect()) == 1000
    assert lines.where("order_id = 7").count() == 12


def test_constraint_report_on_dirty_rows(spark):
    from basketry.plans.constraints import ConstraintViolation, enforce_constraints, require_accepted
    from tests.fixtures import f2_layer
    rows = {r.table_name: r for r in enforce_constraints(f2_layer(spark).as_dict()).collect()}
    assert (rows["orders"].null_rows, rows["orders"].duplicate_keys, rows["orders"].accepted) == (3, 1, False)
    assert (rows["order_products_prior"].null_rows, rows["order_products_prior"].duplicate_keys) == (1, 1)
    assert (rows["products"].null_rows, rows["aisles"].accepted) == (1, True)
    with pytest.raises(ConstraintViolation):
        require_accepted(list(rows.values()))


def test_lookback_load_records_window_and_merges(spark, sf001):
    import datetime as dt

    from basketry.plans.ledger import run_ledger
    orders = spark.read.parquet(f"{sf001}/basket_orders.parquet")
    wh = jobs.Warehouse(spark, fresh_folder(spark, "wh"))
    day = dt.date(2026, 1, 20)
    first = jobs.incremental_orders_load(wh, orders, day, 0)
    assert first.agg(F.max("load_date")).first()[0] == day
    later = jobs.incremental_orders_load(wh, orders, dt.date(2026, 1, 23), 2)
    assert later.agg(F.min("load_date")).first()[0] == day
    assert later.groupBy("order_id").count().where("count > 1").count() == 0
    runs = run_ledger(wh.events.read()).orderBy("lookback_days").collect()
    assert [r.lookback_days for r in runs] == [0, 2] and all(r.status == "SUCCESS" for r in runs)
