"""Repair of a dirty raw layer: hand-made rows with every reason, and the laws on landed data."""

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from basketry.operators import spreading
from basketry.plans import jobs, repair
from basketry.plans.ledger import RunContext
from basketry.session import fresh_folder
from basketry.sources.tables import PRODUCTS_SCHEMA, RAW_TABLES, RawLayer, read_raw_layer

A, B, C = (dt.date(2026, 3, day) for day in (1, 2, 3))
ORDERS = [(1, 9, "prior", 1, 0, 8, None, A), (1, 9, "prior", 1, 0, 9, None, B), (1, 9, "prior", 1, None, 9, None, B),
          (2, 9, "prior", 2, 1, 8, None, A), (2, 9, "prior", 2, 1, 8, None, A), (3, None, "prior", 1, 1, 8, None, A),
          (None, 9, "prior", 1, 1, 8, None, C), (None, 9, "prior", 1, 1, 8, None, C)]
LINES = [(1, 5, 1, 0, A), (1, 5, 1, 1, C), (1, 5, 2, 7, C), (1, 6, 1, None, A), (2, 5, 1, 1, A), (2, 5, 1, 1, A),
         (3, 5, 1, 1, A), (4, 5, 1, 1, B), (4, 5, 1, 2, B), (None, 5, 1, 3, A), (1, None, 1, 0, B)]
PRODUCTS = [(5, "Tea", 1, 1), (5, "Tea", 1, 1), (5, "Green tea", 1, 1), (6, "Salt", None, 1), (7, "Rye", 2, 2)]
SET_ASIDE = [("raw.orders", 1, None, A, "superseded"), ("raw.orders", 1, None, B, "superseded"),
             ("raw.orders", 2, None, A, "superseded"), ("raw.orders", 3, None, A, "null_key"),
             *[("raw.orders", None, None, C, "null_key")] * 2,
             ("raw.order_products_prior", 1, 5, A, "superseded"), ("raw.order_products_prior", 1, 5, C, "bad_flag"),
             ("raw.order_products_prior", 2, 5, A, "superseded"), ("raw.order_products_prior", 3, 5, A, "unknown_order"),
             ("raw.order_products_prior", 4, 5, B, "unknown_order"), ("raw.order_products_prior", 4, 5, B, "bad_flag"),
             ("raw.order_products_prior", None, 5, A, "null_key"), ("raw.order_products_prior", 1, None, B, "null_key"),
             ("raw.products", None, 5, None, "superseded"), ("raw.products", None, 6, None, "null_key")]


@pytest.mark.parametrize("rows_per_task", [1_000_000, 0.05])
def test_every_reason(spark, monkeypatch, rows_per_task):
    monkeypatch.setattr(spreading, "ROWS_PER_TASK", rows_per_task)
    raw = RawLayer(spark.createDataFrame(ORDERS, RAW_TABLES["orders"].with_load_date()),
                   spark.createDataFrame(LINES, RAW_TABLES["order_products_prior"].with_load_date()),
                   spark.createDataFrame(PRODUCTS, PRODUCTS_SCHEMA),
                   spark.createDataFrame([(1, "tea")], RAW_TABLES["aisles"].schema),
                   spark.createDataFrame([(1, "pantry")], RAW_TABLES["departments"].schema))
    wh = jobs.Warehouse(spark, fresh_folder(spark, "wh"))
    aside = repair.repair_raw_layer(wh, raw, RunContext("repair"))
    assert Counter(map(tuple, aside.collect())) == Counter(SET_ASIDE)
    kept = repair.repaired_layer(wh, raw)
    assert sorted(map(tuple, kept.orders.collect())) == [ORDERS[1], ORDERS[3]]
    assert sorted(map(tuple, kept.items.collect()), key=str) == [LINES[1], LINES[3], LINES[4]]
    assert Counter(map(tuple, kept.products.collect())) == Counter([PRODUCTS[0], PRODUCTS[2], PRODUCTS[4]])


def test_rows_are_dealt_once(spark):
    rows = spark.createDataFrame(LINES, RAW_TABLES["order_products_prior"].with_load_date())
    judged = repair.judge_rows(rows, F.when(F.col("order_id").isNull(), "null_key"), ["order_id", "product_id"], rows.columns)
    assert judged._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1
    assert judged.agg(F.sum(F.col("kept") + F.col("spare"))).first()[0] == len(LINES)


def test_many_lines_are_not_sorted_to_find_their_orders(spark):
    lines = spark.createDataFrame(LINES, RAW_TABLES["order_products_prior"].with_load_date())
    orders = spark.createDataFrame([(1,), (2,)], "order_id bigint")
    marked = repair.mark_known(lines, orders, 4 * spark.sparkContext.defaultParallelism)
    plan = marked._jdf.queryExecution().executedPlan().toString()
    assert "ShuffledHashJoin" in plan and "BuildRight" in plan and "Sort" not in plan
    assert Counter(map(tuple, marked.select(*lines.columns, "known").collect())) == Counter(
        (*line, True if line[0] in (1, 2) else None) for line in LINES)


def test_refresh_passes_its_gate_after_the_repair(spark, sf0001):
    raw = read_raw_layer(spark, sf0001)
    wh = jobs.Warehouse(spark, fresh_folder(spark, "wh"))
    before = jobs.gated_refresh(wh, raw, minimums=(1, 1, 1)).collect()
    assert [row.status for row in before] == ["FAILED", "FAILED"]
    aside = repair.repair_raw_layer(wh, raw, RunContext("repair"))
    kept = repair.repaired_layer(wh, raw)
    for name, landed, left in (("raw.orders", raw.orders, kept.orders), ("raw.order_products_prior", raw.items, kept.items),
                               ("raw.products", raw.products, kept.products)):
        assert left.exceptAll(landed).isEmpty()
        assert left.count() + aside.where(F.col("table_name") == name).count() == landed.count()
    after = jobs.gated_refresh(wh, kept, minimums=(1, 1, 1)).collect()
    assert {row.status for row in after} == {"SUCCESS"} and len(after) == 5
    assert repair.repair_raw_layer(wh, kept, RunContext("repair")).isEmpty()
