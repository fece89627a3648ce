"""Stored models, chosen load dates and values that only careful types keep."""

import datetime

import pytest
from pyspark.sql import functions as F

from basketry import commands, session
from basketry.operators.sketches import heavy_hitters
from basketry.plans import constraints, jobs, ledger, publish, reports
from tests.fixtures import f2_layer

DAY = datetime.date(2026, 1, 30)


@pytest.fixture
def landed(spark, tmp_path):
    """Landed order files of two dates, made up for the test: a good one and a later one with a bad record."""
    head = "order_id,user_id,eval_set,order_number,order_dow,order_hour_of_day,days_since_prior_order"
    files = {"2026-01-30": [head, "1,7,prior,1,2,8,", "2,7,prior,2,3,9,4.5"], "2026-01-31": [head, "zz,7,prior,1,2,8,"]}
    rows = [(f"raw/orders/load_date={day}/orders.csv", i, line)
            for day, lines in files.items() for i, line in enumerate(lines, 1)]
    spark.createDataFrame(rows, "path string, line_no long, text string").write.parquet(f"{tmp_path}/landed_lines.parquet")
    return str(tmp_path)


def test_load_takes_the_chosen_date_and_defaults_to_the_latest(spark, landed):
    assert sorted(r.order_id for r in commands.load_orders(spark, landed, DAY).collect()) == [1, 2]
    assert commands.load_orders(spark, landed).count() == 0  # the latest date has a bad record
    assert commands.load_orders(spark, landed, datetime.date(2026, 1, 1)).count() == 0


def test_rejected_load_keeps_the_previous_table(spark, landed, tmp_path):
    spark.conf.set("spark.basketry.warehouse", f"{tmp_path}/store")
    try:
        for load_date in (DAY, DAY, None):
            assert commands.load_orders(spark, landed, load_date).count() == 2
    finally:
        spark.conf.unset("spark.basketry.warehouse")


def test_model_replaces_its_stored_table(spark, sf0001, tmp_path):
    spark.conf.set("spark.basketry.warehouse", f"{tmp_path}/store")
    try:
        store = jobs.Warehouse(spark, f"{tmp_path}/store").store
        store.write("fact_orders", spark.range(3))
        result = commands.fact_orders(spark, sf0001)
        assert store.read("fact_orders").exceptAll(result).count() == 0 < result.count()
        with pytest.raises(Exception):
            publish.materialize(store, "fact_orders", lambda: spark.range(3).select(F.raise_error(F.lit("stop"))), {})
        assert store.read("fact_orders").count() == result.count()
    finally:
        spark.conf.unset("spark.basketry.warehouse")


def test_large_ids_survive_beside_nulls(spark):
    large = 9007199254740993
    found = heavy_hitters(spark.createDataFrame([(large,), (large,), (None,), (5,)], "x long"), "x", 0.5).collect()
    assert [tuple(r) for r in found] == [(large, 2, 3)]


def test_lookback_comes_from_the_start_event_only(spark):
    clock = datetime.datetime(2026, 1, 1)
    finish = ("r", 2, "finish", clock, "all", None, "SUCCESS", 7, 0, 0, 0, 0, 1.0, None, DAY)
    row, = ledger.run_ledger(spark.createDataFrame([finish], ledger.EVENT_SCHEMA)).collect()
    assert (row.lookback_days, row.step, row.load_date) == (None, "all", DAY)


def test_labels_are_trimmed_of_any_white_space(spark):
    rows = spark.createDataFrame([(1, "\u00a0Prior\u2003"), (2, "prior")], "order_id long, eval_set string")
    assert [r.rows for r in reports.eval_set_profile(rows).collect()] == [2]


def test_a_cluster_needs_a_shared_folder():
    class Session:
        class sparkContext:
            master = "spark://host:7077"
            getCheckpointDir = staticmethod(lambda: None)

        class conf:
            get = staticmethod(lambda name, default=None: default)

    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        session.checkpoint_root(Session)


def test_tables_that_break_their_constraints_are_refused(spark, tmp_path):
    store = publish.TableStore(spark, f"{tmp_path}/store")
    store.write("raw.orders", spark.range(3))
    raw = f2_layer(spark)  # orders, lines and products are dirty, the two others are clean
    report = {r.table_name: r.accepted for r in constraints.publish_accepted(store, raw.as_dict()).collect()}
    assert report == {"orders": False, "order_products_prior": False, "products": False, "aisles": True,
                      "departments": True}
    assert sorted(store.published()) == ["raw.aisles", "raw.departments", "raw.orders"]
    assert store.read("raw.orders").count() == 3


def test_good_and_rejected_records_are_both_stored(spark, landed, tmp_path):
    spark.conf.set("spark.basketry.warehouse", f"{tmp_path}/store")
    try:
        assert [tuple(r)[1:] for r in commands.csv_quarantine(spark, landed).collect()] == [(2, "order_id")]
        good = jobs.Warehouse(spark, f"{tmp_path}/store").store.read("typed.orders")
        assert sorted((r.order_id, r.load_date) for r in good.collect()) == [(1, DAY), (2, DAY)]
    finally:
        spark.conf.unset("spark.basketry.warehouse")
