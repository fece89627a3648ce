"""Incremental refresh against a full build, for several groupings of days into runs."""

import datetime as dt
import math
import re

import pytest
from pyspark.sql import functions as F

from basketry.operators import spreading
from basketry.plans import incremental, jobs
from basketry.plans.ledger import run_ledger
from basketry.session import fresh_folder
from basketry.sources.tables import RAW_TABLES

DAYS = [dt.date(2026, 3, day) for day in range(1, 7)]
# (order, shopper, label, number, weekday, hour, gap, day): order 2 is corrected, 3 lands after its lines, 4 has none.
ORDERS = [(1, 9, "prior", 1, 0, 8, None, DAYS[0]), (2, 9, "prior", 2, 1, 9, None, DAYS[0]),
          (2, 9, "prior", 2, 1, 11, None, DAYS[2]), (3, 7, "prior", 1, None, 10, None, DAYS[4]),
          (4, 7, "train", 2, 3, 12, None, DAYS[5]), (None, 7, "prior", 1, 1, 1, None, DAYS[1])]
# (order, product, place, reordered, day): a flag is corrected, a line lands late and twice, order 8 never lands.
LINES = [(1, 5, 1, 0, DAYS[0]), (1, 6, 2, 1, DAYS[1]), (1, 6, 2, 1, DAYS[1]), (2, 5, 1, 0, DAYS[0]), (2, 5, 1, 1, DAYS[3]),
         (3, 5, 1, 1, DAYS[1]), (3, 6, 2, None, DAYS[4]), (8, 5, 1, 1, DAYS[2]), (1, None, 3, 1, DAYS[2])]
EXPECTED = {1: (8, 2, 1, 0.5, True), 2: (11, 1, 1, 1.0, True), 3: (10, 2, 1, 0.5, True), 4: (12, 0, 0, 0.0, False)}


def landed(spark):
    return (spark.createDataFrame(ORDERS, RAW_TABLES["orders"].with_load_date()),
            spark.createDataFrame(LINES, RAW_TABLES["order_products_prior"].with_load_date()))


def facts_of(wh):
    rows = incremental.read_current(wh, incremental.FACTS).collect()
    assert len({row.order_id for row in rows}) == len(rows)
    return {row.order_id: (row.order_hour_of_day, row.items_in_order, row.reordered_items_in_order, row.reorder_item_rate,
                           row.has_any_reorder) for row in rows}


@pytest.mark.parametrize("runs", [
    [(day, 0) for day in DAYS], [(DAYS[5], 5)], [(DAYS[2], 2), (DAYS[5], 3)],
    [(day, 0) for day in reversed(DAYS)] + [(DAYS[2], 1)]])
def test_any_grouping_of_days_gives_the_same_facts(spark, monkeypatch, runs):
    monkeypatch.setattr(incremental, "MOST_SEGMENTS", 3)  # so that some runs merge the segments
    orders, lines = landed(spark)
    wh = jobs.Warehouse(spark, fresh_folder(spark, "wh"))
    for day, lookback in runs:
        incremental.refresh(wh, orders, lines, day, lookback)
    assert facts_of(wh) == EXPECTED
    assert incremental.read_current(wh, incremental.ORDERS).count() == 4
    assert incremental.read_current(wh, incremental.LINES).count() == 6
    recorded = run_ledger(wh.events.read()).where("status = 'SUCCESS'").select("load_date", "lookback_days").collect()
    assert sorted(map(tuple, recorded)) == sorted(runs)


def test_past_landings_are_not_read_and_a_failure_keeps_the_old_tables(spark):
    orders, lines = landed(spark)
    wh = jobs.Warehouse(spark, fresh_folder(spark, "wh"))
    for day in DAYS[:4]:
        incremental.refresh(wh, orders, lines, day)
    before = facts_of(wh)
    broken = lines.withColumn("reordered", F.raise_error(F.lit("lost file")).cast("int"))
    with pytest.raises(Exception, match="lost file"):
        incremental.refresh(wh, orders, broken, DAYS[4])
    assert facts_of(wh) == before
    for day in DAYS[4:]:  # only the day's own rows are there
        incremental.refresh(wh, *(df.where(F.col("load_date") == F.lit(day)) for df in (orders, lines)), day)
    assert facts_of(wh) == EXPECTED


def test_stored_rows_are_looked_up_only_for_orders_that_came_back(spark):
    orders, lines = landed(spark)
    wh = jobs.Warehouse(spark, fresh_folder(spark, "wh"))
    for day in DAYS:
        incremental.refresh(wh, orders, lines, day)
    looked_up = spark.read.parquet(f"{wh.store.root}/current.seen_again").collect()
    assert sorted(row.order_id for row in looked_up) == [1, 2, 2, 3]


def test_segments_are_dealt_by_key_before_they_are_sorted(spark, monkeypatch):
    monkeypatch.setattr(spreading, "ROWS_PER_TASK", 2)
    orders, lines = landed(spark)
    wh = jobs.Warehouse(spark, fresh_folder(spark, "wh"))
    for day in DAYS:
        incremental.refresh(wh, orders, lines, day)
    assert facts_of(wh) == EXPECTED
    for name in (incremental.ORDERS, incremental.LINES, incremental.FACTS):
        plan = incremental.read_current(wh, name)._jdf.queryExecution().executedPlan().toString()
        tasks = math.ceil(wh.store.read(name).count() / 2)
        merging, _, dealing = plan.partition("Exchange hashpartitioning")
        assert "Aggregate" in merging and "Aggregate" not in dealing and "Sort" not in dealing
        assert re.search(rf", {tasks}\), REPARTITION_BY_NUM", dealing)


def test_days_without_rows_store_empty_tables(spark, monkeypatch):
    monkeypatch.setattr(incremental, "MOST_SEGMENTS", 1)
    orders, lines = landed(spark)
    wh = jobs.Warehouse(spark, fresh_folder(spark, "wh"))
    for back in (2, 1):
        incremental.refresh(wh, orders, lines, DAYS[0] - dt.timedelta(days=back))
    assert facts_of(wh) == {}
    incremental.refresh(wh, orders, lines, DAYS[5], 5)
    assert facts_of(wh) == EXPECTED
