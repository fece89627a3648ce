"""Daily upkeep of current orders, current basket lines and order facts.

A run reads the rows that landed on its days and what earlier runs stored; older landed rows are never read again.
It appends a segment with the changed rows to each of the three tables.  Their readers take the latest version per
key, so a repeated run changes nothing, and any grouping of days into runs gives the same tables.  Only orders that
the new rows touch get new facts.  Lines that land before their order wait among the current lines.

A fourth table lists the order ids of each run.  Most orders land in one run with all their lines; the list tells the
few that came back, and only for these are stored rows looked up.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.operators.spreading import task_count
from basketry.plans import models
from basketry.plans.jobs import Warehouse, run_step
from basketry.plans.ledger import RunContext, utc_now
from basketry.plans.publish import StagedTable
from basketry.sources.snapshots import lookback_window, merge_item_snapshots, merge_order_snapshots

ORDERS, LINES, FACTS = "current.orders", "current.order_products_prior", "current.fact_orders"
SEEN = "current.seen_orders"
MOST_SEGMENTS = 12  # segments after which a table is merged into one


def _latest_facts(facts: DataFrame) -> DataFrame:
    """The facts that the last run stored for each order, with that run's number."""
    columns = [c for c in facts.columns if c != "run"]
    latest = facts.groupBy("order_id").agg(F.max("run").alias("run"), F.max_by(F.struct(*columns), "run").alias("fact"))
    return latest.select("fact.*", "run")


MERGES = {ORDERS: lambda rows: merge_order_snapshots(None, rows), LINES: lambda rows: merge_item_snapshots(None, rows),
          FACTS: _latest_facts, SEEN: lambda rows: rows.distinct()}
KEYS = {ORDERS: ["order_id"], LINES: ["order_id", "product_id"], FACTS: ["order_id"], SEEN: ["order_id"]}


def merge_segments(name: str, rows: DataFrame) -> DataFrame:
    """One row per key from the stored segments of a table.

    The merges sort their rows, and would sort whole files before any are dealt.  A segment holds each key once, so a key
    has few rows and combining them early saves nothing; dealt by the key first, a task sorts about a million.
    """
    return MERGES[name](rows.repartition(max(task_count(rows), 1), *KEYS[name]))


def read_current(wh: Warehouse, name: str) -> DataFrame:
    """One of the three tables as the last run left it, one row per key."""
    return merge_segments(name, wh.store.read(name)).drop("run")


def refresh(wh: Warehouse, orders: DataFrame, lines: DataFrame, run_date: dt.date, lookback_days: int = 0,
            clock: Callable[[], dt.datetime] = utc_now) -> None:
    """Fold what landed from run_date - lookback_days to run_date into the stored tables and publish them together.

    The run is recorded with its window.  If it fails, readers keep the previous versions.
    """
    store, spark = wh.store, wh.spark
    run = RunContext("incremental_refresh", load_date=run_date, lookback_days=lookback_days, clock=clock)

    schemas = {}

    def add_segment(name: str, rows: DataFrame) -> StagedTable:
        schemas[name] = rows.schema
        return replace(store.stage(name, rows), earlier=tuple(store.segments(name)))

    def stored(table: StagedTable, earlier: bool = True) -> DataFrame:
        return spark.read.schema(schemas[table.name]).parquet(*(table.earlier if earlier else ()), table.path)

    def body():
        staged = [add_segment(ORDERS, merge_order_snapshots(None, lookback_window(orders, run_date, lookback_days))),
                  add_segment(LINES, merge_item_snapshots(None, lookback_window(lines, run_date, lookback_days)))]
        new_rows = [stored(s, earlier=False) for s in staged]
        touched = new_rows[0].select("order_id").unionByName(new_rows[1].select("order_id")).distinct()
        seen = add_segment(SEEN, touched)
        if staged[0].earlier and not seen.earlier:  # the tables are older than the list
            ids = spark.read.schema(touched.schema).parquet(*staged[0].earlier, *staged[1].earlier).distinct()
            seen = replace(seen, earlier=(store.stage(SEEN, ids).path,))
        if seen.earlier:
            # Facts need all lines of the touched orders.  Written first, the few ids are known to be few by the joins.
            again = stored(seen, earlier=False).join(spark.read.schema(touched.schema).parquet(*seen.earlier), "order_id", "left_semi")
            again = spark.read.schema(touched.schema).parquet(store.stage("current.seen_again", again).path)
            new_rows = [rows.unionByName(spark.read.schema(schemas[s.name]).parquet(*s.earlier).join(
                again, "order_id", "left_semi").select(rows.columns)) for s, rows in zip(staged, new_rows)]
        current = [MERGES[s.name](rows) for s, rows in zip(staged, new_rows)]
        facts = models.fact_orders(*current).withColumn("run", F.lit(store.last_commit() + 1))
        staged += [add_segment(FACTS, facts), seen]
        counters = {"rows_extracted": staged[0].rows + staged[1].rows, "rows_loaded_raw": staged[0].rows + staged[1].rows,
                    "rows_loaded_marts": staged[2].rows}
        if len(staged[0].earlier) >= MOST_SEGMENTS:
            staged = [store.stage(s.name, merge_segments(s.name, stored(s))) for s in staged]
        store.publish(staged, run.run_id)
        return None, counters

    run_step(wh, run, body)
