"""The batch jobs: quality gate, staging, marts, KPIs, and the gated end-to-end refresh.

Each job records a start event and a finish event in the run ledger, writes
its tables as new versions, and publishes them together only after all of
them are written.  A failed job leaves the previously published versions in
place and records the error.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StringType, StructField, StructType

from basketry.operators.spreading import needs_spreading, spread, task_count
from basketry.plans import models, quality
from basketry.plans.ledger import ERROR_LIMIT, EventLog, RunContext, utc_now
from basketry.plans.publish import Buckets, Layout, StagedTable, TableStore
from basketry.sources import snapshots
from basketry.sources.loads import load_tables
from basketry.sources.tables import RAW_TABLES, RawLayer

STAGING_TABLES = ["stg_orders", "stg_products", "stg_order_items"]
MART_TABLES = ["fact_orders", "fact_order_items", "dim_products"]
KPI_TABLES = ["kpi_orders_by_dow", "kpi_products_reorder"]

# Basket lines are clustered by order, the key every join and lookup on them uses.
FACT_ITEMS_LAYOUT = Layout(("order_id", "product_id"))
# For lines that are joined to orders again and again: both sides then meet without a shuffle.
ORDER_BUCKETS = Buckets(("order_id",))

COUNT_SCHEMA = StructType([StructField("table_name", StringType()), StructField("rows", LongType()),
                           StructField("total", LongType())])


@dataclass
class Warehouse:
    """Where jobs keep their state: published tables, run events and quality audit rows."""

    spark: SparkSession
    root: str

    def __post_init__(self):
        self.root = self.root.rstrip("/")
        self.store = TableStore(self.spark, f"{self.root}/tables")
        self.events = EventLog(self.spark, f"{self.root}/ops/run_events")
        self.audit_path = f"{self.root}/ops/data_quality_results"

    def read_audit(self) -> DataFrame:
        try:
            return self.spark.read.schema(quality.AUDIT_SCHEMA).parquet(self.audit_path)
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return self.spark.createDataFrame([], quality.AUDIT_SCHEMA)

    def append_audit(self, rows: DataFrame) -> None:
        rows.select(*quality.AUDIT_SCHEMA.fieldNames()).write.mode("append").parquet(self.audit_path)


def run_step(wh: Warehouse, run: RunContext, body: Callable[[], tuple[DataFrame, dict]]) -> DataFrame:
    """Record start, run the body, record SUCCESS with its counters or FAILED with the error."""
    wh.events.start(run)
    try:
        result, counters = body()
    except Exception as exc:
        wh.events.finish(run, "FAILED", error=str(exc)[:ERROR_LIMIT])
        raise
    wh.events.finish(run, "SUCCESS", counters)
    return result


def counts_frame(spark: SparkSession, counts: dict[str, int]) -> DataFrame:
    total = sum(counts.values())
    return spark.createDataFrame([(name, rows, total) for name, rows in counts.items()], COUNT_SCHEMA)


def build_staging(wh: Warehouse, raw: RawLayer, run: RunContext) -> DataFrame:
    """Build and publish the three staged tables; rows per table and their total."""
    def body():
        staged = [wh.store.stage("stg_orders", models.stg_orders(raw.orders)),
                  wh.store.stage("stg_products", models.stg_products(raw.products)),
                  wh.store.stage("stg_order_items", models.stg_order_items(raw.items))]
        wh.store.publish(staged, run.run_id)
        counts = {s.name: s.rows for s in staged}
        return counts_frame(wh.spark, counts), {"rows_loaded_staging": sum(counts.values())}
    return run_step(wh, run, body)


def stage_marts(store: TableStore, orders: DataFrame, items: DataFrame, products: DataFrame, aisles: DataFrame,
                departments: DataFrame) -> list[StagedTable]:
    """Write the three marts from the staged layer's tables, in the order of MART_TABLES."""
    # Sorting takes memory for every line of a task.
    tasks = task_count(items)
    layout = replace(FACT_ITEMS_LAYOUT, tasks=tasks) if needs_spreading(items.sparkSession, tasks) else FACT_ITEMS_LAYOUT
    return [store.stage("fact_orders", models.fact_orders(orders, items)),
            store.stage("fact_order_items", models.fact_order_items(orders, items), layout),
            store.stage("dim_products", models.dim_products(products, aisles, departments))]


def stage_kpis(store: TableStore, fact: DataFrame, fact_items: DataFrame, dim: DataFrame) -> list[StagedTable]:
    """Write both KPI tables from the marts, in the order of KPI_TABLES."""
    by_dow = models.sort_nulls_last(models.kpi_orders_by_dow(fact), "order_dow").coalesce(1)
    fact_items = spread(fact_items, task_count(fact_items), "order_id", "product_id")
    return [store.stage("kpi_orders_by_dow", by_dow),
            store.stage("kpi_products_reorder", models.kpi_products_reorder(fact_items, dim))]


def build_marts(wh: Warehouse, aisles: DataFrame, departments: DataFrame, run: RunContext) -> DataFrame:
    """Build the three marts from the published staged tables and publish them together."""
    def body():
        staged = stage_marts(wh.store, wh.store.read("stg_orders"), wh.store.read("stg_order_items"),
                             wh.store.read("stg_products"), aisles, departments)
        wh.store.publish(staged, run.run_id)
        counts = {s.name: s.rows for s in staged}
        return counts_frame(wh.spark, counts), {"rows_loaded_marts": sum(counts.values())}
    return run_step(wh, run, body)


def build_kpis(wh: Warehouse, run: RunContext) -> DataFrame:
    """Build both KPI tables from the published marts and publish them together."""
    def body():
        staged = stage_kpis(wh.store, *(wh.store.read(name) for name in MART_TABLES))
        wh.store.publish(staged, run.run_id)
        rows = [(s.name, s.rows) for s in staged]
        schema = StructType([StructField("table_name", StringType()), StructField("rows", LongType())])
        return wh.spark.createDataFrame(rows, schema), {}
    return run_step(wh, run, body)


def run_data_quality(wh: Warehouse, inputs: quality.QualityInputs, run: RunContext,
                     minimums=quality.DEFAULT_MINIMUMS) -> DataFrame:
    """Run the ten checks, append them to the audit table, record the run, raise on failure.

    The suite is evaluated once; its ten rows are appended to the audit table
    before any decision, then the gate reads the stored rows back.
    """
    wh.events.start(run)
    try:
        suite = quality.quality_suite(inputs, minimums)
        results = wh.spark.createDataFrame(suite.collect(), suite.schema)
        wh.append_audit(quality.audit_rows(results, run.run_id, run.clock()))
        decision = quality.gate_decision(wh.read_audit(), run.run_id).first()
    except Exception as exc:
        wh.events.finish(run, "FAILED", error=str(exc)[:ERROR_LIMIT])
        raise
    if decision["passed"]:
        wh.events.finish(run, "SUCCESS", {})
    else:
        wh.events.finish(run, "FAILED", error=decision["message"])
        quality.enforce_gate(decision)
    return results.orderBy("position")


PIPELINE_RESULT_SCHEMA = StructType([
    StructField("step", StringType()), StructField("status", StringType()),
    StructField("rows_loaded_raw", LongType()), StructField("rows_loaded_staging", LongType()),
    StructField("rows_loaded_marts", LongType()), StructField("error_message", StringType())])


def _totals(out: DataFrame | None) -> int:
    return int(out.agg(F.max("total")).first()[0]) if out is not None else 0


def run_pipeline(wh: Warehouse, steps: list[tuple[str, Callable[[RunContext], dict]]], run_id: str | None = None,
                 clock: Callable[[], dt.datetime] = utc_now, load_date: dt.date | None = None) -> DataFrame:
    """Run steps in order under one master run ('all'); the first failure stops the rest.

    Each step receives its own child run and returns its row counters.  The
    result has one row per step that ran plus the master row.
    """
    master = RunContext("all", load_date=load_date, clock=clock)
    if run_id:
        master.run_id = run_id
    wh.events.start(master)
    results: list[tuple] = []
    error: str | None = None
    for step, action in steps:
        run = RunContext(step, load_date=load_date, parent_run_id=master.run_id, clock=clock)
        try:
            counters = action(run) or {}
        except Exception as exc:
            error = str(exc)[:ERROR_LIMIT]
            results.append((step, "FAILED", 0, 0, 0, error))
            break
        results.append((step, "SUCCESS", int(counters.get("rows_loaded_raw", 0)),
                        int(counters.get("rows_loaded_staging", 0)), int(counters.get("rows_loaded_marts", 0)), None))
    status = "FAILED" if error is not None else "SUCCESS"
    wh.events.finish(master, status, {}, error=error)
    results.append(("all", status, 0, 0, 0, error))
    return wh.spark.createDataFrame(results, PIPELINE_RESULT_SCHEMA)


def model_steps(wh: Warehouse, raw: Callable[[], RawLayer],
                minimums=quality.DEFAULT_MINIMUMS) -> list[tuple[str, Callable[[RunContext], dict]]]:
    """The gate and the three model layers as pipeline steps over a raw layer."""
    def data_quality(run):
        r = raw()
        run_data_quality(wh, quality.QualityInputs(r.orders, r.items, r.products), run, minimums)
        return {}

    def staging(run):
        return {"rows_loaded_staging": _totals(build_staging(wh, raw(), run))}

    def marts(run):
        r = raw()
        return {"rows_loaded_marts": _totals(build_marts(wh, r.aisles, r.departments, run))}

    def kpis(run):
        build_kpis(wh, run)
        return {}
    return [("data_quality", data_quality), ("staging", staging), ("marts", marts), ("kpis", kpis)]


def gated_refresh(wh: Warehouse, raw: RawLayer, run_id: str | None = None,
                  clock: Callable[[], dt.datetime] = utc_now, minimums=quality.DEFAULT_MINIMUMS,
                  load_date: dt.date | None = None) -> DataFrame:
    """Quality gate, then staging, marts and KPIs; the first failure stops the rest.

    Returns one row per step that ran plus the master run ('all') with status,
    staging and mart row totals and the error text.
    """
    out = run_pipeline(wh, model_steps(wh, lambda: raw, minimums), run_id, clock, load_date)
    return out.select("step", "status", "rows_loaded_staging", "rows_loaded_marts", "error_message")


class SnapshotMissingError(LookupError):
    """The requested load date has no rows."""


def full_refresh_load(wh: Warehouse, orders: DataFrame, load_date: dt.date, run: RunContext | None = None) -> DataFrame:
    """Replace the raw orders table by one date's snapshot; one row: load_date, rows.

    The date is checked before anything is written, and the new version is
    published only after it is complete, so a failure keeps the old table.
    """
    snapshot = orders.where(F.col("load_date") == F.lit(load_date)).drop("load_date")
    if snapshot.isEmpty():
        raise SnapshotMissingError(f"no snapshot landed for load_date {load_date.isoformat()}")
    run = run or RunContext("load_orders", load_date=load_date)

    def body():
        staged = wh.store.write("raw.orders", snapshot, run_id=run.run_id)
        return staged, {"rows_extracted": staged.rows, "rows_loaded_raw": staged.rows}
    run_step(wh, run, lambda: body())
    return wh.store.read("raw.orders").agg(F.count(F.lit(1)).alias("rows")).select(
        F.lit(load_date).alias("load_date"), F.col("rows"))


def ensure_raw_tables(wh: Warehouse) -> DataFrame:
    """Create each raw table with its declared schema unless it exists; existing ones stay untouched.

    One row per table: table_name, created, declared columns, and the rows it now holds.
    """
    rows = []
    for name, table in RAW_TABLES.items():
        created = wh.store.create_if_absent(f"raw.{name}", table.schema)
        stored = wh.store.read(f"raw.{name}")
        rows.append((name, created, stored.schema.simpleString(), stored.count()))
    schema = StructType([StructField("table_name", StringType()),
                         StructField("created", BooleanType()),
                         StructField("columns", StringType()), StructField("rows", LongType())])
    return wh.spark.createDataFrame(rows, schema)


# --- equivalent SQL (DuckDB dialect) for the job outputs ------------------------------------

LATEST_FULL_REFRESH_SQL = """
SELECT load_date, CAST(COUNT(*) AS BIGINT) AS rows FROM basket_orders
WHERE load_date = (SELECT max(load_date) FROM basket_orders) GROUP BY load_date
"""

BUILD_STAGING_SQL = """
WITH c AS (
  SELECT 'stg_orders' AS table_name, CAST(COUNT(*) AS BIGINT) AS rows FROM basket_orders
  UNION ALL SELECT 'stg_products', CAST(COUNT(*) AS BIGINT) FROM products
  UNION ALL SELECT 'stg_order_items', CAST(COUNT(*) AS BIGINT) FROM order_products_prior)
SELECT table_name, rows, CAST(SUM(rows) OVER () AS BIGINT) AS total FROM c
"""

BUILD_MARTS_SQL = f"""
WITH c AS (
  SELECT 'fact_orders' AS table_name, CAST(COUNT(*) AS BIGINT) AS rows FROM ({models.FACT_ORDERS_SQL})
  UNION ALL SELECT 'fact_order_items', CAST(COUNT(*) AS BIGINT) FROM ({models.FACT_ORDER_ITEMS_SQL})
  UNION ALL SELECT 'dim_products', CAST(COUNT(*) AS BIGINT) FROM ({models.DIM_PRODUCTS_SQL}))
SELECT table_name, rows, CAST(SUM(rows) OVER () AS BIGINT) AS total FROM c
"""

BUILD_KPIS_SQL = f"""
SELECT 'kpi_orders_by_dow' AS table_name, CAST(COUNT(*) AS BIGINT) AS rows
FROM ({models.KPI_ORDERS_BY_DOW_SQL})
UNION ALL
SELECT 'kpi_products_reorder', CAST(COUNT(*) AS BIGINT) FROM ({models.KPI_PRODUCTS_REORDER_SQL})
"""


# --- loading landed snapshots --------------------------------------------------------------

DIMENSION_TABLES = ["aisles", "departments", "products"]


def load_step(wh: Warehouse, lines: DataFrame, tables: list[str], load_date: dt.date, run: RunContext) -> list:
    """Load tables of one date as one recorded run; counters are the loaded row total."""
    def body():
        staged = load_tables(wh.store, lines, tables, load_date, run.run_id)
        total = sum(s.rows for s in staged)
        return staged, {"rows_extracted": total, "rows_loaded_raw": total}
    return run_step(wh, run, body)


def stored_raw_layer(wh: Warehouse) -> RawLayer:
    """The published raw tables as a raw layer."""
    return RawLayer(orders=wh.store.read("raw.orders"), items=wh.store.read("raw.order_products_prior"),
                    products=wh.store.read("raw.products"), aisles=wh.store.read("raw.aisles"),
                    departments=wh.store.read("raw.departments"))


def replay_snapshot(wh: Warehouse, lines: DataFrame, load_date: dt.date, run_id: str | None = None,
                    clock: Callable[[], dt.datetime] = utc_now, minimums=quality.DEFAULT_MINIMUMS) -> DataFrame:
    """Rebuild every model from one landed date: three loads, then the gated refresh.

    ``lines`` are the landed lines of that date (for example read from the
    landing zone); other dates are never read.  One row per step that ran and
    the master: step, status, rows_loaded_raw.
    """
    def loader(tables):
        def action(run):
            staged = load_step(wh, lines, tables, load_date, run)
            total = sum(s.rows for s in staged)
            return {"rows_loaded_raw": total}
        return action

    steps = [("load_dims", loader(DIMENSION_TABLES)), ("load_orders", loader(["orders"])),
             ("load_prior", loader(["order_products_prior"]))]
    steps += model_steps(wh, lambda: stored_raw_layer(wh), minimums)
    out = run_pipeline(wh, steps, run_id, clock, load_date)
    return out.select("step", "status", "rows_loaded_raw")


def resume_after_stop(wh: Warehouse, raw: RawLayer, clock: Callable[[], dt.datetime] = utc_now,
                      minimums=quality.DEFAULT_MINIMUMS, load_date: dt.date | None = None) -> DataFrame:
    """Rerun the gated refresh under a new run id after a run stopped midway.

    A stopped run published nothing after its last completed layer, and its
    written-but-unpublished versions are never read, so rerunning every step
    gives exactly what an uninterrupted run publishes.  The stopped run keeps
    its RUNNING state in the ledger.  Returns the published weekday KPI
    afterwards: the new one, or the previous version if the gate fails.
    """
    gated_refresh(wh, raw, clock=clock, minimums=minimums, load_date=load_date)
    if wh.store.current_path("kpi_orders_by_dow") is None:
        return wh.spark.createDataFrame([], models.KPI_ORDERS_BY_DOW_SCHEMA)
    return wh.store.read("kpi_orders_by_dow")


def incremental_orders_load(wh: Warehouse, orders: DataFrame, run_date: dt.date, lookback_days: int,
                            clock: Callable[[], dt.datetime] = utc_now) -> DataFrame:
    """Merge the snapshots of the lookback window into the stored current orders table.

    Only rows landed from run_date - lookback_days through run_date are read
    (the date filter reaches the scan).  The run is recorded with its
    lookback_days; the merged table is published as a new version and read back.
    """
    run = RunContext("load_orders", load_date=run_date, lookback_days=lookback_days, clock=clock)
    current = wh.store.read("orders_current") if wh.store.current_path("orders_current") else None

    def body():
        window = snapshots.lookback_window(orders, run_date, lookback_days)
        staged = wh.store.write("orders_current", snapshots.merge_order_snapshots(current, window), run_id=run.run_id)
        return staged, {"rows_extracted": staged.rows, "rows_loaded_raw": staged.rows}
    run_step(wh, run, body)
    return wh.store.read("orders_current")


def merge_into_current(wh: Warehouse, table: str, snapshots_df: DataFrame, merge: Callable) -> DataFrame:
    """Upsert snapshots into a stored current table with a keyed merge; rerunning changes nothing.

    ``merge(current, snapshots)`` is one of the snapshot merges (latest landed
    version per key); the result is published as a new version and read back.
    """
    current = wh.store.read(table) if wh.store.current_path(table) else None
    wh.store.write(table, merge(current, snapshots_df))
    return wh.store.read(table)
