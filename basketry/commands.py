"""Ready-to-run jobs and reports over a data folder.

Each function takes a SparkSession and a folder holding the landed tables
(``basket_orders``, ``order_products_prior``, ``products``, ``aisles``,
``departments``, ``run_events`` and ``landed_lines``, one Parquet file each)
and returns the job's result as a DataFrame.  Jobs that store tables write
them below the session's checkpoint folder and return what they read back.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry import operators
from basketry.operators.spreading import task_count
from basketry.plans import (approximate, backfill, columns, constraints, dump_feed, histories, incremental, jobs, learning,
                            ledger, mart_audit, metrics, mining, models, publish, quality, repair, reports,
                            rolling)
from basketry.plans.ledger import RunContext
from basketry.session import checkpoint_root, fresh_folder
from basketry.sources import landing, loads, snapshots
from basketry.sources.tables import RAW_TABLES, RawLayer, read_raw_layer, read_table
from basketry.streaming import jobs as stream_jobs
from basketry.streaming.common import parquet_stream, run_to_end


def _marts(spark: SparkSession, data_dir: str):
    raw = read_raw_layer(spark, data_dir)
    orders = models.stg_orders(raw.orders)
    items = models.stg_order_items(raw.items)
    products = models.stg_products(raw.products)
    fact = models.fact_orders(orders, items)
    fact_items = models.fact_order_items(orders, items)
    dim = models.dim_products(products, raw.aisles, raw.departments)
    return raw, fact, fact_items, dim


# --- models -------------------------------------------------------------------------------

def stg_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return _stored(spark, "stg_orders", models.stg_orders(read_table(spark, data_dir, "basket_orders")))


def stg_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    return _stored(spark, "stg_order_items", models.stg_order_items(read_table(spark, data_dir, "order_products_prior")))


def stg_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return _stored(spark, "stg_products", models.stg_products(read_table(spark, data_dir, "products")))


def fact_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return _stored(spark, "fact_orders", _marts(spark, data_dir)[1])


def fact_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    return _stored(spark, "fact_order_items", _marts(spark, data_dir)[2])


def dim_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return _stored(spark, "dim_products", _marts(spark, data_dir)[3])


def join_orders_items(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = read_raw_layer(spark, data_dir)
    return models.join_orders_items(models.stg_orders(raw.orders), models.stg_order_items(raw.items))


def join_items_products(spark: SparkSession, data_dir: str) -> DataFrame:
    _, _, fact_items, dim = _marts(spark, data_dir)
    return models.join_items_products(fact_items, dim)


def kpi_orders_by_dow(spark: SparkSession, data_dir: str) -> DataFrame:
    kpi = _stored(spark, "kpi_orders_by_dow", models.kpi_orders_by_dow(_marts(spark, data_dir)[1]))
    return models.sort_nulls_last(kpi, "order_dow")


def sort_nulls_last(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.sort_nulls_last(models.kpi_orders_by_dow(_marts(spark, data_dir)[1]), "order_dow")


def kpi_products_reorder(spark: SparkSession, data_dir: str) -> DataFrame:
    _, _, fact_items, dim = _marts(spark, data_dir)
    return _stored(spark, "kpi_products_reorder", models.kpi_products_reorder(fact_items, dim))


# --- generic operators and quality checks ---------------------------------------------------


def _quality_inputs(spark: SparkSession, data_dir: str) -> quality.QualityInputs:
    raw = read_raw_layer(spark, data_dir)
    return quality.QualityInputs(orders=raw.orders, items=raw.items, products=raw.products)


def filter_any_null(spark: SparkSession, data_dir: str) -> DataFrame:
    products = read_table(spark, data_dir, "products")
    return operators.any_null(products, ["product_id", "aisle_id", "department_id"])


def filter_outside_domain(spark: SparkSession, data_dir: str) -> DataFrame:
    items = read_table(spark, data_dir, "order_products_prior")
    return operators.outside_domain(items, "reordered", [0, 1])


def orphan_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = read_raw_layer(spark, data_dir)
    return operators.orphan_rows(raw.items, raw.orders, "order_id")


def duplicate_key_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    items = read_table(spark, data_dir, "order_products_prior")
    return operators.duplicate_key_groups(items, ["order_id", "product_id"])


def dq_row_count_min(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.row_count_checks(_quality_inputs(spark, data_dir))


def dq_not_null_key(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.not_null_key_checks(_quality_inputs(spark, data_dir))


def dq_duplicate_key(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.duplicate_key_checks(_quality_inputs(spark, data_dir))


def dq_foreign_key(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.foreign_key_check(_quality_inputs(spark, data_dir))


def dq_domain(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.domain_check(_quality_inputs(spark, data_dir))


def dq_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.quality_suite(_quality_inputs(spark, data_dir))


def dq_failure_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.failure_summary(quality.quality_suite(_quality_inputs(spark, data_dir)))


def enforce_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the raw tables that keep their constraints, refuse the others, and report on each."""
    store = _warehouse(spark, "constraints").store
    return constraints.publish_accepted(store, read_raw_layer(spark, data_dir).as_dict())


def row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.raw_row_counts(read_raw_layer(spark, data_dir))


def layer_row_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.layer_row_totals(read_raw_layer(spark, data_dir))


# --- reports ---------------------------------------------------------------------------------

def _kpi_products(spark: SparkSession, data_dir: str) -> DataFrame:
    _, _, fact_items, dim = _marts(spark, data_dir)
    return models.kpi_products_reorder(fact_items, dim)


def top_n_products_by_reorder_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.top_products_by_reorder_rate(_kpi_products(spark, data_dir), n=10, min_orders=1)


def kpi_products_min_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.products_min_volume(_kpi_products(spark, data_dir), min_orders=100)


def reorder_rate_by_aisle(spark: SparkSession, data_dir: str) -> DataFrame:
    raw, _, fact_items, dim = _marts(spark, data_dir)
    return reports.reorder_rate_by_aisle(models.join_items_products(fact_items, dim), task_count(raw.items))


def reorder_rate_by_department(spark: SparkSession, data_dir: str) -> DataFrame:
    _, _, fact_items, dim = _marts(spark, data_dir)
    return reports.reorder_rate_by_department(models.join_items_products(fact_items, dim))


def orders_by_hour_of_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.orders_by_hour_of_day(_marts(spark, data_dir)[1])


def orders_by_dow_and_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.orders_by_dow_and_hour(_marts(spark, data_dir)[1])


def user_order_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.user_order_summary(_marts(spark, data_dir)[1])


def basket_size_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.basket_size_distribution(_marts(spark, data_dir)[1])


def days_since_prior_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.days_since_prior_profile(_marts(spark, data_dir)[1])


def cart_position_reorder_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.cart_position_reorder_rate(_marts(spark, data_dir)[2])


def eval_set_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.eval_set_profile(read_table(spark, data_dir, "basket_orders"))


def _current(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """The latest version of every landed order and basket line."""
    return (snapshots.merge_order_snapshots(None, read_table(spark, data_dir, "basket_orders")),
            snapshots.merge_item_snapshots(None, read_table(spark, data_dir, "order_products_prior")))


def shopper_product_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return histories.shopper_product_history(*_current(spark, data_dir))


def product_repurchase_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    return histories.product_repurchase_interval(*_current(spark, data_dir))


def reorder_rate_by_user_and_department(spark: SparkSession, data_dir: str) -> DataFrame:
    raw, _, fact_items, dim = _marts(spark, data_dir)
    return histories.reorder_rate_by_user_and_department(models.join_items_products(fact_items, dim), task_count(raw.items))


def product_switching(spark: SparkSession, data_dir: str) -> DataFrame:
    return histories.product_switching(*_current(spark, data_dir), read_table(spark, data_dir, "products"))


def shopper_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    return histories.shopper_retention(read_table(spark, data_dir, "basket_orders"))


def dashboard_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.dashboard_cube(*_marts(spark, data_dir)[2:])


def dim_products_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the stored product history by one built from all catalogue snapshots."""
    catalogues = spark.read.parquet(f"{data_dir.rstrip('/')}/snapshot_products.parquet")
    return _stored(spark, "dim_products_history", histories.product_periods(catalogues))


def duplicate_product_names(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.duplicate_product_names(read_table(spark, data_dir, "products"))


# --- snapshots ---------------------------------------------------------------------------------



LOOKBACK_DAYS = 3


def _latest_load_date(df: DataFrame) -> _dt.date:
    return df.agg(F.max("load_date")).first()[0]


def scan_snapshot(spark: SparkSession, data_dir: str, load_date: _dt.date | None = None) -> DataFrame:
    orders = read_table(spark, data_dir, "basket_orders")
    return snapshots.scan_snapshot(orders, load_date or _latest_load_date(orders))


def merge_order_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert every order snapshot into a fresh stored current-orders table and read it back."""
    wh = jobs.Warehouse(spark, fresh_folder(spark, "merge-orders"))
    return jobs.merge_into_current(wh, "orders_current", read_table(spark, data_dir, "basket_orders"),
                                   snapshots.merge_order_snapshots)


def merge_item_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert every basket-line snapshot into a fresh stored current-items table and read it back."""
    wh = jobs.Warehouse(spark, fresh_folder(spark, "merge-items"))
    return jobs.merge_into_current(wh, "items_current", read_table(spark, data_dir, "order_products_prior"),
                                   snapshots.merge_item_snapshots)


def incremental_lookback_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the last LOOKBACK_DAYS days of order snapshots into a fresh current table, recording the run."""
    orders = read_table(spark, data_dir, "basket_orders")
    day = _latest_load_date(orders)
    wh = jobs.Warehouse(spark, fresh_folder(spark, "lookback"))
    return jobs.incremental_orders_load(wh, orders, day, LOOKBACK_DAYS)


def incremental_refresh(spark: SparkSession, data_dir: str, load_date: _dt.date | None = None,
                        lookback_days: int = 0) -> DataFrame:
    """Fold every landed day, or only load_date, into the stored current tables and return the order facts."""
    orders, lines = (read_table(spark, data_dir, name) for name in ("basket_orders", "order_products_prior"))
    wh = _warehouse(spark, "incremental")
    days = orders.select("load_date").unionByName(lines.select("load_date")).distinct().orderBy("load_date")
    for day in [load_date] if load_date else [row.load_date for row in days.collect()]:
        incremental.refresh(wh, orders, lines, day, lookback_days)
    return incremental.read_current(wh, incremental.FACTS)


def order_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    return snapshots.order_corrections(read_table(spark, data_dir, "basket_orders"))


def late_item_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = read_raw_layer(spark, data_dir)
    return snapshots.late_item_rows(raw.orders, raw.items)


def snapshot_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = read_raw_layer(spark, data_dir)
    return snapshots.snapshot_row_counts({"basket_orders": raw.orders, "order_products_prior": raw.items})


# --- run ledger --------------------------------------------------------------------------------

def _ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    return ledger.run_ledger(read_table(spark, data_dir, "run_events"))


def run_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    return _ledger(spark, data_dir)


def step_runtime_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return ledger.step_runtime_stats(_ledger(spark, data_dir))


def master_run_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    return ledger.master_run_rollup(_ledger(spark, data_dir))


def daily_run_health(spark: SparkSession, data_dir: str) -> DataFrame:
    return ledger.daily_run_health(_ledger(spark, data_dir))


def stuck_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    events = read_table(spark, data_dir, "run_events")
    as_of = events.agg(F.max("event_at")).first()[0]
    return ledger.stuck_runs(ledger.run_ledger(events), as_of, limit_hours=6.0)


# --- approximate dashboards ---------------------------------------------------------------------

def approx_orders_per_product(spark: SparkSession, data_dir: str) -> DataFrame:
    _, _, fact_items, dim = _marts(spark, data_dir)
    return approximate.approx_orders_per_product(fact_items, dim)


def approx_basket_size_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return approximate.approx_basket_size_quantiles(_marts(spark, data_dir)[1])


def approx_distinct_shoppers_by_dow(spark: SparkSession, data_dir: str) -> DataFrame:
    return approximate.approx_distinct_shoppers_by_dow(read_table(spark, data_dir, "basket_orders"))


def approx_heavy_hitter_products(spark: SparkSession, data_dir: str) -> DataFrame:
    checkpoint_root(spark)
    return approximate.approx_heavy_hitter_products(_marts(spark, data_dir)[2], phi=0.01)


# --- stored tables and batch jobs ------------------------------------------------------------

def _warehouse(spark: SparkSession, label: str) -> jobs.Warehouse:
    """The store that spark.basketry.warehouse names, or a new one below the checkpoint folder."""
    return jobs.Warehouse(spark, spark.conf.get("spark.basketry.warehouse", None) or fresh_folder(spark, label))


def _stored(spark: SparkSession, name: str, model: DataFrame) -> DataFrame:
    """Replace a model's stored table and read it back."""
    return publish.materialize(_warehouse(spark, name).store, name, lambda: model, {})


def _fixed_clock(start: _dt.datetime, step_seconds: float = 1.5):
    """A clock that advances by a fixed step on every reading, for reproducible run times."""
    state = {"now": start - _dt.timedelta(seconds=step_seconds)}

    def clock() -> _dt.datetime:
        state["now"] = state["now"] + _dt.timedelta(seconds=step_seconds)
        return state["now"]
    return clock


def _run_clock(raw: RawLayer, load_date: _dt.date | None = None):
    day = load_date or _latest_load_date(raw.orders)
    return day, _fixed_clock(_dt.datetime.combine(day, _dt.time(6, 0)))


def build_staging(spark: SparkSession, data_dir: str, load_date: _dt.date | None = None) -> DataFrame:
    raw = read_raw_layer(spark, data_dir)
    day, clock = _run_clock(raw, load_date)
    return jobs.build_staging(_warehouse(spark, "staging"), raw, RunContext("staging", load_date=day, clock=clock))


def build_marts(spark: SparkSession, data_dir: str, load_date: _dt.date | None = None) -> DataFrame:
    raw = read_raw_layer(spark, data_dir)
    day, clock = _run_clock(raw, load_date)
    wh = _warehouse(spark, "marts")
    jobs.build_staging(wh, raw, RunContext("staging", load_date=day, clock=clock))
    return jobs.build_marts(wh, raw.aisles, raw.departments, RunContext("marts", load_date=day, clock=clock))


def build_kpis(spark: SparkSession, data_dir: str, load_date: _dt.date | None = None) -> DataFrame:
    raw = read_raw_layer(spark, data_dir)
    day, clock = _run_clock(raw, load_date)
    wh = _warehouse(spark, "kpis")
    jobs.build_staging(wh, raw, RunContext("staging", load_date=day, clock=clock))
    jobs.build_marts(wh, raw.aisles, raw.departments, RunContext("marts", load_date=day, clock=clock))
    return jobs.build_kpis(wh, RunContext("kpis", load_date=day, clock=clock))


def run_data_quality(spark: SparkSession, data_dir: str, load_date: _dt.date | None = None) -> DataFrame:
    """The quality job with the default minimums; a failed gate is recorded, and its rows returned."""
    raw = read_raw_layer(spark, data_dir)
    day, clock = _run_clock(raw, load_date)
    wh = _warehouse(spark, "quality")
    run = RunContext("data_quality", load_date=day, clock=clock)
    try:
        return jobs.run_data_quality(wh, quality.QualityInputs(raw.orders, raw.items, raw.products), run)
    except quality.QualityGateError:
        return wh.read_audit().where(F.col("run_id") == run.run_id).select(
            quality.check_position(F.col("check_name"), F.col("table_name")).alias("position"),
            *quality.RESULT_COLUMNS)


def audit_marts(spark: SparkSession, data_dir: str, load_date: _dt.date | None = None) -> DataFrame:
    """Build marts and KPIs and publish them if all checks pass; a failure is recorded, and the results returned."""
    raw = read_raw_layer(spark, data_dir)
    day, clock = _run_clock(raw, load_date)
    wh = _warehouse(spark, "checked-marts")
    run = RunContext("marts", load_date=day, clock=clock)
    try:
        return mart_audit.publish_checked_marts(wh, raw, run)
    except quality.QualityGateError:
        return mart_audit.mart_check_results(wh, run.run_id)


AUDIT_RUN_ID = "quality-audit-run"


def dq_audit_log(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = read_raw_layer(spark, data_dir)
    day, clock = _run_clock(raw)
    wh = _warehouse(spark, "audit")
    results = quality.quality_suite(quality.QualityInputs(raw.orders, raw.items, raw.products))
    wh.append_audit(quality.audit_rows(results, AUDIT_RUN_ID, clock()))
    return wh.read_audit()


# Equivalent SQL (DuckDB dialect) for the audit rows of one run, checked at 06:00 on the latest load date.
DQ_AUDIT_LOG_SQL = f"""
WITH s AS ({quality.DQ_SUITE_SQL})
SELECT '{AUDIT_RUN_ID}' AS run_id, check_name, table_name, status, metric_value, threshold, details,
       CAST((SELECT max(load_date) FROM basket_orders) AS TIMESTAMP) + INTERVAL 6 HOUR AS checked_at
FROM s
"""


def dq_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gate decision from the stored audit rows of one run (the caller raises on failure)."""
    raw = read_raw_layer(spark, data_dir)
    day, clock = _run_clock(raw)
    wh = _warehouse(spark, "gate")
    results = quality.quality_suite(quality.QualityInputs(raw.orders, raw.items, raw.products))
    wh.append_audit(quality.audit_rows(results, AUDIT_RUN_ID, clock()))
    return quality.gate_decision(wh.read_audit(), AUDIT_RUN_ID)


# Equivalent SQL (DuckDB dialect) for the gate decision of that run.
DQ_GATE_SQL = f"""
SELECT '{AUDIT_RUN_ID}' AS run_id, failed_checks = 0 AS passed, CAST(failed_checks AS BIGINT) AS failed_checks,
       summary AS message
FROM ({quality.DQ_FAILURE_SUMMARY_SQL})
"""


def gated_refresh(spark: SparkSession, data_dir: str, load_date: _dt.date | None = None) -> DataFrame:
    raw = read_raw_layer(spark, data_dir)
    day, clock = _run_clock(raw, load_date)
    return jobs.gated_refresh(_warehouse(spark, "refresh"), raw, clock=clock, load_date=day)


# Equivalent SQL (DuckDB dialect): the steps a gated refresh runs with the default minimums.
GATED_REFRESH_SQL = f"""
WITH f AS ({quality.DQ_FAILURE_SUMMARY_SQL}),
st AS ({jobs.BUILD_STAGING_SQL}), mt AS ({jobs.BUILD_MARTS_SQL})
SELECT 'data_quality' AS step, CASE WHEN failed_checks > 0 THEN 'FAILED' ELSE 'SUCCESS' END AS status,
       CAST(0 AS BIGINT) AS rows_loaded_staging, CAST(0 AS BIGINT) AS rows_loaded_marts,
       CASE WHEN failed_checks > 0 THEN summary END AS error_message FROM f
UNION ALL SELECT 'staging', 'SUCCESS', (SELECT max(total) FROM st), 0, NULL FROM f WHERE failed_checks = 0
UNION ALL SELECT 'marts', 'SUCCESS', 0, (SELECT max(total) FROM mt), NULL FROM f WHERE failed_checks = 0
UNION ALL SELECT 'kpis', 'SUCCESS', 0, 0, NULL FROM f WHERE failed_checks = 0
UNION ALL SELECT 'all', CASE WHEN failed_checks > 0 THEN 'FAILED' ELSE 'SUCCESS' END, 0, 0,
       CASE WHEN failed_checks > 0 THEN summary END FROM f
"""


def repair_raw_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the landed rows that pass every check, and return the others with the reason for each."""
    raw = read_raw_layer(spark, data_dir)
    day, clock = _run_clock(raw)
    return repair.repair_raw_layer(_warehouse(spark, "repair"), raw, RunContext("repair", load_date=day, clock=clock))


def sync_full_dumps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bring the stored tables up to the latest complete dumps and return every change of orders and lines on the way."""
    wh = _warehouse(spark, "dumps")
    dumps = {"raw.orders": dump_feed.Dump(read_table(spark, data_dir, "snapshot_orders"), ("order_id",)),
             "raw.order_products_prior": dump_feed.Dump(read_table(spark, data_dir, "snapshot_items"),
                                                        ("order_id", "product_id"))}
    dump_feed.sync_dumps(wh, dumps)
    orders, lines = (dump_feed.change_feed(wh, table).select(
        "load_date", F.lit(table).alias("table_name"), "order_id",
        (F.col("product_id") if "product_id" in dump.keys else F.lit(None).cast("bigint")).alias("product_id"), "change")
        for table, dump in dumps.items())
    return orders.unionByName(lines)


def backfill_kpi_history(spark: SparkSession, data_dir: str, first: _dt.date | None = None,
                         last: _dt.date | None = None) -> DataFrame:
    """Run the daily job on the full dumps of every date from first to last (default: all) and return the KPI history."""
    dumps = RawLayer(*(read_table(spark, data_dir, name) for name in (
        "snapshot_orders", "snapshot_items", "snapshot_products", "aisles", "departments")))
    days = [row.load_date for row in dumps.orders.select("load_date").distinct().orderBy("load_date").collect()]
    chosen = [day for day in days if (first or day) <= day <= (last or day)]
    wh = _warehouse(spark, "history")
    backfill.backfill(wh, dumps, chosen, minimums=(1, 1, 1))
    return backfill.read_history(wh, "kpi_orders_by_dow", models.KPI_ORDERS_BY_DOW_SCHEMA)


def rolling_product_kpi(spark: SparkSession, data_dir: str, load_date: _dt.date | None = None) -> DataFrame:
    """Add every landed day, or only load_date, to the stored seven-day product KPI and return it."""
    raw = read_raw_layer(spark, data_dir)
    days = [row.load_date for row in raw.items.select("load_date").distinct().orderBy("load_date").collect()]
    wh = _warehouse(spark, "rolling")
    rolling.add_days(wh, raw.orders, raw.items, raw.products, [load_date] if load_date else days)
    return rolling.read_kpi(wh)


def full_refresh_load(spark: SparkSession, data_dir: str, load_date: _dt.date | None = None) -> DataFrame:
    orders = read_table(spark, data_dir, "basket_orders")
    return jobs.full_refresh_load(_warehouse(spark, "full-refresh"), orders, load_date or _latest_load_date(orders))


def materialize_model(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = read_raw_layer(spark, data_dir)
    wh = _warehouse(spark, "materialize")
    return publish.materialize(wh.store, "fact_orders", models.fact_orders,
                               {"orders": models.stg_orders(raw.orders), "items": models.stg_order_items(raw.items)})


def clustered_write(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = read_raw_layer(spark, data_dir)
    wh = _warehouse(spark, "clustered")
    fact_items = models.fact_order_items(models.stg_orders(raw.orders), models.stg_order_items(raw.items))
    wh.store.write("fact_order_items", fact_items, jobs.ORDER_BUCKETS)
    return wh.store.read("fact_order_items")


STAGING_RUN_ID = "staging-run"
MASTER_RUN_ID = "master-run"


def record_run_events(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = read_raw_layer(spark, data_dir)
    day, clock = _run_clock(raw)
    wh = _warehouse(spark, "events")
    run = RunContext("staging", load_date=day, parent_run_id=MASTER_RUN_ID, run_id=STAGING_RUN_ID, clock=clock)
    jobs.build_staging(wh, raw, run)
    return wh.events.events_of(run.run_id)


# Equivalent SQL (DuckDB dialect): the two events of the staging run, started at 06:00 on the
# latest load date with a clock that advances 1.5 s per reading.
RECORD_RUN_EVENTS_SQL = f"""
WITH d AS (SELECT max(load_date) AS day FROM basket_orders),
t AS (SELECT CAST((SELECT count(*) FROM basket_orders) + (SELECT count(*) FROM products)
                  + (SELECT count(*) FROM order_products_prior) AS BIGINT) AS total)
SELECT '{STAGING_RUN_ID}' AS run_id, 1 AS event_seq, 'start' AS event_type,
       CAST(day AS TIMESTAMP) + INTERVAL 6 HOUR AS event_at, 'staging' AS step,
       '{MASTER_RUN_ID}' AS parent_run_id, 'RUNNING' AS status, 0 AS lookback_days,
       CAST(0 AS BIGINT) AS rows_extracted, CAST(0 AS BIGINT) AS rows_loaded_raw,
       CAST(0 AS BIGINT) AS rows_loaded_staging, CAST(0 AS BIGINT) AS rows_loaded_marts,
       CAST(NULL AS DOUBLE) AS elapsed_seconds, CAST(NULL AS VARCHAR) AS error_message, day AS load_date
FROM d
UNION ALL
SELECT '{STAGING_RUN_ID}', 2, 'finish', CAST(day AS TIMESTAMP) + INTERVAL 6 HOUR + INTERVAL 1500 MILLISECOND,
       'staging', '{MASTER_RUN_ID}', 'SUCCESS', 0, 0, 0, total, 0, 1.5, NULL, day
FROM d, t
"""


def ensure_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the orders snapshot, then make sure all five raw tables exist; report each."""
    orders = read_table(spark, data_dir, "basket_orders")
    wh = _warehouse(spark, "ensure")
    jobs.full_refresh_load(wh, orders, _latest_load_date(orders))
    return jobs.ensure_raw_tables(wh)


# --- landed CSV files -----------------------------------------------------------------------------

def latest_landed_date(lines: DataFrame, tables: list[str]) -> _dt.date:
    """The latest load date for which a file of any given table has landed."""
    return loads.landed_tables(lines).where(F.col("table_name").isin(tables)).agg(F.max("load_date")).first()[0]


def csv_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store all landed records, good ones in typed tables, and return the stored rejected ones."""
    store = _warehouse(spark, "quarantine").store
    loads.store_records(store, read_table(spark, data_dir, "landed_lines"))
    return store.read("quarantine")


def scan_csv_strict(spark: SparkSession, data_dir: str, load_date: _dt.date | None = None) -> DataFrame:
    checkpoint_root(spark)
    lines = read_table(spark, data_dir, "landed_lines")
    day = load_date or latest_landed_date(lines, ["order_products_prior"])
    try:
        return loads.scan_strict(lines, "order_products_prior", day)
    except loads.LoadError:
        return spark.createDataFrame([], RAW_TABLES["order_products_prior"].schema)


def _load(spark: SparkSession, data_dir: str, tables: list[str], step: str,
          load_date: _dt.date | None) -> tuple[jobs.Warehouse, list | None]:
    """Load one date of some tables, by default the latest landed one.

    The raw tables are created empty first, so a rejected load leaves a
    readable previous version; the failure is recorded in the run ledger.
    """
    checkpoint_root(spark)
    lines = read_table(spark, data_dir, "landed_lines")
    day = load_date or latest_landed_date(lines, tables)
    wh = _warehouse(spark, step)
    jobs.ensure_raw_tables(wh)
    try:
        staged = jobs.load_step(wh, lines, tables, day, RunContext(step, load_date=day))
    except loads.LoadError:
        staged = None
    return wh, staged


def load_orders(spark: SparkSession, data_dir: str, load_date: _dt.date | None = None) -> DataFrame:
    """Raw orders after loading the chosen orders snapshot (the previous table if rejected)."""
    wh, _ = _load(spark, data_dir, ["orders"], "load_orders", load_date)
    return wh.store.read("raw.orders")


def load_order_items(spark: SparkSession, data_dir: str, load_date: _dt.date | None = None) -> DataFrame:
    """Raw basket lines after loading the chosen snapshot (the previous table if rejected)."""
    wh, _ = _load(spark, data_dir, ["order_products_prior"], "load_prior", load_date)
    return wh.store.read("raw.order_products_prior")


def load_dimensions(spark: SparkSession, data_dir: str, load_date: _dt.date | None = None) -> DataFrame:
    """Loaded row counts of aisles, departments and products, and their total; no rows if rejected."""
    _, staged = _load(spark, data_dir, jobs.DIMENSION_TABLES, "load_dims", load_date)
    counts = {s.name.removeprefix("raw."): s.rows for s in staged or []}
    if not counts:
        return spark.createDataFrame([], jobs.COUNT_SCHEMA)
    return jobs.counts_frame(spark, counts)


def land_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = read_table(spark, data_dir, "landed_lines")
    return landing.land_snapshot(spark, lines, fresh_folder(spark, "landing"))


def landing_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = read_table(spark, data_dir, "landed_lines")
    root = fresh_folder(spark, "landing")
    landing.land_snapshot(spark, lines, root)
    return landing.landing_manifest(spark, root)


def replay_snapshot(spark: SparkSession, data_dir: str, load_date: _dt.date | None = None) -> DataFrame:
    """Land every file, then rebuild all models from one date, by default the latest landed one."""
    checkpoint_root(spark)
    landed = read_table(spark, data_dir, "landed_lines")
    root = fresh_folder(spark, "landing")
    landing.land_snapshot(spark, landed, root)
    day = load_date or latest_landed_date(landed, list(RAW_TABLES))
    lines = None
    for table in RAW_TABLES:
        part = landing.read_landing_zone(spark, root, table, day)
        lines = part if lines is None else lines.unionByName(part)
    clock = _fixed_clock(_dt.datetime.combine(day, _dt.time(6, 0)))
    return jobs.replay_snapshot(_warehouse(spark, "replay"), lines, day, clock=clock)


# --- basket mining --------------------------------------------------------------------------------

def product_pair_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    return mining.product_pair_cooccurrence(_marts(spark, data_dir)[2], min_baskets=100)


def frequent_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    return mining.frequent_itemsets(_marts(spark, data_dir)[2], min_support=0.01)


def association_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    return mining.association_rules(_marts(spark, data_dir)[2], min_support=0.01, min_confidence=0.3)


# --- streaming ------------------------------------------------------------------------------------

def streaming_run_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    root = fresh_folder(spark, "stream-ledger")
    events = parquet_stream(spark, f"{data_dir.rstrip('/')}/run_events.parquet", ledger.EVENT_SCHEMA)
    return stream_jobs.streaming_run_ledger(events, publish.TableStore(spark, f"{root}/tables"), f"{root}/checkpoint")


def streaming_quality_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    root = fresh_folder(spark, "stream-quality")
    items = parquet_stream(spark, f"{data_dir.rstrip('/')}/order_products_prior.parquet",
                           stream_jobs.ITEMS_STREAM_SCHEMA)
    return stream_jobs.streaming_quality_metrics(items, publish.TableStore(spark, f"{root}/tables"),
                                                 f"{root}/checkpoint")


def streaming_kpi_orders_by_dow(spark: SparkSession, data_dir: str) -> DataFrame:
    root = fresh_folder(spark, "stream-kpi")
    orders = parquet_stream(spark, f"{data_dir.rstrip('/')}/basket_orders.parquet", stream_jobs.ORDERS_STREAM_SCHEMA)
    items = parquet_stream(spark, f"{data_dir.rstrip('/')}/order_products_prior.parquet",
                           stream_jobs.ITEMS_STREAM_SCHEMA)
    return stream_jobs.streaming_kpi_orders_by_dow(orders, items, publish.TableStore(spark, f"{root}/tables"),
                                                   f"{root}/checkpoint")


def stream_ingest_landed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land every file, then ingest the order files as a stream of new files, one per micro-batch."""
    root = fresh_folder(spark, "stream-ingest")
    landing.land_snapshot(spark, read_table(spark, data_dir, "landed_lines"), f"{root}/landing")
    query = stream_jobs.start_landed_file_ingest(spark, f"{root}/landing", f"{root}/ingested", f"{root}/checkpoint")
    run_to_end(query)
    return stream_jobs.ingested_rows(spark, f"{root}/ingested")


# --- learning from basket history -------------------------------------------------------------------

def reorder_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    _, fact, fact_items, _ = _marts(spark, data_dir)
    return learning.reorder_prediction(fact, fact_items)


def next_basket_recommendation(spark: SparkSession, data_dir: str) -> DataFrame:
    _, fact, fact_items, _ = _marts(spark, data_dir)
    return learning.next_basket_recommendation(fact, fact_items, k=10)


def evaluate_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    return learning.evaluate_recommendations(_warehouse(spark, "evaluation").store, *_current(spark, data_dir))


def shopper_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    _, fact, fact_items, dim = _marts(spark, data_dir)
    return learning.shopper_segments(fact, models.join_items_products(fact_items, dim), k=5)


def product_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    return learning.product_embeddings(_marts(spark, data_dir)[2])


# --- single expressions over the landed tables ------------------------------------------------------

def cast_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    return columns.typed_orders(read_table(spark, data_dir, "basket_orders"))


def indicator(spark: SparkSession, data_dir: str) -> DataFrame:
    return columns.reorder_indicator(read_table(spark, data_dir, "order_products_prior"))


def safe_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    return columns.order_reorder_share(read_table(spark, data_dir, "order_products_prior"))


def any_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    return columns.order_has_reorder(read_table(spark, data_dir, "order_products_prior"))


def metric_or_zero(spark: SparkSession, data_dir: str) -> DataFrame:
    return columns.reordered_per_load_date(read_table(spark, data_dir, "order_products_prior"))
