"""The daily job for many run dates at once, on full dumps that each hold a whole raw layer.

All dates are checked in one plan and those that pass are built in one plan, with the load date as part of every key,
so each dump table is scanned once however many dates there are.  Each date is published as a part of its own: a date
that fails leaves what is stored for it, and dates can be run again in any order.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.plans import models, quality
from basketry.plans.jobs import Warehouse
from basketry.plans.ledger import RunContext, finish_event, utc_now
from basketry.plans.publish import StagedTable
from basketry.sources.tables import RawLayer

BY = ("load_date",)


def _part(table: str, day: dt.date | str) -> str:
    return f"history/{table}/{day}"


def read_history(wh: Warehouse, table: str, schema: str, first: dt.date = dt.date.min, last: dt.date = dt.date.max) -> DataFrame:
    """The stored dates of a model from first to last, load_date first; schema is used while none is stored."""
    chosen = {_part(table, day): folders for name, folders in wh.store.published().items()
              if name.startswith(_part(table, "")) and first <= dt.date.fromisoformat(day := name.rpartition("/")[2]) <= last}
    paths = [path for folders in chosen.values() for path in folders]
    return wh.spark.read.parquet(*paths) if paths else wh.spark.createDataFrame([], f"load_date date, {schema}")


def gate_dates(wh: Warehouse, raw: RawLayer, gates: Sequence[RunContext], minimums: Sequence[int]) -> dict[str, str | None]:
    """Check every date, append ten audit rows for each, and return by run id what failed, None for a pass."""
    metrics = quality.check_metrics(quality.QualityInputs(raw.orders, raw.items, raw.products), by=BY)
    # A date without rows in a table has no metrics there; they count as 0.
    wanted = wh.spark.createDataFrame(
        [(gate.load_date, gate.run_id, gate.clock(), position) for gate in gates for position in range(1, 11)],
        "load_date date, run_id string, checked_at timestamp_ntz, position int")
    found = wanted.join(metrics, [*BY, "position"], "left").fillna(0, "metric_value")
    wh.append_audit(quality.check_results(found, minimums))
    decisions = quality.gate_decisions(wh.read_audit(), [gate.run_id for gate in gates]).collect()
    return {row.run_id: None if row.passed else row.message for row in decisions}


def stage_dates(wh: Warehouse, table: str, model: DataFrame, days: Sequence[dt.date]) -> tuple[DataFrame, list[StagedTable]]:
    """Write all dates of a model at once; the written rows, and a part for each date."""
    whole = wh.store.stage(f"history/{table}", model.withColumn("day", F.col("load_date")).hint("rebalance", "day"),
                           partition_by=["day"])
    written = wh.spark.read.parquet(whole.path).drop("day")
    rows = dict(written.groupBy("load_date").count().collect())
    parts = [StagedTable(_part(table, day), f"{whole.path}/day={day}", rows[day]) if day in rows else
             replace(wh.store.stage(f"history/{table}", model.limit(0)), name=_part(table, day)) for day in days]
    return written, parts


def backfill(wh: Warehouse, raw: RawLayer, days: Sequence[dt.date], minimums: Sequence[int] = quality.DEFAULT_MINIMUMS,
             clock: Callable[[], dt.datetime] = utc_now) -> None:
    """Gate, staging, marts and KPIs for each date; orders, items and products of raw carry load_date.

    The raw layer of a date is exactly its rows, with all aisles and departments.  Every date gets a master run and
    its step runs.  All eight models of the passing dates are published together.
    """
    if not days:
        return
    masters = {day: RunContext("all", load_date=day, clock=clock) for day in days}

    def runs(step: str, chosen: Sequence[dt.date]) -> list[RunContext]:
        started = [RunContext(step, load_date=day, parent_run_id=masters[day].run_id, clock=clock) for day in chosen]
        wh.events.start(*started)
        return started

    wh.events.start(*masters.values())
    chosen = [df.where(F.col("load_date").isin(list(days))) for df in (raw.orders, raw.items, raw.products)]
    step_runs, passing = runs("data_quality", days), list(days)
    try:
        failures = gate_dates(wh, RawLayer(*chosen, raw.aisles, raw.departments), step_runs, minimums)
        passing = [run.load_date for run in step_runs if failures[run.run_id] is None]
        ended = [finish_event(run, "FAILED" if failures[run.run_id] is not None else "SUCCESS", error=failures[run.run_id])
                 for run in step_runs]
        ended += [finish_event(masters[run.load_date], "FAILED", error=failures[run.run_id])
                  for run in step_runs if failures[run.run_id] is not None]
        wh.events.append(ended)
        if not passing:
            return
        orders, items, products = (df.where(F.col("load_date").isin(passing)) for df in chosen)
        stored: dict[str, DataFrame] = {}
        parts: list[StagedTable] = []
        layers = {
            "staging": {"stg_orders": lambda: models.stg_orders(orders, BY),
                        "stg_products": lambda: models.stg_products(products, BY),
                        "stg_order_items": lambda: models.stg_order_items(items, BY)},
            "marts": {"fact_orders": lambda: models.fact_orders(stored["stg_orders"], stored["stg_order_items"], BY),
                      "fact_order_items": lambda: models.fact_order_items(
                          stored["stg_orders"], stored["stg_order_items"], BY),
                      "dim_products": lambda: models.dim_products(
                          stored["stg_products"], raw.aisles, raw.departments, BY)},
            "kpis": {"kpi_orders_by_dow": lambda: models.kpi_orders_by_dow(stored["fact_orders"], BY),
                     "kpi_products_reorder": lambda: models.kpi_products_reorder(
                         stored["fact_order_items"], stored["dim_products"], BY)}}
        for step, tables in layers.items():
            step_runs = runs(step, passing)
            total = dict.fromkeys(passing, 0)
            for table, model in tables.items():
                stored[table], dated = stage_dates(wh, table, model(), passing)
                parts += dated
                for day, part in zip(passing, dated):
                    total[day] += part.rows
            if step == "kpis":
                wh.store.publish(parts)
            wh.events.append([finish_event(run, "SUCCESS", {f"rows_loaded_{step}": total[run.load_date]} if step != "kpis"
                                           else {}) for run in step_runs])
        wh.events.append([finish_event(masters[day], "SUCCESS") for day in passing])
    except Exception as error:
        wh.events.append([finish_event(run, "FAILED", error=str(error))
                          for run in [*step_runs, *(masters[day] for day in passing)]])
        raise
