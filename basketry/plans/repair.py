"""Repair of a raw layer that failed its quality gate.

Every row is either kept or set aside with the first reason that applies, so nothing is lost and the refresh can go
on with the kept rows.  Which lines are kept depends on which orders are.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketry.operators.filters import any_null_condition, outside_domain_condition
from basketry.operators.spreading import needs_spreading, spread, task_count
from basketry.plans import quality
from basketry.plans.jobs import Warehouse, run_data_quality, run_step
from basketry.plans.ledger import RunContext
from basketry.sources.snapshots import ITEM_COLUMNS, ORDER_COLUMNS
from basketry.sources.tables import RawLayer

REPAIRED = {quality.ORDERS: "repaired.orders", quality.ITEMS: "repaired.order_products_prior",
            quality.PRODUCTS: "repaired.products"}
SET_ASIDE = "repaired.set_aside"


def judge_rows(rows: DataFrame, reason: Column | None, key: Sequence[str], columns: Sequence[str],
               tasks: int = 1) -> DataFrame:
    """Distinct rows with the number of copies to keep (`kept`, 0 or 1) and to set aside (`spare`), and the reason.

    Of the rows without a reason, each key keeps the one with the latest load date, or else the greatest; with all
    columns as the key, every distinct row stays once.  Copies are counted before rows of a key are compared, and rows with
    a reason are compared with none, so NULL keys may hold any share of the table.  ``tasks`` is how many
    tasks the rows need.
    """
    rows = rows.withColumn("reason", reason)
    if len(key) == len(columns):
        counted = rows.groupBy(*columns, "reason").agg(F.count(F.lit(1)).alias("copies"))
        best = F.col("reason").isNull()
    else:
        # Dealt by the key, rows are counted and compared in one task.  Those with a reason are apart, as one key may have many.
        groups = [*key, "apart"]
        rows = rows.withColumn("apart", F.when(F.col("reason").isNotNull(), F.xxhash64(*columns)))
        rows = spread(rows.repartition(*groups), tasks, *groups)
        version = F.struct(*[F.col(c) for c in ("load_date", *columns) if c not in key or c == "load_date"])
        counted = rows.groupBy(*columns, "reason", "apart").agg(F.count(F.lit(1)).alias("copies")).withColumn(
            "place", F.row_number().over(Window.partitionBy(*groups).orderBy(version.desc())))
        best = F.col("reason").isNull() & (F.col("place") == 1)
    kept = best.cast("int")
    return counted.select(*columns, kept.alias("kept"), (F.col("copies") - kept).alias("spare"),
                          F.coalesce("reason", F.lit("superseded")).alias("reason"))


def mark_known(lines: DataFrame, orders: DataFrame, tasks: int) -> DataFrame:
    """The lines with `known`, true where their order is among the orders, each of which is there once.

    ``tasks`` is how many tasks the lines need.  Where they are many, a task looks its lines up in its orders: these are few
    beside the lines, all of which a sort would hold.
    """
    known = orders.select("order_id", F.lit(True).alias("known"))
    if needs_spreading(lines.sparkSession, tasks):
        known = known.hint("shuffle_hash")
    return lines.join(known, "order_id", "left")


def _set_aside(table: str, judged: DataFrame) -> DataFrame:
    def landed(name, kind):
        return (F.col(name) if name in judged.columns else F.lit(None)).cast(kind).alias(name)

    rows = judged.where("spare > 0").withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("spare"))))
    return rows.select(F.lit(table).alias("table_name"), landed("order_id", "bigint"), landed("product_id", "bigint"),
                       landed("load_date", "date"), "reason")


def repair_raw_layer(wh: Warehouse, raw: RawLayer, run: RunContext, minimums: Sequence[int] = (0, 0, 0)) -> DataFrame:
    """Store the rows of orders, lines and products that pass every check, and return the rows set aside.

    Orders and lines need load_date.  Reasons are null_key, bad_flag, unknown_order and superseded.  All four tables are
    published together; the raw tables stay as they are.  The ten checks then run on the repaired tables.
    """
    def body():
        spark = wh.spark
        orders = judge_rows(raw.orders, F.when(any_null_condition(["order_id", "user_id"]), "null_key"), ["order_id"],
                            ORDER_COLUMNS, task_count(raw.orders))
        orders = spark.read.parquet(wh.store.stage("judged.orders", orders).path)
        tasks = task_count(raw.items)
        wrong = F.when(any_null_condition(["order_id", "product_id"]), "null_key").when(
            outside_domain_condition("reordered", [0, 1]), "bad_flag").when(F.col("known").isNull(), "unknown_order")
        lines = judge_rows(mark_known(raw.items.select(*ITEM_COLUMNS), orders.where("kept = 1"), tasks), wrong,
                           ["order_id", "product_id"], [*ITEM_COLUMNS, "known"], tasks).drop("known")
        columns = raw.products.columns
        products = judge_rows(raw.products, F.when(any_null_condition(["product_id", "aisle_id", "department_id"]),
                                                   "null_key"), columns, columns)
        judged = {quality.ORDERS: orders,
                  quality.ITEMS: spark.read.parquet(wh.store.stage("judged.order_products_prior", lines).path),
                  quality.PRODUCTS: products}
        staged = [wh.store.stage(REPAIRED[name], rows.where("kept = 1").drop("kept", "spare", "reason"))
                  for name, rows in judged.items()]
        aside = None
        for name, rows in judged.items():
            part = _set_aside(name, rows)
            aside = part if aside is None else aside.unionByName(part)
        total = sum(s.rows for s in staged)
        staged.append(wh.store.stage(SET_ASIDE, aside))
        wh.store.publish(staged, run.run_id)
        return None, {"rows_extracted": total + staged[-1].rows, "rows_loaded_raw": total}

    run_step(wh, run, body)
    repaired = repaired_layer(wh, raw)
    checks = RunContext("data_quality", load_date=run.load_date, parent_run_id=run.run_id, clock=run.clock)
    inputs = quality.QualityInputs(repaired.orders, repaired.items, repaired.products, task_count(repaired.items))
    run_data_quality(wh, inputs, checks, minimums)
    return wh.store.read(SET_ASIDE)


def repaired_layer(wh: Warehouse, raw: RawLayer) -> RawLayer:
    """The repaired tables, with aisles and departments of the raw layer."""
    return RawLayer(*(wh.store.read(REPAIRED[name]) for name in (quality.ORDERS, quality.ITEMS, quality.PRODUCTS)),
                    raw.aisles, raw.departments)
