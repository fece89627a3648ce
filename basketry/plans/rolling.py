"""The product reorder KPI over the last days, with exact order counts, kept up to date as each day lands.

Each landed day is stored once as its distinct (product, order) pairs; later runs read these and not the lines.  An
order counts from the day on which its line landed until the window has passed or the pair lands again.  So each pair
adds one at a day and takes one away at a later one, and running sums over these changes give every day's counts.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketry.functions import safe_ratio
from basketry.operators.spreading import spread, task_count
from basketry.plans.backfill import read_history, stage_dates
from basketry.plans.jobs import Warehouse

PAIRS, KPI = "rolling_pairs", "rolling_product_kpi"
PAIRS_SCHEMA = "product_id bigint, order_id bigint, reordered boolean"
KPI_SCHEMA = "product_id bigint, orders_with_product bigint, orders_reordered bigint, product_reorder_rate double"


def _changes(pairs: DataFrame, window_days: int, name: str) -> DataFrame:
    """(product_id, day, name): by how much the product's order count changes on a day."""
    again = F.lead("load_date").over(Window.partitionBy("product_id", "order_id").orderBy("load_date"))
    ends = F.least(F.date_add("load_date", window_days), again)
    return pairs.withColumn("end", ends).select("product_id", F.explode(F.array(
        F.struct(F.col("load_date").alias("day"), F.lit(1).alias(name)),
        F.struct(F.col("end").alias("day"), F.lit(-1).alias(name)))).alias("change")).select("product_id", "change.*").groupBy(
        "product_id", "day").agg(F.sum(name).alias(name))


def window_counts(pairs: DataFrame, days: Sequence[dt.date], window_days: int) -> DataFrame:
    """The KPI of each of the days; pairs are distinct per load_date and reach back window_days - 1 days."""
    changes = _changes(pairs, window_days, "orders").join(
        _changes(pairs.where("reordered"), window_days, "reorders"), ["product_id", "day"], "full").fillna(0)
    by_day = Window.partitionBy("product_id").orderBy("day")
    counts = changes.select("product_id", "day", F.sum("orders").over(by_day).alias("orders_with_product"),
                            F.sum("reorders").over(by_day).alias("orders_reordered"), F.lead("day").over(by_day).alias("next"))
    counts = counts.where("orders_with_product > 0").withColumn(
        "load_date", F.explode(F.sequence("day", F.date_sub("next", 1))))
    return counts.where(F.col("load_date").isin(list(days))).select(
        "load_date", "product_id", "orders_with_product", "orders_reordered",
        safe_ratio(F.col("orders_reordered"), F.col("orders_with_product")).alias("product_reorder_rate"))


def add_days(wh: Warehouse, orders: DataFrame, lines: DataFrame, products: DataFrame, days: Sequence[dt.date],
             window_days: int = 7) -> None:
    """Store the lines of newly landed days and bring the KPI of every day up to date whose window holds them.

    Only lines of known orders and products count.  A day may be added again, and days may come in any order.
    """
    if not days:
        return
    landed = lines.where(F.col("load_date").isin(list(days)))
    landed = spread(landed, task_count(landed), "order_id")
    for parent, key in ((orders, "order_id"), (products, "product_id")):
        landed = landed.join(parent.select(key).distinct(), key, "left_semi")
    pairs = landed.groupBy("load_date", "product_id", "order_id").agg(
        F.coalesce(F.bool_or(F.col("reordered") == 1), F.lit(False)).alias("reordered"))
    wh.store.publish(stage_dates(wh, PAIRS, pairs, days)[1])
    reach = dt.timedelta(days=window_days - 1)
    stored = sorted(dt.date.fromisoformat(name.rpartition("/")[2]) for name in wh.store.published()
                    if name.startswith(f"history/{PAIRS}/"))
    touched = [day for day in stored if any(new <= day <= new + reach for new in days)]
    pairs = read_history(wh, PAIRS, PAIRS_SCHEMA, touched[0] - reach, touched[-1])
    pairs = spread(pairs, task_count(pairs), "product_id", "order_id")
    wh.store.publish(stage_dates(wh, KPI, window_counts(pairs, touched, window_days), touched)[1])


def read_kpi(wh: Warehouse) -> DataFrame:
    """The stored KPI of all days."""
    return read_history(wh, KPI, KPI_SCHEMA)
