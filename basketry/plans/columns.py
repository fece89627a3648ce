"""Column-level views over the landed tables built from the shared expressions.

Each applies one building block of the models on its own, for inspection and
for downstream users who need the same definitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.functions import any_flag, cast_columns, indicator, metric_or_zero, safe_ratio
from basketry.operators.filters import outside_domain_condition
from basketry.sources.tables import RAW_TABLES


def typed_orders(orders: DataFrame) -> DataFrame:
    """Landed orders cast to the declared types, names and values kept, load_date included."""
    return cast_columns(orders, RAW_TABLES["orders"].with_load_date())


def reorder_indicator(items: DataFrame) -> DataFrame:
    """Each basket line with a 0/1 reorder indicator: 1 only for reordered = 1 (NULL and odd flags give 0)."""
    return items.select("order_id", "product_id", "reordered",
                        indicator(F.col("reordered") == 1).alias("reordered_indicator"))


def _per_order(items: DataFrame) -> DataFrame:
    return (items.where(F.col("order_id").isNotNull()).groupBy("order_id")
            .agg(F.count("product_id").alias("lines"), F.count_if(F.col("reordered") == 1).alias("reordered_lines")))


def order_reorder_share(items: DataFrame) -> DataFrame:
    """Per order id of the lines: lines, reordered lines and their ratio, 0 when there are no lines."""
    per_order = _per_order(items)
    return per_order.select("order_id", "lines", "reordered_lines",
                            safe_ratio(F.col("reordered_lines"), F.col("lines")).alias("reorder_share"))


def order_has_reorder(items: DataFrame) -> DataFrame:
    """Per order id of the lines: whether any line is a reorder (never NULL)."""
    return _per_order(items).select("order_id", any_flag(F.col("reordered_lines")).alias("has_any_reorder"))


def reordered_per_load_date(items: DataFrame) -> DataFrame:
    """Per load date: the sum of valid (0/1) reorder flags, 0 when a date has none."""
    valid = F.when(~outside_domain_condition("reordered", [0, 1]), F.col("reordered"))
    return items.groupBy("load_date").agg(metric_or_zero(F.sum(valid)).cast("bigint").alias("reordered_lines"))


TYPED_ORDERS_SQL = """
SELECT order_id, user_id, eval_set, order_number, order_dow, order_hour_of_day, days_since_prior_order, load_date
FROM basket_orders
"""

REORDER_INDICATOR_SQL = """
SELECT order_id, product_id, reordered, CASE WHEN reordered = 1 THEN 1 ELSE 0 END AS reordered_indicator
FROM order_products_prior
"""

ORDER_REORDER_SHARE_SQL = """
SELECT order_id, CAST(COUNT(product_id) AS BIGINT) AS lines,
       CAST(COUNT(*) FILTER (WHERE reordered = 1) AS BIGINT) AS reordered_lines,
       CASE WHEN COUNT(product_id) = 0 THEN 0.0
            ELSE CAST(COUNT(*) FILTER (WHERE reordered = 1) AS DOUBLE) / COUNT(product_id) END AS reorder_share
FROM order_products_prior WHERE order_id IS NOT NULL GROUP BY order_id
"""

ORDER_HAS_REORDER_SQL = """
SELECT order_id, COUNT(*) FILTER (WHERE reordered = 1) > 0 AS has_any_reorder
FROM order_products_prior WHERE order_id IS NOT NULL GROUP BY order_id
"""

REORDERED_PER_LOAD_DATE_SQL = """
SELECT load_date, CAST(COALESCE(SUM(reordered) FILTER (WHERE reordered IN (0, 1)), 0) AS BIGINT) AS reordered_lines
FROM order_products_prior GROUP BY load_date
"""
