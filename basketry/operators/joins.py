"""Joins that the checks need beyond the model joins."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def orphan_rows(child: DataFrame, parent: DataFrame, key: str) -> DataFrame:
    """Child rows whose key matches no parent row, NULL keys included (anti join).

    NULL keys can never match, so they bypass the join instead of all hashing
    into one shuffle partition; the rest is a left-anti join against the
    parent's distinct keys, so repeated parent keys never duplicate a row.
    """
    parent_keys = parent.select(key).where(F.col(key).isNotNull()).distinct()
    with_null = child.where(F.col(key).isNull())
    matched_free = child.where(F.col(key).isNotNull()).join(parent_keys, key, "left_anti")
    return with_null.unionByName(matched_free)


def orphan_count(child: DataFrame, parent: DataFrame, key: str, by: Sequence[str] = ()) -> DataFrame:
    """One row, or one for each value of `by` with any, ``orphans``: the number of child rows without a parent.

    The child is first reduced to (key, rows) with a map-side combine, so a
    hot key costs one row per task rather than all of its rows in one shuffle
    partition; only distinct keys meet the parent.
    """
    per_key = child.groupBy(*by, key).agg(F.count(F.lit(1)).alias("rows"))
    parent_keys = parent.select(*by, key).where(F.col(key).isNotNull()).distinct()
    missing = per_key.join(parent_keys, [*by, key], "left_anti")
    return missing.groupBy(*by).agg(F.coalesce(F.sum("rows"), F.lit(0)).cast("bigint").alias("orphans"))


# Equivalent SQL (DuckDB dialect): basket lines without an order.
LINES_WITHOUT_ORDER_SQL = """
SELECT * FROM order_products_prior i
WHERE i.order_id IS NULL OR NOT EXISTS (SELECT 1 FROM basket_orders o WHERE o.order_id = i.order_id)
"""
