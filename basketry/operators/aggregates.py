"""Counting operators: table row counts and repeated key groups."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def row_counts(tables: Mapping[str, DataFrame], label: str = "table_name") -> DataFrame:
    """One row per named table with its row count (0 when empty)."""
    parts = [df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias(label), "rows")
             for name, df in tables.items()]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def duplicate_key_groups(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Key values held by more than one row, with their row counts; NULL is a value."""
    return (df.groupBy(*keys).agg(F.count(F.lit(1)).alias("rows"))
            .where(F.col("rows") > 1))


def duplicate_group_count(df: DataFrame, keys: Sequence[str], skip_null_keys: bool = False,
                          by: Sequence[str] = ()) -> DataFrame:
    """One row, or one for each value of `by` with any, ``groups``: how many key values occur in more than one row."""
    if skip_null_keys:
        df = df.where(" AND ".join(f"`{k}` IS NOT NULL" for k in keys))
    return duplicate_key_groups(df, [*by, *keys]).groupBy(*by).agg(F.count(F.lit(1)).alias("groups"))


# Equivalent SQL (DuckDB dialect): repeated (order_id, product_id) keys of the basket lines.
REPEATED_LINE_KEYS_SQL = """
SELECT order_id, product_id, CAST(COUNT(*) AS BIGINT) AS rows
FROM order_products_prior GROUP BY order_id, product_id HAVING COUNT(*) > 1
"""
