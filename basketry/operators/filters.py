"""Row filters used by the checks; both are pushed down to the Parquet scan."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def any_null_condition(columns: Sequence[str]) -> Column:
    """True when at least one of the columns is NULL."""
    return reduce(or_, [F.col(c).isNull() for c in columns])


def any_null(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Rows where any listed column is NULL; all columns unchanged, repeats kept."""
    return df.where(any_null_condition(columns))


def outside_domain_condition(column: str, allowed: Iterable) -> Column:
    """True when the column is not NULL and its value is not in the allowed set."""
    c = F.col(column)
    return c.isNotNull() & ~c.isin(list(allowed))


def outside_domain(df: DataFrame, column: str, allowed: Iterable) -> DataFrame:
    """Rows whose non-NULL value lies outside the allowed set; NULLs are valid."""
    return df.where(outside_domain_condition(column, allowed))


# Equivalent SQL (DuckDB dialect) for the default uses of the filters.
PRODUCTS_WITH_NULL_IDS_SQL = """
SELECT * FROM products WHERE product_id IS NULL OR aisle_id IS NULL OR department_id IS NULL
"""

LINES_WITH_BAD_FLAGS_SQL = """
SELECT * FROM order_products_prior WHERE reordered IS NOT NULL AND reordered NOT IN (0, 1)
"""
