"""Row counts of the raw tables and row totals per layer (raw, staging, marts)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.operators.aggregates import row_counts
from basketry.operators.spreading import spread, task_count
from basketry.plans import models
from basketry.sources.tables import RawLayer


def raw_row_counts(raw: RawLayer) -> DataFrame:
    """One row per raw table: table_name, rows."""
    return row_counts({"basket_orders" if name == "orders" else name: df for name, df in raw.as_dict().items()})


def layer_row_totals(raw: RawLayer) -> DataFrame:
    """Rows per layer: raw (five tables), staging (three staged tables), marts (three marts).

    KPI tables belong to no layer total.  Staging is a cast of raw, so its
    counts come from the same scans; the order fact's row count is its number
    of order groups, which needs no join.
    """
    orders = models.stg_orders(raw.orders)
    items = models.stg_order_items(raw.items)
    products = models.stg_products(raw.products)
    fact_rows = spread(orders.select(*models.ORDER_GRAIN), task_count(orders), *models.ORDER_GRAIN).distinct()
    counted = {
        "raw": [raw.orders, raw.items, raw.products, raw.aisles, raw.departments],
        "staging": [orders, products, items],
        "marts": [fact_rows, models.fact_order_items(orders, items),
                  models.dim_products(products, raw.aisles, raw.departments)],
    }
    parts = []
    for layer, frames in counted.items():
        for df in frames:
            parts.append(df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(layer).alias("layer"), "rows"))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out.groupBy("layer").agg(F.sum("rows").cast("bigint").alias("rows"))


ROW_COUNT_SQL = """
SELECT 'basket_orders' AS table_name, CAST(COUNT(*) AS BIGINT) AS rows FROM basket_orders
UNION ALL SELECT 'order_products_prior', CAST(COUNT(*) AS BIGINT) FROM order_products_prior
UNION ALL SELECT 'products', CAST(COUNT(*) AS BIGINT) FROM products
UNION ALL SELECT 'aisles', CAST(COUNT(*) AS BIGINT) FROM aisles
UNION ALL SELECT 'departments', CAST(COUNT(*) AS BIGINT) FROM departments
"""

LAYER_ROW_TOTALS_SQL = f"""
SELECT 'raw' AS layer, CAST((SELECT COUNT(*) FROM basket_orders) + (SELECT COUNT(*) FROM order_products_prior)
       + (SELECT COUNT(*) FROM products) + (SELECT COUNT(*) FROM aisles)
       + (SELECT COUNT(*) FROM departments) AS BIGINT) AS rows
UNION ALL
SELECT 'staging', CAST((SELECT COUNT(*) FROM basket_orders) + (SELECT COUNT(*) FROM products)
       + (SELECT COUNT(*) FROM order_products_prior) AS BIGINT)
UNION ALL
SELECT 'marts', CAST((SELECT COUNT(*) FROM ({models.FACT_ORDERS_SQL}))
       + (SELECT COUNT(*) FROM ({models.FACT_ORDER_ITEMS_SQL}))
       + (SELECT COUNT(*) FROM ({models.DIM_PRODUCTS_SQL})) AS BIGINT)
"""
