"""The eight models: three staged tables, three marts and two KPI tables.

Staging only casts.  Marts join and aggregate.  KPIs summarise the marts.
Every function is a pure DataFrame transformation; writing and publishing
is done by :mod:`basketry.plans.publish`.

``by`` names columns, such as a load date, that keep independent raw layers
apart: they are part of every key and lead every result.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.functions import any_flag, cast_columns, safe_ratio
from basketry.operators.spreading import spread, task_count
from basketry.sources.tables import ITEMS_SCHEMA, ORDERS_SCHEMA, PRODUCTS_SCHEMA

ORDER_GRAIN = ["order_id", "user_id", "order_number", "order_dow", "order_hour_of_day",
               "days_since_prior_order"]


KPI_ORDERS_BY_DOW_SCHEMA = ("order_dow int, total_orders bigint, avg_items_per_order double,"
                            " pct_orders_with_any_reorder double, avg_reorder_item_rate double")


# --- staging -----------------------------------------------------------------------------

def stg_orders(orders: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Raw orders with declared types; no row dropped, cleaned or deduplicated."""
    return cast_columns(orders, ORDERS_SCHEMA, by)


def stg_order_items(items: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Raw basket lines with integer types; repeats and odd flags kept."""
    return cast_columns(items, ITEMS_SCHEMA, by)


def stg_products(products: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Catalogue rows with declared types; names untouched."""
    return cast_columns(products, PRODUCTS_SCHEMA, by)


# --- marts ---------------------------------------------------------------------------------

def basket_measures(items: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Per order id: lines with a product (n) and reordered lines (k).

    Aggregating the lines before the join is what keeps the fact build a
    map-side-combined shuffle of one small row per order instead of a join
    of every line.
    """
    return (items.where(F.col("order_id").isNotNull())
            .groupBy(*by, "order_id")
            .agg(F.count("product_id").alias("n_lines"),
                 F.count_if(F.col("reordered") == 1).alias("n_reordered")))


def fact_orders(orders: DataFrame, items: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """One row per order (its six descriptive columns) with basket size and reorder measures.

    Equivalent to ``orders LEFT JOIN items GROUP BY`` the six order columns:
    an order row repeated r times multiplies its measures by r, exactly as the
    join would.  Orders without lines get 0, 0, 0.0 and false.
    """
    # Grouping on all six columns first collapses exact repeats map-side and
    # spreads the rows of a hot or NULL order id over many tasks; the join on
    # order_id then meets one small row per order, and adaptive execution splits
    # any join partition that is still skewed.
    grouped = (orders.select(*by, *ORDER_GRAIN)
               .groupBy(*by, *ORDER_GRAIN)
               .agg(F.count(F.lit(1)).alias("copies")))
    return fact_orders_from_parts(grouped, basket_measures(items, by), by)


def fact_orders_from_parts(grains: DataFrame, lines: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Order facts from (six grain columns, copies) and per-order (n_lines, n_reordered)."""
    joined = grains.join(lines, [*by, "order_id"], "left")
    items_in_order = (F.col("copies") * F.coalesce(F.col("n_lines"), F.lit(0))).cast("bigint")
    reordered = (F.col("copies") * F.coalesce(F.col("n_reordered"), F.lit(0))).cast("bigint")
    return (joined
            .withColumn("items_in_order", items_in_order)
            .withColumn("reordered_items_in_order", reordered)
            .select(*[F.col(c) for c in (*by, *ORDER_GRAIN)],
                    "items_in_order",
                    "reordered_items_in_order",
                    safe_ratio(F.col("reordered_items_in_order"), F.col("items_in_order"))
                    .alias("reorder_item_rate"),
                    any_flag(F.col("reordered_items_in_order")).alias("has_any_reorder")))


def fact_order_items(orders: DataFrame, items: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Basket lines of known orders with the order's shopper, weekday and hour.

    The join, and what later steps aggregate within its tasks, needs memory for each line of a task, so the tasks are as
    many as the lines require.
    """
    tasks = task_count(items)
    o = spread(orders.select(*by, "order_id", "user_id", "order_dow", "order_hour_of_day"), tasks, *by, "order_id")
    i = spread(items.select(*by, "order_id", "product_id", "add_to_cart_order", "reordered"), tasks, *by, "order_id")
    return (i.join(o, [*by, "order_id"], "inner")
            .select(*by, "order_id", "product_id", "add_to_cart_order", "reordered",
                    "user_id", "order_dow", "order_hour_of_day"))


def dim_products(products: DataFrame, aisles: DataFrame, departments: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Each catalogue product with its aisle and department labels (NULL when unknown).

    Aisles and departments are small fixed lists; Spark broadcasts them when
    their measured size is under the broadcast threshold and sort-merges otherwise.
    """
    a = aisles.select("aisle_id", "aisle")
    d = departments.select("department_id", "department")
    return (products.select(*by, "product_id", "product_name", "aisle_id", "department_id")
            .join(a, "aisle_id", "left")
            .join(d, "department_id", "left")
            .select(*by, "product_id", "product_name", "aisle_id", "aisle", "department_id", "department"))


def join_orders_items(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Orders left-joined to their basket lines; orders without lines kept once with NULL lines."""
    o = orders.select(*ORDERS_SCHEMA.fieldNames())
    i = items.select("order_id", "product_id", "add_to_cart_order", "reordered")
    return o.join(i, "order_id", "left").select(*ORDERS_SCHEMA.fieldNames(), "product_id",
                                                "add_to_cart_order", "reordered")


def join_items_products(fact_items: DataFrame, dim: DataFrame) -> DataFrame:
    """Fact basket lines inner-joined to the product dimension; unknown products dropped."""
    cols = fact_items.columns
    return fact_items.join(dim, "product_id", "inner").select(
        *cols, "product_name", "aisle_id", "aisle", "department_id", "department")


# --- KPIs --------------------------------------------------------------------------------

def order_measures_by(fact: DataFrame, *keys: str) -> DataFrame:
    """Order count and the three order-level means per group of ``keys``."""
    return fact.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("total_orders"),
        F.avg(F.col("items_in_order").cast("double")).alias("avg_items_per_order"),
        F.avg(F.when(F.col("has_any_reorder"), 1.0).otherwise(0.0)).alias("pct_orders_with_any_reorder"),
        F.avg("reorder_item_rate").alias("avg_reorder_item_rate"))


def kpi_orders_by_dow(fact: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Per weekday: orders, mean basket size, share with any reorder, mean per-order reorder rate."""
    return order_measures_by(fact, *by, "order_dow")


def kpi_products_reorder(fact_items: DataFrame, dim: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Per ordered catalogue product: exact distinct orders, reordered lines and their ratio.

    Lines are aggregated per product before the names are attached, so the
    join meets one row per product however hot it is; the distinct count is a
    two-level aggregate keyed by (product, order) and then by product.  A
    product listed k times under one name counts its lines k times, as the
    join of lines to names would.
    """
    per_product = (fact_items.where(F.col("product_id").isNotNull())
                   .groupBy(*by, "product_id")
                   .agg(F.count_distinct("order_id").alias("orders_with_product"),
                        F.count_if(F.col("reordered") == 1).alias("reordered_lines")))
    names = (dim.where(F.col("product_id").isNotNull())
             .groupBy(*by, "product_id", "product_name").agg(F.count(F.lit(1)).alias("copies")))
    joined = per_product.join(names, [*by, "product_id"], "inner")
    times = (F.col("reordered_lines") * F.col("copies")).cast("bigint")
    return joined.select(*by, "product_id", "product_name", "orders_with_product", times.alias("times_reordered"),
                         safe_ratio(times, F.col("orders_with_product")).alias("product_reorder_rate"))


def sort_nulls_last(df: DataFrame, column: str) -> DataFrame:
    """Ascending order on one column with NULL last (Spark's default puts NULL first)."""
    return df.orderBy(F.asc_nulls_last(column))


# --- equivalent SQL (DuckDB dialect) over the landed tables --------------------------------

STG_ORDERS_SQL = """
SELECT order_id, user_id, eval_set, order_number, order_dow, order_hour_of_day,
       days_since_prior_order
FROM basket_orders
"""

STG_ORDER_ITEMS_SQL = """
SELECT order_id, product_id, add_to_cart_order, reordered FROM order_products_prior
"""

STG_PRODUCTS_SQL = """
SELECT product_id, product_name, aisle_id, department_id FROM products
"""

FACT_ORDERS_SQL = """
SELECT o.order_id, o.user_id, o.order_number, o.order_dow, o.order_hour_of_day,
       o.days_since_prior_order,
       CAST(COUNT(i.product_id) AS BIGINT) AS items_in_order,
       CAST(COUNT(*) FILTER (WHERE i.reordered = 1) AS BIGINT) AS reordered_items_in_order,
       CASE WHEN COUNT(i.product_id) = 0 THEN 0.0
            ELSE CAST(COUNT(*) FILTER (WHERE i.reordered = 1) AS DOUBLE) / COUNT(i.product_id)
       END AS reorder_item_rate,
       COUNT(*) FILTER (WHERE i.reordered = 1) > 0 AS has_any_reorder
FROM basket_orders o
LEFT JOIN order_products_prior i ON o.order_id = i.order_id
GROUP BY o.order_id, o.user_id, o.order_number, o.order_dow, o.order_hour_of_day,
         o.days_since_prior_order
"""

FACT_ORDER_ITEMS_SQL = """
SELECT i.order_id, i.product_id, i.add_to_cart_order, i.reordered,
       o.user_id, o.order_dow, o.order_hour_of_day
FROM order_products_prior i
JOIN basket_orders o ON i.order_id = o.order_id
"""

DIM_PRODUCTS_SQL = """
SELECT p.product_id, p.product_name, p.aisle_id, a.aisle, p.department_id, d.department
FROM products p
LEFT JOIN aisles a ON p.aisle_id = a.aisle_id
LEFT JOIN departments d ON p.department_id = d.department_id
"""

JOIN_ORDERS_ITEMS_SQL = """
SELECT o.order_id, o.user_id, o.eval_set, o.order_number, o.order_dow, o.order_hour_of_day,
       o.days_since_prior_order, i.product_id, i.add_to_cart_order, i.reordered
FROM basket_orders o LEFT JOIN order_products_prior i ON o.order_id = i.order_id
"""

JOIN_ITEMS_PRODUCTS_SQL = f"""
WITH f AS ({FACT_ORDER_ITEMS_SQL}), d AS ({DIM_PRODUCTS_SQL})
SELECT f.*, d.product_name, d.aisle_id, d.aisle, d.department_id, d.department
FROM f JOIN d ON f.product_id = d.product_id
"""

KPI_ORDERS_BY_DOW_SQL = f"""
WITH f AS ({FACT_ORDERS_SQL})
SELECT order_dow, CAST(COUNT(*) AS BIGINT) AS total_orders,
       AVG(items_in_order) AS avg_items_per_order,
       AVG(CASE WHEN has_any_reorder THEN 1.0 ELSE 0.0 END) AS pct_orders_with_any_reorder,
       AVG(reorder_item_rate) AS avg_reorder_item_rate
FROM f GROUP BY order_dow ORDER BY order_dow NULLS LAST
"""

KPI_PRODUCTS_REORDER_SQL = f"""
WITH f AS ({FACT_ORDER_ITEMS_SQL}), d AS ({DIM_PRODUCTS_SQL})
SELECT f.product_id, d.product_name,
       CAST(COUNT(DISTINCT f.order_id) AS BIGINT) AS orders_with_product,
       CAST(COUNT(*) FILTER (WHERE f.reordered = 1) AS BIGINT) AS times_reordered,
       CASE WHEN COUNT(DISTINCT f.order_id) = 0 THEN 0.0
            ELSE CAST(COUNT(*) FILTER (WHERE f.reordered = 1) AS DOUBLE)
                 / COUNT(DISTINCT f.order_id) END AS product_reorder_rate
FROM f JOIN d ON f.product_id = d.product_id
GROUP BY f.product_id, d.product_name
"""
