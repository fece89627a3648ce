"""Business reports over the marts: reorder behaviour by product, aisle, department,
hour, shopper, basket size, gap between orders and cart position, plus catalogue
and label hygiene reports.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketry.functions import normal_name, safe_ratio
from basketry.operators.spreading import spread
from basketry.plans import models


def _all_rows():
    return Window.partitionBy()


def top_products_by_reorder_rate(kpi: DataFrame, n: int = 10, min_orders: int = 1) -> DataFrame:
    """The n products with the highest reorder rate among those with at least min_orders orders.

    Ties break by orders (more first), then product id and name ascending, so
    ranks are 1..n without gaps.  ``orderBy().limit()`` runs as a distributed
    top-k; only n rows reach the final ranking.
    """
    order = [F.col("product_reorder_rate").desc(), F.col("orders_with_product").desc(),
             F.col("product_id").asc(), F.col("product_name").asc()]
    top = kpi.where(F.col("orders_with_product") >= min_orders).orderBy(*order).limit(n)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.select("rank", "product_id", "product_name", "orders_with_product", "times_reordered",
                         "product_reorder_rate")


def products_min_volume(kpi: DataFrame, min_orders: int = 100) -> DataFrame:
    """Product KPI rows with at least min_orders distinct orders."""
    return kpi.where(F.col("orders_with_product") >= min_orders)


def _line_measures() -> list:
    return [F.count(F.lit(1)).alias("lines"),
            F.count_if(F.col("reordered") == 1).alias("reordered_lines")]


def reorder_rate_by_aisle(lines: DataFrame, tasks: int = 1) -> DataFrame:
    """Per (aisle_id, aisle) of joined lines: lines, reordered lines, rate, distinct orders and products.

    One line of each order is marked in every aisle, so orders are added up like lines, product by product, and only
    one row per product and task is shuffled after that.  ``tasks`` is how many tasks the lines need.
    """
    aisle = ["aisle_id", "aisle"]
    by_order = spread(lines.select(*aisle, "order_id", "product_id", "reordered"), tasks, "order_id")
    place = F.row_number().over(Window.partitionBy(*aisle, "order_id").orderBy("product_id"))
    per_product = by_order.withColumn("marked", (place == 1) & F.col("order_id").isNotNull()).groupBy(
        *aisle, "product_id").agg(*_line_measures(), F.count_if("marked").alias("orders"))
    agg = per_product.groupBy(*aisle).agg(*[
        F.sum(c).alias(c) for c in ("lines", "reordered_lines", "orders")], F.count("product_id").alias("products"))
    return agg.select(*aisle, "lines", "reordered_lines",
                      safe_ratio(F.col("reordered_lines"), F.col("lines")).alias("reorder_rate"),
                      "orders", "products")


CUBE = ["order_dow", "order_hour_of_day", "department_id"]


def _per_cell(lines: DataFrame, key: str, name: str) -> DataFrame:
    """In how many different values of key each cell of each level occurs.

    All cells of a value are gathered first (there are as many as weekdays, hours and departments allow), so the levels are
    told apart within a row and only counts are shuffled.  Cells are texts there, as Spark finds equal texts faster than
    equal structs.
    """
    def seen(level):
        def project(cell):
            return F.concat_ws("|", F.lit(str(level)), *[
                F.lit("") if level & 4 >> i else F.coalesce(cell[c].cast("string"), F.lit("")) for i, c in enumerate(CUBE)])
        return F.array_distinct(F.transform("cells", project))

    cells = lines.where(F.col(key).isNotNull()).groupBy(key).agg(F.collect_set(F.struct(*CUBE)).alias("cells"))
    counts = cells.select(F.explode(F.flatten(F.array(*[seen(level) for level in range(8)]))).alias("cell")).groupBy(
        "cell").agg(F.count("*").alias(name))
    parts = F.split("cell", "[|]")
    return counts.select(parts[0].cast("int").alias("outside"), *[
        F.nullif(parts[i], F.lit("")).cast(lines.schema[c].dataType).alias(c) for i, c in enumerate(CUBE, 1)], name)


def dashboard_cube(fact_items: DataFrame, dim: DataFrame) -> DataFrame:
    """Orders, shoppers, lines and reorder rate by weekday, hour and department, with all subtotals.

    level names the dimensions of a row ('' for the grand total); the others are null in it.  A null inside a level is a
    value like any other.  Labels are attached to the finished rows.
    """
    lines = fact_items.join(dim.select("product_id", "department_id"), "product_id")
    totals = lines.groupBy(*CUBE).agg(*_line_measures()).cube(*CUBE).agg(
        F.grouping_id().cast("int").alias("outside"), F.sum("lines").alias("lines"),
        F.sum("reordered_lines").alias("reordered_lines"))
    parts = totals.unionByName(_per_cell(lines, "order_id", "orders"), allowMissingColumns=True).unionByName(
        _per_cell(lines, "user_id", "shoppers"), allowMissingColumns=True)
    cube = parts.groupBy("outside", *CUBE).agg(*[
        F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("orders", "shoppers", "lines", "reordered_lines")])
    level = F.concat_ws(",", *[F.when(F.col("outside").bitwiseAND(F.lit(4 >> i)) == 0, name) for i, name in enumerate(CUBE)])
    labels = dim.where("department_id is not null").groupBy("department_id").agg(F.max("department").alias("department"))
    return cube.where("lines > 0").join(labels, "department_id", "left").select(
        level.alias("level"), *CUBE, "department", "orders", "shoppers", "lines", "reordered_lines",
        safe_ratio(F.col("reordered_lines"), F.col("lines")).alias("reorder_rate"))


def reorder_rate_by_department(lines: DataFrame) -> DataFrame:
    """Per (department_id, department): lines, reordered lines, rate, distinct orders, share of baskets.

    Lines are first reduced to one row per (department, order).  One
    grouping-sets aggregate over those rows then gives both the per-department
    figures and the distinct-order total over all lines.
    """
    per_order = lines.groupBy("department_id", "department", "order_id").agg(
        F.count(F.lit(1)).alias("order_lines"),
        F.count_if(F.col("reordered") == 1).alias("order_reordered"))
    agg = per_order.groupingSets([["department_id", "department"], []], "department_id", "department").agg(
        F.sum("order_lines").cast("bigint").alias("lines"),
        F.sum("order_reordered").cast("bigint").alias("reordered_lines"),
        F.count_distinct("order_id").alias("orders"),
        F.grouping_id().alias("level"))
    with_total = agg.withColumn("all_orders", F.max(F.when(F.col("level") > 0, F.col("orders"))).over(_all_rows()))
    return with_total.where(F.col("level") == 0).select(
        "department_id", "department", "lines", "reordered_lines",
        safe_ratio(F.col("reordered_lines"), F.col("lines")).alias("reorder_rate"),
        "orders", safe_ratio(F.col("orders"), F.col("all_orders")).alias("basket_share"))


def orders_by_hour_of_day(fact: DataFrame) -> DataFrame:
    """The weekday KPI's four measures per hour of day."""
    return models.order_measures_by(fact, "order_hour_of_day")


def orders_by_dow_and_hour(fact: DataFrame) -> DataFrame:
    """Orders, mean basket size and share of all orders per (weekday, hour) present."""
    agg = fact.groupBy("order_dow", "order_hour_of_day").agg(
        F.count(F.lit(1)).alias("total_orders"),
        F.avg(F.col("items_in_order").cast("double")).alias("avg_items_per_order"))
    return agg.select("order_dow", "order_hour_of_day", "total_orders", "avg_items_per_order",
                      safe_ratio(F.col("total_orders"), F.sum("total_orders").over(_all_rows()))
                      .alias("share_of_orders"))


def user_order_summary(fact: DataFrame) -> DataFrame:
    """Per shopper: orders, highest order number, items, reordered items, reorder share,
    mean basket size and mean days between orders."""
    agg = fact.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("orders"),
        F.max("order_number").alias("max_order_number"),
        F.sum("items_in_order").cast("bigint").alias("total_items"),
        F.sum("reordered_items_in_order").cast("bigint").alias("reordered_items"),
        F.avg(F.col("days_since_prior_order").cast("double")).alias("avg_days_between"))
    return agg.select("user_id", "orders", "max_order_number", "total_items", "reordered_items",
                      safe_ratio(F.col("reordered_items"), F.col("total_items")).alias("user_reorder_rate"),
                      safe_ratio(F.col("total_items"), F.col("orders")).alias("avg_items_per_order"),
                      "avg_days_between")


def basket_size_distribution(fact: DataFrame) -> DataFrame:
    """Orders per basket size, their share and the cumulative share up to each size.

    The histogram has one row per distinct size, so the running sum runs over
    a few hundred rows at most.
    """
    agg = fact.groupBy("items_in_order").agg(F.count(F.lit(1)).alias("orders"))
    running = Window.orderBy("items_in_order").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    total = F.sum("orders").over(_all_rows())
    return agg.select("items_in_order", "orders",
                      safe_ratio(F.col("orders"), total).alias("share"),
                      safe_ratio(F.sum("orders").over(running), total).alias("cumulative_share"))


def days_since_prior_profile(fact: DataFrame) -> DataFrame:
    """The weekday KPI's four measures per exact days-since-prior-order value."""
    return models.order_measures_by(fact, "days_since_prior_order")


def cart_position_reorder_rate(fact_items: DataFrame) -> DataFrame:
    """Lines, reordered lines and reorder rate per position in the cart."""
    agg = fact_items.groupBy("add_to_cart_order").agg(*_line_measures())
    return agg.select("add_to_cart_order", "lines", "reordered_lines",
                      safe_ratio(F.col("reordered_lines"), F.col("lines")).alias("reorder_rate"))


def eval_set_profile(orders: DataFrame) -> DataFrame:
    """Rows, distinct orders and raw spellings per trimmed, lower-cased evaluation-set label."""
    label = F.lower(F.regexp_replace(F.col("eval_set"), r"(?U)^\s+|\s+$", ""))
    return (orders.withColumn("label", label)
            .groupBy("label")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count_distinct("order_id").alias("orders"),
                 F.count_distinct("eval_set").alias("spellings"))
            .withColumnRenamed("label", "eval_set"))


def duplicate_product_names(products: DataFrame) -> DataFrame:
    """Normalised catalogue names held by two or more product ids."""
    named = products.select("product_id", "product_name", normal_name(F.col("product_name")).alias("normal_name"))
    agg = named.groupBy("normal_name").agg(
        F.count_distinct("product_id").alias("products"),
        F.min("product_id").alias("first_product_id"),
        F.count_distinct("product_name").alias("spellings"))
    return agg.where(F.col("products") >= 2)


# --- equivalent SQL (DuckDB dialect) --------------------------------------------------------

_FACT = f"({models.FACT_ORDERS_SQL})"
_LINES = f"({models.JOIN_ITEMS_PRODUCTS_SQL})"
_KPI = f"({models.KPI_PRODUCTS_REORDER_SQL})"

TOP_N_PRODUCTS_BY_REORDER_RATE_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY product_reorder_rate DESC, orders_with_product DESC,
                                  product_id, product_name) AS INTEGER) AS rank,
       product_id, product_name, orders_with_product, times_reordered, product_reorder_rate
FROM {_KPI} WHERE orders_with_product >= 1
ORDER BY rank LIMIT 10
"""

KPI_PRODUCTS_MIN_VOLUME_SQL = f"SELECT * FROM {_KPI} WHERE orders_with_product >= 100"

REORDER_RATE_BY_AISLE_SQL = f"""
SELECT aisle_id, aisle, CAST(COUNT(*) AS BIGINT) AS lines,
       CAST(COUNT(*) FILTER (WHERE reordered = 1) AS BIGINT) AS reordered_lines,
       CAST(COUNT(*) FILTER (WHERE reordered = 1) AS DOUBLE) / COUNT(*) AS reorder_rate,
       CAST(COUNT(DISTINCT order_id) AS BIGINT) AS orders,
       CAST(COUNT(DISTINCT product_id) AS BIGINT) AS products
FROM {_LINES} GROUP BY aisle_id, aisle
"""

REORDER_RATE_BY_DEPARTMENT_SQL = f"""
WITH l AS {_LINES}
SELECT department_id, department, CAST(COUNT(*) AS BIGINT) AS lines,
       CAST(COUNT(*) FILTER (WHERE reordered = 1) AS BIGINT) AS reordered_lines,
       CAST(COUNT(*) FILTER (WHERE reordered = 1) AS DOUBLE) / COUNT(*) AS reorder_rate,
       CAST(COUNT(DISTINCT order_id) AS BIGINT) AS orders,
       CAST(COUNT(DISTINCT order_id) AS DOUBLE) / (SELECT COUNT(DISTINCT order_id) FROM l) AS basket_share
FROM l GROUP BY department_id, department
"""

_ORDER_MEASURES = """CAST(COUNT(*) AS BIGINT) AS total_orders,
       AVG(items_in_order) AS avg_items_per_order,
       AVG(CASE WHEN has_any_reorder THEN 1.0 ELSE 0.0 END) AS pct_orders_with_any_reorder,
       AVG(reorder_item_rate) AS avg_reorder_item_rate"""

ORDERS_BY_HOUR_OF_DAY_SQL = f"""
SELECT order_hour_of_day, {_ORDER_MEASURES} FROM {_FACT} GROUP BY order_hour_of_day
"""

DAYS_SINCE_PRIOR_PROFILE_SQL = f"""
SELECT days_since_prior_order, {_ORDER_MEASURES} FROM {_FACT} GROUP BY days_since_prior_order
"""

ORDERS_BY_DOW_AND_HOUR_SQL = f"""
SELECT order_dow, order_hour_of_day, CAST(COUNT(*) AS BIGINT) AS total_orders,
       AVG(items_in_order) AS avg_items_per_order,
       CAST(COUNT(*) AS DOUBLE) / SUM(COUNT(*)) OVER () AS share_of_orders
FROM {_FACT} GROUP BY order_dow, order_hour_of_day
"""

USER_ORDER_SUMMARY_SQL = f"""
SELECT user_id, CAST(COUNT(*) AS BIGINT) AS orders, MAX(order_number) AS max_order_number,
       CAST(SUM(items_in_order) AS BIGINT) AS total_items,
       CAST(SUM(reordered_items_in_order) AS BIGINT) AS reordered_items,
       CASE WHEN SUM(items_in_order) = 0 THEN 0.0
            ELSE CAST(SUM(reordered_items_in_order) AS DOUBLE) / SUM(items_in_order) END AS user_reorder_rate,
       CAST(SUM(items_in_order) AS DOUBLE) / COUNT(*) AS avg_items_per_order,
       AVG(CAST(days_since_prior_order AS DOUBLE)) AS avg_days_between
FROM {_FACT} GROUP BY user_id
"""

BASKET_SIZE_DISTRIBUTION_SQL = f"""
WITH h AS (SELECT items_in_order, CAST(COUNT(*) AS BIGINT) AS orders FROM {_FACT} GROUP BY items_in_order)
SELECT items_in_order, orders, CAST(orders AS DOUBLE) / SUM(orders) OVER () AS share,
       CAST(SUM(orders) OVER (ORDER BY items_in_order) AS DOUBLE) / SUM(orders) OVER () AS cumulative_share
FROM h
"""

CART_POSITION_REORDER_RATE_SQL = f"""
SELECT add_to_cart_order, CAST(COUNT(*) AS BIGINT) AS lines,
       CAST(COUNT(*) FILTER (WHERE reordered = 1) AS BIGINT) AS reordered_lines,
       CAST(COUNT(*) FILTER (WHERE reordered = 1) AS DOUBLE) / COUNT(*) AS reorder_rate
FROM ({models.FACT_ORDER_ITEMS_SQL}) GROUP BY add_to_cart_order
"""

EVAL_SET_PROFILE_SQL = r"""
SELECT lower(regexp_replace(eval_set, '^\s+|\s+$', '', 'g')) AS eval_set,
       CAST(COUNT(*) AS BIGINT) AS rows, CAST(COUNT(DISTINCT order_id) AS BIGINT) AS orders,
       CAST(COUNT(DISTINCT eval_set) AS BIGINT) AS spellings
FROM basket_orders GROUP BY 1
"""

DASHBOARD_CUBE_SQL = f"""
WITH l AS ({models.JOIN_ITEMS_PRODUCTS_SQL})
SELECT concat_ws(',', CASE WHEN grouping(order_dow) = 0 THEN 'order_dow' END,
                 CASE WHEN grouping(order_hour_of_day) = 0 THEN 'order_hour_of_day' END,
                 CASE WHEN grouping(department_id) = 0 THEN 'department_id' END) AS level,
       order_dow, order_hour_of_day, department_id,
       CASE WHEN grouping(department_id) = 0 THEN max(department) END AS department,
       CAST(COUNT(DISTINCT order_id) AS BIGINT) AS orders, CAST(COUNT(DISTINCT user_id) AS BIGINT) AS shoppers,
       CAST(COUNT(*) AS BIGINT) AS lines, CAST(COUNT(*) FILTER (WHERE reordered = 1) AS BIGINT) AS reordered_lines,
       CAST(COUNT(*) FILTER (WHERE reordered = 1) AS DOUBLE) / COUNT(*) AS reorder_rate
FROM l GROUP BY CUBE (order_dow, order_hour_of_day, department_id)
"""
