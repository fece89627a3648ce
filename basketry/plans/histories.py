"""How products and shoppers change over time: catalogue periods, purchase history, repurchases, switches and retention."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketry.functions import safe_ratio
from basketry.operators.spreading import spread
from basketry.sources import snapshots


def product_periods(catalogues: DataFrame) -> DataFrame:
    """One row per period in which a product kept its name, aisle and department, from full daily catalogues.

    A period lasts as long as neighbouring snapshots list the product unchanged.  valid_to is the date of the
    first snapshot after it, or NULL while the product is still listed so.
    """
    by_date = Window.orderBy("load_date")  # one row per snapshot date
    dates = catalogues.select("load_date").distinct().select(
        "load_date", F.row_number().over(by_date).alias("day"), F.lead("load_date").over(by_date).alias("next_date"))
    version = ["product_id", "product_name", "aisle_id", "department_id"]
    # Day and rank rise together while no snapshot is missing, so their difference names the period.
    dated = catalogues.join(dates, "load_date").withColumn(
        "period", F.col("day") - F.dense_rank().over(Window.partitionBy(*version).orderBy("day")))
    return dated.groupBy(*version, "period").agg(
        F.min("load_date").alias("valid_from"), F.max(F.struct("day", "next_date")).alias("last")).select(
        *version, "valid_from", F.col("last.next_date").alias("valid_to"),
        F.col("last.next_date").isNull().alias("is_current"))


def shopper_product_history(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Per shopper and product, how often and how recently it was bought, from current orders and lines.

    A basket is an order of a known shopper that has lines.  buy_rate counts from the first basket that held the
    product.
    """
    baskets = orders.where("user_id is not null").select("order_id", "user_id", "order_number").join(
        items.select("order_id").distinct(), "order_id", "left_semi")
    shopper = Window.partitionBy("user_id")
    baskets = baskets.withColumn(
        "since", F.count("*").over(shopper.orderBy(F.desc("order_number")).rangeBetween(
            Window.unboundedPreceding, Window.currentRow))).withColumn(
        "later", F.col("since") - F.count("*").over(Window.partitionBy("user_id", "order_number")))
    return items.join(baskets, "order_id").groupBy("user_id", "product_id").agg(
        F.count("*").alias("baskets_with_product"),
        F.min("order_number").alias("first_order_number"),
        F.max("order_number").alias("last_order_number"),
        F.min("later").alias("baskets_since_last"),
        (F.count("*") / F.max("since")).alias("buy_rate"),
        F.avg("add_to_cart_order").alias("avg_cart_position"))


def product_repurchase_interval(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Per product, the days until the same shopper buys it again, from current orders and lines."""
    in_order = Window.partitionBy("user_id").orderBy("order_number", "order_id")
    dated = orders.where("user_id is not null").select(
        "order_id", "user_id", "order_number",
        F.sum(F.coalesce("days_since_prior_order", F.lit(0))).over(
            in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("day"))
    before = Window.partitionBy("user_id", "product_id").orderBy("order_number", "order_id")
    again = items.select("order_id", "product_id").join(dated, "order_id").withColumn(
        "days", (F.col("day") - F.lag("day").over(before)).cast("double")).where("days is not null")
    return again.groupBy("product_id").agg(
        F.count("*").alias("repurchases"), F.count_distinct("user_id").alias("shoppers"),
        F.avg("days").alias("avg_days"), F.median("days").alias("median_days"))


def reorder_rate_by_user_and_department(lines: DataFrame, tasks: int = 1) -> DataFrame:
    """Per shopper and department of joined lines: lines, reordered lines and their ratio.

    ``tasks`` is how many tasks the lines need.  A shopper's lines are far apart before they are dealt, so counting them
    there first would fill memory and save little.
    """
    keys = ["user_id", "department_id", "department"]
    return spread(lines.select(*keys, "reordered"), tasks, "user_id", "department_id").groupBy(*keys).agg(
        F.count("*").alias("lines"), F.count_if(F.col("reordered") == 1).alias("reordered_lines")).withColumn(
        "reorder_rate", safe_ratio(F.col("reordered_lines"), F.col("lines")))


def product_switching(orders: DataFrame, items: DataFrame, products: DataFrame) -> DataFrame:
    """Which products shoppers give up for which others of the same aisle, from current orders and lines.

    Of a shopper's orders that hold something of an aisle, each is compared with the next: every product that is gone
    makes a switch to every product that is new.  net_switches leaves out those that went the other way.
    """
    known = orders.where("user_id is not null").select("order_id", "user_id", "order_number")
    aisles = products.where("aisle_id is not null").select("product_id", "aisle_id")
    shelves = items.select("order_id", "product_id").join(aisles, "product_id").join(known, "order_id").groupBy(
        "user_id", "aisle_id", "order_number", "order_id").agg(F.collect_set("product_id").alias("bought"))
    before = F.lag("bought").over(Window.partitionBy("user_id", "aisle_id").orderBy("order_number", "order_id"))
    switches = shelves.withColumn("before", before).select(
        "user_id", "aisle_id", F.explode(F.array_except("before", "bought")).alias("gone"),
        F.array_except("bought", "before").alias("new")).withColumn("new", F.explode("new"))
    # Both directions of a pair are counted in one group, so that neither has to look the other up.
    pairs = switches.groupBy("user_id", "aisle_id", F.least("gone", "new").alias("low"), F.greatest("gone", "new").alias(
        "high"), (F.col("gone") < F.col("new")).alias("up")).agg(F.count("*").alias("times")).groupBy(
        "aisle_id", "low", "high").agg(*[
            F.struct(F.coalesce(F.sum(F.when(way, F.col("times"))), F.lit(0)).alias("switches"),
                     F.count_if(way).alias("shoppers")).alias(name)
            for name, way in (("rise", F.col("up")), ("fall", ~F.col("up")))])
    both = F.array(*[F.struct(F.col(start).alias("from_product_id"), F.col(end).alias("to_product_id"), "aisle_id",
                              f"{way}.switches", f"{way}.shoppers",
                              (F.col(f"{way}.switches") - F.col(f"{back}.switches")).alias("net_switches"))
                     for start, end, way, back in (("low", "high", "rise", "fall"), ("high", "low", "fall", "rise"))])
    return pairs.select(F.inline(both)).where("switches > 0")


def shopper_retention(orders: DataFrame) -> DataFrame:
    """Per week of shoppers' first orders, how many of them order in it and in each week up to the latest.

    An order counts once, in the week (from Monday) in which it first landed.
    """
    active = orders.where("user_id is not null and order_id is not null").groupBy("user_id", "order_id").agg(
        F.min("load_date").alias("day")).select("user_id", F.trunc("day", "week").alias("week")).distinct()
    cohorts = active.withColumn("cohort_week", F.min("week").over(Window.partitionBy("user_id"))).groupBy(
        "cohort_week", "week").agg(F.count("*").alias("shoppers"))
    # From here on there is one row for each pair of weeks at most.
    by_cohort = cohorts.withColumn("latest", F.max("week").over(Window.partitionBy())).groupBy("cohort_week").agg(
        F.max(F.when(F.col("week") == F.col("cohort_week"), F.col("shoppers"))).alias("cohort_shoppers"),
        F.map_from_entries(F.collect_list(F.struct("week", "shoppers"))).alias("active"), F.max("latest").alias("latest"))
    weeks = by_cohort.withColumn("week", F.explode(F.expr("sequence(cohort_week, latest, interval 7 days)")))
    return weeks.select(
        "cohort_week", (F.datediff("week", "cohort_week") / 7).cast("int").alias("weeks_since"), "cohort_shoppers",
        F.coalesce(F.try_element_at("active", F.col("week")), F.lit(0)).cast("bigint").alias("active_shoppers")).withColumn(
        "retention", F.col("active_shoppers") / F.col("cohort_shoppers"))


# --- equivalent SQL (DuckDB dialect) over the landed tables --------------------------------

PRODUCT_SWITCHING_SQL = f"""
WITH o AS ({snapshots.MERGE_ORDER_SNAPSHOTS_SQL}), i AS ({snapshots.MERGE_ITEM_SNAPSHOTS_SQL}),
bought AS (SELECT o.user_id, p.aisle_id, o.order_number, o.order_id, i.product_id
           FROM i JOIN o ON o.order_id = i.order_id JOIN products p ON p.product_id = i.product_id
           WHERE o.user_id IS NOT NULL AND p.aisle_id IS NOT NULL),
trips AS (SELECT *, lead(order_id) OVER (PARTITION BY user_id, aisle_id ORDER BY order_number, order_id) AS next_id
          FROM (SELECT DISTINCT user_id, aisle_id, order_number, order_id FROM bought)),
switches AS (
  SELECT t.user_id, t.aisle_id, a.product_id AS gone, b.product_id AS new FROM trips t
  JOIN bought a ON a.order_id = t.order_id AND a.aisle_id = t.aisle_id
  JOIN bought b ON b.order_id = t.next_id AND b.aisle_id = t.aisle_id
  WHERE NOT EXISTS (SELECT 1 FROM bought x WHERE x.order_id = t.next_id AND x.product_id = a.product_id)
    AND NOT EXISTS (SELECT 1 FROM bought x WHERE x.order_id = t.order_id AND x.product_id = b.product_id)),
counted AS (SELECT gone, new, aisle_id, COUNT(*) AS n, COUNT(DISTINCT user_id) AS shoppers FROM switches GROUP BY ALL)
SELECT c.gone AS from_product_id, c.new AS to_product_id, c.aisle_id, CAST(c.n AS BIGINT) AS switches,
       CAST(c.shoppers AS BIGINT) AS shoppers, CAST(c.n - coalesce(r.n, 0) AS BIGINT) AS net_switches
FROM counted c LEFT JOIN counted r ON r.gone = c.new AND r.new = c.gone
"""

SHOPPER_RETENTION_SQL = """
WITH o AS (SELECT user_id, order_id, date_trunc('week', min(load_date)) AS week FROM basket_orders
           WHERE user_id IS NOT NULL AND order_id IS NOT NULL GROUP BY user_id, order_id),
u AS (SELECT user_id, min(week) AS cohort_week FROM o GROUP BY user_id),
c AS (SELECT cohort_week, COUNT(*) AS n FROM u GROUP BY cohort_week),
w AS (SELECT unnest(generate_series((SELECT min(week) FROM o), (SELECT max(week) FROM o), INTERVAL 7 DAY)) AS week),
a AS (SELECT u.cohort_week, o.week, COUNT(DISTINCT o.user_id) AS n FROM o JOIN u USING (user_id) GROUP BY ALL)
SELECT CAST(c.cohort_week AS DATE) AS cohort_week,
       CAST(date_diff('day', c.cohort_week, w.week) // 7 AS INTEGER) AS weeks_since,
       CAST(c.n AS BIGINT) AS cohort_shoppers, CAST(coalesce(a.n, 0) AS BIGINT) AS active_shoppers,
       coalesce(a.n, 0) / c.n AS retention
FROM c JOIN w ON w.week >= c.cohort_week LEFT JOIN a ON a.cohort_week = c.cohort_week AND a.week = w.week
"""
