"""Approximate queries stay within their stated error of the exact answers."""

from pyspark.sql import functions as F

from basketry import commands
from basketry.plans import models


def test_distinct_orders_within_bounds(spark, sf001):
    approx = {r.product_id: r for r in commands.approx_orders_per_product(spark, sf001).collect()}
    exact = {r.product_id: r for r in commands.kpi_products_reorder(spark, sf001).collect()}
    assert set(approx) == set(exact)
    errors = [abs(approx[k].approx_orders - exact[k].orders_with_product) / exact[k].orders_with_product
              for k in exact]
    assert max(errors) <= 0.15
    assert sum(e <= 0.05 for e in errors) >= 0.99 * len(errors)
    assert all(approx[k].times_reordered == exact[k].times_reordered for k in exact)


def test_quantiles_rank_error(spark, sf001):
    fact = commands.fact_orders(spark, sf001)
    for r in commands.approx_basket_size_quantiles(spark, sf001).collect():
        group = fact.where(F.col("order_dow").eqNullSafe(F.lit(r.order_dow)))
        n = group.count()
        assert n == r.orders and r.p50 <= r.p90 <= r.p99
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            below = group.where(F.col("items_in_order") <= v).count() / n
            before = group.where(F.col("items_in_order") < v).count() / n
            assert before - 0.01 <= q <= below + 0.01


def test_distinct_shoppers(spark, sf001):
    orders = spark.read.parquet(f"{sf001}/basket_orders.parquet")
    exact = {r.order_dow: r.n for r in orders.groupBy("order_dow").agg(F.count_distinct("user_id").alias("n")).collect()}
    for r in commands.approx_distinct_shoppers_by_dow(spark, sf001).collect():
        assert abs(r.approx_shoppers - exact[r.order_dow]) <= 0.05 * exact[r.order_dow] + 1


def test_heavy_hitters_guarantee(spark, sf001):
    fact_items = commands.fact_order_items(spark, sf001).where(F.col("product_id").isNotNull())
    n = fact_items.count()
    exact = {r.product_id: r["count"] for r in fact_items.groupBy("product_id").count().collect()}
    got = {r.product_id: r for r in commands.approx_heavy_hitter_products(spark, sf001).collect()}
    for pid, c in exact.items():
        if c >= 0.01 * n:
            assert pid in got
        if c < 0.009 * n:
            assert pid not in got
    for pid, r in got.items():
        assert exact[pid] - 0.001 * n <= r.est_lines <= exact[pid]
    top = max(exact, key=exact.get)
    assert top in got


def test_fact_measures_partition_independent(spark, sf001):
    raw_orders = spark.read.parquet(f"{sf001}/basket_orders.parquet")
    raw_items = spark.read.parquet(f"{sf001}/order_products_prior.parquet")
    a = models.fact_orders(raw_orders.repartition(7), raw_items.repartition(3))
    b = commands.fact_orders(spark, sf001)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
