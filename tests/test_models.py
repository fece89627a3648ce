"""Golden tests of the models on hand-made baskets."""

from pyspark.sql import functions as F

from basketry.plans import models
from tests.fixtures import f1_layer


def _marts(spark):
    raw = f1_layer(spark)
    orders, items = models.stg_orders(raw.orders), models.stg_order_items(raw.items)
    fact = models.fact_orders(orders, items)
    fact_items = models.fact_order_items(orders, items)
    dim = models.dim_products(models.stg_products(raw.products), raw.aisles, raw.departments)
    return fact, fact_items, dim


def test_fact_orders_keeps_empty_orders(spark):
    fact, _, _ = _marts(spark)
    got = {r.order_id: (r.items_in_order, r.reordered_items_in_order, r.reorder_item_rate, r.has_any_reorder)
           for r in fact.collect()}
    assert got == {1: (2, 0, 0.0, False), 2: (3, 2, 2 / 3, True), 3: (0, 0, 0.0, False),
                   4: (2, 0, 0.0, False), 5: (2, 2, 1.0, True)}


def test_repeated_order_rows_multiply_measures(spark):
    raw = f1_layer(spark)
    orders = raw.orders.unionByName(raw.orders.where("order_id = 2"))
    fact = models.fact_orders(orders, raw.items).where("order_id = 2").first()
    assert (fact.items_in_order, fact.reordered_items_in_order) == (6, 4)


def test_kpi_orders_by_dow_means_of_order_rates_with_null_last(spark):
    fact, _, _ = _marts(spark)
    rows = models.sort_nulls_last(models.kpi_orders_by_dow(fact), "order_dow").collect()
    assert [r.order_dow for r in rows] == [0, 1, None]
    d0 = rows[0]
    assert d0.total_orders == 3
    assert abs(d0.avg_items_per_order - 5 / 3) < 1e-12
    assert abs(d0.pct_orders_with_any_reorder - 1 / 3) < 1e-12
    assert abs(d0.avg_reorder_item_rate - 2 / 9) < 1e-12
    assert (rows[2].total_orders, rows[2].avg_items_per_order, rows[2].avg_reorder_item_rate) == (1, 2.0, 1.0)


def test_kpi_products_reorder_skips_unknown_and_unordered(spark):
    _, fact_items, dim = _marts(spark)
    got = {(r.product_id, r.product_name): (r.orders_with_product, r.times_reordered, r.product_reorder_rate)
           for r in models.kpi_products_reorder(fact_items, dim).collect()}
    assert got == {(100, "Apple"): (4, 2, 0.5), (101, '9" Pie, Deep'): (2, 1, 0.5), (102, "Apple"): (1, 0, 0.0)}


def test_dimension_and_fact_counts(spark):
    fact, fact_items, dim = _marts(spark)
    assert fact_items.count() == 9
    d = {r.product_id: r for r in dim.collect()}
    assert len(d) == 4 and d[102].aisle is None and d[103].department is None
    assert fact.agg(F.sum("items_in_order")).first()[0] == fact_items.where("product_id IS NOT NULL").count()


def test_fact_orders_independent_of_partitioning(spark):
    raw = f1_layer(spark)
    a = models.fact_orders(raw.orders.repartition(3), raw.items.repartition(5)).collect()
    b = models.fact_orders(raw.orders.coalesce(1), raw.items.coalesce(1)).collect()
    assert sorted(a) == sorted(b)
