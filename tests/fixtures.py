"""Small hand-made basket tables with edge cases, built as DataFrames."""

from __future__ import annotations

from decimal import Decimal

from basketry.sources.tables import (
    AISLES_SCHEMA,
    DEPARTMENTS_SCHEMA,
    ITEMS_SCHEMA,
    ORDERS_SCHEMA,
    PRODUCTS_SCHEMA,
    RawLayer,
)

# Valid data: an empty order (3), a NULL weekday (5), a NULL flag (order 4), an unknown
# product (999), a product never ordered (103), a shared name (100 and 102), an unknown
# aisle (99), an unknown department (98) and a fractional gap.
F1_ORDERS = [
    (1, 1, "prior", 1, 0, 8, None),
    (2, 1, "prior", 2, 0, 9, Decimal("7.0")),
    (3, 1, "train", 3, 0, 10, Decimal("7.5")),
    (4, 2, "prior", 1, 1, 23, None),
    (5, 2, "prior", 2, None, None, Decimal("30.0")),
]
F1_ITEMS = [
    (1, 100, 1, 0), (1, 101, 2, 0),
    (2, 100, 1, 1), (2, 101, 2, 1), (2, 102, 3, 0),
    (4, 100, 1, None), (4, 999, 2, 0),
    (5, 100, 1, 1), (5, 999, None, 1),
]
F1_PRODUCTS = [(100, "Apple", 1, 10), (101, '9" Pie, Deep', 2, 20), (102, "Apple", 99, 10), (103, "Salt", 2, 98)]
F1_AISLES = [(1, "fruit"), (2, "baking")]
F1_DEPARTMENTS = [(10, "produce"), (20, "pantry")]

# Dirty rows added to F1: every default check fails on them.
F2_ORDERS = [(1, 1, "prior", 1, 0, 8, None), (1, 1, "prior", 1, 0, 8, None),
             (None, 3, "prior", 1, 2, 8, None), (None, 3, "prior", 1, 2, 8, None),
             (6, None, "prior", 1, 3, 8, None)]
F2_ITEMS = [(2, 100, 4, 1), (77, 100, 1, 0), (77, 101, 2, 2), (None, 100, 1, -1)]
F2_PRODUCTS = [(104, "Tea", None, None)]


def f1_layer(spark) -> RawLayer:
    return RawLayer(
        orders=spark.createDataFrame(F1_ORDERS, ORDERS_SCHEMA),
        items=spark.createDataFrame(F1_ITEMS, ITEMS_SCHEMA),
        products=spark.createDataFrame(F1_PRODUCTS, PRODUCTS_SCHEMA),
        aisles=spark.createDataFrame(F1_AISLES, AISLES_SCHEMA),
        departments=spark.createDataFrame(F1_DEPARTMENTS, DEPARTMENTS_SCHEMA),
    )


def f2_layer(spark) -> RawLayer:
    return RawLayer(
        orders=spark.createDataFrame(F1_ORDERS + F2_ORDERS, ORDERS_SCHEMA),
        items=spark.createDataFrame(F1_ITEMS + F2_ITEMS, ITEMS_SCHEMA),
        products=spark.createDataFrame(F1_PRODUCTS + F2_PRODUCTS, PRODUCTS_SCHEMA),
        aisles=spark.createDataFrame(F1_AISLES, AISLES_SCHEMA),
        departments=spark.createDataFrame(F1_DEPARTMENTS, DEPARTMENTS_SCHEMA),
    )
