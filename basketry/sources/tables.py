"""Declared schemas, keys and required columns of the raw tables, and table readers.

The five raw tables are orders, order_products_prior (basket lines, "items"),
products, aisles and departments.  Landed order and item rows also carry the
snapshot day they arrived in as ``load_date``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

GAP_TYPE = DecimalType(18, 6)

ORDERS_SCHEMA = StructType([
    StructField("order_id", LongType()),
    StructField("user_id", LongType()),
    StructField("eval_set", StringType()),
    StructField("order_number", IntegerType()),
    StructField("order_dow", IntegerType()),
    StructField("order_hour_of_day", IntegerType()),
    StructField("days_since_prior_order", GAP_TYPE),
])

ITEMS_SCHEMA = StructType([
    StructField("order_id", LongType()),
    StructField("product_id", LongType()),
    StructField("add_to_cart_order", IntegerType()),
    StructField("reordered", IntegerType()),
])

PRODUCTS_SCHEMA = StructType([
    StructField("product_id", LongType()),
    StructField("product_name", StringType()),
    StructField("aisle_id", LongType()),
    StructField("department_id", LongType()),
])

AISLES_SCHEMA = StructType([
    StructField("aisle_id", LongType()),
    StructField("aisle", StringType()),
])

DEPARTMENTS_SCHEMA = StructType([
    StructField("department_id", LongType()),
    StructField("department", StringType()),
])


@dataclass(frozen=True)
class RawTable:
    """A raw table's contract: column types, NOT NULL columns and primary key."""

    name: str
    schema: StructType
    required: tuple[str, ...]
    key: tuple[str, ...]

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]

    def with_load_date(self) -> StructType:
        return StructType(self.schema.fields + [StructField("load_date", DateType())])


# Declared constraints of the five raw tables.
RAW_TABLES: dict[str, RawTable] = {
    "orders": RawTable("orders", ORDERS_SCHEMA,
                       ("order_id", "user_id", "eval_set", "order_number"), ("order_id",)),
    "order_products_prior": RawTable("order_products_prior", ITEMS_SCHEMA,
                                     ("order_id", "product_id"), ("order_id", "product_id")),
    "products": RawTable("products", PRODUCTS_SCHEMA,
                         ("product_id", "product_name", "aisle_id", "department_id"), ("product_id",)),
    "aisles": RawTable("aisles", AISLES_SCHEMA, ("aisle_id", "aisle"), ("aisle_id",)),
    "departments": RawTable("departments", DEPARTMENTS_SCHEMA,
                            ("department_id", "department"), ("department_id",)),
}

# File names of the landed tables: orders land as basket_orders, the rest under their own names.
LANDED_FILE_NAMES = {
    "orders": "basket_orders",
    "order_products_prior": "order_products_prior",
    "products": "products",
    "aisles": "aisles",
    "departments": "departments",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one Parquet table ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


@dataclass
class RawLayer:
    """The five raw tables as DataFrames (orders and items may carry load_date)."""

    orders: DataFrame
    items: DataFrame
    products: DataFrame
    aisles: DataFrame
    departments: DataFrame

    def as_dict(self) -> dict[str, DataFrame]:
        return {"orders": self.orders, "order_products_prior": self.items,
                "products": self.products, "aisles": self.aisles, "departments": self.departments}


def read_raw_layer(spark: SparkSession, data_dir: str) -> RawLayer:
    """The landed tables of a data folder, presented as the raw layer."""
    return RawLayer(
        orders=read_table(spark, data_dir, LANDED_FILE_NAMES["orders"]),
        items=read_table(spark, data_dir, LANDED_FILE_NAMES["order_products_prior"]),
        products=read_table(spark, data_dir, "products"),
        aisles=read_table(spark, data_dir, "aisles"),
        departments=read_table(spark, data_dir, "departments"),
    )
