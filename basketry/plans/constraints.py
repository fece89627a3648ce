"""Declared NOT NULL and primary-key constraints, checked before a table is published.

Parquet tables do not enforce constraints, so a load measures them and refuses
to publish a table that breaks them.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.operators.aggregates import duplicate_group_count
from basketry.operators.filters import any_null_condition
from basketry.plans.publish import TableStore
from basketry.sources.tables import RAW_TABLES, RawTable


def constraint_report(table: RawTable, df: DataFrame) -> DataFrame:
    """One row: table_name, null_rows, duplicate_keys, accepted.

    ``null_rows`` counts rows with a NULL in any required column;
    ``duplicate_keys`` counts distinct non-NULL key values held by more than one row.
    """
    nulls = df.agg(F.count_if(any_null_condition(list(table.required))).alias("null_rows"))
    dups = duplicate_group_count(df.select(*table.key), list(table.key), skip_null_keys=True)
    rows = (nulls.select(F.lit(table.name).alias("table_name"), F.col("null_rows"), F.lit(None).cast("bigint").alias("duplicate_keys"))
            .unionByName(dups.select(F.lit(table.name).alias("table_name"), F.lit(None).cast("bigint").alias("null_rows"),
                                     F.col("groups").alias("duplicate_keys"))))
    agg = rows.groupBy("table_name").agg(F.max("null_rows").alias("null_rows"),
                                         F.max("duplicate_keys").alias("duplicate_keys"))
    return agg.select("table_name",
                      F.col("null_rows").cast("bigint"),
                      F.col("duplicate_keys").cast("bigint"),
                      ((F.col("null_rows") == 0) & (F.col("duplicate_keys") == 0)).alias("accepted"))


def enforce_constraints(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Constraint report for each raw table given by name (orders, order_products_prior, ...)."""
    out = None
    for name, df in tables.items():
        part = constraint_report(RAW_TABLES[name], df)
        out = part if out is None else out.unionByName(part)
    return out


def publish_accepted(store: TableStore, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Publish every raw table that keeps its constraints, all together, and return the constraint report.

    A table that breaks them is refused: its previous version, if any, stays current.
    """
    report = enforce_constraints(tables)
    rows = report.collect()  # one per table
    accepted = [store.stage(f"raw.{row['table_name']}", tables[row["table_name"]]) for row in rows if row["accepted"]]
    if accepted:
        store.publish(accepted)
    return report.sparkSession.createDataFrame(rows, report.schema)


class ConstraintViolation(RuntimeError):
    """A table broke its NOT NULL or key constraints and was not published."""


def require_accepted(report_rows) -> None:
    """Raise :class:`ConstraintViolation` naming every rejected table."""
    bad = [r for r in report_rows if not r["accepted"]]
    if bad:
        detail = "; ".join(f"{r['table_name']}: {r['null_rows']} rows with NULL required columns, "
                           f"{r['duplicate_keys']} repeated keys" for r in bad)
        raise ConstraintViolation(f"constraint check failed: {detail}")


ENFORCE_CONSTRAINTS_SQL = """
SELECT table_name, null_rows, duplicate_keys, null_rows = 0 AND duplicate_keys = 0 AS accepted
FROM (
  SELECT 'orders' AS table_name,
    (SELECT CAST(COUNT(*) AS BIGINT) FROM basket_orders WHERE order_id IS NULL OR user_id IS NULL
        OR eval_set IS NULL OR order_number IS NULL) AS null_rows,
    (SELECT CAST(COUNT(*) AS BIGINT) FROM (SELECT order_id FROM basket_orders
        WHERE order_id IS NOT NULL GROUP BY order_id HAVING COUNT(*) > 1)) AS duplicate_keys
  UNION ALL
  SELECT 'order_products_prior',
    (SELECT CAST(COUNT(*) AS BIGINT) FROM order_products_prior
        WHERE order_id IS NULL OR product_id IS NULL),
    (SELECT CAST(COUNT(*) AS BIGINT) FROM (SELECT order_id, product_id FROM order_products_prior
        WHERE order_id IS NOT NULL AND product_id IS NOT NULL
        GROUP BY order_id, product_id HAVING COUNT(*) > 1))
  UNION ALL
  SELECT 'products',
    (SELECT CAST(COUNT(*) AS BIGINT) FROM products WHERE product_id IS NULL OR product_name IS NULL
        OR aisle_id IS NULL OR department_id IS NULL),
    (SELECT CAST(COUNT(*) AS BIGINT) FROM (SELECT product_id FROM products
        WHERE product_id IS NOT NULL GROUP BY product_id HAVING COUNT(*) > 1))
  UNION ALL
  SELECT 'aisles',
    (SELECT CAST(COUNT(*) AS BIGINT) FROM aisles WHERE aisle_id IS NULL OR aisle IS NULL),
    (SELECT CAST(COUNT(*) AS BIGINT) FROM (SELECT aisle_id FROM aisles
        WHERE aisle_id IS NOT NULL GROUP BY aisle_id HAVING COUNT(*) > 1))
  UNION ALL
  SELECT 'departments',
    (SELECT CAST(COUNT(*) AS BIGINT) FROM departments
        WHERE department_id IS NULL OR department IS NULL),
    (SELECT CAST(COUNT(*) AS BIGINT) FROM (SELECT department_id FROM departments
        WHERE department_id IS NOT NULL GROUP BY department_id HAVING COUNT(*) > 1))
)
"""
