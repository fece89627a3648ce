"""Marts and KPIs that go live together, and only after they have been checked.

The five tables are written but stay invisible while eight checks look for a broken grain, products without an entry in
the dimension, and totals that differ between tables.  The results are stored whatever they say.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.operators.spreading import spread, task_count
from basketry.plans import models, quality
from basketry.plans.jobs import Warehouse, run_step, stage_kpis, stage_marts
from basketry.plans.ledger import RunContext
from basketry.sources.tables import RawLayer

CHECKS = [("unique_key", "marts.fact_orders"), ("unique_key", "marts.fact_order_items"),
          ("unique_key", "marts.dim_products"), ("known_product", "marts.fact_order_items"),
          ("labelled", "marts.dim_products"), ("lines_match_orders", "marts.fact_orders"),
          ("orders_match", "marts.kpi_orders_by_dow"), ("rate_at_most_1", "marts.kpi_products_reorder")]


def _totals(df: DataFrame, **parts) -> DataFrame:
    """One pass over a table: (position, part) for each of the aggregates, named p1 to p8."""
    found = df.agg(*[F.coalesce(total, F.lit(0)).cast("bigint").alias(name) for name, total in parts.items()])
    return found.select(F.inline(F.array(*[F.struct(F.lit(int(name[1:])).alias("position"), F.col(name).alias("part"))
                                           for name in parts])))


def mart_metrics(fact: DataFrame, fact_items: DataFrame, dim: DataFrame, by_dow: DataFrame, products: DataFrame) -> DataFrame:
    """(position, metric_value) of the eight checks, 0 where nothing is wrong.

    Totals that two tables must share enter with opposite signs, so that each table is read once for them.
    """
    def repeated(df, *keys):
        return df.groupBy(*keys).count().where("count > 1")

    lines = spread(fact_items, task_count(fact_items), "order_id", "product_id")
    per_product = fact_items.groupBy("product_id").agg(F.count("*").alias("lines"))
    parts = [
        _totals(repeated(fact, "order_id"), p1=F.count("*")),
        _totals(repeated(lines, "order_id", "product_id"), p2=F.count("*")),
        _totals(repeated(dim, "product_id"), p3=F.count("*")),
        _totals(per_product.join(dim, "product_id", "left_anti"), p4=F.sum("lines")),
        _totals(dim, p5=F.count_if(F.col("aisle").isNull() | F.col("department").isNull())),
        _totals(fact, p6=F.sum("items_in_order"), p7=-F.count("*")),
        _totals(per_product.where("product_id is not null"), p6=-F.sum("lines")),
        _totals(by_dow, p7=F.sum("total_orders")),
        _totals(products, p8=F.count_if(F.col("product_reorder_rate") > 1))]
    metrics = parts[0]
    for part in parts[1:]:
        metrics = metrics.unionByName(part)
    return metrics.groupBy("position").agg(F.abs(F.sum("part")).alias("metric_value"))


def publish_checked_marts(wh: Warehouse, raw: RawLayer, run: RunContext, thresholds: Sequence[int] = (0,) * 8) -> DataFrame:
    """Build the marts and KPIs and publish them if no check counts more than its threshold.

    Otherwise QualityGateError is raised, the run is recorded as failed, and the published tables stay.  The results of
    either outcome are in the audit table, see :func:`mart_check_results`.
    """
    def body():
        marts = stage_marts(wh.store, models.stg_orders(raw.orders), models.stg_order_items(raw.items),
                            models.stg_products(raw.products), raw.aisles, raw.departments)
        written = [wh.spark.read.parquet(table.path) for table in marts]
        kpis = stage_kpis(wh.store, *written)
        written += [wh.spark.read.parquet(table.path) for table in kpis]
        counted = dict(mart_metrics(*written).collect())
        results = [(check, table, "PASS" if counted[i] <= limit else "FAIL", counted[i], limit, None)
                   for i, ((check, table), limit) in enumerate(zip(CHECKS, thresholds, strict=True), 1)]
        frame = wh.spark.createDataFrame(results, quality.AUDIT_SCHEMA[1:7])
        wh.append_audit(quality.audit_rows(frame, run.run_id, run.clock()))
        failed = [f"{table}: {check} counts {count}, at most {limit} allowed"
                  for check, table, status, count, limit, _ in results if status == "FAIL"]
        if failed:
            raise quality.QualityGateError(" | ".join(failed))
        wh.store.publish([*marts, *kpis], run.run_id)
        return None, {"rows_loaded_marts": sum(table.rows for table in marts)}

    run_step(wh, run, body)
    return mart_check_results(wh, run.run_id)


def mart_check_results(wh: Warehouse, run_id: str) -> DataFrame:
    """The stored results of a run: position, table_name, status, metric_value, threshold."""
    places = F.create_map(*[F.lit(x) for i, check in enumerate(CHECKS, 1) for x in (".".join(check), i)])
    return wh.read_audit().where(F.col("run_id") == run_id).select(
        places[F.concat_ws(".", "check_name", "table_name")].alias("position"), "table_name", "status", "metric_value",
        "threshold")


# The eight checks over marts and KPIs built from the landed tables (DuckDB dialect).
MART_CHECKS_SQL = f"""
WITH f AS ({models.FACT_ORDERS_SQL}), i AS ({models.FACT_ORDER_ITEMS_SQL}), d AS ({models.DIM_PRODUCTS_SQL}),
k AS ({models.KPI_ORDERS_BY_DOW_SQL}), p AS ({models.KPI_PRODUCTS_REORDER_SQL}),
m AS (
  SELECT 1 AS position, 'marts.fact_orders' AS table_name,
         (SELECT COUNT(*) FROM (SELECT 1 FROM f GROUP BY order_id HAVING COUNT(*) > 1)) AS n
  UNION ALL SELECT 2, 'marts.fact_order_items',
         (SELECT COUNT(*) FROM (SELECT 1 FROM i GROUP BY order_id, product_id HAVING COUNT(*) > 1))
  UNION ALL SELECT 3, 'marts.dim_products',
         (SELECT COUNT(*) FROM (SELECT 1 FROM d GROUP BY product_id HAVING COUNT(*) > 1))
  UNION ALL SELECT 4, 'marts.fact_order_items',
         (SELECT COUNT(*) FROM i WHERE NOT EXISTS (SELECT 1 FROM d WHERE d.product_id = i.product_id))
  UNION ALL SELECT 5, 'marts.dim_products', (SELECT COUNT(*) FROM d WHERE aisle IS NULL OR department IS NULL)
  UNION ALL SELECT 6, 'marts.fact_orders', abs((SELECT SUM(items_in_order) FROM f) - (SELECT COUNT(product_id) FROM i))
  UNION ALL SELECT 7, 'marts.kpi_orders_by_dow', abs((SELECT SUM(total_orders) FROM k) - (SELECT COUNT(*) FROM f))
  UNION ALL SELECT 8, 'marts.kpi_products_reorder', (SELECT COUNT(*) FROM p WHERE product_reorder_rate > 1))
SELECT CAST(position AS INTEGER) AS position, table_name, CASE WHEN n = 0 THEN 'PASS' ELSE 'FAIL' END AS status,
       CAST(n AS BIGINT) AS metric_value, CAST(0 AS BIGINT) AS threshold FROM m
"""
