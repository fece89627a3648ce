"""The data-quality suite: ten checks, their failure summary, audit log and gate.

Every check yields ``(check_name, table_name, status, metric_value, threshold,
details)`` with status ``PASS`` or ``FAIL``.  Row-level checks on the same table
share one aggregate so each table is scanned once for them; all ten checks are
evaluated even when an earlier one fails.  With ``by``, a column such as a load
date, every value of it is checked as a raw layer of its own in the same pass.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from basketry.operators.aggregates import duplicate_group_count
from basketry.operators.filters import any_null_condition, outside_domain_condition
from basketry.operators.joins import orphan_count
from basketry.operators.spreading import spread

# Row minimums of the default suite: orders, basket lines, products.
DEFAULT_MINIMUMS = (1_000_000, 10_000_000, 10_000)

ORDERS = "raw.orders"
ITEMS = "raw.order_products_prior"
PRODUCTS = "raw.products"

RESULT_COLUMNS = ["check_name", "table_name", "status", "metric_value", "threshold", "details"]

AUDIT_SCHEMA = StructType([
    StructField("run_id", StringType()),
    StructField("check_name", StringType()),
    StructField("table_name", StringType()),
    StructField("status", StringType()),
    StructField("metric_value", LongType()),
    StructField("threshold", LongType()),
    StructField("details", StringType()),
    StructField("checked_at", TimestampNTZType()),
])

# Fixed descriptions written with the null-key, foreign-key and domain checks.
NULL_KEY_DETAILS = {
    ORDERS: "order_id or user_id is NULL",
    PRODUCTS: "product_id, aisle_id, or department_id is NULL",
    ITEMS: "order_id or product_id is NULL",
}
FK_DETAILS = "order_id not found in raw.orders"
DOMAIN_DETAILS = "reordered value outside expected range"

# The default suite in check order: (check_name, table_name).
SUITE_ORDER = [
    ("row_count_min", ORDERS),
    ("row_count_min", ITEMS),
    ("row_count_min", PRODUCTS),
    ("not_null_key", ORDERS),
    ("not_null_key", PRODUCTS),
    ("not_null_key", ITEMS),
    ("duplicate_key", ORDERS),
    ("duplicate_key", ITEMS),
    ("fk_orders_exist", ITEMS),
    ("domain_reordered_0_1", ITEMS),
]

SUMMARY_LIMIT = 4000


@dataclass(frozen=True)
class QualityInputs:
    """The three raw tables the suite reads.

    Where hardly any key of the orders and lines repeats, ``tasks`` can say how many tasks the lines need.  Counting a key's
    rows before they are dealt would then only fill the memory of the tasks that read the files.
    """

    orders: DataFrame
    items: DataFrame
    products: DataFrame
    tasks: int = 1


def check_metrics(inputs: QualityInputs, positions: Sequence[int] = range(1, 11), by: Sequence[str] = ()) -> DataFrame:
    """(position, metric_value) of the wanted checks, counted from 1 in suite order, after the columns in ``by``.

    Row counts, null keys and the flag domain of one table come from a single
    aggregate over it; duplicates and orphans each need one shuffle.
    """
    def one_aggregate(df: DataFrame, measures: dict[int, Column]) -> DataFrame | None:
        wanted = {position: measure for position, measure in measures.items() if position in positions}
        if not wanted:
            return None
        counted = df.groupBy(*by).agg(*[measure.alias(f"m{position}") for position, measure in wanted.items()])
        return counted.select(*by, F.inline(F.array(*[
            F.struct(F.lit(position).alias("position"), F.col(f"m{position}").alias("metric_value")) for position in wanted])))

    def keys_of(df: DataFrame, keys: Sequence[str]) -> DataFrame:
        return spread(df.select(*by, *keys), inputs.tasks, *by, *keys)

    rows = F.count(F.lit(1))
    parts = [
        one_aggregate(inputs.orders, {1: rows, 4: F.count_if(any_null_condition(["order_id", "user_id"]))}),
        one_aggregate(inputs.items, {2: rows, 6: F.count_if(any_null_condition(["order_id", "product_id"])),
                                     10: F.count_if(outside_domain_condition("reordered", [0, 1]))}),
        one_aggregate(inputs.products, {
            3: rows, 5: F.count_if(any_null_condition(["product_id", "aisle_id", "department_id"]))})]
    for position, df, keys in ((7, inputs.orders, ["order_id"]), (8, inputs.items, ["order_id", "product_id"])):
        if position in positions:
            parts.append(duplicate_group_count(keys_of(df, keys), keys, by=by).select(
                *by, F.lit(position).alias("position"), F.col("groups").alias("metric_value")))
    if 9 in positions:
        orphans = orphan_count(keys_of(inputs.items, ["order_id"]), keys_of(inputs.orders, ["order_id"]), "order_id", by)
        parts.append(orphans.select(*by, F.lit(9).alias("position"), F.col("orphans").alias("metric_value")))
    return reduce(DataFrame.unionByName, [part for part in parts if part is not None])


def check_results(metrics: DataFrame, minimums=DEFAULT_MINIMUMS) -> DataFrame:
    """Metrics judged and described: position, the RESULT_COLUMNS, and any other columns of metrics before them."""
    details = {**{i: NULL_KEY_DETAILS[SUITE_ORDER[i - 1][1]] for i in (4, 5, 6)}, 9: FK_DETAILS, 10: DOMAIN_DETAILS}
    specs = F.array(*[F.struct(
        F.lit(check).alias("check_name"), F.lit(table).alias("table_name"),
        F.lit(minimums[i - 1] if i <= 3 else 0).cast("bigint").alias("threshold"),
        F.lit(details.get(i)).cast("string").alias("details")) for i, (check, table) in enumerate(SUITE_ORDER, 1)])
    others = [c for c in metrics.columns if c not in ("position", "metric_value")]
    spec, metric = F.element_at(specs, F.col("position")), F.col("metric_value").cast("bigint")
    passed = F.when(F.col("position") <= 3, metric >= spec["threshold"]).otherwise(metric == 0)
    return metrics.select(
        *others, "position", spec["check_name"].alias("check_name"), spec["table_name"].alias("table_name"),
        F.when(passed, "PASS").otherwise("FAIL").alias("status"), metric.alias("metric_value"),
        spec["threshold"].alias("threshold"), spec["details"].alias("details"))


def quality_suite(inputs: QualityInputs, minimums=DEFAULT_MINIMUMS) -> DataFrame:
    """All ten checks with their ``position``, 1 to 10; no check waits for or skips another."""
    return check_results(check_metrics(inputs), minimums)


def row_count_checks(inputs: QualityInputs, minimums=DEFAULT_MINIMUMS) -> DataFrame:
    """Each table must reach a minimum row count; equality passes."""
    return check_results(check_metrics(inputs, (1, 2, 3)), minimums).drop("position")


def not_null_key_checks(inputs: QualityInputs) -> DataFrame:
    """Rows with a NULL in any key column, per table; pass at zero."""
    return check_results(check_metrics(inputs, (4, 5, 6))).drop("position")


def duplicate_key_checks(inputs: QualityInputs) -> DataFrame:
    """Key groups held by more than one row; NULL keys form one group."""
    return check_results(check_metrics(inputs, (7, 8))).drop("position")


def foreign_key_check(inputs: QualityInputs) -> DataFrame:
    """Basket lines whose order id is NULL or missing from the orders."""
    return check_results(check_metrics(inputs, (9,))).drop("position")


def domain_check(inputs: QualityInputs) -> DataFrame:
    """Non-NULL reorder flags other than 0 and 1."""
    return check_results(check_metrics(inputs, (10,))).drop("position")


def check_position(check_name: Column, table_name: Column) -> Column:
    """1-based place of a check in the default suite order."""
    expr = None
    for pos, (check, table) in enumerate(SUITE_ORDER, start=1):
        cond = (check_name == check) & (table_name == table)
        expr = F.when(cond, F.lit(pos)) if expr is None else expr.when(cond, F.lit(pos))
    return expr.otherwise(F.lit(None)).cast("int")


def failure_message(check_name: Column, table_name: Column, metric: Column) -> Column:
    """The message a failed check contributes to the run's error text."""
    m = metric.cast("string")
    return (F.when(check_name == "row_count_min",
                   F.concat(table_name, F.lit(" row count below expected minimum: "), m))
            .when(check_name == "not_null_key", F.concat(table_name, F.lit(" contains null keys: "), m))
            .when((check_name == "duplicate_key") & (table_name == ORDERS),
                  F.concat(F.lit("raw.orders has duplicate order_id groups: "), m))
            .when(check_name == "duplicate_key",
                  F.concat(F.lit("raw.order_products_prior has duplicate (order_id, product_id) groups: "), m))
            .when(check_name == "fk_orders_exist",
                  F.concat(F.lit("order_products_prior rows missing orders: "), m))
            .when(check_name == "domain_reordered_0_1",
                  F.concat(F.lit("invalid reordered values found: "), m))
            .otherwise(F.concat(check_name, F.lit(" failed on "), table_name, F.lit(": "), m)))


def _summary_columns() -> list[Column]:
    failed = F.col("status") == "FAIL"
    entry = F.when(failed, F.struct(F.col("position"),
                                     failure_message(F.col("check_name"), F.col("table_name"),
                                                     F.col("metric_value")).alias("message")))
    joined = F.array_join(F.transform(F.sort_array(F.collect_list(entry)),
                                      lambda e: e.getField("message")), " | ")
    return [F.count_if(failed).alias("failed_checks"),
            F.coalesce(F.substring(joined, 1, SUMMARY_LIMIT), F.lit("")).alias("summary")]


def failure_summary(results: DataFrame) -> DataFrame:
    """One row: ``failed_checks`` and the failure messages joined by ' | ' in check order.

    ``results`` holds suite rows with a ``position`` column; only failures are
    collected, and there is at most one per check.
    """
    agg = results.agg(*_summary_columns())
    return agg.select(F.col("failed_checks").cast("int"), "summary")


def audit_rows(results: DataFrame, run_id: str, checked_at) -> DataFrame:
    """Suite rows tagged with the run id and check time, in the audit table's layout."""
    return results.select(F.lit(run_id).alias("run_id"), *RESULT_COLUMNS,
                          F.lit(checked_at.isoformat(sep=" ")).cast("timestamp_ntz").alias("checked_at"))


def gate_decisions(audit: DataFrame, run_ids: Sequence[str]) -> DataFrame:
    """One row for each run from its stored audit rows: run_id, passed, failed_checks, message.

    A run with no stored rows does not pass.
    """
    runs = audit.sparkSession.createDataFrame([(run_id,) for run_id in run_ids], "run_id string")
    rows = audit.where(F.col("run_id").isin(list(run_ids))).withColumn(
        "position", check_position(F.col("check_name"), F.col("table_name")))
    decided = rows.groupBy("run_id").agg(F.count_if(F.col("status") != "PASS").alias("not_passed"), *_summary_columns())
    return runs.join(decided, "run_id", "left").select(
        "run_id", F.coalesce(F.col("not_passed") == 0, F.lit(False)).alias("passed"),
        F.coalesce("failed_checks", F.lit(0)).cast("bigint").alias("failed_checks"),
        F.coalesce("summary", F.lit("")).alias("message"))


def gate_decision(audit: DataFrame, run_id: str) -> DataFrame:
    """The gate decision of one run."""
    return gate_decisions(audit, [run_id])


class QualityGateError(RuntimeError):
    """Raised when a run's checks failed; carries the failure summary."""


def enforce_gate(decision_row) -> None:
    """Raise :class:`QualityGateError` unless the decision row passed."""
    if not decision_row["passed"]:
        raise QualityGateError(decision_row["message"] or "quality gate failed: no check results")



# --- equivalent SQL (DuckDB dialect) for the default suite over the landed tables ------------

DQ_ROW_COUNT_MIN_SQL = """
SELECT 'row_count_min' AS check_name, table_name,
       CASE WHEN metric_value >= threshold THEN 'PASS' ELSE 'FAIL' END AS status,
       metric_value, threshold, CAST(NULL AS VARCHAR) AS details
FROM (
  SELECT 'raw.orders' AS table_name, CAST(COUNT(*) AS BIGINT) AS metric_value,
         CAST(1000000 AS BIGINT) AS threshold FROM basket_orders
  UNION ALL
  SELECT 'raw.order_products_prior', CAST(COUNT(*) AS BIGINT), CAST(10000000 AS BIGINT)
  FROM order_products_prior
  UNION ALL
  SELECT 'raw.products', CAST(COUNT(*) AS BIGINT), CAST(10000 AS BIGINT) FROM products
)
"""

DQ_NOT_NULL_KEY_SQL = """
SELECT 'not_null_key' AS check_name, table_name,
       CASE WHEN metric_value = 0 THEN 'PASS' ELSE 'FAIL' END AS status,
       metric_value, CAST(0 AS BIGINT) AS threshold, details
FROM (
  SELECT 'raw.orders' AS table_name,
         CAST(COUNT(*) FILTER (WHERE order_id IS NULL OR user_id IS NULL) AS BIGINT) AS metric_value,
         'order_id or user_id is NULL' AS details FROM basket_orders
  UNION ALL
  SELECT 'raw.products',
         CAST(COUNT(*) FILTER (WHERE product_id IS NULL OR aisle_id IS NULL
                                  OR department_id IS NULL) AS BIGINT),
         'product_id, aisle_id, or department_id is NULL' FROM products
  UNION ALL
  SELECT 'raw.order_products_prior',
         CAST(COUNT(*) FILTER (WHERE order_id IS NULL OR product_id IS NULL) AS BIGINT),
         'order_id or product_id is NULL' FROM order_products_prior
)
"""

DQ_DUPLICATE_KEY_SQL = """
SELECT 'duplicate_key' AS check_name, table_name,
       CASE WHEN metric_value = 0 THEN 'PASS' ELSE 'FAIL' END AS status,
       metric_value, CAST(0 AS BIGINT) AS threshold, CAST(NULL AS VARCHAR) AS details
FROM (
  SELECT 'raw.orders' AS table_name, CAST(COUNT(*) AS BIGINT) AS metric_value
  FROM (SELECT order_id FROM basket_orders GROUP BY order_id HAVING COUNT(*) > 1)
  UNION ALL
  SELECT 'raw.order_products_prior', CAST(COUNT(*) AS BIGINT)
  FROM (SELECT order_id, product_id FROM order_products_prior
        GROUP BY order_id, product_id HAVING COUNT(*) > 1)
)
"""

DQ_FOREIGN_KEY_SQL = """
SELECT 'fk_orders_exist' AS check_name, 'raw.order_products_prior' AS table_name,
       CASE WHEN metric_value = 0 THEN 'PASS' ELSE 'FAIL' END AS status,
       metric_value, CAST(0 AS BIGINT) AS threshold,
       'order_id not found in raw.orders' AS details
FROM (
  SELECT CAST(COUNT(*) AS BIGINT) AS metric_value
  FROM order_products_prior i
  WHERE i.order_id IS NULL
     OR NOT EXISTS (SELECT 1 FROM basket_orders o WHERE o.order_id = i.order_id)
)
"""

DQ_DOMAIN_SQL = """
SELECT 'domain_reordered_0_1' AS check_name, 'raw.order_products_prior' AS table_name,
       CASE WHEN metric_value = 0 THEN 'PASS' ELSE 'FAIL' END AS status,
       metric_value, CAST(0 AS BIGINT) AS threshold,
       'reordered value outside expected range' AS details
FROM (
  SELECT CAST(COUNT(*) FILTER (WHERE reordered IS NOT NULL AND reordered NOT IN (0, 1)) AS BIGINT)
         AS metric_value
  FROM order_products_prior
)
"""

DQ_SUITE_SQL = f"""
WITH r AS ({DQ_ROW_COUNT_MIN_SQL}), n AS ({DQ_NOT_NULL_KEY_SQL}), d AS ({DQ_DUPLICATE_KEY_SQL}),
     f AS ({DQ_FOREIGN_KEY_SQL}), m AS ({DQ_DOMAIN_SQL}),
     allr AS (SELECT * FROM r UNION ALL SELECT * FROM n UNION ALL SELECT * FROM d
              UNION ALL SELECT * FROM f UNION ALL SELECT * FROM m)
SELECT CAST(CASE
         WHEN check_name = 'row_count_min' AND table_name = 'raw.orders' THEN 1
         WHEN check_name = 'row_count_min' AND table_name = 'raw.order_products_prior' THEN 2
         WHEN check_name = 'row_count_min' THEN 3
         WHEN check_name = 'not_null_key' AND table_name = 'raw.orders' THEN 4
         WHEN check_name = 'not_null_key' AND table_name = 'raw.products' THEN 5
         WHEN check_name = 'not_null_key' THEN 6
         WHEN check_name = 'duplicate_key' AND table_name = 'raw.orders' THEN 7
         WHEN check_name = 'duplicate_key' THEN 8
         WHEN check_name = 'fk_orders_exist' THEN 9
         ELSE 10 END AS INTEGER) AS position, *
FROM allr
"""

DQ_FAILURE_SUMMARY_SQL = f"""
WITH s AS ({DQ_SUITE_SQL}),
     msg AS (
  SELECT position, status,
         CASE WHEN check_name = 'row_count_min'
                THEN table_name || ' row count below expected minimum: ' || metric_value
              WHEN check_name = 'not_null_key' THEN table_name || ' contains null keys: ' || metric_value
              WHEN check_name = 'duplicate_key' AND table_name = 'raw.orders'
                THEN 'raw.orders has duplicate order_id groups: ' || metric_value
              WHEN check_name = 'duplicate_key'
                THEN 'raw.order_products_prior has duplicate (order_id, product_id) groups: '
                     || metric_value
              WHEN check_name = 'fk_orders_exist'
                THEN 'order_products_prior rows missing orders: ' || metric_value
              ELSE 'invalid reordered values found: ' || metric_value END AS message
  FROM s)
SELECT CAST(COUNT(*) FILTER (WHERE status = 'FAIL') AS INTEGER) AS failed_checks,
       COALESCE(substr(string_agg(message, ' | ' ORDER BY position)
                FILTER (WHERE status = 'FAIL'), 1, 4000), '') AS summary
FROM msg
"""

# Per landed date of the basket lines: rows, NULL-key rows, bad flags and repeated keys.
STREAMED_LINE_METRICS_SQL = """
WITH k AS (
  SELECT load_date, order_id, product_id, COUNT(*) AS rows,
         COUNT(*) FILTER (WHERE order_id IS NULL OR product_id IS NULL) AS null_key_rows,
         COUNT(*) FILTER (WHERE reordered IS NOT NULL AND reordered NOT IN (0, 1)) AS bad_flag_rows
  FROM order_products_prior GROUP BY load_date, order_id, product_id)
SELECT load_date, CAST(SUM(rows) AS BIGINT) AS rows, CAST(SUM(null_key_rows) AS BIGINT) AS null_key_rows,
       CAST(SUM(bad_flag_rows) AS BIGINT) AS bad_flag_rows,
       CAST(COUNT(*) FILTER (WHERE rows > 1) AS BIGINT) AS duplicate_keys
FROM k GROUP BY load_date
"""
