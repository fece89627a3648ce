"""The run ledger: append-only run events and the per-run state folded from them.

Jobs never update a run row.  They append a ``start`` event and one or more
``finish`` events; the ledger is an aggregate over the events, so late,
reordered and repeated deliveries fold to the same result and the fold can
run as a streaming aggregation.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

ERROR_LIMIT = 4000

EVENT_SCHEMA = StructType([
    StructField("run_id", StringType()),
    StructField("event_seq", IntegerType()),
    StructField("event_type", StringType()),
    StructField("event_at", TimestampNTZType()),
    StructField("step", StringType()),
    StructField("parent_run_id", StringType()),
    StructField("status", StringType()),
    StructField("lookback_days", IntegerType()),
    StructField("rows_extracted", LongType()),
    StructField("rows_loaded_raw", LongType()),
    StructField("rows_loaded_staging", LongType()),
    StructField("rows_loaded_marts", LongType()),
    StructField("elapsed_seconds", DoubleType()),
    StructField("error_message", StringType()),
    StructField("load_date", DateType()),
])

COUNTERS = ["rows_extracted", "rows_loaded_raw", "rows_loaded_staging", "rows_loaded_marts"]

LEDGER_COLUMNS = ["run_id", "step", "parent_run_id", "load_date", "started_at", "status", "lookback_days",
                  *COUNTERS, "execution_seconds", "ended_at", "error_message"]

# Pipeline steps in run order; the master run's step is "all".
STEP_ORDER = ["load_dims", "load_orders", "load_prior", "data_quality", "staging", "marts", "kpis"]


# --- folding events into the ledger ---------------------------------------------------------

def ledger_state_columns() -> list[Column]:
    """Aggregates that fold a run's events: its first start and its final finish.

    The start is the lowest-sequence ``start`` event (ties: earliest clock,
    then the remaining fields, NULL first); the final finish the
    highest-sequence ``finish`` event, ties going to the later clock and then
    the greater error text (NULL lowest), then the remaining fields.  Both are struct min/max, so they are
    partial-aggregated and usable as streaming state.
    """
    start = F.when(F.col("event_type") == "start", F.struct(
        F.col("event_seq"), F.col("event_at"), F.col("lookback_days"), F.col("step"),
        F.col("parent_run_id"), F.col("load_date")))
    finish = F.when(F.col("event_type") == "finish", F.struct(
        F.col("event_seq"), F.col("event_at"), F.col("error_message"), F.col("status"),
        *[F.col(c) for c in COUNTERS], F.col("elapsed_seconds"), F.col("lookback_days"),
        F.col("step"), F.col("parent_run_id"), F.col("load_date")))
    return [F.min(start).alias("start"), F.max(finish).alias("finish")]


def ledger_from_state(state: DataFrame) -> DataFrame:
    """Project folded (run_id, start, finish) state into ledger rows."""
    s, f = F.col("start"), F.col("finish")
    has_finish = f.isNotNull()
    return state.select(
        "run_id",
        F.coalesce(s.getField("step"), f.getField("step")).alias("step"),
        F.coalesce(s.getField("parent_run_id"), f.getField("parent_run_id")).alias("parent_run_id"),
        F.coalesce(s.getField("load_date"), f.getField("load_date")).alias("load_date"),
        s.getField("event_at").alias("started_at"),
        F.when(has_finish, f.getField("status")).otherwise(F.lit("RUNNING")).alias("status"),
        s.getField("lookback_days").alias("lookback_days"),
        *[F.when(has_finish, f.getField(c)).otherwise(F.lit(0)).cast("bigint").alias(c) for c in COUNTERS],
        F.round(f.getField("elapsed_seconds"), 3).alias("execution_seconds"),
        f.getField("event_at").alias("ended_at"),
        F.substring(f.getField("error_message"), 1, ERROR_LIMIT).alias("error_message"))


def run_ledger(events: DataFrame) -> DataFrame:
    """One row per run with its latest state, folded from the event log."""
    return ledger_from_state(events.groupBy("run_id").agg(*ledger_state_columns()))


# --- reports over the ledger ----------------------------------------------------------------

def step_runtime_stats(ledger: DataFrame) -> DataFrame:
    """Per step: runs, succeeded, failed, still running, mean and longest successful duration."""
    ok = F.col("status") == "SUCCESS"
    return ledger.groupBy("step").agg(
        F.count(F.lit(1)).alias("runs"),
        F.count_if(ok).alias("succeeded"),
        F.count_if(F.col("status") == "FAILED").alias("failed"),
        F.count_if(F.col("status") == "RUNNING").alias("running"),
        F.avg(F.when(ok, F.col("execution_seconds"))).alias("avg_seconds"),
        F.max(F.when(ok, F.col("execution_seconds"))).alias("max_seconds"))


def _step_rank(step: Column) -> Column:
    expr = None
    for pos, name in enumerate(STEP_ORDER, start=1):
        expr = F.when(step == name, F.lit(pos)) if expr is None else expr.when(step == name, F.lit(pos))
    return expr.otherwise(F.lit(len(STEP_ORDER) + 1))


def master_run_rollup(ledger: DataFrame) -> DataFrame:
    """Per master run: status, steps run, first failed step in pipeline order, summed row counters."""
    children = (ledger.where(F.col("parent_run_id").isNotNull())
                .groupBy(F.col("parent_run_id").alias("run_id"))
                .agg(F.count(F.lit(1)).alias("steps_run"),
                     F.min(F.when(F.col("status") == "FAILED",
                                  F.struct(_step_rank(F.col("step")).alias("rank"), F.col("step"))))
                     .getField("step").alias("failed_step"),
                     *[F.sum(c).cast("bigint").alias(c)
                       for c in ("rows_loaded_raw", "rows_loaded_staging", "rows_loaded_marts")]))
    masters = ledger.where(F.col("step") == "all").select("run_id", "load_date", "status")
    joined = masters.join(children, "run_id", "left")
    return joined.select(
        "run_id", "load_date", "status",
        F.coalesce(F.col("steps_run"), F.lit(0)).cast("bigint").alias("steps_run"),
        "failed_step",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
          for c in ("rows_loaded_raw", "rows_loaded_staging", "rows_loaded_marts")])


def stuck_runs(ledger: DataFrame, as_of: dt.datetime, limit_hours: float = 6.0) -> DataFrame:
    """Runs still RUNNING that started more than limit_hours before as_of."""
    # Zone-free arithmetic on wall-clock times: the literal is parsed as text.
    as_of_ntz = F.lit(as_of.isoformat(sep=" ")).cast("timestamp_ntz")
    hours = F.timestamp_diff("MICROSECOND", F.col("started_at"), as_of_ntz) / F.lit(3_600_000_000.0)
    return (ledger.where((F.col("status") == "RUNNING") & F.col("started_at").isNotNull())
            .select("run_id", "step", "parent_run_id", "started_at", hours.alias("hours_running"))
            .where(F.col("hours_running") > F.lit(float(limit_hours))))


def daily_run_health(ledger: DataFrame) -> DataFrame:
    """Per load date of master runs: how many, by status, whether published, last success time."""
    ok = F.col("status") == "SUCCESS"
    return (ledger.where(F.col("step") == "all").groupBy("load_date").agg(
        F.count(F.lit(1)).alias("masters"),
        F.count_if(ok).alias("succeeded"),
        F.count_if(F.col("status") == "FAILED").alias("failed"),
        F.count_if(F.col("status") == "RUNNING").alias("running"),
        (F.count_if(ok) > 0).alias("published"),
        F.max(F.when(ok, F.col("ended_at"))).alias("last_success_at")))


# --- recording events ------------------------------------------------------------------------

def utc_now() -> dt.datetime:
    """Current UTC time without zone, to the microsecond."""
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)


@dataclass
class RunContext:
    """One run of one step: its id, place in a master run and an injectable clock."""

    step: str
    load_date: dt.date | None = None
    parent_run_id: str | None = None
    lookback_days: int = 0
    run_id: str = field(default_factory=lambda: str(uuid.uuid4()))
    clock: Callable[[], dt.datetime] = utc_now
    started_at: dt.datetime | None = None


def finish_event(run: RunContext, status: str, counters: dict | None = None, error: str | None = None,
                 seq: int = 2) -> tuple:
    """The event row of a finished run, with its counters if it succeeded."""
    ended = run.clock()
    started = run.started_at or ended
    c = {k: 0 for k in COUNTERS} | (counters or {} if status == "SUCCESS" else {})
    return (run.run_id, seq, "finish", ended, run.step, run.parent_run_id, status, run.lookback_days,
            *(int(c[k]) for k in ("rows_extracted", "rows_loaded_raw", "rows_loaded_staging", "rows_loaded_marts")),
            round((ended - started).total_seconds(), 3), error[:ERROR_LIMIT] if error is not None else None, run.load_date)


class EventLog:
    """Append-only run-event table stored as Parquet under ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def append(self, rows: list[tuple]) -> DataFrame:
        df = self.spark.createDataFrame(rows, EVENT_SCHEMA)
        df.write.mode("append").parquet(self.path)
        return df

    def read(self) -> DataFrame:
        try:
            return self.spark.read.schema(EVENT_SCHEMA).parquet(self.path)
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return self.spark.createDataFrame([], EVENT_SCHEMA)

    def start(self, *runs: RunContext) -> DataFrame:
        """Record that runs start, in one write."""
        for run in runs:
            run.started_at = run.clock()
        return self.append([(run.run_id, 1, "start", run.started_at, run.step, run.parent_run_id, "RUNNING",
                             run.lookback_days, 0, 0, 0, 0, None, None, run.load_date) for run in runs])

    def finish(self, run: RunContext, status: str, counters: dict | None = None,
               error: str | None = None, seq: int = 2) -> DataFrame:
        return self.append([finish_event(run, status, counters, error, seq)])

    def events_of(self, run_id: str) -> DataFrame:
        return self.read().where(F.col("run_id") == run_id)


# --- equivalent SQL (DuckDB dialect) over run_events ------------------------------------------

RUN_LEDGER_SQL = """
WITH s AS (
  SELECT * FROM run_events WHERE event_type = 'start'
  QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY event_seq, event_at NULLS FIRST,
     lookback_days NULLS FIRST, step NULLS FIRST, parent_run_id NULLS FIRST, load_date NULLS FIRST) = 1),
f AS (
  SELECT * FROM run_events WHERE event_type = 'finish'
  QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY event_seq DESC, event_at DESC NULLS LAST,
     error_message DESC NULLS LAST, status DESC NULLS LAST, rows_extracted DESC NULLS LAST,
     rows_loaded_raw DESC NULLS LAST, rows_loaded_staging DESC NULLS LAST, rows_loaded_marts DESC NULLS LAST,
     elapsed_seconds DESC NULLS LAST, lookback_days DESC NULLS LAST, step DESC NULLS LAST,
     parent_run_id DESC NULLS LAST, load_date DESC NULLS LAST) = 1),
ids AS (SELECT DISTINCT run_id FROM run_events)
SELECT ids.run_id, COALESCE(s.step, f.step) AS step,
       COALESCE(s.parent_run_id, f.parent_run_id) AS parent_run_id,
       COALESCE(s.load_date, f.load_date) AS load_date,
       s.event_at AS started_at,
       COALESCE(f.status, 'RUNNING') AS status,
       s.lookback_days AS lookback_days,
       COALESCE(f.rows_extracted, 0) AS rows_extracted,
       COALESCE(f.rows_loaded_raw, 0) AS rows_loaded_raw,
       COALESCE(f.rows_loaded_staging, 0) AS rows_loaded_staging,
       COALESCE(f.rows_loaded_marts, 0) AS rows_loaded_marts,
       round(f.elapsed_seconds, 3) AS execution_seconds,
       f.event_at AS ended_at,
       substr(f.error_message, 1, 4000) AS error_message
FROM ids LEFT JOIN s ON ids.run_id = s.run_id LEFT JOIN f ON ids.run_id = f.run_id
"""

STEP_RUNTIME_STATS_SQL = f"""
WITH l AS ({RUN_LEDGER_SQL})
SELECT step, CAST(COUNT(*) AS BIGINT) AS runs,
       CAST(COUNT(*) FILTER (WHERE status = 'SUCCESS') AS BIGINT) AS succeeded,
       CAST(COUNT(*) FILTER (WHERE status = 'FAILED') AS BIGINT) AS failed,
       CAST(COUNT(*) FILTER (WHERE status = 'RUNNING') AS BIGINT) AS running,
       AVG(execution_seconds) FILTER (WHERE status = 'SUCCESS') AS avg_seconds,
       MAX(execution_seconds) FILTER (WHERE status = 'SUCCESS') AS max_seconds
FROM l GROUP BY step
"""

MASTER_RUN_ROLLUP_SQL = f"""
WITH l AS ({RUN_LEDGER_SQL}),
c AS (
  SELECT parent_run_id AS run_id, CAST(COUNT(*) AS BIGINT) AS steps_run,
    arg_min(step, CASE step WHEN 'load_dims' THEN 1 WHEN 'load_orders' THEN 2 WHEN 'load_prior' THEN 3
                 WHEN 'data_quality' THEN 4 WHEN 'staging' THEN 5 WHEN 'marts' THEN 6
                 WHEN 'kpis' THEN 7 ELSE 8 END) FILTER (WHERE status = 'FAILED') AS failed_step,
    CAST(SUM(rows_loaded_raw) AS BIGINT) AS rows_loaded_raw,
    CAST(SUM(rows_loaded_staging) AS BIGINT) AS rows_loaded_staging,
    CAST(SUM(rows_loaded_marts) AS BIGINT) AS rows_loaded_marts
  FROM l WHERE parent_run_id IS NOT NULL GROUP BY parent_run_id)
SELECT m.run_id, m.load_date, m.status, COALESCE(c.steps_run, 0) AS steps_run, c.failed_step,
       COALESCE(c.rows_loaded_raw, 0) AS rows_loaded_raw,
       COALESCE(c.rows_loaded_staging, 0) AS rows_loaded_staging,
       COALESCE(c.rows_loaded_marts, 0) AS rows_loaded_marts
FROM l m LEFT JOIN c ON m.run_id = c.run_id WHERE m.step = 'all'
"""

DAILY_RUN_HEALTH_SQL = f"""
WITH l AS ({RUN_LEDGER_SQL})
SELECT load_date, CAST(COUNT(*) AS BIGINT) AS masters,
       CAST(COUNT(*) FILTER (WHERE status = 'SUCCESS') AS BIGINT) AS succeeded,
       CAST(COUNT(*) FILTER (WHERE status = 'FAILED') AS BIGINT) AS failed,
       CAST(COUNT(*) FILTER (WHERE status = 'RUNNING') AS BIGINT) AS running,
       COUNT(*) FILTER (WHERE status = 'SUCCESS') > 0 AS published,
       MAX(ended_at) FILTER (WHERE status = 'SUCCESS') AS last_success_at
FROM l WHERE step = 'all' GROUP BY load_date
"""


# Runs RUNNING for more than 6 hours at the latest event time in the log.
STUCK_RUNS_LATEST_SQL = f"""
WITH l AS ({RUN_LEDGER_SQL}),
h AS (SELECT run_id, step, parent_run_id, started_at,
             ((SELECT epoch_us(max(event_at)) FROM run_events) - epoch_us(started_at)) / 3600000000.0
             AS hours_running
      FROM l WHERE status = 'RUNNING' AND started_at IS NOT NULL)
SELECT * FROM h WHERE hours_running > 6.0
"""
