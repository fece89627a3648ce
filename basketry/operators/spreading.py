"""Dealing rows to tasks by their number, for steps that hold a task's rows in memory."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession

ROWS_PER_TASK = 1_000_000


def task_count(rows: DataFrame) -> int:
    """How many tasks a table needs so that each gets about ROWS_PER_TASK of its rows.

    Counting a stored table reads no more than its files' footers.
    """
    return math.ceil(rows.count() / ROWS_PER_TASK)


def needs_spreading(spark: SparkSession, tasks: int) -> bool:
    """Whether a table needs more full tasks than two for each core."""
    return tasks > 2 * spark.sparkContext.defaultParallelism


def spread(rows: DataFrame, tasks: int, *keys: str) -> DataFrame:
    """The rows dealt by the hash of the keys to that many tasks, for a join or an aggregate on the keys.

    Spark sizes such tasks by compressed bytes.  Ids compress so well that a task can get tens of millions of rows, whose
    sorts and hash maps take gigabytes.  Where two full tasks for each core are enough, Spark's own choice is kept.
    Spark doesn't split such a task further, so no key should hold a large share of the rows.
    """
    if not needs_spreading(rows.sparkSession, tasks):
        return rows
    # With fewer than the session's own number, Spark would deal the rows a second time.
    return rows.repartition(max(tasks, int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))), *keys)
