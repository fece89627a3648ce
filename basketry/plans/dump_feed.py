"""A feed of changes from full daily dumps, safe against dumps that were cut short.

A source that sends everything every day says nothing about deletions: a key that is gone may be deleted, or the dump
may have stopped early.  So a dump counts only if it holds nearly all keys of the last accepted one; then the keys that it
lacks are deletions.  Each date is one step: its changes, the new current tables and the decision are published together,
so a stopped run goes on where it was.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.plans.jobs import Warehouse

DECISIONS = "dump_decisions"
DECISION_SCHEMA = "load_date date, table_name string, missing_share double, accepted boolean"


@dataclass(frozen=True)
class Dump:
    """All dumps of one table, told apart by load_date, and the key of its rows."""

    rows: DataFrame
    keys: tuple[str, ...]


def current_name(table: str) -> str:
    return f"dump_current.{table}"


def feed_name(table: str) -> str:
    return f"dump_feed.{table}"


def one_per_key(rows: DataFrame, keys: tuple[str, ...], name: str = "row") -> DataFrame:
    """Keys and a struct of the other columns; of rows that share a key, the greatest counts."""
    values = [column for column in rows.columns if column not in keys]
    return rows.groupBy(*keys).agg(F.max(F.struct(*values)).alias(name))


def changed_rows(before: DataFrame, after: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    """Keys that differ between two versions of a table: the keys, change, and the new values (null for a delete).

    Null equals null.
    """
    both = one_per_key(before, keys, "old").join(one_per_key(after, keys, "new"), list(keys), "full")
    change = F.when(F.col("old").isNull(), "insert").when(F.col("new").isNull(), "delete").when(
        ~F.col("old").eqNullSafe(F.col("new")), "update")
    return both.withColumn("change", change).where("change is not null").select(*keys, "change", "new.*")


def decisions(wh: Warehouse) -> DataFrame:
    """Every dump date seen so far, with each table's share of missing keys and whether the date was accepted."""
    return wh.store.read(DECISIONS) if wh.store.segments(DECISIONS) else wh.spark.createDataFrame([], DECISION_SCHEMA)


def sync_dumps(wh: Warehouse, dumps: Mapping[str, Dump], max_missing: float = 0.01) -> None:
    """Take over all dump dates after the last one decided, in order.

    The first date is accepted.  A later one is accepted if every table lacks at most the share max_missing of the keys
    that it had on the last accepted date; otherwise only the decision is stored.
    """
    landed = None
    for dump in dumps.values():
        days = dump.rows.select("load_date")
        landed = days if landed is None else landed.union(days)
    last = decisions(wh).agg(F.max("load_date")).first()[0] or dt.date.min
    for day in sorted(row.load_date for row in landed.distinct().collect() if row.load_date and row.load_date > last):
        _sync_date(wh, dumps, day, max_missing)


def _sync_date(wh: Warehouse, dumps: Mapping[str, Dump], day: dt.date, max_missing: float) -> None:
    missing, feeds, currents = {}, [], {}
    for table, dump in dumps.items():
        after = dump.rows.where(F.col("load_date") == F.lit(day)).drop("load_date")
        known = bool(wh.store.segments(current_name(table)))
        before = wh.store.read(current_name(table)).select(after.columns) if known else after.limit(0)
        changes = changed_rows(before, after, dump.keys).withColumn("load_date", F.lit(day))
        feed = wh.store.stage(feed_name(table), changes)
        feeds.append(replace(feed, earlier=tuple(wh.store.segments(feed.name))))
        gone = wh.spark.read.parquet(feed.path).where("change = 'delete'").count()
        missing[table] = gone / before.count() if gone else 0.0
        currents[table] = one_per_key(after, dump.keys).select(*dump.keys, "row.*")
    accepted = max(missing.values()) <= max_missing
    rows = wh.spark.createDataFrame([(day, table, share, accepted) for table, share in missing.items()], DECISION_SCHEMA)
    decided = replace(wh.store.stage(DECISIONS, rows.coalesce(1)), earlier=tuple(wh.store.segments(DECISIONS)))
    taken = [*feeds, *(wh.store.stage(current_name(table), rows) for table, rows in currents.items())] if accepted else []
    wh.store.publish([decided, *taken])


def change_feed(wh: Warehouse, table: str) -> DataFrame:
    """The changes of a table on all accepted dates, with the new values."""
    return wh.store.read(feed_name(table))
