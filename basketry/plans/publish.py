"""Publishing tables so readers see either the old or the new version, never a mix.

A Parquet overwrite deletes the old files before writing the new ones, so a
failed job would leave nothing readable.  Instead every write goes to a new
version folder ``<root>/<table>/v=<version>``; only when all tables of a job are
written does one small commit file under ``<root>/_commits`` name them.  The
commit file is written under a hidden name and renamed into place, which is
atomic on HDFS and local file systems, so several tables switch together.
Readers take, per table, the version named by the latest commit.  Commits are
numbered, so their order does not depend on any clock.

A table that grows by changes keeps several folders, its segments: a version is
then the segments so far and a new one, and its reader merges them by key.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import json
import uuid
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


class FileSystem:
    """Driver-side file operations through Hadoop's FileSystem, for any cluster storage."""

    def __init__(self, spark: SparkSession):
        self._jvm = spark.sparkContext._jvm
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()

    def _path(self, path: str):
        p = self._jvm.org.apache.hadoop.fs.Path(path)
        return p, p.getFileSystem(self._conf)

    def exists(self, path: str) -> bool:
        p, fs = self._path(path)
        return bool(fs.exists(p))

    def is_dir(self, path: str) -> bool:
        p, fs = self._path(path)
        return bool(fs.exists(p)) and bool(fs.getFileStatus(p).isDirectory())

    def list(self, path: str) -> list[tuple[str, bool, int]]:
        """(name, is_directory, length) of each entry of a folder; empty when absent."""
        p, fs = self._path(path)
        if not fs.exists(p):
            return []
        return [(s.getPath().getName(), bool(s.isDirectory()), int(s.getLen())) for s in fs.listStatus(p)]

    def list_files(self, path: str) -> list[tuple[str, int]]:
        """(full path, length) of every file below a folder, recursively."""
        p, fs = self._path(path)
        if not fs.exists(p):
            return []
        it = fs.listFiles(p, True)
        out = []
        while it.hasNext():
            s = it.next()
            out.append((s.getPath().toString(), int(s.getLen())))
        return out

    def mkdirs(self, path: str) -> None:
        p, fs = self._path(path)
        fs.mkdirs(p)

    def rename(self, src: str, dst: str) -> bool:
        s, fs = self._path(src)
        d, _ = self._path(dst)
        return bool(fs.rename(s, d))

    def write_text(self, path: str, text: str) -> None:
        """Write a small file atomically: a hidden temporary name, then a rename."""
        p, fs = self._path(path)
        tmp, _ = self._path(f"{p.getParent().toString()}/.{p.getName()}.{uuid.uuid4().hex}.tmp")
        out = fs.create(tmp, False)
        out.write(bytearray(text.encode("utf-8")))
        out.close()
        if not fs.rename(tmp, p):
            raise OSError(f"could not publish {path}")

    def read_text(self, path: str) -> str:
        p, fs = self._path(path)
        stream = fs.open(p)
        try:
            return self._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        finally:
            stream.close()

    def qualify(self, path: str) -> str:
        p, fs = self._path(path)
        return fs.makeQualified(p).toString()


@dataclass(frozen=True)
class Layout:
    """Physical layout of a stored table: range-clustered and sorted on ``columns``.

    Range partitioning gives every file a narrow, mostly disjoint key range, so a
    lookup by the leading column reads few files (Parquet min/max statistics)
    and joins on it read sorted runs.  Extra columns split a hot leading value
    over several files instead of one.  ``tasks`` is how many ranges are sorted
    at a time; by default Spark chooses by their size in bytes.
    """

    columns: tuple[str, ...]
    tasks: int | None = None

    def apply(self, df: DataFrame) -> DataFrame:
        cols = [F.col(c) for c in self.columns]
        ranges = df.repartitionByRange(self.tasks, *cols) if self.tasks else df.repartitionByRange(*cols)
        return ranges.sortWithinPartitions(*cols)


@dataclass(frozen=True)
class Buckets:
    """Physical layout of a stored table: dealt to ``count`` buckets by the hash of ``columns``, and sorted on them.

    Joins and aggregates on the columns read such tables without a shuffle, if both sides have as many buckets, and a
    lookup reads one bucket.  By default there are as many as the session has shuffle partitions.  A hot key's bucket
    is written by several tasks, as files of its own.
    """

    columns: tuple[str, ...]
    count: int | None = None


@dataclass(frozen=True)
class StagedTable:
    """A written but not yet published table version; earlier are the older segments that stay part of it."""

    name: str
    path: str
    rows: int
    earlier: tuple[str, ...] = ()


# Says how a bucketed version is laid out; Spark skips files with such names.
BUCKETS_FILE = "_buckets.json"


def _catalog_name(path: str) -> str:
    return f"stored_{hashlib.sha256(path.encode()).hexdigest()[:24]}"


def _version_name(now: dt.datetime | None = None) -> str:
    now = now or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    return f"{now:%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"


class TableStore:
    """Versioned Parquet tables under one root folder, published by atomic commits."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.fs = FileSystem(spark)

    # writing -----------------------------------------------------------------------------------
    def stage(self, name: str, df: DataFrame, layout: Layout | Buckets | None = None,
              partition_by: Sequence[str] = ()) -> StagedTable:
        """Write a new version of a table and return it with its row count.

        The count is read from the written files' Parquet footers, so it costs
        no scan of the data.  The version stays invisible until :meth:`publish`.
        """
        path = f"{self.root}/{name}/v={_version_name()}"
        if isinstance(layout, Buckets):
            self._write_buckets(path, df, layout)
            return StagedTable(name, path, int(self.spark.read.schema(df.schema).parquet(path).count()))
        out = layout.apply(df) if layout else df
        out.write.mode("errorifexists").partitionBy(*partition_by).parquet(path)
        return StagedTable(name, path, int(self.spark.read.schema(out.schema).parquet(path).count()))

    def _write_buckets(self, path: str, df: DataFrame, layout: Buckets) -> None:
        count = layout.count or int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        df.hint("rebalance", count, *layout.columns).write.bucketBy(count, *layout.columns).sortBy(*layout.columns).option(
            "path", path).format("parquet").saveAsTable(_catalog_name(path))
        self.fs.write_text(f"{path}/{BUCKETS_FILE}", json.dumps({"columns": layout.columns, "count": count}))

    def publish(self, staged: Sequence[StagedTable], run_id: str | None = None) -> str:
        """Switch readers to the staged versions, all tables together."""
        commit = {"run_id": run_id, "tables": {s.name: [*s.earlier, s.path] for s in staged},
                  "rows": {s.name: s.rows for s in staged}}
        path = f"{self.root}/_commits/{self.last_commit() + 1:012d}-{uuid.uuid4().hex[:8]}.json"
        self.fs.mkdirs(f"{self.root}/_commits")
        self.fs.write_text(path, json.dumps(commit, sort_keys=True))
        return path

    def write(self, name: str, df: DataFrame, layout: Layout | Buckets | None = None, run_id: str | None = None) -> StagedTable:
        """Stage and publish a single table."""
        staged = self.stage(name, df, layout)
        self.publish([staged], run_id)
        return staged

    def create_if_absent(self, name: str, schema: StructType) -> bool:
        """Publish an empty table with ``schema`` unless the table exists; True when created."""
        if self.current_path(name) is not None:
            return False
        self.write(name, self.spark.createDataFrame([], schema))
        return True

    # reading -----------------------------------------------------------------------------------
    def _commit_names(self) -> list[str]:
        """Commit files, the latest first."""
        return sorted((n for n, is_dir, _ in self.fs.list(f"{self.root}/_commits")
                       if not is_dir and n.endswith(".json") and not n.startswith(".")), reverse=True)

    def last_commit(self) -> int:
        """Number of the latest commit; 0 before the first."""
        return int(next(iter(self._commit_names()), "0").split("-")[0])

    def _tables_by_commit(self) -> Iterator[dict[str, list[str]]]:
        for name in self._commit_names():
            yield json.loads(self.fs.read_text(f"{self.root}/_commits/{name}"))["tables"]

    def published(self) -> dict[str, list[str]]:
        """The folders of every published table's current version."""
        current: dict[str, list[str]] = {}
        for tables in self._tables_by_commit():
            current = tables | current
        return current

    def segments(self, name: str) -> list[str]:
        """The folders of a table's current version; none if it was never published."""
        return next((tables[name] for tables in self._tables_by_commit() if name in tables), [])

    def current_path(self, name: str) -> str | None:
        """The latest folder of a published table."""
        return next(reversed(self.segments(name)), None)

    def read(self, name: str) -> DataFrame:
        paths = self.segments(name)
        if not paths:
            raise LookupError(f"table {name} has never been published under {self.root}")
        if len(paths) == 1 and self.fs.exists(f"{paths[0]}/{BUCKETS_FILE}"):
            return self._read_buckets(paths[0])
        return self.spark.read.parquet(*paths)

    def _read_buckets(self, path: str) -> DataFrame:
        """Only tables of the session's catalogue have buckets, so a version that another session wrote is entered there."""
        table = _catalog_name(path)
        if not self.spark.catalog.tableExists(table):
            layout = json.loads(self.fs.read_text(f"{path}/{BUCKETS_FILE}"))
            keys = ", ".join(f"`{column}`" for column in layout["columns"])
            columns = ", ".join(f"`{field.name}` {field.dataType.simpleString()}"
                                for field in self.spark.read.parquet(path).schema)
            self.spark.sql(f"CREATE TABLE {table} ({columns}) USING parquet LOCATION '{path}' "
                           f"CLUSTERED BY ({keys}) SORTED BY ({keys}) INTO {layout['count']} BUCKETS")
        return self.spark.table(table)


def materialize(store: TableStore, name: str, model: Callable[..., DataFrame], inputs: dict[str, DataFrame],
                layout: Layout | Buckets | None = None, run_id: str | None = None) -> DataFrame:
    """Evaluate a model over named inputs, replace its stored table, and read it back."""
    store.write(name, model(**inputs), layout, run_id)
    return store.read(name)
