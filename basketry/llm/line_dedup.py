"""Reversible removal of lines that recur in many documents.

An exact table counts, for every line key, the documents that hold it.  Adding documents raises the counts
and removing the same documents lowers them again, so an index can follow a changing corpus without reading
the unchanged part.  Sharded cuckoo filters hold the keys that have reached the limit; keys enter and leave
them as their counts cross it.  The filters are small enough for every task, so lines are dropped where the
documents are read and no text is shuffled.

A line's key is the line without ASCII white space at both ends, with A-Z lower-cased.  Blank lines have none.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.llm.tables import store
from basketry.llm.words import mix

SPACES = b" \t\n\x0b\x0c\r"
SLOTS = 4
SHARD_KEYS = 200_000  # keys meant for one filter
ROWS_TOGETHER = 512


def _line_keys(text: str | None) -> tuple[list[str], list[bytes]]:
    """The lines of a text and the key digest of each; b"" for a blank line."""
    lines = (text or "").split("\n")
    keys = (line.encode().strip(SPACES).lower() for line in lines)
    return lines, [xxhash.xxh3_128_digest(key) if key else b"" for key in keys]


class CuckooFilter:
    """32-bit fingerprints of 16-byte keys in buckets of four; a key has two possible buckets."""

    def __init__(self, buckets: np.ndarray):
        self.buckets = buckets

    @classmethod
    def sized_for(cls, keys: int) -> CuckooFilter:
        return cls(np.zeros((1 << max(2, int(keys / SLOTS / 0.8)).bit_length(), SLOTS), np.uint32))

    @staticmethod
    def places(keys: np.ndarray, mask: np.ndarray | int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Fingerprints and both buckets of keys given as rows of two 64-bit words."""
        prints = (keys[:, 0] >> np.uint64(32)) | np.uint64(1)
        first = keys[:, 1] & np.uint64(mask) if np.isscalar(mask) else keys[:, 1] & mask
        return prints, first, first ^ (mix(prints) & (np.uint64(mask) if np.isscalar(mask) else mask))

    def add(self, keys: np.ndarray) -> bool:
        """Insert keys; False when the filter is too full, which leaves it unusable."""
        mask = len(self.buckets) - 1
        jumps = np.random.default_rng(len(keys)).integers(0, SLOTS, 512).tolist()
        prints, first, _ = self.places(keys, mask)
        for mark, at in zip(prints.tolist(), first.tolist()):
            for turn in range(len(jumps)):
                other = at ^ int(mix(np.array([mark], np.uint64))[0]) & mask
                for bucket in (at, other):
                    free = np.flatnonzero(self.buckets[bucket] == 0)
                    if len(free):
                        self.buckets[bucket, free[0]] = mark
                        break
                else:
                    out = int(self.buckets[other, jumps[turn]])
                    self.buckets[other, jumps[turn]], mark, at = mark, out, other
                    continue
                break
            else:
                return False
        return True

    def remove(self, keys: np.ndarray) -> None:
        """Take out one fingerprint of each key; the keys must have been added."""
        for mark, *places in zip(*(x.tolist() for x in self.places(keys, len(self.buckets) - 1))):
            for bucket in places:
                held = np.flatnonzero(self.buckets[bucket] == mark)
                if len(held):
                    self.buckets[bucket, held[0]] = 0
                    break


class FilterSet:
    """All shards' filters in one array, for looking up many keys at once, less the known false hits."""

    def __init__(self, shards: int, rows: list, false_hits: list[bytes]):
        tables = {row.shard: np.frombuffer(row.buckets, np.uint32).reshape(-1, SLOTS) for row in rows}
        tables = [tables.get(shard, np.zeros((1, SLOTS), np.uint32)) for shard in range(shards)]
        self.buckets = np.concatenate(tables)
        self.masks = np.array([len(table) - 1 for table in tables], np.uint64)
        self.starts = np.cumsum([0, *map(len, tables)])[:-1].astype(np.uint64)
        self.false_hits = set(false_hits)

    def __contains__(self, key: bytes) -> bool:
        return bool(self.holds([key])[0])

    def holds(self, keys: list[bytes]) -> np.ndarray:
        """Which keys are held; the empty key never is."""
        found = np.zeros(len(keys), bool)
        real = np.array([i for i, key in enumerate(keys) if key], np.int64)
        words = np.frombuffer(b"".join(keys), np.uint64).reshape(-1, 2)
        shard = (words[:, 0] % np.uint64(len(self.masks))).astype(np.int64)
        prints, first, second = CuckooFilter.places(words, self.masks[shard])
        for bucket in (first, second):
            found[real] |= (self.buckets[self.starts[shard] + bucket] == prints[:, None]).any(1)
        for i in np.flatnonzero(found) if self.false_hits else ():
            found[i] = keys[i] not in self.false_hits
        return found


def count_documents_per_line(docs: DataFrame) -> DataFrame:
    """(key, docs): for every line key, the number of rows of docs that hold it."""
    def run(batches):
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS_TOGETHER):
                counts: dict[bytes, int] = {}
                for text in batch.column(0).slice(at, ROWS_TOGETHER).to_pylist():
                    for key in {*_line_keys(text)[1]} - {b""}:
                        counts[key] = counts.get(key, 0) + 1
                yield pa.record_batch([pa.array(counts.keys(), pa.binary()), pa.array(counts.values(), pa.int64())],
                                      names=["key", "docs"])

    counted = docs.select(F.col("text").cast("string")).mapInArrow(run, "key binary, docs long")
    return counted.groupBy("key").agg(F.sum("docs").alias("docs"))


@dataclass
class LineIndex:
    """Document counts per line key, and filters of the keys that at least min_docs documents hold."""

    references: DataFrame
    filters: DataFrame
    shards: int
    min_docs: int

    @classmethod
    def build(cls, docs: DataFrame, min_docs: int = 10) -> LineIndex:
        references = store(count_documents_per_line(docs), "line-references")
        return cls._from_references(references, min_docs)

    @classmethod
    def _from_references(cls, references: DataFrame, min_docs: int) -> LineIndex:
        shards = 1 + references.where(F.col("docs") >= min_docs).count() // SHARD_KEYS
        empty = references.sparkSession.createDataFrame([], "shard int, buckets binary")
        return cls(references, empty, shards, min_docs)._with_filters(
            references.select("key", F.lit(0).alias("before"), "docs"))

    def add(self, docs: DataFrame) -> LineIndex:
        """The index with more documents."""
        return self._changed(count_documents_per_line(docs))

    def remove(self, docs: DataFrame) -> LineIndex:
        """The index without documents that it holds; add(docs).remove(docs) gives the same counts back."""
        return self._changed(count_documents_per_line(docs).withColumn("docs", -F.col("docs")))

    def _changed(self, change: DataFrame) -> LineIndex:
        both = self.references.select("key", F.col("docs").alias("before"), "docs").unionByName(
            change.select("key", F.lit(0).cast("long").alias("before"), "docs"))
        both = store(both.groupBy("key").agg(F.sum("before").alias("before"), F.sum("docs").alias("docs")), "line-references")
        references = both.where("docs > 0").select("key", "docs")
        if references.where(F.col("docs") >= self.min_docs).count() > 2 * self.shards * SHARD_KEYS:
            return self._from_references(references, self.min_docs)
        return LineIndex(references, self.filters, self.shards, self.min_docs)._with_filters(both)

    def _with_filters(self, changes: DataFrame) -> LineIndex:
        """Bring the filters up to date with keys whose count has crossed the limit.

        A filter that is full is built anew, at the size that it now needs, from the exact counts.
        """
        filters = store(self._updated(self.filters, changes), "line-filters")
        full = [row.shard for row in filters.where("buckets is null").select("shard").collect()]
        if full:
            whole = self.references.select("key", F.lit(0).alias("before"), "docs")
            anew = self._updated(self.filters.limit(0), whole, full)
            filters = store(filters.where("buckets is not null").unionByName(anew), "line-filters")
        return LineIndex(self.references, filters, self.shards, self.min_docs)

    def _updated(self, filters: DataFrame, changes: DataFrame, only: list[int] | None = None) -> DataFrame:
        """(shard, buckets) after the changes; buckets is null where a filter can't take all new keys."""
        shards = self.shards
        now, before = F.col("docs") >= self.min_docs, F.col("before") >= self.min_docs
        crossed = changes.where(now != before).select("key", now.alias("enters"))

        def shard(batches):
            for batch in batches:
                words = np.frombuffer(b"".join(batch.column(0).to_pylist()), np.uint64).reshape(-1, 2)
                number = pa.array((words[:, 0] % np.uint64(shards)).astype(np.int32))
                yield pa.RecordBatch.from_arrays([number, *batch.columns], names=["shard", "key", "enters"])

        def update(old: pa.Table, new: pa.Table) -> pa.Table:
            keys = np.frombuffer(b"".join(new["key"].to_pylist()), np.uint64).reshape(-1, 2)
            enters = np.array(new["enters"].to_pylist(), bool)
            number = (new if len(new) else old)["shard"][0].as_py()
            if len(old):
                held = CuckooFilter(np.frombuffer(old["buckets"][0].as_py(), np.uint32).reshape(-1, SLOTS).copy())
                held.remove(keys[~enters])
                complete = held.add(keys[enters])
            else:
                size, complete = len(keys), False
                while not complete:
                    held = CuckooFilter.sized_for(size)
                    complete, size = held.add(keys[enters]), 2 * size
            buckets = pa.array([held.buckets.tobytes() if complete else None], pa.binary())
            return pa.table({"shard": pa.array([number], pa.int32()), "buckets": buckets})

        moved = crossed.mapInArrow(shard, "shard int, key binary, enters boolean")
        if only is not None:
            moved = moved.where(F.col("shard").isin(only))
        return filters.groupBy("shard").cogroup(moved.groupBy("shard")).applyInArrow(update, "shard int, buckets binary")

    def _false_hits(self, filters: FilterSet) -> DataFrame:
        """Rare keys that the filters take for frequent ones."""
        shared = self.references.sparkSession.sparkContext.broadcast(filters)

        def run(batches):
            for batch in batches:
                yield batch.filter(pa.array(shared.value.holds(batch.column(0).to_pylist())))

        return self.references.where(F.col("docs") < self.min_docs).select("key").mapInArrow(run, "key binary")

    def _first_holders(self, docs: DataFrame) -> DataFrame:
        """(holder, own_keys): the frequent keys of a document that none with a smaller doc_id holds."""
        def run(batches):
            for batch in batches:
                for at in range(0, batch.num_rows, ROWS_TOGETHER):
                    first: dict[bytes, int] = {}
                    part = batch.slice(at, ROWS_TOGETHER)
                    for doc_id, text in zip(part.column(0).to_pylist(), part.column(1).to_pylist()):
                        for key in {*_line_keys(text)[1]} - {b""}:
                            first[key] = min(first.get(key, doc_id), doc_id)
                    yield pa.record_batch([pa.array(first.keys(), pa.binary()), pa.array(first.values(), pa.int64())],
                                          names=["key", "holder"])

        often = self.references.where(F.col("docs") >= self.min_docs).select("key")
        lines = docs.where("doc_id is not null").select(F.col("doc_id").cast("long"), "text").mapInArrow(
            run, "key binary, holder long")
        first = lines.groupBy("key").agg(F.min("holder").alias("holder")).join(often, "key", "left_semi")
        return store(first.groupBy("holder").agg(F.collect_list("key").alias("own_keys")), "line-holders")

    def drop_lines(self, docs: DataFrame, most_bytes: int = 256 << 20, keep_first: bool = False) -> DataFrame:
        """Drop every line whose key the index has counted in at least min_docs documents.

        With keep_first, such a line stays in the document with the smallest doc_id of all in docs that hold it, so
        one of many copies stays whole.  Documents without doc_id keep none.

        The other lines stay as they are, joined by line feeds.  n_lines (lines before) and n_dropped are
        added or replaced; all other columns stay.  A null text counts as one empty line and stays null.  A
        text that loses all lines is empty.  docs should be part of the index: a line that it has never counted can
        very rarely look like a frequent one to the filters, and is then dropped.

        Filters of more than most_bytes are not sent to the tasks; the keys are then joined by Spark.
        """
        docs = docs.drop("n_lines", "n_dropped").withColumn("text", F.col("text").cast("string"))
        place, shared = docs.columns.index("text"), None
        schema = docs.withColumns({"n_lines": F.lit(0).cast("long"), "n_dropped": F.lit(0).cast("long")}).schema
        if (self.filters.agg(F.sum(F.length("buckets"))).first()[0] or 0) <= most_bytes:
            rows = self.filters.collect()
            hits = self._false_hits(FilterSet(self.shards, rows, [])).limit(most_bytes // 256 + 1).collect()
            if len(hits) <= most_bytes // 256:
                shared = docs.sparkSession.sparkContext.broadcast(
                    FilterSet(self.shards, rows, [bytes(row.key) for row in hits]))
        first = self._first_holders(docs) if keep_first else None
        # Columns go by number from here on, so none can clash with those added.
        number = docs.columns.index("doc_id") if keep_first else None
        docs = docs.toDF(*(f"c{i}" for i in range(len(docs.columns))))
        if keep_first:
            docs = docs.join(first, F.col(f"c{number}") == F.col("holder"), "left").drop("holder")
        if shared is None:
            docs = self._with_frequent_keys(docs, f"c{place}")

        def run(batches):
            for batch in batches:
                for at in range(0, batch.num_rows, ROWS_TOGETHER):
                    part = batch.slice(at, ROWS_TOGETHER)
                    texts = part.column(place).to_pylist()
                    split = [_line_keys(text) for text in texts]
                    if shared is None:
                        drop = [[key in often for key in keys] for (_, keys), often in zip(
                            split, (set(x or ()) for x in part.column(part.num_columns - 1).to_pylist()))]
                    else:
                        held = shared.value.holds([key for _, keys in split for key in keys]).tolist()
                        ends = np.cumsum([0, *(len(keys) for _, keys in split)])
                        drop = [held[a:b] for a, b in zip(ends, ends[1:])]
                    if keep_first:
                        own = (set(x or ()) for x in part.column(len(schema) - 2).to_pylist())
                        drop = [[gone and key not in kept_here for gone, key in zip(out, keys)]
                                for out, (_, keys), kept_here in zip(drop, split, own)]
                    kept = [text if text is None else "\n".join([x for x, gone in zip(lines, out) if not gone])
                            for text, (lines, _), out in zip(texts, split, drop)]
                    columns = part.columns[:len(schema) - 2]
                    columns[place] = pa.array(kept, pa.string())
                    yield pa.RecordBatch.from_arrays(
                        [*columns, pa.array([len(x) for x in drop], pa.int64()), pa.array([sum(x) for x in drop], pa.int64())],
                        names=schema.names)

        return docs.mapInArrow(run, schema)

    def _with_frequent_keys(self, docs: DataFrame, text: str) -> DataFrame:
        """Add to each row the keys of its lines that are to go, found by a join."""
        def run(batches):
            for batch in batches:
                for row, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                    keys = pa.array({*_line_keys(text)[1]} - {b""}, pa.binary())
                    yield pa.record_batch([pa.array([row] * len(keys), pa.binary()), keys], names=["text_key", "key"])

        docs = docs.withColumn("text_key", F.unhex(F.sha2(text, 256)))
        often = self.references.where(F.col("docs") >= self.min_docs).select("key")
        keys = docs.select("text_key", text).dropDuplicates(["text_key"]).mapInArrow(run, "text_key binary, key binary")
        keys = keys.join(often, "key").groupBy("text_key").agg(F.collect_set("key").alias("frequent_keys"))
        return docs.join(keys, "text_key", "left").drop("text_key")
