"""Near-duplicate groups of documents whose SimHash fingerprints differ in a few bits.

Fingerprints are joined with themselves on a binary trie.  Two nodes of equal depth are followed down together, with
the number of bits in which their paths differ so far; a pair beyond the allowed number is left at once, with all that
hangs below it.  In a sorted list of fingerprints a node of the trie is a range, so no tree is built.

To share the work out, the bits are cut into one part more than may differ.  Two near fingerprints agree in at least
one part, so each part in turn is put first, and only fingerprints that agree in it meet in one trie.  Where too many
agree, the bits left over are cut and shared out again in the same way.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.llm.tables import connected_components, store
from basketry.llm.words import text_slices, word_bounds

BITS = 64
TRIE_SIZE = 100_000  # fingerprints that one task joins in one trie; larger groups are cut further
PAIRS_AT_ONCE = 1 << 20  # pairs of nodes followed at once
TASK_SIZE = 1 << 20  # fingerprints of small tries that a task sorts together


def fingerprints_of(column: pa.Array, words: int) -> np.ndarray:
    """The SimHash of each text: a bit is set if over half of the hashes of its word n-grams have it."""
    prints = np.zeros(len(column), np.uint64)
    for row, raw, bounds in text_slices(column):
        starts, ends, at = word_bounds(raw, bounds)
        data = raw.tobytes().lower()
        for text in range(len(bounds) - 1):
            first, last = at[text], at[text + 1]
            if first == last:
                continue
            joined = b" ".join(data[bounds[text]:bounds[text + 1]].split())
            upto = np.cumsum(ends[first:last] - starts[first:last] + 1)
            width = min(words, last - first)
            begin, end = np.concatenate([[0], upto[:-width]]), upto[width - 1:] - 1
            hashes = np.fromiter(map(xxhash.xxh64_intdigest, map(joined.__getitem__, map(slice, begin.tolist(), end.tolist())),
                                     (42 for _ in begin)), np.uint64, len(begin))
            ones = np.zeros(BITS, np.int64)
            for part in range(0, len(hashes), 1 << 16):
                ones += np.unpackbits(hashes[part:part + (1 << 16)].byteswap().view(np.uint8).reshape(-1, 8), axis=1).sum(
                    0, dtype=np.int64)
            prints[row + text] = int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big")
    return prints


def _root(parents: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    while True:
        up = parents[nodes]
        if (up == nodes).all():
            return nodes
        nodes = up


def near_in_trie(values: np.ndarray, depth: int, most: int) -> np.ndarray:
    """For sorted distinct fingerprints, the place of the first that each is linked with over near pairs.

    Only fingerprints whose first `depth` bits are equal are compared.
    """
    parents = np.arange(len(values))
    top = values >> np.uint64(BITS - depth)
    first = np.flatnonzero(np.concatenate([[True], top[1:] != top[:-1]]))
    last = np.append(first[1:], len(values))
    big = last - first > 1
    # Each pair of nodes is two ranges of fingerprints, their depth and the bits left that may differ.
    open_ = [(first[big], last[big], first[big], last[big], depth, np.full(big.sum(), most))]
    while open_:
        a, a_end, b, b_end, depth, left = open_.pop()
        if len(a) > PAIRS_AT_ONCE:
            half = len(a) // 2
            open_ += [(a[s], a_end[s], b[s], b_end[s], depth, left[s]) for s in (slice(half), slice(half, None))]
            continue
        single = (a_end - a == 1) & (b_end - b == 1)
        if single.any():
            one, other = a[single], b[single]
            near = np.bitwise_count(values[one] ^ values[other]) <= most
            _link(parents, one[near & (one != other)], other[near & (one != other)])
            a, a_end, b, b_end, left = (x[~single] for x in (a, a_end, b, b_end, left))
        if not len(a) or depth == BITS:
            continue
        bit = np.uint64(1) << np.uint64(BITS - 1 - depth)
        a_half, b_half = _first_with(values, bit, a, a_end), _first_with(values, bit, b, b_end)
        alone = a == b
        children = [
            (a, a_half, b, b_half, left), (a_half, a_end, b_half, b_end, left), (a, a_half, b_half, b_end, left - 1),
            (a_half[~alone], a_end[~alone], b[~alone], b_half[~alone], left[~alone] - 1)]
        pairs = [np.concatenate(x) for x in zip(*children)]
        keep = (pairs[0] < pairs[1]) & (pairs[2] < pairs[3]) & (pairs[4] >= 0)
        keep &= (pairs[0] != pairs[2]) | (pairs[1] - pairs[0] > 1)  # a fingerprint and itself
        a, a_end, b, b_end, left = (x[keep] for x in pairs)
        if len(a):
            open_.append((a, a_end, b, b_end, depth + 1, left))
    return _root(parents, parents)


def _first_with(values: np.ndarray, bit: np.uint64, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """In each range of sorted values that agree before this bit, the place where the bit becomes 1."""
    low, high = first.copy(), last.copy()
    while (low < high).any():
        middle = (low + high) // 2
        one = (values[np.minimum(middle, len(values) - 1)] & bit) != 0
        searching = low < high
        high = np.where(searching & one, middle, high)
        low = np.where(searching & ~one, middle + 1, low)
    return low


def _link(parents: np.ndarray, one: np.ndarray, other: np.ndarray) -> None:
    """Join the groups of each pair; a group's parent is its smallest place."""
    while len(one):
        for nodes in one, other:
            root = _root(parents, nodes)
            parents[nodes] = root
            nodes[:] = root
        apart = one != other
        one, other = np.minimum(one[apart], other[apart]), np.maximum(one[apart], other[apart])
        np.minimum.at(parents, other, one)


def _cut_further(rows: DataFrame, parts: int) -> DataFrame:
    """Each fingerprint once for each part of its bits behind the first `depth`, with that part moved up to them."""
    rest = f"(-1L >>> least(depth, {BITS - 1}))"
    rows = rows.select("node", "turn", "depth", "value", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("part"))
    rows = rows.selectExpr("*", f"cast(floor(part * ({BITS} - depth) / {parts}) as int) as skipped",
                           f"cast(floor((part + 1) * ({BITS} - depth) / {parts}) as int) as reached")
    return rows.selectExpr(
        "node", f"turn * {parts} + part + 1 as turn", "depth + reached - skipped as depth",
        f"(value & ~{rest}) | if(skipped = 0, value & {rest},"
        f" ((value << skipped) & {rest}) | ((value & {rest}) >>> ({BITS} - depth - skipped))) as value")


def _near_links(prints: DataFrame, most: int) -> DataFrame:
    """Links (a, b) that connect all nodes whose fingerprints differ in at most `most` bits; prints has node and value.

    A node gets one link for each trie that it is in, however many fingerprints are near it.
    """
    def follow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []

        def links(rows: np.ndarray) -> pa.RecordBatch:
            found = []
            for turn in np.unique(rows[1]):
                node, _, depth, value = rows[:, rows[1] == turn]
                value = value.view(np.uint64)
                order = np.argsort(value)
                root = near_in_trie(value[order], int(depth[0]), most)
                linked = root != np.arange(len(root))
                found.append(np.stack([node[order][linked], node[order][root[linked]]]))
            a, b = np.concatenate(found, 1)
            return pa.record_batch([pa.array(a), pa.array(b)], names=["a", "b"])

        for batch in batches:
            held.append(np.stack([column.to_numpy() for column in batch.columns]))
            if sum(part.shape[1] for part in held) >= TASK_SIZE:
                rows = np.concatenate(held, 1)
                prefix = rows[3].view(np.uint64) >> (BITS - rows[2]).astype(np.uint64)
                borders = np.flatnonzero((prefix[1:] != prefix[:-1]) | (rows[1, 1:] != rows[1, :-1])) + 1
                if len(borders):
                    yield links(rows[:, :borders[-1]])
                    rows = rows[:, borders[-1]:]
                held = [rows]
        if held:
            yield links(np.concatenate(held, 1))

    rows = prints.selectExpr("node", "0L as turn", "0 as depth", "value")
    links = None
    while True:
        rows = store(_cut_further(rows, most + 1).withColumn("prefix", F.expr(f"value >>> ({BITS} - depth)")), "tries")
        large = rows.groupBy("turn", "prefix").count().where(F.col("count") > TRIE_SIZE).select("turn", "prefix")
        large = store(large, "large-tries")
        done = large.isEmpty()
        small = rows if done else rows.join(large, ["turn", "prefix"], "left_anti")
        found = small.repartition("turn", "prefix").sortWithinPartitions("turn", "value").select(
            "node", "turn", F.col("depth").cast("long"), "value").mapInArrow(follow, "a long, b long")
        links = found if links is None else links.unionByName(found)
        if done:
            return links
        rows = rows.join(large, ["turn", "prefix"], "left_semi")


def near_duplicate_groups(docs: DataFrame, words: int = 5, most: int = 3) -> DataFrame:
    """Group documents whose fingerprints differ in at most `most` bits, directly or over other documents.

    Reads doc_id and text and returns one row per input row: doc_id, fingerprint (16 hexadecimal digits) and
    component_id, the smallest doc_id that can be reached.  Words are split at ASCII white space, with A-Z lower-cased;
    a text with fewer than `words` words is one n-gram.  Repeated n-grams count each time.

    Null and blank texts have fingerprint 0 and are linked like any other.  A row without doc_id takes the group of an
    equal fingerprint, or null if only such rows have it.  Other columns are left out; an empty table gives an empty
    result.
    """
    def describe(batches):
        for batch in batches:
            yield pa.record_batch([batch.column(0), pa.array(fingerprints_of(batch.column(1), words).view(np.int64))],
                                  names=["doc_id", "value"])

    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    prints = store(docs.mapInArrow(describe, "doc_id long, value long"), "fingerprints")
    nodes = store(prints.groupBy("value").agg(F.min("doc_id").alias("node")).where("node is not null"), "nodes")
    groups = connected_components(_near_links(nodes, most)).withColumnRenamed("node", "grouped")
    classes = nodes.join(groups, F.col("node") == F.col("grouped"), "left").select(
        "value", F.coalesce("component", "node").alias("component_id"))
    return prints.join(classes, "value", "left").select(
        "doc_id", F.lower(F.lpad(F.hex("value"), 16, "0")).alias("fingerprint"), "component_id")
