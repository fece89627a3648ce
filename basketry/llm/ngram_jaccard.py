"""Exact near-duplicate groups of documents by the Jaccard similarity of their word n-grams.

The join runs over inverted lists: for each shingle, the sets that hold it near the front of a shared
order.  Two relations between sets spare most of the work:

- Lists are cut into blocks by set size and by the shingle's position.  A probing set reads only blocks
  whose sizes and positions still allow the required overlap, and skips the others as a whole: two sets
  that first meet far back in both have too many shingles of their own before it.
- A set that is very like another takes over its answers.  Each set is first compared with one likely
  neighbour per set.  Sets found similar share a group from then on, so lists that hold one group only
  are skipped, and the other lists are searched only for partners outside the set's own group.

Every link between different groups is still found, so the groups are exact.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketry.llm.tables import connected_components, store
from basketry.llm.words import hash_shingles, hash_words, text_slices

COUNT_WINDOW = 1 << 22  # shingles that a task counts together
COMMON_SHINGLES = 1 << 19  # most shingles moved to the back of the order; it affects speed only
EARLIER_SHINGLES = 16  # shingles looked back at to see that a pair has met before; it affects speed only
BROADCAST_IDS = 2_000_000  # most document ids sent to every task to pick texts; more are joined by a shuffle


def shingle_sets(column: pa.Array, words: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text."""
    for _, raw, bounds in text_slices(column):
        hashes, at = hash_words(raw, bounds)
        for row in range(len(bounds) - 1):
            yield hash_shingles(hashes[at[row]:at[row + 1]], words)


def repeats(sets: Iterable[np.ndarray], window: int = COUNT_WINDOW) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Values that occur more than once among about `window` values of the sets, and how often, window by window.

    The values are sorted where they lie, so a task holds little more than one window.
    """
    held, size = np.empty(window, np.uint64), 0

    def flush(values):
        values.sort()
        same = np.concatenate([[False], values[1:] == values[:-1], [False]])
        starts = np.flatnonzero(~same[:-1] & same[1:])
        return values[starts], np.flatnonzero(same[:-1] & ~same[1:]) - starts + 1

    for values in sets:
        while len(values):
            part, values = values[:window - size], values[window - size:]
            held[size:size + len(part)] = part
            size += len(part)
            if size == window:
                yield flush(held)
                size = 0
    if size:
        yield flush(held[:size])


def _repeated_shingles(docs: DataFrame, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Shingles that many documents share, by rising count: sorted hashes and their ranks.

    Every task counts the shingles of all its documents window by window and passes on those that repeat.
    """
    def count(batches):
        for often, counts in repeats(shingles for batch in batches for shingles in shingle_sets(batch.column(0), words)):
            yield pa.record_batch([pa.array(often.view(np.int64)), pa.array(counts)], names=["shingle", "docs"])

    counted = docs.select("text").mapInArrow(count, "shingle long, docs long").groupBy("shingle").agg(
        F.sum("docs").alias("docs")).where("docs >= 8")
    common = counted.orderBy(F.desc("docs"), "shingle").limit(COMMON_SHINGLES).toArrow()
    shingles = common["shingle"].to_numpy().view(np.uint64)
    ranks = np.arange(len(shingles), 0, -1)
    order = np.argsort(shingles)
    return shingles[order], ranks[order]


def _sets_with_prefix(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """Per document: set size, a digest of the set, and its first shingles in the shared order.

    Two sets that reach the similarity must share one of these first shingles.
    """
    shared = docs.sparkSession.sparkContext.broadcast(_repeated_shingles(docs, words))

    def describe(batches):
        common, ranks = shared.value
        for batch in batches:
            sizes, digests, prefixes = [], [], []
            for shingles in shingle_sets(batch.column(1), words):
                size = len(shingles)
                sizes.append(size)
                digests.append(hashlib.blake2b(shingles.tobytes(), digest_size=16).digest() if size else None)
                if size and len(common):
                    place = np.minimum(np.searchsorted(common, shingles), len(common) - 1)
                    rank = np.where(common[place] == shingles, ranks[place], 0)
                    shingles = shingles[np.argsort(rank, kind="stable")]
                prefixes.append(shingles[:size - -(-percent * size // 100) + 1 if size else 0].view(np.int64))
            ends = np.cumsum([0, *map(len, prefixes)])
            flat = np.concatenate(prefixes) if prefixes else np.zeros(0, np.int64)
            yield pa.record_batch(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()),
                 pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(flat))],
                names=["doc_id", "n_shingles", "digest", "prefix"])

    return docs.select("doc_id", "text").mapInArrow(
        describe, "doc_id long, n_shingles long, digest binary, prefix array<long>")


def _similar(pairs: DataFrame, docs: DataFrame, words: int, percent: int) -> DataFrame:
    """Those of the pairs (a, b) whose whole texts reach the similarity."""
    def compare(batches):
        for batch in batches:
            keep = []
            for one, other in zip(shingle_sets(batch.column(2), words), shingle_sets(batch.column(3), words)):
                both = len(np.intersect1d(one, other, assume_unique=True))
                keep.append(100 * both >= percent * (len(one) + len(other) - both) and both > 0)
            yield batch.select([0, 1]).filter(pa.array(keep, pa.bool_()))

    pairs = store(pairs, "pairs")
    wanted = store(pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct(), "wanted")
    texts = docs.join(F.broadcast(wanted) if wanted.count() <= BROADCAST_IDS else wanted, "doc_id", "left_semi")
    joined = pairs.join(texts.toDF("a", "text_a"), "a").join(texts.toDF("b", "text_b"), "b")
    return joined.select("a", "b", "text_a", "text_b").mapInArrow(compare, "a long, b long")


def _likely_pairs(entries: DataFrame, tries: int) -> DataFrame:
    """For each set up to `tries` others that share many of its first shingles, from as many leaders of each list.

    With a column lone, only sets marked by it look for others.
    """
    turn = F.pmod(F.xxhash64("node"), F.lit(tries))
    leaders = entries.groupBy("shingle", "band", turn.alias("turn")).agg(
        F.min(F.struct("node", "component")).alias("leader"))
    asking = entries.where("lone") if "lone" in entries.columns else entries
    shared = asking.join(leaders, ["shingle", "band"]).where("component <> leader.component").groupBy(
        "node", F.col("leader.node").alias("b")).agg(F.count("*").alias("shared"), F.first("least_shared").alias("least"))
    order = Window.partitionBy("node").orderBy(F.desc("shared"), "b")
    return shared.where("shared >= least").withColumn("place", F.row_number().over(order)).where(
        F.col("place") <= tries).select(F.col("node").alias("a"), "b")


def near_duplicate_groups(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose word n-gram sets have a Jaccard similarity of percent / 100 or more.

    Reads doc_id and text and returns one row per input row: doc_id, n_shingles (distinct shingles of
    `words` words; a shorter text is one shingle) and component_id, the smallest doc_id that can be
    reached over links.  Words are split at ASCII white space, with A-Z lower-cased.

    A null or blank text has no shingles and is linked with nothing.  Repeated rows and equal texts are
    in one group.  A row without doc_id takes the group of an equal set, or null if there is none.
    An empty table gives an empty result.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    sets = store(_sets_with_prefix(docs, words, percent), "sets")
    nodes = sets.where("digest is not null").groupBy("digest").agg(F.min("doc_id").alias("node")).where("node is not null")
    # Most shingles are in one document only and can't link anything.
    shared = sets.select("doc_id", F.explode("prefix").alias("shingle")).groupBy("shingle").agg(
        F.min("doc_id").alias("low"), F.max("doc_id").alias("high")).where("low < high").select("shingle")
    # Sizes of linked sets differ by a factor below 100 / percent: they are in one band or in neighbours.
    band = F.floor(F.log(F.col("n_shingles").cast("double")) / F.log(F.lit(100.0 / percent + 1e-9)))
    first = sets.join(nodes, "digest").where("doc_id = node")
    entries = store(first.select("node", "n_shingles", band.alias("band"), (F.size("prefix") / 4).alias("least_shared"), F.posexplode("prefix").alias(
        "position", "shingle")).join(shared, "shingle", "left_semi"), "entries")

    links = store(_similar(_likely_pairs(entries.withColumn("component", F.col("node")), 1), docs, words, percent), "links")
    groups = connected_components(links)
    # Near copies of one text may miss the first neighbour that they try; those without a link try more.
    lone = entries.join(groups, "node", "left").withColumn("lone", F.col("component").isNull()).withColumn(
        "component", F.coalesce("component", "node"))
    links = links.unionByName(_similar(_likely_pairs(lone, 8), docs, words, percent))
    links = store(links, "links")
    groups = connected_components(links)

    grouped = entries.join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    open_lists = grouped.groupBy("shingle").agg(
        F.min("component").alias("low"), F.max("component").alias("high")).where("low <> high").select("shingle")
    # Linked sets differ in at most this share of their summed sizes, and all that comes before the first shared
    # shingle is a difference.
    differing = (100 - percent) / (100 + percent)
    needed = f"{percent / (100 + percent)} * (l.n_shingles + r.n_shingles)"  # shared shingles of a linked pair
    # A pair counts where it first meets: a later shared shingle is left out once an earlier one is near before it.
    before = Window.partitionBy("node").orderBy("position").rowsBetween(-EARLIER_SHINGLES, -1)
    grouped = store(grouped.join(open_lists, "shingle").withColumns({
        "far": F.col("position") > differing * F.col("n_shingles") + 1e-6,
        "before": F.collect_list("shingle").over(before)}), "entries")
    probes = grouped.withColumn("home", F.col("band")).withColumn(
        "band", F.explode(F.array("band", F.col("band") + 1))).withColumn(
        "far", F.explode(F.when(F.col("far"), F.array(F.lit(False))).otherwise(F.array(F.lit(False), F.lit(True)))))
    pairs = probes.alias("l").join(grouped.alias("r"), ["shingle", "band", "far"]).where(
        "l.component <> r.component and (l.band <> l.home or l.node < r.node)"
        " and not arrays_overlap(l.before, r.before)"
        f" and least(l.n_shingles - l.position, r.n_shingles - r.position) >= {needed} - 1e-6")
    pairs = pairs.select(F.greatest("l.node", "r.node").alias("a"), F.least("l.node", "r.node").alias("b")).distinct()
    links = links.unionByName(_similar(pairs, docs, words, percent))
    groups = connected_components(links)

    classes = nodes.join(groups, "node", "left").select(
        "digest", F.coalesce("component", "node").alias("component_id"))
    return sets.select("doc_id", "n_shingles", "digest").join(classes, "digest", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def one_per_group(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Keep one document of each near-duplicate group: the row with the group's smallest doc_id.

    Texts without words are no copies of each other and all stay.  Rows without doc_id, and all but one of the texts that
    share a doc_id, are compared like any other, but stay only if no row with an id of its own is in their group.  Of
    repeated rows one stays.  Columns are unchanged.
    """
    text = F.xxhash64(F.col("text").cast("string"))
    shared = docs.groupBy(F.col("doc_id").cast("long").alias("shared_id")).agg(F.min(text).alias("low"), F.max(text).alias("high"))
    shared = shared.where("low < high and shared_id is not null").select("shared_id", "low")
    after = (docs.agg(F.max(F.col("doc_id").cast("long"))).first()[0] or 0) + 1
    # The document's columns stay in one struct, so none can clash with those added here.
    rows = docs.select(F.struct(*docs.columns).alias("doc"), F.col("doc_id").cast("long").alias("own_id"), text.alias("hash"))
    rows = rows.join(shared, F.col("own_id") == F.col("shared_id"), "left")
    own = F.col("own_id").isNotNull() & (F.col("low").isNull() | (F.col("low") == F.col("hash")))
    rows = rows.select("doc", F.when(own, F.col("own_id")).otherwise(
        F.lit(after) + F.col("hash").bitwiseAND(F.lit(2**61 - 1))).alias("doc_id"))
    groups = near_duplicate_groups(rows.select("doc_id", "doc.text"), words, percent)
    kept = groups.where("n_shingles > 0 and doc_id = component_id").select("doc_id").distinct()
    worded = F.coalesce(F.col("doc.text"), F.lit("")).rlike(r"[^\x20\x09-\x0D]")
    return rows.where(worded).join(kept, "doc_id", "left_semi").dropDuplicates(["doc_id"]).select("doc.*").unionByName(
        rows.where(~worded).select("doc.*"))
