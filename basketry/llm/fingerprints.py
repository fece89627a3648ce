"""I-Match fingerprints: hashes of a document's telling terms under many randomised lexicon subsets.

Terms that are very common or very rare in the corpus say little about a document's identity, so only terms
within a band of inverse document frequency count.  The distinct terms are sorted and hashed once for every
lexicon subset; small subsets survive edits that change other terms, so the share of equal hashes tells how
alike two texts are.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketry.llm.tables import store
from basketry.llm.words import distinct_terms, mix

SUBSETS = 32  # lexicon subsets of each size
SHARES = (32, 256, 2048)  # a subset holds one in so many terms; short texts need large subsets
ROWS_TOGETHER = 256
COUNT_WINDOW = 1 << 21  # terms that a task counts together


def lexicon(docs: DataFrame, rarest: float = 0.001, commonest: float = 0.1) -> np.ndarray:
    """Sorted hashes of the terms that between these shares of all documents hold.

    Counts cover all documents.  The lexicon has at most (mean distinct terms per document) / rarest
    terms, whatever the size of the corpus.
    """
    def count(batches):
        held: list[np.ndarray] = []
        size = rows = 0

        def flush():
            values, counts = np.unique(np.concatenate([np.zeros(0, np.uint64), *held]), return_counts=True)
            return pa.record_batch([pa.array([None, *values.view(np.int64).tolist()], pa.int64()),
                                    pa.array(np.append(rows, counts), pa.int64())], names=["term", "docs"])

        for batch in batches:
            for terms in distinct_terms(batch.column(0)):
                held.append(terms)
                size, rows = size + len(terms), rows + 1
                if size >= COUNT_WINDOW:
                    yield flush()
                    held, size, rows = [], 0, 0
        yield flush()

    counted = docs.select("text").mapInArrow(count, "term long, docs long").groupBy("term").agg(
        F.sum("docs").alias("docs"))
    counted = store(counted, "terms")
    total = counted.where("term is null").agg(F.sum("docs")).first()[0] or 0
    chosen = counted.where("term is not null").where(
        F.col("docs").between(max(2, rarest * total), max(2, commonest * total))).select("term")
    return np.sort(chosen.toArrow()["term"].to_numpy().view(np.uint64))


def fingerprint(terms: list[np.ndarray], chosen: np.ndarray) -> np.ndarray:
    """One row of subset hashes for each list of distinct terms; 0 where a subset holds none of them.

    A text without a term of the lexicon is described by all its terms.
    """
    hashes = np.zeros((len(terms), len(SHARES) * SUBSETS), np.uint64)
    rows = np.repeat(np.arange(len(terms)), [len(x) for x in terms])
    flat = np.concatenate([np.zeros(0, np.uint64), *terms])
    if len(chosen):
        known = chosen[np.minimum(np.searchsorted(chosen, flat), len(chosen) - 1)] == flat
        known |= np.bincount(rows, known, len(terms))[rows] == 0
        rows, flat = rows[known], flat[known]
    for level, share in enumerate(SHARES):
        drawn = mix(flat + np.uint64(level + 1))
        subset = (drawn % np.uint64(share)).astype(np.int64)
        inside = subset < SUBSETS
        np.add.at(hashes, (rows[inside], level * SUBSETS + subset[inside]), mix(drawn[inside]) | np.uint64(1))
    return np.where(hashes > 0, (mix(hashes) >> np.uint64(48)) | np.uint64(1), np.uint64(0)).astype(">u2")


def likeness(one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Share of equal subset hashes, row by row, among subsets that hold a term of either text.

    It is taken from the largest subsets that leave some empty; only those can tell small changes.  Two
    texts without terms are alike.
    """
    shape = (len(one), len(SHARES), SUBSETS)
    one, other = one.reshape(shape), other.reshape(shape)
    filled = ((one > 0) | (other > 0)).sum(2)
    equal = ((one == other) & (one > 0)).sum(2)
    level = np.argmax(np.concatenate([filled[:, :-1] <= SUBSETS * 3 // 4, np.ones((len(one), 1), bool)], 1), 1)
    line = np.arange(len(one))
    filled, equal, none = filled[line, level], equal[line, level], filled.sum(1) == 0
    return np.where(none, 1.0, equal / np.maximum(filled, 1))


def _compare(ids: list, texts: list[str], following: list[str], chosen: np.ndarray) -> dict[str, pa.Array]:
    edited = []
    for text, after in zip(texts, following):
        half = len(text) // 2
        edited.append(text[:len(text) - half] + after[:half])
    own, changed, after = (fingerprint(distinct_terms(pa.array(x, pa.large_string())), chosen)
                           for x in (texts, edited, following))
    return {
        "doc_id": pa.array(ids, pa.int64()),
        "n_chars": pa.array([len(x) for x in texts], pa.int64()),
        "edited_sha256": pa.array([hashlib.sha256(x.encode()).hexdigest() for x in edited], pa.string()),
        "fingerprint": pa.array([x.tobytes().hex() for x in own], pa.string()),
        "edited_fingerprint": pa.array([x.tobytes().hex() for x in changed], pa.string()),
        "near_edited": pa.array(likeness(own, changed)), "near_next": pa.array(likeness(own, after)),
    }


RESULT = ("doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
          "near_edited double, near_next double")


def fingerprint_with_edits(docs: DataFrame, rarest: float = 0.001, commonest: float = 0.1) -> DataFrame:
    """Fingerprint every text and an edited form of it, and tell how alike they are.

    In the edited form the last half of the characters (rounded down) gives way to as many from the start of
    the next document by rising doc_id; the first document follows the last one.  near_edited and near_next
    are the likeness to the edited text and to the next document.

    A null text counts as empty.  Equal texts have equal fingerprints.  Rows without doc_id come first;
    repeated ids follow one another by text.  An empty table gives an empty result.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"),
                       F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    shared = docs.sparkSession.sparkContext.broadcast(lexicon(docs, rarest, commonest))

    def run(batches):
        """Results for all rows but the partition's last one; the first and last texts are passed on."""
        part = TaskContext.get().partitionId()
        ids, texts, first = [], [], None

        def rows(made: dict, edge=None, text=None):
            count = len(made["doc_id"])
            made = made | {"part": pa.array([part] * count, pa.int32()), "edge": pa.array([edge] * count, pa.string()),
                           "text": pa.array([text] * count, pa.string())}
            return pa.RecordBatch.from_arrays(list(made.values()), names=list(made))

        def passed_on(edge, row):
            empty = _compare([], [], [], shared.value)
            return rows({k: pa.array([row[0]] if k == "doc_id" else [None], v.type) for k, v in empty.items()},
                        edge, row[1])

        for batch in batches:
            for at in range(0, batch.num_rows, ROWS_TOGETHER):
                piece = batch.slice(at, ROWS_TOGETHER)
                ids += piece.column(0).to_pylist()
                texts += piece.column(1).to_pylist()
                first = first or (ids[0], texts[0])
                yield rows(_compare(ids[:-1], texts[:-1], texts[1:], shared.value))
                ids, texts = ids[-1:], texts[-1:]
        if first:
            yield passed_on("first", first)
            yield passed_on("last", (ids[0], texts[0]))

    ordered = docs.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    made = store(ordered.mapInArrow(run, RESULT + ", part int, edge string, text string"), "fingerprints")

    # Only the last text of each partition still lacks its successor: the next partition's first text.
    firsts = made.where("edge = 'first'").select("part", F.col("text").alias("following"))
    order = Window.orderBy("part")
    after = firsts.select("part", F.lead("part").over(order).alias("next"), F.first("part").over(order).alias("start"))
    after = after.select("part", F.coalesce("next", "start").alias("next"))
    lasts = made.where("edge = 'last'").select("doc_id", "text", "part").join(after, "part").join(
        firsts.withColumnRenamed("part", "next"), "next").select("doc_id", "text", "following")

    def finish(batches):
        for batch in batches:
            made = _compare(*(batch.column(i).to_pylist() for i in range(3)), shared.value)
            yield pa.RecordBatch.from_arrays(list(made.values()), names=list(made))

    columns = [name.split()[0] for name in RESULT.split(", ")]
    return made.where("edge is null").select(columns).unionByName(lasts.mapInArrow(finish, RESULT))
