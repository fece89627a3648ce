"""Toxicity as an ordered severity grade, by cumulative-link regression on the words of a text.

One weight per word is shared by all thresholds between grades: P(grade > k) = sigmoid(words - threshold k).
The expected severity is the sum of these probabilities.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.llm.tables import store
from basketry.llm.words import PUNCTUATION, distinct_terms, mix

MOST_LABELLED = 12_000  # labelled documents that a model is fitted on
ROWS_TOGETHER = 512  # texts whose words a task holds at once
TELLING = 4.0  # least number of standard errors between a word's shares in toxic and in clean texts


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


@dataclass
class SeverityModel:
    """Sorted word hashes with their weights, and the rising thresholds between grades."""

    words: np.ndarray
    weights: np.ndarray
    thresholds: np.ndarray

    def margins(self, terms: list[np.ndarray]) -> np.ndarray:
        """The sum of the weights of each text's distinct words."""
        rows = np.repeat(np.arange(len(terms)), [len(x) for x in terms])
        flat = np.concatenate([np.zeros(0, np.uint64), *terms])
        if not len(self.words):
            return np.zeros(len(terms))
        place = np.minimum(np.searchsorted(self.words, flat), len(self.words) - 1)
        return np.bincount(rows, np.where(self.words[place] == flat, self.weights[place], 0), len(terms))

    def exceeds(self, terms: list[np.ndarray]) -> np.ndarray:
        """One row per text: the probability that its grade lies above each threshold."""
        return _sigmoid(self.margins(terms)[:, None] - self.thresholds)


def telling_words(terms: list[np.ndarray], toxic: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted words whose shares in toxic and clean texts differ for sure, and the difference in standard errors."""
    words, place = np.unique(np.concatenate([np.zeros(0, np.uint64), *terms]), return_inverse=True)
    marked = np.repeat(toxic, [len(x) for x in terms])
    many, few = max(toxic.sum(), 1), max((~toxic).sum(), 1)
    hits, misses = np.bincount(place[marked], minlength=len(words)), np.bincount(place[~marked], minlength=len(words))
    share = (hits + misses) / (many + few)
    score = (hits / many - misses / few) / np.sqrt(np.maximum(share * (1 - share), 1e-9) * (1 / many + 1 / few))
    keep = (abs(score) >= TELLING) & (hits + misses >= 3)
    return words[keep], score[keep]


def without_copies(terms: list[np.ndarray]) -> np.ndarray:
    """Places of texts without near copies of earlier ones, by three min-hashes; words of copies mislead a fit."""
    keys = [tuple(int(mix(x + np.uint64(turn)).min()) for turn in range(3)) if len(x) else i
            for i, x in enumerate(terms)]
    return np.array(sorted({key: i for i, key in reversed(list(enumerate(keys)))}.values()), np.int64)


def grade(terms: list[np.ndarray], toxic: np.ndarray) -> np.ndarray:
    """Severity grades for texts labelled toxic or not: 0 clean; 1 or 2 toxic, 2 with more telling words than most."""
    words, score = telling_words(terms, toxic)
    strong = words[score > 0]
    counts = np.array([len(np.intersect1d(x, strong, assume_unique=True)) for x in terms])
    usual = np.median(counts[toxic]) if toxic.any() else 0
    return np.where(toxic, 1 + (counts > usual), 0)


def fit(terms: list[np.ndarray], grades: np.ndarray, steps: int = 400, decay: float = 1e-4) -> SeverityModel:
    """Fit shared word weights and ordered thresholds by gradient steps on the penalised likelihood."""
    highest = max(int(grades.max(initial=0)), 1)
    words, _ = telling_words(terms, grades > 0)
    rows = np.repeat(np.arange(len(terms)), [len(x) for x in terms])
    flat = np.concatenate([np.zeros(0, np.uint64), *terms])
    place = np.minimum(np.searchsorted(words, flat), max(len(words) - 1, 0))
    known = words[place] == flat if len(words) else np.zeros(len(flat), bool)
    rows, place = rows[known], place[known]
    above = grades[:, None] > np.arange(highest)
    share = np.clip(above.mean(0), 1e-3, 1 - 1e-3)
    values = np.concatenate([np.zeros(len(words)), np.log(1 / share - 1)])
    speed, size = np.zeros_like(values), np.zeros_like(values)
    line = np.arange(len(terms))
    for step in range(1, steps + 1):
        margin = np.bincount(rows, values[:len(words)][place], len(terms))
        chance = _sigmoid(margin[:, None] - values[len(words):])
        edges = np.concatenate([np.ones((len(terms), 1)), chance, np.zeros((len(terms), 1))], 1)
        slopes = edges * (1 - edges)
        likely = np.maximum(edges[line, grades] - edges[line, grades + 1], 1e-9)
        pull = (slopes[line, grades] - slopes[line, grades + 1]) / likely
        gradient = np.zeros_like(values)
        gradient[:len(words)] = -np.bincount(place, pull[rows], len(words)) / len(terms) + decay * values[:len(words)]
        for k in range(highest):
            lower, upper = grades == k + 1, grades == k
            gradient[len(words) + k] = (slopes[lower, k + 1] / likely[lower]).sum() / len(terms) - (
                slopes[upper, k + 1] / likely[upper]).sum() / len(terms)
        speed = 0.9 * speed + 0.1 * gradient
        size = 0.99 * size + 0.01 * gradient**2
        values -= 0.1 * (speed / (1 - 0.9**step)) / (np.sqrt(size / (1 - 0.99**step)) + 1e-6)
        values[len(words):] = np.maximum.accumulate(values[len(words):] + 1e-4 * np.arange(highest))
    return SeverityModel(words, values[:len(words)], values[len(words):])


def fit_on_labels(docs: DataFrame, labels: DataFrame, most: int = MOST_LABELLED) -> SeverityModel:
    """Fit on at most `most` labelled documents, drawn by a hash of doc_id.

    labels has doc_id and toxic (0 or 1).  Rows with a null in either, and labels without a document, take no
    part.  Without labels every text has the grade 0.
    """
    chosen = labels.where("doc_id is not null and toxic is not null").select(
        F.col("doc_id").cast("long").alias("doc_id"), (F.col("toxic") > 0).alias("toxic"))
    chosen = store(chosen.orderBy(F.xxhash64("doc_id"), "doc_id").limit(most), "labels")

    def run(batches):
        for batch in batches:
            terms = [x.view(np.int64) for x in distinct_terms(batch.column(1), PUNCTUATION)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(terms, pa.list_(pa.int64()))],
                                             names=["toxic", "terms"])

    rows = docs.select("doc_id", F.col("text").cast("string")).join(chosen, "doc_id").select(
        "toxic", "text").mapInArrow(run, "toxic boolean, terms array<long>").toArrow()
    if not len(rows):
        return SeverityModel(np.zeros(0, np.uint64), np.zeros(0), np.array([20.0, 20.0]))
    flat = rows["terms"].combine_chunks()
    bounds = flat.offsets.to_numpy()
    values = flat.values.to_numpy().view(np.uint64)
    terms = [values[a:b] for a, b in zip(bounds, bounds[1:])]
    toxic = rows["toxic"].to_numpy().astype(bool)
    chosen = without_copies(terms)
    terms, toxic = [terms[i] for i in chosen], toxic[chosen]
    return fit(terms, grade(terms, toxic))


def score(docs: DataFrame, model: SeverityModel, least_chance: float = 0.15) -> DataFrame:
    """Add severity (expected grade) and toxic (a grade above 0 has at least this chance) to every row.

    The limit is below one half because toxic texts are rare among the labelled ones, so that a short text with
    two telling words would else pass.

    Columns of these names are replaced.  A null or empty text has no words and gets the model's base grade,
    which is clean as long as toxic texts are the minority.
    """
    docs = docs.drop("severity", "toxic").withColumn("text", F.col("text").cast("string"))
    place, shared = docs.columns.index("text"), docs.sparkSession.sparkContext.broadcast(model)

    def run(batches):
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS_TOGETHER):
                part = batch.slice(at, ROWS_TOGETHER)
                chance = shared.value.exceeds(distinct_terms(part.column(place), PUNCTUATION))
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, pa.array(chance.sum(1)), pa.array(chance[:, 0] >= least_chance)],
                    names=[*batch.schema.names, "severity", "toxic"])

    return docs.mapInArrow(run, docs.withColumns(
        {"severity": F.lit(None).cast("double"), "toxic": F.lit(None).cast("boolean")}).schema)
