"""Nearest neighbours by inner product with a hierarchical k-means tree.

The tree is fitted on a bounded sample; every vector is then filed under its leaf.  A query walks the tree best
bin first: a priority queue always opens the node whose centre is nearest.  How many leaves a query visits is
calibrated on the sample, by widening the visits until the wanted recall is reached.

Leaves are visited in rounds that grow.  A round returns only vectors that can still enter a query's best ones, so
the rows of a query hardly grow with the number of leaves.
"""

from __future__ import annotations

import heapq
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketry.llm.tables import store

SAMPLE = 20_000  # vectors that the tree is fitted on
CALIBRATION = 200  # sampled vectors used as queries to set the number of leaf visits
BRANCHES = 8
LEAF_VECTORS = 1000  # vectors meant for a leaf
MOST_LEAVES = 2000
BLOCK = 2048  # vectors or queries compared at once
GROWTH = 4  # each round brings a query's visited leaves to this many times those before


@dataclass
class Node:
    centre: np.ndarray
    leaf: int = -1
    children: list[Node] = field(default_factory=list)


class KMeansTree:
    """Search for the largest inner product becomes a search for the smallest distance with one more
    coordinate, which brings all stored vectors to the same length."""

    def __init__(self, sample: np.ndarray, longest: float, leaf_size: int, seed: int = 0):
        self.longest, self.leaves = longest, 0
        self.random = np.random.default_rng(seed)
        points = self.lifted(sample)
        self.root = self._grow(points, points.mean(0), leaf_size)
        self.visits = 1

    def lifted(self, vectors: np.ndarray) -> np.ndarray:
        rest = np.sqrt(np.maximum(self.longest**2 - (vectors**2).sum(1), 0))
        return np.concatenate([vectors, rest[:, None]], 1)

    def _grow(self, points: np.ndarray, centre: np.ndarray, leaf_size: int) -> Node:
        node = Node(centre)
        if len(points) > leaf_size:
            centres = points[self.random.choice(len(points), min(BRANCHES, len(points)), replace=False)]
            for _ in range(10):
                nearest = self._nearest(points, centres)
                centres = np.array([points[nearest == i].mean(0) for i in np.unique(nearest)])
            nearest = self._nearest(points, centres)
            used = np.unique(nearest)
            if len(used) > 1:
                node.children = [self._grow(points[nearest == i], centres[i], leaf_size) for i in used]
        if not node.children:
            node.leaf, self.leaves = self.leaves, self.leaves + 1
        return node

    @staticmethod
    def _nearest(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
        return (points @ centres.T - (centres**2).sum(1) / 2).argmax(1)

    def leaf_of(self, vectors: np.ndarray) -> np.ndarray:
        """The leaf under which each vector is filed."""
        points, found = self.lifted(vectors), np.zeros(len(vectors), np.int32)
        open_ = [(self.root, np.arange(len(vectors)))]
        while open_:
            node, rows = open_.pop()
            if not node.children:
                found[rows] = node.leaf
            elif len(rows):
                nearest = self._nearest(points[rows], np.array([child.centre for child in node.children]))
                open_ += [(child, rows[nearest == i]) for i, child in enumerate(node.children)]
        return found

    def leaves_by_nearness(self, query: np.ndarray):
        """Leaf numbers in the order in which best-bin-first search reaches them."""
        target = np.append(query * (self.longest / (np.linalg.norm(query) or 1)), 0)
        queue = [(0.0, 0, self.root)]
        pushed = 0
        while queue:
            _, _, node = heapq.heappop(queue)
            if not node.children:
                yield node.leaf
                continue
            for child in node.children:
                pushed += 1
                heapq.heappush(queue, (float(((child.centre - target)**2).sum()), pushed, child))

    def calibrate(self, sample: np.ndarray, neighbours: int, recall: float) -> None:
        """Widen the visits until sampled queries find this share of their true neighbours in the sample."""
        queries = sample[:CALIBRATION]
        scores = queries @ sample.T
        scores[np.arange(len(queries)), np.arange(len(queries))] = -np.inf
        true = np.argsort(-scores, 1)[:, :min(neighbours, len(sample) - 1)]
        place = np.zeros((len(queries), self.leaves), np.int64)
        for i, query in enumerate(queries):
            place[i, list(self.leaves_by_nearness(query))] = np.arange(self.leaves)
        needed = np.take_along_axis(place, self.leaf_of(sample)[true], 1)
        while self.visits < self.leaves and (needed < self.visits).mean() < recall:
            self.visits += 1


def _matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy().reshape(len(column), -1)


def _usable(vectors: DataFrame) -> DataFrame:
    """Rows with an id and a finite vector other than zero, of the length that most of these have."""
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("vector"))
    rows = rows.where("vec_id is not null and exists(vector, x -> x <> 0)"
                      " and forall(vector, x -> x is not null and abs(x) < double('infinity'))")
    length = rows.groupBy(F.size("vector").alias("length")).count().orderBy(F.desc("count"), "length").first()
    return rows.where(F.size("vector") == (length.length if length else 0))


def nearest_by_inner_product(vectors: DataFrame, queries: str, neighbours: int = 20, recall: float = 0.95) -> DataFrame:
    """For each row that the SQL condition `queries` picks, its nearest rows among all others.

    vectors has vec_id and embedding.  Returns query_id, rank (from 1), vec_id and score, the inner product in
    double precision; ties go to the smaller vec_id.  Vectors that are null, zero, hold a null or non-finite
    component, or differ in length from most, take no part.  Repeated ids count as rows of their own, but a
    query never finds its own id.  With fewer candidates than neighbours, all are returned.
    """
    rows = _usable(vectors)
    spark = rows.sparkSession
    whole = rows.agg(F.count("*").alias("n"), F.sqrt(F.max(
        F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x))).alias("longest")).first()
    schema = "query_id long, vec_id long, score double"
    if not whole.n:
        return spark.createDataFrame([], schema).selectExpr("query_id", "1 as rank", "vec_id", "score")
    sample = _matrix(rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE).toArrow()["vector"])
    leaves = min(MOST_LEAVES, max(1, whole.n // LEAF_VECTORS))
    tree = KMeansTree(sample, whole.longest, max(2, 2 * len(sample) // leaves))
    tree.calibrate(sample, neighbours, recall)
    shared = spark.sparkContext.broadcast(tree)

    def file(batches):
        for batch in batches:
            if batch.num_rows:
                leaf = pa.array(shared.value.leaf_of(_matrix(batch.column(1))))
                yield pa.RecordBatch.from_arrays([leaf, *batch.columns], names=["leaf", "vec_id", "vector"])

    filed = store(rows.mapInArrow(file, "leaf int, vec_id long, vector array<double>"), "vectors")
    counts = {row.leaf: row["count"] for row in filed.groupBy("leaf").count().collect()}

    def visit(batches):
        for batch in batches:
            found = []
            for query in _matrix(batch.column(1)) if batch.num_rows else ():
                held, chosen = 0, []
                for leaf in shared.value.leaves_by_nearness(query):
                    if len(chosen) >= shared.value.visits and held > neighbours:
                        break
                    chosen.append(leaf)
                    held += counts.get(leaf, 0)
                found.append(chosen)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found, pa.list_(pa.int32()))],
                                             names=["query_id", "query", "leaves"])

    asked = filed.where(queries).select(F.col("vec_id").alias("query_id"), F.col("vector").alias("query"))
    asked = store(asked.dropDuplicates(["query_id"]).mapInArrow(
        visit, "query_id long, query array<double>, leaves array<int>"), "queries")
    most = asked.agg(F.max(F.size("leaves"))).first()[0] or 0
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    best, visited = None, 0
    while visited < most:
        upto = max(1, GROWTH * visited)
        round_ = asked.select("query_id", "query", F.explode(F.slice("leaves", visited + 1, upto - visited)).alias("leaf"))
        if best is None:
            round_ = round_.withColumn("least", F.lit(float("-inf")))
        else:
            least = best.where(F.col("rank") == neighbours).select("query_id", F.col("score").alias("least"))
            round_ = round_.join(least, "query_id", "left").fillna(float("-inf"), "least")
        found = _compare(store(round_, "visits"), filed, counts, neighbours)
        if best is not None:
            found = found.unionByName(best.drop("rank"))
        best = store(found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= neighbours), "nearest")
        visited = upto
    if best is None:
        best = spark.createDataFrame([], f"{schema}, rank int")
    return best.select("query_id", "rank", "vec_id", "score")


def _compare(asked: DataFrame, filed: DataFrame, counts: dict[int, int], neighbours: int) -> DataFrame:
    """The best vectors of each (query, leaf) that score at least `least`: query_id, vec_id and score.

    The vectors of a leaf and the queries that ask for it are cut into blocks; each pair of blocks is one group.
    """
    askers = {row.leaf: row["count"] for row in asked.groupBy("leaf").count().collect() if row.leaf in counts}
    if not askers:
        return asked.sparkSession.createDataFrame([], "query_id long, vec_id long, score double")

    def blocks(sizes):
        return F.create_map(*(F.lit(x) for leaf in askers for x in (leaf, 1 + sizes[leaf] // BLOCK)))[F.col("leaf")]

    def numbers(n):
        return F.explode(F.sequence(F.lit(0), n - 1))

    asking = asked.where(blocks(askers).isNotNull()).select(
        "leaf", F.pmod(F.xxhash64("query_id"), blocks(askers)).cast("int").alias("turn"),
        numbers(blocks(counts)).alias("part"), "query_id", "query", "least")
    held = filed.where(blocks(askers).isNotNull()).select(
        "leaf", numbers(blocks(askers)).alias("turn"),
        F.pmod(F.xxhash64("vec_id"), blocks(counts)).cast("int").alias("part"), "vec_id", "vector")

    def compare(asking: pa.Table, held: pa.Table) -> pa.Table:
        result = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], [np.zeros(0)]
        if len(asking) and len(held):
            wanted, stored, ids = _matrix(asking["query"]), _matrix(held["vector"]), held["vec_id"].to_numpy()
            rough = wanted @ stored.T
            for query_id, query, least, scores in zip(
                    asking["query_id"].to_pylist(), wanted, asking["least"].to_pylist(), rough):
                scores[ids == query_id] = -np.inf
                if len(scores) > neighbours:
                    least = max(least, np.partition(scores, -neighbours)[-neighbours])
                near = np.flatnonzero((scores >= least - 1e-9 * max(1.0, abs(least))) & (scores > -np.inf)
                                      if least > -np.inf else scores > -np.inf)
                exact = (stored[near] * query).sum(1)  # the same sum for equal vectors, so that ties are ties
                best = np.lexsort((ids[near], -exact))[:neighbours]
                result[0].append(np.full(len(best), query_id))
                result[1].append(ids[near][best])
                result[2].append(exact[best])
        return pa.table(dict(zip(("query_id", "vec_id", "score"), map(np.concatenate, result))))

    keys = ["leaf", "turn", "part"]
    return asking.groupBy(*keys).cogroup(held.groupBy(*keys)).applyInArrow(compare, "query_id long, vec_id long, score double")
