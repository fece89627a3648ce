"""Shards of near-equal bytes from a k-d tree over document metadata.

The tree is split level by level at the weighted median of each node's widest dimension.  Medians come from
histograms that Spark aggregates for all nodes at once and refines until they are exact enough.  All dimensions
derive from the text, so equal texts stay together unless they are too many for a balanced split.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from basketry.llm.tables import store

CELLS = 4096
SLOT_ROWS = 50_000  # rows that are numbered together


@dataclass
class Split:
    """Rows below `at` on a dimension go left, and of those at it the share `tied`, by a hash of doc_id."""

    dimension: int
    at: float
    tied: float


def metadata(docs: DataFrame) -> DataFrame:
    """doc_id, size (UTF-8 bytes of the text plus 1), text_crc32, and the positions along three dimensions.

    The dimensions are the size, the bytes per character (which tells scripts apart) and the checksum.  The
    checksum also orders texts that are equal on another dimension.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    size, crc = F.octet_length(text).cast("long") + 1, F.crc32(F.encode(text, "UTF-8"))
    ratio = F.round(1000.0 * size / (F.char_length(text) + 1))
    fine = crc / F.lit(2.0**32)
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), size.alias("size"), crc.alias("text_crc32"),
                       F.array(size + fine, ratio + fine, crc.cast("double")).alias("position"))


def _leaf(splits: dict[int, Split], node: int = 1) -> Column:
    """The node that a row of metadata falls into; the children of node n are 2n and 2n + 1."""
    if node not in splits:
        return F.lit(node)
    split = splits[node]
    place = F.col("position")[split.dimension]
    share = F.shiftrightunsigned(F.xxhash64(F.lit(node), "doc_id"), 12) / F.lit(2.0**52)
    left = (place < split.at) | ((place == split.at) & (share < split.tied))
    return F.when(left, _leaf(splits, 2 * node)).otherwise(_leaf(splits, 2 * node + 1))


def _values(spark: SparkSession, columns: str, rows: list[tuple]) -> DataFrame:
    body = ", ".join("(" + ", ".join(f"{x!r}D" if isinstance(x, float) else str(x) for x in row) + ")" for row in rows)
    return spark.sql(f"SELECT * FROM VALUES {body} AS t({columns})")


def split_tree(rows: DataFrame, shards: int, tolerance: float = 0.001, together: float = 0.01) -> tuple[dict[int, Split], list[int]]:
    """Splits of metadata rows into shards of equal bytes, and the leaves in order.

    Equal texts stay together unless they have more than `together` times a shard's bytes; larger groups are cut.
    Each split is off by at most tolerance times a shard's bytes, or half of such a group.  The tree becomes one
    expression, which suits up to some thousand shards.
    """
    spark, splits, leaves = rows.sparkSession, {}, {1: shards}
    spans = [F.stddev_pop(F.col("position")[i]) for i in range(3)]
    whole = None
    while any(count > 1 for count in leaves.values()):
        placed = rows.withColumn("node", _leaf(splits))
        stats = {row.node: row for row in placed.groupBy("node").agg(
            F.sum("size").alias("bytes"), F.array(*spans).alias("span"),
            *(F.struct(F.min(F.col("position")[i]), F.max(F.col("position")[i])).alias(f"range{i}") for i in range(3))).collect()}
        if not stats:
            break
        whole = whole or stats[1]
        slack = tolerance * whole.bytes / shards
        open_, level = {}, {node: count for node, count in leaves.items() if count > 1}
        for node, count in level.items():
            if node in stats:
                own = stats[node]
                widths = [own.span[i] / (whole.span[i] or 1) for i in range(3)]
                dimension = max(range(3), key=lambda i: (widths[i] if own[f"range{i}"][0] < own[f"range{i}"][1] else -1, -i))
                low, high = own[f"range{dimension}"]
                open_[node] = (dimension, low, high, own.bytes * (count // 2) / count)
            else:
                splits[node] = Split(0, 0.0, 0.0)
        while open_:
            # Sum the bytes in equal cells of each node's range and go on in the cell that holds the median.
            ranges = _values(spark, "node, dimension, low, high, goal", [(node, *x) for node, x in open_.items()])
            inside = placed.join(F.broadcast(ranges), "node").withColumn("place", F.element_at("position", F.col("dimension") + 1))
            inside = inside.where("place between low and high").withColumn("cell", F.expr(
                f"if(high > low, cast(floor((place - low) / (high - low) * {CELLS}) as int), 0)"))
            cells = inside.groupBy("node", "cell").agg(F.sum("size").alias("bytes"), F.min("place").alias("low"),
                                                       F.max("place").alias("high"), F.first("goal").alias("goal"))
            upto = Window.partitionBy("node").orderBy("cell")
            cells = cells.withColumn("total", F.sum("bytes").over(upto)).where("total >= goal or total is null")
            for row in cells.groupBy("node").agg(F.min_by(F.struct("bytes", "low", "high", "goal", "total"), "cell").alias("cell")).collect():
                cell, dimension = row.cell, open_[row.node][0]
                before = cell.total - cell.bytes
                if cell.bytes <= slack:
                    splits[row.node] = Split(dimension, cell.low, 0.0)
                elif cell.low == cell.high:
                    share = (cell.goal - before) / cell.bytes
                    whole_group = cell.bytes <= together * whole.bytes / shards
                    splits[row.node] = Split(dimension, cell.low, float(share > 0.5) if whole_group else share)
                else:
                    open_[row.node] = (dimension, cell.low, cell.high, cell.goal - before)
            open_ = {node: x for node, x in open_.items() if node not in splits}
        for node, count in level.items():
            del leaves[node]
            leaves |= {2 * node: count // 2, 2 * node + 1: count - count // 2}
    return splits, sorted(leaves, key=lambda node: f"{node:b}")


def with_shard(rows: DataFrame, splits: dict[int, Split], leaves: list[int]) -> DataFrame:
    """Add the shard number, from 0, to rows of metadata."""
    numbers = F.create_map(*(F.lit(x) for pair in zip(leaves, range(len(leaves))) for x in pair))
    return rows.withColumn("shard", numbers[_leaf(splits)])


def shard_by_bytes(docs: DataFrame, shards: int = 16) -> DataFrame:
    """Put every document into one of the shards 0 to shards - 1 so that their bytes are near equal.

    Returns doc_id, size, text_crc32, shard and slot, the row's gapless number in its shard from 0.  A null text
    is an empty one.  Repeated rows each have a slot.  An empty table gives an empty result.
    """
    rows = store(metadata(docs), "metadata")
    placed = with_shard(rows, *split_tree(rows, shards)).drop("position")
    parts = 1 + rows.count() // SLOT_ROWS
    placed = placed.withColumn("part", F.pmod(F.xxhash64("doc_id", "text_crc32"), F.lit(parts)))
    counts = placed.groupBy("shard", "part").count()
    before = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("shard", "part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("start"))
    number = F.row_number().over(Window.partitionBy("shard", "part").orderBy("doc_id", "text_crc32", "size"))
    return placed.withColumn("number", number).join(store(starts, "slots"), ["shard", "part"]).select(
        "doc_id", "size", "text_crc32", "shard", (F.col("start") + F.col("number") - 1).alias("slot"))
