"""Mix sources to target weights by Poisson replication.

Every document is repeated a number of times drawn from a Poisson distribution whose mean is its source's
repetition rate: target rows over rows there are.  The draw inverts the distribution at a number hashed from
the document and a seed, so it needs no state and gives the same result when a task runs again.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketry.llm.tables import store


def smoothed_weights(docs: DataFrame, power: float = 0.7) -> DataFrame:
    """(source, weight): each source's row count to a power below 1, which lifts small sources."""
    return docs.groupBy("source").agg(F.pow(F.count("*").cast("double"), F.lit(power)).alias("weight"))


def _log_factorial(k: Column) -> Column:
    """ln k!, exact up to 20 and by Stirling's series beyond."""
    wide = F.greatest(k, F.lit(1)).cast("double")
    series = (wide + 0.5) * F.log(wide) - wide + 0.5 * math.log(2 * math.pi) + 1 / (12 * wide) - 1 / (360 * F.pow(wide, 3))
    return F.when(k <= 20, F.log(F.factorial(F.least(k, F.lit(20)).cast("int")).cast("double"))).otherwise(series)


def repetition_rates(docs: DataFrame, weights: DataFrame, rows: int | None = None) -> DataFrame:
    """(source, rate, least, steps): mean repetitions, and the cumulative Poisson chances from `least` copies on.

    rows is the expected size of the mix; by default that of docs.
    """
    counts = docs.groupBy("source").agg(F.count("*").alias("n"))
    wanted = weights.where("weight > 0").groupBy("source").agg(F.sum("weight").alias("weight"))
    rates = store(counts.join(wanted, counts.source.eqNullSafe(wanted.source)).select(counts.source, "n", "weight"), "rates")
    total = rates.agg(F.sum("n"), F.sum("weight")).first()
    scale = (rows if rows is not None else total[0] or 0) / (total[1] or 1)
    rates = rates.select("source", (F.col("weight") * scale / F.col("n")).alias("rate"))
    spread = 12 * F.sqrt("rate") + 24
    span = F.sequence(F.greatest(F.lit(0), F.floor(F.col("rate") - spread)), F.ceil(F.col("rate") + spread))
    chances = rates.where("rate > 0").select("source", "rate", F.explode(span).alias("k"))
    chances = chances.withColumn("p", F.exp(F.col("k") * F.log("rate") - F.col("rate") - _log_factorial(F.col("k"))))
    upto = Window.partitionBy("source").orderBy("k")
    chances = chances.withColumn("chance", F.sum("p").over(upto))
    return chances.groupBy("source", "rate").agg(
        F.min("k").alias("least"), F.sort_array(F.collect_list("chance")).alias("steps"))


def mix_sources(docs: DataFrame, weights: DataFrame, seed: int = 0, rows: int | None = None) -> DataFrame:
    """Repeat and drop documents so that sources reach their target weights, in random order.

    weights has source and weight (any positive scale; repeated sources add up).  A source without a positive
    weight is left out; null is a source like any other.  Adds copy (from 1), replacing a column of that name.
    Equal rows are drawn alike.  An empty table gives an empty result.
    """
    docs = docs.drop("copy")
    rates = store(repetition_rates(docs, weights, rows), "rates").select(
        F.col("source").alias("rated"), F.struct("least", "steps").alias("rate"))
    # The columns of docs stay in one struct until the end, so none can clash with those added here.
    whole = docs.select(F.struct(*docs.columns).alias("doc"))
    # 52 bits of the hash make a number in [0, 1).
    draw = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc.doc_id", "doc.text"), 12) / F.lit(2.0**52)
    copies = F.col("rate.least") + F.size(F.filter("rate.steps", lambda chance: chance <= draw))
    drawn = whole.join(rates, F.col("doc.source").eqNullSafe(F.col("rated"))).select("doc", copies.alias("copies"))
    repeated = drawn.where("copies > 0").select("doc", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))).alias("copy"))
    placed = repeated.withColumn("place", F.xxhash64(F.lit(seed + 1), "doc.doc_id", "doc.text", "copy"))
    return placed.repartition("place").sortWithinPartitions("place").select("doc.*", "copy")
