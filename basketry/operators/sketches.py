"""Heavy hitters: values that hold at least a given share of all rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.session import checkpoint_root


def heavy_hitters(df: DataFrame, column: str, phi: float = 0.01) -> DataFrame:
    """Values of ``column`` (non-NULL, integer) with frequency at least ``phi`` of all non-NULL rows.

    Returns ``value``, its exact ``count`` and ``rows``, the number of non-NULL
    values.  Each task counts before the shuffle, so a value that fills most of
    the table moves one row per task; the counts spill to disk where they must.
    """
    if not 0 < phi <= 1:
        raise ValueError("need 0 < phi <= 1")
    checkpoint_root(df.sparkSession)
    counts = (df.select(F.col(column).cast("bigint").alias("value")).where("value is not null")
              .groupBy("value").count().checkpoint())
    total = counts.agg(F.sum("count")).first()[0] or 0
    return counts.withColumn("rows", F.lit(total).cast("bigint")).where(F.col("count") >= phi * F.lit(total))
