"""Scalar building blocks: casts, 0/1 indicators, guarded ratios and flags."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def cast_columns(df: DataFrame, schema: StructType, by: Sequence[str] = ()) -> DataFrame:
    """Select the schema's columns, in its order, cast to its types, after the unchanged columns that `by` names."""
    return df.select(*by, *[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def indicator(condition: Column) -> Column:
    """1 when the condition holds, 0 when it is false or NULL."""
    return F.when(condition, F.lit(1)).otherwise(F.lit(0))


def safe_ratio(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator as a double, 0.0 when the denominator is 0 or NULL."""
    return (F.when(F.coalesce(denominator, F.lit(0)) == 0, F.lit(0.0))
            .otherwise(numerator.cast("double") / denominator.cast("double")))


def any_flag(count: Column) -> Column:
    """True when a conditional count is positive; never NULL."""
    return F.coalesce(count, F.lit(0)) > 0


def metric_or_zero(metric: Column) -> Column:
    """A NULL metric (for example the sum over an empty table) read as 0."""
    return F.coalesce(metric, F.lit(0))
