"""Column expressions shared by the models and checks."""

from basketry.functions.expressions import (
    any_flag,
    cast_columns,
    indicator,
    metric_or_zero,
    safe_ratio,
)
from basketry.functions.text import normal_name

__all__ = ["any_flag", "cast_columns", "indicator", "metric_or_zero", "normal_name", "safe_ratio"]
