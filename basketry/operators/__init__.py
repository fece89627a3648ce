"""Generic relational operators that take any table and column list."""

from basketry.operators.aggregates import duplicate_key_groups, row_counts
from basketry.operators.filters import any_null, any_null_condition, outside_domain, outside_domain_condition
from basketry.operators.joins import orphan_rows

__all__ = ["any_null", "any_null_condition", "duplicate_key_groups", "orphan_rows", "outside_domain",
           "outside_domain_condition", "row_counts"]
