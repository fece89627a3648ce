"""basketry: grocery-basket analytics on Spark.

Raw order snapshots are loaded against declared schemas and keys, gated by
data-quality checks, and turned into order and basket-line facts, a product
dimension and reorder KPIs.  Every step is a DataFrame transformation, so
Catalyst plans it and Spark runs it across the cluster.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
