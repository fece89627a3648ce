"""Intermediate tables in the shared folder, and connected components over an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.session import fresh_folder


def store(df: DataFrame, label: str) -> DataFrame:
    """Write df as Parquet below the shared checkpoint folder and read it back.

    This cuts lineage so that a lost executor costs one stage, and later plans see real table sizes.
    """
    spark = df.sparkSession
    path = fresh_folder(spark, label)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of edges (a, b); the component is its smallest node.

    Alternates two steps until nothing changes: every node's larger neighbours, then its smaller
    ones, are tied to the smallest node it knows.  Minima are aggregated before the join back, so a
    node with very many neighbours never gathers them in one place.
    """
    edges = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    edges = store(edges, "edges")
    seen = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        larger = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        larger = larger.where("a <> b").distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("low"))
        smaller = larger.join(least, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        edges = store(smaller.where("a <> b").unionByName(least.select("a", F.col("low").alias("b"))).distinct(),
                      "edges")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == seen:
            break
        seen = now
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
