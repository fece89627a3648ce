"""Ready-to-run jobs over a folder of training-data tables; each takes (spark, data_dir) and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.llm import (
    fingerprints, html_text, license_scan, line_dedup, mixing, ngram_jaccard, sentence_pieces, sharding, simhash,
    toxicity, vector_search,
)


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def piece_model_path() -> str:
    """The SentencePiece model in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def toxicity_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected severity of every document, and whether it is toxic."""
    docs = _table(spark, data_dir, "documents")
    model = toxicity.fit_on_labels(docs, _table(spark, data_dir, "labels"))
    return toxicity.score(docs.select("doc_id", "text"), model).drop("text")


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """The corpus mixed anew so that large sources weigh less than their size, in random order."""
    docs = _table(spark, data_dir, "documents")
    return mixing.mix_sources(docs, mixing.smoothed_weights(docs))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector id."""
    return vector_search.nearest_by_inner_product(_table(spark, data_dir, "embeddings"), "vec_id % 20 = 0")


def lines_dropped(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without lines that ten documents or more share."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    kept = line_dedup.LineIndex.build(docs, min_docs=10).drop_lines(docs)
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every licence notice in the documents."""
    return license_scan.find_licenses(_table(spark, data_dir, "documents"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page."""
    return html_text.extract_main_text(_table(spark, data_dir, "pages"))


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The SentencePiece ids of every document, and the text that they give back."""
    path = piece_model_path()
    pieces = sentence_pieces.encode(_table(spark, data_dir, "documents").select("doc_id", "text"), path).drop("text")
    return sentence_pieces.decode(pieces.withColumn("n_pieces", F.size("pieces")), path)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of every document among texts that share 85 % of their 4-word shingles."""
    return ngram_jaccard.near_duplicate_groups(_table(spark, data_dir, "documents"), words=4, percent=85)


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in 16 shards of near-equal bytes."""
    placed = sharding.shard_by_bytes(_table(spark, data_dir, "documents"), 16)
    return placed.withColumns({"law": F.lit("bytes"), "grown_shard": F.lit(None).cast("int")})


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of every document and of an edited form of it, with their likeness."""
    return fingerprints.fingerprint_with_edits(_table(spark, data_dir, "documents"))


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of every document among fingerprints of 3-word shingles that differ in two bits at most."""
    return simhash.near_duplicate_groups(_table(spark, data_dir, "documents"), words=3, most=2)
