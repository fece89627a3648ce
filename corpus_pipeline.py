"""From raw documents to encoded training rows, in five stages.

Each stage takes (spark, docs, sf_dir) and returns a DataFrame.  It is written as Parquet and read again as the
next stage's docs, so a lost executor or a stopped run never costs more than one stage.

An empty table passes through every stage.  Texts without words, null ones included, are clean and no copies of each
other, so they reach the end as rows without pieces; no stage takes a row away for being empty.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.llm import line_dedup, mixing, ngram_jaccard, sentence_pieces, toxicity
from basketry.llm.queries import piece_model_path
from basketry.llm.tables import store


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that the severity model takes for clean; repeated rows are judged alike."""
    model = toxicity.fit_on_labels(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return toxicity.score(docs, model).where("not toxic").select(docs.columns)


def drop_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep lines that ten documents or more share in the first of them only; every document stays.

    Documents without doc_id can't be first, so they don't count as holders of a line.
    """
    index = line_dedup.LineIndex.build(docs.where("doc_id is not null"), min_docs=10)
    kept = index.drop_lines(docs, keep_first=True)
    return kept.withColumn("n_chars", F.char_length("text").cast("long")).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group that shares 80 % of its 5-word shingles, and every text without words.

    Rows without doc_id stay only where no row with one is in their group.
    """
    return ngram_jaccard.one_per_group(docs).select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat documents so that small sources gain weight, in random order.

    A null source is one like any other.  Equal rows are repeated alike.
    """
    return mixing.mix_sources(docs, mixing.smoothed_weights(docs)).select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add the SentencePiece ids of every text; a null text has none."""
    return sentence_pieces.encode(docs, piece_model_path())


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_shared_lines),
    ("near duplicates", drop_near_duplicates),
    ("mix sources", mix_sources),
    ("encode", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table and return the last one's rows."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
