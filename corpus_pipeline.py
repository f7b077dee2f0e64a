"""From raw documents to training data: identify, filter, deduplicate, mix and encode.

Each stage takes ``(spark, docs, tables_dir)`` and works on all that the stage
before it kept.  All but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm import language, mixing, pieces, queries, simhash, toxicity
from ledgerline.session import new_run_dir
from ledgerline.sources.tables import read_table


def identify_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents without any language."""
    return language.determined(docs, language.fit(docs, pieces.read_model()))


def filter_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that resemble toxic examples."""
    return toxicity.acceptable(docs, queries.learn_toxicity(docs, spark, tables_dir), queries.TOXIC_FROM)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return simhash.deduplicate(docs, words=3, max_distance=2)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Order documents along the curriculum, each as often as its source's target asks."""
    return mixing.curriculum(docs, queries.source_schedule)


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of every document, in training order within the files."""
    encoded = pieces.with_ids(docs.select("doc_id", "source", "text"), pieces.read_model())
    return encoded.select("doc_id", "source", "ids", F.size("ids").alias("n_tokens"))


STAGES = [
    ("language identification", identify_language),
    ("toxicity", filter_toxic),
    ("near copies", drop_near_copies),
    ("source mix", mix_sources),
    ("encoding", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the stored documents; each stage's result is written and read again."""
    folder = new_run_dir(spark, "corpus")
    docs = read_table(spark, tables_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
