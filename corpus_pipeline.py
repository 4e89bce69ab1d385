"""From raw documents to token ids: filter, deduplicate, decontaminate and encode a text corpus.

Every stage takes the documents that the one before it kept, as a table, and
gives its own to the next through Parquet in the shared checkpoint folder, so a
stage is never computed twice and lost executors cost no more than their tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridcast.config import materialize
from gridcast.llm import decontaminate, lines, quality, queries, simhash


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    model = quality.fit_documents(docs, queries.training_labels(spark, sf_dir, "quality"))
    return quality.drop_rejected(docs, model)


def without_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut multi-line passages that stand in an earlier document; every document stays."""
    return lines.drop_repeated_chunks(docs, count=None)


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document of the smallest id from every near-duplicate group."""
    return simhash.drop_near_duplicates(docs)


def without_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return decontaminate.drop_leaked(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def tokenized(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, with digests of the ids and of the text they decode to."""
    return queries.tokenized(docs, queries.tokenizer_ranks())


STAGES = [
    ("quality classifier", good_quality),
    ("line dedup", without_repeated_lines),
    ("near-duplicate removal", one_of_each_group),
    ("benchmark decontamination", without_benchmark),
    ("byte-level BPE", tokenized),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of a folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
