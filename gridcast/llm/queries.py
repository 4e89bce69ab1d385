"""Ready-made jobs: each applies one operator, with production parameters, to a whole table folder."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.llm import bpe, credentials, decontaminate, embeddings, licenses, lines, pii, quality, repeats, simhash, toxicity
from gridcast.llm.spans import counted, listed

RANKS = "byte_bpe_multi_50k.tiktoken"


def _read(spark: SparkSession, sf_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{table}.parquet")


def held_out() -> Column:
    """Documents that no model may learn from: a third of all, by checksum of the id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))


def training_labels(spark: SparkSession, sf_dir: str, label: str) -> DataFrame:
    """``doc_id`` and ``label`` of the labelled documents that models may learn from."""
    return _read(spark, sf_dir, "labels").where(~held_out()).select("doc_id", F.col(label).alias("label"))


def personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Counts and positions of personal data in every document."""
    found = pii.personal_data(_read(spark, sf_dir, "documents"))
    return found.select(
        "doc_id",
        *(counted(F.col("spans"), k.name).alias(f"n_{k.name}") for k in pii.IDENTIFIERS),
        F.sha2(listed(F.col("spans")), 256).alias("base_sha256"),
        listed(F.col("all_spans")).alias("spans"),
    )


def secret_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Counts and positions of secrets in every document; a document's source owns it, per language one repository."""
    found = credentials.secrets(_read(spark, sf_dir, "documents"), F.concat_ws("/", "source", "lang"), F.col("source"))
    return found.select(
        "doc_id",
        *(counted(F.col("spans"), k.name).alias(f"n_{k.name}") for k in credentials.CANDIDATES),
        F.sha2(listed(F.col("spans")), 256).alias("base_sha256"),
        listed(F.col("all_spans")).alias("spans"),
    )


def simhash_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicates(_read(spark, sf_dir, "documents")).select(
        "doc_id", F.lpad(F.lower(F.hex("simhash")), 16, "0").alias("fingerprint"), "component_id"
    )


def toxic_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity score of every document, learned from the labelled ones that are not held out."""
    docs = _read(spark, sf_dir, "documents")
    grammar = toxicity.learn(docs, training_labels(spark, sf_dir, "toxic"))
    return toxicity.with_scores(docs, grammar).select(
        "doc_id", held_out().alias("held_out"), F.col("toxicity").alias("score"), (F.col("toxicity") >= 0.7).cast("int").alias("predicted")
    )


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality score of every document, learned from the labelled ones that are not held out."""
    docs = _read(spark, sf_dir, "documents")
    model = quality.fit_documents(docs, training_labels(spark, sf_dir, "quality"))
    return quality.with_scores(docs, model).select(
        "doc_id", held_out().alias("held_out"), F.col("quality_score").alias("score"), (F.col("quality_score") >= 0.5).cast("int").alias("predicted")
    )


def repeated_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document without the multi-line passages that stand in an earlier one."""
    return lines.drop_repeated_chunks(_read(spark, sf_dir, "documents")).select("doc_id", "chunks_removed", "text")


def tokenizer_ranks(folder: str | None = None) -> list[bytes]:
    """Tokens of the multilingual byte-level vocabulary in ``folder`` (default: environment variable TOKENIZER_DIR)."""
    return bpe.read_ranks(os.path.join(folder or os.environ["TOKENIZER_DIR"], RANKS))


def tokenized(docs: DataFrame, tokens: list[bytes]) -> DataFrame:
    """Every document's token ids, their number and digest, and the digest of the bytes that they decode to."""
    encoded = bpe.encode(docs.select("doc_id", "text"), tokens)
    return bpe.decode(encoded, tokens).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2("packed", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"), "ids",
    )


def tokenized_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Token digests of every document."""
    return tokenized(_read(spark, sf_dir, "documents"), tokenizer_ranks()).drop("ids")


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every benchmark item that a document contains."""
    return decontaminate.find_leaks(_read(spark, sf_dir, "documents"), _read(spark, sf_dir, "benchmark"))


def near_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Links and group of every embedding."""
    return embeddings.near_vectors(_read(spark, sf_dir, "embeddings"))


def repeated_strings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What is left of every document without the byte strings that stand earlier in the corpus."""
    found = repeats.drop_repeats(_read(spark, sf_dir, "documents"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def license_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Licence phrases and notices of every document."""
    found = licenses.with_licenses(_read(spark, sf_dir, "documents"))
    joined = {name: F.array_join(name, ",") for name in ("base_labels", "labels")}
    return found.withColumns(joined).select("doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score")
