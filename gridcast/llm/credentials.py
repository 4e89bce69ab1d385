"""Secrets in texts: candidates by pattern, and who owns them across the corpus."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridcast.config import materialize
from gridcast.llm.spans import Kind, with_added, with_spans

ASSIGNED = r"""(?i)(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""

CANDIDATES = [
    Kind("assign", ASSIGNED, lambda v: F.length(F.regexp_extract(v, ASSIGNED, 1)) >= 6),
    Kind("access", r"AKIA[A-Z0-9]{16,}+", hint="AKIA"),
    Kind("hex", r"(?<![0-9a-f])[0-9a-f]{24,}+"),
]
#: Owners from which on a value is a copied example, repositories from which on two owners are enough for that
#: and one owner's value no longer looks live, and different characters that a real one has at least.
EXAMPLE_OWNERS, WIDE_REPOSITORIES, MIN_CHARACTERS = 3, 4, 8


def _value(span: Column) -> Column:
    """The secret itself: what is assigned, or the whole match."""
    return F.when(span["kind"] == "assign", F.regexp_extract(span["value"], ASSIGNED, 1)).otherwise(span["value"])


def secrets(docs: DataFrame, repository: Column, owner: Column) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, candidate ``spans``, and ``all_spans`` with a verdict on each.

    Candidate values are hashed and counted over the whole corpus by distinct
    ``repository`` and ``owner``. A value that many owners share, or two owners in
    many repositories, is a copied ``example``; one that a single owner uses in
    few repositories, with mixed characters, looks ``live``; the rest stays
    undecided. The verdict's span covers the value
    alone. A null text counts as empty, a null owner as one owner. Rows that
    repeat a doc_id are taken for the same document.
    """
    rows = docs.select("doc_id", repository.alias("repository"), owner.alias("owner"), F.coalesce("text", F.lit("")).alias("text"))
    found = materialize(with_spans(rows, CANDIDATES).drop("text"), "secret-candidates")
    each = found.select("doc_id", "repository", "owner", F.explode("spans").alias("s")).select(
        "doc_id", "repository", "owner", _value(F.col("s")).alias("value"), F.col("s.end").alias("end")
    ).withColumn("digest", F.sha2("value", 256))
    places = each.select("digest", F.coalesce("repository", F.lit("")).alias("repository"), F.coalesce("owner", F.lit("")).alias("owner")).distinct()
    spread = places.groupBy("digest", "owner").agg(F.count("*").alias("repositories")).groupBy("digest").agg(
        F.count("*").alias("owners"), F.sum("repositories").alias("repositories")
    )
    mixed = F.size(F.array_distinct(F.split("value", ""))) >= MIN_CHARACTERS
    wide = F.col("repositories") >= WIDE_REPOSITORIES
    copied = (F.col("owners") >= EXAMPLE_OWNERS) | ((F.col("owners") > 1) & wide)
    verdict = F.when(copied, "example").when((F.col("owners") == 1) & ~wide & mixed, "live")
    judged = each.join(spread, "digest").withColumn("kind", verdict).where("kind IS NOT NULL")
    start = F.col("end") - F.length("value")
    return with_added(
        found.select("doc_id", "spans"),
        judged.select("doc_id", F.struct(start.alias("start"), F.lit(len(CANDIDATES)).alias("rank"), "end", "kind", F.lit("").alias("value")).alias("span")),
        "all_spans",
    )
