"""Near-duplicate documents by SimHash fingerprints, filtered with a ring of bit segments."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridcast.config import materialize
from gridcast.llm.batches import prepare_workers
from gridcast.llm.components import connected_components

SEED = 42
SEGMENTS = 8
WIDTH = 64 // SEGMENTS
#: Fingerprints in one bucket up to which comparing its pairs is cheaper than listing neighbours.
PAIRWISE_LIMIT = 128


def fingerprint(text: str | None, shingle: int = 3) -> int:
    """64-bit SimHash of a text's word shingles, as a signed integer; 0 without words.

    A-Z are lower-cased and words are separated by ASCII white space. A bit is
    set if more than half of the shingle hashes (repeats included) have it.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    k = min(shingle, len(words))
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], SEED) for a, b in zip(starts[: len(words) - k + 1].tolist(), ends[k - 1 :].tolist())], "<u8")
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 16):  # bounded memory for very long texts
        block = hashes[at : at + (1 << 16)].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(block, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def with_fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """``docs`` with a long column ``simhash`` computed from the whole ``text``."""
    prepare_workers(docs.sparkSession)

    @F.pandas_udf("long")
    def fingerprints(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([fingerprint(t, shingle) for t in texts], dtype="int64")

    return docs.withColumn("simhash", fingerprints("text"))


def _turned(bits: Column, segments: Column) -> Column:
    """The fingerprint's ring of bits, read from a given segment on."""
    by = segments * WIDTH
    return F.when(by == 0, bits).otherwise(
        F.call_function("shiftleft", bits, by).bitwiseOR(F.call_function("shiftrightunsigned", bits, 64 - by))
    )


def near_links(prints: DataFrame, max_bits: int = 2) -> DataFrame:
    """Links ``a``, ``b`` that connect all distinct ``simhash`` values at most ``max_bits`` apart.

    The 64 bits form a ring of eight segments. Two fingerprints that differ in
    at most ``max_bits`` bits have a start on the ring from which every run of
    ``l`` consecutive segments differs in at most ``l * max_bits / 8`` bits. The
    runs with a budget below one bit must be equal, which makes them the join
    key; the longer runs prune the pairs before the full comparison.

    A bucket with more than PAIRWISE_LIMIT fingerprints is not compared in
    pairs. Its members list all values within half the distance instead; two
    members share such a value exactly if they are near, so linking each value's
    members to the smallest one loses no connection and grows linearly.
    """
    if max_bits not in (0, 2):
        raise ValueError("max_bits must be 0 or 2")
    prints = prints.select("simhash").distinct()
    if max_bits == 0:
        return prints.select(F.col("simhash").alias("a"), F.col("simhash").alias("b"))
    budgets = [n * max_bits // SEGMENTS for n in range(1, SEGMENTS + 1)]
    fixed = budgets.count(0)
    slots = prints.withColumn("slot", F.explode(F.sequence(F.lit(0), F.lit(SEGMENTS - 1))))
    chains = slots.withColumn("ring", _turned(F.col("simhash"), F.col("slot"))).withColumn(
        "run", F.shiftrightunsigned("ring", 64 - fixed * WIDTH)
    )
    sizes = chains.groupBy("slot", "run").agg(F.count("*").alias("members")).where("members > 1")
    shared = materialize(chains.join(sizes, ["slot", "run"]), "simhash-buckets")

    few = shared.where(F.col("members") <= PAIRWISE_LIMIT)
    left = few.select("slot", "run", F.col("simhash").alias("a"), F.col("ring").alias("ring_a"))
    right = few.select("slot", "run", F.col("simhash").alias("b"), F.col("ring").alias("ring_b"))
    apart = F.col("ring_a").bitwiseXOR(F.col("ring_b"))
    near = F.col("a") < F.col("b")
    for n in range(fixed + 1, SEGMENTS + 1):
        if n == SEGMENTS or budgets[n] > budgets[n - 1]:  # the longest run of each budget implies the shorter ones
            near &= F.bit_count(F.shiftrightunsigned(apart, 64 - n * WIDTH)) <= budgets[n - 1]
    pairs = left.join(right, ["slot", "run"]).where(near).select("a", "b")

    many = shared.where(F.col("members") > PAIRWISE_LIMIT).select("simhash").distinct()
    around = F.array(F.col("simhash"), *[F.col("simhash").bitwiseXOR(F.lit(1 << i if i < 63 else -(1 << 63))) for i in range(64)])
    balls = many.select("simhash", F.explode(around).alias("center"))
    lowest = balls.groupBy("center").agg(F.min("simhash").alias("b"), F.count("*").alias("n")).where("n > 1").drop("n")
    hubs = balls.join(lowest, "center").where("simhash <> b").select(F.col("simhash").alias("a"), "b")
    return pairs.unionByName(hubs).distinct()


def near_duplicates(docs: DataFrame, shingle: int = 3, max_bits: int = 2) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``simhash`` and ``component_id``.

    ``component_id`` is the smallest doc_id reachable over links between
    documents whose fingerprints differ in at most ``max_bits`` bits. Copies
    share a fingerprint and are never expanded into pairs. A null or empty text
    has fingerprint 0 and links like any other; a null doc_id keeps its row and
    counts as larger than any number; an empty table gives an empty result.
    """
    found = materialize(with_fingerprints(docs.select("doc_id", "text"), shingle).select("doc_id", "simhash"), "simhash")
    firsts = found.groupBy("simhash").agg(F.min("doc_id").alias("first_id"))
    linked = connected_components(near_links(firsts, max_bits))
    classes = firsts.join(linked.withColumnRenamed("node", "simhash"), "simhash", "left").select(
        "simhash", "first_id", F.coalesce("component", "simhash").alias("component")
    )
    lowest = classes.groupBy("component").agg(F.min("first_id").alias("component_id"))
    names = classes.join(lowest, "component").select("simhash", "component_id")
    return found.join(names, "simhash").select("doc_id", "simhash", "component_id")


def drop_near_duplicates(docs: DataFrame, shingle: int = 3, max_bits: int = 2) -> DataFrame:
    """``docs`` with only the document of the smallest doc_id from each near-duplicate group.

    Repeated rows with that doc_id are one document and stay as one row.
    """
    groups = near_duplicates(docs, shingle, max_bits)
    kept = groups.where("doc_id <=> component_id").select(F.col("doc_id").alias("kept_id")).distinct()
    return docs.join(kept, docs["doc_id"].eqNullSafe(kept["kept_id"]), "left_semi").dropDuplicates(["doc_id"])
