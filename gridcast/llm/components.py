"""Connected components of a link table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridcast.config import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest node reachable from every linked node.

    ``links`` has the long columns ``a`` and ``b``, in any direction, with
    repeats and self-links allowed; rows with a null are ignored. Returns
    ``node`` and ``component``, one row per node that has a link to another.

    Each round points every node's larger neighbours at the smallest one it
    knows (large star), then does the same among its smaller neighbours (small
    star). The graph shrinks to stars in a number of rounds logarithmic in its
    size. Minima are combined before they are shuffled and only joined back, so
    a node with very many links is never gathered in one place. Every round is
    written to the shared checkpoint folder, which also survives lost executors.
    """
    edges = materialize(
        links.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct(),
        "links",
    )
    before = _digest(edges)
    while before[0]:
        edges = materialize(_small_star(_large_star(edges)), "stars")
        after = _digest(edges)
        if after == before:
            break
        before = after
    stars = edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
    return stars.unionByName(stars.select(F.col("component").alias("node"), "component").distinct())


def _digest(edges: DataFrame) -> tuple:
    """Row count and an order-free checksum: equal for equal link sets."""
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first())


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    lowest = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    return both.where("v > u").join(lowest, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    lowest = edges.groupBy("u").agg(F.min("v").alias("m"))
    moved = edges.join(lowest, "u").where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return moved.unionByName(lowest.select("u", F.col("m").alias("v"))).distinct()
