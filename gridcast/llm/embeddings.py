"""Near-duplicate vectors by an exact range join over cells around pivots."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridcast.config import materialize, ship_library
from gridcast.llm.components import connected_components

#: Vectors that are compared at a time: one in so many is a pivot, and larger cells are cut into blocks of about this size.
BLOCK = 3000
#: Pivots are rarer where there would be more than this; every task holds all of them.
MOST_PIVOTS = 2000


def _unit(rows: pd.Series) -> np.ndarray:
    found = np.array(rows.tolist(), np.float64)
    return found / np.linalg.norm(found, axis=1, keepdims=True)


def _cells(vectors: np.ndarray, pivots: np.ndarray, radius: float) -> tuple[np.ndarray, np.ndarray]:
    """The nearest pivot of every vector, and which other cells it has to visit.

    A neighbour within ``radius`` can lie in another cell only if the distances
    to both pivots differ by at most twice the radius (triangle inequality), and
    if the plane midway between the pivots is no farther than the radius. Of two
    cells the lower one compares the pair, so vectors only visit lower cells.
    """
    squares = np.maximum(2 - 2 * vectors @ pivots.T, 0)
    home = squares.argmin(axis=1)
    own = squares[np.arange(len(home)), home][:, None]
    between = np.sqrt(np.maximum(2 - 2 * pivots @ pivots.T, 1e-12))[home]
    slack = 1e-9
    near = (np.sqrt(squares) - np.sqrt(own) <= 2 * radius + slack) & (squares - own <= 2 * between * (radius + slack))
    return home, near & (np.arange(len(pivots)) < home[:, None])


def _compare(rows: pd.DataFrame, threshold: float) -> pd.DataFrame:
    """Links of every vector of one comparison, and the smallest vector it is connected to there."""
    rows = rows.sort_values("first_id", kind="stable")
    vectors, home = _unit(rows["embedding"]), rows["home"].to_numpy()
    side, copies = rows["side"].to_numpy(), rows["copies"].to_numpy()
    low, high = side == rows["low"].iloc[0], side == rows["high"].iloc[0]
    linked, others = np.zeros((len(rows), len(rows)), bool), np.flatnonzero(high)
    for part in np.array_split(np.flatnonzero(low), low.sum() // 512 + 1):
        near = (vectors[part] @ vectors[others].T >= threshold) & (home[part, None] | home[others])
        linked[np.ix_(part, others)] |= near
        linked[np.ix_(others, part)] |= near.T
    np.fill_diagonal(linked, False)
    links = linked @ copies.astype(np.float64) if len(rows) < 256 else np.concatenate(
        [linked[at : at + 512] @ copies.astype(np.float64) for at in range(0, len(rows), 512)])
    lowest = np.full(len(rows), -1)
    for start in np.flatnonzero(links):
        if lowest[start] < 0:
            reached = np.zeros(len(rows), bool)
            reached[start] = True
            border = reached.copy()
            while border.any():
                border = linked[border].any(axis=0) & ~reached
                reached |= border
            lowest[reached] = start
    some = links > 0
    ids = rows["first_id"].to_numpy()
    return pd.DataFrame({"first_id": ids[some], "links": links[some].astype(np.int64), "lowest": ids[lowest[some]]})


def near_vectors(vectors: DataFrame, threshold: float = 0.93) -> DataFrame:
    """One row per ``vec_id``: ``n_links``, ``component_id`` and ``kept``.

    Vectors link if their ``label`` is the same and their cosine, in double
    precision, is at least ``threshold``; none is missed. ``n_links`` counts the
    other vectors linked directly, ``component_id`` is the smallest vec_id
    reachable, and the vector of that id is ``kept``. Vectors that are null,
    empty, zero or hold a null or non-finite value link with nothing, nor do
    those without a label or of different lengths. Rows that repeat a vec_id are
    one vector; an empty table gives an empty result.

    Equal vectors are counted before anything is compared, so copies never meet
    in pairs. Each comparison returns link counts and one link per vector, not
    its pairs, so large groups stay linear in what they return.

    Every label has pivots of its own, in number with its vectors, so a label
    that fits one comparison is not split at all.
    """
    spark = vectors.sparkSession
    ship_library(spark)
    vectors = vectors.select("vec_id", "embedding", "label").dropDuplicates(["vec_id"])
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    usable = F.col("label").isNotNull() & finite & F.exists("embedding", lambda x: x != 0)
    key = F.when(usable, F.sha2(F.concat_ws(",", F.col("label").cast("string"), F.col("embedding").cast("array<string>")), 256))
    rows = materialize(vectors.withColumn("same", key), "vectors")
    firsts = rows.where("same IS NOT NULL").groupBy("same").agg(F.min("vec_id").alias("first_id"), F.count("*").alias("copies"))
    firsts = materialize(firsts, "distinct-vectors")
    distinct = rows.join(firsts, (F.col("vec_id") == F.col("first_id")) & (rows["same"] == firsts["same"])).select(
        "first_id", "copies", "label", F.size("embedding").alias("width"), "embedding"
    )
    one_in = max(BLOCK, math.ceil(firsts.count() / MOST_PIVOTS))
    chosen = distinct.where(F.pmod(F.xxhash64("first_id"), F.lit(one_in)) == 0).orderBy("first_id")
    pivots: dict[tuple, list] = {}
    for r in chosen.select(F.col("label").cast("string"), "width", "embedding").collect():
        pivots.setdefault((r["label"], r["width"]), []).append(r["embedding"])
    radius = math.sqrt(max(0.0, 2 - 2 * threshold))

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for (label, width), own in batch.groupby(["label", "width"]):
                centers = pivots.get((label, width)) or [[1.0] + [0.0] * (width - 1)]
                home, visits = _cells(_unit(own["embedding"]), _unit(pd.Series(centers)), radius)
                visits[np.arange(len(home)), home] = True
                row, cell = np.nonzero(visits)
                yield own.iloc[row].assign(cell=cell, home=cell == home[row])

    kinds = "first_id long, copies long, label string, width int, embedding array<double>"
    placed = distinct.select("first_id", "copies", F.col("label").cast("string"), "width", F.col("embedding").cast("array<double>"))
    placed = materialize(placed.mapInPandas(place, kinds + ", cell long, home boolean"), "vector-cells")
    cell = ["label", "width", "cell"]
    at_home, visiting = F.count_if("home"), F.count_if(~F.col("home"))
    blocks = placed.groupBy(*cell).agg(
        F.when(F.count("*") <= BLOCK, 1).otherwise(F.greatest(F.lit(1), F.ceil(at_home / BLOCK))).cast("int").alias("homes"),
        F.when(F.count("*") <= BLOCK, 0).otherwise(F.ceil(visiting / BLOCK)).cast("int").alias("visits"),
    )
    # Visitors of a large cell have blocks of their own, which only meet those of the vectors at home there.
    guest = ~F.col("home") & (F.col("visits") > 0)
    spread = F.xxhash64("first_id", F.lit("block"))
    side = F.when(guest, F.col("homes") + F.pmod(spread, F.greatest("visits", F.lit(1)))).otherwise(F.pmod(spread, "homes")).cast("int")
    met = F.when(guest, F.col("homes")).otherwise(F.col("homes") + F.col("visits"))
    paired = (
        placed.join(blocks, cell).withColumn("side", side).withColumn("other", F.explode(F.sequence(F.lit(0), met - 1)))
        .withColumn("low", F.least("side", "other")).withColumn("high", F.greatest("side", "other")).drop("other", "homes", "visits")
    )
    found = materialize(
        paired.groupBy(*cell, "low", "high").applyInPandas(lambda part: _compare(part, threshold), "first_id long, links long, lowest long"),
        "vector-links",
    )
    counts = found.groupBy("first_id").agg(F.sum("links").alias("links"))
    groups = connected_components(found.select(F.col("first_id").alias("a"), F.col("lowest").alias("b")))
    named = firsts.join(counts, "first_id", "left").join(groups, F.col("first_id") == F.col("node"), "left").select(
        F.col("same").alias("named"), (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("links"),
        F.coalesce("component", "first_id").alias("component"),
    )
    component = F.coalesce("component", "vec_id")
    return rows.join(named, F.col("same") == F.col("named"), "left").select(
        "vec_id", F.coalesce("links", F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"), F.col("vec_id").eqNullSafe(component).alias("kept"),
    )
