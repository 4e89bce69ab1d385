"""Arithmetic on keyed time intervals, each from its start up to but without its end."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def subtract_intervals(wanted: DataFrame, covered: DataFrame, keys: list[str]) -> DataFrame:
    """Per ``keys``, the longest stretches inside wanted intervals and outside covered ones.

    Both tables have ``keys``, ``start`` and ``end``. Intervals may overlap, touch
    and repeat; those that end no later than they start are empty. Stretches that
    touch are one. Interval ends are counted before they are shuffled, so a span
    that was asked for very many times costs two rows.
    """
    def ends(rows: DataFrame, wants: int, covers: int) -> DataFrame:
        def end(at: str, sign: int):
            return F.struct(F.col(at).alias("at"), F.lit(sign * wants).alias("wants"), F.lit(sign * covers).alias("covers"))

        return rows.where("start < end").select(*keys, F.inline(F.array(end("start", 1), end("end", -1))))

    steps = ends(wanted, 1, 0).unionByName(ends(covered, 0, 1)).groupBy(*keys, "at").agg(
        F.sum("wants").alias("wants"), F.sum("covers").alias("covers"))
    order = Window.partitionBy(*keys).orderBy("at")
    missing = (F.sum("wants").over(order) > 0) & (F.sum("covers").over(order) == 0)
    states = steps.withColumn("missing", missing)
    turns = states.withColumn("before", F.lag("missing", 1, False).over(order)).where("missing <> before")
    return turns.select(*keys, F.col("at").alias("start"), F.lead("at").over(order).alias("end"), "missing").where("missing").drop("missing")
