"""Train/test splits in time order."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridcast.functions.time import add_hours


def chronological_split(df: DataFrame, time: str = "time", train_fraction: float = 0.8) -> DataFrame:
    """Add ``split``: the first floor(f * n) hourly rows are 'train', the rest 'test'.

    The input holds one row per hour on a complete grid, so row r in time
    order is the hour min + (r - 1). The cut-off is then a scalar (no global
    sort or single-partition window): train is every time before
    min + floor(f * n) hours. A gap in the hours fails the query.
    """
    stats = df.agg(
        F.min(time).alias("lo"), F.max(time).alias("hi"), F.count(F.lit(1)).alias("n")
    )
    span = ((F.unix_micros("hi") - F.unix_micros("lo")) / F.lit(3_600_000_000)).cast("long") + 1
    cut = stats.select(
        F.when(
            F.col("n") == span, add_hours("lo", F.floor(F.col("n") * F.lit(train_fraction)))
        ).otherwise(F.raise_error(F.lit("hourly rows are not one per hour on a complete grid")))
    ).scalar()
    return df.withColumn("split", F.when(F.col(time) < cut, "train").otherwise("test"))


def series_holdout(df: DataFrame, keys: list[str], time: str, fraction: float = 0.2) -> DataFrame:
    """Add ``holdout``: true for the last floor(f * n) rows of each series.

    Also adds ``trend`` (row position 1..n) and ``n_rows``.
    """
    w = Window.partitionBy(*keys).orderBy(time)
    n = F.count(F.lit(1)).over(Window.partitionBy(*keys))
    out = df.withColumn("trend", F.row_number().over(w).cast("long")).withColumn("n_rows", n)
    cut = F.col("n_rows") - F.floor(F.col("n_rows") * F.lit(fraction))
    return out.withColumn("holdout", F.col("trend") > cut)
