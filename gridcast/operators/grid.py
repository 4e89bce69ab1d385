"""Complete hourly grids and their extent."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridcast.functions.time import hour_range


def time_bounds(df: DataFrame, time: str = "time") -> tuple[Column, Column]:
    """Least and greatest time of the whole table, as scalar subqueries."""
    return df.select(F.min(time)).scalar(), df.select(F.max(time)).scalar()


def distinct_values(df: DataFrame, column: str) -> Column:
    """Sorted distinct values of a low-cardinality key column, as a scalar array."""
    return df.select(F.array_sort(F.collect_set(column))).scalar()


def key_grid(df: DataFrame, keys: list[str], lo: Column, hi: Column, time: str = "time") -> DataFrame:
    """Every hour from lo to hi crossed with the product of each key's distinct values.

    The first key drives the rows; further keys are expanded from their small
    distinct-value arrays, so pairs never observed are created too.
    """
    base = df.select(keys[0]).distinct()
    for k in keys[1:]:
        base = base.withColumn(k, F.explode(distinct_values(df, k)))
    return base.withColumn(time, F.explode(hour_range(lo, hi)))


def densify(df: DataFrame, keys: list[str], values: str | list[str], time: str = "time",
            lo: Column | None = None, hi: Column | None = None) -> DataFrame:
    """Left-join the rows onto the full grid; table-wide bounds unless given.

    With given bounds, rows outside them are dropped.
    """
    if lo is None or hi is None:
        lo, hi = time_bounds(df, time)
    values = [values] if isinstance(values, str) else values
    grid = key_grid(df, keys, lo, hi, time)
    return grid.join(df.select(*keys, time, *values), [*keys, time], "left")


def extent(df: DataFrame, kind: str, keys: list[str], time: str = "time") -> DataFrame:
    """One row: kind, min and max time, hours spanned, distinct counts and grid size."""
    agg = df.agg(
        F.min(time).alias("min_time"),
        F.max(time).alias("max_time"),
        *[F.countDistinct(k).alias(f"n_{k}") for k in keys],
    )
    n_hours = ((F.unix_micros("max_time") - F.unix_micros("min_time")) / F.lit(3_600_000_000)).cast(
        "long"
    ) + F.lit(1)
    out = agg.withColumn("n_hours", F.when(F.col("min_time").isNotNull(), n_hours).otherwise(0))
    return out.withColumn("kind", F.lit(kind))
