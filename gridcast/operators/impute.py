"""Gap filling over keyed hourly series."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridcast.operators.blocks import present_neighbours


def interpolate_linear(df: DataFrame, keys: list[str], time: str, value: str, block_hours: int | None = None) -> DataFrame:
    """Fill nulls on the straight line between the nearest present values, by time.

    Nulls before the first or after the last present value take that value; a
    series with no value stays null; present values never change. Both
    neighbours come from running frames (one ascending, one descending), which
    stay linear in the series length. With ``block_hours``, a series is worked on
    in blocks of so many hours instead of in one task.
    """
    up = Window.partitionBy(*keys).orderBy(F.col(time).asc()).rowsBetween(Window.unboundedPreceding, 0)
    down = Window.partitionBy(*keys).orderBy(F.col(time).desc()).rowsBetween(Window.unboundedPreceding, 0)
    v = F.col(value)
    t = F.unix_micros(F.col(time)).cast("double")
    present_t = F.when(v.isNotNull(), t)
    out = present_neighbours(df, keys, time, value, block_hours) if block_hours else (
        df.withColumn("_pv", F.last(v, ignorenulls=True).over(up))
        .withColumn("_pt", F.last(present_t, ignorenulls=True).over(up))
        .withColumn("_nv", F.last(v, ignorenulls=True).over(down))
        .withColumn("_nt", F.last(present_t, ignorenulls=True).over(down))
    )
    line = F.col("_pv") + (F.col("_nv") - F.col("_pv")) * F.try_divide(
        t - F.col("_pt"), F.col("_nt") - F.col("_pt")
    )
    filled = F.coalesce(v, line, F.col("_pv"), F.col("_nv"))
    return out.withColumn(value, filled).drop("_pv", "_pt", "_nv", "_nt")


def zero_fill_empty(df: DataFrame, keys: list[str], value: str) -> DataFrame:
    """A series whose value is null in every row becomes 0 everywhere."""
    n = F.count(F.col(value)).over(Window.partitionBy(*keys))
    return df.withColumn(value, F.when(n == 0, F.lit(0.0)).otherwise(F.col(value)))


def impute_neighbor_mean(df: DataFrame, keys: list[str], time: str, value: str) -> DataFrame:
    """A null becomes the mean of the adjacent original values when both exist, else 0."""
    w = Window.partitionBy(*keys).orderBy(time)
    v = F.col(value)
    mean = (F.lag(v).over(w) + F.lead(v).over(w)) / F.lit(2.0)
    return df.withColumn(value, F.coalesce(v, mean, F.lit(0.0)))


def impute_timestamp_mean(df: DataFrame, column: str) -> DataFrame:
    """Null timestamps become the mean of the column's non-null ones.

    The mean is taken as whole microseconds since the epoch, truncated toward
    zero, from an exact decimal sum (a scalar subquery over the whole table).
    """
    micros = F.unix_micros(F.col(column)).cast("decimal(38,0)")
    stats = df.select(
        F.sum(micros).alias("s"), F.count(F.col(column)).alias("n")
    )
    mean = stats.select(F.when(F.col("n") > 0, F.expr("s div n"))).scalar()
    return df.withColumn(column, F.coalesce(F.col(column), F.timestamp_micros(mean)))
