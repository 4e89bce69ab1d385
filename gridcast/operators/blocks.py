"""Window functions over very long series, cut into blocks of time so that one series is many tasks.

A plain window gathers a whole series in one task. Here each block is a task
of its own. It borrows the hours it needs from the block before, or gets what
lies further back from a summary with one row per block.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridcast.functions.time import MICROS_PER_HOUR

BLOCK, BORROWED = "_block", "_borrowed"


def block_of(time: str, hours: int, later: int = 0) -> Column:
    """Number of the block that holds the time ``later`` hours after ``time``."""
    return F.floor((F.unix_micros(time) + later * MICROS_PER_HOUR) / (hours * MICROS_PER_HOUR))


def over_blocks(df: DataFrame, keys: list[str], time: str, hours: int, reach: int,
                function: Callable[[DataFrame, list[str]], DataFrame]) -> DataFrame:
    """``function(rows, keys)`` on every block of ``hours`` hours with the ``reach`` hours before it.

    The result equals that on whole series if no value depends on rows further
    back. Rows are copied to the blocks that borrow them, and only own rows are
    returned.
    """
    own = block_of(time, hours)
    spread = df.withColumn(BLOCK, F.explode(F.sequence(own, block_of(time, hours, reach)))).withColumn(BORROWED, F.col(BLOCK) != own)
    return function(spread, [*keys, BLOCK]).where(~F.col(BORROWED)).drop(BLOCK, BORROWED)


def with_positions(df: DataFrame, keys: list[str], time: str, hours: int, to: str) -> DataFrame:
    """``df`` with each row's place in its series, from 1: that in its block plus the rows of earlier blocks."""
    rows = df.withColumn(BLOCK, block_of(time, hours))
    order = Window.partitionBy(*keys).orderBy(BLOCK)
    before = rows.groupBy(*keys, BLOCK).agg(F.count(F.lit(1)).alias("_n")).select(
        *keys, BLOCK, (F.sum("_n").over(order) - F.col("_n")).alias("_before"))
    place = F.row_number().over(Window.partitionBy(*keys, BLOCK).orderBy(time))
    return rows.join(before, [*keys, BLOCK]).withColumn(to, (F.col("_before") + place).cast("long")).drop(BLOCK, "_before")


def present_neighbours(df: DataFrame, keys: list[str], time: str, value: str, hours: int) -> DataFrame:
    """``df`` with the last and next present value and their times (``_pv``, ``_pt``, ``_nv``, ``_nt``), the row's own included.

    Each block is summed up by its first and last present value. Blocks without
    any pass on those of their neighbours, so a gap may span many blocks.
    """
    micros = F.unix_micros(time).cast("double")
    there = F.when(F.col(value).isNotNull(), F.struct(micros.alias("t"), F.col(value).alias("v")))
    rows = df.withColumn(BLOCK, block_of(time, hours)).withColumn("_there", there)
    ends = rows.groupBy(*keys, BLOCK).agg(F.min("_there").alias("first"), F.max("_there").alias("last"))
    order = Window.partitionBy(*keys).orderBy(BLOCK)
    carried = ends.select(
        *keys, BLOCK, F.last("last", ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, -1)).alias("_earlier"),
        F.first("first", ignorenulls=True).over(order.rowsBetween(1, Window.unboundedFollowing)).alias("_later"))
    inside = Window.partitionBy(*keys, BLOCK)
    up = inside.orderBy(F.col(time).asc()).rowsBetween(Window.unboundedPreceding, 0)
    down = inside.orderBy(F.col(time).desc()).rowsBetween(Window.unboundedPreceding, 0)
    found = rows.join(carried, [*keys, BLOCK]).withColumn(
        "_before", F.coalesce(F.last("_there", ignorenulls=True).over(up), "_earlier")).withColumn(
        "_after", F.coalesce(F.last("_there", ignorenulls=True).over(down), "_later"))
    return found.select(*df.columns, F.col("_before.v").alias("_pv"), F.col("_before.t").alias("_pt"), F.col("_after.v").alias("_nv"), F.col("_after.t").alias("_nt"))
