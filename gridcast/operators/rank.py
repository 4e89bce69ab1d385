"""Top-1 selection per hour."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def largest_per_time(df: DataFrame, time: str, key: str, value: str, out_key: str = "target",
                     out_value: str | None = "surplus") -> DataFrame:
    """The key with the largest value at each time.

    Nulls are skipped, ties go to the lowest key, a negative value can win.
    The result is the key itself. One partial/final aggregate by time.
    """
    best = F.max_by(F.struct(F.col(key), F.col(value)), F.struct(F.col(value), -F.col(key)))
    out = (
        df.where(F.col(value).isNotNull())
        .groupBy(time)
        .agg(best.alias("_best"))
        .select(time, F.col(f"_best.{key}").alias(out_key), F.col(f"_best.{value}").alias("_v"))
    )
    if out_value is None:
        return out.drop("_v")
    return out.withColumnRenamed("_v", out_value)
