"""Rolling aggregates over keyed hourly series.

Frames are row frames in time order. A value is given only when every row of
the frame exists and is non-null; otherwise the result is null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_AGGS = {"mean": F.avg, "sum": F.sum}


def _agg(method: str):
    if method not in _AGGS:
        raise ValueError(f"unknown aggregation method {method!r}; use one of {sorted(_AGGS)}")
    return _AGGS[method]


def _guarded(value: str, frame: Window, n: int, method: str) -> Column:
    v = F.col(value)
    return F.when(F.count(v).over(frame) == n, _agg(method)(v).over(frame))


def rolling_agg(df: DataFrame, keys: list[str], time: str, value: str, n: int, method: str,
                out: str) -> DataFrame:
    """Aggregate of the last n rows per key, the current row included."""
    frame = Window.partitionBy(*keys).orderBy(time).rowsBetween(-(n - 1), 0)
    return df.withColumn(out, _guarded(value, frame, n, method))


def rolling_same_hour(df: DataFrame, keys: list[str], time: str, value: str, n: int, method: str,
                      out: str, by_weekday: bool = False) -> DataFrame:
    """Aggregate of the n previous rows with the same key and hour of day (and weekday).

    The current row is excluded.
    """
    slot = [F.hour(time)] + ([F.weekday(time)] if by_weekday else [])
    frame = Window.partitionBy(*[F.col(k) for k in keys], *slot).orderBy(time).rowsBetween(-n, -1)
    return df.withColumn(out, _guarded(value, frame, n, method))
