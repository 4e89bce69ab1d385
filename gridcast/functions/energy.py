"""Green generation totals and surplus."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def green_total(columns: list[str]) -> Column:
    """Row-wise sum of the listed columns; nulls are skipped, all-null gives 0."""
    return reduce(lambda a, b: a + b, [F.coalesce(F.col(c), F.lit(0.0)) for c in columns])


def surplus(green_columns: list[str], load: str = "load") -> Column:
    """Green total minus load; null when load is null; not clipped."""
    return green_total(green_columns) - F.col(load)
