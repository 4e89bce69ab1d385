"""Long <-> wide reshaping with declared column lists."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def pivot_types(df: DataFrame, index: list[str], column: str, value: str, names: list[str],
                agg: str = "avg") -> DataFrame:
    """One column per listed name; the declared list fixes the output columns.

    ``agg`` is 'avg' (duplicates averaged) or 'first' (first non-null value).
    Names absent from the data still give a column (null).
    """
    fn = F.avg if agg == "avg" else (lambda c: F.first(c, ignorenulls=True))
    return df.groupBy(*index).pivot(column, names).agg(fn(F.col(value)))


def pivot_keys_wide(df: DataFrame, index: str, key: str, key_values: list, measures: list[str],
                    agg: str = "first") -> DataFrame:
    """Key values to columns named ``<measure>_<key>``, measure first.

    Takes the first non-null value by default ('avg' averages instead).
    """
    fn = (lambda c: F.first(c, ignorenulls=True)) if agg == "first" else F.avg
    wide = df.groupBy(index).pivot(key, key_values).agg(*[fn(F.col(m)).alias(m) for m in measures])
    if len(measures) == 1:
        renames = {str(k): f"{measures[0]}_{k}" for k in key_values}
    else:
        renames = {f"{k}_{m}": f"{m}_{k}" for k in key_values for m in measures}
    ordered = [f"{m}_{k}" for m in measures for k in key_values]
    out = wide.withColumnsRenamed(renames)
    return out.select(index, *ordered)


def unpivot_columns(df: DataFrame, ids: list[str], columns: list[str], name: str = "series",
                    value: str = "value") -> DataFrame:
    """Each listed column becomes its own row; nulls are kept as rows."""
    return df.unpivot(ids, columns, name, value)
