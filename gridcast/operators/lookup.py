"""Country lookup: file names and codes to country ids."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A dimension at most this many rows is broadcast; larger ones take a shuffle join.
BROADCAST_DIMENSION_ROWS = 10_000


def bounded_broadcast(dim: DataFrame, max_rows: int = BROADCAST_DIMENSION_ROWS) -> DataFrame:
    """Broadcast a dimension table only after checking that it is small."""
    n = dim.limit(max_rows + 1).count()
    return F.broadcast(dim) if n <= max_rows else dim


def file_country_code(source_file: str | Column) -> Column:
    """The two letters after 'gen_' or 'load_' in a landed file name."""
    c = F.col(source_file) if isinstance(source_file, str) else source_file
    return F.regexp_extract(c, r"(?:gen|load)_(.{2})", 1)


def with_country(df: DataFrame, countries: DataFrame, code: str = "country_code") -> DataFrame:
    """Add country_id and zone_area from the countries table.

    An unknown code fails the query instead of dropping rows.
    """
    dim = bounded_broadcast(
        countries.select(
            F.col("country_code").alias("_code"), "country_id", "zone_area"
        )
    )
    joined = df.join(dim, F.col(code) == F.col("_code"), "left")
    checked = F.when(F.col("_code").isNull(), F.raise_error(
        F.concat(F.lit("unknown country code: "), F.coalesce(F.col(code), F.lit("null")))
    )).otherwise(F.col("country_id"))
    return joined.withColumn("country_id", checked).drop("_code")
