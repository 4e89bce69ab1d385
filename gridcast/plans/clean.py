"""From the hourly master table to the clean modelling table and the wide table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridcast.config import materialize
from gridcast.energy import (ALL_COUNTRY_IDS, EXCLUDED_COUNTRY_IDS, GREEN10, GREEN12, LOAD_TYPE,
                             MODELLED_COUNTRY_IDS)
from gridcast.functions.energy import green_total, surplus
from gridcast.functions.time import hour_range, round_hour_half_even
from gridcast.operators.grid import densify, distinct_values, time_bounds
from gridcast.operators.impute import impute_neighbor_mean, interpolate_linear, zero_fill_empty
from gridcast.operators.rank import largest_per_time
from gridcast.operators.reshape import pivot_keys_wide, pivot_types

CLEAN_COLUMNS = ["time", "country_id", "load", *GREEN10]


def is_load(c: str = "psr_type"):
    return F.col(c) == LOAD_TYPE


def exclude_countries(master: DataFrame, ids: list[int] = EXCLUDED_COUNTRY_IDS) -> DataFrame:
    """Drop the excluded countries and the area and unit columns."""
    return master.where(~F.col("country_id").isin(ids)).select(
        "country_id", "psr_type", "time", "quantity"
    )


def clean_load(master: DataFrame) -> DataFrame:
    """Gap-free hourly load per modelled country.

    Grid bounds are taken over the whole remaining table, not per country;
    gaps are filled on straight lines by time and edges take the nearest value.
    """
    load = exclude_countries(master).where(is_load()).select(
        "country_id", "time", F.col("quantity").alias("load")
    )
    dense = densify(load, ["country_id"], "load")
    return interpolate_linear(dense, ["country_id"], "time", "load").select(
        "time", "country_id", "load"
    )


def clean_generation(master: DataFrame, green: list[str] = GREEN10) -> DataFrame:
    """Gap-free hourly green generation per modelled country, one column per green type.

    Bounds and countries come from every generation type; only the green types
    are put on the grid, since each series is filled on its own. A series with
    no value at all becomes 0; a listed type found nowhere is a column of 0.
    """
    gen = exclude_countries(master).where(~is_load())
    lo, hi = time_bounds(gen)
    green_rows = gen.where(F.col("psr_type").isin(green))
    grid = (
        gen.select("country_id").distinct()
        .withColumn("psr_type", F.explode_outer(distinct_values(green_rows, "psr_type")))
        .withColumn("time", F.explode(hour_range(lo, hi)))
    )
    dense = grid.join(green_rows, ["country_id", "psr_type", "time"], "left")
    keys = ["country_id", "psr_type"]
    filled = interpolate_linear(zero_fill_empty(dense, keys, "quantity"), keys, "time", "quantity")
    wide = pivot_types(filled, ["time", "country_id"], "psr_type", "quantity", green, agg="first")
    return wide.select("time", "country_id", *[F.coalesce(F.col(c), F.lit(0.0)).alias(c) for c in green])


def clean_table(load: DataFrame, generation: DataFrame) -> DataFrame:
    """Inner join of clean load and clean generation on (country_id, time)."""
    return load.join(generation, ["country_id", "time"], "inner").select(*CLEAN_COLUMNS)


def clean_from_master(master: DataFrame) -> DataFrame:
    return clean_table(clean_load(master), clean_generation(master))


def observed_surplus(clean: DataFrame) -> DataFrame:
    """Ten-type green total minus load per country and hour."""
    return clean.select("time", "country_id", surplus(GREEN10).alias("surplus"))


def observed_winner(clean: DataFrame) -> DataFrame:
    """The country with the largest observed surplus in each hour."""
    return largest_per_time(observed_surplus(clean), "time", "country_id", "surplus")


def hourly_load_grid(master: DataFrame) -> DataFrame:
    """Hourly load of every country on a complete hour grid, gaps left null.

    Times are rounded to the nearest hour (half hours to the even hour) and
    summed per country first.
    """
    load = master.where(is_load()).select(
        "country_id", round_hour_half_even("time").alias("time"), "quantity"
    )
    summed = load.groupBy("country_id", "time").agg(F.coalesce(F.sum("quantity"), F.lit(0.0)).alias("load"))
    return densify(summed, ["country_id"], "load").select("time", "country_id", "load")


def observed_generation_green(master: DataFrame, green: list[str] = GREEN12) -> DataFrame:
    """One row per observed (time, country_id) of generation with its green total."""
    gen = master.where(~is_load())
    in_green = F.when(F.col("psr_type").isin(green), F.col("quantity"))
    return gen.groupBy("time", "country_id").agg(
        F.coalesce(F.sum(in_green), F.lit(0.0)).alias("green")
    )


def wide_table(master: DataFrame, country_ids: list[int] = ALL_COUNTRY_IDS) -> DataFrame:
    """One row per hour with green_energy_<id> and load_<id> for every country.

    Load on the rounded hour grid is inner-joined to observed generation, the
    result is put back on a full grid, green is the twelve-type total (0 when
    none) and nulls become the mean of their two neighbours, else 0. The
    imputation runs per country in long form, before the pivot, so no window
    spans the whole table.
    """
    joined = hourly_load_grid(master).join(
        observed_generation_green(master), ["country_id", "time"], "inner"
    )
    joined = materialize(joined, "wide-joined")  # the grid reads it for its bounds, its countries and its rows
    dense = densify(joined, ["country_id"], ["load", "green"])
    dense = dense.withColumn("green", F.coalesce(F.col("green"), F.lit(0.0)))
    imputed = impute_neighbor_mean(dense, ["country_id"], "time", "load")
    imputed = imputed.withColumnRenamed("green", "green_energy")
    wide = pivot_keys_wide(imputed, "time", "country_id", country_ids, ["green_energy", "load"])
    return wide.select(
        "time", *[F.coalesce(F.col(c), F.lit(0.0)).alias(c) for c in wide.columns if c != "time"]
    )


def generation_pivot_dense(master: DataFrame, types: list[str]) -> DataFrame:
    """Generation on the full hours x countries x types grid, types to columns (averaged)."""
    gen = master.where(~is_load()).select("country_id", "psr_type", "time", "quantity")
    dense = densify(gen, ["country_id", "psr_type"], "quantity")
    return pivot_types(dense, ["time", "country_id"], "psr_type", "quantity", types, agg="avg")


def generation_pivot_sparse(master: DataFrame, types: list[str]) -> DataFrame:
    """Observed generation only, types to columns (averaged); no grid."""
    gen = master.where(~is_load() & F.col("quantity").isNotNull())
    return pivot_types(gen, ["time", "country_id"], "psr_type", "quantity", types, agg="avg")


def surplus_matrix(surplus_rows: DataFrame, country_ids: list[int] = MODELLED_COUNTRY_IDS) -> DataFrame:
    """Hour x country matrix of mean surplus, columns surplus_<id>."""
    return pivot_keys_wide(surplus_rows, "time", "country_id", country_ids, ["surplus"], agg="avg")


def green_totals(wide_types: DataFrame) -> DataFrame:
    """Ten-type and twelve-type green totals of a types-to-columns table."""
    return wide_types.select(
        "time", "country_id",
        green_total(GREEN10).alias("green10"),
        green_total(GREEN12).alias("green12"),
    )
