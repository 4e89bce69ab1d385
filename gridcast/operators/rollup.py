"""Hourly roll-ups of landed readings and the hourly master table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridcast.energy import LOAD_TYPE
from gridcast.functions.time import ceil_hour, parse_landed_time, round_hour_half_even
from gridcast.operators.lookup import file_country_code, with_country

READING_COLUMNS = ["point_id", "source_file", "start_time", "end_time", "area_id", "unit_name",
                   "psr_type", "quantity", "landed_at"]


def normalize_load(load_points: DataFrame) -> DataFrame:
    """Give landed load rows the generation layout: type 'All', load as quantity."""
    return load_points.withColumn("psr_type", F.lit(LOAD_TYPE)).withColumnRenamed(
        "load", "quantity"
    ).select(*READING_COLUMNS)


def union_readings(gen_points: DataFrame, load_points: DataFrame) -> DataFrame:
    """Generation rows followed by load rows, by column name, duplicates kept."""
    return gen_points.unionByName(load_points, allowMissingColumns=True)


def hourly_sum(df: DataFrame, keys: list[str], time: str, value: str, out: str,
               rounding: str = "ceil", count_rows: bool = False) -> DataFrame:
    """Sum value by keys and hour; nulls skipped, 0 when all are null.

    ``rounding`` is 'ceil' (the hour at or after the time) or 'half_even'
    (the nearest hour, half hours to the even one). Sub-hourly readings are
    summed, not averaged. Partial aggregation runs before the shuffle.
    """
    bucket = ceil_hour(time) if rounding == "ceil" else round_hour_half_even(time)
    aggs = [F.coalesce(F.sum(value), F.lit(0.0)).alias(out)]
    if count_rows:
        aggs.append(F.count(F.lit(1)).alias("n_rows"))
    return df.withColumn("time", bucket).groupBy(*keys, "time").agg(*aggs)


def first_per_hour(df: DataFrame, keys: list[str], time: str, order: str,
                   columns: list[str]) -> DataFrame:
    """For each key and ceiling hour, the listed columns of the row first in ``order``."""
    hours = df.withColumn("time", ceil_hour(time)).groupBy(*keys, "time", *columns).agg(F.min(order).alias("_order"))
    return hours.groupBy(*keys, "time").agg(_first_of(columns)).select(
        *keys, "time", *[F.col(f"_first.{c}").alias(c) for c in columns]
    )


def _first_of(columns: list[str]) -> Column:
    """The columns of the row with the least ``_order``.

    Spark sorts its input to keep strings in such an aggregate. So readings are
    first reduced by hashing, to one row per distinct ``columns`` and hour.
    """
    return F.min_by(F.struct(*columns), "_order").alias("_first")


def hours_with_first(readings: DataFrame, order: str, within: list[str]) -> DataFrame:
    """Per country code, type and hour: the quantities' sum, and area and unit of the first reading.

    Readings are in the order of the ``within`` columns, then of the number
    ``order``. Single readings are reduced by hashing, to one row per area, unit,
    hour and ``within``; only those rows are compared by all columns.
    """
    hour, area = ["country_code", "psr_type", "time"], ["area_id", "unit_name"]
    areas = readings.groupBy(*hour, *area, *within).agg(F.min(order).alias("_order"), F.sum("quantity").alias("quantity"))
    if within:
        areas = areas.withColumn("_order", F.struct(*within, "_order"))
    return areas.groupBy(*hour).agg(_first_of(area), F.coalesce(F.sum("quantity"), F.lit(0.0)).alias("quantity"))


def master_rows(readings: DataFrame, countries: DataFrame, order: str = "point_id", within: list[str] = []) -> DataFrame:
    """Landed readings (generation and normalized load) to hourly master rows.

    A row's country comes from its file name, its hour is the end time rounded
    up to a whole hour. Per (country_id, psr_type, time): quantity is the sum
    (nulls skipped, 0 when all null), area_id and unit_name come from the row
    that is first by ``within`` and ``order``. The aggregate runs on the file's country code;
    the small result is then joined to the countries table.
    """
    r = readings.select(
        file_country_code("source_file").alias("country_code"),
        "psr_type",
        ceil_hour(parse_landed_time("end_time")).alias("time"),
        order,
        *within,
        "area_id",
        "unit_name",
        "quantity",
    )
    return with_country(hours_with_first(r, order, within), countries).select(
        "country_id", "psr_type", "time",
        F.col("_first.area_id").alias("area_id"),
        F.col("_first.unit_name").alias("unit_name"),
        "quantity",
    )


def mean_power_rows(readings: DataFrame, countries: DataFrame) -> DataFrame:
    """Landed readings to hourly mean power, with the keys of ``master_rows``.

    Quantities of an hour are averaged within each area (rows without one form
    an area of their own) and the areas' means summed, so an area that reports
    every 15 minutes counts no more than one that reports hourly. An area with
    nulls only adds 0.
    """
    hour = ["country_code", "psr_type", "time"]
    areas = readings.select(
        file_country_code("source_file").alias("country_code"), "psr_type",
        ceil_hour(parse_landed_time("end_time")).alias("time"), "area_id", "quantity",
    ).groupBy(*hour, "area_id").agg(F.avg("quantity").alias("power"))
    hourly = areas.groupBy(*hour).agg(F.coalesce(F.sum("power"), F.lit(0.0)).alias("quantity"))
    return with_country(hourly, countries).select("country_id", "psr_type", "time", "quantity")


def revision_rows(readings: DataFrame, countries: DataFrame) -> DataFrame:
    """What re-deliveries and revisions added to each hour of ``master_rows``.

    Further copies of a ``point_id`` are re-deliveries. Of the other rows of one
    file, area and interval the one that landed first (ties: the least
    ``point_id``) is the first delivery and the rest are revisions; without an area
    all are first deliveries. Only hours with either are returned. The first row
    is found by aggregates that combine before the shuffle, so an interval
    delivered very many times is not gathered in one task.
    """
    interval = ["source_file", "psr_type", "area_id", "start_time", "end_time"]
    points = readings.groupBy(*interval, "point_id", "landed_at", "quantity").agg((F.count(F.lit(1)) - 1).alias("copies"))
    # Landing time and id as one number: unlike a pair, it can be compared in a hash aggregate.
    order = F.unix_micros("landed_at").cast("decimal(18,0)") * F.lit("1" + "0" * 19).cast("decimal(20,0)") + F.col("point_id")
    deliveries = points.withColumn("quantity", F.coalesce("quantity", F.lit(0.0))).groupBy(*interval).agg(
        F.count(F.lit(1)).alias("n"), F.sum("quantity").alias("once"), F.min_by("quantity", order).alias("first"),
        F.sum("copies").alias("n_redelivered"), F.sum(F.col("copies") * F.col("quantity")).alias("redelivered_change"),
    )
    known = F.col("area_id").isNotNull()
    hourly = deliveries.select(
        file_country_code("source_file").alias("country_code"), "psr_type", ceil_hour(parse_landed_time("end_time")).alias("time"),
        "n_redelivered", "redelivered_change", F.when(known, F.col("n") - 1).otherwise(0).alias("n_revised"),
        F.when(known, F.col("first")).otherwise(F.col("once")).alias("first_quantity"),
        F.when(known & (F.col("n") > 1), F.col("once") - F.col("first")).otherwise(0.0).alias("revised_change"),
    ).groupBy("country_code", "psr_type", "time").agg(
        *(F.sum(c).alias(c) for c in ("n_redelivered", "n_revised", "first_quantity", "redelivered_change", "revised_change")))
    changed = hourly.where("n_redelivered > 0 OR n_revised > 0")
    return with_country(changed, countries).select(
        "country_id", "psr_type", "time", "n_redelivered", "n_revised", "first_quantity", "redelivered_change", "revised_change",
        (F.col("first_quantity") + F.col("redelivered_change") + F.col("revised_change")).alias("quantity"),
    )
