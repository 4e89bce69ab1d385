"""Hourly quantities from landed readings that are corrected or completed first."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridcast.functions.time import ceil_hour, parse_landed_time
from gridcast.operators.lookup import file_country_code, with_country


def counted_once_rows(readings: DataFrame, countries: DataFrame) -> DataFrame:
    """Per hour of the master table: its ``quantity``, and the ``power`` with every reading counted once.

    For ``power``, re-deliveries and superseded revisions don't count: of the rows
    of one file, area and interval only the last landed does (ties: the largest
    ``point_id``), even if it is null. Rows without an area are consumption and
    don't count either. What is left is averaged within each area, and the areas'
    means are summed. An hour without such rows has no ``power``.

    Both come from one pass over the readings. Every step combines before its
    shuffle, so a reading delivered very many times is not gathered in one task.
    """
    interval = ["source_file", "psr_type", "area_id", "start_time", "end_time"]
    # Landing time and id as one number: unlike a pair, it can be compared in a hash aggregate.
    landed = F.unix_micros("landed_at").cast("decimal(18,0)") * F.lit("1" + "0" * 19).cast("decimal(20,0)") + F.col("point_id")
    readings = readings.groupBy(*interval).agg(F.sum("quantity").alias("total"), F.max_by("quantity", landed).alias("last"))
    hour = ["country_code", "psr_type", "time"]
    areas = readings.select(
        file_country_code("source_file").alias("country_code"), "psr_type", ceil_hour(parse_landed_time("end_time")).alias("time"),
        "area_id", "total", "last",
    ).groupBy(*hour, "area_id").agg(F.sum("total").alias("total"), F.avg("last").alias("mean"))
    power = F.when(F.col("area_id").isNotNull(), F.coalesce("mean", F.lit(0.0)))
    hourly = areas.groupBy(*hour).agg(F.coalesce(F.sum("total"), F.lit(0.0)).alias("quantity"), F.sum(power).alias("power"))
    return with_country(hourly, countries).select("country_id", "psr_type", "time", "quantity", "power")


def backfilled_rows(landed: DataFrame, documents: DataFrame, countries: DataFrame) -> DataFrame:
    """Hourly quantities of landed readings, with their holes filled from market documents.

    ``documents`` has ``country_code``, ``psr_type``, ``area_id``, ``end_time`` (a
    timestamp) and ``quantity``. Such a reading is added if it has a quantity and
    no landed one of the same country, type, area and end has. Landed values
    never change. ``landed_quantity`` is null in hours that only documents have.

    Both sides are summed per reading time in one aggregate, in place of a join.
    """
    none = F.lit(None).cast("double")
    place = ["country_code", "psr_type", "area_id", "end_time"]
    sides = landed.select(
        file_country_code("source_file").alias("country_code"), "psr_type", "area_id", parse_landed_time("end_time").alias("end_time"),
        F.lit(1).alias("landed"), F.col("quantity").alias("landed_quantity"), none.alias("quantity"),
    ).unionByName(documents.select(*place, F.lit(0).alias("landed"), none.alias("landed_quantity"), "quantity"))
    times = sides.groupBy(*place).agg(
        F.max("landed").alias("landed"), F.sum("landed_quantity").alias("landed_quantity"),
        F.count("quantity").alias("n"), F.sum("quantity").alias("quantity"),
    )
    hole = F.col("landed_quantity").isNull()
    hours = times.groupBy("country_code", "psr_type", ceil_hour("end_time").alias("time")).agg(
        F.max("landed").alias("landed"), F.coalesce(F.sum("landed_quantity"), F.lit(0.0)).alias("known"),
        F.sum(F.when(hole, F.col("n")).otherwise(0)).alias("n_added"),
        F.coalesce(F.sum(F.when(hole, F.col("quantity"))), F.lit(0.0)).alias("added_quantity"),
    )
    return with_country(hours.where("landed = 1 OR n_added > 0"), countries).select(
        "country_id", "psr_type", "time", F.when(F.col("landed") == 1, F.col("known")).alias("landed_quantity"),
        "n_added", "added_quantity", (F.col("known") + F.col("added_quantity")).alias("quantity"),
    )
