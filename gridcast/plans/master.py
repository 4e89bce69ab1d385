"""Hourly master tables from landed files or from market documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridcast import schemas
from gridcast.energy import LOAD_TYPE
from gridcast.functions.time import ceil_hour
from gridcast.operators.lookup import with_country
from gridcast.operators.rollup import hours_with_first, master_rows, normalize_load
from gridcast.sources import documents as xml

MASTER_COLUMNS = [f.name for f in schemas.MASTER.fields]


def landed_master(gen_points: DataFrame, load_points: DataFrame, countries: DataFrame) -> DataFrame:
    """Landed generation and load rows to one hourly master table.

    Load rows take type 'All'. Every row counts, repeats and revisions included.
    """
    gen = gen_points.select(
        "point_id", "source_file", "end_time", "area_id", "unit_name", "psr_type", "quantity"
    )
    load = normalize_load(load_points).select(*gen.columns)
    return master_rows(gen.unionByName(load), countries)


def csv_master(lines: DataFrame, countries: DataFrame) -> DataFrame:
    """Lines of landed CSV files to one hourly master table; load lines take type 'All'."""
    kind = F.when(F.col("kind") == "load", LOAD_TYPE).otherwise(F.col("psr_type"))
    return master_rows(lines.withColumn("psr_type", kind), countries, order="place", within=["file", "split"])


def document_readings(points: DataFrame) -> DataFrame:
    """Generation and load points of documents as readings.

    Generation series without a production type are dropped.
    """
    gen = xml.generation_readings(points).where(F.col("psr_type").isNotNull())
    return gen.unionByName(xml.load_readings(points))


def document_hour_readings(points: DataFrame) -> DataFrame:
    """Readings of documents keyed by ceiling hour, with their document-order sort key."""
    return document_readings(points).select(
        "doc_id", "country_code", "psr_type", ceil_hour("end_time").alias("time"),
        "period_start", "series_index", "period_index", "point_pos", "area_id", "unit_name", "quantity",
    )


def hourly_master_from_readings(readings: DataFrame, countries: DataFrame) -> DataFrame:
    """Per (country_id, psr_type, hour): summed quantity; area and unit of the first reading.

    First means ordered by document period start, doc_id, then document order
    of series, periods and points.
    """
    # The place within a document as one number, 21 bits each: a body has far fewer than two million series, periods or points.
    series, period, point = (F.col(c).cast("long") for c in ("series_index", "period_index", "point_pos"))
    placed = readings.withColumn("place", F.shiftleft(series, 42) + F.shiftleft(period, 21) + point)
    return with_country(hours_with_first(placed, "place", ["period_start", "doc_id"]), countries).select(
        "country_id", "psr_type", "time",
        F.col("_first.area_id").alias("area_id"),
        F.col("_first.unit_name").alias("unit_name"),
        "quantity",
    )


def latest_points(docs: DataFrame) -> DataFrame:
    """Every point of the latest fetch of each request."""
    return xml.document_points(xml.parse_bodies(xml.spread(xml.latest_fetches(docs), scan=docs)))


def document_master(docs: DataFrame, countries: DataFrame) -> DataFrame:
    """Raw market documents to hourly master rows.

    Only the latest fetch of each request counts; every period of every series
    is read.
    """
    return hourly_master_from_readings(document_hour_readings(latest_points(docs)), countries)


def write_master(master: DataFrame, folder: str) -> tuple[str, str]:
    """Write the generation and load master tables in one pass; returns their paths.

    Both live below ``folder`` as ``table=master_gen`` and ``table=master_load``,
    each partitioned by ``psr_type``. The roll-up runs once, each table can be
    read on its own, and filters on the production type ('All', the green
    types) prune files instead of scanning them.
    """
    kind = F.when(F.col("psr_type") == LOAD_TYPE, "master_load").otherwise("master_gen")
    master.withColumn("table", kind).write.mode("overwrite").partitionBy("table", "psr_type").parquet(folder)
    return f"{folder}/table=master_gen", f"{folder}/table=master_load"


_STORED = T.StructType(
    [f for f in schemas.MASTER.fields if f.name != "psr_type"]
    + [T.StructField("table", T.StringType()), T.StructField("psr_type", T.StringType())]
)


def read_master(spark: SparkSession, folder: str) -> DataFrame:
    """Read both written master tables back with the declared schema."""
    stored = spark.read.schema(_STORED).option("basePath", folder).parquet(folder)
    return stored.select(*MASTER_COLUMNS)
