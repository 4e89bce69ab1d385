"""Read the landed input tables with declared schemas.

Every reader takes the folder that holds ``<name>.parquet`` datasets. Schemas
are declared, never inferred, so a changed file cannot silently change types;
NaN quantities are turned into nulls, since a missing reading is a null.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast import schemas


def _path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def nan_to_null(df: DataFrame, column: str) -> DataFrame:
    c = F.col(column)
    return df.withColumn(column, F.when(~F.isnan(c), c))


def read_countries(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(schemas.COUNTRIES).parquet(_path(folder, "countries"))


def read_psr_types(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(schemas.PSR_TYPE_NAMES).parquet(_path(folder, "psr_types"))


def read_control_areas(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(schemas.CONTROL_AREAS).parquet(_path(folder, "control_areas"))


def read_gen_points(spark: SparkSession, folder: str, name: str = "gen_points") -> DataFrame:
    df = spark.read.schema(schemas.GEN_POINTS).parquet(_path(folder, name))
    return nan_to_null(df, "quantity")


def read_load_points(spark: SparkSession, folder: str, name: str = "load_points") -> DataFrame:
    df = spark.read.schema(schemas.LOAD_POINTS).parquet(_path(folder, name))
    return nan_to_null(df, "load")


def read_market_documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(schemas.MARKET_DOCUMENTS).parquet(_path(folder, "market_documents"))
