"""CSV, JSON and Parquet layouts written and read by the jobs.

Landed per-series CSV files, master CSV files with a leading row-number column
in either column order, the clean table as CSV, the model table and the
prediction JSON files.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridcast import schemas
from gridcast.config import materialize
from gridcast.energy import GREEN10, LOAD_TYPE
from gridcast.functions.time import format_landed_time, parse_landed_time, PLAIN_TIME_FORMAT
from gridcast.operators.lookup import file_country_code

# Landed files that share the folder with the per-series files but are not readings.
DEFAULT_DENY_LIST = ["test.csv", "master_gen.csv", "master_load.csv"]


def _series_name(path: Column) -> Column:
    """Landed file name of a path: the file itself, or the dataset folder (``name`` or ``column=name``) holding part files."""
    name = F.substring_index(path, "/", -1)
    folder = F.substring_index(F.substring_index(F.substring_index(path, "/", -2), "/", 1), "=", -1)
    return F.when(name.startswith("part-") & (folder != ""), folder).otherwise(name)


def _numbered_files(spark: SparkSession, pattern: str) -> DataFrame:
    """Files of a folder by ``path``: their landed name and their number in path order.

    Only the list of files is read, not what they hold; so all names fit in one window.
    """
    path = F.col("_metadata.file_path")
    listed = spark.read.format("binaryFile").load(pattern).select(path.alias("path"), _series_name(path).alias("source_file"))
    return listed.withColumn("file", F.row_number().over(Window.orderBy("path")))


def read_landed_csv_lines(spark: SparkSession, folder: str,
                          deny: list[str] = DEFAULT_DENY_LIST) -> DataFrame:
    """Lines of landed per-series CSV files whose name contains 'gen' or 'load', times as text.

    Generation and load files have different headers, so each kind is its own
    scan with its own declared schema; files on the deny-list are skipped.
    ``file``, ``split`` and ``place`` are numbers that sort the lines as they stand in the files: by
    path, by the start of their split, then by their place in the task that reads the split.
    Names are worked out once for each file and joined to its lines: text functions
    on the path of every line take longer than reading the line.
    """
    root = folder.rstrip("/")
    out = None
    for kind, schema in (("gen", schemas.GEN_CSV), ("load", schemas.LOAD_CSV)):
        try:
            raw = spark.read.schema(schema).option("header", True).option("mode", "PERMISSIVE").csv(
                f"{root}/*{kind}*"
            )
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            continue
        # Chosen after they are numbered: Spark would repeat an earlier filter on names for the path of every line.
        name = F.col("source_file")
        files = _numbered_files(spark, f"{root}/*{{gen,load}}*").where(~name.isin(deny) & name.contains(kind))
        value = "quantity" if kind == "gen" else "Load"
        df = raw.select(
            F.lit(kind).alias("kind"),
            F.col("_metadata.file_path").alias("path"),
            F.col("_metadata.file_block_start").alias("split"),
            F.monotonically_increasing_id().alias("place"),
            F.col("StartTime").alias("start_time"),
            F.col("EndTime").alias("end_time"),
            F.col("AreaID").alias("area_id"),
            F.col("UnitName").alias("unit_name"),
            (F.col("PsrType") if kind == "gen" else F.lit(None).cast("string")).alias("psr_type"),
            F.col(value).alias("quantity"),
        ).join(F.broadcast(files), "path").drop("path")
        out = df if out is None else out.unionByName(df)
    if out is None:
        raise FileNotFoundError(f"no landed generation or load files in {folder}")
    return out


def read_landed_csv_folder(spark: SparkSession, folder: str,
                           deny: list[str] = DEFAULT_DENY_LIST) -> DataFrame:
    """Readings of a folder of landed CSV files, with parsed times and the country of each file's name."""
    return read_landed_csv_lines(spark, folder, deny).select(
        "source_file", "kind", file_country_code("source_file").alias("country_code"),
        parse_landed_time("start_time").alias("start_time"), parse_landed_time("end_time").alias("end_time"),
        "area_id", "unit_name", "psr_type", "quantity",
    )


def with_row_index(df: DataFrame, order: list[str], name: str = "_c0") -> DataFrame:
    """Add a 0-based row number in ``order`` without a single-partition window.

    The sorted rows are written once, with the number of their partition and
    their place in it; a second run of the same sort could split them otherwise.
    Offsets come from the written rows' counts, one small row per partition.
    """
    placed = materialize(df.orderBy(*order).withColumn("_place", F.monotonically_increasing_id()), "sorted-rows")
    part = F.shiftright("_place", 33)  # the upper bits are the partition's number, the lower 33 the place
    counts = placed.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
    before = F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))
    offsets = counts.select("_part", F.coalesce(before, F.lit(0)).alias("_offset"))
    index = F.col("_place").bitwiseAND((1 << 33) - 1) + F.col("_offset")
    return placed.withColumn("_part", part).join(F.broadcast(offsets), "_part").select(index.alias(name), *df.columns)


def write_master_csv(master: DataFrame, folder: str) -> tuple[str, str]:
    """Write the master tables as master_gen.csv and master_load.csv.

    Each starts with an unnamed 0-based row-number column; the two files use
    different column orders, as landed by the ingestion step.
    """
    gen_path, load_path = f"{folder}/master_gen.csv", f"{folder}/master_load.csv"
    m = master.withColumn("Time", format_landed_time("time"))
    gen = with_row_index(m.where(F.col("psr_type") != LOAD_TYPE), ["country_id", "psr_type", "time"])
    gen.select(
        F.col("_c0").alias(""), "Time", F.col("area_id").alias("AreaID"),
        F.col("unit_name").alias("UnitName"), F.col("psr_type").alias("PsrType"),
        "quantity", F.col("country_id").alias("CountryID"),
    ).write.mode("overwrite").option("header", True).option("emptyValue", "").csv(gen_path)
    load = with_row_index(m.where(F.col("psr_type") == LOAD_TYPE), ["area_id", "country_id", "time"])
    load.select(
        F.col("_c0").alias(""), F.col("area_id").alias("AreaID"), F.col("country_id").alias("CountryID"),
        F.col("psr_type").alias("PsrType"), "Time", F.col("unit_name").alias("UnitName"), "quantity",
    ).write.mode("overwrite").option("header", True).option("emptyValue", "").csv(load_path)
    return gen_path, load_path


# Master CSV columns by header name, with their declared types.
MASTER_CSV_TYPES = {
    "CountryID": T.IntegerType(), "PsrType": T.StringType(), "Time": T.StringType(),
    "AreaID": T.StringType(), "UnitName": T.StringType(), "quantity": T.DoubleType(),
}


def read_master_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a master CSV in either column order, matching columns by header name.

    The unnamed leading row-number column (``_c0``) is dropped.
    """
    header = spark.read.option("header", True).csv(path).columns
    missing = [c for c in MASTER_CSV_TYPES if c not in header]
    if missing:
        raise ValueError(f"master CSV at {path} lacks columns {missing}")
    declared = T.StructType([T.StructField(c, MASTER_CSV_TYPES.get(c, T.StringType())) for c in header])
    return spark.read.schema(declared).option("header", True).option("enforceSchema", True).csv(path).select(
        F.col("CountryID").alias("country_id"), F.col("PsrType").alias("psr_type"),
        parse_landed_time("Time").alias("time"), F.col("AreaID").alias("area_id"),
        F.col("UnitName").alias("unit_name"), "quantity",
    )


def write_clean_csv(clean: DataFrame, path: str) -> str:
    """Write the clean table as CSV with header Time,CountryID,load,B01,..."""
    clean.select(
        F.date_format("time", PLAIN_TIME_FORMAT).alias("Time"),
        F.col("country_id").alias("CountryID"), "load", *GREEN10,
    ).write.mode("overwrite").option("header", True).csv(path)
    return path


def read_clean_csv(spark: SparkSession, path: str) -> DataFrame:
    df = spark.read.schema(schemas.CLEAN_CSV).option("header", True).csv(path)
    return df.select(
        F.to_timestamp("Time", PLAIN_TIME_FORMAT).alias("time"),
        F.col("CountryID").alias("country_id"), "load", *GREEN10,
    )


def write_wide_csv(wide: DataFrame, path: str) -> str:
    """Write a wide table as CSV with header; time as plain text."""
    cols = [c for c in wide.columns if c != "time"]
    wide.select(F.date_format("time", PLAIN_TIME_FORMAT).alias("Time"), *cols).write.mode(
        "overwrite"
    ).option("header", True).csv(path)
    return path


def write_models(models: DataFrame, path: str) -> str:
    models.select(*[f.name for f in schemas.MODELS.fields]).write.mode("overwrite").parquet(path)
    return path


def read_models(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(schemas.MODELS).parquet(path)


def winners_json(winners: DataFrame, key: str = "index") -> DataFrame:
    """One row holding {"target":{...}} for hourly winners (time, target).

    ``key`` is 'index' (0-based position in time order) or 'time' (the hour as
    yyyy-MM-dd HH:mm:ss). The object is assembled by one final aggregate, since
    the format is a single JSON document; the winner table itself stays the
    scalable output.
    """
    w = winners.select("time", "target")
    ordered = F.array_sort(F.collect_list(F.struct(F.col("time"), F.col("target"))))
    if key == "index":
        members = F.transform(
            ordered, lambda s, i: F.concat(F.lit('"'), i.cast("string"), F.lit('":'), s["target"].cast("string"))
        )
    else:
        members = F.transform(
            ordered,
            lambda s: F.concat(F.lit('"'), F.date_format(s["time"], PLAIN_TIME_FORMAT), F.lit('":'),
                               s["target"].cast("string")),
        )
    return w.agg(F.concat(F.lit('{"target":{'), F.array_join(members, ","), F.lit("}}")).alias("json"))


def write_json_text(json_rows: DataFrame, path: str) -> str:
    json_rows.coalesce(1).write.mode("overwrite").text(path)
    return path


def read_json_text(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.text(path).select(F.col("value").alias("json"))
