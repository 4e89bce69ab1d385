"""Data-quality reports: landed-row validation and master series coverage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.config import materialize, prepare_session, run_folder
from gridcast.functions.time import minutes_between, try_parse_landed_time
from gridcast.operators.lookup import bounded_broadcast
from gridcast.operators.features import feature_matrix
from gridcast.plans import clean as C
from gridcast.plans import forecast as FC
from gridcast.plans.documents import documents_to_master
from gridcast.plans.jobs import materialized_master
from gridcast.sources import tables

GEN_FILE = r"^gen_([A-Z]{2})_(B[0-9]{2})\.csv$"
LOAD_FILE = r"^load_([A-Z]{2})\.csv$"
VALID_INTERVALS = [15.0, 30.0, 60.0]


def validation_reasons(rows: DataFrame, kind: str, countries: DataFrame, areas: DataFrame) -> DataFrame:
    """Add ``reason``: the first failed format check of a landed row, or null when it passes.

    Checks in order: bad_file, bad_time, bad_interval, type_mismatch,
    unknown_area. Repeats are counted separately (see ``quarantine_counts``).
    """
    pattern = GEN_FILE if kind == "gen" else LOAD_FILE
    code = F.regexp_extract("source_file", pattern, 1)
    file_type = F.regexp_extract("source_file", pattern, 2) if kind == "gen" else F.lit(None)
    known = bounded_broadcast(countries.select(F.col("country_code").alias("_cc")))
    area_dim = bounded_broadcast(areas.select(F.col("area_id").alias("_area"), F.col("country_code").alias("_acc")))
    df = rows.withColumn("_code", code).withColumn("_ftype", file_type)
    df = df.join(known, F.col("_code") == F.col("_cc"), "left")
    df = df.join(area_dim, (F.col("area_id") == F.col("_area")) & (F.col("_code") == F.col("_acc")), "left")
    start, end = try_parse_landed_time("start_time"), try_parse_landed_time("end_time")
    bad_area = F.col("_area").isNull() & F.col("area_id").isNotNull()
    if kind == "load":
        bad_area = bad_area | F.col("area_id").isNull()
    type_mismatch = F.lit(False) if kind == "load" else ~F.col("psr_type").eqNullSafe(F.col("_ftype"))
    reason = (
        F.when(F.col("_cc").isNull(), "bad_file")
        .when(start.isNull() | end.isNull(), "bad_time")
        .when(~minutes_between(start, end).isin(VALID_INTERVALS), "bad_interval")
        .when(type_mismatch, "type_mismatch")
        .when(bad_area, "unknown_area")
    )
    return df.withColumn("reason", reason).drop("_code", "_ftype", "_cc", "_area", "_acc")


def landed_copies(checked: DataFrame) -> DataFrame:
    """One row per landed point: the row, its format reason and its number of copies.

    Rows equal in point_id are copies (all columns equal), so grouping by every
    column gives one group per point. It is a hash aggregate combined before
    the shuffle, so a point landed very many times does not make one large task.
    """
    return checked.groupBy(*checked.columns).agg(F.count(F.lit(1)).alias("n_copies"))


def quarantined(copies: DataFrame) -> DataFrame:
    """Quarantined rows with their reason and number of quarantined copies.

    A failed format check quarantines every copy; otherwise the first copy
    passes and every further copy is a 'repeat'.
    """
    failed = copies.where(F.col("reason").isNotNull()).withColumn("n_rows", F.col("n_copies"))
    repeats = copies.where(F.col("reason").isNull() & (F.col("n_copies") > 1)).withColumn(
        "reason", F.lit("repeat")
    ).withColumn("n_rows", F.col("n_copies") - 1)
    return failed.unionByName(repeats).drop("n_copies")


def quarantine_counts(copies: DataFrame) -> DataFrame:
    """Quarantined copies per point and reason."""
    return quarantined(copies).select("point_id", "reason", "n_rows")


def landed_points_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine landed rows that break the landed-file format, with a reason.

    Both landed tables are checked in one pass, tagged with their table name.
    Passing rows (one copy per point) go to a validated table and failing rows
    to a quarantine table with their reason and number of quarantined copies,
    both partitioned by table name. The returned rows count quarantined copies
    per table, point and reason.
    """
    prepare_session(spark)
    countries = tables.read_countries(spark, folder)
    areas = tables.read_control_areas(spark, folder)
    gen = validation_reasons(tables.read_gen_points(spark, folder), "gen", countries, areas)
    load = validation_reasons(tables.read_load_points(spark, folder), "load", countries, areas)
    checked = gen.withColumn("table_name", F.lit("gen_points")).unionByName(
        load.withColumn("table_name", F.lit("load_points")), allowMissingColumns=True
    )
    out = run_folder(spark, "validation")
    copies = materialize(landed_copies(checked), "landed-copies")
    copies.where(F.col("reason").isNull()).drop("reason", "n_copies").write.mode("overwrite").partitionBy(
        "table_name").parquet(f"{out}/validated")
    failed = quarantined(copies)
    failed.write.mode("overwrite").partitionBy("table_name").parquet(f"{out}/quarantine")
    return spark.read.schema(failed.schema).parquet(f"{out}/quarantine").select("table_name", "point_id", "reason", "n_rows")


def coverage(master: DataFrame) -> DataFrame:
    """Per master series: first and last hour, hours present, hours missing and zero hours."""
    span = (
        (F.unix_micros("last_hour") - F.unix_micros("first_hour")) / F.lit(3_600_000_000)
    ).cast("long") + F.lit(1)
    agg = master.groupBy("country_id", "psr_type").agg(
        F.min("time").alias("first_hour"),
        F.max("time").alias("last_hour"),
        F.count(F.lit(1)).alias("hours_present"),
        F.count(F.when(F.col("quantity") == 0, 1)).alias("zero_hours"),
    )
    return agg.select(
        "country_id", "psr_type", "first_hour", "last_hour", "hours_present",
        (span - F.col("hours_present")).alias("hours_missing"), "zero_hours",
    )


def series_coverage_report(spark: SparkSession, folder: str) -> DataFrame:
    """Coverage of every hourly master series."""
    return coverage(materialized_master(spark, folder))


def master_differences(documents: DataFrame, landed: DataFrame, tolerance: float = 0.001) -> DataFrame:
    """Hours that only one of two master tables has, or whose quantities differ by more than ``tolerance``."""
    hour = ["country_id", "psr_type", "time"]
    sides = [table.select(*hour, F.col("quantity").alias(name)) for table, name in ((documents, "document_quantity"), (landed, "landed_quantity"))]
    both = sides[0].join(sides[1], hour, "full").withColumn("difference", F.col("document_quantity") - F.col("landed_quantity"))
    return both.where(F.col("difference").isNull() | (F.abs("difference") > tolerance))


def document_vs_landed_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Hours where the master table from market documents and that from landed files disagree."""
    return master_differences(documents_to_master(spark, folder), materialized_master(spark, folder))


def winner_accuracy(predicted: DataFrame, observed: DataFrame, countries: DataFrame) -> DataFrame:
    """Per country: hours it won, hours it was predicted to win, and hours where both hold.

    ``predicted`` and ``observed`` have ``time`` and ``target``; hours that were not
    predicted don't count. ``precision`` and ``recall`` are null where nothing was
    predicted or won.
    """
    pairs = predicted.select("time", F.col("target").alias("predicted")).join(observed.select("time", F.col("target").alias("observed")), "time", "left")
    right = (F.col("predicted") == F.col("observed")).cast("int")
    each = pairs.select(F.inline(F.array(
        F.struct(F.col("observed").alias("country_id"), F.lit(1).alias("o"), F.lit(0).alias("p"), F.lit(0).alias("r")),
        F.struct(F.col("predicted").alias("country_id"), F.lit(0).alias("o"), F.lit(1).alias("p"), right.alias("r")))))
    none = countries.select("country_id", F.lit(0).alias("o"), F.lit(0).alias("p"), F.lit(0).alias("r"))
    hours = each.where("country_id IS NOT NULL").unionByName(none).groupBy("country_id").agg(
        F.sum("o").alias("hours_observed"), F.sum("p").alias("hours_predicted"), F.sum("r").alias("hours_right"))
    return hours.select(
        "*", F.try_divide("hours_right", "hours_predicted").alias("precision"), F.try_divide("hours_right", "hours_observed").alias("recall"))


def predicted_winner_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    """How often the predicted winner of a holdout hour is the observed one, per country."""
    clean = materialize(C.clean_from_master(materialized_master(spark, folder)), "clean")
    features = materialize(feature_matrix(FC.series_long(clean)), "features")
    predicted = FC.predicted_winner(FC.backtest(features, FC.fit_models(features)))
    return winner_accuracy(predicted, C.observed_winner(clean), clean.select("country_id").distinct())
