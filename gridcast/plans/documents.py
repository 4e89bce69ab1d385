"""Jobs over raw market documents: flattening, hourly master rows and a fetch audit."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.config import materialize, prepare_session, run_folder
from gridcast.energy import DOC_GENERATION, DOC_LOAD, LOAD_TYPE
from gridcast.functions.time import REQUEST_TIME_PATTERN, add_hours, ceil_hour, hours_between
from gridcast.operators.intervals import subtract_intervals
from gridcast.plans.master import document_master, read_master, write_master
from gridcast.sources import documents as xml
from gridcast.sources import tables

_POINT_KEYS = ["doc_id", "series_mrid", "period_index", "position"]


def _docs(spark: SparkSession, folder: str) -> DataFrame:
    prepare_session(spark)
    return tables.read_market_documents(spark, folder)


def _points(docs: DataFrame) -> DataFrame:
    return xml.document_points(xml.parse_bodies(xml.spread(docs)))


def xml_generation_scan(spark: SparkSession, folder: str) -> DataFrame:
    """One reading per Point of every generation document, refetches included."""
    docs = _docs(spark, folder).where(F.col("doc_type") == DOC_GENERATION)
    r = xml.generation_readings(_points(docs))
    return r.select(
        *_POINT_KEYS, "country_code", "start_time", "end_time", "area_id", "unit_name", "psr_type", "quantity"
    )


def xml_load_scan(spark: SparkSession, folder: str) -> DataFrame:
    """One reading per Point of every load document, area from the outbound zone.

    A series that lacks a required field still gives its readings here;
    ``document_series_validation`` sorts such series out.
    """
    docs = _docs(spark, folder).where(F.col("doc_type") == DOC_LOAD)
    r = xml.load_readings(_points(docs))
    return r.select(
        *_POINT_KEYS, "country_code", "start_time", "end_time", "area_id", "unit_name",
        F.col("quantity").alias("load"),
    )


def point_interval(spark: SparkSession, folder: str) -> DataFrame:
    """Start and end of every document point from period start, resolution and position."""
    return _points(_docs(spark, folder)).select(*_POINT_KEYS, "minutes", "start_time", "end_time")


def documents_to_master(spark: SparkSession, folder: str) -> DataFrame:
    """Latest fetches of market documents to hourly master rows (written, then returned)."""
    docs = _docs(spark, folder)
    countries = tables.read_countries(spark, folder)
    out = run_folder(spark, "document-master")
    write_master(document_master(docs, countries), out)
    return read_master(spark, out)


def fetch_audit(docs: DataFrame) -> DataFrame:
    """Per (country_code, doc_type): documents, errors, superseded refetches and element counts.

    Counts of series, periods and points are taken over latest fetches only.
    """
    parsed = xml.parse_bodies(xml.spread(docs))
    latest = xml.latest_fetch_ids(docs).withColumn("latest", F.lit(True))
    n_series, n_periods, n_points = xml.series_counts(F.col("series"))
    counted = parsed.select(
        "doc_id", "country_code", "doc_type", "fetched_at", "http_status",
        n_series.alias("ns"), n_periods.alias("np"), n_points.alias("npt"),
    )
    flagged = counted.join(latest, "doc_id", "left").withColumn("latest", F.coalesce("latest", F.lit(False)))
    error = (F.col("http_status") != 200) | (F.col("ns") == 0)
    return flagged.groupBy("country_code", "doc_type").agg(
        F.count(F.lit(1)).alias("n_docs"),
        F.count(F.when(error, 1)).alias("n_errors"),
        F.count(F.when(~F.col("latest"), 1)).alias("n_superseded"),
        F.coalesce(F.sum(F.when(F.col("latest"), F.col("ns"))), F.lit(0)).cast("long").alias("n_series"),
        F.coalesce(F.sum(F.when(F.col("latest"), F.col("np"))), F.lit(0)).cast("long").alias("n_periods"),
        F.coalesce(F.sum(F.when(F.col("latest"), F.col("npt"))), F.lit(0)).cast("long").alias("n_points"),
        F.max("fetched_at").alias("last_fetched_at"),
    )


def document_fetch_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Audit of fetched market documents per country and document type."""
    return fetch_audit(_docs(spark, folder))


def land_readings(readings: DataFrame, folder: str) -> str:
    """Write readings partitioned by country_code and psr_type, one folder per pair."""
    readings.write.mode("overwrite").partitionBy("country_code", "psr_type").parquet(folder)
    return folder


def partitioned_series_sink(spark: SparkSession, folder: str) -> DataFrame:
    """Land flattened document readings by country and type; count rows per written partition."""
    docs = _docs(spark, folder)
    points = _points(docs)
    cols = [*_POINT_KEYS, "country_code", "start_time", "end_time", "area_id", "unit_name", "psr_type", "quantity"]
    gen = xml.generation_readings(points).where(F.col("psr_type").isNotNull()).select(*cols)
    load = xml.load_readings(points).withColumn("psr_type", F.lit(LOAD_TYPE)).select(*cols)
    readings = gen.unionByName(load)
    out = land_readings(readings, run_folder(spark, "landed-readings"))
    back = spark.read.schema(readings.schema).parquet(out)
    return back.groupBy("country_code", "psr_type").agg(F.count(F.lit(1)).alias("n_rows"))


def missing_periods(docs: DataFrame) -> DataFrame:
    """Longest runs of requested hours per request area for which the latest fetches hold no point.

    An hour is requested if it begins inside the period of any request, and
    covered if any point of a latest fetch has its time in it, whatever its
    quantity.
    """
    area = ["doc_type", "country_code", "domain_area"]

    def first_hour(text: str):
        return ceil_hour(F.to_timestamp(text, REQUEST_TIME_PATTERN))

    wanted = docs.select(*area, first_hour("period_start").alias("start"), first_hour("period_end").alias("end"))
    latest = xml.document_points(xml.parse_bodies(xml.spread(xml.latest_fetches(docs), scan=docs)))
    hours = latest.select(*area, F.date_trunc("hour", "end_time").alias("start")).distinct()
    return subtract_intervals(wanted, hours.withColumn("end", add_hours("start", 1)), area)


def missing_data_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Periods to request again, in the text form of requests."""
    missing = missing_periods(_docs(spark, folder))
    return missing.select(
        "doc_type", "country_code", "domain_area",
        F.date_format("start", REQUEST_TIME_PATTERN).alias("missing_start"), F.date_format("end", REQUEST_TIME_PATTERN).alias("missing_end"),
        hours_between("start", "end").alias("n_hours"),
    )


def validated_series(docs: DataFrame, folder: str) -> DataFrame:
    """Sort the series of the latest fetches into ``folder``; returns one row per series.

    Readings of usable series go to ``validated``; series that would fail the
    roll-up, vanish from it or count as 0 go to ``quarantine`` with their reason.
    Bodies are parsed once.
    """
    spark = docs.sparkSession
    parsed = xml.parse_bodies(xml.spread(xml.latest_fetches(docs), scan=docs)).where("series IS NOT NULL")
    checked = materialize(parsed.withColumn("checks", xml.checked_series(F.col("doc_type"), F.col("series"))), "checked-series")
    passing = F.filter("series", lambda one, i: F.get("checks", i)["reason"].isNull())
    points = xml.document_points(checked.withColumn("series", passing).drop("checks"))
    kinds = [xml.generation_readings(points), xml.load_readings(points)]
    columns = [*_POINT_KEYS, "country_code", "start_time", "end_time", "area_id", "unit_name", "psr_type", "quantity"]
    kinds[0].select(*columns).unionByName(kinds[1].select(*columns)).write.mode("overwrite").parquet(f"{folder}/validated")
    report = checked.select("doc_id", F.posexplode("checks").alias("place", "check")).select(
        "doc_id", (F.col("place") + 1).alias("series_no"), "check.reason", "check.n_points", "check.n_unreadable")
    report.where("reason IS NOT NULL").write.mode("overwrite").parquet(f"{folder}/quarantine")
    return report


def document_series_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Check every series of the latest market documents before the roll-up, and quarantine the unusable ones."""
    return validated_series(_docs(spark, folder), run_folder(spark, "series-validation"))
