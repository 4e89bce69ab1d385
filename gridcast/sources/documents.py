"""Market documents: parse XML bodies and flatten them to readings.

A generation/load market document holds ``TimeSeries`` > ``Period`` > ``Point``.
Bodies are parsed on the executors with ``from_xml`` against a declared schema,
so no document passes through Python or the Spark driver. Acknowledgement
(error) bodies parse to a null ``TimeSeries`` and give no rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridcast.energy import DOC_GENERATION, DOC_LOAD, LOAD_TYPE
from gridcast.functions.time import parse_document_time, point_end_time, resolution_minutes, add_minutes

S = T.StringType()

POINT = T.StructType([T.StructField("position", S), T.StructField("quantity", S)])
PERIOD = T.StructType(
    [
        T.StructField(
            "timeInterval", T.StructType([T.StructField("start", S), T.StructField("end", S)])
        ),
        T.StructField("resolution", S),
        T.StructField("Point", T.ArrayType(POINT)),
    ]
)
TIME_SERIES = T.StructType(
    [
        T.StructField("mRID", S),
        T.StructField("businessType", S),
        T.StructField("objectAggregation", S),
        T.StructField("inBiddingZone_Domain.mRID", S),
        T.StructField("outBiddingZone_Domain.mRID", S),
        T.StructField("quantity_Measure_Unit.name", S),
        T.StructField("curveType", S),
        T.StructField("MktPSRType", T.StructType([T.StructField("psrType", S)])),
        T.StructField("Period", T.ArrayType(PERIOD)),
    ]
)
# Only the parts of a document the jobs use; other elements are skipped by the parser.
DOCUMENT = T.StructType([T.StructField("TimeSeries", T.ArrayType(TIME_SERIES))])

REQUEST_KEY = ["doc_type", "domain_area", "period_start", "period_end"]


def spread(docs: DataFrame, scan: DataFrame | None = None) -> DataFrame:
    """Spread documents over the cluster's cores when the scan gives fewer partitions.

    A few very large bodies in a few files would otherwise be parsed by a
    few tasks. Inputs that already split into enough partitions are left as
    they are, so large inputs take no extra shuffle. Partitions are counted on
    ``scan``, the plain table that ``docs`` comes from: to count those of a
    join, Spark would have to run part of it.
    """
    cores = docs.sparkSession.sparkContext.defaultParallelism
    if (docs if scan is None else scan).rdd.getNumPartitions() >= cores:
        return docs
    return docs.repartition(cores, "doc_id")


def parse_bodies(docs: DataFrame, body: str = "body") -> DataFrame:
    """Add ``series``: the array of parsed TimeSeries (null for bodies without one)."""
    parsed = F.from_xml(F.col(body), DOCUMENT)
    return docs.withColumn("series", parsed.getField("TimeSeries")).drop(body)


def latest_fetch_ids(docs: DataFrame) -> DataFrame:
    """doc_id of the latest fetch of each request: largest fetched_at, then largest doc_id.

    An aggregate on the small key columns, combined partially before the
    shuffle, so a request fetched very many times does not become one task.
    """
    latest = F.max_by(F.col("doc_id"), F.struct(F.col("fetched_at"), F.col("doc_id")))
    return docs.groupBy(*REQUEST_KEY).agg(latest.alias("doc_id")).select("doc_id")


def latest_fetches(docs: DataFrame) -> DataFrame:
    """Keep only the latest fetch of each request.

    The bodies are semi-joined to the winning ids, which adaptive execution
    broadcasts when that id list is small.
    """
    return docs.join(latest_fetch_ids(docs), "doc_id", "left_semi")


def _bad_count(c: Column) -> Column:
    return F.when(c.isNull(), F.lit(0)).otherwise(F.size(c))


def series_counts(series: Column) -> tuple[Column, Column, Column]:
    """Numbers of TimeSeries, Period and Point elements in a parsed document."""
    n_series = _bad_count(series)
    n_periods = F.aggregate(
        F.coalesce(series, F.array().cast(T.ArrayType(TIME_SERIES))),
        F.lit(0),
        lambda acc, s: acc + _bad_count(s.getField("Period")),
    )
    n_points = F.aggregate(
        F.coalesce(series, F.array().cast(T.ArrayType(TIME_SERIES))),
        F.lit(0),
        lambda acc, s: acc
        + F.aggregate(
            F.coalesce(s.getField("Period"), F.array().cast(T.ArrayType(PERIOD))),
            F.lit(0),
            lambda a2, p: a2 + _bad_count(p.getField("Point")),
        ),
    )
    return n_series, n_periods, n_points


def document_points(parsed: DataFrame) -> DataFrame:
    """One row per Point of every Period of every TimeSeries, in document order.

    Adds series_index, period_index and position (all 1-based), point_pos
    (0-based place in its period), minutes, start_time, end_time, the area
    fields, unit, the series' production type and quantity. A series without a
    Period gives no rows; a resolution other than PT<n>M fails the query.
    Each explode step keeps only the fields still needed, so a point row never
    carries its whole parent series.
    """
    base = [c for c in parsed.columns if c != "series"]
    s = parsed.select(*base, F.posexplode("series").alias("series_pos", "ts")).select(
        *base,
        (F.col("series_pos") + 1).alias("series_index"),
        F.col("ts.mRID").alias("series_mrid"),
        F.col("ts").getField("inBiddingZone_Domain.mRID").alias("in_area"),
        F.col("ts").getField("outBiddingZone_Domain.mRID").alias("out_area"),
        F.col("ts").getField("quantity_Measure_Unit.name").alias("unit_name"),
        F.col("ts.MktPSRType.psrType").alias("series_psr_type"),
        F.col("ts.Period").alias("_periods"),
    )
    series_cols = [c for c in s.columns if c != "_periods"]
    p = s.select(*series_cols, F.posexplode("_periods").alias("period_pos", "period")).select(
        *series_cols,
        (F.col("period_pos") + 1).alias("period_index"),
        parse_document_time(F.col("period.timeInterval.start")).alias("period_start_time"),
        resolution_minutes(F.col("period.resolution")).alias("minutes"),
        F.col("period.Point").alias("_points"),
    )
    period_cols = [c for c in p.columns if c != "_points"]
    pt = p.select(*period_cols, F.posexplode("_points").alias("point_pos", "point")).select(
        *period_cols,
        "point_pos",
        F.col("point.position").cast("int").alias("position"),
        F.col("point.quantity").try_cast("double").alias("quantity"),
    )
    out = pt.withColumn("end_time", point_end_time("period_start_time", "minutes", "position"))
    return out.withColumn("start_time", add_minutes("end_time", -F.col("minutes")))


def generation_readings(points: DataFrame) -> DataFrame:
    """Generation points: type from MktPSRType (may be null), area from the inbound zone."""
    return (
        points.where(F.col("doc_type") == DOC_GENERATION)
        .withColumn("psr_type", F.col("series_psr_type"))
        .withColumn("area_id", F.col("in_area"))
    )


def load_readings(points: DataFrame) -> DataFrame:
    """Load points: type 'All', area from the outbound zone."""
    return (
        points.where(F.col("doc_type") == DOC_LOAD)
        .withColumn("psr_type", F.lit(LOAD_TYPE))
        .withColumn("area_id", F.col("out_area"))
    )


def _filled(text: Column) -> Column:
    return F.coalesce(text.rlike(r"\S"), F.lit(False))


#: Fields that a load series must have.
LOAD_FIELDS = ["mRID", "businessType", "objectAggregation", "outBiddingZone_Domain.mRID", "quantity_Measure_Unit.name", "curveType"]


def checked_series(doc_type: Column, series: Column) -> Column:
    """For each TimeSeries of a parsed document: ``reason`` (null if it can be used), ``n_points`` and ``n_unreadable``.

    Reasons, of which the first that applies counts: missing_field, no_type,
    no_period, bad_resolution, unreadable. An empty element counts as absent.
    """
    def readable(quantity: Column) -> Column:
        number = quantity.try_cast("double")
        return quantity.rlike(r"^\s*[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?\s*$") & (F.abs(number) < float("inf"))

    def check(one: Column) -> Column:
        periods = F.coalesce(one.getField("Period"), F.array().cast(T.ArrayType(PERIOD)))
        points = F.flatten(F.transform(periods, lambda p: F.coalesce(p["Point"], F.array().cast(T.ArrayType(POINT)))))
        unreadable = F.size(F.filter(points, lambda p: ~F.coalesce(readable(p["quantity"]), F.lit(False))))
        absent = ~_filled(one.getField(LOAD_FIELDS[0]))
        for field in LOAD_FIELDS[1:]:
            absent |= ~_filled(one.getField(field))
        whole_minutes = r"^\s*PT0*[1-9][0-9]*M\s*$"
        reason = (
            F.when((doc_type == DOC_LOAD) & absent, "missing_field")
            .when((doc_type == DOC_GENERATION) & ~_filled(one.getField("MktPSRType")["psrType"]), "no_type")
            .when(F.size(periods) == 0, "no_period")
            .when(F.exists(periods, lambda p: ~F.coalesce(p["resolution"].rlike(whole_minutes), F.lit(False))), "bad_resolution")
            .when(unreadable > 0, "unreadable")
        )
        return F.struct(reason.alias("reason"), F.size(points).cast("long").alias("n_points"), unreadable.cast("long").alias("n_unreadable"))

    return F.transform(series, check)
