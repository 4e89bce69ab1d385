"""Incremental ingestion with Structured Streaming.

Landed rows and market documents arrive as file streams. Results are kept as
upsert logs: every micro-batch writes the rows it changed into its own
``epoch=<id>`` folder (overwritten if the batch is replayed, so a restart
never double-counts), and the current table is the latest row per key across
epochs. Progress and aggregation state live in the query's checkpoint folder,
so a stopped query resumes where it stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from gridcast import schemas
from gridcast.config import materialize, read_if_written
from gridcast.functions.time import ceil_hour, parse_landed_time
from gridcast.operators.lookup import file_country_code, with_country
from gridcast.operators.rollup import normalize_load
from gridcast.plans import clean as C
from gridcast.plans.master import document_hour_readings, hourly_master_from_readings
from gridcast.sources import documents as xml
from gridcast.sources.tables import nan_to_null

MASTER_KEY = ["country_id", "psr_type", "time"]
MASTER_COLUMNS = [f.name for f in schemas.MASTER.fields]
MASTER_LOG_DDL = (
    "country_id int, psr_type string, time timestamp, area_id string, unit_name string, "
    "quantity double, deleted boolean"
)
WINNER_LOG_DDL = "time timestamp, target int, surplus double, deleted boolean"


def read_landed_stream(spark: SparkSession, folder: str, kind: str, files_per_batch: int = 1) -> DataFrame:
    """A landed table arriving as Parquet files in a folder, oldest file first."""
    schema, value = (schemas.GEN_POINTS, "quantity") if kind == "gen" else (schemas.LOAD_POINTS, "load")
    rows = (
        spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch)
        .option("latestFirst", False).parquet(folder)
    )
    return nan_to_null(rows, value)


def read_document_stream(spark: SparkSession, folder: str, files_per_batch: int = 1) -> DataFrame:
    return (
        spark.readStream.schema(schemas.MARKET_DOCUMENTS).option("maxFilesPerTrigger", files_per_batch)
        .option("latestFirst", False).parquet(folder)
    )


def _write_epoch(df: DataFrame, log: str, epoch: int) -> None:
    df.withColumn("epoch", F.lit(epoch).cast("long")).write.mode("overwrite").parquet(f"{log}/epoch={epoch}")


def _log_rows(spark: SparkSession, log: str, schema_ddl: str, before: int | None = None) -> DataFrame | None:
    """Rows of the latest snapshot plus every epoch written after it; only epochs before ``before``, if given.

    A replayed micro-batch must not see what its first run wrote, so it reads
    the log as it was before its own epoch.
    """
    last = F.lit(True) if before is None else F.col("epoch") < before
    rows = read_if_written(spark, log, f"{schema_ddl}, epoch long")
    snapshots = read_if_written(spark, f"{log}/_snapshot", f"{schema_ddl}, upto long")
    if snapshots is None:
        return None if rows is None else rows.where(last)
    snapshots = snapshots.withColumnRenamed("upto", "epoch").where(last)
    upto = snapshots.agg(F.max("epoch")).first()[0]
    if upto is None:
        return rows.where(last)
    return snapshots.where(F.col("epoch") == upto).unionByName(rows.where(last & (F.col("epoch") > upto)))


def _latest_rows(rows: DataFrame, key: list[str]) -> DataFrame:
    cols = [c for c in rows.columns if c not in (*key, "epoch")]
    latest = rows.groupBy(*key).agg(F.max_by(F.struct(*cols), F.col("epoch")).alias("_r"))
    return latest.select(*key, "_r.*")


def read_log(spark: SparkSession, log: str, key: list[str], schema_ddl: str, before: int | None = None) -> DataFrame:
    """Content of an upsert log, now or before an epoch: the latest row per key, deletions removed."""
    rows = _log_rows(spark, log, schema_ddl, before)
    if rows is None:
        return spark.createDataFrame([], schema_ddl)
    out = _latest_rows(rows, key)
    if "deleted" in out.columns:
        out = out.where(~F.col("deleted")).drop("deleted")
    return out


def compact_log(spark: SparkSession, log: str, key: list[str], schema_ddl: str, before: int | None = None) -> int:
    """Write the latest row per key (deletions kept) as a snapshot up to the last epoch before ``before``.

    Later reads start from the newest snapshot and only add the epochs after
    it, so reading the current table stops growing with the number of
    micro-batches. Earlier epochs stay in place; nothing is deleted.
    """
    rows = _log_rows(spark, log, schema_ddl, before)
    upto = None if rows is None else rows.agg(F.max("epoch")).first()[0]
    if upto is None:
        return -1
    _latest_rows(rows, key).write.mode("overwrite").parquet(f"{log}/_snapshot/upto={upto}")
    return upto


def _compaction_due(epoch: int, every: int) -> bool:
    return every > 0 and epoch % every == every - 1


def read_master_log(spark: SparkSession, log: str) -> DataFrame:
    return read_log(spark, log, MASTER_KEY, MASTER_LOG_DDL).select(*MASTER_COLUMNS)


def landed_hourly_updates(gen_stream: DataFrame, load_stream: DataFrame) -> DataFrame:
    """Running hourly aggregates of streamed landed rows, per file country, type and hour."""
    cols = ["point_id", "source_file", "end_time", "area_id", "unit_name", "psr_type", "quantity"]
    readings = gen_stream.select(*cols).unionByName(normalize_load(load_stream).select(*cols))
    return (
        readings.select(
            file_country_code("source_file").alias("country_code"), "psr_type",
            ceil_hour(parse_landed_time("end_time")).alias("time"),
            "point_id", "area_id", "unit_name", "quantity",
        )
        .groupBy("country_code", "psr_type", "time")
        .agg(
            F.min_by(F.struct("area_id", "unit_name"), F.col("point_id")).alias("_first"),
            F.sum("quantity").alias("_sum"),
        )
    )


def _as_master(updates: DataFrame, countries: DataFrame) -> DataFrame:
    return with_country(updates, countries).select(
        "country_id", "psr_type", "time",
        F.col("_first.area_id").alias("area_id"), F.col("_first.unit_name").alias("unit_name"),
        F.coalesce(F.col("_sum"), F.lit(0.0)).alias("quantity"), F.lit(False).alias("deleted"),
    )


def start_master_ingest(gen_stream: DataFrame, load_stream: DataFrame, countries: DataFrame,
                        master_log: str, checkpoint: str, available_now: bool = True,
                        compact_every: int = 20) -> StreamingQuery:
    """Keep the master table current: each micro-batch upserts the hours it changed."""
    spark = gen_stream.sparkSession

    def upsert(batch: DataFrame, epoch: int) -> None:
        _write_epoch(_as_master(batch, countries), master_log, epoch)
        if _compaction_due(epoch, compact_every):
            compact_log(spark, master_log, MASTER_KEY, MASTER_LOG_DDL, before=epoch)

    writer = (
        landed_hourly_updates(gen_stream, load_stream).writeStream.outputMode("update")
        .foreachBatch(upsert).option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def start_observed_winner(gen_stream: DataFrame, load_stream: DataFrame, countries: DataFrame,
                          master_log: str, winner_log: str, checkpoint: str,
                          available_now: bool = True, compact_every: int = 20) -> StreamingQuery:
    """Keep the hourly observed winners current while landed rows stream in.

    Each micro-batch upserts the changed master hours, recomputes the clean
    table and winners from the current master table (bounded by the hours of
    the span times countries and types, however many rows landed), and writes
    only the hours whose winner changed. Late rows can move grid bounds and
    interpolated values, so every hour is compared, not only the new ones.
    """
    spark = gen_stream.sparkSession

    def upsert(batch: DataFrame, epoch: int) -> None:
        _write_epoch(_as_master(batch, countries), master_log, epoch)
        master = materialize(read_master_log(spark, master_log), "stream-master")  # merged once: bounds, keys and rows are read apart
        fresh = C.observed_winner(C.clean_from_master(master))
        current = read_log(spark, winner_log, ["time"], WINNER_LOG_DDL, before=epoch)
        changed = fresh.alias("n").join(current.alias("o"), "time", "full_outer").where(
            ~F.col("n.target").eqNullSafe(F.col("o.target")) | ~F.col("n.surplus").eqNullSafe(F.col("o.surplus"))
        ).select(
            "time", F.col("n.target").alias("target"), F.col("n.surplus").alias("surplus"),
            F.col("n.target").isNull().alias("deleted"),
        )
        _write_epoch(changed, winner_log, epoch)
        if _compaction_due(epoch, compact_every):
            compact_log(spark, master_log, MASTER_KEY, MASTER_LOG_DDL, before=epoch)
            compact_log(spark, winner_log, ["time"], WINNER_LOG_DDL, before=epoch)

    writer = (
        landed_hourly_updates(gen_stream, load_stream).writeStream.outputMode("update")
        .foreachBatch(upsert).option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_winner_log(spark: SparkSession, log: str) -> DataFrame:
    return read_log(spark, log, ["time"], WINNER_LOG_DDL).select(
        "time", "target", "surplus"
    )


def start_document_ingest(doc_stream: DataFrame, countries: DataFrame, store: str, checkpoint: str,
                          available_now: bool = True, compact_every: int = 20) -> StreamingQuery:
    """Keep the master table current from streamed market documents.

    Each micro-batch stores its parsed readings (partitioned by country and
    month) and its fetches with the hours they span, finds the hours touched by
    its documents and by the earlier fetches they supersede, recomputes those
    hours from the latest fetch of every request and upserts them into the
    master log (hours no longer produced are deleted). Only the countries and
    months of those documents are read back, by partition pruning, so a batch
    costs no more as the history grows.
    """
    spark = doc_stream.sparkSession
    fetch_log, reading_log, master_log = f"{store}/fetches", f"{store}/readings", f"{store}/master"

    def upsert(batch: DataFrame, epoch: int) -> None:
        # Bodies are read once, to parse them, and never cached: unpacked they are many times as large as their files.
        docs = batch.drop("body")
        readings = document_hour_readings(xml.document_points(xml.parse_bodies(xml.spread(batch)))).withColumn(
            "month", F.trunc("time", "month"))
        readings.write.mode("overwrite").partitionBy("country_code", "month").parquet(f"{reading_log}/epoch={epoch}")
        spans = spark.read.schema(readings.schema).parquet(f"{reading_log}/epoch={epoch}").groupBy("doc_id").agg(
            F.min("time").alias("first_hour"), F.max("time").alias("last_hour"))
        fetched = docs.select("doc_id", "fetched_at", *xml.REQUEST_KEY).join(spans, "doc_id", "left")
        fetch_schema = fetched.schema
        _write_epoch(fetched, fetch_log, epoch)
        # Countries of this batch's documents; a request and its earlier fetches share one country.
        countries_touched = [r.country_code for r in docs.select("country_code").distinct().collect()]
        fetches = spark.read.schema(fetch_schema).parquet(fetch_log)
        batch_requests = spark.read.schema(fetch_schema).parquet(f"{fetch_log}/epoch={epoch}").select(*xml.REQUEST_KEY).distinct()
        touched_docs = fetches.join(batch_requests, xml.REQUEST_KEY, "left_semi")
        span = touched_docs.agg(F.unix_micros(F.min("first_hour")), F.unix_micros(F.max("last_hour"))).first()
        first, last = (F.timestamp_micros(F.lit(t).cast("long")) for t in span)
        all_readings = spark.read.schema(readings.schema).parquet(reading_log).where(
            F.col("country_code").isin(countries_touched)
            & F.col("month").between(F.trunc(first, "month"), F.trunc(last, "month")) & F.col("time").between(first, last))
        touched = all_readings.join(touched_docs.select("doc_id"), "doc_id", "left_semi").select(
            "country_code", "psr_type", "time").distinct()
        latest = xml.latest_fetch_ids(fetches)
        current = all_readings.join(latest, "doc_id", "left_semi").join(
            touched, ["country_code", "psr_type", "time"], "left_semi")
        rows = hourly_master_from_readings(current, countries).withColumn("deleted", F.lit(False))
        keys = with_country(touched, countries).select(*MASTER_KEY)
        gone = keys.join(rows.select(*MASTER_KEY), MASTER_KEY, "left_anti").select(
            *MASTER_KEY, F.lit(None).cast("string").alias("area_id"), F.lit(None).cast("string").alias("unit_name"),
            F.lit(None).cast("double").alias("quantity"), F.lit(True).alias("deleted"))
        _write_epoch(rows.unionByName(gone), master_log, epoch)
        if _compaction_due(epoch, compact_every):
            compact_log(spark, master_log, MASTER_KEY, MASTER_LOG_DDL, before=epoch)

    writer = doc_stream.writeStream.foreachBatch(upsert).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()
