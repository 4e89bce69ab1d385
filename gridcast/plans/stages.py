"""The four-stage surplus workflow and the file round trips between stages.

ingestion (landed tables, landed CSV files or market documents -> master tables), processing (master -> clean, train
and test tables), training (clean -> model table) and prediction (models and
clean -> holdout winners and two JSON files). Each stage reads only what the
stage before it wrote, so a run can restart from the last completed stage:
completed stages are recorded in a small marker table in the run folder,
written only after the stage's outputs are committed.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridcast.config import counted_write, materialize, prepare_session, read_if_written, run_folder
from gridcast.operators.features import feature_matrix
from gridcast.operators.split import chronological_split
from gridcast.plans import clean as C
from gridcast.plans import forecast as FC
from gridcast.plans.jobs import clean_table, materialized_master, observed_surplus_winner, select_period_rows
from gridcast.plans.master import csv_master, document_master, landed_master, read_master, write_master
from gridcast.sources import files as FS
from gridcast.sources import tables

STAGES = ["ingestion", "processing", "training", "prediction"]
_COUNTS = "table_name string, n_rows long"
_MARKERS = T.StructType([T.StructField("stage", T.StringType()), T.StructField("inputs", T.StringType())])


@dataclass(frozen=True)
class RunLayout:
    """Where each stage writes, below one run folder."""

    root: str

    @property
    def master(self) -> str:
        return f"{self.root}/master"

    @property
    def clean(self) -> str:
        return f"{self.root}/clean.csv"

    @property
    def train(self) -> str:
        return f"{self.root}/train.csv"

    @property
    def test(self) -> str:
        return f"{self.root}/test.csv"

    @property
    def models(self) -> str:
        return f"{self.root}/models"

    @property
    def moments(self) -> str:
        return f"{self.root}/series_moments"

    @property
    def counts(self) -> str:
        return f"{self.root}/row_counts"

    @property
    def winners(self) -> str:
        return f"{self.root}/winners"

    @property
    def json_by_index(self) -> str:
        return f"{self.root}/predictions_by_index.json"

    @property
    def json_by_time(self) -> str:
        return f"{self.root}/predictions_by_time.json"

    @property
    def too_short(self) -> str:
        return f"{self.root}/series_too_short"

    @property
    def not_converged(self) -> str:
        return f"{self.root}/series_not_converged"

    @property
    def markers(self) -> str:
        return f"{self.root}/_stages"


def completed_stages(spark: SparkSession, layout: RunLayout, inputs: str | None = None) -> set[str]:
    """Stages that a run folder holds; an error if they were made from other ``inputs``."""
    written = read_if_written(spark, layout.markers, _MARKERS)
    rows = written.collect() if written is not None else []
    others = {r.inputs for r in rows} - {inputs}
    if inputs is not None and others:
        raise ValueError(f"{layout.root} holds a run over other inputs ({others.pop()}); use a new run folder")
    return {r.stage for r in rows}


def _mark_done(spark: SparkSession, layout: RunLayout, stage: str, inputs: str) -> None:
    spark.createDataFrame([(stage, inputs)], _MARKERS).write.mode("append").parquet(layout.markers)


def ingestion_stage(spark: SparkSession, gen: DataFrame, load: DataFrame, countries: DataFrame,
                    layout: RunLayout) -> None:
    write_master(landed_master(gen, load, countries), layout.master)


def processing_stage_run(spark: SparkSession, layout: RunLayout) -> DataFrame:
    """Read the master tables back; write clean, train and test, and their row counts, which are returned."""
    master, every = read_master(spark, layout.master), F.lit(True)
    counts = counted_write(C.clean_from_master(master), lambda rows: FS.write_clean_csv(rows, layout.clean), clean=every)
    labelled = chronological_split(materialize(C.wide_table(master), "wide"))
    for split, path in (("train", layout.train), ("test", layout.test)):
        rows = labelled.where(F.col("split") == split).drop("split")
        counts |= counted_write(rows, lambda part: FS.write_wide_csv(part, path), **{split: every})
    spark.createDataFrame(list(counts.items()), _COUNTS).write.mode("overwrite").parquet(layout.counts)
    return written_counts(spark, layout)


def written_counts(spark: SparkSession, layout: RunLayout) -> DataFrame:
    """Rows of the clean, train and test tables of a run, as counted when they were written."""
    return spark.read.schema(_COUNTS).parquet(layout.counts)


def training_stage_run(spark: SparkSession, layout: RunLayout) -> DataFrame:
    """Read the clean table back, fit every series and write the model table."""
    clean = FS.read_clean_csv(spark, layout.clean)
    FC.series_moments(feature_matrix(FC.series_long(clean))).write.mode("overwrite").parquet(layout.moments)
    moments = spark.read.schema(FC.MOMENTS_SCHEMA).parquet(layout.moments)
    fitted = materialize(FC.models_from_moments(moments), "fitted-models")
    FS.write_models(fitted, layout.models)
    models = FS.read_models(spark, layout.models)
    # A fit that stopped before its optimum is stored and used, but listed too.
    fitted.where(F.col("coef").isNotNull() & ~F.col("converged")).select("country_id", "series", "n_train").write.mode(
        "overwrite"
    ).parquet(layout.not_converged)
    # Series too short to fit keep null weights; they are listed in their own table.
    models.where(F.col("coef").isNull()).select("country_id", "series", "n_train").write.mode(
        "overwrite"
    ).parquet(layout.too_short)
    return models


def next_hour_of_run(spark: SparkSession, run_root: str) -> DataFrame:
    """Forecast of the hour after a run's data, by models of all its rows.

    Only the moments that the training stage stored are read.
    """
    moments = spark.read.schema(FC.MOMENTS_SCHEMA).parquet(RunLayout(run_root.rstrip("/")).moments)
    return FC.forecast_from_moments(moments)


def prediction_stage_run(spark: SparkSession, layout: RunLayout) -> DataFrame:
    """Score the holdout with the stored models, name each hour's winner, write both JSON files."""
    models = FS.read_models(spark, layout.models)
    clean = FS.read_clean_csv(spark, layout.clean)
    fm = feature_matrix(FC.series_long(clean))
    winners = FC.predicted_winner(FC.backtest(fm, models))
    winners.write.mode("overwrite").parquet(layout.winners)
    stored = spark.read.parquet(layout.winners)
    FS.write_json_text(FS.winners_json(stored, "index"), layout.json_by_index)
    FS.write_json_text(FS.winners_json(stored, "time"), layout.json_by_time)
    return stored


def run_surplus_workflow(spark: SparkSession, folder: str, run_root: str,
                         start: dt.datetime | None = None, end: dt.datetime | None = None,
                         stop_after: str | None = None, source: str = "landed") -> DataFrame:
    """Run (or resume) the four stages from the tables in ``folder``.

    ``source`` is 'landed' (tables of generation and load readings), 'csv' (the
    same readings as landed CSV files, beside the countries table) or
    'documents' (raw market documents, which are always read whole).

    Stages already recorded as complete in ``run_root`` are skipped; a run folder
    serves one folder and period only. A period bound, when given, keeps landed
    rows with end time from ``start`` on, or before ``end``.
    ``stop_after`` stops the run after that stage.
    """
    prepare_session(spark)
    layout = RunLayout(run_root.rstrip("/"))
    if source not in ("landed", "csv", "documents") or (source == "documents" and (start or end)):
        raise ValueError("source must be 'landed', 'csv' or 'documents', and 'documents' takes no period bounds")
    inputs = f"{source} in {folder.rstrip('/')} from {start} to {end}"
    done = completed_stages(spark, layout, inputs)
    for stage in STAGES:
        if stage not in done:
            if stage == "ingestion" and source == "documents":
                docs = tables.read_market_documents(spark, folder)
                write_master(document_master(docs, tables.read_countries(spark, folder)), layout.master)
            elif stage == "ingestion" and source == "csv":
                lines = select_period_rows(FS.read_landed_csv_lines(spark, folder), start, end, None)
                write_master(csv_master(lines, tables.read_countries(spark, folder)), layout.master)
            elif stage == "ingestion":
                gen, load = tables.read_gen_points(spark, folder), tables.read_load_points(spark, folder)
                gen, load = (select_period_rows(rows, start, end, None) for rows in (gen, load))
                ingestion_stage(spark, gen, load, tables.read_countries(spark, folder), layout)
            elif stage == "processing":
                processing_stage_run(spark, layout)
            elif stage == "training":
                training_stage_run(spark, layout)
            else:
                prediction_stage_run(spark, layout)
            _mark_done(spark, layout, stage, inputs)
        if stage == stop_after:
            break
    return spark.read.parquet(layout.winners).select("time", "target") if (
        "prediction" in completed_stages(spark, layout)
    ) else spark.createDataFrame([], "time timestamp, target int")


# ----------------------------------------------------------------- stage jobs

def _prepared(spark: SparkSession, folder: str, upto: str) -> RunLayout:
    layout = RunLayout(run_folder(spark, "surplus-run"))
    run_surplus_workflow(spark, folder, layout.root, stop_after=upto)
    return layout


def processing_stage(spark: SparkSession, folder: str) -> DataFrame:
    """Second stage: read the written master tables, write the clean, train and test tables, count their rows."""
    layout = _prepared(spark, folder, "ingestion")
    return processing_stage_run(spark, layout)


def training_stage(spark: SparkSession, folder: str) -> DataFrame:
    """Third stage: read the written clean table, fit all series, write the model table."""
    layout = _prepared(spark, folder, "processing")
    return training_stage_run(spark, layout)


def next_hour_after_training(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast of the hour after the data from what the training stage stored."""
    return next_hour_of_run(spark, _prepared(spark, folder, "training").root)


def prediction_stage(spark: SparkSession, folder: str) -> DataFrame:
    """Fourth stage: score the holdout with stored models and write both prediction files."""
    layout = _prepared(spark, folder, "training")
    return prediction_stage_run(spark, layout)


def end_to_end_surplus_run(spark: SparkSession, folder: str) -> DataFrame:
    """All four stages in order; a second call on the same run folder resumes, not repeats."""
    root = run_folder(spark, "surplus-run")
    run_surplus_workflow(spark, folder, root, stop_after="processing")
    return run_surplus_workflow(spark, folder, root)


def documents_to_predicted_winner(spark: SparkSession, folder: str) -> DataFrame:
    """All four stages in order, from raw market documents to the predicted winner of every holdout hour."""
    return run_surplus_workflow(spark, folder, run_folder(spark, "document-run"), source="documents")


# ----------------------------------------------------------------- file round trips

def csv_table_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Master tables written as CSV in the landed layout, read back by column name."""
    master = materialized_master(spark, folder)
    gen_path, load_path = FS.write_master_csv(master, run_folder(spark, "master-csv"))
    return FS.read_master_csv(spark, gen_path).unionByName(FS.read_master_csv(spark, load_path))


def csv_table_sink(spark: SparkSession, folder: str) -> DataFrame:
    """The clean table written as CSV with header and read back with declared types."""
    return clean_table(spark, folder)


def predictions_json_by_index(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly winners written as one JSON object keyed by 0-based position; the text read back."""
    winners = observed_surplus_winner(spark, folder)
    path = FS.write_json_text(FS.winners_json(winners, "index"), run_folder(spark, "json-index"))
    return FS.read_json_text(spark, path)


def predictions_json_by_time(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly winners written as one JSON object keyed by the hour as text; the text read back."""
    winners = observed_surplus_winner(spark, folder)
    path = FS.write_json_text(FS.winners_json(winners, "time"), run_folder(spark, "json-time"))
    return FS.read_json_text(spark, path)
