"""Jobs that correct, complete or check earlier results with better or later readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.config import materialize, prepare_session
from gridcast.operators.corrections import backfilled_rows, counted_once_rows
from gridcast.operators.features import feature_matrix
from gridcast.operators.rollup import normalize_load
from gridcast.plans import clean as C
from gridcast.plans import forecast as FC
from gridcast.plans.master import document_readings, landed_master, latest_points
from gridcast.sources import tables


def _readings(spark: SparkSession, folder: str) -> DataFrame:
    prepare_session(spark)
    return tables.read_gen_points(spark, folder).unionByName(normalize_load(tables.read_load_points(spark, folder)))


def corrected_surplus_winner(spark: SparkSession, folder: str) -> DataFrame:
    """Each hour's green-surplus winner by power in MW, every reading counted once.

    ``summed_target`` is the winner that the plain sums of all landed rows give.
    """
    hourly = materialize(counted_once_rows(_readings(spark, folder), tables.read_countries(spark, folder)), "counted-once")
    power = hourly.where("power IS NOT NULL").select("country_id", "psr_type", "time", F.col("power").alias("quantity"))
    summed = C.observed_winner(C.clean_from_master(hourly)).select("time", F.col("target").alias("summed_target"))
    return C.observed_winner(C.clean_from_master(power)).join(summed, "time", "left").select("time", "target", "surplus", "summed_target")


def master_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """The hourly master table with holes in the landed readings filled from market documents (written, then returned)."""
    landed, countries = _readings(spark, folder), tables.read_countries(spark, folder)
    documents = document_readings(latest_points(tables.read_market_documents(spark, folder)))
    return materialize(backfilled_rows(landed, documents, countries), "filled-master")


def live_forecast_check(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted against observed winner of every hour in the week that landed after the models were fitted.

    The master table of the later readings is added to the stored one, so the
    history is rolled up once.
    """
    prepare_session(spark)
    countries = tables.read_countries(spark, folder)
    key = ["country_id", "psr_type", "time"]
    master = materialize(landed_master(
        tables.read_gen_points(spark, folder), tables.read_load_points(spark, folder), countries).select(*key, "quantity"), "master")
    later = landed_master(
        tables.read_gen_points(spark, folder, "later_gen_points"), tables.read_load_points(spark, folder, "later_load_points"), countries)
    extended = master.unionByName(later.select(*key, "quantity")).groupBy(*key).agg(F.sum("quantity").alias("quantity"))
    clean = materialize(C.clean_from_master(master), "clean")
    longer = materialize(C.clean_from_master(materialize(extended, "extended-master")), "extended-clean")
    moments = FC.series_moments(feature_matrix(FC.series_long(clean)))
    models = materialize(FC.models_from_moments(moments, roles=("fit", "holdout")), "models")
    predictions = FC.one_step_after(FC.series_long(longer), clean.select(F.max("time")).scalar(), models)
    return forecast_losses(FC.predicted_surplus(FC.assemble_predictions(predictions)), C.observed_surplus(longer))


def forecast_losses(predicted: DataFrame, observed: DataFrame) -> DataFrame:
    """Per time: the predicted and the observed winner, and the surplus lost by trusting the prediction.

    Both tables have ``time``, ``country_id`` and ``surplus``. Only countries with a
    predicted surplus take part; ties go to the lowest id.
    """
    both = predicted.where("surplus IS NOT NULL").withColumnRenamed("surplus", "guess").join(observed, ["time", "country_id"])
    country = F.struct("country_id", "surplus")
    best = both.groupBy("time").agg(
        F.max_by(country, F.struct("guess", -F.col("country_id"))).alias("p"),
        F.max_by(country, F.struct("surplus", -F.col("country_id"))).alias("o"),
    )
    return best.select(
        "time", F.col("p.country_id").alias("target"), F.col("o.country_id").alias("observed_target"),
        (F.col("o.surplus") - F.col("p.surplus")).alias("surplus_lost"),
    )
