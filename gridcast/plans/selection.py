"""Choice of a series' model: how far ahead it holds, its penalty and its estimator."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridcast.operators.features import N_LAGS, SERIES_KEYS
from gridcast.operators.least_squares import ScaledFit, factors, merged
from gridcast.plans import forecast as FC
from gridcast.plans.jobs import fitted_models, model_features

HORIZONS = 24
PENALTIES = [0.1, 1.0, 10.0, 100.0]
VALIDATION_SHARE = 0.2


def _response(lag_weights: Column, steps: int) -> Column:
    """How much an error of 1 moves the predictions of the same hour and of the following ``steps`` - 1."""

    def add(known: Column, step: Column) -> Column:
        moved = F.zip_with(F.slice(lag_weights, F.lit(1), step), F.reverse(known), lambda w, e: w * e)
        return F.concat(known, F.array(F.aggregate(moved, F.lit(0.0), lambda a, b: a + b)))

    return F.aggregate(F.sequence(F.lit(1), F.lit(steps - 1)), F.array(F.lit(1.0)), add)


def rmse_by_horizon(predictions: DataFrame, models: DataFrame, horizons: int = HORIZONS) -> DataFrame:
    """Error of recursive forecasts, per series and horizon, from one-step predictions of consecutive hours.

    A forecast h hours ahead feeds its own predictions back as lags. The models
    are linear, so its error is the one-step error of that hour plus those of the
    h - 1 hours before, each times the model's response to an error of 1. No
    forecast has to be replayed, and one pass gives all horizons. ``n_forecasts``
    counts the hours with h - 1 predicted ones before them; ``rmse`` is null
    without a model.
    """
    weights = F.zip_with("coef", "x_range", lambda w, r: w / r)
    response = models.select(*SERIES_KEYS, _response(F.slice(weights, 6, N_LAGS), horizons).alias("response"))
    order = Window.partitionBy(*SERIES_KEYS).orderBy("time")
    error = F.col("predicted") - F.col("actual")
    recent = predictions.select(
        *SERIES_KEYS, F.row_number().over(order).alias("hours"), *(F.lag(error, k).over(order).alias(f"e{k}") for k in range(horizons))
    ).join(response, SERIES_KEYS, "left")
    ahead, sums = F.lit(0.0), []
    for h in range(1, horizons + 1):
        ahead = ahead + F.get("response", F.lit(h - 1)) * F.col(f"e{h - 1}")
        known = F.col("hours") >= h
        sums.append(F.struct(F.lit(h).alias("horizon"), F.sqrt(F.avg(F.when(known, ahead * ahead))).alias("rmse"), F.count(F.when(known, 1)).alias("n_forecasts")))
    found = recent.groupBy(*SERIES_KEYS).agg(F.array(*sums).alias("all"))
    return found.select(*SERIES_KEYS, F.inline("all")).where("n_forecasts > 0")


def penalties_by_series(features: DataFrame, penalties: list[float] = PENALTIES, share: float = VALIDATION_SHARE) -> DataFrame:
    """Validation error of a lasso per series and penalty, and which penalty to use.

    The last ``share`` of a series' fit rows validate and the earlier ones train;
    holdout rows are never read. Both parts are reduced to factors in the same
    pass. The smallest error is chosen, of equal ones that with the larger
    penalty. Without any error (too few rows) the usual penalty is.
    """
    m = F.col("n_rows") - F.floor(F.col("n_rows") * 0.2) - N_LAGS
    validates = F.col("trend") - N_LAGS > m - F.floor(m * share)
    parts = factors(features.where("role = 'fit'").withColumn("validates", validates), [*SERIES_KEYS, "validates"])
    usual = FC.ALPHA if FC.ALPHA in penalties else max(penalties)

    def choose(rows: pd.DataFrame) -> pd.DataFrame:
        held = rows["validates"].isin([True])
        train, check = merged(rows[~held & rows["n"].notna()]), merged(rows[held])
        errors = dict.fromkeys(penalties, None)
        if train and check and train.n >= 2:
            errors = {p: check.rmse(model) for p, model in ScaledFit(train).lasso(penalties).items()}
        best = min(penalties, key=lambda p: (errors[p], -p)) if errors[usual] is not None else usual
        return pd.DataFrame({
            "country_id": rows["country_id"].iloc[0], "series": rows["series"].iloc[0], "penalty": penalties,
            "rmse": pd.Series([errors[p] for p in penalties], dtype="float64"), "chosen": [p == best for p in penalties],
        })

    return _with_all_series(features, parts).groupBy(*SERIES_KEYS).applyInPandas(
        choose, "country_id int, series string, penalty double, rmse double, chosen boolean")


def _with_all_series(features: DataFrame, parts: DataFrame) -> DataFrame:
    """``parts``, with one row of nulls for every series that has none."""
    return features.select(*SERIES_KEYS).distinct().join(parts, SERIES_KEYS, "left")


def estimators_by_series(features: DataFrame) -> DataFrame:
    """Holdout error per series of a lasso, a ridge regression and ordinary least squares.

    All are fitted to the same scaled fit rows. Fit and holdout rows are reduced
    to factors in one pass, from which come the models and their errors.
    """
    parts = factors(features.where("role <> 'warmup'"), [*SERIES_KEYS, "role"])

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        train, check = merged(rows[rows["role"] == "fit"]), merged(rows[rows["role"] == "holdout"])
        errors = {"lasso": None, "ridge": None, "ols": None}
        if train and check and train.n >= 2:
            fit = ScaledFit(train)
            models = {"lasso": fit.lasso([FC.ALPHA])[FC.ALPHA], "ridge": fit.ridge(), "ols": fit.least_squares()}
            errors = {name: check.rmse(model) for name, model in models.items()}
        return pd.DataFrame({
            "country_id": rows["country_id"].iloc[0], "series": rows["series"].iloc[0],
            "estimator": list(errors), "rmse": pd.Series(errors.values(), dtype="float64"),
        })

    return _with_all_series(features, parts).groupBy(*SERIES_KEYS).applyInPandas(
        compare, "country_id int, series string, estimator string, rmse double")


def holdout_rmse_by_horizon(spark: SparkSession, folder: str) -> DataFrame:
    """Error of forecasts 1 to 24 hours ahead over the holdout, per series."""
    features, models = fitted_models(spark, folder)
    return rmse_by_horizon(FC.backtest(features, models), models)


def penalty_by_series(spark: SparkSession, folder: str) -> DataFrame:
    """Lasso penalty of every series, chosen on the last fifth of its training rows."""
    return penalties_by_series(model_features(spark, folder))


def estimator_by_series(spark: SparkSession, folder: str) -> DataFrame:
    """Holdout error of three estimators for every series."""
    return estimators_by_series(model_features(spark, folder))
