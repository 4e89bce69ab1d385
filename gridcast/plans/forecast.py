"""Per-series lasso autoregressions: fit, backtest, error and next-hour forecast.

Work is partitioned by series. The fit never ships a series' rows to Python
as one group: each task folds its Arrow batches into per-series moments
(count, means, centred co-moments, minima and maxima) with NumPy, Spark
shuffles only those small partial moments by series, and one small p x p
lasso problem is solved per series. Scoring is a JVM expression over the
model table.
"""

from __future__ import annotations

from typing import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridcast import schemas
from gridcast.config import materialize, ship_library
from gridcast.energy import GREEN10, MODEL_SERIES
from gridcast.functions.calendar import fourier_terms
from gridcast.functions.time import add_hours, hours_between
from gridcast.operators.features import (N_LAGS, SERIES_KEYS, feature_matrix, lag_array, linear_score,
                                         next_row_features, scaled)
from gridcast.operators.lasso import Moments, fit_scaled_lasso
from gridcast.operators.rank import largest_per_time
from gridcast.operators.reshape import unpivot_columns

ALPHA = 1.0
MODEL_COLUMNS = [f.name for f in schemas.MODELS.fields]

#: Moments per task, series and role; ``last`` holds the inputs of the row that ends a series.
MOMENTS_SCHEMA = (
    "country_id int, series string, role string, week_period int, day_period int, n long, mean array<double>, "
    "m2 array<double>, lo array<double>, hi array<double>, "
    "last struct<seconds: long, trend: long, value: double, features: array<double>>"
)
_MOMENTS_COLUMNS = [*SERIES_KEYS, "role", "week_period", "day_period", "n", "mean", "m2", "lo", "hi", "last"]
_MODELS_SCHEMA = (
    "country_id int, series string, intercept double, coef array<double>, x_min array<double>, "
    "x_range array<double>, week_period int, day_period int, n_train long, converged boolean"
)


def series_long(clean: DataFrame, names: list[str] = MODEL_SERIES) -> DataFrame:
    """The clean table in long form: one row per country, series and hour."""
    return unpivot_columns(clean, ["country_id", "time"], names).select(
        "country_id", "series", "time", "value"
    )


def _fold(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Fold a task's rows into moments of z = [features, value] per series and role."""
    by, acc, ends = [*SERIES_KEYS, "role", "week_period", "day_period"], {}, []
    for pdf in batches:
        for key, g in pdf[pdf["usable"]].groupby(by, sort=False):
            z = np.column_stack([np.vstack(g["features"].to_numpy()).astype(float), g["value"].to_numpy(dtype=float)])
            m = Moments.of(z)
            acc[key] = acc[key].merge(m) if key in acc else m
        for r in pdf[pdf["ends"]].itertuples():
            last = {"seconds": r.seconds, "trend": r.trend, "value": r.value, "features": list(r.features)}
            ends.append({**{k: getattr(r, k) for k in by}, "n": 0, "last": last})
    rows = ends + [
        {**dict(zip(by, key)), "n": int(m.n), "mean": m.mean.tolist(), "m2": m.m2.ravel().tolist(), "lo": m.lo.tolist(), "hi": m.hi.tolist()}
        for key, m in acc.items()
    ]
    yield pd.DataFrame([[r.get(c) for c in _MOMENTS_COLUMNS] for r in rows], columns=_MOMENTS_COLUMNS, dtype=object)


def series_moments(features: DataFrame, roles: tuple = ("fit", "holdout")) -> DataFrame:
    """All that fits and next-hour forecasts need of a feature matrix, in one pass over it.

    Each task reduces its rows to moments per series and role. They merge
    exactly, so stored moments give the models of the fit rows as well as those
    of all rows. Rows without all lags do not count, whatever their role. One
    more row per series, with ``n`` 0, holds the inputs of its last row.
    """
    ship_library(features.sparkSession)
    usable, ends = F.col("role").isin(list(roles)) & (F.col("trend") > N_LAGS), F.col("trend") == F.col("n_rows")
    rows = features.where(usable | ends).select(
        *SERIES_KEYS, "role", "week_period", "day_period", usable.alias("usable"), ends.alias("ends"),
        F.unix_seconds("time").alias("seconds"), "trend", "value", "features",
    )
    return rows.mapInPandas(_fold, MOMENTS_SCHEMA)


def _solver(alpha: float):
    def solve(pdf: pd.DataFrame) -> pd.DataFrame:
        model = {c: [pdf[c].iloc[0]] for c in (*SERIES_KEYS, "week_period", "day_period")}
        total = None
        for r in pdf[pdf["n"] > 0].itertuples():
            mean = np.asarray(r.mean, dtype=float)
            part = Moments(int(r.n), mean, np.asarray(r.m2, dtype=float).reshape(mean.size, mean.size),
                           np.asarray(r.lo, dtype=float), np.asarray(r.hi, dtype=float))
            total = total.merge(part) if total else part
        if total is None:
            return pd.DataFrame({**model, "intercept": [None], "coef": [None], "x_min": [None], "x_range": [None],
                                 "n_train": [0], "converged": [False]})
        b, w, x_min, x_range, ok = fit_scaled_lasso(total, alpha)
        fitted = total.n > 1  # the scaling holds for one row too
        return pd.DataFrame({**model, "intercept": [b if fitted else None], "coef": [w.tolist() if fitted else None],
                             "x_min": [x_min.tolist()], "x_range": [x_range.tolist()], "n_train": [int(total.n)],
                             "converged": [ok and fitted]})

    return solve


def models_from_moments(moments: DataFrame, alpha: float = ALPHA, roles: tuple = ("fit",)) -> DataFrame:
    """One model row per series from the moments of the rows in ``roles``.

    Spark shuffles only the moments, and one small lasso per series is solved on
    inputs min-max scaled over its rows. A series with fewer than two rows gets
    null intercept and coef (it is reported, not failed). ``converged`` is false
    for those and for a fit that stopped before its optimum.
    """
    ship_library(moments.sparkSession)
    used = moments.where(F.col("role").isin(list(roles)) | (F.col("n") == 0)).drop("role", "last")
    return used.groupBy(*SERIES_KEYS).applyInPandas(_solver(alpha), _MODELS_SCHEMA)


def fit_models(features: DataFrame, alpha: float = ALPHA) -> DataFrame:
    """One model row per series from the fit rows of a feature matrix, which is read once."""
    return models_from_moments(series_moments(features, ("fit",)), alpha)


def score(rows: DataFrame, models: DataFrame) -> DataFrame:
    """Add ``predicted`` = intercept + coef . scaled features (null without a model)."""
    m = models.select(*SERIES_KEYS, "intercept", "coef", "x_min", "x_range")
    j = rows.join(m, SERIES_KEYS, "left")
    x = scaled(F.col("features"), F.col("x_min"), F.col("x_range"))
    return j.withColumn("predicted", linear_score(F.col("intercept"), F.col("coef"), x)).drop(
        "intercept", "coef", "x_min", "x_range"
    )


def backtest(features: DataFrame, models: DataFrame) -> DataFrame:
    """One-step predictions of every holdout row from its actual lags."""
    hold = features.where(F.col("role") == "holdout")
    return score(hold, models).select(
        *SERIES_KEYS, "time", F.col("value").alias("actual"), "predicted"
    )


def holdout_rmse(predictions: DataFrame) -> DataFrame:
    """RMSE per series over rows with a prediction, and the number of holdout rows."""
    err = F.col("predicted") - F.col("actual")
    return predictions.groupBy(*SERIES_KEYS).agg(
        F.sqrt(F.avg(F.when(F.col("predicted").isNotNull(), err * err))).alias("rmse"),
        F.count(F.lit(1)).alias("n_holdout"),
    )


def forecast_from_moments(moments: DataFrame, alpha: float = ALPHA) -> DataFrame:
    """Forecast of the hour after each series' data, by models of all its rows.

    The moments of holdout rows are merged to those of the fit rows, so nothing
    but ``moments`` is read. They should be stored, since they are read twice.
    """
    models = models_from_moments(moments, alpha, ("fit", "holdout"))
    last = moments.where(F.col("last").isNotNull()).select(
        *SERIES_KEYS, "week_period", "day_period", F.timestamp_seconds("last.seconds").alias("time"),
        "last.trend", "last.value", "last.features",
    )
    return score(next_row_features(last), models).select(*SERIES_KEYS, "time", "predicted")


def forecast_next_hour(series: DataFrame, alpha: float = ALPHA) -> DataFrame:
    """Fit on all rows (no holdout) and forecast the hour after each series' data."""
    return forecast_from_moments(materialize(series_moments(feature_matrix(series)), "series-moments"), alpha)


def one_step_after(series: DataFrame, after: Column, models: DataFrame) -> DataFrame:
    """One-step predictions of all rows later than ``after``, each from the actual values before it.

    ``series`` has a row for every hour. The models and their week and day
    periods stay as they were fitted; series without one are left out. Only the
    predicted hours and the ``N_LAGS`` before them are sorted.
    """
    starts = series.groupBy(*SERIES_KEYS).agg(F.min("time").alias("starts"))
    recent = series.where(F.col("time") > add_hours(after, -N_LAGS))
    lags = lag_array("value", Window.partitionBy(*SERIES_KEYS).orderBy("time"))
    rows = recent.withColumn("_lags", lags).where(F.col("time") > after).join(starts, SERIES_KEYS).join(
        models.select(*SERIES_KEYS, "week_period", "day_period"), SERIES_KEYS)
    terms = fourier_terms(F.weekofyear("time"), F.col("week_period"), F.dayofmonth("time"), F.col("day_period"))
    trend = (hours_between("starts", "time") + 1).cast("double")
    features = rows.select(*SERIES_KEYS, "time", F.concat(F.array(trend, *terms), F.col("_lags")).alias("features"))
    return score(features, models).select(*SERIES_KEYS, "time", "predicted")


def assemble_predictions(predictions: DataFrame, value: str = "predicted",
                         names: list[str] = MODEL_SERIES) -> DataFrame:
    """One row per (country_id, time) with one column per series (null where absent)."""
    return (
        predictions.groupBy("country_id", "time")
        .pivot("series", names)
        .agg(F.first(F.col(value), ignorenulls=True))
        .select("country_id", "time", *names)
    )


def predicted_surplus(wide_predictions: DataFrame) -> DataFrame:
    """Predicted green total minus predicted load; null when any part is null."""
    total = F.col(GREEN10[0])
    for c in GREEN10[1:]:
        total = total + F.col(c)
    return wide_predictions.select("time", "country_id", (total - F.col("load")).alias("surplus"))


def predicted_winner(predictions: DataFrame, with_surplus: bool = False) -> DataFrame:
    """Country with the largest predicted surplus per time."""
    s = predicted_surplus(assemble_predictions(predictions))
    return largest_per_time(s, "time", "country_id", "surplus", out_value="surplus" if with_surplus else None)


def models_and_backtest(clean: DataFrame, alpha: float = ALPHA) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Feature matrix, fitted models and holdout predictions of a clean table."""
    fm = materialize(feature_matrix(series_long(clean)), "features")
    models = fit_models(fm, alpha)
    return fm, models, backtest(fm, models)


__all__ = [
    "N_LAGS", "series_long", "series_moments", "models_from_moments", "fit_models", "score", "backtest", "holdout_rmse",
    "forecast_from_moments", "forecast_next_hour", "one_step_after",
    "assemble_predictions", "predicted_surplus", "predicted_winner", "models_and_backtest",
]
