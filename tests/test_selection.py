"""Multi-step errors, penalties and estimators against loops over the same rows in NumPy."""

import datetime as dt
import math

import numpy as np
import pytest

from gridcast.operators.features import feature_matrix
from gridcast.operators.lasso import Moments, fit_scaled_lasso, lasso_from_gram
from gridcast.operators.least_squares import Factor, ScaledFit
from gridcast.plans import forecast as FC
from gridcast.plans import selection
from tests.test_forecast_brute import make_series, numpy_features


@pytest.fixture(scope="module")
def known(spark):
    """Three series: a usual one, a constant one and one too short for a fit; and their written features."""
    start = dt.timedelta(days=35)  # with weeks whose seasonal terms differ by more than rounding
    times, load = make_series(330, 5)
    values = {"load": ([t + start for t in times], load), "B16": (make_series(330, 6)[0], [7.0] * 330), "B09": make_series(60, 7)}
    rows = [(2, name, t, v) for name, (times, vs) in values.items() for t, v in zip(times, vs)]
    features = feature_matrix(spark.createDataFrame(rows, "country_id int, series string, time timestamp, value double")).cache()
    return values, features


def scaled(X, rows):
    lo, spread = X[rows].min(axis=0), np.ptp(X[rows], axis=0)
    return (X - lo) / np.where(spread == 0, 1, spread)


def test_errors_by_horizon_match_replayed_forecasts(spark, known):
    values, features = known
    models = FC.fit_models(features).cache()
    got = {(r.series, r.horizon): (r.rmse, r.n_forecasts) for r in selection.rmse_by_horizon(FC.backtest(features, models), models).collect()}
    times, actual = values["load"]
    m = next(r for r in models.collect() if r.series == "load")
    rows = np.array([r[:5] for r in numpy_features(times, actual)[0]])
    n, first = len(actual), len(actual) - math.floor(len(actual) * 0.2)
    errors = {h: [] for h in range(1, 25)}
    for origin in range(first, n):  # the first predicted row
        path = list(actual[:origin])
        for h in range(1, min(24, n - origin) + 1):
            i = origin + h - 1
            x = np.array([*rows[i], *path[::-1][:72]])
            path.append(m.intercept + ((x - np.array(m.x_min)) / np.array(m.x_range)) @ np.array(m.coef))
            errors[h].append(path[-1] - actual[i])
    for h, e in errors.items():
        assert got["load", h][1] == len(e) == n - first - h + 1
        assert got["load", h][0] == pytest.approx(np.sqrt(np.mean(np.square(e))), rel=1e-9)
    one_step = {r.series: r.rmse for r in FC.holdout_rmse(FC.backtest(features, models)).collect()}
    assert got["load", 1][0] == pytest.approx(one_step["load"], rel=1e-12)
    assert got["B16", 24][0] == pytest.approx(0, abs=1e-9)
    assert got["B09", 12] == (None, 1) and ("B09", 13) not in got


def test_penalties_match_fits_on_the_training_rows(known):
    values, features = known
    got = {(r.series, r.penalty): (r.rmse, r.chosen) for r in selection.penalties_by_series(features).collect()}
    assert len(got) == 12
    times, actual = values["load"]
    X, y = np.array(numpy_features(times, actual)[0][72:], dtype=float), np.array(actual[72:])
    m = len(y) - math.floor(len(actual) * 0.2)
    cut = m - math.floor(0.2 * m)
    want = {}
    for penalty in selection.PENALTIES:
        b, w, lo, spread, _ = fit_scaled_lasso(Moments.of(np.column_stack([X[:cut], y[:cut]])), penalty)
        want[penalty] = np.sqrt(np.mean((b + ((X[cut:m] - lo) / spread) @ w - y[cut:m]) ** 2))
        assert got["load", penalty][0] == pytest.approx(want[penalty], rel=1e-6)
    assert [p for p in want if got["load", p][1]] == [min(want, key=want.get)]
    assert [got["B16", p][1] for p in selection.PENALTIES] == [False, False, False, True]  # all equal: the largest
    assert [got["B09", p] for p in selection.PENALTIES] == [(None, False), (None, True), (None, False), (None, False)]


def test_estimators_match_numpy(known):
    values, features = known
    got = {(r.series, r.estimator): r.rmse for r in selection.estimators_by_series(features).collect()}
    times, actual = values["load"]
    X, y = np.array(numpy_features(times, actual)[0][72:], dtype=float), np.array(actual[72:])
    m = len(y) - math.floor(len(actual) * 0.2)
    S = scaled(X, slice(0, m))
    C, c = S[:m] - S[:m].mean(axis=0), y[:m] - y[:m].mean()
    ridge = np.linalg.solve(C.T @ C + np.eye(77), C.T @ c)
    ols = np.linalg.pinv(C) @ c
    for name, w in (("ridge", ridge), ("ols", ols)):
        predicted = y[:m].mean() + (S[m:] - S[:m].mean(axis=0)) @ w
        assert got["load", name] == pytest.approx(np.sqrt(np.mean((predicted - y[m:]) ** 2)), rel=1e-6)
    lasso = {r.series: r.rmse for r in FC.holdout_rmse(FC.backtest(features, FC.fit_models(features))).collect()}
    assert got["load", "lasso"] == pytest.approx(lasso["load"], rel=1e-6)
    assert [got["B16", e] for e in ("lasso", "ridge", "ols")] == pytest.approx([0, 0, 0], abs=1e-9)
    assert [got["B09", e] for e in ("lasso", "ridge", "ols")] == [None] * 3


def test_estimators_agree_with_spark_ml(spark):
    from pyspark.ml.linalg import Vectors
    from pyspark.ml.regression import LinearRegression

    rng = np.random.default_rng(8)
    X = rng.random((200, 4))
    X[0], X[1] = 0, 1  # scaled already
    y = X @ [3.0, -2.0, 0.0, 1.0] + 5 + rng.normal(0, 0.3, 200)
    data = spark.createDataFrame([(Vectors.dense(x), float(v)) for x, v in zip(X, y)], ["features", "label"])
    fit = ScaledFit(Factor.of(np.column_stack([X, y])))
    for penalty, model in ((0.0, fit.least_squares()), (40.0, fit.ridge(40.0))):
        # That library divides its penalty by the spread of the label.
        ml = LinearRegression(regParam=penalty / 200 * np.std(y), standardization=False, solver="normal").fit(data)
        assert model.weights == pytest.approx(ml.coefficients.toArray(), rel=1e-6)
        assert model.intercept == pytest.approx(ml.intercept, rel=1e-6)


def test_factors_merge_exactly_and_keep_nearly_collinear_inputs():
    rng = np.random.default_rng(9)
    z = rng.normal(1e6, 1, (90, 5))
    z[:, 1] = z[:, 0] + rng.normal(0, 1e-4, 90)
    z[:, 4] = z[:, 0] - z[:, 1] + z[:, 2]
    parts = [Factor.of(p) for p in (z[:1], z[1:3], z[3:50], z[50:])]
    total = parts[0]
    for p in parts[1:]:
        total = total.merge(p)
    whole = Factor.of(z)
    assert total.n == 90 and total.mean == pytest.approx(whole.mean) and np.allclose(total.r.T @ total.r, whole.r.T @ whole.r)
    assert total.rmse(ScaledFit(total).least_squares()) < 1e-6


def test_warm_start_gives_the_same_weights():
    rng = np.random.default_rng(10)
    X = rng.random((60, 8))
    gram, target = X.T @ X / 60, X.T @ rng.random(60) / 60
    cold, _ = lasso_from_gram(gram, target, 0.02)
    warm, _ = lasso_from_gram(gram, target, 0.02, start=np.ones(8))
    assert warm == pytest.approx(cold, abs=1e-9)
