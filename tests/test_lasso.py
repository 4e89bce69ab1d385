"""The per-series lasso: exactness, degenerate series, agreement with pyspark.ml."""

import datetime as dt

import numpy as np
import pytest
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression

from gridcast.operators.features import N_FEATURES, feature_matrix
from gridcast.operators.lasso import fit_from_stats
from gridcast.plans import forecast as FC

T0 = dt.datetime(2022, 1, 1)


def kkt_violation(X, y, b, w, alpha):
    r = y - b - X @ w
    g = X.T @ r / len(y)
    on = w != 0
    v = 0.0
    if on.any():
        v = max(v, float(np.max(np.abs(g[on] - alpha * np.sign(w[on])))))
    if (~on).any():
        v = max(v, float(np.max(np.abs(g[~on]))) - alpha)
    return max(v, abs(float(r.mean())))


@pytest.mark.parametrize("seed", [0, 1, 2])
def test_solution_meets_optimality_conditions(seed):
    rng = np.random.default_rng(seed)
    X = rng.random((300, 12))
    X[:, 5] = X[:, 4] * 0.98 + 0.02 * rng.random(300)
    y = 50 + X @ rng.normal(0, 20, 12) + rng.normal(0, 1, 300)
    b, w, ok = fit_from_stats(300, X.sum(0), y.sum(), X.T @ X, X.T @ y, 1.0)
    assert ok and kkt_violation(X, y, b, w, 1.0) < 1e-8


def test_constant_series_gets_zero_weights():
    X = np.random.default_rng(3).random((50, 6))
    y = np.full(50, 7.5)
    b, w, _ = fit_from_stats(50, X.sum(0), y.sum(), X.T @ X, X.T @ y, 1.0)
    assert b == pytest.approx(7.5) and np.all(w == 0)


def test_agrees_with_spark_ml(spark):
    rng = np.random.default_rng(7)
    X = rng.random((400, 5))
    y = 3 + X @ np.array([10.0, -4.0, 0.0, 2.5, 0.3]) + rng.normal(0, 0.5, 400)
    b, w, _ = fit_from_stats(400, X.sum(0), y.sum(), X.T @ X, X.T @ y, 0.5)
    df = spark.createDataFrame([tuple(map(float, r)) + (float(t),) for r, t in zip(X, y)],
                               [f"x{i}" for i in range(5)] + ["y"])
    vec = VectorAssembler(inputCols=[f"x{i}" for i in range(5)], outputCol="f").transform(df)
    lr = LinearRegression(featuresCol="f", labelCol="y", elasticNetParam=1.0, regParam=0.5,
                          standardization=False, tol=1e-12, maxIter=10000).fit(vec)
    assert np.allclose(lr.coefficients.toArray(), w, atol=1e-4)
    assert lr.intercept == pytest.approx(b, abs=1e-4)


def series_frame(spark, n, fn, keys=((0, "load"),)):
    rows = [(c, s, T0 + dt.timedelta(hours=i), float(fn(i))) for c, s in keys for i in range(n)]
    return spark.createDataFrame(rows, "country_id int, series string, time timestamp, value double")


def test_fit_models_end_to_end(spark):
    s = series_frame(spark, 300, lambda i: 100 + 30 * np.sin(i / 5.0) + (i % 7), keys=((0, "load"), (2, "B16")))
    fm = feature_matrix(s)
    models = FC.fit_models(fm).orderBy("country_id").collect()
    assert len(models) == 2
    pdf = fm.where("role = 'fit'").orderBy("country_id", "time").toPandas()
    for m in models:
        g = pdf[pdf.country_id == m.country_id]
        X = (np.vstack(g.features.to_numpy()) - np.array(m.x_min)) / np.array(m.x_range)
        y = g.value.to_numpy()
        assert m.n_train == len(y) == 300 - 72 - 60
        assert len(m.coef) == N_FEATURES
        assert kkt_violation(X, y, m.intercept, np.array(m.coef), 1.0) < 1e-6


def test_roles_and_feature_layout(spark):
    fm = feature_matrix(series_frame(spark, 100, lambda i: i)).orderBy("time").collect()
    roles = [r.role for r in fm]
    assert roles.count("holdout") == 20 and roles[:72] == ["warmup"] * 72 and roles.count("fit") == 8
    r = fm[80]
    assert r.features[0] == 81.0 and r.features[5] == 79.0 and r.features[76] == 8.0
    assert fm[0].features[5] is None


def test_short_series_reported_with_null_weights(spark):
    models = FC.fit_models(feature_matrix(series_frame(spark, 60, lambda i: i))).collect()
    assert len(models) == 1 and models[0].coef is None and models[0].intercept is None and models[0].n_train == 0


def test_backtest_scores_with_given_weights(spark):
    s = series_frame(spark, 100, lambda i: i)
    fm = feature_matrix(s)
    ddl = ("country_id int, series string, intercept double, coef array<double>, x_min array<double>, "
           "x_range array<double>, week_period int, day_period int, n_train long")
    coef = [0.0] * N_FEATURES
    coef[5] = 2.0
    models = spark.createDataFrame([(0, "load", 1.0, coef, [0.0] * N_FEATURES, [1.0] * N_FEATURES, 52, 31, 8)], ddl)
    rows = FC.backtest(fm, models).orderBy("time").collect()
    assert len(rows) == 20
    assert all(r.predicted == pytest.approx(1.0 + 2.0 * (r.actual - 1)) for r in rows)


def test_forecast_next_hour_time_and_trend(spark):
    s = series_frame(spark, 200, lambda i: 5.0)
    out = FC.forecast_next_hour(s).collect()
    assert len(out) == 1 and out[0].time == T0 + dt.timedelta(hours=200)
    assert out[0].predicted == pytest.approx(5.0)


def test_merged_moments_equal_one_pass():
    from gridcast.operators.lasso import Moments

    rng = np.random.default_rng(11)
    z = np.column_stack([1e6 + rng.random((500, 4)) * 1e-3, rng.random(500)])
    parts = [Moments.of(z[:7]), Moments.of(z[7:260]), Moments.of(z[260:])]
    merged = parts[0].merge(parts[1]).merge(parts[2])
    whole = Moments.of(z)
    assert merged.n == 500
    assert np.allclose(merged.mean, whole.mean, rtol=1e-15, atol=0)
    # entries agree to 1e-6 of the geometric mean of their row and column variances
    scale = np.sqrt(np.outer(np.diag(whole.m2), np.diag(whole.m2)))
    assert np.all(np.abs(merged.m2 - whole.m2) <= 1e-6 * scale)
    assert np.array_equal(merged.lo, whole.lo) and np.array_equal(merged.hi, whole.hi)


def test_scaled_fit_matches_fit_on_scaled_rows():
    from gridcast.operators.lasso import Moments, fit_scaled_lasso

    rng = np.random.default_rng(5)
    X = rng.random((200, 6)) * [1, 10, 100, 1000, 1, 1] + [0, 5, 0, 1e4, 3, 3]
    X[:, 5] = 3.0
    y = X @ [1, -0.5, 0.02, 0.001, 4, 0] + rng.normal(0, 0.1, 200)
    b, w, lo, rng_, ok = fit_scaled_lasso(Moments.of(np.column_stack([X, y])), 0.05)
    Xs = (X - lo) / rng_
    assert rng_[5] == 1.0 and ok
    assert kkt_violation(Xs, y, b, w, 0.05) < 1e-8
