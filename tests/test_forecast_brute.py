"""Feature rows, next-hour forecasts and predicted winners against a NumPy/pandas construction."""

import datetime as dt
import math

import numpy as np
import pandas as pd
import pytest

from gridcast.energy import GREEN10, MODEL_SERIES
from gridcast.operators.features import feature_matrix
from gridcast.operators.lasso import Moments, fit_scaled_lasso
from gridcast.plans import forecast as FC

T0 = dt.datetime(2022, 1, 25, 5)


def numpy_features(times, values):
    weeks = np.array([t.isocalendar()[1] for t in times], dtype=float)
    days = np.array([t.day for t in times], dtype=float)
    W, D = weeks.max(), days.max()
    rows = []
    for i in range(len(values)):
        lags = [values[i - k] if i - k >= 0 else None for k in range(1, 73)]
        rows.append([i + 1.0, math.sin(2 * math.pi * weeks[i] / W), math.cos(2 * math.pi * weeks[i] / W),
                     math.sin(2 * math.pi * days[i] / D), math.cos(2 * math.pi * days[i] / D), *lags])
    return rows, W, D


def make_series(n, seed):
    rng = np.random.default_rng(seed)
    times = [T0 + dt.timedelta(hours=i) for i in range(n)]
    values = [float(v) for v in 500 + 80 * np.sin(np.arange(n) / 4.0) + rng.normal(0, 5, n).round(1)]
    return times, values


def test_feature_rows_match_numpy(spark):
    times, values = make_series(150, 1)
    df = spark.createDataFrame([(0, "load", t, v) for t, v in zip(times, values)],
                               "country_id int, series string, time timestamp, value double")
    got = feature_matrix(df).orderBy("time").collect()
    want, W, D = numpy_features(times, values)
    assert got[0].week_period == W and got[0].day_period == D
    for g, w in zip(got, want):
        for a, b in zip(g.features, w):
            assert (a is None and b is None) or a == pytest.approx(b, abs=1e-12)


def test_next_hour_forecast_matches_numpy(spark):
    times, values = make_series(200, 2)
    df = spark.createDataFrame([(3, "B16", t, v) for t, v in zip(times, values)],
                               "country_id int, series string, time timestamp, value double")
    got = FC.forecast_next_hour(df).collect()
    rows, W, D = numpy_features(times, values)
    X = np.array(rows[72:], dtype=float)
    y = np.array(values[72:])
    b, w, lo, rng, _ = fit_scaled_lasso(Moments.of(np.column_stack([X, y])), 1.0)
    nxt = T0 + dt.timedelta(hours=200)
    wk, dy = nxt.isocalendar()[1], nxt.day
    x = np.array([201.0, math.sin(2 * math.pi * wk / W), math.cos(2 * math.pi * wk / W),
                  math.sin(2 * math.pi * dy / D), math.cos(2 * math.pi * dy / D), *values[::-1][:72]])
    assert len(got) == 1 and got[0].time == nxt
    assert got[0].predicted == pytest.approx(b + ((x - lo) / rng) @ w, rel=1e-6)


@pytest.mark.parametrize("n", [71, 73, 80, 400])
def test_stored_moments_give_the_models_of_fit_rows_and_of_all_rows(spark, n):
    times, values = make_series(n, n)
    df = spark.createDataFrame([(3, "B16", t, v) for t, v in zip(times, values)],
                               "country_id int, series string, time timestamp, value double")
    moments = FC.series_moments(feature_matrix(df).repartition(3)).cache()
    rows, _, _ = numpy_features(times, values)
    for roles, end in ((("fit",), n - n // 5), (("fit", "holdout"), n)):
        [model] = FC.models_from_moments(moments, roles=roles).collect()
        assert model.n_train == max(0, end - 72)
        if model.n_train < 2:
            assert model.coef is None and not model.converged
            continue
        z = np.column_stack([np.array(rows[72:end], dtype=float), values[72:end]])
        b, w, lo, rng, _ = fit_scaled_lasso(Moments.of(z), 1.0)
        assert np.allclose(model.coef, w, atol=1e-6) and model.intercept == pytest.approx(b, rel=1e-6)
        assert np.allclose(model.x_min, lo) and np.allclose(model.x_range, rng)
    [forecast] = FC.forecast_from_moments(moments).collect()
    assert forecast.time == T0 + dt.timedelta(hours=n) and (forecast.predicted is None) == (n < 74)
    moments.unpersist()


def test_predicted_winner_matches_pandas(spark):
    rng = np.random.default_rng(4)
    rows = []
    for c in [0, 2, 3, 5]:
        for h in range(6):
            for s in MODEL_SERIES:
                if (c, h, s) == (5, 2, "B09"):
                    continue
                rows.append((c, s, T0 + dt.timedelta(hours=h), 0.0, float(rng.integers(0, 100))))
    preds = spark.createDataFrame(rows, "country_id int, series string, time timestamp, actual double, predicted double")
    got = {r.time: r.target for r in FC.predicted_winner(preds).collect()}
    p = pd.DataFrame(rows, columns=["country_id", "series", "time", "actual", "predicted"])
    wide = p.pivot_table(index=["time", "country_id"], columns="series", values="predicted").reset_index()
    wide["surplus"] = wide[GREEN10].sum(axis=1, min_count=len(GREEN10)) - wide["load"]
    wide = wide.dropna(subset=["surplus"]).sort_values(["time", "surplus", "country_id"], ascending=[True, False, True])
    want = wide.groupby("time").head(1).set_index("time").country_id.to_dict()
    assert got == {t.to_pydatetime(): c for t, c in want.items()}
