"""Comparisons of master tables and winners, scaling, errors and the next hour's winner, against pandas and NumPy."""

import numpy as np
import pandas as pd
import pytest

from gridcast.energy import GREEN10
from gridcast.plans import jobs, reports
from tests.helpers import assert_same_rows


@pytest.fixture(scope="module")
def folder(data_dir):
    return f"{data_dir}/sf0.01"


def test_master_tables_are_compared_hour_by_hour(spark, folder):
    documents, landed = (reports.documents_to_master(spark, folder).toPandas(), reports.materialized_master(spark, folder).toPandas())
    hour = ["country_id", "psr_type", "time"]
    both = documents[[*hour, "quantity"]].merge(landed[[*hour, "quantity"]], on=hour, how="outer", suffixes=("_d", "_l"))
    both["difference"] = both.quantity_d - both.quantity_l
    both = both[both.difference.isna() | (both.difference.abs() > 0.001)]
    want = both.rename(columns={"quantity_d": "document_quantity", "quantity_l": "landed_quantity"})
    assert_same_rows(reports.document_vs_landed_diff(spark, folder).toPandas(), want, hour)


def test_accuracy_counts_hours(spark):
    predicted = spark.createDataFrame([(1, 0), (2, 0), (3, 2), (4, 2)], "time int, target int")
    observed = spark.createDataFrame([(1, 0), (2, 2), (3, 2), (9, 5)], "time int, target int")
    countries = spark.createDataFrame([(0,), (2,), (5,)], "country_id int")
    got = {r[0]: tuple(r)[1:] for r in reports.winner_accuracy(predicted, observed, countries).collect()}
    assert got == {0: (1, 2, 1, 0.5, 1.0), 2: (2, 2, 1, 0.5, 0.5), 5: (0, 0, 0, None, None)}


def test_accuracy_agrees_with_the_winners(spark, folder):
    got = reports.predicted_winner_accuracy(spark, folder).toPandas().set_index("country_id")
    both = jobs.predict_largest_surplus(spark, folder).toPandas().merge(jobs.observed_surplus_winner(spark, folder).toPandas(), on="time")
    assert got.hours_predicted.sum() == got.hours_observed.sum() == len(both)
    assert got.hours_right.sum() == (both.target_x == both.target_y).sum()


def test_scaling_and_errors_match_numpy(spark, folder):
    features = jobs.feature_matrix(spark, folder).toPandas()
    scaling = jobs.scale_features(spark, folder).toPandas().set_index(["country_id", "series"])
    models = jobs.fit_series_models(spark, folder).toPandas().set_index(["country_id", "series"])
    errors = jobs.holdout_rmse(spark, folder).toPandas().set_index(["country_id", "series"])
    for key, rows in features.groupby(["country_id", "series"]):
        fit = np.stack(rows.features[rows.role == "fit"]).astype(float)
        spread = np.ptp(fit, axis=0)
        assert scaling.x_min[key] == pytest.approx(fit.min(axis=0)) and scaling.x_range[key] == pytest.approx(np.where(spread == 0, 1, spread))
        held = rows[rows.role == "holdout"]
        x = (np.stack(held.features).astype(float) - fit.min(axis=0)) / np.where(spread == 0, 1, spread)
        predicted = models.intercept[key] + x @ np.array(models.coef[key])
        assert errors.n_holdout[key] == len(held)
        assert errors.rmse[key] == pytest.approx(np.sqrt(np.mean((predicted - held.value) ** 2)), rel=1e-6, abs=1e-6)


def test_next_hour_winner_has_the_largest_forecast_surplus(spark, folder):
    forecasts = jobs.forecast_next_hour(spark, folder).toPandas().pivot(index=["time", "country_id"], columns="series", values="predicted")
    surplus = (forecasts[GREEN10].sum(axis=1, min_count=len(GREEN10)) - forecasts["load"]).dropna()
    [winner] = jobs.forecast_next_hour_winner(spark, folder).collect()
    assert (pd.Timestamp(winner.time), winner.target) == (surplus.idxmax()[0].tz_localize(None), surplus.idxmax()[1])
    assert winner.surplus == pytest.approx(surplus.max(), rel=1e-6)
