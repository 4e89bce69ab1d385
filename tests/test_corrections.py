"""Corrected, completed and checked series against plain pandas and NumPy."""

import datetime as dt

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from gridcast import schemas
from gridcast.operators.corrections import backfilled_rows, counted_once_rows
from gridcast.operators.rollup import normalize_load
from gridcast.plans import corrections
from gridcast.plans import forecast as FC
from gridcast.plans.master import document_readings, latest_points
from gridcast.sources import tables
from tests.helpers import assert_same_rows

HOUR = ["country_id", "psr_type", "time"]


def landed(spark, folder):
    return tables.read_gen_points(spark, folder).unionByName(normalize_load(tables.read_load_points(spark, folder)))


def placed(rows, countries):
    """Country, end and hour of landed readings in pandas."""
    rows["country_id"] = rows.source_file.str.extract(r"(?:gen|load)_(..)")[0].map(dict(zip(countries.country_code, countries.country_id)))
    rows["end"] = pd.to_datetime(rows.end_time.str[:16])
    rows["time"] = rows.end.dt.ceil("h")
    return rows


@pytest.mark.parametrize("size", ["sf0.001", "odd"])
def test_readings_count_once_as_in_pandas(spark, data_dir, size):
    folder = f"{data_dir}/{size}"
    countries = tables.read_countries(spark, folder)
    rows = placed(landed(spark, folder).toPandas(), countries.toPandas())
    want = rows.groupby(HOUR).quantity.sum().rename("quantity").to_frame()
    once = rows[rows.area_id.notna()].sort_values(["landed_at", "point_id"]).groupby(["source_file", "area_id", "start_time", "end_time"]).tail(1)
    once = once.drop_duplicates("point_id")
    want["power"] = once.groupby([*HOUR, "area_id"]).quantity.mean().fillna(0).groupby(HOUR).sum()
    assert_same_rows(counted_once_rows(landed(spark, folder), countries).toPandas(), want.reset_index(), HOUR)


def test_delivering_again_changes_no_power(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    countries, rows = tables.read_countries(spark, folder), landed(spark, folder)
    again = rows.unionByName(rows.where("point_id % 3 = 0")).orderBy(F.desc("point_id"))
    once, twice = (counted_once_rows(r, countries).drop("quantity").toPandas() for r in (rows, again))
    assert_same_rows(twice, once, HOUR)


@pytest.mark.parametrize("size", ["sf0.001", "odd"])
def test_only_holes_are_filled(spark, data_dir, size):
    folder = f"{data_dir}/{size}"
    countries = tables.read_countries(spark, folder)
    codes = countries.toPandas()
    documents = document_readings(latest_points(tables.read_market_documents(spark, folder)))
    place = ["country_id", "psr_type", "area_id", "end"]
    rows = placed(landed(spark, folder).toPandas(), codes).fillna({"area_id": ""})
    new = documents.select("country_code", "psr_type", "area_id", F.col("end_time").alias("end"), "quantity").toPandas()
    new["country_id"] = new.country_code.map(dict(zip(codes.country_code, codes.country_id)))
    new = new.fillna({"area_id": ""}).dropna(subset="quantity")
    known = set(rows.dropna(subset="quantity")[place].itertuples(index=False, name=None))
    new = new[[key not in known for key in new[place].itertuples(index=False, name=None)]]
    new["time"] = new.end.dt.ceil("h")
    want = pd.concat([
        rows.groupby(HOUR).quantity.sum().rename("landed_quantity"),
        new.groupby(HOUR).quantity.agg(n_added="count", added_quantity="sum"),
    ], axis=1).fillna({"n_added": 0, "added_quantity": 0.0}).astype({"n_added": "int64"})
    want["quantity"] = want.landed_quantity.fillna(0) + want.added_quantity
    assert want.n_added.sum() > 0
    assert_same_rows(corrections.master_backfill(spark, folder).toPandas(), want.reset_index(), HOUR)


def test_a_second_fill_adds_nothing(spark):
    """Made-up readings: one hole, one null value, one known value, and no area in the documents' last one."""
    at = dt.datetime(2022, 1, 1, 1)
    countries = spark.createDataFrame([("SP", 0, "zone")], schemas.COUNTRIES)
    text = "2022-01-01T01:00+00:00Z"
    rows = [(1, "gen_SP_B01.csv", text, text, area, "MAW", "B01", q, at) for area, q in (("a", 5.0), ("b", None))]
    documents = spark.createDataFrame(
        [("SP", "B01", area, at, q) for area, q in (("a", 7.0), ("b", 2.0), ("c", None), (None, 1.0))],
        "country_code string, psr_type string, area_id string, end_time timestamp, quantity double")
    [hour] = backfilled_rows(spark.createDataFrame(rows, schemas.GEN_POINTS), documents, countries).collect()
    assert (hour.landed_quantity, hour.n_added, hour.added_quantity, hour.quantity) == (5.0, 2, 3.0, 8.0)
    rows += [(2, "gen_SP_B01.csv", text, text, area, "MAW", "B01", q, at) for area, q in (("b", 2.0), (None, 1.0))]
    [hour] = backfilled_rows(spark.createDataFrame(rows, schemas.GEN_POINTS), documents, countries).collect()
    assert (hour.landed_quantity, hour.n_added, hour.quantity) == (8.0, 0, 8.0)


def test_later_hours_are_predicted_from_actual_values(spark):
    start, rng = dt.datetime(2022, 2, 20), np.random.default_rng(4)
    values, coef = rng.normal(50, 9, 200), rng.normal(0, 1, 77)
    low, spread = rng.normal(0, 1, 77), rng.uniform(1, 2, 77)
    series = spark.createDataFrame(
        [(c, "load", start + dt.timedelta(hours=i), float(v)) for c in (0, 5) for i, v in enumerate(values)],
        "country_id int, series string, time timestamp, value double")
    models = spark.createDataFrame([(0, "load", 3.0, coef.tolist(), low.tolist(), spread.tolist(), 8, 28, 150)], schemas.MODELS)
    last = start + dt.timedelta(hours=149)
    got = {r.time: r.predicted for r in FC.one_step_after(series, F.lit(last), models).collect()}
    assert len(got) == 50
    for i in range(150, 200):
        time = start + dt.timedelta(hours=i)
        angles = 2 * np.pi * np.array([time.isocalendar()[1] / 8, time.day / 28])
        x = np.array([i + 1, *(f(a) for a in angles for f in (np.sin, np.cos)), *values[i - 72 : i][::-1]])
        assert got[time] == pytest.approx(3 + coef @ ((x - low) / spread))


def test_losses_compare_the_same_countries(spark):
    kind = "time int, country_id int, surplus double"
    predicted = spark.createDataFrame([(1, 0, 5.0), (1, 2, 5.0), (1, 3, None), (2, 0, 1.0), (2, 2, 4.0)], kind)
    observed = spark.createDataFrame([(1, 0, -3.0), (1, 2, -1.0), (1, 3, 9.0), (2, 0, 0.0), (2, 2, 0.0)], kind)
    got = corrections.forecast_losses(predicted, observed).orderBy("time").collect()
    assert [tuple(r) for r in got] == [(1, 0, 2, 2.0), (2, 2, 0, 0.0)]


def test_jobs_over_whole_tables(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    check = corrections.live_forecast_check(spark, folder).toPandas()
    assert len(check) == check.time.nunique() > 0 and (check.surplus_lost >= 0).all()
    assert ((check.target == check.observed_target) <= (check.surplus_lost == 0)).all()
    winners = corrections.corrected_surplus_winner(spark, folder).toPandas()
    assert len(winners) == winners.time.nunique() > 0 and winners.target.notna().all()
