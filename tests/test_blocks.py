"""Long series cut into many blocks give the same as whole ones."""

import datetime as dt
import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from gridcast.operators.blocks import over_blocks, with_positions
from gridcast.operators.features import feature_matrix
from gridcast.operators.impute import interpolate_linear
from gridcast.operators.rolling import rolling_agg, rolling_same_hour
from tests.helpers import assert_same_rows

T0 = dt.datetime(2021, 12, 20)


@pytest.fixture(scope="module")
def hourly(spark):
    """Three series of whole hours, with nulls singly and in runs longer than a block, and one without any value."""
    rng = random.Random(4)
    rows = []
    for key in ("a", "b", "empty"):
        gap = 0
        for h in range(260):
            gap = gap - 1 if gap else rng.choice([0] * 12 + [1, 2, 60])
            rows.append((key, T0 + dt.timedelta(hours=h), None if gap or key == "empty" else float(rng.randrange(100))))
    return spark.createDataFrame(rows, "series string, time timestamp, value double").repartition(5).cache()


@pytest.mark.parametrize("hours", [1, 7, 48, 10_000])
def test_interpolation(hourly, hours):
    whole, cut = (interpolate_linear(hourly, ["series"], "time", "value", block_hours=h).toPandas() for h in (None, hours))
    assert_same_rows(cut, whole, ["series", "time"])


@pytest.mark.parametrize("hours", [5, 100])
@pytest.mark.parametrize("reach,function", [
    (23, lambda df, keys: rolling_agg(df, keys, "time", "value", 24, "mean", "out")),
    (72, lambda df, keys: rolling_same_hour(df, keys, "time", "value", 3, "sum", "out")),
    (336, lambda df, keys: rolling_same_hour(df, keys, "time", "value", 2, "mean", "out", by_weekday=True)),
], ids=["last hours", "same hour", "same weekday"])
def test_rolling_values(hourly, hours, reach, function):
    filled = hourly.fillna(1.0)
    whole = function(filled, ["series"]).toPandas()
    assert whole.out.notna().any() or reach == 336
    assert_same_rows(over_blocks(filled, ["series"], "time", hours, reach, function).toPandas(), whole, ["series", "time"])


def test_positions(hourly):
    some = hourly.where("value IS NOT NULL")
    whole = some.withColumn("place", F.row_number().over(Window.partitionBy("series").orderBy("time")).cast("long"))
    assert_same_rows(with_positions(some, ["series"], "time", 9, "place").toPandas(), whole.toPandas(), ["series", "time"])


@pytest.mark.parametrize("hours", [30, 100])
def test_model_inputs(hourly, hours):
    series = hourly.fillna(2.0)
    rows = [{(r.series, r.time): r for r in feature_matrix(series, keys=["series"], block_hours=h).collect()} for h in (None, hours)]
    assert len(rows[0]) == 780 and rows[0] == rows[1]
