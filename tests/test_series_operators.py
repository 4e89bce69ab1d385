import datetime as dt

import pytest
from pyspark.sql import functions as F

from gridcast.operators.grid import densify
from gridcast.operators.impute import impute_neighbor_mean, impute_timestamp_mean, interpolate_linear, zero_fill_empty
from gridcast.operators.rank import largest_per_time
from gridcast.operators.reshape import pivot_keys_wide, pivot_types
from gridcast.operators.rolling import rolling_agg, rolling_same_hour
from gridcast.operators.split import chronological_split, series_holdout

T0 = dt.datetime(2022, 1, 1)


def hours(n, step=1):
    return [T0 + dt.timedelta(hours=i * step) for i in range(n)]


def series(spark, values, key=0, step=1):
    rows = [(key, t, None if v is None else float(v)) for t, v in zip(hours(len(values), step), values)]
    return spark.createDataFrame(rows, "k int, time timestamp, v double")


def ordered(df, col):
    return [r[col] for r in df.orderBy("k", "time").collect()]


GAPS = [None, 10.0, None, None, 40.0, None, 60.0, None]


def test_interpolate_linear_fills_by_time_and_edges(spark):
    out = interpolate_linear(series(spark, GAPS), ["k"], "time", "v")
    assert ordered(out, "v") == [10, 10, 20, 30, 40, 50, 60, 60]


def test_interpolate_weights_by_distance_in_time(spark):
    rows = [(0, T0, 0.0), (0, T0 + dt.timedelta(hours=1), None), (0, T0 + dt.timedelta(hours=4), 40.0)]
    df = spark.createDataFrame(rows, "k int, time timestamp, v double")
    assert ordered(interpolate_linear(df, ["k"], "time", "v"), "v") == [0.0, 10.0, 40.0]


def test_interpolate_keeps_empty_series_null(spark):
    out = interpolate_linear(series(spark, [None, None, None]), ["k"], "time", "v")
    assert ordered(out, "v") == [None, None, None]


def test_zero_fill_only_touches_empty_series(spark):
    df = series(spark, [None, None, None], key=1).unionByName(series(spark, [None, 5.0, None], key=2))
    assert ordered(zero_fill_empty(df, ["k"], "v"), "v") == [0.0, 0.0, 0.0, None, 5.0, None]


def test_neighbor_mean_uses_original_values(spark):
    out = impute_neighbor_mean(series(spark, GAPS), ["k"], "time", "v")
    assert ordered(out, "v") == [0, 10, 0, 0, 40, 50, 60, 0]


def test_timestamp_mean(spark):
    rows = [(0, T0), (1, None), (2, T0 + dt.timedelta(hours=4))]
    df = spark.createDataFrame(rows, "k int, t timestamp")
    got = [r.t for r in impute_timestamp_mean(df, "t").orderBy("k").collect()]
    assert got == [T0, T0 + dt.timedelta(hours=2), T0 + dt.timedelta(hours=4)]


def test_timestamp_mean_all_null_stays_null(spark):
    df = spark.createDataFrame([(0, None), (1, None)], "k int, t timestamp")
    assert [r.t for r in impute_timestamp_mean(df, "t").collect()] == [None, None]


def test_rolling_mean_needs_full_frame(spark):
    out = rolling_agg(series(spark, [1, 2, 3, None, 5, 6, 7]), ["k"], "time", "v", 2, "mean", "m")
    assert ordered(out, "m") == [None, 1.5, 2.5, None, None, 5.5, 6.5]


def test_rolling_same_hour_excludes_current(spark):
    # one row per day at the same hour, so all rows share an hour-of-day group
    out = rolling_same_hour(series(spark, [1, 2, 3, None, 5, 6, 7], step=24), ["k"], "time", "v", 2, "sum", "s")
    assert ordered(out, "s") == [None, None, 3, 5, None, None, 11]


def test_rolling_unknown_method_raises(spark):
    with pytest.raises(ValueError):
        rolling_agg(series(spark, [1.0]), ["k"], "time", "v", 2, "median", "m")


def test_densify_full_product_of_keys(spark):
    rows = [(0, "B01", T0, 1.0), (2, "B16", T0 + dt.timedelta(hours=2), 2.0)]
    df = spark.createDataFrame(rows, "country_id int, psr_type string, time timestamp, q double")
    out = densify(df, ["country_id", "psr_type"], "q").collect()
    assert len(out) == 12 and sum(r.q is None for r in out) == 10


def test_densify_with_bounds_drops_outside(spark):
    df = series(spark, [1.0, 2.0, 3.0, 4.0])
    out = densify(df, ["k"], "v", lo=F.lit(T0 + dt.timedelta(hours=1)), hi=F.lit(T0 + dt.timedelta(hours=5)))
    assert ordered(out, "v") == [2.0, 3.0, 4.0, None, None]


def test_pivot_averages_duplicates_and_keeps_declared_columns(spark):
    df = spark.createDataFrame([(T0, 0, "B01", 10.0), (T0, 0, "B01", 20.0)], "time timestamp, c int, t string, q double")
    r = pivot_types(df, ["time", "c"], "t", "q", ["B01", "B13"]).first()
    assert r.B01 == 15.0 and r.B13 is None


def test_pivot_keys_wide_names_measure_first(spark):
    df = spark.createDataFrame([(T0, 0, 1.0, 2.0), (T0, 2, 3.0, None)], "time timestamp, c int, load double, g double")
    out = pivot_keys_wide(df, "time", "c", [0, 2, 5], ["load", "g"])
    assert out.columns == ["time", "load_0", "load_2", "load_5", "g_0", "g_2", "g_5"]
    r = out.first()
    assert (r.load_0, r.load_2, r.load_5, r.g_0, r.g_2) == (1.0, 3.0, None, 2.0, None)


def test_largest_surplus_ties_to_lowest_id_and_skips_nulls(spark):
    rows = [(T0, 0, -5.0), (T0, 2, 2.0), (T0, 3, 2.0), (T0, 8, None)]
    df = spark.createDataFrame(rows, "time timestamp, country_id int, surplus double")
    r = largest_per_time(df, "time", "country_id", "surplus").first()
    assert (r.target, r.surplus) == (2, 2.0)


def test_largest_surplus_any_id_can_win(spark):
    rows = [(T0, c, float(c)) for c in [0, 2, 3, 4, 5, 6, 7, 8]]
    df = spark.createDataFrame(rows, "time timestamp, country_id int, surplus double")
    assert largest_per_time(df, "time", "country_id", "surplus").first().target == 8


def test_negative_surplus_can_win(spark):
    df = spark.createDataFrame([(T0, 4, -3.0), (T0, 6, -7.0)], "time timestamp, country_id int, surplus double")
    assert largest_per_time(df, "time", "country_id", "surplus").first().target == 4


def test_chronological_split_counts(spark):
    df = spark.createDataFrame([(t,) for t in hours(8761)], "time timestamp")
    out = chronological_split(df)
    counts = {r.split: r["count"] for r in out.groupBy("split").count().collect()}
    assert counts == {"train": 7008, "test": 1753}
    last_train = out.where("split = 'train'").agg(F.max("time")).first()[0]
    first_test = out.where("split = 'test'").agg(F.min("time")).first()[0]
    assert last_train < first_test


def test_series_holdout_counts(spark):
    df = spark.createDataFrame([(0, t) for t in hours(8761)], "k int, time timestamp")
    assert series_holdout(df, ["k"], "time").where("holdout").count() == 1752
