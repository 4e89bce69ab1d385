import datetime as dt

import pytest
from pyspark.sql import functions as F

from gridcast.functions import time as TM
from gridcast.functions.calendar import cyclical_columns
from gridcast.functions.energy import green_total
from gridcast.energy import GREEN10, GREEN12


def ts(*a):
    return dt.datetime(*a)


def test_landed_text_round_trip(spark):
    df = spark.createDataFrame([("2022-01-01T00:15+00:00Z",), ("2021-12-31T23:45+00:00Z",)], "t string")
    out = df.select("t", TM.format_landed_time(TM.parse_landed_time("t")).alias("back"),
                    TM.format_plain_time(TM.parse_landed_time("t")).alias("plain")).collect()
    assert all(r.t == r.back for r in out)
    assert out[0].plain == "2022-01-01 00:15:00"


def test_try_parse_rejects_other_shapes(spark):
    df = spark.createDataFrame([("2022-01-01T00:15Z",), ("garbage",), ("2022-01-01T00:15+00:00Z",)], "t string")
    got = [r.p for r in df.select(TM.try_parse_landed_time("t").alias("p")).collect()]
    assert got[0] is None and got[1] is None and got[2] == ts(2022, 1, 1, 0, 15)


def test_ceil_hour_keeps_exact_hours(spark):
    df = spark.createDataFrame([(ts(2022, 1, 1, 0, 0),), (ts(2022, 1, 1, 0, 15),), (ts(2022, 1, 1, 0, 59),)], "t timestamp")
    got = [r.h for r in df.select(TM.ceil_hour("t").alias("h")).collect()]
    assert got == [ts(2022, 1, 1, 0), ts(2022, 1, 1, 1), ts(2022, 1, 1, 1)]


def test_round_half_even_hours(spark):
    rows = [(ts(2022, 1, 1, 0, 30),), (ts(2022, 1, 1, 1, 30),), (ts(2022, 1, 1, 2, 30),), (ts(2022, 1, 1, 2, 30, 1),),
            (ts(2022, 1, 1, 2, 45),)]
    df = spark.createDataFrame(rows, "t timestamp")
    got = [r.h for r in df.select(TM.round_hour_half_even("t").alias("h")).collect()]
    assert got == [ts(2022, 1, 1, 0), ts(2022, 1, 1, 2), ts(2022, 1, 1, 2), ts(2022, 1, 1, 3), ts(2022, 1, 1, 3)]


def test_point_interval_first_point_ends_at_period_start(spark):
    df = spark.createDataFrame([("2022-01-01T00:00Z", "PT15M", 1), ("2022-01-01T00:00Z", "PT15M", 3)], "s string, r string, p int")
    m = TM.resolution_minutes("r")
    end = TM.point_end_time(TM.parse_document_time("s"), m, F.col("p"))
    out = df.select(end.alias("end"), TM.add_minutes(end, -m).alias("start")).collect()
    assert out[0].end == ts(2022, 1, 1, 0, 0) and out[0].start == ts(2021, 12, 31, 23, 45)
    assert out[1].end == ts(2022, 1, 1, 0, 30)


def test_unknown_resolution_fails(spark):
    df = spark.createDataFrame([("P1D",)], "r string")
    with pytest.raises(Exception):
        df.select(TM.resolution_minutes("r")).collect()


def test_minutes_between_is_signed(spark):
    df = spark.createDataFrame([(ts(2022, 1, 1, 1, 0), ts(2022, 1, 1, 0, 15))], "a timestamp, b timestamp")
    assert df.select(TM.minutes_between("a", "b")).first()[0] == -45.0


def test_cyclical_monday_morning(spark):
    df = spark.createDataFrame([(ts(2022, 1, 3, 6, 0),)], "t timestamp")
    r = df.select(*cyclical_columns("t")).first()
    assert r.weekday_sin == pytest.approx(0.0, abs=1e-12) and r.weekday_cos == pytest.approx(1.0)
    assert r.hour_sin == pytest.approx(1.0) and r.hour_cos == pytest.approx(0.0, abs=1e-12)
    assert r.month_sin == pytest.approx(0.5)


def test_green_totals_skip_nulls(spark):
    cols = sorted(set(GREEN12))
    values = {c: None for c in cols}
    values.update({"B01": 1.0, "B14": 10.0, "B17": 100.0})
    df = spark.createDataFrame([tuple(values[c] for c in cols)], ", ".join(f"{c} double" for c in cols))
    r = df.select(green_total(GREEN10).alias("g10"), green_total(GREEN12).alias("g12")).first()
    assert (r.g10, r.g12) == (1.0, 111.0)
    empty = spark.createDataFrame([tuple(None for _ in cols)], ", ".join(f"{c} double" for c in cols))
    assert empty.select(green_total(GREEN10)).first()[0] == 0.0
