"""Properties of roll-ups, grids, interpolation and master rows on generated inputs."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from gridcast.operators.grid import densify
from gridcast.operators.impute import interpolate_linear
from gridcast.operators.rollup import hourly_sum, master_rows

T0 = dt.datetime(2022, 1, 1)
SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))

readings = st.lists(
    st.tuples(st.sampled_from(["gen_DE_B16.csv", "gen_NL_B01.csv", "load_DE.csv"]),
              st.integers(0, 48 * 4), st.one_of(st.none(), st.floats(-50, 1000, allow_nan=False).map(round))),
    min_size=1, max_size=60,
)


def reading_frame(spark, rows):
    data = [(i + 1, f, T0 + dt.timedelta(minutes=15 * q), None if v is None else float(v)) for i, (f, q, v) in enumerate(rows)]
    return spark.createDataFrame(data, "point_id long, source_file string, t timestamp, quantity double")


@SETTINGS
@given(rows=readings)
def test_rollup_preserves_totals_and_counts(spark, rows):
    out = hourly_sum(reading_frame(spark, rows), ["source_file"], "t", "quantity", "quantity", count_rows=True)
    got = out.agg(F.sum("quantity"), F.sum("n_rows")).first()
    assert got[0] == sum(v for _, _, v in rows if v is not None)
    assert got[1] == len(rows)
    assert all(r.time.minute == 0 for r in out.collect())


@SETTINGS
@given(rows=readings, parts=st.integers(1, 5))
def test_master_rows_do_not_depend_on_partitioning(spark, rows, parts):
    countries = spark.createDataFrame([("DE", 2, "Z"), ("NL", 8, "Y")], "country_code string, country_id int, zone_area string")
    df = reading_frame(spark, rows).select(
        "point_id", "source_file", F.date_format("t", "yyyy-MM-dd'T'HH:mm+00:00'Z'").alias("end_time"),
        F.concat(F.lit("A"), (F.col("point_id") % 3).cast("string")).alias("area_id"), F.lit("MAW").alias("unit_name"),
        F.when(F.col("source_file").startswith("load"), "All").otherwise(F.substring("source_file", 8, 3)).alias("psr_type"),
        "quantity",
    )
    a = sorted(tuple(r) for r in master_rows(df, countries).collect())
    b = sorted(tuple(r) for r in master_rows(df.repartition(parts).orderBy(F.rand(1)), countries).collect())
    assert a == b


series_values = st.lists(st.one_of(st.none(), st.floats(-100, 100, allow_nan=False)), min_size=1, max_size=40)


@SETTINGS
@given(values=series_values)
def test_interpolation_keeps_observed_values_and_stays_in_range(spark, values):
    rows = [(0, T0 + dt.timedelta(hours=i), v) for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, "k int, time timestamp, v double")
    out = [r.v for r in interpolate_linear(df, ["k"], "time", "v").orderBy("time").collect()]
    observed = [v for v in values if v is not None]
    for before, after in zip(values, out):
        if before is not None:
            assert after == before
    if observed:
        assert all(min(observed) - 1e-9 <= v <= max(observed) + 1e-9 for v in out)
    else:
        assert all(v is None for v in out)


@SETTINGS
@given(points=st.lists(st.tuples(st.integers(0, 4), st.integers(0, 30)), min_size=1, max_size=25))
def test_grid_has_hours_times_keys_rows(spark, points):
    rows = [(k, T0 + dt.timedelta(hours=h), 1.0) for k, h in points]
    df = spark.createDataFrame(rows, "k int, time timestamp, v double").dropDuplicates(["k", "time"])
    hours = max(h for _, h in points) - min(h for _, h in points) + 1
    keys = len({k for k, _ in points})
    out = densify(df, ["k"], "v")
    assert out.count() == hours * keys
    assert out.where(F.col("v").isNotNull()).count() == df.count()
