"""Model inputs of the per-series autoregression.

Each series (country_id, series) in time order gets, per row i (from 1), the
77 inputs: the trend i; sin and cos of 2*pi*w/W and of 2*pi*d/D (ISO week and
day of month, with the series' largest values as periods); and the values 1 to
72 rows earlier. All of it is one window pass partitioned by series.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridcast.functions.calendar import fourier_terms
from gridcast.functions.time import add_hours
from gridcast.operators.blocks import over_blocks, with_positions

N_LAGS = 72
N_FEATURES = 1 + 4 + N_LAGS
SERIES_KEYS = ["country_id", "series"]


def lag_array(value: str, window: Window, n: int = N_LAGS) -> Column:
    """Array whose k-th element (from 1) is the value k rows earlier (null if none)."""
    return F.array(*[F.lag(F.col(value), k).over(window) for k in range(1, n + 1)])


def trend(window: Window) -> Column:
    return F.row_number().over(window).cast("long")


def seasonal_columns(time: str, whole: Window) -> dict[str, Column]:
    week, day = F.weekofyear(time), F.dayofmonth(time)
    ws, wc, ds, dc = fourier_terms(week, F.max(week).over(whole), day, F.max(day).over(whole))
    return {"week_sin": ws, "week_cos": wc, "day_sin": ds, "day_cos": dc}


def feature_matrix(series: DataFrame, keys: list[str] = SERIES_KEYS, time: str = "time",
                   value: str = "value", holdout_fraction: float = 0.2,
                   n_lags: int = N_LAGS, block_hours: int | None = None) -> DataFrame:
    """Rows with role ('warmup', 'fit', 'holdout'), value and the features array.

    Also keeps trend, n_rows, week_period and day_period for scoring and
    forecasting. The last floor(f * n) rows of a series are the holdout.

    With ``block_hours``, a series is worked on in blocks of so many hours
    instead of in one task; it must then have a row for every hour.
    """
    week, day = F.weekofyear(time), F.dayofmonth(time)
    if block_hours:
        df = _placed_in_blocks(series.select(*keys, time, value), keys, time, value, n_lags, block_hours)
    else:
        w, whole = Window.partitionBy(*keys).orderBy(time), Window.partitionBy(*keys)
        df = series.select(
            *keys, time, value,
            trend(w).alias("trend"),
            F.count(F.lit(1)).over(whole).alias("n_rows"),
            F.max(week).over(whole).alias("week_period"),
            F.max(day).over(whole).alias("day_period"),
            lag_array(value, w, n_lags).alias("_lags"),
        )
    terms = fourier_terms(week, F.col("week_period"), day, F.col("day_period"))
    features = F.concat(F.array(F.col("trend").cast("double"), *terms), F.col("_lags"))
    n_hold = F.floor(F.col("n_rows") * F.lit(holdout_fraction))
    role = (
        F.when(F.col("trend") > F.col("n_rows") - n_hold, "holdout")
        .when(F.col("trend") <= n_lags, "warmup")
        .otherwise("fit")
    )
    return df.select(
        *keys, time, role.alias("role"), value, features.alias("features"),
        "trend", "n_rows", F.col("week_period").cast("int").alias("week_period"),
        F.col("day_period").cast("int").alias("day_period"),
    )


def _placed_in_blocks(series: DataFrame, keys: list[str], time: str, value: str, n_lags: int, hours: int) -> DataFrame:
    """Position, lags and the figures of the whole series, without gathering one."""
    totals = series.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_rows"), F.max(F.weekofyear(time)).alias("week_period"), F.max(F.dayofmonth(time)).alias("day_period"))

    def lagged(rows: DataFrame, by: list[str]) -> DataFrame:
        return rows.withColumn("_lags", lag_array(value, Window.partitionBy(*by).orderBy(time), n_lags))

    placed = with_positions(series, keys, time, hours, "trend")
    return over_blocks(placed, keys, time, hours, n_lags, lagged).join(totals, keys)


def scaling(fit_rows: DataFrame, keys: list[str] = SERIES_KEYS, n_features: int = N_FEATURES) -> DataFrame:
    """Per series: x_min and x_range (max - min, 0 replaced by 1) of each input over the fit rows."""
    x = F.col("features")
    mins = [F.min(x[j]) for j in range(n_features)]
    maxs = [F.max(x[j]) for j in range(n_features)]
    agg = fit_rows.groupBy(*keys).agg(
        F.array(*mins).alias("x_min"), F.array(*maxs).alias("_x_max")
    )
    rng = F.zip_with("_x_max", "x_min", lambda hi, lo: F.when(hi - lo == 0, F.lit(1.0)).otherwise(hi - lo))
    return agg.select(*keys, "x_min", rng.alias("x_range"))


def scaled(features: Column, x_min: Column, x_range: Column) -> Column:
    """(x - x_min) / x_range element by element."""
    return F.transform(features, lambda x, i: (x - F.element_at(x_min, i + 1)) / F.element_at(x_range, i + 1))


def linear_score(intercept: Column, coef: Column, x: Column) -> Column:
    """intercept + coef . x, evaluated in the JVM."""
    dot = F.aggregate(F.zip_with(coef, x, lambda a, b: a * b), F.lit(0.0), lambda acc, v: acc + v)
    return intercept + dot


def next_row_features(last_rows: DataFrame, time: str = "time", value: str = "value") -> DataFrame:
    """Inputs of the hour after each series' last row.

    Trend n + 1, the week and day terms of that hour with the series' periods,
    and lags 1 to 72 from the last 72 values (the last value and the last row's
    lags 1 to 71).
    """
    nxt = add_hours(time, 1)
    week, day = F.weekofyear(nxt), F.dayofmonth(nxt)
    terms = fourier_terms(week, F.col("week_period"), day, F.col("day_period"))
    lags = F.concat(F.array(F.col(value)), F.slice("features", 6, N_LAGS - 1))
    feats = F.concat(F.array((F.col("trend") + 1).cast("double"), *terms), lags)
    return last_rows.withColumn(time, nxt).withColumn("features", feats)
