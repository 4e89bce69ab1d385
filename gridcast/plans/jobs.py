"""Runnable jobs: each takes a Spark session and the folder of input tables.

Every job reads the landed tables it needs with declared schemas and returns a
DataFrame. Jobs with written outputs put them in a fresh folder below the
cluster's shared checkpoint folder. The master table, which later steps scan
more than once (grid bounds, key sets, the grid join), is written once and
read back, so the full landed scan and roll-up run once.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridcast.config import counted_write, materialize, prepare_session, run_folder
from gridcast.energy import GREEN10, LOAD_TYPE, MODELLED_COUNTRY_IDS, PSR_TYPES
from gridcast.functions import time as TM
from gridcast.functions.calendar import cyclical_columns
from gridcast.operators import features as FE
from gridcast.operators.grid import densify, extent
from gridcast.operators.impute import impute_neighbor_mean as neighbor_mean
from gridcast.operators.impute import interpolate_linear as interpolate
from gridcast.operators.impute import zero_fill_empty
from gridcast.operators.lookup import file_country_code, with_country
from gridcast.operators.rank import largest_per_time as top_per_time
from gridcast.operators.reshape import pivot_keys_wide
from gridcast.operators.rolling import rolling_agg as rolling
from gridcast.operators.rolling import rolling_same_hour as same_hour
from gridcast.operators.rollup import first_per_hour as first_rows
from gridcast.operators.rollup import hourly_sum, mean_power_rows, revision_rows
from gridcast.operators.rollup import normalize_load as to_generation_layout
from gridcast.operators.rollup import union_readings
from gridcast.operators.split import chronological_split as chrono_split
from gridcast.operators.split import series_holdout as holdout_flags
from gridcast.plans import clean as C
from gridcast.plans import forecast as FC
from gridcast.plans.master import csv_master, landed_master, read_master, write_master
from gridcast.sources import files as FS
from gridcast.sources import tables

UTC = dt.timezone.utc


def _landed(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    prepare_session(spark)
    return (
        tables.read_gen_points(spark, folder),
        tables.read_load_points(spark, folder),
        tables.read_countries(spark, folder),
    )


def materialized_master(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Build the master table from landed tables, write it and read it back."""
    gen, load, countries = _landed(spark, folder)
    out = out or run_folder(spark, "master")
    write_master(landed_master(gen, load, countries), out)
    return read_master(spark, out)


def _is_load() -> F.Column:
    return F.col("psr_type") == LOAD_TYPE


def _clean(spark: SparkSession, folder: str) -> DataFrame:
    """The clean table, checkpointed: the forecasting steps scan it several times."""
    return materialize(C.clean_from_master(materialized_master(spark, folder)), "clean")


# ----------------------------------------------------------------- master tables

def landed_files_to_master(spark: SparkSession, folder: str) -> DataFrame:
    """Landed generation and load files to the hourly master table (written, then returned)."""
    return materialized_master(spark, folder)


def csv_folder_to_master(spark: SparkSession, csv_folder: str, countries: DataFrame) -> DataFrame:
    """A folder of landed per-series CSV files to the hourly master table (written, then returned)."""
    prepare_session(spark)
    out = run_folder(spark, "csv-master")
    write_master(csv_master(FS.read_landed_csv_lines(spark, csv_folder), countries), out)
    return read_master(spark, out)


def hourly_mean_power(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly load and generation as mean power, whatever the areas' reading intervals."""
    gen, load, countries = _landed(spark, folder)
    return mean_power_rows(union_readings(gen, to_generation_layout(load)), countries)


def master_revision_log(spark: SparkSession, folder: str) -> DataFrame:
    """How much re-deliveries and late revisions changed the hours of the master table."""
    gen, load, countries = _landed(spark, folder)
    return revision_rows(union_readings(gen, to_generation_layout(load)), countries)


def hourly_rollup_ceil(spark: SparkSession, folder: str) -> DataFrame:
    """Generation readings summed per file into hours closed on the right."""
    gen, _, _ = _landed(spark, folder)
    df = gen.withColumn("_end", TM.parse_landed_time("end_time"))
    return hourly_sum(df, ["source_file"], "_end", "quantity", "quantity", "ceil", count_rows=True)


def hourly_rollup_round(spark: SparkSession, folder: str) -> DataFrame:
    """Load readings summed per file by the nearest hour, half hours to the even hour."""
    _, load, _ = _landed(spark, folder)
    df = load.withColumn("_end", TM.parse_landed_time("end_time"))
    return hourly_sum(df, ["source_file"], "_end", "load", "load", "half_even")


def first_per_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Area, unit and type of the first landed reading (smallest point_id) per file and hour."""
    gen, _, _ = _landed(spark, folder)
    df = gen.withColumn("_end", TM.parse_landed_time("end_time"))
    return first_rows(df, ["source_file"], "_end", "point_id", ["area_id", "unit_name", "psr_type"])


def normalize_load(spark: SparkSession, folder: str) -> DataFrame:
    """Landed load rows in the generation layout (type 'All', load as quantity)."""
    _, load, _ = _landed(spark, folder)
    return to_generation_layout(load)


def union_series(spark: SparkSession, folder: str) -> DataFrame:
    """All landed generation rows followed by all load rows, matched by column name."""
    gen, load, _ = _landed(spark, folder)
    return union_readings(gen, load).select(
        "point_id", "source_file", "start_time", "end_time", "area_id", "unit_name", "psr_type",
        "quantity", "load", "landed_at",
    )


def country_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Country code, id and zone area of every landed file; an unknown code fails."""
    gen, load, countries = _landed(spark, folder)
    files = gen.select("source_file").unionByName(load.select("source_file")).distinct()
    coded = files.withColumn("country_code", file_country_code("source_file"))
    return with_country(coded, countries).select("source_file", "country_code", "country_id", "zone_area")


def select_period(spark: SparkSession, folder: str) -> DataFrame:
    """Generation rows ending in [2022-01-02, 2022-01-04) UTC for DE, HU and NL."""
    gen, _, _ = _landed(spark, folder)
    start = dt.datetime(2022, 1, 2, tzinfo=UTC)
    end = dt.datetime(2022, 1, 4, tzinfo=UTC)
    return select_period_rows(gen, start, end, ["DE", "HU", "NL"])


def select_period_rows(rows: DataFrame, start: dt.datetime | None, end: dt.datetime | None,
                       countries: list[str] | None, prefix: str = "gen_") -> DataFrame:
    """Landed rows with end time in [start, end) and a file of one of the countries.

    A bound that is None does not restrict the rows, nor do ``countries`` of None.

    Landed time text sorts like the time itself, so a text range on end_time
    and file-name prefixes are added as well: both reach the Parquet scan as
    pushed filters and skip row groups; the exact test follows.
    """
    end_ts = TM.parse_landed_time("end_time")
    if start is not None:
        text = start.astimezone(UTC).strftime("%Y-%m-%dT%H:%M")
        rows = rows.where(F.col("end_time") >= F.lit(text)).where(end_ts >= F.lit(start))
    if end is not None:
        text = (end.astimezone(UTC) + dt.timedelta(minutes=1)).strftime("%Y-%m-%dT%H:%M")
        rows = rows.where(F.col("end_time") < F.lit(text)).where(end_ts < F.lit(end))
    if countries is not None:
        by_file = F.lit(False)
        for c in countries:
            by_file = by_file | F.col("source_file").startswith(f"{prefix}{c}")
        rows = rows.where(by_file).where(file_country_code("source_file").isin(countries))
    return rows


def exclude_countries(spark: SparkSession, folder: str) -> DataFrame:
    """Master rows without country 1, area and unit dropped."""
    return C.exclude_countries(materialized_master(spark, folder))


def select_green_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Master generation rows of the ten green production types."""
    master = materialized_master(spark, folder)
    return master.where(F.col("psr_type").isin(GREEN10)).select(
        "country_id", "psr_type", "time", "area_id", "unit_name", "quantity"
    )


def series_extent(spark: SparkSession, folder: str) -> DataFrame:
    """Time bounds, key counts and grid sizes of the load and generation master tables."""
    master = materialized_master(spark, folder)
    out = None
    for kind, rows in (("load", master.where(_is_load())), ("generation", master.where(~_is_load()))):
        e = extent(rows, kind, ["country_id", "psr_type"])
        size = F.col("n_hours") * F.col("n_country_id")
        if kind == "generation":
            size = size * F.col("n_psr_type")
        e = e.select(
            "kind", "min_time", "max_time", F.col("n_hours").cast("long").alias("n_hours"),
            F.col("n_country_id").cast("long").alias("n_countries"),
            F.col("n_psr_type").cast("long").alias("n_types"), size.cast("long").alias("grid_rows"),
        )
        out = e if out is None else out.unionByName(e)
    return out


def join_load_generation(spark: SparkSession, folder: str) -> DataFrame:
    """Master load paired with master generation of the same country and hour (inner)."""
    master = materialized_master(spark, folder)
    load = master.where(_is_load()).select("country_id", "time", F.col("quantity").alias("load"))
    gen = master.where(~_is_load()).select("country_id", "time", "psr_type", "quantity")
    return load.join(gen, ["country_id", "time"], "inner").select(
        "country_id", "time", "psr_type", "load", "quantity"
    )


# ----------------------------------------------------------------- grids and filling

def densify_hourly(spark: SparkSession, folder: str) -> DataFrame:
    """Master load on the full hours x countries grid (table-wide bounds)."""
    master = materialized_master(spark, folder)
    load = master.where(_is_load()).select("country_id", "time", "quantity")
    return densify(load, ["country_id"], "quantity").select("time", "country_id", "quantity")


def _gen_grid(master: DataFrame) -> DataFrame:
    gen = master.where(~_is_load()).select("country_id", "psr_type", "time", "quantity")
    return densify(gen, ["country_id", "psr_type"], "quantity").select(
        "time", "country_id", "psr_type", "quantity"
    )


def densify_hourly_by_type(spark: SparkSession, folder: str) -> DataFrame:
    """Master generation on the full hours x countries x types grid."""
    return _gen_grid(materialized_master(spark, folder))


def fill_missing_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Master load on the grid 2022-01-02 00:00 to 2022-01-03 23:00 UTC; rows outside dropped."""
    master = materialized_master(spark, folder)
    load = master.where(_is_load()).select("country_id", "time", "quantity")
    lo = F.lit(dt.datetime(2022, 1, 2, 0, tzinfo=UTC))
    hi = F.lit(dt.datetime(2022, 1, 3, 23, tzinfo=UTC))
    return densify(load, ["country_id"], "quantity", lo=lo, hi=hi).select("time", "country_id", "quantity")


def zero_fill_empty_series(spark: SparkSession, folder: str) -> DataFrame:
    """Generation grid where series with no value at all become 0."""
    grid = _gen_grid(materialized_master(spark, folder))
    return zero_fill_empty(grid, ["country_id", "psr_type"], "quantity").select(
        "time", "country_id", "psr_type", "quantity"
    )


def hourly_load_grid(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly load of every country on a complete hour grid, gaps left null."""
    return C.hourly_load_grid(materialized_master(spark, folder))


def interpolate_linear(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly load grid with gaps filled on straight lines per country."""
    grid = C.hourly_load_grid(materialized_master(spark, folder))
    return interpolate(grid, ["country_id"], "time", "load").select("time", "country_id", "load")


def impute_neighbor_mean(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly load grid with nulls replaced by the neighbours' mean, else 0."""
    grid = C.hourly_load_grid(materialized_master(spark, folder))
    return neighbor_mean(grid, ["country_id"], "time", "load").select("time", "country_id", "load")


def clean_load(spark: SparkSession, folder: str) -> DataFrame:
    """Gap-free hourly load per modelled country."""
    return C.clean_load(materialized_master(spark, folder))


def clean_generation(spark: SparkSession, folder: str) -> DataFrame:
    """Gap-free hourly green generation per modelled country, one column per green type."""
    return C.clean_generation(materialized_master(spark, folder))


def clean_table(spark: SparkSession, folder: str) -> DataFrame:
    """The modelling table, written as CSV with a header and read back."""
    clean = C.clean_from_master(materialized_master(spark, folder))
    path = FS.write_clean_csv(clean, run_folder(spark, "clean") + "/clean.csv")
    return FS.read_clean_csv(spark, path)


def stage_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Row counts of the master and clean tables; those of the master are taken while it is written."""
    out, is_load = run_folder(spark, "master"), F.coalesce(_is_load(), F.lit(False))
    counts = counted_write(landed_master(*_landed(spark, folder)), lambda rows: write_master(rows, out),
                           master_load=is_load, master_generation=~is_load)
    master = read_master(spark, out)
    load, generation = C.clean_load(master), C.clean_generation(master)
    found = spark.createDataFrame(list(counts.items()), "stage string, n_rows long")
    for stage, df in (("clean_load", load), ("clean_generation", generation), ("clean_table", C.clean_table(load, generation))):
        found = found.unionByName(df.agg(F.count(F.lit(1)).alias("n_rows")).select(F.lit(stage).alias("stage"), "n_rows"))
    return found


# ----------------------------------------------------------------- reshaping

def pivot_generation_dense(spark: SparkSession, folder: str) -> DataFrame:
    """Generation grid with production types B01..B20 as columns (averaged)."""
    return C.generation_pivot_dense(materialized_master(spark, folder), PSR_TYPES)


def pivot_generation_sparse(spark: SparkSession, folder: str) -> DataFrame:
    """Observed generation with production types B01..B20 as columns (averaged)."""
    return C.generation_pivot_sparse(materialized_master(spark, folder), PSR_TYPES)


def pivot_country_wide(spark: SparkSession, folder: str) -> DataFrame:
    """Clean load and B16 per country as columns load_<id> and B16_<id>."""
    clean = C.clean_from_master(materialized_master(spark, folder))
    return pivot_keys_wide(clean, "time", "country_id", MODELLED_COUNTRY_IDS, ["load", "B16"])


def unpivot_series(spark: SparkSession, folder: str) -> DataFrame:
    """The clean table in long form: country, series, hour and value."""
    return FC.series_long(C.clean_from_master(materialized_master(spark, folder)))


def wide_table(spark: SparkSession, folder: str) -> DataFrame:
    """One row per hour with green total and load of every country, gaps imputed."""
    return C.wide_table(materialized_master(spark, folder))


def chronological_split(spark: SparkSession, folder: str) -> DataFrame:
    """Each hour of the wide table labelled 'train' (first 80 percent) or 'test'."""
    wide = C.wide_table(materialized_master(spark, folder))
    return chrono_split(wide).select("time", "split")


def wide_train_test_split(spark: SparkSession, folder: str) -> DataFrame:
    """Split the wide table in time order and write train and test tables."""
    wide = materialize(C.wide_table(materialized_master(spark, folder)), "wide")
    labelled = chrono_split(wide)
    out = run_folder(spark, "wide-split")
    for part in ("train", "test"):
        FS.write_wide_csv(labelled.where(F.col("split") == part).drop("split"), f"{out}/{part}.csv")
    return labelled.select("time", "split")


# ----------------------------------------------------------------- energy functions

def surplus(spark: SparkSession, folder: str) -> DataFrame:
    """Observed green surplus per country and hour."""
    return C.observed_surplus(C.clean_from_master(materialized_master(spark, folder)))


def pivot_surplus(spark: SparkSession, folder: str) -> DataFrame:
    """Hour x country matrix of mean observed surplus."""
    return C.surplus_matrix(C.observed_surplus(C.clean_from_master(materialized_master(spark, folder))))


def green_energy_total(spark: SparkSession, folder: str) -> DataFrame:
    """Ten- and twelve-type green totals of observed generation."""
    sparse = C.generation_pivot_sparse(materialized_master(spark, folder), PSR_TYPES)
    return C.green_totals(sparse)


def largest_surplus(spark: SparkSession, folder: str) -> DataFrame:
    """Top country per hour by observed surplus."""
    s = C.observed_surplus(C.clean_from_master(materialized_master(spark, folder)))
    return top_per_time(s, "time", "country_id", "surplus")


def observed_surplus_winner(spark: SparkSession, folder: str) -> DataFrame:
    """Country with the largest observed green surplus in each hour, without any model."""
    return C.observed_winner(C.clean_from_master(materialized_master(spark, folder)))


def winner_share_by_country(spark: SparkSession, folder: str) -> DataFrame:
    """Hours won per country and its share of all hours."""
    clean = materialize(C.clean_from_master(materialized_master(spark, folder)), "clean")
    winners = C.observed_winner(clean)
    total = winners.select(F.count(F.lit(1))).scalar()
    won = winners.groupBy(F.col("target").alias("country_id")).agg(F.count(F.lit(1)).alias("hours_won"))
    ids = clean.select("country_id").distinct()
    j = ids.join(won, "country_id", "left").withColumn("hours_won", F.coalesce("hours_won", F.lit(0)).cast("long"))
    return j.select("country_id", "hours_won", (F.col("hours_won") / total).alias("share"))


# ----------------------------------------------------------------- time functions

def _texts(spark: SparkSession, folder: str) -> DataFrame:
    gen, load, _ = _landed(spark, folder)
    cols = ["start_time", "end_time"]
    return gen.select(*cols).unionByName(load.select(*cols))


def timestamp_text(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct landed time text parsed, formatted back and in plain form."""
    pairs = _texts(spark, folder)
    texts = pairs.select(F.col("start_time").alias("text")).unionByName(
        pairs.select(F.col("end_time").alias("text"))
    ).distinct()
    ts = TM.parse_landed_time("text")
    return texts.select("text", ts.alias("ts")).select(
        "text", "ts", TM.format_landed_time("ts").alias("text_out"), TM.format_plain_time("ts").alias("plain")
    )


def interval_minutes(spark: SparkSession, folder: str) -> DataFrame:
    """Signed fractional minutes of every distinct landed (start, end) text pair."""
    pairs = _texts(spark, folder).distinct()
    return pairs.select(
        "start_time", "end_time",
        TM.minutes_between(TM.parse_landed_time("start_time"), TM.parse_landed_time("end_time")).alias("minutes"),
    )


def cyclical_time_features(spark: SparkSession, folder: str) -> DataFrame:
    """Month, weekday and hour sine/cosine terms of every grid hour."""
    grid = C.hourly_load_grid(materialized_master(spark, folder))
    return grid.select("time").distinct().select("time", *cyclical_columns("time"))


# ----------------------------------------------------------------- rolling features

def rolling_agg(spark: SparkSession, folder: str) -> DataFrame:
    """Mean of the last 24 hourly loads per country, current included, when all present."""
    grid = C.hourly_load_grid(materialized_master(spark, folder))
    return rolling(grid, ["country_id"], "time", "load", 24, "mean", "load_mean_24").select(
        "time", "country_id", "load_mean_24"
    )


def rolling_same_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Mean load of the 7 previous rows with the same country and hour of day."""
    grid = C.hourly_load_grid(materialized_master(spark, folder))
    return same_hour(grid, ["country_id"], "time", "load", 7, "mean", "load_same_hour_7").select(
        "time", "country_id", "load_same_hour_7"
    )


def rolling_same_hour_weekday(spark: SparkSession, folder: str) -> DataFrame:
    """Sum of load over the 2 previous rows with the same country, hour and weekday."""
    grid = C.hourly_load_grid(materialized_master(spark, folder))
    return same_hour(grid, ["country_id"], "time", "load", 2, "sum", "load_same_slot_2",
                     by_weekday=True).select("time", "country_id", "load_same_slot_2")


# ----------------------------------------------------------------- model inputs

def _series(spark: SparkSession, folder: str) -> DataFrame:
    return FC.series_long(_clean(spark, folder))


def ar_lags(spark: SparkSession, folder: str) -> DataFrame:
    """Lags 1 to 72 of every modelled series as one array, and whether all are present."""
    s = _series(spark, folder)
    w = Window.partitionBy("country_id", "series").orderBy("time")
    lags = FE.lag_array("value", w)
    out = s.select("country_id", "series", "time", lags.alias("lags"))
    return out.withColumn("complete", F.forall("lags", lambda x: x.isNotNull()))


def time_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Position 1..n of each row within its series."""
    s = _series(spark, folder)
    w = Window.partitionBy("country_id", "series").orderBy("time")
    return s.select("country_id", "series", "time", FE.trend(w).alias("trend"))


def series_holdout(spark: SparkSession, folder: str) -> DataFrame:
    """The last 20 percent of each series' rows flagged as holdout."""
    s = _series(spark, folder)
    return holdout_flags(s, ["country_id", "series"], "time").select("country_id", "series", "time", "holdout")


def seasonal_fourier(spark: SparkSession, folder: str) -> DataFrame:
    """Week and day-of-month sine/cosine terms with periods taken from each series."""
    s = _series(spark, folder)
    whole = Window.partitionBy("country_id", "series")
    terms = FE.seasonal_columns("time", whole)
    return s.select("country_id", "series", "time", *[c.alias(n) for n, c in terms.items()])


def feature_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """The 77 model inputs and role of every row of every series."""
    fm = FE.feature_matrix(_series(spark, folder))
    return fm.select("country_id", "series", "time", "role", "value", "features")


def scale_features(spark: SparkSession, folder: str) -> DataFrame:
    """Per-series minimum and range of each model input over the fit rows."""
    fm = FE.feature_matrix(_series(spark, folder))
    return FE.scaling(fm.where(F.col("role") == "fit"))


# ----------------------------------------------------------------- forecasting

def model_features(spark: SparkSession, folder: str) -> DataFrame:
    """The written feature matrix of every series, with its roles."""
    return materialize(FE.feature_matrix(_series(spark, folder)), "features")


def fitted_models(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """The written feature matrix and the models fitted to its training rows."""
    fm = model_features(spark, folder)
    return fm, materialize(FC.fit_models(fm), "models")


def fit_series_models(spark: SparkSession, folder: str) -> DataFrame:
    """One lasso autoregression per country and series, all series in parallel."""
    return FC.fit_models(FE.feature_matrix(_series(spark, folder))).drop("converged")


def backtest_one_step(spark: SparkSession, folder: str) -> DataFrame:
    """One-step predictions of every holdout hour from actual past values."""
    fm, models = fitted_models(spark, folder)
    return FC.backtest(fm, models)


def holdout_rmse(spark: SparkSession, folder: str) -> DataFrame:
    """RMSE of the one-step backtest per series."""
    fm, models = fitted_models(spark, folder)
    return FC.holdout_rmse(FC.backtest(fm, models))


def predict_largest_surplus(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted winner (largest predicted green surplus) of each holdout hour."""
    fm, models = fitted_models(spark, folder)
    return FC.predicted_winner(FC.backtest(fm, models))


def forecast_next_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Next-hour forecast of every series from models refitted on all rows."""
    return FC.forecast_next_hour(_series(spark, folder))


def forecast_next_hour_winner(spark: SparkSession, folder: str) -> DataFrame:
    """Country expected to have the largest green surplus in the hour after the data."""
    preds = materialize(FC.forecast_next_hour(_series(spark, folder)), "next-hour")
    return FC.predicted_winner(preds, with_surplus=True)

