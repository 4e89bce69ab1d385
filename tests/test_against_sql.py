"""The master, roll-up, cleaning and wide jobs against independent DuckDB SQL."""

import pytest

from gridcast.plans import jobs, reports
from gridcast.plans import statements as R
from tests.helpers import assert_same_rows, duck, to_pandas

CASES = [
    ("landed_files_to_master", R.HOURLY_MASTER_SQL, ["country_id", "psr_type", "time"]),
    ("hourly_mean_power", R.HOURLY_MEAN_POWER_SQL, ["country_id", "psr_type", "time"]),
    ("hourly_rollup_ceil", R.HOURLY_ROLLUP_CEIL_SQL, ["source_file", "time"]),
    ("hourly_rollup_round", R.HOURLY_ROLLUP_ROUND_SQL, ["source_file", "time"]),
    ("first_per_hour", R.FIRST_PER_HOUR_SQL, ["source_file", "time"]),
    ("clean_load", R.CLEAN_LOAD_SQL, ["country_id", "time"]),
    ("clean_generation", R.CLEAN_GENERATION_SQL, ["country_id", "time"]),
    ("clean_table", R.CLEAN_TABLE_SQL, ["country_id", "time"]),
    ("observed_surplus_winner", R.OBSERVED_WINNER_SQL, ["time"]),
    ("hourly_load_grid", R.HOURLY_LOAD_GRID_SQL, ["country_id", "time"]),
    ("wide_table", R.WIDE_TABLE_SQL, ["time"]),
    ("exclude_countries", R.EXCLUDE_COUNTRIES_SQL, ["country_id", "psr_type", "time"]),
    ("select_green_sources", R.SELECT_GREEN_SOURCES_SQL, ["country_id", "psr_type", "time"]),
    ("join_load_generation", R.JOIN_LOAD_GENERATION_SQL, ["country_id", "psr_type", "time"]),
    ("densify_hourly", R.DENSIFY_HOURLY_SQL, ["country_id", "time"]),
    ("fill_missing_dates", R.FILL_MISSING_DATES_SQL, ["country_id", "time"]),
    ("densify_hourly_by_type", R.DENSIFY_HOURLY_BY_TYPE_SQL, ["country_id", "psr_type", "time"]),
    ("zero_fill_empty_series", R.ZERO_FILL_EMPTY_SERIES_SQL, ["country_id", "psr_type", "time"]),
    ("pivot_generation_dense", R.PIVOT_GENERATION_DENSE_SQL, ["country_id", "time"]),
    ("pivot_generation_sparse", R.PIVOT_GENERATION_SPARSE_SQL, ["country_id", "time"]),
    ("green_energy_total", R.GREEN_ENERGY_TOTAL_SQL, ["country_id", "time"]),
    ("series_extent", R.SERIES_EXTENT_SQL, ["kind"]),
    ("interpolate_linear", R.INTERPOLATE_LINEAR_SQL, ["country_id", "time"]),
    ("impute_neighbor_mean", R.IMPUTE_NEIGHBOR_MEAN_SQL, ["country_id", "time"]),
    ("rolling_agg", R.ROLLING_AGG_SQL, ["country_id", "time"]),
    ("rolling_same_hour", R.ROLLING_SAME_HOUR_SQL, ["country_id", "time"]),
    ("rolling_same_hour_weekday", R.ROLLING_SAME_HOUR_WEEKDAY_SQL, ["country_id", "time"]),
    ("cyclical_time_features", R.CYCLICAL_TIME_FEATURES_SQL, ["time"]),
    ("surplus", R.SURPLUS_SQL, ["country_id", "time"]),
    ("pivot_surplus", R.PIVOT_SURPLUS_SQL, ["time"]),
    ("largest_surplus", R.OBSERVED_WINNER_SQL, ["time"]),
    ("winner_share_by_country", R.WINNER_SHARE_BY_COUNTRY_SQL, ["country_id"]),
    ("pivot_country_wide", R.PIVOT_COUNTRY_WIDE_SQL, ["time"]),
    ("unpivot_series", R.UNPIVOT_SERIES_SQL, ["country_id", "series", "time"]),
    ("time_trend", R.TIME_TREND_SQL, ["country_id", "series", "time"]),
    ("series_holdout", R.SERIES_HOLDOUT_SQL, ["country_id", "series", "time"]),
    ("seasonal_fourier", R.SEASONAL_FOURIER_SQL, ["country_id", "series", "time"]),
    ("stage_row_counts", R.STAGE_ROW_COUNTS_SQL, ["stage"]),
    ("normalize_load", R.NORMALIZE_LOAD_SQL, ["point_id", "landed_at", "quantity"]),
    ("union_series", R.UNION_SERIES_SQL, ["point_id", "landed_at", "quantity", "load"]),
    ("country_lookup", R.COUNTRY_LOOKUP_SQL, ["source_file"]),
    ("select_period", R.SELECT_PERIOD_SQL, ["point_id", "landed_at", "quantity"]),
    ("timestamp_text", R.TIMESTAMP_TEXT_SQL, ["text"]),
    ("interval_minutes", R.INTERVAL_MINUTES_SQL, ["start_time", "end_time"]),
    ("series_coverage_report", R.SERIES_COVERAGE_REPORT_SQL, ["country_id", "psr_type"]),
    ("landed_points_validation", R.LANDED_POINTS_VALIDATION_SQL, ["table_name", "point_id", "reason"]),
    ("chronological_split", R.CHRONOLOGICAL_SPLIT_SQL, ["time"]),
    ("wide_train_test_split", R.CHRONOLOGICAL_SPLIT_SQL, ["time"]),
]


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql,key", CASES, ids=[c[0] for c in CASES])
def test_job_matches_sql(spark, data_dir, tables, name, sql, key):
    folder = f"{data_dir}/{tables}"
    job = getattr(jobs, name, None) or getattr(reports, name)
    actual = to_pandas(job(spark, folder))
    expected = duck(folder).execute(sql).df()
    assert_same_rows(actual, expected, key)
