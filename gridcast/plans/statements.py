"""What the relational jobs return, stated as plain SQL (DuckDB dialect).

Each constant is a complete query over views named after the input tables
(gen_points, load_points, countries, control_areas). The test-suite runs them
in DuckDB and compares the results with the Spark jobs. They are written
independently of the Spark code: plain SQL grids, windows and conditional
aggregation.
"""

_GREEN10 = ["B01", "B09", "B10", "B11", "B12", "B13", "B15", "B16", "B18", "B19"]

# Hourly master rows: landed readings rolled up to the ceiling hour per country and type.
_MASTER_CTE = """
readings AS (
    SELECT point_id, source_file, end_time, area_id, unit_name, psr_type, quantity FROM gen_points
    UNION ALL
    SELECT point_id, source_file, end_time, area_id, unit_name, 'All' AS psr_type, "load" AS quantity
    FROM load_points
),
hourly AS (
    SELECT regexp_extract(source_file, '(gen|load)_(..)', 2) AS country_code, psr_type,
           date_trunc('hour', strptime(end_time, '%Y-%m-%dT%H:%M+00:00Z') - INTERVAL 1 MICROSECOND)
               + INTERVAL 1 HOUR AS time,
           point_id, area_id, unit_name, CASE WHEN isnan(quantity) THEN NULL ELSE quantity END AS quantity
    FROM readings
),
master AS (
    SELECT c.country_id, h.psr_type, h.time,
           arg_min({'a': h.area_id, 'u': h.unit_name}, h.point_id).a AS area_id,
           arg_min({'a': h.area_id, 'u': h.unit_name}, h.point_id).u AS unit_name,
           coalesce(sum(h.quantity), 0)::DOUBLE AS quantity
    FROM hourly h JOIN countries c ON c.country_code = h.country_code
    GROUP BY c.country_id, h.psr_type, h.time
)"""

HOURLY_MASTER_SQL = f"""
WITH {_MASTER_CTE}
SELECT country_id, psr_type, time, area_id, unit_name, quantity FROM master
"""


HOURLY_MEAN_POWER_SQL = f"""
WITH {_MASTER_CTE},
areas AS (
    SELECT country_code, psr_type, time, area_id, avg(quantity) AS power FROM hourly GROUP BY ALL
)
SELECT c.country_id, a.psr_type, a.time, coalesce(sum(a.power), 0)::DOUBLE AS quantity
FROM areas a JOIN countries c ON c.country_code = a.country_code
GROUP BY c.country_id, a.psr_type, a.time
"""


def _fill(src: str, keys: str) -> str:
    """Linear fill by time within keys; edges take the nearest value."""
    return f"""
    SELECT *, coalesce(v, pv + (nv - pv) * (epoch(time) - pt) / (nt - pt), pv, nv) AS filled
    FROM (
        SELECT *,
            last_value(v IGNORE NULLS) OVER up AS pv,
            last_value(CASE WHEN v IS NOT NULL THEN epoch(time) END IGNORE NULLS) OVER up AS pt,
            first_value(v IGNORE NULLS) OVER down AS nv,
            first_value(CASE WHEN v IS NOT NULL THEN epoch(time) END IGNORE NULLS) OVER down AS nt
        FROM {src}
        WINDOW up AS (PARTITION BY {keys} ORDER BY time ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
               down AS (PARTITION BY {keys} ORDER BY time ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)
    )"""


_CLEAN_CTE = f"""{_MASTER_CTE},
load_rows AS (SELECT country_id, time, quantity AS v FROM master WHERE psr_type = 'All' AND country_id <> 1),
load_grid AS (
    SELECT c.country_id, unnest(generate_series(b.lo, b.hi, INTERVAL 1 HOUR)) AS time
    FROM (SELECT DISTINCT country_id FROM load_rows) c,
         (SELECT min(time) AS lo, max(time) AS hi FROM load_rows) b
),
load_dense AS (SELECT g.country_id, g.time, l.v FROM load_grid g LEFT JOIN load_rows l USING (country_id, time)),
clean_load AS (SELECT time, country_id, filled AS load FROM ({_fill('load_dense', 'country_id')})),
gen_rows AS (SELECT country_id, psr_type, time, quantity AS v FROM master WHERE psr_type <> 'All' AND country_id <> 1),
gen_grid AS (
    SELECT c.country_id, t.psr_type, unnest(generate_series(b.lo, b.hi, INTERVAL 1 HOUR)) AS time
    FROM (SELECT DISTINCT country_id FROM gen_rows) c,
         (SELECT DISTINCT psr_type FROM gen_rows) t,
         (SELECT min(time) AS lo, max(time) AS hi FROM gen_rows) b
),
gen_dense AS (
    SELECT g.country_id, g.psr_type, g.time,
           CASE WHEN count(r.v) OVER (PARTITION BY g.country_id, g.psr_type) = 0 THEN 0.0 ELSE r.v END AS v
    FROM gen_grid g LEFT JOIN gen_rows r USING (country_id, psr_type, time)
),
gen_filled AS (SELECT time, country_id, psr_type, filled FROM ({_fill('gen_dense', 'country_id, psr_type')})),
clean_gen AS (
    SELECT time, country_id,
        {", ".join(f"coalesce(max(CASE WHEN psr_type = '{t}' THEN filled END), 0.0) AS {t}" for t in _GREEN10)}
    FROM gen_filled GROUP BY time, country_id
),
clean AS (
    SELECT l.time, l.country_id, l.load, {", ".join(f"g.{t}" for t in _GREEN10)}
    FROM clean_load l JOIN clean_gen g USING (country_id, time)
)"""

CLEAN_LOAD_SQL = f"WITH {_CLEAN_CTE}\nSELECT time, country_id, load FROM clean_load"

CLEAN_GENERATION_SQL = f"WITH {_CLEAN_CTE}\nSELECT * FROM clean_gen"

CLEAN_TABLE_SQL = f"WITH {_CLEAN_CTE}\nSELECT * FROM clean"

# Largest observed surplus per hour: ties to the lowest country id.
OBSERVED_WINNER_SQL = f"""
WITH {_CLEAN_CTE},
surplus AS (SELECT time, country_id, {" + ".join(_GREEN10)} - load AS surplus FROM clean),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY time ORDER BY surplus DESC, country_id ASC) AS r
    FROM surplus WHERE surplus IS NOT NULL
)
SELECT time, country_id::INTEGER AS target, surplus FROM ranked WHERE r = 1
"""

_TIME = "strptime(end_time, '%Y-%m-%dT%H:%M+00:00Z')"

# Generation readings per file summed into ceiling hours, with the number of readings.
HOURLY_ROLLUP_CEIL_SQL = f"""
SELECT source_file,
       date_trunc('hour', {_TIME} - INTERVAL 1 MICROSECOND) + INTERVAL 1 HOUR AS time,
       coalesce(sum(CASE WHEN isnan(quantity) THEN NULL ELSE quantity END), 0)::DOUBLE AS quantity,
       count(*) AS n_rows
FROM gen_points GROUP BY 1, 2
"""

# Load readings per file summed by the nearest hour, half hours to the even hour.
HOURLY_ROLLUP_ROUND_SQL = f"""
SELECT source_file,
       make_timestamp((round_even(epoch({_TIME}) / 3600, 0) * 3600 * 1000000)::BIGINT) AS time,
       coalesce(sum(CASE WHEN isnan("load") THEN NULL ELSE "load" END), 0)::DOUBLE AS "load"
FROM load_points GROUP BY 1, 2
"""

# Area, unit and type of the smallest point_id per file and ceiling hour.
FIRST_PER_HOUR_SQL = f"""
SELECT source_file,
       date_trunc('hour', {_TIME} - INTERVAL 1 MICROSECOND) + INTERVAL 1 HOUR AS time,
       arg_min({{'a': area_id, 'u': unit_name, 't': psr_type}}, point_id).a AS area_id,
       arg_min({{'a': area_id, 'u': unit_name, 't': psr_type}}, point_id).u AS unit_name,
       arg_min({{'a': area_id, 'u': unit_name, 't': psr_type}}, point_id).t AS psr_type
FROM gen_points GROUP BY 1, 2
"""

_GREEN12 = ["B01", "B09", "B10", "B11", "B12", "B13", "B14", "B15", "B16", "B17", "B18", "B19"]

_LOAD_GRID_CTE = f"""{_MASTER_CTE},
grid_load_rows AS (
    SELECT country_id,
           make_timestamp((round_even(epoch(time) / 3600, 0) * 3600 * 1000000)::BIGINT) AS time,
           coalesce(sum(quantity), 0)::DOUBLE AS load
    FROM master WHERE psr_type = 'All' GROUP BY 1, 2
),
grid_hours AS (
    SELECT c.country_id, unnest(generate_series(b.lo, b.hi, INTERVAL 1 HOUR)) AS time
    FROM (SELECT DISTINCT country_id FROM grid_load_rows) c,
         (SELECT min(time) AS lo, max(time) AS hi FROM grid_load_rows) b
),
load_grid AS (
    SELECT g.time, g.country_id, r.load FROM grid_hours g LEFT JOIN grid_load_rows r USING (country_id, time)
)"""

# Hourly load of every country on the complete hour grid, gaps null.
HOURLY_LOAD_GRID_SQL = f"WITH {_LOAD_GRID_CTE}\nSELECT * FROM load_grid"

# Wide table: load grid inner-joined to observed generation, re-gridded, imputed and pivoted.
WIDE_TABLE_SQL = f"""
WITH {_LOAD_GRID_CTE},
green AS (
    SELECT time, country_id,
           coalesce(sum(CASE WHEN psr_type IN ({", ".join(f"'{t}'" for t in _GREEN12)}) THEN quantity END), 0)::DOUBLE AS green
    FROM master WHERE psr_type <> 'All' GROUP BY 1, 2
),
joined AS (SELECT l.time, l.country_id, l.load, g.green FROM load_grid l JOIN green g USING (country_id, time)),
wide_hours AS (
    SELECT c.country_id, unnest(generate_series(b.lo, b.hi, INTERVAL 1 HOUR)) AS time
    FROM (SELECT DISTINCT country_id FROM joined) c,
         (SELECT min(time) AS lo, max(time) AS hi FROM joined) b
),
regrid AS (
    SELECT h.time, h.country_id, j.load, coalesce(j.green, 0) AS green
    FROM wide_hours h LEFT JOIN joined j USING (country_id, time)
),
imputed AS (
    SELECT time, country_id, green,
           coalesce(load, (lag(load) OVER w + lead(load) OVER w) / 2, 0) AS load
    FROM regrid WINDOW w AS (PARTITION BY country_id ORDER BY time)
)
SELECT time,
    {", ".join(f"coalesce(max(CASE WHEN country_id = {k} THEN green END), 0) AS green_energy_{k}" for k in range(9))},
    {", ".join(f"coalesce(max(CASE WHEN country_id = {k} THEN load END), 0) AS load_{k}" for k in range(9))}
FROM imputed GROUP BY time
"""

_PSR20 = [f"B{i:02d}" for i in range(1, 21)]
_MODELLED = [0, 2, 3, 4, 5, 6, 7, 8]
_SERIES = ["load"] + _GREEN10


def _in(values: list[str]) -> str:
    return ", ".join(f"'{v}'" for v in values)


# Master rows without country 1, area and unit dropped.
EXCLUDE_COUNTRIES_SQL = f"""WITH {_MASTER_CTE}
SELECT country_id, psr_type, time, quantity FROM master WHERE country_id <> 1"""

# Master generation rows of the ten green types.
SELECT_GREEN_SOURCES_SQL = f"""WITH {_MASTER_CTE}
SELECT country_id, psr_type, time, area_id, unit_name, quantity FROM master WHERE psr_type IN ({_in(_GREEN10)})"""

# Master load inner-joined to master generation on country and hour.
JOIN_LOAD_GENERATION_SQL = f"""WITH {_MASTER_CTE}
SELECT g.country_id, g.time, g.psr_type, l.quantity AS load, g.quantity
FROM master l JOIN master g ON l.country_id = g.country_id AND l.time = g.time
WHERE l.psr_type = 'All' AND g.psr_type <> 'All'"""

_DENSE_LOAD_CTE = f"""{_MASTER_CTE},
m_load AS (SELECT country_id, time, quantity FROM master WHERE psr_type = 'All'),
m_load_grid AS (
    SELECT c.country_id, unnest(generate_series(b.lo, b.hi, INTERVAL 1 HOUR)) AS time
    FROM (SELECT DISTINCT country_id FROM m_load) c, (SELECT min(time) lo, max(time) hi FROM m_load) b
)"""

# Master load on the full hours x countries grid.
DENSIFY_HOURLY_SQL = f"""WITH {_DENSE_LOAD_CTE}
SELECT g.time, g.country_id, l.quantity FROM m_load_grid g LEFT JOIN m_load l USING (country_id, time)"""

# Master load on the grid 2022-01-02 00:00 to 2022-01-03 23:00.
FILL_MISSING_DATES_SQL = f"""WITH {_MASTER_CTE},
m_load AS (SELECT country_id, time, quantity FROM master WHERE psr_type = 'All'),
g AS (
    SELECT c.country_id, unnest(generate_series(TIMESTAMP '2022-01-02 00:00:00', TIMESTAMP '2022-01-03 23:00:00',
                                                INTERVAL 1 HOUR)) AS time
    FROM (SELECT DISTINCT country_id FROM m_load) c
)
SELECT g.time, g.country_id, l.quantity FROM g LEFT JOIN m_load l USING (country_id, time)"""

_DENSE_GEN_CTE = f"""{_MASTER_CTE},
m_gen AS (SELECT country_id, psr_type, time, quantity FROM master WHERE psr_type <> 'All'),
m_gen_grid AS (
    SELECT c.country_id, t.psr_type, unnest(generate_series(b.lo, b.hi, INTERVAL 1 HOUR)) AS time
    FROM (SELECT DISTINCT country_id FROM m_gen) c, (SELECT DISTINCT psr_type FROM m_gen) t,
         (SELECT min(time) lo, max(time) hi FROM m_gen) b
),
m_gen_dense AS (
    SELECT g.time, g.country_id, g.psr_type, r.quantity
    FROM m_gen_grid g LEFT JOIN m_gen r USING (country_id, psr_type, time)
)"""

# Master generation on the full hours x countries x types grid.
DENSIFY_HOURLY_BY_TYPE_SQL = f"WITH {_DENSE_GEN_CTE}\nSELECT * FROM m_gen_dense"

# The generation grid with series that have no value at all set to 0.
ZERO_FILL_EMPTY_SERIES_SQL = f"""WITH {_DENSE_GEN_CTE}
SELECT time, country_id, psr_type,
       CASE WHEN count(quantity) OVER (PARTITION BY country_id, psr_type) = 0 THEN 0.0 ELSE quantity END AS quantity
FROM m_gen_dense"""

# Types B01..B20 as averaged columns over the generation grid.
PIVOT_GENERATION_DENSE_SQL = f"""WITH {_DENSE_GEN_CTE}
SELECT time, country_id, {", ".join(f"avg(CASE WHEN psr_type = '{t}' THEN quantity END) AS {t}" for t in _PSR20)}
FROM m_gen_dense GROUP BY time, country_id"""

# Types B01..B20 as averaged columns over observed generation.
PIVOT_GENERATION_SPARSE_SQL = f"""WITH {_MASTER_CTE}
SELECT time, country_id, {", ".join(f"avg(CASE WHEN psr_type = '{t}' THEN quantity END) AS {t}" for t in _PSR20)}
FROM master WHERE psr_type <> 'All' AND quantity IS NOT NULL GROUP BY time, country_id"""

# Ten- and twelve-type green totals of observed generation.
GREEN_ENERGY_TOTAL_SQL = f"""WITH {_MASTER_CTE},
sparse AS (
    SELECT time, country_id, {", ".join(f"avg(CASE WHEN psr_type = '{t}' THEN quantity END) AS {t}" for t in _PSR20)}
    FROM master WHERE psr_type <> 'All' AND quantity IS NOT NULL GROUP BY time, country_id
)
SELECT time, country_id, {" + ".join(f"coalesce({t}, 0)" for t in _GREEN10)} AS green10,
       {" + ".join(f"coalesce({t}, 0)" for t in _GREEN12)} AS green12
FROM sparse"""

# Time bounds, key counts and grid sizes of load and generation.
SERIES_EXTENT_SQL = f"""WITH {_MASTER_CTE},
k AS (SELECT CASE WHEN psr_type = 'All' THEN 'load' ELSE 'generation' END AS kind, * FROM master),
e AS (
    SELECT kind, min(time) AS min_time, max(time) AS max_time,
           (date_diff('hour', min(time), max(time)) + 1)::BIGINT AS n_hours,
           count(DISTINCT country_id)::BIGINT AS n_countries, count(DISTINCT psr_type)::BIGINT AS n_types
    FROM k GROUP BY kind
)
SELECT *, CASE WHEN kind = 'load' THEN n_hours * n_countries ELSE n_hours * n_countries * n_types END AS grid_rows
FROM e"""

# Coverage of every master series.
SERIES_COVERAGE_REPORT_SQL = f"""WITH {_MASTER_CTE}
SELECT country_id, psr_type, min(time) AS first_hour, max(time) AS last_hour, count(*) AS hours_present,
       date_diff('hour', min(time), max(time)) + 1 - count(*) AS hours_missing,
       count(*) FILTER (WHERE quantity = 0) AS zero_hours
FROM master GROUP BY country_id, psr_type"""

# The hourly load grid filled on straight lines by time per country.
INTERPOLATE_LINEAR_SQL = f"""WITH {_LOAD_GRID_CTE},
lg AS (SELECT time, country_id, load AS v FROM load_grid)
SELECT time, country_id, filled AS load FROM ({_fill('lg', 'country_id')})"""

# The hourly load grid with nulls replaced by the neighbours' mean, else 0.
IMPUTE_NEIGHBOR_MEAN_SQL = f"""WITH {_LOAD_GRID_CTE}
SELECT time, country_id, coalesce(load, (lag(load) OVER w + lead(load) OVER w) / 2, 0) AS load
FROM load_grid WINDOW w AS (PARTITION BY country_id ORDER BY time)"""

# Rolling load aggregates over the hourly load grid.
ROLLING_AGG_SQL = f"""WITH {_LOAD_GRID_CTE}
SELECT time, country_id,
       CASE WHEN count(load) OVER w = 24 THEN avg(load) OVER w END AS load_mean_24
FROM load_grid WINDOW w AS (PARTITION BY country_id ORDER BY time ROWS BETWEEN 23 PRECEDING AND CURRENT ROW)"""

ROLLING_SAME_HOUR_SQL = f"""WITH {_LOAD_GRID_CTE}
SELECT time, country_id,
       CASE WHEN count(load) OVER w = 7 THEN avg(load) OVER w END AS load_same_hour_7
FROM load_grid
WINDOW w AS (PARTITION BY country_id, hour(time) ORDER BY time ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING)"""

ROLLING_SAME_HOUR_WEEKDAY_SQL = f"""WITH {_LOAD_GRID_CTE}
SELECT time, country_id,
       CASE WHEN count(load) OVER w = 2 THEN sum(load) OVER w END AS load_same_slot_2
FROM load_grid
WINDOW w AS (PARTITION BY country_id, hour(time), isodow(time) ORDER BY time ROWS BETWEEN 2 PRECEDING AND 1 PRECEDING)"""

# Month, weekday (Monday 0) and hour sine/cosine terms of every grid hour.
CYCLICAL_TIME_FEATURES_SQL = f"""WITH {_LOAD_GRID_CTE}
SELECT time,
       sin(2 * pi() * month(time) / 12) AS month_sin, cos(2 * pi() * month(time) / 12) AS month_cos,
       sin(2 * pi() * (isodow(time) - 1) / 7) AS weekday_sin, cos(2 * pi() * (isodow(time) - 1) / 7) AS weekday_cos,
       sin(2 * pi() * hour(time) / 24) AS hour_sin, cos(2 * pi() * hour(time) / 24) AS hour_cos
FROM (SELECT DISTINCT time FROM load_grid)"""

# Observed surplus per country and hour, its matrix, and hours won per country.
SURPLUS_SQL = f"""WITH {_CLEAN_CTE}
SELECT time, country_id, {" + ".join(_GREEN10)} - load AS surplus FROM clean"""

PIVOT_SURPLUS_SQL = f"""WITH {_CLEAN_CTE},
s AS (SELECT time, country_id, {" + ".join(_GREEN10)} - load AS surplus FROM clean)
SELECT time, {", ".join(f"avg(CASE WHEN country_id = {k} THEN surplus END) AS surplus_{k}" for k in _MODELLED)}
FROM s GROUP BY time"""

WINNER_SHARE_BY_COUNTRY_SQL = f"""WITH {_CLEAN_CTE},
s AS (SELECT time, country_id, {" + ".join(_GREEN10)} - load AS surplus FROM clean),
w AS (
    SELECT time, country_id AS target FROM (
        SELECT *, row_number() OVER (PARTITION BY time ORDER BY surplus DESC, country_id) AS r
        FROM s WHERE surplus IS NOT NULL) WHERE r = 1
),
ids AS (SELECT DISTINCT country_id FROM clean)
SELECT i.country_id, count(w.target)::BIGINT AS hours_won, count(w.target) / (SELECT count(*) FROM w) AS share
FROM ids i LEFT JOIN w ON w.target = i.country_id GROUP BY i.country_id"""

# Clean load and B16 per country as columns.
PIVOT_COUNTRY_WIDE_SQL = f"""WITH {_CLEAN_CTE}
SELECT time, {", ".join(f"max(CASE WHEN country_id = {k} THEN load END) AS load_{k}" for k in _MODELLED)},
       {", ".join(f"max(CASE WHEN country_id = {k} THEN B16 END) AS B16_{k}" for k in _MODELLED)}
FROM clean GROUP BY time"""

_LONG_CTE = f"""{_CLEAN_CTE},
long AS (
    {" UNION ALL ".join(f"SELECT country_id, '{c}' AS series, time, {c} AS value FROM clean" for c in _SERIES)}
)"""

# The clean table in long form, with row positions and the holdout flag.
UNPIVOT_SERIES_SQL = f"WITH {_LONG_CTE}\nSELECT * FROM long"

TIME_TREND_SQL = f"""WITH {_LONG_CTE}
SELECT country_id, series, time, row_number() OVER (PARTITION BY country_id, series ORDER BY time) AS trend FROM long"""

SERIES_HOLDOUT_SQL = f"""WITH {_LONG_CTE}
SELECT country_id, series, time,
       row_number() OVER w > count(*) OVER (PARTITION BY country_id, series)
           - floor(count(*) OVER (PARTITION BY country_id, series) * 0.2) AS holdout
FROM long WINDOW w AS (PARTITION BY country_id, series ORDER BY time)"""

SEASONAL_FOURIER_SQL = f"""WITH {_LONG_CTE},
t AS (SELECT *, weekofyear(time) AS w, dayofmonth(time) AS d,
             max(weekofyear(time)) OVER (PARTITION BY country_id, series) AS wp,
             max(dayofmonth(time)) OVER (PARTITION BY country_id, series) AS dp FROM long)
SELECT country_id, series, time, sin(2 * pi() * w / wp) AS week_sin, cos(2 * pi() * w / wp) AS week_cos,
       sin(2 * pi() * d / dp) AS day_sin, cos(2 * pi() * d / dp) AS day_cos
FROM t"""

# Row counts of the master and clean tables.
STAGE_ROW_COUNTS_SQL = f"""WITH {_CLEAN_CTE}
SELECT 'master_load' AS stage, count(*) AS n_rows FROM master WHERE psr_type = 'All'
UNION ALL SELECT 'master_generation', count(*) FROM master WHERE psr_type <> 'All'
UNION ALL SELECT 'clean_load', count(*) FROM clean_load
UNION ALL SELECT 'clean_generation', count(*) FROM clean_gen
UNION ALL SELECT 'clean_table', count(*) FROM clean"""

# Landed rows: layouts, lookups and time texts.
NORMALIZE_LOAD_SQL = """
SELECT point_id, source_file, start_time, end_time, area_id, unit_name, 'All' AS psr_type,
       CASE WHEN isnan("load") THEN NULL ELSE "load" END AS quantity, landed_at
FROM load_points"""

UNION_SERIES_SQL = """
SELECT point_id, source_file, start_time, end_time, area_id, unit_name, psr_type,
       CASE WHEN isnan(quantity) THEN NULL ELSE quantity END AS quantity, NULL::DOUBLE AS "load", landed_at
FROM gen_points
UNION ALL
SELECT point_id, source_file, start_time, end_time, area_id, unit_name, NULL, NULL,
       CASE WHEN isnan("load") THEN NULL ELSE "load" END, landed_at
FROM load_points"""

COUNTRY_LOOKUP_SQL = """
WITH f AS (SELECT source_file FROM gen_points UNION SELECT source_file FROM load_points)
SELECT f.source_file, regexp_extract(f.source_file, '(gen|load)_(..)', 2) AS country_code, c.country_id, c.zone_area
FROM f JOIN countries c ON c.country_code = regexp_extract(f.source_file, '(gen|load)_(..)', 2)"""

SELECT_PERIOD_SQL = f"""
SELECT point_id, source_file, start_time, end_time, area_id, unit_name, psr_type,
       CASE WHEN isnan(quantity) THEN NULL ELSE quantity END AS quantity, landed_at
FROM gen_points
WHERE {_TIME} >= TIMESTAMP '2022-01-02 00:00:00' AND {_TIME} < TIMESTAMP '2022-01-04 00:00:00'
  AND regexp_extract(source_file, 'gen_(..)', 1) IN ('DE', 'HU', 'NL')"""

TIMESTAMP_TEXT_SQL = """
WITH t AS (SELECT start_time AS text FROM gen_points UNION SELECT end_time FROM gen_points
           UNION SELECT start_time FROM load_points UNION SELECT end_time FROM load_points)
SELECT text, strptime(text, '%Y-%m-%dT%H:%M+00:00Z') AS ts,
       strftime(strptime(text, '%Y-%m-%dT%H:%M+00:00Z'), '%Y-%m-%dT%H:%M+00:00Z') AS text_out,
       strftime(strptime(text, '%Y-%m-%dT%H:%M+00:00Z'), '%Y-%m-%d %H:%M:%S') AS plain
FROM t"""

INTERVAL_MINUTES_SQL = """
WITH p AS (SELECT start_time, end_time FROM gen_points UNION SELECT start_time, end_time FROM load_points)
SELECT start_time, end_time,
       (epoch(strptime(end_time, '%Y-%m-%dT%H:%M+00:00Z')) - epoch(strptime(start_time, '%Y-%m-%dT%H:%M+00:00Z'))) / 60.0
           AS minutes
FROM p"""

# First 80 percent of wide-table hours are 'train', the rest 'test'.
CHRONOLOGICAL_SPLIT_SQL = f"""WITH w AS ({WIDE_TABLE_SQL})
SELECT time, CASE WHEN row_number() OVER (ORDER BY time) <= floor(0.8 * count(*) OVER ()) THEN 'train' ELSE 'test' END
    AS split
FROM w"""

_LANDED_TEXT = r"\d{4}-\d{2}-\d{2}T\d{2}:\d{2}\+00:00Z"
_GEN_FILE = r"gen_([A-Z]{2})_(B[0-9]{2})\.csv"
_LOAD_FILE = r"load_([A-Z]{2})\.csv()"

_VALID_SQL_CHECKS = """
    CASE
        WHEN c.country_code IS NULL THEN 'bad_file'
        WHEN NOT regexp_full_match(r.start_time, '@TEXT@') OR NOT regexp_full_match(r.end_time, '@TEXT@') THEN 'bad_time'
        WHEN date_diff('minute', strptime(r.start_time, '%Y-%m-%dT%H:%M+00:00Z'),
                       strptime(r.end_time, '%Y-%m-%dT%H:%M+00:00Z')) NOT IN (15, 30, 60) THEN 'bad_interval'
        @TYPE@
        WHEN @AREA@ THEN 'unknown_area'
        WHEN r.copy_no > 1 THEN 'repeat'
    END"""


def _validation(table: str, pattern: str, type_check: str, area_check: str) -> str:
    checks = (_VALID_SQL_CHECKS.replace("@TEXT@", _LANDED_TEXT).replace("@TYPE@", type_check)
              .replace("@AREA@", area_check))
    return f"""
    SELECT '{table}' AS table_name, r.point_id, {checks} AS reason
    FROM (SELECT *, regexp_extract(source_file, '{pattern}', 1) AS code,
                 regexp_extract(source_file, '{pattern}', 2) AS ftype,
                 row_number() OVER (PARTITION BY point_id) AS copy_no FROM {table}) r
    LEFT JOIN countries c ON c.country_code = r.code AND regexp_full_match(r.source_file, '{pattern}')
    LEFT JOIN control_areas a ON a.area_id = r.area_id AND a.country_code = r.code"""


_GEN_CHECKED = _validation("gen_points", _GEN_FILE, "WHEN r.psr_type IS DISTINCT FROM r.ftype THEN 'type_mismatch'",
                           "a.area_id IS NULL AND r.area_id IS NOT NULL")
_LOAD_CHECKED = _validation("load_points", _LOAD_FILE, "", "a.area_id IS NULL")

# Quarantined landed rows per table, point and first failing reason.
LANDED_POINTS_VALIDATION_SQL = f"""
WITH checked AS ({_GEN_CHECKED} UNION ALL {_LOAD_CHECKED})
SELECT table_name, point_id, reason, count(*) AS n_rows FROM checked WHERE reason IS NOT NULL
GROUP BY table_name, point_id, reason"""
