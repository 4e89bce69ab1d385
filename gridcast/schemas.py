"""Declared schemas of every table the jobs read or write."""

from __future__ import annotations

from pyspark.sql import types as T

from gridcast.energy import GREEN10

S, D, I, L, TS = T.StringType(), T.DoubleType(), T.IntegerType(), T.LongType(), T.TimestampType()


def struct(*fields: tuple) -> T.StructType:
    return T.StructType([T.StructField(name, kind, True) for name, kind in fields])


COUNTRIES = struct(("country_code", S), ("country_id", I), ("zone_area", S))
PSR_TYPE_NAMES = struct(("psr_type", S), ("category", S))
CONTROL_AREAS = struct(
    ("area_id", S), ("country_code", S), ("operator_name", S), ("resolution_minutes", I)
)

GEN_POINTS = struct(
    ("point_id", L), ("source_file", S), ("start_time", S), ("end_time", S), ("area_id", S),
    ("unit_name", S), ("psr_type", S), ("quantity", D), ("landed_at", TS),
)
LOAD_POINTS = struct(
    ("point_id", L), ("source_file", S), ("start_time", S), ("end_time", S), ("area_id", S),
    ("unit_name", S), ("load", D), ("landed_at", TS),
)
MARKET_DOCUMENTS = struct(
    ("doc_id", L), ("doc_type", S), ("country_code", S), ("domain_area", S),
    ("period_start", S), ("period_end", S), ("fetched_at", TS), ("http_status", I), ("body", S),
)

# Hourly master rows: one per (country_id, psr_type, time).
MASTER = struct(
    ("country_id", I), ("psr_type", S), ("time", TS), ("area_id", S), ("unit_name", S),
    ("quantity", D),
)

# Modelling table: filled hourly load and the ten green types per country and hour.
CLEAN = struct(("time", TS), ("country_id", I), ("load", D), *[(c, D) for c in GREEN10])

# Landed per-series CSV files, in the column order they are written.
GEN_CSV = struct(
    ("StartTime", S), ("EndTime", S), ("AreaID", S), ("UnitName", S), ("PsrType", S), ("quantity", D)
)
LOAD_CSV = struct(("StartTime", S), ("EndTime", S), ("AreaID", S), ("UnitName", S), ("Load", D))

# Clean table as CSV.
CLEAN_CSV = struct(("Time", S), ("CountryID", I), ("load", D), *[(c, D) for c in GREEN10])

# Fitted series models.
MODELS = struct(
    ("country_id", I), ("series", S), ("intercept", D), ("coef", T.ArrayType(D)),
    ("x_min", T.ArrayType(D)), ("x_range", T.ArrayType(D)), ("week_period", I),
    ("day_period", I), ("n_train", L),
)
