"""Time text and hour arithmetic as native column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Landed time text: minute precision, a '+00:00' offset and a literal 'Z'.
LANDED_TIME_PATTERN = "yyyy-MM-dd'T'HH:mmXXX'Z'"
LANDED_TIME_FORMAT = "yyyy-MM-dd'T'HH:mmxxx'Z'"
# Document period text, e.g. 2022-01-01T00:00Z.
DOCUMENT_TIME_PATTERN = "yyyy-MM-dd'T'HH:mmX"
# Bounds of a requested period, e.g. 202201010000.
REQUEST_TIME_PATTERN = "yyyyMMddHHmm"
# Plain text form used for keys in the prediction files.
PLAIN_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"
# Landed text shape, for validation.
LANDED_TIME_REGEX = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}\+00:00Z$"

MICROS_PER_HOUR = 3_600_000_000


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_landed_time(text: str | Column) -> Column:
    """Landed text such as 2022-01-01T00:15+00:00Z to a timestamp."""
    return F.to_timestamp(col(text), LANDED_TIME_PATTERN)


def try_parse_landed_time(text: str | Column) -> Column:
    """As parse_landed_time, but null for text of another shape."""
    c = col(text)
    return F.when(c.rlike(LANDED_TIME_REGEX), F.try_to_timestamp(c, F.lit(LANDED_TIME_PATTERN)))


def format_landed_time(ts: str | Column) -> Column:
    """Timestamp back to the landed text form."""
    return F.date_format(col(ts), LANDED_TIME_FORMAT)


def format_plain_time(ts: str | Column) -> Column:
    return F.date_format(col(ts), PLAIN_TIME_FORMAT)


def parse_document_time(text: str | Column) -> Column:
    return F.to_timestamp(col(text), DOCUMENT_TIME_PATTERN)


def ceil_hour(ts: str | Column) -> Column:
    """Round up to a whole hour; a time exactly on the hour stays."""
    micros = F.unix_micros(col(ts))
    hours = F.ceil(micros / F.lit(MICROS_PER_HOUR))
    return F.timestamp_micros(hours * F.lit(MICROS_PER_HOUR))


def round_hour_half_even(ts: str | Column) -> Column:
    """Round to the nearest whole hour; half hours go to the even hour."""
    hours = F.bround(F.unix_micros(col(ts)) / F.lit(float(MICROS_PER_HOUR)), 0).cast("long")
    return F.timestamp_micros(hours * F.lit(MICROS_PER_HOUR))


def minutes_between(start: str | Column, end: str | Column) -> Column:
    """Signed, fractional minutes from start to end."""
    return (F.unix_micros(col(end)) - F.unix_micros(col(start))) / F.lit(60_000_000.0)


def hours_between(start: str | Column, end: str | Column) -> Column:
    """Whole hours from start to end (both on the hour)."""
    return ((F.unix_micros(col(end)) - F.unix_micros(col(start))) / F.lit(MICROS_PER_HOUR)).cast(
        "long"
    )


def add_minutes(ts: str | Column, minutes: str | Column) -> Column:
    return F.timestamp_micros(F.unix_micros(col(ts)) + col(minutes).cast("long") * F.lit(60_000_000))


def add_hours(ts: str | Column, hours: str | Column | int) -> Column:
    h = F.lit(hours) if isinstance(hours, int) else col(hours)
    return F.timestamp_micros(F.unix_micros(col(ts)) + h.cast("long") * F.lit(MICROS_PER_HOUR))


def resolution_minutes(resolution: str | Column) -> Column:
    """Minutes of a 'PT<n>M' duration; any other form fails the query."""
    r = col(resolution)
    digits = F.regexp_extract(r, r"^PT([0-9]+)M$", 1)
    return F.when(digits != "", digits.cast("int")).otherwise(
        F.raise_error(F.concat(F.lit("unsupported resolution: "), F.coalesce(r, F.lit("null"))))
    )


def point_end_time(period_start: str | Column, minutes: str | Column, position: str | Column) -> Column:
    """A document point ends at its period start plus minutes * (position - 1).

    So the first point of a period ends at the period start and begins one
    interval earlier.
    """
    return add_minutes(period_start, col(minutes) * (col(position) - F.lit(1)))


def hour_range(lo: Column, hi: Column) -> Column:
    """Array of every whole hour from lo to hi, both included."""
    return F.sequence(lo, hi, F.expr("INTERVAL 1 HOUR"))
