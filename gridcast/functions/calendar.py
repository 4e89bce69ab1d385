"""Calendar encodings of hourly timestamps."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

TWO_PI = 2.0 * math.pi


def _cyc(x: Column, period: Column | float) -> tuple[Column, Column]:
    p = period if isinstance(period, Column) else F.lit(float(period))
    angle = F.lit(TWO_PI) * x / p
    return F.sin(angle), F.cos(angle)


def cyclical_columns(ts: str | Column) -> list[Column]:
    """Sine and cosine of month (period 12), weekday (Monday 0, period 7) and hour (period 24)."""
    t = F.col(ts) if isinstance(ts, str) else ts
    out = []
    for name, x, p in (
        ("month", F.month(t), 12),
        ("weekday", F.weekday(t), 7),
        ("hour", F.hour(t), 24),
    ):
        s, c = _cyc(x, p)
        out += [s.alias(f"{name}_sin"), c.alias(f"{name}_cos")]
    return out


def fourier_terms(week: Column, week_period: Column, day: Column, day_period: Column) -> list[Column]:
    """sin and cos of 2*pi*w/W and 2*pi*d/D, in that order."""
    ws, wc = _cyc(week, week_period)
    ds, dc = _cyc(day, day_period)
    return [ws, wc, ds, dc]
