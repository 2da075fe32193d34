"""Day numbers to dates and calendar parts.

A payment's ``step`` counts days from a base date (2011-01-01 by default).
"""

from __future__ import annotations

import datetime as _dt
import math

from pyspark.sql import Column
from pyspark.sql import functions as F

BASE_DATE = "2011-01-01"

# A TIMESTAMP counts microseconds in 64 bits, which hold about 106.7 million days.
# Farther days give NULL, as timestamp and as date, instead of an overflow.
MAX_DAYS = 106_000_000


def step_date(step: Column | str, base: str = BASE_DATE) -> Column:
    """The calendar date ``step`` days after ``base``."""
    step = F.col(step) if isinstance(step, str) else step
    _dt.date.fromisoformat(base)
    return F.when(step.between(-MAX_DAYS, MAX_DAYS), F.date_add(F.lit(base).cast("date"), step))


def step_datetime(step: Column | str, base: str = BASE_DATE, unit: str = "day") -> Column:
    """Midnight of ``base`` plus ``step`` days (or minutes), as TIMESTAMP_NTZ."""
    step = F.col(step) if isinstance(step, str) else step
    start = F.lit(f"{base} 00:00:00").cast("timestamp_ntz")
    in_range = step.between(-MAX_DAYS, MAX_DAYS)
    if unit == "day":
        return F.when(in_range, start + F.make_dt_interval(days=step))
    if unit == "minute":
        return F.when(in_range, start + F.make_dt_interval(mins=step))
    raise ValueError(f"unit must be 'day' or 'minute', not {unit!r}")


def display_time(ts: Column) -> Column:
    """A timestamp as ``yyyy-MM-dd HH:mm:ss`` text."""
    return F.date_format(ts, "yyyy-MM-dd HH:mm:ss")


def cyclical(x: Column, period: float) -> tuple[Column, Column]:
    """sin and cos of ``2*pi*x/period``."""
    angle = F.lit(2 * math.pi) * x / F.lit(float(period))
    return F.sin(angle), F.cos(angle)
