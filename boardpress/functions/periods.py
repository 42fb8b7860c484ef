"""Calendar periods, each identified by its start date. All functions are time zone independent."""

from __future__ import annotations

from datetime import date, timedelta
from typing import Literal

from pyspark.sql import Column
from pyspark.sql import functions as F

Grain = Literal["day", "week", "month", "quarter", "year"]

_GRAIN_INTERVALS = {
    "day": (1, "DAY"),
    "week": (7, "DAY"),
    "month": (1, "MONTH"),
    "quarter": (3, "MONTH"),
    "year": (12, "MONTH"),
}


def _get_grain_interval(grain: Grain) -> tuple[int, str]:
    if grain not in _GRAIN_INTERVALS:
        raise ValueError(
            f"Unknown grain {grain!r}; choose one of {', '.join(_GRAIN_INTERVALS)}"
        )
    return _GRAIN_INTERVALS[grain]


def truncate_to_period(timestamp: Column | str, grain: Grain = "month") -> Column:
    """Truncate a date or timestamp to the start of its period. Weeks start on Monday."""
    day = F.to_date(timestamp)
    return day if _get_grain_interval(grain) == (1, "DAY") else F.trunc(day, grain)


def add_periods(period: Column | str, n_periods: int, grain: Grain = "month") -> Column:
    """Shift a period forward by ``n_periods``, or backward if negative."""
    size, unit = _get_grain_interval(grain)
    return (F.date_add if unit == "DAY" else F.add_months)(period, size * n_periods)


def periods_between(
    start: Column | str, end: Column | str, grain: Grain = "month"
) -> Column:
    """Return an array of all periods from ``start`` to ``end``, inclusive."""
    size, unit = _get_grain_interval(grain)
    return F.sequence(start, end, F.expr(f"INTERVAL {size} {unit}"))


def month_index(timestamp: Column | str) -> Column:
    """Return a month index that is continuous across years, for computing differences in months."""
    return F.year(timestamp) * 12 + F.month(timestamp)


def start_of_day(day: date) -> Column:
    """Return midnight on ``day`` as a timestamp literal suitable for predicate pushdown."""
    return F.lit(day).cast("timestamp_ntz")


def is_on_or_before(timestamp_col: str, end_date: date) -> Column:
    """Return whether a timestamp is on or before ``end_date``, in a form that supports predicate pushdown."""
    return F.col(timestamp_col) < start_of_day(end_date + timedelta(days=1))
