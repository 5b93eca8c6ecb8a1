"""Column expressions shared by the jobs.  All are built-in Spark functions,
so they stay inside whole-stage code generation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The ten calendar features, in the order every model reads them.
FEATURES = [
    "workday", "month_week", "weekday", "month_day", "month", "year",
    "before_holiday", "after_holiday", "before_christmas", "after_christmas",
]
HOLIDAY_FLAGS = ["before_holiday", "after_holiday", "before_christmas", "after_christmas"]

# Operating hours of the pick floor: forecasts and hourly series cover 6..16.
FIRST_HOUR, LAST_HOUR = 6, 16


def is_regular_day() -> Column:
    """True when the four holiday flags sum to 0.  A NULL flag makes the sum
    NULL, and a filter drops NULL, so such a day is not regular."""
    total = F.col(HOLIDAY_FLAGS[0])
    for flag in HOLIDAY_FLAGS[1:]:
        total = total + F.col(flag)
    return total == 0


def clamp_hour(col: Column, lo: int = FIRST_HOUR, hi: int = LAST_HOUR) -> Column:
    """Fold early hours into ``lo`` and late hours into ``hi``; NULL stays NULL."""
    return F.when(col < lo, F.lit(lo)).when(col > hi, F.lit(hi)).otherwise(col)


def occurred(count: Column) -> Column:
    """1 when a count is positive, else 0 (NULL included)."""
    return F.when(count > 0, F.lit(1)).otherwise(F.lit(0))


def delta(forecast: Column, actual: Column) -> Column:
    return forecast - actual.cast("double")


def error_rate(forecast: Column, actual: Column) -> Column:
    """Signed relative error; NULL when the actual is 0 or NULL."""
    return F.try_divide(delta(forecast, actual), F.when(actual != 0, actual.cast("double")))


def error_columns(forecast: str = "forecast", actual: str = "actual") -> dict[str, Column]:
    f, a = F.col(forecast), F.col(actual)
    rate = error_rate(f, a)
    return {"delta": delta(f, a), "error_rate": rate, "error_rate_abs": F.abs(rate)}


def run_label(prefix: str, *parts: Column) -> Column:
    """File-style run name such as ``forecast_ALL_100_2018-03-29``."""
    return F.concat_ws("_", F.lit(prefix), *[p.cast("string") for p in parts])
