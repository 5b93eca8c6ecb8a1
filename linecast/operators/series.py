"""Turn fact rows into the daily, hourly, tier and item series that models read.

Facts are always aggregated to one row per series cell before they meet the
calendar, so the join and everything after it are bounded by the number of
cells, not by the number of raw rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linecast.functions.columns import FEATURES, FIRST_HOUR, LAST_HOUR, clamp_hour, is_regular_day, occurred
from linecast.operators.calendar import CALENDAR_COLUMNS
from linecast.operators.cleaning import dedupe_groups

MODEL_TIERS = ["FLOW", "BIN", "PALL", "ALL"]


def _d(value) -> dt.date:
    return dt.date.fromisoformat(str(value))


def with_calendar(series: DataFrame, calendar: DataFrame, regular_only: bool = True) -> DataFrame:
    """Attach the ten features by an inner join on date: facts on dates
    outside the calendar vanish.  With ``regular_only`` days next to a
    holiday (or with a NULL flag) are dropped too."""
    cal = calendar.select(*CALENDAR_COLUMNS)
    if regular_only:
        cal = cal.filter(is_regular_day())
    return series.join(cal, "date", "inner")


def exclude(df: DataFrame, listed: DataFrame, keys: list[str]) -> DataFrame:
    """Anti-join: drop rows whose ``keys`` appear in ``listed`` (repeats there
    do not matter)."""
    return df.join(listed.select(*keys), keys, "left_anti")


# ---------------------------------------------------------------- hourly

def hourly_series(loose: DataFrame, out_of_hours: str = "drop") -> DataFrame:
    """Line totals per (whse, equipment, date, hour).

    ``drop`` keeps hours 6..16 only; ``fold`` moves earlier hours into 6 and
    later ones into 16.  Rows without equipment or hour enter no cell; a cell
    whose lines are all NULL has NULL lines.
    """
    rows = loose.filter(F.col("equipment").isNotNull() & F.col("avail_hour").isNotNull())
    if out_of_hours == "drop":
        rows = rows.filter(F.col("avail_hour").between(FIRST_HOUR, LAST_HOUR))
        hour = F.col("avail_hour")
    elif out_of_hours == "fold":
        hour = clamp_hour(F.col("avail_hour"))
    else:
        raise ValueError("out_of_hours must be 'drop' or 'fold'")
    return rows.groupBy("whse", "equipment", F.col("avail_date").alias("date"), hour.alias("hour")).agg(
        F.sum("lines").alias("lines")
    )


def volume_slice(loose: DataFrame, whses, equipment, start, end) -> DataFrame:
    """Lines and row counts per day and hour for chosen warehouses and
    equipment types over an inclusive date range (a NULL hour is a group)."""
    rows = loose.filter(
        F.col("whse").isin(list(whses))
        & F.col("equipment").isin(list(equipment))
        & F.col("avail_date").between(F.lit(_d(start)), F.lit(_d(end)))
    )
    return rows.groupBy("whse", "equipment", F.col("avail_date").alias("date"), F.col("avail_hour").alias("hour")).agg(
        F.sum("lines").alias("lines"), F.count(F.lit(1)).alias("rows")
    )


def daily_equipment_series(loose: DataFrame) -> DataFrame:
    """Daily totals per warehouse and equipment over all hours (NULL hours
    included); days whose lines are all NULL are left out."""
    return (
        loose.filter(F.col("equipment").isNotNull())
        .groupBy("whse", "equipment", F.col("avail_date").alias("date"))
        .agg(F.sum("lines").alias("lines"))
        .filter(F.col("lines").isNotNull())
    )


def hourly_cells(loose: DataFrame, calendar: DataFrame, until=None, before=None, regular_only=False) -> DataFrame:
    """Operating-hour cells with non-NULL totals on calendar days, optionally
    cut at ``until`` (inclusive) or ``before`` (exclusive)."""
    rows = loose
    if until is not None:
        rows = rows.filter(F.col("avail_date") <= F.lit(_d(until)))
    if before is not None:
        rows = rows.filter(F.col("avail_date") < F.lit(_d(before)))
    cells = hourly_series(rows).filter(F.col("lines").isNotNull())
    return with_calendar(cells, calendar, regular_only=regular_only)


def hourly_training_set(loose: DataFrame, calendar: DataFrame, outliers: DataFrame, before) -> DataFrame:
    """Hourly model rows: operating-hour totals before ``before`` on regular
    days, minus listed outlier cells, with the calendar features."""
    cells = hourly_series(loose.filter(F.col("avail_date") < F.lit(_d(before)))).filter(F.col("lines").isNotNull())
    listed = outliers.select("whse", "equipment", F.col("out_date").alias("date"), F.col("out_hour").alias("hour"))
    cells = exclude(cells, listed, ["whse", "equipment", "date", "hour"])
    return with_calendar(cells, calendar).select("whse", "equipment", "date", "hour", *FEATURES, "lines")


def zero_filled_hours(loose: DataFrame, training: DataFrame, calendar: DataFrame, hours: DataFrame, outliers: DataFrame, before) -> DataFrame:
    """Every operating hour of every regular day within each series' span of
    training dates, with 0 lines where the series has no cell.  Listed
    outlier cells and cells whose lines were all NULL stay out."""
    span = training.groupBy("whse", "equipment").agg(F.min("date").alias("first"), F.max("date").alias("last"))
    op_hours = hours.filter(F.col("hour").between(FIRST_HOUR, LAST_HOUR)).select("hour")
    grid = (
        span.select("whse", "equipment", F.explode(F.sequence("first", "last")).alias("date"))
        .filter(F.col("date") < F.lit(_d(before)))
        .select("whse", "equipment", "date", F.explode(F.sequence(F.lit(FIRST_HOUR), F.lit(LAST_HOUR))).alias("hour"))
        .join(op_hours, "hour", "left_semi")
    )
    grid = with_calendar(grid, calendar)
    listed = outliers.select("whse", "equipment", F.col("out_date").alias("date"), F.col("out_hour").alias("hour"))
    grid = exclude(grid, listed, ["whse", "equipment", "date", "hour"])
    unknown = hourly_series(loose.filter(F.col("avail_date") < F.lit(_d(before)))).filter(F.col("lines").isNull())
    grid = exclude(grid, unknown.select("whse", "equipment", "date", "hour"), ["whse", "equipment", "date", "hour"])
    return grid.join(training.select("whse", "equipment", "date", "hour", "lines"), ["whse", "equipment", "date", "hour"], "left").select(
        "whse", "equipment", "date", "hour", *FEATURES, F.coalesce("lines", F.lit(0).cast("bigint")).alias("lines")
    )


# ---------------------------------------------------------------- daily

def daily_training_set(current: DataFrame, calendar: DataFrame, outlier_dates: DataFrame, before) -> DataFrame:
    """Daily warehouse model rows: current non-NULL lines on regular calendar
    days before ``before`` that are not listed outlier days."""
    days = current.filter(F.col("lines").isNotNull() & (F.col("ship_date") < F.lit(_d(before)))).select(
        "whse", F.col("ship_date").alias("date"), "lines"
    )
    listed = outlier_dates.select("whse", F.col("outlier_date").alias("date"))
    days = exclude(days, listed, ["whse", "date"])
    return with_calendar(days, calendar).select("whse", "date", *FEATURES, "lines")


def horizon(series_keys: DataFrame, calendar: DataFrame, start, end, regular_only=False, excluded: DataFrame | None = None) -> DataFrame:
    """Future feature rows: each series key times the calendar dates from
    ``start`` to ``end`` inclusive.  Each key explodes its own date range
    and meets the calendar by an equi-join, so keys travel with their rows."""
    s, e = _d(start), _d(end)
    cal = calendar.select(*CALENDAR_COLUMNS).filter(F.col("date").between(F.lit(s), F.lit(e)))
    if regular_only:
        cal = cal.filter(is_regular_day())
    if excluded is not None:
        cal = cal.join(excluded.select(F.col("exclude_date").alias("date")), "date", "left_anti")
    keys = series_keys.columns
    rows = series_keys.select(*keys, F.explode(F.sequence(F.lit(s), F.lit(e))).alias("date"))
    return rows.join(cal, "date", "inner").select(*keys, *CALENDAR_COLUMNS)


def hourly_horizon(series_keys: DataFrame, calendar: DataFrame, hours: DataFrame, start, end) -> DataFrame:
    """Daily horizon times the operating hours listed in ``hours``."""
    days = horizon(series_keys, calendar, start, end)
    op_hours = hours.filter(F.col("hour").between(FIRST_HOUR, LAST_HOUR)).select("hour")
    keys = series_keys.columns
    return (
        days.select("*", F.explode(F.sequence(F.lit(FIRST_HOUR), F.lit(LAST_HOUR))).alias("hour"))
        .join(op_hours, "hour", "left_semi")
        .select(*keys, "date", "hour", *FEATURES)
    )


def with_ordinals(rows: DataFrame, history: DataFrame, keys: list[str]) -> DataFrame:
    """Add ``ordinal``: the position of each row's day in its series' history, from 1."""
    position = F.row_number().over(Window.partitionBy(*keys).orderBy("date")).cast("int")
    return rows.join(history.select(*keys, "date", position.alias("ordinal")), [*keys, "date"])


# ---------------------------------------------------------------- tiers

def tier_daily_series(groups: DataFrame) -> DataFrame:
    """Daily lines per site and tier plus an ``ALL`` total, in one grouping-sets
    aggregate.  Repeated group loads count once; NULL tiers enter no row."""
    g = dedupe_groups(groups).filter(F.col("tier").isNotNull()).select(
        "whse", "tier", F.col("lines_date").alias("date"), "lines"
    )
    agg = g.groupingSets([["whse", "date", "tier"], ["whse", "date"]], "whse", "date", "tier").agg(
        F.sum("lines").alias("lines"), F.grouping("tier").alias("_total")
    )
    return agg.select(
        "whse", F.when(F.col("_total") == 1, F.lit("ALL")).otherwise(F.col("tier")).alias("tier"), "date", "lines"
    )


def tier_volume_by_pattern(groups: DataFrame, pattern: str = "P%") -> DataFrame:
    """Daily lines per site over tiers matching a pattern, case ignored: ``%`` stands for
    any characters, ``_`` for one, and everything else, backslashes too, for itself."""
    g = dedupe_groups(groups.filter(F.col("tier").ilike(pattern.replace("\\", "\\\\"))))
    return g.groupBy("whse", F.col("lines_date").alias("date")).agg(
        F.sum("lines").alias("lines"), F.count_distinct("group_id").alias("groups")
    )


def tier_training_set(groups: DataFrame, calendar: DataFrame, excluded: DataFrame, start, end) -> DataFrame:
    """Tier model rows for FLOW, BIN, PALL and ALL on regular, non-excluded
    days of ``start``..``end``."""
    s, e = _d(start), _d(end)
    daily = tier_daily_series(groups.filter(F.col("lines_date").between(F.lit(s), F.lit(e))))
    daily = daily.filter(F.col("tier").isin(MODEL_TIERS) & F.col("lines").isNotNull())
    daily = exclude(daily, excluded.select(F.col("exclude_date").alias("date")), ["date"])
    return with_calendar(daily, calendar).select("whse", "tier", "date", *FEATURES, "lines")


# ---------------------------------------------------------------- items

def item_demand_counts(demand: DataFrame) -> DataFrame:
    """Distinct demand lines per item and due date (repeated loads once)."""
    return (
        demand.filter(F.col("item").isNotNull())
        .groupBy("item", F.col("avail_date").alias("date"))
        .agg(F.count_distinct("demand_id").alias("lines"))
    )


def item_demand_labels(demand: DataFrame, calendar: DataFrame, start, end) -> DataFrame:
    """0/1 demand label per item for every calendar working day of
    ``start``..``end`` (holiday-adjacent days included)."""
    s, e = _d(start), _d(end)
    items = demand.filter(F.col("item").isNotNull()).select("item").distinct()
    days = horizon(items, calendar, s, e)
    counts = item_demand_counts(demand.filter(F.col("avail_date").between(F.lit(s), F.lit(e))))
    return days.join(counts, ["item", "date"], "left").select(
        "item", "date", *FEATURES, occurred(F.col("lines")).alias("label")
    )
