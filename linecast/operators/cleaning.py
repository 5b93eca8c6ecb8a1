"""Resolve repeated, restated and invalid input rows.

Loads can repeat rows (identical copies sharing an id) and restate values
(a later load of the same key replaces the earlier one).  These operators
turn the raw tables into one current row per key.  All of them are hash
aggregations with map-side combine, so a hot key is reduced before the
shuffle instead of landing whole on one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_by(df: DataFrame, keys: list[str], order_col: str, value_cols: list[str], versions: str | None = None) -> DataFrame:
    """One row per ``keys``: the values of the row with the greatest ``order_col``.

    Rows sharing keys and ``order_col`` must be copies, which makes the pick
    deterministic.  ``versions`` optionally counts the distinct ``order_col``
    values of a key.
    """
    aggs = [*[F.max_by(c, order_col).alias(c) for c in value_cols], F.max(order_col).alias(order_col)]
    if versions:
        aggs.append(F.count_distinct(order_col).cast("int").alias(versions))
    return df.groupBy(*keys).agg(*aggs)


def current_shipped_lines(shipped: DataFrame) -> DataFrame:
    """Latest loaded row per warehouse and shipping day, with how many
    distinct loads the day had.  A NULL in the latest load stays NULL."""
    return latest_by(shipped, ["whse", "ship_date"], "loaded_at", ["lines"], versions="versions").select(
        "whse", "ship_date", "lines", "loaded_at", "versions"
    )


def dedupe_case_demand(demand: DataFrame) -> DataFrame:
    """One row per demand line id; repeated loads of a line are copies."""
    return demand.dropDuplicates(["demand_id"]).select(
        "demand_id", "item", "whse", "avail_date", "cases", "recorded_at"
    )


def dedupe_groups(groups: DataFrame) -> DataFrame:
    """One row per pick group; groups loaded twice are copies."""
    return groups.select("group_id", "whse", "tier", "lines_date", "lines").distinct()


def current_tier_forecasts(forecasts: DataFrame) -> DataFrame:
    """The published forecast per (whse, fc_date, seed, tier) with the greatest
    ``published_at``, as if every batch had been applied in publication order."""
    return latest_by(forecasts, ["whse", "fc_date", "seed", "tier"], "published_at", ["forecast"]).select(
        "whse", "fc_date", "seed", "tier", "forecast", "published_at"
    )


def validate_loose_volume(loose: DataFrame) -> DataFrame:
    """Tag every pick-volume row valid or not, keeping repeated rows.

    A row cannot enter any series when its equipment, hour or lines is
    missing or its hour is not a clock hour; ``reason`` names the first
    failing rule.  Negative corrections, unknown equipment codes and dates
    outside the history stay valid.
    """
    reason = (
        F.when(F.col("equipment").isNull(), "null_equipment")
        .when(F.col("avail_hour").isNull(), "null_hour")
        .when(~F.col("avail_hour").between(0, 23), "bad_hour")
        .when(F.col("lines").isNull(), "null_lines")
    )
    return loose.select(
        "whse", "equipment", "avail_date", "avail_hour", "lines",
        reason.isNull().alias("valid"), reason.alias("reason"),
    )
