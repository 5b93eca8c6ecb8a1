"""Outlier detection and the outlier lists that training leaves out.

Hourly cells and daily warehouse values are compared with Tukey's boxplot
fences of their own series.  Detected cells and days are merged into the
stored outlier lists by keyed upsert, so a rerun changes nothing and listed
entries never disappear.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linecast.operators import cleaning, outliers, series
from linecast.plans import settings as S
from linecast.sources import keyed, sinks
from linecast.sources.tables import read_table

HOURLY_SERIES = ["whse", "equipment", "hour"]
CELL = ["whse", "equipment", "date", "hour"]


def _cells(spark, base, until):
    return series.hourly_cells(read_table(spark, base, "loose_volume"), read_table(spark, base, "workday_calendar"),
                               until=until)


def hourly_box_stats(spark: SparkSession, base: str, until=S.HISTORY_END) -> DataFrame:
    """Median, hinges and fences per (whse, equipment, hour) series."""
    return outliers.box_stats(_cells(spark, base, until), HOURLY_SERIES, "lines").select(
        *HOURLY_SERIES, "n", "median", "lower_hinge", "upper_hinge", "lower_fence", "upper_fence")


def detect_hourly_outliers(spark: SparkSession, base: str, until=S.HISTORY_END) -> DataFrame:
    """Cells strictly outside their series' fences."""
    return outliers.box_outliers(_cells(spark, base, until), HOURLY_SERIES, "lines").select(
        *CELL, "lines", "lower_fence", "upper_fence")


def approx_hourly_quartiles(spark: SparkSession, base: str, until=S.HISTORY_END) -> DataFrame:
    """Sketch-based quartiles per series: a fast screen that never sorts a
    series whole."""
    q = outliers.approx_quartiles(_cells(spark, base, until), HOURLY_SERIES, "lines")
    return q.select(*HOURLY_SERIES, "n", "q1", "median", "q3")


def _daily_values(spark, base, until):
    cur = cleaning.current_shipped_lines(read_table(spark, base, "shipped_lines"))
    days = cur.filter(F.col("lines").isNotNull() & (F.col("ship_date") <= F.lit(dt.date.fromisoformat(str(until))))).select(
        "whse", F.col("ship_date").alias("date"), "lines")
    return series.with_calendar(days, read_table(spark, base, "workday_calendar"), regular_only=False)


def detect_daily_outliers(spark: SparkSession, base: str, until=S.HISTORY_END) -> DataFrame:
    """Warehouse days whose current lines lie outside that warehouse's fences."""
    return outliers.box_outliers(_daily_values(spark, base, until), ["whse"], "lines").select(
        "whse", "date", "lines", "lower_fence", "upper_fence")


def merge_listed(listed: DataFrame, detected: DataFrame, keys: list[str]) -> DataFrame:
    """Union of listed and detected keys, each once, tagged with its source;
    listed entries win."""
    lst = listed.select(*keys).distinct().withColumn("source", F.lit("listed"))
    new = detected.select(*keys).distinct().join(lst.select(*keys), keys, "left_anti").withColumn("source", F.lit("detected"))
    return lst.unionByName(new)


def refresh_outlier_hours(spark: SparkSession, base: str, until=S.HISTORY_END, target: str | None = None) -> DataFrame:
    """Merge detected hourly outlier cells into the outlier cell list and
    upsert it into ``target`` keyed by the cell."""
    listed = read_table(spark, base, "loose_outliers").select(
        "whse", "equipment", F.col("out_date").alias("date"), F.col("out_hour").alias("hour"))
    merged = merge_listed(listed, detect_hourly_outliers(spark, base, until), CELL)
    target = target or sinks.output_dir(spark, sinks.dataset_tag(base), "outliers", "outlier_hours")
    keyed.upsert(spark, target, merged, CELL)
    return merged


def refresh_outlier_dates(spark: SparkSession, base: str, until=S.HISTORY_END, target: str | None = None) -> DataFrame:
    """Merge detected abnormal warehouse days into the outlier date list and
    upsert it into ``target`` keyed by (whse, date)."""
    listed = read_table(spark, base, "outlier_dates").select("whse", F.col("outlier_date").alias("date"))
    merged = merge_listed(listed, detect_daily_outliers(spark, base, until), ["whse", "date"])
    target = target or sinks.output_dir(spark, sinks.dataset_tag(base), "outliers", "outlier_dates")
    keyed.upsert(spark, target, merged, ["whse", "date"])
    return merged


def approx_item_demand_days(spark: SparkSession, base: str, rsd: float = 0.01) -> DataFrame:
    """Exact demand lines and an approximate count of demand days per item,
    from a mergeable distinct-count sketch, to pick items worth modelling."""
    demand = read_table(spark, base, "case_demand").filter(F.col("item").isNotNull())
    # One row per demand line first: next to a distinct count, each line would carry a sketch of its own.
    lines = demand.groupBy("item", "demand_id", "avail_date").agg(F.count(F.lit(1)).alias("loads"))
    days = lines.groupBy("item", "avail_date").agg(F.count(F.lit(1)).alias("lines"))
    # All days of an item meet before they are sketched, so a task holds the sketches of its own items only.
    return days.repartition("item").groupBy("item").agg(
        F.sum("lines").alias("exact_lines"),
        F.approx_count_distinct("avail_date", rsd).alias("approx_days"),
    )
