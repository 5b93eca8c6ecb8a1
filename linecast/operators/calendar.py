"""The working-day calendar and its ten model features.

Models read calendar features only (no lags), so every series is joined to
this dimension on its date.  The dimension holds one row per working day; it
is bounded by its date span (about 260 rows a year), so Spark broadcasts it
by its own size threshold.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linecast.functions.columns import FEATURES, is_regular_day

CALENDAR_COLUMNS = ["date", *FEATURES]


def calendar_features(calendar: DataFrame) -> DataFrame:
    """The ten features of every stored working day, in model order.  Year is
    taken from the date; other values pass through as stored."""
    return calendar.select(
        "date", "workday", "month_week", "weekday", "month_day", "month",
        F.year("date").alias("year"), "before_holiday", "after_holiday",
        "before_christmas", "after_christmas",
    )


def regular_workdays(calendar: DataFrame) -> DataFrame:
    """Working days not next to a holiday; a NULL flag leaves the day out."""
    return calendar.select(*CALENDAR_COLUMNS).filter(is_regular_day())


#: Holiday rules: month, then either a day of the month, or the n-th such weekday (Sunday = 1; -1: the last), and days after it.
HOLIDAY_RULES = [
    (1, 1, None, None, 0),
    (5, None, 2, -1, 0),
    (7, 4, None, None, 0),
    (9, None, 2, 1, 0),
    (11, None, 5, 4, 0),
    (11, None, 5, 4, 1),
    (12, 25, None, None, 0),
]
RULE_COLUMNS = "month int, month_day int, weekday int, nth int, plus_days int"


def holidays_by_rule(rules: DataFrame, first_year: int, last_year: int) -> DataFrame:
    """The dates that a table of rules (see ``RULE_COLUMNS``) gives in each year."""
    years = rules.select("*", F.explode(F.sequence(F.lit(first_year), F.lit(last_year))).alias("year"))
    first = F.make_date("year", "month", F.lit(1))
    last = F.last_day(first)
    from_start = F.date_add(first, (F.pmod(F.col("weekday") - F.dayofweek(first), F.lit(7)) + 7 * (F.col("nth") - 1)).cast("int"))
    from_end = F.date_sub(last, (F.pmod(F.dayofweek(last) - F.col("weekday"), F.lit(7)) - 7 * (F.col("nth") + 1)).cast("int"))
    day = F.when(F.col("month_day").isNotNull(), F.make_date("year", "month", "month_day")).when(F.col("nth") > 0, from_start).otherwise(from_end)
    return years.select(F.date_add(day, F.col("plus_days")).alias("date")).distinct()


def build_workday_calendar(spark: SparkSession, start: str | dt.date, end: str | dt.date, holidays: DataFrame | None = None) -> DataFrame:
    """Generate the working-day calendar of ``start``..``end`` around the dates in ``holidays``
    (default: those of ``HOLIDAY_RULES``).  Repeated dates change nothing.

    * ``workday``: ordinal of the working day within its month;
    * ``month_week``: week of month of that week's Wednesday,
      ``max(1, ceil((month_day + 4 - weekday) / 7))``;
    * ``weekday``: Sunday = 1, so 2..6;
    * ``before_holiday`` / ``after_holiday``: 1 when a holiday other than
      December 25 lies between this day and the next / previous working day;
      ``before_christmas`` / ``after_christmas``: the same for December 25.

    The calendar is a small dimension (one row per day of the span), so its
    windows run without partitioning.
    """
    start = dt.date.fromisoformat(str(start))
    end = dt.date.fromisoformat(str(end))
    pad = dt.timedelta(days=60)  # neighbours of the first and last working day
    if holidays is None:
        holidays = holidays_by_rule(spark.createDataFrame(HOLIDAY_RULES, RULE_COLUMNS), (start - pad).year, (end + pad).year)
    days = spark.range(1).select(
        F.explode(F.sequence(F.lit(start - pad), F.lit(end + pad))).alias("date")
    ).join(holidays.select("date").distinct().withColumn("holiday", F.lit(True)), "date", "left")
    holiday = F.coalesce("holiday", F.lit(False))
    december_25 = (F.month("date") == 12) & (F.dayofmonth("date") == 25)
    other, christmas = holiday & ~december_25, holiday & december_25
    by_date = Window.orderBy("date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    days = days.select(
        "date",
        (F.dayofweek("date").between(2, 6) & ~other & ~christmas).alias("working"),
        F.sum(other.cast("int")).over(by_date).alias("n_other"),
        F.sum(christmas.cast("int")).over(by_date).alias("n_xmas"),
    )
    work = days.filter("working")
    w = Window.orderBy("date")
    work = work.select(
        "date",
        (F.lead("n_other").over(w) - F.col("n_other") > 0).cast("int").alias("before_holiday"),
        (F.col("n_other") - F.lag("n_other").over(w) > 0).cast("int").alias("after_holiday"),
        (F.lead("n_xmas").over(w) - F.col("n_xmas") > 0).cast("int").alias("before_christmas"),
        (F.col("n_xmas") - F.lag("n_xmas").over(w) > 0).cast("int").alias("after_christmas"),
    ).filter(F.col("date").between(F.lit(start), F.lit(end)))
    month = Window.partitionBy(F.year("date"), F.month("date")).orderBy("date")
    md, wd = F.dayofmonth("date"), F.dayofweek("date")
    return work.select(
        "date",
        F.row_number().over(month).cast("int").alias("workday"),
        F.greatest(F.lit(1), F.ceil((md + 4 - wd) / 7)).cast("int").alias("month_week"),
        wd.cast("int").alias("weekday"),
        md.cast("int").alias("month_day"),
        F.month("date").cast("int").alias("month"),
        F.year("date").cast("int").alias("year"),
        "before_holiday", "after_holiday", "before_christmas", "after_christmas",
    )


def audit_calendar(stored: DataFrame, expected: DataFrame) -> DataFrame:
    """Rows where a stored calendar disagrees with the expected one.

    One row per (date, feature) whose values differ (a NULL stored value
    differs), and one row with feature ``date`` for a date on only one side.
    Values are compared as decimal strings.
    """
    stack = "stack(10, " + ", ".join(f"'{c}', cast({c} as string)" for c in FEATURES) + ") as (feature, v)"
    s = stored.select("date", *FEATURES).selectExpr("date", stack).withColumnRenamed("v", "stored")
    e = expected.select("date", *FEATURES).selectExpr("date", stack).withColumnRenamed("v", "expected")
    both_dates = stored.select("date").join(expected.select("date"), "date", "inner")
    values = (
        s.join(e, ["date", "feature"], "inner")
        .join(both_dates, "date", "left_semi")
        .filter(~F.col("stored").eqNullSafe(F.col("expected")))
    )
    only_stored = stored.select("date").join(expected.select("date"), "date", "left_anti").select(
        "date", F.lit("date").alias("feature"), F.date_format("date", "yyyy-MM-dd").alias("stored"),
        F.lit(None).cast("string").alias("expected"),
    )
    only_expected = expected.select("date").join(stored.select("date"), "date", "left_anti").select(
        "date", F.lit("date").alias("feature"), F.lit(None).cast("string").alias("stored"),
        F.date_format("date", "yyyy-MM-dd").alias("expected"),
    )
    return values.select("date", "feature", "stored", "expected").unionByName(only_stored).unionByName(only_expected)
