"""Input-preparation jobs: cleaned tables, series and model feature sets.

Each function takes a SparkSession and the folder holding the tables and
returns a lazy DataFrame; nothing is collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linecast.functions.columns import FEATURES
from linecast.operators import calendar as cal_ops
from linecast.operators import cleaning, sampling, series
from linecast.plans import settings as S
from linecast.sources import sinks
from linecast.sources.tables import read_table, run_query


def _t(spark, base, name):
    return read_table(spark, base, name)


# ------------------------------------------------------------ calendar

def calendar_features(spark: SparkSession, base: str) -> DataFrame:
    """The ten model features of every stored working day, year from the date."""
    return cal_ops.calendar_features(_t(spark, base, "workday_calendar"))


def regular_workdays(spark: SparkSession, base: str) -> DataFrame:
    """Working days with all four holiday flags 0: what daily training joins to."""
    return cal_ops.regular_workdays(_t(spark, base, "workday_calendar"))


def audit_workday_calendar(spark: SparkSession, base: str, start=S.CALENDAR_START, end=S.CALENDAR_END) -> DataFrame:
    """Stored calendar values that differ from the calendar rule."""
    expected = cal_ops.build_workday_calendar(spark, start, end)
    return cal_ops.audit_calendar(_t(spark, base, "workday_calendar"), expected)


def calendar_from_holidays(spark: SparkSession, base: str, start=S.CALENDAR_START, end=S.CALENDAR_END) -> DataFrame:
    """The working-day calendar that follows from a table of holidays: the usual ones, and
    every excluded date."""
    rules = spark.createDataFrame(cal_ops.HOLIDAY_RULES, cal_ops.RULE_COLUMNS)
    # a year more at either end: holidays just outside count for the flags
    usual = cal_ops.holidays_by_rule(rules, int(str(start)[:4]) - 1, int(str(end)[:4]) + 1)
    excluded = _t(spark, base, "excluded_dates").select(F.col("exclude_date").alias("date"))
    return cal_ops.build_workday_calendar(spark, start, end, usual.unionByName(excluded))


# ------------------------------------------------------------ cleaning

def current_shipped_lines(spark: SparkSession, base: str) -> DataFrame:
    """Latest load per warehouse and shipping day, published as a table."""
    return sinks.publish(cleaning.current_shipped_lines(_t(spark, base, "shipped_lines")), "current_shipped_lines", base)


def history_row_ordinals(spark: SparkSession, base: str) -> DataFrame:
    """Each warehouse's current daily history numbered 1..n in date order."""
    cur = cleaning.current_shipped_lines(_t(spark, base, "shipped_lines"))
    w = Window.partitionBy("whse").orderBy("ship_date")
    return cur.select("whse", F.col("ship_date").alias("date"), "lines",
                      F.row_number().over(w).cast("int").alias("ordinal"))


def dedupe_case_demand(spark: SparkSession, base: str) -> DataFrame:
    """One row per demand line id, published as a table."""
    return sinks.publish(cleaning.dedupe_case_demand(_t(spark, base, "case_demand")), "case_demand_once", base)


def validate_loose_volume(spark: SparkSession, base: str) -> DataFrame:
    """Pick-volume rows tagged valid, or quarantined with a reason.  The valid and the
    quarantined rows are published as a table each."""
    checked = sinks.publish(cleaning.validate_loose_volume(_t(spark, base, "loose_volume")), "loose_volume_checked", base)
    sinks.publish(checked.filter("reason is null"), "loose_volume_valid", base)
    sinks.publish(checked.filter("reason is not null"), "loose_volume_quarantine", base)
    return checked


# ------------------------------------------------------------ series

def item_demand_counts(spark: SparkSession, base: str) -> DataFrame:
    return series.item_demand_counts(_t(spark, base, "case_demand"))


def hourly_volume_series(spark: SparkSession, base: str) -> DataFrame:
    return series.hourly_series(_t(spark, base, "loose_volume"), "drop")


def hourly_volume_series_folded(spark: SparkSession, base: str) -> DataFrame:
    return series.hourly_series(_t(spark, base, "loose_volume"), "fold")


VOLUME_SLICE_SQL = """
SELECT whse, equipment, avail_date AS date, avail_hour AS hour, sum(lines) AS lines, count(*) AS rows
FROM loose_volume
WHERE whse IN ({whses}) AND equipment IN ({equipment})
  AND avail_date BETWEEN :start AND :end
GROUP BY whse, equipment, avail_date, avail_hour
"""


def select_volume_slice(spark: SparkSession, base: str, whses=(1, 100), equipment=("FLOWRACK", "PALLET"),
                        start="2018-01-01", end="2018-03-31") -> DataFrame:
    """Lines and rows per day and hour for chosen warehouses and equipment
    types over an inclusive date range, as a parameterised query."""
    import datetime as dt

    # Listed one by one, the values reach the Parquet scan as a filter.
    chosen = {f"w{i}": int(w) for i, w in enumerate(whses)}, {f"e{i}": str(e) for i, e in enumerate(equipment)}
    sql = VOLUME_SLICE_SQL.format(**{k: ", ".join(f":{n}" for n in v) for k, v in zip(("whses", "equipment"), chosen)})
    args = chosen[0] | chosen[1] | {"start": dt.date.fromisoformat(str(start)), "end": dt.date.fromisoformat(str(end))}
    return run_query(spark, base, sql, args)


def tier_daily_series(spark: SparkSession, base: str) -> DataFrame:
    return series.tier_daily_series(_t(spark, base, "lines_grouped"))


def tier_volume_by_pattern(spark: SparkSession, base: str, pattern: str = "P%") -> DataFrame:
    return series.tier_volume_by_pattern(_t(spark, base, "lines_grouped"), pattern)


# ------------------------------------------------------------ training sets

def backtest_training_set(spark: SparkSession, base: str) -> DataFrame:
    """Daily totals per warehouse and equipment on regular days, all history."""
    daily = series.daily_equipment_series(_t(spark, base, "loose_volume"))
    return series.with_calendar(daily, _t(spark, base, "workday_calendar")).select(
        "whse", "equipment", "date", *FEATURES, "lines"
    )


def daily_shipped_training_set(spark: SparkSession, base: str, as_of=S.AS_OF) -> DataFrame:
    cur = cleaning.current_shipped_lines(_t(spark, base, "shipped_lines"))
    return series.daily_training_set(cur, _t(spark, base, "workday_calendar"), _t(spark, base, "outlier_dates"), as_of)


def hourly_training_set(spark: SparkSession, base: str, as_of=S.AS_OF) -> DataFrame:
    return series.hourly_training_set(_t(spark, base, "loose_volume"), _t(spark, base, "workday_calendar"),
                                      _t(spark, base, "loose_outliers"), as_of)


def hourly_training_set_zero_filled(spark: SparkSession, base: str, as_of=S.AS_OF) -> DataFrame:
    training = hourly_training_set(spark, base, as_of)
    return series.zero_filled_hours(_t(spark, base, "loose_volume"), training, _t(spark, base, "workday_calendar"), _t(spark, base, "forecast_hours"),
                                    _t(spark, base, "loose_outliers"), as_of)


def tier_training_set(spark: SparkSession, base: str, start=S.TRAIN_START, end=S.TRAIN_END) -> DataFrame:
    return series.tier_training_set(_t(spark, base, "lines_grouped"), _t(spark, base, "workday_calendar"),
                                    _t(spark, base, "excluded_dates"), start, end)


def item_demand_labels(spark: SparkSession, base: str, start=S.TRAIN_START, end=S.TRAIN_END) -> DataFrame:
    return series.item_demand_labels(_t(spark, base, "case_demand"), _t(spark, base, "workday_calendar"), start, end)


# ------------------------------------------------------------ horizons

def daily_forecast_horizon(spark: SparkSession, base: str, start=S.AS_OF, end=S.HORIZON_END) -> DataFrame:
    keys = daily_shipped_training_set(spark, base, start).select("whse").distinct()
    return series.horizon(keys, _t(spark, base, "workday_calendar"), start, end)


def hourly_forecast_horizon(spark: SparkSession, base: str, start=S.AS_OF, end=S.HORIZON_END) -> DataFrame:
    keys = hourly_training_set(spark, base, start).select("whse", "equipment").distinct()
    return series.hourly_horizon(keys, _t(spark, base, "workday_calendar"), _t(spark, base, "forecast_hours"), start, end)


def tier_forecast_horizon(spark: SparkSession, base: str, start=S.MONTH_START, end=S.MONTH_END) -> DataFrame:
    keys = tier_training_set(spark, base).select("whse", "tier").distinct()
    return series.horizon(keys, _t(spark, base, "workday_calendar"), start, end, regular_only=True,
                          excluded=_t(spark, base, "excluded_dates"))


def item_forecast_horizon(spark: SparkSession, base: str, start=S.MONTH_START, end=S.MONTH_END) -> DataFrame:
    items = _t(spark, base, "case_demand").filter(F.col("item").isNotNull()).select("item").distinct()
    return series.horizon(items, _t(spark, base, "workday_calendar"), start, end)


# ------------------------------------------------------------ splits and runs

def stratified_holdout_split(spark: SparkSession, base: str, seed: int = S.DAILY_SEED) -> DataFrame:
    """Seeded 75/25 split of each warehouse's daily training rows within label bins."""
    train = daily_shipped_training_set(spark, base)
    split = sampling.stratified_split(train, ["whse"], "lines", ["date"], seed)
    return split.select("whse", "date", "lines", "bin", "is_train")


def tier_all_split(spark: SparkSession, base: str, seeds=S.ENSEMBLE_SEEDS) -> DataFrame:
    """ALL-tier training rows per seed with split, rank and folds."""
    rows = tier_training_set(spark, base).filter(F.col("tier") == "ALL").drop("tier")
    rows = sampling.with_seeds(rows, seeds)
    split = sampling.stratified_split(rows, ["whse", "seed"], "lines", ["date"], F.col("seed"))
    return sampling.assign_folds(split, S.CV_FOLDS)


def cv_fold_assignment(spark: SparkSession, base: str) -> DataFrame:
    return tier_all_split(spark, base).select("whse", "seed", "date", "lines", "bin", "is_train", "fold")


def expand_model_runs(spark: SparkSession, base: str) -> DataFrame:
    sites = tier_training_set(spark, base).filter(F.col("tier") == "ALL").select("whse").distinct()
    runs = sampling.expand_runs(sites, sampling.param_grid(spark), S.ENSEMBLE_SEEDS, S.CV_FOLDS)
    return runs.select("whse", "seed", "candidate_id", "fold", "eta", "max_depth", "colsample_bytree")
