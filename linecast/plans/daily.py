"""Daily warehouse forecast of shipped lines, and the reports on its models.

One model per warehouse: a seeded stratified 75/25 split of the regular,
non-outlier training days, squared-loss boosted trees on the ten calendar
features with early stopping on the holdout, and a forecast of the next
eight calendar days.  Forecasts are published by keyed upsert and the scored
holdout is exported as CSV per warehouse and run date.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linecast.functions.columns import FEATURES
from linecast.operators import cleaning, modeling, sampling, series
from linecast.operators.evaluation import accuracy, with_errors
from linecast.operators.treeboost import BoostParams
from linecast.plans import scoring
from linecast.plans import settings as S
from linecast.plans.inputs import backtest_training_set, history_row_ordinals
from linecast.sources import keyed, sinks
from linecast.sources.tables import read_table

KEYS = ["whse"]


def _training(spark, base, as_of):
    cur = cleaning.current_shipped_lines(read_table(spark, base, "shipped_lines"))
    return series.daily_training_set(cur, read_table(spark, base, "workday_calendar"),
                                     read_table(spark, base, "outlier_dates"), as_of)


def _split_and_horizon(spark, base, as_of, end) -> tuple[DataFrame, DataFrame]:
    training = _training(spark, base, as_of)
    hz = series.horizon(training.select("whse").distinct(), read_table(spark, base, "workday_calendar"), as_of, end)
    return sampling.stratified_split(training, KEYS, "lines", ["date"], S.DAILY_SEED), hz


def model_frame(spark: SparkSession, base: str, as_of=S.AS_OF, end=S.HORIZON_END) -> DataFrame:
    """Split training rows plus horizon rows of every trained warehouse."""
    return modeling.model_rows(*_split_and_horizon(spark, base, as_of, end), KEYS, ["date"], FEATURES, "lines")


def scored_rows(spark: SparkSession, base: str, as_of=S.AS_OF, end=S.HORIZON_END, params: BoostParams = S.DAILY_PARAMS) -> DataFrame:
    """Every holdout and horizon row with its model's prediction."""
    return scoring.score(spark, base, "daily", *_split_and_horizon(spark, base, as_of, end), KEYS, ["date"], FEATURES, params)


def _holdout(scored: DataFrame) -> DataFrame:
    h = scored.filter(F.col("role") == modeling.HOLDOUT_ROLE).select(
        "whse", "date", F.col("label").cast("bigint").alias("actual"), "forecast")
    return with_errors(h)


def _horizon(scored: DataFrame) -> DataFrame:
    return scored.filter(F.col("role") == modeling.SCORE_ROLE).select(
        "whse", "date", "forecast", F.lit(0.0).alias("seed02"), F.lit(0.0).alias("seed03"))


def forecast_daily_shipped(spark: SparkSession, base: str, as_of=S.AS_OF, end=S.HORIZON_END,
                           out_dir: str | None = None) -> DataFrame:
    """Forecast each warehouse's shipped lines for ``as_of``..``end``.

    The scored rows are written once, so the holdout export, the upsert and
    the returned forecast all read the same trained result.  Forecasts are
    upserted into ``out_dir/daily_forecast`` keyed by (whse, date); the
    scored holdout goes to ``out_dir/daily_holdout`` as CSV per warehouse
    and run date, each day with its ordinal in the warehouse's history.
    """
    out_dir = out_dir or sinks.output_dir(spark, sinks.dataset_tag(base), "daily")
    scored = spark.read.parquet(sinks.write_table(scored_rows(spark, base, as_of, end), f"{out_dir}/scored"))
    ordinals = history_row_ordinals(spark, base).select("whse", "date", "ordinal")
    holdout = _holdout(scored).join(ordinals, KEYS + ["date"]).withColumn("run_date", F.lit(dt.date.fromisoformat(str(as_of))))
    sinks.write_csv(holdout, f"{out_dir}/daily_holdout", ["whse", "run_date"], ["date"])
    forecast = _horizon(scored)
    keyed.upsert(spark, f"{out_dir}/daily_forecast", forecast, ["whse", "date"])
    return forecast


def holdout_accuracy_daily(spark: SparkSession, base: str) -> DataFrame:
    """RMSE, MAE, MAPE and bias of each warehouse's scored holdout."""
    return accuracy(_holdout(scored_rows(spark, base)), KEYS).select("whse", "rows", "rmse", "mae", "mape", "bias")


def _curves(spark, base):
    rows = model_frame(spark, base)
    return modeling.fit_curves(rows, KEYS, ["date"], FEATURES, "label", S.DAILY_PARAMS)


def early_stopping_summary(spark: SparkSession, base: str) -> DataFrame:
    """Rounds grown, best holdout round, and the RMSEs at that round."""
    c = _curves(spark, base)
    return c.filter(F.col("round") == F.col("best_round")).select(
        "whse", "rounds_run", "best_round", "train_rmse", "holdout_rmse")


def learning_curve_daily(spark: SparkSession, base: str) -> DataFrame:
    """Training and holdout RMSE after every round, with the best so far."""
    c = _curves(spark, base)
    w = Window.partitionBy("whse").orderBy("round").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return c.select("whse", "round", "train_rmse", "holdout_rmse",
                    F.min("holdout_rmse").over(w).alias("best_so_far"))


def boosted_fit_fixed_rounds(spark: SparkSession, base: str, rounds: int = 10, depth: int = 2, eta: float = 0.1) -> DataFrame:
    """Fitted values after a fixed number of rounds on all training rows (no
    split, no early stopping): fully determined by the tree rule."""
    training = _training(spark, base, S.AS_OF)
    rows = training.select("whse", "date", *FEATURES, F.col("lines").cast("double").alias("label"),
                           F.lit(modeling.TRAIN_ROLE).alias("role"))
    params = BoostParams(objective="squared", eta=eta, max_depth=depth, max_rounds=rounds)
    fitted = modeling.fit_and_score(rows, KEYS, ["date"], FEATURES, "label", params)
    return fitted.select("whse", "date", F.col("label").cast("bigint").alias("lines"), F.col("forecast").alias("fitted"))


def pooled_volume_forecast(spark: SparkSession, base: str, as_of=S.AS_OF, end=S.HORIZON_END,
                           max_iter: int = S.POOLED_DAILY_ROUNDS) -> DataFrame:
    """One distributed MLlib model over all warehouses (warehouse id as a
    feature), for data that should share one model rather than one each."""
    from linecast.operators.pooled import pooled_forecast

    training = _training(spark, base, as_of)
    split = sampling.stratified_split(training, KEYS, "lines", ["date"], S.DAILY_SEED)
    hz = series.horizon(training.select("whse").distinct(), read_table(spark, base, "workday_calendar"), as_of, end)
    out = pooled_forecast(split, hz, "whse", FEATURES, "lines", "regression",
                          step=0.1, depth=5, max_iter=max_iter)
    return out.select("whse", "date", "forecast")


def backtest_scored(spark: SparkSession, base: str, seed=S.BACKTEST_SEED) -> DataFrame:
    """Every holdout day per warehouse and equipment type with its model's prediction."""
    keys = ["whse", "equipment"]
    split = sampling.stratified_split(backtest_training_set(spark, base), keys, "lines", ["date"], seed)
    return scoring.score(spark, base, "backtest", split, None, keys, ["date"], FEATURES, S.BACKTEST_PARAMS)


def backtest_daily_volume(spark: SparkSession, base: str, seed=S.BACKTEST_SEED, out_dir: str | None = None,
                          run_date=S.AS_OF) -> DataFrame:
    """Backtest daily totals per warehouse and equipment type: every holdout
    day of a stratified split, scored by a boosted model.  The scored
    holdout is exported as CSV per warehouse, equipment and run date."""
    keys = ["whse", "equipment"]
    holdout = with_errors(backtest_scored(spark, base, seed).select(
        "whse", "equipment", "date", F.col("label").cast("bigint").alias("actual"), "forecast"))
    out_dir = out_dir or sinks.output_dir(spark, sinks.dataset_tag(base), "backtest")
    path = sinks.write_table(holdout, f"{out_dir}/scored")
    holdout = spark.read.parquet(path)
    history = series.daily_equipment_series(read_table(spark, base, "loose_volume"))
    sinks.write_csv(series.with_ordinals(holdout, history, keys).withColumn("run_date", F.lit(dt.date.fromisoformat(str(run_date)))),
                    f"{out_dir}/backtest_holdout", ["whse", "equipment", "run_date"], ["date"])
    return holdout


def daily_models(spark: SparkSession, base: str, as_of=S.MODEL_AS_OF, params: BoostParams = S.DAILY_PARAMS) -> DataFrame:
    """The saved model of every warehouse, trained on what was loaded before ``as_of``."""
    day = F.lit(dt.date.fromisoformat(str(as_of)))
    known = read_table(spark, base, "shipped_lines").filter((F.col("loaded_at") < day) & (F.col("ship_date") < day))
    training = series.daily_training_set(cleaning.current_shipped_lines(known), read_table(spark, base, "workday_calendar"),
                                         read_table(spark, base, "outlier_dates"), as_of)
    rows = modeling.model_rows(sampling.stratified_split(training, KEYS, "lines", ["date"], S.DAILY_SEED), None, KEYS, ["date"], FEATURES, "lines")
    return scoring.saved_models(spark, base, "daily", rows, KEYS, ["date"], FEATURES, params)


def forecast_with_models(models: DataFrame, calendar: DataFrame, start, end) -> DataFrame:
    """Forecast every working day of a period for every warehouse in a table of saved
    models.  Needs no history and no training."""
    days = series.horizon(models.select(*KEYS), calendar, start, end)
    return modeling.predict(days, models, KEYS, FEATURES).select(*KEYS, "date", "forecast")


def forecast_from_saved_models(spark: SparkSession, base: str, as_of=S.MODEL_AS_OF, end=S.HORIZON_END) -> DataFrame:
    """How long a saved model stays good: forecasts from ``as_of`` to ``end`` by models
    trained once before, next to the lines that were shipped."""
    models = daily_models(spark, base, as_of)
    forecast = forecast_with_models(models, read_table(spark, base, "workday_calendar"), as_of, end)
    history = models.select(*KEYS, (F.col("train_rows") + F.col("holdout_rows")).alias("history_days"))
    actual = cleaning.current_shipped_lines(read_table(spark, base, "shipped_lines")).select(
        "whse", F.col("ship_date").alias("date"), F.col("lines").alias("actual"))
    return with_errors(forecast.join(history, KEYS).join(actual, ["whse", "date"], "left")).select(
        "whse", "date", "history_days", "forecast", "actual", "error_rate_abs")


def history_by_run(shipped: DataFrame, runs: DataFrame) -> DataFrame:
    """The values each run knew: per ``run_date``, warehouse and earlier shipping day the
    lines of the latest load before that run.  ``runs`` holds an array of run dates
    per warehouse.

    A load counts from the day after it to the next load of the same day, so each
    load is copied only to the runs that saw it."""
    loads = shipped.select("whse", "ship_date", "loaded_at", "lines").distinct()
    following = F.lead("loaded_at").over(Window.partitionBy("whse", "ship_date").orderBy("loaded_at"))
    seen = F.filter("runs", lambda run: (run > F.col("ship_date")) & (
        run.cast("timestamp") > F.col("loaded_at")) & (F.col("next_load").isNull() | (run.cast("timestamp") <= F.col("next_load"))))
    return loads.withColumn("next_load", following).join(runs, "whse").select(
        F.explode(seen).alias("run_date"), "whse", F.col("ship_date").alias("date"), "lines")


def _monthly_runs(shipped: DataFrame, first_run, last_run) -> DataFrame:
    first, last = (F.lit(dt.date.fromisoformat(str(d))) for d in (first_run, last_run))
    return shipped.select("whse").distinct().withColumn("runs", F.sequence(first, last, F.expr("interval 1 month")))


def training_by_run(known: DataFrame, calendar: DataFrame, outliers: DataFrame) -> DataFrame:
    """The training days of every run among the values that it knew."""
    listed = outliers.select("whse", F.col("outlier_date").alias("date"))
    return series.with_calendar(series.exclude(known.filter("lines is not null"), listed, ["whse", "date"]), calendar)


def forecast_daily_shipped_multi_run(spark: SparkSession, base: str, first_run=S.FIRST_RUN, last_run=S.LAST_RUN,
                                     params: BoostParams = S.DAILY_PARAMS) -> DataFrame:
    """Backtest the daily forecast with one run a month, all in one job: each run
    learns from what was loaded before it and forecasts its week ahead.

    The accuracy of every warehouse and run is published as a table beside the
    scored forecasts, to show drift."""
    keys = ["run_date", "whse"]
    shipped, calendar = read_table(spark, base, "shipped_lines"), read_table(spark, base, "workday_calendar")
    known = history_by_run(shipped, _monthly_runs(shipped, first_run, last_run))
    training = sinks.publish(training_by_run(known, calendar, read_table(spark, base, "outlier_dates")), "daily/run_history", base)
    history = training.groupBy(*keys).agg(F.count(F.lit(1)).alias("history_days"))
    split = sampling.stratified_split(training, keys, "lines", ["date"], S.DAILY_SEED, run_keys=("run_date",))
    week = history.select(*keys, F.explode(F.sequence("run_date", F.date_add("run_date", 7))).alias("date"))
    rows = modeling.model_rows(split, series.with_calendar(week, calendar, regular_only=False), keys, ["date"], FEATURES, "lines")
    forecast = modeling.fit_and_score(rows, keys, ["date"], FEATURES, "label", params).filter(F.col("role") == modeling.SCORE_ROLE)
    actual = cleaning.current_shipped_lines(shipped).select("whse", F.col("ship_date").alias("date"), F.col("lines").alias("actual"))
    scored = forecast.select(*keys, "date", "forecast").join(history, keys).join(actual, ["whse", "date"], "left")
    scored = sinks.publish(with_errors(scored).select(
        *keys, "date", "history_days", "forecast", "actual", "delta", "error_rate", "error_rate_abs"), "daily/run_forecasts", base)
    sinks.publish(accuracy(scored, keys), "daily/run_accuracy", base)
    return scored
