"""Jobs over the archived holdouts of earlier forecast runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linecast.functions.columns import FEATURES
from linecast.operators import modeling
from linecast.operators.evaluation import accuracy, with_errors
from linecast.plans import daily
from linecast.plans import settings as S
from linecast.sources import sinks
from linecast.sources.archive import FIELDS, archived_lines
from linecast.sources.tables import read_table


def read_archived_holdouts(spark: SparkSession, base: str) -> DataFrame:
    """Every archived holdout day with its warehouse, run date and day."""
    days = archived_lines(read_table(spark, base, "holdout_archive")).filter("valid")
    return days.select("whse", "run_date", "date", *FIELDS)


def compare_archived_runs(spark: SparkSession, base: str) -> DataFrame:
    """Accuracy of each archived run per warehouse, and how its percentage error moved
    since the warehouse's run before.  The holdout days and the rejected lines
    are published as tables."""
    lines = sinks.publish(archived_lines(read_table(spark, base, "holdout_archive")), "archived_lines", base)
    sinks.publish(lines.filter("valid").select("whse", "run_date", "date", *FIELDS), "archived_days", base)
    sinks.publish(lines.filter("not valid").select("file_name", "line_no", "line"), "archived_rejects", base)
    delta = F.when(F.col("valid"), F.col("forecast") - F.col("actual"))
    share = F.when(F.col("valid") & (F.col("actual") != 0), F.abs(F.try_divide(delta, F.col("actual"))))
    runs = lines.groupBy("whse", "run_date").agg(
        F.count_if("valid").alias("days"), F.count_if(~F.col("valid")).alias("rejected"), F.sqrt(F.avg(delta * delta)).alias("rmse"),
        F.avg(F.abs(delta)).alias("mae"), F.avg(share).alias("mape"), F.avg(delta).alias("bias")).filter("days > 0")
    before = F.lag("mape").over(Window.partitionBy("whse").orderBy("run_date"))
    return runs.withColumn("mape_change", F.col("mape") - before)


def replay_archived_runs(spark: SparkSession, base: str) -> DataFrame:
    """Would today's model have done better than the archived runs?  Each run is trained
    again on what was known at its date, watched on its own holdout days, and both
    forecasts of these days are compared with the lines of the archive."""
    keys = ["whse", "run_date"]
    days = sinks.publish(read_archived_holdouts(spark, base), "archived_days", base)
    runs = days.groupBy("whse").agg(F.collect_set("run_date").alias("runs"))
    known = daily.history_by_run(read_table(spark, base, "shipped_lines"), runs)
    history = daily.training_by_run(known, read_table(spark, base, "workday_calendar"), read_table(spark, base, "outlier_dates"))
    history = sinks.publish(history.join(days.select(*keys, "date"), [*keys, "date"], "left_anti"), "replay_history", base)
    watched = days.filter("actual is not null")
    row = lambda df, label, role: df.select(*keys, "date", *FEATURES, F.col(label).cast("double").alias("label"), F.lit(role).alias("role"))
    rows = row(history, "lines", modeling.TRAIN_ROLE).unionByName(row(watched, "actual", modeling.HOLDOUT_ROLE))
    replayed = modeling.fit_and_score(rows, keys, ["date"], FEATURES, "label", S.DAILY_PARAMS).filter(F.col("role") == modeling.HOLDOUT_ROLE)

    def errors(scored: DataFrame, name: str) -> DataFrame:
        return accuracy(with_errors(scored), keys).select(*keys, F.col("rmse").alias(f"{name}_rmse"), F.col("mape").alias(f"{name}_mape"))

    trained = history.groupBy(*keys).agg(F.count(F.lit(1)).alias("train_days"))
    known_runs = days.groupBy(*keys).agg(F.count(F.lit(1)).alias("days")).join(trained, keys, "left")
    new = errors(replayed.withColumn("actual", F.col("label")).join(trained, keys, "left_semi"), "replayed")
    return known_runs.join(errors(watched.select(*keys, "actual", "forecast"), "archived"), keys, "left").join(new, keys, "left").select(
        *keys, "days", F.coalesce("train_days", F.lit(0)).cast("bigint").alias("train_days"),
        "archived_rmse", "archived_mape", "replayed_rmse", "replayed_mape")
