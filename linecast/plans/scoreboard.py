"""One accuracy table over the holdouts of several jobs, by way of an archive of CSV files."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linecast.functions.columns import FEATURES
from linecast.operators import modeling, series
from linecast.operators.evaluation import accuracy, with_errors
from linecast.plans import daily, tiers
from linecast.plans import settings as S
from linecast.sources import csv_files, sinks
from linecast.sources.tables import read_table

#: Columns of an archived holdout, those in the folder names last.
HOLDOUT = ("series string, seed int, date date, ordinal int, " + ", ".join(f"{c} int" for c in FEATURES)
           + ", actual bigint, forecast double, delta double, error_rate double, error_rate_abs double, "
             "run_date date, job string, whse int")
#: A series may have an empty name, so a missing value is not written as nothing.
MISSING = r"\N"
_FOLDERS = ["run_date", "job", "whse"]


def scored_holdouts(spark: SparkSession, base: str, run_date=S.AS_OF) -> DataFrame:
    """The holdout days of the backtest, daily and tier jobs in one form (see ``HOLDOUT``)."""

    def of(job: str, scored: DataFrame, history: DataFrame, name: str | None, seed: Column) -> DataFrame:
        rows = scored.filter(F.col("role") == modeling.HOLDOUT_ROLE)
        rows = series.with_ordinals(rows, history, ["whse", name] if name else ["whse"])
        rows = with_errors(rows.withColumn("actual", F.col("label").cast("bigint")))
        return rows.withColumns({"job": F.lit(job), "series": F.col(name) if name else F.lit("ALL"), "seed": seed,
                                 "run_date": F.lit(dt.date.fromisoformat(str(run_date)))}).select(*names)

    names = [field.split(" ")[0] for field in HOLDOUT.split(", ")]
    volume, groups = read_table(spark, base, "loose_volume"), read_table(spark, base, "lines_grouped")
    shipped = read_table(spark, base, "shipped_lines").select("whse", F.col("ship_date").alias("date")).distinct()
    return (
        of("backtest", daily.backtest_scored(spark, base), series.daily_equipment_series(volume), "equipment", F.lit(S.BACKTEST_SEED))
        .unionByName(of("daily", daily.scored_rows(spark, base), shipped, None, F.lit(S.DAILY_SEED)))
        .unionByName(of("tier", tiers.ensemble_scored(spark, base), series.tier_daily_series(groups), "tier", F.col("seed")))
    )


def board(holdouts: DataFrame) -> DataFrame:
    """Accuracy of every model over its holdout days."""
    return accuracy(with_errors(holdouts), ["job", "whse", "series", "seed"], rows_name="days")


def holdout_scoreboard(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Archive the scored holdouts of three jobs as CSV files, and compare all models by
    what the files say.  Lines that do not fit are published as a table of rejects."""
    out_dir = out_dir or sinks.output_dir(spark, sinks.dataset_tag(base), "scoreboard")
    archive = sinks.write_csv(scored_holdouts(spark, base), f"{out_dir}/archive", _FOLDERS, ["series", "seed", "date"], null=MISSING)
    holdouts, rejects = csv_files.read_csv(spark, archive, HOLDOUT, f"{out_dir}/read", null=MISSING)
    sinks.write_table(rejects, f"{out_dir}/rejects")
    return board(holdouts)
