"""The week ahead: what every warehouse will ship and pick, in one planning table."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linecast.plans import daily, hourly
from linecast.plans import settings as S
from linecast.sources import keyed, sinks


def plan_days(ship: DataFrame, pick: DataFrame) -> DataFrame:
    """One row per warehouse and day of either forecast: lines to ship, lines to pick, and
    the busiest picking hour, the earliest of equals."""
    hours = pick.groupBy("whse", "date", "hour").agg(F.sum("forecast").alias("lines"))
    busiest = F.max(F.struct("lines", (-F.col("hour")).alias("early")))
    days = hours.groupBy("whse", "date").agg(F.sum("lines").alias("pick_lines"), busiest.alias("b")).select(
        "whse", "date", "pick_lines", (-F.col("b.early")).cast("int").alias("peak_hour"), F.col("b.lines").alias("peak_lines"))
    return ship.select("whse", "date", F.col("forecast").alias("ship_lines")).join(days, ["whse", "date"], "full")


def week_ahead_workload(spark: SparkSession, base: str, as_of=S.AS_OF, end=S.HORIZON_END, out_dir: str | None = None) -> DataFrame:
    """Run the daily and the hourly forecast and derive the planning table from the two
    tables that they publish.  All three are updated by key, so a later run replaces
    the days it forecasts and keeps the others."""
    out = lambda job: f"{out_dir}/{job}" if out_dir else sinks.output_dir(spark, sinks.dataset_tag(base), job)
    daily.forecast_daily_shipped(spark, base, as_of, end, out_dir=out("daily"))
    hourly.forecast_hourly_volume(spark, base, as_of, end, out_dir=out("hourly"))
    first, last = (F.lit(dt.date.fromisoformat(str(d))) for d in (as_of, end))
    current = lambda path: keyed.read_keyed(spark, path).filter(F.col("date").between(first, last))
    days = plan_days(current(f"{out('daily')}/daily_forecast"), current(f"{out('hourly')}/hourly_forecast"))
    table = keyed.upsert(spark, f"{out('workload')}/planning", days, ["whse", "date"])
    return table.filter(F.col("date").between(first, last))
