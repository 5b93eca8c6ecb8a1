"""Saved models: forecasts from the stored trees equal those made while training."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from linecast.functions.columns import FEATURES
from linecast.operators import modeling
from linecast.operators.treeboost import BoostParams
from linecast.plans import daily
from linecast.sources.tables import SCHEMAS, read_table


@pytest.mark.parametrize("objective", ["squared", "logistic"])
def test_saved_trees_forecast_as_in_training(spark, data_dir, tmp_path, objective):
    rows = daily.model_frame(spark, os.path.join(data_dir, "sf0.001"))
    params = BoostParams(objective, eta=0.2, max_depth=4, max_rounds=300, patience=10)
    if objective == "logistic":
        rows = rows.withColumn("label", (F.col("label") % 2).cast("double"))
    # a missing feature, and a series of its own with a constant label
    rows = rows.withColumn("workday", F.when(F.col("workday") != 3, F.col("workday")))
    rows = rows.unionByName(rows.withColumns({"whse": F.lit(-1), "label": F.lit(1.0)}).filter("role != 1"))
    want = modeling.fit_and_score(rows, ["whse"], ["date"], FEATURES, "label", params)
    modeling.fit_models(rows, ["whse"], ["date"], FEATURES, "label", params).write.parquet(str(tmp_path / "models"))
    models = spark.read.parquet(str(tmp_path / "models"))
    got = modeling.predict(rows.filter("role != 0"), models, ["whse"], FEATURES)
    both = got.select("whse", "date", F.col("forecast").alias("saved")).join(want, ["whse", "date"])
    assert both.count() == got.count() == rows.filter("role != 0").count() > 0
    assert both.filter(F.abs(F.col("saved") - F.col("forecast")) > 1e-12 * F.abs("forecast")).count() == 0
    assert modeling.predict(rows.withColumn("whse", F.lit(-9)), models, ["whse"], FEATURES).count() == 0
    alone = modeling.predict(rows.filter("role = 2").limit(1), models, ["whse"], FEATURES).first()
    assert alone.forecast == got.filter((F.col("whse") == alone.whse) & (F.col("date") == alone.date)).first().forecast
    m = models.filter("whse = -1").first()
    assert (m.holdout_rows, m.holdout_rmse, len(m.root)) == (0, None, 0)


def test_daily_models_are_trained_once_and_ignore_later_loads(spark, data_dir, tmp_path):
    base = str(tmp_path / "tables")
    for name in ("workday_calendar", "outlier_dates", "shipped_lines"):
        read_table(spark, os.path.join(data_dir, "sf0.001"), name).write.parquet(f"{base}/{name}.parquet")
    models = daily.daily_models(spark, base)
    # a made-up later load that restates earlier days
    late = read_table(spark, base, "shipped_lines").limit(50).withColumns({
        "lines": F.lit(10**6).cast("long"), "loaded_at": F.lit(dt.datetime(2018, 7, 1)).cast(SCHEMAS["shipped_lines"]["loaded_at"].dataType)})
    late.write.mode("append").parquet(f"{base}/shipped_lines.parquet")
    assert daily.daily_models(spark, base).inputFiles() == models.inputFiles()  # read, not trained again
    assert daily.daily_models(spark, base, as_of="2018-06-01").inputFiles() != models.inputFiles()


def test_saved_models_stay_good_for_months(spark, data_dir):
    out = daily.forecast_from_saved_models(spark, os.path.join(data_dir, "sf0.01")).toPandas()
    days = read_table(spark, os.path.join(data_dir, "sf0.01"), "workday_calendar").filter("date between '2018-07-01' and '2018-10-08'").count()
    assert len(out) == out.whse.nunique() * days and not out.duplicated(["whse", "date"]).any()
    assert (out.history_days > 0).all() and out.error_rate_abs.median() < 0.06
    assert out[out.actual.isna() | (out.actual == 0)].error_rate_abs.isna().all()
