"""End-to-end model jobs: recovered signal, exact fixed-round fits, and the
laws of early stopping and splits."""

import datetime as dt
import hashlib
import math
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from linecast.functions.columns import FEATURES
from linecast.operators.calendar import build_workday_calendar
from linecast.plans import daily, inputs
from linecast.sources.tables import SCHEMAS
from test_treeboost import brute_force


@pytest.fixture(scope="module")
def planted_tables(spark, tmp_path_factory):
    """Made-up history with a known weekday shape: five warehouses, three
    years, lines = level * weekday factor * (1 + noise within 5%)."""
    base = str(tmp_path_factory.mktemp("planted"))
    cal = build_workday_calendar(spark, "2015-01-01", "2018-12-31")
    cal.write.parquet(os.path.join(base, "workday_calendar.parquet"))
    days = [r.date for r in cal.filter(F.col("date") < dt.date(2018, 1, 1)).select("date").collect()]
    factor = {2: 1.04, 3: 1.16, 4: 1.06, 5: 0.93, 6: 0.82}
    rows = []
    for w, level in zip(range(1, 6), [28000, 33000, 38000, 44000, 50000]):
        for d in days:
            u = int(hashlib.md5(f"{w}:{d}".encode()).hexdigest()[:8], 16) / 0xFFFFFFFF
            lines = round(level * factor[d.isoweekday() % 7 + 1] * (1 + 0.1 * (u - 0.5)))
            rows.append((w, d, lines, dt.datetime.combine(d, dt.time(23))))
    spark.createDataFrame(rows, SCHEMAS["shipped_lines"]).write.parquet(os.path.join(base, "shipped_lines.parquet"))
    spark.createDataFrame([], SCHEMAS["outlier_dates"]).write.parquet(os.path.join(base, "outlier_dates.parquet"))
    return base


def test_planted_weekday_signal_is_recovered(spark, planted_tables):
    acc = daily.holdout_accuracy_daily(spark, planted_tables).toPandas()
    assert len(acc) == 5
    assert (acc["mape"] < 0.04).all(), acc
    assert (acc["mae"] <= acc["rmse"]).all()


def test_forecast_has_each_horizon_day_once(spark, planted_tables, tmp_path):
    out = daily.forecast_daily_shipped(spark, planted_tables, as_of="2018-01-02", end="2018-01-09",
                                       out_dir=str(tmp_path)).toPandas()
    assert len(out) == 5 * 6 and not out.duplicated(["whse", "date"]).any()
    again = daily.forecast_daily_shipped(spark, planted_tables, as_of="2018-01-02", end="2018-01-09",
                                         out_dir=str(tmp_path)).toPandas()
    merged = out.merge(again, on=["whse", "date"])
    assert np.allclose(merged["forecast_x"], merged["forecast_y"])


def test_fixed_rounds_match_the_rule(spark, data_dir):
    base = os.path.join(data_dir, "sf0.001")
    got = daily.boosted_fit_fixed_rounds(spark, base).toPandas().sort_values(["whse", "date"])
    train = inputs.daily_shipped_training_set(spark, base).toPandas().sort_values(["whse", "date"])
    for w, part in train.groupby("whse"):
        want = brute_force(part[FEATURES].to_numpy(float), part["lines"].to_numpy(float), 10, 2, 0.1)
        mine = got[got.whse == w]["fitted"].to_numpy()
        assert np.allclose(mine, want, rtol=1e-9)


def test_early_stopping_laws(spark, data_dir):
    base = os.path.join(data_dir, "sf0.01")
    summary = daily.early_stopping_summary(spark, base).toPandas()
    curve = daily.learning_curve_daily(spark, base).toPandas()
    for s in summary.itertuples():
        c = curve[curve.whse == s.whse].sort_values("round")
        assert list(c["round"]) == list(range(1, int(s.rounds_run) + 1))
        assert s.best_round <= s.rounds_run
        assert s.rounds_run - s.best_round == 100 or s.rounds_run == 100_000
        assert (np.diff(c["best_so_far"]) <= 0).all()
        assert c["best_so_far"].iloc[-1] == pytest.approx(s.holdout_rmse)


def test_holdout_sizes_follow_the_bins(spark, data_dir):
    base = os.path.join(data_dir, "sf0.01")
    split = inputs.stratified_holdout_split(spark, base).toPandas()
    for _, g in split.groupby(["whse", "bin"]):
        assert (~g.is_train).sum() == len(g) - math.ceil(0.75 * len(g))


def test_holdout_files_carry_the_history_ordinal(spark, planted_tables, tmp_path):
    daily.forecast_daily_shipped(spark, planted_tables, as_of="2018-01-02", end="2018-01-09", out_dir=str(tmp_path))
    run = next((tmp_path / "daily_holdout").iterdir())
    rows = spark.read.option("header", True).option("inferSchema", True).csv(str(run)).select("whse", "date", "ordinal")
    known = inputs.history_row_ordinals(spark, planted_tables).select("whse", "date", "ordinal")
    assert rows.count() > 0 and rows.join(known, ["whse", "date", "ordinal"], "left_anti").count() == 0


def test_a_run_knows_only_earlier_loads(spark):
    at = dt.datetime
    loads = [(1, dt.date(2018, 1, 5), 10, at(2018, 1, 6)), (1, dt.date(2018, 1, 5), 12, at(2018, 2, 10)),
             (1, dt.date(2018, 1, 5), 12, at(2018, 2, 10)), (1, dt.date(2018, 2, 1), 20, at(2018, 2, 2)), (1, dt.date(2018, 2, 7), None, at(2018, 3, 1))]
    shipped = spark.createDataFrame(loads, SCHEMAS["shipped_lines"])
    known = daily.history_by_run(shipped, daily._monthly_runs(shipped, "2018-01-01", "2018-04-01")).collect()
    assert sorted((r.run_date.month, r.date.isoformat(), r.lines or 0) for r in known) == [
        (2, "2018-01-05", 10), (3, "2018-01-05", 12), (3, "2018-02-01", 20), (4, "2018-01-05", 12), (4, "2018-02-01", 20), (4, "2018-02-07", 0)]


def test_monthly_runs_forecast_as_a_single_run_does(spark, planted_tables, tmp_path):
    runs = daily.forecast_daily_shipped_multi_run(spark, planted_tables, "2017-11-01", "2017-12-01").toPandas()
    one = daily.forecast_daily_shipped(spark, planted_tables, as_of="2017-12-01", end="2017-12-08", out_dir=str(tmp_path)).toPandas()
    both = runs[runs.run_date == dt.date(2017, 12, 1)].merge(one, on=["whse", "date"])
    assert len(both) == len(one) > 0 and np.allclose(both["forecast_x"], both["forecast_y"])
    assert runs.error_rate_abs.median() < 0.06
