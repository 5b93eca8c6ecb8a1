"""What the model and report jobs promise, checked on the smallest tables."""

import csv
import datetime as dt
import os

import numpy as np
import pytest
from pyspark.sql import functions as F
from linecast.operators.treeboost import SCORE, TRAIN, BoostParams, boost
from linecast.plans import archived, inputs, outliers
from linecast.sources.tables import read_table


@pytest.fixture(scope="module")
def base(data_dir):
    return os.path.join(data_dir, "sf0.001")


def _held_out_rmse(X, y, out):
    pred = boost(X, y, np.where(out, SCORE, TRAIN), BoostParams(eta=0.1, max_depth=2, max_rounds=12)).prediction
    return np.sqrt(np.mean((pred[out] - y[out]) ** 2))


def test_sketches_are_close_to_the_exact_values(spark, base):
    exact = outliers.hourly_box_stats(spark, base)
    assert outliers.approx_hourly_quartiles(spark, base).count() == exact.count()
    days = outliers.approx_item_demand_days(spark, base).toPandas().set_index("item").approx_days.sort_index()
    known = inputs.item_demand_counts(spark, base).groupBy("item").agg(F.count_distinct("date").alias("n")).toPandas().set_index("item").n.sort_index()
    assert list(days.index) == list(known.index) and ((days - known).abs() <= 0.15 * known + 1).all()


def test_archived_runs_match_a_plain_reading(spark, base):
    lines = {(r.file_name, r.line_no): r.line for r in read_table(spark, base, "holdout_archive").collect()}
    errors = {}
    for (name, number), line in lines.items():
        fields = [f.strip('" ') for f in line.split(",")]
        if number > 1 and len(fields) == 16 and fields[12] not in ("", "NA"):
            _, whse, date = name[:-4].split("_")
            errors.setdefault((int(whse), dt.date.fromisoformat(date)), []).append(float(fields[12]) - float(fields[11]))
    got = {(r.whse, r.run_date): r for r in archived.compare_archived_runs(spark, base).collect()}
    assert set(got) == set(errors)
    for key, delta in errors.items():
        assert got[key].days == len(delta) and got[key].rmse == pytest.approx(np.sqrt(np.mean(np.square(delta))))
    replayed = archived.replay_archived_runs(spark, base).toPandas()
    assert len(replayed) == len(errors) and replayed.replayed_mape.median() < 0.06
    assert all(got[(r.whse, r.run_date)].rmse == pytest.approx(r.archived_rmse) for r in replayed.itertuples())
