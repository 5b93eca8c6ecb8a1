"""Holdout archives and planning tables: what is written comes back, broken lines are set apart."""

import math
import os
from pathlib import Path

import pytest

from linecast.plans import daily, scoreboard, workload
from linecast.sources import csv_files, sinks


def test_csv_files_come_back_as_written(spark, tmp_path):
    names = ['plain', ' padded ', 'a,b', 'say "x"', 'back\\slash', 'end\\', "", None, "line\nbreak", "x" * 5000, '"', "ü 你"]
    rows = spark.createDataFrame([(1 + i % 2, i, n, i / 7) for i, n in enumerate(names)], "whse int, i int, series string, v double")
    path = sinks.write_csv(rows, str(tmp_path / "files"), ["whse"], ["i"], null=r"\N")
    schema = "i int, series string, v double, ordinal int, whse int"
    good, broken = csv_files.read_csv(spark, path, schema, str(tmp_path / "staging"), null=r"\N")
    assert sorted((r.i, r.series, r.v, r.whse) for r in good.collect()) == [(i, n, i / 7, 1 + i % 2) for i, n in enumerate(names)]
    assert broken.count() == 0
    # made-up damage: a line cut off, one with a word for a number, one with a field too many
    (Path(path) / "whse=1" / "damaged.csv").write_text("i,series,v,ordinal\n50,ok,1.0,1\n51,cut\n52,word,many,2\n53,long,1.0,3,4\n")
    good, broken = csv_files.read_csv(spark, path, schema, str(tmp_path / "staging"), null=r"\N")
    assert good.count() == len(names) + 1 and good.filter("i = 50").first().whse == 1
    assert sorted(r.line[:2] for r in broken.collect()) == ["51", "52", "53"]
    assert all(r.file.endswith("damaged.csv") for r in broken.collect())


def test_scoreboard_rates_every_holdout(spark, data_dir, tmp_path):
    base = os.path.join(data_dir, "sf0.001")
    board = scoreboard.holdout_scoreboard(spark, base, str(tmp_path)).toPandas()
    assert not board.duplicated(["job", "whse", "series", "seed"]).any() and set(board.job) == {"backtest", "daily", "tier"}
    assert (board.mae <= board.rmse * (1 + 1e-12)).all() and set(board[board.job == "tier"].seed) == set(range(1, 13))
    known = daily.holdout_accuracy_daily(spark, base).toPandas().set_index("whse")
    for r in board[board.job == "daily"].itertuples():
        k = known.loc[r.whse]
        assert r.days == k.rows and all(math.isclose(getattr(r, c), k[c], rel_tol=1e-9) for c in ("rmse", "mae", "mape", "bias"))
    files = list(tmp_path.glob("archive/*/run_date=*/job=tier/whse=*/*.csv"))
    header = files[0].read_text().split("\n")[0].split(",")
    assert header[:4] == ["series", "seed", "date", "ordinal"] and "month_week" in header


def test_planning_rows_follow_both_forecasts(spark):
    ship = spark.createDataFrame([(1, "d1", 5.0), (2, "d1", 6.0)], "whse int, date string, forecast double")
    pick = spark.createDataFrame([(1, "d1", "A", 7, 2.0), (1, "d1", "B", 7, 1.0), (1, "d1", "A", 6, 3.0), (1, "d1", "A", 8, 0.5), (3, "d1", "A", 9, -1.0)],
                                 "whse int, date string, equipment string, hour int, forecast double")
    found = sorted(tuple(r) for r in workload.plan_days(ship, pick).collect())
    assert found == [(1, "d1", 5.0, 6.5, 6, 3.0), (2, "d1", 6.0, None, None, None), (3, "d1", None, -1.0, 9, -1.0)]


@pytest.fixture(scope="module")
def week(spark, data_dir, tmp_path_factory):
    out = str(tmp_path_factory.mktemp("week"))
    base = os.path.join(data_dir, "sf0.001")
    return base, out, workload.week_ahead_workload(spark, base, out_dir=out).toPandas()
