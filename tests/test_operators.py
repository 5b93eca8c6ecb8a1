"""Worked examples for the operators, on small frames built here."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from linecast.functions.columns import FEATURES
from linecast.operators import calendar, outliers, sampling, series
from linecast.operators.evaluation import with_errors
from linecast.sources import keyed, sinks

D = dt.date


def test_calendar_rule(spark):
    cal = calendar.build_workday_calendar(spark, "2015-01-01", "2015-12-31")
    rows = {r.date: r for r in cal.collect()}
    assert (rows[D(2015, 1, 9)].weekday, rows[D(2015, 1, 9)].month_week) == (6, 1)
    assert (rows[D(2015, 1, 12)].weekday, rows[D(2015, 1, 12)].month_week) == (2, 2)
    assert D(2015, 1, 1) not in rows and D(2015, 12, 25) not in rows and D(2015, 5, 25) not in rows
    assert D(2015, 11, 26) not in rows and D(2015, 11, 27) not in rows
    assert rows[D(2015, 1, 2)].workday == 1 and rows[D(2015, 1, 2)].after_holiday == 1
    assert rows[D(2015, 12, 24)].before_christmas == 1 and rows[D(2015, 12, 24)].before_holiday == 0
    assert rows[D(2015, 12, 28)].after_christmas == 1
    # July 4, 2015 is a Saturday: it lies between Friday July 3 and Monday July 6
    assert rows[D(2015, 7, 2)].before_holiday == 0
    assert rows[D(2015, 7, 3)].before_holiday == 1 and rows[D(2015, 7, 6)].after_holiday == 1


def test_hour_drop_and_fold(spark):
    rows = [(1, "BIN", D(2018, 1, 2), h, v) for h, v in [(5, 1), (6, 2), (16, 4), (17, 8)]]
    df = spark.createDataFrame(rows, "whse int, equipment string, avail_date date, avail_hour int, lines bigint")
    drop = {r.hour: r.lines for r in series.hourly_series(df, "drop").collect()}
    fold = {r.hour: r.lines for r in series.hourly_series(df, "fold").collect()}
    assert drop == {6: 2, 16: 4}
    assert fold == {6: 3, 16: 12}


def test_tier_total_in_one_pass(spark):
    rows = [(1, 1, "X", D(2018, 1, 2), 3), (2, 1, "Y", D(2018, 1, 2), 4), (3, 1, None, D(2018, 1, 2), 5),
            (1, 1, "X", D(2018, 1, 2), 3)]  # group 1 loaded twice
    df = spark.createDataFrame(rows, "group_id bigint, whse int, tier string, lines_date date, lines bigint")
    got = {r.tier: r.lines for r in series.tier_daily_series(df).collect()}
    assert got == {"X": 3, "Y": 4, "ALL": 7}


def test_composite_exclusion(spark):
    facts = spark.createDataFrame([(1, D(2018, 1, 2), 5), (2, D(2018, 1, 2), 6)], "whse int, date date, lines bigint")
    listed = spark.createDataFrame([(1, D(2018, 1, 2)), (1, D(2018, 1, 2))], "whse int, date date")
    assert [r.whse for r in series.exclude(facts, listed, ["whse", "date"]).collect()] == [2]


def test_demand_labels(spark):
    cal = calendar.build_workday_calendar(spark, "2018-01-02", "2018-01-04")
    demand = spark.createDataFrame([(1, 7, D(2018, 1, 3)), (2, 7, D(2018, 1, 3))], "demand_id bigint, item bigint, avail_date date")
    labels = series.item_demand_labels(demand, cal, "2018-01-02", "2018-01-04").orderBy("date")
    assert [r.label for r in labels.collect()] == [0, 1, 0]


@pytest.mark.parametrize("values,fences,flagged", [
    ([1, 2, 3, 4, 100], (-1.0, 7.0), [100]),
    ([1, 2, 3, 4, 5, 9], (-2.5, 9.5), []),
])
def test_tukey_hinges(spark, values, fences, flagged):
    df = spark.createDataFrame([(1, v) for v in values], "k int, lines bigint")
    stats = outliers.box_stats(df, ["k"], "lines").collect()[0]
    assert (stats.lower_fence, stats.upper_fence) == fences
    assert [r.lines for r in outliers.box_outliers(df, ["k"], "lines").collect()] == flagged


def test_hinges_median(spark):
    df = spark.createDataFrame([(1, v) for v in [1, 2, 3, 4, 5, 9]], "k int, lines bigint")
    s = outliers.box_stats(df, ["k"], "lines").collect()[0]
    assert (s.median, s.lower_hinge, s.upper_hinge) == (3.5, 2.0, 5.0)


@pytest.mark.parametrize("n,bins,train", [(20, [5, 5, 5, 5], 16), (10, [3, 2, 2, 3], 10)])
def test_split_sizes(spark, n, bins, train):
    df = spark.createDataFrame([(1, D(2018, 1, 1) + dt.timedelta(days=i), i + 1) for i in range(n)], "whse int, date date, lines bigint")
    split = sampling.stratified_split(df, ["whse"], "lines", ["date"], 22)
    sizes = sorted((r.bin, r["count"]) for r in split.groupBy("bin").count().collect())
    assert [c for _, c in sizes] == bins
    assert split.filter("is_train").count() == train


def test_split_independent_of_partitioning_and_other_series(spark):
    rows = [(w, D(2018, 1, 1) + dt.timedelta(days=i), (i * 37 + w) % 101) for w in (1, 2) for i in range(80)]
    df = spark.createDataFrame(rows, "whse int, date date, lines bigint")
    a = {(r.whse, r.date): r.is_train for r in sampling.stratified_split(df.repartition(7), ["whse"], "lines", ["date"], 5).collect()}
    b = {(r.whse, r.date): r.is_train for r in sampling.stratified_split(df.filter("whse = 1").coalesce(1), ["whse"], "lines", ["date"], 5).collect()}
    assert all(a[k] == v for k, v in b.items())


def test_folds_balanced(spark):
    df = spark.createDataFrame([(1, D(2018, 1, 1) + dt.timedelta(days=i), i % 13) for i in range(97)], "whse int, date date, lines bigint")
    folds = sampling.assign_folds(sampling.stratified_split(df, ["whse"], "lines", ["date"], 3), 5)
    per_bin = folds.filter("is_train").groupBy("bin", "fold").count().groupBy("bin").agg(
        (F.max("count") - F.min("count")).alias("spread")).collect()
    assert all(r.spread <= 1 for r in per_bin)
    assert folds.filter("not is_train and fold is not null").count() == 0


def test_error_columns(spark):
    df = spark.createDataFrame([(100, 90.0), (0, 5.0)], "actual bigint, forecast double")
    r = {x.actual: x for x in with_errors(df, abs_error=True).collect()}
    assert (r[100].delta, r[100].error_rate, r[100].error_rate_abs, r[100].abs_error) == pytest.approx((-10, -0.1, 0.1, 10))
    assert r[0].error_rate is None and r[0].error_rate_abs is None


def test_upsert_last_wins_and_is_idempotent(spark, tmp_path):
    path = str(tmp_path / "t")
    schema = "k int, v string, pos int"
    keyed.upsert(spark, path, spark.createDataFrame([(1, "a", 0), (2, "b", 0)], schema), ["k"])
    batch = spark.createDataFrame([(2, "c", 1), (2, "d", 2), (3, "e", 3)], schema)
    once = sorted((r.k, r.v) for r in keyed.upsert(spark, path, batch, ["k"], order_by=["pos"]).collect())
    twice = sorted((r.k, r.v) for r in keyed.upsert(spark, path, batch, ["k"], order_by=["pos"]).collect())
    assert once == twice == [(1, "a"), (2, "d"), (3, "e")]
    empty = keyed.upsert(spark, path, spark.createDataFrame([], schema), ["k"])
    assert sorted((r.k, r.v) for r in empty.collect()) == once


def test_horizon_rows(spark):
    cal = calendar.build_workday_calendar(spark, "2001-05-01", "2001-06-30")
    hours = spark.createDataFrame([(h,) for h in range(24)], "hour int")
    keys = spark.createDataFrame([(1, "BIN"), (2, "BIN")], "whse int, equipment string")
    hz = series.hourly_horizon(keys, cal, hours, "2001-06-01", "2001-06-08")
    assert hz.groupBy("whse", "equipment").count().collect()[0]["count"] == 66
    assert set(hz.columns) >= {"whse", "equipment", "date", "hour", *FEATURES}
