"""Plan shape: filters reach the scans, small dimensions are broadcast, and
the model stage keeps its own explicit-count shuffle."""

import os

import pytest
from pyspark.sql import types as T

from linecast.operators.treeboost import BoostParams
from linecast.plans import daily, inputs
from linecast.sources import sinks
from linecast.sources.tables import run_query


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_filters_reach_the_scan_and_calendar_is_broadcast(spark, data_dir):
    plan = _plan(inputs.hourly_training_set(spark, os.path.join(data_dir, "sf0.01")))
    assert "PushedFilters: [IsNotNull(avail_date), LessThan(avail_date,2018-10-01)" in plan
    assert "BroadcastHashJoin" in plan
    assert "ReadSchema: struct<whse:int,equipment:string,avail_date:date,avail_hour:int,lines:bigint>" in plan


def test_model_stage_keeps_its_shuffle(spark, data_dir):
    rows = daily.model_frame(spark, os.path.join(data_dir, "sf0.001"))
    from linecast.functions.columns import FEATURES
    from linecast.operators import modeling

    df = modeling.fit_and_score(rows, ["whse"], ["date"], FEATURES, "label", BoostParams(max_rounds=1), partitions=8)
    assert "REPARTITION_BY_NUM" in _plan(df)


def test_parameterised_query(spark, data_dir):
    base = os.path.join(data_dir, "sf0.01")
    df = run_query(spark, base, "SELECT count(*) AS n FROM shipped_lines WHERE whse = :w AND ship_date >= :d",
                   {"w": 100, "d": __import__("datetime").date(2018, 1, 1)})
    assert df.first().n > 0


def test_conform_orders_columns_and_rejects_missing(spark):
    target = T.StructType([T.StructField("a", T.LongType()), T.StructField("b", T.StringType())])
    df = spark.createDataFrame([("x", 1)], "b string, a int")
    assert sinks.conform(df, target).columns == ["a", "b"]
    with pytest.raises(Exception):
        sinks.conform(spark.createDataFrame([(1,)], "a int"), target).collect()
