"""Approximate demand days per item."""

import datetime as dt

from linecast.plans.outliers import approx_item_demand_days
from linecast.sources.tables import SCHEMAS


def test_sketches_are_not_shuffled(spark, tmp_path):
    """A task that sketches days before the items are dealt out would hold a sketch of every item."""
    day, loaded = dt.date(2018, 3, 1), dt.datetime(2018, 2, 1)
    rows = [(k, item, 1, day + dt.timedelta(days=k % days), 1, loaded) for item, days in ((1, 3), (2, 5)) for k in range(item * 100, item * 100 + 20)]
    spark.createDataFrame(rows + rows[:4], SCHEMAS["case_demand"]).write.parquet(str(tmp_path / "case_demand.parquet"))
    result = approx_item_demand_days(spark, str(tmp_path))
    plan = result._jdf.queryExecution().executedPlan().toString().split("approx_count_distinct(")
    assert len(plan) > 2 and "Exchange" not in "".join(plan[1:-1])
    assert sorted(map(tuple, result.collect())) == [(1, 20, 3), (2, 20, 5)]
