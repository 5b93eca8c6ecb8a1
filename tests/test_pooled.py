"""The pooled model keeps its rounds up to the best one, and is fitted once."""

import pytest
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import functions as F

from linecast.operators.pooled import pooled_forecast


@pytest.mark.parametrize("kind, estimator", [("regression", GBTRegressor), ("classification", GBTClassifier)])
def test_scores_are_those_of_a_model_that_stops_at_the_best_round(spark, monkeypatch, kind, estimator):
    # made-up labels without any pattern, so that few rounds are best
    rows = spark.range(400).select((F.col("id") % 4).alias("item"), (F.col("id") % 7).alias("day"), (F.crc32(F.col("id").cast("string")) % 2).alias("label"),
                                   (F.crc32(F.concat(F.lit("h"), "id")) % 4 > 0).alias("is_train"))
    ahead = spark.range(28).select((F.col("id") % 4).alias("item"), (F.col("id") % 7).alias("day"))
    fits, fit = [], estimator.fit
    monkeypatch.setattr(estimator, "fit", lambda self, data: fits.append(self) or fit(self, data))
    forecast = lambda rounds: {(r.item, r.day): r.forecast for r in pooled_forecast(rows, ahead, "item", ["day"], "label", kind, 0.3, 3, rounds).collect()}
    whole = forecast(8)
    assert len(fits) == 1
    assert any(whole == pytest.approx(forecast(rounds)) for rounds in range(1, 8))


def test_equal_rows_of_many_series_are_fitted_as_one(spark, monkeypatch):
    """A round must not cost more with every series; all rows still count, by their weight."""
    rows = spark.range(12_000).select((F.col("id") % 2_000).alias("item"), (F.col("id") % 3).alias("day"), (F.col("id") % 5 == 0).cast("int").alias("label"),
                                      (F.col("id") % 11 > 0).alias("is_train"))
    seen, fit = [], GBTClassifier.fit
    monkeypatch.setattr(GBTClassifier, "fit", lambda self, data: seen.append(data.agg(F.count("*").alias("n"), F.sum("_weight").alias("weight")).first()) or fit(self, data))
    ahead = rows.select("item", "day").distinct()
    forecast = pooled_forecast(rows, ahead, "item", ["day"], "label", "classification", 0.3, 3, 5)
    assert forecast.count() == ahead.count() and forecast.filter("forecast between 0 and 1").count() == ahead.count()
    assert seen[0].weight == rows.filter("is_train").count() and seen[0].n < seen[0].weight / 4
