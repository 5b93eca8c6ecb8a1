"""One distributed boosted model pooled over many series (MLlib).

Per-series models scale by the number of series; when the series should share
one model instead, the model itself must be distributed.  MLlib's trees train on
the whole DataFrame across executors.  They are grown to ``max_iter`` rounds, the
holdout error is read after each, and the model keeps the rounds up to the best.

The trees tell at most ``BINS`` values of a feature apart.  A classifier has two
labels, so most rows equal others once the series are binned; equal rows become
one row with their number as weight, and the cost of a round stops growing with
the number of series.
"""

from __future__ import annotations

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linecast.sources import sinks


BINS = 128


def _binned(series: DataFrame, columns: list[str]) -> DataFrame:
    """Replace the values of each column by the lower ends of at most ``BINS`` quantile bins; up to that many values stay."""
    ends = series.approxQuantile(columns, [k / BINS for k in range(BINS)], 1 / (8 * BINS))
    lower = lambda c, values: F.array_max(F.filter(F.lit(sorted(set(values))), lambda end: end <= F.greatest(c, F.lit(values[0]))))
    return series.withColumns({c: lower(c, values) for c, values in zip(columns, ends) if values})


def pooled_forecast(split: DataFrame, horizon: DataFrame, key: str, features: list[str], label: str, kind: str,
                    step: float, depth: int, max_iter: int, seed: int = 22) -> DataFrame:
    """Fit one model on ``split`` (rows with ``is_train``) and score ``horizon``.

    ``kind`` is ``regression`` (squared loss) or ``classification`` (logistic
    loss; the forecast is the probability of label 1).  Next to the series
    ``key`` the model sees the series' mean training label, which tells series
    apart however many there are.
    """
    # Every round starts many small tasks over these tables, so they are read back without the plan behind them.
    spark = split.sparkSession
    saved = lambda df: spark.read.parquet(sinks.write_table(df, sinks.output_dir(spark, "pooled")))
    level = split.filter("is_train").groupBy(key).agg(F.avg(label).alias("_level")).withColumn("_key", F.col(key).cast("double"))
    if kind == "classification":
        level = saved(_binned(saved(level), ["_key", "_level"]))
    inputs = ["_key", "_level", *features]
    assembler = VectorAssembler(inputCols=inputs, outputCol="_features")
    # MLlib trees take no missing values; a missing feature becomes -1, below every value.
    filled = lambda rows: rows.join(level, key, "left").withColumn("_key", F.coalesce("_key", F.col(key).cast("double"))).fillna(-1, subset=inputs)
    rows = filled(split.withColumn("_label", F.col(label).cast("double"))).select(*inputs, "_label", "is_train")
    if kind == "classification":
        rows = saved(rows.groupBy(*rows.columns).agg(F.count(F.lit(1)).cast("double").alias("_weight")))
    else:
        rows = rows.withColumn("_weight", F.lit(1.0))
    rows = assembler.transform(rows).select("_features", "_label", "_weight", "is_train").cache()
    train, holdout = rows.filter("is_train"), rows.filter("not is_train")
    common = dict(featuresCol="_features", labelCol="_label", weightCol="_weight", stepSize=step, maxDepth=depth, seed=seed, maxBins=BINS, maxIter=max_iter)
    if kind == "classification":
        model = GBTClassifier(**common).fit(train)
        errors = lambda: model.evaluateEachIteration(holdout)
    else:
        model = GBTRegressor(**common).fit(train)
        errors = lambda: model.evaluateEachIteration(holdout, "squared")
    curve = errors() if not holdout.isEmpty() else []
    best = curve.index(min(curve)) + 1 if curve else max_iter
    rows.unpersist()
    # Later rounds build on earlier ones, so the first trees are the model that stops at the best round.
    scored, value = assembler.transform(filled(horizon)), F.lit(0.0)
    for k, (tree, weight) in enumerate(zip(model.trees[:best], model.treeWeights)):
        scored = tree.setPredictionCol(f"_tree{k}").transform(scored)
        value = value + weight * F.col(f"_tree{k}")
    # MLlib's logistic loss is that of twice the value
    forecast = 1 / (1 + F.exp(-2 * value)) if kind == "classification" else value
    return scored.select(*horizon.columns, forecast.alias("forecast"))
