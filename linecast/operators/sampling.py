"""Seeded holdout splits, cross-validation folds and tuning runs.

The split is stratified on the label: per series, the 0, 25, 50, 75 and 100%
quantiles of the label (linearly interpolated) cut the rows into
right-closed bins, the first also holding the minimum, and exactly
ceil(0.75 n) rows of a bin of n go to training.  Which rows is decided by an
MD5 of the seed and the row's key, so the choice does not depend on
partitioning, row order or other series, and is reproducible in any SQL
engine.  ``randomSplit`` and ``sampleBy`` give neither exact counts nor that
stability.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

TRAIN_SHARE = 0.75


def row_hash(seed: Column, cols: list[str]) -> Column:
    """Hex MD5 of ``seed:col1:col2...`` (dates as yyyy-MM-dd)."""
    return F.md5(F.concat_ws(":", seed.cast("string"), *[F.col(c).cast("string") for c in cols]))


def label_bins(df: DataFrame, keys: list[str], label: str) -> DataFrame:
    """Add ``bin`` (1-based) from the label quartiles of each series."""
    by_series = Window.partitionBy(*keys)
    qs = F.percentile(F.col(label).cast("double"), F.array(*[F.lit(p) for p in (0.0, 0.25, 0.5, 0.75, 1.0)])).over(by_series)
    df = df.withColumn("_breaks", F.array_distinct(F.array_sort(qs)))
    below = F.size(F.filter("_breaks", lambda b: b < F.col(label).cast("double")))
    return df.withColumn("bin", F.greatest(F.lit(1), below).cast("int")).drop("_breaks")


def stratified_split(df: DataFrame, keys: list[str], label: str, row_keys: list[str], seed, share: float = TRAIN_SHARE,
                     run_keys: tuple[str, ...] = ("seed",)) -> DataFrame:
    """Add ``bin``, ``is_train`` and ``_rank`` (position within the bin).

    ``seed`` is a number or a column (one split per seed when rows carry a
    seed column, which is then part of ``keys``).  ``row_keys`` identify a
    row within its series (date, and hour for hourly series).  ``run_keys``
    tell runs over the same series apart; they leave a row's draw as it is.
    """
    seed_col = seed if isinstance(seed, Column) else F.lit(seed)
    df = label_bins(df, keys, label)
    in_bin = Window.partitionBy(*keys, "bin")
    ranked = Window.partitionBy(*keys, "bin").orderBy("_h", *row_keys)
    df = df.withColumn("_h", row_hash(seed_col, [*[k for k in keys if k not in run_keys], *row_keys]))
    df = df.withColumn("_rank", F.row_number().over(ranked)).withColumn("_bin_n", F.count(F.lit(1)).over(in_bin))
    return df.withColumn("is_train", F.col("_rank") <= F.ceil(F.col("_bin_n") * share)).drop("_h", "_bin_n")


def assign_folds(split: DataFrame, k: int = 5) -> DataFrame:
    """Cross-validation folds over the training rows of a split: the rows of
    each bin are dealt to folds 1..k in their split order, so fold sizes in a
    bin differ by at most one.  Holdout rows get no fold."""
    return split.withColumn(
        "fold", F.when(F.col("is_train"), (F.pmod(F.col("_rank") - 1, F.lit(k)) + 1).cast("int"))
    )


# Tuning grid: learning rate times tree depth times column share per tree,
# with gamma 0, min_child_weight 1, subsample 1 and 1,000 rounds.
GRID_ETA = [0.01, 0.05, 0.1]
GRID_MAX_DEPTH = [2, 3, 4]
GRID_COLSAMPLE = [0.5, 1.0]
GRID_ROUNDS = 1000


def param_grid(spark: SparkSession) -> DataFrame:
    """The 18 candidates with a stable ``candidate_id``: ordered by eta, then
    depth, then column share, so lower ids win ties."""
    rows, cid = [], 0
    for eta in GRID_ETA:
        for depth in GRID_MAX_DEPTH:
            for col in GRID_COLSAMPLE:
                cid += 1
                rows.append((cid, float(eta), depth, float(col), GRID_ROUNDS, 0.0, 1.0, 1.0))
    schema = T.StructType([
        T.StructField("candidate_id", T.IntegerType()), T.StructField("eta", T.DoubleType()),
        T.StructField("max_depth", T.IntegerType()), T.StructField("colsample_bytree", T.DoubleType()),
        T.StructField("rounds", T.IntegerType()), T.StructField("gamma", T.DoubleType()),
        T.StructField("min_child_weight", T.DoubleType()), T.StructField("subsample", T.DoubleType()),
    ])
    return spark.createDataFrame(rows, schema)


def with_seeds(df: DataFrame, seeds) -> DataFrame:
    """One copy of each row per ensemble seed."""
    return df.withColumn("seed", F.explode(F.array(*[F.lit(int(s)) for s in seeds])))


def expand_runs(sites: DataFrame, grid: DataFrame, seeds, folds: int = 5) -> DataFrame:
    """Every fit of a tuning job: site times seed times candidate times fold.
    Seeds and folds are exploded per site; candidates come from the small
    grid by an equi-join on their id."""
    n_cand = grid.count()
    runs = with_seeds(sites, seeds).select(
        *sites.columns, "seed",
        F.explode(F.sequence(F.lit(1), F.lit(n_cand))).alias("candidate_id"),
    ).select("*", F.explode(F.sequence(F.lit(1), F.lit(folds))).alias("fold"))
    return runs.join(F.broadcast(grid), "candidate_id", "inner")
