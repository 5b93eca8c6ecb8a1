"""Tukey boxplot statistics and outliers per series.

The hinges are those of the classic boxplot (Tukey's fourths), which differ
from interpolated percentiles: with n sorted values and
d = floor((n + 3) / 2) / 2 the lower hinge is the mean of the values at
ranks floor(d) and ceil(d), the upper hinge the same counted from the top.
Fences lie ``coef`` hinge spreads beyond the hinges.

A series is bounded by the calendar (one value per working day), so ranking
it inside one window partition is safe; everything runs in one shuffle by
the series key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _at_ranks(value: Column, rank: Column, a: Column, b: Column) -> Column:
    return F.when((rank == a) | (rank == b), value)


def with_box_stats(df: DataFrame, keys: list[str], value: str, coef: float = 1.5) -> DataFrame:
    """Every row with its series' n, median, hinges and fences."""
    rows = df.filter(F.col(value).isNotNull())
    ordered = Window.partitionBy(*keys).orderBy(value)
    whole = Window.partitionBy(*keys)
    rows = rows.withColumn("_r", F.row_number().over(ordered)).withColumn("_n", F.count(F.lit(1)).over(whole))
    r, n = F.col("_r"), F.col("_n")
    d = F.floor((n + 3) / 2) / 2
    lo_a, lo_b = F.floor(d), F.ceil(d)
    hi_a, hi_b = n + 1 - F.ceil(d), n + 1 - F.floor(d)
    med_a, med_b = F.floor((n + 1) / 2), F.ceil((n + 1) / 2)
    v = F.col(value).cast("double")
    rows = rows.select(
        "*",
        F.avg(_at_ranks(v, r, med_a, med_b)).over(whole).alias("median"),
        F.avg(_at_ranks(v, r, lo_a, lo_b)).over(whole).alias("lower_hinge"),
        F.avg(_at_ranks(v, r, hi_a, hi_b)).over(whole).alias("upper_hinge"),
    )
    spread = F.col("upper_hinge") - F.col("lower_hinge")
    return rows.withColumns({
        "n": n.cast("bigint"),
        "lower_fence": F.col("lower_hinge") - coef * spread,
        "upper_fence": F.col("upper_hinge") + coef * spread,
    }).drop("_r", "_n")


def box_stats(df: DataFrame, keys: list[str], value: str, coef: float = 1.5) -> DataFrame:
    """One row per series: n, median, hinges and fences."""
    stats = ["n", "median", "lower_hinge", "upper_hinge", "lower_fence", "upper_fence"]
    return with_box_stats(df, keys, value, coef).groupBy(*keys).agg(*[F.first(c).alias(c) for c in stats])


def box_outliers(df: DataFrame, keys: list[str], value: str, coef: float = 1.5) -> DataFrame:
    """Rows strictly outside their series' fences, with the fences."""
    rows = with_box_stats(df, keys, value, coef)
    return rows.filter((F.col(value) < F.col("lower_fence")) | (F.col(value) > F.col("upper_fence")))


def approx_quartiles(df: DataFrame, keys: list[str], value: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate quartiles from a mergeable quantile sketch per series: each
    is a series value whose rank is within n / accuracy of the exact one.
    The sketch is combined map-side, so no series is sorted whole."""
    q = F.percentile_approx(value, [0.25, 0.5, 0.75], accuracy)
    out = df.filter(F.col(value).isNotNull()).groupBy(*keys).agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return out.select(*keys, "n", F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"), F.col("_q")[2].alias("q3"))
