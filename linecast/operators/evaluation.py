"""Scoring and accuracy of forecasts against actuals."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linecast.functions.columns import error_columns


def with_errors(df: DataFrame, forecast: str = "forecast", actual: str = "actual", abs_error: bool = False) -> DataFrame:
    """Add delta = forecast - actual, error_rate = delta / actual (NULL when
    the actual is 0) and its absolute value; optionally |delta|."""
    cols = error_columns(forecast, actual)
    if abs_error:
        cols["abs_error"] = F.abs(F.col(forecast) - F.col(actual).cast("double"))
    return df.withColumns(cols)


def accuracy(scored: DataFrame, keys: list[str], rows_name: str = "rows") -> DataFrame:
    """RMSE, MAE, MAPE (over non-zero actuals) and bias per group of scored
    rows that carry ``delta`` and ``error_rate_abs``."""
    d = F.col("delta")
    return scored.filter(d.isNotNull()).groupBy(*keys).agg(
        F.count(F.lit(1)).alias(rows_name),
        F.sqrt(F.avg(d * d)).alias("rmse"),
        F.avg(F.abs(d)).alias("mae"),
        F.avg("error_rate_abs").alias("mape"),
        F.avg(d).alias("bias"),
    )
