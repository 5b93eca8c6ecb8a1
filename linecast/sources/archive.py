"""Reader for archived scored-holdout CSV files, given as a table of their lines.

Neither the warehouse nor the run date nor the day is a column of the files: the
first two are in the file name (``holdout_<warehouse>_<yyyy-mm-dd>.csv``), and the
day is rebuilt from the year, month and day-of-month features.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Fields of a line in file order, with their types.
FIELDS = {
    "ordinal": "int", "workday": "int", "month_week": "int", "weekday": "int", "month_day": "int", "month": "int",
    "year": "int", "before_holiday": "int", "after_holiday": "int", "before_christmas": "int", "after_christmas": "int",
    "actual": "bigint", "forecast": "double", "delta": "double", "error_rate": "double", "error_rate_abs": "double",
}
FILE_NAME = r"_(\d+)_(\d{4}-\d{2}-\d{2})\.csv$"


def archived_lines(lines: DataFrame) -> DataFrame:
    """Data lines of all files, typed, each once.  ``valid`` is false for lines that lack a
    field or a numeric forecast; headers and empty lines are left out."""
    once = lines.groupBy("file_name", "line_no").agg(F.first("line").alias("line"))
    field = F.split("line", ",", -1)

    def typed(i: int, kind: str) -> Column:
        text = F.btrim(F.get("fields", F.lit(i)), F.lit('" '))
        return text.try_cast(kind)

    parsed = once.filter((F.col("line_no") > 1) & (F.btrim("line") != "")).withColumn("fields", field).select(
        "file_name", "line_no", "line",
        F.regexp_extract("file_name", FILE_NAME, 1).cast("int").alias("whse"),
        F.regexp_extract("file_name", FILE_NAME, 2).cast("date").alias("run_date"),
        (F.size("fields") == len(FIELDS)).alias("complete"), *[typed(i, k).alias(n) for i, (n, k) in enumerate(FIELDS.items())])
    number = F.col("forecast").isNotNull() & ~F.isnan("forecast") & (F.abs("forecast") < float("inf"))
    return parsed.withColumns({"date": F.concat_ws("-", "year", "month", "month_day").try_cast("date"),
                               "valid": F.col("complete") & number}).drop("complete")
