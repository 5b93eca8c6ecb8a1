"""Typed readers for the warehouse workload tables.

Every table is read with a declared schema, so a file that drifts from it
fails at read time instead of producing silently retyped columns.  Reads are
plain Parquet scans: filters and projections written downstream are pushed
into the scan by Catalyst.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_I, _L, _S, _D, _F = T.IntegerType(), T.LongType(), T.StringType(), T.DateType(), T.DoubleType()
_TS = T.TimestampNTZType()


def _schema(*cols) -> T.StructType:
    return T.StructType([T.StructField(name, typ, True) for name, typ in cols])


SCHEMAS: dict[str, T.StructType] = {
    "workday_calendar": _schema(
        ("date", _D), ("workday", _I), ("month_week", _I), ("weekday", _I), ("month_day", _I),
        ("month", _I), ("year", _I), ("before_holiday", _I), ("after_holiday", _I),
        ("before_christmas", _I), ("after_christmas", _I),
    ),
    "forecast_hours": _schema(("hour", _I)),
    "excluded_dates": _schema(("exclude_date", _D), ("note", _S)),
    "shipped_lines": _schema(("whse", _I), ("ship_date", _D), ("lines", _L), ("loaded_at", _TS)),
    "outlier_dates": _schema(("whse", _I), ("outlier_date", _D)),
    "loose_volume": _schema(
        ("whse", _I), ("equipment", _S), ("avail_date", _D), ("avail_hour", _I), ("lines", _L),
    ),
    "loose_outliers": _schema(("whse", _I), ("equipment", _S), ("out_date", _D), ("out_hour", _I)),
    "lines_grouped": _schema(
        ("group_id", _L), ("whse", _I), ("tier", _S), ("lines_date", _D), ("lines", _L),
    ),
    "case_demand": _schema(
        ("demand_id", _L), ("item", _L), ("whse", _I), ("avail_date", _D), ("cases", _I),
        ("recorded_at", _TS),
    ),
    "tier_forecasts": _schema(
        ("whse", _I), ("fc_date", _D), ("seed", _I), ("tier", _S), ("forecast", _F),
        ("published_at", _TS),
    ),
    "holdout_archive": _schema(("file_name", _S), ("line_no", _I), ("line", _S)),
}


def table_path(base_dir: str, name: str) -> str:
    """Location of table ``name`` under ``base_dir``: a Parquet file or folder."""
    return os.path.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base_dir, name))


def read_stream(spark: SparkSession, base_dir: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read one table as a stream of files with its declared schema.

    Streaming sources need a directory; ``base_dir/name.parquet`` may be a
    single file, in which case its parent folder is watched with a file
    name filter.
    """
    path = table_path(base_dir, name)
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if _is_file(spark, path):
        return reader.option("pathGlobFilter", f"{name}.parquet").parquet(base_dir)
    return reader.parquet(path)


def _is_file(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a single file, on whatever storage the cluster uses."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(p) and fs.getFileStatus(p).isFile())


def register_views(spark: SparkSession, base_dir: str, names=None) -> list[str]:
    """Expose tables as temporary views named like the tables (typed reads)."""
    from pyspark.errors import AnalysisException

    registered = []
    for name in list(names or SCHEMAS):
        try:
            read_table(spark, base_dir, name).createOrReplaceTempView(name)
            registered.append(name)
        except AnalysisException:
            continue  # the folder does not hold this table
    return registered


def run_query(spark: SparkSession, base_dir: str, sql: str, args: dict | None = None) -> DataFrame:
    """Run SQL over the tables with named parameters (``:whse``, ``:start``),
    bound as typed literals rather than pasted into the text."""
    register_views(spark, base_dir)
    return spark.sql(sql, args=args or {})
