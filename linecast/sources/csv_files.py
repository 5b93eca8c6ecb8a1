"""CSV files that come back as they were written, with broken lines set apart."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from linecast.sources import sinks


def read_csv(spark: SparkSession, path: str, schema: T.StructType | str, staging: str, null: str = "") -> tuple[DataFrame, DataFrame]:
    """Rows of all files under ``path`` that fit ``schema``, and the lines that do not.

    Both carry ``file``.  A line is broken if it has too few or too many fields or
    one that does not parse; it comes back as text in ``line``.  Folder names such as
    ``whse=7`` fill columns of the schema.  The parsed lines are written under
    ``staging`` first, for Spark only checks the fields that a query asks for.
    """
    schema = T.StructType.fromDDL(schema) if isinstance(schema, str) else schema
    found = spark.read.schema(T.StructType([*schema.fields, T.StructField("line", T.StringType())])).options(
        header=True, nullValue=null, mode="PERMISSIVE", columnNameOfCorruptRecord="line", multiLine=True, **sinks.CSV_FORMAT).csv(path)
    parsed = spark.read.parquet(sinks.write_table(found.select("*", F.col("_metadata.file_path").alias("file")), staging))
    return parsed.filter("line is null").drop("line"), parsed.filter("line is not null").select("file", "line")
