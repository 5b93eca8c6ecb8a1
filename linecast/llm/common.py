"""Helpers that the corpus operators share: words, hashing, and stored tables."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linecast.sources.sinks import checkpoint_dir

#: Characters that separate words: space and the control characters tab to carriage return.
SPACE = r"\x20\x09-\x0D"
SPACE_CHARS = " \t\n\x0b\x0c\r"
#: Spark's setting that deletes a query's shuffle files at its end.
FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def words(text: Column) -> Column:
    """The words of a text in order; null and blank texts have none."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), f"[{SPACE}]+"), "")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once per row, however often the
    body (or a lambda within it) refers to it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def stored(df: DataFrame) -> DataFrame:
    """Write ``df`` as a new table in the shared checkpoint folder and read it back.

    Later steps start from that table, so a lost executor never repeats the
    work before it, and a result used twice is computed once.
    """
    spark = df.sparkSession
    path = f"{checkpoint_dir(spark)}/corpus/{uuid.uuid4().hex}"
    _write(df, path)
    return spark.read.schema(df.schema).parquet(path)


def _write(df: DataFrame, path: str) -> None:
    """Write a table and delete the shuffle files behind it, which else pile up over a job of many steps."""
    conf = df.sparkSession.conf
    before = conf.get(FREE_SHUFFLES, None)
    conf.set(FREE_SHUFFLES, "true")
    try:
        df.write.parquet(path)
    finally:
        conf.unset(FREE_SHUFFLES) if before is None else conf.set(FREE_SHUFFLES, before)


class ReplacedTables:
    """Stored tables of which each takes the place of the one before, as in an iteration.

    Only folders that this object wrote are removed, each once its successor is
    complete, so the disk holds two at most.
    """

    def __init__(self, spark: SparkSession) -> None:
        self._spark = spark
        self._folder: str | None = None

    def store(self, df: DataFrame) -> DataFrame:
        """Write and reread ``df``, then remove the table that the last call wrote."""
        before, self._folder = self._folder, f"{checkpoint_dir(self._spark)}/corpus/{uuid.uuid4().hex}"
        _write(df, self._folder)
        if before:
            path = self._spark.sparkContext._jvm.org.apache.hadoop.fs.Path(before)
            path.getFileSystem(self._spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
        return self._spark.read.schema(df.schema).parquet(self._folder)


def add_columns(row: str, names: list[str], new: dict[str, Column]) -> list[Column]:
    """The columns packed in struct ``row``, then ``new``; a new column takes the
    place of an input column of the same name."""
    taken = {n.lower() for n in new}
    return [F.col(row)[n].alias(n) for n in names if n.lower() not in taken] + [c.alias(n) for n, c in new.items()]
