"""Publishing: CSV exports, result tables and job output folders.

Nothing is ever overwritten: every export and table is a new run folder, and
readers take complete ones only.  Tables that are updated by key live in
:mod:`linecast.sources.keyed`.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import os
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

OUTPUT_DIR_CONF = "spark.linecast.outputDir"
#: Quotes are doubled within quotes, and spaces belong to their field.
CSV_FORMAT = {"quote": '"', "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


def file_system(spark: SparkSession, path: str):
    """A path and its file system, local or remote."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def read_text(spark: SparkSession, path: str) -> str:
    """The content of one small file."""
    p, fs = file_system(spark, path)
    stream = fs.open(p)
    try:
        return spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    On a cluster it must be set (``spark.checkpoint.dir``).  A local-mode
    session without one, where every task runs on this machine, gets a new
    scratch folder of its own.
    """
    sc = spark.sparkContext
    # The setting itself is the same for every session; Spark's own checkpoint path is not.
    d = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if d:
        return d
    if not sc.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir is not set; jobs need a shared folder for their outputs")
    import tempfile

    sc.setCheckpointDir(tempfile.mkdtemp(prefix="linecast-"))
    return sc.getCheckpointDir()


def output_dir(spark: SparkSession, *parts: str) -> str:
    """Folder for a job's published tables and exports: ``spark.linecast.outputDir``
    when set, else a ``linecast`` folder beside the checkpoints."""
    root = spark.conf.get(OUTPUT_DIR_CONF, None) or os.path.join(checkpoint_dir(spark), "linecast")
    return os.path.join(root, *parts)


def dataset_tag(base_dir: str) -> str:
    """A short, stable folder name for the outputs derived from one input folder."""
    absolute = os.path.abspath(base_dir)
    return os.path.basename(absolute.rstrip("/")) + "-" + hashlib.md5(absolute.encode()).hexdigest()[:8]


def run_id() -> str:
    """A unique name for one run's export folder."""
    return dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S") + "-" + uuid.uuid4().hex[:8]


def write_csv(df: DataFrame, path: str, partition_by: list[str], order_by: list[str], ordinal: str = "ordinal",
              null: str = "") -> str:
    """Write ``df`` as CSV files with a header, one folder per ``partition_by``
    value, numbering rows 1, 2, ... by ``order_by`` within each folder and
    writing them in that order.  Missing values are written as ``null``; a reader
    cannot tell them from texts that say the same.  Each call writes a new run
    folder under ``path`` and returns it."""
    w = Window.partitionBy(*partition_by).orderBy(*order_by)
    if ordinal not in df.columns:
        df = df.withColumn(ordinal, F.row_number().over(w).cast("int"))
    target = os.path.join(path, run_id())
    (
        df.repartition(*partition_by)
        .sortWithinPartitions(*partition_by, ordinal)
        .write.partitionBy(*partition_by)
        .options(header=True, nullValue=null, **CSV_FORMAT)
        .mode("errorifexists")
        .csv(target)
    )
    return target


def write_table(df: DataFrame, path: str) -> str:
    """Write ``df`` as a new Parquet run folder under ``path`` and return it."""
    target = os.path.join(path, run_id())
    df.write.mode("errorifexists").parquet(target)
    return target


def kept(spark: SparkSession, folder: str, source: DataFrame, settings: str, make: Callable[[], DataFrame]) -> DataFrame:
    """The table that ``make`` derives from ``source`` and ``settings``, written on first use.

    It is kept under a fingerprint of the source rows, so a later call or session
    with the same rows and settings reads it, and changed rows give a new one.
    """
    total = source.select(F.xxhash64(*source.columns).cast("decimal(38,0)").alias("h")).agg(F.sum("h").alias("h"), F.count("h").alias("n")).first()
    path = os.path.join(folder, hashlib.md5(f"{total.h}:{total.n}:{source.columns}:{settings}".encode()).hexdigest())
    return written_once(spark, path, make)


def written_once(spark: SparkSession, path: str, make: Callable[[], DataFrame]) -> DataFrame:
    """The complete table under ``path``, written from ``make`` if there is none yet."""
    p, fs = file_system(spark, path)
    runs = sorted(s.getPath().toString() for s in fs.listStatus(p)) if fs.exists(p) else []
    complete = [run for run in runs if fs.exists(file_system(spark, f"{run}/_SUCCESS")[0])]
    return spark.read.parquet(complete[0] if complete else write_table(make(), path))


def publish(df: DataFrame, job: str, base: str) -> DataFrame:
    """Write a job's result as a new table of its output folder and read it back."""
    spark = df.sparkSession
    return spark.read.parquet(write_table(df, output_dir(spark, dataset_tag(base), job)))


def conform(df: DataFrame, schema) -> DataFrame:
    """Line a frame up with a target schema by column name (order, types and
    nullability of the target).  A target column missing from the frame is
    an error rather than a column of NULLs; an incompatible type fails too."""
    missing = [f.name for f in schema.fields if f.name not in df.columns]
    if missing:
        raise ValueError(f"columns missing for the target schema: {missing}")
    return df.to(schema)
