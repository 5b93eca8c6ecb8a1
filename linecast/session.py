"""A SparkSession for local runs and tests.

On a cluster the session comes from the platform; these settings are the
ones the jobs rely on: adaptive execution (skew splits, partition
coalescing), Arrow for the grouped model tasks, UTC dates, and no web UI.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from linecast.sources.sinks import OUTPUT_DIR_CONF


def local_session(app: str = "linecast", cores: str = "*", shuffle_partitions: int = 8,
                  checkpoint_dir: str | None = None) -> SparkSession:
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", "8g")
    )
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    if checkpoint_dir:
        if not (spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)):
            spark.sparkContext.setCheckpointDir(checkpoint_dir)
        if not spark.conf.get(OUTPUT_DIR_CONF, None):  # Spark's own checkpoint path differs from session to session
            spark.conf.set(OUTPUT_DIR_CONF, f"{checkpoint_dir}/linecast")
    return spark
