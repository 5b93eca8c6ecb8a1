"""The corpus pipeline: from raw documents to sharded training text.

Every stage takes the documents that the stage before it kept.  Its result is
written before the next one starts, and takes the place of the one before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linecast.llm import decontamination, mixing, ngram_join, quality_rules, sharding
from linecast.llm.common import ReplacedTables, read_table

SHARDS = 8


def keep_good_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that fail the quality rules."""
    return quality_rules.passing(docs)


def keep_one_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return ngram_join.one_of_each(docs)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that hold a benchmark item."""
    return decontamination.without_items(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take from each source what the mix wants: documents may go or repeat, always whole."""
    return mixing.mix(docs)


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Give every document its shard and its slot there."""
    return sharding.assign_shards(docs, SHARDS)


STAGES = [
    ("quality rules", keep_good_text),
    ("n-gram Jaccard join", keep_one_copy),
    ("benchmark decontamination", drop_benchmark_text),
    ("mixing", mix_sources),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table in ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    results = ReplacedTables(spark)
    for _, stage in STAGES:
        docs = results.store(stage(spark, docs, sf_dir))
    return docs
