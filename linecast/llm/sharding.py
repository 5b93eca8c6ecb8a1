"""Shard assignment by jump consistent hashing.

A key's shard follows from a pseudo-random sequence seeded by the key: the key
jumps to ever later shards, and its shard is the last jump that lands within
the shard count.  No ring table is kept, and appending one shard moves only
the keys whose next jump lands on it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linecast.llm.common import add_columns, read_table

#: Jumps tried per inner loop; the outer loop runs until every shard count is covered.
JUMPS = 64


def jump_shard(key: Column, shards: int) -> Column:
    """The shard, 0 to ``shards`` - 1, of a 64-bit key."""
    if shards < 1:
        raise ValueError("at least one shard is needed")

    def jump(state: Column, _: Column) -> Column:
        at = state["next"]
        draw = (F.shiftrightunsigned(F.xxhash64(key, at), 11) + 1) / F.lit(float(2**53))
        landed = F.floor(F.least((at + 1) / draw, F.lit(float(shards))))
        return F.when(at < shards, F.struct(at.alias("shard"), landed.alias("next"))).otherwise(state)

    start = F.struct(F.lit(-1).cast("long").alias("shard"), F.lit(0).cast("long").alias("next"))
    inner = F.sequence(F.lit(1), F.lit(JUMPS))
    outer = F.sequence(F.lit(1), F.lit(-(-shards // JUMPS)))
    more = lambda state, _: F.when(state["next"] < shards, F.aggregate(inner, state, jump)).otherwise(state)
    return F.aggregate(outer, start, more, lambda state: state["shard"]).cast("int")


def assign_shards(docs: DataFrame, shards: int, key: str = "doc_id", text: str = "text", blocks: int = 1024) -> DataFrame:
    """Add ``shard``, ``slot`` and ``grown_shard`` to every row.

    ``slot`` numbers the rows of a shard 0, 1, 2 and so on.  Each shard is cut
    into ``blocks`` hash blocks that are numbered separately and then offset, so
    no task holds a whole shard; raise ``blocks`` with the corpus.
    ``grown_shard`` is the shard with one shard more.

    A row without a key is placed by its text.  Rows with equal keys share a
    shard and get slots of their own.  An empty table gives an empty result;
    input columns with the names of the new ones are replaced.
    """
    stable = F.when(F.col(key).isNotNull(), F.xxhash64(key)).otherwise(F.xxhash64(text, F.lit("text")))
    placed = docs.select(F.struct("*").alias("row"), stable.alias("stable")).withColumns({
        "shard": jump_shard(F.col("stable"), shards),
        "block": F.pmod(F.xxhash64("stable", F.lit("block")), F.lit(blocks)),
    })
    before = Window.partitionBy("shard").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    starts = placed.groupBy("shard", "block").count().select(
        "shard", "block", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("start"))
    order = Window.partitionBy("shard", "block").orderBy("stable", F.xxhash64(F.col("row")[text]))
    numbered = placed.withColumn("nth", F.row_number().over(order)).join(starts, ["shard", "block"])
    return numbered.select(*add_columns("row", docs.columns, {
        "shard": F.col("shard"), "slot": F.col("start") + F.col("nth") - 1,
        "grown_shard": jump_shard(F.col("stable"), shards + 1),
    }))


def shard_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Place every document in one of eight shards by its id, with its slot there,
    its size and text checksum, and the shard it would have with nine."""
    docs = read_table(spark, tables_dir, "documents").select(
        "doc_id", (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"),
        F.crc32("text").alias("text_crc32"))
    return assign_shards(docs, 8, text="text_crc32").select(
        "doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")
