"""Mixing sources to target weights by Sainte-Lague apportionment.

Every source gets a target share of the mix, in words.  The mix is made of
equal-sized word blocks, and blocks go to the sources with the highest
quotients ``target / (2 * blocks so far + 1)``; the blocks of a source are
shared out over its shards by the same rule.  Within a shard, documents lie in
a seeded order as one stream of words (repeated when a source is taken more
than once), and the shard gives as many blocks as its quota says from the
start of that stream.  The document in which the quota ends is taken or left
whole, whichever comes nearer to the quota.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linecast.llm.common import add_columns, read_table, stored, words


def apportion(parties: DataFrame, group: list[str], votes: str, seats: str) -> DataFrame:
    """Add ``quota``: whole seats per party within each group by highest quotients.

    ``seats`` holds the group's number of seats on every row.  The divisor rule
    keeps a party within a narrow band around its exact share, so only the
    quotients of that band are ranked: about four rows per party, however many
    seats there are.  Parties without votes get none; equal quotients go to the
    party that sorts first.
    """
    names = [c for c in parties.columns if c not in group]
    whole = Window.partitionBy(*group)
    exact = F.coalesce(F.try_divide(F.col(votes) * F.col(seats), F.sum(votes).over(whole)), F.lit(0.0))
    slack = exact * F.try_divide(F.count("*").over(whole) + 1, 2 * F.col(seats)) + 2
    banded = parties.withColumns({"exact": exact, "slack": F.coalesce(slack, F.lit(0.0))}).withColumns({
        "low": F.greatest(F.lit(0), F.floor(F.col("exact") - F.col("slack"))),
        "high": F.ceil(F.col("exact") + F.col("slack")),
    }).withColumn("open", F.col(seats) - F.sum(F.when(F.col(votes) > 0, F.col("low")).otherwise(0)).over(whole))
    ranked = banded.filter(F.col(votes) > 0).withColumn("nth", F.explode(F.sequence("low", "high")))
    order = Window.partitionBy(*group).orderBy((F.col(votes) / (2 * F.col("nth") + 1)).desc(), *names)
    won = ranked.withColumn("rank", F.row_number().over(order)).groupBy(*parties.columns).agg(
        (F.min("low") + F.count_if(F.col("rank") <= F.col("open"))).alias("quota"))
    without = banded.filter(~(F.coalesce(F.col(votes), F.lit(0)) > 0)).select(*parties.columns, F.lit(0).cast("long").alias("quota"))
    return won.unionByName(without)


def source_targets(sizes: DataFrame, weights: tuple[float, ...], share: float, max_repeats: int) -> DataFrame:
    """Target words per source, from rows ``(source, source_size)``.

    Sources in code-point order (null last) take ``weights`` in turn and share
    ``share`` times all words.  No target exceeds ``max_repeats`` times its
    source; what a full source cannot take is shared by the others' weights.
    """
    w = F.element_at(F.array(*[F.lit(float(x)) for x in weights]),
                     (F.pmod(F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1, F.lit(len(weights))) + 1).cast("int"))
    weighed = sizes.withColumns({"weight": w, "most": F.col("source_size") * float(max_repeats)})
    by_fill = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    earlier, later = by_fill.rowsBetween(Window.unboundedPreceding, -1), by_fill.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    # With the sources before this one full, the rest would get this many words per unit of weight.
    level = (F.sum("source_size").over(everything) * share - F.coalesce(F.sum("most").over(earlier), F.lit(0.0))) / F.sum("weight").over(later)
    return weighed.withColumn("level", level).select(
        "source", "source_size", F.least("most", F.col("weight") * F.max("level").over(everything)).alias("target"))


def plan_mix(docs: DataFrame, weights: tuple[float, ...] = (3, 1, 2), share: float = 1.5, max_repeats: int = 2,
             block_words: int = 100, shard_words: int = 200_000, seed: int = 1) -> DataFrame:
    """Add ``size``, ``source_size``, ``target`` and ``taken`` (all in words) to every row.

    ``taken`` counts the words of the row in the mix, repeats included: 0 to
    ``max_repeats`` times ``size``, as documents are only taken whole.  A source's
    taken words differ from its target by about one block and half a document per
    shard at most.

    A null text has no words and is never taken; a null source is a source of
    its own.  Repeated rows are taken one by one.  The same rows and seed give the
    same mix.  An empty table gives an empty result; input columns with the
    names of the new ones are replaced.
    """
    size = F.size(words(F.col("text"))).cast("long")
    return _plan(docs.select(F.struct("*").alias("row"), "source", size.alias("size"),
                             F.xxhash64(F.lit(seed), "doc_id", "text").alias("place")),
                 docs.columns, weights, share, max_repeats, block_words, shard_words)


def _plan(rows: DataFrame, columns: list[str], weights: tuple[float, ...], share: float, max_repeats: int,
          block_words: int, shard_words: int) -> DataFrame:
    sizes = rows.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = source_targets(sizes, weights, share, max_repeats)
    seats = F.round(F.sum("target").over(Window.partitionBy()) / block_words).cast("long")
    sources = stored(apportion(targets.withColumns({"all": F.lit(0), "seats": seats}), ["all"], "target", "seats")
                     .select(F.col("source").alias("of"), "source_size", "target", "quota",
                             F.ceil(F.greatest(F.col("source_size"), F.lit(1)) / shard_words).alias("shards")))
    placed = rows.join(sources, F.col("source").eqNullSafe(F.col("of"))).withColumn(
        "part", F.pmod("place", "shards"))
    parts = placed.groupBy("of", "quota", "part").agg(F.sum("size").alias("part_size"))
    quotas = apportion(parts.withColumnRenamed("quota", "seats"), ["of", "seats"], "part_size", "seats").select(
        F.col("of").alias("owner"), F.col("part").alias("nth_part"), "part_size", (F.col("quota") * block_words).alias("given"))
    stream = Window.partitionBy("of", "part").orderBy("place").rowsBetween(Window.unboundedPreceding, 0)
    laid = placed.withColumn("start", F.sum("size").over(stream) - F.col("size")).join(
        quotas, F.col("of").eqNullSafe(F.col("owner")) & (F.col("part") == F.col("nth_part")))
    none = F.lit(0).cast("long")
    taken: Column = none
    for n in range(max_repeats):
        left = F.col("given") - F.col("part_size") * n - F.col("start")
        taken = taken + F.when(2 * left >= F.col("size"), F.col("size")).otherwise(none)
    return laid.select(*add_columns("row", columns, {
        "size": F.col("size"), "source_size": F.col("source_size"), "target": F.col("target"), "taken": taken}))


def mix(docs: DataFrame, **settings) -> DataFrame:
    """The documents of the mix, with the columns of ``docs``.

    A document that is taken more than once comes as several rows.
    Texts are never cut.  Documents without words are left out.
    """
    planned = plan_mix(docs.select(F.struct("*").alias("given_row"), "doc_id", "text", "source"), **settings)
    rows = planned.filter("taken > 0").withColumn("copy", F.explode(F.sequence(F.lit(1).cast("long"), F.expr("taken div size"))))
    return rows.select(*[F.col("given_row")[c].alias(c) for c in docs.columns])


def mix_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document a mix takes when the sources weigh 3, 1, 2 in
    turn, share one and a half times all words, and repeat at most twice."""
    docs = read_table(spark, tables_dir, "documents")
    slim = stored(docs.select("doc_id", "source", F.size(words(F.col("text"))).cast("long").alias("size"),
                              F.xxhash64(F.lit(1), "doc_id", "text").alias("place")))
    rows = slim.select(F.struct("doc_id", "source").alias("row"), "source", "size", "place")
    return _plan(rows, ["doc_id", "source"], (3, 1, 2), 1.5, 2, 100, 200_000).select(
        "doc_id", "size", "source_size", "target", "taken", "source")
