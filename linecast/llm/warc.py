"""Fixity audit of web archives with Merkle trees.

Each record of a WARC file is hashed together with its place in the file.  The
hashes of a run of neighbouring records form a node that covers their offset
range, nodes form nodes above them, and one root stands for a file.  To compare
two replicas, their roots are compared first; only below nodes that differ are
the children looked at, down to the damaged records.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linecast.llm.common import stored

#: Children per node, and levels of nodes above the records (64 ** 3 records per file).
FANOUT, LEVELS = 64, 3


def warc_records(pages: DataFrame, records_per_file: int = 5000) -> DataFrame:
    """Pages as WARC resource records: ``file``, ``nth`` in it, ``offset``, ``record`` (bytes) and ``page_id``.

    Files hold neighbouring page ids.  A null page counts as an empty one; pages
    without an id are spread over files of their own by address.
    """
    if records_per_file > FANOUT**LEVELS:
        raise ValueError("a tree covers fewer records than one file would hold")
    body = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    head = F.concat(F.lit("WARC/1.1\r\nWARC-Type: resource\r\nWARC-Target-URI: "), F.coalesce("url", F.lit("")),
                    F.lit("\r\nContent-Type: text/html\r\nContent-Length: "), F.octet_length(body).cast("string"), F.lit("\r\n\r\n"))
    record = F.concat(F.encode(head, "UTF-8"), body, F.encode(F.lit("\r\n\r\n"), "UTF-8"))
    file = F.when(F.col("page_id").isNotNull(), F.concat(F.lit("pages-"), F.floor(F.col("page_id") / records_per_file).cast("string"))).otherwise(
        F.concat(F.lit("unnamed-"), F.pmod(F.xxhash64("url", "html"), F.lit(4096)).cast("string")))
    order = Window.partitionBy("file").orderBy("page_id", F.xxhash64("record"))
    placed = pages.select("page_id", file.alias("file"), record.alias("record"))
    return placed.select("file", (F.row_number().over(order) - 1).alias("nth"),
                         (F.sum(F.octet_length("record")).over(order.rowsBetween(Window.unboundedPreceding, 0)) - F.octet_length("record")).alias("offset"),
                         "record", "page_id")


def merkle_tree(records: DataFrame) -> DataFrame:
    """All nodes of every file's tree: ``file``, ``level`` (0 for records), ``node``, ``start``, ``end``, ``hash``.

    ``start`` and ``end`` give the bytes that a node covers.  Node ``n`` of a level has
    the nodes ``n * FANOUT`` and following below it, so a tree is as deep for any file.
    A null record is hashed as an absent one.
    """
    place = F.encode(F.concat_ws(":", F.col("nth").cast("string"), F.col("offset").cast("string")), "UTF-8")
    length = F.coalesce(F.octet_length("record"), F.lit(0))
    leaf = F.sha2(F.concat(place, F.encode(F.when(F.col("record").isNull(), "-").otherwise("+"), "UTF-8"), F.coalesce("record", F.encode(F.lit(""), "UTF-8"))), 256)
    level = stored(records.select("file", F.lit(0).alias("level"), F.col("nth").cast("long").alias("node"), F.col("offset").cast("long").alias("start"),
                                  (F.col("offset") + length).cast("long").alias("end"), leaf.alias("hash")))
    tree = level
    for n in range(1, LEVELS + 1):
        children = F.sort_array(F.collect_list(F.struct("node", "hash")))  # at most FANOUT of them
        level = level.groupBy("file", F.floor(F.col("node") / FANOUT).alias("node")).agg(
            F.min("start").alias("start"), F.max("end").alias("end"), F.sha2(F.array_join(F.transform(children, _child), ","), 256).alias("hash"))
        level = stored(level.select("file", F.lit(n).alias("level"), "node", "start", "end", "hash"))
        tree = tree.unionByName(level)
    return tree


def _child(c: Column) -> Column:
    return F.concat_ws(":", c["node"].cast("string"), c["hash"])


def damaged_records(one: DataFrame, other: DataFrame) -> DataFrame:
    """Records in which two replicas' trees differ: ``file``, ``nth``, ``start``, ``end`` (in
    ``one``, or in ``other`` where ``one`` lacks the record) and ``problem``:
    ``changed``, ``missing`` (from ``other``) or ``added`` (in ``other``).

    Equal replicas, and empty ones, give no rows.  Each level is read only below
    the nodes that differ above it.
    """
    suspects = None
    for n in range(LEVELS, -1, -1):
        a, b = (t.filter(F.col("level") == n).select("file", "node", F.struct("start", "end", "hash").alias(s)) for t, s in ((one, "a"), (other, "b")))
        if suspects is not None:
            below = suspects.withColumnRenamed("node", "parent")
            a, b = (t.withColumn("parent", F.floor(F.col("node") / FANOUT)).join(below, ["file", "parent"], "left_semi").drop("parent") for t in (a, b))
        differ = a.join(b, ["file", "node"], "full").filter(~F.col("a.hash").eqNullSafe(F.col("b.hash")))
        suspects = stored(differ.select("file", "node")) if n else differ
    problem = F.when(F.col("a").isNull(), "added").when(F.col("b").isNull(), "missing").otherwise("changed")
    where = F.coalesce("a", "b")
    return suspects.select("file", F.col("node").alias("nth"), where["start"].alias("start"), where["end"].alias("end"), problem.alias("problem"))


def audit_replicas(one: DataFrame, other: DataFrame) -> DataFrame:
    """Compare two replicas' records (``file``, ``nth``, ``offset``, ``record``) and list the damaged ones."""
    return damaged_records(merkle_tree(one), merkle_tree(other))
