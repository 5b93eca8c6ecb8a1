"""Keyed tables: upserts that write only the parts they touch and commit atomically.

Parquet has no MERGE, and a plan must never overwrite the files it reads.  A
keyed table is therefore a folder with

* ``data/<write>/bucket=<n>``: rows whose key hashes to bucket ``n``,
* ``versions/<number>.json``: which write holds each bucket in that version.

An update is staged first, split by bucket, so its plan runs once.  The buckets
it touches are merged and written anew, and the next version file points to
them; all others stay where they are.  Version files are created only if they do
not exist yet.  A writer that loses that race takes up the other's version, and
merges again only where both touched a bucket.  Readers see whole versions.
Buckets split once they grow beyond a size, so the cost of an update follows what
it touches, however large the table is.  Earlier versions stay readable.
"""

from __future__ import annotations

import json
import os
import uuid
from collections.abc import Callable
from dataclasses import dataclass

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from linecast.sources.sinks import conform, file_system, read_text

#: Buckets of a new table, and the mean size in bytes beyond which their number doubles.
BUCKETS, BUCKET_BYTES = 8, 256 * 2**20

#: Marks staged rows that only name a group to empty.
GONE = "_gone"

Merge = Callable[["DataFrame | None", DataFrame], DataFrame]


@dataclass(frozen=True)
class Version:
    number: int
    schema: str
    hashed: tuple[str, ...]  # the columns that choose a row's bucket
    count: int
    buckets: dict[int, str]  # the write that holds each bucket; an empty one has none
    sizes: dict[int, int]
    batches: dict[str, int]  # the last batch applied from each stream


def _newest(spark: SparkSession, path: str) -> Version | None:
    p, fs = file_system(spark, f"{path}/versions")
    if not fs.exists(p):
        return None
    names = [s.getPath().getName() for s in fs.listStatus(p)]
    numbers = [int(n[:-5]) for n in names if n.endswith(".json") and n[:-5].isdigit()]
    if not numbers:
        return None
    found = json.loads(read_text(spark, f"{path}/versions/{max(numbers):08d}.json"))
    for name in ("buckets", "sizes"):
        found[name] = {int(k): v for k, v in found[name].items()}
    return Version(**found | {"hashed": tuple(found["hashed"])})


def _commit(spark: SparkSession, path: str, version: Version) -> bool:
    """Create the version's file; false if another writer was first."""
    final, fs = file_system(spark, f"{path}/versions/{version.number:08d}.json")
    draft, _ = file_system(spark, f"{path}/versions/.{uuid.uuid4().hex}")
    out = fs.create(draft)
    out.write(json.dumps(version.__dict__).encode())
    out.close()
    try:
        if fs.getUri().getScheme() == "file":  # a local rename would replace the other's file, a link does not
            os.link(draft.toUri().getPath(), final.toUri().getPath())
        else:
            jvm = spark.sparkContext._jvm
            never = spark.sparkContext._gateway.new_array(jvm.org.apache.hadoop.fs.Options.Rename, 1)
            never[0] = jvm.org.apache.hadoop.fs.Options.Rename.NONE
            jvm.org.apache.hadoop.fs.FileContext.getFileContext(fs.getUri(), fs.getConf()).rename(draft, final, never)
        return True
    except FileExistsError:
        return False
    except Py4JJavaError as error:
        if "FileAlreadyExists" in error.java_exception.getClass().getName():
            return False
        raise
    finally:
        if fs.exists(draft):
            fs.delete(draft, False)


def _schema(version: Version) -> T.StructType:
    return T.StructType.fromJson(json.loads(version.schema))


def _rows(spark: SparkSession, path: str, version: Version, buckets: set[int] | None = None) -> DataFrame:
    folders = [f"{path}/data/{write}/bucket={b}" for b, write in version.buckets.items() if buckets is None or b in buckets]
    return spark.read.schema(_schema(version)).parquet(*folders) if folders else spark.createDataFrame([], _schema(version))


def _write(df: DataFrame, folder: str, hashed: tuple[str, ...], count: int) -> dict[int, int]:
    """Write rows by bucket and return the size of each bucket that got any."""
    spark = df.sparkSession
    # one bucket's rows meet in one task; the explicit number keeps small buckets apart
    df.withColumn("bucket", F.pmod(F.xxhash64(*hashed), F.lit(count)).cast("int")).repartition(count, "bucket").write.partitionBy("bucket").parquet(folder)
    p, fs = file_system(spark, folder)
    parts = [s.getPath() for s in fs.listStatus(p) if s.isDirectory()]
    return {int(part.getName().split("=")[1]): fs.getContentSummary(part).getLength() for part in parts}


def _apply(spark: SparkSession, path: str, updates: DataFrame, hashed: list[str], merge: Merge, batch: tuple[str, int] | None) -> None:
    """Commit the version in which ``merge`` was applied to the touched buckets."""
    staged: DataFrame | None = None
    staged_as, touched, merged_from = 0, set(), None
    folders: list[str] = []
    try:
        while True:
            before = _newest(spark, path) or Version(0, "", tuple(hashed), BUCKETS, {}, {}, {})
            if before.hashed != tuple(hashed):
                raise ValueError(f"the table at {path} is keyed by {list(before.hashed)}")
            if batch and before.batches.get(batch[0], -1) >= batch[1]:
                return
            if before.schema and staged is None:
                mark = [f for f in updates.schema.fields if f.name == GONE]
                updates = conform(updates, T.StructType(_schema(before).fields + mark))
            grown = sum(before.sizes.values()) > BUCKET_BYTES * before.count
            count = before.count * 2 if grown else before.count
            if staged_as != count:
                folders.append(f"{path}/staged/{uuid.uuid4().hex}")
                sizes = _write(updates if staged is None else staged, folders[-1], before.hashed, count)
                staged = spark.read.schema(updates.schema).parquet(*[f"{folders[-1]}/bucket={b}" for b in sizes]) if sizes else updates.limit(0)
                staged_as, touched = count, set(sizes)
            if not touched and before.number:
                return
            reads = {b: write for b, write in before.buckets.items() if grown or b in touched}
            if merged_from != (count, reads):  # the first try, or another writer changed one of these buckets
                rows = merge(_rows(spark, path, before, set(reads)) if before.number else None, staged)
                write, merged_from = uuid.uuid4().hex, (count, reads)
                written = _write(rows, f"{path}/data/{write}", before.hashed, count)
            others = {b: w for b, w in before.buckets.items() if b not in reads}
            version = Version(
                before.number + 1, before.schema or json.dumps(rows.schema.jsonValue()), before.hashed, count,
                others | dict.fromkeys(written, write), {b: before.sizes[b] for b in others} | written,
                before.batches | ({batch[0]: batch[1]} if batch else {}))
            if _commit(spark, path, version):
                return
    finally:
        for folder in folders:  # written above, and of no use to anyone else
            p, fs = file_system(spark, folder)
            fs.delete(p, True)


def read_keyed(spark: SparkSession, path: str) -> DataFrame | None:
    """The current rows of a keyed table, or None where there is no table."""
    version = _newest(spark, path)
    return _rows(spark, path, version) if version else None


def latest_per_key(updates: DataFrame, keys: list[str], order_by: list[str] | None) -> DataFrame:
    """Rows apply in ``order_by`` order, so per key the last one wins.
    Without an order the batch must not repeat a key with different values;
    exact copies collapse."""
    if not order_by:
        return updates.dropDuplicates()
    w = Window.partitionBy(*keys).orderBy(*[F.col(c).desc() for c in order_by])
    return updates.withColumn("_pos", F.row_number().over(w)).filter("_pos = 1").drop("_pos")


def upsert(spark: SparkSession, path: str, updates: DataFrame, keys: list[str], order_by: list[str] | None = None,
           batch: tuple[str, int] | None = None) -> DataFrame:
    """Insert new keys and overwrite every non-key column of existing ones.

    With ``order_by`` a row only replaces one that does not come after it, so an
    old batch applied again changes nothing.  ``batch`` names a stream and the
    number of its batch; one that was applied before is left out.  Columns are
    matched by name and type with the current table.  An empty update leaves the
    table as it is.  Returns the current table.
    """
    if not keys:
        raise ValueError("an upsert needs key columns")

    def merge(current: DataFrame | None, rows: DataFrame) -> DataFrame:
        if current is not None and order_by:
            return latest_per_key(current.unionByName(rows), keys, order_by)
        rows = latest_per_key(rows, keys, order_by)
        return rows if current is None else _without(current, rows, keys).unionByName(rows)

    _apply(spark, path, updates, keys, merge, batch)
    return read_keyed(spark, path)


def add(spark: SparkSession, path: str, amounts: DataFrame, keys: list[str], batch: tuple[str, int] | None = None) -> None:
    """Add every non-key column to that of the row with the same key; new keys are
    inserted.  ``batch`` is as for :func:`upsert`: without it, amounts that are added
    again count again."""

    def merge(current: DataFrame | None, rows: DataFrame) -> DataFrame:
        every = rows if current is None else current.unionByName(rows)
        return every.groupBy(*keys).agg(*[F.sum(c).alias(c) for c in rows.columns if c not in keys])

    _apply(spark, path, amounts, keys, merge, batch)


def replace_groups(spark: SparkSession, path: str, rows: DataFrame, touched: DataFrame, group_keys: list[str],
                   batch: tuple[str, int] | None = None) -> None:
    """Replace all rows of the ``touched`` groups by those in ``rows``, which may be
    fewer or none; other groups stay.  The table is keyed by the group."""
    empty = [F.lit(None).cast(f.dataType).alias(f.name) for f in rows.schema.fields if f.name not in group_keys]
    gone = touched.select(*group_keys, *empty, F.lit(True).alias(GONE)).distinct()

    def merge(current: DataFrame | None, staged: DataFrame) -> DataFrame:
        new = staged.filter(~F.col(GONE)).drop(GONE)
        return new if current is None else _without(current, staged, group_keys).unionByName(new)

    _apply(spark, path, rows.withColumn(GONE, F.lit(False)).unionByName(gone), group_keys, merge, batch)


def _without(current: DataFrame, rows: DataFrame, keys: list[str]) -> DataFrame:
    """The current rows whose keys are not in ``rows``; null keys equal each other."""
    other = rows.select(*keys).distinct().alias("r")
    same = [F.col(f"c.{k}").eqNullSafe(F.col(f"r.{k}")) for k in keys]
    on = same[0]
    for condition in same[1:]:
        on = on & condition
    return current.alias("c").join(other, on, "left_anti")
