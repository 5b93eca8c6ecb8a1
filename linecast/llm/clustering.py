"""Exact k-means that skips distances by geometric drift bounds.

Vectors are whole numbers and live in blocks, one row per block, with an upper
bound on each vector's distance to its own centroid and a lower bound on that to
any other.  When centroids move, the upper bound grows by the own centroid's
drift.  The lower bound need not shrink by a full drift: the members of a
cluster in a block lie in a sphere, and in the plane through its centre and
another centroid's old and new place one can bound how much nearer that centroid
came to any point of the sphere.  Only vectors whose bounds overlap are scanned,
in exact integer arithmetic, so the result equals that of the plain algorithm.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from linecast.llm.common import ReplacedTables, read_table

#: Vectors per block, and the greatest component whose squared distances fit 64 bits.
BLOCK, LARGEST = 1024, 2**27
#: Bounds are floating-point numbers; they must differ by this share to count.
MARGIN = 1e-9

BLOCKS = "ids array<long>, vectors binary, clusters binary, upper binary, lower binary, totals array<long>"


def squared_distances(x: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Exact squared distances of whole-number rows ``x`` to all centroids."""
    largest = max(np.abs(x).max(initial=0), np.abs(centroids).max(initial=0))
    kind = np.float64 if 4 * x.shape[1] * int(largest) ** 2 < 2**53 else np.int64  # sums below 2^53 are exact in both
    a, b = x.astype(kind), centroids.astype(kind)
    return ((a * a).sum(axis=1)[:, None] - 2 * (a @ b.T) + (b * b).sum(axis=1)).astype(np.int64)


def approach(centre: np.ndarray, radius: float, old: np.ndarray, new: np.ndarray) -> np.ndarray:
    """How much nearer each centroid can have come to any point of a sphere, at most.

    For a point x, |x - old| - |x - new| is 2 (x - middle) (new - old) over the sum
    of both distances.  In the plane of the centre and a centroid's two places the
    first factor is at most the centre's own plus the radius, and the distances
    differ from the centre's by the radius at most.  Never above the full drift;
    negative where the centroid moved away from the whole sphere.
    """
    step = new - old
    drift = np.sqrt((step * step).sum(axis=1))
    along = 2 * (((centre - (old + new) / 2) * step).sum(axis=1) + radius * drift)
    apart = np.sqrt(((centre - old) ** 2).sum(axis=1)), np.sqrt(((centre - new) ** 2).sum(axis=1))
    nearest = np.maximum(np.maximum(apart[0] - radius, 0) + np.maximum(apart[1] - radius, 0), drift)
    farthest = apart[0] + apart[1] + 2 * radius
    bound = along / np.maximum(np.where(along > 0, nearest, farthest), 1e-300)
    return np.minimum(bound, drift)


def reassign(x: np.ndarray, cluster: np.ndarray, upper: np.ndarray, lower: np.ndarray, old: np.ndarray,
             new: np.ndarray) -> np.ndarray:
    """Move the vectors of a block to their nearest centroids after these went from ``old``
    to ``new``; updates the three state arrays and returns which vectors were scanned."""
    drift = np.sqrt(((new - old).astype(np.float64) ** 2).sum(axis=1))
    for c in np.unique(cluster[cluster >= 0]):
        members = cluster == c
        nearer = approach(old[c].astype(np.float64), upper[members].max(), old.astype(np.float64), new.astype(np.float64))
        upper[members] += drift[c]
        lower[members] -= np.delete(nearer, c).max(initial=-np.inf)
    scan = (cluster < 0) | (upper * (1 + MARGIN) + MARGIN >= lower)
    if scan.any():
        d = squared_distances(x[scan], new)
        cluster[scan] = d.argmin(axis=1)  # the first of equals
        near = np.sqrt(np.sort(d, axis=1)[:, :2].astype(np.float64))
        upper[scan] = near[:, 0]
        lower[scan] = near[:, 1] if near.shape[1] > 1 else np.inf
    return scan


def _totals(x: np.ndarray, cluster: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Per cluster the sum of its vectors, their number and their squared distances."""
    out = np.zeros((len(centroids), x.shape[1] + 2), dtype=np.int64)
    for c in np.unique(cluster):
        mine = x[cluster == c]
        out[c] = np.r_[mine.sum(axis=0), len(mine), ((mine - centroids[c]) ** 2).sum()]
    return out


def _block(ids: pa.Array, x: np.ndarray, state: tuple[np.ndarray, ...], totals: np.ndarray) -> pa.RecordBatch:
    binary = [pa.array([a.tobytes()], pa.binary()) for a in (x.astype(np.int32), *state)]
    lists = [pa.ListArray.from_arrays([0, len(a)], a) for a in (ids.cast(pa.int64()), pa.array(totals.ravel(), pa.int64()))]
    return pa.RecordBatch.from_arrays([lists[0], *binary, lists[1]], names=["ids", "vectors", "clusters", "upper", "lower", "totals"])


def _opened(batch: pa.RecordBatch, dims: int) -> Iterator[tuple[pa.Array, np.ndarray, tuple[np.ndarray, ...]]]:
    for i in range(batch.num_rows):
        part = {name: batch.column(name)[i] for name in ("ids", "vectors", "clusters", "upper", "lower")}
        read = lambda name, kind: np.frombuffer(part[name].as_py(), dtype=kind).copy()
        yield part["ids"].values, read("vectors", np.int32).astype(np.int64).reshape(-1, dims), (
            read("clusters", np.int32), read("upper", np.float64), read("lower", np.float64))


def whole_numbers(vector: Column, scale: int, dims: int) -> Column:
    """``floor(scale * x)`` of every component; null for a vector of another length, or with a null, non-finite
    or too large component (squared distances would not fit a 64-bit number)."""
    scaled = F.transform(vector, lambda x: F.floor(x.cast("double") * scale))
    fits = F.forall(vector, lambda x: F.coalesce(F.abs(x.cast("double") * scale) < LARGEST, F.lit(False)))  # NaN is above all
    return F.when((F.size(vector) == dims) & fits, scaled)


def _first(rows: DataFrame, clusters: int, seed: int) -> np.ndarray:
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit(""))), 256)
    return np.array([r.x for r in rows.orderBy(order, "x").limit(clusters).collect()], dtype=np.int64)


def _updated(blocks: DataFrame, centroids: np.ndarray) -> tuple[np.ndarray, list[int]]:
    """The next centroids and each cluster's summed squared distance; a few numbers per cluster reach the driver."""
    width = centroids.shape[1] + 2
    parts = blocks.select(F.posexplode("totals").alias("at", "n")).groupBy("at").agg(F.sum("n").alias("n")).collect()
    totals = {r.at: r.n for r in parts}
    moved = centroids.copy()
    for c in range(len(centroids)):
        count = totals[c * width + width - 2]
        if count:
            moved[c] = [totals[c * width + i] // count for i in range(width - 2)]
    return moved, [totals[c * width + width - 1] for c in range(len(centroids))]


def cluster_vectors(vectors: DataFrame, id_column: str = "vec_id", vector: str = "embedding", dims: int = 64,
                    clusters: int = 8, rounds: int = 10, scale: int = 1024, seed: int = 3) -> DataFrame:
    """Cluster vectors by k-means in whole numbers.

    Returns the id column, ``cluster``, ``distance`` (squared), ``cluster_inertia``,
    ``inertia`` and ``centroid_sha256`` for every vector of ``dims`` finite components
    below ``LARGEST`` once scaled; others are left out.  The first centroids are
    the vectors with the smallest seeded hashes of their ids.  Ties go to the smaller
    cluster number, and a cluster without vectors keeps its centroid.  Repeated rows
    count each time, and a null id is an id like others.  Fewer vectors than clusters
    give as many clusters as vectors; none give no rows.
    """
    spark = vectors.sparkSession
    rows = vectors.select(F.col(id_column).cast("long").alias("id"), whole_numbers(F.col(vector), scale, dims).alias("x")).filter("x is not null")
    centroids = _first(rows, clusters, seed)
    fields = [T.StructField(n, T.LongType()) for n in (id_column, "distance", "cluster_inertia", "inertia")]
    schema = T.StructType([fields[0], T.StructField("cluster", T.IntegerType()), *fields[1:], T.StructField("centroid_sha256", T.StringType())])
    if not len(centroids):
        return spark.createDataFrame([], schema)

    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in (batch.slice(at, BLOCK) for at in range(0, batch.num_rows, BLOCK)):
                x = part.column("x").flatten().to_numpy(zero_copy_only=False).reshape(-1, dims)
                state = np.full(len(x), -1, np.int32), np.zeros(len(x)), np.zeros(len(x))
                reassign(x, *state, centroids, centroids)
                yield _block(part.column("id"), x, state, _totals(x, state[0], centroids))

    def follow(old: np.ndarray, new: np.ndarray):
        def step(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for ids, x, state in _opened(batch, dims):
                    reassign(x, *state, old, new)
                    yield _block(ids, x, state, _totals(x, state[0], new))
        return step

    tables = ReplacedTables(spark)
    blocks = tables.store(rows.mapInArrow(pack, BLOCKS))
    for _ in range(rounds):
        moved, _ = _updated(blocks, centroids)
        blocks = tables.store(blocks.mapInArrow(follow(centroids, moved), BLOCKS))
        centroids = moved
    _, inertia = _updated(blocks, centroids)
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]

    def unpack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, x, (cluster, _, _) in _opened(batch, dims):
                distance = ((x - centroids[cluster]) ** 2).sum(axis=1)
                columns = [ids, pa.array(cluster), pa.array(distance), pa.array(np.array(inertia)[cluster]),
                           pa.array(np.full(len(x), sum(inertia))), pa.array([digests[c] for c in cluster])]
                yield pa.RecordBatch.from_arrays(columns, names=schema.fieldNames())

    return blocks.mapInArrow(unpack, schema)


def cluster_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cluster all embeddings into eight groups."""
    return cluster_vectors(read_table(spark, tables_dir, "embeddings"))
