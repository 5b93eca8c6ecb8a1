"""K-means with skipped distances against the plain algorithm, and its bounds on random spheres."""

import hashlib
import math

import numpy as np
import pytest

from linecast.llm import clustering


def plain(rows, dims, clusters, rounds, scale, seed):
    kept = [(i, [math.floor(scale * float(x)) for x in v]) for i, v in rows
            if v is not None and len(v) == dims and all(x is not None and math.isfinite(x) for x in v)]
    centroids = [v for _, v in sorted(kept, key=lambda r: (hashlib.sha256(f"{seed}:{r[0]}".encode()).hexdigest(), r[1]))[:clusters]]
    far = lambda v, c: sum((a - b) ** 2 for a, b in zip(v, c))
    nearest = lambda v: min(range(len(centroids)), key=lambda c: (far(v, centroids[c]), c))
    for _ in range(rounds):
        groups = {}
        for _, v in kept:
            groups.setdefault(nearest(v), []).append(v)
        for c, vs in groups.items():
            centroids[c] = [sum(x) // len(vs) for x in zip(*vs)]
    found = [(i, nearest(v), far(v, centroids[nearest(v)])) for i, v in kept]
    inertia = {c: sum(d for _, k, d in found if k == c) for c in range(len(centroids))}
    digest = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    return sorted((i, c, d, inertia[c], sum(inertia.values()), digest[c]) for i, c, d in found)


@pytest.mark.parametrize("dims, clusters, rounds, spread", [(4, 8, 10, 0.05), (3, 5, 6, 1.0), (2, 3, 4, 100_000.0)])
def test_result_equals_the_plain_algorithm(spark, dims, clusters, rounds, spread):
    rng = np.random.default_rng(dims)
    centres = rng.normal(size=(6, dims))
    rows = [(i, [float(x) for x in centres[i % 6] + spread * rng.normal(size=dims)]) for i in range(600)]
    rows += rows[:50]  # repeated rows
    rows += [(700, None), (701, []), (702, [1.0] * (dims + 1)), (703, [None] * dims), (704, [math.nan] * dims), (705, [math.inf] * dims)]
    if spread > 1000:
        rows = [r for r in rows if r[1] and all(x is None or not math.isfinite(x) or abs(x) < 500_000 for x in r[1])]
    df = spark.createDataFrame([(i, v, 1, "x") for i, v in rows], "vec_id long, embedding array<double>, cluster int, id string").repartition(3)
    scale = 1024 if spread < 1000 else 100
    found = clustering.cluster_vectors(df, dims=dims, clusters=clusters, rounds=rounds, scale=scale)
    assert sorted(tuple(r[c] for c in ("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"))
                  for r in found.collect()) == plain(rows, dims, clusters, rounds, scale, 3)


def test_bounds_hold_and_spare_most_scans():
    rng = np.random.default_rng(1)
    for _ in range(300):
        dims = rng.integers(1, 6)
        centre, old = rng.normal(size=dims), 3 * rng.normal(size=(4, dims))
        new, radius = old + rng.exponential() * rng.normal(size=(4, dims)), rng.exponential()
        points = rng.normal(size=(200, dims))
        points = centre + radius * points / np.linalg.norm(points, axis=1, keepdims=True) * rng.random((200, 1)) ** 0.2
        nearer = np.linalg.norm(points[:, None] - old, axis=2) - np.linalg.norm(points[:, None] - new, axis=2)
        bound = clustering.approach(centre, radius, old, new)
        assert (nearer.max(axis=0) <= bound + 1e-9).all()
        assert (bound <= np.linalg.norm(new - old, axis=1) + 1e-12).all()
    centres = (1000 * rng.normal(size=(8, 16))).astype(int)
    x = centres[np.arange(1000) % 8] + rng.integers(-50, 50, size=(1000, 16))
    state = np.full(1000, -1, np.int32), np.zeros(1000), np.zeros(1000)
    assert clustering.reassign(x, *state, centres, centres).all()
    assert not clustering.reassign(x, *state, centres, centres + 5).any()


def test_few_and_no_vectors(spark):
    df = spark.createDataFrame([(None, [1.0, 2.0]), (5, [1.0, 2.0])], "vec_id long, embedding array<float>")
    found = clustering.cluster_vectors(df, dims=2)
    assert {(r.vec_id, r.cluster, r.distance) for r in found.collect()} == {(None, 0, 0), (5, 0, 0)}
    assert clustering.cluster_vectors(df).count() == 0  # no vector has 64 components
    assert clustering.cluster_vectors(df.limit(0), dims=2).columns == found.columns
