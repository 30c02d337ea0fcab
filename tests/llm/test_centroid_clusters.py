"""Clusters against a search of all centroids, in whole numbers without bounds."""

import hashlib
import math
from collections import Counter

import numpy as np
import pytest

from cartlake.llm import centroid_clusters


def plain_clusters(rows, clusters, rounds):
    """The rule read plainly, with Python's whole numbers."""
    kept = [
        (i, [math.floor(256 * x) for x in v]) for i, v in rows
        if v is not None and len(v) == 64 and all(x is not None and math.isfinite(x) for x in v)
    ]
    kept.sort(key=lambda r: (hashlib.sha256(f"2:{r[0]}".encode()).hexdigest(), r[1]))
    centroids = [v for _, v in kept[:clusters]]

    def nearest(v):
        return min((sum((x - y) ** 2 for x, y in zip(v, c)), k) for k, c in enumerate(centroids))

    for _ in range(rounds):
        groups = {}
        for _, v in kept:
            groups.setdefault(nearest(v)[1], []).append(v)
        centroids = [[sum(x) // len(x) for x in zip(*groups[k])] if k in groups else c for k, c in enumerate(centroids)]
    found = [(i, *nearest(v)[::-1]) for i, v in kept]
    inertia = Counter()
    for _, cluster, distance in found:
        inertia[cluster] += distance
    digest = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    return [(i, k, d, inertia[k], sum(inertia.values()), digest[k]) for i, k, d in found]


@pytest.mark.parametrize("n", [0, 3, 400])
def test_clusters_match_the_plain_rule(spark, tmp_path, n):
    """Few distinct values, so that vectors repeat and distances tie; some ids repeat, some vectors take no part."""
    draw = np.random.default_rng(n)
    rows = [(k % 350, (draw.integers(-1, 2, 64) * (k % 4) / 4).tolist()) for k in range(n)]
    rows += [(900, None), (901, [1.0] * 63), (902, [1.0] * 63 + [None]), (903, [math.nan] * 64), (904, [math.inf] + [0.0] * 63), (905, [])]
    table = [(i, v, 1) for i, v in rows]
    spark.createDataFrame(table, "vec_id long, embedding array<float>, cluster int").write.parquet(f"{tmp_path}/embeddings.parquet")
    found = centroid_clusters.vector_clusters(spark, str(tmp_path))
    assert sorted(map(tuple, found.collect())) == sorted(plain_clusters(rows, 40, 5))


@pytest.mark.parametrize("spread", [3, 1000, centroid_clusters.LARGEST])
def test_tree_search_finds_the_nearest(spread):
    """Distances tie for small values, and come close to 64 bits for large ones."""
    draw = np.random.default_rng(spread)
    for centroids in (draw.integers(-spread, spread, (k, 8)) for k in (1, 2, 5, 40, 300)):
        vectors = np.concatenate([draw.integers(-spread, spread, (500, 8)), centroids])
        which, distance = centroid_clusters.nearest(vectors, centroids, centroid_clusters.tree(centroids))
        away = centroid_clusters._squared(vectors, centroids)
        assert (which == away.argmin(axis=1)).all() and (distance == away.min(axis=1)).all()
