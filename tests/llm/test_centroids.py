"""Clusters against a plain version in whole numbers, on made-up vectors."""

import math
from hashlib import sha256

import numpy as np
import pytest

from amplicore.llm import centroids

SCHEMA = "vec_id long, embedding array<float>, label int, cluster string, vector int"


def plain_clusters(rows, k=8, rounds=10):
    kept = [(i, [math.floor(1024 * float(np.float32(x))) for x in v]) for i, v in rows
            if v is not None and len(v) == 64 and all(x is not None and math.isfinite(x) for x in v)]
    order = sorted(kept, key=lambda r: (r[0] is None, sha256(f"3:{r[0]}".encode()).hexdigest(), r[1]))
    centers = [v for _, v in order[:k]]
    apart = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))
    nearest = lambda v: min((apart(v, c), n) for n, c in enumerate(centers))
    for _ in range(rounds):
        mine = [[] for _ in centers]
        for _, v in kept:
            mine[nearest(v)[1]].append(v)
        centers = [[sum(c) // len(m) for c in zip(*m)] if m else old for m, old in zip(mine, centers)]
    found = [(i, *nearest(v)) for i, v in kept]
    total = {n: sum(d for _, d, m in found if m == n) for n in range(k)}
    return sorted(((i, n, d, total[n], sum(total.values()), sha256(",".join(map(str, centers[n])).encode()).hexdigest()) for i, d, n in found), key=str)


def vectors(n, seed=1):
    rng = np.random.default_rng(seed)
    return [(i, (rng.normal(0, 0.1, 64) + (i % 5 == 0)).astype(np.float32).tolist()) for i in range(n)]


@pytest.mark.parametrize("n", [0, 3, 400])
def test_clusters_equal_a_plain_version(spark, scratch, n):
    rows = vectors(n)
    if n > 10:
        whole = rows[7][1]
        rows += [(7, whole), (7, whole), (None, rows[9][1]), (900, None), (901, whole[:63]), (902, [None, *whole[1:]]), (903, [float("nan"), *whole[1:]]),
                 (904, [float("-inf"), *whole[1:]]), (905, [90000.0, *whole[1:]]), (906, []), *((1000 + i, whole) for i in range(150))]
    spark.createDataFrame([(i, v, 1, "own", 2) for i, v in rows], SCHEMA).repartition(3).write.parquet(f"{scratch}/embeddings.parquet")
    found = centroids.embedding_clusters(spark, scratch).collect()
    assert sorted((tuple(r) for r in found), key=str) == plain_clusters(rows)


def test_shards_of_uneven_width_and_very_large_components(spark):
    rows = [(i, v[:45]) for i, v in vectors(60)] + [(99, [1e30] * 45)]
    found = {r.vec_id: r for r in centroids.cluster_vectors(spark.createDataFrame(rows, "vec_id long, vector array<double>"), 45, k=3, rounds=4).collect()}
    values = {i: centroids.scaled(np.array(v)) for i, v in rows}
    assert len(found) == 61 and values[99].max() == centroids.LARGEST
    centers = {r.cluster: np.array(r.centroid) for r in found.values()}
    for i, r in found.items():
        apart = {c: int(((values[i] - m) ** 2).sum()) for c, m in centers.items()}
        assert r.distance == apart[r.cluster] == min(apart.values())
