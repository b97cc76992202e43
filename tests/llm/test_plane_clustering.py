"""K-means from bit planes against a plain Python version."""

from __future__ import annotations

import hashlib
import math
import random

import numpy as np
import pytest

from shopscope.llm.plane_clustering import LARGEST, cluster_vectors, from_planes, inner_products, to_planes

SCHEMA = "vec_id long, embedding array<double>, cluster string, planes int"


def plain_k_means(rows, k, rounds, scale):
    kept = [(i, [max(-LARGEST, min(LARGEST, math.floor(scale * x))) for x in v]) for i, v in rows
            if v is not None and len(v) == 64 and all(x is not None and math.isfinite(x) for x in v)]
    order = sorted(kept, key=lambda r: hashlib.sha256(f"2:{'' if r[0] is None else r[0]}".encode()).hexdigest())
    centroids = [v for _, v in order[:k]]

    def assign():
        out = []
        for i, v in kept:
            far = [sum((a - b) ** 2 for a, b in zip(v, c)) for c in centroids]
            out.append((i, v, far.index(min(far)), min(far)))
        return out

    for _ in range(rounds):
        members = assign()
        for c in range(len(centroids)):
            own = [v for _, v, m, _ in members if m == c]
            if own:
                centroids[c] = [sum(x) // len(own) for x in zip(*own)]
    return [(i, c, d, sum(x[3] for x in assign() if x[2] == c), sum(x[3] for x in assign()), centroids[c])
            for i, _, c, d in assign()]


def test_planes_give_vectors_and_inner_products_back():
    vectors = np.random.default_rng(1).integers(-LARGEST, LARGEST, size=(50, 64))
    planes = to_planes(vectors, 28)
    assert (from_planes(planes) == vectors).all()
    assert (inner_products(planes, planes[:7]) == vectors @ vectors[:7].T).all()


@pytest.mark.parametrize("k,scale", [(5, 256), (60, 4)])
def test_clusters_equal_plain_version(spark, k, scale):
    rng = random.Random(3)
    centres = [[rng.uniform(-1, 1) for _ in range(64)] for _ in range(4)]
    rows = [(i, [x + rng.gauss(0, 0.2) for x in rng.choice(centres)]) for i in range(40)]
    rows += [(100, [0.5] * 64), (100, [0.5] * 64), (101, [0.5] * 64), (None, [-1.0] * 64)]  # repeated ids and ties
    rows += [(200, None), (201, []), (202, [0.1] * 63), (203, [0.1] * 65), (204, [None] + [0.1] * 63),
             (205, [float("nan")] * 64), (206, [0.1] * 63 + [float("-inf")])]
    table = spark.createDataFrame([(i, v, "x", 1) for i, v in rows], SCHEMA).repartition(3)
    got = cluster_vectors(table, k=k, rounds=3, scale=scale).collect()
    assert sorted(map(repr, map(tuple, got))) == sorted(map(repr, plain_k_means(rows, k, 3, scale)))


def test_huge_components_and_empty_table(spark):
    rows = [(1, [1e300] * 64), (2, [-1e300] * 64), (3, [0.0] * 64)]
    table = spark.createDataFrame([(i, v, "x", 1) for i, v in rows], SCHEMA)
    got = cluster_vectors(table, k=1, rounds=1).collect()
    assert sorted(map(repr, map(tuple, got))) == sorted(map(repr, plain_k_means(rows, 1, 1, 256)))
    assert cluster_vectors(table.limit(0)).collect() == []
    assert cluster_vectors(table.where("vec_id > 5")).columns == [
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid"]
