"""Scaling, K-Means and labelling properties."""

from __future__ import annotations

import random

import pytest
from pyspark.ml.clustering import KMeans
from pyspark.sql import functions as F

from shopscope.operators import segmentation as S
from shopscope.plans.workspace import workspace


def _points(spark, centres, per, spread, seed=5):
    rng = random.Random(seed)
    rows = []
    for c, (x, y, z) in enumerate(centres):
        for i in range(per):
            rows.append((f"C{c}_{i:04d}", x + rng.uniform(-spread, spread), y + rng.uniform(-spread, spread),
                         z + rng.uniform(-spread, spread), c))
    return spark.createDataFrame(rows, "customer_id string, z_recency double, z_frequency double, z_monetary double, truth int")


def test_learned_kmeans_recovers_separated_groups(spark):
    pts = _points(spark, [(-3, 3, 3), (3, -3, -3), (3, 3, -3), (-3, -3, 3)], 60, 0.5)
    got = S.kmeans_best_of_starts(pts.drop("truth"), k=4, n_init=3, max_iter=50)
    pairs = got.join(pts, "customer_id").select("truth", "kmeans_cluster").distinct().collect()
    assert len(pairs) == 4
    assert len({p.truth for p in pairs}) == 4 and len({p.kmeans_cluster for p in pairs}) == 4


def test_learned_assignment_is_a_fixed_point(spark):
    pts = _points(spark, [(0, 0, 0), (1, 1, 1), (2, 0, 1), (0, 2, 2)], 40, 0.9, seed=11).drop("truth")
    got = S.kmeans_best_of_starts(pts, k=4, n_init=2, max_iter=20)
    rows = got.join(pts, "customer_id").collect()
    means = {}
    for r in rows:
        m = means.setdefault(r.kmeans_cluster, [0.0, 0.0, 0.0, 0])
        m[0] += r.z_recency
        m[1] += r.z_frequency
        m[2] += r.z_monetary
        m[3] += 1
    centres = {k: (v[0] / v[3], v[1] / v[3], v[2] / v[3]) for k, v in means.items()}
    for r in rows:
        p = (r.z_recency, r.z_frequency, r.z_monetary)
        d = {k: sum((a - b) ** 2 for a, b in zip(p, c)) for k, c in centres.items()}
        assert d[r.kmeans_cluster] <= min(d.values()) + 1e-9


def test_each_start_leaves_holding_the_points_to_the_fit(spark, monkeypatch):
    given, fit = [], KMeans.fit
    monkeypatch.setattr(KMeans, "fit", lambda self, points: given.append(points.storageLevel.useMemory) or fit(self, points))
    pts = _points(spark, [(-3, 3, 3), (3, -3, -3), (3, 3, -3), (-3, -3, 3)], 20, 0.5).drop("truth")
    S.kmeans_best_of_starts(pts, k=4, n_init=3, max_iter=20)
    assert given == [False] * 3


def test_each_start_weighs_points_that_nearly_coincide(spark, monkeypatch):
    given, fit = [], KMeans.fit
    monkeypatch.setattr(KMeans, "fit", lambda self, cells: given.append(cells.agg(F.count("*"), F.sum("points")).first()) or fit(self, cells))
    pts = _points(spark, [(-3, 3, 3), (3, -3, -3), (3, 3, -3), (-3, -3, 3)], 500, 0.01).drop("truth")
    S.kmeans_best_of_starts(pts, k=4, n_init=2, max_iter=20)
    assert [total for _, total in given] == [2000, 2000]
    assert all(cells <= 4 * 2 ** 3 for cells, _ in given)


def test_refinement_ends_where_plain_lloyd_steps_end(spark):
    pts = _points(spark, [(0, 0, 0), (1, 1, 1), (2, 0, 1), (0, 2, 2)], 60, 1.1, seed=3)
    got = S.lloyd_until_stable(pts, pts.select("customer_id", F.col("truth").alias("kmeans_cluster")), 4)
    rows = [((r.z_recency, r.z_frequency, r.z_monetary), r.truth, r.customer_id) for r in pts.collect()]
    now, before = [truth for _, truth, _ in rows], None
    while now != before:
        members = [[p for (p, _, _), c in zip(rows, now) if c == i] for i in range(4)]
        centres = [[sum(xs) / len(xs) for xs in zip(*m)] for m in members]
        before, now = now, [min(range(4), key=lambda i: sum((a - b) ** 2 for a, b in zip(p, centres[i]))) for p, _, _ in rows]
    assert {r.customer_id: r.kmeans_cluster for r in got.collect()} == {r[2]: c for r, c in zip(rows, now)}


def test_fixed_kmeans_is_deterministic(spark):
    pts = _points(spark, [(-1.5, -1.5, -1.5), (1.5, 1.5, 1.5)], 30, 0.4).drop("truth")
    a = S.kmeans_fixed(pts)
    b = S.kmeans_fixed(pts.repartition(3))
    assert sorted(map(tuple, a.assignment.collect())) == sorted(map(tuple, b.assignment.collect()))
    assert a.centres == b.centres


def test_labels_survive_renumbering(spark):
    profiles = spark.createDataFrame(
        [(0, 10, 1.0, 1.0, 1.0, 0.5), (1, 10, 1.0, 1.0, 1.0, -2.0), (2, 10, 1.0, 1.0, 1.0, 3.0), (3, 10, 1.0, 1.0, 1.0, 1.0)],
        "kmeans_cluster int, customers bigint, avg_recency double, avg_frequency double, avg_monetary double, cluster_score double",
    )
    renumbered = profiles.withColumn("kmeans_cluster", (F.col("kmeans_cluster") + 2) % 4)
    def name(df):
        return {r.cluster_score: r.customer_segment for r in S.segment_labels(df).collect()}

    assert name(profiles) == name(renumbered) == {
        -2.0: "Lost Customers", 0.5: "At Risk Customers", 1.0: "Loyalists", 3.0: "Champions"}


def test_labelling_needs_four_clusters(spark):
    profiles = spark.createDataFrame([(0, 1.0), (1, 2.0)], "kmeans_cluster int, cluster_score double")
    with pytest.raises(S.ClusterCountError):
        S.segment_labels(profiles)


def test_negative_recency_cannot_be_scaled(spark):
    metrics = spark.createDataFrame([("C1", -3, 0, 0.0), ("C2", 5, 1, 10.0)],
                                    "customer_id string, recency_days int, frequency_orders int, monetary_spend double")
    with pytest.raises(S.NegativeRecencyError):
        S.fit_scaler(metrics)


def test_constant_feature_scales_to_zero(spark):
    metrics = spark.createDataFrame([("C1", 3, 2, 10.0), ("C2", 5, 2, 30.0), ("C3", 9, 2, 20.0)],
                                    "customer_id string, recency_days int, frequency_orders int, monetary_spend double")
    scaler = S.fit_scaler(metrics)
    assert scaler.sd["frequency"] == 0 and scaler.sd_used("frequency") == 1
    assert {r.z_frequency for r in S.rfm_features(metrics, scaler).collect()} == {0.0}


def test_learned_clusters_cost_no_more_than_fixed(spark, data_root):
    ws = workspace(spark, f"{data_root}/sf0.001")
    learned = S.kmeans_best_of_starts(ws.features)
    assert learned.select("kmeans_cluster").distinct().count() == 4
    assert learned.count() == ws.features.count()
    fixed_cost = S.assignment_cost(ws.features, ws.fixed_kmeans.assignment)
    assert S.assignment_cost(ws.features, learned) <= 1.01 * fixed_cost


def test_one_call_segmentation_matches_workspace(spark, data_root):
    ws = workspace(spark, f"{data_root}/sf0.001")
    got = S.segment_customers(ws.current, ws.clean, method="fixed")
    assert got.columns == ws.segments.columns
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, ws.segments.collect()))
