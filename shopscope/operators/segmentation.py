"""Feature scaling, K-Means clustering and value-ordered segment names.

Clustering reads the per-customer metrics (not the scores): each metric is
log-transformed with ``ln(1 + x)`` and standardised.  Every K-Means iteration
is one Spark job over the checkpointed feature table; only the k centres and
their sizes travel to the driver.
"""

from __future__ import annotations

import math
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from decimal import ROUND_HALF_UP, Decimal

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopscope.operators import rfm

METRICS = [("recency", "recency_days"), ("frequency", "frequency_orders"), ("monetary", "monetary_spend")]
FEATURES = ["z_recency", "z_frequency", "z_monetary"]

# Segment names from the lowest to the highest cluster value score.
SEGMENT_NAMES = ["Lost Customers", "At Risk Customers", "Loyalists", "Champions"]

# Start centres of the deterministic K-Means: cluster i sits at (-c, c, c).
FIXED_START_OFFSETS = [-1.5, -0.5, 0.5, 1.5]
FIXED_ROUNDS = 10
CENTRE_DECIMALS = 6

# Side of the cells that points share while K-Means looks for centres, in standard deviations.
CELL_WIDTH = 0.05
# How far centres may move before it is checked again which points could change cluster.
REACH = 0.02


class NegativeRecencyError(ValueError):
    """A recency below zero cannot be log-transformed."""


class ClusterCountError(ValueError):
    """Labelling needs exactly as many non-empty clusters as names."""


@dataclass(frozen=True)
class Scaler:
    """Mean and population deviation of ln(1 + metric), per metric."""

    mean: dict
    sd: dict

    def sd_used(self, metric: str) -> float:
        return self.sd[metric] if self.sd[metric] != 0 else 1.0

    def scale(self, metric: str, value) -> "F.Column":
        return (F.log1p(value.cast("double")) - F.lit(self.mean[metric])) / F.lit(self.sd_used(metric))


def fit_scaler(metrics: DataFrame) -> Scaler:
    """Fit means and population standard deviations of the logged metrics.

    One aggregation job; fails if any recency is negative (a customer who
    signed up after the as-of time), since ln(1 + x) is undefined below -1.
    """
    aggs = [F.min("recency_days").alias("_min_recency")]
    for name, col in METRICS:
        logged = F.log1p(F.col(col).cast("double"))
        aggs.append(F.avg(logged).alias(f"mean_{name}"))
        aggs.append(F.stddev_pop(logged).alias(f"sd_{name}"))
    row = metrics.agg(*aggs).collect()[0]
    if row["_min_recency"] is not None and row["_min_recency"] < 0:
        raise NegativeRecencyError(f"recency_days below 0 ({row['_min_recency']}); cannot log-transform")
    mean = {name: float(row[f"mean_{name}"]) if row[f"mean_{name}"] is not None else float("nan") for name, _ in METRICS}
    sd = {name: float(row[f"sd_{name}"]) if row[f"sd_{name}"] is not None else 0.0 for name, _ in METRICS}
    return Scaler(mean=mean, sd=sd)


def scaler_table(spark, scaler: Scaler) -> DataFrame:
    """The fitted scaler as rows: metric, mean, sd, sd_used."""
    schema = T.StructType([
        T.StructField("metric", T.StringType()),
        T.StructField("mean", T.DoubleType()),
        T.StructField("sd", T.DoubleType()),
        T.StructField("sd_used", T.DoubleType()),
    ])
    rows = [(name, scaler.mean[name], scaler.sd[name], scaler.sd_used(name)) for name, _ in METRICS]
    return spark.createDataFrame(rows, schema)


def rfm_features(metrics: DataFrame, scaler: Scaler) -> DataFrame:
    """Standardised log features per customer: z_recency, z_frequency, z_monetary."""
    return metrics.select(
        "customer_id",
        *[scaler.scale(name, F.col(col)).alias(f"z_{name}") for name, col in METRICS],
    )


def _squared_distances(centres: list[tuple[float, float, float]]) -> list:
    """Squared distance of each point to every centre."""
    return [sum((F.col(feat) - F.lit(c)) * (F.col(feat) - F.lit(c)) for feat, c in zip(FEATURES, centre)) for centre in centres]


def _nearest(centres: list[tuple[float, float, float]]):
    """Cluster id of the nearest centre; equal distances go to the lower id."""
    dists = _squared_distances(centres)
    best_id = F.lit(0)
    best_d = dists[0]
    for i in range(1, len(dists)):
        closer = dists[i] < best_d
        best_id = F.when(closer, F.lit(i)).otherwise(best_id)
        best_d = F.when(closer, dists[i]).otherwise(best_d)
    return best_id.cast("int")


def assign(features: DataFrame, centres: list[tuple[float, float, float]]) -> DataFrame:
    """Assign every customer to its nearest centre (column kmeans_cluster)."""
    return features.withColumn("kmeans_cluster", _nearest(centres))


def _cluster_means(assigned: DataFrame, decimals: int | None, k: int = 4) -> dict:
    """Mean feature vector and size of each non-empty cluster.

    With k clusters this is one global aggregation of k x 4 conditional sums:
    each task sends a single row, and no shuffle by cluster is needed.
    """
    aggs = []
    for i in range(k):
        member = F.col("kmeans_cluster") == F.lit(i)
        aggs.append(F.sum(F.when(member, 1).otherwise(0)).alias(f"n{i}"))
        for feat in FEATURES:
            aggs.append(F.sum(F.when(member, F.col(feat))).alias(f"{feat}{i}"))
    row = assigned.agg(*aggs).collect()[0]
    out = {}
    for i in range(k):
        size = int(row[f"n{i}"] or 0)
        if size == 0:
            continue
        means = []
        for feat in FEATURES:
            mean = float(row[f"{feat}{i}"]) / size
            means.append(_round_half_away(mean, decimals) if decimals is not None else mean)
        out[i] = (*means, size)
    return out


def _round_half_away(value: float, decimals: int) -> float:
    """Round half away from zero on the shortest decimal form of the double."""
    return float(Decimal(repr(value)).quantize(Decimal(1).scaleb(-decimals), rounding=ROUND_HALF_UP))


@dataclass(frozen=True)
class FixedKMeansResult:
    assignment: DataFrame  # customer_id, kmeans_cluster
    centres: list  # centres after the last round, one (r, f, m) per cluster


def kmeans_fixed(features: DataFrame, rounds: int = FIXED_ROUNDS) -> FixedKMeansResult:
    """Deterministic Lloyd K-Means with four clusters, reproducible on any engine.

    Start centres are (-c, c, c) for c in -1.5, -0.5, 0.5, 1.5.  Each round
    assigns every point to the nearest centre (ties to the lower id) and moves
    each centre to the mean of its points, rounded half away from zero to six
    decimals; an empty cluster keeps its centre.  A last assignment uses the
    final centres.
    """
    centres = [(-c, c, c) for c in FIXED_START_OFFSETS]
    for _ in range(rounds):
        means = _cluster_means(assign(features, centres), CENTRE_DECIMALS, len(centres))
        centres = [means[i][:3] if i in means else centres[i] for i in range(len(centres))]
    final = assign(features, centres).select("customer_id", "kmeans_cluster")
    return FixedKMeansResult(assignment=final, centres=centres)


def cluster_centres(features: DataFrame, result: FixedKMeansResult) -> DataFrame:
    """Centre, member count and within-cluster cost of each cluster (empty ones too)."""
    spark = features.sparkSession
    centres = result.centres
    assigned = features.join(result.assignment, "customer_id")
    rows = [(i, *centres[i]) for i in range(len(centres))]
    centre_df = spark.createDataFrame(
        rows, "kmeans_cluster int, centre_recency double, centre_frequency double, centre_monetary double"
    )
    sq = None
    for feat, cname in zip(FEATURES, ["centre_recency", "centre_frequency", "centre_monetary"]):
        term = (F.col(feat) - F.col(cname)) * (F.col(feat) - F.col(cname))
        sq = term if sq is None else sq + term
    # The centre table has k rows: a broadcast of a fixed, tiny size.
    per_cluster = (
        assigned.join(F.broadcast(centre_df), "kmeans_cluster")
        .groupBy("kmeans_cluster")
        .agg(F.count(F.lit(1)).alias("members"), F.sum(sq).alias("cost"))
    )
    return centre_df.join(F.broadcast(per_cluster), "kmeans_cluster", "left").select(
        "kmeans_cluster",
        "centre_recency",
        "centre_frequency",
        "centre_monetary",
        F.coalesce(F.col("members"), F.lit(0)).cast("long").alias("members"),
        F.coalesce(F.col("cost"), F.lit(0.0)).cast("double").alias("cost"),
    ).orderBy("kmeans_cluster")


def _squared_distance_to(centres: dict):
    """Squared distance of each point to the centre of its own cluster."""
    total = None
    for j, feat in enumerate(FEATURES):
        centre = None
        for cid, values in centres.items():
            cond = F.col("kmeans_cluster") == F.lit(cid)
            centre = F.when(cond, F.lit(values[j])) if centre is None else centre.when(cond, F.lit(values[j]))
        term = F.col(feat) - centre
        total = term * term if total is None else total + term * term
    return total


def assignment_cost(features: DataFrame, assignment: DataFrame) -> float:
    """Sum of squared distances of points to the mean of their own cluster.

    The k means are one small aggregation; the cost is a second pass with the
    means as literals, so no cluster is ever gathered into one task.
    """
    assigned = features.join(assignment, "customer_id")
    means = _cluster_means(assigned, None, 4)
    value = assigned.select(_squared_distance_to(means).alias("d")).agg(F.sum("d")).collect()[0][0]
    return float(value or 0.0)


class NotConvergedError(RuntimeError):
    """K-Means refinement ended before the assignment was stable."""


def _joined_means(a: dict, b: dict) -> dict:
    """Mean and size of each cluster over two separate sets of points."""
    out = {}
    for i in {*a, *b}:
        parts = [m[i] for m in (a, b) if i in m]
        size = sum(m[3] for m in parts)
        out[i] = (*(sum(m[j] * m[3] for m in parts) / size for j in range(3)), size)
    return out


def _stable_centres(features: DataFrame, centres: list, max_rounds: int) -> list:
    """Exact Lloyd steps over all points from ``centres`` until no point changes cluster.

    While no centre has moved by more than ``REACH``, a point that is nearer to
    its own centre than to any other by over twice that stays where it is.  Such
    points are added up once, and each step reads only the few others.
    """
    k, anchor, loose = len(centres), centres, None
    try:
        for _ in range(max_rounds):
            if loose is None or max(map(math.dist, anchor, centres)) > REACH:
                if loose is not None:
                    loose.unpersist()
                anchor = centres
                nearest = F.sort_array(F.array(*_squared_distances(anchor)))
                may_move = F.coalesce(F.sqrt(F.get(nearest, F.lit(1))) - F.sqrt(nearest[0]) <= 2 * REACH, F.lit(False))
                settled = _cluster_means(assign(features.where(~may_move), anchor), None, k)
                loose = features.where(may_move).select(*FEATURES).coalesce(
                    features.sparkSession.sparkContext.defaultParallelism).persist(StorageLevel.MEMORY_AND_DISK)
            means = _joined_means(settled, _cluster_means(assign(loose, centres), None, k))
            if len(means) < k:
                return centres
            moved = [means[i][:3] for i in range(k)]
            if max(map(math.dist, anchor, moved)) <= REACH and loose.where(_nearest(centres) != _nearest(moved)).isEmpty():
                return moved
            centres = moved
    finally:
        if loose is not None:
            loose.unpersist()
    raise NotConvergedError(f"customers still change cluster after {max_rounds} rounds")


def lloyd_until_stable(features: DataFrame, assignment: DataFrame, k: int, max_rounds: int = 1000) -> DataFrame:
    """Refine an assignment with exact Lloyd steps until no point changes cluster.

    The result is a fixed point: every point is nearest to the mean of its own
    cluster.  An assignment follows from the k means before it, so each step
    carries only these; the customers are read, never rewritten.  Raises
    ``NotConvergedError`` if points still move after ``max_rounds``.
    """
    means = _cluster_means(features.join(assignment, "customer_id"), None, k)
    if len(means) < k:
        return assignment.select("customer_id", "kmeans_cluster")
    centres = _stable_centres(features, [means[i][:3] for i in range(k)], max_rounds)
    return assign(features, centres).select("customer_id", "kmeans_cluster")


def point_cells(features: DataFrame, width: float = CELL_WIDTH) -> DataFrame:
    """The mean and number of the points in each cell of a grid.

    Every point counts.  There are at most as many rows as cells in the range of
    the standardised features, however many points there are.
    """
    cells = [F.floor(F.col(feat) / width).alias(f"_{feat}") for feat in FEATURES]
    return features.groupBy(*cells).agg(
        *[F.avg(feat).alias(feat) for feat in FEATURES], F.count(F.lit(1)).cast("double").alias("points")).select(*FEATURES, "points")


def kmeans_best_of_starts(features: DataFrame, k: int = 4, seed: int = 42, n_init: int = 10, max_iter: int = 300,
                          parallel_starts: int = 1) -> DataFrame:
    """MLlib K-Means from ``n_init`` seeds (``seed`` upward); the lowest-cost run is kept.

    Points that nearly coincide move together through the starts: each start
    fits the weighted means of small cells, which hold every point.  The cost of
    each run is then taken over the points themselves.  The kept run is refined
    over all points to a Lloyd fixed point, so every customer sits in the
    cluster whose mean is nearest.  Cluster numbering is arbitrary.
    ``parallel_starts`` > 1 fits several starts at once from threads, which
    helps when one fit cannot fill the cluster.
    """
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import VectorAssembler

    vectors = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(point_cells(features)).select("features", "points")
    # Not persisted here: MLlib then holds the points ready for use during each fit.  It would decode the rows
    # of a persisted table again in every iteration, which takes far longer than the distances.
    vectors = vectors.checkpoint(eager=True)

    def fit(seed: int) -> list[tuple[float, ...]]:
        model = KMeans(k=k, seed=seed, maxIter=max_iter, featuresCol="features", weightCol="points").fit(vectors)
        return [tuple(map(float, centre)) for centre in model.clusterCenters()]

    # The starts are independent: their jobs may be submitted from several threads and share the executors.
    seeds = list(range(seed, seed + n_init))
    with ThreadPoolExecutor(max_workers=min(parallel_starts, len(seeds))) as pool:
        runs = [centres for centres in pool.map(fit, seeds) if len(centres) == k]
    if not runs:
        raise ClusterCountError(f"no start produced {k} clusters")
    costs = features.agg(*[F.sum(F.array_min(F.array(*_squared_distances(centres)))) for centres in runs]).collect()[0]
    best = min(range(len(runs)), key=lambda i: costs[i])
    refined = assign(features, _stable_centres(features, runs[best], 1000)).select("customer_id", "kmeans_cluster")
    used = refined.select("kmeans_cluster").distinct().count()
    if used != k:
        raise ClusterCountError(f"K-Means left {k - used} of {k} clusters empty")
    return refined


def cluster_profiles(assignment: DataFrame, metrics: DataFrame, scaler: Scaler) -> DataFrame:
    """Size, raw metric means and value score per non-empty cluster.

    cluster_score = zF + zM - zR, the scaler applied to ln(1 + mean metric):
    the logs are of the cluster means, not means of the logs.
    """
    joined = metrics.join(assignment, "customer_id")
    prof = joined.groupBy("kmeans_cluster").agg(
        F.count(F.lit(1)).alias("customers"),
        F.avg(F.col("recency_days").cast("double")).alias("avg_recency"),
        F.avg(F.col("frequency_orders").cast("double")).alias("avg_frequency"),
        F.avg("monetary_spend").cast("double").alias("avg_monetary"),
    )
    score = (
        scaler.scale("frequency", F.col("avg_frequency"))
        + scaler.scale("monetary", F.col("avg_monetary"))
        - scaler.scale("recency", F.col("avg_recency"))
    )
    return prof.select(
        F.col("kmeans_cluster").cast("int").alias("kmeans_cluster"),
        F.col("customers").cast("long").alias("customers"),
        "avg_recency",
        "avg_frequency",
        "avg_monetary",
        score.alias("cluster_score"),
    )


def segment_labels(profiles: DataFrame, names=SEGMENT_NAMES) -> DataFrame:
    """Name clusters by value: lowest score first gets the first name.

    Fails unless exactly ``len(names)`` clusters have customers.  Equal scores
    go to the lower cluster id first.
    """
    spark = profiles.sparkSession
    rows = profiles.select("kmeans_cluster", "cluster_score").collect()
    if len(rows) != len(names):
        raise ClusterCountError(f"expected {len(names)} non-empty clusters, found {len(rows)}")
    ordered = sorted(rows, key=lambda r: (r["cluster_score"], r["kmeans_cluster"]))
    out = [(int(r["kmeans_cluster"]), float(r["cluster_score"]), names[i]) for i, r in enumerate(ordered)]
    return spark.createDataFrame(out, "kmeans_cluster int, cluster_score double, customer_segment string")


def customer_segments(current: DataFrame, scores: DataFrame, assignment: DataFrame, labels: DataFrame) -> DataFrame:
    """The processed customer dimension: attributes, metrics, scores, cluster, segment.

    Three customer-grained tables join on customer_id; the label table has
    one row per cluster and is broadcast.
    """
    attrs = current.select("customer_id", "name", "email", "signup_date", "country")
    joined = (
        scores.join(attrs, "customer_id", "inner")
        .join(assignment, "customer_id", "inner")
        .join(F.broadcast(labels.select("kmeans_cluster", "customer_segment")), "kmeans_cluster", "inner")
    )
    return joined.select(
        "customer_id", "name", "email", "signup_date", "country",
        "recency_days", "frequency_orders", "monetary_spend",
        "r_score", "f_score", "m_score", "rfm_cell", "rfm_score",
        F.col("kmeans_cluster").cast("int").alias("kmeans_cluster"),
        "customer_segment",
    )


def segment_sizes(segments: DataFrame) -> DataFrame:
    """Customers per (cluster, segment) pair, to watch segment drift between runs."""
    return segments.groupBy("kmeans_cluster", "customer_segment").agg(F.count(F.lit(1)).alias("customers"))


def segment_customers(current: DataFrame, clean: DataFrame, k: int = 4, seed: int = 42, n_init: int = 10,
                      method: str = "mllib") -> DataFrame:
    """The whole segmentation: metrics, quintile scores, scaled features, clusters, names.

    ``current`` holds one row per customer (customer_id, name, email,
    signup_date, country) and ``clean`` one valid row per order.  Clustering
    uses the metrics, not the scores.  ``method`` is "mllib" (best of
    ``n_init`` seeded MLlib starts) or "fixed" (deterministic Lloyd, four
    clusters).  Returns the 15-column processed customer dimension.
    """
    ref = rfm.reference_time(clean)
    metrics = rfm.rfm_metrics_all(current, clean, ref).checkpoint(eager=True)
    scores = rfm.rfm_scores_quantile(metrics)
    scaler = fit_scaler(metrics)
    features = rfm_features(metrics, scaler).checkpoint(eager=True)
    if method == "fixed":
        if k != len(FIXED_START_OFFSETS):
            raise ValueError("the fixed method clusters into four groups")
        assignment = kmeans_fixed(features).assignment
    elif method == "mllib":
        assignment = kmeans_best_of_starts(features, k=k, seed=seed, n_init=n_init)
    else:
        raise ValueError(f"unknown method {method!r}")
    labels = segment_labels(cluster_profiles(assignment, metrics, scaler))
    return customer_segments(current, scores, assignment, labels)
