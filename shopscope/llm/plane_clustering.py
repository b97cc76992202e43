"""K-means over integer vectors whose distances come from counted bits.

Vectors of 64 components are kept as bit planes: plane ``b`` is one 64-bit word
that holds bit ``b`` of every component.  The inner product with a centroid is
the sum, over all pairs of their planes, of the bits that both planes have,
weighted by what the two planes stand for.  All of it is whole numbers, so any
partitioning of the table gives the same clusters.

Each round is one pass over the table.  A task adds up its own vectors for each
cluster, so a round shuffles one row per task and cluster, and only the sums of
the clusters reach the driver.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopscope.llm.tables import read, written
from shopscope.llm.top_k_search import integer_matrix

#: Number of components: the bits of one word.
WIDTH = 64

#: Components are kept within this bound, so that every squared distance fits a long.
LARGEST = (1 << 27) - 1

_LONGEST = (1 << 63) - 1


def to_planes(vectors: np.ndarray, n_planes: int) -> np.ndarray:
    """The bit planes of integer vectors in two's complement, one row of words per vector."""
    bits = (vectors[:, None, :] >> np.arange(n_planes)[:, None]) & 1
    return np.packbits(bits.astype(np.uint8), axis=2, bitorder="little").view("<u8")[:, :, 0]


def from_planes(planes: np.ndarray) -> np.ndarray:
    """The integer vectors of bit planes."""
    bits = np.unpackbits(np.ascontiguousarray(planes)[:, :, None].view(np.uint8), axis=2, bitorder="little")
    return np.einsum("npc,p->nc", bits, plane_weights(planes.shape[1]))


def plane_weights(n_planes: int) -> np.ndarray:
    """What a bit of each plane stands for; the last plane holds the signs."""
    weights = np.left_shift(np.int64(1), np.arange(n_planes, dtype=np.int64))
    weights[-1] = -weights[-1]
    return weights


def inner_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Exact inner products of each pair of vectors, given as planes."""
    weights = plane_weights(left.shape[1])
    total = np.zeros((len(left), len(right)), dtype=np.int64)
    for own, own_weight in zip(left.T, weights):
        shared = np.zeros_like(total)
        for other, other_weight in zip(right.T, weights):
            shared += other_weight * np.bitwise_count(own[:, None] & other)
        total += own_weight * shared
    return total


def nearest(planes: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest centroid of each vector, ties to the smaller number, and the squared distance."""
    target = to_planes(centroids, planes.shape[1])
    own = np.einsum("nc,nc->n", *[from_planes(planes)] * 2)
    distances = own[:, None] - 2 * inner_products(planes, target) + (centroids * centroids).sum(axis=1)
    cluster = distances.argmin(axis=1)
    return cluster, distances[np.arange(len(planes)), cluster]


def _plane_rows(batch: pa.RecordBatch, n_planes: int) -> np.ndarray:
    return batch.column(1).flatten().to_numpy().view(np.uint64).reshape(-1, n_planes)


def pack_vectors(vectors: DataFrame, id_col: str, vector_col: str, scale: int) -> tuple[DataFrame, int]:
    """The usable vectors as ``vec_id, planes``, and the number of planes that hold every component."""
    usable = vectors.select(F.col(id_col).alias("vec_id"), F.col(vector_col).alias("v")).where(
        (F.size("v") == WIDTH) & F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))))
    largest = usable.agg(F.max(F.array_max(F.transform("v", F.abs)))).first()[0] or 0.0
    n_planes = int(min(largest * scale + 1, LARGEST)).bit_length() + 1
    id_type = vectors.schema[id_col].dataType.simpleString()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            whole = np.clip(integer_matrix(pa.chunked_array([batch.column(1)]), WIDTH, scale), -LARGEST, LARGEST)
            planes = to_planes(whole.astype(np.int64), n_planes).view(np.int64)
            offsets = np.arange(0, planes.size + 1, n_planes, dtype=np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.ListArray.from_arrays(offsets, planes.ravel())], ["vec_id", "planes"])

    return written(usable.mapInArrow(pack, f"vec_id {id_type}, planes array<long>"), "bit_planes"), n_planes


def cluster_sums(packed: DataFrame, n_planes: int, centroids: np.ndarray) -> dict[int, tuple[int, list[int]]]:
    """Size and componentwise sum of the vectors nearest to each centroid."""
    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(len(centroids), dtype=np.int64)
        sums = np.zeros(centroids.shape, dtype=np.int64)
        for batch in batches:
            planes = _plane_rows(batch, n_planes)
            cluster, _ = nearest(planes, centroids)
            counts += np.bincount(cluster, minlength=len(centroids))
            np.add.at(sums, cluster, from_planes(planes))
        offsets = np.arange(0, sums.size + 1, WIDTH, dtype=np.int32)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(centroids))), pa.array(counts),
                                          pa.ListArray.from_arrays(offsets, sums.ravel())], ["cluster", "n", "sums"])

    partial = packed.mapInArrow(add_up, "cluster long, n long, sums array<long>")
    total = partial.groupBy("cluster").agg(
        F.sum("n").alias("n"), F.array(*[F.sum(F.col("sums")[i]) for i in range(WIDTH)]).alias("sums"))
    return {r.cluster: (r.n, r.sums) for r in total.collect()}


def cluster_vectors(vectors: DataFrame, k: int = 40, rounds: int = 5, seed: int = 2, scale: int = 256,
                    id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """Cluster of every vector after ``rounds`` rounds of k-means.

    Components are turned into floor(``scale`` * x) first.  The ``k`` vectors whose
    ids hash lowest are the first centroids.  Each round assigns every vector to the
    nearest centroid, ties to the smaller number, and moves the centroids to the
    floor of the mean; an empty cluster keeps its centroid.

    Returns ``vec_id, cluster, distance, cluster_inertia, inertia, centroid``: the
    squared distance to the final centroid, its sum over the cluster and over all,
    and the centroid's components.  Rows that repeat an id are vectors of their own.
    Vectors that are null, do not have 64 components or hold a null or non-finite one
    take no part.  Integer components beyond 2 ** 27 are set to that bound, and
    sums beyond the range of a long to its end.  With fewer than ``k`` vectors, each
    one starts a cluster.  Other columns are ignored.
    """
    packed, n_planes = pack_vectors(vectors, id_col, vector_col, scale)
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))), 256)
    first = packed.select(digest.alias("digest"), "planes").orderBy("digest", "planes").limit(k).collect()
    spark, id_type = vectors.sparkSession, packed.schema["vec_id"].dataType.simpleString()
    if not first:
        return spark.createDataFrame([], f"vec_id {id_type}, cluster int, distance long, cluster_inertia long, "
                                         "inertia long, centroid array<long>")
    centroids = from_planes(np.array([r.planes for r in first], dtype=np.int64).view(np.uint64))
    for _ in range(rounds):
        for number, (n, sums) in cluster_sums(packed, n_planes, centroids).items():
            if n:
                centroids[number] = [x // n for x in sums]

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cluster, distance = nearest(_plane_rows(batch, n_planes), centroids)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(cluster.astype(np.int32)), pa.array(distance)], ["vec_id", "cluster", "distance"])

    assigned = written(packed.mapInArrow(assign, f"vec_id {id_type}, cluster int, distance long"), "clustered_vectors")
    inertia = {r.cluster: int(r.total) for r in assigned.groupBy("cluster").agg(
        F.sum(F.col("distance").cast("decimal(38,0)")).alias("total")).collect()}
    total = min(sum(inertia.values()), _LONGEST)
    clusters = spark.createDataFrame(
        [(number, min(own, _LONGEST), total, centroids[number].tolist()) for number, own in inertia.items()],
        "cluster int, cluster_inertia long, inertia long, centroid array<long>")
    return assigned.join(F.broadcast(clusters), "cluster").select(  # one row for each of k clusters
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid")


def cluster_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Forty clusters of all usable ``embeddings`` of a folder, with a digest of each centroid."""
    digest = F.sha2(F.array_join(F.col("centroid").cast("array<string>"), ","), 256)
    return cluster_vectors(read(spark, folder, "embeddings")).withColumn("centroid_sha256", digest).drop("centroid")
