"""Exact top-k search by inner product with MaxScore pruning.

Each vector component is a query term whose posting list is that component of
every candidate.  Candidates are dealt into shards of bounded size, queries
into blocks, and each (shard, block) pair is one small task.  There the terms
of a query are split by their score bounds: terms that together cannot lift a
candidate into the current top k are non-essential.  The essential terms are
added up for all candidates of the shard; the others are probed, largest bound
first, only for candidates that can still reach the top k.  The best of each
shard are merged at the end.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopscope.llm.tables import read

#: Candidates of one shard and queries of one block; together they bound a task.
SHARD_ROWS = 4096
BLOCK_ROWS = 4096

_EXACT = 2.0 ** 53
_LONG = np.iinfo(np.int64)


def integer_matrix(vectors: pa.ChunkedArray, width: int, scale: int) -> np.ndarray:
    """floor(scale * x) of every component as float64; shorter vectors are filled up with zeros."""
    flat = vectors.combine_chunks()
    if isinstance(flat, pa.ChunkedArray):
        flat = flat.chunk(0)
    lengths = flat.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
    values = np.floor(flat.flatten().to_numpy(zero_copy_only=False).astype(np.float64) * scale)
    out = np.zeros((len(lengths), width))
    out[np.arange(width) < lengths[:, None]] = values
    return out


def max_score(candidates: np.ndarray, ids: np.ndarray, queries: np.ndarray, own: np.ndarray, k: int) -> list[tuple]:
    """(query position, candidate id, score) of the k best candidates of each query in one shard.

    ``own`` holds the id that each query must not find.  Ties go to smaller ids.
    """
    bound = np.abs(candidates).max(initial=0) * np.abs(queries).max(initial=0) * candidates.shape[1]
    if bound >= _EXACT:  # too large for float64: Python's integers are exact at any size
        whole = np.vectorize(int, otypes=[object])
        candidates, queries = (whole(x) if x.size else x.astype(object) for x in (candidates, queries))
    low, high = candidates.min(axis=0), candidates.max(axis=0)
    seeds = min(len(ids), max(16 * k, 64))
    first = candidates[:seeds] @ queries.T
    found = []
    for j, q in enumerate(queries):
        known = np.sort(first[ids[:seeds] != own[j], j])
        threshold = known[-k] if len(known) >= k else -math.inf
        most, least = np.maximum(q * low, q * high), np.minimum(q * low, q * high)
        order = np.argsort(most - least, kind="stable")
        reachable = least.sum() + np.cumsum((most - least)[order])
        optional = order[:int(np.count_nonzero(reachable < threshold))]
        essential = q.copy()
        essential[optional] = 0
        upper = candidates @ essential + most[optional].sum()
        alive = np.flatnonzero((upper >= threshold) & (ids != own[j]))
        upper = upper[alive]
        for term in optional[::-1]:
            upper = upper + candidates[alive, term] * q[term] - most[term]
            keep = upper >= threshold
            alive, upper = alive[keep], upper[keep]
        best = sorted(zip((-upper).tolist(), ids[alive].tolist()))[:k] if len(alive) <= 4 * k else [
            (-upper[i], ids[alive[i]]) for i in np.lexsort((ids[alive], -upper))[:k]]
        found.extend((j, int(i), min(max(int(-s), _LONG.min), _LONG.max)) for s, i in best)
    return found


def top_k_search(vectors: DataFrame, queries: Column, k: int = 5, scale: int = 256,
                 id_col: str = "vec_id", vector_col: str = "embedding",
                 shard_rows: int = SHARD_ROWS, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """The k rows with the highest integer inner product for every row that ``queries`` selects.

    Components are turned into floor(``scale`` * x) first.  Returns
    ``query_id, rank, vec_id, score``; equal scores rank by smaller ``vec_id``, and
    a query never finds its own id.  Rows with a null id, a null vector or a null
    or non-finite component take no part.  A shorter vector counts as filled up
    with zeros.  Scores beyond the range of a long are set to its nearest end.
    """
    usable = vectors.select(
        F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("v"), queries.alias("is_query")).where(
        F.col("id").isNotNull() & F.col("v").isNotNull()
        & F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))))
    n, n_queries = usable.agg(F.count("*"), F.count_if("is_query")).first()
    shards, blocks = max(1, math.ceil(n / shard_rows)), max(1, math.ceil(n_queries / block_rows))

    def dealt(df: DataFrame, own: str, own_n: int, other: str, other_n: int) -> DataFrame:
        """Each row in its own shard or block, once for every block or shard that it meets."""
        return df.select("id", "v", F.pmod(F.xxhash64("id"), F.lit(own_n)).cast("int").alias(own),
                         F.explode(F.sequence(F.lit(0), F.lit(other_n - 1))).alias(other)).groupBy("shard", "block")

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        rows = []
        if left.num_rows and right.num_rows:
            width = max(max(t["v"].combine_chunks().value_lengths().to_pylist()) for t in (left, right))
            ids, own = left["id"].to_numpy(), right["id"].to_numpy()
            rows = max_score(integer_matrix(left["v"], width, scale), ids,
                             integer_matrix(right["v"], width, scale), own, k)
            rows = [(own[j], i, s) for j, i, s in rows]
        columns = list(zip(*rows)) or [(), (), ()]
        return pa.table({name: pa.array(x, pa.int64()) for name, x in zip(("query_id", "vec_id", "score"), columns)})

    best = dealt(usable, "shard", shards, "block", blocks).cogroup(
        dealt(usable.where("is_query"), "block", blocks, "shard", shards)).applyInArrow(
        search, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The five best matches of every fiftieth vector of ``embeddings`` among all its rows."""
    return top_k_search(read(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0)
