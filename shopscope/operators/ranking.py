"""Exact global positions and ranks without a single-partition window.

``row_number() OVER (ORDER BY x)`` with no partition key moves every row to
one task.  Here the rows are range-partitioned on the full sort key (so a
value shared by a third of all rows is still split across tasks by the
tie-breaker), sorted within each partition, and numbered by their index
inside the partition.  The per-partition row counts, one number per
partition, are turned into offsets on the driver.

The numbering must not change if a lost executor's partitions are
recomputed.  It does not, as long as the input is deterministic (a read or
checkpointed table): the range partitioner samples with fixed seeds, and
the sort key is total, so a recomputed partition holds the same rows in the
same order.  The ranged table is kept in memory (spilling to disk) for the
counting job and the numbering that follows.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_INDEX_BITS = 33
# Largest distinct-value table joined back by broadcast in ``with_min_rank``.
BROADCAST_VALUES = 1_000_000
_INDEX_MASK = (1 << _INDEX_BITS) - 1


def _sort_columns(order: list) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in order]


def default_partitions(df: DataFrame) -> int:
    spark = df.sparkSession
    return max(1, int(spark.conf.get("spark.sql.shuffle.partitions", "8")))


def with_positions(df: DataFrame, order: list, position_col: str, partitions: int | None = None,
                   held: list | None = None) -> tuple[DataFrame, int]:
    """Add the 1-based position of each row in the total order ``order``.

    ``order`` must make the order total (end it with a unique key).  Returns
    the numbered DataFrame and the row count n.  The persisted ranged table
    is appended to ``held`` when given, so the caller can release it once the
    result is materialised.
    """
    parts = partitions or default_partitions(df)
    keys = _sort_columns(order)
    ranged = (
        df.repartitionByRange(parts, *keys)
        .sortWithinPartitions(*keys)
        .withColumn("_pos_id", F.monotonically_increasing_id())
        .persist(StorageLevel.MEMORY_AND_DISK)
    )
    if held is not None:
        held.append(ranged)
    counts = (
        ranged.groupBy(F.shiftright(F.col("_pos_id"), _INDEX_BITS).alias("_part"))
        .agg(F.count(F.lit(1)).alias("_rows"))
        .collect()
    )
    by_part = {int(r["_part"]): int(r["_rows"]) for r in counts}
    n = sum(by_part.values())
    top = max(by_part) if by_part else 0
    offsets, running = [], 0
    for p in range(top + 1):
        offsets.append(running)
        running += by_part.get(p, 0)
    offset_array = F.array(*[F.lit(o).cast("long") for o in offsets]) if offsets else F.array(F.lit(0).cast("long"))
    part = F.shiftright(F.col("_pos_id"), _INDEX_BITS).cast("int")
    index = F.col("_pos_id").bitwiseAND(F.lit(_INDEX_MASK))
    numbered = ranged.withColumn(
        position_col, (F.element_at(offset_array, part + 1) + index + 1).cast("long")
    ).drop("_pos_id")
    return numbered, n


def rows_at(df: DataFrame, order: list[str], positions: list[int]) -> list:
    """The values of the ``order`` columns at some 1-based positions of the total order; None beyond its ends.

    Only these columns are moved.  To put rows into a few classes by position, it
    is enough to compare each with the last row of every class.
    """
    held: list = []
    numbered, _ = with_positions(df.select(*order), order, "_position", held=held)
    found = {r["_position"]: r for r in numbered.where(F.col("_position").isin(positions)).collect()}
    for ranged in held:
        ranged.unpersist()
    return [found.get(p) for p in positions]


def with_min_rank(df: DataFrame, value_col: str, tie_key: str, rank_col: str, partitions: int | None = None,
                  held: list | None = None) -> tuple[DataFrame, int]:
    """Add ``RANK() OVER (ORDER BY value_col)``: equal values share the lowest rank.

    Positions are taken over (value, tie_key); the rank of a value is its
    smallest position, found by a grouped minimum (combined map-side, so a
    hot value costs one row per task) and joined back on the value.  The
    minimum table is broadcast when it has at most ``BROADCAST_VALUES`` rows
    (recency in days always does).
    """
    numbered, n = with_positions(df, [F.col(value_col).asc(), F.col(tie_key).asc()], "_value_pos", partitions, held)
    first = numbered.groupBy(value_col).agg(F.min("_value_pos").alias(rank_col)).persist(StorageLevel.MEMORY_AND_DISK)
    if held is not None:
        held.append(first)
    # One row per distinct value.  Broadcast it when its size is checked to be small, so a value
    # shared by many rows never funnels them into one task; otherwise join by shuffle.
    if first.count() <= BROADCAST_VALUES:
        first = F.broadcast(first)
    return numbered.join(first, value_col, "inner").drop("_value_pos"), n
