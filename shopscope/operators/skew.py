"""Joins that split hot keys off before shuffling.

A single customer id (a shared guest account, say) can hold a third of all
orders.  In a shuffle join every row of that id lands in one task.  Here the
hot ids are found first with the heavy-hitter sketch (at most
``1 / min_share`` ids, a bounded list), their rows join a broadcast of just
their dimension rows, and only the remaining rows are shuffled.  The two
parts are disjoint, so their union is the join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopscope.operators.approx import heavy_hitter_customers

DEFAULT_HOT_SHARE = 0.01


def hot_keys(fact: DataFrame, key: str = "customer_id", min_share: float = DEFAULT_HOT_SHARE) -> list:
    """Key values holding at least ``min_share`` of the rows (at most about 1 / min_share)."""
    keyed = fact.select(F.col(key).alias("customer_id"))
    return [r.customer_id for r in heavy_hitter_customers(keyed, min_share=min_share).collect()]


def split_join(fact: DataFrame, dim: DataFrame, key: str, how: str = "inner", hot: list | None = None) -> DataFrame:
    """``fact.join(dim, key, how)`` with the rows of hot keys joined by broadcast.

    ``dim`` must hold at most one row per key (a dimension), so the broadcast
    part has at most ``len(hot)`` rows.  ``how`` is "inner" or "left".
    """
    if how not in ("inner", "left"):
        raise ValueError("split_join supports inner and left joins")
    hot = hot_keys(fact, key) if hot is None else hot
    is_hot, known = F.col(key).isin(hot), F.col(key).isNotNull()
    joined = fact.where(known & ~is_hot).join(dim.where(~is_hot), key, how)
    if hot:
        joined = fact.where(is_hot).join(F.broadcast(dim.where(is_hot)), key, how).unionByName(joined)
    if how == "left":  # rows without a key match nothing, so they are not shuffled to one task
        nothing = [F.lit(None).cast(f.dataType).alias(f.name) for f in dim.schema if f.name != key]
        joined = joined.unionByName(fact.where(~known).select("*", *nothing))
    return joined
