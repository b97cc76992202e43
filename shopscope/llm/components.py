"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopscope.llm.tables import written


def connected_components(links: DataFrame) -> DataFrame:
    """``id, component`` for every id in ``links`` (``a, b``); a component is named by its smallest id.

    In each round every id joins its neighbour that comes first in a random
    order, and the graph shrinks to the ids that were joined.  The expected
    number of rounds grows with the logarithm of the largest component.
    """
    def place(c: str):
        return F.struct(F.xxhash64(c).alias("lot"), F.col(c).alias("id"))

    edges = written(links.where("a <> b").select("a", "b").distinct(), "links")
    steps = []
    while not edges.isEmpty():
        both = edges.union(edges.select("b", "a"))
        step = written(both.groupBy("a").agg(F.min(place("b")).alias("first")).select(
            F.col("a").alias("id"), F.least(place("a"), "first")["id"].alias("parent")), "links")
        steps.append(step)
        heads = edges.join(step.select(F.col("id").alias("a"), F.col("parent").alias("x")), "a")
        edges = written(heads.join(step.select(F.col("id").alias("b"), F.col("parent").alias("y")), "b").where(
            "x <> y").select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).distinct(), "links")
    if not steps:
        return edges.select(F.col("a").alias("id"), F.col("b").alias("component"))

    def follow(later: DataFrame, earlier: DataFrame) -> DataFrame:
        roots = later.select(F.col("id").alias("parent"), F.col("parent").alias("root"))
        return written(earlier.join(roots, "parent", "left").select(
            "id", F.coalesce("root", "parent").alias("parent")), "links")

    rooted = reduce(follow, reversed(steps))
    names = written(rooted.groupBy("parent").agg(F.min("id").alias("component")), "links")
    return rooted.join(names, "parent").select("id", "component")
