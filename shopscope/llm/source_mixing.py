"""Mixing sources to target weights by weighted sampling without replacement.

A token budget is shared among the sources by weight.  A source whose share
holds its documents more than once takes complete epochs first; what is left
of the share is filled by an Efraimidis-Spirakis sample: every document gets an
exponential key divided by its quality weight, and documents are taken in key
order until their sizes add up to the rest.

The keys come from hashed ids, so reruns agree.  The running sum over a source
is taken in two steps: within key ranges, and over the totals of the ranges, so
no task ever sorts a whole source.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopscope.llm.tables import read, word_count, written

#: Weights of the sources in the order of their names, repeating.
SOURCE_WEIGHTS = (3.0, 1.0, 2.0)

#: Steps in which weights are counted for each doubling, to deal the keys into even ranges.
WEIGHT_STEPS = 8

#: Words of the mix as a share of all words, and the most often that a document may be repeated.
BUDGET_SHARE = 1.5
MOST_EPOCHS = 2


def letter_share(text: Column) -> Column:
    """A simple quality weight from 0.1 to 1: the share of letters and spaces among the characters."""
    noise = F.length(F.regexp_replace(text, r"[\p{L}\s]+", "")) / F.greatest(F.length(text), F.lit(1))
    return F.greatest(F.lit(0.1), 1 - F.coalesce(noise, F.lit(1.0)))


def source_targets(sources: DataFrame, budget_share: float = BUDGET_SHARE, most_epochs: int = MOST_EPOCHS,
                   weights: tuple[float, ...] = SOURCE_WEIGHTS) -> DataFrame:
    """Share the budget among sources (``source, source_size``) by weight, none above its limit.

    A source's limit is ``most_epochs`` times its size.  What a limited source
    leaves over goes to the others by weight.  Sources are filled in the order
    of limit per weight: the first whose fair part of the rest is within its
    limit sets the level for all that follow.  The table holds one row per
    source, so the windows without a key stay small.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    position = F.pmod(F.row_number().over(by_name) - 1, F.lit(len(weights))) + 1
    weighted = sources.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), position)).withColumn(
        "limit", F.col("source_size") * float(most_epochs))
    fill = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    before, everything = fill.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy()
    level = (F.sum("source_size").over(everything) * budget_share
             - F.coalesce(F.sum("limit").over(before), F.lit(0.0))) / F.sum("weight").over(
        fill.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    levelled = weighted.withColumn("turn", F.row_number().over(fill)).withColumn("level", level).withColumn(
        "fits", F.col("level") * F.col("weight") <= F.col("limit"))
    common = F.min(F.when(F.col("fits"), F.struct("turn", "level"))).over(everything)["level"]
    return levelled.select("source", "source_size", F.least(
        F.col("limit"), F.coalesce(common * F.col("weight"), F.col("limit"))).alias("target"))


def share_below(key: Column, steps: Column, n: Column) -> Column:
    """About which share of a source's ``n`` documents has a smaller key; never falls as the key grows.

    The keys of weight w are exponential with rate w, so counting the documents of
    each weight (``steps``, see ``WEIGHT_STEPS``) is enough.
    """
    return F.aggregate(steps, F.lit(0.0), lambda total, x: total + x["n"] * (
        1 - F.exp(-key * F.pow(F.lit(2.0), x["step"] / F.lit(float(WEIGHT_STEPS)))))) / n


def mix_sources(docs: DataFrame, quality: Column | None = None, budget_share: float = BUDGET_SHARE,
                most_epochs: int = MOST_EPOCHS, weights: tuple[float, ...] = SOURCE_WEIGHTS, seed: int = 0,
                carry: tuple[str, ...] = ()) -> DataFrame:
    """How many words the mix takes of each document.

    ``docs`` needs ``doc_id, text, source``; ``quality`` is a positive weight per
    document, by default ``letter_share``; null or smaller values count as tiny.
    Returns one row per document: ``doc_id, source, size, source_size, target,
    taken``.  ``size`` counts words, 0 for a null or empty text.  A null source is
    a source of its own.  ``taken`` counts repeats; the last document that a
    source takes may be taken in part, so the sum meets the target to the word.
    Rows that repeat an id share its key and are taken one after the other.
    The columns named in ``carry`` come along, for instance to tell such rows apart.
    """
    weight = F.greatest(F.coalesce(quality if quality is not None else letter_share(F.col("text")), F.lit(0.0)),
                        F.lit(1e-6))
    uniform = (F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(1 << 52)) + F.lit(0.5)) / float(1 << 52)
    sized = written(docs.select("doc_id", "source", word_count(F.col("text")).alias("size"), (-F.log(uniform) / weight).alias("key"),
                                F.round(F.log2(weight) * WEIGHT_STEPS).cast("int").alias("step"), *carry), "source_mixing")

    steps = sized.groupBy("source", "step").agg(F.sum("size").alias("size"), F.count("*").alias("n"))
    totals = steps.groupBy("source").agg(F.sum("size").alias("source_size"), F.sum("n").alias("n"),
                                         F.sort_array(F.collect_list(F.struct("step", "n"))).alias("steps"))
    targets = source_targets(totals.select("source", "source_size"), budget_share, most_epochs, weights).join(
        totals.select(F.col("source").alias("s"), "n", "steps"),
        F.col("source").eqNullSafe(F.col("s"))).drop("s").withColumnRenamed("source", "of")
    keyed = sized.join(targets, F.col("source").eqNullSafe(F.col("of"))).drop("of").withColumn(
        "range", F.floor(share_below(F.col("key"), F.col("steps"), F.col("n")) * F.ceil(F.sqrt("n")))).drop("steps", "n", "step")

    range_totals = keyed.groupBy("source", "range").agg(F.sum("size").alias("words"))
    earlier = Window.partitionBy("source").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = range_totals.select(F.col("source").alias("s"), F.col("range").alias("r"),
                                  F.coalesce(F.sum("words").over(earlier), F.lit(0)).alias("offset"))
    within = Window.partitionBy("source", "range").orderBy("key", "doc_id").rowsBetween(Window.unboundedPreceding, -1)
    placed = keyed.withColumn("inside", F.coalesce(F.sum("size").over(within), F.lit(0))).join(
        offsets, F.col("source").eqNullSafe(F.col("s")) & (F.col("range") == F.col("r")))

    epochs = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    rest = F.round(F.col("target")).cast("long") - epochs * F.col("source_size")
    part = F.least(F.col("size"), F.greatest(F.lit(0), rest - F.col("offset") - F.col("inside")))
    return placed.select("doc_id", "source", "size", "source_size", "target",
                         (epochs * F.col("size") + part).cast("long").alias("taken"), *carry)


def mix_all_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The mix of all ``documents`` of a folder."""
    return mix_sources(read(spark, folder, "documents"))
