"""Near-duplicate documents: a Jaccard join of word n-grams with signature trees.

A document is the set of its distinct shingles (runs of five words).  Documents
with equal sets are one from the start.  Two sets with a Jaccard similarity of
75 % have, but for a chance of 2 ** -64, an element in common among the 32 least
hashes of each; for other similarities the number is chosen alike.  So sets are brought together by these elements only.
There, signature trees leave the sets that may be similar enough.  Those
loosely connected groups get their whole shingle sets and go through the trees
again, now with an exact check of each pair that stays open.

Groups of any size are cut into blocks, and pairs of blocks are separate tasks.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopscope.llm.byte_arrays import LOWER, shingle_sets, text_chunks
from shopscope.llm.components import connected_components
from shopscope.llm.signature_tree import folded, signature, signature_width, similar_sets
from shopscope.llm.tables import read, written

WORDS = 5
PERCENT = 75

#: Sets in a block of a large group, and bytes that a task takes at once.
BLOCK_SETS = 2048
DEAL_BYTES = 8 << 20


def meeting_points(percent: int) -> int:
    """How many least hashes bring two sets of this similarity together but for a chance of at most 2 ** -64."""
    if not 0 < percent <= 100:
        raise ValueError(f"percent must be above 0 and at most 100, not {percent}")
    return 1 if percent == 100 else math.ceil(-64 / math.log2((100 - percent) / 100))


def document_sets(docs: DataFrame, words: int, points: int) -> DataFrame:
    """``doc_id, n, digest, least, bits``: size, identity, ``points`` least hashes and signature of each shingle set."""
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b, data, offsets in text_chunks(batch.column(1)):
                sets = list(shingle_sets(LOWER[data], offsets, words))
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(a, b - a), pa.array([len(s) for s in sets], pa.int64()),
                    pa.array([hashlib.blake2b(s.tobytes(), digest_size=16).digest() for s in sets]),
                    pa.array([s[:points].view(np.int64) for s in sets], pa.list_(pa.int64())),
                    pa.array([signature(s) for s in sets])], ["doc_id", "n", "digest", "least", "bits"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        describe, "doc_id long, n long, digest binary, least array<bigint>, bits binary")


def in_blocks(members: DataFrame, group_size: Column) -> DataFrame:
    """Each row once for every pair of blocks of its group that it belongs to (``first, second``)."""
    blocks = F.ceil(group_size / BLOCK_SETS).cast("int")
    own = F.pmod(F.xxhash64("id", F.lit(1)), blocks).cast("int")
    return members.withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1))).withColumn(
        "first", F.least("own", "other")).withColumn("second", F.greatest("own", "other")).drop("own", "other")


def dealt(rows: DataFrame, size: Column, keys: list[str], work: Callable[[pa.Table], pa.Table]) -> DataFrame:
    """Run ``work`` on tables of about ``DEAL_BYTES`` that hold the rows of a key together; it returns links."""
    total = rows.agg(F.sum(size)).first()[0] or 0
    deal = F.pmod(F.xxhash64(*keys), F.lit(max(1, math.ceil(total / DEAL_BYTES))))
    return rows.groupBy(deal.alias("deal")).applyInArrow(lambda table: work(table), "a long, b long")


def by_group(table: pa.Table, keys: list[str]) -> Iterator[np.ndarray]:
    """Row numbers of each group of equal keys with more than one row."""
    columns = [table[k].to_numpy() for k in keys]
    order = np.lexsort(columns)
    new = np.ones(len(order) + 1, bool)
    new[1:-1] = np.logical_or.reduce([c[order][1:] != c[order][:-1] for c in columns])
    edges = np.flatnonzero(new)
    for a, b in zip(edges[:-1], edges[1:]):
        if b - a > 1:
            yield order[a:b]


def as_links(found: list[tuple[np.ndarray, np.ndarray]]) -> pa.Table:
    """Each id with the one that stands for its connected set."""
    pairs = [np.stack((ids[label], ids))[:, ids[label] != ids] for ids, label in found]
    a, b = np.unique(np.concatenate(pairs, axis=1), axis=1) if pairs else np.zeros((2, 0), np.int64)
    return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})


def possible_links(sets: DataFrame, percent: int) -> DataFrame:
    """Links (``a, b``) that connect all sets which may be similar, judged by their signatures."""
    meetings = sets.select("id", F.explode("least").alias("point"))
    crowds = meetings.groupBy("point").agg(
        F.count("*").alias("crowd"), F.bit_xor(F.xxhash64("id")).alias("x"), F.bit_xor(F.xxhash64("id", F.lit(1))).alias("y"))
    points = written(crowds.where("crowd > 1").groupBy("crowd", "x", "y").agg(F.min("point").alias("point")).select(
        "point", "crowd"), "meeting_points")  # points where the same sets meet are one
    present = written(meetings.join(points, "point"), "meetings")
    members = in_blocks(present.join(sets.select("id", "n", "bits"), "id"), F.col("crowd"))
    width = F.octet_length("bits") * 8
    classed = members.withColumn("width", F.explode(F.when(width > 64, F.array(width, (width / 2).cast("int"))).otherwise(
        F.array(width))))

    def search(table: pa.Table) -> pa.Table:
        ids, sizes, bits, widths = (table[c].combine_chunks() for c in ("id", "n", "bits", "width"))
        ids, sizes, widths, found = ids.to_numpy(), sizes.to_numpy(), widths.to_numpy(), []
        for rows in by_group(table, ["point", "width", "first", "second"]):
            own = bits.take(pa.array(rows)).to_pylist()
            wide = int(widths[rows[0]])
            larger = np.array([len(x) * 8 > wide for x in own], np.int64)
            if larger.all():  # sets of the next class meet there
                continue
            found.append((ids[rows], similar_sets(folded(own, wide), sizes[rows], percent, larger)))
        return as_links(found)

    return dealt(classed.select("id", "n", "bits", "width", "point", "first", "second"), F.octet_length("bits").cast("long") + 64,
                 ["point", "width", "first", "second"], search)


def exact_links(docs: DataFrame, groups: DataFrame, words: int, percent: int) -> DataFrame:
    """Links (``a, b``) that connect the documents of ``groups`` (``id, component``) which are similar."""
    sizes = written(groups.groupBy("component").agg(F.count("*").alias("size")), "group_sizes")
    chosen = docs.select(F.col("doc_id").cast("long").alias("id"), "text").join(groups.join(sizes, "component"), "id")

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b, data, offsets in text_chunks(batch.column(0)):
                sets = [s.tobytes() for s in shingle_sets(LOWER[data], offsets, words)]
                yield pa.RecordBatch.from_arrays([*(c.slice(a, b - a) for c in batch.columns[1:]), pa.array(sets, pa.binary())],
                                                 ["id", "component", "size", "elements"])

    sets = written(chosen.select("text", "id", "component", "size").mapInArrow(
        collect, "id long, component long, size long, elements binary"), "shingle_sets")

    def verify(table: pa.Table) -> pa.Table:
        ids, found = table["id"].to_numpy(), []
        column = table["elements"].combine_chunks()
        for rows in by_group(table, ["component", "first", "second"]):
            own = [np.frombuffer(x, np.uint64) for x in column.take(pa.array(rows)).to_pylist()]
            lengths = np.array([len(x) for x in own])
            width = signature_width(np.median(lengths))
            bits = folded([signature(x, width) for x in own], width)

            def similar(i: int, j: int) -> bool:
                a, b = (own[i], own[j]) if len(own[i]) < len(own[j]) else (own[j], own[i])
                shared = np.count_nonzero(b[np.minimum(np.searchsorted(b, a), len(b) - 1)] == a)
                return 100 * shared >= percent * (len(a) + len(b) - shared)

            found.append((ids[rows], similar_sets(bits, lengths, percent, check=similar)))
        return as_links(found)

    return dealt(in_blocks(sets, F.col("size")), F.octet_length("elements").cast("long") + 64,
                 ["component", "first", "second"], verify)


def near_duplicates(docs: DataFrame, words: int = WORDS, percent: int = PERCENT) -> DataFrame:
    """One row per document: ``doc_id, n_shingles, component_id``.

    ``docs`` needs an integer ``doc_id`` and ``text``.  A-Z count as a-z, and words
    are separated by white space.  A text with fewer than ``words`` words is one
    shingle; a null, empty or blank one has none and is linked with nothing.
    Documents are linked if their shingle sets' intersection is at least
    ``percent`` % of the union; ``component_id`` is the smallest id that links
    reach, the document's own if there is none.  Ids should be unique; rows
    that repeat one give a row each.  A null id joins no component but its copies'.
    """
    described = written(document_sets(docs, words, meeting_points(percent)), "document_sets")
    sets = written(described.where("n > 0").groupBy("digest").agg(
        F.min("doc_id").alias("id"), F.first("n").alias("n"), F.first("least").alias("least"), F.first("bits").alias("bits")),
        "distinct_sets")
    known = sets.where("id is not null")
    groups = written(connected_components(written(possible_links(known, percent), "possible_links")), "groups")
    links = written(exact_links(docs, groups, words, percent), "similar_links")
    components = connected_components(links)
    named = written(sets.select("digest", "id").join(components, "id", "left").select(
        "digest", F.coalesce("component", "id").alias("component")), "components")
    slim = described.select("doc_id", "n", "digest")
    linked = slim.where("n > 0").join(named, "digest").select("doc_id", F.col("n").alias("n_shingles"), F.col("component").alias("component_id"))
    return linked.union(slim.where("n = 0").select("doc_id", "n", "doc_id"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate components of all ``documents`` of a folder."""
    return near_duplicates(read(spark, folder, "documents"))
