"""Exact deduplication of documents by content hash.

Texts are equal when they are the same after every run of white space is
replaced by one space.  Documents are grouped by the 128-bit MD5 of that form
*and* the form itself, so Spark's grouping compares the bytes and a hash
collision can never merge two texts.  Copies are combined before the shuffle,
so a text that makes up a large share of the corpus travels once per task.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopscope.llm.tables import WHITESPACE_RUN, read, written


def normalised(text: Column) -> Column:
    """The text with every run of white space replaced by one space; null becomes empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), WHITESPACE_RUN, " ")


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     content_hash: Callable[[Column], Column] = F.md5) -> DataFrame:
    """One row per document with the document that stands for its text.

    Returns ``doc_id, keep_id, group_size, kept, text_sha256``: of equal texts
    the smallest id stays.  Null and empty texts are equal.  Rows that repeat an
    id are separate members of their group; if they repeat the smallest one, one of
    them stays.  A null id is never kept while the group has another.  Other columns of ``docs`` are ignored.
    ``content_hash`` maps a text column to its hash.
    """
    texts = docs.select(F.col(id_col).alias("doc_id"), normalised(F.col(text_col)).alias("body"))
    hashed = texts.withColumn("hash", content_hash(F.col("body")))

    groups = hashed.groupBy("hash", "body").agg(F.min("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
    per_hash = written(
        groups.groupBy("hash").agg(
            F.min("keep_id").alias("keep_id"), F.max("group_size").alias("group_size"), F.count("*").alias("texts")),
        "exact_dedup")

    def labelled(members: DataFrame, representatives: DataFrame, on: list[str]) -> DataFrame:
        return members.join(representatives, on).select(
            "doc_id", "keep_id", "group_size",
            F.coalesce(F.col("doc_id") == F.col("keep_id"), F.col("keep_id").isNull()).alias("kept"), "text_sha256")

    sha256 = F.sha2(F.col("body"), 256).alias("text_sha256")
    result = labelled(hashed.select("doc_id", "hash", sha256), per_hash.where("texts = 1").drop("texts"), ["hash"])
    collided = per_hash.where("texts > 1").select("hash")
    if not collided.isEmpty():  # different texts under one hash: match those on the text itself
        shared = hashed.join(collided, "hash", "left_semi")
        result = result.unionByName(labelled(
            shared.select("doc_id", "hash", "body", sha256), groups.join(collided, "hash", "left_semi"),
            ["hash", "body"]))
    return keep_one_row(result)


def keep_one_row(labelled: DataFrame) -> DataFrame:
    """Leave ``kept`` set on one row of each text, where several rows have the smallest id."""
    numbered = written(labelled.withColumn("row", F.monotonically_increasing_id()), "exact_dedup")
    standing = numbered.where("kept")
    repeated = written(standing.groupBy("text_sha256").agg(F.min("row").alias("stays"), F.count("*").alias("rows")).where(
        "rows > 1").drop("rows"), "exact_dedup")
    if repeated.isEmpty():
        return numbered.drop("row")
    single = standing.join(repeated, "text_sha256", "left").withColumn("kept", F.coalesce(F.col("row") == F.col("stays"), F.lit(True)))
    return numbered.where("not kept").unionByName(single.drop("stays")).select(labelled.columns)


def exact_dedup_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Exact duplicates among all ``documents`` of a folder."""
    return exact_duplicates(read(spark, folder, "documents"))
