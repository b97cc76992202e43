"""From raw documents to token ids: the stages of preparing a training corpus.

Each stage takes all documents that the one before it kept.  ``run`` writes the
result of every stage to the shared folder and starts the next one from there,
so a failure never costs more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopscope.llm.byte_bpe import encode_documents, rank_file_path
from shopscope.llm.language_id import identify_languages, train_language_model
from shopscope.llm.line_dedup import remove_repeated_lines
from shopscope.llm.near_duplicates import near_duplicates
from shopscope.llm.source_mixing import mix_sources
from shopscope.llm.tables import read, word_count, written


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Set ``lang`` to the predicted language; documents without any letter, so without a language, go.

    The model learns from the documents that come with a language.  If none
    does, there is nothing to judge by and all documents stay as they are.
    """
    labelled = docs.where("lang is not null and text is not null")
    if labelled.isEmpty():
        return docs
    others = tuple(c for c in docs.columns if c != "lang")
    told = identify_languages(docs, train_language_model(labelled), carry=others)
    return told.where("lang_pred <> 'und'").withColumnRenamed("lang_pred", "lang").select(docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut runs of lines that earlier documents have; documents of which no word is left go."""
    cut = remove_repeated_lines(docs).where((F.col("n_removed") == 0) | F.col("text").rlike(r"[^\x20\x09-\x0D]"))
    return cut.withColumn("n_chars", F.when(F.col("n_removed") == 0, F.col("n_chars")).otherwise(
        F.length("text"))).select(docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of each group of near duplicates, keep the document with the smallest id."""
    copies = near_duplicates(docs).where("doc_id <> component_id").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def mix_by_source(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out whole documents as the mix of sources asks for.

    The last document that a source takes counts if at least half of it is taken.
    Rows are told apart by a number of their own, so null and repeated ids do no harm.
    """
    copies = F.round(F.col("taken") / F.col("size")).cast("int")
    numbered = written(docs.withColumn("_row", F.monotonically_increasing_id()), "numbered_documents")
    taken = mix_sources(numbered, carry=("_row",)).where("taken > 0").select("_row", copies.alias("_copies")).where("_copies > 0")
    return numbered.where(word_count(F.col("text")) > 0).join(taken, "_row").withColumn(
        "_copy", F.explode(F.sequence(F.lit(1), "_copies"))).select(docs.columns)


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document of the mix."""
    return encode_documents(docs, rank_file_path())


STAGES = [
    ("language identification", keep_known_languages),
    ("line deduplication", drop_repeated_lines),
    ("near-duplicate removal", keep_one_of_near_duplicates),
    ("source mixing", mix_by_source),
    ("byte-level BPE encoding", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` of a folder; returns the token ids of the final mix."""
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name.replace(" ", "_"))
    return docs
