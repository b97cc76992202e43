"""Removing runs of lines that repeat earlier ones, by winnowing over line hashes.

Of each window of two neighbouring lines, the one with the smaller hash is the
fingerprint.  Any run of two lines therefore has the same fingerprint wherever it
stands.  A fingerprint is joined with the earliest place that has the same line
before it, and with the earliest that has the same line after it, and the match is
extended to that line.  Every window has a fingerprint, so extensions go on from
one to the next until the run ends, whichever documents share which part of it.
Only the earliest place is joined, which keeps the work linear however often a
run repeats: any later place has an earlier copy, and its lines are deleted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopscope.llm.tables import read, written

#: A line with this many characters is long enough to count as a repeated passage alone.
LONG_LINE = 200


def fingerprints(docs: DataFrame) -> DataFrame:
    """``doc_id, body, line, hash, long, before, after``: the chosen lines of all texts, blank lines left out.

    ``before`` and ``after`` are the neighbours in the windows that chose the line,
    as structs of hash and line number; long lines are in the table in any case.
    ``body`` is a hash of the text; with the id it names the document.
    """
    split = F.transform(F.split(F.coalesce("text", F.lit("")), "\n"), lambda x, i: F.struct(
        i.alias("line"), F.length(x).alias("size"), F.trim(F.regexp_replace(x, r"[\x09-\x0D]", " ")).alias("body")))
    lines = F.transform(F.filter(split, lambda x: x["body"] != ""), lambda x: F.struct(
        F.xxhash64(x["body"]).alias("hash"), x["line"].alias("line"), (x["size"] >= LONG_LINE).alias("long")))
    hashed = docs.select("doc_id", F.xxhash64("text").alias("body"), lines.alias("lines"))

    def neighbour(side: Column) -> Column:
        return F.struct(side["hash"].alias("hash"), side["line"].alias("line"))

    with_next = F.zip_with("lines", F.slice("lines", F.lit(2), F.size("lines")), lambda x, y: F.struct(
        x.alias("own"), F.when(x["hash"] <= y["hash"], neighbour(y)).alias("after")))
    with_both = F.zip_with(with_next, F.concat(F.array(F.lit(None)), "lines"), lambda x, y: F.struct(
        x["own"]["line"].alias("line"), x["own"]["hash"].alias("hash"), x["own"]["long"].alias("long"),
        F.when(x["own"]["hash"] < y["hash"], neighbour(y)).alias("before"), x["after"].alias("after")))
    chosen = F.filter(with_both, lambda x: x["long"] | x["before"].isNotNull() | x["after"].isNotNull())
    return hashed.select("doc_id", "body", F.inline(chosen))


def repeated_lines(docs: DataFrame) -> DataFrame:
    """``doc_id, body, lines``: for documents with repeated runs, the numbers (from 0) of their repeated lines."""
    def reach(context: Column, first: Column, last: Column, exists: Column) -> Column:
        return F.when(exists, F.struct(context.alias("match"), first.alias("first"), last.alias("last")))

    line, mark, before, after = (F.col(c) for c in ("line", "hash", "before", "after"))
    both_ways = F.array_compact(F.array(
        reach(F.xxhash64(mark, before["hash"], F.lit("before")), before["line"], line, before.isNotNull()),
        reach(F.xxhash64(mark, after["hash"], F.lit("after")), line, after["line"], after.isNotNull()),
        reach(mark, line, line, F.col("long"))))
    matches = written(fingerprints(docs), "line_fingerprints").select("doc_id", "body", F.inline(both_ways))

    place = F.struct("doc_id", "body", "first", "last")
    earliest = written(matches.groupBy("match").agg(F.min(place).alias("earliest"), F.count("*").alias("copies")).where(
        "copies > 1").drop("copies"), "earliest_lines")
    overlap = (F.col("doc_id").eqNullSafe(F.col("earliest.doc_id")) & (F.col("body") == F.col("earliest.body"))
               & (F.col("first") <= F.col("earliest.last")))
    later = matches.join(earliest, "match").where((place > F.col("earliest")) & ~overlap)
    return later.select("doc_id", "body", F.explode(F.array("first", "last")).alias("line")).groupBy("doc_id", "body").agg(
        F.collect_set("line").alias("lines"))


def remove_repeated_lines(docs: DataFrame) -> DataFrame:
    """``docs`` with repeated runs of lines cut from ``text``, and two more columns.

    ``n_lines`` counts the lines and ``n_removed`` those that were cut.  The
    shortest run that is cut has two lines, of any length, or is a single line of
    ``LONG_LINE`` characters; a shorter line that repeats alone stays.  A run
    repeats when its lines follow each other in the same way in a document with
    a smaller ``doc_id``, or further up in the same one without overlapping it;
    white space around a line does not matter, and blank lines are neither
    compared nor cut.  A null text stays null.  Rows that repeat both id and text
    are one document and get the same result.  A null id comes before all others.
    A text is held whole, with a few numbers for each of its lines.
    """
    columns = [c for c in docs.columns if c not in ("n_lines", "n_removed")]
    rows = docs.select(F.struct(*[docs[f"`{c}`"] for c in columns]).alias("row"), F.col("doc_id").alias("id"), F.xxhash64("text").alias("of"))
    joined = rows.join(repeated_lines(docs), F.col("id").eqNullSafe(F.col("doc_id")) & (F.col("of") == F.col("body")), "left")
    text, repeated = F.col("row")["text"], F.col("lines")
    kept = F.filter(F.split(text, "\n"), lambda x, i: ~F.array_contains(repeated, i))
    return joined.select(
        *[F.when(repeated.isNull(), text).otherwise(F.array_join(kept, "\n")).alias("text")
          if c == "text" else F.col("row")[c].alias(c) for c in columns],
        F.when(text.isNull(), 0).otherwise(F.size(F.split(text, "\n"))).alias("n_lines"),
        F.when(repeated.isNull(), 0).otherwise(F.size(repeated)).alias("n_removed"))


def dedup_document_lines(spark: SparkSession, folder: str) -> DataFrame:
    """All ``documents`` of a folder without repeated runs of lines."""
    return remove_repeated_lines(read(spark, folder, "documents").select("doc_id", "text"))
