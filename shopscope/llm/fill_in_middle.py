"""Fill-in-the-middle transformation of documents.

A text is cut into units, lines by default.  Two places between units are drawn
from a hash of the document's id.  They split the text into prefix, middle and
suffix, and the middle moves to the end, so that a model which reads from left
to right learns to fill gaps.

The cut is one regular expression match per text.  The number of units gives
the places, and each row's own pattern takes the units before the first place
and those between the two in groups with exact counts.  The groups are
possessive: they never give a unit back, so long texts need no stack.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopscope.llm.tables import read

#: A line with its line feed, or the rest of the text after the last one.
LINE = r"[^\n]*\n|[^\n]+"

#: What announces the prefix, the suffix and the middle.
MARKERS = ("<P>", "<S>", "<M>")

PLAIN, PSM, SPM = "plain", "psm", "spm"


def _draw(digest: Column, k: int) -> Column:
    """The ``k``-th group of eight hexadecimal digits as a number."""
    return F.conv(F.substring(digest, 8 * k + 1, 8), 16, 10).cast("long")


def _replacement(parts: list[tuple[str, str]]) -> str:
    """The replacement text that writes each marker followed by the group of that name."""
    return "".join(re.sub(r"([\\$])", r"\\\1", marker) + f"${{{group}}}" for marker, group in parts)


def _orders(markers: tuple[str, str, str]) -> dict[str, list[tuple[str, str]]]:
    prefix, suffix, middle = zip(markers, ("prefix", "suffix", "middle"))
    return {PSM: [prefix, suffix, middle], SPM: [suffix, prefix, middle]}


def fill_in_middle(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", unit: str = LINE, seed: int = 7,
                   percent: int = 100, spm_percent: int = 50, markers: tuple[str, str, str] = MARKERS) -> DataFrame:
    """Rearranged text of every document.

    Returns ``doc_id, n, form, prefix_chars, middle_chars, output``: the number of
    units, how the text is arranged, and its length in code points before and
    between the places.  ``percent`` of the texts are rearranged; of these,
    ``spm_percent`` start with the suffix (``spm``), the others with the prefix
    (``psm``).  The rest, empty texts and texts that contain a marker stay as they
    are (``plain``, without lengths).  A null text is empty.  Every row gives one
    row; rows with the same id draw the same numbers, and a null id draws like an
    empty one.  Other columns are ignored.  ``unit`` is a regular expression that
    matches any text piece by piece, never an empty piece.  A long text takes a few
    times its size in memory.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_col).cast("string"), F.lit(""))), 256)
    texts = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("body"), digest.alias("digest"))
    counted = texts.withColumn("n", F.regexp_count("body", F.lit(unit)).cast("long"))

    places = [_draw(F.col("digest"), k) % (F.col("n") + 1) for k in (0, 1)]
    marked = F.lit(False)
    for marker in markers:
        marked |= F.contains("body", F.lit(marker))
    form = F.when((F.col("body") == "") | marked | (_draw(F.col("digest"), 2) % 100 >= percent), PLAIN).when(
        _draw(F.col("digest"), 3) % 100 < spm_percent, SPM).otherwise(PSM)
    drawn = counted.select("doc_id", "n", "body", form.alias("form"), F.least(*places).alias("first"), F.greatest(*places).alias("second"))

    def units(name: str, count: Column) -> list[Column]:
        return [F.lit(f"(?<{name}>(?:{unit}){{"), count.cast("string"), F.lit("}+)")]

    pattern = F.concat(F.lit(r"\A"), *units("prefix", F.col("first")), *units("middle", F.col("second") - F.col("first")),
                       F.lit(r"(?<suffix>(?s:.*))\z"))
    orders = {name: _replacement(parts) for name, parts in _orders(markers).items()}
    arranged = F.when(F.col("form") == PLAIN, F.col("body")).otherwise(
        F.regexp_replace("body", pattern, F.when(F.col("form") == SPM, orders[SPM]).otherwise(orders[PSM])))

    at = [F.locate(marker, F.col("output")) for marker in markers]
    prefix_end = F.when(F.col("form") == SPM, at[2]).otherwise(at[1])
    cut = F.col("form") != PLAIN
    return drawn.select("doc_id", "n", "form", arranged.alias("output")).select(
        "doc_id", "n", "form",
        F.when(cut, prefix_end - at[0] - len(markers[0])).cast("long").alias("prefix_chars"),
        F.when(cut, F.length("output") + 1 - at[2] - len(markers[2])).cast("long").alias("middle_chars"),
        "output")


def restored(output: Column, form: Column, markers: tuple[str, str, str] = MARKERS) -> Column:
    """The original text, from a rearranged one and its form."""
    text = output
    for name, parts in _orders(markers).items():
        pattern = r"\A" + "".join(f"{re.escape(marker)}(?<{group}>(?s:.*?))" for marker, group in parts) + r"\z"
        text = F.when(form == name, F.regexp_replace(output, F.lit(pattern), F.lit("${prefix}${middle}${suffix}"))).otherwise(text)
    return text


def fill_in_middle_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All ``documents`` of a folder rearranged by lines, with digests of the output and of the text rebuilt from it."""
    cut = fill_in_middle(read(spark, folder, "documents"))
    return cut.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
                      F.sha2(restored(F.col("output"), F.col("form")), 256).alias("restored_sha256"))
