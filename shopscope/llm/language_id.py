"""Language identification with error-correcting output codes.

Every language gets a codeword of bits.  For each bit, one binary classifier
tells the languages with a 1 from those with a 0 by the log-likelihood ratios
of hashed byte n-grams.  A text is scored by all classifiers at once and
decoded to the codeword with the least loss, where a classifier counts for a
language as much as it separates that language in training.

Training counts the n-grams of all labelled texts in one distributed pass; the
model is a table of fixed size (hash bins x bits), so it can travel with the
tasks at any corpus size.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopscope.llm.byte_arrays import LOWER, text_chunks
from shopscope.llm.tables import read

#: Hash bins of the n-gram counts, and bytes per n-gram.
BINS = 1 << 16
GRAM = 4

#: Below this lead of the best language over the second a prediction is flagged as ambiguous.
CLEAR_LEAD = 0.2


def gram_bins(data: np.ndarray) -> np.ndarray:
    """The hash bin of the n-gram that starts at each byte."""
    m = max(0, len(data) - GRAM + 1)
    value = np.zeros(m, np.uint32)
    for i in range(GRAM):
        value = (value << np.uint32(8)) | data[i:i + m]
    return (value * np.uint32(0x9E3779B1)) >> np.uint32(16)


def codewords(languages: int, seed: int = 7) -> np.ndarray:
    """A +1/-1 codeword for each language.

    Up to six languages take all possible splits into two groups; more take
    random splits, the draw with the largest least distance between codewords.
    """
    if languages <= 6:
        splits = [[1 if i == 0 or (n >> (i - 1)) & 1 else -1 for i in range(languages)]
                  for n in range((1 << max(0, languages - 1)) - 1)]
        return np.array(splits, np.float32).reshape(-1, languages).T
    random = np.random.default_rng(seed)
    draws = [random.choice(np.array([-1, 1], np.float32), (languages, int(10 * np.log2(languages)))) for _ in range(50)]
    return max(draws, key=lambda c: (c @ c.T * -1 + np.eye(languages) * -4 * c.shape[1]).max(axis=1).min())


@dataclass(frozen=True)
class LanguageModel:
    """Languages, their codewords, the classifiers' weights and how far each separates each language."""

    languages: tuple[str, ...]
    codes: np.ndarray
    weights: np.ndarray
    separation: np.ndarray

    def probabilities(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """A row per text: the shares of the languages by loss-weighted decoding."""
        n, k = len(offsets) - 1, len(self.languages)
        if self.codes.shape[1] == 0:
            return np.ones((n, max(1, k)))
        bins = gram_bins(data)
        first = np.minimum(offsets[:-1], len(bins))
        last = np.clip(offsets[1:] - GRAM + 1, first, len(bins))
        margins = np.zeros((n, self.codes.shape[1]))
        running = np.zeros(len(bins) + 1)
        for bit, weights in enumerate(self.weights):
            np.cumsum(weights[bins], out=running[1:])
            margins[:, bit] = (running[last] - running[first]) / np.maximum(1, last - first)
        loss = np.zeros((n, k))
        for j in range(k):
            reach = np.maximum(self.separation[j], 1e-6)
            loss[:, j] = (np.exp(-np.clip(self.codes[j] * margins / reach, -3, 3)) * reach).sum(axis=1) / reach.sum()
        share = np.exp(-4 * (loss - loss.min(axis=1, keepdims=True)))
        return share / share.sum(axis=1, keepdims=True)


def train_language_model(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang") -> LanguageModel:
    """Learn from all rows of ``labelled`` with a text and a language.

    Without such a row, the model knows no language and calls every text ``und``.
    What reaches the driver is one count per language and hash bin, whatever the
    number of texts.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang in pc.unique(batch.column(1)).to_pylist():
                total = counts.setdefault(lang, np.zeros(BINS, np.int64))
                for _, _, data, offsets in text_chunks(batch.filter(pc.equal(batch.column(1), lang)).column(0)):
                    bins = gram_bins(LOWER[data])
                    inside = np.ones(len(bins), bool)
                    for back in range(1, GRAM):  # n-grams that would run into the next text
                        edge = offsets[1:-1] - back
                        inside[edge[(edge >= 0) & (edge < len(bins))]] = False
                    total += np.bincount(bins[inside], minlength=BINS)
        for lang, total in counts.items():
            seen = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(seen), pa.string()), pa.array(seen, pa.int64()), pa.array(total[seen])],
                ["lang", "bin", "n"])

    texts = labelled.select(text_col, lang_col).where(F.col(text_col).isNotNull() & F.col(lang_col).isNotNull())
    table = texts.mapInArrow(count, "lang string, bin long, n long").groupBy("lang", "bin").agg(
        F.sum("n").alias("n")).toArrow()
    languages = sorted(set(table["lang"].to_pylist()))
    if not languages:
        return LanguageModel((), np.zeros((0, 0), np.float32), np.zeros((0, BINS), np.float32), np.zeros((0, 0)))
    counts = np.zeros((len(languages), BINS))
    rows = pc.index_in(table["lang"], pa.array(languages, pa.string())).to_numpy()
    counts[rows, table["bin"].to_numpy()] = table["n"].to_numpy()

    shares = (counts + 0.05) / (counts + 0.05).sum(axis=1, keepdims=True)
    codes = codewords(len(languages))
    groups = [np.maximum(0, side * codes.T) for side in (1, -1)]
    ones, zeros = ((g / g.sum(axis=1, keepdims=True)) @ shares if g.size else np.zeros((0, BINS)) for g in groups)
    weights = np.log(ones) - np.log(zeros)
    return LanguageModel(tuple(languages), codes, weights.astype(np.float32), np.abs(shares @ weights.T))


def identify_languages(docs: DataFrame, model: LanguageModel, text_col: str = "text",
                       carry: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Predict the language of every whole text, from the text alone.

    Returns the columns ``carry`` of ``docs``, then ``lang_pred, score, ambiguous``.  ``score`` is the share of the
    chosen language among all; a small lead over the second makes the
    prediction ambiguous.  A null text or one without any letter gives ``und``
    with score 0, and so does every text if the model knows no language.  Every row gives one row, repeated ones
    included.  A very long text is held whole, with arrays several times its size.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = shared.value
        names = np.array([*own.languages, "und"], dtype=object)
        for batch in batches:
            letters = pc.fill_null(pc.match_substring_regex(batch.column(0), r"\p{L}"), False)
            if not own.languages:
                letters = pc.and_(letters, False)
            for a, b, data, offsets in text_chunks(batch.column(0)):
                shares = own.probabilities(LOWER[data], offsets)
                known = letters.slice(a, b - a).to_numpy(zero_copy_only=False)
                ranked = np.sort(shares, axis=1)
                lead = ranked[:, -1] - (ranked[:, -2] if shares.shape[1] > 1 else 0)
                yield pa.RecordBatch.from_arrays(
                    [*(c.slice(a, b - a) for c in batch.columns[1:]),
                     pa.array(names[np.where(known, shares.argmax(axis=1), len(own.languages))], pa.string()),
                     pa.array(np.where(known, ranked[:, -1], 0.0)), pa.array(~known | (lead < CLEAR_LEAD))],
                    [*carry, "lang_pred", "score", "ambiguous"])

    kept = ", ".join(f"`{c}` {docs.schema[c].dataType.simpleString()}" for c in carry)
    return docs.select(text_col, *carry).mapInArrow(
        predict, f"{kept}, lang_pred string, score double, ambiguous boolean")


def held_out(id_col: str = "doc_id"):
    """True for the quarter of ids that training leaves out; null for a null id, which training leaves out too."""
    return F.pmod(F.crc32(F.col(id_col).cast("string").cast("binary")), F.lit(4)) == 2


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted languages of all ``documents``, learnt from the labelled ones that are not held out."""
    docs = read(spark, folder, "documents")
    model = train_language_model(docs.where(~held_out()))
    return identify_languages(docs, model).select("doc_id", held_out().alias("held_out"), "lang_pred", "score", "ambiguous")
