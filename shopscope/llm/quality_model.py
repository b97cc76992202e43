"""Quality filter by the perplexity of an n-gram model of trusted text.

An interpolated modified Kneser-Ney model over characters is trained on all
trusted texts.  A letter of the common alphabets is one symbol, any other
character two or four, and no two characters are written alike; only case and the
kind of white space are ignored.  Six symbols fit one integer.  The n-gram counts grow with the trusted texts and never leave the cluster: they
are dealt into shards by the two characters before the last.  All that the
orders from three up need to know about an n-gram lies in its shard.

Documents are kept in blocks of coded text.  A block asks each shard for its
n-grams once, however often they occur there, and gets the probabilities back to
add up the perplexity of its documents.  A text's perplexity is then compared
with a high quantile of the trusted texts of its language.

A model finds the texts that it was trained on less surprising than others like
them.  So documents are dealt into two halves by id, and each half is judged by
the model of the trusted texts in the other half.
"""

from __future__ import annotations

import math
import secrets
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopscope.llm.byte_arrays import WHITESPACE, concatenated, mix, text_chunks
from shopscope.llm.tables import read, written

ORDER = 6
SYMBOL_BITS = 10

#: Bytes of text in a block; a longer text is a block by itself.
BLOCK_BYTES = 12 << 20

#: Least number of shards of the n-gram counts of each half, and the blocks of text for which there is one shard more.
SHARDS = 127
SHARD_BLOCKS = 32

#: Partial counts that are added up at once, and blocks that ask one copy of a shard.
ADDED = 64
ASKING = 512

#: Steps in which the logarithm of a probability is sent back.
STEPS = 64

#: A text is kept up to this quantile of its language's trusted perplexities, times the slack.
QUANTILE = 0.99
SLACK = 1.15

#: Characters with a symbol of their own: Latin, Greek and Cyrillic, Hebrew, Arabic, Devanagari, Thai, dashes and quotes.
ALPHABETS = ((0, 0x180), (0x370, 0x460), (0x5D0, 0x5EB), (0x620, 0x660), (0x900, 0x970), (0xE00, 0xE5C), (0x2010, 0x2028))

#: The first symbol of UTF-16 units without a symbol of their own is this plus their upper 6 bits; the second is the lower 10.
PAIRED = (1 << SYMBOL_BITS) - 64


def _first_symbols() -> np.ndarray:
    """The first symbol of each UTF-16 unit; white space is 0, and capital letters are as small ones."""
    units = np.arange(1 << 16)
    symbols = PAIRED + (units >> SYMBOL_BITS)
    alone = np.concatenate([np.arange(a, b) for a, b in ALPHABETS])
    symbols[alone] = np.arange(1, len(alone) + 1)
    symbols[list(WHITESPACE)] = 0
    return symbols[SMALL].astype(np.uint16)


#: The small letter of each UTF-16 unit, or the unit itself.
SMALL = np.array([ord(x) if len(x := chr(i).lower()) == 1 else i for i in range(1 << 16)], np.uint16)
FIRST_SYMBOL = _first_symbols()


def symbols_of(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The symbols of texts that lie end to end in ``data``, and how many each text has."""
    texts = [data[a:b].tobytes().decode("utf-8", "replace").encode("utf-16-le")
             for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist())]
    units = np.frombuffer(b"".join(texts), np.uint16)
    first = FIRST_SYMBOL[units]
    ends = np.concatenate(([0], np.cumsum(1 + (first >= PAIRED))))
    symbols = np.empty(ends[-1], np.uint16)
    symbols[ends[1:] - 1] = SMALL[units] & np.uint16((1 << SYMBOL_BITS) - 1)
    symbols[ends[:-1]] = first
    return symbols, np.diff(ends[np.concatenate(([0], np.cumsum([len(x) // 2 for x in texts], dtype=np.int64)))])


def low_bits(symbols: int) -> np.uint64:
    """The mask of the last ``symbols`` symbols of an n-gram."""
    return np.uint64((1 << SYMBOL_BITS * symbols) - 1)


def gram_codes(symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The n-gram that ends at each symbol; what lies before a text counts as white space."""
    codes = symbols.astype(np.uint64)
    for back in range(1, ORDER):
        codes[back:] |= symbols[:-back].astype(np.uint64) << np.uint64(SYMBOL_BITS * back)
    for i in range(ORDER - 1):
        near_start = offsets[:-1] + i
        codes[near_start[near_start < offsets[1:]]] &= low_bits(i + 1)
    return codes


def half_of(id_col: str = "doc_id") -> Column:
    """0 or 1: the half of the documents that an id belongs to."""
    return F.pmod(F.xxhash64(id_col), F.lit(2)).cast("int")


def by_half(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, pa.RecordBatch]]:
    """The rows of each half, told by the first column, and their other columns."""
    for batch in batches:
        for half in (0, 1):
            yield half, batch.filter(pc.equal(batch.column(0), half)).select(range(1, batch.num_columns))


def packed(values: np.ndarray, level: int = 3) -> bytes:
    """Compressed numbers, with their first bytes together, then their second bytes, and so on."""
    return zstandard.compress(values.view(np.uint8).reshape(-1, values.itemsize).T.tobytes(), level)


def unpacked(data: bytes, dtype: type) -> np.ndarray:
    size = np.dtype(dtype).itemsize
    return np.ascontiguousarray(np.frombuffer(zstandard.decompress(data), np.uint8).reshape(size, -1).T).view(dtype).ravel()


def packed_grams(grams: np.ndarray) -> bytes:
    """Sorted n-grams as the steps from one to the next; neighbouring steps often repeat as a whole."""
    return zstandard.compress(np.diff(grams, prepend=np.uint64(0)).tobytes(), 9)


def unpacked_grams(data: bytes) -> np.ndarray:
    return np.cumsum(np.frombuffer(zstandard.decompress(data), np.uint64), dtype=np.uint64)


def counted(grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The sorted distinct n-grams and how often each occurs."""
    grams = np.sort(grams)
    first = np.flatnonzero(np.concatenate((np.ones(min(1, len(grams)), bool), grams[1:] != grams[:-1])))
    return grams[first], np.diff(first, append=len(grams))


def shard_count(blocks: int) -> int:
    """How many shards the n-gram counts of a half have, given the blocks of text."""
    return max(SHARDS, math.ceil(blocks / SHARD_BLOCKS))


def by_shard(grams: np.ndarray, shards: int = SHARDS) -> Iterator[tuple[int, np.ndarray]]:
    """The shards that ``grams`` belong to, each with the places of its n-grams."""
    shard = (mix((grams >> np.uint64(SYMBOL_BITS)) & low_bits(2)) % np.uint64(shards)).astype(np.min_scalar_type(shards))
    order = np.argsort(shard, kind="stable")
    edges = np.searchsorted(shard[order], np.arange(shards + 1))
    for i, (a, b) in enumerate(zip(edges[:-1].tolist(), edges[1:].tolist())):
        if b > a:
            yield i, order[a:b]


def discounts(counts_of_counts: np.ndarray) -> np.ndarray:
    """What is held back of an n-gram counted 0, 1, 2 and 3 or more times, given how many were counted 1, 2, 3 and 4 times."""
    n = np.maximum(1, counts_of_counts)
    y = n[0] / (n[0] + 2 * n[1])
    return np.array([0.0] + [min(i, max(0.0, i - (i + 1) * y * n[i] / n[i - 1])) for i in (1, 2, 3)])


def counts_of_counts(n: np.ndarray) -> np.ndarray:
    return np.array([np.count_nonzero(n == i) for i in range(1, 5)])


def shortened(grams: np.ndarray, n: np.ndarray) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """The n-grams of a shard and their counts by order, from the highest down to 3.

    The highest order has the counts themselves, each lower one the number of
    different characters seen before the n-gram.
    """
    orders = {ORDER: (grams, n)}
    for order in range(ORDER - 1, 2, -1):
        orders[order] = counted(orders[order + 1][0] & low_bits(order))
    return orders


def found_in(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where ``wanted`` stand in the sorted ``keys``, and whether they do."""
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return at, keys[at] == wanted


class Basis:
    """What all shards of a half's model share: the discounts of each order, the counts of pairs and the single probabilities."""

    def __init__(self, rare: np.ndarray, pairs: np.ndarray):
        self.pairs = np.flatnonzero(pairs).astype(np.uint64), pairs[pairs > 0]
        self.held_back = {order: discounts(n) for order, n in zip(range(2, ORDER + 1), [counts_of_counts(self.pairs[1]), *rare])}
        n = np.count_nonzero(pairs.reshape(1 << SYMBOL_BITS, -1), axis=0)
        held = discounts(counts_of_counts(n))[np.minimum(n, 3)]
        self.single = (n - held + held.sum() / len(n)) / n.sum() if n.any() else np.full(len(n), 1 / len(n))

    def probabilities(self, asked: np.ndarray, grams: np.ndarray, n: np.ndarray) -> np.ndarray:
        """The probability of the last symbol of each n-gram in ``asked`` given the others, from its shard's counts.

        An n-gram that was never counted gets what its context holds back for
        the next lower order.
        """
        p = self.single[asked & low_bits(1)]
        orders = {2: self.pairs} | shortened(grams, n)
        for order in range(2, ORDER + 1):
            keys, n = orders[order]
            if not len(keys):
                continue
            held = self.held_back[order][np.minimum(n, 3)]
            contexts, first = np.unique(keys >> np.uint64(SYMBOL_BITS), return_index=True)
            total, rest = np.add.reduceat(n, first), np.add.reduceat(held, first)
            own = asked & low_bits(order)
            at, counted = found_in(keys, own)
            context, known = found_in(contexts, own >> np.uint64(SYMBOL_BITS))
            p = np.where(known, (np.where(counted, n[at] - held[at], 0.0) + rest[context] * p) / total[context], p)
        return p


def count_grams(blocks: DataFrame, trusted: DataFrame) -> DataFrame:
    """``half, shard, grams, counts``: the n-grams of the highest order in the trusted texts, one row per shard.

    ``half`` is the half of the documents that these counts judge: the one that
    the texts are not in.
    """
    def mark(places: pa.Table) -> pa.Table:
        chosen = places["place"].to_numpy()
        taken = np.zeros(chosen.max() + 1, bool)
        taken[chosen] = True
        return pa.table([places["block"].slice(0, 1), pa.array([np.packbits(taken).tobytes()])], ["block", "places"])

    # One bit per text: small enough to go to the blocks, up to the session's limit for broadcast joins.
    places = written(blocks.select("block", F.posexplode("ids").alias("place", "doc_id")).join(trusted, "doc_id").select(
        "block", "place").groupBy("block").applyInArrow(mark, "block long, places binary"), "trusted_places")
    lessons = blocks.select("half", "block", "sizes", "codes").join(places, "block")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, half, sizes, codes, chosen in zip(*batch.columns):
                own, offsets = _block_grams(codes.as_py(), sizes.as_py())
                taken = np.unpackbits(np.frombuffer(chosen.as_py(), np.uint8), count=len(offsets) - 1).view(bool)
                grams, n = counted(own[np.repeat(taken, np.diff(offsets))])
                rows = [(1 - half.as_py(), shard, block.as_py(), packed_grams(grams[at]), packed(n[at]))
                        for shard, at in by_shard(grams, shards)]
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(zip(*rows), (
                        pa.int32(), pa.int32(), pa.int64(), pa.binary(), pa.binary()))], names)

    def add(parts: pa.Table) -> pa.Table:
        grams = np.concatenate([unpacked_grams(x) for x in parts["grams"].to_pylist()])
        n = np.concatenate([unpacked(x, np.int64) for x in parts["counts"].to_pylist()])
        order = np.argsort(grams, kind="stable")
        grams, n = grams[order], n[order]
        first = np.flatnonzero(np.concatenate(([True], grams[1:] != grams[:-1])))
        return pa.table([parts[c].slice(0, 1) for c in names[:3]] + [
            pa.array([packed_grams(grams[first])]), pa.array([packed(np.add.reduceat(n, first))])], names)

    names = ["half", "shard", "part", "grams", "counts"]
    schema = "half int, shard int, part long, grams binary, counts binary"
    parts = blocks.count()
    shards = shard_count(parts)
    counts = lessons.select("block", "half", "sizes", "codes", "places").mapInArrow(count, schema)
    while True:  # a few parts at a time, so that a task never holds more than some copies of a shard
        parts = max(1, math.ceil(parts / ADDED))
        counts = counts.withColumn("part", F.pmod("part", F.lit(parts))).groupBy("half", "shard", "part").applyInArrow(add, schema)
        if parts == 1:
            return counts.drop("part")


def model_basis(counts: DataFrame) -> dict[int, Basis]:
    """The common part of each half's model; it takes one small row per shard."""
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for half, grams, n in zip(*batch.columns):
                orders = shortened(unpacked_grams(grams.as_py()), unpacked(n.as_py(), np.int64))
                rare = np.stack([counts_of_counts(orders[order][1]) for order in range(3, ORDER + 1)])
                pairs, before = counted(orders[3][0] & low_bits(2))
                yield pa.RecordBatch.from_arrays([pa.array([half.as_py()], pa.int32()), *(pa.array([x]) for x in (
                    rare.tobytes(), packed_grams(pairs), packed(before)))], ["half", "rare", "pairs", "before"])

    rare = {half: np.zeros((ORDER - 2, 4), np.int64) for half in (0, 1)}
    pairs = {half: np.zeros(1 << 2 * SYMBOL_BITS, np.int64) for half in (0, 1)}
    for row in counts.select("half", "grams", "counts").mapInArrow(
            describe, "half int, rare binary, pairs binary, before binary").collect():
        rare[row.half] += np.frombuffer(row.rare, np.int64).reshape(-1, 4)
        pairs[row.half][unpacked_grams(row.pairs)] += unpacked(row.before, np.int64)
    return {half: Basis(rare[half], pairs[half]) for half in (0, 1)}


def coded_blocks(docs: DataFrame) -> DataFrame:
    """``docs`` (``doc_id, lang, text``) in blocks of one half: ``half, block, ids, langs, sizes, codes``, with the texts as symbols."""
    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for half, batch in by_half(batches):
            for a, b, _, _ in text_chunks(batch.column(2), BLOCK_BYTES):
                symbols, sizes = map(np.concatenate, zip(*(
                    symbols_of(data, offsets) for _, _, data, offsets in text_chunks(batch.column(2).slice(a, b - a)))))
                lists = [pa.ListArray.from_arrays(pa.array([0, b - a], pa.int32()), c) for c in (
                    batch.column(0).slice(a, b - a), batch.column(1).slice(a, b - a), pa.array(sizes))]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([half], pa.int32()), pa.array([secrets.randbits(62)]), *lists,
                     pa.array([packed(symbols, 9)])],
                    ["half", "block", "ids", "langs", "sizes", "codes"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select(half_of().alias("half"), "doc_id", F.col("lang").cast("string"), "text").mapInArrow(
        code, f"half int, block long, ids array<{id_type}>, langs array<string>, sizes array<bigint>, codes binary")


def _block_grams(codes: bytes, sizes: list[int]) -> tuple[np.ndarray, np.ndarray]:
    """The n-grams of a block's texts and where each text starts and ends."""
    offsets = np.concatenate(([0], np.cumsum(np.array(sizes, np.int64))))
    return gram_codes(unpacked(codes, np.uint16), offsets), offsets


def surprises(blocks: DataFrame, counts: DataFrame) -> DataFrame:
    """``block, shard, surprise``: minus the log probability of each distinct n-gram of a block, in order, by shard.

    It is in steps of 1 / ``STEPS``.  Over a text the roundings cancel out: they move a perplexity by less than 1 %
    even for a single character.
    """
    n_blocks = blocks.count()
    shares, shards = max(1, math.ceil(n_blocks / ASKING)), shard_count(n_blocks)
    basis = model_basis(counts)

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for half, block, sizes, codes in zip(*batch.columns):
                grams, _ = counted(_block_grams(codes.as_py(), sizes.as_py())[0])
                rows = [(half.as_py(), block.as_py(), shard, packed_grams(grams[at])) for shard, at in by_shard(grams, shards)]
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(zip(*rows), (
                        pa.int32(), pa.int64(), pa.int32(), pa.binary()))], ["half", "block", "shard", "grams"])

    def answer(asked: pa.Table, shard: pa.Table) -> pa.Table:
        grams = concatenated((unpacked_grams(x) for x in shard["grams"].to_pylist()))
        n = concatenated((unpacked(x, np.int64) for x in shard["counts"].to_pylist()), np.int64)
        found = []
        for half, wanted in zip(asked["half"].to_pylist(), asked["grams"].to_pylist()):
            p = basis[half].probabilities(unpacked_grams(wanted), grams, n)
            found.append(packed(np.round(-np.log(np.maximum(p, 1e-12)) * STEPS).astype(np.uint16)))
        return pa.table([asked["block"], asked["shard"], pa.array(found, pa.binary())], ["block", "shard", "surprise"])

    asked = blocks.select("half", "block", "sizes", "codes").mapInArrow(
        ask, "half int, block long, shard int, grams binary").withColumn("share", F.pmod("block", F.lit(shares)))
    copies = counts.withColumn("share", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(shares - 1).cast("long"))))
    keys = ["half", "shard", "share"]
    return asked.groupBy(keys).cogroup(copies.groupBy(keys)).applyInArrow(answer, "block long, shard int, surprise binary")


def perplexities(blocks: DataFrame, counts: DataFrame) -> DataFrame:
    """``doc_id, lang, perplexity`` of the documents in ``blocks`` under the model of their half; null without any character."""
    shards = shard_count(blocks.count())

    def score(texts: pa.Table, known: pa.Table) -> pa.Table:
        answers = dict(zip(known["shard"].to_pylist(), known["surprise"].to_pylist()))
        parts = []
        for ids, langs, sizes, codes in zip(*(texts[c].combine_chunks() for c in ("ids", "langs", "sizes", "codes"))):
            own, offsets = _block_grams(codes.as_py(), sizes.as_py())
            grams, _ = counted(own)
            surprise = np.zeros(len(grams), np.float32)
            for shard, at in by_shard(grams, shards):
                surprise[at] = unpacked(answers[shard], np.uint16) / np.float32(STEPS)
            running = np.zeros(len(own) + 1)
            for a in range(0, len(own), 1 << 20):
                part = own[a:a + (1 << 20)]
                order = np.argsort(part)  # looking up neighbours one after the other is several times faster
                running[a + 1 + order] = surprise[np.searchsorted(grams, part[order])]
            np.cumsum(running, out=running)
            size = np.diff(offsets)
            mean = (running[offsets[1:]] - running[offsets[:-1]]) / np.maximum(1, size)
            parts.append(pa.table([ids.values, langs.values, pa.array(np.exp(mean), mask=size == 0)],
                                  ["doc_id", "lang", "perplexity"]))
        return pa.concat_tables(parts)

    id_type = blocks.schema["ids"].dataType.elementType.simpleString()
    texts = blocks.select("block", "ids", "langs", "sizes", "codes")
    return texts.groupBy("block").cogroup(surprises(blocks, counts).groupBy("block")).applyInArrow(
        score, f"doc_id {id_type}, lang string, perplexity double")


def score_quality(docs: DataFrame, trusted_ids: DataFrame, quantile: float = QUANTILE, slack: float = SLACK) -> DataFrame:
    """Perplexity of every document and whether it reads like the trusted texts of its language.

    ``docs`` needs ``doc_id, text, lang``; ``trusted_ids`` holds the ``doc_id`` of
    trusted texts.  Returns ``doc_id, lang, perplexity, threshold, kept``.  A
    language without trusted texts, null included, is held to the quantile of
    all trusted texts.  Texts without a character have no perplexity and are
    not kept.  If nothing is trusted there is no threshold, and every text with
    a character is kept.
    """
    trusted = trusted_ids.select("doc_id").where("doc_id is not null").distinct().withColumn("trusted", F.lit(True))
    blocks = written(coded_blocks(docs), "coded_texts")
    counts = written(count_grams(blocks, trusted.select("doc_id")), "gram_counts")
    scored = written(perplexities(blocks, counts), "perplexities")
    limit = (F.percentile_approx("perplexity", quantile, 10_000) * slack).alias("threshold")
    known = scored.join(trusted, "doc_id", "left_semi").where("perplexity is not null")
    by_language = known.where("lang is not null").groupBy("lang").agg(limit)
    overall = known.agg(limit).first()[0]
    threshold = F.coalesce("threshold", F.lit(overall).cast("double"))
    return scored.join(F.broadcast(by_language), "lang", "left").select(  # one row for each language
        "doc_id", "lang", "perplexity", threshold.alias("threshold"),
        (F.col("perplexity") <= F.coalesce(threshold, F.lit(math.inf))).alias("kept")).fillna({"kept": False})


def score_document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of all ``documents`` of a folder, learnt from those that ``labels`` calls good."""
    good = read(spark, folder, "labels").where("quality = 1")
    return score_quality(read(spark, folder, "documents"), good)
