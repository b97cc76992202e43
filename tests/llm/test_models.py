"""Language identification and quality scores by held-out results; tokenisation by round trip; mixing by its budgets."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from shopscope.llm import byte_bpe
from shopscope.llm.language_id import codewords, document_languages, identify_languages, train_language_model
from shopscope.llm.quality_model import (
    by_shard,
    coded_blocks,
    count_grams,
    model_basis,
    score_document_quality,
    score_quality,
    symbols_of,
    unpacked,
    unpacked_grams,
)
from shopscope.llm.source_mixing import WEIGHT_STEPS, mix_sources, share_below, source_targets
from tests.llm.texts import documents, nothing


def test_held_out_languages_are_told(spark, data_root):
    told = document_languages(spark, f"{data_root}/sf0.01").where("held_out")
    truth = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet").select("doc_id", "lang")
    assert told.join(truth, "doc_id").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.97


def test_codewords_differ():
    for n in range(2, 12):
        codes = codewords(n)
        assert len({tuple(c) for c in codes.tolist()}) == n


def test_languages_of_odd_texts(spark):
    docs, pairs = documents(spark)
    labelled = spark.createDataFrame([("the cat and the dog", "en"), ("der hund und die katze", "de")], "text string, lang string")
    rows = {r.doc_id: r for r in identify_languages(docs, train_language_model(labelled)).collect()}
    assert len(rows) == len(pairs)
    for i, text in pairs:
        assert (rows[i].lang_pred == "und") == (not any(c.isalpha() for c in text or ""))
        assert 0 <= rows[i].score <= 1


def test_languages_without_anything_to_learn_from(spark):
    docs, pairs = documents(spark)
    unknown = train_language_model(docs.where("lang is not null"))
    rows = identify_languages(docs, unknown).collect()
    assert len(rows) == len(pairs) and {(r.lang_pred, r.score, r.ambiguous) for r in rows} == {("und", 0.0, True)}
    assert identify_languages(nothing(spark), unknown).collect() == []


def test_quality_keeps_trusted_texts_and_rejects_noise(spark, data_root):
    folder = f"{data_root}/sf0.01"
    scored = score_document_quality(spark, folder).join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id")
    kept = {r.quality: r.kept for r in scored.groupBy("quality").agg(F.avg(F.col("kept").cast("int")).alias("kept")).collect()}
    assert kept[1] > 0.97 and kept[0] < 0.5


@pytest.mark.parametrize("letters", ["абвгдежзиклмнопрстуфхцчшы", "αβγδεζηθικλμνξοπρστυφχψω", "的一是不了人我在有他这为之大来以个中上们"])
def test_random_letters_of_any_script_are_rejected(spark, letters):
    rng = random.Random(3)  # made-up words; the noise has words of the same lengths
    words = ["".join(rng.choices(letters, k=rng.randint(2, 8))) for _ in range(60)]
    good = [" ".join(rng.choices(words, k=150)) for _ in range(200)]
    noise = [" ".join("".join(rng.choices(letters, k=len(w))) for w in text.split()) for text in good[:40]]
    docs = spark.createDataFrame([(i, t, "xx") for i, t in enumerate(good + noise)], "doc_id long, text string, lang string")
    kept = {r.doc_id for r in score_quality(docs, docs.where("doc_id < 150").select("doc_id")).where("kept").collect()}
    assert len(kept & set(range(150, 200))) >= 48 and not kept & set(range(200, 240))


def test_characters_are_told_apart():
    texts = ["aB é1", "", "\u0416ж中国😀", "\t-2"]
    data = np.frombuffer("".join(texts).encode(), np.uint8)
    symbols, sizes = symbols_of(data, np.cumsum([0] + [len(t.encode()) for t in texts]))
    assert sizes.tolist() == [5, 0, 10, 3]
    parts = np.split(symbols, np.cumsum(sizes)[:-1])
    assert parts[0][2] == parts[3][0] == 0 and parts[2][0] == parts[2][1]
    every = [c for c in map(chr, range(0x21, 0x30000)) if c == c.lower() and not 0xD800 <= ord(c) < 0xE000]
    data = np.frombuffer("".join(every).encode(), np.uint8)
    symbols, sizes = symbols_of(data, np.cumsum([0] + [len(c.encode()) for c in every]))
    assert len({x.tobytes() for x in np.split(symbols, np.cumsum(sizes)[:-1])}) == len(every)


def test_next_character_probabilities(spark):
    """They sum to one in every context and equal those worked out from the definition, n-gram by n-gram."""
    docs, _ = documents(spark)
    blocks = coded_blocks(docs).cache()
    counts = count_grams(blocks, docs.select("doc_id")).cache()
    basis = model_basis(counts)
    shards = {(r.half, r.shard): (unpacked_grams(r.grams), unpacked(r.counts, np.int64)) for r in counts.collect()}
    assert {half for half, _ in shards} == {0, 1}
    for half in (0, 1):
        tables = {6: Counter()}
        for (of, _), (grams, n) in shards.items():
            tables[6].update(dict(zip(grams.tolist(), n.tolist())) if of == half else {})
        for order in range(5, 0, -1):
            tables[order] = Counter(gram & ((1 << 10 * order) - 1) for gram in tables[order + 1])
        held, sums = {}, {}
        for order, table in tables.items():
            a, b, c, d = (max(1, sum(n == i for n in table.values())) for i in (1, 2, 3, 4))
            y = a / (a + 2 * b)
            held[order] = [0, *(max(0, x) for x in (1 - 2 * y * b / a, 2 - 3 * y * c / b, 3 - 4 * y * d / c))]
            sums[order] = defaultdict(lambda: [0, 0.0])
            for gram, n in table.items():
                sums[order][gram >> 10][0] += n
                sums[order][gram >> 10][1] += held[order][min(n, 3)]

        def expected(gram, order):
            if order == 0:
                return 1 / 1024
            gram &= (1 << 10 * order) - 1
            lower, n = expected(gram, order - 1), tables[order][gram]
            total, rest = sums[order].get(gram >> 10, (0, 0))
            return (n - held[order][min(n, 3)] + rest * lower) / total if total else lower

        contexts = np.unique(np.array([g >> 10 for g in tables[6]] + [7, 12345, 1 << 48], np.uint64))
        asked = ((contexts << np.uint64(10))[:, None] + np.arange(1024, dtype=np.uint64)).ravel()
        p = np.zeros(len(asked))
        for shard, at in by_shard(asked):
            p[at] = basis[half].probabilities(asked[at], *shards.get((half, shard), (np.zeros(0, np.uint64), np.zeros(0, np.int64))))
        assert p.reshape(-1, 1024).sum(axis=1) == pytest.approx(1)
        some = np.union1d(np.arange(0, len(asked), 541), np.flatnonzero(np.isin(asked, np.array(list(tables[6]), np.uint64)))[::5])
        assert p[some] == pytest.approx([expected(g, 6) for g in asked[some].tolist()])


def test_quality_without_trusted_texts(spark):
    docs, pairs = documents(spark, 20)
    got = score_quality(docs, nothing(spark)).collect()
    assert {r.doc_id for r in got if r.kept} == {i for i, t in pairs if t}


def test_ids_equal_those_of_the_reference_tokeniser(spark):
    path = byte_bpe.rank_file_path()
    ranks = {token: rank for rank, token in enumerate(byte_bpe.read_ranks(path))}
    known = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    docs, pairs = documents(spark)
    more = [(10_001, "it's  a\n\n  test<|endoftext|>　日本語 \x00\x85 'll"), (10_002, "a" * 5000)]
    docs = docs.select("doc_id", "text").union(spark.createDataFrame(more, "doc_id long, text string"))
    got = {r.doc_id: r for r in byte_bpe.encode_documents(docs, path).collect()}
    for i, text in pairs + more:
        ids = known.encode_ordinary(text or "")
        assert got[i].token_ids == ids and got[i].n_tokens == len(ids)
        assert got[i].ids_sha256 == hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest()
        assert got[i].decoded_sha256 == hashlib.sha256((text or "").encode()).hexdigest()
    assert os.path.basename(path) in os.listdir(os.path.dirname(path))


def test_mix_meets_its_targets(spark):
    docs, pairs = documents(spark)
    rows = mix_sources(docs).collect()
    assert len(rows) == len(pairs) and sorted(rows) == sorted(mix_sources(docs.repartition(2)).collect())
    for source in ("a", "b", None):
        own = [r for r in rows if r.source == source]
        assert abs(sum(r.taken for r in own) - own[0].target) <= 1
        assert all(0 <= r.taken <= 2 * r.size for r in own)
    assert mix_sources(nothing(spark)).collect() == []


def test_mix_takes_documents_in_key_order(spark):
    docs = spark.range(600).selectExpr("id as doc_id", "repeat('w ', cast(id % 7 as int)) as text", "if(id % 3 = 0, 'a', 'b') as source",
                                       "pow(10, id % 3 - 1) as quality")
    uniform = (F.pmod(F.xxhash64("doc_id", F.lit(0)), F.lit(1 << 52)) + F.lit(0.5)) / float(1 << 52)
    keys = {r.doc_id: r.key for r in docs.select("doc_id", (-F.log(uniform) / F.col("quality")).alias("key")).collect()}
    rows = mix_sources(docs, F.col("quality"), budget_share=0.7).collect()
    for source in "ab":
        ordered = sorted((r for r in rows if r.source == source), key=lambda r: (keys[r.doc_id], r.doc_id))
        epochs, left = divmod(round(ordered[0].target), ordered[0].source_size)
        for r in ordered:
            assert r.taken == epochs * r.size + min(r.size, left)
            left -= min(r.size, left)


def test_key_ranges_are_even_at_all_weights(spark):
    for weights in ("0.1", "10", "pow(10, id % 5 - 2)"):
        keyed = spark.range(100_000).selectExpr(f"{weights} as w", "(pmod(xxhash64(id), 1000003) + 0.5) / 1000003 as u").selectExpr(
            "-ln(u) / w as key", f"cast(round(log2(w) * {WEIGHT_STEPS}) as int) as step")
        steps = sorted((r.step, r["count"]) for r in keyed.groupBy("step").count().collect())
        counted = F.array(*[F.struct(F.lit(s).alias("step"), F.lit(n).alias("n")) for s, n in steps])
        share = F.floor(share_below(F.col("key"), counted, F.lit(100_000)) * 100)
        sizes = [r["count"] for r in keyed.groupBy(share).count().collect()]
        assert sum(sizes) == 100_000 and max(sizes) < 2_000


def test_excess_is_shared_by_weight(spark):
    sources = spark.createDataFrame([("a", 10), ("b", 100), ("c", 200), (None, 0)], "source string, source_size long")
    got = {r.source: r.target for r in source_targets(sources).collect()}
    assert got == {"a": 20.0, "b": pytest.approx(445 / 3), "c": pytest.approx(2 * 445 / 3), None: 0.0}
