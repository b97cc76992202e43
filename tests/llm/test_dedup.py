"""Exact, line, passage and near-duplicate removal against brute-force versions."""

from __future__ import annotations

import hashlib
import random
import re
import tracemalloc

import numpy as np
import pytest
from pyspark.sql import functions as F

from shopscope.llm import near_duplicates, passage_dedup
from shopscope.llm.exact_dedup import exact_duplicates
from shopscope.llm.line_dedup import remove_repeated_lines
from tests.llm.texts import documents, nothing


@pytest.mark.parametrize("content_hash", [F.md5, lambda c: F.substring(F.md5(c), 1, 1)])
def test_exact_duplicates_survive_hash_collisions(spark, content_hash):
    docs, pairs = documents(spark)
    groups = {}
    for i, text in pairs:
        groups.setdefault(re.sub("[\x20\x09-\x0d]+", " ", text or ""), []).append(i)
    expected = {(i, min(ids), len(ids), i == min(ids), hashlib.sha256(t.encode()).hexdigest())
                for t, ids in groups.items() for i in ids}
    got = [tuple(r) for r in exact_duplicates(docs, content_hash=content_hash).collect()]
    assert len(got) == len(pairs) and set(got) == expected


def test_one_of_repeated_rows_stays(spark):
    docs = spark.createDataFrame([(3, "a b"), (1, "a  b"), (1, "a b"), (1, "a b"), (None, "a b"), (None, "c"), (None, "c"), (5, "d")],
                                 "doc_id long, text string")
    got = sorted((r.text_sha256, r.kept, str(r.doc_id), r.group_size) for r in exact_duplicates(docs).collect())
    a, c, d = (hashlib.sha256(t.encode()).hexdigest() for t in ("a b", "c", "d"))
    assert got == sorted([(a, True, "1", 5), (a, False, "1", 5), (a, False, "1", 5), (a, False, "3", 5), (a, False, "None", 5),
                          (c, True, "None", 2), (c, False, "None", 2), (d, True, "5", 1)])


def _without_earlier_passages(pairs, length):
    seen, out = set(), {}
    for i, text in sorted(pairs):
        data = (text or "").encode()
        own = [data[j:j + length] for j in range(len(data) - length + 1)]
        cut = set()
        for j, passage in enumerate(own):
            if passage in seen:
                cut.update(range(j, j + length))
        seen.update(own)
        kept = bytes(c for j, c in enumerate(data) if j not in cut)
        runs = sum(1 for j in cut if j - 1 not in cut)
        out[i] = (i, len(data), len(cut), runs, hashlib.sha256(kept).hexdigest())
    return out


@pytest.mark.parametrize("length,step", [(50, 1 << 20), (20, 500)])
def test_passages_equal_brute_force(spark, monkeypatch, length, step):
    monkeypatch.setattr(passage_dedup, "STEP_BYTES", step)
    monkeypatch.setattr(passage_dedup, "DEAL_BYTES", 20 * step)
    docs, pairs = documents(spark, 120)
    got = {r[0]: tuple(r) for r in passage_dedup.remove_repeated_passages(docs, length, keep_text=False).collect()}
    assert got == _without_earlier_passages(pairs, length)


def _components(pairs, words, percent):
    sets = {}
    for i, text in pairs:
        w = re.findall("[^\x20\x09-\x0d]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[i] = {tuple(w[j:j + words]) for j in range(max(1, len(w) - words + 1))} if w else set()
    label = {i: i for i in sets}
    for i in sets:
        for j in sets:
            if i < j and sets[i] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]):
                a, b = sorted((label[i], label[j]))
                label = {k: a if v == b else v for k, v in label.items()}
    return {i: (i, len(s), label[i]) for i, s in sets.items()}


@pytest.mark.parametrize("block", [2048, 16])
def test_near_duplicates_equal_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(near_duplicates, "BLOCK_SETS", block)
    docs, pairs = documents(spark)
    got = {r.doc_id: tuple(r) for r in near_duplicates.near_duplicates(docs).collect()}
    assert got == _components(pairs, 5, 75)


def test_slightly_similar_documents_are_linked(spark):
    assert near_duplicates.meeting_points(75) == 32
    rows = []
    for i in range(400):  # 37 of 363 shingles in common
        common = [f"c{i}x{j}" for j in range(41)]
        rows += [(2 * i + k, " ".join([f"{'ab'[k]}{i}x{j}" for j in range(163)] + common)) for k in (0, 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: r.component_id for r in near_duplicates.near_duplicates(docs, percent=10).collect()}
    assert got == {i: i - i % 2 for i, _ in rows}


def test_repeated_runs_of_lines_are_cut(spark):
    long_line = "a passage that is long enough to count alone " * 6
    rows = [(1, "one\ntwo\nthree\nfour"), (2, "zero\none\ntwo\n\n three \nfive"), (3, "one\nsix\ntwo"), (4, None), (5, ""),
            (6, f"new\n{long_line}"), (7, f"{long_line}\nother"), (8, "p\nq\nr\ns\np\nq\nr"), (9, "one\ntwo\nthree\nfour")]
    docs = spark.createDataFrame([(i, t, "kept") for i, t in rows], "doc_id long, text string, n_removed string")
    got = {r.doc_id: (r.text, r.n_removed) for r in remove_repeated_lines(docs).collect()}
    assert got == {1: (rows[0][1], 0), 2: ("zero\n\nfive", 3), 3: (rows[2][1], 0), 4: (None, 0), 5: ("", 0),
                   6: (rows[5][1], 0), 7: ("other", 1), 8: ("p\nq\nr\ns", 3), 9: ("", 4)}


def test_a_run_is_cut_whole_if_its_parts_are_older(spark):
    rows = []
    for i in range(40):  # the middle of each run also stands in a document before the first whole copy
        a, b, c, d = (f"{x}{i}" for x in "abcd")
        rows += [(i, f"x{i}\n{b}\n{c}\ny{i}"), (100 + i, "\n".join((a, b, c, d))), (200 + i, "\n".join((a, b, c, d)))]
    got = {r.doc_id: r.text for r in remove_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {i: t if i < 100 else f"a{i - 100}\nd{i - 100}" if i < 200 else "" for i, t in rows}


def test_two_repeated_lines_are_always_cut(spark):
    rows = [(i, f"a{i}\nb{i}\nc{i}\nd{i}") for i in range(40)] + [(100 + i, f"e{i}\nb{i}\nc{i}\nf{i}") for i in range(40)]
    rows += [(200 + i, f"g{i}\nb{i}\nh{i}") for i in range(40)]
    got = {r.doc_id: r.text for r in remove_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {i: f"e{i - 100}\nf{i - 100}" if 100 <= i < 200 else t for i, t in rows}


def _without_repeated_runs(pairs):
    """Compare every pair of neighbouring lines, and every long line, with all places before it."""
    places, out = {}, {}
    split = {i: (t or "").split("\n") for i, t in pairs}
    for i in sorted(split):
        full = [(n, x.strip()) for n, x in enumerate(split[i]) if x.strip()]
        for (n, x), (m, y) in zip(full, full[1:]):
            places.setdefault((x, y), []).append((i, n, m))
        for n, x in full:
            if len(split[i][n]) >= 200:
                places.setdefault(x, []).append((i, n, n))
    cut = {i: set() for i in split}
    for (i, _, last), *others in places.values():
        for j, n, m in others:
            if j != i or n > last:
                cut[j] |= {n, m}
    for i, t in pairs:
        out[i] = (None if t is None else "\n".join(x for n, x in enumerate(split[i]) if n not in cut[i]), len(cut[i]))
    return out


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_line_runs_equal_brute_force(spark, ansi):
    rng = random.Random(4)
    rows = [(i, "\n".join(rng.choice(["", " a", "b", "c\t", "d", "e" * 210, f"own {i}", *map(str, range(30))]) for _ in range(rng.randrange(12))))
            for i in range(150)] + [(900, None), (901, "q\nq\nq"), (902, "z\nz\nz\nz"), (903, "v\nw\nv\nw\nv")]
    docs = spark.createDataFrame([(i, t, *"abcdef") for i, t in rows],
                                 "doc_id long, text string, _id string, _lines string, row string, lines string, `a.b` string, body string")
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        got = remove_repeated_lines(docs.repartition(5)).collect()
    finally:
        spark.conf.unset("spark.sql.ansi.enabled")
    assert {r.doc_id: (r.text, r.n_removed) for r in got} == _without_repeated_runs(rows)
    assert {tuple(r)[2:8] for r in got} == {tuple("abcdef")}
    assert {r.doc_id: r.text for r in got if r.doc_id > 900} == {901: "q\nq\nq", 902: "z\nz", 903: "v\nw"}


def test_passages_of_a_large_deal_take_bounded_memory():
    rng = np.random.default_rng(5)
    counts = np.full(60_000, 22)
    text = rng.integers(97, 123, 60_000 * 71, dtype=np.uint8)
    text[-71:] = text[:71]
    tracemalloc.start()
    owners, places = passage_dedup.first_seen(np.arange(60_000), np.arange(60_000) * 3, counts, text, 50)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert set(owners) == {59_999} and sorted(places) == list(range(3 * 59_999, 3 * 59_999 + 22))
    assert peak < 25 * len(text)


def test_regular_ids_fill_all_blocks(spark):
    for step in (1000, 1 << 24, 750 << 20):
        ids = np.arange(4000) * step
        got = [r[0] for r in spark.createDataFrame([(int(i),) for i in ids], "id long").select(
            passage_dedup.spread_column(F.col("id"))).collect()]
        assert got == passage_dedup.spread(ids).tolist()
        assert np.bincount(np.array(got) % 75, minlength=75).max() < 3 * 4000 / 75


def test_empty_tables(spark):
    for work in (exact_duplicates, remove_repeated_lines, passage_dedup.remove_repeated_passages, near_duplicates.near_duplicates):
        assert work(nothing(spark)).collect() == []


def test_repeated_rows_get_equal_results(spark):
    docs, pairs = documents(spark, 60)
    twice = docs.union(docs)
    assert remove_repeated_lines(twice).count() == near_duplicates.near_duplicates(twice).count() == 120
    once = {tuple(r) for r in passage_dedup.remove_repeated_passages(docs).collect()}
    assert {tuple(r) for r in passage_dedup.remove_repeated_passages(twice).collect()} == once
