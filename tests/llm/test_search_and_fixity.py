"""Exact search against a full comparison, and the archive audit against a plain join."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from shopscope.llm.top_k_search import top_k_search
from shopscope.llm.warc_fixity import audit_replicas, warc_records

VECTORS = "vec_id long, embedding array<float>, score string"


@pytest.mark.parametrize("shard,scale", [(4096, 256), (7, 4)])
def test_search_equals_full_comparison(spark, shard, scale):
    rng = random.Random(2)
    rows = [(i, [round(rng.uniform(-1, 1), 1) for _ in range(6)], "x") for i in range(100)]
    rows += [(200, None, "x"), (201, [None] * 6, "x"), (202, [float("nan")] * 6, "x"), (203, [float("inf")] * 6, "x"), (205, [0.5], "x")]
    table = spark.createDataFrame(rows, VECTORS)
    vectors = {r.vec_id: [int(scale * x // 1) for x in r.embedding] for r in table.where("vec_id < 200 or vec_id = 205").collect()}
    expected = set()
    for q in (v for v in vectors if v % 5 == 0):
        scored = sorted((-sum(a * b for a, b in zip(vectors[q], x)), i) for i, x in vectors.items() if i != q)[:5]
        expected |= {(q, rank, i, -s) for rank, (s, i) in enumerate(scored, 1)}
    got = top_k_search(table, F.col("vec_id") % 5 == 0, scale=scale, shard_rows=shard, block_rows=shard).collect()
    assert {tuple(r) for r in got} == expected and len(got) == len(expected)


def test_search_in_few_or_huge_vectors(spark):
    empty = spark.createDataFrame([], VECTORS)
    assert top_k_search(empty, F.lit(True)).collect() == []
    huge = spark.createDataFrame([(1, [3e38], ""), (2, [3e38], ""), (3, [1.0], "")], VECTORS)
    got = [(r.query_id, r.vec_id) for r in top_k_search(huge, F.col("vec_id") == 1).orderBy("rank").collect()]
    assert got == [(1, 2), (1, 3)]


def test_audit_finds_exactly_the_damage(spark):
    pages = spark.createDataFrame([(i, f"http://x.test/{i}" if i % 9 else None, "<p>é</p>" * (i % 40) if i % 7 else None) for i in range(400)],
                                  "page_id long, url string, html string")
    records = warc_records(pages, archive_bytes=20_000)
    rows = records.collect()
    assert len({r.archive for r in rows}) > 1
    ends = {(r.archive, r.offset + len(r.record)) for r in rows}
    assert all(r.offset == 0 or (r.archive, r.offset) in ends for r in rows)
    kept = [r if k % 50 != 3 else (r.archive, r.offset, bytes(r.record[:-1]) + b"?") for k, r in enumerate(rows) if k % 90 != 1]
    other = spark.createDataFrame([*kept, (0, 10 ** 6, b"more")], records.schema)
    got = {(r.archive, r.offset): r.status for r in audit_replicas(records, other, leaf_bytes=500, fan_out=3).collect()}
    expected = {(r.archive, r.offset): "changed" for k, r in enumerate(rows) if k % 50 == 3}
    expected |= {(r.archive, r.offset): "missing" for k, r in enumerate(rows) if k % 90 == 1}
    assert got == expected | {(0, 10 ** 6): "extra"}
    assert audit_replicas(records, records).collect() == []
    assert audit_replicas(records.limit(0), records.limit(0)).collect() == []


def test_only_the_record_that_changed_its_length_is_reported(spark):
    pages = spark.createDataFrame([(i, None, f"<p>{i}</p>" * 9) for i in range(50)] + [(7, None, "again")] * 3, "page_id long, url string, html string")
    records = warc_records(pages)
    rows = sorted(records.collect())
    assert all(b"\r\nWARC-Date: 1970-01-01T00:00:00Z\r\n" in r.record for r in rows)
    damaged, offset = [], 0
    for k, r in enumerate(rows):  # the tenth record is a byte longer, the twentieth is gone, and all later ones move
        record = bytes(r.record) + b"?" * (k == 10)
        if k != 20:
            damaged.append((r.archive, offset, record))
            offset += len(record)
    found = audit_replicas(records, spark.createDataFrame(damaged, records.schema), leaf_bytes=500, fan_out=3).collect()
    assert sorted((r.offset, r.status, r.left_bytes, r.right_bytes) for r in found) == [
        (rows[10].offset, "changed", len(rows[10].record), len(rows[10].record) + 1), (rows[20].offset, "missing", len(rows[20].record), None)]
