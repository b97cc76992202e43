"""Streaming jobs equal their batch counterparts, across stops and restarts."""

from __future__ import annotations

import datetime as dt
import glob
import os
import shutil
from decimal import Decimal

from shopscope.operators import cleaning, merge, rfm
from shopscope.sources import landing
from shopscope.sources.schemas import LANDING_LINES, PURCHASES
from shopscope.streaming import landing as landing_stream
from shopscope.streaming import orders as order_stream
from tests.test_io import LANDED


def _ts(text):
    return dt.datetime.strptime(text, "%Y-%m-%d %H:%M:%S")


# Made-up raw order rows: a repeat, a correction, a removal, a late row and a stale version.
RAW = [
    ("T1", "C1", "2026-01-01 10:00:00", "10.00", 1, "Books", "2026-01-02 01:00:00"),
    ("T1", "C1", "2026-01-01 10:00:00", "10.00", 1, "Books", "2026-01-02 01:00:00"),
    ("T2", "C1", "2026-01-03 10:00:00", "20.00", 2, "fashion", "2026-01-04 01:00:00"),
    ("T2", "C1", "2026-01-03 10:00:00", "25.00", 2, "Sports", "2026-01-09 01:00:00"),
    ("T3", "C2", "2026-01-05 10:00:00", "30.00", 1, None, "2026-01-06 01:00:00"),
    ("T3", None, "2026-01-05 10:00:00", "30.00", 1, None, "2026-01-10 01:00:00"),
    ("T4", "C2", "2025-11-05 10:00:00", "40.00", 1, "Grocery", "2026-01-11 01:00:00"),
    ("T5", "C3", "2026-01-06 10:00:00", "50.00", 1, "Grocery", "2026-01-12 01:00:00"),
    ("T5", "C3", "2026-01-06 10:00:00", "55.00", 1, "Grocery", "2026-01-07 01:00:00"),
]


def _raw(spark, rows):
    data = [(t, c, _ts(d), Decimal(v), n, cat, _ts(lo), "f") for t, c, d, v, n, cat, lo in rows]
    return spark.createDataFrame(data, PURCHASES)


def test_order_stream_with_restart_equals_batch(spark, scratch):
    source, target, ckpt = f"{scratch}/src", f"{scratch}/out", f"{scratch}/ckpt"
    # Each row lands as its own file; the stream is stopped and restarted in between.
    for i, row in enumerate(RAW):
        _raw(spark, [row]).coalesce(1).write.mode("overwrite").parquet(f"{scratch}/staging/{i}")
    os.makedirs(source)
    for part in (RAW[:5], RAW[5:]):
        for i, row in enumerate(RAW):
            if row in part and not os.path.exists(f"{source}/{i}.parquet"):
                name = glob.glob(f"{scratch}/staging/{i}/part-*.parquet")[0]
                shutil.copy(name, f"{source}/{i}.parquet")
        order_stream.start_order_stream(spark, source, target, ckpt, max_files_per_trigger=2).awaitTermination()
    batch = cleaning.clean_purchases(_raw(spark, RAW))
    got = order_stream.current_orders(spark, target)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, batch.collect()))
    monthly = {(r.month_start.isoformat(), r.category): (r.total_spend, r.total_orders)
               for r in order_stream.monthly_spend(spark, target).collect()}
    assert monthly == {("2026-01-01", "Books"): (Decimal("10.00"), 1), ("2026-01-01", "Sports"): (Decimal("25.00"), 1),
                       ("2025-11-01", "Grocery"): (Decimal("40.00"), 1), ("2026-01-01", "Grocery"): (Decimal("50.00"), 1)}
    expected_rfm = rfm.rfm_metrics(batch, rfm.reference_time(batch))
    assert sorted(map(tuple, order_stream.customer_rfm(spark, target).collect())) == sorted(
        map(tuple, expected_rfm.collect()))


def test_customer_metrics_read_the_order_table_once(spark, scratch):
    _raw(spark, RAW).coalesce(1).write.parquet(f"{scratch}/src")
    order_stream.start_order_stream(spark, f"{scratch}/src", f"{scratch}/out", f"{scratch}/ckpt").awaitTermination()
    got = order_stream.customer_rfm(spark, f"{scratch}/out")
    assert "FileScan" not in got._jdf.queryExecution().executedPlan().toString()
    assert got.count() == 3


def test_landing_stream_decides_whole_files(spark, scratch):
    rows = [(f, n, line, _ts(t)) for f, n, line, t in LANDED]
    df = spark.createDataFrame(rows, LANDING_LINES)
    source = f"{scratch}/lines"
    # Three arrivals of three lines each, so files are split across micro-batches.
    df.orderBy("received_at", "file_name", "line_number").repartition(6).write.mode("overwrite").parquet(source)
    landing_stream.start_landing_stream(spark, source, f"{scratch}/out", f"{scratch}/ckpt",
                                        landing.TRANSACTION_FILES, max_files_per_trigger=1).awaitTermination()
    got = landing_stream.landed_result(spark, f"{scratch}/out", landing.TRANSACTION_FILES).accepted
    expected = landing.parse_landed_files(df, landing.TRANSACTION_FILES).accepted
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, expected.collect()))


def test_replayed_micro_batch_counts_once(spark, scratch):
    table = order_stream.order_table(spark, f"{scratch}/out")
    first, second = _raw(spark, RAW[:4]), _raw(spark, RAW[4:])
    table.merge(merge.order_versions_from_export(first))
    table.merge(merge.order_versions_from_export(second))
    table.merge(merge.order_versions_from_export(second))  # the same batch again, as after a crash before the checkpoint commit
    batch = cleaning.clean_purchases(_raw(spark, RAW))
    expected = rfm.rfm_metrics(batch, rfm.reference_time(batch))
    got = order_stream.customer_rfm(spark, f"{scratch}/out")
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, expected.collect()))
    assert sorted(map(tuple, order_stream.current_orders(spark, f"{scratch}/out").collect())) == sorted(
        map(tuple, batch.collect()))


def test_first_batch_replay_after_table_creation(spark, scratch):
    table = order_stream.order_table(spark, f"{scratch}/out")
    first = _raw(spark, RAW)
    table.merge(merge.order_versions_from_export(first))
    table.merge(merge.order_versions_from_export(first))  # replayed after the table already exists
    batch = cleaning.clean_purchases(first)
    expected = rfm.rfm_metrics(batch, rfm.reference_time(batch))
    got = order_stream.customer_rfm(spark, f"{scratch}/out")
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, expected.collect()))


def test_many_batches_rewrite_the_table_a_few_times(spark, scratch):
    table = order_stream.order_table(spark, f"{scratch}/out")
    rows = [(f"T{i % 50}", f"C{i % 7}", "2026-01-01 10:00:00", f"{i}.00", 1, "Books", f"2026-01-02 01:00:{i:02d}") for i in range(60)]
    for i in range(0, 60, 5):
        table.merge(merge.order_versions_from_export(_raw(spark, rows[i:i + 5])))
    written = sum(spark.read.parquet(p).count() for p in glob.glob(f"{scratch}/out/orders/runs/*/rows"))
    assert written <= 3 * len(rows)
    batch = cleaning.clean_purchases(_raw(spark, rows))
    assert sorted(map(tuple, order_stream.current_orders(spark, f"{scratch}/out").collect())) == sorted(map(tuple, batch.collect()))
    expected = rfm.rfm_metrics(batch, rfm.reference_time(batch))
    assert sorted(map(tuple, order_stream.customer_rfm(spark, f"{scratch}/out").collect())) == sorted(map(tuple, expected.collect()))
