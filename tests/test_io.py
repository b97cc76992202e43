"""CSV round trips, landed-file ingestion and upserts on small made-up inputs."""

from __future__ import annotations

import datetime as dt
import glob
import os
from decimal import Decimal

import pytest

from shopscope.operators import merge
from shopscope.sources import csv_io, landing
from shopscope.sources.schemas import LANDING_LINES, SHOPPERS
from shopscope.sources.tables import MissingInputError
from tests import landing_oracle


def _ts(text):
    return dt.datetime.strptime(text, "%Y-%m-%d %H:%M:%S")


def test_customer_csv_round_trip_keeps_awkward_text(spark, scratch):
    # Made-up customer records with commas, quotes, outer spaces, Unicode, empty and null values.
    rows = [
        ("C1", 'Doe, "Jane"', "jane@example.com", _ts("2024-01-02 03:04:05"), "  Spain "),
        ("C2", "Ünïcødé 名前 नाम", "", _ts("2024-02-03 00:00:00"), None),
        ("C3", "Line\nBreak", None, None, "France"),
    ]
    df = spark.createDataFrame(rows, "customer_id string, name string, email string, signup_date timestamp_ntz, country string")
    csv_io.write_customers(df, f"{scratch}/c")
    back = {r.customer_id: tuple(r) for r in csv_io.read_customers(spark, f"{scratch}/c").collect()}
    assert back["C1"] == rows[0]
    assert back["C2"] == ("C2", "Ünïcødé 名前 नाम", None, _ts("2024-02-03 00:00:00"), None)
    assert back["C3"] == rows[2]


def test_transaction_csv_is_ordered_with_one_header_per_file(spark, scratch):
    rows = [(f"T{i:03d}", "C1", _ts(f"2024-01-{1 + (i * 7) % 28:02d} 10:00:00"), Decimal("1.50"), i, "Books")
            for i in range(40)]
    df = spark.createDataFrame(rows, "transaction_id string, customer_id string, transaction_date timestamp_ntz, "
                                     "order_value decimal(10,2), items_count int, category string").repartition(4)
    csv_io.write_transactions(df, f"{scratch}/t")
    files = sorted(glob.glob(f"{scratch}/t/part-*.csv"))
    keys, headers = [], 0
    for path in files:
        with open(path, encoding="utf-8") as fh:
            lines = fh.read().splitlines()
        headers += sum(1 for line in lines if line.startswith("TransactionID,"))
        assert lines[0].startswith("TransactionID,")
        keys += [(line.split(",")[2], line.split(",")[0]) for line in lines[1:]]
    assert headers == len(files)
    assert keys == sorted(keys)
    assert sorted(map(tuple, csv_io.read_transactions(spark, f"{scratch}/t").collect())) == sorted(rows)


def test_reading_a_missing_csv_folder_fails(spark, scratch):
    with pytest.raises(MissingInputError):
        csv_io.read_customers(spark, f"{scratch}/nothing-here")


# Made-up landed files: one good, one with a bad timestamp, one with a bad header,
# one with a quoted comma and an empty trailing line, one split over two arrivals.
LANDED = [
    ("raw_transactions_2026-06-01_s000.csv", 1, landing_oracle.TX_HEADER, "2026-06-02 01:00:00"),
    ("raw_transactions_2026-06-01_s000.csv", 2, "T1,C1,2026-06-01 10:00:00,10.50,2,Books", "2026-06-02 01:00:00"),
    ("raw_transactions_2026-06-01_s000.csv", 3, "T2,C2,2026-06-01 11:00:00,,,", "2026-06-02 01:00:00"),
    ("raw_transactions_2026-06-02_s000.csv", 1, landing_oracle.TX_HEADER, "2026-06-03 01:00:00"),
    ("raw_transactions_2026-06-02_s000.csv", 2, "T3,C1,2026-6-2,10.00,1,Books", "2026-06-03 01:00:00"),
    ("raw_transactions_2026-06-02_s000.csv", 3, "T4,C1,2026-06-02 10:00:00,10.00,1,Books", "2026-06-03 01:00:00"),
    ("raw_transactions_2026-06-03_s000.csv", 1, "TransactionID,CustomerID", "2026-06-04 01:00:00"),
    ("raw_transactions_2026-06-03_s000.csv", 2, "T5,C1,2026-06-03 10:00:00,10.00,1,Books", "2026-06-04 01:00:00"),
    ("raw_transactions_2026-06-04_s000.csv", 1, landing_oracle.TX_HEADER, "2026-06-05 01:00:00"),
    ("raw_transactions_2026-06-04_s000.csv", 2, 'T6,C3,2026-06-04 10:00:00,7.25,1,"Home, ""Garden"""', "2026-06-05 01:00:00"),
    ("raw_transactions_2026-06-04_s000.csv", 3, "", "2026-06-05 01:00:00"),
    ("raw_transactions_2026-06-05_s000.csv", 1, landing_oracle.TX_HEADER, "2026-06-06 01:00:00"),
    ("raw_transactions_2026-06-05_s000.csv", 2, "T7,C1,2026-06-05 10:00:00,12.345,1,Books", "2026-06-06 01:00:00"),
    ("raw_transactions_2026-06-06_s000.csv", 1, landing_oracle.TX_HEADER, "2026-06-07 01:00:00"),
    ("raw_transactions_2026-06-06_s000.csv", 2, "T8,C1,2026-06-06 10:00:00,N/A,1,Books", "2026-06-07 01:00:00"),
    ("raw_transactions_2026-06-06_s000.csv", 3, "T9,C1,2026-06-06 10:00:00,1.00", "2026-06-07 01:00:00"),
    ("dim_customers_2026-06-01_s000.csv", 1, landing_oracle.CUST_HEADER, "2026-06-02 01:00:00"),
    ("dim_customers_2026-06-01_s000.csv", 2, 'C9,"Roe, Ann",,2026-06-01 00:00:00,Chile', "2026-06-02 01:00:00"),
]


def _lines(spark):
    rows = [(f, n, line, _ts(t)) for f, n, line, t in LANDED]
    return spark.createDataFrame(rows, LANDING_LINES), rows


def test_landed_files_are_accepted_or_rejected_whole(spark):
    lines, raw = _lines(spark)
    result = landing.parse_landed_files(lines, landing.TRANSACTION_FILES)
    got = sorted(tuple(r) for r in result.accepted.collect())
    assert got == sorted(landing_oracle.ingest_transactions(raw))
    assert {r.transaction_id for r in result.accepted.collect()} == {"T1", "T2", "T6"}
    rejected = {r.file_name for r in result.rejected_files.collect()}
    assert rejected == {"raw_transactions_2026-06-02_s000.csv", "raw_transactions_2026-06-03_s000.csv",
                        "raw_transactions_2026-06-05_s000.csv", "raw_transactions_2026-06-06_s000.csv"}
    reasons = {(r.file_name[17:27], r.line_number): r.reason for r in result.quarantine.collect()}
    assert reasons[("2026-06-02", 2)] == "bad TransactionDate"
    assert reasons[("2026-06-03", 1)] == "bad header"
    assert reasons[("2026-06-06", 3)].startswith("wrong number of fields")
    t6 = [r for r in result.accepted.collect() if r.transaction_id == "T6"][0]
    assert t6.category == 'Home, "Garden"'


def test_landed_customer_files(spark):
    lines, raw = _lines(spark)
    result = landing.parse_landed_files(lines, landing.CUSTOMER_FILES)
    assert sorted(tuple(r) for r in result.accepted.collect()) == sorted(landing_oracle.ingest_customers(raw))
    row = result.accepted.collect()[0]
    assert (row.name, row.email) == ("Roe, Ann", None)


def test_ingest_fails_when_landing_location_is_missing(spark, scratch):
    with pytest.raises(MissingInputError):
        landing.ingest_landed_files(spark, f"{scratch}/missing", landing.TRANSACTION_FILES, f"{scratch}/s", f"{scratch}/q")


def _shoppers(spark):
    # Made-up customer export versions.
    rows = [
        ("C1", "Ann", "a@x.test", _ts("2024-01-01 00:00:00"), "Peru", _ts("2024-01-01 01:00:00")),
        ("C1", "Ann", "ann@x.test", _ts("2024-01-01 00:00:00"), "Peru", _ts("2026-06-02 01:00:00")),
        ("C2", "Bo", "b@x.test", _ts("2024-01-01 00:00:00"), "Chile", _ts("2024-03-01 01:00:00")),
    ]
    return spark.createDataFrame(rows, SHOPPERS)


def _landed_customers(spark):
    rows = [
        ("f1.csv", 2, "C1", "Ann B", "ab@x.test", _ts("2024-01-01 00:00:00"), "Peru", _ts("2026-06-02 01:00:00")),
        ("f1.csv", 3, "C2", "Bo", None, _ts("2024-01-01 00:00:00"), "Chile", _ts("2026-06-02 01:00:00")),
        ("f0.csv", 2, "C3", "Cy", None, _ts("2026-06-01 00:00:00"), None, _ts("2026-06-01 01:00:00")),
    ]
    return spark.createDataFrame(rows, "file_name string, line_number bigint, customer_id string, name string, "
                                       "email string, signup_date timestamp_ntz, country string, received_at timestamp_ntz")


def test_customer_merge_prefers_landed_rows_at_equal_times(spark):
    merged = {r.customer_id: r for r in merge.merge_customers(_shoppers(spark), _landed_customers(spark)).collect()}
    assert merged["C1"].email == "ab@x.test"
    assert merged["C2"].email is None
    assert merged["C3"].name == "Cy"
    assert len(merged) == 3


def test_order_merge_keeps_incomplete_latest_as_removal(spark):
    purchases = spark.createDataFrame(
        [("T1", "C1", _ts("2026-06-01 10:00:00"), Decimal("5.00"), 1, " books ", _ts("2026-06-02 01:00:00"), "a"),
         ("T1", None, _ts("2026-06-01 10:00:00"), Decimal("5.00"), 1, "Books", _ts("2026-06-05 01:00:00"), "b"),
         ("T2", "C1", _ts("2026-06-01 10:00:00"), Decimal("6.00"), 1, None, _ts("2026-06-02 01:00:00"), "a")],
        "transaction_id string, customer_id string, transaction_date timestamp_ntz, order_value decimal(10,2), "
        "items_count int, category string, loaded_at timestamp_ntz, source_file string",
    )
    landed = spark.createDataFrame(
        [("f.csv", 2, "T1", "C1", _ts("2026-06-01 10:00:00"), Decimal("7.00"), 1, "Books", _ts("2026-06-03 01:00:00")),
         ("f.csv", 3, "T2", "C1", _ts("2026-06-01 10:00:00"), Decimal("8.00"), 1, "Books", _ts("2026-06-02 01:00:00"))],
        "file_name string, line_number bigint, transaction_id string, customer_id string, transaction_date timestamp_ntz, "
        "order_value decimal(10,2), items_count int, category string, received_at timestamp_ntz",
    )
    rows = {r.transaction_id: r for r in merge.merge_orders(purchases, landed).collect()}
    assert set(rows) == {"T2"}
    assert rows["T2"].order_value == Decimal("8.00")
    without = {r.transaction_id: r.category for r in merge.merge_orders(purchases, landed.limit(0)).collect()}
    assert without == {"T2": "UNKNOWN"}


def _order(transaction_id, date, value, loaded):
    return (transaction_id, "C1", _ts(date), Decimal(value), 1, "Books", _ts(loaded), "a")
