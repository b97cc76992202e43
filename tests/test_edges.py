"""Edge cases: malformed files, empty inputs, too few clusters, constraint violations."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

import pytest

from shopscope.operators import cleaning, quality, rfm
from shopscope.operators import segmentation as S
from shopscope.sources import csv_io
from shopscope.sources.schemas import PURCHASES, SHOPPERS


def _ts(text):
    return dt.datetime.strptime(text, "%Y-%m-%d %H:%M:%S")


def test_malformed_timestamp_in_csv_fails(spark, scratch):
    path = f"{scratch}/tx"
    os.makedirs(path)
    with open(f"{path}/part-0.csv", "w", encoding="utf-8") as fh:
        # A made-up export line with an impossible time.
        fh.write("TransactionID,CustomerID,TransactionDate,OrderValue,ItemsCount,Category\n")
        fh.write("T1,C1,2026-06-31 25:61:00,1.00,1,Books\n")
    with pytest.raises(Exception):
        csv_io.read_transactions(spark, path).collect()


def test_csv_with_wrong_header_fails(spark, scratch):
    path = f"{scratch}/tx"
    os.makedirs(path)
    with open(f"{path}/part-0.csv", "w", encoding="utf-8") as fh:
        fh.write("Id,Customer,Date,Value,Items,Category\n")
        fh.write("T1,C1,2026-06-01 00:00:00,1.00,1,Books\n")
    with pytest.raises(Exception):
        csv_io.read_transactions(spark, path).collect()


def test_quintile_scoring_needs_two_customers(spark):
    one = spark.createDataFrame([("C1", 3, 1, Decimal("5.00"))],
                                "customer_id string, recency_days int, frequency_orders int, monetary_spend decimal(12,2)")
    with pytest.raises(rfm.TooFewCustomersError):
        rfm.rfm_scores_quantile(one)


def test_tied_recencies_share_a_score(spark):
    rows = [(f"C{i}", r, 1, Decimal("1.00")) for i, r in enumerate([1, 1, 1, 1, 2, 3])]
    metrics = spark.createDataFrame(rows, "customer_id string, recency_days int, frequency_orders int, monetary_spend decimal(12,2)")
    got = [r.r_score for r in rfm.rfm_scores_quantile(metrics).orderBy("customer_id").collect()]
    assert got == [5, 5, 5, 5, 2, 1]


def test_too_few_distinct_points_cannot_be_labelled(spark):
    metrics = spark.createDataFrame([("C1", 5, 1, 10.0), ("C2", 5, 1, 10.0), ("C3", 400, 9, 900.0)],
                                    "customer_id string, recency_days int, frequency_orders int, monetary_spend double")
    scaler = S.fit_scaler(metrics)
    features = S.rfm_features(metrics, scaler)
    fixed = S.kmeans_fixed(features)
    with pytest.raises(S.ClusterCountError):
        S.segment_labels(S.cluster_profiles(fixed.assignment, metrics, scaler))


def test_each_constraint_violation_counts_once(spark):
    # Made-up raw rows: a duplicate order id, a null amount, an 11-character id and an unknown customer.
    purchases = spark.createDataFrame([
        ("T1", "C1", _ts("2026-01-01 00:00:00"), Decimal("1.00"), 1, "Books", _ts("2026-01-02 00:00:00"), "f"),
        ("T1", "C1", _ts("2026-01-01 00:00:00"), Decimal("1.00"), 1, "Books", _ts("2026-01-03 00:00:00"), "f"),
        ("T2", "C1", _ts("2026-01-01 00:00:00"), None, 1, "Books", _ts("2026-01-02 00:00:00"), "f"),
        ("T3456789012", "C9", _ts("2026-01-01 00:00:00"), Decimal("1.00"), 1, "Books", _ts("2026-01-02 00:00:00"), "f"),
    ], PURCHASES)
    shoppers = spark.createDataFrame([("C1", "Ann", "a@x.test", _ts("2025-01-01 00:00:00"), "Peru", _ts("2025-01-01 00:00:00"))], SHOPPERS)
    audit = {(r.table_name, r.rule, r.column_name): r.violations for r in quality.constraint_audit(purchases, shoppers).collect()}
    assert len(audit) == 21
    assert audit[("fact_transactions", "primary_key", "transaction_id")] == 2
    assert audit[("fact_transactions", "not_null", "order_value")] == 1
    assert audit[("fact_transactions", "max_length", "transaction_id")] == 1
    assert audit[("fact_transactions", "foreign_key", "customer_id")] == 1
    assert sum(audit.values()) == 5
    flagged = {(r.transaction_id, r.rule) for r in quality.validate_purchases(purchases, shoppers).collect()}
    assert flagged == {("T1", "superseded"), ("T2", "null_value"), ("T3456789012", "id_too_long"),
                       ("T3456789012", "unknown_customer")}


def test_latest_orders_are_found_without_sorting_the_input_splits(spark):
    rows = spark.range(10).selectExpr("string(id % 3) AS k", "id AS v")
    latest = cleaning.latest_version(rows, "k", "v")
    plan = latest._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" not in plan and plan.count("Sort ") == 1
    assert sorted(map(tuple, latest.collect())) == [("0", 9), ("1", 7), ("2", 8)]
