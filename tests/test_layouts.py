"""CSV files read in several tasks, and tables in customer buckets."""

from __future__ import annotations

import os
from collections import Counter

import pytest

from shopscope.operators.skew import split_join
from shopscope.plans.workspace import workspace
from shopscope.sources import csv_io, star
from tests.fixtures import ts

CUSTOMERS = "customer_id string, name string, email string, signup_date timestamp_ntz, country string"


@pytest.fixture()
def small_splits(spark):
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4k")
    yield
    spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def people(n, name):
    return [(f"C{i:04d}", name(i), None if i % 5 else "a,b@example.com", ts("2025-01-02 00:00:00"), 'The "Isle"') for i in range(n)]


def test_one_file_is_read_by_several_tasks(spark, scratch, small_splits):
    rows = people(600, lambda i: f"Name {i}, the \"{i}th\"")
    csv_io.write_customers(spark.createDataFrame(rows, CUSTOMERS).coalesce(1), scratch)
    assert len([f for f in os.listdir(scratch) if f.startswith("part-")]) == 1
    got = csv_io.read_customers(spark, scratch)
    assert got.rdd.getNumPartitions() > 3
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(rows, key=repr)


def test_files_with_line_breaks_inside_fields_read_right(spark, scratch, small_splits):
    whole, broken = people(300, lambda i: f"Plain {i}"), people(300, lambda i: f"Two\nlines \"{i}\"" if i % 7 == 0 else "One")
    target = f"{scratch}/with space"
    files = [spark.createDataFrame(spark.sparkContext.parallelize(rows, 1), CUSTOMERS) for rows in (whole, broken)]
    csv_io.write_customers(files[0].unionByName(files[1]), target)
    assert [len(files) for files in csv_io.files_by_line_breaks(spark, target)] == [1, 1]
    got = csv_io.read_customers(spark, target)
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(whole + broken, key=repr)
    assert got.rdd.getNumPartitions() > 3


def test_tables_in_customer_buckets_join_without_shuffle(spark, data_root, scratch):
    ws = workspace(spark, f"{data_root}/odd")
    fact = ws.clean.drop("loaded_at")
    hot = ws.hot_customers[:3]
    assert hot
    dimension, orders = star.write_customer_buckets(spark, ws.segments, fact, scratch, hot, 4)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        joined = split_join(orders, dimension, "customer_id", "inner", hot)
        plan = joined._jdf.queryExecution().executedPlan().toString()
        assert "SortMergeJoin" in plan and "hashpartitioning" not in plan
        expected = fact.join(ws.segments, "customer_id")
        assert Counter(r.transaction_id for r in joined.collect()) == Counter(r.transaction_id for r in expected.collect())
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    spend = {(r.country, r.category): (r.orders, r.revenue) for r in star.category_spend_by_country(dimension, orders, hot).collect()}
    assert spend == {(r.country, r.category): (r["count(1)"], r["sum(order_value)"]) for r in expected.groupBy("country", "category").agg(
        {"*": "count", "order_value": "sum"}).collect()}
