"""Physical plans: pruning and pushdown reach the scan; no single-task global sort; no Python in batch plans."""

from __future__ import annotations

import datetime as dt
import glob

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from shopscope.operators.ranking import with_min_rank, with_positions
from shopscope.operators.rfm import rfm_scores_ntile
from shopscope.operators.skew import hot_keys, split_join
from shopscope.plans import queries as Q
from shopscope.plans.workspace import workspace
from shopscope.sources import star
from shopscope.sources.tables import read_table

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def folder(data_root):
    return f"{data_root}/sf0.001"


def test_scan_reads_only_needed_columns_and_pushes_filters(spark, folder):
    df = read_table(spark, folder, "purchases").where(F.col("customer_id") == "C000000001").select("order_value")
    plan = _plan(df)
    assert "ReadSchema: struct<customer_id:string,order_value:decimal(10,2)>" in plan
    assert "EqualTo(customer_id,C000000001)" in plan


@pytest.mark.parametrize("name", [
    "clean_purchases", "rfm_metrics", "rfm_scores_quantile", "rfm_scores_ntile", "customer_segments",
    "segment_profiles", "cohort_retention", "category_affinity",
    "monthly_segment_revenue", "constraint_audit", "validate_purchases", "ingest_transaction_files",
])
def test_batch_queries_have_no_python_operators(spark, folder, name):
    plan = _plan(getattr(Q, name)(spark, folder))
    assert not any(node in plan for node in PYTHON_NODES), plan


def test_ranking_never_gathers_customers_into_one_task(spark, folder):
    ws = workspace(spark, folder)
    numbered, _ = with_positions(ws.metrics, [F.col("monetary_spend").asc(), F.col("customer_id").asc()], "pos")
    ranked, _ = with_min_rank(ws.metrics_all, "recency_days", "customer_id", "rk")
    for df in (numbered, ranked):
        plan = df._jdf.queryExecution().toString()
        assert "SinglePartition" not in plan
        assert "rangepartitioning" in plan.lower()


def test_tables_of_all_customers_take_no_memory(spark, folder):
    ws = workspace(spark, folder)
    for df in (ws.current, ws.metrics_all, ws.segments):
        assert df.inputFiles() and not df.storageLevel.useMemory


def test_scoring_moves_no_customer(spark, folder):
    ws = workspace(spark, folder)
    for scores in (ws.scores_quantile, rfm_scores_ntile(ws.metrics_all)):
        plan = _plan(scores)
        assert "FileScan parquet" in plan and "Exchange" not in plan


def test_orders_are_reduced_per_customer_before_joining_customers(spark, folder):
    plan = _plan(Q.category_affinity(spark, folder))
    # The aggregation by (customer_id, category) sits below the join with the customer table.
    # Nodes are printed from the top down, so an aggregation below the join follows it.
    assert "HashAggregate" in plan[plan.index("Join"):]


def test_month_partition_holds_exactly_that_months_rows(spark, folder, scratch):
    ws = workspace(spark, folder)
    loaded = star.load_star_schema(spark, ws.segments, ws.clean, f"{scratch}/star")
    fact = star.write_layout(spark, loaded.dimension, loaded.fact, f"{scratch}/layout")
    month = dt.date(2025, 3, 1)
    one = fact.where(F.col("transaction_month") == F.lit(month))
    assert "PartitionFilters: [isnotnull(transaction_month" in _plan(one)
    expected = loaded.fact.where(F.trunc(F.to_date("transaction_date"), "month") == F.lit(month))
    assert sorted(map(tuple, one.drop("transaction_month").collect())) == sorted(map(tuple, expected.collect()))


def test_hot_keys_join_by_broadcast(spark):
    # Made-up orders: one account holds most rows.
    fact = spark.createDataFrame([("HOT", i) for i in range(500)] + [(f"C{i}", i) for i in range(100)] + [(None, 1)],
                                 "customer_id string, n int")
    dim = spark.createDataFrame([("HOT", "x")] + [(f"C{i}", "y") for i in range(0, 100, 2)],
                                "customer_id string, attr string")
    assert hot_keys(fact) == ["HOT"]
    for how in ("inner", "left"):
        got = split_join(fact, dim, "customer_id", how)
        expected = fact.join(dim, "customer_id", how)
        assert sorted(map(tuple, got.collect()), key=str) == sorted(map(tuple, expected.collect()), key=str)
        assert "BroadcastHashJoin" in _plan(got)


def test_loaded_tables_declare_required_columns(spark, folder, scratch):
    ws = workspace(spark, folder)
    loaded = star.load_star_schema(spark, ws.segments, ws.clean, f"{scratch}/star")
    # Spark reads every Parquet column back as nullable, so look at the file schema itself.
    for table in ("fact_transactions", "dim_customers_processed"):
        part = sorted(glob.glob(f"{scratch}/star/{table}/part-*.parquet"))[0]
        schema = pq.read_schema(part)
        assert all(not schema.field(i).nullable for i in range(len(schema.names))), schema
    assert loaded.fact.count() > 0
