"""Months past the calendar, growth under filters, and K-Means that has not settled."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from shopscope.operators import segmentation
from shopscope.sources import star

ORDERS = "transaction_id string, customer_id string, transaction_date timestamp_ntz, order_value decimal(10,2), items_count int, category string, loaded_at timestamp_ntz"


def _orders(spark):
    rows = [("T1", "C1", (2026, 11), "10.00", "Books"), ("T2", "C1", (2027, 1), "20.00", "Books"),
            ("T3", "C1", (2027, 2), "30.00", "Books"), ("T4", "C2", (2027, 2), "5.00", "Sports")]
    return spark.createDataFrame(
        [(t, c, dt.datetime(*m, 3), Decimal(v), 1, k, dt.datetime(*m, 4)) for t, c, m, v, k in rows], ORDERS)


def test_refinement_that_has_not_settled_is_an_error(spark):
    points = spark.createDataFrame([(f"C{i}", float(i), 0.0, 0.0) for i in range(12)],
                                   "customer_id string, z_recency double, z_frequency double, z_monetary double")
    start = points.select("customer_id", F.when(F.col("z_recency") < 1, 0).otherwise(1).alias("kmeans_cluster"))
    with pytest.raises(segmentation.NotConvergedError):
        segmentation.lloyd_until_stable(points, start, 2, max_rounds=1)
    settled = segmentation.lloyd_until_stable(points, start, 2)
    assert {r.kmeans_cluster for r in settled.where("customer_id in ('C0', 'C5')").collect()} == {0}


def test_loaded_tables_answer_sql_by_name(spark, data_root, scratch):
    from shopscope.plans.workspace import workspace

    ws = workspace(spark, f"{data_root}/sf0.001")
    loaded = star.load_star_schema(spark, ws.segments, ws.clean, f"{scratch}/star")
    report = star.segment_report(spark, loaded).collect()
    assert sum(r.fact_orders for r in report) == spark.sql("SELECT * FROM fact_transactions").count()
    assert sum(r.total_customers for r in report) == spark.sql("SELECT * FROM dim_customers_processed").count()
