"""Approximate summaries stay within their stated error bounds."""

from __future__ import annotations

import pandas as pd
import pytest
from pyspark.sql import functions as F

from shopscope.operators import approx, rfm
from shopscope.plans.workspace import workspace


@pytest.fixture(scope="module")
def ws(spark, data_root):
    return workspace(spark, f"{data_root}/sf0.01")


def test_quantile_edges_have_small_rank_error(ws):
    metrics = ws.metrics_all.toPandas()
    n = len(metrics)
    cols = {"recency": "recency_days", "frequency": "frequency_orders", "monetary": "monetary_spend"}
    for r in approx.approx_quantile_edges(ws.metrics_all).collect():
        x = metrics[cols[r.metric]].astype(float)
        assert (x < r.edge).sum() <= (r.p + 0.01) * n
        assert (x <= r.edge).sum() >= (r.p - 0.01) * n


def test_approximate_scores_are_close_and_ordered(ws):
    got = approx.approx_rfm_scores(ws.metrics_all).toPandas()
    exact = rfm.rfm_scores_quantile(ws.metrics_all).toPandas()
    both = got.merge(exact, on="customer_id", suffixes=("", "_exact"))
    assert len(both) == len(exact) == len(got)
    for s in ("r_score", "f_score", "m_score"):
        diff = (both[s] - both[s + "_exact"]).abs()
        assert diff.max() <= 1 and (diff > 0).mean() <= 0.02
    by_r = both.sort_values("recency_days")
    assert by_r.r_score.is_monotonic_decreasing
    assert both.sort_values("monetary_spend").m_score.is_monotonic_increasing


def test_ties_are_split_where_the_exact_scores_split_them(spark):
    """All customers tie in frequency and half of them in spend; with an accurate sketch nothing is left to chance."""
    table = spark.range(1000).selectExpr("concat('C', (id * 7919) % 1000) AS customer_id", "CAST(id % 50 AS INT) AS recency_days",
                                         "1 AS frequency_orders", "CAST(greatest(id, 500) AS DECIMAL(12, 2)) AS monetary_spend")
    columns = ["customer_id", "f_score", "m_score"]
    got, exact = (sorted(map(tuple, df.select(columns).collect())) for df in (
        approx.approx_rfm_scores(table), rfm.rfm_scores_quantile(table)))
    assert got == exact


def test_heavy_hitters_find_the_guest_account(ws):
    clean = ws.clean.select("customer_id").toPandas()
    n = len(clean)
    counts = clean.customer_id.value_counts()
    got = approx.heavy_hitter_customers(ws.clean).toPandas()
    must = set(counts[counts >= 0.01 * n].index)
    never = set(counts[counts < 0.009 * n].index)
    assert must <= set(got.customer_id) and not (never & set(got.customer_id))
    for r in got.itertuples():
        assert abs(r.orders_estimate - counts[r.customer_id]) <= 0.001 * n


def test_heavy_hitters_stay_within_a_wide_slack(spark):
    # Made-up ids: one hot id among many cold ones, spread over several partitions.
    rows = [("HOT",)] * 300 + [(f"C{i}",) for i in range(2700)]
    df = spark.createDataFrame(rows, "customer_id string").repartition(6)
    got = approx.heavy_hitter_customers(df, min_share=0.1, slack=0.04).toPandas()
    assert list(got.customer_id) == ["HOT"]
    assert abs(got.orders_estimate[0] - 300) <= 3000 * 0.02
    with pytest.raises(ValueError):
        approx.heavy_hitter_customers(df, slack=0.000001)
    nobody = df.withColumn("customer_id", F.when(F.col("customer_id") != "HOT", F.col("customer_id")))
    assert approx.heavy_hitter_customers(nobody, min_share=0.05).collect() == []


def test_active_customer_estimates_within_five_percent(ws):
    clean = ws.clean.select("customer_id", "transaction_date").toPandas()
    clean["m"] = pd.to_datetime(clean.transaction_date).dt.to_period("M").dt.start_time.dt.date
    exact = clean.groupby("m").customer_id.nunique()
    for r in approx.approx_active_customers(ws.clean).collect():
        assert abs(r.active_customers_estimate - exact[r.month_start]) <= 0.05 * exact[r.month_start]
