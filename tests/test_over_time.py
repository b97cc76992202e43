"""Saved segments, past month ends, restated months, win-backs and offers against plain versions."""

from __future__ import annotations

import datetime as dt
import re
from collections import defaultdict
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from shopscope.functions.time import ntz_literal
from shopscope.operators import cleaning, restatements, rfm
from shopscope.operators.offers import bundle_offers
from shopscope.operators.restatements import monthly_spend_restatements
from shopscope.operators.segment_model import SegmentModel, metrics_at_month_ends, month_ends, segment_history, won_back
from shopscope.plans.workspace import workspace
from shopscope.sources.schemas import PURCHASES
from tests.fixtures import ts


@pytest.fixture(scope="module")
def ws(spark, data_root):
    return workspace(spark, f"{data_root}/odd")


def rows(df):
    return sorted(map(repr, map(tuple, df.collect())))


def test_a_saved_model_gives_the_same_segments(spark, ws, scratch):
    ws.model.save(spark, f"{scratch}/model")
    model = SegmentModel.load(spark, f"{scratch}/model")
    assert model == ws.model
    got = model.assign(ws.metrics_all).select("customer_id", "kmeans_cluster", "customer_segment")
    assert rows(got) == rows(ws.segments.select("customer_id", "kmeans_cluster", "customer_segment")) != []


def test_a_model_refuses_negative_recency(spark, ws):
    bad = ws.metrics_all.limit(1).withColumn("recency_days", F.lit(-1))
    with pytest.raises(Exception, match="recency_days below 0"):
        ws.model.assign(bad).collect()


def test_states_at_month_ends_equal_runs_as_of_then(spark, ws):
    ends = month_ends(ws.clean, ws.ref)
    states = metrics_at_month_ends(ws.current, ws.clean, ends).checkpoint()
    for end in (ends[0], ends[len(ends) // 2], ends[-1]):
        midnight = dt.datetime(end.year, end.month, end.day)
        cut = ntz_literal(midnight)
        expected = rfm.rfm_metrics_all(
            ws.current.where(F.col("signup_date").isNull() | (F.col("signup_date") < cut)),
            ws.clean.where(F.col("transaction_date") < cut), midnight)
        assert rows(states.where(F.col("as_of") == F.lit(end)).drop("as_of")) == rows(expected) != []
    history = segment_history(ws.model, ws.current, ws.clean, ws.ref).collect()
    assert {(r.as_of, r.customer_segment) for r in history} == {(e, n) for e in ends for n in ws.model.names}
    assert len(history) == 4 * len(ends)
    customers = {r.as_of: r["count"] for r in states.groupBy("as_of").count().collect()}
    for end in ends:
        assert sum(r.customers for r in history if r.as_of == end) == customers.get(end, 0)


def purchases(spark, versions):
    return spark.createDataFrame([(t, c, d and ts(d), v and Decimal(v), 1, "Sports", ts(loaded), "f.csv")
                                  for t, c, d, v, loaded in versions], PURCHASES)


def test_restatements_worked_out_by_hand(spark):
    january, next_day = "2026-01-10 00:00:00", "2026-01-11 00:00:00"
    got = monthly_spend_restatements(purchases(spark, [
        ("plain", "C1", january, "10.00", next_day), ("plain", "C1", january, "10.00", next_day),  # loaded twice
        ("late", "C1", january, "5.00", "2026-02-02 00:00:00"),  # just after the close
        ("in time", "C1", january, "7.00", "2026-02-01 23:59:59"),
        ("revalued", "C2", january, "20.00", next_day), ("revalued", "C2", january, "25.00", "2026-03-01 00:00:00"),
        ("withdrawn", "C2", january, "40.00", next_day), ("withdrawn", None, january, "40.00", "2026-02-05 00:00:00"),
        ("moved", "C3", january, "80.00", next_day), ("moved", "C3", "2026-02-03 00:00:00", "80.00", "2026-02-20 00:00:00"),
        ("never whole", "C3", None, "1.00", next_day)]))
    assert {tuple(map(str, r)) for r in got.collect()} == {
        ("2026-01-01", "157.00", "47.00", "5", "4", "1", "2", "1"), ("2026-02-01", "80.00", "80.00", "1", "1", "0", "0", "0")}


def test_restatements_use_more_tasks_as_versions_grow(spark, monkeypatch):
    monkeypatch.setattr(restatements, "VERSIONS_PER_TASK", 2)
    many = purchases(spark, [(f"T{i}", "C1", "2026-01-10 00:00:00", "10.00", "2026-01-11 00:00:00") for i in range(50)])
    got = monthly_spend_restatements(many)
    assert re.search(r"hashpartitioning\(transaction_id#\d+, 25\)", got._jdf.queryExecution().executedPlan().toString())
    assert [(r.orders_at_close, r.orders_now) for r in got.collect()] == [(50, 50)]


def test_restatements_equal_a_run_for_each_month(spark, ws):
    got = {r.month_start: r for r in monthly_spend_restatements(ws.purchases).collect()}

    def orders_of(df, month):
        df = cleaning.clean_purchases(df).where(F.trunc("transaction_date", "month") == F.lit(month))
        return {r.transaction_id: r.order_value for r in df.collect()}

    months = sorted(got)
    for month in (months[0], months[len(months) // 2], months[-1]):
        close = dt.datetime(month.year + month.month // 12, month.month % 12 + 1, 2)
        closed, now = (orders_of(df, month) for df in (ws.purchases.where(F.col("loaded_at") < ntz_literal(close)), ws.purchases))
        assert tuple(got[month])[1:] == (
            sum(closed.values()), sum(now.values()), len(closed), len(now), len(now.keys() - closed.keys()),
            len(closed.keys() - now.keys()), sum(now[k] != closed[k] for k in now.keys() & closed.keys()))


def test_win_backs_count_orders_within_the_window(spark):
    listed = spark.createDataFrame([(f"C{i}", Decimal(100 * i)) for i in (1, 2, 3)],
                                   "customer_id string, historical_lifetime_spend decimal(12,2)")
    orders = purchases(spark, [
        ("a", "C1", "2026-03-01 12:00:00", "10.00", "2026-04-01 00:00:00"), ("b", "C1", "2026-04-30 11:59:59", "5.50", "2026-05-01 00:00:00"),
        ("c", "C2", "2026-03-01 11:59:59", "1.00", "2026-04-01 00:00:00"), ("d", "C2", "2026-04-30 12:00:00", "1.00", "2026-05-01 00:00:00"),
        ("e", "C9", "2026-03-05 00:00:00", "1.00", "2026-04-01 00:00:00")])
    got = {tuple(r) for r in won_back(listed, orders, ts("2026-03-01 12:00:00")).collect()}
    assert got == {("C1", Decimal("100.00"), True, ts("2026-03-01 12:00:00"), 2, Decimal("15.50")),
                   ("C2", Decimal("200.00"), False, None, 0, Decimal("0.00")), ("C3", Decimal("300.00"), False, None, 0, Decimal("0.00"))}


def plain_offers(baskets):
    """The best pair of each customer by going through all pairs of categories."""
    names = {c for bought in baskets.values() for c in bought}
    both = {(a, b): sum(a in x and b in x for x in baskets.values()) for a in names for b in names}
    out = {}
    for customer, bought in baskets.items():
        pairs = [(-both[a, b] / both[a, a], -both[a, b], a, b) for a in bought for b in names - bought if both[a, b]]
        if pairs:
            score, n, a, b = min(pairs)
            out[customer] = (a, b, -n, -score)
    return out


def test_offers_equal_a_search_over_all_pairs(spark, ws):
    baskets = {  # made up so that affinities tie
        "L1": {"Sports", "Fashion"}, "L2": {"Sports", "Grocery"}, "L3": {"Sports"}, "L4": {"Fashion", "Grocery"},
        "L5": {"Electronics"}, "L6": {"Fashion", "Grocery", "Sports"}}
    segments = spark.createDataFrame([(c, f"Name {c}", None, "Loyalists") for c in [*baskets, "L7"]] + [("X1", "X", None, "Champions")],
                                     "customer_id string, name string, email string, customer_segment string")
    orders = spark.createDataFrame([(c, k) for c, x in [*baskets.items(), ("X1", {"Sports", "Electronics"})] for k in x] * 2 + [("L5", "UNKNOWN")],
                                   "customer_id string, category string")
    got = {r.customer_id: tuple(r)[3:] for r in bundle_offers(segments, orders).collect()}
    assert got == plain_offers(baskets) and set(got) == {"L1", "L2", "L3", "L4"}

    loyal = {r.customer_id for r in ws.segments.where("customer_segment = 'Loyalists'").collect()}
    baskets = defaultdict(set)
    for r in ws.clean.collect():
        if r.customer_id in loyal and r.category != "UNKNOWN" and len(r.category) < 20:
            baskets[r.customer_id].add(r.category)
    result = bundle_offers(ws.segments, ws.clean)
    assert result.columns == ["customer_id", "name", "email", "bought_category", "offered_category", "buyers_of_both", "affinity"]
    assert {r.customer_id: tuple(r)[3:] for r in result.collect()} == plain_offers(baskets)
