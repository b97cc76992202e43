"""Adjustments that do not count are set aside with the reason."""

from __future__ import annotations

from decimal import Decimal

from shopscope.operators.net_revenue import judge_adjustments, net_revenue_monthly
from shopscope.sources.schemas import CLEAN_PURCHASES, ORDER_ADJUSTMENTS
from tests.fixtures import ts


def test_adjustments_are_judged_by_their_latest_row(spark):
    orders = spark.createDataFrame(
        [(t, "C1", ts("2026-01-31 23:00:00"), Decimal(v), 1, "Sports", ts("2026-02-01 00:00:00")) for t, v in (("T1", "10.00"), ("T2", "5.00"))],
        CLEAN_PURCHASES)
    adjustments = spark.createDataFrame([(a, t, k, v and Decimal(v), None, ts(f"2026-02-0{day} 00:00:00")) for a, t, k, v, day in [
        ("A1", "T1", " Discount", "1.00", 1), ("A1", "T1", " Discount", "1.00", 1), ("A2", "T1", "refund", "12.00", 2), ("A3", "T1", "REFUND", "0.50", 2),
        ("A4", "T2", "refund", "2.00", 1), ("A4", "T2", "refund", None, 2), ("A5", "T2", "gift", None, 1), ("A6", "t2", "refund", "1.00", 1),
        ("A7", None, "refund", "1.00", 1), ("A8", "T2", None, "1.00", 1)]], ORDER_ADJUSTMENTS)
    judged = judge_adjustments(adjustments, orders)
    assert {r.adjustment_id: r.reason for r in judged.collect()} == {
        "A1": None, "A2": None, "A3": None, "A4": "no_amount", "A5": "unknown_kind", "A6": "unknown_order", "A7": "unknown_order",
        "A8": "unknown_kind"}
    assert [tuple(map(str, r)) for r in net_revenue_monthly(orders, judged).collect()] == [
        ("2026-01-01", "Sports", "2", "15.00", "1.00", "12.50", "1", "1.50")]
