"""Hand-checked expected values on eight customers and fourteen purchases."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from shopscope.operators import cleaning, reports, rfm, segmentation
from tests.fixtures import golden_clusters, golden_purchases, golden_shoppers

EXPECTED = {
    # customer: (recency, frequency, monetary, quantile cell, ntile cell or None)
    "C0001": (1, 4, "700.00", "555", "555"),
    "C0002": (124, 2, "150.00", "134", "123"),
    "C0003": (120, 1, "149.99", "213", "212"),
    "C0004": (11, 3, "200.00", "555", "444"),
    "C0005": (137, 1, "10.00", "121", "111"),
    "C0006": (31, 2, "100.00", "443", "332"),
    "C0007": (69, 1, "25.50", "332", "221"),
    "C0008": (66, 0, "0.00", "311", None),
}


@pytest.fixture(scope="module")
def golden(spark):
    clean = cleaning.clean_purchases(golden_purchases(spark))
    current = cleaning.current_shoppers(golden_shoppers(spark))
    ref = rfm.reference_time(clean)
    metrics_all = rfm.rfm_metrics_all(current, clean, ref)
    scores = rfm.rfm_scores_quantile(metrics_all)
    scaler = segmentation.fit_scaler(metrics_all)
    clusters = golden_clusters(spark)
    profiles = segmentation.cluster_profiles(clusters, metrics_all, scaler)
    labels = segmentation.segment_labels(profiles)
    segments = segmentation.customer_segments(current, scores, clusters, labels)
    return dict(clean=clean, current=current, ref=ref, metrics_all=metrics_all, scores=scores, scaler=scaler,
                profiles=profiles, labels=labels, segments=segments)


def test_reference_time_keeps_time_of_day(golden):
    assert golden["ref"] == dt.datetime(2026, 4, 1, 6, 0, 0)


def test_metrics_and_quantile_scores(golden):
    rows = {r.customer_id: r for r in golden["scores"].collect()}
    assert set(rows) == set(EXPECTED)
    for cid, (rec, freq, mon, qcell, _) in EXPECTED.items():
        r = rows[cid]
        assert (r.recency_days, r.frequency_orders, r.monetary_spend) == (rec, freq, Decimal(mon)), cid
        assert r.rfm_cell == qcell, cid
        assert r.rfm_score == sum(int(c) for c in qcell)


def test_ntile_scores_cover_buyers_only(golden):
    ntile = rfm.rfm_scores_ntile(rfm.rfm_metrics(golden["clean"], golden["ref"]))
    rows = {r.customer_id: r.rfm_cell for r in ntile.collect()}
    assert rows == {cid: e[4] for cid, e in EXPECTED.items() if e[4] is not None}


def test_scaler(golden):
    s = golden["scaler"]
    assert s.mean["recency"] == pytest.approx(3.706042, abs=1e-6)
    assert s.mean["frequency"] == pytest.approx(0.909050, abs=1e-6)
    assert s.mean["monetary"] == pytest.approx(4.022558, abs=1e-6)
    assert s.sd["recency"] == pytest.approx(1.374216, abs=1e-6)
    assert s.sd["frequency"] == pytest.approx(0.468560, abs=1e-6)
    assert s.sd["monetary"] == pytest.approx(1.928310, abs=1e-6)


def test_labels_follow_cluster_scores(golden):
    rows = {r.kmeans_cluster: (round(r.cluster_score, 4), r.customer_segment) for r in golden["labels"].collect()}
    assert rows == {
        2: (4.9992, "Champions"),
        3: (-0.2736, "At Risk Customers"),
        0: (1.6969, "Loyalists"),
        1: (-2.2034, "Lost Customers"),
    }


def test_segment_profiles(golden):
    rows = [tuple(r) for r in reports.segment_profiles(golden["segments"]).collect()]
    D = Decimal
    assert rows[0] == ("Champions", 1, D("12.50"), D("1.0"), D("4.0"), D("700.00"), D("700.00"), D("52.42"))
    assert rows[-1] == ("Lost Customers", 3, D("37.50"), D("90.7"), D("0.7"), D("11.83"), D("35.50"), D("2.66"))
    middle = {r[0]: r[1:] for r in rows[1:3]}
    assert middle["At Risk Customers"] == (2, D("25.00"), D("122.0"), D("1.5"), D("150.00"), D("299.99"), D("22.46"))
    assert middle["Loyalists"] == (2, D("25.00"), D("21.0"), D("2.5"), D("150.00"), D("300.00"), D("22.46"))


def test_cohort_retention(golden):
    rows = {(r.cohort, r.month_index): (r.total_signup_size, r.active_customers, r.retention_rate_pct)
            for r in reports.cohort_retention(golden["current"], golden["clean"]).collect()}
    D = Decimal
    assert rows == {
        ("2025-11", 0): (2, 2, D("100.00")), ("2025-11", 1): (2, 1, D("50.00")),
        ("2025-11", 2): (2, 1, D("50.00")), ("2025-11", 4): (2, 1, D("50.00")),
        ("2025-12", 0): (3, 2, D("66.67")), ("2025-12", 1): (3, 1, D("33.33")), ("2025-12", 3): (3, 1, D("33.33")),
        ("2026-01", 0): (3, 2, D("66.67")), ("2026-01", 2): (3, 1, D("33.33")),
    }


def test_category_affinity_keeps_ties(golden):
    rows = [(r.customer_segment, r.rev_rank, r.category, str(r.total_spend), r.purchase_count)
            for r in reports.category_affinity(golden["clean"], golden["segments"]).collect()]
    champions = [r[1:] for r in rows if r[0] == "Champions"]
    assert champions == [(1, "Electronics", "300.00", 1), (2, "Apparel", "200.00", 1),
                         (3, "Books", "100.00", 1), (3, "Home & Kitchen", "100.00", 1)]
    assert len(rows) == 12


def test_outreach_threshold_is_inclusive(golden):
    assert [r.customer_id for r in reports.outreach_list(golden["segments"]).collect()] == ["C0002"]


def test_results_do_not_depend_on_session_time_zone(spark):
    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        clean = cleaning.clean_purchases(golden_purchases(spark))
        current = cleaning.current_shoppers(golden_shoppers(spark))
        ref = rfm.reference_time(clean)
        got = {r.customer_id: r.recency_days for r in rfm.rfm_metrics_all(current, clean, ref).collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert got == {cid: e[0] for cid, e in EXPECTED.items()}
