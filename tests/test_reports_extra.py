"""Laws of the cumulative cohort curve and of segment migration."""

from __future__ import annotations

from shopscope.operators import reports
from shopscope.plans import queries as Q


def test_cumulative_cohort_curves_never_fall(spark, data_root):
    rows = Q.cohort_retention_cumulative(spark, f"{data_root}/sf0.001").collect()
    by_cohort = {}
    for r in rows:
        by_cohort.setdefault(r.cohort, []).append((r.month_index, r.customers_bought, r.total_signup_size))
    for points in by_cohort.values():
        points.sort()
        assert [p[0] for p in points] == list(range(len(points)))
        bought = [p[1] for p in points]
        assert bought == sorted(bought) and bought[-1] <= points[0][2]


def test_segment_migration_accounts_for_every_customer(spark, data_root):
    folder = f"{data_root}/sf0.001"
    rows = Q.segment_migration(spark, folder).collect()
    assert sum(r.customers for r in rows) == Q.customer_segments(spark, folder).count()
    assert {r.current_segment for r in rows} <= {"Lost Customers", "At Risk Customers", "Loyalists", "Champions"}


def test_migration_marks_new_customers(spark):
    before = spark.createDataFrame([("C1", "Loyalists")], "customer_id string, customer_segment string")
    now = spark.createDataFrame([("C1", "Champions"), ("C2", "Lost Customers")], "customer_id string, customer_segment string")
    got = {(r.previous_segment, r.current_segment): r.customers for r in reports.segment_migration(before, now).collect()}
    assert got == {("Loyalists", "Champions"): 1, ("New Customers", "Lost Customers"): 1}
