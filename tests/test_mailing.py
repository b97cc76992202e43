"""Whom campaigns may write to."""

from __future__ import annotations

import datetime as dt

import pytest

from shopscope.operators.mailing import campaign_mailing_list


@pytest.fixture(scope="module")
def mailing(spark):
    # Made-up customers: C1 to C3 share an address, C4 and C5 another; C5 is in no segment and refuses, C6 refused once.
    emails = {"C1": "a@x.test", "C2": " A@x.test ", "C3": "a@X.test", "C4": "b@x.test", "C5": "B@x.test", "C6": "c@x.test", "C7": " ", "C8": None}
    spend = {"C1": 5, "C2": 9, "C3": 9, "C4": 7, "C6": 1, "C7": 2, "C8": 3}
    current = spark.createDataFrame(list(emails.items()), "customer_id string, email string")
    segments = spark.createDataFrame(
        [(c, f"name {c}", emails[c], None, "Champions", s) for c, s in spend.items()],
        "customer_id string, name string, email string, country string, customer_segment string, monetary_spend int")
    choices = spark.createDataFrame(
        [("C5", dt.datetime(2026, 1, 2), True), ("C5", dt.datetime(2026, 1, 1), False),
         ("C6", dt.datetime(2026, 1, 1), True), ("C6", dt.datetime(2026, 1, 2), False)],
        "customer_id string, chosen_at timestamp_ntz, opted_out boolean")
    return campaign_mailing_list(current, segments, choices)


def test_one_customer_for_each_address_that_nobody_refuses(mailing):
    assert sorted((r.email, r.customer_id, r.name) for r in mailing.collect()) == [
        ("a@x.test", "C2", "name C2"), ("c@x.test", "C6", "name C6")]


def test_addresses_are_settled_before_customers_are_joined(mailing):
    plan = mailing._jdf.queryExecution().executedPlan().toString()
    assert "Aggregate" in plan[plan.index("Join"):]
