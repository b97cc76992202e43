"""Orders reduced to totals by customer give the same reports and measures, without moving again."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from shopscope.operators import reports
from shopscope.plans import queries as Q
from shopscope.plans.workspace import workspace

ORDERS = "transaction_id string, customer_id string, transaction_date timestamp_ntz, order_value decimal(10,2), category string"


@pytest.fixture(scope="module")
def orders(spark):
    rows = [(f"T{i}", f"C{i % 7 if i % 3 else 0}", dt.datetime(2026, 1 + i % 4, 1 + i % 28, i % 24), Decimal(i) / 4, "AB"[i % 2])
            for i in range(200)]
    return spark.createDataFrame(rows, ORDERS)


def test_migration_between_segments_writes_no_customers(spark, data_root):
    folder = f"{data_root}/./sf0.001"  # a folder name, and so a workspace, that no other test uses
    Q.segment_migration(spark, folder).collect()
    ws = workspace(spark, folder)
    assert "segments" not in vars(ws) and "segments" not in vars(ws.quarter_ago)
