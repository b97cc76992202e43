"""Small hand-made inputs (all values made up for the tests)."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from shopscope.sources.schemas import PURCHASES, SHOPPERS


def ts(text: str) -> dt.datetime:
    return dt.datetime.strptime(text, "%Y-%m-%d %H:%M:%S")


# Eight customers with their given cluster ids (made up for the tests).
GOLDEN_CUSTOMERS = [
    ("C0001", "2025-11-05 00:00:00", 2),
    ("C0002", "2025-11-20 00:00:00", 3),
    ("C0003", "2025-12-01 00:00:00", 3),
    ("C0004", "2025-12-15 00:00:00", 0),
    ("C0005", "2025-12-31 00:00:00", 1),
    ("C0006", "2026-01-10 00:00:00", 0),
    ("C0007", "2026-01-20 00:00:00", 1),
    ("C0008", "2026-01-25 00:00:00", 1),
]

# Fourteen purchases of those customers (made up for the tests).
GOLDEN_PURCHASES = [
    ("TX100001", "C0001", "2025-11-05 00:00:00", "300.00", "Electronics"),
    ("TX100002", "C0001", "2025-12-10 00:00:00", "200.00", "Apparel"),
    ("TX100003", "C0001", "2026-01-15 00:00:00", "100.00", "Books"),
    ("TX100004", "C0001", "2026-03-31 06:00:00", "100.00", "Home & Kitchen"),
    ("TX100005", "C0002", "2025-11-25 00:00:00", "90.00", "Apparel"),
    ("TX100006", "C0002", "2025-11-28 00:00:00", "60.00", "Books"),
    ("TX100007", "C0003", "2025-12-02 00:00:00", "149.99", "Electronics"),
    ("TX100008", "C0004", "2025-12-20 00:00:00", "80.00", "Apparel"),
    ("TX100009", "C0004", "2026-01-05 00:00:00", "70.00", "Apparel"),
    ("TX100010", "C0004", "2026-03-20 18:00:00", "50.00", "Books"),
    ("TX100011", "C0005", "2025-11-15 00:00:00", "10.00", "Books"),
    ("TX100012", "C0006", "2026-01-10 00:00:00", "40.00", "Sports & Outdoors"),
    ("TX100013", "C0006", "2026-03-01 00:00:00", "60.00", "Books"),
    ("TX100014", "C0007", "2026-01-22 00:00:00", "25.50", "Beauty & Personal Care"),
]


def golden_purchases(spark: SparkSession) -> DataFrame:
    rows = [
        (tid, cid, ts(d), Decimal(v), 1, cat, ts(d), "golden.csv")
        for tid, cid, d, v, cat in GOLDEN_PURCHASES
    ]
    return spark.createDataFrame(rows, PURCHASES)


def golden_shoppers(spark: SparkSession) -> DataFrame:
    rows = [
        (cid, f"Name {cid}", f"{cid.lower()}@example.com", ts(s), "Testland", ts(s))
        for cid, s, _ in GOLDEN_CUSTOMERS
    ]
    return spark.createDataFrame(rows, SHOPPERS)


def golden_clusters(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([(c, k) for c, _, k in GOLDEN_CUSTOMERS], "customer_id string, kmeans_cluster int")
