"""Orders reduced to the totals of each customer, month and category.

Reports and measures ask who bought what in which month, never for a single
order.  Jobs that compute many of them reduce the orders once and deal the
totals by customer, so that each table is found without moving them again.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopscope.functions.time import month_start
from shopscope.operators.ranking import default_partitions

#: Orders whose customers' totals one task holds, on average.
ORDERS_PER_TASK = 250_000


def customer_activity(clean: DataFrame, hot: list) -> DataFrame:
    """One row per customer, month and category, held in memory or on disk until it is released.

    It stands in for the order table wherever orders are added up by these: each row
    has the time of its latest order, the sum of ``order_value`` and ``order_count``.
    The orders are dealt by customer once.  Those of the ``hot`` customers, such as a
    shared account with a third of all orders, are added up first, so that they
    do not fill one task.
    """
    tasks = max(default_partitions(clean), -(-clean.count() // ORDERS_PER_TASK))
    is_hot = F.coalesce(F.col("customer_id").isin(hot), F.lit(False))
    rows = clean.where(~is_hot).select(
        "customer_id", "category", "transaction_date", "order_value", F.lit(1).cast("long").alias("order_count"))
    if hot:
        rows = rows.unionByName(_totals(clean.where(is_hot)))
    return _totals(rows.repartition(tasks, "customer_id")).persist(StorageLevel.MEMORY_AND_DISK)


def _totals(orders: DataFrame) -> DataFrame:
    return orders.groupBy("customer_id", month_start(F.col("transaction_date")).alias("_month"), "category").agg(
        F.max("transaction_date").alias("transaction_date"),
        F.sum("order_value").alias("order_value"),
        count_orders(orders).alias("order_count"),
    ).drop("_month")


def count_orders(orders: DataFrame) -> Column:
    """The number of orders in a group of rows of the order table or of ``customer_activity``."""
    return F.coalesce(F.sum("order_count"), F.lit(0)) if "order_count" in orders.columns else F.count(F.lit(1))
