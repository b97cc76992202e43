"""Revenue after discounts and refunds."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopscope.functions.text import trim_space
from shopscope.functions.time import month_start
from shopscope.operators.cleaning import latest_version

#: The kinds of adjustment that lower revenue.
KINDS = ("discount", "refund")


def judge_adjustments(adjustments: DataFrame, clean: DataFrame) -> DataFrame:
    """The latest row of each adjustment with the month and category of its order, and why it does not count.

    ``reason`` is ``unknown_kind``, ``no_amount`` or ``unknown_order``, the first
    that applies, or null if the adjustment counts.  An earlier row never
    stands in for a latest one that does not count.
    """
    latest = latest_version(adjustments, "adjustment_id", "loaded_at").withColumn("kind", F.lower(trim_space(F.col("kind"))))
    orders = clean.select("transaction_id", month_start(F.col("transaction_date")).alias("month_start"), "category")
    reason = F.when(F.col("kind").isNull() | ~F.col("kind").isin(*KINDS), "unknown_kind").when(
        F.col("amount").isNull(), "no_amount").when(F.col("month_start").isNull(), "unknown_order")
    return latest.join(orders, "transaction_id", "left").select(
        "adjustment_id", "transaction_id", "kind", "amount", "month_start", "category", reason.alias("reason"))


def net_revenue_monthly(clean: DataFrame, judged: DataFrame) -> DataFrame:
    """Gross spend, discounts, refunds and what is left, per month of the order and category.

    ``judged`` comes from ``judge_adjustments``.  An adjustment belongs to the
    month of its order, whenever it was booked.  Orders and adjustments are added
    up apart, so an order with several adjustments counts once.
    """
    keys = ["month_start", "category"]

    def amount(kind: str) -> Column:
        return F.sum(F.when(F.col("kind") == kind, F.col("amount")))

    per_order = judged.where("reason is null").groupBy("transaction_id", *keys).agg(
        amount("discount").alias("discounts"), amount("refund").alias("refunds"),
        F.max(F.col("kind") == "refund").alias("refunded"))
    taken_off = per_order.groupBy(*keys).agg(
        F.sum("discounts").alias("discounts"), F.sum("refunds").alias("refunds"), F.count_if("refunded").alias("refunded_orders"))
    gross = clean.groupBy(month_start(F.col("transaction_date")).alias("month_start"), "category").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("order_value").cast("decimal(22,2)").alias("gross_spend"))

    def or_zero(column: str) -> Column:
        return F.coalesce(F.col(column), F.lit(0)).cast("decimal(22,2)")

    return gross.join(taken_off, keys, "left").select(
        *keys, "orders", "gross_spend", or_zero("discounts").alias("discounts"), or_zero("refunds").alias("refunds"),
        F.coalesce("refunded_orders", F.lit(0)).cast("long").alias("refunded_orders"),
        (F.col("gross_spend") - or_zero("discounts") - or_zero("refunds")).cast("decimal(22,2)").alias("net_spend"))
