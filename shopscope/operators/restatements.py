"""How months have changed since they were closed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopscope.functions.time import month_start
from shopscope.operators.ranking import default_partitions

#: Order versions that one task sorts, on average.
VERSIONS_PER_TASK = 500_000


def monthly_spend_restatements(purchases: DataFrame) -> DataFrame:
    """Spend and orders of every month at its close, 24 hours after its end, and now.

    An order counts as its latest version loaded by the time in question says: in
    the month of that version's date, or not at all if the version is incomplete.
    ``orders_added`` and ``orders_removed`` are in the month only now or only at
    close, ``orders_revalued`` at both times with another value.

    A version stands from its load until the next one of the same order.  It
    therefore decides by itself whether it was the one at the close of its own
    month, and one pass over the rows gives both states of all months.  The rows
    are dealt to more tasks as they grow, so a task's memory does not grow.
    """
    tasks = max(default_partitions(purchases), -(-purchases.count() // VERSIONS_PER_TASK))
    complete = F.col("customer_id").isNotNull() & F.col("transaction_date").isNotNull() & F.col("order_value").isNotNull()
    dealt = purchases.select(
        "transaction_id", "loaded_at", month_start(F.col("transaction_date")).alias("month_start"), complete.alias("complete"),
        "order_value").repartition(tasks, "transaction_id")
    close = F.add_months("month_start", 1).cast("timestamp_ntz") + F.expr("INTERVAL 24 HOURS")
    following = F.lead("loaded_at").over(Window.partitionBy("transaction_id").orderBy("loaded_at"))
    versions = dealt.withColumns({"close": close, "following": following}).where("complete")
    states = versions.select(
        "transaction_id", "month_start",
        F.when((F.col("loaded_at") < F.col("close")) & (F.col("following").isNull() | (F.col("following") >= F.col("close"))),
               F.col("order_value")).alias("closed"),
        F.when(F.col("following").isNull(), F.col("order_value")).alias("now")).where("closed is not null or now is not null")
    orders = states.groupBy("transaction_id", "month_start").agg(F.max("closed").alias("closed"), F.max("now").alias("now"))

    def spend(column: str) -> Column:
        return F.coalesce(F.sum(column), F.lit(0)).cast("decimal(22,2)")

    return orders.groupBy("month_start").agg(
        spend("closed").alias("spend_at_close"), spend("now").alias("spend_now"),
        F.count("closed").alias("orders_at_close"), F.count("now").alias("orders_now"),
        F.count_if(F.col("closed").isNull()).alias("orders_added"), F.count_if(F.col("now").isNull()).alias("orders_removed"),
        F.count_if(F.col("closed") != F.col("now")).alias("orders_revalued"))
