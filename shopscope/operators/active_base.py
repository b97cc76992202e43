"""How the base of active buyers changes from month to month."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopscope.functions.time import month_start
from shopscope.operators.segment_model import month_ends

#: A customer is active for this many days of 24 hours after an order.  At least 31, so that every order counts at the next month end.
ACTIVE_DAYS = 90


def active_base_monthly(clean: DataFrame, ref: dt.datetime) -> DataFrame:
    """Active customers at every month end up to ``ref``, and how many came and went since the one before.

    ``first_time`` customers had not ordered before the month, ``reactivated`` ones
    had but were no longer active, ``lapsed`` ones were active a month earlier.

    Orders are reduced to the last one of each customer and month.  It keeps the
    customer active at a few month ends only, so the rows do not grow with the
    length of the history times the number of customers.
    """
    ends = month_ends(clean, ref)
    spark = clean.sparkSession
    by_time = Window.partitionBy("customer_id").orderBy("as_of")
    monthly = clean.groupBy("customer_id", F.add_months(month_start(F.col("transaction_date")), 1).alias("as_of")).agg(
        F.max("transaction_date").alias("last"))
    reach = F.sequence("as_of", F.add_months("as_of", ACTIVE_DAYS // 28), F.expr("INTERVAL 1 MONTH"))
    active = monthly.withColumn("next", F.lead("as_of").over(by_time)).withColumn("as_of", F.explode(reach)).where(
        (F.col("last") >= F.col("as_of").cast("timestamp_ntz") - F.expr(f"INTERVAL {24 * ACTIVE_DAYS} HOURS"))
        & (F.col("next").isNull() | (F.col("as_of") < F.col("next")))).select("customer_id", "as_of")

    before, after = F.lag("as_of").over(by_time), F.lead("as_of").over(by_time)
    following = F.add_months("as_of", 1)
    changes = active.select(
        "as_of", following.alias("following"), before.isNull().alias("new"),
        F.coalesce(before < F.add_months("as_of", -1), F.lit(False)).alias("back"),
        (after.isNull() | (after > following)).alias("gone"))
    counted = changes.select(F.inline(F.array(
        F.struct("as_of", F.lit(1).alias("active_customers"), F.col("new").cast("int").alias("first_time"),
                 F.col("back").cast("int").alias("reactivated"), F.lit(0).alias("lapsed")),
        F.struct(F.col("following").alias("as_of"), F.lit(0).alias("active_customers"), F.lit(0).alias("first_time"),
                 F.lit(0).alias("reactivated"), F.col("gone").cast("int").alias("lapsed")))))
    every_end = spark.createDataFrame(
        [(end, 0, 0, 0, 0) for end in ends], "as_of date, active_customers int, first_time int, reactivated int, lapsed int")
    return every_end.unionByName(counted.where(F.col("as_of") <= F.lit(ref.date()))).groupBy("as_of").agg(
        *[F.sum(c).alias(c) for c in every_end.columns[1:]])
