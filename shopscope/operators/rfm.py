"""Recency, frequency and monetary metrics and their 1-5 scores.

The as-of time R is one day after the latest order, never the wall clock, so
reruns on the same data agree.  Per-customer metrics need one shuffle of the
orders on customer_id; the aggregation combines map-side, so a shared guest
account holding a large share of all orders costs one row per task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopscope.functions.scoring import ntile_ends, quantile_ends, rfm_cell
from shopscope.functions.time import ntz_literal, whole_days
from shopscope.operators.activity import count_orders
from shopscope.operators.ranking import rows_at

METRIC_COLUMNS = ["customer_id", "recency_days", "frequency_orders", "monetary_spend"]
SCORE_COLUMNS = METRIC_COLUMNS + ["r_score", "f_score", "m_score", "rfm_cell", "rfm_score"]


class NoOrdersError(ValueError):
    """The order table is empty, so no as-of time exists."""


class TooFewCustomersError(ValueError):
    """Quintile scoring needs at least two customers."""


def reference_time(clean: DataFrame) -> dt.datetime:
    """R: the latest transaction_date plus exactly 24 hours (time of day kept)."""
    row = clean.agg(F.max("transaction_date").alias("latest")).collect()[0]
    if row["latest"] is None:
        raise NoOrdersError("no orders: the reference time is undefined")
    return row["latest"] + dt.timedelta(days=1)


def reference_date(clean: DataFrame) -> DataFrame:
    """One row, ``reference_ts``: the latest order time plus 24 hours."""
    spark = clean.sparkSession
    ref = reference_time(clean)
    schema = T.StructType([T.StructField("reference_ts", T.TimestampNTZType())])
    return spark.createDataFrame([(ref,)], schema)


def _ref_lit(ref: dt.datetime):
    return ntz_literal(ref)


def rfm_metrics(clean: DataFrame, ref: dt.datetime) -> DataFrame:
    """Recency, frequency and spend per buyer, unknown customers included.

    recency_days: whole 24-hour periods from the latest order to R;
    frequency_orders: number of orders; monetary_spend: exact decimal sum.
    """
    per_customer = clean.groupBy("customer_id").agg(
        F.max("transaction_date").alias("_last"),
        count_orders(clean).alias("_orders"),
        F.sum("order_value").alias("_spend"),
    )
    return per_customer.select(
        "customer_id",
        whole_days(F.col("_last"), _ref_lit(ref)).alias("recency_days"),
        F.col("_orders").cast("int").alias("frequency_orders"),
        F.col("_spend").cast("decimal(12,2)").alias("monetary_spend"),
    )


def rfm_metrics_all(current: DataFrame, clean: DataFrame, ref: dt.datetime) -> DataFrame:
    """Metrics for every known customer, non-buyers included.

    A non-buyer gets whole days from signup to R, 0 orders and 0.00 spend; a
    non-buyer with no signup date is left out.  Orders of customers missing
    from the customer table add no row (they still moved R).
    """
    buyers = rfm_metrics(clean, ref)
    joined = current.select("customer_id", "signup_date").join(buyers, "customer_id", "left")
    out = joined.select(
        "customer_id",
        F.coalesce(F.col("recency_days"), whole_days(F.col("signup_date"), _ref_lit(ref))).alias("recency_days"),
        F.coalesce(F.col("frequency_orders"), F.lit(0)).cast("int").alias("frequency_orders"),
        F.coalesce(F.col("monetary_spend"), F.lit(0).cast("decimal(12,2)")).cast("decimal(12,2)").alias("monetary_spend"),
    )
    return out.where(F.col("recency_days").isNotNull())


def _finish_scores(df: DataFrame) -> DataFrame:
    return df.select(
        *METRIC_COLUMNS,
        "r_score",
        "f_score",
        "m_score",
        rfm_cell(F.col("r_score"), F.col("f_score"), F.col("m_score")).alias("rfm_cell"),
        (F.col("r_score") + F.col("f_score") + F.col("m_score")).cast("int").alias("rfm_score"),
    )


def _level(metrics: DataFrame, value: Column, ends: list[int], ties_share: bool = False) -> Column:
    """Level 1-5 of each customer in the order of ``value``, then customer_id.

    ``ends`` are the last positions of levels 1 to 4.  A customer's level follows
    from comparing it with the customers at these positions, so no customer has
    to be numbered.  With ``ties_share``, equal values take the lowest level of any.
    """
    keyed = metrics.select(value.alias("value"), "customer_id")
    types = dict(keyed.dtypes)
    level = F.lit(1)
    for last in rows_at(keyed, ["value", "customer_id"], ends):
        if last is not None:
            bound = [F.lit(last[c]).cast(types[c]).alias(c) for c in types]
            behind = value > bound[0] if ties_share else F.struct(value.alias("value"), "customer_id") > F.struct(*bound)
            level = level + behind.cast("int")
    return level


def rfm_scores_quantile(metrics: DataFrame) -> DataFrame:
    """Quintile scores 1-5 of every customer, as ``qcut`` into five bins does.

    r_score = 6 - bin(rank of recency), equal recencies sharing the lowest
    rank; f_score and m_score = bin(position), equal values ordered by
    customer_id.  bin(p) = max(1, ceil(5 (p - 1) / (n - 1))).
    """
    n = metrics.count()
    if n < 2:
        raise TooFewCustomersError(f"quintile scoring needs at least 2 customers, got {n}")
    ends = quantile_ends(n)
    return _finish_scores(metrics.select(
        *METRIC_COLUMNS,
        (F.lit(6) - _level(metrics, F.col("recency_days"), ends, ties_share=True)).alias("r_score"),
        _level(metrics, F.col("frequency_orders"), ends).alias("f_score"),
        _level(metrics, F.col("monetary_spend"), ends).alias("m_score"),
    ))


def rfm_scores_ntile(metrics: DataFrame) -> DataFrame:
    """Scores 1-5 by five equal-count tiles, as SQL ``NTILE(5)`` gives.

    Recency is sorted descending, frequency and spend ascending; equal values
    are ordered by customer_id.
    """
    ends = ntile_ends(metrics.count())
    return _finish_scores(metrics.select(
        *METRIC_COLUMNS,
        _level(metrics, -F.col("recency_days"), ends).alias("r_score"),
        _level(metrics, F.col("frequency_orders"), ends).alias("f_score"),
        _level(metrics, F.col("monetary_spend"), ends).alias("m_score"),
    ))


def top_customers(scores: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` best rows by rfm_score, then spend (both descending), then id.

    A top-k: each task keeps its own best ``n`` rows before they are merged.
    """
    return (
        scores.orderBy(F.col("rfm_score").desc(), F.col("monetary_spend").desc(), F.col("customer_id").asc())
        .limit(n)
        .select(
            "customer_id",
            F.col("recency_days").alias("recency"),
            F.col("frequency_orders").alias("frequency"),
            F.col("monetary_spend").alias("monetary"),
            "r_score",
            "f_score",
            "m_score",
            "rfm_cell",
            "rfm_score",
        )
    )


def rfm_cell_counts(scores: DataFrame) -> DataFrame:
    """Customers and spend per RFM cell, with their shares of the whole.

    At most 125 cells exist, so the totals are taken over the aggregated rows.
    """
    cells = scores.groupBy("rfm_cell", "rfm_score").agg(
        F.count(F.lit(1)).alias("customers"),
        F.sum("monetary_spend").cast("decimal(22,2)").alias("total_spend"),
    )
    whole = Window.partitionBy()
    all_customers = F.sum("customers").over(whole)
    all_spend = F.sum("total_spend").over(whole)
    return cells.select(
        "rfm_cell",
        "rfm_score",
        "customers",
        (F.col("customers") / all_customers).cast("double").alias("customer_share"),
        "total_spend",
        F.coalesce(F.try_divide(F.col("total_spend"), all_spend).cast("double"), F.lit(0.0)).alias("spend_share"),
    )


def rfm_score_distribution(scores: DataFrame) -> DataFrame:
    """Customers, spend and mean recency per total score 3-15, empty scores included."""
    spark: SparkSession = scores.sparkSession
    spine = spark.range(3, 16).select(F.col("id").cast("int").alias("rfm_score"))
    per_score = scores.groupBy("rfm_score").agg(
        F.count(F.lit(1)).alias("customers"),
        F.sum("monetary_spend").alias("total_spend"),
        F.avg(F.col("recency_days").cast("double")).alias("avg_recency_days"),
    )
    return spine.join(F.broadcast(per_score), "rfm_score", "left").select(
        "rfm_score",
        F.coalesce(F.col("customers"), F.lit(0)).cast("long").alias("customers"),
        F.coalesce(F.col("total_spend"), F.lit(0)).cast("decimal(22,2)").alias("total_spend"),
        F.col("avg_recency_days").cast("double").alias("avg_recency_days"),
    )


def non_buyers(current: DataFrame, clean: DataFrame, ref: dt.datetime) -> DataFrame:
    """Registered customers with no valid order, with days since signup.

    Buyer ids are made distinct first (combined map-side), so a hot buyer
    such as the guest account never skews the anti-join.
    """
    buyers = clean.select("customer_id").distinct()
    return current.join(buyers, "customer_id", "left_anti").select(
        "customer_id",
        "name",
        "email",
        "signup_date",
        "country",
        whole_days(F.col("signup_date"), _ref_lit(ref)).alias("days_since_signup"),
    )
