"""The analysis reports: segment profiles, cohorts, category affinity, outreach.

Order-level inputs are first reduced to one row per (customer, key) before any
join with the customer dimension.  That pre-aggregation combines map-side, so
a shared account holding a third of all orders adds one row per task and key
to the shuffle instead of a third of the table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopscope.functions.numeric import cents, money_ratio, round_ratio
from shopscope.functions.time import month_index, month_label, month_start, whole_days
from shopscope.operators.activity import count_orders
from shopscope.operators.skew import split_join


def segment_profiles(segments: DataFrame) -> DataFrame:
    """Headcount, averages, revenue and shares per segment, by average spend descending.

    Every value is computed exactly and rounded half away from zero.
    """
    per = segments.groupBy("customer_segment").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.col("recency_days").cast("long")).alias("sum_recency"),
        F.sum(F.col("frequency_orders").cast("long")).alias("sum_frequency"),
        F.sum(cents(F.col("monetary_spend"))).alias("sum_cents"),
        F.sum("monetary_spend").alias("revenue"),
    )
    # At most one row per segment: the totals window sees a handful of rows.
    whole = Window.partitionBy()
    out = per.select(
        "customer_segment",
        F.col("n").cast("long").alias("total_customers"),
        round_ratio(F.col("n") * 100, F.sum("n").over(whole), 2, "decimal(5,2)").alias("customer_percentage"),
        round_ratio(F.col("sum_recency"), F.col("n"), 1, "decimal(10,1)").alias("avg_recency_days"),
        round_ratio(F.col("sum_frequency"), F.col("n"), 1, "decimal(10,1)").alias("avg_frequency_orders"),
        round_ratio(F.col("sum_cents"), F.col("n") * 100, 2, "decimal(14,2)").alias("avg_spend_per_customer"),
        F.col("revenue").cast("decimal(22,2)").alias("total_segment_revenue"),
        F.coalesce(
            round_ratio(F.col("sum_cents") * 100, F.sum("sum_cents").over(whole), 2, "decimal(5,2)"),
            F.lit(0).cast("decimal(5,2)"),
        ).alias("revenue_contribution_pct"),
    )
    return out.orderBy(F.col("avg_spend_per_customer").desc(), F.col("customer_segment").asc())


def customer_months(clean: DataFrame) -> DataFrame:
    """One row per (customer_id, month) with that month's orders and spend."""
    return clean.groupBy("customer_id", month_start(F.col("transaction_date")).alias("month")).agg(
        count_orders(clean).alias("orders"),
        F.sum("order_value").alias("spend"),
    )


def _cohorts(customers: DataFrame, extra: list[str]) -> DataFrame:
    return customers.where(F.col("signup_date").isNotNull()).select(
        "customer_id", *extra, month_start(F.col("signup_date")).alias("cohort_month")
    )


def _cohort_activity(cohorts: DataFrame, clean: DataFrame) -> DataFrame:
    """Cohort customers' months with orders, from the cohort month on."""
    return (
        customer_months(clean)
        .join(cohorts, "customer_id", "inner")
        .where(F.col("month") >= F.col("cohort_month"))
    )


def cohort_retention(customers: DataFrame, clean: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Share of each signup-month cohort that buys in each later month.

    ``customers`` needs customer_id and signup_date (plus the ``by`` columns).
    One row per cohort (and ``by`` group) and month with at least one active
    customer; the cohort size counts buyers and non-buyers.  Orders before the
    cohort month and orders of unknown customers are ignored.
    """
    by = list(by or [])
    cohorts = _cohorts(customers, by)
    sizes = cohorts.groupBy(*by, "cohort_month").agg(F.count(F.lit(1)).alias("total_signup_size"))
    active = _cohort_activity(cohorts, clean).groupBy(*by, "cohort_month", "month").agg(
        F.count(F.lit(1)).alias("active_customers")
    )
    joined = active.join(sizes, [*by, "cohort_month"], "inner")
    return joined.select(
        *by,
        month_label(F.col("cohort_month")).alias("cohort"),
        F.col("total_signup_size").cast("long").alias("total_signup_size"),
        month_index(F.col("cohort_month"), F.col("month")).alias("month_index"),
        F.col("active_customers").cast("long").alias("active_customers"),
        round_ratio(F.col("active_customers") * 100, F.col("total_signup_size"), 2, "decimal(5,2)").alias(
            "retention_rate_pct"
        ),
    )


def cohort_revenue(customers: DataFrame, clean: DataFrame) -> DataFrame:
    """Orders and spend of each signup-month cohort per month since signup."""
    cohorts = _cohorts(customers, [])
    sizes = cohorts.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("total_signup_size"))
    spend = _cohort_activity(cohorts, clean).groupBy("cohort_month", "month").agg(
        F.sum("orders").alias("order_count"), F.sum("spend").alias("total_spend")
    )
    joined = spend.join(sizes, "cohort_month", "inner")
    return joined.select(
        month_label(F.col("cohort_month")).alias("cohort"),
        month_index(F.col("cohort_month"), F.col("month")).alias("month_index"),
        F.col("total_signup_size").cast("long").alias("total_signup_size"),
        F.col("order_count").cast("long").alias("order_count"),
        F.col("total_spend").cast("decimal(22,2)").alias("total_spend"),
        (F.col("total_spend").cast("double") / F.col("total_signup_size").cast("double")).alias("spend_per_signup"),
    )


def customer_categories(clean: DataFrame) -> DataFrame:
    """One row per (customer_id, category) with its orders and spend."""
    return clean.groupBy("customer_id", "category").agg(
        count_orders(clean).alias("orders"), F.sum("order_value").alias("spend")
    )


def _segment_category(clean: DataFrame, segments: DataFrame) -> DataFrame:
    joined = customer_categories(clean).join(segments.select("customer_id", "customer_segment"), "customer_id", "inner")
    return joined.groupBy("customer_segment", "category").agg(
        F.sum("spend").cast("decimal(22,2)").alias("total_spend"),
        F.sum("orders").cast("long").alias("purchase_count"),
        F.count(F.lit(1)).cast("long").alias("buyers"),
    )


def category_affinity(clean: DataFrame, segments: DataFrame, top: int = 3) -> DataFrame:
    """Each segment's top categories by revenue; ties share a rank and are all kept."""
    grouped = _segment_category(clean, segments)
    w = Window.partitionBy("customer_segment").orderBy(F.col("total_spend").desc())
    ranked = grouped.withColumn("rev_rank", F.rank().over(w).cast("int"))
    return (
        ranked.where(F.col("rev_rank") <= top)
        .select("customer_segment", "category", "total_spend", "purchase_count", "rev_rank")
        .orderBy("customer_segment", "rev_rank", "category")
    )


def segment_category_matrix(clean: DataFrame, segments: DataFrame) -> DataFrame:
    """Revenue, orders and buyers per (segment, category), with the share of segment spend."""
    grouped = _segment_category(clean, segments)
    seg_total = F.sum("total_spend").over(Window.partitionBy("customer_segment"))
    return grouped.select(
        "customer_segment",
        "category",
        "total_spend",
        "purchase_count",
        "buyers",
        money_ratio(F.col("total_spend"), seg_total).alias("share_of_segment"),
    )


def outreach_list(
    segments: DataFrame, segment: str = "At Risk Customers", min_spend: float = 150.0, n: int = 50
) -> DataFrame:
    """Win-back list: the top ``n`` members of a segment with spend >= ``min_spend``."""
    return (
        segments.where((F.col("customer_segment") == F.lit(segment)) & (F.col("monetary_spend") >= F.lit(min_spend).cast("decimal(12,2)")))
        .orderBy(F.col("monetary_spend").desc(), F.col("recency_days").asc(), F.col("customer_id").asc())
        .limit(n)
        .select(
            "customer_id", "name", "email", "country", "recency_days", "frequency_orders",
            F.col("monetary_spend").alias("historical_lifetime_spend"), "rfm_cell",
        )
    )


def month_spine(spark: SparkSession, first_month, last_month) -> DataFrame:
    """Every month from ``first_month`` to ``last_month`` (month_start)."""
    months = F.sequence(F.lit(first_month), F.lit(last_month), F.expr("interval 1 month"))
    return spark.range(1).select(F.explode(months).alias("month_start"))


def monthly_segment_revenue(clean: DataFrame, segments: DataFrame) -> DataFrame:
    """Revenue, orders and buyers per month and segment, gap months included."""
    joined = customer_months(clean).join(segments.select("customer_id", "customer_segment"), "customer_id", "inner")
    per = joined.groupBy(F.col("month").alias("month_start"), "customer_segment").agg(
        F.sum("spend").alias("total_spend"),
        F.sum("orders").alias("total_orders"),
        F.count(F.lit(1)).alias("active_customers"),
    )
    bounds = joined.agg(F.min("month").alias("lo"), F.max("month").alias("hi")).collect()[0]
    names = [r[0] for r in segments.select("customer_segment").distinct().collect()]
    if bounds["lo"] is None or not names:
        return per.select(
            "month_start", "customer_segment", F.col("total_spend").cast("decimal(22,2)"),
            F.col("total_orders").cast("long"), F.col("active_customers").cast("long"),
        ).limit(0)
    grid = month_spine(clean.sparkSession, bounds["lo"], bounds["hi"]).withColumn(
        "customer_segment", F.explode(F.array(*[F.lit(s) for s in sorted(names)]))
    )
    return grid.join(per, ["month_start", "customer_segment"], "left").select(
        "month_start",
        "customer_segment",
        F.col("total_spend").cast("decimal(22,2)").alias("total_spend"),
        F.coalesce(F.col("total_orders"), F.lit(0)).cast("long").alias("total_orders"),
        F.coalesce(F.col("active_customers"), F.lit(0)).cast("long").alias("active_customers"),
    )


def purchases_before_signup(clean: DataFrame, current: DataFrame, hot: list | None = None) -> DataFrame:
    """Orders dated before the buyer's signup, and whether they fall in an earlier month.

    Each order needs its buyer's signup date, so this is an order-level join;
    hot buyer ids are split off and joined by broadcast (see ``split_join``).
    """
    joined = split_join(
        clean.select("transaction_id", "customer_id", "transaction_date"),
        current.select("customer_id", "signup_date").where(F.col("signup_date").isNotNull()),
        "customer_id", "inner", hot,
    )
    return joined.where(F.col("signup_date") > F.col("transaction_date")).select(
        "transaction_id",
        "customer_id",
        "transaction_date",
        "signup_date",
        whole_days(F.col("transaction_date"), F.col("signup_date")).alias("days_before"),
        (month_start(F.col("transaction_date")) < month_start(F.col("signup_date"))).alias("earlier_month"),
    )


def orphan_transactions(clean: DataFrame, shoppers: DataFrame) -> DataFrame:
    """Buyers missing from every customer export row, with their order totals."""
    per = clean.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("order_count"),
        F.sum("order_value").cast("decimal(22,2)").alias("total_spend"),
        F.min("transaction_date").alias("first_order"),
        F.max("transaction_date").alias("last_order"),
    )
    known = shoppers.select("customer_id").distinct()
    return per.join(known, "customer_id", "left_anti").select(
        "customer_id", F.col("order_count").cast("long"), "total_spend", "first_order", "last_order"
    )


def cohort_retention_cumulative(customers: DataFrame, clean: DataFrame, last_month) -> DataFrame:
    """Share of each signup cohort that has bought at least once by each month since signup.

    A customer counts from the month of its first order on or after its
    cohort month.  One row per cohort and month index from 0 to the month
    ``last_month`` (gap months included), so each cohort's curve never falls.
    """
    cohorts = _cohorts(customers, [])
    sizes = cohorts.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("total_signup_size"))
    first = _cohort_activity(cohorts, clean).groupBy("customer_id", "cohort_month").agg(F.min("month").alias("first"))
    starters = first.groupBy("cohort_month", month_index(F.col("cohort_month"), F.col("first")).alias("month_index")).agg(
        F.count(F.lit(1)).alias("new_buyers")
    )
    grid = sizes.where(F.col("cohort_month") <= F.lit(last_month)).withColumn(
        "month_index", F.explode(F.sequence(F.lit(0), month_index(F.col("cohort_month"), F.lit(last_month))))
    )
    dense = grid.join(starters, ["cohort_month", "month_index"], "left")
    # One window partition per cohort holding one row per month: bounded by the calendar.
    running = F.sum(F.coalesce(F.col("new_buyers"), F.lit(0))).over(
        Window.partitionBy("cohort_month").orderBy("month_index").rowsBetween(Window.unboundedPreceding, 0)
    )
    with_total = dense.withColumn("customers_bought", running.cast("long"))
    return with_total.select(
        month_label(F.col("cohort_month")).alias("cohort"),
        F.col("total_signup_size").cast("long").alias("total_signup_size"),
        F.col("month_index").cast("int").alias("month_index"),
        "customers_bought",
        round_ratio(F.col("customers_bought") * 100, F.col("total_signup_size"), 2, "decimal(5,2)").alias(
            "cumulative_rate_pct"
        ),
    )


def segment_migration(before: DataFrame, now: DataFrame, new_label: str = "New Customers") -> DataFrame:
    """Customers per (previous segment, current segment) between two segmentations.

    ``before`` and ``now`` are segmented customer tables (customer_id,
    customer_segment).  Customers of ``now`` absent from ``before`` come from
    ``new_label``.  Both tables are customer-grained, so the join is
    one-to-one.
    """
    prev = before.select("customer_id", F.col("customer_segment").alias("previous_segment"))
    joined = now.select("customer_id", F.col("customer_segment").alias("current_segment")).join(prev, "customer_id", "left")
    return joined.groupBy(
        F.coalesce(F.col("previous_segment"), F.lit(new_label)).alias("previous_segment"), "current_segment"
    ).agg(F.count(F.lit(1)).cast("long").alias("customers"))
