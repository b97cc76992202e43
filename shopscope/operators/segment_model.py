"""A segmentation that is fitted once, saved, and applied to any customers later.

The model holds the scaler of the metrics, the cluster centres and the segment
name of each cluster.  Applying it needs no fit, so segments keep their meaning
while the customers change.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopscope.functions.time import month_start, ntz_literal, whole_days
from shopscope.operators import segmentation
from shopscope.operators.reports import month_spine

_CLUSTERS = ("kmeans_cluster int, centre_recency double, centre_frequency double, centre_monetary double, "
             "customer_segment string")


@dataclass(frozen=True)
class SegmentModel:
    scaler: segmentation.Scaler
    centres: list[tuple[float, float, float]]
    names: list[str]

    @staticmethod
    def fitted(scaler: segmentation.Scaler, centres: list, labels: DataFrame) -> SegmentModel:
        """The model of a finished segmentation; ``labels`` names each cluster."""
        names = {r.kmeans_cluster: r.customer_segment for r in labels.collect()}
        return SegmentModel(scaler, list(centres), [names[i] for i in range(len(centres))])

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model as two small tables below ``path``, a folder that does not exist yet."""
        clusters = [(i, *centre, self.names[i]) for i, centre in enumerate(self.centres)]
        segmentation.scaler_table(spark, self.scaler).coalesce(1).write.parquet(f"{path}/scaler")
        spark.createDataFrame(clusters, _CLUSTERS).coalesce(1).write.parquet(f"{path}/clusters")

    @staticmethod
    def load(spark: SparkSession, path: str) -> SegmentModel:
        """The model saved at ``path``."""
        scaler = {r.metric: r for r in spark.read.parquet(f"{path}/scaler").collect()}
        clusters = spark.read.parquet(f"{path}/clusters").orderBy("kmeans_cluster").collect()
        return SegmentModel(
            segmentation.Scaler({m: r.mean for m, r in scaler.items()}, {m: r.sd for m, r in scaler.items()}),
            [(r.centre_recency, r.centre_frequency, r.centre_monetary) for r in clusters],
            [r.customer_segment for r in clusters])

    def assign(self, metrics: DataFrame) -> DataFrame:
        """Add ``kmeans_cluster`` and ``customer_segment`` of the nearest centre; equally near ones go to the lower id.

        Fails if a recency is negative, like fitting does.
        """
        checked = F.when(F.col("recency_days") < 0, F.raise_error(F.lit("recency_days below 0; cannot log-transform"))).otherwise(
            F.col("recency_days"))
        values = {"recency": checked, "frequency": F.col("frequency_orders"), "monetary": F.col("monetary_spend")}
        scaled = metrics.withColumns({f"z_{name}": self.scaler.scale(name, value) for name, value in values.items()})
        return segmentation.assign(scaled, self.centres).drop(*segmentation.FEATURES).withColumn(
            "customer_segment", F.element_at(F.array(*map(F.lit, self.names)), F.col("kmeans_cluster") + 1))


def month_ends(clean: DataFrame, ref: dt.datetime) -> list[dt.date]:
    """The first of every month after that of the earliest order, up to ``ref``."""
    first = clean.agg(F.min(month_start(F.col("transaction_date")))).first()[0]
    return sorted(r[0] for r in month_spine(clean.sparkSession, first, ref.date()).collect())[1:]


def metrics_at_month_ends(current: DataFrame, clean: DataFrame, ends: list[dt.date]) -> DataFrame:
    """Recency, frequency and spend of every customer as they were at each of ``ends``, the first days of following months.

    One row per ``as_of`` and customer who had signed up by then (or has no signup
    date but an order).  Orders are reduced to months once; running totals over a
    customer's months give all states together.  Each customer takes one row per
    month end, however many orders it has.
    """
    monthly = clean.groupBy("customer_id", F.add_months(month_start(F.col("transaction_date")), 1).alias("as_of")).agg(
        F.max("transaction_date").alias("last"), F.count(F.lit(1)).alias("orders"), F.sum("order_value").alias("spend"))
    history = monthly.groupBy("customer_id").agg(  # at most one entry for each month of the calendar
        F.map_from_entries(F.collect_list(F.struct("as_of", F.struct("last", "orders", "spend")))).alias("months"))
    so_far = Window.partitionBy("customer_id").orderBy("as_of").rowsBetween(Window.unboundedPreceding, 0)
    midnight = F.col("as_of").cast("timestamp_ntz")
    states = current.select("customer_id", "signup_date").join(history, "customer_id", "left").withColumn(
        "as_of", F.explode(F.array(*map(F.lit, ends)).cast("array<date>"))).withColumn("month", F.element_at("months", F.col("as_of"))).select(
        "customer_id", "signup_date", "as_of", F.max("month.last").over(so_far).alias("last"),
        F.sum("month.orders").over(so_far).alias("orders"), F.sum("month.spend").over(so_far).alias("spend"))
    return states.where(F.col("signup_date").isNull() | (F.col("signup_date") < midnight)).select(
        "as_of", "customer_id", whole_days(F.coalesce("last", "signup_date"), midnight).alias("recency_days"),
        F.coalesce("orders", F.lit(0)).cast("int").alias("frequency_orders"),
        F.coalesce("spend", F.lit(0)).cast("decimal(12,2)").alias("monetary_spend")).where("recency_days is not null")


def segment_history(model: SegmentModel, current: DataFrame, clean: DataFrame, ref: dt.datetime) -> DataFrame:
    """Customers and lifetime spend of each segment at every month end up to ``ref``, by today's ``model``.

    Every month end has a row for each segment.
    """
    ends = month_ends(clean, ref)
    sizes = model.assign(metrics_at_month_ends(current, clean, ends)).groupBy("as_of", "customer_segment").agg(
        F.count(F.lit(1)).alias("customers"), F.sum("monetary_spend").alias("total_spend"))
    grid = clean.sparkSession.createDataFrame(
        [(end, name, 0, None) for end in ends for name in model.names],
        "as_of date, customer_segment string, customers long, total_spend decimal(22,2)")
    return grid.unionByName(sizes).groupBy("as_of", "customer_segment").agg(
        F.sum("customers").alias("customers"),
        F.coalesce(F.sum("total_spend"), F.lit(0)).cast("decimal(22,2)").alias("total_spend"))


def won_back(outreach: DataFrame, clean: DataFrame, listed_at: dt.datetime, days: int = 60) -> DataFrame:
    """Who of an ``outreach`` list, made at ``listed_at``, ordered within ``days`` days of 24 hours.

    One row per listed customer, back or not.  The list is short, so it is
    broadcast and the orders are not shuffled before they are added up.
    """
    date = F.col("transaction_date")
    within = clean.where((date >= ntz_literal(listed_at)) & (date < ntz_literal(listed_at + dt.timedelta(days=days))))
    returns = within.join(F.broadcast(outreach.select("customer_id")), "customer_id", "left_semi").groupBy("customer_id").agg(
        F.min("transaction_date").alias("first_return"), F.count(F.lit(1)).alias("orders"), F.sum("order_value").alias("spend"))
    return outreach.select("customer_id", "historical_lifetime_spend").join(returns, "customer_id", "left").select(
        "customer_id", "historical_lifetime_spend", F.col("orders").isNotNull().alias("bought_again"), "first_return",
        F.coalesce("orders", F.lit(0)).cast("long").alias("orders_after"),
        F.coalesce("spend", F.lit(0)).cast("decimal(22,2)").alias("spend_after"))
