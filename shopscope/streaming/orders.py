"""Streaming upsert of raw order rows, with running aggregates.

Raw order rows stream in from a file source over the export folder.  Each
micro-batch is merged into a bucketed order table (see ``shopscope.plans.upsert``):
the latest ``loaded_at`` version of an order wins, so exact repeats and stale
rows change nothing and late rows are never dropped.  Two summaries are kept
for each bucket and published together with its orders:

- spend and orders per month and category;
- spend, orders and latest order per customer.

They are recomputed from the bucket's rows, so a corrected or withdrawn order
needs no bookkeeping, and they are summed over the buckets when read.  The rows
of later batches wait beside the buckets until there are three times as many as
in these; until then, readers work out the summaries of the buckets concerned.  A
micro-batch that runs again after a stop finds nothing newer and changes nothing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shopscope.functions.text import clean_category
from shopscope.functions.time import month_start, ntz_literal, whole_days
from shopscope.operators import merge
from shopscope.plans.upsert import BUCKET, BucketedTable
from shopscope.session import checkpoint_root
from shopscope.sources.schemas import PURCHASES


def _totals():
    return (F.sum("order_value").cast("decimal(22,2)").alias("total_spend"),
            F.count(F.lit(1)).cast("long").alias("total_orders"))


def _published(rows: DataFrame) -> DataFrame:
    complete = rows.where("customer_id is not null and transaction_date is not null and order_value is not null")
    return complete.withColumn("category", clean_category(F.col("category")))


def _monthly(rows: DataFrame) -> DataFrame:
    month = month_start(F.col("transaction_date")).alias("month_start")
    return _published(rows).groupBy(BUCKET, month, "category").agg(*_totals())


def _customers(rows: DataFrame) -> DataFrame:
    return _published(rows).groupBy(BUCKET, "customer_id").agg(*_totals(), F.max("transaction_date").alias("last_order"))


def order_table(spark: SparkSession, target: str) -> BucketedTable:
    """The order table below ``target`` with its two summaries."""
    return BucketedTable(spark, f"{target.rstrip('/')}/orders", "transaction_id",
                         {"monthly": _monthly, "customers": _customers}, merge_at=3.0)


def start_order_stream(spark: SparkSession, source: str, target: str, checkpoint: str,
                       max_files_per_trigger: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Start the order upsert stream from the raw order files in ``source``.

    ``target`` receives the order table and the published aggregates;
    ``checkpoint`` holds the source offsets.  With ``available_now`` the query
    processes what is there and stops.
    """
    reader = spark.readStream.schema(PURCHASES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    raw = reader.parquet(source)
    table = order_table(spark, target)

    def merge_batch(rows: DataFrame, batch_id: int) -> None:
        table.merge(merge.order_versions_from_export(rows))

    writer = raw.writeStream.foreachBatch(merge_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def _current(spark: SparkSession, target: str, part: str = "rows") -> DataFrame:
    """A part of the order table; an empty one before the first batch."""
    found = order_table(spark, target).read(part)
    if found is None:
        rows = merge.order_versions_from_export(spark.createDataFrame([], PURCHASES)).withColumn(BUCKET, F.lit(0))
        return {"monthly": _monthly, "customers": _customers}.get(part, lambda x: x)(rows)
    return found


def current_orders(spark: SparkSession, target: str) -> DataFrame:
    """The order table kept by the stream: latest complete version per order, cleaned."""
    return merge.published_orders(_current(spark, target))


def monthly_spend(spark: SparkSession, target: str) -> DataFrame:
    """Spend and order count per (month, category), as published after the last batch."""
    return _current(spark, target, "monthly").groupBy("month_start", "category").agg(
        F.sum("total_spend").cast("decimal(22,2)").alias("total_spend"), F.sum("total_orders").alias("total_orders"))


def customer_rfm(spark: SparkSession, target: str) -> DataFrame:
    """Per-customer recency, frequency and spend as of one day after the latest current order."""
    customers = _current(spark, target, "customers").groupBy("customer_id").agg(
        F.sum("total_spend").alias("spend"), F.sum("total_orders").alias("orders"), F.max("last_order").alias("last_order"))
    # Kept, as the latest order must be known first; the order table is then read once.
    checkpoint_root(spark)
    customers = customers.checkpoint(eager=True)
    latest = customers.agg(F.max("last_order")).first()[0] or dt.datetime(1970, 1, 1)
    return customers.select(
        "customer_id",
        whole_days(F.col("last_order"), ntz_literal(latest + dt.timedelta(days=1))).alias("recency_days"),
        F.col("orders").cast("int").alias("frequency_orders"),
        F.col("spend").cast("decimal(12,2)").alias("monetary_spend"),
    )
