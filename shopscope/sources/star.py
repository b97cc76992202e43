"""Loading the customer dimension and order fact tables, and laying them out.

The loaded tables follow the declared star schema: typed columns, required
(non-null) columns, string length limits in characters and a foreign key
from orders to customers.  Rows that break a rule are kept aside in a reject
table with the table name and the reason instead of being silently dropped.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopscope.operators.reports import segment_profiles
from shopscope.operators.skew import split_join
from shopscope.sources.schemas import CUSTOMER_SEGMENTS, DIM_MAX_LENGTHS, FACT_MAX_LENGTHS

DIM_NAME = "dim_customers_processed"
FACT_NAME = "fact_transactions"
REJECT_NAME = "rejected_rows"

FACT_SCHEMA = T.StructType([
    T.StructField("transaction_id", T.StringType(), False),
    T.StructField("customer_id", T.StringType(), False),
    T.StructField("transaction_date", T.TimestampNTZType(), False),
    T.StructField("order_value", T.DecimalType(10, 2), False),
    T.StructField("items_count", T.IntegerType(), False),
    T.StructField("category", T.StringType(), False),
])

DIM_SCHEMA = T.StructType([T.StructField(f.name, f.dataType, False) for f in CUSTOMER_SEGMENTS.fields])


def _reasons(checks: list) -> "F.Column":
    return F.array_compact(F.array(*[F.when(cond, F.lit(reason)) for cond, reason in checks]))


def _not_null_checks(schema: T.StructType) -> list:
    return [(F.col(f.name).isNull(), f"null {f.name}") for f in schema.fields]


def _length_checks(limits: dict) -> list:
    return [(F.char_length(F.col(c)) > n, f"{c} longer than {n}") for c, n in limits.items()]


_NEVER_USED = {
    T.StringType: "",
    T.IntegerType: 0,
    T.DecimalType: 0,
}


def _required(col, dtype: T.DataType):
    """Mark a column that the checks already proved non-null as required.

    Coalescing with a typed constant never changes a value here (there are no
    nulls left); it lets Spark write the column as required in Parquet.
    """
    if isinstance(dtype, T.TimestampNTZType):
        constant = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    else:
        constant = F.lit(_NEVER_USED[type(dtype)]).cast(dtype)
    return F.coalesce(col, constant)


def _declared(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Cast to the declared types and mark the declared non-null columns as required."""
    cols = []
    for f in schema.fields:
        c = F.col(f.name).cast(f.dataType)
        cols.append((c if f.nullable else _required(c, f.dataType)).alias(f.name))
    return df.select(cols)


@dataclass
class StarLoad:
    dimension: DataFrame
    fact: DataFrame
    rejects: DataFrame


def check_dimension(segments: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Loadable customer rows and rejected ones (table_name, row_key, reason)."""
    checked = segments.withColumn("_reasons", _reasons(_not_null_checks(DIM_SCHEMA) + _length_checks(DIM_MAX_LENGTHS)))
    loadable = _declared(checked.where(F.size("_reasons") == 0), DIM_SCHEMA)
    rejects = checked.where(F.size("_reasons") > 0).select(
        F.lit(DIM_NAME).alias("table_name"), F.col("customer_id").alias("row_key"),
        F.array_join("_reasons", "; ").alias("reason"),
    )
    return loadable, rejects


def check_fact(clean: DataFrame, dimension: DataFrame, hot: list | None = None) -> tuple[DataFrame, DataFrame]:
    """Loadable order rows (customer in ``dimension``, rules met) and rejected ones.

    The foreign-key check is an order-level join; hot customer ids are split
    off and joined by broadcast.
    """
    loaded_ids = dimension.select("customer_id", F.lit(True).alias("_in_dim"))
    checked = (
        split_join(clean.drop("loaded_at"), loaded_ids, "customer_id", "left", hot)
        .withColumn(
            "_reasons",
            _reasons(
                _not_null_checks(FACT_SCHEMA)
                + _length_checks(FACT_MAX_LENGTHS)
                + [(F.col("_in_dim").isNull() & F.col("customer_id").isNotNull(), "customer not in dimension")]
            ),
        )
    )
    loadable = _declared(checked.where(F.size("_reasons") == 0), FACT_SCHEMA)
    rejects = checked.where(F.size("_reasons") > 0).select(
        F.lit(FACT_NAME).alias("table_name"), F.col("transaction_id").alias("row_key"),
        F.array_join("_reasons", "; ").alias("reason"),
    )
    return loadable, rejects


def load_star_schema(spark: SparkSession, segments: DataFrame, clean: DataFrame, target: str,
                     hot: list | None = None) -> StarLoad:
    """Write the dimension, then the fact table, then the rejects below ``target``.

    The dimension is written first, since the fact table's foreign key refers
    to it; orders are then checked against the dimension as written.  Returns
    the three tables read back.  The first two can also be queried in SQL by
    their names, dim_customers_processed and fact_transactions.
    """
    base = target.rstrip("/")
    dimension, dim_rejects = check_dimension(segments)
    dimension.write.mode("overwrite").parquet(f"{base}/{DIM_NAME}")
    written_dim = spark.read.parquet(f"{base}/{DIM_NAME}")
    fact, fact_rejects = check_fact(clean, written_dim, hot)
    fact.write.mode("overwrite").parquet(f"{base}/{FACT_NAME}")
    dim_rejects.unionByName(fact_rejects).write.mode("overwrite").parquet(f"{base}/{REJECT_NAME}")
    written_fact = spark.read.parquet(f"{base}/{FACT_NAME}")
    written_dim.createOrReplaceTempView(DIM_NAME)
    written_fact.createOrReplaceTempView(FACT_NAME)
    return StarLoad(
        dimension=written_dim,
        fact=written_fact,
        rejects=spark.read.parquet(f"{base}/{REJECT_NAME}"),
    )


SEGMENT_ORDERS_SQL = f"""
SELECT d.customer_segment, coalesce(sum(f.orders), 0) AS fact_orders,
       CAST(coalesce(sum(f.revenue), 0) AS DECIMAL(22, 2)) AS fact_revenue
FROM {DIM_NAME} d
LEFT JOIN (SELECT customer_id, count(*) AS orders, sum(order_value) AS revenue
           FROM {FACT_NAME} GROUP BY customer_id) f ON f.customer_id = d.customer_id
GROUP BY d.customer_segment
"""


def segment_report(spark: SparkSession, loaded: StarLoad) -> DataFrame:
    """The segment profile of the loaded customers with the loaded orders of each segment."""
    return segment_profiles(loaded.dimension).join(spark.sql(SEGMENT_ORDERS_SQL), "customer_segment").orderBy(
        F.desc("avg_spend_per_customer"))


def write_layout(spark: SparkSession, dimension: DataFrame, fact: DataFrame, target: str,
                 partitions: int | None = None) -> DataFrame:
    """Lay the tables out for reads by segment, cluster, customer, month and category.

    The dimension is partitioned by customer_segment and sorted by cluster and
    customer; the fact table is partitioned by transaction month with rows
    sorted by customer_id inside each file.  The fact rows are range-
    partitioned on (month, customer_id) first, so a busy month is split over
    several tasks and files instead of landing in one.  Both tables are
    replaced.  Returns the fact table read back (with transaction_month).
    """
    base = target.rstrip("/")
    parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions", "8"))
    (
        dimension.repartitionByRange(parts, "customer_segment", "kmeans_cluster", "customer_id")
        .sortWithinPartitions("customer_segment", "kmeans_cluster", "customer_id")
        .write.mode("overwrite").partitionBy("customer_segment").parquet(f"{base}/{DIM_NAME}")
    )
    with_month = fact.withColumn("transaction_month", F.trunc(F.to_date("transaction_date"), "month"))
    (
        with_month.repartitionByRange(parts, "transaction_month", "customer_id", "transaction_id")
        .sortWithinPartitions("transaction_month", "customer_id", "category")
        .write.mode("overwrite").partitionBy("transaction_month").parquet(f"{base}/{FACT_NAME}")
    )
    schema = T.StructType(list(FACT_SCHEMA.fields) + [T.StructField("transaction_month", T.DateType())])
    return spark.read.schema(schema).parquet(f"{base}/{FACT_NAME}")


BY_CUSTOMER = "_by_customer"


def write_customer_buckets(spark: SparkSession, dimension: DataFrame, fact: DataFrame, target: str, hot: list,
                           buckets: int) -> tuple[DataFrame, DataFrame]:
    """Write both tables below ``target`` in the same ``buckets`` of customer ids, sorted by id.

    Joins and groupings by customer_id then need no shuffle.  The tables are
    registered in the session's catalog under their names with ``_by_customer``
    added; a catalog that outlives the session keeps them.  Orders of the ``hot``
    customers are written by many tasks; join them with ``split_join`` and the same
    ids, so that they are not read by one.  Returns the dimension and the fact table.
    """
    def save(df: DataFrame, name: str, mode: str) -> None:
        df.write.mode(mode).format("parquet").bucketBy(buckets, "customer_id").sortBy("customer_id").option(
            "path", f"{target.rstrip('/')}/{name}").saveAsTable(f"{name}{BY_CUSTOMER}")

    is_hot = F.col("customer_id").isin(hot)
    # Spark deals rows by the same hash as buckets, so every task writes one file.
    save(dimension.repartition(buckets, "customer_id"), DIM_NAME, "overwrite")
    save(fact.where(~is_hot).repartition(buckets, "customer_id"), FACT_NAME, "overwrite")
    if hot:
        save(fact.where(is_hot), FACT_NAME, "append")
    return spark.table(f"{DIM_NAME}{BY_CUSTOMER}"), spark.table(f"{FACT_NAME}{BY_CUSTOMER}")


def category_spend_by_country(dimension: DataFrame, fact: DataFrame, hot: list) -> DataFrame:
    """Orders and revenue per customer country and category, from tables in customer buckets."""
    joined = split_join(fact, dimension.select("customer_id", "country"), "customer_id", "inner", hot)
    return joined.groupBy("country", "category").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("order_value").cast("decimal(22,2)").alias("revenue"))
