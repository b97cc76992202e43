"""Data-quality checks of the raw exports, before and while loading.

Every check is a grouped or conditional count over the raw rows.  Key checks
group on the key itself (combined map-side); foreign-key checks first reduce
the order rows to one row per customer_id, so a hot account never skews the
anti-join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopscope.operators.skew import split_join
from shopscope.sources.schemas import DIM_MAX_LENGTHS, FACT_MAX_LENGTHS

FACT_TABLE = "fact_transactions"
DIM_TABLE = "dim_customers"

FACT_NOT_NULL = ["transaction_id", "customer_id", "transaction_date", "order_value", "items_count", "category"]
DIM_NOT_NULL = ["customer_id", "name", "email", "signup_date", "country"]

# Order-row rules of validate_purchases, in report order.
VALIDATION_RULES = [
    "repeated_row",
    "superseded",
    "null_customer",
    "null_date",
    "null_value",
    "null_items",
    "unknown_customer",
    "id_too_long",
    "category_too_long",
]


def _duplicate_key_rows(df: DataFrame, key: str) -> DataFrame:
    """Number of rows whose key value occurs in more than one row."""
    per_key = df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    return per_key.agg(F.coalesce(F.sum(F.when(F.col("n") > 1, F.col("n"))), F.lit(0)).alias("violations"))


def _column_checks(df: DataFrame, table: str, not_null: list[str], max_lengths: dict) -> DataFrame:
    """Null and over-length counts of one table in a single pass, one row per check."""
    aggs, labels = [], []
    for c in not_null:
        aggs.append(F.sum(F.when(F.col(c).isNull(), 1).otherwise(0)).alias(f"nn_{c}"))
        labels.append(("not_null", c, f"nn_{c}"))
    for c, limit in max_lengths.items():
        aggs.append(F.sum(F.when(F.char_length(F.col(c)) > limit, 1).otherwise(0)).alias(f"ml_{c}"))
        labels.append(("max_length", c, f"ml_{c}"))
    counts = df.agg(*aggs)
    stack = ", ".join(f"'{rule}', '{col}', CAST(coalesce({alias}, 0) AS BIGINT)" for rule, col, alias in labels)
    return counts.selectExpr(f"stack({len(labels)}, {stack}) AS (rule, column_name, violations)").select(
        F.lit(table).alias("table_name"), "rule", "column_name", "violations"
    )


def unknown_customer_rows(purchases: DataFrame, shoppers: DataFrame) -> DataFrame:
    """Per non-null customer_id of the orders found in no customer row: its row count."""
    per_customer = purchases.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("rows")
    )
    known = shoppers.select("customer_id").where(F.col("customer_id").isNotNull()).distinct()
    return per_customer.join(known, "customer_id", "left_anti")


def constraint_audit(purchases: DataFrame, shoppers: DataFrame) -> DataFrame:
    """Rows of the raw exports that break the declared constraints, per check.

    One row per check (21), zeros included: primary key, not-null and length
    rules of both tables and the foreign key from orders to customers.
    """
    def keyed(df, table, key):
        return _duplicate_key_rows(df, key).select(
            F.lit(table).alias("table_name"), F.lit("primary_key").alias("rule"), F.lit(key).alias("column_name"),
            F.col("violations").cast("long").alias("violations"),
        )

    fk = unknown_customer_rows(purchases, shoppers).agg(F.coalesce(F.sum("rows"), F.lit(0)).alias("violations")).select(
        F.lit(FACT_TABLE).alias("table_name"), F.lit("foreign_key").alias("rule"), F.lit("customer_id").alias("column_name"),
        F.col("violations").cast("long").alias("violations"),
    )
    parts = [
        keyed(purchases, FACT_TABLE, "transaction_id"),
        _column_checks(purchases, FACT_TABLE, FACT_NOT_NULL, FACT_MAX_LENGTHS),
        fk,
        keyed(shoppers, DIM_TABLE, "customer_id"),
        _column_checks(shoppers, DIM_TABLE, DIM_NOT_NULL, DIM_MAX_LENGTHS),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def validate_purchases(purchases: DataFrame, shoppers: DataFrame, hot: list | None = None) -> DataFrame:
    """Flag each raw order version with every rule it breaks.

    A version is a distinct (transaction_id, loaded_at); occurrences is its
    row count.  Output: transaction_id, loaded_at, rule, occurrences, one row
    per version and broken rule.  The rows are hash-partitioned on
    transaction_id once; the version grouping and the superseded check both
    reuse that partitioning.  ``hot`` are customers with a large share of the
    rows, as for ``split_join``.
    """
    by_id = purchases.repartition("transaction_id")
    versions = by_id.groupBy("transaction_id", "loaded_at").agg(
        F.count(F.lit(1)).alias("occurrences"),
        # Rows with equal (transaction_id, loaded_at) are copies: max picks the shared value.
        F.max("customer_id").alias("customer_id"),
        F.max("transaction_date").alias("transaction_date"),
        F.max("order_value").alias("order_value"),
        F.max("items_count").alias("items_count"),
        F.max("category").alias("category"),
    )
    latest = F.max("loaded_at").over(Window.partitionBy("transaction_id"))
    versions = versions.withColumn("_latest", latest)
    unknown = unknown_customer_rows(purchases, shoppers).select("customer_id", F.lit(True).alias("_unknown"))
    flagged = split_join(versions, unknown, "customer_id", "left", hot)
    checks = [
        F.col("occurrences") > 1,
        F.col("loaded_at") < F.col("_latest"),
        F.col("customer_id").isNull(),
        F.col("transaction_date").isNull(),
        F.col("order_value").isNull(),
        F.col("items_count").isNull(),
        F.coalesce(F.col("_unknown"), F.lit(False)),
        F.char_length("transaction_id") > FACT_MAX_LENGTHS["transaction_id"],
        F.coalesce(F.char_length("category") > FACT_MAX_LENGTHS["category"], F.lit(False)),
    ]
    rules = F.array(*[F.when(cond, F.lit(name)) for name, cond in zip(VALIDATION_RULES, checks)])
    return (
        flagged.select("transaction_id", "loaded_at", "occurrences", F.explode(F.array_compact(rules)).alias("rule"))
        .select("transaction_id", "loaded_at", "rule", F.col("occurrences").cast("long").alias("occurrences"))
    )


def late_arrivals(purchases: DataFrame) -> DataFrame:
    """Per load day: rows loaded, rows that arrived late (lag over 1 day) and the largest lag.

    The lag is the number of calendar days from the order date to the load
    date; rows without an order date count only in row_count.
    """
    lag = F.datediff(F.to_date("loaded_at"), F.to_date("transaction_date"))
    return (
        purchases.select(F.to_date("loaded_at").alias("load_date"), lag.alias("lag"))
        .groupBy("load_date")
        .agg(
            F.count(F.lit(1)).alias("row_count"),
            F.sum(F.when(F.col("lag") > 1, 1).otherwise(0)).alias("late_rows"),
            F.max("lag").alias("max_lag_days"),
        )
        .select("load_date", F.col("row_count").cast("long"), F.col("late_rows").cast("long"),
                F.col("max_lag_days").cast("int"))
    )


def shopper_version_history(shoppers: DataFrame) -> DataFrame:
    """Customers with two or more distinct exported versions, and what changed.

    email_changed, country_changed and name_changed compare the first and the
    last version by updated_at (null equals null; case and spaces count).
    """
    versions = shoppers.select("customer_id", "name", "email", "signup_date", "country", "updated_at").distinct()
    state = F.struct("email", "country", "name")
    per = versions.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("versions"),
        F.min("updated_at").alias("first_update"),
        F.max("updated_at").alias("last_update"),
        F.min_by(state, "updated_at").alias("_first"),
        F.max_by(state, "updated_at").alias("_last"),
    )
    return per.where(F.col("versions") >= 2).select(
        "customer_id",
        F.col("versions").cast("long"),
        "first_update",
        "last_update",
        (~F.col("_first.email").eqNullSafe(F.col("_last.email"))).alias("email_changed"),
        (~F.col("_first.country").eqNullSafe(F.col("_last.country"))).alias("country_changed"),
        (~F.col("_first.name").eqNullSafe(F.col("_last.name"))).alias("name_changed"),
    )
