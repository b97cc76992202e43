"""Upserts: latest version wins, by key.

Order and customer tables are upserted from two kinds of candidate rows:
rows of the regular exports (versioned by their load or export time) and
rows of landed files (versioned by the file's arrival time).  For each key
the candidate with the latest time wins; at equal times a landed row beats
an export row, and among landed rows the larger (file_name, line_number)
wins.  "Latest wins" is associative, commutative and idempotent, so
applying the same file twice, or files in any order, gives the same table.

For orders, the winning version is kept even when it is incomplete: it is
a tombstone that hides older complete versions, and the published order
table drops it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopscope.functions.text import clean_category
from shopscope.operators.cleaning import CLEAN_PURCHASE_COLUMNS, CURRENT_SHOPPER_COLUMNS, first_of_key

# Source rank at equal times: landed rows win over export rows.
EXPORT_SOURCE = 0
LANDED_SOURCE = 1

ORDER_VERSION_COLUMNS = [
    "transaction_id", "customer_id", "transaction_date", "order_value", "items_count", "category",
    "version_time", "source_rank", "file_name", "line_number",
]
CUSTOMER_VERSION_COLUMNS = [
    "customer_id", "name", "email", "signup_date", "country",
    "version_time", "source_rank", "file_name", "line_number",
]


def order_versions_from_export(purchases: DataFrame) -> DataFrame:
    """Raw order rows as versioned candidates (time = loaded_at)."""
    return purchases.select(
        "transaction_id", "customer_id", "transaction_date", "order_value", "items_count", "category",
        F.col("loaded_at").alias("version_time"), F.lit(EXPORT_SOURCE).alias("source_rank"),
        F.lit(None).cast("string").alias("file_name"), F.lit(None).cast("long").alias("line_number"),
    )


def order_versions_from_landed(landed: DataFrame) -> DataFrame:
    """Accepted landed order rows as versioned candidates (time = received_at)."""
    return landed.select(
        "transaction_id", "customer_id", "transaction_date", "order_value", "items_count", "category",
        F.col("received_at").alias("version_time"), F.lit(LANDED_SOURCE).alias("source_rank"),
        "file_name", "line_number",
    )


def customer_versions_from_export(shoppers: DataFrame) -> DataFrame:
    """Raw customer rows as versioned candidates (time = updated_at)."""
    return shoppers.select(
        "customer_id", "name", "email", "signup_date", "country",
        F.col("updated_at").alias("version_time"), F.lit(EXPORT_SOURCE).alias("source_rank"),
        F.lit(None).cast("string").alias("file_name"), F.lit(None).cast("long").alias("line_number"),
    )


def customer_versions_from_landed(landed: DataFrame) -> DataFrame:
    """Accepted landed customer rows as versioned candidates (time = received_at)."""
    return landed.select(
        "customer_id", "name", "email", "signup_date", "country",
        F.col("received_at").alias("version_time"), F.lit(LANDED_SOURCE).alias("source_rank"),
        "file_name", "line_number",
    )


def version_order():
    """The columns by which a later version of a key is greater, as one comparable value."""
    return F.struct("version_time", "source_rank", "file_name", "line_number")


def latest_versions(candidates: DataFrame, key: str | list[str]) -> DataFrame:
    """Keep the winning candidate per key (latest time, then landed, then file and line)."""
    order = [
        F.col("version_time").desc_nulls_last(),
        F.col("source_rank").desc(),
        F.col("file_name").desc_nulls_last(),
        F.col("line_number").desc_nulls_last(),
    ]
    return first_of_key(candidates, key, order)


def published_orders(versions: DataFrame) -> DataFrame:
    """The order table from winning versions: complete orders, cleaned categories."""
    valid = versions.where(
        F.col("customer_id").isNotNull() & F.col("transaction_date").isNotNull() & F.col("order_value").isNotNull()
    )
    return valid.select(
        "transaction_id", "customer_id", "transaction_date", "order_value", "items_count",
        clean_category(F.col("category")).alias("category"),
        F.col("version_time").alias("loaded_at"),
    ).select(*CLEAN_PURCHASE_COLUMNS)


def published_customers(versions: DataFrame) -> DataFrame:
    """The customer table from winning versions (updated_at = the version's time)."""
    return versions.select(
        "customer_id", "name", "email", "signup_date", "country", F.col("version_time").alias("updated_at")
    ).select(*CURRENT_SHOPPER_COLUMNS)


def merge_orders(purchases: DataFrame, landed: DataFrame) -> DataFrame:
    """Upsert accepted landed orders into the orders of the raw export."""
    candidates = order_versions_from_export(purchases).unionByName(order_versions_from_landed(landed))
    return published_orders(latest_versions(candidates, "transaction_id"))


def merge_customers(shoppers: DataFrame, landed: DataFrame) -> DataFrame:
    """Upsert accepted landed customer records into the customer export."""
    candidates = customer_versions_from_export(shoppers).unionByName(customer_versions_from_landed(landed))
    return published_customers(latest_versions(candidates, "customer_id"))
