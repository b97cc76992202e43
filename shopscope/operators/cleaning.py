"""Reduce raw exports to current, valid rows.

Raw order rows arrive with exact repeats (a file loaded twice), corrections
(the same order sent again in a later file) and incomplete rows.  Raw customer
rows carry several exported versions per customer.  Every other operator reads
the results of these two functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopscope.functions.text import clean_category, clean_country

CLEAN_PURCHASE_COLUMNS = [
    "transaction_id",
    "customer_id",
    "transaction_date",
    "order_value",
    "items_count",
    "category",
    "loaded_at",
]

CURRENT_SHOPPER_COLUMNS = ["customer_id", "name", "email", "signup_date", "country", "updated_at"]


def first_of_key(df: DataFrame, key: str | list[str], order: list[Column]) -> DataFrame:
    """Keep, per key, the row that comes first in ``order``.

    The row without a predecessor is the first.  Asking for row number 1 would
    make Spark sort every input split before the shuffle as well.  Few rows are
    repeats, so that sort drops little, and large splits spill in it.
    """
    w = Window.partitionBy(key).orderBy(*order)
    return df.withColumn("_before", F.lag(F.lit(1)).over(w)).where(F.col("_before").isNull()).drop("_before")


def latest_version(df: DataFrame, key: str, version_col: str) -> DataFrame:
    """Keep, per key, the row with the largest ``version_col``.

    Versions are unique per key (apart from exact copies), so the result does
    not depend on row order.
    """
    return first_of_key(df, key, [F.col(version_col).desc()])


def clean_purchases(purchases: DataFrame) -> DataFrame:
    """One current, valid row per order.

    Of each transaction_id's rows, the one with the latest loaded_at wins; the
    order is dropped if that row lacks customer_id, transaction_date or
    order_value (even when an earlier version was complete).  The category is
    trimmed and known names take their canonical spelling; null becomes
    ``UNKNOWN``.  Orders of unknown customers, zero and very large amounts are
    kept.
    """
    latest = latest_version(purchases.select(*CLEAN_PURCHASE_COLUMNS), "transaction_id", "loaded_at")
    valid = latest.where(
        F.col("customer_id").isNotNull()
        & F.col("transaction_date").isNotNull()
        & F.col("order_value").isNotNull()
    )
    return valid.withColumn("category", clean_category(F.col("category"))).select(*CLEAN_PURCHASE_COLUMNS)


def current_shoppers(shoppers: DataFrame) -> DataFrame:
    """The current record of each customer: the row with the latest updated_at.

    Values are kept as exported (nulls, case, white space); customers without
    orders and the shared guest account are kept.
    """
    return latest_version(shoppers.select(*CURRENT_SHOPPER_COLUMNS), "customer_id", "updated_at")


def standardize_countries(current: DataFrame) -> DataFrame:
    """Each raw country spelling with its canonical name and customer count.

    Columns: raw_country, country_clean, customers.  The canonical name does
    not depend on case or outer white space.
    """
    return (
        current.groupBy(F.col("country").alias("raw_country"))
        .agg(F.count(F.lit(1)).alias("customers"))
        .select("raw_country", clean_country(F.col("raw_country")).alias("country_clean"), "customers")
    )
