"""Fixed schemas of the raw exports, the landed CSV files and the loaded tables.

Schemas are always declared, never inferred, so a changed export fails loudly
instead of silently changing a column type.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Raw order export rows as loaded.
PURCHASES = T.StructType([
    T.StructField("transaction_id", T.StringType()),
    T.StructField("customer_id", T.StringType()),
    T.StructField("transaction_date", T.TimestampNTZType()),
    T.StructField("order_value", T.DecimalType(10, 2)),
    T.StructField("items_count", T.IntegerType()),
    T.StructField("category", T.StringType()),
    T.StructField("loaded_at", T.TimestampNTZType()),
    T.StructField("source_file", T.StringType()),
])

# Raw customer export rows; a customer may have several versions.
SHOPPERS = T.StructType([
    T.StructField("customer_id", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("email", T.StringType()),
    T.StructField("signup_date", T.TimestampNTZType()),
    T.StructField("country", T.StringType()),
    T.StructField("updated_at", T.TimestampNTZType()),
])

# Lines of newly landed CSV export files.
LANDING_LINES = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_number", T.LongType()),
    T.StructField("line", T.StringType()),
    T.StructField("received_at", T.TimestampNTZType()),
])

# Day calendar.
CALENDAR_DAYS = T.StructType([
    T.StructField("cal_date", T.DateType()),
    T.StructField("month_start", T.DateType()),
    T.StructField("cal_year", T.IntegerType()),
    T.StructField("cal_month", T.IntegerType()),
    T.StructField("cal_quarter", T.IntegerType()),
    T.StructField("month_label", T.StringType()),
    T.StructField("weekday", T.IntegerType()),
    T.StructField("is_weekend", T.BooleanType()),
])

# Discounts and refunds on orders.
ORDER_ADJUSTMENTS = T.StructType([
    T.StructField("adjustment_id", T.StringType()),
    T.StructField("transaction_id", T.StringType()),
    T.StructField("kind", T.StringType()),
    T.StructField("amount", T.DecimalType(10, 2)),
    T.StructField("booked_at", T.TimestampNTZType()),
    T.StructField("loaded_at", T.TimestampNTZType()),
])

# Customers' choices about being contacted.
CONTACT_CHOICES = T.StructType([
    T.StructField("customer_id", T.StringType()),
    T.StructField("chosen_at", T.TimestampNTZType()),
    T.StructField("opted_out", T.BooleanType()),
    T.StructField("source", T.StringType()),
])

TABLE_SCHEMAS = {
    "purchases": PURCHASES,
    "shoppers": SHOPPERS,
    "landing_lines": LANDING_LINES,
    "calendar_days": CALENDAR_DAYS,
    "order_adjustments": ORDER_ADJUSTMENTS,
    "contact_choices": CONTACT_CHOICES,
}

# One current, valid row per order (the order fact table before loading).
CLEAN_PURCHASES = T.StructType([
    T.StructField("transaction_id", T.StringType()),
    T.StructField("customer_id", T.StringType()),
    T.StructField("transaction_date", T.TimestampNTZType()),
    T.StructField("order_value", T.DecimalType(10, 2)),
    T.StructField("items_count", T.IntegerType()),
    T.StructField("category", T.StringType()),
    T.StructField("loaded_at", T.TimestampNTZType()),
])

# Transaction CSV layout: header names and our column names, in file order.
TRANSACTION_CSV_COLUMNS = [
    ("TransactionID", "transaction_id", T.StringType()),
    ("CustomerID", "customer_id", T.StringType()),
    ("TransactionDate", "transaction_date", T.TimestampNTZType()),
    ("OrderValue", "order_value", T.DecimalType(10, 2)),
    ("ItemsCount", "items_count", T.IntegerType()),
    ("Category", "category", T.StringType()),
]

# Customer CSV layout: header names and our column names, in file order.
CUSTOMER_CSV_COLUMNS = [
    ("CustomerID", "customer_id", T.StringType()),
    ("Name", "name", T.StringType()),
    ("Email", "email", T.StringType()),
    ("SignupDate", "signup_date", T.TimestampNTZType()),
    ("Country", "country", T.StringType()),
]

# The processed customer dimension (dim_customers_processed) and its CSV headers.
SEGMENT_CSV_COLUMNS = [
    ("CustomerID", "customer_id", T.StringType()),
    ("Name", "name", T.StringType()),
    ("Email", "email", T.StringType()),
    ("SignupDate", "signup_date", T.TimestampNTZType()),
    ("Country", "country", T.StringType()),
    ("Recency", "recency_days", T.IntegerType()),
    ("Frequency", "frequency_orders", T.IntegerType()),
    ("Monetary", "monetary_spend", T.DecimalType(12, 2)),
    ("R_Score", "r_score", T.IntegerType()),
    ("F_Score", "f_score", T.IntegerType()),
    ("M_Score", "m_score", T.IntegerType()),
    ("RFM_Cell", "rfm_cell", T.StringType()),
    ("RFM_Score", "rfm_score", T.IntegerType()),
    ("Cluster", "kmeans_cluster", T.IntegerType()),
    ("Customer_Segment", "customer_segment", T.StringType()),
]

CUSTOMER_SEGMENTS = T.StructType([T.StructField(name, dtype) for _, name, dtype in SEGMENT_CSV_COLUMNS])

# Declared string length limits of the star schema, in characters.
DIM_MAX_LENGTHS = {"customer_id": 10, "name": 100, "email": 100, "country": 50}
FACT_MAX_LENGTHS = {"transaction_id": 10, "customer_id": 10, "category": 50}

# Text layout of timestamps in every CSV file.
CSV_TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss"


def csv_schema(columns) -> T.StructType:
    """Schema with the CSV header names, for reading headered files."""
    return T.StructType([T.StructField(header, dtype) for header, _, dtype in columns])
