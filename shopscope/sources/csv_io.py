"""CSV exports and readers in the project's exchange format.

Files are UTF-8 with one header row per file, timestamps written
``yyyy-MM-dd HH:mm:ss``, nulls and empty strings as empty fields, and fields
holding the delimiter, a quote or a line break quoted with inner quotes
doubled.  Leading and trailing spaces are kept.  Readers always use the fixed
schema, check the header names and fail on a malformed row.  Files are split over
several tasks, except those with a line break inside a field.
"""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopscope.session import path_exists
from shopscope.sources.schemas import (
    CSV_TIMESTAMP_FORMAT,
    CUSTOMER_CSV_COLUMNS,
    SEGMENT_CSV_COLUMNS,
    TRANSACTION_CSV_COLUMNS,
    csv_schema,
)
from shopscope.sources.tables import MissingInputError

_WRITE_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": CSV_TIMESTAMP_FORMAT,
    "timestampFormat": CSV_TIMESTAMP_FORMAT,
    "lineSep": "\n",
}

_READ_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    "mode": "FAILFAST",
    "enforceSchema": "false",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": CSV_TIMESTAMP_FORMAT,
}


def write_csv(df: DataFrame, columns, path: str) -> None:
    """Write ``df`` with the CSV header names of ``columns``, replacing ``path``."""
    out = df.select([F.col(name).alias(header) for header, name, _ in columns])
    out.write.mode("overwrite").options(**_WRITE_OPTIONS).csv(path)


def files_by_line_breaks(spark: SparkSession, path: str) -> tuple[list[str], list[str]]:
    """The CSV files below ``path`` without and with line breaks inside quoted fields.

    Quotes come in pairs in every record, so a line with an odd number of them is
    not a whole one.  The lines are counted where they lie; only file names are
    returned.
    """
    odd = F.regexp_count("value", F.lit('"')) % 2
    files = spark.read.text(path).select(F.col("_metadata.file_path").alias("file"), odd.alias("odd")).groupBy(
        "file").agg(F.max("odd").alias("odd")).collect()
    return tuple(sorted(unquote(r.file) for r in files if r.odd == broken) for broken in (0, 1))


def read_csv(spark: SparkSession, columns, path: str) -> DataFrame:
    """Read headered CSV files with the fixed schema; our column names in the result."""
    if not path_exists(spark, path):
        raise MissingInputError(f"CSV input not found: {path}")

    def rows(paths, whole_files: bool) -> DataFrame:
        return spark.read.schema(csv_schema(columns)).options(**_READ_OPTIONS, multiLine=whole_files).csv(paths)

    whole, broken = files_by_line_breaks(spark, path)
    raw = rows(whole if broken and whole else path, bool(broken) and not whole)
    if broken and whole:
        raw = raw.unionByName(rows(broken, True))
    return raw.select([F.col(header).alias(name) for header, name, _ in columns])


def write_transactions(clean: DataFrame, path: str) -> None:
    """Export orders as transaction CSV, ordered by date then id across part files.

    The global sort range-partitions the rows, so part files in name order
    hold consecutive date ranges; no single task holds all rows.
    """
    ordered = clean.orderBy(F.col("transaction_date").asc(), F.col("transaction_id").asc())
    write_csv(ordered, TRANSACTION_CSV_COLUMNS, path)


def read_transactions(spark: SparkSession, path: str) -> DataFrame:
    return read_csv(spark, TRANSACTION_CSV_COLUMNS, path)


def write_customers(customers: DataFrame, path: str) -> None:
    """Export customer records as customer CSV."""
    write_csv(customers, CUSTOMER_CSV_COLUMNS, path)


def read_customers(spark: SparkSession, path: str) -> DataFrame:
    return read_csv(spark, CUSTOMER_CSV_COLUMNS, path)


def write_segments(segments: DataFrame, path: str) -> None:
    """Write the segmented customer table (15 columns) as customer_rfm_segments CSV.

    Counts are integer columns, so they are written as integers; spend keeps
    two decimals.
    """
    write_csv(segments, SEGMENT_CSV_COLUMNS, path)


def read_segments(spark: SparkSession, path: str) -> DataFrame:
    return read_csv(spark, SEGMENT_CSV_COLUMNS, path)
