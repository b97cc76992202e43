"""Ingestion of landed CSV export files, accepting or rejecting each file whole.

Landed files arrive as a table of text lines (file_name, line_number, line,
received_at).  Every line is parsed by Spark's CSV parser (``from_csv``)
with the fixed schema of its file kind; a corrupt-record column catches a
wrong number of fields or a value that does not parse, and explicit pattern
checks catch what the parser would accept too leniently (a timestamp not
exactly ``yyyy-MM-dd HH:mm:ss``, an amount with more than two decimals).  A
file with a bad header or any bad line is rejected whole; its bad lines go to
a quarantine table with their reasons.  The list of rejected files is small
(one entry per file) and is removed from the lines by an anti-join.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopscope.session import path_exists
from shopscope.sources.schemas import CSV_TIMESTAMP_FORMAT, LANDING_LINES
from shopscope.sources.tables import MissingInputError

_TIMESTAMP_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"
# A decimal(10,2) amount: at most 8 integer digits and 2 decimals.
_AMOUNT_PATTERN = r"^-?\d{1,8}(\.\d{1,2})?$"
_INTEGER_PATTERN = r"^[+-]?\d+$"

_CSV_OPTIONS = {
    "quote": '"',
    "escape": '"',
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": "_corrupt",
    "timestampNTZFormat": CSV_TIMESTAMP_FORMAT,
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


@dataclass(frozen=True)
class FileKind:
    """A landed file kind: name prefix, header and typed fields in file order."""

    prefix: str
    header: str
    fields: tuple  # (header name, column name, SQL type)

    def typed_ddl(self) -> str:
        return ", ".join(f"`{h}` {t}" for h, _, t in self.fields) + ", _corrupt STRING"

    def text_ddl(self) -> str:
        return ", ".join(f"`{h}` STRING" for h, _, _ in self.fields) + ", _corrupt STRING"


TRANSACTION_FILES = FileKind(
    prefix="raw_transactions_",
    header="TransactionID,CustomerID,TransactionDate,OrderValue,ItemsCount,Category",
    fields=(
        ("TransactionID", "transaction_id", "STRING"),
        ("CustomerID", "customer_id", "STRING"),
        ("TransactionDate", "transaction_date", "TIMESTAMP_NTZ"),
        ("OrderValue", "order_value", "DECIMAL(10,2)"),
        ("ItemsCount", "items_count", "INT"),
        ("Category", "category", "STRING"),
    ),
)

CUSTOMER_FILES = FileKind(
    prefix="dim_customers_",
    header="CustomerID,Name,Email,SignupDate,Country",
    fields=(
        ("CustomerID", "customer_id", "STRING"),
        ("Name", "name", "STRING"),
        ("Email", "email", "STRING"),
        ("SignupDate", "signup_date", "TIMESTAMP_NTZ"),
        ("Country", "country", "STRING"),
    ),
)


def read_landing_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the landed-lines table at ``path`` with its fixed schema; fail if missing."""
    if not path_exists(spark, path):
        raise MissingInputError(f"landing location not found: {path}")
    df = spark.read.schema(LANDING_LINES).parquet(path)
    return df.select([F.col(f.name).cast(f.dataType) for f in LANDING_LINES.fields])


def _line_problems(kind: FileKind) -> list:
    """(condition, reason) pairs that make a data line malformed."""
    problems = [(F.col("_wrong_count"), "wrong number of fields or bad quoting")]
    for header, _, sql_type in kind.fields:
        raw = F.col(f"_text.`{header}`")
        typed = F.col(f"_typed.`{header}`")
        present = raw.isNotNull() & (raw != "")
        if sql_type == "TIMESTAMP_NTZ":
            bad = present & (~raw.rlike(_TIMESTAMP_PATTERN) | typed.isNull())
        elif sql_type.startswith("DECIMAL"):
            bad = present & (~raw.rlike(_AMOUNT_PATTERN) | typed.isNull())
        elif sql_type == "INT":
            bad = present & (~raw.rlike(_INTEGER_PATTERN) | typed.isNull())
        else:
            continue
        problems.append((~F.col("_wrong_count") & bad, f"bad {header}"))
    return problems


@dataclass
class IngestResult:
    accepted: DataFrame  # typed rows of accepted files
    quarantine: DataFrame  # file_name, line_number, reason, line of rejected files
    rejected_files: DataFrame  # file_name of every rejected file


def check_lines(lines: DataFrame, kind: FileKind) -> DataFrame:
    """Parse and check every line of the files of one kind, line by line.

    Output: file_name, line_number, line, received_at, header_ok (line 1 with
    the exact header, else null), the typed fields and ``problems`` (reasons
    the line is malformed; empty when fine).  Empty lines are dropped.  The
    check looks at one line at a time, so it can run on any slice of the
    lines, such as one micro-batch.
    """
    files = lines.where(F.col("file_name").startswith(kind.prefix))
    header = files.where(F.col("line_number") == 1).select(
        "file_name", "line_number", "line", "received_at",
        (F.col("line") == F.lit(kind.header)).alias("header_ok"),
        *[F.lit(None).cast(t.lower() if t != "TIMESTAMP_NTZ" else "timestamp_ntz").alias(name)
          for _, name, t in kind.fields],
        F.when(F.col("line") != F.lit(kind.header), F.array(F.lit("bad header")))
        .otherwise(F.array().cast("array<string>")).alias("problems"),
    )
    data = files.where((F.col("line_number") > 1) & (F.col("line") != ""))
    parsed = data.select(
        "file_name", "line_number", "line", "received_at",
        F.from_csv(F.col("line"), kind.typed_ddl(), _CSV_OPTIONS).alias("_typed"),
        F.from_csv(F.col("line"), kind.text_ddl(), _CSV_OPTIONS).alias("_text"),
    )
    # The all-text parse fails only on a field count other than the schema's (or bad quoting).
    parsed = parsed.withColumn("_wrong_count", F.col("_text._corrupt").isNotNull())
    problems = F.array_compact(F.array(*[F.when(cond, F.lit(reason)) for cond, reason in _line_problems(kind)]))
    checked = parsed.select(
        "file_name", "line_number", "line", "received_at",
        F.lit(None).cast("boolean").alias("header_ok"),
        *[
            (F.nullif(F.col(f"_typed.`{h}`"), F.lit("")) if t == "STRING" else F.col(f"_typed.`{h}`")).alias(name)
            for h, name, t in kind.fields
        ],
        problems.alias("problems"),
    )
    return header.unionByName(checked)


def decide_files(checked: DataFrame, kind: FileKind) -> IngestResult:
    """Accept or reject each file whole from its checked lines.

    A file is accepted when its line 1 is the exact header and no line has a
    problem.  The rejected-file list has one row per file and is removed
    from the lines with an anti-join.
    """
    all_files = checked.select("file_name").distinct()
    good_header = checked.where(F.col("header_ok")).select("file_name").distinct()
    missing_header = all_files.join(good_header, "file_name", "left_anti").select(
        "file_name", F.lit(1).cast("long").alias("line_number"), F.lit("bad header").alias("reason"),
        F.lit(None).cast("string").alias("line"),
    )
    bad_lines = checked.where((F.size("problems") > 0) & F.col("header_ok").isNull()).select(
        "file_name", "line_number", F.array_join("problems", "; ").alias("reason"), "line"
    )
    quarantine = missing_header.unionByName(bad_lines)
    rejected = quarantine.select("file_name").distinct()
    accepted = (
        checked.where(F.col("header_ok").isNull())
        .join(rejected, "file_name", "left_anti")
        .select("file_name", "line_number", *[name for _, name, _ in kind.fields], "received_at")
    )
    return IngestResult(accepted=accepted, quarantine=quarantine, rejected_files=rejected)


def parse_landed_files(lines: DataFrame, kind: FileKind) -> IngestResult:
    """Parse the landed files of one kind; accept or reject each file whole."""
    return decide_files(check_lines(lines, kind), kind)


def ingest_landed_files(spark: SparkSession, landing_path: str, kind: FileKind, staging_path: str,
                        quarantine_path: str) -> DataFrame:
    """Ingest one kind of landed file: write accepted rows and the quarantine.

    Fails when the landing location is missing.  Accepted rows go to the
    staging table at ``staging_path`` and the bad lines of rejected files (with
    reasons) to ``quarantine_path``; both are replaced.  Returns the staging
    table as written.
    """
    lines = read_landing_lines(spark, landing_path)
    # Both outputs read the checked lines; keep them for the two writes.
    checked = check_lines(lines, kind).persist(StorageLevel.MEMORY_AND_DISK)
    result = decide_files(checked, kind)
    result.quarantine.write.mode("overwrite").parquet(quarantine_path)
    result.accepted.write.mode("overwrite").parquet(staging_path)
    checked.unpersist()
    return spark.read.parquet(staging_path)
