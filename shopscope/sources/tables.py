"""Readers of the raw tables, with fixed schemas and a clear error when missing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopscope.session import path_exists
from shopscope.sources.schemas import TABLE_SCHEMAS


class MissingInputError(FileNotFoundError):
    """An input table or folder does not exist."""


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one Parquet table of a data folder with its declared schema.

    Columns are selected and cast to the declared types, so a wider export
    still reads, and only the declared columns reach the plan (Parquet column
    pruning keeps the scan narrow).
    """
    path = table_path(folder, name)
    if not path_exists(spark, path):
        raise MissingInputError(f"input table not found: {path}")
    df = spark.read.parquet(path)
    schema = TABLE_SCHEMAS.get(name)
    if schema is None:
        return df
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
