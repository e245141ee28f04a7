"""Reading the tables a job works on.

A *tables folder* holds one Parquet dataset per table, named ``<table>.parquet``.
Readers return lazy DataFrames; column pruning and filters reach the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

#: Columns of a document version, in the order the library writes them.
DOCUMENT_COLUMNS = ("uri", "version", "collections", "content")


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from a tables folder."""
    return spark.read.parquet(table_path(tables_dir, name))


def read_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The document store's write log: one row per document version."""
    return read_table(spark, tables_dir, "doc_versions")


def read_layout(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Placement of shards (forests) on hosts."""
    return read_table(spark, tables_dir, "forest_layout")
