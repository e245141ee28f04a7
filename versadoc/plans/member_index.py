"""Finding documents by members that are kept as typed columns beside their bodies.

Rows lie sorted by these members, so a predicate on them skips the pages of
other documents, their bodies included.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from versadoc.functions.json_text import json_reason, member, parsed, string_member, strip_padding
from versadoc.operators.documents import decimal_amount
from versadoc.operators.snapshot import latest_versions
from versadoc.plans.bucket_table import BucketTable
from versadoc.plans.doc_table import clock_version
from versadoc.plans.migration import job_folder
from versadoc.sources.tables import read_versions

#: Indexed members with their places in a body; ``amount`` is added as a decimal.
TEXT_MEMBERS = {"type": "$.type", "status": "$.status", "country": "$.customer.country", "currency": "$.currency"}
MEMBERS = (*TEXT_MEMBERS, "amount")
DOCUMENT = ["uri", "version", "content"]


def with_members(documents: DataFrame) -> DataFrame:
    """Add the indexed members; null where missing, of another kind, or in a body that is no valid object."""
    is_object = (json_reason("content") == "ok") & (F.substring(strip_padding("content"), 1, 1) == "{")
    read = documents.withColumn("_doc", F.when(is_object, parsed("content")))
    texts = [string_member(F.col("_doc"), place).alias(name) for name, place in TEXT_MEMBERS.items()]
    return read.select(*documents.columns, *texts, decimal_amount(member(F.col("_doc"), "$.amount")).alias("amount"))


def index_versions(table: BucketTable, versions: DataFrame, load: str) -> None:
    """Add a load of versions; each document keeps only its greatest one, whatever order loads come in."""
    if table.has(load):
        return
    arriving, held = with_members(latest_versions(versions.select(DOCUMENT))), table.current()
    buckets = [b for b in table.touched(versions) if b in held] if held else []
    rows = latest_versions(table.read(buckets).unionByName(arriving)) if buckets else arriving
    table.write(load, rows, sort=MEMBERS)


def find_documents(table: BucketTable, where: Column) -> DataFrame:
    """Current documents for which ``where``, a condition on the indexed members, holds."""
    return table.read().where(where)


def member_index_job(
    spark: SparkSession,
    tables_dir: str,
    doc_type: str = "invoice",
    statuses: tuple[str, ...] = ("open", "draft"),
    countries: tuple[str, ...] = ("DE", "FR"),
    amounts: tuple[int, int] = (1000, 5000),
) -> DataFrame:
    """Index the log's documents by their members, then find invoices by status, country and amount."""
    table = BucketTable(spark, f"{job_folder(spark, 'member_index', tables_dir)}/run={clock_version()}")
    index_versions(table, read_versions(spark, tables_dir), "log")
    least, below = (F.lit(amount).cast("decimal(18,2)") for amount in amounts)
    where = (F.col("type") == doc_type) & F.col("status").isin(*statuses) & F.col("country").isin(*countries)
    found = find_documents(table, where & (F.col("amount") >= least) & (F.col("amount") < below))
    return found.select("uri", "version", "status", "country", "amount", "content")
