"""Repairing stored documents: amounts sent as text become numbers, and only the documents changed are written back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from versadoc.functions.json_text import json_reason, parsed, string_member, with_number
from versadoc.operators.snapshot import latest_versions
from versadoc.plans.doc_table import DocumentTable, clock_version
from versadoc.plans.migration import job_folder
from versadoc.sources.tables import read_versions

#: A plain decimal number, as text; grouped digits and exponents are left for people to judge.
NUMBER_TEXT = r"^\s*(-?[0-9]+(?:\.[0-9]+)?)\s*$"
DOCUMENT = ["uri", "version", "collections", "content"]


def repaired_invoices(versions: DataFrame) -> DataFrame:
    """Current invoices whose top-level ``amount`` is a number in quotes, with the quotes removed.

    Returns uri, old_version, collections, content and amount.  The rest of
    the body keeps its text, so every other member is unchanged.  Repaired
    documents don't match again once they are their URI's newest version.
    """
    current = latest_versions(versions.select("uri", "version", "collections", "content")).withColumn("_doc", parsed("content"))
    number = F.regexp_extract(string_member(F.col("_doc"), "$.amount"), NUMBER_TEXT, 1)
    quoted = current.where(string_member(F.col("_doc"), "$.type") == "invoice").withColumn("_number", number).where("_number <> ''")
    valid = quoted.where(json_reason("content") == "ok")
    return valid.select(
        "uri", F.col("version").alias("old_version"), "collections", with_number("content", F.lit("amount"), "_number").alias("content"), F.col("_number").cast("double").alias("amount")
    )


def invoice_amount_repair_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Copy the write log to a document store and repair its invoices; returns the repaired documents."""
    folder = f"{job_folder(spark, 'invoice_amount_repair', tables_dir)}/run={clock_version()}"
    read_versions(spark, tables_dir).select(DOCUMENT).write.parquet(f"{folder}/store/log")
    return repair_store(spark, folder)


def repair_store(spark: SparkSession, folder: str) -> DataFrame:
    """Write repaired invoices of the store in ``folder`` back to it as one new version, greater than any in it, with a report of how many.

    The store is its write log and the versions that repairs have added, so
    another repair finds only what has come since.
    """
    table, log = DocumentTable(spark, f"{folder}/store/repaired"), spark.read.parquet(f"{folder}/store/log")
    stored = log.select(DOCUMENT)
    version = table.version_for("amounts", above=log.agg(F.max("version")).first()[0])
    if table.exists():
        stored = stored.union(table.read().where(F.col("version") != version).select(DOCUMENT))
    table.write_version(repaired_invoices(stored), version)
    written = table.read_version(version).select("uri", "old_version", "version", "collections", "content", "amount")
    spark.createDataFrame([(written.count(),)], "repaired long").coalesce(1).write.mode("overwrite").json(f"{folder}/report/load={version}")
    table.finish("amounts", version)
    return written
