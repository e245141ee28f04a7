"""Orders as nested documents: each order with its customer and its lines in one JSON body."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from versadoc.functions.encode import TYPED_JSON_OPTIONS, utc_wall_clock
from versadoc.plans.doc_table import DocumentTable
from versadoc.plans.migration import job_folder
from versadoc.sources.tables import read_table


def _members(rows: DataFrame) -> list[Column]:
    """All columns under their names, timestamps as UTC wall-clock times."""
    value = lambda f: utc_wall_clock(F.col(f"`{f.name}`")) if isinstance(f.dataType, T.TimestampType) else F.col(f"`{f.name}`")
    return [value(f).alias(f.name) for f in rows.schema]


def order_documents(orders: DataFrame, customers: DataFrame, lines: DataFrame) -> DataFrame:
    """One document per order: uri, content, ``customer_name`` and ``line_count``.

    ``content`` holds the order's columns, its ``customer`` (null if unknown)
    and its ``lines`` (empty if it has none), repeated lines included.
    """
    buyers = customers.select(F.col("c_custkey").alias("_buyer"), F.struct(*_members(customers)).alias("customer"))
    # Lines meet by order before they are collected: lists collected earlier take more room and spill.
    bought = lines.repartition("l_orderkey").groupBy(F.col("l_orderkey").alias("_order")).agg(F.collect_list(F.struct(*_members(lines))).alias("lines"))
    joined = orders.join(buyers, F.col("o_custkey") == F.col("_buyer"), "left").join(bought, F.col("o_orderkey") == F.col("_order"), "left")
    every = F.coalesce("lines", F.array().cast(bought.schema["lines"].dataType))
    return joined.select(
        F.col("o_orderkey").cast("string").alias("uri"),
        F.to_json(F.struct(*_members(orders), F.col("customer"), every.alias("lines")), TYPED_JSON_OPTIONS).alias("content"),
        F.col("customer.c_name").alias("customer_name"),
        F.size(every).cast("long").alias("line_count"),
    )


def lines_without_order(lines: DataFrame, orders: DataFrame, folder: str) -> DataFrame:
    """The lines that name no order, repeated ones included.

    Only keys are compared with the orders.  The unknown ones are kept in a new
    folder below ``folder``, so that Spark knows their size and can broadcast
    them to the lines, which then stay in place.
    """
    path = f"{folder}/{uuid.uuid4().hex}"
    keys = lines.select(F.col("l_orderkey").alias("_unknown")).distinct()
    keys.join(orders, F.col("_unknown") == F.col("o_orderkey"), "left_anti").write.parquet(path)
    unknown = lines.sparkSession.read.schema(keys.schema).parquet(path)
    return lines.join(unknown, F.col("l_orderkey").eqNullSafe(F.col("_unknown")), "left_semi")


def order_documents_job(spark: SparkSession, tables_dir: str, collection: str = "orders") -> DataFrame:
    """Append every order as one nested document, tagged ``collection``, with orphaned lines in ``rejects`` and a report."""
    folder = job_folder(spark, "order_documents", tables_dir)
    orders, customers, lines = (read_table(spark, tables_dir, name) for name in ("orders", "customer", "lineitem"))
    table, load = DocumentTable(spark, f"{folder}/documents"), f"orders:{collection}"
    version = table.version_for(load)
    orphans = lines_without_order(lines, orders, f"{folder}/unknown_orders")
    orphans.write.mode("overwrite").parquet(f"{folder}/rejects/load={version}")
    table.write_version(order_documents(orders, customers, lines).withColumn("collections", F.array(F.lit(collection))), version)
    written = table.read_version(version).select("uri", "version", "collections", "content", "customer_name", "line_count")
    counts = (written.count(), spark.read.schema(lines.schema).parquet(f"{folder}/rejects/load={version}").count())
    spark.createDataFrame([counts], "written long, lines_rejected long").coalesce(1).write.mode("overwrite").json(f"{folder}/report/load={version}")
    table.finish(load, version)
    return written
