"""Migrating employees into documents that hold everyone above them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from versadoc.functions.encode import row_key, string_valued_json, typed_json
from versadoc.operators.hierarchy import superiors
from versadoc.operators.migration import keep_one_per_key
from versadoc.plans.doc_table import DocumentTable
from versadoc.plans.migration import EMPLOYEE_KEY, EMPLOYEE_TAG, job_folder
from versadoc.session import shared_folder
from versadoc.sources.tables import read_table

PERSON = ["first_name", "last_name", "job_title"]


def current_employees(rows: DataFrame) -> DataFrame:
    """One row per employee: the newest, and of equally new ones the one whose document text is greatest."""
    keyed = rows.where(F.col(EMPLOYEE_KEY).isNotNull()).withColumn("_text", string_valued_json(rows))
    return keep_one_per_key(keyed, EMPLOYEE_KEY, [F.col("updated_at").desc_nulls_last(), F.col("_text").desc()]).drop("_text")


def org_documents_job(spark: SparkSession, tables_dir: str, collection: str = EMPLOYEE_TAG) -> DataFrame:
    """Append a document per employee with the chain of managers, as one new version.

    Employees in or below a cycle of managers, and rows without a key, go to
    ``rejects``.  ``team_size`` counts the documents whose chain holds the employee.
    """
    folder = job_folder(spark, "org_documents", tables_dir)
    shared_folder(spark)
    rows = read_table(spark, tables_dir, "employee_view")
    employees = current_employees(rows).checkpoint()
    found = superiors(employees, EMPLOYEE_KEY, "manager_id", PERSON)
    teams = found.where("not endless").select(F.explode(f"chain.{EMPLOYEE_KEY}").alias(EMPLOYEE_KEY)).groupBy(EMPLOYEE_KEY).agg(F.count(F.lit(1)).alias("team_size"))

    table, load = DocumentTable(spark, f"{folder}/documents"), f"organisation:{collection}"
    version = table.version_for(load)
    endless = employees.join(found.where("endless").select(EMPLOYEE_KEY), EMPLOYEE_KEY).select(*rows.columns, F.lit("management cycle").alias("reason"))
    rejects = endless.union(rows.where(F.col(EMPLOYEE_KEY).isNull()).withColumn("reason", F.lit("no key")))
    rejects.write.mode("overwrite").parquet(f"{folder}/rejects/load={version}")

    placed = employees.join(found.where("not endless"), EMPLOYEE_KEY).join(teams, EMPLOYEE_KEY, "left")
    documents = placed.select(
        row_key(EMPLOYEE_KEY).alias("uri"),
        F.array(F.lit(collection)).alias("collections"),
        typed_json(employees, more=[F.col("chain")]).alias("content"),
        F.col(f"chain.{EMPLOYEE_KEY}").alias("chain"),
        F.coalesce("team_size", F.lit(0).cast("long")).alias("team_size"),
    )
    table.write_version(documents, version)
    written = table.read_version(version).select("uri", "version", "collections", "content", "chain", "team_size")
    counts = (written.count(), spark.read.schema(rejects.schema).parquet(f"{folder}/rejects/load={version}").count())
    spark.createDataFrame([counts], "written long, rejected long").coalesce(1).write.mode("overwrite").json(f"{folder}/report/load={version}")
    table.finish(load, version)
    return written
