"""Migrating relational tables into document tables.

``relational_migration_job`` and ``save_rows`` append one new version to a
target document table under the session's shared folder; the other functions
are the checks and encodings the migration is built from.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from versadoc.functions.encode import row_key, string_valued_json, typed_json
from versadoc.operators import collections, migration
from versadoc.plans.doc_table import DocumentTable
from versadoc.session import shared_folder
from versadoc.sources.jdbc import read_by_key_ranges
from versadoc.sources.tables import read_table

EMPLOYEE_KEY = "emp_id"
EMPLOYEE_TAG = "employees"


def _employees(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "employee_view")


def job_folder(spark: SparkSession, job: str, source: str) -> str:
    """Working folder of one job over one source, under the session's shared folder."""
    digest = hashlib.sha256(source.encode("utf-8")).hexdigest()[:16]
    return f"{shared_folder(spark)}/versadoc/{job}/{digest}"


def duplicate_key_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Employee keys occurring more than once or null, before migration."""
    return migration.key_report(_employees(spark, tables_dir), EMPLOYEE_KEY)


def write_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Outcome of migrating the employee view: written, rejected for a null key, dropped duplicates."""
    return migration.outcome_counts(_employees(spark, tables_dir), EMPLOYEE_KEY)


def dangling_manager_refs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Manager ids that name no employee row, with the number of rows pointing at each."""
    return migration.dangling_references(_employees(spark, tables_dir), EMPLOYEE_KEY, "manager_id")


def dept_code_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Department codes spelled more than one way (case, padding), before migration."""
    return migration.code_variants(_employees(spark, tables_dir), "dept_code")


def row_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each employee row's document URI, from its first column."""
    return _employees(spark, tables_dir).select(EMPLOYEE_KEY, row_key(EMPLOYEE_KEY).alias("uri"))


def rows_to_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each employee row as a flat JSON object of strings."""
    rows = _employees(spark, tables_dir)
    return rows.select(EMPLOYEE_KEY, "updated_at", string_valued_json(rows).alias("content"))


def rows_to_json_typed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each employee row as JSON keeping numbers, booleans, nulls, arrays and objects."""
    rows = _employees(spark, tables_dir)
    return rows.select(EMPLOYEE_KEY, "updated_at", typed_json(rows).alias("content"))


def migrate_rows(
    spark: SparkSession,
    rows: DataFrame,
    key: str,
    target: str,
    load: str,
    collection: str | Column | None = None,
    newest: str | None = None,
    rejects: str | None = None,
    report: str | None = None,
    transform: Callable[[DataFrame], DataFrame] | None = None,
    finish: bool = True,
) -> DataFrame:
    """Append ``rows`` to the document table at ``target`` as one new version; return the written documents.

    Rows with a null key go to ``rejects``; among rows sharing a key the newest
    by ``newest`` wins, ties to the greatest content.  ``report`` receives the
    written / rejected / duplicate counts.  Rerunning a ``load`` that was
    stopped replaces its version's documents, so each is there exactly once;
    after a finished load, the same name appends a new version.  ``transform``, if given, reshapes
    the rows before anything else (``rows.transform(transform)``).  Without
    ``finish``, the caller marks the load finished.

    ``collection`` is one tag for every document, or an array column of the
    rows giving each document its own tags (null and empty tags dropped).
    """
    if transform is not None:
        rows = rows.transform(transform)
    table = DocumentTable(spark, target)
    version = table.version_for(load)
    if rejects:
        rows.where(F.col(key).isNull()).write.mode("overwrite").parquet(f"{rejects}/load={version}")
    if isinstance(collection, Column):
        tagged = rows.withColumn("_tags", F.filter(collection, lambda t: t.isNotNull() & (t != "")))
        docs = migration.documents_from_rows(tagged, key, newest, tags="_tags")
        tags = F.coalesce(F.col("_tags"), F.array().cast("array<string>"))
    else:
        docs = migration.documents_from_rows(rows, key, newest)
        tags = F.array(F.lit(collection)) if collection else F.array().cast("array<string>")
    table.write_version(docs.select("uri", tags.alias("collections"), "content"), version)
    if report:
        migration.outcome_counts(rows, key).coalesce(1).write.mode("overwrite").json(f"{report}/load={version}")
    if finish:
        table.finish(load, version)
    return table.read_version(version).select("uri", "version", "collections", "content")


def jdbc_to_documents(
    spark: SparkSession,
    url: str,
    table: str,
    key: str,
    schema,
    target: str,
    collection: str | None = None,
    newest: str | None = None,
    slices: int = 8,
    properties: dict[str, str] | None = None,
    transform: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Migrate a relational table read over JDBC (in key ranges) into the document table at ``target``.

    Rejects and the report are kept beside the target; the load is named by
    URL and table, so rerunning it replaces its own version.
    """
    rows = read_by_key_ranges(spark, url, table, key, schema, slices=slices, properties=properties)
    return migrate_rows(
        spark,
        rows,
        key,
        target=target,
        load=f"jdbc:{url}:{table}:{collection}",
        collection=collection,
        newest=newest,
        rejects=f"{target}_rejects",
        report=f"{target}_report",
        transform=transform,
    )


def relational_migration_job(spark: SparkSession, tables_dir: str, collection: str = EMPLOYEE_TAG) -> DataFrame:
    """Migrate the employee view into a document table, tagged, with rejects and a report."""
    folder = job_folder(spark, "relational_migration", tables_dir)
    return migrate_rows(
        spark,
        _employees(spark, tables_dir),
        EMPLOYEE_KEY,
        target=f"{folder}/documents",
        load=f"employee_view:{tables_dir}:{collection}",
        collection=collection,
        newest="updated_at",
        rejects=f"{folder}/rejects",
        report=f"{folder}/report",
    )


def incremental_migration_job(spark: SparkSession, tables_dir: str, since: str = "2026-04-01T00:00:00Z", collection: str = EMPLOYEE_TAG) -> DataFrame:
    """Load the employee rows updated before ``since``, then all others as a newer version; returns what each ``load`` wrote.

    Both loads are marked finished at the end, so a rerun after a stop
    replaces what the stopped run had written.
    """
    folder = job_folder(spark, "incremental_migration", tables_dir)
    rows, earlier = _employees(spark, tables_dir), F.coalesce(F.col("updated_at") < F.lit(since).cast("timestamp"), F.lit(False))
    loads = []
    for number, part in ((1, rows.where(earlier)), (2, rows.where(~earlier))):
        written = migrate_rows(
            spark, part, EMPLOYEE_KEY, f"{folder}/documents", f"load {number}", collection, "updated_at", f"{folder}/rejects", f"{folder}/report", finish=False
        )
        updated = F.concat(F.get_json_object("content", "$.updated_at"), F.lit("Z")).try_cast("timestamp")
        loads.append(written.select("uri", F.lit(number).alias("load"), "version", "collections", "content", updated.alias("updated_at")))
    table = DocumentTable(spark, f"{folder}/documents")
    # The later load first: if only one is marked, the next run's second load is still the newer one.
    for load in ("load 2", "load 1"):
        table.finish(load, table.version_for(load))
    return loads[0].union(loads[1])


def tagged_load_count(spark: SparkSession, tables_dir: str, collection: str = "en") -> DataFrame:
    """Save the ``documents`` table as documents tagged by language and source, then count one collection.

    Each row becomes a string-valued document keyed by ``doc_id`` with tags
    ``[lang, source]``; the count is taken as of the version the load wrote.
    """
    folder = job_folder(spark, "tagged_load", tables_dir)
    rows = read_table(spark, tables_dir, "documents")
    written = migrate_rows(
        spark,
        rows,
        "doc_id",
        target=f"{folder}/documents",
        load=f"documents:{tables_dir}",
        collection=F.array(F.col("lang"), F.col("source")),
    )
    version = written.agg(F.max("version")).first()[0]
    return collections.collection_count(DocumentTable(spark, f"{folder}/documents").read(), collection, version)


def save_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write every credit application as one string-valued document keyed by its first column."""
    folder = job_folder(spark, "save_rows", tables_dir)
    return migrate_rows(
        spark,
        read_table(spark, tables_dir, "credit_ratings"),
        "rating_id",
        target=f"{folder}/documents",
        load=f"credit_ratings:{tables_dir}",
    )


# Reference SQL (DuckDB dialect) stating what the checks above return.

DUPLICATE_KEYS_SQL = """
SELECT emp_id, count(*) AS rows,
       count(DISTINCT (emp_id, first_name, last_name, email, dept_code, job_title, salary, hire_date, manager_id,
                       is_active, phone, skills, home_address, notes, updated_at)) AS distinct_rows,
       min(updated_at) AS first_updated, max(updated_at) AS last_updated
FROM employee_view GROUP BY emp_id HAVING count(*) >= 2 OR emp_id IS NULL"""

MIGRATION_OUTCOME_SQL = """
SELECT 'written' AS status, count(DISTINCT emp_id) AS rows FROM employee_view
UNION ALL SELECT 'rejected_null_key', count(*) FILTER (WHERE emp_id IS NULL) FROM employee_view
UNION ALL SELECT 'duplicate_dropped', count(emp_id) - count(DISTINCT emp_id) FROM employee_view"""

ROW_KEYS_SQL = "SELECT emp_id, CAST(emp_id AS VARCHAR) AS uri FROM employee_view"

EMPLOYEE_ROWS_SQL = "SELECT * FROM employee_view"

DANGLING_MANAGERS_SQL = """
SELECT manager_id, count(*) AS referencing_rows FROM employee_view
WHERE manager_id IS NOT NULL AND manager_id NOT IN (SELECT emp_id FROM employee_view WHERE emp_id IS NOT NULL)
GROUP BY manager_id"""

CODE_SPELLINGS_SQL = """
SELECT normalised, list_sort(list(spelling)) AS spellings, sum(n) AS rows
FROM (SELECT upper(trim(dept_code, ' 	

')) AS normalised, dept_code AS spelling, count(*) AS n
      FROM employee_view WHERE dept_code IS NOT NULL GROUP BY 1, 2)
GROUP BY normalised HAVING count(*) > 1"""
