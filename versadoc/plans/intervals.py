"""The store's history as validity intervals: each version knows which later one ended it.

A read at any version is then a filter on two columns, without comparing the
versions of a document.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from versadoc.operators.ordered import following
from versadoc.operators.snapshot import distinct_versions
from versadoc.plans.bucket_table import BucketTable
from versadoc.plans.doc_table import clock_version
from versadoc.plans.migration import job_folder
from versadoc.plans.store import PINNED_VERSION
from versadoc.sources.tables import read_versions

BODY = ["collections", "content", "shard", "written_at"]
COLUMNS = ["uri", "valid_from", "valid_to", "loaded_by", "closed_by", *BODY]


def add_versions(table: BucketTable, versions: DataFrame, load: int) -> None:
    """Add a load of versions, all newer than those before it, and close the intervals that they end.

    Rows that no new version follows keep their values, and ended intervals
    are never written again.  A load that the table has already is left out.
    """
    if table.has(str(load)):
        return
    arriving = distinct_versions(versions).select("uri", F.col("version").alias("valid_from"), F.lit(load).alias("loaded_by"), *BODY)
    marks = versions.select("uri", F.col("version").alias("valid_from"), F.lit(load).alias("loaded_by")).distinct()
    held = table.current()
    buckets = [b for b in table.touched(versions) if b in held]
    if buckets:
        newest, oldest = table.read().agg(F.max("valid_from")).first()[0], versions.agg(F.min("version")).first()[0]
        if oldest <= newest:
            raise ValueError(f"version {oldest} is not above {newest}, the newest in the table")
        open_rows = table.read(buckets, past=False).drop("valid_to", "closed_by")
        followed = open_rows.join(marks.select("uri").distinct(), "uri", "left_semi").select("uri", "valid_from", "loaded_by")
        marks, arriving = marks.union(followed), arriving.unionByName(open_rows)
    # Only ids and versions are put in order; bodies move once, dealt by URI and version.
    ended = following(marks, "uri", "valid_from").select(
        "uri", "valid_from", F.col("following.valid_from").alias("valid_to"), F.col("following.loaded_by").alias("closed_by")
    )
    rows = arriving.join(ended, ["uri", "valid_from"], "left").select(*COLUMNS)
    table.write(str(load), rows, past=F.col("valid_to").isNotNull(), sort=("uri", "valid_from"))


def documents_as_of(table: BucketTable, version: int) -> DataFrame:
    """Every document as it stood at ``version``: a range filter that reaches the files."""
    at = F.lit(version)
    return table.read().where((F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (F.col("valid_to") > at)))


def version_intervals_job(spark: SparkSession, tables_dir: str, split_at: int = PINNED_VERSION) -> DataFrame:
    """Write the log's history in two loads, up to ``split_at`` and after it, to a new table; return the table."""
    table = BucketTable(spark, f"{job_folder(spark, 'version_intervals', tables_dir)}/run={clock_version()}")
    versions = read_versions(spark, tables_dir).select("uri", "version", *BODY)
    add_versions(table, versions.where(F.col("version") <= split_at), 1)
    add_versions(table, versions.where(F.col("version") > split_at), 2)
    return table.read().select(*COLUMNS)


# Reference SQL (DuckDB dialect) stating what the job returns.

VALIDITY_INTERVALS_SQL = f"""
WITH v AS (SELECT *, CASE WHEN version <= {PINNED_VERSION} THEN 1 ELSE 2 END AS load FROM doc_versions QUALIFY row_number() OVER (PARTITION BY uri, version) = 1)
SELECT uri, version AS valid_from, lead(version) OVER w AS valid_to, load AS loaded_by, lead(load) OVER w AS closed_by, collections, content, shard, written_at
FROM v WINDOW w AS (PARTITION BY uri ORDER BY version)"""
