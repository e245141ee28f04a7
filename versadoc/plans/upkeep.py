"""Looking after a document store: verified exports, compaction, balanced shards and late writes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from versadoc.operators import batching, history, snapshot
from versadoc.plans.doc_table import clock_version
from versadoc.plans.migration import job_folder
from versadoc.plans.store import PINNED_VERSION
from versadoc.sources.tables import read_layout, read_table, read_versions


def export_completeness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that finished exports lack, hold at another version than their snapshot, or shouldn't hold."""
    runs, records = (read_table(spark, tables_dir, name) for name in ("export_runs", "export_records"))
    return snapshot.export_gaps(runs, records, read_versions(spark, tables_dir))


def shard_rebalance_plan(spark: SparkSession, tables_dir: str, batch_size: int = batching.DEFAULT_BATCH_SIZE) -> DataFrame:
    """Shards above their host's even share of bytes, with the fewest export batches that must move away."""
    return batching.rebalance_plan(read_versions(spark, tables_dir), read_layout(spark, tables_dir), batch_size)


def arrival_lateness_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Arrivals per whole hour of delay, to choose how much lateness a stream should allow."""
    return history.lateness_profile(read_table(spark, tables_dir, "doc_arrivals"))


def store_compaction_job(spark: SparkSession, tables_dir: str, oldest_pin: int = PINNED_VERSION) -> DataFrame:
    """Write a copy of the write log without the versions that no reader can still ask for.

    The copy goes to a new folder on every run and the log itself stays
    readable.  Rows kept and dropped are reported as JSON beside the copy.
    """
    versions = read_versions(spark, tables_dir)
    folder = f"{job_folder(spark, 'store_compaction', tables_dir)}/run={clock_version()}"
    columns = ["uri", "version", "collections", "content", "shard", "written_at"]
    snapshot.compacted(versions.select(*columns), oldest_pin).write.parquet(f"{folder}/documents")
    kept = spark.read.parquet(f"{folder}/documents")
    counts = (kept.count(), versions.count())
    spark.createDataFrame([(counts[0], counts[1] - counts[0])], "kept long, dropped long").coalesce(1).write.json(f"{folder}/report")
    return kept


# Reference SQL (DuckDB dialect) stating what the functions above return.

EXPORT_GAPS_SQL = """
WITH held AS (SELECT r.export_name, r.collection, d.uri, d.version, d.collections FROM export_runs r JOIN doc_versions d ON d.version <= r.as_of_version
              QUALIFY row_number() OVER (PARTITION BY r.export_name, d.uri ORDER BY d.version DESC) = 1),
     e AS (SELECT export_name, uri, version FROM held WHERE list_contains(collections, collection)),
     x AS (SELECT export_name, uri, list_sort(list(DISTINCT version)) AS versions FROM export_records
           WHERE export_name IN (SELECT export_name FROM export_runs) GROUP BY ALL)
SELECT export_name, uri, e.version AS expected_version, coalesce(x.versions, []) AS exported_versions
FROM e FULL JOIN x USING (export_name, uri) WHERE x.versions IS DISTINCT FROM [e.version]"""

COMPACTED_LOG_SQL = f"""
SELECT uri, version, collections, content, shard, written_at FROM doc_versions d
WHERE version >= coalesce((SELECT max(version) FROM doc_versions o WHERE o.uri = d.uri AND o.version <= {PINNED_VERSION}), 0)
QUALIFY row_number() OVER (PARTITION BY uri, version) = 1"""

ARRIVAL_DELAYS_SQL = """
WITH a AS (SELECT epoch_us(max(written_at) OVER (ORDER BY arrival_seq)) - epoch_us(written_at) AS late,
                  row_number() OVER (PARTITION BY uri, version ORDER BY arrival_seq) AS nth FROM doc_arrivals)
SELECT late // 3600000000 AS hours_late, count(*) AS arrivals, count(*) FILTER (WHERE nth = 1) AS first_arrivals FROM a GROUP BY 1"""


def overloaded_shards_sql(batch_size: int = batching.DEFAULT_BATCH_SIZE) -> str:
    return f"""
WITH c AS (SELECT uri, shard, coalesce(strlen(content), 0) AS bytes FROM doc_versions
           QUALIFY row_number() OVER (PARTITION BY uri ORDER BY version DESC) = 1),
     b AS (SELECT host, shard, batch, sum(bytes) AS bytes
           FROM (SELECT host, shard, bytes, (row_number() OVER (PARTITION BY shard ORDER BY uri) - 1) // {batch_size} AS batch
                 FROM c JOIN forest_layout USING (shard) WHERE enabled) GROUP BY ALL),
     h AS (SELECT host, (SELECT sum(bytes) FROM b WHERE b.host = l.host) / count(*) AS even FROM forest_layout l WHERE enabled GROUP BY host),
     s AS (SELECT shard, host, sum(bytes) OVER (PARTITION BY shard) AS total,
                  sum(bytes) OVER (PARTITION BY shard ORDER BY bytes DESC, batch) - bytes AS gone FROM b)
SELECT shard, host, CAST(total AS BIGINT) AS content_bytes, even AS even_share, count(*) AS batches_to_move
FROM s JOIN h USING (host) WHERE total - gone > even GROUP BY ALL"""
