"""Streaming jobs: feed ingest, latest-document upkeep, hourly write counts and URI lookups.

Every ``run_*`` function starts its query with an ``availableNow`` trigger,
waits for it to drain the input that exists, and returns the sink table's
current contents; run it again (or with a continuous trigger) to process new
input from where the checkpoint left off.
"""

from __future__ import annotations

import hashlib
import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from versadoc.operators import feeds, snapshot
from versadoc.operators.migration import keep_one_per_key
from versadoc.plans.doc_table import DocumentTable
from versadoc.plans.migration import job_folder
from versadoc.sources.streams import stream_table
from versadoc.sources.tables import read_versions

log_messages = logging.getLogger(__name__)

#: Rows may arrive this late (event time behind the newest seen) and still be counted.
DEFAULT_LATENESS = "24 hours"
#: A feed line that is delivered again within this time is loaded once; its id is then forgotten.
REPEATS_WITHIN = "30 days"
#: Layout of the streams' state and sinks; a change that old checkpoints cannot resume raises it,
#: so the jobs start in fresh folders instead of failing on incompatible state.
STATE_LAYOUT = 3


def _stream_folder(spark: SparkSession, job: str, tables_dir: str) -> str:
    return job_folder(spark, f"{job}_v{STATE_LAYOUT}", tables_dir)


def _write_batch_partition(df: DataFrame, path: str, batch_id: int) -> None:
    """Write one micro-batch as partition ``batch=<id>``; a replayed batch replaces its own output."""
    (
        df.withColumn("batch", F.lit(batch_id).cast("long"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch")
        .parquet(path)
    )


def _read_sink(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The sink's rows, or an empty frame of ``schema`` when no batch has written any yet."""
    if DocumentTable(spark, path).exists():
        return spark.read.parquet(path)
    return spark.createDataFrame([], f"{schema}, batch long")


def _drain(writer: DataStreamWriter, checkpoint: str) -> int:
    """Run the stream until its input is used up; returns the rows that came too late for its watermark.

    Spark reports them per micro-batch and remembers as many reports as
    ``spark.sql.streaming.numRecentProgressUpdates`` says.
    """
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))
    return sum(state["numRowsDroppedByWatermark"] for progress in query.recentProgress for state in progress["stateOperators"])


# -- feed ingest --------------------------------------------------------------


def ingest_feed_batch(spark: SparkSession, target: str, quarantine: str) -> Callable[[DataFrame, int], None]:
    """Micro-batch handler: quarantine invalid lines and load the valid ones as one version.

    The stream has already dropped every ``feed_id`` seen in an earlier batch.
    Each batch's version is recorded under the stream's id and the batch's
    number, so a replayed batch rewrites its own version, and a stream that
    starts anew, with its checkpoint lost, overwrites none.  It loads no line
    that the table has already.
    """
    table = DocumentTable(spark, target)

    def handle(batch: DataFrame, batch_id: int) -> None:
        stream = batch.sparkSession.sparkContext.getLocalProperty("sql.streaming.queryId")
        version = table.version_for(f"{stream}-{batch_id}")
        if batch_id == 0 and table.exists():
            loaded = table.read().where(F.col("version") != version).select("feed_id")
            batch = batch.join(loaded, "feed_id", "left_anti")
        checked = feeds.checked_lines(batch).persist()
        try:
            bad = checked.where(F.col("reason") != "ok").select("feed_id", "reason", "source_file", "line_no", "content")
            _write_batch_partition(bad, quarantine, batch_id)
            good = checked.where(F.col("reason") == "ok")
            docs = feeds.with_collections(feeds.with_minted_uri(good)).select("feed_id", "uri", "collections", "content")
            table.write_version(docs, version)
        finally:
            checked.unpersist()

    return handle


def run_feed_ingest(
    spark: SparkSession, tables_dir: str, folder: str, max_files_per_trigger: int | None = None, repeats_within: str = REPEATS_WITHIN
) -> DataFrame:
    """Ingest ``json_feed`` as a stream into the document table under ``folder``; return all loaded documents.

    Lines repeated within ``repeats_within`` are dropped by the stream itself.
    It goes by the time a line is read, so no line is too late, and the ids it
    remembers are those of that time only.
    """
    lines = stream_table(spark, tables_dir, "json_feed", max_files_per_trigger).withColumn("_read_at", F.current_timestamp())
    lines = lines.withWatermark("_read_at", repeats_within).dropDuplicatesWithinWatermark(["feed_id"]).drop("_read_at")
    handler = ingest_feed_batch(spark, f"{folder}/documents", f"{folder}/quarantine")
    _drain(lines.writeStream.foreachBatch(handler), f"{folder}/checkpoint")
    table = DocumentTable(spark, f"{folder}/documents")
    if not table.exists():
        return spark.createDataFrame([], "feed_id long, uri string, version long, collections array<string>, content string")
    return table.read().select("feed_id", "uri", "version", "collections", "content")


def streaming_json_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the JSON feed into a document table with quarantine, surviving restarts."""
    return run_feed_ingest(spark, tables_dir, _stream_folder(spark, "stream_json_ingest", tables_dir))


# -- latest documents -----------------------------------------------------------

LATEST_COLUMNS = ["uri", "version", "collections", "content", "shard", "written_at"]


def run_latest_documents(spark: SparkSession, tables_dir: str, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Maintain each URI's current version from the write log stream; return the current documents.

    The stream holds no state: each micro-batch writes its newest row per URI
    as its own partition (replaced if the batch is replayed), and the current
    document of a URI is its greatest version there, so late rows never win.
    """
    log = stream_table(spark, tables_dir, "doc_versions", max_files_per_trigger)
    sink = f"{folder}/latest"

    def handle(batch: DataFrame, batch_id: int) -> None:
        _write_batch_partition(snapshot.latest_versions(batch.select(*LATEST_COLUMNS)), sink, batch_id)

    _drain(log.writeStream.foreachBatch(handle), f"{folder}/checkpoint")
    held = _read_sink(spark, sink, "uri string, version long, collections array<string>, content string, shard string, written_at timestamp")
    return snapshot.latest_versions(held.select(*LATEST_COLUMNS))


def compact_latest(spark: SparkSession, folder: str, out: str) -> DataFrame:
    """Write the current documents held by a latest-documents stream (under ``folder``) to a new table ``out``.

    The stream's sink gains a partition per micro-batch; a compacted copy
    holds one row per URI.  ``out`` must not exist yet; nothing is deleted.
    """
    held = spark.read.parquet(f"{folder}/latest").select(*LATEST_COLUMNS)
    snapshot.latest_versions(held).write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out)


def streaming_latest_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current version of every document, kept up to date from the write log stream."""
    return run_latest_documents(spark, tables_dir, _stream_folder(spark, "stream_latest_documents", tables_dir))


# -- hourly write counts ----------------------------------------------------------


def hourly_tag_counts(log: DataFrame, lateness: str = DEFAULT_LATENESS) -> DataFrame:
    """Streaming aggregate: distinct writes per UTC hour and tag, rows up to ``lateness`` late included.

    Exact repeats (same uri, version and commit time) are dropped with state
    bounded by the watermark.
    """
    writes = log.withWatermark("written_at", lateness).dropDuplicates(["uri", "version", "written_at"])
    tagged = writes.select("written_at", F.explode(F.array_distinct("collections")).alias("collection"))
    return tagged.groupBy(F.window("written_at", "1 hour").alias("w"), "collection").agg(F.count(F.lit(1)).alias("writes"))


def run_hourly_counts(
    spark: SparkSession, tables_dir: str, folder: str, lateness: str = DEFAULT_LATENESS, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Count writes per collection per hour from the write log stream; return the counts so far.

    The aggregate runs in update mode; each batch's changed counts are
    appended to a sink partitioned by batch, and the newest row per
    (hour, tag) is the current count.  Rows dropped as later than ``lateness``
    are counted in ``too_late``, one JSON row a run, and logged.
    """
    log = stream_table(spark, tables_dir, "doc_versions", max_files_per_trigger)
    counts = hourly_tag_counts(log, lateness).select(F.col("w.start").alias("window_start"), "collection", "writes")
    sink = f"{folder}/counts"

    def handle(batch: DataFrame, batch_id: int) -> None:
        _write_batch_partition(batch, sink, batch_id)

    dropped = _drain(counts.writeStream.outputMode("update").foreachBatch(handle), f"{folder}/checkpoint")
    if dropped:
        log_messages.warning("%d rows came more than %s late and were not counted", dropped, lateness)
    spark.createDataFrame([(dropped,)], "dropped long").coalesce(1).write.mode("append").json(f"{folder}/too_late")
    latest = _read_sink(spark, sink, "window_start timestamp, collection string, writes long")
    return keep_one_per_key(
        latest.withColumn("_k", F.struct("window_start", "collection")), "_k", [F.col("batch").desc()]
    ).select("window_start", "collection", "writes")


def streaming_collection_write_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes per collection per hour from the write log stream, late rows included."""
    return run_hourly_counts(spark, tables_dir, _stream_folder(spark, "stream_write_counts", tables_dir))


# -- URI lookups ------------------------------------------------------------------


def answer_lookups(requests: DataFrame, current: DataFrame) -> DataFrame:
    """Stream-static join: each request with the current document of its byte-equal URI, if any."""
    docs = current.select("uri", F.col("version").alias("_version"), F.col("content").alias("_content"))
    joined = requests.join(docs, "uri", "left")
    return joined.select(
        "request_id",
        "uri",
        F.col("_version").isNotNull().alias("found"),
        F.col("_version").alias("version"),
        F.col("_content").alias("content"),
    )


def current_lookup_table(spark: SparkSession, versions: DataFrame, path: str, buckets: int = 64) -> DataFrame:
    """Write the current documents bucketed and sorted by URI at ``path`` and return them as a table.

    A join on ``uri`` against a bucketed table shuffles only the other side,
    so each micro-batch moves its own requests, never the store.
    """
    name = "versadoc_current_" + hashlib.sha256(path.encode("utf-8")).hexdigest()[:12]
    current = snapshot.latest_versions(versions.select("uri", "version", "content"))
    (
        current.write.mode("overwrite")
        .bucketBy(buckets, "uri")
        .sortBy("uri")
        .option("path", path)
        .saveAsTable(name)
    )
    return spark.table(name)


def run_fetch_lookup(spark: SparkSession, tables_dir: str, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Answer lookup requests as they stream in; the store's current documents are materialised once.

    The current table is written bucketed by URI before the stream starts, so
    micro-batches join against stored, pre-partitioned files instead of
    recomputing or reshuffling the snapshot each time.
    """
    current = current_lookup_table(spark, read_versions(spark, tables_dir), f"{folder}/current")
    requests = stream_table(spark, tables_dir, "uri_lookups", max_files_per_trigger).select("request_id", "uri")
    answers = answer_lookups(requests, current)
    _drain(answers.writeStream.format("parquet").option("path", f"{folder}/answers"), f"{folder}/checkpoint")
    return spark.read.parquet(f"{folder}/answers")


def streaming_fetch_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Answer streamed URI lookups against the latest document table."""
    return run_fetch_lookup(spark, tables_dir, _stream_folder(spark, "stream_fetch_lookup", tables_dir))


# Reference SQL (DuckDB dialect) for the final state of the streaming jobs.

LATEST_DOCUMENTS_SQL = """
SELECT uri, version, collections, content, shard, written_at FROM doc_versions
QUALIFY row_number() OVER (PARTITION BY uri ORDER BY version DESC) = 1"""

HOURLY_TAG_WRITES_SQL = """
SELECT window_start, collection, count(*) AS writes
FROM (SELECT date_trunc('hour', written_at AT TIME ZONE 'UTC') AS window_start, unnest(list_distinct(collections)) AS collection
      FROM (SELECT DISTINCT uri, version, written_at, collections FROM doc_versions))
GROUP BY 1, 2"""

LOOKUP_ANSWERS_SQL = """
SELECT r.request_id, r.uri, c.version IS NOT NULL AS found, c.version, c.content
FROM uri_lookups r
LEFT JOIN (SELECT uri, version, content FROM doc_versions
           QUALIFY row_number() OVER (PARTITION BY uri ORDER BY version DESC) = 1) c ON c.uri = r.uri"""
