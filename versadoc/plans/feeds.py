"""Loading partner JSON feeds into document tables.

``json_load_job`` loads valid lines as new documents under minted URIs;
``pairs_upsert_job`` merges (URI, JSON) pairs into the latest store.  Both
quarantine invalid lines and keep their output under the session's shared
folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from versadoc.functions.encode import requested_collections
from versadoc.operators import documents, feeds, snapshot
from versadoc.plans.doc_table import DocumentTable, clock_version
from versadoc.plans.migration import job_folder
from versadoc.sources.tables import read_table, read_versions

DOC_COLUMNS = ["feed_id", "uri", "version", "collections", "content"]


def _feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "json_feed")


def generate_uris(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A distinct URI per distinct feed line."""
    lines = feeds.distinct_lines(_feed(spark, tables_dir).select("feed_id"))
    return feeds.with_minted_uri(lines).select("feed_id", "uri")


def save_to_collection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The collections each feed document asked for."""
    lines = feeds.distinct_lines(_feed(spark, tables_dir).select("feed_id", "collection"))
    return feeds.with_collections(lines).select("feed_id", "collections")


def duplicate_content_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feed lines with byte-identical texts under different ids."""
    lines = feeds.distinct_lines(_feed(spark, tables_dir).select("feed_id", "content", "received_at"))
    return documents.duplicate_content(lines)


def save_json_texts(
    spark: SparkSession, texts: DataFrame, id_col: str, target: str, load: str, quarantine: str, collection: str | None = None
) -> DataFrame:
    """Save a column ``content`` of JSON texts as documents under minted URIs, tagged ``collection``.

    ``id_col`` (a long) identifies each text, so equal texts stay separate
    documents and a rerun mints the same URIs.  Texts are stored unchanged;
    invalid ones are quarantined.
    """
    lines = texts.select(F.col(id_col).cast("long").alias("feed_id"), "content")
    shaped = lines.select(
        "feed_id",
        F.lit(None).cast("string").alias("source_file"),
        F.lit(None).cast("int").alias("line_no"),
        F.lit(collection).cast("string").alias("collection"),
        "content",
    )
    return load_lines(spark, shaped, target, load, quarantine)


def save_texts(spark: SparkSession, texts: DataFrame, target: str, load: str, quarantine: str, report: str, collection: str | None = None) -> DataFrame:
    """Save the JSON texts in column ``content``, such as the lines of text files, as one document a row.

    Nothing tells equal texts apart, so a document's URI is minted from the
    load's version and the row's place in the input.  A rerun of a stopped load
    replaces what that load had written.  Invalid texts are quarantined.
    """
    table = DocumentTable(spark, target)
    version = table.version_for(load)
    checked = feeds.checked_lines(texts.select("content"))
    checked.where(F.col("reason") != "ok").write.mode("overwrite").parquet(f"{quarantine}/load={version}")
    minted = F.concat(F.lit(f"/loads/texts/{version}/"), F.monotonically_increasing_id().cast("string"))
    docs = checked.where(F.col("reason") == "ok").select(minted.alias("uri"), requested_collections(F.lit(collection).cast("string")).alias("collections"), "content")
    table.write_version(docs, version)
    saved = table.read_version(version).select("uri", "version", "collections", "content")
    row = (saved.count(), spark.read.schema("content string, reason string").parquet(f"{quarantine}/load={version}").count())
    spark.createDataFrame([row], "loaded long, quarantined long").coalesce(1).write.mode("overwrite").json(f"{report}/load={version}")
    table.finish(load, version)
    return saved


def json_text_load_job(spark: SparkSession, tables_dir: str, collection: str = "texts") -> DataFrame:
    """Load the feed's bare texts, without their ids, as documents tagged ``collection``."""
    folder = job_folder(spark, "json_text_load", tables_dir)
    texts = _feed(spark, tables_dir).select("content")
    return save_texts(spark, texts, f"{folder}/documents", f"texts:{tables_dir}", f"{folder}/quarantine", f"{folder}/report", collection)


def feed_target_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per drop file, feed lines naming existing documents versus new URIs, before an upsert."""
    return feeds.target_overlap(_feed(spark, tables_dir), read_versions(spark, tables_dir))


def load_lines(spark: SparkSession, feed: DataFrame, target: str, load: str, quarantine: str, report: str | None = None) -> DataFrame:
    """Add valid feed lines to ``target`` as one new version; return that version's documents.

    Invalid lines go to ``quarantine`` with their reason.  Lines whose
    ``feed_id`` is already in the table are left alone, and only a ``load``
    that was stopped replaces what it had written, so no ``feed_id`` is ever
    loaded twice and no load changes another's documents.
    """
    table = DocumentTable(spark, target)
    version = table.version_for(load)
    lines = feeds.distinct_lines(feed)
    checked = feeds.checked_lines(lines).persist()
    try:
        bad = checked.where(F.col("reason") != "ok")
        bad.select("feed_id", "reason", "source_file", "line_no", "content").write.mode("overwrite").parquet(f"{quarantine}/load={version}")
        good = checked.where(F.col("reason") == "ok")
        if table.exists():
            done = table.read().where(F.col("version") != F.lit(version)).select("feed_id")
            good = good.join(done, "feed_id", "left_anti")
        docs = feeds.with_collections(feeds.with_minted_uri(good)).select("feed_id", "uri", "collections", "content")
        table.write_version(docs, version)
        if report:
            write_load_report(spark, f"{report}/load={version}", feed, checked, table.read_version(version))
        table.finish(load, version)
    finally:
        checked.unpersist()
    return table.read_version(version).select(*DOC_COLUMNS)


def write_load_report(spark: SparkSession, path: str, feed: DataFrame, checked: DataFrame, loaded: DataFrame) -> None:
    """One-row report of a load: lines loaded, quarantined, there from earlier loads, and repeats dropped."""
    lines, done = feed.count(), loaded.count()
    ids, valid = checked.agg(F.count(F.lit(1)), F.count(F.when(F.col("reason") == "ok", True))).first()
    row = (done, ids - valid, valid - done, lines - ids)
    schema = "loaded long, quarantined long, already_there long, repeats_dropped long"
    spark.createDataFrame([row], schema).coalesce(1).write.mode("overwrite").json(path)


def json_load_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Add the feed's valid JSON lines to a document table under minted URIs, tagged as requested; return the whole table."""
    folder = job_folder(spark, "json_load", tables_dir)
    target = f"{folder}/documents"
    load_lines(spark, _feed(spark, tables_dir), target, f"json_feed:{tables_dir}", f"{folder}/quarantine", f"{folder}/report")
    return DocumentTable(spark, target).read().select(*DOC_COLUMNS)


def feed_append_job(spark: SparkSession, tables_dir: str, split_at: str = "2026-04-01T00:00:00Z") -> DataFrame:
    """Load the feed in three drops into one table: lines received before ``split_at``, those from then on, and all again.

    Returns the table with the number of the ``load`` that brought each
    document; the last one finds nothing new.
    """
    folder, feed = job_folder(spark, "feed_append", tables_dir), _feed(spark, tables_dir)
    early = F.col("received_at") < F.lit(split_at).cast("timestamp")
    for number, lines in enumerate((feed.where(early), feed.where(~early), feed), 1):
        load_lines(spark, lines, f"{folder}/documents", str(number), f"{folder}/quarantine", f"{folder}/report")
    table = DocumentTable(spark, f"{folder}/documents")
    return table.read().join(table.loads(), "version").select("feed_id", F.col("load").cast("int").alias("load"), "uri", "version", "collections", "content")


def merge_pairs(store_current: DataFrame, feed: DataFrame, version: int) -> tuple[DataFrame, DataFrame]:
    """(merged store, quarantined lines) for an upsert of feed (URI, JSON) pairs at ``version``.

    A line counts when its trimmed URI is non-empty and its content valid; per
    URI the line received last wins (ties to the greatest feed_id) and
    replaces the stored document whole.
    """
    lines = feeds.checked_lines(feeds.distinct_lines(feed)).withColumn("uri", feeds.trimmed_uri("uri"))
    usable = (F.col("reason") == "ok") & F.col("uri").isNotNull()
    quarantined = lines.where(~usable).select(
        "feed_id", F.when(F.col("uri").isNull(), F.lit("no_uri")).otherwise(F.col("reason")).alias("reason"), "content"
    )
    winners = feeds.latest_per_uri(lines.where(usable))
    incoming = feeds.with_collections(winners).select(
        "uri", F.lit(version).cast("long").alias("version"), "collections", "content", F.lit("feed").alias("source")
    )
    stored = store_current.select("uri", "version", "collections", "content", F.lit("store").alias("source"))
    return snapshot.upsert(stored, incoming), quarantined


def pairs_upsert_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upsert the feed's (URI, JSON) pairs into the latest store and write the merged store as a new version.

    Each run writes the merged store under its own ``store_version=<V>``
    folder, with quarantined lines beside it, and returns what it wrote.
    """
    folder = job_folder(spark, "pairs_upsert", tables_dir)
    versions = read_versions(spark, tables_dir)
    newest = versions.agg(F.max("version")).first()[0]
    version = max(clock_version(), (newest or 0) + 1)
    current = snapshot.latest_versions(versions.select("uri", "version", "collections", "content"))
    merged, quarantined = merge_pairs(current, _feed(spark, tables_dir), version)
    quarantined.write.parquet(f"{folder}/quarantine/store_version={version}")
    merged.write.parquet(f"{folder}/store/store_version={version}")
    return spark.read.parquet(f"{folder}/store/store_version={version}")


# Reference SQL (DuckDB dialect) stating what the functions above return.

REQUESTED_COLLECTIONS_SQL = """
SELECT DISTINCT feed_id, CASE WHEN collection IS NULL OR collection = '' THEN []::VARCHAR[] ELSE [collection] END AS collections
FROM json_feed"""

IDENTICAL_TEXT_GROUPS_SQL = """
SELECT sha256(content) AS content_sha256, count(*) AS lines, min(feed_id) AS first_feed_id, min(received_at) AS first_received
FROM (SELECT DISTINCT feed_id, content, received_at FROM json_feed)
GROUP BY content HAVING count(*) >= 2"""

TARGET_OVERLAP_SQL = """
WITH lines AS (SELECT DISTINCT feed_id, source_file,
                      CASE WHEN trim(uri, ' 	

') <> '' THEN trim(uri, ' 	

') END AS uri FROM json_feed),
     known AS (SELECT DISTINCT uri FROM doc_versions)
SELECT source_file, count(*) AS lines, count(l.uri) AS with_uri,
       count(*) FILTER (WHERE l.uri IN (SELECT uri FROM known)) AS existing,
       count(*) FILTER (WHERE l.uri IS NOT NULL AND l.uri NOT IN (SELECT uri FROM known)) AS new_uris
FROM lines l GROUP BY source_file"""
