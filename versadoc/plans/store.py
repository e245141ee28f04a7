"""Reports and reads over the document store's write log.

Each function takes a session and a tables folder (holding ``doc_versions``
and, where needed, ``forest_layout`` and ``uri_lookups``), plus optional
parameters, and returns a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from versadoc.operators import batching, collections, documents, history, layout, lookups, rates, snapshot
from versadoc.sources.tables import read_layout, read_table, read_versions

#: Default pinned snapshot: version stamp of 2026-04-01 00:00 UTC in 10 ns units.
PINNED_VERSION = 177500160000000000
#: Default earlier snapshot for comparisons: 2026-03-01 00:00 UTC.
EARLIER_VERSION = 177232320000000000
DEFAULT_COLLECTION = "invoices"


def _versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_versions(spark, tables_dir)


def snapshot_read(spark: SparkSession, tables_dir: str, as_of: int = PINNED_VERSION) -> DataFrame:
    """Every document as of a pinned version, unaffected by later writes."""
    return snapshot.latest_versions(_versions(spark, tables_dir), as_of).select(
        "uri", "version", "collections", "content", "shard", "written_at"
    )


def snapshot_by_time(spark: SparkSession, tables_dir: str, at: str = "2026-04-01 00:00:00+00:00") -> DataFrame:
    """Every document as it stood at a wall-clock time."""
    versions = _versions(spark, tables_dir).select("uri", "version", "written_at", "collections")
    return snapshot.snapshot_at_time(versions, at)


def collection_scan(spark: SparkSession, tables_dir: str, collection: str = DEFAULT_COLLECTION, as_of: int = PINNED_VERSION) -> DataFrame:
    """Every document of one collection as of a pinned version."""
    return snapshot.collection_members(_versions(spark, tables_dir), collection, as_of).select(
        "uri", "version", "collections", "content", "shard"
    )


def collection_uris(spark: SparkSession, tables_dir: str, collection: str = DEFAULT_COLLECTION, as_of: int = PINNED_VERSION) -> DataFrame:
    """URIs of one collection as of a pinned version; the scan never reads ``content``."""
    versions = _versions(spark, tables_dir).select("uri", "version", "collections")
    return snapshot.collection_members(versions, collection, as_of).select("uri", "version")


def collection_filter(spark: SparkSession, tables_dir: str, collection: str = "drafts") -> DataFrame:
    """Every distinct version, across history, tagged with one collection."""
    versions = _versions(spark, tables_dir).select("uri", "version", "collections", "content", "written_at")
    return snapshot.collection_filter(versions, collection)


def collection_count_job(spark: SparkSession, tables_dir: str, collection: str = DEFAULT_COLLECTION, as_of: int | None = PINNED_VERSION) -> DataFrame:
    """How many documents one collection holds as of a pinned snapshot (0 when none).

    Without ``as_of``, the greatest version present when the job starts is pinned.
    """
    versions = _versions(spark, tables_dir)
    if as_of is None:
        as_of = versions.agg(F.max("version")).first()[0]
    return collections.collection_count(versions, collection, as_of)


def collection_counts_all(spark: SparkSession, tables_dir: str, as_of: int = PINNED_VERSION) -> DataFrame:
    """Documents per collection as of a pinned version."""
    return collections.collection_counts(_versions(spark, tables_dir), as_of)


def collection_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current documents per pair of collections carried together."""
    return collections.collection_pairs(_versions(spark, tables_dir))


def approx_distinct_uris_per_collection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct URIs ever tagged with each collection."""
    return collections.distinct_uris_per_collection(_versions(spark, tables_dir))


def approx_content_size_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median, p90 and p99 body size per collection of current documents."""
    return collections.content_size_quantiles(_versions(spark, tables_dir))


def daily_write_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes and bytes per UTC day and collection."""
    return collections.daily_write_volume(_versions(spark, tables_dir))


def collection_churn_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC day and collection, documents that joined or departed it from one version to the next."""
    return collections.membership_churn(_versions(spark, tables_dir))


def snapshot_diff(spark: SparkSession, tables_dir: str, v1: int = EARLIER_VERSION, v2: int = PINNED_VERSION) -> DataFrame:
    """Documents added or changed between two pinned versions."""
    return snapshot.snapshot_changes(_versions(spark, tables_dir), v1, v2)


def collection_membership_changes(
    spark: SparkSession, tables_dir: str, collection: str = DEFAULT_COLLECTION, v1: int = EARLIER_VERSION, v2: int = PINNED_VERSION
) -> DataFrame:
    """Documents that joined or left a collection between two versions."""
    return snapshot.membership_changes(_versions(spark, tables_dir), collection, v1, v2)


def changed_since_export(spark: SparkSession, tables_dir: str, since: int = PINNED_VERSION) -> DataFrame:
    """Documents whose current version is newer than a previous export's version."""
    versions = _versions(spark, tables_dir).select("uri", "version", "collections", "content")
    return snapshot.changed_since(versions, since)


def upsert_by_uri(spark: SparkSession, tables_dir: str, as_of: int = PINNED_VERSION) -> DataFrame:
    """A pinned snapshot merged with the later writes: incoming URIs replace stored ones whole."""
    versions = _versions(spark, tables_dir).select("uri", "version", "collections", "content")
    current = snapshot.latest_versions(versions, as_of)
    incoming = snapshot.latest_versions(versions.where(F.col("version") > F.lit(as_of)))
    return snapshot.upsert(current, incoming, flag="changed")


def directory_scan(spark: SparkSession, tables_dir: str, prefix: str = "/invoices/2026/03/") -> DataFrame:
    """Current documents whose URI lies under a directory prefix.

    A URI's current version shares its URI, so the prefix test is applied
    before resolving versions and reaches the Parquet scan.
    """
    versions = _versions(spark, tables_dir).select("uri", "version", "collections")
    return snapshot.latest_versions(snapshot.under_directory(versions, prefix))


def uri_version_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-document version history summary."""
    return history.version_history(_versions(spark, tables_dir))


def hot_documents(spark: SparkSession, tables_dir: str, top: int = 10) -> DataFrame:
    """The ten most rewritten documents."""
    return history.most_rewritten(_versions(spark, tables_dir), top)


def shard_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current documents and bytes per host and forest."""
    return layout.shard_balance(_versions(spark, tables_dir), read_layout(spark, tables_dir))


def unknown_shard_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current documents on forests the layout lacks or disables."""
    return layout.unplaced_documents(_versions(spark, tables_dir), read_layout(spark, tables_dir))


def batch_manifest(spark: SparkSession, tables_dir: str, batch_size: int = batching.DEFAULT_BATCH_SIZE) -> DataFrame:
    """Bounded export batches of each forest's current URIs."""
    return batching.batch_manifest(batching.current_placement(_versions(spark, tables_dir), read_layout(spark, tables_dir)), batch_size)


def interleave_shards(spark: SparkSession, tables_dir: str, batch_size: int = batching.DEFAULT_BATCH_SIZE) -> DataFrame:
    """Each host's batches, one from each shard in turn."""
    return batching.interleave_shards(batch_manifest(spark, tables_dir, batch_size))


def interleave_hosts(spark: SparkSession, tables_dir: str, batch_size: int = batching.DEFAULT_BATCH_SIZE) -> DataFrame:
    """One work list taking one batch per host in turn."""
    return batching.interleave_hosts(batching.interleave_shards(batch_manifest(spark, tables_dir, batch_size)))


def batch_counts(spark: SparkSession, tables_dir: str, batch_size: int = batching.DEFAULT_BATCH_SIZE) -> DataFrame:
    """URIs listed and documents fetched with content, per export batch."""
    placed = batching.current_placement(_versions(spark, tables_dir), read_layout(spark, tables_dir), with_content=True)
    return batching.batch_counts(placed, batch_size)


def fetch_by_uri(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current documents for the requested URIs; unknown URIs give no row."""
    versions = _versions(spark, tables_dir).select("uri", "version", "collections", "content")
    return snapshot.latest_versions(snapshot.fetch_by_uri(versions, read_table(spark, tables_dir, "uri_lookups")))


def fetch_misses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requested URIs naming no document, with request counts."""
    return snapshot.unknown_uris(_versions(spark, tables_dir), read_table(spark, tables_dir, "uri_lookups"))


def lookup_hit_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lookup hits and misses per client and day."""
    return lookups.hit_summary(read_table(spark, tables_dir, "uri_lookups"), _versions(spark, tables_dir))


def lookup_as_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each lookup resolved to the version in force at its requested version."""
    return lookups.resolve_as_of(read_table(spark, tables_dir, "uri_lookups"), _versions(spark, tables_dir))


def near_miss_lookups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missed lookups that match an existing URI after trimming, case-folding or suffix repair."""
    return lookups.near_misses(read_table(spark, tables_dir, "uri_lookups"), _versions(spark, tables_dir))


def stale_reads_per_client(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per client and day, lookups answered with a version older than the document's newest."""
    return lookups.stale_reads(read_table(spark, tables_dir, "uri_lookups"), _versions(spark, tables_dir))


def parse_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validity, root kind and type of each current document."""
    return documents.parse_documents(_versions(spark, tables_dir))


def documents_to_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current invoice documents as typed rows."""
    return documents.invoice_rows(_versions(spark, tables_dir))


def invoice_eur_job(spark: SparkSession, tables_dir: str, rates_uri: str = "/rates/current.json") -> DataFrame:
    """Every current invoice in euros, at the rates in force when it was written."""
    versions = _versions(spark, tables_dir)
    return rates.converted(documents.invoice_amounts(versions), rates.exchange_rates(versions, rates_uri))


def invoice_status_transitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How invoices move between statuses from one version to the next, counted per (from, to)."""
    return documents.status_transitions(_versions(spark, tables_dir))


def invoice_totals_by_currency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Open and paid invoice totals per currency."""
    return documents.invoice_totals(documents.invoice_rows(_versions(spark, tables_dir)))


def query_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current open EUR invoices: a predicate on collection and JSON members."""
    return documents.matching_documents(_versions(spark, tables_dir), "invoices", {"status": "open", "currency": "EUR"})


def json_schema_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Member paths and JSON types across current documents, by document type."""
    return documents.schema_profile(_versions(spark, tables_dir))


def document_validation_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid and invalid bodies by reason, in the store and in the feed."""
    current = snapshot.latest_versions(_versions(spark, tables_dir).select("uri", "version", "content"))
    feed = read_table(spark, tables_dir, "json_feed").select("feed_id", "content").dropDuplicates(["feed_id"])
    return documents.validation_report(current, feed)


# Reference SQL (DuckDB dialect, tables registered under their names) stating
# what the functions above return with their default parameters.  Tests run
# it over the same Parquet files and compare.

def _current_sql(bound: str = "") -> str:
    where = f"WHERE {bound}" if bound else ""
    return f"SELECT * FROM doc_versions {where} QUALIFY row_number() OVER (PARTITION BY uri ORDER BY version DESC) = 1"


def _placed_sql() -> str:
    return f"""
    SELECT c.uri, c.shard, l.host, c.content IS NOT NULL AS has_content,
           CAST((row_number() OVER (PARTITION BY l.host, c.shard ORDER BY c.uri) - 1) // 20000 + 1 AS INTEGER) AS batch
    FROM ({_current_sql()}) c LEFT JOIN forest_layout l ON c.shard = l.shard"""


SNAPSHOT_AS_OF_SQL = f"""
SELECT uri, version, collections, content, shard, written_at
FROM ({_current_sql(f"version <= {PINNED_VERSION}")})"""

SNAPSHOT_AT_TIME_SQL = """
SELECT uri, version, written_at, collections FROM doc_versions
WHERE written_at <= TIMESTAMPTZ '2026-04-01 00:00:00+00'
QUALIFY row_number() OVER (PARTITION BY uri ORDER BY version DESC) = 1"""

COLLECTION_MEMBERS_SQL = f"""
SELECT uri, version, collections, content, shard
FROM ({_current_sql(f"version <= {PINNED_VERSION}")})
WHERE list_contains(collections, '{DEFAULT_COLLECTION}')"""

COLLECTION_MEMBER_URIS_SQL = f"""
SELECT uri, version FROM ({_current_sql(f"version <= {PINNED_VERSION}")})
WHERE list_contains(collections, '{DEFAULT_COLLECTION}')"""

TAGGED_VERSIONS_SQL = """
SELECT DISTINCT uri, version, collections, content, written_at FROM doc_versions
WHERE list_contains(collections, 'drafts')"""

COLLECTION_COUNT_SQL = f"""
SELECT '{DEFAULT_COLLECTION}' AS collection, CAST({PINNED_VERSION} AS BIGINT) AS as_of, count(*) AS documents
FROM ({_current_sql(f"version <= {PINNED_VERSION}")})
WHERE list_contains(collections, '{DEFAULT_COLLECTION}')"""

COUNTS_PER_COLLECTION_SQL = f"""
SELECT collection, count(*) AS documents
FROM (SELECT uri, unnest(list_distinct(collections)) AS collection
      FROM ({_current_sql(f"version <= {PINNED_VERSION}")}))
GROUP BY collection"""

COLLECTION_PAIRS_SQL = f"""
WITH tags AS (SELECT uri, unnest(list_distinct(collections)) AS t FROM ({_current_sql()}))
SELECT a.t AS collection_a, b.t AS collection_b, count(*) AS documents
FROM tags a JOIN tags b ON a.uri = b.uri AND a.t < b.t
GROUP BY 1, 2"""

DAILY_WRITES_SQL = """
WITH w AS (SELECT DISTINCT uri, version, collections, written_at, coalesce(strlen(content), 0) AS bytes FROM doc_versions)
SELECT CAST(written_at AT TIME ZONE 'UTC' AS DATE) AS day, collection, count(*) AS writes, sum(bytes) AS content_bytes
FROM (SELECT *, unnest(CASE WHEN len(collections) > 0 THEN list_distinct(collections) ELSE [''] END) AS collection FROM w)
GROUP BY 1, 2"""

SNAPSHOT_CHANGES_SQL = f"""
WITH a AS (SELECT uri, max(version) AS v FROM doc_versions WHERE version <= {EARLIER_VERSION} GROUP BY uri),
     b AS (SELECT uri, max(version) AS v FROM doc_versions WHERE version <= {PINNED_VERSION} GROUP BY uri)
SELECT b.uri, a.v AS old_version, b.v AS new_version, CASE WHEN a.v IS NULL THEN 'added' ELSE 'changed' END AS change
FROM b LEFT JOIN a ON a.uri = b.uri
WHERE a.v IS NULL OR a.v <> b.v"""

MEMBERSHIP_CHANGES_SQL = f"""
WITH s1 AS ({_current_sql(f"version <= {EARLIER_VERSION}")}),
     s2 AS ({_current_sql(f"version <= {PINNED_VERSION}")})
SELECT s2.uri,
       CASE WHEN list_contains(s2.collections, '{DEFAULT_COLLECTION}') THEN 'joined' ELSE 'left' END AS change,
       s2.version AS version_at_v2
FROM s2 LEFT JOIN s1 ON s1.uri = s2.uri
WHERE list_contains(s2.collections, '{DEFAULT_COLLECTION}') <> coalesce(list_contains(s1.collections, '{DEFAULT_COLLECTION}'), false)"""

CHANGED_SINCE_SQL = f"""
SELECT uri, version, collections, content FROM ({_current_sql()}) WHERE version > {PINNED_VERSION}"""

UPSERT_LATER_WRITES_SQL = f"""
WITH cur AS ({_current_sql(f"version <= {PINNED_VERSION}")}),
     inc AS ({_current_sql(f"version > {PINNED_VERSION}")})
SELECT uri, version, collections, content, false AS changed FROM cur WHERE uri NOT IN (SELECT uri FROM inc)
UNION ALL
SELECT uri, version, collections, content, true AS changed FROM inc"""

DIRECTORY_MEMBERS_SQL = f"""
SELECT uri, version, collections FROM ({_current_sql("starts_with(uri, '/invoices/2026/03/')")})"""

VERSION_HISTORY_SQL = """
SELECT uri, count(DISTINCT version) AS versions, min(written_at) AS first_written, max(written_at) AS last_written,
       max(version) AS latest_version, count(DISTINCT list_sort(list_distinct(collections))) > 1 AS collections_changed
FROM doc_versions GROUP BY uri"""

MOST_REWRITTEN_SQL = """
SELECT CAST(row_number() OVER (ORDER BY versions DESC, uri) AS INTEGER) AS rank, uri, versions
FROM (SELECT uri, count(DISTINCT version) AS versions FROM doc_versions GROUP BY uri)
ORDER BY versions DESC, uri LIMIT 10"""

SHARD_BALANCE_SQL = f"""
WITH per AS (SELECT shard, count(*) AS documents, sum(coalesce(strlen(content), 0)) AS content_bytes
             FROM ({_current_sql()}) GROUP BY shard),
     m AS (SELECT coalesce(per.shard, l.shard) AS shard, l.host, l.enabled,
                  coalesce(per.documents, 0) AS documents, coalesce(per.content_bytes, 0) AS content_bytes
           FROM per FULL OUTER JOIN forest_layout l ON per.shard = l.shard)
SELECT shard, host, enabled, documents, content_bytes, documents / sum(documents) OVER () AS share FROM m"""

UNPLACED_DOCUMENTS_SQL = f"""
SELECT uri, shard, version FROM ({_current_sql()})
WHERE shard NOT IN (SELECT shard FROM forest_layout WHERE enabled)"""

BATCH_MANIFEST_SQL = f"""
SELECT host, shard, batch, count(*) AS uri_count, min(uri) AS first_uri, max(uri) AS last_uri
FROM ({_placed_sql()}) GROUP BY host, shard, batch"""

SHARD_TURNS_SQL = f"""
SELECT host, shard, batch, row_number() OVER (PARTITION BY host ORDER BY batch, shard) AS host_pos
FROM (SELECT DISTINCT host, shard, batch FROM ({_placed_sql()}))"""

HOST_TURNS_SQL = f"""
SELECT host, shard, batch, host_pos, row_number() OVER (ORDER BY host_pos, host NULLS LAST) AS global_pos
FROM ({SHARD_TURNS_SQL})"""

BATCH_COUNTS_SQL = f"""
SELECT host, shard, batch, count(*) AS listed, count(*) FILTER (WHERE has_content) AS fetched
FROM ({_placed_sql()}) GROUP BY host, shard, batch"""

FETCHED_DOCUMENTS_SQL = f"""
SELECT uri, version, collections, content FROM ({_current_sql()})
WHERE uri IN (SELECT uri FROM uri_lookups)"""

UNKNOWN_URIS_SQL = """
SELECT uri, count(*) AS requests FROM uri_lookups
WHERE uri NOT IN (SELECT uri FROM doc_versions) GROUP BY uri"""

LOOKUP_HITS_SQL = """
SELECT client, CAST(requested_at AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS requests,
       count(*) FILTER (WHERE uri IN (SELECT uri FROM doc_versions)) AS hits,
       count(*) FILTER (WHERE uri NOT IN (SELECT uri FROM doc_versions)) AS misses
FROM uri_lookups GROUP BY 1, 2"""

LOOKUP_AS_OF_SQL = """
SELECT r.request_id, r.uri, r.as_of_version, d.version, d.content
FROM uri_lookups r
LEFT JOIN LATERAL (
    SELECT version, content FROM doc_versions d
    WHERE d.uri = r.uri AND (r.as_of_version IS NULL OR d.version <= r.as_of_version)
    ORDER BY version DESC LIMIT 1) d ON true"""

NEAR_MISSES_SQL = """
WITH known AS (SELECT DISTINCT uri FROM doc_versions),
     keyed AS (SELECT uri, regexp_replace(lower(trim(uri)), '/+$', '') AS b FROM known),
     cand AS (SELECT CASE WHEN suffix(b, '.json') THEN b ELSE b || '.json' END AS k, min(uri) AS suggested_uri FROM keyed GROUP BY 1),
     asked AS (SELECT uri, count(*) AS requests FROM uri_lookups WHERE uri NOT IN (SELECT uri FROM known) GROUP BY uri),
     akeyed AS (SELECT uri, requests, regexp_replace(lower(trim(uri)), '/+$', '') AS b FROM asked)
SELECT a.uri, a.requests, c.suggested_uri
FROM akeyed a JOIN cand c ON c.k = CASE WHEN suffix(a.b, '.json') THEN a.b ELSE a.b || '.json' END"""

STALE_READS_SQL = """
WITH r AS (
    SELECT l.request_id, l.client, l.requested_at, l.uri,
           (SELECT max(d.version) FROM doc_versions d
            WHERE d.uri = l.uri AND (l.as_of_version IS NULL OR d.version <= l.as_of_version)) AS version,
           (SELECT max(d.version) FROM doc_versions d WHERE d.uri = l.uri) AS newest
    FROM uri_lookups l)
SELECT client, CAST(requested_at AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS requests,
       count(version) AS resolved, count(*) FILTER (WHERE version < newest) AS stale
FROM r GROUP BY 1, 2"""

COLLECTION_CHURN_SQL = """
WITH w AS (SELECT DISTINCT uri, version, written_at, list_distinct(collections) AS tags FROM doc_versions),
     p AS (SELECT *, coalesce(lag(tags) OVER (PARTITION BY uri ORDER BY version), []::VARCHAR[]) AS prev FROM w),
     c AS (SELECT CAST(written_at AT TIME ZONE 'UTC' AS DATE) AS day,
                  unnest(list_filter(tags, lambda t: NOT list_contains(prev, t))) AS collection, 1 AS j, 0 AS d FROM p
           UNION ALL
           SELECT CAST(written_at AT TIME ZONE 'UTC' AS DATE),
                  unnest(list_filter(prev, lambda t: NOT list_contains(tags, t))), 0, 1 FROM p)
SELECT day, collection, sum(j) AS joined, sum(d) AS departed FROM c GROUP BY 1, 2"""
