"""Streaming jobs over multi-file inputs: late rows, repeats across batches, restarts."""

import datetime as dt
import time

from pyspark.sql import functions as F

from versadoc.streaming import jobs

LOG_SCHEMA = "uri string, version long, collections array<string>, content string, shard string, written_at string"
FEED_SCHEMA = "feed_id long, source_file string, line_no int, uri string, collection string, content string, received_at string"


def _append(spark, rows, schema, path):
    df = spark.createDataFrame(rows, schema)
    ts = [c for c in ("written_at", "received_at", "requested_at") if c in df.columns]
    for c in ts:
        df = df.withColumn(c, F.to_timestamp(c))
    df.coalesce(1).write.mode("append").parquet(path)
    time.sleep(1.1)  # distinct file modification times keep the arrival order


def test_feed_ingest_survives_restart_and_late_repeats(spark, tmp_path):
    tables = str(tmp_path / "tables")
    feed = f"{tables}/json_feed.parquet"
    _append(spark, [(1, "f1", 1, None, "a", '{"x":1}', "2026-01-01 00:00:00"), (2, "f1", 2, None, "a", "{bad", "2026-01-01 00:00:00")], FEED_SCHEMA, feed)
    _append(spark, [(1, "f1", 1, None, "a", '{"x":1}', "2026-01-01 00:00:00"), (3, "f2", 1, None, None, '{"x":1}', "2026-01-01 00:00:00")], FEED_SCHEMA, feed)
    folder = str(tmp_path / "job")
    first = {r.feed_id: (r.collections, r.content) for r in jobs.run_feed_ingest(spark, tables, folder, max_files_per_trigger=1).collect()}
    assert first == {1: (["a"], '{"x":1}'), 3: ([], '{"x":1}')}
    _append(spark, [(4, "f3", 1, None, "b", "[1]", "2026-01-02 00:00:00"), (3, "f2", 1, None, None, '{"x":1}', "2026-01-01 00:00:00")], FEED_SCHEMA, feed)
    after = jobs.run_feed_ingest(spark, tables, folder, max_files_per_trigger=1).collect()
    assert sorted(r.feed_id for r in after) == [1, 3, 4]
    assert len({r.uri for r in after}) == 3
    quarantined = spark.read.parquet(f"{folder}/quarantine").collect()
    assert [(r.feed_id, r.reason) for r in quarantined] == [(2, "syntax")]


def test_latest_documents_ignore_late_older_versions(spark, tmp_path):
    tables = str(tmp_path / "tables")
    log = f"{tables}/doc_versions.parquet"
    _append(spark, [("/a", 20, ["t"], "a20", "s1", "2026-01-02 00:00:00")], LOG_SCHEMA, log)
    _append(spark, [("/a", 10, ["t"], "a10", "s1", "2026-01-01 00:00:00"), ("/b", 5, [], None, "s2", "2026-01-01 00:00:00")], LOG_SCHEMA, log)
    folder = str(tmp_path / "job")
    got = {r.uri: (r.version, r.content) for r in jobs.run_latest_documents(spark, tables, folder, max_files_per_trigger=1).collect()}
    assert got == {"/a": (20, "a20"), "/b": (5, None)}
    _append(spark, [("/b", 9, ["u"], "b9", "s2", "2026-01-03 00:00:00"), ("/a", 15, [], "a15", "s1", "2026-01-01 12:00:00")], LOG_SCHEMA, log)
    got = {r.uri: (r.version, r.content) for r in jobs.run_latest_documents(spark, tables, folder, max_files_per_trigger=1).collect()}
    assert got == {"/a": (20, "a20"), "/b": (9, "b9")}


def test_hourly_counts_include_late_rows_and_drop_repeats(spark, tmp_path):
    tables = str(tmp_path / "tables")
    log = f"{tables}/doc_versions.parquet"
    _append(spark, [("/a", 1, ["t", "t", "u"], "x", "s", "2026-01-01 10:15:00"), ("/b", 2, [], "x", "s", "2026-01-01 10:20:00")], LOG_SCHEMA, log)
    _append(spark, [("/c", 3, ["t"], "x", "s", "2026-01-01 23:59:00")], LOG_SCHEMA, log)
    # Arrives after a commit 13 hours newer, and repeats the first row exactly.
    _append(spark, [("/d", 4, ["t"], "x", "s", "2026-01-01 10:59:59"), ("/a", 1, ["t", "t", "u"], "x", "s", "2026-01-01 10:15:00")], LOG_SCHEMA, log)
    folder = str(tmp_path / "job")
    got = {(r.window_start, r.collection): r.writes for r in jobs.run_hourly_counts(spark, tables, folder, max_files_per_trigger=1).collect()}
    assert got == {
        (dt.datetime(2026, 1, 1, 10), "t"): 2,
        (dt.datetime(2026, 1, 1, 10), "u"): 1,
        (dt.datetime(2026, 1, 1, 23), "t"): 1,
    }


def test_lookups_match_byte_equal_uris(spark, tmp_path):
    tables = str(tmp_path / "tables")
    _append(spark, [("/a", 1, [], "a1", "s", "2026-01-01 00:00:00"), ("/a", 2, [], "a2", "s", "2026-01-02 00:00:00")], LOG_SCHEMA, f"{tables}/doc_versions.parquet")
    lookups = "request_id long, uri string, as_of_version long, requested_at string, client string"
    _append(spark, [(1, "/a", 1, "2026-01-03 00:00:00", "c"), (2, "/A", None, "2026-01-03 00:00:00", "c")], lookups, f"{tables}/uri_lookups.parquet")
    _append(spark, [(3, "/a ", None, "2026-01-03 00:00:00", "c")], lookups, f"{tables}/uri_lookups.parquet")
    got = {r.request_id: (r.found, r.version, r.content) for r in jobs.run_fetch_lookup(spark, tables, str(tmp_path / "job"), max_files_per_trigger=1).collect()}
    assert got == {1: (True, 2, "a2"), 2: (False, None, None), 3: (False, None, None)}


def test_streamed_ingest_equals_the_batch_load(spark, small_tables):
    from versadoc.plans import feeds

    batch = feeds.json_load_job(spark, small_tables).drop("version")
    streamed = jobs.streaming_json_ingest(spark, small_tables).drop("version")
    assert batch.count() == streamed.count() > 0
    assert batch.exceptAll(streamed).count() == 0 and streamed.exceptAll(batch).count() == 0


def test_compacting_the_latest_stream(spark, tmp_path):
    tables = str(tmp_path / "tables")
    log = f"{tables}/doc_versions.parquet"
    _append(spark, [("/a", 1, [], "a1", "s", "2026-01-01 00:00:00"), ("/b", 1, [], "b1", "s", "2026-01-01 00:00:00")], LOG_SCHEMA, log)
    _append(spark, [("/a", 2, [], "a2", "s", "2026-01-02 00:00:00")], LOG_SCHEMA, log)
    folder = str(tmp_path / "job")
    current = sorted((r.uri, r.version) for r in jobs.run_latest_documents(spark, tables, folder, max_files_per_trigger=1).collect())
    compacted = jobs.compact_latest(spark, folder, str(tmp_path / "compacted"))
    assert sorted((r.uri, r.version) for r in compacted.collect()) == current == [("/a", 2), ("/b", 1)]


def test_rows_later_than_allowed_are_counted(spark, tmp_path):
    tables, folder = str(tmp_path / "tables"), str(tmp_path / "job")
    log = f"{tables}/doc_versions.parquet"
    for version, day in enumerate(("10", "11", "01"), 1):
        _append(spark, [("/a", version, ["t"], "x", "s", f"2026-01-{day} 00:00:00")], LOG_SCHEMA, log)
        jobs.run_hourly_counts(spark, tables, folder, lateness="1 hour")
    assert sum(r.dropped for r in spark.read.json(f"{folder}/too_late").collect()) == 1


def test_a_stream_without_its_checkpoint_loads_nothing_twice(spark, small_tables, tmp_path):
    first = jobs.run_feed_ingest(spark, small_tables, str(tmp_path / "a")).collect()
    # The document table stays, the checkpoint doesn't.
    (tmp_path / "b").mkdir()
    (tmp_path / "a" / "documents").rename(tmp_path / "b" / "documents")
    assert sorted(map(str, jobs.run_feed_ingest(spark, small_tables, str(tmp_path / "b")).collect())) == sorted(map(str, first))
