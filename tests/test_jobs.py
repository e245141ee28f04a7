"""Jobs that write: reruns leave each document once, exports replace, pinned reads stay put."""

import json

from pyspark.sql import functions as F

from versadoc.plans import feeds, migration
from versadoc.plans.doc_table import DocumentTable

FEED_SCHEMA = "feed_id long, source_file string, line_no int, uri string, collection string, content string, received_at timestamp"


def _feed(spark, rows):
    return spark.createDataFrame(rows, FEED_SCHEMA.replace("timestamp", "string")).withColumn(
        "received_at", F.to_timestamp("received_at")
    )


def test_migration_rerun_appends_and_leaves_the_first_version(spark, tmp_path):
    rows = spark.createDataFrame(
        [(1, "a", "2026-01-01 00:00:00"), (1, "b", "2026-02-01 00:00:00"), (2, "c", "2026-01-01 00:00:00"), (None, "d", "2026-01-01 00:00:00")],
        "emp_id long, name string, updated_at string",
    ).withColumn("updated_at", F.to_timestamp("updated_at"))
    target = str(tmp_path / "docs")
    first = migration.migrate_rows(
        spark, rows, "emp_id", target, load="emp", collection="employees", newest="updated_at", rejects=str(tmp_path / "rej"), report=str(tmp_path / "rep")
    )
    first_rows = sorted(first.collect())
    again = migration.migrate_rows(spark, rows, "emp_id", target, load="emp", collection="employees", newest="updated_at")
    again_rows = sorted(again.collect())
    assert [(r.uri, r.collections, r.content) for r in first_rows] == [(r.uri, r.collections, r.content) for r in again_rows]
    assert max(r.version for r in first_rows) < min(r.version for r in again_rows)
    assert sorted(DocumentTable(spark, target).read_version(first_rows[0].version).select(first.columns).collect()) == first_rows
    docs = {r.uri: json.loads(r.content) for r in DocumentTable(spark, target).read().collect()}
    assert docs == {"1": {"emp_id": "1", "name": "b", "updated_at": "2026-02-01 00:00:00"}, "2": {"emp_id": "2", "name": "c", "updated_at": "2026-01-01 00:00:00"}}
    assert spark.read.parquet(str(tmp_path / "rej")).count() == 1
    report = {r.status: r.rows for r in spark.read.json(str(tmp_path / "rep")).collect()}
    assert report == {"written": 2, "rejected_null_key": 1, "duplicate_dropped": 1}


def test_json_load_quarantines_and_never_loads_twice(spark, tmp_path):
    rows = [
        (1, "f", 1, None, "Feeds", '{"a":1}', "2026-01-01 00:00:00"),
        (1, "f", 1, None, "Feeds", '{"a":1}', "2026-01-01 00:00:00"),
        (2, "f", 2, None, None, '{"a":1} junk', "2026-01-01 00:00:00"),
        (3, "f", 3, None, "", '\ufeff {"a":1}\n', "2026-01-01 00:00:00"),
    ]
    target, quarantine = str(tmp_path / "docs"), str(tmp_path / "q")
    loaded = feeds.load_lines(spark, _feed(spark, rows), target, "first", quarantine)
    got = {r.feed_id: (r.collections, r.content) for r in loaded.collect()}
    assert got == {1: (["Feeds"], '{"a":1}'), 3: ([], '\ufeff {"a":1}\n')}
    assert [(r.feed_id, r.reason) for r in spark.read.parquet(quarantine).collect()] == [(2, "trailing")]
    more = rows + [(4, "g", 1, None, "x", '{"a":1}', "2026-01-02 00:00:00")]
    second = feeds.load_lines(spark, _feed(spark, more), target, "second", quarantine)
    assert [r.feed_id for r in second.collect()] == [4]
    uris = [r.uri for r in DocumentTable(spark, target).read().collect()]
    assert len(uris) == len(set(uris)) == 3


def test_pairs_upsert_replaces_whole_documents(spark):
    store = spark.createDataFrame(
        [("/a", 5, ["old"], '{"v":1}'), ("/b", 6, ["keep"], '{"v":2}')], "uri string, version long, collections array<string>, content string"
    )
    rows = [
        (1, "f", 1, " /a ", "new", '{"v":3}', "2026-01-01 00:00:00"),
        (2, "f", 2, "/a", None, '{"v":4}', "2026-01-02 00:00:00"),
        (3, "f", 3, "/c", "x", "{bad", "2026-01-01 00:00:00"),
        (4, "f", 4, "  ", "x", "{}", "2026-01-01 00:00:00"),
        (5, "f", 5, "/A", "x", "[]", "2026-01-01 00:00:00"),
    ]
    merged, quarantined = feeds.merge_pairs(store, _feed(spark, rows), 100)
    got = {r.uri: (r.version, r.collections, r.content, r.source) for r in merged.collect()}
    assert got == {
        "/a": (100, [], '{"v":4}', "feed"),
        "/b": (6, ["keep"], '{"v":2}', "store"),
        "/A": (100, ["x"], "[]", "feed"),
    }
    assert sorted(r.feed_id for r in quarantined.collect()) == [3, 4]


def test_save_json_texts_keeps_equal_texts_apart(spark, tmp_path):
    texts = spark.createDataFrame([(1, '{"a":1}'), (2, '{"a":1}'), (3, '{"a":1}'), (4, "[1] [2]")], "n long, content string")
    saved = feeds.save_json_texts(spark, texts, "n", str(tmp_path / "docs"), "texts", str(tmp_path / "q"), collection="raw")
    rows = saved.collect()
    assert sorted(r.feed_id for r in rows) == [1, 2, 3] and len({r.uri for r in rows}) == 3
    assert all(r.collections == ["raw"] for r in rows)


def test_jdbc_to_documents(spark, tmp_path):
    from pyspark.sql import types as T

    url = "jdbc:derby:memory:versadoc_jobs_test;create=true"
    props = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}
    rows = spark.createDataFrame([(1, "a", ["x"]), (2, None, None), (None, "c", [])], "id long, name string, tags array<string>")
    rows.select("id", "name", F.to_json("tags").alias("tags")).write.mode("overwrite").jdbc(url, "PEOPLE", properties=props)
    schema = T.StructType([T.StructField("id", T.LongType()), T.StructField("name", T.StringType()), T.StructField("tags", T.ArrayType(T.StringType()))])
    target = str(tmp_path / "docs")
    docs = {r.uri: json.loads(r.content) for r in migration.jdbc_to_documents(spark, url, "PEOPLE", "id", schema, target, collection="people", slices=2, properties=props).collect()}
    assert docs == {"1": {"id": "1", "name": "a", "tags": "[x]"}, "2": {"id": "2", "name": "", "tags": ""}}
    assert spark.read.parquet(target + "_rejects").count() == 1


def test_load_of_only_invalid_lines_is_empty(spark, tmp_path):
    rows = [(1, "f", 1, None, "a", "{bad", "2026-01-01 00:00:00"), (2, "f", 2, None, "a", "", "2026-01-01 00:00:00")]
    loaded = feeds.load_lines(spark, _feed(spark, rows), str(tmp_path / "docs"), "bad-only", str(tmp_path / "q"))
    assert loaded.count() == 0 and loaded.columns == ["feed_id", "uri", "version", "collections", "content"]
    assert sorted((r.feed_id, r.reason) for r in spark.read.parquet(str(tmp_path / "q")).collect()) == [(1, "syntax"), (2, "blank")]


def test_tagged_load_count_matches_a_direct_count(spark, small_tables):
    from tests.sqlcheck import duck

    con = duck(small_tables)
    con.execute(f"CREATE VIEW documents AS SELECT * FROM read_parquet('{small_tables}/documents.parquet')")
    expected = con.execute("SELECT count(DISTINCT doc_id) FROM documents WHERE lang = 'en' OR source = 'en'").fetchone()[0]
    row = migration.tagged_load_count(spark, small_tables).first()
    assert (row.collection, row.documents) == ("en", expected) and row.as_of is not None


def test_per_row_tags_skip_empty_values(spark, tmp_path):
    rows = spark.createDataFrame([(1, "en", "web"), (2, None, "news"), (3, "", "")], "doc_id long, lang string, source string")
    written = migration.migrate_rows(spark, rows, "doc_id", str(tmp_path / "docs"), "tags", collection=F.array("lang", "source"))
    got = {r.uri: (r.collections, json.loads(r.content)) for r in written.collect()}
    assert got["1"][0] == ["en", "web"] and got["2"][0] == ["news"] and got["3"][0] == []
    assert got["1"][1] == {"doc_id": "1", "lang": "en", "source": "web"}


def test_document_table_compaction(spark, tmp_path):
    from versadoc.plans.doc_table import DocumentTable

    table = DocumentTable(spark, str(tmp_path / "docs"))
    schema = "uri string, collections array<string>, content string"
    table.write_version(spark.createDataFrame([("/a", [], "a1"), ("/b", [], "b1")], schema), 1)
    table.write_version(spark.createDataFrame([("/a", ["x"], "a2")], schema), 2)
    compacted = table.compact(str(tmp_path / "current"))
    assert sorted((r.uri, r.version, r.content) for r in compacted.collect()) == [("/a", 2, "a2"), ("/b", 1, "b1")]


def test_only_a_stopped_load_reuses_its_version(spark, tmp_path):
    table = DocumentTable(spark, str(tmp_path / "docs"))
    stopped = table.version_for("extract")
    assert table.version_for("extract") == stopped
    table.finish("extract", stopped)
    assert table.version_for("extract") > stopped


def test_a_rerun_without_documents_clears_the_stopped_attempt(spark, tmp_path):
    feed = lambda text: _feed(spark, [(1, "f", 1, None, None, text, "2026-01-01 00:00:00")])
    target, quarantine = str(tmp_path / "docs"), str(tmp_path / "q")
    assert feeds.load_lines(spark, feed("{}"), target, "same", quarantine).count() == 1
    assert feeds.load_lines(spark, feed("{"), target, "same", quarantine).count() == 0


def test_bare_texts_become_one_document_a_row(spark, tmp_path):
    texts = spark.createDataFrame([('{"a":1}',), ('{"a":1}',), (' [2] ',), ("[1] [2]",), (None,)], "content string")
    args = [str(tmp_path / name) for name in ("docs", "q", "report")]
    saved = feeds.save_texts(spark, texts, args[0], "texts", args[1], args[2], "raw").collect()
    assert sorted(r.content for r in saved) == [" [2] ", '{"a":1}', '{"a":1}'] and len({r.uri for r in saved}) == 3
    assert [tuple(r) for r in spark.read.json(args[2]).select("loaded", "quarantined").collect()] == [(3, 2)]


def test_text_load_keeps_every_valid_feed_row(spark, small_tables):
    from collections import Counter

    from versadoc.functions.json_text import reason_of

    texts = [r.content for r in spark.read.parquet(f"{small_tables}/json_feed.parquet").select("content").collect()]
    saved = feeds.json_text_load_job(spark, small_tables).collect()
    assert Counter(r.content for r in saved) == Counter(t for t in texts if reason_of(t) == "ok")
    assert len({r.uri for r in saved}) == len(saved)
