"""Snapshots, collection membership, fetch and upsert on small hand-made version logs."""

from pyspark.sql import functions as F

from versadoc.operators import snapshot

SCHEMA = "uri string, version long, collections array<string>, content string"

# Membership changes between versions: /a leaves red at version 2.
HISTORY = [
    ("/a", 1, ["red"], "a1"),
    ("/b", 1, ["red", "blue"], "b1"),
    ("/c", 1, [], "c1"),
    ("/a", 2, ["blue"], "a2"),
    ("/d", 3, ["red"], "d3"),
    ("/d", 3, ["red"], "d3"),  # exact repeat
]


def _contents(df):
    return sorted(r["content"] for r in df.collect())


def test_collection_members_follow_the_current_version(spark):
    versions = spark.createDataFrame(HISTORY, SCHEMA)
    expected = {
        0: ([], []),
        1: (["a1", "b1"], ["b1"]),
        2: (["b1"], ["a2", "b1"]),
        3: (["b1", "d3"], ["a2", "b1"]),
    }
    for as_of, (red, blue) in expected.items():
        assert _contents(snapshot.collection_members(versions, "red", as_of)) == red
        assert _contents(snapshot.collection_members(versions, "blue", as_of)) == blue


def test_latest_versions_drops_exact_repeats(spark):
    versions = spark.createDataFrame(HISTORY, SCHEMA)
    latest = snapshot.latest_versions(versions)
    assert sorted((r.uri, r.version) for r in latest.collect()) == [("/a", 2), ("/b", 1), ("/c", 1), ("/d", 3)]


def test_snapshot_is_unaffected_by_later_writes(spark):
    versions = spark.createDataFrame(HISTORY, SCHEMA)
    before = sorted(snapshot.latest_versions(versions, 2).collect())
    later = spark.createDataFrame([("/a", 9, ["red"], "a9"), ("/e", 10, [], "e10")], SCHEMA)
    after = sorted(snapshot.latest_versions(versions.unionByName(later), 2).collect())
    assert before == after


def test_collection_filter_keeps_history(spark):
    versions = spark.createDataFrame(HISTORY, SCHEMA)
    rows = snapshot.collection_filter(versions, "red").collect()
    assert sorted((r.uri, r.version) for r in rows) == [("/a", 1), ("/b", 1), ("/d", 3)]
    assert snapshot.collection_filter(versions, "Red").count() == 0


def test_upsert_replaces_whole_documents(spark):
    current = spark.createDataFrame([("/a", 1, ["x"], "old"), ("/b", 1, ["y"], "keep")], SCHEMA)
    incoming = spark.createDataFrame([("/a", 5, [], "new"), ("/z", 5, ["z"], "added")], SCHEMA)
    merged = {r.uri: r for r in snapshot.upsert(current, incoming, flag="changed").collect()}
    assert merged["/a"].content == "new" and merged["/a"].collections == [] and merged["/a"].changed
    assert merged["/b"].content == "keep" and not merged["/b"].changed
    assert merged["/z"].changed and len(merged) == 3


def test_changes_between_snapshots(spark):
    versions = spark.createDataFrame(HISTORY, SCHEMA)
    diff = {r.uri: (r.old_version, r.new_version, r.change) for r in snapshot.snapshot_changes(versions, 1, 3).collect()}
    assert diff == {"/a": (1, 2, "changed"), "/d": (None, 3, "added")}
    moves = {r.uri: r.change for r in snapshot.membership_changes(versions, "red", 1, 3).collect()}
    assert moves == {"/a": "left", "/d": "joined"}


def test_fetch_is_byte_exact(spark):
    versions = spark.createDataFrame(HISTORY, SCHEMA)
    # Near misses: other case, trailing space or slash.
    asked = spark.createDataFrame([("/a",), ("/a",), ("/A",), ("/b ",), ("/b/",), ("/c",)], "uri string")
    found = snapshot.fetch_by_uri(snapshot.latest_versions(versions), asked)
    assert sorted(r.uri for r in found.collect()) == ["/a", "/c"]
    misses = {r.uri: r.requests for r in snapshot.unknown_uris(versions, asked).collect()}
    assert misses == {"/A": 1, "/b ": 1, "/b/": 1}


def test_snapshot_at_time(spark):
    rows = [("/a", 1, ["t"], "x", "2026-01-01 00:00:00"), ("/a", 2, ["t"], "y", "2026-02-01 00:00:00")]
    df = spark.createDataFrame(rows, SCHEMA + ", ts string").withColumn("written_at", F.to_timestamp("ts")).drop("ts")
    got = snapshot.snapshot_at_time(df, "2026-01-15 00:00:00").collect()
    assert [(r.uri, r.version) for r in got] == [("/a", 1)]


def test_near_miss_lookups_suggest_the_existing_uri(spark):
    from versadoc.operators.lookups import near_misses

    versions = spark.createDataFrame(HISTORY + [("/docs/x.json", 1, [], "x")], SCHEMA)
    asked = spark.createDataFrame([("/DOCS/x.json",), ("/docs/x",), ("/docs/x.json/",), ("/docs/x.json",), ("/nothing",)], "uri string")
    got = {r.uri: (r.requests, r.suggested_uri) for r in near_misses(asked, versions).collect()}
    assert got == {"/DOCS/x.json": (1, "/docs/x.json"), "/docs/x": (1, "/docs/x.json"), "/docs/x.json/": (1, "/docs/x.json")}
