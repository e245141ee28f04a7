"""Tables in buckets: loads replace only what they touch, and a stopped or repeated load changes nothing."""

import json

import pytest
from pyspark.sql import functions as F

from versadoc.functions import json_merge
from versadoc.operators.ordered import following
from versadoc.operators.snapshot import latest_versions
from versadoc.plans import intervals, member_index, patches
from versadoc.plans.bucket_table import BucketTable
from tests.sqlcheck import difference

LOG = "uri string, version long, collections array<string>, content string, shard string, written_at timestamp"
LINES = "feed_id long, uri string, received_at string, content string"


def _log(spark, rows):
    return spark.createDataFrame([(uri, version, [], content, "s", None) for uri, version, content in rows], LOG)


def test_a_load_rewrites_only_the_buckets_it_touches(spark, tmp_path):
    table = BucketTable(spark, str(tmp_path / "t"), buckets=8)
    table.write("first", spark.range(200).select(F.concat(F.lit("/"), "id").alias("uri"), F.lit(1).alias("v")))
    before, changed = table.current(), spark.createDataFrame([("/7", 2)], "uri string, v int")
    (bucket,) = table.touched(changed)
    table.write("second", table.read([bucket]).where("uri <> '/7'").union(changed))
    after = table.current()
    assert {b for b in after if after[b] != before[b]} == {bucket} and len(after) == 8
    assert table.read().count() == 200 and table.read().where("v = 2").count() == 1


def test_an_uncommitted_load_is_not_read(spark, tmp_path, monkeypatch):
    table = BucketTable(spark, str(tmp_path / "t"))
    table.write("first", spark.createDataFrame([("/a", 1)], "uri string, v int"))
    monkeypatch.setattr(BucketTable, "_any", lambda *_: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        table.write("stopped", spark.createDataFrame([("/a", 2), ("/b", 2)], "uri string, v int"))
    assert [tuple(r) for r in table.read().collect()] == [("/a", 1)] and not table.has("stopped")


def test_an_empty_load_leaves_the_table_as_it_is(spark, tmp_path):
    table = BucketTable(spark, str(tmp_path / "t"))
    rows = spark.createDataFrame([("/a", 1)], "uri string, v int")
    table.write("first", rows)
    table.write("empty", rows.limit(0))
    assert table.read().count() == 1 and table.has("empty")


def test_intervals_equal_snapshots_at_every_version(spark, tmp_path):
    rows = [("/hot", v, f"{v}") for v in range(1, 60)] + [("/a", 5, "a"), ("/a", 40, None), ("/a", 40, None), ("/b", 33, "b"), ("/c", 12, "c")]
    log, table = _log(spark, rows), BucketTable(spark, str(tmp_path / "t"), buckets=4)
    for load, (low, high) in enumerate(((0, 20), (20, 35), (35, 99)), 1):
        intervals.add_versions(table, log.where(F.col("version").between(low + 1, high)), load)
    intervals.add_versions(table, log, 3)
    for version in (0, 1, 12, 20, 21, 34, 40, 59, 100):
        found = intervals.documents_as_of(table, version).select("uri", "valid_from", "content").collect()
        assert sorted(found, key=str) == sorted(latest_versions(log, version).select("uri", F.col("version").alias("valid_from"), "content").collect(), key=str)
    ended = {(r.uri, r.valid_from): (r.valid_to, r.loaded_by, r.closed_by) for r in table.read().collect()}
    assert ended["/hot", 20] == (21, 1, 2) and ended["/a", 5] == (40, 1, 3) and ended["/c", 12] == (None, 1, None)
    assert "Exchange" not in intervals.documents_as_of(table, 20)._jdf.queryExecution().executedPlan().toString()
    with pytest.raises(ValueError, match="not above"):
        intervals.add_versions(table, _log(spark, [("/a", 7, "late")]), 4)


def test_interval_job_matches_sql(spark, small_tables):
    assert difference(intervals.version_intervals_job(spark, small_tables), small_tables, intervals.VALIDITY_INTERVALS_SQL) is None


def test_following_rows_across_partitions(spark):
    rows = spark.range(1000).select((F.col("id") % 3).alias("k"), "id")
    found = following(rows.where("k < 2 or id = 5"), "k", "id", num_partitions=7).collect()
    assert all((r.following and r.following.id) == (r.id + 3 if r.id < 996 and r.k < 2 or r.id == 996 else None) for r in found)


def _merge(old, patch):
    """The rule for JSON merge patches, on parsed values."""
    if not isinstance(patch, dict):
        return patch
    new = dict(old) if isinstance(old, dict) else {}
    for name, value in patch.items():
        if value is None:
            new.pop(name, None)
        else:
            new[name] = _merge(new.get(name), value)
    return new


PATCHES = ['{"a": {"b": 1, "x": null}}', '{"a": 5}', '{"a": {"c": {"d": [1, {"a": null}]}}, "é\\n": "q\\"}"}', '{"a": null}', '{"a": {"c": null, "n": {}}}', "{}", '{"b": 1.10, "a": {"c": {"e": 1}}}']


@pytest.mark.parametrize("first", PATCHES)
def test_joined_recipes_do_what_single_patches_do(first):
    for second in PATCHES:
        for third in PATCHES:
            recipes = [json_merge.as_recipe(p) for p in (first, second, third)]
            whole = json_merge.joined(json_merge.joined(recipes[0], recipes[1]), recipes[2])
            for text in ("{}", '{"a": {"b": 0, "x": 1, "c": {"d": 2, "f": 3}}, "z": 12345678901234567890.10}'):
                expected = _merge(_merge(_merge(json.loads(text), json.loads(first)), json.loads(second)), json.loads(third))
                assert json.loads(json_merge.applied(text, whole)) == expected


def test_very_deep_patches(spark):
    text = '{"a":' * 3000 + "1" + "}" * 3000
    row = spark.createDataFrame([("{}", text)], "t string, p string").select(json_merge.apply_recipe("t", json_merge.patch_recipe("p"))).first()
    assert row[0] == text


def test_patches_apply_once_and_in_order(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(patches, "TOGETHER", 3)
    table = BucketTable(spark, str(tmp_path / "t"), buckets=4)
    stored = [("/hot", 1, [], '{"n": 0, "long": 0.10000000000000000000000001}'), ("/b", 2, ["t"], '{"x": 1}'), ("/bad", 3, [], "[1]"), ("/same", 4, [], "{}")]
    table.write("store", spark.createDataFrame(stored, "uri string, version long, collections array<string>, content string"))
    lines = [(k, " /hot ", f"2026-01-{30 - k:02}", f'{{"n": {k}, "k{k % 4}": {{"{k}": {k}}}}}') for k in range(29)]
    lines += [(50, "/b", "2026-01-01", '{"ref": "r", "x": null}'), (51, "/b", "2026-01-01", "{"), (52, "/bad", "2026-01-01", "{}"), (53, "/b", "2026-01-01", "[]"), (54, "/none", "2026-01-01", "{}")]
    feed = spark.createDataFrame(lines, LINES)
    run = lambda: {r.uri: r for r in patches.apply_patches(table, feed, "feed", str(tmp_path / "out")).collect()}
    changed = run()
    assert changed["/hot"].patches == 29 and "0.10000000000000000000000001" in changed["/hot"].content
    assert json.loads(changed["/hot"].content)["n"] == 0 and len(json.loads(changed["/hot"].content)["k1"]) == 7
    assert (json.loads(changed["/b"].content), changed["/b"].ref, changed["/b"].members) == ({"ref": "r"}, "r", 1)
    rejects = {r.feed_id: r.reason for r in spark.read.parquet(str(tmp_path / "out" / "rejects")).collect()}
    assert rejects == {51: "syntax", 52: "document", 53: "not_object"}
    assert run() == changed and {r.uri: r.version for r in table.read().collect()}["/same"] == 4
    assert table.read().count() == 4


def test_index_follows_later_loads_and_filters_reach_the_files(spark, tmp_path):
    invoice = lambda status, amount: json.dumps({"type": "invoice", "status": status, "amount": amount, "currency": "EUR", "customer": {"country": "DE"}})
    table = BucketTable(spark, str(tmp_path / "t"), buckets=4)
    member_index.index_versions(table, _log(spark, [("/a", 5, invoice("open", "12.50")), ("/b", 1, invoice("open", 12.5)), ("/c", 1, "{")]), "1")
    found = lambda: member_index.find_documents(table, (F.col("status") == "open") & (F.col("amount") == 12.5))
    assert {r.uri for r in found().collect()} == {"/a", "/b"}
    # A newer version takes a document out; an older one that comes late changes nothing.
    later = _log(spark, [("/b", 2, invoice("paid", 12.5)), ("/a", 4, invoice("paid", 1))])
    member_index.index_versions(table, later, "2")
    member_index.index_versions(table, later, "2")
    assert {r.uri for r in found().collect()} == {"/a"} and table.read().count() == 3
    assert "EqualTo(status,open)" in found()._jdf.queryExecution().executedPlan().toString()


def test_a_short_list_of_uris_reads_few_rows(spark, tmp_path):
    table = BucketTable(spark, str(tmp_path / "t"), buckets=4)
    # In no order, so that only Bloom filters can tell where a URI isn't; small files stand for parts of large ones.
    rows = spark.range(40_000).select(F.sha2(F.col("id").cast("string"), 256).alias("uri"), "id").repartition(40)
    with_conf = {"spark.sql.files.maxRecordsPerFile": "500"}
    for name, value in with_conf.items():
        spark.conf.set(name, value)
    try:
        table.write("first", rows, sort=("id",))
    finally:
        for name in with_conf:
            spark.conf.unset(name)
    uris = [rows.where(f"id = {k}").first().uri for k in (5, 39_000)]
    found = table.fetch([*uris, "none"])
    assert sorted(r.id for r in found.collect()) == [5, 39_000]
    plan = found._jdf.queryExecution().executedPlan()
    scan = plan.collectLeaves().head()
    assert 2 <= scan.metrics().apply("numOutputRows").value() < 4_000
