"""Manager chains, exchange rates in force, activity over periods, and feeds loaded one after another."""

import json

import pytest

from versadoc.operators import hierarchy, rates
from versadoc.plans import activity, feeds, organisation
from tests.sqlcheck import spark_rows, sql_rows


@pytest.mark.parametrize("depth", [1, 2, 37, 64])
def test_chains_of_any_length(spark, depth):
    rows = [(k, k - 1, f"n{k}") for k in range(1, depth + 1)] + [(900, None, "top"), (901, 900, "x"), (902, 902, "own"), (903, 904, "p"), (904, 905, "q"), (905, 903, "r"), (906, 905, "below")]
    found = {r.id: r for r in hierarchy.superiors(spark.createDataFrame(rows, "id long, boss long, name string"), "id", "boss", ["name"]).collect()}
    assert {k for k, r in found.items() if r.endless} == {902, 903, 904, 905, 906}
    # Nobody has row 0, so every chain ends with its bare id.
    assert all([(p.id, p.name) for p in found[k].chain] == [(j, f"n{j}" if j else None) for j in range(k - 1, -1, -1)] for k in range(1, depth + 1))
    assert found[900].chain == [] and [p.name for p in found[901].chain] == ["top"]


def test_organisation_documents(spark, small_tables):
    rows = organisation.org_documents_job(spark, small_tables).collect()
    chains = {int(r.uri): r.chain for r in rows}
    assert len(chains) == len(rows) > 0
    for row in rows:
        body = json.loads(row.content)
        assert [p["emp_id"] for p in body["chain"]] == row.chain and (row.chain[:1] or [None])[0] == body["manager_id"]
        assert row.team_size == sum(int(row.uri) in chain for chain in chains.values())


def test_rates_in_force(spark):
    versions = [("/r", 10, '{"rates": {"USD": 2, "GBP": "1"}}'), ("/r", 20, '{"rates": {"USD": 0, "JPY": 4}}'), ("/r", 30, '{"rates": {"USD": 9}'), ("/r", 40, '{"rates": {"USD": 5}}'), ("/x", 15, '{"rates": {"USD": 7}}')]
    held = rates.exchange_rates(spark.createDataFrame(versions, "uri string, version long, content string"), "/r")
    amounts = [("a", 9, "USD", 1.0), ("b", 10, "USD", 1.0), ("c", 35, "USD", 1.0), ("d", 40, "USD", None), ("e", 35, "JPY", 1.0), ("f", 50, "GBP", 1.0), ("g", 1, "EUR", 3.0), ("h", 50, None, 1.0), ("i", 50, "usd", 1.0)]
    found = {r.uri: (r.rate_version, r.rate, r.amount_eur) for r in rates.converted(spark.createDataFrame(amounts, "uri string, version long, currency string, amount double"), held).collect()}
    none = (None, None, None)
    assert found == {"a": none, "b": (10, 2.0, 0.5), "c": (10, 2.0, 0.5), "d": (40, 5.0, None), "e": (20, 4.0, 0.25), "f": none, "g": (None, 1.0, 3.0), "h": none, "i": none}


def test_activity_is_near_the_exact_counts(spark, tables):
    found = {r[:2]: r[2] for r in spark_rows(activity.active_documents_by_day(spark, tables))}
    exact = {r[:2]: r[2] for r in sql_rows(tables, activity.ACTIVE_DOCUMENTS_SQL)}
    assert found.keys() == exact.keys() and all(abs(found[k] - n) <= 0.02 * n for k, n in exact.items())


def test_activity_over_several_loads(spark, tmp_path):
    log = lambda *rows: spark.createDataFrame([(u, ["t", None, "t"], f"{d} 12:00:00") for u, d in rows], "uri string, collections array<string>, at string").selectExpr("uri", "collections", "cast(at as timestamp) written_at")
    activity.summarise_load(log(("/a", "2026-01-01"), ("/b", "2026-01-01")), str(tmp_path / "s"))
    activity.summarise_load(log(("/a", "2026-01-02"), ("/c", "2026-01-05")), str(tmp_path / "s"))
    found = activity.active_documents(spark.read.parquet(str(tmp_path / "s")), days=3)
    assert [round(r.documents) for r in found.orderBy("day").collect()] == [2, 2, 2, 1, 1]


def test_a_later_feed_adds_to_earlier_ones(spark, tmp_path):
    schema = "feed_id long, source_file string, line_no int, uri string, collection string, content string, received_at timestamp"
    place = tmp_path / "feed"
    feed = lambda *ids: spark.createDataFrame([(i, "f", i, None, None, "{}", None) for i in ids], schema).write.mode("overwrite").parquet(str(place / "json_feed.parquet"))
    feed(1, 2, 2)
    first = feeds.json_load_job(spark, str(place)).collect()
    feed(2, 3)
    both = feeds.json_load_job(spark, str(place)).collect()
    assert sorted(r.feed_id for r in both) == [1, 2, 3] and set(map(str, first)) < set(map(str, both))
    assert sorted(map(str, feeds.json_load_job(spark, str(place)).collect())) == sorted(map(str, both))


def test_three_drops_into_one_table(spark, small_tables):
    whole = {r.feed_id: (r.collections, r.content) for r in feeds.json_load_job(spark, small_tables).collect()}
    for _ in range(2):
        rows = feeds.feed_append_job(spark, small_tables).collect()
        assert {r.feed_id: (r.collections, r.content) for r in rows} == whole and len(rows) == len(whole)
        versions = {r.load: r.version for r in rows}
        assert set(versions) == {1, 2} and versions[1] < versions[2] and len({r.version for r in rows}) == 2
