"""Each query function against the reference SQL kept beside it, over the sf0.01 tables."""

import pytest

from tests.sqlcheck import difference
from versadoc.plans import  store, upkeep


def test_distinct_uri_estimates_within_five_percent(spark, tables):
    from tests.sqlcheck import duck

    exact = dict(
        duck(tables)
        .execute("SELECT t, count(DISTINCT uri) FROM (SELECT uri, unnest(collections) AS t FROM doc_versions) GROUP BY t")
        .fetchall()
    )
    got = {r.collection: r.uris_estimate for r in store.approx_distinct_uris_per_collection(spark, tables).collect()}
    assert set(got) == set(exact)
    for tag, n in exact.items():
        assert abs(got[tag] - n) <= 0.05 * n


def test_size_quantiles_within_rank_tolerance(spark, tables):
    from tests.sqlcheck import duck

    sql = """
    WITH cur AS (SELECT * FROM doc_versions QUALIFY row_number() OVER (PARTITION BY uri ORDER BY version DESC) = 1)
    SELECT t, list(length(content)) FROM (SELECT content, unnest(list_distinct(collections)) AS t FROM cur WHERE content IS NOT NULL)
    GROUP BY t"""
    sizes = {t: sorted(v) for t, v in duck(tables).execute(sql).fetchall()}
    got = {r.collection: r for r in store.approx_content_size_quantiles(spark, tables).collect()}
    assert set(got) == set(sizes)
    for tag, values in sizes.items():
        n = len(values)
        assert got[tag].documents == n
        for q, value in ((0.5, got[tag].p50), (0.9, got[tag].p90), (0.99, got[tag].p99)):
            ranks = [i + 1 for i, v in enumerate(values) if v == value]
            assert ranks and min(abs(r - q * n) for r in ranks) <= 0.01 * n + 1


@pytest.mark.parametrize("size", [37, 50])
def test_small_batches_cross_range_partitions(spark, tables, size):
    placed = f"""
    SELECT c.uri, c.shard, l.host, CAST((row_number() OVER (PARTITION BY l.host, c.shard ORDER BY c.uri) - 1) // {size} + 1 AS INTEGER) AS batch
    FROM (SELECT * FROM doc_versions QUALIFY row_number() OVER (PARTITION BY uri ORDER BY version DESC) = 1) c
    LEFT JOIN forest_layout l ON c.shard = l.shard"""
    manifest = f"SELECT host, shard, batch, count(*), min(uri), max(uri) FROM ({placed}) GROUP BY ALL"
    turns = f"""
    SELECT host, shard, batch, h, row_number() OVER (ORDER BY h, host NULLS LAST) FROM (
        SELECT host, shard, batch, row_number() OVER (PARTITION BY host ORDER BY batch, shard) AS h
        FROM (SELECT DISTINCT host, shard, batch FROM ({placed})))"""
    assert difference(store.batch_manifest(spark, tables, batch_size=size), tables, manifest) is None
    assert difference(store.interleave_hosts(spark, tables, batch_size=size), tables, turns) is None


def test_rebalance_plan_with_small_batches(spark, tables):
    assert difference(upkeep.shard_rebalance_plan(spark, tables, batch_size=37), tables, upkeep.overloaded_shards_sql(37)) is None
