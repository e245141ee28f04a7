"""Physical plans keep the properties the queries rely on at scale: pushdown, pruning, early limits."""

import pytest

from versadoc.plans import orders, store


def _plan(df, capsys) -> str:
    capsys.readouterr()
    df.explain()
    return capsys.readouterr().out


def test_uri_listing_reads_no_bodies(spark, tables, capsys):
    plan = _plan(store.collection_uris(spark, tables), capsys)
    assert "ReadSchema: struct<uri:string,version:bigint,collections:array<string>>" in plan
    assert "content" not in plan


def test_version_bound_reaches_the_scan(spark, tables, capsys):
    plan = _plan(store.snapshot_read(spark, tables), capsys)
    assert f"LessThanOrEqual(version,{store.PINNED_VERSION})" in plan


def test_current_version_is_limited_before_the_shuffle(spark, tables, capsys):
    lines = _plan(store.snapshot_read(spark, tables), capsys).splitlines()
    partial = next(i for i, line in enumerate(lines) if "WindowGroupLimit [uri" in line and line.rstrip().endswith("Partial"))
    exchange = next(i for i, line in enumerate(lines) if "Exchange hashpartitioning(uri" in line)
    # The printed tree lists consumers above producers: the partial limit runs before the exchange.
    assert exchange < partial


def test_directory_prefix_reaches_the_scan(spark, tables, capsys):
    plan = _plan(store.directory_scan(spark, tables), capsys)
    assert "StringStartsWith(uri,/invoices/2026/03/)" in plan


def test_layout_join_is_broadcast(spark, tables, capsys):
    plan = _plan(store.unknown_shard_documents(spark, tables), capsys)
    assert "BroadcastExchange" in plan or "BroadcastHashJoin" in plan


@pytest.fixture
def shop(spark, tmp_path):
    """Orders, customers and lines too large to broadcast; the lines of two orders and of none are orphans."""
    spark.range(20_000).selectExpr("id AS o_orderkey", "id % 5000 AS o_custkey").write.parquet(str(tmp_path / "orders"))
    spark.range(5_000).selectExpr("id AS c_custkey", "'c' || id AS c_name").write.parquet(str(tmp_path / "customers"))
    unknown = "CASE WHEN id < 3 THEN 70000 WHEN id = 3 THEN 80000 WHEN id > 4 THEN id % 20000 END"
    spark.range(40_000).selectExpr(f"{unknown} AS l_orderkey", "id % 7 AS l_partkey").write.parquet(str(tmp_path / "lines"))
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "10k")
    yield [spark.read.parquet(str(tmp_path / name)) for name in ("orders", "customers", "lines")]
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_lines_stay_in_place_while_orphans_are_found(shop, tmp_path, capsys):
    known, _, lines = shop
    orphans = orders.lines_without_order(lines, known, str(tmp_path / "unknown"))
    assert "Exchange hashpartitioning" not in _plan(orphans, capsys)
    assert sorted(r.l_orderkey or 0 for r in orphans.collect()) == [0, 70000, 70000, 70000, 80000]


def test_lines_meet_by_order_before_they_are_collected(shop, capsys):
    documents = orders.order_documents(*shop)
    plan = _plan(documents, capsys).splitlines()
    exchange = next(i for i, line in enumerate(plan) if "Exchange hashpartitioning(l_orderkey" in line)
    # Consumers are printed above producers.
    assert exchange > max(i for i, line in enumerate(plan) if "partial_collect_list" in line)
    assert documents.count() == 20_000 and documents.where("line_count > 0").count() == 20_000
