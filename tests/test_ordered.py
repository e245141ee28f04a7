"""Range-partitioned positions and as-of matching against brute-force answers."""

import random

from pyspark.sql import functions as F

from versadoc.operators.batching import interleave_hosts, interleave_shards
from versadoc.operators.ordered import asof_merge, ordinal


def test_ordinal_matches_brute_force_with_a_huge_group(spark):
    rng = random.Random(7)
    rows = []
    for i in range(3000):
        group = "hot" if rng.random() < 0.6 else rng.choice(["a", "b", None])
        rows.append((group, f"k{rng.randrange(10**9):09d}-{i}"))
    df = spark.createDataFrame(rows, "g string, k string")
    got = {(r.g, r.k): r.position for r in ordinal(df, ["k"], within=["g"], num_partitions=7).collect()}
    expected = {}
    for g in {r[0] for r in rows}:
        keys = sorted(k for gg, k in rows if gg == g)
        expected.update({(g, k): i + 1 for i, k in enumerate(keys)})
    assert got == expected


def test_ordinal_without_groups(spark):
    df = spark.range(0, 500).select((F.col("id") * 7 % 500).alias("v"))
    got = sorted((r.v, r.position) for r in ordinal(df, ["v"], num_partitions=5).collect())
    assert got == [(v, v + 1) for v in range(500)]


def test_interleave_uneven_shards_and_hosts(spark):
    manifest = spark.createDataFrame(
        [("h1", "s1", 1), ("h1", "s1", 2), ("h1", "s1", 3), ("h1", "s2", 1), ("h2", "s3", 1), ("h2", "s3", 2)],
        "host string, shard string, batch int",
    )
    per_host = interleave_shards(manifest)
    order = sorted(interleave_hosts(per_host).collect(), key=lambda r: r.global_pos)
    assert [f"{r.host}/{r.shard}/{r.batch}" for r in order] == [
        "h1/s1/1", "h2/s3/1", "h1/s2/1", "h2/s3/2", "h1/s1/2", "h1/s1/3",
    ]
    assert [r.host_pos for r in order] == [1, 1, 2, 2, 3, 4]


def test_null_host_goes_last_within_a_round(spark):
    manifest = spark.createDataFrame([(None, "s9", 1), ("h1", "s1", 1), ("h1", "s1", 2)], "host string, shard string, batch int")
    order = sorted(interleave_hosts(interleave_shards(manifest)).collect(), key=lambda r: r.global_pos)
    assert [(r.host, r.batch) for r in order] == [("h1", 1), (None, 1), ("h1", 2)]


def test_asof_merge_matches_brute_force(spark):
    rng = random.Random(11)
    versions = []
    for v in range(1, 2000):
        key = "hot" if rng.random() < 0.5 else f"u{rng.randrange(40)}"
        versions.append((key, v * 3))
    requests = []
    for rid in range(1500):
        key = "hot" if rng.random() < 0.4 else f"u{rng.randrange(50)}"
        at = None if rng.random() < 0.1 else rng.randrange(0, 6100)
        requests.append((rid, key, at))
    vdf = spark.createDataFrame(versions, "uri string, version long")
    rdf = spark.createDataFrame(requests, "request_id long, uri string, as_of long")
    got = {r.request_id: r.matched_version for r in asof_merge(rdf, vdf, "uri", "as_of", "request_id", num_partitions=9).collect()}
    by_key = {}
    for k, v in versions:
        by_key.setdefault(k, []).append(v)
    expected = {}
    for rid, k, at in requests:
        ok = [v for v in by_key.get(k, []) if at is None or v <= at]
        expected[rid] = max(ok) if ok else None
    assert got == expected


def test_asof_merge_equal_version_is_visible(spark):
    vdf = spark.createDataFrame([("a", 5), ("a", 9)], "uri string, version long")
    rdf = spark.createDataFrame([(1, "a", 5), (2, "a", 4), (3, "a", 9), (4, "b", 9)], "request_id long, uri string, as_of long")
    got = {r.request_id: r.matched_version for r in asof_merge(rdf, vdf, "uri", "as_of", "request_id").collect()}
    assert got == {1: 5, 2: None, 3: 9, 4: None}
