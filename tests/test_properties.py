"""Properties: encodings round-trip, interleaving is a permutation, later writes never change a snapshot."""

import json

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from versadoc.functions.encode import string_valued_json
from versadoc.operators.batching import interleave_hosts, interleave_shards
from versadoc.operators.snapshot import latest_versions

SLOW = settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])

texts = st.lists(st.one_of(st.none(), st.text(max_size=40)), min_size=1, max_size=20)


@SLOW
@given(values=texts)
def test_string_valued_json_round_trips(spark, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "id long, v string")
    got = {r.id: json.loads(r.c) for r in df.select("id", string_valued_json(df).alias("c")).collect()}
    assert got == {i: {"id": str(i), "v": "" if v is None else v} for i, v in enumerate(values)}


layouts = st.dictionaries(
    keys=st.sampled_from(["h1", "h2", "h3", None]),
    values=st.dictionaries(keys=st.sampled_from(["s1", "s2", "s3", "s4"]), values=st.integers(1, 5), min_size=1, max_size=3),
    min_size=1,
    max_size=3,
)


@SLOW
@given(layout=layouts)
def test_interleaving_is_a_permutation(spark, layout):
    rows = []
    for host, shards in layout.items():
        for shard, batches in shards.items():
            rows += [(host, f"{host}-{shard}", b) for b in range(1, batches + 1)]
    manifest = spark.createDataFrame(rows, "host string, shard string, batch int")
    out = interleave_hosts(interleave_shards(manifest)).collect()
    assert sorted(r.global_pos for r in out) == list(range(1, len(rows) + 1))
    def key(r):
        return (r[0] or "", r[1], r[2])

    assert sorted(((r.host, r.shard, r.batch) for r in out), key=key) == sorted(rows, key=key)
    for host in layout:
        positions = sorted(r.host_pos for r in out if r.host == host)
        assert positions == list(range(1, len(positions) + 1))


history = st.lists(st.tuples(st.sampled_from(["/a", "/b", "/c"]), st.integers(1, 30)), min_size=1, max_size=25)


@SLOW
@given(rows=history, later=history, pin=st.integers(1, 30))
def test_later_writes_never_change_a_snapshot(spark, rows, later, pin):
    schema = "uri string, version long"
    base = spark.createDataFrame(rows, schema)
    newer = spark.createDataFrame([(u, v + 30) for u, v in later], schema)
    before = sorted(tuple(r) for r in latest_versions(base, pin).collect())
    after = sorted(tuple(r) for r in latest_versions(base.unionByName(newer), pin).collect())
    expected = sorted({(u, max(v for uu, v in rows if uu == u and v <= pin)) for u, _ in rows if any(uu == u and v <= pin for uu, v in rows)})
    assert before == after == expected
