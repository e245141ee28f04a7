"""Merkle manifests against a plain tree, with leaves enough for three bundles on top of each other."""

import hashlib

import pytest
from pyspark.sql import functions as F

from versadoc.llm import manifest

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string"


def _digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def _leaf(row):
    return _digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def _tree(nodes):
    """The root, and for each node the digests before and after its path, lowest level first."""
    paths, below = [[] for _ in nodes], [[k] for k in range(len(nodes))]
    while len(nodes) > 1:
        runs = [range(i, min(i + 3, len(nodes))) for i in range(0, len(nodes), 3)]
        for run in runs:
            for k in run:
                for leaf in below[k]:
                    paths[leaf].append((nodes[run[0] : k], nodes[k + 1 : run[-1] + 1]))
        nodes, below = [_digest(*nodes[r[0] : r[-1] + 1]) for r in runs], [sum((below[k] for k in r), []) for r in runs]
    return nodes[0], paths


def _expected(rows, changed):
    sources = sorted({r[1] for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    each = {s: sorted(r for r in rows if r[1] == s) for s in sources}
    trees = {s: _tree([_leaf(r) for r in each[s]]) for s in sources}
    root, above = _tree([trees[s][0] for s in sources])
    for s, up in zip(sources, above, strict=True):
        for row, path in zip(each[s], trees[s][1], strict=True):
            node, path = _leaf((*row[:4], changed(row))), path + up
            for before, after in path:
                node = _digest(*before, node, *after)
            yield row[0], _leaf(row), trees[s][0], root, _digest(*(d for step in path for side in step for d in side)), node, node == root


def test_proofs_match_a_plain_tree(spark, tmp_path):
    sources = {0: "é", 1: None, 2: "", 3: "z"}
    rows = [(i, sources.get(i % 2000, "big"), None if i % 7 else "en", i, None if i % 11 == 0 else f"text {i % 5}") for i in range(6700)] + [(9999, "lone", "de", None, "alone")]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    claimed = F.when(F.col("doc_id") % 10 == 3, F.concat("text", F.lit("!"))).otherwise(F.col("text"))
    found = manifest.prove(docs, str(tmp_path / "nodes"), claimed)
    columns = ["doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root", "verified"]
    expected = list(_expected(rows, lambda r: f"{r[4]}!" if r[0] % 10 == 3 and r[4] else r[4]))
    assert sorted(tuple(r) for r in found.select(columns).collect()) == sorted(expected)


@pytest.mark.parametrize("n", [0, 1, 2])
def test_few_and_repeated_rows(spark, tmp_path, n):
    docs = spark.createDataFrame([(None, None, None, None, None)] * n, SCHEMA)
    found = manifest.prove(docs, str(tmp_path / "nodes")).collect()
    leaf = _digest("-----")
    assert [(r.leaf, r.root, r.verified) for r in found] == [(leaf, leaf if n == 1 else _digest(leaf, leaf), True)] * n


def test_a_part_of_a_tree_always_has_four_levels():
    assert [manifest.bundle_records(["a"] * n, whole)[1] for n, whole in ((1, False), (81, False), (1, True), (4, True), (81, True))] == [4, 4, 0, 2, 4]
