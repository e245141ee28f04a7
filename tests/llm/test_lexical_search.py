"""Ranked word search against scoring every document. All texts are made up for the tests."""

import collections
import math
import random
import re

import numpy as np
import pytest

from versadoc.llm import lexical_search

WORD = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")


def _terms(text):
    return collections.Counter(WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or "")))


def _expected(rows, items, top):
    docs = [(i, _terms(t)) for i, t in rows]
    n, total = sum(bool(d) for _, d in docs), sum(sum(d.values()) for _, d in docs)
    df = collections.Counter(w for _, d in docs for w in d)
    for item in {i for i, _ in items}:
        terms = {w for i, t in items if i == item for w in _terms(t)}
        scores = []
        for i, d in docs:
            m = 50 + 50 * sum(d.values()) * n // total
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * df[w] + 1))) * (10**9 * d[w] // (1000 * d[w] + 20 * m)) for w in terms if d[w])
            scores += [(-score, i)] if score > 0 else []
        yield from ((item, k + 1, i, -s) for k, (s, i) in enumerate(sorted(scores)[:top]))


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(9)
    vocabulary = [f"w{k}" for k in range(400)]
    weights = [1 / (k + 1) for k in range(400)]
    texts = [" ".join(rng.choices(vocabulary, weights, k=rng.randint(1, 90))) for _ in range(3000)]
    texts += [texts[5]] * 300 + ["W3, w3! É é", None, "", "--", "w7 " * 70_000]
    return [(i * 7 % 3001 + 10_000 * (i // 3001), t) for i, t in enumerate(texts)]


@pytest.mark.parametrize("top", [3, 50])
def test_search_matches_scoring_every_document(spark, rows, tmp_path, top):
    rng = random.Random(2)
    items = [(k, " ".join(f"W{int(400 ** rng.random())}" for _ in range(12))) for k in range(30)] + [(40, "é"), (41, None), (42, "nowhere"), (43, "w0"), (44, rows[5][1]), (44, "w390 w391")]
    index = lexical_search.build_index(spark.createDataFrame(rows, "doc_id long, text string").repartition(3), str(tmp_path / "index"))
    found = lexical_search.search(index, spark.createDataFrame(items, "item_id long, text string"), top)
    assert sorted(map(tuple, found.collect())) == sorted(_expected(rows, items, top))


def test_blocks_that_cannot_matter_stay_packed(rows):
    # One rare and one common term: once the rare one fills the best places, few blocks of the common list are read.
    rng = np.random.default_rng(1)
    rare, common = np.sort(rng.choice(20_000, 60, replace=False)), np.arange(20_000)
    ids = list(range(20_000))
    terms = [np.array([1, 2] if d in set(rare.tolist()) else [2], np.uint64) for d in ids]
    batch = lexical_search.shard_lists(ids, terms, [np.ones(len(t), np.int64) for t in terms], 0).to_pylist()
    words, read = np.array([len(t) for t in terms]), []

    class Counted(lexical_search.Lists):
        def read(self, chosen, words):
            read.append(len(chosen))
            return super().read(chosen, words)

    lists = [Counted(row | {"weight": weight}, lambda count, length: 1000 * count // (count + length)) for row, weight in zip(batch[1:], (100, 1), strict=True)]
    found, scores = lexical_search.best_documents(lists, np.array(ids), words, 10)
    assert found.tolist() == rare[:10].tolist() and len(set(scores.tolist())) == 1
    assert read[0] == 1 and read[1] <= 60 < len(common) / lexical_search.BLOCK_DOCS


def test_numbers_of_any_size_survive_packing():
    values = np.concatenate([np.arange(300), 2 ** np.arange(40), 2 ** np.arange(40) - 1])
    assert (lexical_search.unpack(lexical_search.pack(values)[0]) == values).all()


def test_empty_tables(spark, tmp_path):
    docs, items = spark.createDataFrame([(1, "a"), (None, "a b")], "doc_id long, text string"), spark.createDataFrame([(None, "b")], "item_id long, text string")
    assert lexical_search.search(lexical_search.build_index(docs.limit(0), str(tmp_path / "none")), items).count() == 0
    index = lexical_search.build_index(docs, str(tmp_path / "some"))
    assert lexical_search.search(index, items.limit(0)).count() == 0
    assert [(r.item_id, r.doc_id) for r in lexical_search.search(index, items).collect()] == [(None, None)]
