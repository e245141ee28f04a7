"""Benchmark passages in documents against brute force. All texts are made up for the tests."""

import hashlib
import random
import re

from pyspark.sql import functions as F

from versadoc.llm import decontamination

WORD = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")


def _words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def _expected(text, items):
    words, hit, found = _words(text), set(), set()
    for item, other in items:
        other = _words(other)
        for k in range(max(1, len(other) - 9)) if other else ():
            window = other[k : k + 10]
            starts = [s for s in range(len(words) - len(window) + 1) if words[s : s + len(window)] == window]
            hit.update(s + j for s in starts for j in range(len(window)))
            found |= {str("" if item is None else item)} if starts else set()
    return len(words), len(hit), len(found), hashlib.sha256(",".join(sorted(found)).encode()).hexdigest(), bool(hit)


def _rows():
    rng = random.Random(4)
    prose = lambda n: " ".join(rng.choice(["alba", "Bora", "cet", "dum", "élan", "Été", "fin7", "go"]) for _ in range(n))
    passage = prose(25)
    items = [(1, passage), (2, passage[10:]), (30, "Short item, here"), (4, None), (5, "..."), (6, "élan"), (None, prose(12)), (7, "go " * 14), (7, prose(11))]
    texts = [prose(200), f"{prose(40)}! {passage.upper().replace('É', 'é')} {prose(3)}", passage.replace(" ", ",\n"), " ".join(passage.split()[:12]), " ".join(passage.split()[:9])]
    texts += ["a short ITEM -- here; short item", "go " * 3000, items[6][1], "Élan", None, "", "?!", "x"] + [f"{prose(5)} {passage}"] * 40
    return items, texts


def test_contamination_matches_brute_force(spark):
    items, texts = _rows()
    # Two different texts share the last id, and one row has none.
    rows = [*enumerate(texts), (0, passage := items[0][1]), (None, passage)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    found = decontamination.contamination(docs, spark.createDataFrame(items, "item_id long, text string")).collect()
    assert sorted(map(repr, map(tuple, found))) == sorted(repr((i, *_expected(t, items))) for i, t in rows)


def test_only_documents_without_passages_stay(spark):
    items, texts = _rows()
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("copy", F.lit("own")).withColumn("window", F.lit(1))
    kept = decontamination.without_contamination(docs, spark.createDataFrame(items, "item_id long, text string"))
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {i for i, t in enumerate(texts) if not _expected(t, items)[-1]}


def test_no_documents_or_no_items(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a b")], "item_id long, text string")
    assert decontamination.contamination(docs.limit(0), items).count() == 0
    assert decontamination.contamination(docs, items.limit(0)).first()[1:5] == (2, 0, 0, hashlib.sha256(b"").hexdigest())
