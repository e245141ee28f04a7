"""Word search against reading every document in Python. The documents are made up for the tests."""

import collections
import json

import regex

from versadoc.functions.json_text import reason_of
from versadoc.plans.word_search import documents_with_words, word_search_job, write_word_index
from versadoc.sources.tables import read_versions


def _strings(value):
    if isinstance(value, str):
        yield value
    for inner in value.values() if isinstance(value, dict) else value if isinstance(value, list) else ():
        yield from _strings(inner)


def _found(rows, search):
    """Hits per (uri, version) for (uri, version, content) rows."""
    current = {}
    for uri, version, content in rows:
        current[uri] = max(current.get(uri, (version, content)), (version, content), key=lambda v: v[0])
    hits = {}
    for uri, (version, content) in current.items():
        if reason_of(content) == "ok":
            words = collections.Counter(w.lower() for s in _strings(json.loads(content.strip(" \t\r\n\ufeff"))) for w in regex.findall(r"[\p{L}\p{M}\p{Nd}]+", s))
            if all(words[w] for w in search):
                hits[uri, version] = sum(words[w] for w in search)
    return hits


def _search(spark, path, *search):
    return {(r.uri, r.version): r.hits for r in documents_with_words(spark.read.parquet(path), search).collect()}


def test_words_of_odd_documents(spark, tmp_path):
    rows = [
        ("/plain", 1, '{"a": "Café tariff", "tariff": ["x:tariff", {"b" : "TARIFF-release"}]}'),
        ("/escaped", 1, r'{"a": "café \"tariff\" \\", "b": "\ttariff\nrelease:"}'),
        ("/names", 1, '{"tariff" : 1, "release": null, "café"\n: true}'),
        ("/replaced", 1, '{"a": "tariff release"}'),
        ("/replaced", 2, '{"a": "other"}'),
        ("/apart", 3, '["tar", "iff", "tariffs", "release", "cafe"]'),
        ("/invalid", 1, '{"a": "tariff release"} more'),
        ("/null", 1, None),
        ("/empty", 1, "[]"),
        ("/long", 1, json.dumps({"a": 'release \\ " ' * 50_000, "b": "tariff"})),
        ("/marks", 1, '{"a": "été ٣٤ \\ud83d\\ude00tariff"}'),
    ]
    path = str(tmp_path / "index")
    write_word_index(spark.createDataFrame([*rows, rows[0]], "uri string, version long, content string"), path)
    for search in (["tariff"], ["tariff", "release"], ["café"], ["cafe"], ["été"], ["٣٤"]):
        expected = _found(rows, search)
        assert expected and _search(spark, path, *search) == expected
    assert _search(spark, path, "Release", "TARIFF", "release") == _found(rows, ["tariff", "release"])
    assert _search(spark, path, "nowhere", "tariff") == _search(spark, path) == _search(spark, path, " - ") == {}
    scan = documents_with_words(spark.read.parquet(path), ["tariff"])._jdf.queryExecution().executedPlan().toString()
    assert "EqualTo(word,tariff)" in scan or "In(word, [tariff])" in scan


def test_search_of_the_stored_documents(spark, tables):
    rows = [tuple(r) for r in read_versions(spark, tables).select("uri", "version", "content").collect()]
    expected = _found(rows, ["tariff", "release"])
    assert expected and {(r.uri, r.version): r.hits for r in word_search_job(spark, tables).collect()} == expected
