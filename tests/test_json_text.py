"""Strict JSON validation, reasons, paths and variant member access."""

import pytest
from pyspark.sql import functions as F

from versadoc.functions.json_text import json_paths, json_reason, kind, object_paths, parsed, paths_of, reason_of, string_member

BOM = "\ufeff"

CASES = [
    ('{"a":1,"b":{"c":[1,2]}}', "ok"),
    ('{"a":"x"}', "ok"),
    ("[1]", "ok"),
    ("null", "not_container"),
    ('"text"', "not_container"),
    ("42", "not_container"),
    ("{bad", "syntax"),
    ('{"a":1,"a":2}', "duplicate_key"),
    ('{"a":{"b":1,"b":1}}', "duplicate_key"),
    ('[{"k":1},{"k":2}]', "ok"),
    ('{"a":1} x', "trailing"),
    ('{"a":1}{"b":2}', "trailing"),
    ('{"a":1,"a":2} x', "trailing"),
    ("", "blank"),
    (" \n\t ", "blank"),
    (BOM, "blank"),
    (BOM + '{"a":1}', "ok"),
    ('  \n{"a":1}\n  ', "ok"),
    (BOM + BOM + '{"a":1}', "syntax"),
    ('{"a":NaN}', "syntax"),
    ('{"a":01}', "syntax"),
    ('{"a":1', "syntax"),
    (None, "null"),
]


@pytest.mark.parametrize("text,reason", CASES)
def test_reason_of(text, reason):
    assert reason_of(text) == reason


def test_udf_agrees_with_python(spark):
    df = spark.createDataFrame([(i, t) for i, (t, _) in enumerate(CASES)], "i int, content string")
    got = {r.i: r.reason for r in df.select("i", json_reason("content").alias("reason")).collect()}
    assert got == {i: reason for i, (_, reason) in enumerate(CASES)}


def test_paths_and_types():
    doc = '{"type":"invoice","lines":[{"qty":2},{"qty":"3"}],"customer":{"name":null},"ok":true,"n":1.5}'
    assert paths_of(doc) == sorted(
        [
            ("type", "string"),
            ("lines", "array"),
            ("lines[]", "object"),
            ("lines[].qty", "number"),
            ("lines[].qty", "string"),
            ("customer", "object"),
            ("customer.name", "null"),
            ("ok", "boolean"),
            ("n", "number"),
        ]
    )
    assert paths_of("[1, [2]]") == [("[]", "array"), ("[]", "number"), ("[][]", "number")]
    assert paths_of("[1]", objects_only=True) is None
    assert paths_of('{"a":1} x') is None and paths_of('{"a":1,"a":2}') is None and paths_of(None) is None


def test_paths_udf(spark):
    df = spark.createDataFrame([('{"a":{"b":[true]}}',)], "content string")
    got = df.select(F.explode(json_paths("content")).alias("p")).select("p.path", "p.json_type").collect()
    assert sorted(tuple(r) for r in got) == [("a", "object"), ("a.b", "array"), ("a.b[]", "boolean")]
    mixed = spark.createDataFrame([("[1]",), ("{bad",), ('{"k":"v"}',)], "content string")
    assert [r[0] for r in mixed.select(object_paths("content")).collect()] == [None, None, [("k", "string")]]


def test_string_member_does_not_stringify_numbers(spark):
    df = spark.createDataFrame([('{"type":"invoice"}',), ('{"type":7}',), (BOM + ' {"type":"x"} ',), ("[1]",)], "content string")
    doc = parsed("content")
    got = [r[0] for r in df.select(string_member(doc, "$.type")).collect()]
    assert got == ["invoice", None, "x", None]
    kinds = [r[0] for r in df.select(kind(doc)).collect()]
    assert kinds == ["object", "object", "object", "array"]
