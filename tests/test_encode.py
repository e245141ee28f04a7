"""Row encodings: string-valued and typed JSON, keys, one document per key."""

import datetime as dt
import decimal
import json

from pyspark.sql import functions as F

from versadoc.functions.encode import minted_uri, requested_collections, row_key, string_valued_json, typed_json
from versadoc.operators.migration import documents_from_rows, key_report, outcome_counts


def test_string_valued_rows(spark):
    df = spark.createDataFrame(
        [(1, "plain", 1.5), (2, None, None), (3, 'say "hi"', 0.0), (None, "x", 1.0), (4, "a", 1.0), (4, "b", 1.0)],
        "id int, name string, score double",
    )
    docs = {r.uri: json.loads(r.content) for r in documents_from_rows(df, "id").collect()}
    assert docs == {
        "1": {"id": "1", "name": "plain", "score": "1.5"},
        "2": {"id": "2", "name": "", "score": ""},
        "3": {"id": "3", "name": 'say "hi"', "score": "0.0"},
        "4": {"id": "4", "name": "b", "score": "1.0"},
    }
    report = {r.status: r.rows for r in outcome_counts(df, "id").collect()}
    assert report == {"written": 4, "rejected_null_key": 1, "duplicate_dropped": 1}


def test_text_survives_escaping(spark):
    # Made-up note text exercising quotes, backslashes, control characters and non-ASCII.
    note = 'a "quote", a back\\slash,\nnew line,\ttab, \x01 ctrl, café, 😀'
    df = spark.createDataFrame([(1, note)], "id long, notes string")
    content = df.select(string_valued_json(df).alias("c")).first().c
    assert json.loads(content) == {"id": "1", "notes": note}


def test_value_text_forms(spark):
    schema = "d decimal(12,2), b boolean, day date, ts timestamp, tags array<string>, addr struct<street:string,city:string>"
    row = (
        decimal.Decimal("10.50"),
        True,
        dt.date(2026, 3, 1),
        dt.datetime(2026, 3, 1, 4, 5, 6, 120000, tzinfo=dt.timezone.utc),
        ["x", "y"],
        ("Main", None),
    )
    df = spark.createDataFrame([row], schema)
    plain = json.loads(df.select(string_valued_json(df).alias("c")).first().c)
    assert plain == {
        "d": "10.50",
        "b": "true",
        "day": "2026-03-01",
        "ts": "2026-03-01 04:05:06.12",
        "tags": "[x, y]",
        "addr": "{Main, null}",
    }
    typed = json.loads(df.select(typed_json(df).alias("c")).first().c)
    assert typed == {
        "d": 10.5,
        "b": True,
        "day": "2026-03-01",
        "ts": "2026-03-01T04:05:06.120000Z",
        "tags": ["x", "y"],
        "addr": {"street": "Main", "city": None},
    }


def test_keys_and_tags(spark):
    df = spark.createDataFrame([(12, "Feeds"), (None, ""), (-3, None), (5, " x ")], "k long, c string")
    got = df.select(row_key("k").alias("u"), requested_collections("c").alias("t")).collect()
    assert [(r.u, r.t) for r in got] == [("12", ["Feeds"]), (None, []), ("-3", []), ("5", [" x "])]


def test_minted_uris_are_distinct_and_repeatable(spark):
    df = spark.createDataFrame([(i, "same text") for i in range(200)], "feed_id long, content string")
    first = {r.feed_id: r.uri for r in df.select("feed_id", minted_uri("feed_id").alias("uri")).collect()}
    again = {r.feed_id: r.uri for r in df.repartition(7).select("feed_id", minted_uri("feed_id").alias("uri")).collect()}
    assert first == again and len(set(first.values())) == 200


def test_key_report_groups_null_keys(spark):
    rows = [(1, "a", "2026-01-01"), (1, "a", "2026-01-01"), (1, "b", "2026-02-01"), (None, "x", "2026-01-05"), (2, "y", "2026-01-01")]
    df = spark.createDataFrame(rows, "emp_id long, v string, t string").withColumn("updated_at", F.to_timestamp("t")).drop("t")
    got = {r.emp_id: (r.rows, r.distinct_rows) for r in key_report(df, "emp_id").collect()}
    assert got == {1: (3, 2), None: (1, 1)}


def test_timestamps_are_utc_whatever_the_session_zone(spark):
    df = spark.createDataFrame([(dt.datetime(2026, 3, 1, 4, 5, 6, tzinfo=dt.timezone.utc),)], "ts timestamp")
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        plain = json.loads(df.select(string_valued_json(df).alias("c")).first().c)
        typed = json.loads(df.select(typed_json(df).alias("c")).first().c)
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert plain == {"ts": "2026-03-01 04:05:06"}
    assert typed == {"ts": "2026-03-01T04:05:06.000000Z"}
