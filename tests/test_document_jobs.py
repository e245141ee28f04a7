"""Nested order documents, loads in steps and repaired amounts, against plain Python on small rows."""

import json
from collections import Counter

from pyspark.sql import functions as F

from versadoc.operators.snapshot import latest_versions
from versadoc.plans import migration, orders, repair
from versadoc.plans.migration import job_folder


def test_an_order_holds_its_customer_and_lines(spark):
    order_rows = spark.createDataFrame([(1, 10, 5.5), (2, None, None), (3, 99, 1.0)], "o_orderkey long, o_custkey long, o_totalprice double")
    order_rows = order_rows.withColumn("o_at", F.lit("2026-03-01T10:00:00Z").cast("timestamp"))
    customers = spark.createDataFrame([(10, 'A "quoted" name', None)], "c_custkey long, c_name string, c_phone string")
    lines = spark.createDataFrame([(1, 7), (1, 7), (3, None), (8, 1)], "l_orderkey long, l_partkey long")
    found = {r.uri: r for r in orders.order_documents(order_rows, customers, lines).collect()}
    assert json.loads(found["1"].content) == {
        "o_orderkey": 1, "o_custkey": 10, "o_totalprice": 5.5, "o_at": "2026-03-01T10:00:00.000000",
        "customer": {"c_custkey": 10, "c_name": 'A "quoted" name', "c_phone": None},
        "lines": [{"l_orderkey": 1, "l_partkey": 7}] * 2,
    }
    second = json.loads(found["2"].content)
    assert second["customer"] is None and second["lines"] == [] and second["o_totalprice"] is None
    assert {u: (r.customer_name, r.line_count) for u, r in found.items()} == {"1": ('A "quoted" name', 2), "2": (None, 0), "3": (None, 1)}


def test_order_job_counts_every_line_once(spark, small_tables):
    read = lambda name: spark.read.parquet(f"{small_tables}/{name}.parquet")
    written = orders.order_documents_job(spark, small_tables)
    totals = written.agg(F.count(F.lit(1)), F.sum("line_count"), F.count_distinct("version")).first()
    known = read("lineitem").join(read("orders"), F.col("l_orderkey") == F.col("o_orderkey"), "left_semi").count()
    assert tuple(totals) == (read("orders").count(), known, 1)
    report = spark.read.json(f"{job_folder(spark, 'order_documents', small_tables)}/report").first()
    assert (report.written, report.lines_rejected) == (totals[0], read("lineitem").count() - known)


def test_two_loads_end_where_one_full_load_does(spark, small_tables):
    loads = migration.incremental_migration_job(spark, small_tables).collect()
    versions = {load: {r.version for r in loads if r.load == load} for load in (1, 2)}
    assert len(versions[1]) == len(versions[2]) == 1 and max(versions[1]) < min(versions[2])
    assert max(Counter((r.uri, r.load) for r in loads).values()) == 1
    latest = {r.uri: json.loads(r.content) for r in sorted(loads, key=lambda r: r.load)}
    assert latest == {r.uri: json.loads(r.content) for r in migration.relational_migration_job(spark, small_tables).collect()}
    assert all(json.loads(r.content)["updated_at"][:19] == r.updated_at.strftime("%Y-%m-%d %H:%M:%S") for r in loads)


def test_only_plain_numbers_in_quotes_are_repaired(spark):
    # Bodies made up for the test; /a has a nested amount, an escaped name and a number too long for a double.
    bodies = {
        "/a": '{"sub":{"amount":"1"}, "type":"invoice", "\\u0061mount" : " -007.50 ", "n":12345678901234567890123}',
        "/b": '{"type":"invoice","amount":"1,200.50"}',
        "/c": '{"type":"invoice","amount":"1e3"}',
        "/d": '{"type":"order","amount":"5"}',
        "/e": '{"type":"invoice","amount":"5"} x',
        "/f": '{"type":"invoice","amount":5}',
        "/g": '\ufeff {"type":"invoice","amount":"0"}\n',
        "/h": None,
    }
    schema = "uri string, version long, collections array<string>, content string"
    versions = spark.createDataFrame([*((u, 2, ["x"], b) for u, b in bodies.items()), ("/f", 1, [], '{"type":"invoice","amount":"4"}')], schema)
    repaired = repair.repaired_invoices(versions)
    found = {r.uri: (r.old_version, r.amount, json.loads(r.content.lstrip("\ufeff"))) for r in repaired.collect()}
    assert found == {
        "/a": (2, -7.5, {"sub": {"amount": "1"}, "type": "invoice", "amount": -7.5, "n": 12345678901234567890123}),
        "/g": (2, 0.0, {"type": "invoice", "amount": 0}),
    }
    after = versions.unionByName(repaired.select("uri", F.lit(3).cast("long").alias("version"), "collections", "content"))
    assert repair.repaired_invoices(after).count() == 0 and latest_versions(after).where("version = 2").count() == 6


def test_repair_job_writes_one_newer_version(spark, small_tables):
    rows = repair.invoice_amount_repair_job(spark, small_tables).collect()
    assert rows and len({r.version for r in rows}) == 1 and all(r.version > r.old_version for r in rows)
    assert all(json.loads(r.content.strip().lstrip("\ufeff"))["amount"] == r.amount for r in rows)


def test_a_second_repair_finds_only_what_came_since(spark, tmp_path):
    schema = "uri string, version long, collections array<string>, content string"
    log = str(tmp_path / "store" / "log")
    spark.createDataFrame([("/a", 1, [], '{"type":"invoice","amount":"4"}'), ("/b", 2, [], "{}")], schema).write.parquet(log)
    assert [r.uri for r in repair.repair_store(spark, str(tmp_path)).collect()] == ["/a"]
    assert repair.repair_store(spark, str(tmp_path)).count() == 0
    spark.createDataFrame([("/b", 3, [], '{"type":"invoice","amount":"5"}')], schema).write.mode("append").parquet(log)
    assert [r.uri for r in repair.repair_store(spark, str(tmp_path)).collect()] == ["/b"]
