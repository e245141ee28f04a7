"""Document-body queries over the real write log, checked against a plain Python reading of each body."""

import collections
import decimal
import json
import os
import re

import duckdb
import pytest

from versadoc.functions.json_text import paths_of, reason_of
from versadoc.plans import store

WS = " \t\n\r"


def _current(tables):
    sql = f"""SELECT uri, content FROM read_parquet('{tables}/doc_versions.parquet')
              QUALIFY row_number() OVER (PARTITION BY uri ORDER BY version DESC) = 1"""
    return duckdb.sql(sql).fetchall()


def _body(text):
    body = text.strip(WS)
    if body.startswith("\ufeff"):
        body = body[1:].lstrip(WS)
    return body


def _string(value):
    return value if isinstance(value, str) else None


def _number(value):
    return isinstance(value, (int, float)) and not isinstance(value, bool)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def bodies(request, data_root):
    tables = os.path.join(data_root, request.param)
    parsed = []
    for uri, content in _current(tables):
        valid = reason_of(content) == "ok"
        doc = json.loads(_body(content)) if valid else None
        parsed.append((uri, content, valid, doc))
    return tables, parsed


def test_parse_documents(spark, bodies):
    tables, parsed = bodies
    expected = {
        uri: (valid, ("object" if isinstance(doc, dict) else "array") if valid else None, _string(doc.get("type")) if isinstance(doc, dict) else None)
        for uri, _, valid, doc in parsed
    }
    got = {r.uri: (r.valid, r.root, r.doc_type) for r in store.parse_documents(spark, tables).collect()}
    assert got == expected


def test_invoice_rows(spark, bodies):
    tables, parsed = bodies
    expected = {}
    for uri, _, valid, doc in parsed:
        if not (isinstance(doc, dict) and doc.get("type") == "invoice"):
            continue
        customer = doc.get("customer") if isinstance(doc.get("customer"), dict) else {}
        amount = doc.get("amount")
        if _number(amount):
            amount = decimal.Decimal(repr(amount)).quantize(decimal.Decimal("0.01"), rounding=decimal.ROUND_HALF_UP)
        elif isinstance(amount, str) and re.fullmatch(r"-?[0-9]+(\.[0-9]+)?", amount):
            amount = decimal.Decimal(amount).quantize(decimal.Decimal("0.01"), rounding=decimal.ROUND_HALF_UP)
        else:
            amount = None
        lines = doc.get("lines")
        qtys = [x["qty"] for x in lines if isinstance(x, dict) and _number(x.get("qty"))] if isinstance(lines, list) else []
        expected[uri] = (
            _string(doc.get("number")),
            _string(doc.get("status")),
            _string(doc.get("currency")),
            _string(customer.get("name")),
            _string(customer.get("country")),
            amount,
            len(lines) if isinstance(lines, list) else None,
            int(sum(qtys)) if qtys else None,
        )
    got = {
        r.uri: (r.number, r.status, r.currency, r.customer_name, r.customer_country, r.amount, r.line_count, r.total_qty)
        for r in store.documents_to_rows(spark, tables).collect()
    }
    assert got == expected


def test_schema_profile(spark, bodies):
    tables, parsed = bodies
    expected = collections.Counter()
    for uri, content, valid, doc in parsed:
        if isinstance(doc, dict):
            for path, kind in paths_of(content):
                expected[(_string(doc.get("type")), path, kind)] += 1
    got = {(r.doc_type, r.path, r.json_type): r.documents for r in store.json_schema_profile(spark, tables).collect()}
    assert got == dict(expected)
