"""Row encodings over the whole employee view, checked against an independent formatter of each value."""

import datetime as dt
import decimal
import json
import os

import pytest

from versadoc.plans import migration


def _text(value) -> str:
    """The string-valued form of one value, written out from the encoding rules."""
    if value is None:
        return ""
    if isinstance(value, bool):
        return "true" if value else "false"
    if isinstance(value, (int, decimal.Decimal)):
        return str(value)
    if isinstance(value, dt.datetime):
        utc = value.astimezone(dt.timezone.utc) if value.tzinfo else value
        text = utc.strftime("%Y-%m-%d %H:%M:%S")
        if utc.microsecond:
            text += "." + f"{utc.microsecond:06d}".rstrip("0")
        return text
    if isinstance(value, dt.date):
        return value.isoformat()
    if isinstance(value, list):
        return "[" + ", ".join("null" if v is None else _text(v) for v in value) + "]"
    if hasattr(value, "asDict"):
        return "{" + ", ".join("null" if v is None else _text(v) for v in value) + "}"
    return str(value)


def _typed(value):
    if isinstance(value, decimal.Decimal):
        return float(value)
    if isinstance(value, dt.datetime):
        utc = value.astimezone(dt.timezone.utc) if value.tzinfo else value
        return utc.strftime("%Y-%m-%dT%H:%M:%S.%fZ")
    if isinstance(value, dt.date):
        return value.isoformat()
    if hasattr(value, "asDict"):
        return {k: _typed(v) for k, v in value.asDict().items()}
    if isinstance(value, list):
        return [_typed(v) for v in value]
    return value


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_string_valued_rows_follow_the_rules(spark, data_root, scale):
    tables = os.path.join(data_root, scale)
    source = spark.read.parquet(os.path.join(tables, "employee_view.parquet"))
    encoded = migration.rows_to_json(spark, tables).collect()
    originals = source.collect()
    assert len(encoded) == len(originals)
    got = sorted(json.dumps(json.loads(r.content), sort_keys=True) for r in encoded)
    want = sorted(json.dumps({k: _text(v) for k, v in r.asDict().items()}, sort_keys=True) for r in originals)
    assert got == want


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_typed_rows_parse_back_to_values(spark, data_root, scale):
    tables = os.path.join(data_root, scale)
    source = spark.read.parquet(os.path.join(tables, "employee_view.parquet"))
    encoded = migration.rows_to_json_typed(spark, tables).collect()
    got = sorted(json.dumps(json.loads(r.content), sort_keys=True) for r in encoded)
    want = sorted(json.dumps({k: _typed(v) for k, v in r.asDict(recursive=False).items()}, sort_keys=True) for r in source.collect())
    assert got == want
