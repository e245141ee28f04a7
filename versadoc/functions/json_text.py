"""Checking and reading JSON document bodies.

Validity rule: after removing surrounding JSON white space (space, tab, line
feed, carriage return) and one leading byte-order mark, the text is exactly
one JSON object or array, with no member name repeated within any object.

Spark's ``try_parse_json`` rejects repeated names but accepts text after a
complete value.  A body is therefore parsed as the first element of an array:
if the element after it is found too, nothing trails the body.  Only bodies that
this rejects go to Python, which names the reason and has the last word, as
Spark's parser has limits on numbers and nesting.

Spark repeats an expression for every place that names it around a Python step.
The conditions here name each parse once, or only for the few long bodies.
"""

from __future__ import annotations

import json
import re
import sys
from decimal import MAX_EMAX, MIN_EMIN, Context, Decimal

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Python workers receive this module's helpers by value, so executors need
# no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_WS = " \t\n\r"
_BOM = "\ufeff"

#: Reasons in the order they are tested; the first that applies is reported.
REASONS = ("null", "blank", "syntax", "trailing", "duplicate_key", "not_container", "ok")


def strip_padding(text: Column | str) -> Column:
    """The text without surrounding JSON white space and one leading byte-order mark."""
    col = F.col(text) if isinstance(text, str) else text
    white = F.lit(_WS)
    trimmed = F.trim(col, white)
    return F.when(trimmed.startswith(F.lit(_BOM)), F.ltrim(F.substr(trimmed, F.lit(2)), white)).otherwise(trimmed)


def _strip(text: str) -> str:
    body = text.strip(_WS)
    if body.startswith(_BOM):
        body = body[1:].lstrip(_WS)
    return body


def _reject_constant(name: str):
    raise ValueError(f"not JSON: {name}")


class _Checker:
    """Parses one text, remembering whether any object repeated a member name."""

    def __init__(self) -> None:
        self.repeated = False
        # Numbers stay text: their length doesn't matter here.
        self.decoder = json.JSONDecoder(object_pairs_hook=self._pairs, parse_constant=_reject_constant, parse_int=str, parse_float=str)

    def _pairs(self, pairs):
        names = [name for name, _ in pairs]
        if len(set(names)) != len(names):
            self.repeated = True
        return dict(pairs)

    def reason(self, text: str | None) -> str:
        if text is None:
            return "null"
        body = _strip(text)
        if not body:
            return "blank"
        self.repeated = False
        try:
            _, end = self.decoder.raw_decode(body)
        except RecursionError:
            return _deep_reason(body)
        except ValueError:
            return "syntax"
        if end != len(body):
            return "trailing"
        if self.repeated:
            return "duplicate_key"
        if body[0] not in "{[":
            return "not_container"
        return "ok"


_TOKEN = re.compile(r'[ \t\n\r]*(?:([{}\[\]:,])|("(?:[^"\\\x00-\x1f]|\\(?:["\\/bfnrt]|u[0-9a-fA-F]{4}))*+")|(-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?|true|false|null))')


def _deep_reason(body: str) -> str:
    """The reason for a body nested deeper than Python's own parser goes, with the open containers on a list."""
    names: list[set | None] = []
    expect, at, repeated = "value", 0, False
    while not (expect == "next" and not names):
        token = _TOKEN.match(body, at)
        if not token:
            return "syntax"
        at, (mark, string, scalar) = token.end(), token.groups()
        if expect in ("value", "first") and mark in ("{", "["):
            names.append(set() if mark == "{" else None)
            expect = "name or end" if mark == "{" else "first"
        elif expect in ("value", "first") and (string or scalar):
            expect = "next"
        elif (expect in ("next", "name or end") and mark == "}" and names[-1] is not None) or (expect in ("next", "first") and mark == "]" and names[-1] is None):
            names.pop()
            expect = "next"
        elif expect in ("name", "name or end") and string:
            name = json.loads(string)
            repeated |= name in names[-1]
            names[-1].add(name)
            expect = "colon"
        elif expect == "colon" and mark == ":":
            expect = "value"
        elif expect == "next" and mark == ",":
            expect = "value" if names[-1] is None else "name"
        else:
            return "syntax"
    return "trailing" if body[at:].strip(_WS) else "duplicate_key" if repeated else "ok"


#: What :func:`parsed` keeps of a body that Spark's parser can't take: this many levels, and 30 digits of long numbers.
_LEVELS = 200
#: Bodies up to this length can't exceed the parser's limits of 1,000 digits and 1,000 levels.
_ALWAYS_PARSED = 900


def _short_number(text: str) -> str:
    """The number rounded to 30 digits; beyond a double's range, the nearest power of ten that fits."""
    value = Context(prec=30, Emax=MAX_EMAX, Emin=MIN_EMIN).create_decimal(text).normalize()
    if abs(value) >= Decimal("1e300"):
        return "-1e300" if value < 0 else "1e300"
    return format(value, "f") if -30 < value.adjusted() < 30 and value.as_tuple().exponent >= -38 else repr(float(value))


def within_limits(text: str | None) -> str | None:
    """A valid body with containers below ``_LEVELS`` emptied and very long numbers shortened; null for any other text."""
    if text is None or _Checker().reason(text) != "ok":
        return None
    kept, depth = [], 0
    for token in _TOKEN.finditer(_strip(text)):
        mark, _, scalar = token.groups()
        depth -= mark in ("}", "]")
        if depth < _LEVELS:
            is_long = scalar and len(scalar) > 38
            kept.append(_short_number(scalar) if is_long else token[0])
        depth += mark in ("{", "[")
    return "".join(kept)


@F.pandas_udf(T.StringType())
def _within_limits(texts: pd.Series) -> pd.Series:
    return pd.Series([within_limits(t) for t in texts], index=texts.index, dtype=object)


def number_in_place(text: str, name: str, number: str) -> str:
    """A valid object with the string value of its top-level member ``name`` replaced by ``number``; all other text is kept."""
    depth, before, named = 0, None, False
    for token in _TOKEN.finditer(text):
        mark, string, _ = token.groups()
        if named and string:
            return text[: token.start(2)] + re.sub("^(-?)0+(?=[0-9])", r"\1", number) + text[token.end(2) :]
        if mark != ":":
            named = depth == 1 and string is not None and before in ("{", ",") and json.loads(string) == name
        depth += (mark in ("{", "[")) - (mark in ("}", "]"))
        before = mark
    return text


@F.pandas_udf(T.StringType())
def with_number(texts: pd.Series, names: pd.Series, numbers: pd.Series) -> pd.Series:
    """:func:`number_in_place` for columns."""
    return pd.Series([number_in_place(*row) for row in zip(texts, names, numbers, strict=True)], index=texts.index, dtype=object)


def reason_of(text: str | None) -> str:
    """Plain-Python form of :func:`json_reason`, for tests and small inputs."""
    return _Checker().reason(text)


#: Stands in for every body accepted on the JVM, so that no such body travels to Python.
_ACCEPTED = "{}"


@F.pandas_udf(T.StringType())
def _reason_in_python(texts: pd.Series) -> pd.Series:
    checker = _Checker()
    return pd.Series(["ok" if t == _ACCEPTED else checker.reason(t) for t in texts], index=texts.index, dtype=object)


def json_reason(text: Column | str) -> Column:
    """Why a body is or is not a valid JSON document: one of :data:`REASONS`."""
    col = F.col(text) if isinstance(text, str) else text
    body = strip_padding(col)
    after = F.md5(body)
    elements = F.try_parse_json(F.concat(F.lit("["), body, F.lit(',"'), after, F.lit('"]')))
    valid = F.substring(body, 1, 1).isin("{", "[") & (F.try_variant_get(elements, "$[1]", "string") == after)
    return _reason_in_python(F.when(valid, _ACCEPTED).otherwise(col))


def _walk(value, prefix: str, found: set) -> None:
    left = [(value, prefix)]
    while left:
        value, prefix = left.pop()
        if isinstance(value, dict):
            below = [(member, f"{prefix}.{name}" if prefix else name) for name, member in value.items()]
        elif isinstance(value, list):
            below = [(element, f"{prefix}[]") for element in value]
        else:
            continue
        found.update((path, _kind(member)) for member, path in below)
        left += below


def _kind(value) -> str:
    if isinstance(value, dict):
        return "object"
    if isinstance(value, list):
        return "array"
    if isinstance(value, str):
        return "string"
    if isinstance(value, bool):
        return "boolean"
    if value is None:
        return "null"
    return "number"


def paths_of(text: str | None, objects_only: bool = False) -> list[tuple[str, str]] | None:
    """Distinct (path, JSON type) pairs below the root of a valid document, None for an invalid one.

    With ``objects_only``, a valid array document also gives None.  A document
    nested deeper than Python's parser goes lists the paths of its first 200 levels.
    """
    checker = _Checker()
    if checker.reason(text) != "ok":
        return None
    body = _strip(text)
    if objects_only and not body.startswith("{"):
        return None
    found: set = set()
    try:
        value = json.loads(body, parse_int=lambda digits: 0)
    except RecursionError:
        value = json.loads(within_limits(body), parse_int=lambda digits: 0)
    _walk(value, "", found)
    return sorted(found)


PATH_TYPE = T.ArrayType(T.StructType([T.StructField("path", T.StringType()), T.StructField("json_type", T.StringType())]))


def _as_records(pairs):
    return None if pairs is None else [{"path": p, "json_type": k} for p, k in pairs]


@F.pandas_udf(PATH_TYPE)
def json_paths(texts: pd.Series) -> pd.Series:
    """Distinct member paths (``a.b``, ``lines[].qty``) and JSON types per document; null when invalid."""
    return pd.Series([_as_records(paths_of(t)) for t in texts], index=texts.index, dtype=object)


@F.pandas_udf(PATH_TYPE)
def object_paths(texts: pd.Series) -> pd.Series:
    """As :func:`json_paths`, but null unless the document is a valid JSON object."""
    return pd.Series([_as_records(paths_of(t, objects_only=True)) for t in texts], index=texts.index, dtype=object)


def parsed(text: Column | str) -> Column:
    """The body as a variant, or null when it is no JSON (use :func:`json_reason` to validate).

    Spark's parser refuses numbers of some 1,000 digits and bodies nested about
    as deep.  Only bodies that it refuses go to Python, which brings valid ones
    within those limits, so that their other members can be read.
    """
    body = strip_padding(text)
    value = F.try_parse_json(body)
    refused = F.when((F.length(body) > _ALWAYS_PARSED) & body.rlike(r"^[{\[]") & value.isNull(), body)
    return F.coalesce(value, F.try_parse_json(_within_limits(refused)))


def kind(value: Column) -> Column:
    """JSON type of a variant value: object, array, string, number, boolean or null (SQL null if missing)."""
    schema = F.schema_of_variant(value)
    return (
        F.when(value.isNull(), F.lit(None).cast("string"))
        .when(schema.startswith("OBJECT"), "object")
        .when(schema.startswith("ARRAY"), "array")
        .when(schema == "STRING", "string")
        .when(schema == "BOOLEAN", "boolean")
        .when(schema == "VOID", "null")
        .otherwise("number")
    )


def member(doc: Column, path: str) -> Column:
    """Variant member at JSON path ``path`` (``$.a.b``), null when absent."""
    return F.try_variant_get(doc, path, "variant")


def as_string(value: Column) -> Column:
    """A variant value's text when it is a JSON string, else null (numbers are not turned into text)."""
    return F.when(F.schema_of_variant(value) == "STRING", F.try_variant_get(value, "$", "string"))


def string_member(doc: Column, path: str) -> Column:
    """Member at ``path`` when it is a JSON string, else null."""
    return as_string(member(doc, path))
