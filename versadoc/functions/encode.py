"""Turning relational rows into JSON documents and document keys.

Two encodings are offered:

* string-valued: one member per column in table order, every value a JSON
  string (Spark's text form of the value; null as ""), the format older
  document loaders expect;
* typed: numbers, booleans, nulls, arrays and objects kept, dates as
  ``yyyy-MM-dd`` and timestamps as ISO-8601 UTC with six fraction digits.

Both use ``to_json``, which escapes quotes, backslashes and control
characters.  Timestamp columns are rendered in UTC whatever the session time
zone is.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

TYPED_JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "dateFormat": "yyyy-MM-dd",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}
ISO_UTC = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'"


def utc_wall_clock(col: Column) -> Column:
    """A timestamp as the UTC wall-clock time (``timestamp_ntz``), independent of the session time zone."""
    seconds = (F.unix_micros(col).cast("decimal(20,0)") / 1_000_000).cast("decimal(18,6)")
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz") + F.make_dt_interval(secs=seconds)


def _field(df: DataFrame, name: str) -> T.DataType:
    return df.schema[name].dataType


def row_key(col: str | Column) -> Column:
    """Document URI from a key column: its plain text form, null for a null key."""
    return (F.col(col) if isinstance(col, str) else col).cast("string")


def string_valued_json(df: DataFrame, columns: Sequence[str] | None = None) -> Column:
    """JSON object of the given columns (all, in table order, by default) with every value a string."""
    names = list(columns or df.columns)
    members = []
    for c in names:
        value = F.col(f"`{c}`")
        if isinstance(_field(df, c), T.TimestampType):
            value = utc_wall_clock(value)
        members.append(F.coalesce(value.cast("string"), F.lit("")).alias(c))
    return F.to_json(F.struct(*members))


def typed_json(df: DataFrame, columns: Sequence[str] | None = None, more: Sequence[Column] = ()) -> Column:
    """JSON object that keeps value types; null members are kept as null.  ``more`` holds further, named members."""
    names = list(columns or df.columns)
    members = []
    for c in names:
        value = F.col(f"`{c}`")
        if isinstance(_field(df, c), T.TimestampType):
            value = F.date_format(utc_wall_clock(value), ISO_UTC)
        members.append(value.alias(c))
    return F.to_json(F.struct(*members, *more), TYPED_JSON_OPTIONS)


def minted_uri(*parts: str | Column, prefix: str = "/loads/") -> Column:
    """A URI minted from the identity of an input line: ``prefix`` + hex digest of the parts.

    The digest is repeatable, so a retried task or a rerun mints the same URI
    for the same line, and two lines with equal text but different ids get
    different URIs.
    """
    cols = [F.col(p) if isinstance(p, str) else p for p in parts]
    ident = F.concat_ws("\u0001", *[c.cast("string") for c in cols])
    return F.concat(F.lit(prefix), F.sha2(ident, 256), F.lit(".json"))


def requested_collections(col: str | Column) -> Column:
    """``[value]`` exactly as given, or ``[]`` when the value is null or empty."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c.isNull() | (c == ""), F.array().cast("array<string>")).otherwise(F.array(c))
