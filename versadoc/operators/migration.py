"""Relational rows to documents: key checks, encoding, and choosing one row per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from versadoc.functions.encode import row_key, string_valued_json


def key_report(rows: DataFrame, key: str) -> DataFrame:
    """Keys occurring more than once, and the null key if present, with row and distinct-row counts.

    Rows are grouped by ``key`` (null forms one group); the aggregates combine
    map-side, so a key repeated millions of times is no harder than any other.
    """
    whole_row = F.struct(*[F.col(f"`{c}`") for c in rows.columns])
    ts = "updated_at"
    return (
        rows.groupBy(key)
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct(whole_row).alias("distinct_rows"),
            F.min(ts).alias("first_updated"),
            F.max(ts).alias("last_updated"),
        )
        .where((F.col("rows") >= 2) | F.col(key).isNull())
    )


def outcome_counts(rows: DataFrame, key: str) -> DataFrame:
    """Three rows: documents written (distinct non-null keys), rows rejected for a null key,
    and rows dropped as duplicate keys; they sum to the row count."""
    totals = rows.agg(
        F.count(F.lit(1)).alias("all_rows"),
        F.count(key).alias("keyed"),
        F.count_distinct(key).alias("written"),
    )
    return totals.selectExpr(
        "stack(3, 'written', written, 'rejected_null_key', all_rows - keyed, 'duplicate_dropped', keyed - written) as (status, rows)"
    )


def keep_one_per_key(docs: DataFrame, key: str, order: Sequence[Column]) -> DataFrame:
    """The first row per ``key`` in ``order``; a top-1 window, limited map-side before the shuffle."""
    ranked = docs.withColumn("_rank", F.row_number().over(Window.partitionBy(key).orderBy(*order)))
    return ranked.where(F.col("_rank") == 1).drop("_rank")


def encode_rows(rows: DataFrame, key: str, extra: Sequence[str] = (), columns: Sequence[str] | None = None) -> DataFrame:
    """Rows as (uri, content, *extra): uri from ``key``, content the string-valued JSON of ``columns``
    (the whole row by default)."""
    return rows.select(row_key(key).alias("uri"), string_valued_json(rows, columns).alias("content"), *extra)


def documents_from_rows(rows: DataFrame, key: str, newest: str | None = None, tags: str | None = None) -> DataFrame:
    """One document per non-null key: the newest row by ``newest`` wins, ties to the greatest content.

    Exact repeated rows encode to the same content and give one document.
    ``tags`` names a column that travels with the document without being
    encoded into it.
    """
    keyed = rows.where(F.col(key).isNotNull())
    body = [c for c in keyed.columns if c != tags]
    carried = [tags] if tags else []
    encoded = encode_rows(keyed, key, ([newest] if newest else []) + carried, body)
    order = ([F.col(newest).desc_nulls_last()] if newest else []) + [F.col("content").desc()]
    return keep_one_per_key(encoded, "uri", order).select("uri", "content", *carried)


def dangling_references(rows: DataFrame, key: str, ref: str) -> DataFrame:
    """Values of ``ref`` that name no row's ``key``, with how many rows point at each.

    References are counted per value first, so a value referenced by a third
    of all rows reaches the anti-join as one row.
    """
    pointing = rows.where(F.col(ref).isNotNull()).groupBy(F.col(ref)).agg(F.count(F.lit(1)).alias("referencing_rows"))
    present = rows.select(F.col(key).alias(ref)).where(F.col(ref).isNotNull()).distinct()
    return pointing.join(present, ref, "left_anti")


def code_variants(rows: DataFrame, code: str) -> DataFrame:
    """Codes that differ only by case or surrounding white space, grouped by their normalised form.

    One row per normalised code with more than one raw spelling: the sorted
    distinct spellings and the rows per normalised code.  Rows are counted
    per spelling first; only the few spellings of one code are gathered.
    """
    normalised = F.upper(F.trim(F.col(code), F.lit(" \t\n\r")))
    return (
        rows.where(F.col(code).isNotNull())
        .groupBy(normalised.alias("normalised"), F.col(code).alias("spelling"))
        .agg(F.count(F.lit(1)).alias("_n"))
        .groupBy("normalised")
        .agg(F.array_sort(F.collect_list("spelling")).alias("spellings"), F.sum("_n").cast("long").alias("rows"))
        .where(F.size("spellings") > 1)
    )
