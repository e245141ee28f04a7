"""Amounts in another currency, at the rate that was in force when they were written."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from versadoc.functions.json_text import json_reason, kind, parsed, strip_padding
from versadoc.operators.ordered import asof_merge
from versadoc.operators.snapshot import distinct_versions
from versadoc.session import shared_folder


def exchange_rates(versions: DataFrame, uri: str) -> DataFrame:
    """Every rate above 0 that a version of the document ``uri`` holds: currency, rate_version, rate."""
    documents = distinct_versions(versions.where(F.col("uri") == uri).select("uri", "version", "content"))
    valid = documents.where((json_reason("content") == "ok") & (F.substring(strip_padding("content"), 1, 1) == "{"))
    held = F.try_variant_get(parsed("content"), "$.rates", "map<string,variant>")
    each = valid.select(F.col("version").alias("rate_version"), F.explode(held).alias("currency", "value"))
    rate = F.when(kind(F.col("value")) == "number", F.try_variant_get("value", "$", "double")).alias("rate")
    return each.select("currency", "rate_version", rate).where("rate > 0")


def converted(amounts: DataFrame, rates: DataFrame, base: str = "EUR") -> DataFrame:
    """Add rate_version, rate and amount_eur to ``amounts`` (uri, version, currency, amount; one row per uri).

    The rate is the one of the greatest rates version not above the row's own
    that holds its currency.  The base currency needs no rates.
    """
    # Both are read several times below; fixing them once keeps the JSON work to one pass.
    shared_folder(amounts.sparkSession)
    amounts, rates = amounts.checkpoint(), rates.checkpoint()
    dated = asof_merge(amounts, rates, "currency", "version", "uri", version_col="rate_version", result="rate_version")
    found = dated.join(rates, ["currency", "rate_version"], "left")
    is_base = F.coalesce(F.col("currency") == base, F.lit(False))
    rate = F.when(is_base, 1.0).otherwise(F.col("rate"))
    return found.select(
        "uri", "version", "currency", "amount", F.when(~is_base, F.col("rate_version")).alias("rate_version"), rate.alias("rate"), (F.col("amount").cast("double") / rate).alias("amount_eur")
    )
