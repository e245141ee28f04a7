"""Chains of superiors in a table whose rows name the one above them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from versadoc.session import shared_folder


def superiors(rows: DataFrame, key: str, above: str, about: Sequence[str] = ()) -> DataFrame:
    """For each row of ``rows`` (unique by ``key``) all others above it: ``key``, ``chain`` and ``endless``.

    ``chain`` lists them from the nearest on, as structs of ``key`` and the
    columns ``about``.  One that has no row of its own ends it, with nulls.
    ``endless`` rows stand in or below a cycle, and their chain means nothing.

    Each step doubles the part of the chains that is known, so a chain of n
    takes log2(n) joins.  As long as any chain that ends isn't complete, each
    step completes some; once none is, only endless ones are left.
    """
    shared_folder(rows.sparkSession)
    known = rows.select(F.col(key).alias("_up"), F.struct(F.col(key), *about).alias("_who"))
    who = F.coalesce("_who", F.struct(F.col("_up").alias(key), *(F.lit(None).cast(rows.schema[c].dataType).alias(c) for c in about)))
    links = rows.select(key, F.col(above).alias("_up")).join(known, "_up", "left")
    chain = F.array_compact(F.array(F.when(F.col("_up").isNotNull(), who)))
    state = links.select(key, F.when(F.col("_who").isNotNull(), F.col("_up")).alias("_up"), chain.alias("chain")).checkpoint()
    left = state.where("_up is not null").count()
    while left:
        further = state.select(F.col(key).alias("_up"), F.col("_up").alias("_next"), F.col("chain").alias("_more"))
        step = state.join(further, "_up", "left")
        state = step.select(key, F.col("_next").alias("_up"), F.when(F.col("_more").isNotNull(), F.concat("chain", "_more")).otherwise(F.col("chain")).alias("chain")).checkpoint()
        before, left = left, state.where("_up is not null").count()
        if left == before:
            break
    return state.select(key, "chain", F.col("_up").isNotNull().alias("endless"))
