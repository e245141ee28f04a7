"""Placement of current documents on hosts and shards (forests)."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from versadoc.operators.snapshot import latest_versions


def with_host(current: DataFrame, layout: DataFrame) -> DataFrame:
    """Add ``host`` from the layout by shard; null when the shard is not listed."""
    return current.join(layout.select("shard", "host"), "shard", "left")


def shard_balance(versions: DataFrame, layout: DataFrame) -> DataFrame:
    """Current documents, content bytes and share per shard, listed shards with no documents included."""
    # Byte lengths are computed before the window, so the shuffle carries numbers, not bodies.
    keyed = versions.select("uri", "version", "shard", F.coalesce(F.octet_length("content"), F.lit(0)).alias("bytes"))
    current = latest_versions(keyed)
    per_shard = current.groupBy("shard").agg(
        F.count(F.lit(1)).alias("documents"),
        F.sum("bytes").cast("long").alias("content_bytes"),
    )
    listed = layout.select("shard", "host", "enabled")
    merged = per_shard.join(listed, "shard", "full_outer").select(
        "shard",
        "host",
        "enabled",
        F.coalesce("documents", F.lit(0)).cast("long").alias("documents"),
        F.coalesce("content_bytes", F.lit(0)).cast("long").alias("content_bytes"),
    )
    # One row per shard: the total over this small table is a single-task window by design.
    total = F.sum("documents").over(Window.partitionBy())
    return merged.withColumn("share", F.when(total > 0, F.col("documents") / total).otherwise(F.lit(0.0)))


def unplaced_documents(versions: DataFrame, layout: DataFrame) -> DataFrame:
    """Current documents on shards that the layout lacks or disables."""
    current = latest_versions(versions.select("uri", "version", "shard"))
    serving = layout.where(F.col("enabled")).select("shard")
    return current.join(serving, "shard", "left_anti").select("uri", "shard", "version")
