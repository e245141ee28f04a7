"""Splitting current documents into bounded export batches and ordering the work.

Batches: within each (host, shard), URIs sorted in binary order are cut into
consecutive batches of at most N (numbered from 1); a batch never spans shards.
Work order: within a host, one batch from each shard in turn (batch number,
then shard name); across hosts, one batch per host in turn (host position,
then host name, a null host last).

Positions are computed by :func:`versadoc.operators.ordered.ordinal`, which
range-partitions instead of running a whole shard or host in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from versadoc.operators.layout import with_host
from versadoc.operators.ordered import ordinal
from versadoc.operators.snapshot import latest_versions

DEFAULT_BATCH_SIZE = 20_000


def current_placement(versions: DataFrame, layout: DataFrame, with_content: bool = False) -> DataFrame:
    """Current URIs with shard and host (null when the shard is not in the layout)."""
    cols = [F.col("uri"), F.col("version"), F.col("shard")]
    if with_content:
        # Only whether a body exists travels through the shuffle, not the body.
        cols.append(F.col("content").isNotNull().alias("has_content"))
    return with_host(latest_versions(versions.select(*cols)), layout)


def assign_batches(placed: DataFrame, batch_size: int = DEFAULT_BATCH_SIZE) -> DataFrame:
    """Add ``batch``: the URI's batch number within its (host, shard)."""
    if batch_size < 1:
        raise ValueError("batch_size must be positive")
    ranked = ordinal(placed, order_by=["uri"], within=["host", "shard"], name="_pos")
    return ranked.withColumn("batch", (F.floor((F.col("_pos") - 1) / F.lit(batch_size)) + 1).cast("int")).drop("_pos")


def batch_manifest(placed: DataFrame, batch_size: int = DEFAULT_BATCH_SIZE) -> DataFrame:
    """One row per batch: host, shard, batch, uri_count, first_uri, last_uri."""
    return (
        assign_batches(placed.select("uri", "shard", "host"), batch_size)
        .groupBy("host", "shard", "batch")
        .agg(F.count(F.lit(1)).alias("uri_count"), F.min("uri").alias("first_uri"), F.max("uri").alias("last_uri"))
    )


def batch_counts(placed: DataFrame, batch_size: int = DEFAULT_BATCH_SIZE) -> DataFrame:
    """Per batch: URIs listed, and those whose current version has content."""
    return (
        assign_batches(placed.select("uri", "shard", "host", "has_content"), batch_size)
        .groupBy("host", "shard", "batch")
        .agg(F.count(F.lit(1)).alias("listed"), F.count(F.when(F.col("has_content"), 1)).alias("fetched"))
    )


def interleave_shards(manifest: DataFrame) -> DataFrame:
    """Add ``host_pos``: position within the host when shards take turns (batch, then shard name)."""
    ranked = ordinal(manifest.select("host", "shard", "batch"), order_by=["batch", "shard"], within=["host"], name="host_pos")
    return ranked.select("host", "shard", "batch", "host_pos")


def interleave_hosts(per_host: DataFrame) -> DataFrame:
    """Add ``global_pos``: position when hosts take turns (host position, then host name, null last)."""
    ranked = ordinal(
        per_host.select("host", "shard", "batch", "host_pos"),
        order_by=[F.col("host_pos").asc(), F.col("host").asc_nulls_last()],
        name="global_pos",
    )
    return ranked.select("host", "shard", "batch", "host_pos", "global_pos")


def rebalance_plan(versions: DataFrame, layout: DataFrame, batch_size: int = DEFAULT_BATCH_SIZE) -> DataFrame:
    """Enabled shards above their host's even share of bytes, and the fewest whole batches that must leave.

    The largest batches go first, which needs the fewest.  Sums stay whole
    numbers, so a shard at exactly the even share is never listed.
    """
    serving = layout.where("enabled").select("shard", "host")
    sized = versions.select("uri", "version", "shard", F.coalesce(F.octet_length("content"), F.lit(0)).alias("bytes"))
    placed = latest_versions(sized).join(serving, "shard")
    batches = assign_batches(placed, batch_size).groupBy("host", "shard", "batch").agg(F.sum("bytes").alias("bytes"))

    per_shard = batches.groupBy("host", "shard").agg(F.sum("bytes").alias("content_bytes"))
    per_host = per_shard.groupBy("host").agg(F.sum("content_bytes").alias("host_bytes"))
    shards = serving.groupBy("host").agg(F.count(F.lit(1)).alias("shards"))
    loads = per_shard.join(per_host, "host").join(shards, "host").where("content_bytes * shards > host_bytes")

    before = Window.partitionBy("host", "shard").orderBy(F.col("bytes").desc(), "batch").rowsBetween(Window.unboundedPreceding, -1)
    moved = batches.withColumn("gone", F.coalesce(F.sum("bytes").over(before), F.lit(0)))
    return (
        moved.join(loads, ["host", "shard"])
        .where("(content_bytes - gone) * shards > host_bytes")
        .groupBy("shard", "host", "content_bytes", (F.col("host_bytes") / F.col("shards")).alias("even_share"))
        .agg(F.count(F.lit(1)).alias("batches_to_move"))
    )
