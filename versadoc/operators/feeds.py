"""Raw JSON lines from partner feeds: validation, URIs, tags and winners per URI."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from versadoc.functions.encode import minted_uri, requested_collections
from versadoc.functions.json_text import json_reason
from versadoc.operators.migration import keep_one_per_key

#: URIs minted for loaded feed lines start with this prefix.
LOAD_PREFIX = "/loads/feed/"


def distinct_lines(feed: DataFrame) -> DataFrame:
    """One row per ``feed_id``: lines delivered twice are identical copies."""
    return feed.dropDuplicates(["feed_id"])


def checked_lines(lines: DataFrame) -> DataFrame:
    """Add ``reason`` (``ok`` for valid JSON documents)."""
    return lines.withColumn("reason", json_reason("content"))


def with_minted_uri(lines: DataFrame, prefix: str = LOAD_PREFIX) -> DataFrame:
    """Add ``uri`` minted from the line's ``feed_id``: repeatable, and distinct per line even for equal texts."""
    return lines.withColumn("uri", minted_uri("feed_id", prefix=prefix))


def with_collections(lines: DataFrame) -> DataFrame:
    """Add ``collections``: ``[collection]`` exactly as requested, ``[]`` when null or empty."""
    return lines.withColumn("collections", requested_collections("collection"))


def trimmed_uri(col: str = "uri"):
    """The sender's URI without surrounding white space (case kept); null when nothing is left."""
    text = F.regexp_replace(F.col(col), r"^\s+|\s+$", "")
    return F.when(text != "", text)


def latest_per_uri(lines: DataFrame) -> DataFrame:
    """Per target URI the line received last, ties to the greatest ``feed_id``."""
    return keep_one_per_key(lines, "uri", [F.col("received_at").desc(), F.col("feed_id").desc()])


def target_overlap(feed: DataFrame, versions: DataFrame) -> DataFrame:
    """Per drop file: distinct lines, lines naming a target URI, and how many of those name an
    existing document (any version, after trimming) versus a new URI.

    Lines are counted per (file, URI) before the join, so a URI named by many
    lines reaches it as one row per file.
    """
    lines = distinct_lines(feed.select("feed_id", "source_file", "uri")).withColumn("uri", trimmed_uri("uri"))
    per_target = lines.groupBy("source_file", "uri").agg(F.count(F.lit(1)).alias("_n"))
    known = versions.select("uri").distinct().withColumn("_known", F.lit(True))
    marked = per_target.join(known, "uri", "left")
    return marked.groupBy("source_file").agg(
        F.sum("_n").cast("long").alias("lines"),
        F.sum(F.when(F.col("uri").isNotNull(), F.col("_n")).otherwise(0)).cast("long").alias("with_uri"),
        F.sum(F.when(F.col("_known"), F.col("_n")).otherwise(0)).cast("long").alias("existing"),
        F.sum(F.when(F.col("uri").isNotNull() & F.col("_known").isNull(), F.col("_n")).otherwise(0)).cast("long").alias("new_uris"),
    )
