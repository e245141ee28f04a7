"""Answering URI lookup requests against the document table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from versadoc.functions.timeparts import utc_date
from versadoc.operators.ordered import asof_merge


def hit_summary(requests: DataFrame, versions: DataFrame) -> DataFrame:
    """Requests, hits and misses per client and UTC day; a hit names a URI present at any version.

    Requests are first counted per (client, day, uri), so a URI asked for
    millions of times reaches the join as a handful of rows.
    """
    known = versions.select("uri").distinct().withColumn("_hit", F.lit(True))
    asked = requests.groupBy("client", utc_date("requested_at").alias("day"), "uri").agg(F.count(F.lit(1)).alias("_n"))
    marked = asked.join(known, "uri", "left")
    return (
        marked.groupBy("client", "day")
        .agg(F.sum("_n").alias("requests"), F.sum(F.when(F.col("_hit"), F.col("_n")).otherwise(0)).alias("hits"))
        .select("client", "day", F.col("requests").cast("long"), F.col("hits").cast("long"), (F.col("requests") - F.col("hits")).cast("long").alias("misses"))
    )


def resolve_as_of(requests: DataFrame, versions: DataFrame, with_content: bool = True) -> DataFrame:
    """Each request's document version in force at its ``as_of_version`` (latest when null), with content.

    Uses :func:`asof_merge`, linear in requests plus versions however many
    versions and requests one URI has.  The merge reads only ``uri`` and
    ``version``; bodies are joined afterwards, for the matched versions only,
    and not at all without ``with_content``.
    """
    matched = asof_merge(
        requests.select("request_id", "uri", "as_of_version"),
        versions.select("uri", "version"),
        key="uri",
        request_at="as_of_version",
        request_id="request_id",
    )
    if not with_content:
        return matched.select("request_id", "uri", "as_of_version", F.col("matched_version").alias("version"))
    # Only bodies of matched versions are looked at.
    met = matched.select("uri", "matched_version").distinct()
    bodies = versions.select("uri", F.col("version").alias("matched_version"), "content").join(met, ["uri", "matched_version"], "left_semi")
    bodies = bodies.dropDuplicates(["uri", "matched_version"])
    return matched.join(bodies, ["uri", "matched_version"], "left").select(
        "request_id", "uri", "as_of_version", F.col("matched_version").alias("version"), "content"
    )


def lenient_key(uri: Column | str) -> Column:
    """A forgiving form of a URI: trimmed, lower-cased, trailing slashes removed, ``.json`` ensured."""
    col = F.col(uri) if isinstance(uri, str) else uri
    base = F.regexp_replace(F.lower(F.trim(col)), "/+$", "")
    return F.when(base.endswith(".json"), base).otherwise(F.concat(base, F.lit(".json")))


def near_misses(requests: DataFrame, versions: DataFrame) -> DataFrame:
    """Requested URIs that name no document but match one under :func:`lenient_key`.

    Each miss gets the request count and the smallest existing URI with the
    same lenient form.  Both sides are reduced to one row per key before the
    join, so no key is paired with more than one candidate.
    """
    known = versions.select("uri").distinct()
    asked = requests.groupBy("uri").agg(F.count(F.lit(1)).alias("requests"))
    misses = asked.join(known, "uri", "left_anti").withColumn("_key", lenient_key("uri"))
    candidates = known.groupBy(lenient_key("uri").alias("_key")).agg(F.min("uri").alias("suggested_uri"))
    return misses.join(candidates, "_key", "inner").select("uri", "requests", "suggested_uri")


def stale_reads(requests: DataFrame, versions: DataFrame) -> DataFrame:
    """Per client and UTC day: requests, those resolved to some version, and those resolved to a
    version older than the document's newest one."""
    resolved = resolve_as_of(requests, versions, with_content=False).select("request_id", "uri", "version")
    newest = versions.groupBy("uri").agg(F.max("version").alias("_newest"))
    # Counted per (client, day, uri, version) before meeting the per-URI newest version.
    asked = (
        requests.select("request_id", "client", utc_date("requested_at").alias("day"))
        .join(resolved, "request_id", "inner")
        .groupBy("client", "day", "uri", "version")
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    marked = asked.join(newest, "uri", "left")
    return marked.groupBy("client", "day").agg(
        F.sum("_n").cast("long").alias("requests"),
        F.sum(F.when(F.col("version").isNotNull(), F.col("_n")).otherwise(0)).cast("long").alias("resolved"),
        F.sum(F.when(F.col("version") < F.col("_newest"), F.col("_n")).otherwise(0)).cast("long").alias("stale"),
    )
