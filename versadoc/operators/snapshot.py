"""Reading a versioned document table as of a point in time.

The document table holds one row per (uri, version); a later version of a
URI replaces the earlier one, and exact repeated rows are copies.  Every
reader resolves the version first and only then filters by collection or
content: filtering first would bring back an old version of a document that
has since left the collection.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_versions(versions: DataFrame, as_of: int | None = None) -> DataFrame:
    """Each URI's row with the greatest version not above ``as_of`` (no bound when None).

    Exact repeated rows come back once.  The version bound is a plain filter on
    the scan, so Parquet row-group statistics skip newer data.  The top-1
    window is planned with a partial per-partition limit before the shuffle,
    so a URI rewritten millions of times sends at most one row per input
    partition across the network.
    """
    if as_of is not None:
        versions = versions.where(F.col("version") <= F.lit(as_of))
    newest_first = Window.partitionBy("uri").orderBy(F.col("version").desc())
    return versions.withColumn("_rank", F.row_number().over(newest_first)).where(F.col("_rank") == 1).drop("_rank")


def distinct_versions(versions: DataFrame) -> DataFrame:
    """One row per (uri, version): exact repeats removed (rows equal in uri and version are copies)."""
    return versions.dropDuplicates(["uri", "version"])


def snapshot_at_time(versions: DataFrame, at: Column | str) -> DataFrame:
    """Each URI as it stood at wall-clock time ``at``: greatest version written at or before it."""
    at_col = F.lit(at).cast("timestamp") if isinstance(at, str) else at
    return latest_versions(versions.where(F.col("written_at") <= at_col))


def tagged(collection: str) -> Column:
    """Predicate: the row's collections contain ``collection`` exactly (case-sensitive, untrimmed)."""
    return F.array_contains(F.col("collections"), F.lit(collection))


def collection_filter(versions: DataFrame, collection: str) -> DataFrame:
    """Every distinct version, across history, whose own collections contain ``collection``."""
    return distinct_versions(versions.where(tagged(collection)))


def collection_members(versions: DataFrame, collection: str, as_of: int | None = None) -> DataFrame:
    """Documents of ``collection`` as of ``as_of``: membership is decided on the current version only.

    Bodies of versions outside the collection are dropped before the shuffle.
    """
    if "content" in versions.columns:
        versions = versions.withColumn("content", F.when(tagged(collection), F.col("content")))
    return latest_versions(versions, as_of).where(tagged(collection))


def under_directory(current: DataFrame, prefix: str) -> DataFrame:
    """Documents whose URI starts with ``prefix``, byte for byte."""
    return current.where(F.col("uri").startswith(F.lit(prefix)))


def fetch_by_uri(documents: DataFrame, requested: DataFrame, uri_col: str = "uri") -> DataFrame:
    """Documents whose URI is byte-equal to a requested one; unknown URIs give no row.

    Requests are reduced to distinct URIs first (a map-side aggregate), so a
    URI asked for a million times is one row on the join's build side.  Given
    all versions instead of current ones, it keeps all versions of those URIs,
    so unrequested bodies never reach the step that picks the current ones.
    """
    wanted = requested.select(F.col(uri_col).alias("uri")).distinct()
    return documents.join(wanted, "uri", "left_semi")


def unknown_uris(versions: DataFrame, requested: DataFrame, uri_col: str = "uri") -> DataFrame:
    """Requested URIs that name no document at any version, with how often each was asked for."""
    asked = requested.groupBy(F.col(uri_col).alias("uri")).agg(F.count(F.lit(1)).alias("requests"))
    known = versions.select("uri").distinct()
    return asked.join(known, "uri", "left_anti")


def upsert(current: DataFrame, incoming: DataFrame, key: str = "uri", flag: str | None = None) -> DataFrame:
    """Incoming rows replace current rows with the same key whole; other current rows stay.

    ``incoming`` must hold one row per key.  With ``flag``, a boolean column
    says whether the row came from ``incoming``.
    """
    kept = current.join(incoming.select(key), key, "left_anti")
    if flag:
        kept = kept.withColumn(flag, F.lit(False))
        incoming = incoming.withColumn(flag, F.lit(True))
    return kept.unionByName(incoming)


def compacted(versions: DataFrame, oldest_pin: int) -> DataFrame:
    """The versions that a reader pinned at ``oldest_pin`` or later can still see, exact repeats once.

    These are all versions above the pin and, per URI, the greatest one not above it.
    """
    above = distinct_versions(versions.where(F.col("version") > F.lit(oldest_pin)))
    return latest_versions(versions, oldest_pin).unionByName(above)


def export_gaps(runs: DataFrame, records: DataFrame, versions: DataFrame) -> DataFrame:
    """URIs whose exported versions differ from what the export's pinned snapshot holds.

    ``runs`` has one row per export (export_name, collection, as_of_version),
    ``records`` the exported (export_name, uri, version).  ``expected_version``
    is null for a URI that doesn't belong in the export; ``exported_versions``
    is empty for a missing one.

    Between two neighbouring pins only a URI's greatest version can be in
    force at a pin, so a document rewritten without end is first reduced to at
    most one version per pin.
    """
    version = F.col("version")
    pins = runs.agg(F.collect_set("as_of_version")).scalar()
    pinned = versions.select("uri", "version", "collections", pins.alias("_pins")).withColumn(
        "_pin", F.array_min(F.filter("_pins", lambda pin: pin >= version))
    )
    held = pinned.where(F.col("_pin").isNotNull()).groupBy("uri", "_pin").agg(F.max_by("collections", "version").alias("tags"), F.max("version").alias("version"))
    until = F.lead("version").over(Window.partitionBy("uri").orderBy("version"))
    in_force = held.withColumn("_until", until).select("uri", "version", "_until", F.explode(F.array_distinct("tags")).alias("collection"))
    expected = (
        in_force.join(runs.select("export_name", "collection", "as_of_version"), "collection")
        .where((version <= F.col("as_of_version")) & (F.col("_until").isNull() | (F.col("_until") > F.col("as_of_version"))))
        .select("export_name", "uri", version.alias("expected_version"))
    )
    known = records.join(runs.select("export_name"), "export_name", "left_semi")
    exported = known.groupBy("export_name", "uri").agg(F.sort_array(F.collect_set("version")).alias("exported_versions"))
    both = expected.join(exported, ["export_name", "uri"], "full_outer")
    complete = F.coalesce(F.col("exported_versions") == F.array("expected_version"), F.lit(False))
    return both.where(~complete).select(
        "export_name", "uri", "expected_version", F.coalesce("exported_versions", F.array().cast("array<bigint>")).alias("exported_versions")
    )


def snapshot_changes(versions: DataFrame, v1: int, v2: int) -> DataFrame:
    """URIs whose snapshot version differs between ``v1`` and ``v2`` (``v1 < v2``).

    Documents are never removed, so a URI is either ``added`` (absent at ``v1``)
    or ``changed``.
    """
    version = F.col("version")
    return (
        versions.where(version <= F.lit(v2))
        .groupBy("uri")
        .agg(F.max(F.when(version <= F.lit(v1), version)).alias("old_version"), F.max(version).alias("new_version"))
        .where(F.col("old_version").isNull() | (F.col("old_version") != F.col("new_version")))
        .select(
            "uri",
            "old_version",
            "new_version",
            F.when(F.col("old_version").isNull(), "added").otherwise("changed").alias("change"),
        )
    )


def membership_changes(versions: DataFrame, collection: str, v1: int, v2: int) -> DataFrame:
    """URIs that joined or left ``collection`` between snapshots ``v1`` and ``v2``."""
    version, member = F.col("version"), tagged(collection)
    both = (
        versions.where(version <= F.lit(v2))
        .groupBy("uri")
        .agg(
            F.coalesce(F.max_by(member, F.when(version <= F.lit(v1), version)), F.lit(False)).alias("member_1"),
            F.max_by(member, version).alias("member_2"),
            F.max(version).alias("version_at_v2"),
        )
    )
    return both.where(F.col("member_1") != F.col("member_2")).select(
        "uri",
        F.when(F.col("member_2"), "joined").otherwise("left").alias("change"),
        "version_at_v2",
    )


def changed_since(versions: DataFrame, since_version: int) -> DataFrame:
    """URIs whose greatest version overall exceeds ``since_version``, at that version.

    A URI's greatest version exceeds the bound exactly when it has some row
    above it, so the bound is applied before the window and reaches the scan.
    """
    return latest_versions(versions.where(F.col("version") > F.lit(since_version)))
