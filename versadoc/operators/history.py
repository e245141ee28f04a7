"""Per-document history of the write log."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from versadoc.operators.ordered import running_max


def version_history(versions: DataFrame) -> DataFrame:
    """Per URI: distinct versions, first and last write time, latest version, and whether tag sets changed.

    Tag sets compare as sets: order and repeats inside a list are ignored.
    """
    tag_set = F.array_sort(F.array_distinct("collections"))
    return versions.groupBy("uri").agg(
        F.count_distinct("version").alias("versions"),
        F.min("written_at").alias("first_written"),
        F.max("written_at").alias("last_written"),
        F.max("version").alias("latest_version"),
        (F.min(tag_set) != F.max(tag_set)).alias("collections_changed"),
    )


def most_rewritten(versions: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` URIs by distinct versions, ties by URI in binary order, ranked from 1."""
    counts = versions.select("uri", "version").distinct().groupBy("uri").agg(F.count(F.lit(1)).alias("versions"))
    order = [F.col("versions").desc(), F.col("uri").asc()]
    leaders = counts.orderBy(*order).limit(top)
    # The window sees only the ``top`` rows kept by the limit.
    return leaders.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "uri", "versions")


def lateness_profile(arrivals: DataFrame) -> DataFrame:
    """Per whole hour of delay: arrivals, and those that bring a (uri, version) for the first time.

    A row's delay is how far its ``written_at`` lies behind the newest one that
    had arrived by then, in order of ``arrival_seq``.
    """
    timed = arrivals.select("arrival_seq", "uri", "version", F.unix_micros("written_at").alias("at"))
    delay = (F.col("newest") - F.col("at")) / F.lit(3_600_000_000)
    late = running_max(timed, ["arrival_seq"], "at", "newest").withColumn("hours_late", F.floor(delay))
    firsts = late.groupBy("uri", "version").agg(F.min_by("hours_late", "arrival_seq").alias("hours_late"))
    rows = late.groupBy("hours_late").agg(F.count(F.lit(1)).alias("arrivals"))
    new = firsts.groupBy("hours_late").agg(F.count(F.lit(1)).alias("first_arrivals"))
    return rows.join(new, "hours_late", "left").select("hours_late", "arrivals", F.coalesce("first_arrivals", F.lit(0)).alias("first_arrivals"))
