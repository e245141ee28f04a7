"""How many different documents were written in any period, from one small summary per collection and day.

A summary is a HyperLogLog sketch of the URIs written.  Summaries can be
merged, so a document written on several days, or in several loads, counts once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from versadoc.functions.encode import utc_wall_clock
from versadoc.plans.doc_table import clock_version
from versadoc.plans.migration import job_folder
from versadoc.sources.tables import read_versions

#: Sketches have 2 ** 16 counters: the standard error is 0.4 %, and small counts are nearly exact.
COUNTERS_LOG2 = 16


def summarise_load(versions: DataFrame, path: str) -> None:
    """Add the summaries of one load of versions (uri, collections, written_at) to those at ``path``."""
    day = F.to_date(utc_wall_clock(F.col("written_at"))).alias("day")
    tagged = versions.select("uri", day, F.explode(F.array_distinct("collections")).alias("collection")).where("collection is not null")
    tagged.groupBy("collection", "day").agg(F.hll_sketch_agg("uri", F.lit(COUNTERS_LOG2)).alias("uris")).write.mode("append").parquet(path)


def active_documents(summaries: DataFrame, days: int = 28) -> DataFrame:
    """Per collection and day, different documents written on that day or the ``days - 1`` before; days without any are left out."""
    number = F.datediff("day", F.lit("1970-01-01").cast("date"))
    daily = summaries.groupBy("collection", "day").agg(F.hll_union_agg("uris").alias("uris"))
    last = summaries.agg(F.max("day")).first()[0]
    # A write counts up to `days - 1` days later, so these days need a row even if nothing was written.
    later = F.least(F.date_add("day", days - 1), F.lit(last).cast("date"))
    calendar = summaries.select("collection", F.explode(F.sequence("day", later)).alias("day")).distinct()
    period = Window.partitionBy("collection").orderBy(number).rangeBetween(1 - days, 0)
    merged = calendar.join(daily, ["collection", "day"], "left").withColumn("period", F.hll_union_agg("uris").over(period))
    return merged.select("collection", "day", F.hll_sketch_estimate("period").cast("double").alias("documents")).where("documents > 0")


def active_documents_by_day(spark: SparkSession, tables_dir: str, days: int = 28) -> DataFrame:
    """Documents active within four weeks, per collection and day, over the whole write log."""
    path = f"{job_folder(spark, 'active_documents', tables_dir)}/run={clock_version()}"
    summarise_load(read_versions(spark, tables_dir), path)
    return active_documents(spark.read.parquet(path), days)


# Reference SQL (DuckDB dialect) for the exact counts.

ACTIVE_DOCUMENTS_SQL = """
WITH w AS (SELECT DISTINCT uri, CAST(written_at AT TIME ZONE 'UTC' AS DATE) AS day, unnest(collections) AS collection FROM doc_versions),
     d AS (SELECT unnest(generate_series((SELECT min(day) FROM w), (SELECT max(day) FROM w), INTERVAL 1 DAY))::DATE AS day)
SELECT collection, d.day, CAST(count(DISTINCT uri) AS DOUBLE) AS documents
FROM d JOIN w ON w.day BETWEEN d.day - 27 AND d.day WHERE collection IS NOT NULL GROUP BY ALL"""
