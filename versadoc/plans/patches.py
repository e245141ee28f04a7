"""Changing single members of stored documents, without rewriting the rest of the store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from versadoc.functions.json_merge import apply_recipe, join_recipes, member_count, patch_recipe
from versadoc.functions.json_text import json_reason, parsed, string_member, strip_padding
from versadoc.operators import feeds, snapshot
from versadoc.operators.ordered import ordinal
from versadoc.plans.bucket_table import BucketTable
from versadoc.plans.doc_table import clock_version
from versadoc.plans.migration import job_folder
from versadoc.session import shared_folder
from versadoc.sources.tables import read_table, read_versions

#: Patches to one document that a task merges at once.
TOGETHER = 500
DOCUMENT = ["uri", "version", "collections", "content"]
OUTCOME = ["uri", "old_version", "version", "collections", "content", "patches", "members", "ref"]


def _is_object(text: str):
    return (json_reason(text) == "ok") & (F.substring(strip_padding(text), 1, 1) == "{")


def merged_patches(lines: DataFrame) -> DataFrame:
    """One recipe per URI for all its patches (uri, received_at, feed_id, content) in order, with their number.

    A document with any number of patches is dealt over many tasks: runs of
    neighbouring patches are merged, then runs of what comes out.
    """
    steps = lines.select("uri", "received_at", "feed_id", patch_recipe("content").alias("recipe"))
    steps = ordinal(steps, ["received_at", "feed_id"], within=["uri"], name="place").select("uri", "place", "recipe", F.lit(1).cast("long").alias("patches"))
    while True:
        runs = steps.groupBy("uri", F.floor((F.col("place") - 1) / TOGETHER).alias("run")).agg(
            F.sort_array(F.collect_list(F.struct("place", "recipe"))).alias("all"), F.sum("patches").alias("patches")
        )
        steps = runs.select("uri", (F.col("run") + 1).alias("place"), join_recipes("all.recipe").alias("recipe"), "patches").checkpoint()
        if steps.where("place > 1").isEmpty():
            return steps.drop("place")


def apply_patches(table: BucketTable, lines: DataFrame, load: str, out: str) -> DataFrame:
    """Apply feed lines to the documents of ``table`` that they name, as one new version; return the documents changed.

    Only the buckets of changed documents are rewritten, and readers see the
    old ones until all are there.  Lines that name a document but can't be
    applied go to ``out``/rejects.  A ``load`` that the table has already
    changes nothing, so no patch is applied twice.
    """
    spark = table.spark
    if not table.has(load):
        shared_folder(spark)
        stored = table.read()
        named = feeds.distinct_lines(lines).withColumn("uri", feeds.trimmed_uri("uri")).join(stored.select("uri"), "uri", "left_semi")
        checked = named.withColumn("usable", _is_object("content"))
        documents = stored.join(named.select("uri").distinct(), "uri", "left_semi").withColumn("whole", _is_object("content")).checkpoint()
        judged = checked.join(documents.select("uri", "whole"), "uri").checkpoint()
        why = F.when(~F.col("usable"), json_reason("content")).otherwise("document")
        rejects = judged.where(~(F.col("usable") & F.col("whole"))).select("feed_id", "uri", F.when(why == "ok", "not_object").otherwise(why).alias("reason"), "content")
        rejects.write.mode("overwrite").parquet(f"{out}/rejects/load={load}")

        recipes = merged_patches(judged.where(F.col("usable") & F.col("whole")))
        version = max(clock_version(), stored.agg(F.max("version")).first()[0] + 1)
        content = apply_recipe("content", "recipe")
        changed = documents.join(recipes, "uri").select("uri", F.col("version").alias("old_version"), F.lit(version).alias("version"), "collections", content.alias("content"), "patches")
        changed = changed.withColumn("members", member_count("content")).withColumn("ref", string_member(parsed("content"), "$.ref"))
        changed.select(OUTCOME).write.mode("overwrite").parquet(f"{out}/changed/load={load}")
        changed = spark.read.parquet(f"{out}/changed/load={load}")
        buckets = table.touched(changed)
        table.write(load, snapshot.upsert(table.read(buckets).select(DOCUMENT), changed.select(DOCUMENT)) if buckets else changed.select(DOCUMENT))
    return spark.read.parquet(f"{out}/changed/load={load}")


def document_patch_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the current documents in buckets, then apply all feed lines that name one of them."""
    folder = f"{job_folder(spark, 'document_patch', tables_dir)}/run={clock_version()}"
    table = BucketTable(spark, f"{folder}/documents")
    table.write("store", snapshot.latest_versions(read_versions(spark, tables_dir).select(DOCUMENT)))
    return apply_patches(table, read_table(spark, tables_dir, "json_feed"), "feed", folder)
