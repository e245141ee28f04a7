"""Passages of benchmark items inside documents, by a prefix-filtered join of word shingles.

An item occurs where a window of its words stands in a document.  Every
shingle of a window must then stand there too, so one of them is enough to
look for: the rarest in the documents.  Windows with a shingle that no
document holds are out at once.  The places found are checked word by word.
All work is in Spark expressions.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from versadoc.llm.common import fixed, stored
from versadoc.sources.tables import read_table

#: What separates words: ASCII characters other than letters and digits.
GAP = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
#: Words of an item that must stand together in a document.
WINDOW = 10
SHINGLE = 5


def words(text: Column) -> Column:
    """The words of a text, with A to Z in lower case."""
    return F.array_remove(F.split(F.translate(text, string.ascii_uppercase, string.ascii_lowercase), GAP), "")


def _once(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _shingles(each: Column, length: int) -> Column:
    """A hash for every word and the ``length - 1`` after it, as far as there are any."""
    return F.transform(each, lambda word, at: F.xxhash64(word, *(F.get(each, at + k) for k in range(1, length))))


def item_windows(items: DataFrame, window: int = WINDOW) -> DataFrame:
    """Each ``item_id`` with its windows as arrays of words; an item of fewer words is one window, one without words has none."""
    each = items.select("item_id", words(F.col("text")).alias("each")).where(F.size("each") > 0)
    starts = F.sequence(F.lit(1), F.greatest(F.size("each") - window + 1, F.lit(1)))
    return each.select("item_id", F.explode(F.transform(starts, lambda at: F.slice("each", at, window))).alias("window")).distinct()


def occurrences(docs: DataFrame, items: DataFrame, window: int = WINDOW) -> DataFrame:
    """Every place where a window of an item stands in a document: doc_id, copy, start (from 0) and ``window``.

    ``copy`` is the hash of the document's text, which tells texts under one
    ``doc_id`` apart.  Repeated rows may give repeated places.
    """
    windows = stored(item_windows(items, window).select("window").distinct())
    width = F.least(F.size("window"), F.lit(SHINGLE))
    widths = sorted(row[0] for row in windows.select(width).distinct().collect())
    parts = None
    for k in widths:
        inside = F.slice(_shingles(F.col("window"), k), F.lit(1), F.size("window") - k + 1)
        rows = windows.where(width == k).select("window", F.posexplode(inside).alias("offset", "shingle"))
        parts = rows if parts is None else parts.union(rows)
    if parts is None:
        return docs.select("doc_id", F.xxhash64("text").alias("copy"), F.lit(0).alias("start"), F.array().cast("array<string>").alias("window")).limit(0)

    parts = stored(parts)
    hashes = _once(words(F.col("text")), lambda each: F.struct(F.size(each).alias("n"), F.concat(*(_shingles(each, k) for k in widths)).alias("all")))
    hashed = docs.select("doc_id", F.xxhash64("text").alias("copy"), hashes.alias("hashes"))
    placed = hashed.select("doc_id", "copy", F.col("hashes.n").alias("n"), F.posexplode("hashes.all").alias("at", "shingle"))
    found = stored(placed.join(parts.select("shingle").distinct(), "shingle").withColumn("at", F.col("at") % F.col("n")))

    times = found.groupBy("shingle").agg(F.count(F.lit(1)).alias("times"))
    rarest = F.min(F.struct(F.coalesce("times", F.lit(0)).alias("times"), "shingle", "offset")).alias("rarest")
    prefixes = parts.join(times, "shingle", "left").groupBy("window").agg(rarest).where("rarest.times > 0").select("window", "rarest.shingle", "rarest.offset")
    start = F.col("at") - F.col("offset")
    possible = found.join(prefixes, "shingle").where((start >= 0) & (start + F.size("window") <= F.col("n")))
    per_text = stored(possible.groupBy("doc_id", "copy").agg(F.collect_set(F.struct(start.alias("start"), "window")).alias("places")))

    wanted = per_text.withColumnRenamed("doc_id", "of")
    texts = docs.select("doc_id", "text").join(wanted, F.col("doc_id").eqNullSafe(F.col("of")) & (F.xxhash64("text") == F.col("copy")))
    right = _once(words(F.col("text")), lambda each: F.filter("places", lambda p: F.slice(each, p["start"] + 1, F.size(p["window"])) == p["window"]))
    return texts.select("doc_id", "copy", F.inline(right))


def contamination(docs: DataFrame, items: DataFrame, window: int = WINDOW) -> DataFrame:
    """One row per document: words, words inside windows of items, items found and their digest.

    A null text has no words.  ``items_sha256`` covers the ids of the items
    found, sorted as strings; an item without an id counts as one named "".
    Items under one id count as one.
    """
    places = fixed(occurrences(docs, items, window))
    step = lambda done, p: F.struct(
        (done["hit"] + F.greatest(p["end"] - F.greatest(p["start"], done["end"]), F.lit(0))).alias("hit"), F.greatest(p["end"], done["end"]).alias("end")
    )
    spans = F.sort_array(F.collect_set(F.struct("start", (F.col("start") + F.size("window")).alias("end"))))
    hits = places.groupBy("doc_id", "copy").agg(F.aggregate(spans, F.struct(F.lit(0).alias("hit"), F.lit(0).alias("end")), step, lambda done: done["hit"]).alias("hit"))
    named = item_windows(items, window).select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item"), "window")
    matched = places.select("doc_id", "copy", "window").distinct().join(named, "window").groupBy("doc_id", "copy").agg(F.sort_array(F.collect_set("item")).alias("items"))
    same = lambda x, y: x["doc_id"].eqNullSafe(y["doc_id"]) & (x["copy"] == y["copy"])
    known = stored(hits.join(matched, same(hits, matched)).select(hits["doc_id"], hits["copy"], "hit", "items"))

    every = docs.select("doc_id", F.xxhash64("text").alias("copy"), F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("n_words"))
    none = F.array().cast("array<string>")
    return every.join(known, same(every, known), "left").select(
        every["doc_id"],
        "n_words",
        F.coalesce("hit", F.lit(0)).cast("long").alias("n_hit"),
        F.size(F.coalesce("items", none)).cast("long").alias("n_items"),
        F.sha2(F.array_join(F.coalesce("items", none), ","), 256).alias("items_sha256"),
        F.col("hit").isNotNull().alias("contaminated"),
    )


def without_contamination(docs: DataFrame, items: DataFrame, window: int = WINDOW) -> DataFrame:
    """``docs`` without the rows whose text holds a window of an item, all columns unchanged."""
    found = occurrences(docs.select(F.lit(0).alias("doc_id"), "text"), items, window).select(F.col("copy").alias("_copy")).distinct()
    return docs.join(found, F.xxhash64("text") == F.col("_copy"), "left_anti")


def document_contamination(spark: SparkSession, tables: str) -> DataFrame:
    """Benchmark passages in every document."""
    return contamination(read_table(spark, tables, "documents"), read_table(spark, tables, "benchmark"))
