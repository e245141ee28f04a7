"""Finding documents by the words in them, through an index of words instead of document bodies.

Searched are the string values of a document at any depth, not its member
names, numbers or booleans.  A word is a longest run of letters, combining
marks and digits; case doesn't matter, accents do.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from versadoc.functions.json_text import json_reason
from versadoc.operators.snapshot import latest_versions
from versadoc.plans.doc_table import clock_version
from versadoc.plans.migration import job_folder
from versadoc.sources.tables import read_versions

#: A JSON string with its quotes and, after a member name, the colon.
_STRING = r'"[^"\\]*+(?:\\.[^"\\]*+)*+"(?:[ \t\n\r]*+:)?'
_WORD = r"[\p{L}\p{M}\p{Nd}]+"


def string_values(content: Column) -> Column:
    """All string values of a valid JSON document at any depth, in order, with escapes resolved."""
    values = F.filter(F.regexp_extract_all(content, F.lit(_STRING), F.lit(0)), lambda text: ~text.endswith(":"))
    return F.from_json(F.concat(F.lit("["), F.array_join(values, ","), F.lit("]")), "array<string>")


def words_in(texts: Column) -> Column:
    """The words of an array of texts, repeats included; none spans two texts."""
    return F.transform(F.regexp_extract_all(F.array_join(texts, "\n"), F.lit(_WORD), F.lit(0)), F.lower)


def write_word_index(versions: DataFrame, path: str) -> None:
    """Index the words of all current valid documents: word, uri, version and how many times it occurs.

    Files are cut by (word, uri), so a word that most documents hold fills
    several of them, and a search skips the files of other words.
    """
    current = latest_versions(versions.select("uri", "version", "content")).where(json_reason("content") == "ok")
    words = current.select(F.explode(words_in(string_values(F.col("content")))).alias("word"), "uri", "version")
    counted = words.groupBy("word", "uri", "version").agg(F.count(F.lit(1)).alias("times"))
    counted.repartitionByRange("word", "uri").sortWithinPartitions("word", "uri").write.parquet(path)


def documents_with_words(index: DataFrame, search: Iterable[str]) -> DataFrame:
    """Documents that hold every word of ``search`` and how often these occur in them; none for a search without words."""
    asked = index.sparkSession.createDataFrame([(list(search),)], "texts array<string>")
    (words,) = asked.select(F.array_distinct(words_in(F.col("texts")))).first()
    found = index.where(F.col("word").isin(words)).groupBy("uri", "version").agg(F.sum("times").alias("hits"), F.count(F.lit(1)).alias("_words"))
    return found.where(F.col("_words") == len(words)).drop("_words")


def word_search_job(spark: SparkSession, tables_dir: str, search: tuple[str, ...] = ("tariff", "release")) -> DataFrame:
    """Build the word index of the stored documents and find those with all words of ``search``."""
    path = f"{job_folder(spark, 'word_search', tables_dir)}/run={clock_version()}"
    write_word_index(read_versions(spark, tables_dir), path)
    return documents_with_words(spark.read.parquet(path), search)
