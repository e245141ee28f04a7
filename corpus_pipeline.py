"""From raw documents to packed training sequences, one operator after another."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from versadoc.llm.mixing import mixed_documents
from versadoc.llm.near_duplicates import keep_one_of_each
from versadoc.llm.packing import packed_documents
from versadoc.llm.quality_rules import keep_good
from versadoc.llm.sanitise import sanitised
from versadoc.llm.tokens import tokenizer_file
from versadoc.session import shared_folder
from versadoc.sources.tables import read_table


def quality_rules(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop documents that the learned rules reject."""
    return keep_good(docs, read_table(spark, tables, "labels"))


def near_duplicates(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return keep_one_of_each(docs)


def personal_data(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Replace personal data by its kind."""
    return sanitised(docs)


def source_mixture(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Repeat documents of small sources, at most twice, and leave none out."""
    return mixed_documents(docs)


def packing(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Place every token in a training sequence."""
    return packed_documents(docs, tokenizer_file("byte_bpe_50k.json"), end_id=1)


STAGES = [
    ("quality rules", quality_rules),
    ("near duplicates", near_duplicates),
    ("personal data", personal_data),
    ("source mixture", source_mixture),
    ("packing", packing),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Run all stages over the ``documents`` table; each writes its result for the next one to read."""
    docs, folder = read_table(spark, tables, "documents"), f"{shared_folder(spark)}/corpus/{uuid.uuid4().hex}"
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, tables).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
