"""Temperature mixing: flatten source shares until a limit is met, then realise the weights as whole passes.

A source with share p of the tokens gets a weight proportional to p ** exponent.
Exponent 1 keeps the shares, 0 makes all sources equal.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from versadoc.llm.common import WORD_GAP, fixed, stored
from versadoc.sources.tables import read_table

#: Tokens that a block of documents holds on average; blocks are what a pass permutes.
BLOCK_TOKENS = 1 << 18


def n_tokens(text: Column) -> Column:
    """Words of a text; none in a null or blank one."""
    trimmed = F.btrim(F.coalesce(text, F.lit("")), F.lit(" \t\n\x0b\x0c\r"))
    return F.when(trimmed == "", 0).otherwise(F.size(F.split(trimmed, WORD_GAP))).cast("long")


def find_exponent(shares: DataFrame, target_entropy: float | None, max_repeats: float, budget: float | None) -> tuple[float, float]:
    """The smallest exponent that meets the limits, and the number that ``p ** (exponent - 1)`` is multiplied by to give passes.

    ``shares`` has a row per source with its share ``p``.  Each step tries 16
    exponents in one aggregation over the sources, which are never collected.
    ``budget`` is in multiples of the corpus; without it, the most frequent
    source is passed over exactly once and nothing is left out.
    """
    low, high, factor = 0.0, 1.0, 1.0
    for _ in range(5):
        tried = [low + (high - low) * k / 16 for k in range(17)]
        p = F.col("p")
        sums = [F.sum(F.pow(p, F.lit(a))) for a in tried] + [F.sum(F.pow(p, F.lit(a)) * F.log(p)) for a in tried]
        *found, least, most = shares.agg(*sums, F.min("p"), F.max("p")).first()
        if least is None:
            return 1.0, 1.0
        meets = []
        for a, z, slope in zip(tried, found[:17], found[17:], strict=True):
            passes = budget / z if budget else most ** (1 - a)
            entropy = math.log(z) - a * slope / z
            meets.append((target_entropy is None or entropy <= target_entropy + 1e-12) and passes * least ** (a - 1) <= max_repeats + 1e-12)
        k = next((k for k, ok in enumerate(meets) if ok), 16)
        low, high = tried[max(0, k - 1)], tried[k]
        factor = budget / found[k] if budget else most ** (1 - high)
    return high, factor


def mixture(docs: DataFrame, target_entropy: float | None = None, max_repeats: float = 2.0, budget: float | None = None, seed: int = 1) -> DataFrame:
    """How often each document is used: one row per use, with its ``epoch`` and its place in that pass.

    Returns doc_id, source, n_tokens, epoch (from 0), block, and ``block_order``
    and ``doc_order``, by which a pass is read.  A source's last, partial pass
    takes whole blocks in permuted order and then single documents of the next
    block, until its share of the tokens is used up.  ``target_entropy`` is in
    nats.  A null source counts as one with an empty name; a document without
    words is used in every whole pass.
    """
    rows = fixed(docs.select("doc_id", F.coalesce("source", F.lit("")).alias("source"), n_tokens(F.col("text")).alias("n_tokens")))
    sizes = rows.groupBy("source").agg(F.sum("n_tokens").alias("total"))
    whole = rows.agg(F.sum("n_tokens")).first()[0] or 0
    shares = sizes.where("total > 0").withColumn("p", F.col("total") / F.lit(whole or 1))
    exponent, factor = find_exponent(shares, target_entropy, max_repeats, budget)

    plan = sizes.select(
        "source",
        F.when(F.col("total") > 0, F.lit(factor) * F.pow(F.col("total") / F.lit(whole or 1), F.lit(exponent - 1))).otherwise(1.0).alias("passes"),
        F.ceil(F.col("total") / BLOCK_TOKENS).alias("n_blocks"),
        "total",
    )
    # Stored, so that Spark knows how few sources there are and leaves the documents of a large one where they are.
    placed = rows.join(stored(plan), "source").withColumn("block", F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.greatest("n_blocks", F.lit(1))))
    placed = placed.withColumn("full", F.floor(F.col("passes") + 1e-9)).withColumn("quota", (F.col("passes") - F.col("full")) * F.col("total"))
    order = lambda epoch: F.xxhash64("source", "block", epoch, F.lit(seed))

    blocks = placed.groupBy("source", "block", "full", "quota").agg(F.sum("n_tokens").alias("tokens"))
    upto = Window.partitionBy("source").orderBy(order(F.col("full")), "block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.withColumn("before", F.coalesce(F.sum("tokens").over(upto), F.lit(0))).where("before < quota").select("source", "block", "before", "tokens")
    last = placed.join(blocks, ["source", "block"])
    inside = last.where("before + tokens <= quota").select("doc_id", "source", "n_tokens", "block", "full")
    within = Window.partitionBy("source", "block").orderBy(F.xxhash64("doc_id", "full"), "doc_id").rowsBetween(Window.unboundedPreceding, 0)
    edge = last.where("before + tokens > quota").withColumn("upto", F.col("before") + F.sum("n_tokens").over(within)).where("upto <= quota")
    partial = inside.union(edge.select(inside.columns)).withColumnRenamed("full", "epoch")
    every = placed.where("full > 0").select("doc_id", "source", "n_tokens", "block", F.explode(F.sequence(F.lit(0).cast("long"), F.col("full") - 1)).alias("epoch"))
    return every.union(partial.select(every.columns)).select(
        "doc_id", "source", "n_tokens", "epoch", "block", order(F.col("epoch")).alias("block_order"), F.xxhash64("doc_id", "epoch").alias("doc_order")
    )


def mixed_documents(docs: DataFrame, **limits) -> DataFrame:
    """``docs`` with each document as often as ``mixture`` uses it; of rows with equal ids, each is used that often."""
    uses = mixture(docs, **limits).groupBy("doc_id", "epoch").agg(F.lit(1).alias("one"))
    times = uses.groupBy("doc_id").agg(F.count(F.lit(1)).alias("times"))
    rows = docs.select("doc_id", F.struct("*").alias("row")).join(times, "doc_id")
    return rows.select("row", F.explode(F.sequence(F.lit(1).cast("long"), "times"))).select("row.*")


def document_mixture(spark: SparkSession, tables: str) -> DataFrame:
    """The mixture of all documents by source, with at most two passes over any source."""
    return mixture(read_table(spark, tables, "documents"))
