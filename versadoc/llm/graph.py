"""Connected components of a large edge list, as repeated joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from versadoc.llm.common import fixed


def components(edges: DataFrame) -> DataFrame:
    """For each node of the undirected ``edges`` (a, b), its component's smallest node: columns ``node``, ``component``.

    Alternates two star contractions: every node hands its larger neighbours,
    then its smaller ones, to the smallest node it knows.  The number of
    rounds grows with the logarithm of the longest path.  Neighbour lists are
    never gathered, so a node with any number of neighbours is fine.
    """
    pairs = lambda df: df.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    print_of = lambda df: df.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
    stars = fixed(pairs(edges))
    seen = print_of(stars)
    while True:
        both = stars.union(stars.select("b", "a"))
        low = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        large = pairs(both.where("b > a").join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b")))
        low = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(low, "a")
        stars = fixed(pairs(small.select("b", "low").toDF("a", "b").union(low.select("a", "low").toDF("a", "b"))))
        now = print_of(stars)
        if now == seen:
            break
        seen = now
    return stars.toDF("node", "component").union(stars.select("b", "b").distinct())
