"""Near-duplicate documents by circulant MinHash, confirmed on the full shingle sets.

Circulant MinHash needs two permutations instead of one per signature
coordinate.  The first spreads the shingles over a ring; the second, shifted
by k places along the ring, gives coordinate k.  Coordinates are banded, and
documents that agree on a band are compared exactly.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from versadoc.llm.common import fixed, hashed, mixed, runs_of, utf8, word_hashes
from versadoc.llm.graph import components
from versadoc.sources.tables import read_table

#: Places on the ring that shingles are spread over.  Unrelated texts of 300,000 shingles agree on one coordinate in 30.
RING = 1 << 22
#: Stands for a null id.
_NO_ID = -(1 << 63)
#: A pair with similarity 0.8 shares none of 28 bands of 5 coordinates with a chance of 1.5 in 100,000.
BANDS, BAND_ROWS = 28, 5
#: Coordinates of a signature; the bands take the first of them, the estimate of a pair's similarity all.
COORDINATES = 320


def shingle_set(text: bytes, memo, words_each: int) -> np.ndarray:
    """Sorted hashes of the distinct shingles of a text; ASCII letters are lower-cased first."""
    return np.unique(runs_of(hashed(text.lower().split(), memo), words_each))


class CirculantMinHash:
    """Signatures of ``COORDINATES`` places from one stored permutation of the ring."""

    def __init__(self, seed: int = 7):
        order = np.random.default_rng(seed).permutation(RING).astype(np.uint32)
        self.shifted = np.lib.stride_tricks.sliding_window_view(np.concatenate([order, order[:COORDINATES]]), COORDINATES)

    def signature(self, shingles: np.ndarray) -> np.ndarray:
        places = np.sort((mixed(shingles) % np.uint64(RING)).astype(np.int64))
        return np.min([self.shifted[places[i : i + 1024]].min(axis=0) for i in range(0, len(places), 1024)], axis=0)

    def band_keys(self, signature: np.ndarray) -> np.ndarray:
        rows = signature[: BANDS * BAND_ROWS].reshape(BANDS, BAND_ROWS).astype(np.uint64)
        key = np.arange(BANDS, dtype=np.uint64)
        for column in rows.T:
            key = mixed(key * np.uint64(0x2545F4914F6CDD1D) + column)
        return key.view(np.int64)


@lru_cache(maxsize=1)
def _minhash() -> CirculantMinHash:
    """The permutation, shared by the tasks that a Python worker runs one after another."""
    return CirculantMinHash()


def _digest(shingles: np.ndarray) -> bytes | None:
    return xxhash.xxh3_128_digest(shingles.tobytes()) if len(shingles) else None


def _signed(docs: DataFrame, words_each: int) -> DataFrame:
    """One row per document: ``doc_id``, ``copy``, ``n_shingles``, ``same`` (digest of its set), its ``bands`` and its signature's low bytes, ``marks``."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        memo, minhash, empty = word_hashes(), _minhash(), np.empty(0, np.int64)
        last: tuple = (None, empty, empty)
        for batch in batches:
            sizes, same, bands, marks = [], [], [], []
            for text in utf8(batch["text"]):
                shingles = shingle_set(text, memo, words_each)
                digest = _digest(shingles)
                if digest != last[0]:
                    signature = minhash.signature(shingles) if digest else empty
                    last = digest, minhash.band_keys(signature) if digest else empty, signature.astype(np.int8)
                sizes.append(len(shingles))
                same.append(digest)
                bands.append(last[1])
                marks.append(last[2])
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["copy"], pa.array(sizes, pa.int64()), pa.array(same, pa.binary()), pa.array(bands, pa.list_(pa.int64())), pa.array(marks, pa.list_(pa.int8()))],
                ["doc_id", "copy", "n_shingles", "same", "bands", "marks"],
            )

    return docs.select("doc_id", "text", F.xxhash64("text").alias("copy")).mapInArrow(sign, "doc_id long, copy long, n_shingles long, same binary, bands array<long>, marks array<tinyint>")


def _agreeing(x: Column, y: Column) -> Column:
    """Places at which two signatures agree."""
    return F.aggregate(F.zip_with(x, y, lambda a, b: (a == b).cast("int")), F.lit(0), lambda total, same: total + same)


def _least_agreeing(similarity: float) -> int:
    """Agreeing coordinates that all but one in 30,000 pairs of that similarity exceed: four deviations below the mean."""
    n = COORDINATES
    return int(n * similarity - 4 * math.sqrt(n * similarity * (1 - similarity)))


def _links(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """``pairs`` (a, b) with their exact similarity ``near``, and ``linked``: 100 * intersection >= percent * union."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            near, linked = [], []
            for x, y in zip(batch["set_a"], batch["set_b"], strict=True):
                x, y = (np.frombuffer(v.as_buffer(), np.uint64) for v in (x, y))
                both = np.concatenate([x, y])
                both.sort(kind="stable")
                shared = int((both[1:] == both[:-1]).sum())
                near.append(shared / (len(both) - shared))
                linked.append(100 * shared >= percent * (len(both) - shared))
            yield pa.RecordBatch.from_arrays([batch["a"], batch["b"], pa.array(near, pa.float64()), pa.array(linked, pa.bool_())], ["a", "b", "near", "linked"])

    with_sets = pairs.join(sets.toDF("a", "set_a"), "a").join(sets.toDF("b", "set_b"), "b")
    return with_sets.mapInArrow(compare, "a binary, b binary, near double, linked boolean")


def _sets(docs: DataFrame, needed: DataFrame, words_each: int) -> DataFrame:
    """The shingle sets of the ``needed`` documents (doc_id, copy) as packed hashes, by their ``node``."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        memo = word_hashes()
        for batch in batches:
            packed = [shingle_set(text, memo, words_each).tobytes() for text in utf8(batch["text"])]
            yield pa.RecordBatch.from_arrays([batch["node"], pa.array(packed, pa.binary())], ["node", "shingles"])

    texts = docs.select(F.coalesce("doc_id", F.lit(_NO_ID)).alias("doc_id"), "text", F.xxhash64("text").alias("copy"))
    return texts.join(needed, ["doc_id", "copy"]).select("node", "text").mapInArrow(pack, "node binary, shingles binary")


def near_duplicate_groups(docs: DataFrame, words_each: int = 5, percent: int = 80) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``n_shingles``, ``component_id``, ``kept`` and ``copy``, the hash of its text.

    Documents whose sets of distinct ``words_each``-word shingles reach
    ``percent`` % Jaccard similarity are linked; ``component_id`` is the
    smallest ``doc_id`` reachable over links, and only that document is kept.
    A text with fewer words is one shingle; a null or blank text has none and
    is linked with nothing.  Different texts under one ``doc_id`` are told
    apart, and repeated rows share their result.  Copies of a set are compared
    as one.

    Every set of a band is first compared with the band's smallest one.
    Only sets still apart are then compared with each other, and not if
    their distances to that common document differ by more than a link allows
    (Jaccard distance is a metric) or their signatures are too far apart, so a
    large group of copies costs a few comparisons a document.
    """
    signed = fixed(_signed(docs, words_each))
    example = F.min(F.struct(F.coalesce("doc_id", F.lit(_NO_ID)).alias("doc_id"), "copy")).alias("example")
    classes = signed.where("same is not null").groupBy("same").agg(F.min("doc_id").alias("first_id"), example, F.first("n_shingles").alias("n"), F.first("bands").alias("bands"), F.first("marks").alias("marks"))
    # Sets are named by their smallest doc_id first: an original, often older than its copies, is then what others are compared with.
    named = F.concat(F.unhex(F.lpad(F.hex("example.doc_id"), 16, "0")), F.substring("same", 1, 8))
    classes = classes.withColumn("node", named)
    banded = classes.select("node", "n", F.explode("bands").alias("band"))
    leads = banded.groupBy("band").agg(F.min("node").alias("lead"), F.count(F.lit(1)).alias("members")).where("members > 1")
    shared = fixed(banded.join(leads.select("band", "lead"), "band"))
    fits = lambda x, y: F.least(x, y) * 100 >= F.greatest(x, y) * percent

    examples = classes.join(shared.select("node").distinct(), "node", "left_semi").select("node", "example.doc_id", "example.copy")
    sets = fixed(_sets(docs, examples, words_each).dropDuplicates(["node"]))
    first = fixed(_links(shared.where("node <> lead").select(F.col("lead").alias("a"), F.col("node").alias("b")).distinct(), sets, percent))
    linked = first.where("linked").select("a", "b")

    together = components(linked)
    placed = (
        shared.join(first.select(F.col("a").alias("lead"), F.col("b").alias("node"), "near"), ["lead", "node"])
        .join(together.toDF("node", "own"), "node", "left")
        .join(together.toDF("lead", "main"), "lead", "left")
        .select("band", "node", "n", "near", F.coalesce("own", "node").alias("own"), F.coalesce("main", "lead").alias("main"))
    )
    placed = fixed(placed)
    open_bands = placed.where("own <> main").select("band").distinct()
    signed_rows = placed.join(open_bands, "band", "left_semi").join(classes.select("node", "marks", "bands"), "node")
    apart, others = signed_rows.where("own <> main").alias("x"), signed_rows.alias("y")
    x, y = (lambda c: F.col(f"x.{c}")), (lambda c: F.col(f"y.{c}"))
    rest = apart.join(
        others,
        (x("band") == y("band"))
        & (x("own") != y("own"))
        & ((y("own") == y("main")) | (x("node") < y("node")))
        & fits(x("n"), y("n"))
        & (F.abs(x("near") - y("near")) <= 1 - percent / 100 + 1e-9)
        & (_agreeing(x("marks"), y("marks")) >= _least_agreeing(percent / 100))
        # A pair that shares several bands is taken from the smallest of them only.
        & (F.array_min(F.array_intersect(x("bands"), y("bands"))) == x("band")),
    ).select(F.least(x("node"), y("node")).alias("a"), F.greatest(x("node"), y("node")).alias("b"))
    second = _links(rest.distinct(), sets, percent).where("linked").select("a", "b")

    members = fixed(components(linked.union(second)).toDF("node", "group").join(classes.select("node", "same", "first_id"), "node"))
    groups = members.join(members.groupBy("group").agg(F.min("first_id").alias("smallest")), "group").select("same", "smallest")
    named = classes.select("same", "first_id").join(groups, "same", "left").select("same", F.coalesce("smallest", "first_id").alias("component"))
    found = signed.select("doc_id", "copy", "n_shingles", "same").join(named, "same", "left")
    component = F.coalesce("component", "doc_id")
    return found.select("doc_id", "n_shingles", component.alias("component_id"), component.eqNullSafe(F.col("doc_id")).alias("kept"), "copy")


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """The documents without those near another that is kept, all columns unchanged; repeated rows stay or go together."""
    dropped = near_duplicate_groups(docs).where("not kept").select(F.col("doc_id").alias("_of"), F.col("copy").alias("_copy"))
    return docs.join(dropped, docs["doc_id"].eqNullSafe(F.col("_of")) & (F.xxhash64(docs["text"]) == F.col("_copy")), "left_anti")


def document_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Groups of near copies among all documents, by four-word shingles."""
    return near_duplicate_groups(read_table(spark, tables, "documents"), words_each=4).drop("copy")
