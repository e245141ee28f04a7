"""Removing long passages that an earlier document already holds, by minimizer fingerprints.

In every window of 50 words the short run of words (k-mer) with the smallest
hash is its anchor, the minimizer, so equal windows have equal anchors.
Consecutive windows with one anchor form a path.  Where an anchor always stands
in the same path, the path doesn't branch and is compared as a whole; only
windows of branching paths are compared one by one.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from versadoc.llm.common import fixed, hashed, mixed, stored, utf8, word_hashes
from versadoc.sources.tables import read_table

WINDOW, KMER = 50, 24
_BASE = np.uint64(0x9E3779B97F4A7C15)
_BACK = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))


class Spans:
    """Hashes of any span of a text's words, from running sums."""

    def __init__(self, words: np.ndarray):
        n = len(words)
        power = lambda base: np.concatenate([[np.uint64(1)], np.cumprod(np.full(n, base, np.uint64))])
        self._sums = np.concatenate([[np.uint64(0)], np.cumsum(words * power(_BASE)[:n])])
        self._back = power(_BACK)

    def hash(self, start: np.ndarray, length: np.ndarray | int) -> np.ndarray:
        value = (self._sums[start + length] - self._sums[start]) * self._back[start]
        return mixed(value + np.asarray(length).astype(np.uint64))


def paths(spans: Spans, n_words: int) -> tuple[np.ndarray, ...]:
    """The paths of a text: anchor hash, hash of all words they span, first window and number of windows."""
    if n_words < WINDOW:
        none = np.empty(0, np.int64)
        return none.view(np.uint64), none.view(np.uint64), none, none
    kmers = spans.hash(np.arange(n_words - KMER + 1), KMER)
    windows = np.lib.stride_tricks.sliding_window_view(kmers, WINDOW - KMER + 1)
    at = np.concatenate([windows[i : i + 4096].argmin(1) for i in range(0, len(windows), 4096)]) + np.arange(len(windows))
    start = np.flatnonzero(np.concatenate([[True], at[1:] != at[:-1]]))
    count = np.diff(np.append(start, len(at)))
    return kmers[at[start]], spans.hash(start, count + WINDOW - 1), start, count


def _paths(docs: DataFrame) -> DataFrame:
    """One row per document: word count, digest of all its words, and its paths as parallel arrays."""

    def trace(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        memo = word_hashes()
        for batch in batches:
            columns: list[list] = [[] for _ in range(6)]
            for text in utf8(batch["text"]):
                words = text.split()
                found = paths(Spans(hashed(words, memo)), len(words))
                row = [len(words), hashlib.sha256(b" ".join(words)).hexdigest(), found[0].view(np.int64), found[1].view(np.int64), found[2], found[3]]
                for column, value in zip(columns, row, strict=True):
                    column.append(value)
            kinds = [pa.int64(), pa.string(), *[pa.list_(pa.int64())] * 2, *[pa.list_(pa.int32())] * 2]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["text_hash"], *(pa.array(c, k) for c, k in zip(columns, kinds, strict=True))],
                ["doc_id", "text_hash", "n_words", "all_sha256", "anchor", "path", "start", "windows"],
            )

    return docs.mapInArrow(
        trace, "doc_id long, text_hash long, n_words long, all_sha256 string, anchor array<long>, path array<long>, start array<int>, windows array<int>"
    )


def without_repeats(docs: DataFrame) -> DataFrame:
    """One row per document: ``n_words``, ``n_removed``, ``kept_sha256`` and ``kept``, the text left after removal.

    A word goes if a window of 50 consecutive words that covers it also starts
    in a document with a smaller ``doc_id``.  ``kept`` is null where nothing
    was removed.  Words are separated by ASCII white space; a null text has
    none.  Rows with equal ids are judged one by one and take nothing from each
    other.
    """
    docs = docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash"))
    row = ["doc_id", "text_hash"]
    traced = fixed(_paths(docs))
    steps = traced.select(*row, F.inline(F.arrays_zip("anchor", "path", "start", "windows")))
    # Most anchors stand in one document only and are left behind after this one aggregation.
    anchors = steps.groupBy("anchor").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"), (F.min("path") < F.max("path")).alias("branches"))
    # Fixed, so that the joins below have shuffles of their own and Spark can split a passage that many documents share.
    shared = fixed(anchors.where("first < last").select("anchor", "first", "branches"))
    near = fixed(steps.join(shared, "anchor").where("branches or first < doc_id"))
    branching = near.where("branches").drop("first")
    first = fixed(branching.groupBy("anchor", "path").agg(F.min("doc_id").alias("first")))
    state = near.where("not branches").unionByName(branching.join(first, ["anchor", "path"]))
    per_doc = state.groupBy(row).agg(F.collect_set(F.struct("start", "windows", (F.col("first") < F.col("doc_id")).alias("known"), "anchor")).alias("steps"))
    touched = stored(docs.join(per_doc, row))

    def open_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        memo = word_hashes()
        for batch in batches:
            for doc_id, text_hash, text, cell in zip(batch["doc_id"], batch["text_hash"], utf8(batch["text"]), batch["steps"], strict=True):
                todo = [s for s in cell.as_py() if not s["known"]]
                spans = Spans(hashed(text.split(), memo)) if todo else None
                at = [np.arange(s["start"], s["start"] + s["windows"]) for s in todo]
                if todo:
                    at, anchor = np.concatenate(at), np.repeat([s["anchor"] for s in todo], [len(a) for a in at])
                    at, anchor = at[inside := at + WINDOW < len(spans._sums)], anchor[inside]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(at), doc_id.as_py())), pa.array(np.full(len(at), text_hash.as_py())), pa.array(at.astype(np.int32)), pa.array(anchor), pa.array(spans.hash(at, WINDOW).view(np.int64))],
                        ["doc_id", "text_hash", "at", "anchor", "window"],
                    )

    # Fixed and joined, not ranked in a window: a passage may stand in any number of documents, each in surroundings of its own.
    windows = fixed(touched.mapInArrow(open_windows, "doc_id long, text_hash long, at int, anchor long, window long"))
    earliest = windows.groupBy("anchor", "window").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).where("first < last").drop("last")
    found = windows.join(earliest, ["anchor", "window"]).where("first < doc_id").groupBy(row).agg(F.collect_set("at").alias("also"))

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out: list[tuple] = []
            for text, cell, also in zip(utf8(batch["text"]), batch["steps"], batch["also"], strict=True):
                words = text.split()
                edges = np.zeros(len(words) + 1, np.int64)
                spans = [(s["start"], s["windows"] + WINDOW - 1) for s in cell.as_py() if s["known"]] + [(a, WINDOW) for a in also.as_py() or ()]
                for start, length in spans:
                    if start + length <= len(words):
                        edges[start] += 1
                        edges[start + length] -= 1
                gone = np.cumsum(edges[:-1]) > 0
                kept = b" ".join([w for w, g in zip(words, gone.tolist(), strict=True) if not g])
                out.append((len(words), int(gone.sum()), hashlib.sha256(kept).hexdigest(), kept.decode()))
            kinds = [pa.int64(), pa.int64(), pa.string(), pa.string()]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], *(pa.array(c, k) for c, k in zip(zip(*out, strict=True), kinds, strict=True))], ["doc_id", "n_words", "n_removed", "kept_sha256", "kept"])

    changed = touched.join(found, row, "left")
    cleaned = changed.mapInArrow(remove, "doc_id long, n_words long, n_removed long, kept_sha256 string, kept string")
    same = traced.join(per_doc.select(row), row, "left_anti").select("doc_id", "n_words", F.lit(0).cast("long").alias("n_removed"), F.col("all_sha256").alias("kept_sha256"), F.lit(None).cast("string").alias("kept"))
    return cleaned.union(same)


def document_repeats(spark: SparkSession, tables: str) -> DataFrame:
    """What each document keeps once passages of earlier documents are removed."""
    return without_repeats(read_table(spark, tables, "documents")).drop("kept")
