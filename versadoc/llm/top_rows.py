"""Exact top-k inner-product search over a bit-sliced index.

An index block holds, for every attribute and binary place, a bitmap over its
rows.  A query's scores are sums of such bitmaps, added for 64 rows at a time
by carry-save adders; the best rows are then picked from the most significant
slice of the sum downward.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from versadoc.llm.common import fixed
from versadoc.sources.tables import read_table

#: Rows of an index block on average, and queries answered together.
BLOCK_ROWS, BATCH = 16_384, 64
_ONE = np.uint64(1)


def _padded(vectors: list[np.ndarray]) -> np.ndarray:
    out = np.zeros((len(vectors), max(map(len, vectors))), np.int64)
    for row, v in zip(out, vectors, strict=True):
        row[: len(v)] = v
    return out


class SlicedBlock:
    """Bitmaps of one block: ``slices[attribute, place]`` over the rows, of values above the attribute's ``low``."""

    def __init__(self, ids: np.ndarray, values: np.ndarray):
        order = np.argsort(ids, kind="stable")
        self.ids, values = ids[order], values[order]
        self.low = values.min(0)
        above = (values - self.low).astype(np.uint64)
        self.places = max(1, int(above.max()).bit_length())
        words = -(-len(ids) // 64)
        self.slices = np.zeros((values.shape[1], self.places, words), np.uint64)
        for place in range(self.places):
            bits = np.packbits((above >> np.uint64(place) & _ONE).astype(np.uint8).T, axis=1, bitorder="little")
            self.slices[:, place].view(np.uint8)[:, : bits.shape[1]] = bits
        self.rows = np.full(words, ~np.uint64(0))
        if len(ids) % 64:
            self.rows[-1] = (_ONE << np.uint64(len(ids) % 64)) - _ONE

    def sums(self, queries: np.ndarray) -> tuple[list[np.ndarray], np.ndarray]:
        """Bit slices (queries x words) of each score, and what to add to a score read from them.

        A negative weight counts the complement of a value, which keeps all sums positive.
        """
        size, negative = np.abs(queries).astype(np.uint64), queries < 0
        flip = np.where(negative, ~np.uint64(0), np.uint64(0))
        top = (1 << self.places) - 1
        offset = queries @ self.low - (np.where(negative, -queries, 0) * top).sum(1)
        waiting: list[list[np.ndarray]] = []

        def add(bitmap: np.ndarray, place: int) -> None:
            while True:
                while len(waiting) <= place:
                    waiting.append([])
                waiting[place].append(bitmap)
                if len(waiting[place]) < 3:
                    return
                a, b, c = waiting[place]
                either = a ^ b
                waiting[place] = [either ^ c]
                bitmap, place = (a & b) | (either & c), place + 1

        for d in np.flatnonzero(size.any(0)):
            masks = [(b, (np.uint64(0) - (size[:, d] >> np.uint64(b) & _ONE))[:, None]) for b in range(int(size[:, d].max()).bit_length())]
            for place in range(self.places):
                values = self.slices[d, place] ^ flip[:, d, None]
                for b, mask in masks:
                    add(values & mask, place + b)
        out, place = [], 0
        nothing = np.zeros((len(queries), len(self.rows)), np.uint64)
        while place < len(waiting):
            if len(waiting[place]) == 2:
                a, b = waiting[place]
                waiting[place] = [a ^ b]
                add(a & b, place + 1)
            out.append(waiting[place][0] if waiting[place] else nothing)
            place += 1
        return out, offset

    def best(self, query_ids: np.ndarray, queries: np.ndarray, k: int) -> Iterator[tuple[int, int, int]]:
        """(query id, row id, score) of each query's ``k`` best rows, the row with its own id left out."""
        width = max(queries.shape[1], len(self.low))
        if width > len(self.low):
            self.low = np.pad(self.low, (0, width - len(self.low)))
            self.slices = np.pad(self.slices, ((0, width - len(self.slices)), (0, 0), (0, 0)))
        queries = np.pad(queries, ((0, 0), (0, width - queries.shape[1])))
        sums, offset = self.sums(queries)
        tied = np.repeat(self.rows[None], len(queries), 0)
        for q, (a, b) in enumerate(zip(np.searchsorted(self.ids, query_ids), np.searchsorted(self.ids, query_ids, "right"), strict=True)):
            for row in range(a, b):
                tied[q, row // 64] &= ~(_ONE << np.uint64(row % 64))
        sure = np.zeros_like(tied)
        for part in reversed(sums):
            more = sure | (tied & part)
            over = (np.bitwise_count(more).sum(1) > k)[:, None]
            sure, tied = np.where(over, sure, more), np.where(over, tied & part, tied & ~part)
        for q, query_id in enumerate(query_ids):
            rows = _rows_in(sure[q])
            # Rows still tied have equal scores; they are in the order of their ids.
            rows = np.concatenate([rows, _rows_in(tied[q])[: k - len(rows)]])
            word, bit = rows // 64, (rows % 64).astype(np.uint64)
            scores = sum(((part[q, word] >> bit & _ONE).astype(np.int64) << place for place, part in enumerate(sums)), np.zeros(len(rows), np.int64))
            yield from ((int(query_id), int(self.ids[r]), int(s)) for r, s in zip(rows, scores + offset[q], strict=True))


def _rows_in(bitmap: np.ndarray) -> np.ndarray:
    words = np.flatnonzero(bitmap)
    bits = np.unpackbits(bitmap[words].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    at, bit = np.nonzero(bits)
    return words[at] * 64 + bit


def query_groups(n_queries: int) -> int:
    """Into how many groups queries are gathered for each block: 8 if there are enough, and no more queries in one than rows in a block on average."""
    return max(1, min(8, -(-n_queries // BATCH)), -(-n_queries // BLOCK_ROWS))


def nearest(vectors: DataFrame, is_query: str, k: int = 5, steps: int = 256) -> DataFrame:
    """The ``k`` highest inner products for every vector that meets the SQL condition ``is_query``.

    ``vectors`` has ``vec_id`` and ``embedding``; components become
    floor(steps * x).  Vectors that are null, empty or hold a null or non-finite
    component take no part; a shorter vector counts as padded with zeros.
    Returns query_id, rank (from 1), vec_id and score; ties go to the smaller
    vec_id.  Rows are hashed into blocks of bounded size, and every batch of
    queries visits every block.  Products must fit 62 bits.
    """
    usable = F.coalesce(F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf"))), F.lit(False)) & (F.size("embedding") > 0)
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * steps).cast("long"))
    rows = fixed(vectors.where(usable).select("vec_id", whole.alias("x"), F.expr(is_query).alias("asks")))
    n_rows, n_queries = rows.agg(F.count(F.lit(1)), F.count_if("asks")).first()
    n_blocks, n_batches = max(1, -(-n_rows // BLOCK_ROWS)), max(1, -(-n_queries // BATCH))
    turns = query_groups(n_queries)
    in_groups = lambda n, seed: F.pmod(F.xxhash64("vec_id", "x", F.lit(seed)), F.lit(n)).cast("int")
    pack = F.struct("vec_id", "x")
    blocks = rows.groupBy(in_groups(n_blocks, 1).alias("block")).agg(F.collect_list(pack).alias("rows"))
    batches = rows.where("asks").groupBy(in_groups(n_batches, 2).alias("batch")).agg(F.collect_list(pack).alias("queries"))
    visits = batches.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1)))).groupBy("block", (F.col("batch") % turns).alias("turn")).agg(F.flatten(F.collect_list("queries")).alias("queries"))

    def search(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unpack = lambda cell: (np.array([r["vec_id"] for r in cell], np.int64), _padded([np.array(r["x"], np.int64) for r in cell]))
        for part in parts:
            for rows_of, asked in zip(part["rows"], part["queries"], strict=True):
                block, (ids, queries) = SlicedBlock(*unpack(rows_of.as_py())), unpack(asked.as_py())
                found = [hit for i in range(0, len(ids), BATCH) for hit in block.best(ids[i : i + BATCH], queries[i : i + BATCH], k)]
                if found:
                    yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*found, strict=True)], ["query_id", "vec_id", "score"])

    hits = visits.join(blocks, "block").select("rows", "queries").repartition(n_blocks * turns).mapInArrow(search, "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return hits.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, tables: str) -> DataFrame:
    """The five best matches for every fiftieth embedding among all others."""
    return nearest(read_table(spark, tables, "embeddings"), "vec_id % 50 = 0")
