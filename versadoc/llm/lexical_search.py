"""Ranked word search over a compressed index, by Block-Max MaxScore.

Documents are dealt into shards.  In a shard, every term has a list of the
documents that hold it, cut into blocks that are compressed on their own and
carry the highest count and the shortest document they hold.

A search adds up the lists of its terms, those that can score most first.  Once
the rest together can't lift a document to the best scores found, they are no
longer essential: only documents already found are looked up in them, and a
block is decompressed only if its own maximum could still bring one of its
documents among the best.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from versadoc.llm.common import hashed, stored, utf8, word_hashes
from versadoc.session import shared_folder
from versadoc.sources.tables import read_table

#: A shard is closed once it holds so many words or documents.
SHARD_WORDS, SHARD_DOCS = 1 << 22, 1 << 16
BLOCK_DOCS = 64
#: Searches that one task runs over one shard.
SEARCHES = 256
#: Per block: last document, highest count, fewest words of a document, and where its bytes end.
BLOCK = np.dtype([("last", "<i4"), ("count", "<i4"), ("words", "<i4"), ("end", "<i4")])
#: ASCII characters other than letters and digits separate words; A to Z become lower case.
_AS_READ = bytes(c + 32 if 65 <= c <= 90 else c if chr(c).isalnum() or c > 127 else 32 for c in range(256))
#: Stands for a null id inside the index.
_NO_ID = -(1 << 63)
_INDEX = "shard long, term long, docs long, words long, blocks binary, packed binary"


def terms_of(text: bytes) -> list[bytes]:
    return text.translate(_AS_READ).split()


def pack(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Non-negative integers in 7-bit groups, lowest first, and the number of bytes each takes."""
    values = values.astype(np.uint64)
    sizes = np.ones(len(values), np.int64)
    for k in range(1, 10):
        sizes += values >= np.uint64(1 << (7 * k)) if k < 9 else 0
    ends = np.cumsum(sizes)
    packed = np.empty(ends[-1] if len(ends) else 0, np.uint8)
    for k in range(int(sizes.max(initial=0))):
        has = sizes > k
        more = (sizes[has] > k + 1).astype(np.uint8) << 7
        packed[(ends - sizes)[has] + k] = ((values[has] >> np.uint64(7 * k)) & np.uint64(127)).astype(np.uint8) | more
    return packed, sizes


def unpack(packed: np.ndarray) -> np.ndarray:
    """The integers that ``pack`` wrote."""
    last = packed < 128
    if last.all():
        return packed.astype(np.int64)
    starts = np.flatnonzero(np.concatenate([[True], last[:-1]]))
    place = np.arange(len(packed)) - np.repeat(starts, np.diff(np.append(starts, len(packed))))
    return np.add.reduceat((packed & 127).astype(np.int64) << (7 * place), starts)


def _binary(values: np.ndarray, ends: np.ndarray) -> pa.Array:
    """``values`` cut into binary cells at the byte offsets ``ends``."""
    offsets = np.concatenate([[0], ends]).astype(np.int64)
    return pa.Array.from_buffers(pa.large_binary(), len(ends), [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(values))]).cast(pa.binary())


def shard_lists(ids: list[int], terms: list[np.ndarray], counts: list[np.ndarray], shard: int) -> pa.RecordBatch:
    """The index rows of one shard: its documents (term null), then a row per term."""
    words = np.array([int(c.sum()) for c in counts], np.int32)
    term, count = np.concatenate(terms), np.concatenate(counts).astype(np.int64)
    doc = np.repeat(np.arange(len(ids)), [len(t) for t in terms])
    order = np.argsort(term, kind="stable")
    term, count, doc = term[order], count[order], doc[order]

    list_start = np.flatnonzero(np.concatenate([[True], term[1:] != term[:-1]])) if len(term) else np.empty(0, np.int64)
    length = np.diff(np.append(list_start, len(term)))
    in_list = np.arange(len(term)) - np.repeat(list_start, length)
    block_start = np.flatnonzero(in_list % BLOCK_DOCS == 0)
    # Documents stand as gaps, and a block's first one as a number, so that every block can be read alone.
    gaps = np.diff(doc, prepend=0)
    gaps[block_start] = doc[block_start]
    packed, sizes = pack(np.stack([gaps, count], 1).reshape(-1))
    ends = np.cumsum(sizes)[1::2]

    blocks = np.zeros(len(block_start), BLOCK)
    if len(term):
        block_end = np.append(block_start[1:], len(term)) - 1
        list_of = np.searchsorted(list_start, block_start, "right") - 1
        before = np.concatenate([[0], ends])[list_start]
        blocks["last"], blocks["end"] = doc[block_end], ends[block_end] - before[list_of]
        blocks["count"], blocks["words"] = np.maximum.reduceat(count, block_start), np.minimum.reduceat(words[doc], block_start)
    ids_and_words = np.frombuffer(np.array(ids, "<i8").tobytes() + words.astype("<i4").tobytes(), np.uint8)
    n_blocks = -(-length // BLOCK_DOCS)
    total = np.add.reduceat(count, list_start) if len(term) else length
    head = pa.RecordBatch.from_arrays(
        [pa.array([shard]), pa.nulls(1, pa.int64()), pa.array([int((words > 0).sum())]), pa.array([int(words.sum())]), pa.array([b""], pa.binary()), _binary(ids_and_words, np.array([len(ids_and_words)]))],
        ["shard", "term", "docs", "words", "blocks", "packed"],
    )
    lists = pa.RecordBatch.from_arrays(
        [
            pa.array(np.full(len(length), shard)), pa.array(term[list_start].view(np.int64)), pa.array(length), pa.array(total),
            _binary(blocks.view(np.uint8), np.cumsum(n_blocks) * BLOCK.itemsize), _binary(packed, ends[list_start + length - 1] if len(term) else ends),
        ],
        ["shard", "term", "docs", "words", "blocks", "packed"],
    )
    return pa.Table.from_batches([head, lists]).combine_chunks().to_batches()[0]


def build_index(docs: DataFrame, path: str) -> DataFrame:
    """Index the whole texts of ``docs`` (doc_id, text) at ``path``, and return the index."""

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        memo, shard = word_hashes(), TaskContext.get().partitionId() << 32
        ids, terms, counts, size = [], [], [], 0
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].to_pylist(), utf8(batch["text"]), strict=True):
                found = np.unique(hashed(terms_of(text), memo), return_counts=True)
                ids.append(_NO_ID if doc_id is None else doc_id)
                terms.append(found[0])
                counts.append(found[1])
                size += int(found[1].sum())
                if size >= SHARD_WORDS or len(ids) == SHARD_DOCS:
                    yield shard_lists(ids, terms, counts, shard)
                    shard, ids, terms, counts, size = shard + 1, [], [], [], 0
        if ids:
            yield shard_lists(ids, terms, counts, shard)

    docs.select("doc_id", "text").mapInArrow(index, _INDEX).write.parquet(path)
    return docs.sparkSession.read.schema(_INDEX).parquet(path)


class Lists:
    """The list of one term in one shard, with an upper bound of the score for each block."""

    def __init__(self, row: dict, score):
        self.blocks, self._packed = np.frombuffer(row["blocks"], BLOCK), np.frombuffer(row["packed"], np.uint8)
        self._docs, self._score = row["docs"], lambda count, words: row["weight"] * score(count, words)
        self.tops = self._score(self.blocks["count"].astype(np.int64), self.blocks["words"].astype(np.int64))
        self.best = int(self.tops.max())

    def read(self, chosen: np.ndarray, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The documents of the ``chosen`` blocks and what this term adds to their scores; only these blocks are decompressed."""
        end = self.blocks["end"].astype(np.int64)
        start, end = np.concatenate([[0], end[:-1]])[chosen], end[chosen]
        values = unpack(np.concatenate([self._packed[a:b] for a, b in zip(start.tolist(), end.tolist(), strict=True)]) if len(chosen) < len(self.blocks) else self._packed)
        gaps, counts = values[::2], values[1::2]
        sizes = np.minimum(self._docs - chosen * BLOCK_DOCS, BLOCK_DOCS)
        first = np.cumsum(sizes) - sizes
        sums = np.cumsum(gaps)
        docs = sums - np.repeat(sums[first] - gaps[first], sizes)
        return docs, self._score(counts, words[docs])

    def whole(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        if not hasattr(self, "_whole"):
            self._whole = self.read(np.arange(len(self.blocks)), words)
        return self._whole


def best_documents(lists: list[Lists], ids: np.ndarray, words: np.ndarray, top: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and scores of the ``top`` documents of a shard for one search, best first, ties by id."""
    lists = sorted(lists, key=lambda x: -x.best)
    rest = np.append(np.cumsum([x.best for x in lists][::-1])[::-1], 0)
    scores, least = np.zeros(len(ids), np.int64), 0
    kth = lambda found: int(np.partition(found, -top)[-top]) if len(found) >= top else 0
    essential = 0
    while essential < len(lists) and rest[essential] >= least:
        docs, more = lists[essential].whole(words)
        scores[docs] += more
        essential += 1
        least = kth(scores)
    found = np.flatnonzero((scores > 0) & (scores + rest[essential] >= least))
    for k in range(essential, len(lists)):
        block = np.searchsorted(lists[k].blocks["last"], found)
        bound = np.append(lists[k].tops, 0)[block]
        able = scores[found] + bound + rest[k + 1] >= least
        found, block = found[able], block[able]
        chosen = np.unique(block[block < len(lists[k].blocks)])
        if len(chosen):
            docs, more = lists[k].read(chosen, words)
            at = np.minimum(np.searchsorted(docs, found), len(docs) - 1)
            scores[found] += np.where(docs[at] == found, more[at], 0)
            least = max(least, kth(scores[found]))
    found = found[scores[found] >= max(least, 1)]
    order = np.lexsort([ids[found], -scores[found]])[:top]
    return ids[found[order]], scores[found[order]]


def search(index: DataFrame, items: DataFrame, top: int = 50) -> DataFrame:
    """The ``top`` documents of ``index`` for every item (item_id, text): item_id, rank, doc_id and score.

    A document's score adds up, over the item's terms, the term's rarity times
    its count, damped by the document's length.  Only scores above 0 count;
    equal scores go by ``doc_id``.  Texts under one ``item_id`` are one search,
    and a document that stands in several rows is ranked as often.
    """

    def read_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        memo = word_hashes()
        for batch in batches:
            terms = [np.unique(hashed(terms_of(text), memo)).view(np.int64) for text in utf8(batch["text"])]
            yield pa.RecordBatch.from_arrays([batch["item_id"], pa.array(terms, pa.list_(pa.int64()))], ["item_id", "terms"])

    sizes = index.where("term is null").agg(F.coalesce(F.sum("docs"), F.lit(0)), F.coalesce(F.sum("words"), F.lit(0))).first()
    n_docs, n_words = int(sizes[0]), max(1, int(sizes[1]))
    groups = -(-items.count() // SEARCHES) or 1
    asked = items.select("item_id", "text").mapInArrow(read_terms, "item_id long, terms array<long>").select("item_id", F.explode("terms").alias("term")).distinct()
    asked = stored(asked.groupBy("term", F.pmod(F.xxhash64("item_id"), F.lit(groups)).alias("part")).agg(F.collect_list(F.coalesce("item_id", F.lit(_NO_ID))).alias("items")))
    rarity = index.select("term", "docs").join(asked.select("term").distinct(), "term").groupBy("term").agg(F.sum("docs").alias("df"))
    weight = F.floor(1000 * F.log((2.0 * F.lit(n_docs) + 2) / (2 * F.col("df") + 1))).alias("weight")
    asked = stored(asked.join(rarity, "term").select("term", "part", "items", weight))

    lists = index.join(asked, "term").select("shard", "part", "docs", "blocks", "packed", "items", "weight")
    parts = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(groups - 1).cast("long"))).alias("part")
    heads = index.where("term is null").select("shard", parts, "docs", "blocks", "packed", F.lit(None).cast("array<long>").alias("items"), F.lit(None).cast("long").alias("weight"))

    def run(table: pa.Table) -> pa.Table:
        rows = table.to_pylist()
        head = next(row["packed"] for row in rows if row["items"] is None)
        ids, words = np.frombuffer(head, "<i8", len(head) // 12), np.frombuffer(head, "<i4", offset=len(head) // 12 * 8).astype(np.int64)

        def score(count: np.ndarray, length: np.ndarray) -> np.ndarray:
            return 1_000_000_000 * count // (1000 * count + 20 * (50 + 50 * length * n_docs // n_words))

        searches: dict[int, list[Lists]] = {}
        for row in rows:
            if row["items"] is not None:
                found = Lists(row, score)
                for item in row["items"]:
                    searches.setdefault(item, []).append(found)
        best = {item: best_documents(found, ids, words, top) for item, found in searches.items()}
        columns = [np.repeat(np.array(list(best), np.int64), [len(b[0]) for b in best.values()])] + [np.concatenate([np.empty(0, np.int64), *(b[k] for b in best.values())]) for k in (0, 1)]
        return pa.table(columns, names=["item_id", "doc_id", "score"])

    # A task per group: the lists are small beside the work on them, so Spark would put too many together.
    dealt = lists.union(heads).repartition(max(1, heads.count()), "shard", "part")
    found = dealt.groupBy("shard", "part").applyInArrow(run, "item_id long, doc_id long, score long")
    named = lambda c: F.when(F.col(c) != _NO_ID, F.col(c)).alias(c)
    rank = F.row_number().over(Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= top).select(named("item_id"), "rank", named("doc_id"), "score")


def item_documents(spark: SparkSession, tables: str) -> DataFrame:
    """The 50 documents that match each benchmark item best."""
    index = build_index(read_table(spark, tables, "documents"), f"{shared_folder(spark)}/word-index/{uuid.uuid4().hex}")
    return search(index, read_table(spark, tables, "benchmark"))
