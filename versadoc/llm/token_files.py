"""Token-id files compressed by a range asymmetric numeral system (rANS).

A file is a Parquet dataset, so Spark commits and retries it like any table.
Its rows are segments: consecutive documents' ids, one frequency table shared
by the segment's blocks, and the blocks.  In a block, many coder states take
turns at the ids, so one array operation moves all of them; each block keeps
its final states (the checkpoint a reader starts from) and a checksum, and can
be decoded alone.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from versadoc.llm.tokens import encoder, tokenizer_file
from versadoc.session import shared_folder
from versadoc.sources.tables import read_table

#: Frequencies of a table add up to 2 ** SCALE; states stay in [2 ** 31, 2 ** 63) and move 32 bits at a time.
SCALE = 20
LANES, BLOCK, SEGMENT = 4096, 1 << 20, 1 << 22
_LOW = np.uint64(1 << 31)
_WORD, _SCALE = np.uint64(32), np.uint64(SCALE)


def frequencies(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct ids and their frequencies, scaled to add up to 2 ** SCALE, none below 1."""
    symbols, counts = np.unique(ids, return_counts=True)
    if len(symbols) > 1 << (SCALE - 1) or symbols.max(initial=0) >= 1 << 24:
        raise ValueError("too many or too large ids for one table")
    spare = (1 << SCALE) - len(symbols)
    scaled = 1 + (counts * (spare / max(1, counts.sum()))).astype(np.int64)
    if len(symbols):
        scaled[counts.argmax()] += (1 << SCALE) - scaled.sum()
    return symbols.astype(np.uint32), scaled.astype(np.uint32)


def encode_block(ids: np.ndarray, symbols: np.ndarray, freqs: np.ndarray) -> bytes:
    """One block: count, checksum and word count, final states, then the words in reading order."""
    starts = np.concatenate([[0], np.cumsum(freqs, dtype=np.uint64)[:-1]]).astype(np.uint64)
    of_id = np.zeros((int(symbols.max(initial=0)) + 1, 2), np.uint64)
    of_id[symbols] = np.stack([freqs, starts], axis=1)
    freq, start = of_id[ids].T
    state, words = np.full(LANES, _LOW), []
    for first in range((len(ids) - 1) // LANES * LANES, -1, -LANES):
        f, s = freq[first : first + LANES], start[first : first + LANES]
        x = state[: len(f)]
        full = x >= f << np.uint64(63 - SCALE)
        words.append(x[full].astype(np.uint32)[::-1])
        x = np.where(full, x >> _WORD, x)
        turns = x // f
        state[: len(f)] = (turns << _SCALE) + (x - turns * f) + s
    body = np.concatenate(words)[::-1] if words else np.empty(0, np.uint32)
    head = np.array([len(ids), zlib.crc32(ids.astype("<u4").tobytes()), len(body)], "<u4")
    return head.tobytes() + state.astype("<u8").tobytes() + body.astype("<u4").tobytes()


def decode_block(block: bytes, symbols: np.ndarray, freqs: np.ndarray) -> np.ndarray:
    """The ids of a block; raises ``ValueError`` if they don't match its checksum."""
    n, crc, n_words = (int(v) for v in np.frombuffer(block, "<u4", 3))
    state = np.frombuffer(block, "<u8", LANES, 12).copy()
    words = np.frombuffer(block, "<u4", n_words, 12 + 8 * LANES).astype(np.uint64)
    freq = freqs.astype(np.uint64)
    starts = np.concatenate([[0], np.cumsum(freq)[:-1]]).astype(np.uint64)
    of_slot = np.repeat(np.arange(len(symbols), dtype=np.int32), freqs)
    at, out = 0, np.empty(n, np.int32)
    for first in range(0, n, LANES):
        x = state[: min(LANES, n - first)]
        slot = x & np.uint64((1 << SCALE) - 1)
        symbol = of_slot[slot]
        x = freq[symbol] * (x >> _SCALE) + slot - starts[symbol]
        short = np.flatnonzero(x < _LOW)
        x[short] = (x[short] << _WORD) | words[at : at + len(short)]
        at += len(short)
        state[: len(x)] = x
        out[first : first + len(x)] = symbol
    ids = symbols[out].astype("<u4")
    if zlib.crc32(ids.tobytes()) != crc:
        raise ValueError("a block of token ids doesn't match its checksum")
    return ids


_SEGMENTS = "part int, segment int, n_ids long, doc_ids array<long>, lengths array<long>, symbols binary, freqs binary, blocks array<binary>"


def write_token_file(docs: DataFrame, path: str, tokenizer: str, end_id: int) -> None:
    """Encode ``docs`` (doc_id, text; a null text is empty) in ascending ``doc_id`` order into a new file at ``path``.

    ``end_id`` follows every document.  Rows with equal ids stay side by side,
    ordered by their text.  A document always lies in one segment.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        to_ids, end = encoder(tokenizer).encode, end_id.to_bytes(4, "little")
        part, number = TaskContext.get().partitionId(), 0
        doc_ids: list[int] = []
        texts: list[bytes] = []

        def segment() -> pa.RecordBatch:
            ids = np.frombuffer(b"".join(texts), "<u4")
            symbols, freqs = frequencies(ids)
            blocks = [encode_block(ids[i : i + BLOCK], symbols, freqs) for i in range(0, len(ids), BLOCK)]
            row = [part, number, len(ids), doc_ids, [len(t) // 4 for t in texts], symbols.tobytes(), freqs.tobytes(), blocks]
            kinds = [pa.int32(), pa.int32(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.binary(), pa.binary(), pa.list_(pa.binary())]
            return pa.RecordBatch.from_arrays([pa.array([v], k) for v, k in zip(row, kinds, strict=True)], [f.split()[0] for f in _SEGMENTS.split(", ")])

        size = 0
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True):
                doc_ids.append(doc_id.as_py())
                texts.append(to_ids(text.as_py() or "") + end)
                size += len(texts[-1]) // 4
                if size >= SEGMENT:
                    yield segment()
                    doc_ids, texts, size, number = [], [], 0, number + 1
        if texts:
            yield segment()

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(encode, _SEGMENTS).write.option("compression", "none").parquet(path)


def read_token_file(spark: SparkSession, path: str) -> DataFrame:
    """Each document of a token file: ``doc_id``, ``start`` (ids before it), ``n_tokens`` and packed ``ids``."""
    segments = spark.read.parquet(path)
    parts = segments.groupBy("part").agg(F.sum("n_ids").alias("total"))
    before = lambda w: F.coalesce(F.sum("n").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    of_part = parts.withColumnRenamed("total", "n").select("part", before(Window.orderBy("part")).alias("part_start"))
    of_segment = segments.select("part", "segment", F.col("n_ids").alias("n")).select("part", "segment", before(Window.partitionBy("part").orderBy("segment")).alias("segment_start"))
    starts = of_segment.join(of_part, "part").select("part", "segment", (F.col("part_start") + F.col("segment_start")).alias("start"))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                symbols, freqs = (np.frombuffer(batch[c][row].as_buffer(), np.uint32) for c in ("symbols", "freqs"))
                ids = b"".join([decode_block(b.as_py(), symbols, freqs).tobytes() for b in batch["blocks"][row]])
                lengths = np.array(batch["lengths"][row].as_py(), np.int64)
                ends = np.cumsum(lengths)
                begins = ends - lengths
                packed = [ids[4 * a : 4 * b] for a, b in zip(begins, ends, strict=True)]
                at = begins + batch["start"][row].as_py()
                yield pa.RecordBatch.from_arrays([batch["doc_ids"][row].values, pa.array(at), pa.array(lengths), pa.array(packed, pa.binary())], ["doc_id", "start", "n_tokens", "ids"])

    one_by_one = segments.join(starts, ["part", "segment"]).select("doc_ids", "lengths", "symbols", "freqs", "blocks", "start")
    return one_by_one.mapInArrow(decode, "doc_id long, start long, n_tokens long, ids binary")


def token_file_digest(spark: SparkSession, tables: str) -> DataFrame:
    """Write all documents to a token file and read it back: each document's place, length and checksum."""
    path = f"{shared_folder(spark)}/token-files/{uuid.uuid4().hex}"
    write_token_file(read_table(spark, tables, "documents"), path, tokenizer_file("word_bpe_49k.json"), end_id=2)
    return read_token_file(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
