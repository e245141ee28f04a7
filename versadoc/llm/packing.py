"""Packing tokenized examples into fixed-length training sequences by vector bin packing.

A sequence has three limits at once: tokens, segments (pieces of examples)
and loss-bearing tokens.  The open sequence takes the piece whose size vector
has the largest dot product with what is left of the limits.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from versadoc.llm.tokens import encoder, tokenizer_file
from versadoc.sources.tables import read_table

PIECES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"


@dataclass
class Example:
    """Token ids of one example; those before ``loss_from`` are context and bear no loss."""

    doc_id: int
    ids: bytes
    loss_from: int = 0

    def __len__(self) -> int:
        return len(self.ids) // 4


@dataclass(frozen=True)
class Limits:
    """Limits of a sequence; a gap of fewer than ``min_cut`` tokens is padded rather than filled by cutting an example."""

    tokens: int = 2048
    segments: int = 64
    loss_tokens: int = 2048
    min_cut: int = 16


def pack(examples: Iterator[Example], limits: Limits = Limits(), pool: int = 1024) -> Iterator[list[tuple[Example, int, int]]]:
    """Sequences as lists of (example, start, length); every token lies in exactly one piece.

    At most ``pool`` pieces wait at a time.  The last sequence is cut into
    lengths that are powers of two, which need no padding.
    """
    caps = np.array([limits.tokens, limits.segments, limits.loss_tokens], float)
    waiting: list[tuple[Example, int, int]] = []
    sizes = np.empty((0, 3))

    def size(example: Example, start: int, length: int) -> tuple[int, int, int]:
        return length, 1, max(0, start + length - max(start, example.loss_from))

    def cut_at(example: Example, start: int, length: int, left: np.ndarray) -> int:
        """The longest beginning of a piece that fits into what is left."""
        context = max(0, example.loss_from - start)
        return int(min(length, left[0], context + left[2]))

    def one() -> list[tuple[Example, int, int]]:
        nonlocal sizes
        left, sequence = caps.copy(), []
        while len(waiting) and left[1] >= 1 and left[0] >= 1:
            fit = (sizes <= left).all(axis=1)
            if fit.any():
                k = int(np.where(fit, (sizes / caps) @ (left / caps), -1).argmax())
                piece = waiting[k]
            else:
                k = int(sizes[:, 0].argmax())
                example, start, length = waiting[k]
                taken = cut_at(example, start, length, left)
                if sequence and taken < limits.min_cut:
                    break
                piece = example, start, taken
            sequence.append(piece)
            left -= size(*piece)
            example, start, length = waiting[k]
            if piece[2] < length:
                waiting[k] = example, start + piece[2], length - piece[2]
                sizes[k] = size(*waiting[k])
            else:
                waiting[k] = waiting[-1]
                waiting.pop()
                sizes[k] = sizes[-1]
                sizes = sizes[:-1]
        return sequence

    for example in examples:
        start, whole = 0, min(limits.tokens, limits.loss_tokens)
        while len(example) - start >= whole:
            yield [(example, start, whole)]
            start += whole
        if start < len(example):
            waiting.append((example, start, len(example) - start))
            sizes = np.vstack([sizes, size(*waiting[-1])])
        while len(waiting) >= pool:
            yield one()
    while waiting:
        sequence = one()
        if waiting:
            yield sequence
        else:
            yield from _powers_of_two(sequence)


def _powers_of_two(sequence: list[tuple[Example, int, int]]) -> Iterator[list[tuple[Example, int, int]]]:
    total = sum(length for _, _, length in sequence)
    pieces = sequence[::-1]
    while total:
        room = 1 << (total.bit_length() - 1)
        total -= room
        part = []
        while room:
            example, start, length = pieces.pop()
            taken = min(room, length)
            part.append((example, start, taken))
            room -= taken
            if taken < length:
                pieces.append((example, start + taken, length - taken))
        yield part


def packed_documents(docs: DataFrame, tokenizer: str, end_id: int, limits: Limits = Limits(), prompt: str | None = None) -> DataFrame:
    """Where every token of ``docs`` lies in the packed sequences: one row per piece.

    A document is its ``text`` (null: empty) encoded by the ``tokenizer`` file,
    then ``end_id``.  Column ``prompt``, if named, is encoded before it and bears
    no loss.  ``sequence_id`` tells sequences apart, ``offset`` is a piece's
    place in its sequence.  Each partition is packed by itself, so nothing is
    shuffled.  Repeated rows are packed as often as they come.
    """
    context = [docs[prompt].cast("string").alias("prompt")] if prompt else []

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, end = encoder(tokenizer).encode, end_id.to_bytes(4, "little")
        base = TaskContext.get().partitionId() << 33

        def examples() -> Iterator[Example]:
            for batch in batches:
                before = batch["prompt"] if prompt else [None] * len(batch)
                for doc_id, text, said in zip(batch["doc_id"], batch["text"], before, strict=True):
                    said = encode(said.as_py() or "") if said is not None else b""
                    yield Example(doc_id.as_py(), said + encode(text.as_py() or "") + end, len(said) // 4)

        rows: list[tuple] = []
        names = [field.split()[0] for field in PIECES.split(", ")]
        batch_of = lambda: pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows, strict=True)], names)
        for number, sequence in enumerate(pack(examples(), limits)):
            offset = 0
            for example, start, length in sequence:
                crc = zlib.crc32(memoryview(example.ids)[4 * start : 4 * (start + length)])
                rows.append((example.doc_id, start, length, crc, len(example), base + number, offset))
                offset += length
            if len(rows) >= 20_000:
                yield batch_of()
                rows.clear()
        if rows:
            yield batch_of()

    return docs.select("doc_id", "text", *context).mapInArrow(place, PIECES)


def training_sequences(spark: SparkSession, tables: str) -> DataFrame:
    """All documents packed into sequences of 2048 byte-level BPE tokens, each document ended by token 1."""
    return packed_documents(read_table(spark, tables, "documents"), tokenizer_file("byte_bpe_50k.json"), end_id=1)
