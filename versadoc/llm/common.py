"""Helpers shared by the training-data operators: words, word hashes and results fixed once."""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame

from versadoc.session import shared_folder

#: White space that separates words, as a regular-expression class: the six ASCII space characters.
WORD_GAP = "[\\x20\\x09-\\x0D]+"
#: Entries a per-task memo may hold before it starts afresh, so that memory stays bounded on any vocabulary.
MEMO_ENTRIES = 400_000


def fixed(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the shared checkpoint folder, so that losing an executor loses nothing."""
    shared_folder(df.sparkSession)
    return df.checkpoint(eager=True)


def stored(df: DataFrame) -> DataFrame:
    """Like ``fixed``, for frames with texts: a compressed table in the shared folder's ``scratch``."""
    path = f"{shared_folder(df.sparkSession)}/scratch/{uuid.uuid4().hex}"
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def utf8(column: pa.Array) -> Iterator[bytes]:
    """The texts of an Arrow string column as UTF-8 bytes, null as empty."""
    for text in column.cast(pa.binary()):
        yield text.as_py() or b""


class Memo(dict):
    """A bounded memo of ``make(key)``."""

    def __init__(self, make, entries: int = MEMO_ENTRIES):
        super().__init__()
        self._make, self._entries = make, entries

    def __missing__(self, key):
        if len(self) >= self._entries:
            self.clear()
        value = self[key] = self._make(key)
        return value


def word_hashes() -> Memo:
    """A memo from a word's bytes to its 64-bit hash."""
    return Memo(xxhash.xxh3_64_intdigest)


def hashed(words: list[bytes], memo: Memo) -> np.ndarray:
    return np.fromiter(map(memo.__getitem__, words), np.uint64, len(words))


def mixed(x: np.ndarray) -> np.ndarray:
    """A bijective scramble of 64-bit values, so that every bit depends on every other."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0x9E3779B97F4A7C15)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def runs_of(values: np.ndarray, length: int) -> np.ndarray:
    """The hash of every ``length`` consecutive values (the hash of all of them, if there are fewer)."""
    n = max(1, len(values) - length + 1) if len(values) else 0
    out = np.full(n, min(length, len(values)), np.uint64)
    for k in range(min(length, len(values))):
        out = out * np.uint64(0x2545F4914F6CDD1D) + values[k : k + n]
    return mixed(out)
