"""Katz backoff language model over words, learned and applied where the n-grams lie.

Texts are gathered into chunks, and a chunk asks about each of its words and
word pairs once.  Requests are dealt to partitions of the n-gram table by the
hash of the whole n-gram, so the pairs of a very frequent word spread over all
partitions.  What a word's pairs leave to unseen ones is added up afterwards.
Tokens stay in their chunk.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from versadoc.llm.common import fixed, hashed, mixed, utf8, word_hashes
from versadoc.sources.tables import read_table

#: Tokens of a chunk, and of the corpus for each partition of the n-gram table.
CHUNK_TOKENS, PARTITION_TOKENS = 2_500_000, 5_000_000
#: Counts up to this one are discounted.
DISCOUNTED = 5
START, END = np.uint64(1), np.uint64(2)


def _pack(values: np.ndarray) -> bytes:
    """Compressed numbers, equal bytes of all of them side by side."""
    return zstandard.compress(np.ascontiguousarray(np.ascontiguousarray(values).view(np.uint8).reshape(len(values), values.itemsize).T).tobytes(), 1)


def _unpack(cell: bytes, kind: type) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(cell), np.uint8).reshape(np.dtype(kind).itemsize, -1)
    return np.ascontiguousarray(planes.T).reshape(-1).view(kind)


def spectrum(counts: np.ndarray) -> np.ndarray:
    """How many of the distinct n-grams' ``counts`` are 0, 1 and so on to DISCOUNTED + 1, then how many are higher."""
    return np.bincount(np.minimum(counts, DISCOUNTED + 2), minlength=DISCOUNTED + 3)


def discounts(n: np.ndarray) -> np.ndarray:
    """Good-Turing factors for counts 0 to DISCOUNTED, from the ``spectrum`` of all n-grams.

    Where too few n-grams are known for a factor between 0 and 1, half a count is taken off.
    """
    n, r = np.asarray(n, float), np.arange(DISCOUNTED + 1)
    plain = 1 - 0.5 / np.maximum(r, 1)
    with np.errstate(all="ignore"):
        top = (DISCOUNTED + 1) * n[DISCOUNTED + 1] / n[1]
        found = ((r + 1) * n[r + 1] / n[r] / np.maximum(r, 1) - top) / (1 - top)
    return np.where(np.isfinite(found) & (found > 0) & (found < 1), found, plain)


def backoff_log10(first: np.ndarray, pair: np.ndarray, counts: np.ndarray, lower: np.ndarray) -> np.ndarray:
    """log10 probability of the second word of each row's pair after its first, for a whole table of pairs in memory.

    Rows with equal ``pair`` are one pair, whose training count is the sum of
    their ``counts``; ``lower`` is the second word's own probability.  A
    context's unseen words share what discounting leaves, in proportion to
    ``lower``, so its probabilities add up to 1.  A context without discounted
    counts leaves one count.
    """
    _, at, row = np.unique(pair, return_index=True, return_inverse=True)
    count = np.bincount(row, counts, len(at)).astype(np.int64)
    _, context = np.unique(first[at], return_inverse=True)
    total = np.bincount(context, count)
    factor = discounts(spectrum(count[count > 0]))
    kept = count * np.where(count <= DISCOUNTED, factor[np.minimum(count, DISCOUNTED)], 1.0)
    left = total - np.bincount(context, kept)
    total, left = np.where(left < 1e-9, total + 1.0, total), np.where(left < 1e-9, 1.0, left)
    unseen = 1 - np.bincount(context, np.where(count > 0, lower[at], 0))
    rest = left / total / np.maximum(unseen, 1e-300)
    known = np.bincount(context, count) > 0
    p = np.where(count > 0, kept / total[context], np.where(known, rest, 1.0)[context] * lower[at])
    return np.log10(p)[row]


def _batch(names: str, *columns: pa.Array | list) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([c if isinstance(c, pa.Array) else pa.array(c) for c in columns], names.split())


def _bounds(keys: np.ndarray, parts: int) -> np.ndarray:
    """Where the keys of each partition begin and end among sorted ``keys``."""
    return np.searchsorted(((keys >> np.uint64(32)) * np.uint64(parts)) >> np.uint64(32), np.arange(parts + 1, dtype=np.uint64))


def _pack_keys(keys: np.ndarray) -> bytes:
    return _pack(np.diff(keys, prepend=np.uint64(0)))


def _unpack_keys(cell: bytes) -> np.ndarray:
    return np.cumsum(_unpack(cell, np.uint64), dtype=np.uint64)


def _pairs(words: np.ndarray, codes: np.ndarray, doc: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The chunk's distinct pairs by hash: hashes, first words one place up (0 is the start of a text), second words; and each token's pair."""
    before = np.concatenate([[0], codes[:-1].astype(np.int64) + 1])
    before[np.flatnonzero(np.diff(doc, prepend=-1))] = 0
    pairs, place = np.unique(before * len(words) + codes, return_inverse=True)
    first, second = np.divmod(pairs, len(words))
    keys = mixed(np.concatenate([[START], words])[first] * np.uint64(0x2545F4914F6CDD1D) + words[second])
    order = np.argsort(keys)
    rank = np.empty(len(order), np.int64)
    rank[order] = np.arange(len(order))
    return keys[order], first[order], second[order], rank[place]


def _chunks(docs: DataFrame) -> DataFrame:
    """Texts by the chunk: ids and lengths of its documents, its sorted word hashes, and each token's place among them."""

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        memo, number = word_hashes(), TaskContext.get().partitionId() << 24
        ids: list[int] = []
        texts: list[np.ndarray] = []

        def chunk() -> pa.RecordBatch:
            words, codes = np.unique(np.concatenate(texts), return_inverse=True)
            learn = [zlib.crc32(str(i).encode()) % 5 != 1 for i in ids]
            sizes = [len(t) for t in texts]
            return _batch(
                "chunk doc_ids sizes learn words codes n_learn n_all", [number], [ids], [sizes], [learn], [_pack_keys(words)], [_pack(codes.astype(np.uint32))],
                [sum(n for n, use in zip(sizes, learn, strict=True) if use)], [sum(sizes)],
            )

        size = 0
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"], utf8(batch["text"]), strict=True):
                ids.append(doc_id.as_py())
                texts.append(np.append(hashed(text.lower().split(), memo), END))
                size += len(texts[-1])
                if size >= CHUNK_TOKENS:
                    yield chunk()
                    ids, texts, size, number = [], [], 0, number + 1
        if ids:
            yield chunk()

    return docs.select("doc_id", "text").mapInArrow(
        gather, "chunk long, doc_ids array<long>, sizes array<long>, learn array<boolean>, words binary, codes binary, n_learn long, n_all long"
    )


def _read(row: dict) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Word hashes, codes, and each token's document and whether it is learned from."""
    sizes = np.array(row["sizes"])
    doc = np.repeat(np.arange(len(sizes)), sizes)
    return _unpack_keys(row["words"]), _unpack(row["codes"], np.uint32), doc, np.array(row["learn"])[doc]


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for k in range(len(batch)):
            yield batch.slice(k, 1).to_pylist()[0]


def text_log_probabilities(docs: DataFrame) -> DataFrame:
    """Score every text by a bigram model of the documents whose crc32(doc_id as text) mod 5 is not 1.

    Tokens are words (ASCII letters lower-cased) and one end per text; a null
    text is empty.  Returns doc_id, held_out, n_tokens, n_known (tokens found in
    training), train_tokens, ``base_score`` (word frequencies alone, half a
    count added) and ``score``, both log10.  Words never trained on share one
    half count.  Discounts are estimated from all pairs; the number of
    partitions follows the number of tokens.
    """
    chunks = fixed(_chunks(docs))
    n_learn, n_all = (v or 0 for v in chunks.agg(F.sum("n_learn"), F.sum("n_all")).first())
    parts = max(1, -(-n_all // PARTITION_TOKENS))

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            words, codes, doc, learn = _read(row)
            pairs, _, _, place = _pairs(words, codes, doc)
            for n, keys, at in ((1, words, codes), (2, pairs, place)):
                counts, ends = np.bincount(at[learn], minlength=len(keys)), _bounds(keys, parts)
                for p, (a, b) in enumerate(zip(ends, ends[1:])):
                    yield _batch("n part chunk keys counts", [n], [p], [row["chunk"]], [_pack_keys(keys[a:b])], [_pack(counts[a:b])])

    def count(table: pa.Table) -> pa.Table:
        keys = [_unpack_keys(c.as_py()) for c in table["keys"]]
        _, first, at = np.unique(np.concatenate(keys), return_index=True, return_inverse=True)
        total = np.bincount(at, np.concatenate([_unpack(c.as_py(), np.int64) for c in table["counts"]]), len(first)).astype(np.int64)
        # The lowest bit tells one chunk of each n-gram's that it adds it to the sums of its context.
        answer = 2 * total[at]
        answer[first] += 1
        cells = [_pack(c) for c in np.split(answer, np.cumsum([len(k) for k in keys])[:-1])]
        return table.select(["n", "part", "chunk"]).append_column("counts", pa.array(cells, pa.binary())).append_column(
            "spectrum", pa.array([spectrum(total).tolist()] + [None] * (len(cells) - 1), pa.list_(pa.int64()))
        )

    asked = chunks.select("chunk", "sizes", "learn", "words", "codes").mapInArrow(ask, "n long, part long, chunk long, keys binary, counts binary")
    counted = fixed(asked.groupBy("n", "part").applyInArrow(count, "n long, part long, chunk long, counts binary, spectrum array<long>"))
    sums = [F.sum(F.get("spectrum", F.lit(r))).alias(str(r)) for r in range(DISCOUNTED + 3)]
    spectra = {row["n"]: np.array(row[1:]) for row in counted.groupBy("n").agg(*sums).collect()}
    none = np.zeros(DISCOUNTED + 3, np.int64)
    whole = n_learn + 0.5 * (int(spectra.get(1, none)[1:].sum()) + 1)
    factor = discounts(spectra.get(2, none))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            words, codes, doc, _ = _read(row)
            _, first, second, place = _pairs(words, codes, doc)
            answers = sorted(row["answers"], key=lambda a: (a["n"], a["part"]))
            count, found = (np.concatenate([_unpack(a["counts"], np.int64) for a in answers if a["n"] == n]) for n in (1, 2))
            count, times, adds = count >> 1, found >> 1, (found & 1).astype(bool) & (found > 1)
            n, contexts = len(row["sizes"]), np.concatenate([[START], words])
            # Every text has one start and one end, and every other word is followed by one.
            total = np.concatenate([count[np.searchsorted(words, [END])], count])
            lower, seen = np.log10((count + 0.5) / whole), times > 0
            kept = times * np.where(times <= DISCOUNTED, factor[np.minimum(times, DISCOUNTED)], 1.0)
            score = np.where(seen, np.log10(np.where(seen, kept, 1.0) / np.maximum(total[first], 1)), lower[second])
            left = np.bincount(first[adds], (times - kept)[adds], len(contexts))
            halves = np.bincount(first[adds], 2 * count[second[adds]] + 1, len(contexts)).astype(np.int64)
            # Only pairs that need the sums of their context wait for them: unseen ones, and those of a context that may leave nothing.
            leaves = np.bincount(first, times > kept, len(contexts)) > 0
            waits = (total[first] > 0) & ~(seen & leaves[first])
            wanted = np.bincount(first[waits], minlength=len(contexts)) > 0
            index, rest = np.cumsum(wanted) - 1, np.flatnonzero(waits[place])
            own = {
                "doc_ids": row["doc_ids"], "sizes": row["sizes"], "learn": row["learn"], "base": np.bincount(doc, lower[codes], n), "known": np.bincount(doc, count[codes] > 0, n).astype(np.int64),
                "score": np.bincount(doc, score[place], n), "totals": _pack(total[wanted]), "docs": _pack(doc[rest].astype(np.uint32)), "pairs": _pack((2 * index[first[place[rest]]] + seen[place[rest]]).astype(np.uint32)),
            }
            ends = _bounds(contexts, parts)
            for p, (a, b) in enumerate(zip(ends, ends[1:])):
                yield _batch(
                    "part chunk keys left halves wanted " + " ".join(own), [p], [row["chunk"]], [_pack_keys(contexts[a:b])], [_pack(left[a:b])], [_pack(halves[a:b])], [_pack(wanted[a:b])],
                    *(pa.array([v if p == row["chunk"] % parts else None], k) for v, k in zip(own.values(), _KINDS, strict=True)),
                )

    def add_contexts(table: pa.Table) -> pa.Table:
        keys = [_unpack_keys(c.as_py()) for c in table["keys"]]
        _, at = np.unique(np.concatenate(keys), return_inverse=True)
        wanted, ends = [_unpack(c.as_py(), np.bool_) for c in table["wanted"]], np.cumsum([len(k) for k in keys])[:-1]
        for name, kind in (("left", np.float64), ("halves", np.int64)):
            total = np.bincount(at, np.concatenate([_unpack(c.as_py(), kind) for c in table[name]])).astype(kind)[at]
            cells = [_pack(c[w]) for c, w in zip(np.split(total, ends), wanted, strict=True)]
            table = table.set_column(table.column_names.index(name), name, pa.array(cells, pa.binary()))
        return table.drop_columns(["keys", "wanted"])

    def add_up(table: pa.Table) -> pa.Table:
        table = table.sort_by("part")
        own = table.filter(pa.compute.is_valid(table["doc_ids"])).to_pylist()[0]
        left, halves = (np.concatenate([_unpack(c.as_py(), kind) for c in table[name]]) for name, kind in (("left", np.float64), ("halves", np.int64)))
        total = _unpack(own["totals"], np.int64)
        # A context without discounted counts leaves one count.
        full, left = np.where(left < 1e-9, total + 1, total), np.where(left < 1e-9, 1.0, left)
        unseen = np.maximum(1 - halves / (2 * whole), 1e-300)
        change = np.stack([np.log10(left / full / unseen), np.log10(total / full)], 1).reshape(-1)
        score = np.array(own["score"]) + np.bincount(_unpack(own["docs"], np.uint32), change[_unpack(own["pairs"], np.uint32)], len(own["score"]))
        return pa.table({"doc_id": own["doc_ids"], "held_out": ~np.array(own["learn"]), "n_tokens": own["sizes"], "n_known": own["known"], "train_tokens": np.full(len(score), n_learn), "base_score": own["base"], "score": score})

    answers = counted.groupBy("chunk").agg(F.collect_list(F.struct("n", "part", "counts")).alias("answers"))
    details = "doc_ids array<long>, sizes array<long>, learn array<boolean>, base array<double>, known array<long>, score array<double>, totals binary, docs binary, pairs binary"
    weighed = chunks.drop("n_learn", "n_all").join(answers, "chunk").mapInArrow(weigh, "part long, chunk long, keys binary, left binary, halves binary, wanted binary, " + details)
    summed = weighed.groupBy("part").applyInArrow(add_contexts, "part long, chunk long, left binary, halves binary, " + details)
    return summed.groupBy("chunk").applyInArrow(add_up, "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double")


_KINDS = (pa.list_(pa.int64()), pa.list_(pa.int64()), pa.list_(pa.bool_()), pa.list_(pa.float64()), pa.list_(pa.int64()), pa.list_(pa.float64()), pa.binary(), pa.binary(), pa.binary())


def document_log_probabilities(spark: SparkSession, tables: str) -> DataFrame:
    """Log probability of every document under a model of four fifths of them."""
    return text_log_probabilities(read_table(spark, tables, "documents"))
