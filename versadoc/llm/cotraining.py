"""Quality classifier by co-training: a text view and a page view teach each other.

The text view sees which pairs of neighbouring bytes a text is made of; the
page view sees its source, language, length and layout.  Each is a logistic
regression.  In every round, each labels the documents it is surest of for the
other.  Both are then calibrated on labelled documents that neither has seen.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from versadoc.llm.common import fixed, utf8
from versadoc.sources.tables import read_table

PAIRS, NAMES, LAYOUT = 1024, 24, 7
_ENDS = pa.schema([("end", pa.int32()), ("odds", pa.float64()), ("doc_id", pa.int64()), ("x", pa.binary())])


def text_view(text: bytes) -> np.ndarray:
    """Square roots of the shares of hashed byte pairs, and how evenly the text uses them."""
    b = np.frombuffer(text, np.uint8).astype(np.uint32)
    counts = np.bincount(((b[:-1] * 2654435761 + b[1:] * 40503) >> np.uint32(7)) % PAIRS, minlength=PAIRS) if len(b) > 1 else np.zeros(PAIRS)
    shares = counts / max(1, len(b) - 1)
    return np.append(np.sqrt(shares), [shares.max(), (counts > 0).sum() / math.sqrt(len(b) + 1)]).astype(np.float32)


def page_view(text: bytes, source: str | None, lang: str | None) -> np.ndarray:
    """Source and language as hashed indicators, then length and layout."""
    names = np.zeros(NAMES, np.float32)
    for name in (f"source {source}", f"lang {lang}"):
        names[xxhash.xxh32_intdigest(name) % NAMES] = 1
    lines, words = text.split(b"\n"), text.split()
    n_words = max(1, len(words))
    layout = [
        math.log1p(len(text)),
        math.log1p(len(lines)),
        math.log1p(len(text) / len(lines)),
        len(set(lines)) / len(lines),
        len(text) / n_words / 10,
        sum(map(text.count, (b"|", b"$", b"#", b"*", b"%", b"&", b"!"))) / n_words,
        len(set(words)) / math.sqrt(n_words) / 10,
    ]
    return np.append(names, np.array(layout, np.float32))


@dataclass
class View:
    """A standardised logistic regression; ``scale`` and ``shift`` calibrate its log-odds."""

    mean: np.ndarray
    spread: np.ndarray
    weights: np.ndarray
    scale: float = 1.0
    shift: float = 0.0

    @classmethod
    def fit(cls, x: np.ndarray, y: np.ndarray, steps: int = 150, ridge: float = 1e-3) -> View:
        view = cls(x.mean(0), x.std(0) + 1e-3, np.zeros(x.shape[1] + 1, np.float32))
        view.weights = _logistic(view._standard(x), y, steps, ridge)
        return view

    def _standard(self, x: np.ndarray) -> np.ndarray:
        z = np.clip((x - self.mean) / self.spread, -8, 8)
        return np.hstack([z, np.ones((len(x), 1), z.dtype)]).astype(np.float32)

    def log_odds(self, x: np.ndarray) -> np.ndarray:
        return self.scale * np.clip(self._standard(x) @ self.weights, -30, 30) + self.shift

    def calibrate(self, x: np.ndarray, y: np.ndarray) -> None:
        raw = self.log_odds(x)
        self.scale, self.shift = (float(v) for v in _logistic(np.stack([raw, np.ones_like(raw)], 1), y, 400, 1e-2))


def _logistic(x: np.ndarray, y: np.ndarray, steps: int, ridge: float) -> np.ndarray:
    """Weights by accelerated gradient descent, both classes weighing the same."""
    weight = np.where(y == 1, 0.5 / max(1, (y == 1).sum()), 0.5 / max(1, (y == 0).sum())).astype(np.float32)
    v = np.ones(x.shape[1], np.float32)
    for _ in range(12):
        v = x.T @ (weight * (x @ v))
        size = float(np.linalg.norm(v))
        v /= size or 1
    rate = 1 / (0.25 * size * 1.1 + ridge)
    w = ahead = np.zeros(x.shape[1], np.float32)
    for k in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ ahead, -30, 30)))
        new = ahead - rate * (x.T @ (weight * (p - y)) + ridge * ahead)
        ahead, w = new + k / (k + 3) * (new - w), new
    return w


def co_train(x: np.ndarray, quality: np.ndarray, surest: Callable[[tuple[View, View]], list[tuple[np.ndarray, np.ndarray]]], rounds: int = 4) -> tuple[View, View]:
    """Fit both views on the features ``x`` of labelled rows, whose ``quality`` is 0 or 1.

    Every fifth row of each class is kept for calibration.  After each round,
    ``surest`` gives for each view the rows it is surest of, with the classes
    it sees in them; the other view learns from them too.
    """
    parts = lambda rows: (rows[:, : PAIRS + 2], rows[:, PAIRS + 2 :])
    held = np.concatenate([np.flatnonzero(quality == c)[::5] for c in (0, 1)])
    learn = np.setdiff1d(np.arange(len(quality)), held)
    given = [(x[learn], quality[learn])] * 2
    fit = lambda: tuple(View.fit(parts(rows)[own], classes) for own, (rows, classes) in enumerate(given))
    fitted = fit()
    for _ in range(rounds):
        for own, (rows, classes) in enumerate(surest(fitted)):
            given[1 - own] = np.concatenate([given[1 - own][0], rows]), np.concatenate([given[1 - own][1], classes])
        fitted = fit()
    for view, part in zip(fitted, parts(x[held]), strict=True):
        view.calibrate(part, quality[held])
    return fitted


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    for whole in batches:
        for start in range(0, len(whole), 1000):
            batch = whole.slice(start, 1000)
            texts = list(utf8(batch["text"]))
            pages = zip(texts, batch["source"].to_pylist(), batch["lang"].to_pylist(), strict=True)
            yield batch, np.stack([text_view(t) for t in texts]), np.stack([page_view(*p) for p in pages])


def _unpacked(rows: list) -> np.ndarray:
    return np.array([np.frombuffer(r["x"], np.float16) for r in rows], np.float32).reshape(len(rows), PAIRS + 2 + NAMES + LAYOUT)


def quality_scores(docs: DataFrame, labels: DataFrame, sample: int = 6000, keep_above: float = 0.5, each: int = 200) -> DataFrame:
    """Score every document: doc_id, ``text_score``, ``page_score``, ``score`` (all probabilities of good quality) and ``kept``.

    The classifier is fitted on at most ``sample`` labelled documents, half of
    them of each class, chosen by a hash of their ids.  In each round, each
    view goes through all other documents and hands the ``each`` surest to the
    other view, in the proportion of the classes among all labels.  Rows with a
    null quality count as unlabelled, and of repeated ids one row is learned
    from.  With fewer than 10 documents of either class, every document scores
    0.5 and is kept.
    """
    known = labels.where(F.col("quality").isin(0, 1)).select("doc_id", F.col("quality").cast("int").alias("quality")).dropDuplicates(["doc_id"])
    known = fixed(known.join(docs.select("doc_id").distinct(), "doc_id"))
    half = lambda quality: known.where(F.col("quality") == quality).orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample // 2)
    chosen = fixed(half(0).union(half(1)))
    columns = ["doc_id", "text", "source", "lang"]

    def examine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, text, page in _features(batches):
            rows = [np.hstack([t, p]).astype(np.float16).tobytes() for t, p in zip(text, page, strict=True)]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["quality"], pa.array(rows, pa.binary())], ["doc_id", "quality", "x"])

    # There are at most ``sample`` ids, so they fit a broadcast and texts stay where they are.
    wanted = docs.select(columns).join(F.broadcast(chosen), "doc_id").mapInArrow(examine, "doc_id long, quality int, x binary").groupBy("doc_id", "quality").agg(F.min("x").alias("x"))
    rows = sorted(wanted.collect(), key=lambda r: (xxhash.xxh64_intdigest(str(r["doc_id"])), r["doc_id"]))
    quality = np.array([r["quality"] for r in rows], np.int64)
    if min((quality == 0).sum(), (quality == 1).sum()) < 10:
        half = F.lit(0.5)
        return docs.select("doc_id", half.alias("text_score"), half.alias("page_score"), half.alias("score"), F.lit(True).alias("kept"))
    good = known.agg(F.avg("quality")).first()[0]
    n_good = min(each - 1, max(1, round(each * good)))
    unseen = docs.select(columns).join(F.broadcast(chosen), "doc_id", "left_anti")
    taken: set[int] = set()

    def surest(views: tuple[View, View]) -> list[tuple[np.ndarray, np.ndarray]]:
        """Per view the rows with the greatest and the least odds among all others, with the classes that follow; copies count once."""

        def ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            best: list[dict[bytes, tuple]] = [{}, {}, {}, {}]
            for batch, text, page in _features(batches):
                ids = batch["doc_id"].to_pylist()
                for end, odds in enumerate(sign * view.log_odds(part) for view, part in zip(views, (text, page), strict=True) for sign in (1, -1)):
                    most = n_good if end % 2 == 0 else each - n_good
                    # Only rows that the view takes for this class at all, so that a small corpus isn't used up.
                    least = min(row[0] for row in best[end].values()) if len(best[end]) == most else 0.0
                    for k in np.flatnonzero(odds > least).tolist():
                        x = np.hstack([text[k], page[k]]).astype(np.float16).tobytes()
                        if xxhash.xxh64_intdigest(x) not in taken:
                            best[end].setdefault(x, (float(odds[k]), ids[k] or 0, x))
                    best[end] = {row[2]: row for row in heapq.nlargest(most, best[end].values())}
            rows = [(end, *row) for end, found in enumerate(best) for row in found.values()]
            yield pa.RecordBatch.from_pylist([dict(zip(_ENDS.names, row, strict=True)) for row in rows], _ENDS)

        found = unseen.mapInArrow(ends, "end int, odds double, doc_id long, x binary")
        found = fixed(found.groupBy("end", "x").agg(F.max("odds").alias("odds"), F.min("doc_id").alias("doc_id")))
        top = [found.where(F.col("end") == end).orderBy(F.desc("odds"), "doc_id").limit(each - n_good if end % 2 else n_good).collect() for end in range(4)]
        taken.update(xxhash.xxh64_intdigest(bytes(row["x"])) for rows in top for row in rows)
        return [(_unpacked(top[k] + top[k + 1]), np.repeat([1, 0], [len(top[k]), len(top[k + 1])])) for k in (0, 2)]

    text_model, page_model = co_train(_unpacked(rows), quality, surest)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chance = lambda odds: 1 / (1 + np.exp(-odds.astype(float)))
        for batch, text, page in _features(batches):
            a, b = text_model.log_odds(text), page_model.log_odds(page)
            both = chance((a + b) / 2)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], *map(pa.array, (chance(a), chance(b), both, both >= keep_above))], ["doc_id", "text_score", "page_score", "score", "kept"])

    return docs.select(columns).mapInArrow(score, "doc_id long, text_score double, page_score double, score double, kept boolean")


def document_scores(spark: SparkSession, tables: str) -> DataFrame:
    """The quality of every document, learned from the ``labels`` table."""
    return quality_scores(read_table(spark, tables, "documents"), read_table(spark, tables, "labels"))
