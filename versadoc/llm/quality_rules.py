"""Learned quality rules: an ordered list of threshold conjunctions, found by sequential covering.

Everything that touches documents is a Spark expression.  The learner sees
only a table of counts: labelled documents per combination of statistic bins,
whose size is bounded by the number of bins, not by the data.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from versadoc.llm.common import WORD_GAP, fixed
from versadoc.sources.tables import read_table

#: Statistics that rules may test, each a ratio that does not grow with a text's length.
FEATURES = ("symbol_rate", "repeat_rate", "word_length", "shout_rate", "capital_rate", "line_repeat_rate")
#: Quantiles of each class between which thresholds are placed: at most six bins for a statistic.
CUTS_LOW_QUALITY, CUTS_GOOD = (0.1, 0.5), (0.02, 0.98, 0.998)


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _repeated_words(words: Column) -> Column:
    """Words lying in a three-word window that the text holds twice or more.

    Each window is one long: its hash, with the low bits replaced by its
    position.  Sorting puts equal windows side by side.
    """

    def covered(starts: Column) -> Column:
        gaps = F.transform(starts, lambda s, i: F.least(F.lit(3), F.coalesce(F.get(starts, i + 1) - s, F.lit(3))))
        return F.aggregate(gaps, F.lit(0).cast("long"), lambda total, gap: total + gap)

    def of_words(w: Column) -> Column:
        mask = F.pow(F.lit(2.0), F.length(F.bin(F.size(w)))).cast("long") - 1

        def starts(low: Column) -> Column:
            windows = F.transform(
                F.slice(w, F.lit(1), F.greatest(F.size(w) - 2, F.lit(0))),
                lambda word, i: F.coalesce(
                    F.xxhash64(word, F.get(w, i + 1), F.get(w, i + 2)).bitwiseAND(F.bitwise_not(low)).bitwiseOR(i.cast("long")),
                    F.lit(0).cast("long"),
                ),
            )

            def repeated(s: Column) -> Column:
                same = lambda x, i: F.coalesce(x.bitwiseXOR(F.get(s, i)).between(F.lit(0), low), F.lit(False))
                return F.filter(s, lambda x, i: same(x, i - 1) | same(x, i + 1))

            found = _let(F.sort_array(windows), repeated)
            return _let(F.sort_array(F.transform(found, lambda x: x.bitwiseAND(low))), covered)

        return _let(mask, starts)

    return _let(words, of_words)


def text_statistics(text: Column) -> Column:
    """A struct of counts over a whole text; a null text counts as an empty one.

    n_words, word_chars (code points in words), n_symbols (``#*$%&|<>``),
    n_dup_lines (lines with a word that equal an earlier line),
    n_repeat_words (words in three-word windows found twice or more), n_lines,
    n_shouts (exclamation marks) and n_capitals (pairs of capitals).
    """
    text = F.coalesce(text, F.lit(""))
    trimmed = F.btrim(text, F.lit(" \t\n\x0b\x0c\r"))
    words = F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, WORD_GAP))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike("[^\\x20\\x09-\\x0D]"))

    def counts(w: Column) -> Column:
        return _let(
            lines,
            lambda kept: F.struct(
                F.size(w).cast("long").alias("n_words"),
                F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
                F.regexp_count(text, F.lit("[#*$%&|<>]")).cast("long").alias("n_symbols"),
                (F.size(kept) - F.size(F.array_distinct(kept))).cast("long").alias("n_dup_lines"),
                _repeated_words(w).alias("n_repeat_words"),
                F.size(kept).cast("long").alias("n_lines"),
                (F.length(text) - F.length(F.replace(text, F.lit("!")))).cast("long").alias("n_shouts"),
                F.regexp_count(text, F.lit("[A-Z]{2}")).cast("long").alias("n_capitals"),
            ),
        )

    return _let(words, counts)


def base_failed(stats: Column) -> Column:
    """Fewer than 50 words, or more than half of them in repeated windows."""
    return (stats["n_words"] < 50) | (100 * stats["n_repeat_words"] > 50 * stats["n_words"])


def _features(stats: Column) -> dict[str, Column]:
    words = F.greatest(stats["n_words"], F.lit(1))
    return {
        "symbol_rate": stats["n_symbols"] / words,
        "repeat_rate": stats["n_repeat_words"] / words,
        "word_length": stats["word_chars"] / words,
        "shout_rate": stats["n_shouts"] / words,
        "capital_rate": stats["n_capitals"] / words,
        "line_repeat_rate": stats["n_dup_lines"] / F.greatest(stats["n_lines"], F.lit(1)),
    }


@dataclass(frozen=True)
class Condition:
    feature: str
    above: bool
    threshold: float


@dataclass(frozen=True)
class RuleList:
    """Rules in the order they are tried; a text that meets all conditions of one is rejected by it."""

    rules: tuple[tuple[Condition, ...], ...]

    def verdict(self, stats: Column) -> Column:
        """The number of the first rule that rejects a text, from 1, or 0 if none does."""
        features, out = _features(stats), None
        for number, rule in enumerate(self.rules, 1):
            holds = F.lit(True)
            for c in rule:
                holds &= (features[c.feature] > c.threshold) if c.above else (features[c.feature] <= c.threshold)
            out = F.when(holds, F.lit(number)) if out is None else out.when(holds, F.lit(number))
        return F.lit(0) if out is None else out.otherwise(F.lit(0))


def learn_rules(labelled: DataFrame, min_precision: float = 0.95, max_rules: int = 12) -> RuleList:
    """Learn rules that recognise low quality, from ``stats`` (see ``text_statistics``) and ``quality`` (0 or 1).

    Rows with a null quality are left out.  Two thirds of the documents grow
    rules, one third prunes them and decides which to keep: a rule stays only
    if at least ``min_precision`` of what it rejects there is of low quality.
    Without labels of both classes the list is empty.
    """
    rows = labelled.where(F.col("quality").isin(0, 1)).select("doc_id", "quality", *(c.alias(k) for k, c in _features(F.col("stats")).items()))
    low, good = F.col("quality") == 0, F.col("quality") == 1
    quantiles = [
        F.percentile_approx(F.when(of, F.col(f)), list(at), 10_000).alias(f"{f}_{k}")
        for f in FEATURES
        for k, of, at in (("low", low, CUTS_LOW_QUALITY), ("good", good, CUTS_GOOD))
    ]
    found = rows.agg(*quantiles).first()
    if any(found[f"{FEATURES[0]}_{k}"] is None for k in ("low", "good")):
        return RuleList(())
    cuts = {f: sorted({*found[f"{f}_low"], *found[f"{f}_good"]}) for f in FEATURES}
    bin_of = lambda f: sum((F.when(F.col(f) > c, 1).otherwise(0) for c in cuts[f]), F.lit(0)).alias(f)
    pruning = (F.pmod(F.xxhash64("doc_id"), F.lit(3)) == 0).alias("pruning")
    cells = [
        (tuple(r[f] for f in FEATURES), r["pruning"], r["bad"], r["fine"])
        for r in rows.select(pruning, "quality", *(bin_of(f) for f in FEATURES))
        .groupBy("pruning", *FEATURES)
        .agg(F.count_if(low).alias("bad"), F.count_if(good).alias("fine"))
        .collect()
    ]
    return RuleList(tuple(_cover(cells, cuts, min_precision, max_rules)))


def _cover(cells: list[tuple], cuts: dict[str, list[float]], min_precision: float, max_rules: int):
    """Sequential covering over counts: grow a rule by information gain, prune it, take away what it covers.

    When the rule grown from the best first condition is not precise enough on
    the pruning documents, the next best first condition is tried.
    """
    tests = [(k, i, above) for k, f in enumerate(FEATURES) for i in range(len(cuts[f])) for above in (True, False)]
    meets = lambda bins, test: (bins[test[0]] > test[1]) == test[2]
    count = lambda part, rule: [sum(c[n] for c in part if all(meets(c[0], t) for t in rule)) for n in (2, 3)]

    def ranked(part: list[tuple]) -> list[tuple]:
        bad, fine = count(part, ())
        gains = []
        for test in tests:
            b, g = count(part, (test,))
            gains.append((b * (math.log2(b / (b + g)) - math.log2(bad / (bad + fine))) if b else 0, test))
        return [test for gain, test in sorted(gains, key=lambda x: -x[0]) if gain > 1e-9]

    def grown(part: list[tuple], first: tuple) -> list[tuple]:
        rule = [first]
        while True:
            part = [c for c in part if meets(c[0], rule[-1])]
            if not all(count(part, ())) or not (more := ranked(part)):
                return rule
            rule.append(more[0])

    def precise(rule: list[tuple], part: list[tuple]) -> tuple | None:
        worth = lambda r: (lambda b, g: (b - g) / (b + g) if b + g else -1)(*count(part, r))
        rule = max((rule[:n] for n in range(1, len(rule) + 1)), key=worth)
        b, g = count(part, rule)
        return tuple(rule) if b and b >= min_precision * (b + g) else None

    for _ in range(max_rules):
        grow, prune = [c for c in cells if not c[1]], [c for c in cells if c[1]]
        if not all(count(grow, ())):
            return
        rule = next(filter(None, (precise(grown(grow, first), prune) for first in ranked(grow))), None)
        if rule is None:
            return
        cells = [c for c in cells if not all(meets(c[0], t) for t in rule)]
        yield tuple(Condition(FEATURES[k], above, cuts[FEATURES[k]][i]) for k, i, above in rule)


def _labelled(stats: DataFrame, labels: DataFrame) -> DataFrame:
    return stats.join(labels.select("doc_id", "quality"), "doc_id").select("doc_id", "stats", "quality")


def judge(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """One row per document: its statistics, ``base_failed``, the rejecting ``rule`` (0: none) and ``kept``."""
    stats = fixed(docs.select("doc_id", text_statistics(F.col("text")).alias("stats")))
    rules = learn_rules(_labelled(stats, labels))
    s = F.col("stats")
    return stats.select(
        "doc_id",
        *(s[c].alias(c) for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")),
        base_failed(s).alias("base_failed"),
        (~base_failed(s) & (rules.verdict(s) == 0)).alias("kept"),
        rules.verdict(s).alias("rule"),
    )


def keep_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that ``judge`` keeps, all columns unchanged.

    The verdict is an expression over the row's own text, so texts are never shuffled.
    """
    stats = docs.select("doc_id", text_statistics(F.col("text")).alias("stats"))
    rules = learn_rules(fixed(_labelled(stats, labels)))

    def kept(s: Column) -> Column:
        return ~base_failed(s) & (rules.verdict(s) == 0)

    return docs.where(_let(text_statistics(docs["text"]), kept))


def document_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Quality statistics and verdict for every document, by rules learned from the ``labels`` table."""
    return judge(read_table(spark, tables, "documents"), read_table(spark, tables, "labels"))
