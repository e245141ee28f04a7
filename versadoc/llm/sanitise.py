"""Personal data: patterns for protected values, and terms that give them away.

Patterns find e-mail addresses, IP addresses, card and phone numbers.  A term
may reveal such a value as surely as the value itself, like a name whose texts
all hold the same address.  How strongly is estimated from the corpus: the
share of the term's texts that hold the value, against the share of all texts.
A revealing term counts wherever it stands, also far from the value or in a
text without it.  All work is in Spark expressions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from versadoc.llm.common import fixed, stored
from versadoc.sources.tables import read_table

#: Kinds in the order that ties are sorted; ``term`` is what the corpus statistics add.
KINDS = ("email", "ip", "card", "phone", "term")
#: Possessive quantifiers and look-behinds only save time on long runs; they match what plain greedy patterns match.
#: A card number is a whole run of digits, so runs of other lengths aren't matched at all.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"(?<![0-9])(?<![0-9][\x20-])[0-9](?:[\x20-]?[0-9]){13,18}+(?![\x20-]?[0-9])",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: A cheap test that a text may hold a kind at all.
HINTS = {"email": r"@[A-Za-z0-9-]", "ip": r"[0-9]\.[0-9]", "card": r"[0-9][\x20-]?[0-9]", "phone": r"\+[0-9]"}
TERM = r"\p{L}{3,}+"
RUN = 200
SPANS = "array<struct<start:int,kind:int,end:int,value:string>>"


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _found(text: Column, pattern: str | Column, kind: int) -> Column:
    """Every match of ``pattern`` with its place in code points, from the texts between matches.

    Matches are taken in runs, as adding one to an array copies the array.
    """
    none = F.array().cast(SPANS)
    length = lambda pair: F.length(pair["gap"]) + F.length(pair["value"])

    def add(done: Column, pair: Column) -> Column:
        start = done["at"] + F.length(pair["gap"])
        span = F.struct(start.alias("start"), F.lit(kind).alias("kind"), (done["at"] + length(pair)).alias("end"), pair["value"].alias("value"))
        return F.struct((done["at"] + length(pair)).alias("at"), F.concat(done["spans"], F.array(span)).cast(SPANS).alias("spans"))

    def add_run(done: Column, run: Column) -> Column:
        spans = F.aggregate(run, F.struct(done["at"].alias("at"), none.alias("spans")), add, lambda found: found["spans"])
        after = F.aggregate(run, done["at"], lambda at, pair: at + length(pair))
        return F.struct(after.alias("at"), F.concat(done["runs"], F.array(spans)).cast(f"array<{SPANS}>").alias("runs"))

    def in_runs(pairs: Column) -> Column:
        runs = F.transform(F.sequence(F.lit(0), F.floor((F.size(pairs) - 1) / RUN).cast("int")), lambda k: F.slice(pairs, k * RUN + 1, RUN))
        start = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{SPANS}>").alias("runs"))
        return F.when(F.size(pairs) > 0, F.flatten(F.aggregate(runs, start, add_run, lambda done: done["runs"]))).otherwise(none)

    pair = lambda gap, value: F.struct(gap.alias("gap"), value.alias("value"))
    between = lambda values: F.zip_with(F.slice(F.split(text, pattern, -1), F.lit(1), F.size(values)), values, pair)
    return _let(_let(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), between), in_runs)


def _luhn(digits: Column) -> Column:
    """Whether a string of digits passes the Luhn check."""
    worth = lambda d, i: F.when(i % 2 == 0, d).when(d > 4, 2 * d - 9).otherwise(2 * d)
    values = F.transform(F.split(F.reverse(digits), ""), lambda d: F.coalesce(d.try_cast("int"), F.lit(0)))
    return F.aggregate(F.transform(values, worth), F.lit(0), lambda total, d: total + d) % 10 == 0


def _valid(span: Column, kind: str) -> Column:
    digits = F.regexp_replace(span["value"], "[^0-9]", "")
    if kind == "ip":
        part = lambda p: F.coalesce(F.regexp_replace(p, "^0+(?=.)", "").try_cast("decimal(38,0)") <= 255, F.lit(False))
        return F.forall(F.split(span["value"], r"\."), part)
    if kind == "card":
        return F.when(F.length(digits).between(14, 19), _luhn(digits)).otherwise(F.lit(False))
    if kind == "phone":
        return F.length(digits).between(10, 15)
    return F.lit(True)


def protected_spans(text: Column) -> Column:
    """All protected values of a whole text by start, then kind; a null text has none."""
    text, none = F.coalesce(text, F.lit("")), F.array().cast(SPANS)
    of = lambda n, kind: F.when(text.rlike(HINTS[kind]), F.filter(_found(text, PATTERNS[kind], n), lambda s: _valid(s, kind))).otherwise(none)
    return F.sort_array(F.concat(*(of(n, kind) for n, kind in enumerate(PATTERNS))))


def _words(text: Column) -> Column:
    """The distinct words of a text, as they are written."""
    return F.array_distinct(F.regexp_extract_all(text, F.lit(TERM), F.lit(0)))


def revealing_terms(texts: DataFrame, min_texts: int = 3, min_share: float = 0.5, min_bits: float = 4.0) -> DataFrame:
    """Lower-case terms that give a protected value away, as ``term``.

    ``texts`` holds every distinct text once, with its hash as ``copy``.  A term
    counts if it shares ``min_texts`` texts with a value, if at least
    ``min_share`` of the texts with the term hold the value, and if it tells at
    least ``min_bits`` of information about the value.
    """
    total = texts.count()
    # No text of a pair is without its value or its term, so neither can be rarer than min_texts
    # or more common than this and still tell min_bits.
    possible = lambda n: F.col(n).between(min_texts, total / 2**min_bits)
    values = fixed(texts.select("copy", F.explode(F.array_distinct(F.transform(protected_spans(F.col("text")), lambda s: s["value"]))).alias("value")))
    holding = values.groupBy("value").agg(F.count(F.lit(1)).alias("holding")).where(possible("holding"))
    values = stored(values.join(holding, "value"))
    holders = values.select("copy").distinct().withColumn("holds", F.lit(1))
    words = lambda rows, *more: rows.select("copy", *more, F.explode(F.array_distinct(F.transform(_words(F.col("text")), F.lower))).alias("term"))
    # Most words are left out here: too few of their texts hold any value at all.
    spread = stored(
        words(texts.join(holders, "copy", "left"), "holds").groupBy("term")
        .agg(F.count(F.lit(1)).alias("texts"), F.count("holds").alias("near"))
        .where(possible("texts") & (F.col("near") >= min_texts) & (F.col("near") >= min_share * F.col("texts")))
    )
    beside = words(texts.join(holders, "copy", "left_semi")).join(spread, "term")
    together = beside.join(values, (beside["copy"] == values["copy"]) & (min_share * beside["texts"] <= values["holding"]))
    share = F.col("joint") / F.col("texts")
    return (
        together.groupBy("value", "term", "texts", "holding").agg(F.count(F.lit(1)).alias("joint"))
        .where((F.col("joint") >= min_texts) & (share >= min_share) & (F.log2(share * total / F.col("holding")) >= min_bits))
        .select("term").distinct()
    )


def _with_spans(docs: DataFrame) -> DataFrame:
    """``docs`` with their protected values as ``spans`` and every place of a revealing term as ``terms``."""
    texts = stored(docs.where(F.col("text").isNotNull()).select(F.xxhash64("text").alias("copy"), "text").dropDuplicates(["copy"]))
    telling = stored(revealing_terms(texts))
    written = texts.select("copy", F.explode(_words(F.col("text"))).alias("word"))
    written = stored(written.join(telling, F.lower("word") == F.col("term")).groupBy("copy").agg(F.collect_set("word").alias("written")))
    pattern = F.concat(F.lit(r"(?<!\p{L})(?:"), F.array_join("written", "|"), F.lit(r")(?!\p{L})"))
    terms = F.when(F.col("written").isNotNull(), _found(F.col("text"), pattern, 4)).otherwise(F.array().cast(SPANS))
    rows = docs.join(written, F.xxhash64(docs["text"]) == written["copy"], "left")
    return rows.select(*(docs[c] for c in docs.columns), protected_spans(docs["text"]).alias("spans"), terms.alias("terms"))


def _joined(spans: Column) -> Column:
    name = lambda s: F.element_at(F.array(*map(F.lit, KINDS)), s["kind"] + 1)
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", name(s), s["start"], s["end"])), ",")


def personal_data(docs: DataFrame) -> DataFrame:
    """One row per document: counts of each kind, a digest of the protected spans, and all spans as text."""
    rows = _with_spans(docs.select("doc_id", "text"))
    count = lambda n: F.size(F.filter("spans", lambda s: s["kind"] == n)).cast("long").alias(f"n_{KINDS[n]}")
    every = _joined(F.sort_array(F.concat("spans", "terms")))
    return rows.select("doc_id", *map(count, range(4)), F.sha2(_joined(F.col("spans")), 256).alias("base_sha256"), every.alias("spans"))


def _without(text: Column, spans: Column) -> Column:
    """``text`` with every span replaced by its kind in brackets; of overlapping spans the first counts."""
    step = lambda done, s: F.when(
        s["start"] >= done["at"],
        F.struct(
            s["end"].alias("at"),
            F.concat(done["parts"], F.array(F.substring(text, done["at"] + 1, s["start"] - done["at"]), F.concat(F.lit("["), F.upper(F.element_at(F.array(*map(F.lit, KINDS)), s["kind"] + 1)), F.lit("]")))).alias("parts"),
        ),
    ).otherwise(F.struct(F.greatest(done["at"], s["end"]).alias("at"), done["parts"].alias("parts")))
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))
    return F.aggregate(spans, start, step, lambda done: F.concat(F.array_join(done["parts"], ""), F.substring(text, done["at"] + 1, F.length(text))))


def sanitised(docs: DataFrame) -> DataFrame:
    """``docs`` with protected values and revealing terms generalised to their kind; ``n_chars`` follows the text.

    Documents without any of them keep their text, null included.
    """
    every = F.sort_array(F.concat("spans", "terms"))
    rows = _with_spans(docs).select(*docs.columns, F.when(F.size(every) > 0, _without(F.col("text"), every)).alias("_text"))
    own = {"text": F.coalesce("_text", "text").alias("text")}
    if "n_chars" in docs.columns:
        own["n_chars"] = F.coalesce(F.length("_text").cast(docs.schema["n_chars"].dataType), "n_chars").alias("n_chars")
    return rows.select(*(own.get(c, c) for c in docs.columns))


def document_personal_data(spark: SparkSession, tables: str) -> DataFrame:
    """Personal data and revealing terms in every document."""
    return personal_data(read_table(spark, tables, "documents"))
