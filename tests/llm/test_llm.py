"""Training-data operators against brute force, on small rows built here. All texts and numbers are made up for the tests."""

import collections
import hashlib
import itertools
import math
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from versadoc.llm import backoff, cotraining, mixing, near_duplicates, packing, quality_rules, repeated_spans, sanitise, token_files, top_rows
from versadoc.llm.graph import components
from versadoc.llm.tokens import TextEncoder, tokenizer_file

DOCS = "doc_id long, text string, lang string, source string, n_chars long, n_words string, component string"
WORDS = [a + b for a in ("ba", "ko", "li", "mu", "ne", "ro", "sha", "ti", "vo") for b in ("ran", "del", "mi", "sto", "qua", "fen", "gor")]


def _texts() -> list[str | None]:
    """Prose, copies with a changed word, a passage shared by two texts, junk, and odd cases."""
    rng = random.Random(5)
    prose = lambda n: " ".join(rng.choice(WORDS) for _ in range(n))
    base, passage = prose(120), prose(70)
    texts = [prose(rng.randint(55, 200)) for _ in range(30)] + [base, base, base.upper()]
    for at in (10, 60, 100):
        words = base.split()
        words[at] = "changed"
        texts.append(" ".join(words))
    texts += [f"{prose(30)} {passage} {prose(20)}", f"{prose(5)} {passage[:-3]}xyz {prose(60)}", passage]
    texts += ["$$$ ".join(prose(60).split()) for _ in range(20)]
    return [*texts, None, "", " \t\n", "one", "two words", "same " * 3000, "é" * 40_000, "line one\nline one\n\n\nline one", "mail me@example.com or +1 (415) 555-0100, 4111 1111 1111 1111 at 10.0.0.1"]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "en", ["a", "a", "a", "b", None][i % 5], len(t or ""), "x", "y") for i, t in enumerate(_texts())]
    return spark.createDataFrame(rows, DOCS).repartition(3).cache()


@pytest.fixture(scope="module")
def labels(spark):
    rows = [(i, int("$$$" not in (t or "")), 0) for i, t in enumerate(_texts())]
    return spark.createDataFrame([*rows, (5, None, None), (9999, 1, 0)], "doc_id long, quality int, toxic int")


def _words(text):
    return (text or "").encode().split()


def test_text_statistics(docs):
    for row in docs.select("text", quality_rules.text_statistics(F.col("text")).alias("s")).collect():
        w, s = [x.decode() for x in _words(row.text)], row.s
        seen = collections.Counter(zip(w, w[1:], w[2:]))
        covered = {k + j for k in range(len(w) - 2) if seen[tuple(w[k : k + 3])] > 1 for j in range(3)}
        lines = [line for line in (row.text or "").split("\n") if line.split()]
        assert (s.n_words, s.word_chars, s.n_repeat_words, s.n_dup_lines) == (len(w), sum(map(len, w)), len(covered), len(lines) - len(set(lines)))


def test_rules_reject_what_is_labelled_low(docs, labels):
    judged = {r.doc_id: r for r in quality_rules.judge(docs, labels).collect()}
    for i, text in enumerate(_texts()):
        if len(_words(text)) >= 50:
            assert judged[i].kept == ("$$$" not in text and not judged[i].base_failed)
    assert quality_rules.keep_good(docs, labels).columns == docs.columns
    assert {r.doc_id for r in quality_rules.keep_good(docs, labels).collect()} == {i for i, r in judged.items() if r.kept}


def test_no_labels_no_rules(docs, labels):
    assert {r.rule for r in quality_rules.judge(docs, labels.limit(0)).collect()} == {0}


@pytest.mark.parametrize("words_each", [4, 5])
def test_near_duplicate_groups(docs, words_each):
    def shingles(text):
        w = [x.lower() for x in _words(text)]
        return {tuple(w[k : k + words_each]) for k in range(max(1, len(w) - words_each + 1))} if w else set()

    sets, group = [shingles(t) for t in _texts()], list(range(len(_texts())))
    for _ in range(5):
        for a, x in enumerate(sets):
            for b, y in enumerate(sets):
                if x and y and 100 * len(x & y) >= 80 * len(x | y):
                    group[a] = group[b] = min(group[a], group[b])
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates.near_duplicate_groups(docs, words_each).collect()}
    assert found == {i: (len(s), group[i]) for i, s in enumerate(sets)}


def test_components_of_a_long_path(spark):
    edges = spark.createDataFrame([(k, k + 1) for k in range(40) if k != 20] + [(7, 7), (3, 2)], "a long, b long")
    assert {r.node: r.component for r in components(edges).collect()} == {k: 0 if k <= 20 else 21 for k in range(41)}


def test_repeated_passages(docs):
    texts, first, expected = _texts(), {}, {}
    for i, text in enumerate(texts):
        w = _words(text)
        windows = [tuple(w[k : k + 50]) for k in range(len(w) - 49)]
        gone = {k + j for k, x in enumerate(windows) if first.get(x, i) < i for j in range(50)}
        for x in windows:
            first.setdefault(x, i)
        kept = b" ".join(x for k, x in enumerate(w) if k not in gone)
        expected[i] = len(w), len(gone), hashlib.sha256(kept).hexdigest()
    found = {r.doc_id: (r.n_words, r.n_removed, r.kept_sha256) for r in repeated_spans.without_repeats(docs).collect()}
    assert found == expected and sum(r[1] for r in expected.values()) > 100


def test_repeated_passages_under_repeated_ids_and_in_many_documents(spark):
    rng = random.Random(8)
    prose = lambda n: " ".join(f"w{rng.randrange(10**6)}" for _ in range(n))
    passage, other, own = prose(60), prose(55), prose(90)
    # One passage in 40 documents, each with words of its own around it; then two texts and a repeated row under one id.
    rows = [(i, f"{prose(rng.randint(1, 40))} {passage} {prose(30)}") for i in range(40)] + [(50, other), (60, f"{prose(9)} {other}"), (60, own), (60, own), (60, None)]
    found = repeated_spans.without_repeats(spark.createDataFrame(rows, "doc_id long, text string").repartition(4)).collect()
    assert sorted((r.doc_id, r.n_words, r.n_removed) for r in found) == sorted(
        (i, len(_words(text)), 60 if 0 < i < 40 else 55 if len(_words(text)) == 64 else 0) for i, text in rows
    )


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_encoder_equals_the_tokenizers_library(name):
    from tokenizers import Tokenizer

    rng, path = random.Random(3), tokenizer_file(name)
    parts = ["a", "B", " ", "  ", "\n", "\t", "'s", "é", "é", "́", "\xa0", "<|endoftext|>", "İ", "Σ", "日本", "😀", ".", "!!", "don't", "7"]
    plain, own = Tokenizer.from_file(path), TextEncoder(path)
    for text in [*(t or "" for t in _texts()), *("".join(rng.choices(parts, k=rng.randint(0, 12))) for _ in range(3000))]:
        assert np.frombuffer(own.encode(text), "<u4").tolist() == plain.encode(text, add_special_tokens=False).ids


def test_line_breaks_make_no_new_pieces_of_known_words():
    own = TextEncoder(tokenizer_file("word_bpe_49k.json"))
    own.encode("a red fox ran\nfar and ran\nhome")
    known = len(own._later)
    own.encode("a fox\nfar red\nhome and ran\nfar")
    assert len(own._later) == known


def test_token_file_round_trip(spark, docs, tmp_path):
    path, own = tokenizer_file("word_bpe_49k.json"), TextEncoder(tokenizer_file("word_bpe_49k.json"))
    token_files.write_token_file(docs, str(tmp_path / "ids"), path, end_id=2)
    start = 0
    for row, text in zip(sorted(token_files.read_token_file(spark, str(tmp_path / "ids")).collect()), _texts(), strict=True):
        ids = own.encode(text or "") + b"\2\0\0\0"
        assert (row.start, row.n_tokens, bytes(row.ids)) == (start, len(ids) // 4, ids)
        start += row.n_tokens


def test_a_damaged_block_is_noticed():
    ids = np.random.default_rng(1).zipf(1.5, 50_000).clip(0, 40_000).astype("<u4")
    table = token_files.frequencies(ids)
    block = token_files.encode_block(ids, *table)
    assert (token_files.decode_block(block, *table) == ids).all() and len(block) < ids.nbytes / 2
    with pytest.raises(ValueError):
        token_files.decode_block(block[:-40] + bytes(40), *table)


def test_packing_places_every_token_once(docs):
    rows = packing.packed_documents(docs, tokenizer_file("byte_bpe_50k.json"), end_id=1).toPandas()
    own = TextEncoder(tokenizer_file("byte_bpe_50k.json"))
    for i, text in enumerate(_texts()):
        ids, at = own.encode(text or "") + b"\1\0\0\0", 0
        for r in rows[rows.doc_id == i].sort_values("start").itertuples():
            assert r.start == at and r.ids_crc32 == zlib.crc32(ids[4 * at : 4 * (at + r.length)])
            at += r.length
        assert at == len(ids) // 4
    used = rows.groupby("sequence_id").length.sum()
    assert used.max() <= 2048 and all(n & (n - 1) == 0 or n > 2000 for n in used)


def test_packing_keeps_all_three_limits():
    rng, limits = random.Random(2), packing.Limits(tokens=100, segments=4, loss_tokens=40, min_cut=5)
    examples = [packing.Example(k, bytes(4 * n), rng.randint(0, n)) for k in range(300) if (n := rng.randint(1, 60))]
    for sequence in packing.pack(iter(examples), limits):
        loss = sum(max(0, s + n - max(s, e.loss_from)) for e, s, n in sequence)
        assert sum(n for _, _, n in sequence) <= 100 and len(sequence) <= 4 and loss <= 40


def test_personal_data(docs):
    row = {r.doc_id: r for r in sanitise.personal_data(docs).collect()}[len(_texts()) - 1]
    assert (row.n_email, row.n_ip, row.n_card, row.n_phone) == (1, 1, 1, 1)
    cleaned = sanitise.sanitised(docs)
    text = cleaned.where(F.col("doc_id") == len(_texts()) - 1).first().text
    assert text == "mail [EMAIL] or [PHONE], [CARD] at [IP]" and cleaned.columns == docs.columns and cleaned.count() == docs.count()


def test_a_name_beside_one_address_gives_it_away(spark):
    rows = [(i, f"{WORDS[i]} {WORDS[i + 1]} Zanthorp z@example.org {WORDS[i + 2]}") for i in range(5)] + [(i, f"{WORDS[i % 50]} {i} text") for i in range(5, 200)]
    found = {r.doc_id: r.spans for r in sanitise.personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    begin = rows[0][1].index("Zanthorp")
    assert f"term:{begin}:{begin + 8}" in found[0] and found[100] == ""


def test_copies_of_a_text_do_not_hide_a_revealing_name(spark):
    # Name and address are made up for this test.
    texts = [f"{WORDS[i]} Zanthorp z@example.org" for i in range(5)] + [f"{WORDS[0]} Zanthorp z@example.org"] * 40 + [f"{WORDS[i % 50]} {i} text" for i in range(200)]
    found = sanitise.personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).where("spans like '%term:%'")
    assert found.count() == 45


def test_a_revealing_name_is_marked_wherever_it_stands(spark):
    # Name and address are made up for this test.
    texts = [f"{WORDS[i]} Zanthorp {'far ' * 40}z@example.org, far ZANTHORP" for i in range(5)] + ["ask Zanthorp, not Zanthorpe"] + [f"{WORDS[i % 50]} {i} far text" for i in range(200)]
    cleaned = {r.doc_id: r.text for r in sanitise.sanitised(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    assert cleaned[0] == f"{WORDS[0]} [TERM] {'far ' * 40}[EMAIL], far [TERM]"
    assert cleaned[5] == "ask [TERM], not Zanthorpe" and cleaned[6] == texts[6]


def test_mixture_flattens_shares_within_the_repeat_limit(spark):
    docs = spark.createDataFrame([(i, "w " * 50, "big" if i % 10 else "small") for i in range(2000)], "doc_id long, text string, source string")
    uses = mixing.mixture(docs, max_repeats=1.5).toPandas()
    assert (uses[uses.epoch == 0].groupby("source").doc_id.nunique() == docs.toPandas().groupby("source").doc_id.nunique()).all()
    assert (uses.source == "big").sum() == 1800 and 290 <= (uses.source == "small").sum() <= 300
    target = 0.6
    uses = mixing.mixture(docs, target_entropy=target, max_repeats=99).toPandas()
    shares = uses.groupby("source").n_tokens.sum() / uses.n_tokens.sum()
    assert abs(-(shares * np.log(shares)).sum() - target) < 0.01


def test_backoff_probabilities_add_up_to_one():
    rng = np.random.default_rng(4)
    lower = rng.dirichlet(np.ones(30))
    first, second = np.repeat(np.arange(12), 30), np.tile(np.arange(30), 12)
    counts = rng.poisson(0.7, 360) * (first > 0)
    p = 10 ** backoff.backoff_log10(first, first * 30 + second, counts, lower[second])
    assert np.allclose(np.bincount(first, p), 1)


def test_log_probabilities(docs):
    words = {i: [w.lower() for w in _words(t)] + [b""] for i, t in enumerate(_texts())}
    count = collections.Counter(w for i, ws in words.items() if zlib.crc32(str(i).encode()) % 5 != 1 for w in ws)
    total = sum(count.values())
    for r in backoff.text_log_probabilities(docs).collect():
        base = sum(math.log10((count[w] + 0.5) / (total + 0.5 * (len(count) + 1))) for w in words[r.doc_id])
        assert r.base_score == pytest.approx(base) and r.train_tokens == total and r.score < 0
        assert r.n_known == sum(count[w] > 0 for w in words[r.doc_id]) and r.n_tokens == len(words[r.doc_id])


def test_pairs_of_a_frequent_word_spread_over_partitions():
    codes = np.stack([np.zeros(4000, np.uint32), np.arange(1, 4001, dtype=np.uint32)], 1).reshape(-1)
    words = np.sort(backoff.mixed(np.arange(1, 4002, dtype=np.uint64)))
    keys, first, _, place = backoff._pairs(words, codes, np.zeros(len(codes), np.int64))
    sizes = [int((first[a:b] == 1).sum()) for a, b in itertools.pairwise(backoff._bounds(keys, 8))]
    assert sum(sizes) == 4000 and max(sizes) < 700 and len(place) == len(codes)


def test_scores_do_not_depend_on_partitions(spark, monkeypatch):
    # One word is a third of all tokens; chunks and partitions are far smaller than its pairs.
    rng = random.Random(8)
    texts = [" ".join(w for _ in range(rng.randint(1, 60)) for w in (rng.choice(WORDS[: rng.choice([3, 20, 63])]), rng.choice(WORDS), "the")) for _ in range(150)] + ["always so " * 9, None]
    monkeypatch.setattr(backoff, "CHUNK_TOKENS", 700)
    monkeypatch.setattr(backoff, "PARTITION_TOKENS", 1500)
    rows = backoff.text_log_probabilities(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)).collect()
    pairs = [(i, a, b) for i, t in enumerate(texts) for a, b in zip(["<", *(t or "").split()], [*(t or "").split(), ">"])]
    learn = np.array([zlib.crc32(str(i).encode()) % 5 != 1 for i, _, _ in pairs])
    ids = {w: n for n, w in enumerate({w for _, *ws in pairs for w in ws})}
    doc, first, second = np.array([(i, ids[a], ids[b]) for i, a, b in pairs]).T
    count = np.bincount(second[learn], minlength=len(ids))
    lower = (count + 0.5) / (learn.sum() + 0.5 * ((count > 0).sum() + 1))
    expected = np.bincount(doc, backoff.backoff_log10(first, first * len(ids) + second, learn, lower[second]))
    assert len(rows) == len(texts) and all(r.score == pytest.approx(expected[r.doc_id]) for r in rows)


def test_query_groups_stay_bounded():
    assert [top_rows.query_groups(n) for n in (0, 64, 65, 1000)] == [1, 1, 2, 8]
    assert all(n / top_rows.query_groups(n) <= top_rows.BLOCK_ROWS for n in (10**5, 10**6, 10**8))


def test_top_rows_match_brute_force(spark):
    rng = np.random.default_rng(6)
    vectors = [list(map(float, v)) for v in rng.normal(0, 0.3, (300, 12)).round(1)]
    vectors[7:10] = None, [1.0, None], [float("nan")] * 12
    vectors[60:64] = [vectors[50]] * 4
    found = collections.defaultdict(list)
    for r in sorted(top_rows.nearest(spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<float>"), "vec_id % 50 = 0").collect()):
        found[r.query_id].append((r.vec_id, r.score))
    whole = {i: np.floor(np.float32(v).astype(float) * 256).astype(int) for i, v in enumerate(vectors) if i not in (7, 8, 9)}
    for q in range(0, 300, 50):
        assert found[q] == sorted(((i, int(v @ whole[q])) for i, v in whole.items() if i != q), key=lambda x: (-x[1], x[0]))[:5]


def test_co_training_separates_held_out_documents(spark):
    rng = random.Random(8)
    text = lambda good: " ".join(rng.choice(WORDS) + ("" if good else "###") for _ in range(60))
    rows = [(i, text(i % 3 > 0), "en", f"s{i % 4}") for i in range(900)]
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(300)], "doc_id long, quality int")
    scored = cotraining.quality_scores(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string"), labels).collect()
    assert sum(r.kept == (r.doc_id % 3 > 0) for r in scored if r.doc_id >= 300) > 590


def test_empty_tables(docs, labels, spark):
    none = docs.limit(0)
    for result in (
        quality_rules.judge(none, labels), near_duplicates.near_duplicate_groups(none), repeated_spans.without_repeats(none), sanitise.personal_data(none), sanitise.sanitised(none),
        mixing.mixture(none), mixing.mixed_documents(none), backoff.text_log_probabilities(none), cotraining.quality_scores(none, labels), packing.packed_documents(none, tokenizer_file("byte_bpe_50k.json"), 1),
        top_rows.nearest(spark.createDataFrame([], "vec_id long, embedding array<float>"), "true"),
    ):
        assert result.count() == 0


def test_unrelated_long_texts_share_no_band():
    rng, minhash = np.random.default_rng(3), near_duplicates.CirculantMinHash()
    keys = [set(minhash.band_keys(minhash.signature(rng.integers(0, 2**63, 300_000).astype(np.uint64))).tolist()) for _ in range(12)]
    assert not any(a & b for a, b in itertools.combinations(keys, 2))


def test_texts_under_one_id_are_told_apart(spark):
    rng = random.Random(3)
    prose = lambda: " ".join(rng.choice(WORDS) for _ in range(80))
    base, other = prose(), prose()
    rows = [(1, base), (2, f"{base} more"), (2, other), (3, None), (3, other), (None, prose()), (4, base)]
    kept = near_duplicates.keep_one_of_each(spark.createDataFrame(rows, "doc_id long, text string").withColumn("copy", F.lit(1)))
    assert kept.columns == ["doc_id", "text", "copy"]
    assert sorted((str(r.doc_id), r.text) for r in kept.select("doc_id", "text").fillna("").collect()) == sorted((str(i), t or "") for i, t in [rows[0], rows[2], rows[3], rows[5]])


def test_a_rare_class_still_trains_the_classifier(spark):
    rng = random.Random(8)
    text = lambda good: " ".join(rng.choice(WORDS) + ("" if good else "###") for _ in range(40))
    # Some ids are repeated, and one text has many copies.
    low, copied = set(range(0, 4000, 200)), text(True)
    rows = [(i, copied if i % 4 == 1 else text(i not in low), "en", "s") for i in range(4000)] + [(i, text(False), "en", "s") for i in range(5000, 5050)] + [(200, text(False), "en", "s")] * 30
    labels = spark.createDataFrame([(i, int(i not in low)) for i in range(4000)], "doc_id long, quality int")
    scored = cotraining.quality_scores(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string"), labels, sample=200).collect()
    assert len(scored) == len(rows) and sum(r.kept == (r.doc_id not in low and r.doc_id < 5000) for r in scored) > 0.99 * len(rows)


def test_mixed_documents_keep_columns_of_any_name(spark):
    docs = spark.createDataFrame([(i, "w " * 50, "big" if i % 10 else "small", i, i) for i in range(200)], "doc_id long, text string, source string, times long, col long")
    mixed = mixing.mixed_documents(docs)
    assert mixed.columns == docs.columns and mixed.select("times").distinct().count() == 200 and mixed.count() > 200


def test_personal_data_spans_match_plain_patterns(spark):
    import re

    def luhn(digits):
        return sum(d if k % 2 == 0 else 2 * d - 9 * (d > 4) for k, d in enumerate(map(int, digits[::-1]))) % 10 == 0

    digits = lambda m: re.sub("[^0-9]", "", m)
    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 14 <= len(digits(m)) <= 19 and luhn(digits(m))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 10 <= len(digits(m)) <= 15),
    }
    # Numbers and addresses are made up for this test.
    rng = random.Random(1)
    parts = ["4111 1111 1111 1111", "4111111111111111", "0", "12-", " ", "-", "--", "  ", "é😀", "a@b.co", "@", ".", "10.0.0.1", "300.1.1.1", "+1 (415) 555-0100", "+", "x", "5500-0000-0000-0004", "000000000000000"]
    texts = ["".join(rng.choices(parts, k=rng.randint(1, 30))) for _ in range(1500)] + ["u@v.org " * 1201 + "4111111111111111", *_texts()]
    for row in spark.createDataFrame(list(enumerate(texts)), "i long, text string").select("i", sanitise.protected_spans(F.col("text")).alias("s")).collect():
        text = texts[row.i] or ""
        expected = sorted((m.start(), k, m.end(), m[0]) for k, (pattern, holds) in enumerate(rules.values()) for m in re.finditer(pattern, text) if holds(m[0]))
        assert [tuple(s) for s in row.s] == expected


def test_many_numbers_take_time_in_proportion(spark):
    import time

    def seconds(n):
        docs = spark.createDataFrame([(" a@b.co 1.2.3.4 12 34, " * n,)], "text string").cache()
        docs.count()
        start = time.monotonic()
        docs.select(F.size(sanitise.protected_spans(F.col("text"))).alias("n")).agg(F.sum("n")).collect()
        return time.monotonic() - start

    seconds(5_000)
    assert seconds(40_000) < 4 * seconds(20_000) + 2
