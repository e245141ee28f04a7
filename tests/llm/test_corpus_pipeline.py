"""The whole way from documents to training sequences, on small tables built here. All texts are made up for the test."""

import random

import corpus_pipeline

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def _write(spark, folder, rows):
    spark.createDataFrame(rows, DOCS).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(r[0], int("$$$" not in (r[1] or "")), 0) for r in rows if r[0] % 2], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")


def test_stages_drop_junk_and_copies_and_pack_the_rest(spark, tmp_path):
    rng = random.Random(7)
    words = [a + b for a in ("ba", "ko", "li", "mu", "ne") for b in ("ran", "del", "mi", "sto", "qua", "fen")]
    prose = lambda end=" ": end.join(rng.choice(words) for _ in range(90))
    texts = [prose() for _ in range(60)] + [prose(" $$$ ") for _ in range(40)]
    texts += [texts[3]] * 5 + [f"{texts[4]} more", "", None, f"{prose()} write to me@example.org"]
    _write(spark, str(tmp_path), [(i, t, "en", "ab"[i % 2], len(t or "")) for i, t in enumerate(texts)])
    packed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {r.doc_id for r in packed} == {*range(60), len(texts) - 1}
    ends = {(r.sequence_id, r.offset): r.length for r in packed}
    assert all(offset == 0 or any(s == sequence and o + n == offset for (s, o), n in ends.items()) for sequence, offset in ends)


def test_empty_tables_pass_through(spark, tmp_path):
    spark.createDataFrame([], DOCS).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
