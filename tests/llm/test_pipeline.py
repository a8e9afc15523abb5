"""The corpus pipeline on a small corpus with one document for each reason to act."""

import os

import pytest

import corpus_pipeline
from quarry.plans.common import materialize


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR names no tokenizers")
def test_each_stage_acts_on_its_own_documents_only(spark, tmp_path):
    words = [f"w{chr(97 + i % 26)}{chr(97 + i // 26)}" for i in range(300)]
    texts = [" ".join(words[i : i + 80]) for i in (0, 60, 120, 180)]
    leaked = " ".join(reversed(words[:30]))
    # The credential is made up for the test.
    rows = [(1, texts[0]), (2, texts[1]), (3, texts[1] + " end"), (4, texts[2] + " " + leaked), (5, texts[3] + " password=hunter2hunter2"),
            (6, None), (7, "123 !")]
    docs = spark.createDataFrame([(i, t, "en", "s", len(t or "")) for i, t in rows], "doc_id long, text string, lang string, source string, n_chars long")
    spark.createDataFrame([(1, leaked)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    kept = []
    for name, stage in corpus_pipeline.STAGES:
        columns, docs = docs.columns, materialize(stage(spark, docs, str(tmp_path)), name)
        kept.append(sorted({r.doc_id for r in docs.select("doc_id").collect()}))
        if name == "secrets":
            assert docs.where("doc_id = 5").first().text == texts[3] + " [SECRET]"
        assert name == "segmentations" or docs.columns == columns
    assert kept == [[1, 2, 3, 4, 5], [1, 2, 4, 5], [1, 2, 5], [1, 2, 5], [1, 2, 5]]
    assert docs.where("not decodes").count() == 0


def test_one_row_stays_of_near_copies_with_null_or_repeated_ids(spark):
    a, b, c, d = (" ".join(f"{x}{i}" for i in range(80)) for x in "abcd")
    rows = [(1, a), (1, a), (2, a), (2, b), (None, c), (None, c + " end"), (None, d), (4, d), (None, None), (None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = [(r.doc_id, (r.text or "-")[0]) for r in corpus_pipeline.one_per_group(spark, docs, "").collect()]
    assert sorted(kept, key=str) == sorted([(1, "a"), (2, "b"), (None, "c"), (4, "d"), (None, "-"), (None, "-")], key=str)


def test_leaked_rows_go_whatever_their_ids(spark, tmp_path):
    item, clean = (" ".join(f"{x}{i}" for i in range(30)) for x in "ab")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    rows = [(None, item, 1), (None, clean, 2), (3, item, 3), (3, clean, 4), (None, None, 5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, row int")
    kept = corpus_pipeline.without_benchmark(spark, docs, str(tmp_path))
    assert kept.columns == docs.columns and sorted(r.row for r in kept.collect()) == [2, 4, 5]


def test_extra_columns_with_working_names_stay(spark):
    text = " ".join(f"w{i}" for i in range(80))
    docs = spark.createDataFrame(
        [(1, text, 5, "x", 7), (2, text + " end", 6, "y", 8)], "doc_id long, text string, n_chars long, secrets string, row int"
    )
    assert [tuple(r)[3:] for r in corpus_pipeline.one_per_group(spark, docs, "").collect()] == [("x", 7)]
    assert sorted(tuple(r)[3:] for r in corpus_pipeline.without_secrets(spark, docs, "").collect()) == [("x", 7), ("y", 8)]


def test_texts_in_many_languages_stay(spark):
    # Four made-up languages, each with letters of its own.
    lexicon = {x: [a + b for a in x for b in x] for x in ("abcd", "efgh", "ijkl", "mnop")}
    rows = [(i, " ".join(words * 3), lang) for i, (lang, words) in enumerate(list(lexicon.items()) * 20)]
    mixed = ". ".join(" ".join(words * 2) for words in lexicon.values())
    docs = spark.createDataFrame([*rows, (900, mixed, None), (901, "漢字" * 40, None), (902, None, None)], "doc_id long, text string, lang string")
    kept = {r.doc_id for r in corpus_pipeline.known_language(spark, docs, "").collect()}
    assert kept == {*range(80), 900}


def test_empty_tables_stay_empty(spark, tmp_path):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string, source string, n_chars long")
    spark.createDataFrame([], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    for _, stage in corpus_pipeline.STAGES[:4]:
        assert stage(spark, docs, str(tmp_path)).count() == 0
