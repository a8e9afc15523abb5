"""Toxicity learned from labels of whole documents, on made-up texts."""

import random

import numpy as np

from quarry.llm.toxicity import fit, labelled_sample, score

GOOD = [f"{a}{b}" for a in ("river", "stone", "cloud", "lamp", "field") for b in ("", "s", "like", "ward", "ful")]
# Invented insults; only their stem is met in training.
BAD = ["grumblo", "grumblok", "snarkel"]


def sentence(rng, bad=None):
    words = [rng.choice(GOOD) for _ in range(8)]
    if bad:
        words[rng.randrange(8)] = bad
    return " ".join(words).capitalize() + "."


def corpus(seed, count):
    rng, rows = random.Random(seed), []
    for i in range(count):
        toxic = i % 4 == 0
        parts = [sentence(rng) for _ in range(rng.randrange(3, 12))]
        if toxic:
            parts.insert(rng.randrange(len(parts)), sentence(rng, rng.choice(BAD)))
        rows.append((i, " ".join(parts), int(toxic)))
    return rows


def model_of(spark, rows, **options):
    documents = spark.createDataFrame([r[:2] for r in rows], "doc_id long, text string")
    labels = spark.createDataFrame([r[::2] for r in rows], "doc_id long, toxic int")
    return fit(labelled_sample(documents, labels, **options))


def test_documents_and_sentences_that_were_not_seen(spark):
    model = model_of(spark, [*corpus(1, 600), (None, "grumblo", 0), (5000, None, 0), (5001, "", None)])
    rows = corpus(2, 200)
    # Columns named like results must not matter.
    table = spark.createDataFrame([(*r[:2], "clash") for r in rows], "doc_id long, text string, score string")
    got = {r.doc_id: r for r in score(table, model).collect()}
    assert np.mean([(got[i].score >= 0.5) == bool(toxic) for i, _, toxic in rows]) >= 0.98
    blamed = [[text[s.start : s.end] for s in got[i].toxic_sentences] for i, text, toxic in rows if toxic and got[i].toxic_sentences]
    assert np.mean([len(b) == 1 and any(w in b[0].lower() for w in BAD) for b in blamed]) >= 0.98


def test_odd_texts(spark):
    model = model_of(spark, corpus(3, 600))
    long = "River stones. " * 100_000
    rows = [(1, None), (1, ""), (None, "Such a GRUMBLOKISH day"), (2, " .!?\n"), (3, long), (4, long + "You snarkel!"), (5, "12 34")]
    got = score(spark.createDataFrame(rows, "doc_id long, text string"), model).collect()
    assert [r.doc_id for r in got] == [i for i, _ in rows] and all(0 <= r.score <= 1 for r in got)
    assert len({got[i].score for i in (0, 1, 3, 4, 6)}) == 1 and got[0].score < 0.1 and got[2].score > 0.5
    assert [s.start for s in got[5].toxic_sentences] == [len(long)]


def test_bounded_samples_keep_the_shares_of_the_labels(spark):
    rows = corpus(4, 2000)
    documents = spark.createDataFrame([r[:2] for r in rows], "doc_id long, text string")
    labels = spark.createDataFrame([r[::2] for r in rows], "doc_id long, toxic int")
    drawn = labelled_sample(documents, labels, most=300).groupBy("label").agg({"weight": "sum", "text": "count"}).collect()
    for row in drawn:
        assert abs(row["count(text)"] - 300) < 60 and abs(row["sum(weight)"] / (500 if row.label else 1500) - 1) < 0.2


def test_labels_of_one_kind_and_empty_tables(spark):
    rows = corpus(5, 40)
    clean = model_of(spark, [(i, t, 0) for i, t, _ in rows])
    table = spark.createDataFrame([r[:2] for r in rows], "doc_id long, text string")
    assert all(r.score < 1e-6 for r in score(table, clean).collect())
    nothing = model_of(spark, [(i, t, None) for i, t, _ in rows])
    assert score(table.limit(0), nothing).count() == 0 and all(r.score < 1e-6 for r in score(table, nothing).collect())
