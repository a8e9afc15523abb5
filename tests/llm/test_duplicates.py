"""Near copies, repeated passages, repeated strings and near vectors against brute force."""

import random
import time
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from quarry.llm import dealing, near_vectors, repeated_bytes, repeated_words, shingle_join
from tests.llm import brute

ODD = [(9001, None), (9002, ""), (9003, " \t\n "), (9004, "one"), (9005, "One")]


def edited_texts(seed, copies=(1, 2, 5)):
    rng = random.Random(seed)
    vocabulary, rows = [f"w{i}" for i in range(30)], []
    for _ in range(25):
        base = [rng.choice(vocabulary) for _ in range(rng.choice([1, 3, 8, 12, 19, 25, 60, 150]))]
        for _ in range(rng.choice(copies)):
            text = list(base)
            for _ in range(rng.choice([0, 1, 2, 4])):
                text[rng.randrange(len(text))] = rng.choice(["x", "Y", vocabulary[0]])
            rows.append((len(rows), rng.choice([" ", "\n", "  "]).join(text)))
    return rows + ODD


@pytest.mark.parametrize("width,percent", [(3, 90), (5, 80)])
def test_similar_documents(spark, width, percent):
    rows = edited_texts(width)
    # The column named like a result must not matter.
    table = spark.createDataFrame([(*r, 7) for r in rows], "doc_id long, text string, component_id int")
    got = {r[0]: tuple(r)[1:] for r in shingle_join.similar_documents(table.repartition(3), width, percent).collect()}
    assert got == brute.similar(rows, width, percent)


def test_texts_of_null_and_repeated_keys_are_linked(spark):
    one, two = (" ".join(f"{c}{i}" for i in range(80)) for c in "ab")
    rows = [(None, one), (None, one + " end"), (5, two), (5, two + " end"), (5, "alone"), (6, two)]
    found = shingle_join.similar_documents(spark.createDataFrame(rows, "doc_id long, text string"))
    got = sorted((r.doc_id or 0, r.n_links, r.component_id or 0) for r in found.collect())
    assert got == [(0, 1, 0), (0, 1, 0), (5, 0, 5), (5, 2, 5), (5, 2, 5), (6, 2, 5)]


def test_documents_that_share_passages_are_not_compared(spark):
    rng = random.Random(7)
    for documents in (500, 2000):
        # Each passage of 20 words is in about three documents.
        passages = [" ".join(f"{rng.randrange(5000)}" for _ in range(20)) for _ in range(documents * 2)]
        texts = [" ".join(rng.choice(passages) for _ in range(6)) for _ in range(documents)]
        rows = spark.createDataFrame([(t,) for t in [*texts, *(f"{t} end" for t in texts[:20])]], "text string")
        links = shingle_join.candidate_links(rows.repartition(4), 5, 80, documents * 116, documents).collect()
        groups = Counter(brute.components({x for link in links for x in link}, [tuple(link) for link in links]).values())
        # What is compared grows in proportion to the documents, not with the square.
        assert 20 <= len(groups) and max(groups.values()) <= 8 and sum(groups.values()) <= 40 + documents // 8


def test_sketches_of_similar_sets_are_near_and_join_lists():
    rng = np.random.default_rng(1)
    whole = [np.sort(rng.integers(0, 1 << 52, 300, dtype=np.uint64)) for _ in range(400)]
    sets = [part for w in whole for part in (w[30:], w[:-30])]
    sketch = shingle_join.sketches(np.concatenate(sets), np.arange(801) * 270)
    most = shingle_join.Sizes(80).differing
    differing = np.bitwise_count(sketch[::2] ^ sketch[1::2]).sum(axis=1)
    assert differing.max() <= most < np.bitwise_count(sketch[0] ^ sketch[2:]).sum(axis=1).min()
    # In a list that starts with another set, similar ones still find each other.
    part = sketch[[0, 2, 3, 4, 5]]
    assert shingle_join._groups(part, np.array([True] + [False] * 4), most).tolist() == [0, 1, 1, 3, 3]


def test_removed_passages(spark, monkeypatch):
    rows = [(i, " ".join([t or ""] * 2)) for i, t in edited_texts(1)] + [(8000, None)]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    for size in (8 << 20, 2000):
        monkeypatch.setattr(repeated_words, "HOME_BYTES", size)
        got = {r[0]: tuple(r)[1:] for r in repeated_words.remove_repeated_passages(table).collect()}
        assert got == brute.without_repeats(rows, 20)


def test_removed_strings(spark, monkeypatch):
    rng = random.Random(2)
    parts = ["".join(rng.choice("abcdé ") for _ in range(rng.choice([60, 210, 400]))) for _ in range(12)]
    parts += ["ab" * 150, "x" * 201, "y" * 199]
    rows = [(i, "".join(rng.choice(parts) for _ in range(rng.randrange(5)))) for i in range(60)] + ODD
    table = spark.createDataFrame(rows, "doc_id long, text string")
    for size in (4 << 20, 3000):
        monkeypatch.setattr(repeated_bytes, "HOME_BYTES", size)
        got = {r[0]: (bytes(r[1]), *tuple(r)[2:]) for r in repeated_bytes.remove_repeated_strings(table).collect()}
        assert got == brute.without_strings(rows, 200)


def test_time_to_find_shared_strings_is_in_proportion_to_the_groups_of_texts():
    def group(homes):
        # Every key is in two groups of texts.
        keys = np.arange(homes * 50, dtype=np.uint64).reshape(-1, 100).repeat(2, axis=0)
        columns = {"bucket": [0] * homes, "keys": [k.tobytes() for k in keys], "marks": pa.nulls(homes, pa.binary()), "home": pa.array(range(homes), pa.int32())}
        return pa.table(columns)

    def seconds(table):
        start = time.perf_counter()
        repeated_bytes._shared(table)
        return time.perf_counter() - start

    found = repeated_bytes._shared(group(4))
    sizes = Counter()
    for home, keys in zip(found["home"].to_pylist(), found["keys"].to_pylist(), strict=True):
        sizes[home] += len(keys) // 8
    # The first of two groups gets a second key for each.
    assert sizes == {0: 200, 1: 100, 2: 200, 3: 100}
    few, many = group(500), group(8000)
    assert min(seconds(many) for _ in range(3)) < 60 * min(seconds(few) for _ in range(5))


def test_null_and_repeated_keys_are_spread_and_settled(spark, monkeypatch):
    one, two = (" ".join(f"{c}{i:03}" for i in range(60)) for c in "ab")
    rows = [(None, one)] * 40 + [(3, one)] + [(5, two)] * 40 + [(6, two)] + [(None, f"{i} alone") for i in range(40)]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    for size in (8 << 20, 2000):
        monkeypatch.setattr(repeated_words, "HOME_BYTES", size)
        monkeypatch.setattr(repeated_bytes, "HOME_BYTES", size)
        passages = repeated_words.remove_repeated_passages(table).where("n_words = 60").collect()
        assert sorted((r.doc_id or 0, r.n_removed) for r in passages) == [(0, 0)] * 40 + [(3, 60)] + [(5, 0)] * 40 + [(6, 60)]
        strings = repeated_bytes.remove_repeated_strings(table).collect()
        assert len(strings) == len(rows) and sum(r.n_removed == r.n_bytes == len(one) for r in strings) == 82
    homes = dealing.in_homes(table.withColumnRenamed("doc_id", "id"), 12, 2000).groupBy("home").count().collect()
    assert sum(r["count"] for r in homes) == len(rows) and max(r["count"] for r in homes) < 30


def test_near_vectors(spark):
    rng = np.random.default_rng(4)
    centres = rng.standard_normal((12, 16))
    rows = []
    for i in range(150):
        vector = centres[i % 12] + rng.standard_normal(16) * rng.choice([0.0, 0.05, 0.2])
        rows.append((i, [float(np.float32(x)) for x in vector], int(i % 2)))
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [None] * 16, [1.0, 2.0], [float("inf")] + [1.0] * 15]
    rows += [(1000 + i, v, 1) for i, v in enumerate(odd)] + [(1100, rows[0][1], None), (1101, rows[0][1], 0)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")
    got = {r[0]: tuple(r)[1:] for r in near_vectors.near_vectors(table).collect()}
    usable = {i: np.array(v) for i, v, label in rows if label is not None and i not in range(1000, 1100)}
    label = {i: x for i, _, x in rows}
    links = [
        (a, b)
        for a in usable
        for b in usable
        if a < b and label[a] == label[b]
        and usable[a] @ usable[b] / np.linalg.norm(usable[a]) / np.linalg.norm(usable[b]) >= 0.98
    ]
    named = brute.components(label, links)
    assert links and got == {i: (sum(i in x for x in links), named[i], named[i] == i) for i in label}


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert shingle_join.similar_documents(none).count() == 0
    assert repeated_words.remove_repeated_passages(none).count() == 0
    assert repeated_bytes.remove_repeated_strings(none).count() == 0
    assert near_vectors.near_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>, label int")).count() == 0
