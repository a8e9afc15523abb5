"""Resampling towards a target collection against a plain restatement."""

import hashlib
import math
import re
import zlib
from collections import Counter

import pytest

from quarry.llm.target_resampling import count_runs, resample, run_hashes

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def features(text, longest):
    words = WORD.findall((text or "").translate(LOWER))
    return len(words), [" ".join(words[i : i + n]).encode() for n in range(1, longest + 1) for i in range(len(words) - n + 1)]


def drawn(rows, target, percent, least, longest, buckets):
    found = {i: features(t, longest) for i, t in rows}
    have, want = Counter(), Counter()
    for _, runs in found.values():
        have.update(zlib.crc32(r) % buckets for r in runs)
    for t in target:
        want.update(zlib.crc32(r) % buckets for r in features(t, longest)[1])
    all_have, all_want = sum(have.values()), sum(want.values())

    def gain(b):
        return math.floor(1000 * math.log((want[b] + 1) * (all_have + buckets) / ((have[b] + 1) * (all_want + buckets))))

    out = {}
    for i, (_, runs) in found.items():
        weight = sum(gain(zlib.crc32(r) % buckets) for r in runs)
        h = int(hashlib.sha256(f"2024:{i}".encode()).hexdigest()[:8], 16)
        out[i] = [len(runs), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))]
    order = sorted((i for i in found if found[i][0] >= least), key=lambda i: (-out[i][2], i))
    ranks = {i: n + 1 for n, i in enumerate(order[: percent * len(order) // 100])}
    return {i: (*row, ranks.get(i)) for i, row in out.items()}


@pytest.mark.parametrize("longest", [1, 3])
def test_equals_the_plain_restatement(spark, longest):
    texts = [" ".join(f"W{(i * j) % 37}é{'-' if j % 5 else ' ß,'}İ" for j in range(i % 30)) for i in range(200)]
    rows = [*enumerate(texts), (900, None), (901, ""), (902, "\x00 {~}"), (903, texts[7] * 50), (904, texts[29])]
    target = [texts[29], texts[28][:40], None, ""]
    # Columns named like results must not matter.
    table = spark.createDataFrame([(*r, "clash", 1) for r in rows], "doc_id long, text string, rank string, id int")
    aims = spark.createDataFrame([(t,) for t in target], "text string")
    got = {r[0]: tuple(r)[1:] for r in resample(table.repartition(5), aims, 25, 10, longest, 500).collect()}
    assert got == drawn(rows, target, 25, 10, longest, 500)


def test_long_texts_in_pieces_have_the_same_runs():
    text = " ".join(f"w{i % 11}" for i in range(3000)).encode()
    whole = [h for _, hashes in run_hashes(text, 3) for h in hashes]
    pieces = list(run_hashes(text, 3, piece=50))
    assert len(pieces) > 100 and sum(n for n, _ in pieces) == 3000
    assert Counter(whole) == Counter(h for _, hashes in pieces for h in hashes)


def test_very_long_text_null_and_repeated_ids_and_empty_tables(spark):
    long = "word " * 500_000
    table = spark.createDataFrame([(1, long), (None, long), (2, "a b"), (2, "a b"), (None, None)], "doc_id long, text string")
    got = resample(table, table.limit(0), percent=100, least_words=2).collect()
    assert sorted(r.n_features for r in got) == [0, 2, 2, 500_000, 500_000]
    assert sorted(r["rank"] for r in got if r.n_features) == [1, 2, 3, 4]
    assert resample(table.limit(0), table).count() == 0 and count_runs(table.limit(0)).sum() == 0
