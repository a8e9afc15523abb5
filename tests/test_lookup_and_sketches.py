"""Id lookups, the key/value text sink, and approximate aggregates."""

import math
import random
from collections import Counter

import pytest

from quarry.operators import sketches as S
from quarry.operators.lookup import latest_names, lookup_names
from quarry.plans.lookup_jobs import write_key_values
from quarry.sources.text import read_lines


def test_last_write_wins_and_unknown_is_null(spark):
    writes = spark.createDataFrame([(2, 1, "first"), (1, 2, "two"), (3, 1, "second"), (4, 3, None), (5, 3, "  padded ")],
                                   "seq long, id long, name string")
    assert {r["id"]: (r["name"], r["writes"]) for r in latest_names(writes).collect()} == {
        1: ("second", 2), 2: ("two", 1), 3: ("  padded ", 2)}
    probes = spark.createDataFrame([(1, 1), (2, 9), (3, None), (4, 1)], "probe_id long, id long")
    got = {r["probe_id"]: r["name"] for r in lookup_names(probes, writes).collect()}
    assert got == {1: "second", 2: None, 3: None, 4: "second"}


def test_key_value_sink(spark, tmp_path):
    pairs = spark.createDataFrame([("1", "a"), ("2", None), ("3", ""), ("3", ""), ("4", ' "q", ')], "key string, value string")
    path = str(tmp_path / "kv")
    write_key_values(pairs, path)
    assert Counter(r["line"] for r in read_lines(spark, path).collect()) == Counter(["1\ta", "2", "3\t", "3\t", '4\t "q", '])
    with pytest.raises(Exception):
        write_key_values(pairs, path)


def test_approx_distinct_within_bound(spark):
    df = spark.createDataFrame([(f"w{i % 5000}",) for i in range(40000)], "word string")
    est = S.approx_distinct(df, "word", name="n").first()["n"]
    assert abs(est - 5000) / 5000 < 0.05
    # The estimate depends only on the set of values.
    assert S.approx_distinct(df.orderBy("word"), "word", name="n").first()["n"] == est


def test_heavy_hitters_bounds_against_exact_counts(spark):
    rng = random.Random(5)
    words = [f"hot{int(rng.paretovariate(1.1)) % 400}" for _ in range(30000)]
    df = spark.createDataFrame([(w,) for w in words], "word string").repartition(6)
    k = 50
    est, total = S.heavy_hitters(df, "word", k)
    n = total.first()["n"]
    assert n == len(words)
    exact = Counter(words)
    got = {r["item"]: r["est_count"] for r in est.collect()}
    for w, c in exact.items():
        e = got.get(w, 0)
        assert c - n / (k + 1) <= e <= c
    assert len(got) <= k * 6


def test_quantiles_rank_error(spark):
    values = list(range(1, 10001))
    random.Random(1).shuffle(values)
    df = spark.createDataFrame([(v % 2, v) for v in values], "g int, v long")
    q = {r["g"]: r for r in S.approx_quantiles(df, "v", [0.5, 0.9, 0.99], ["p50", "p90", "p99"], group=["g"]).collect()}
    for g, row in q.items():
        sorted_vals = sorted(v for v in values if v % 2 == g)
        n = len(sorted_vals)
        for name, p in [("p50", 0.5), ("p90", 0.9), ("p99", 0.99)]:
            rank = sorted_vals.index(int(row[name])) + 1
            assert abs(rank - math.ceil(p * n)) <= max(1, 0.01 * n)
