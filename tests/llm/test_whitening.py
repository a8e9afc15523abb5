"""Whitened embeddings against covariances computed directly."""

import math

import numpy as np
import pytest

from quarry.llm.whitening import whitened_components


def whitened(spark, rows, columns="vec_id long, embedding array<float>", **options):
    out = {}
    for r in whitened_components(spark.createDataFrame(rows, columns), **options).collect():
        out.setdefault(r.vec_id, []).append(r)
    return {i: sorted(found, key=lambda r: r.component) for i, found in out.items()}


def test_equals_direct_covariances(spark):
    rng = np.random.default_rng(5)
    data = (rng.standard_normal((300, 20)) * np.linspace(0.1, 2, 20) @ rng.standard_normal((20, 20))).astype(np.float32)
    rows = [(i, v.tolist(), "clash") for i, v in enumerate(data)] + [(1000 + i, data[0].tolist(), "copy") for i in range(200)]
    odd = [None, [], [None] * 20, [float("nan")] * 20, [float("inf")] + [0.0] * 19, [1.0, 2.0], [3e38] * 20]
    got = whitened(spark, rows + [(2000 + i, v, "odd") for i, v in enumerate(odd)], "vec_id long, embedding array<float>, component string")
    assert set(got) == {r[0] for r in rows}

    x = np.array([[math.floor(64 * float(c)) + 1000000 for c in v] for v in data.tolist()])
    n, centred = len(x), x - x.mean(axis=0)
    variances, directions = np.linalg.eigh(centred.T @ centred / n)
    for place in range(16):
        variance, direction = variances[-1 - place], directions[:, -1 - place]
        want = centred @ direction / math.sqrt(variance)
        have = np.array([got[i][place].whitened for i in range(n)])
        assert min(np.abs(have - want).max(), np.abs(have + want).max()) < 1e-8
        assert got[0][place].explained == pytest.approx(variance / variances.sum())
    sums = x.sum(axis=0).tolist()
    for i, found in got.items():
        row = x[i if i < n else 0].tolist()
        assert [r.component for r in found] == list(range(1, 17)) and {r.n for r in found} == {n}
        assert {r.deviation for r in found} == {sum((n * c - s) ** 2 for c, s in zip(row, sums))}
        assert found[0].identity_error < 1e-8


def test_wide_values_stay_exact(spark):
    # Squares of these exceed 64 bits.
    rows = [(0, [1e9, 0.0]), (1, [-1e9, 1.0]), (2, [0.0, 2.0])]
    got = whitened(spark, rows, "vec_id long, embedding array<double>")
    assert [r.deviation for r in got[2]] == [9 * 64**2] * 2 and got[0][0].deviation is None
    assert got[2][0].identity_error < 1e-6 and got[2][0].explained == pytest.approx(1)


def test_vectors_without_variance_null_ids_and_empty_tables(spark):
    got = whitened(spark, [(None, [1.0, 2.0]), (None, [1.0, 2.0]), (3, [1.0, 2.0])])
    assert [(r.n, r.deviation, r.whitened, r.explained) for r in got[None]] == [(1, 0, None, 0.0)] * 4 and len(got[3]) == 2
    assert whitened(spark, []) == {} and whitened(spark, [(1, None)]) == {}
