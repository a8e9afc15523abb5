"""Approximate jobs checked against exact answers within their stated error bounds."""

import math

import pytest

from quarry.plans import cell_jobs, sketch_jobs, text_jobs, traffic_jobs
from tests.compare import duck


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


def exact_word_counts(con):
    return dict(con.execute(text_jobs.WORD_COUNT_SQL).fetchall())


def test_distinct_words_within_5_percent(spark, folder):
    exact = len(exact_word_counts(duck(folder)))
    est = sketch_jobs.approx_distinct_words(spark, folder).first()["distinct_words"]
    assert abs(est - exact) <= 0.05 * exact


def test_distinct_phones_within_5_percent(spark, folder):
    con = duck(folder)
    exact = dict(con.execute(f"SELECT bucket, count(*) FROM ({traffic_jobs.TRAFFIC_PREFIX_ROUTED_SQL}) GROUP BY bucket").fetchall())
    est = {r["bucket"]: r["phones"] for r in sketch_jobs.approx_distinct_phones(spark, folder).collect()}
    assert set(est) == set(exact)
    for b, n in exact.items():
        assert abs(est[b] - n) <= 0.05 * n


def test_cell_row_counts_within_5_percent(spark, folder):
    con = duck(folder)
    exact = dict(con.execute(f"SELECT table_name, count(DISTINCT rowkey) FROM read_parquet('{folder}/wide_cells.parquet') GROUP BY 1").fetchall())
    est = {r["table_name"]: r["rows"] for r in cell_jobs.approx_cells_count_rows(spark, folder).collect()}
    assert set(est) == set(exact)
    for t, n in exact.items():
        assert abs(est[t] - n) <= 0.05 * n


def test_top_words_bounds(spark, folder):
    counts = exact_word_counts(duck(folder))
    n = sum(counts.values())
    got = {r["word"]: r["est_count"] for r in sketch_jobs.approx_top_words(spark, folder).collect()}
    for word, c in counts.items():
        if c >= 0.005 * n:
            assert word in got
        if c < 0.0025 * n:
            assert word not in got
    for word, est in got.items():
        assert abs(est - counts[word]) <= 0.0005 * n


def test_traffic_quantiles_rank_error(spark, folder):
    con = duck(folder)
    rows = con.execute(f"SELECT bucket, up_bytes + down_bytes FROM ({traffic_jobs.TRAFFIC_PREFIX_ROUTED_SQL})").fetchall()
    volumes = {}
    for b, v in rows:
        volumes.setdefault(b, []).append(v)
    got = {r["bucket"]: r for r in sketch_jobs.approx_traffic_quantiles(spark, folder).collect()}
    assert set(got) == set(volumes)
    for b, vals in volumes.items():
        vals.sort()
        size = len(vals)
        for name, q in [("p50", 0.5), ("p90", 0.9), ("p99", 0.99)]:
            value = got[b][name]
            assert value in vals
            lo = vals.index(value) + 1
            hi = size - vals[::-1].index(value)
            target = math.ceil(q * size)
            tolerance = max(1, 0.01 * size)
            assert lo - tolerance <= target <= hi + tolerance
