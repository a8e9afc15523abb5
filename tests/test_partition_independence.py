"""Results must not depend on how many shuffle partitions a session uses."""

import contextlib
import io

import pytest

from quarry.plans import cell_jobs, order_jobs, traffic_jobs


@contextlib.contextmanager
def shuffle_partitions(spark, n):
    old = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", str(n))
    try:
        yield
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)


@pytest.mark.parametrize("job", [traffic_jobs.traffic_report_chain, order_jobs.order_lines_sorted,
                                 order_jobs.pair_sort_job, cell_jobs.cells_apply_changes],
                         ids=lambda j: j.__name__)
def test_same_result_for_any_partition_count(spark, sf001, job):
    results = []
    for n in (1, 3, 11):
        with shuffle_partitions(spark, n), contextlib.redirect_stdout(io.StringIO()):
            results.append(sorted(tuple(r) for r in job(spark, sf001).collect()))
    assert results[0] == results[1] == results[2]
