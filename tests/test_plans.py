"""Physical-plan properties that matter at scale."""

import contextlib
import io

from quarry.operators import cells as C
from quarry.operators import orders as O
from quarry.operators import text as T
from quarry.operators import traffic as TR
from quarry.plans import cell_jobs, lookup_jobs, order_jobs, text_jobs, traffic_jobs
from quarry.sources.tables import read_table

PYTHON_NODES = ("MapInPandas", "ArrowEvalPython", "BatchEvalPython", "FlatMapGroupsInPandas", "PythonUDF")


def plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_key_range_and_table_filters_reach_the_scan(spark, sf001):
    text = plan(C.scan_range(read_table(spark, sf001, "wide_cells"), "campus:student", "1", "2"))
    pushed = [line for line in text.splitlines() if "PushedFilters" in line]
    assert pushed and all(k in pushed[0] for k in ("table_name", "rowkey"))
    assert "GreaterThanOrEqual(rowkey,1)" in pushed[0] and "LessThan(rowkey,2)" in pushed[0]


def test_totals_read_only_the_line_column(spark, sf001):
    text = plan(TR.flow_totals(TR.phone_counters(read_table(spark, sf001, "traffic_log"))))
    assert "ReadSchema: struct<line:string>" in text
    assert "partial_sum" in text


def test_word_count_combines_before_the_shuffle(spark, sf001):
    text = plan(T.word_count(read_table(spark, sf001, "corpus_lines")))
    assert "partial_count" in text and "ReadSchema: struct<line:string>" in text


def test_top_lines_limit_groups_before_the_shuffle(spark, sf001):
    lines = O.load_order_lines(read_table(spark, sf001, "order_log"))
    text = plan(O.top_lines_per_order(lines))
    assert text.count("WindowGroupLimit") >= 2  # partial before the exchange, final after it


def test_top_phones_is_a_distributed_top_n(spark, sf001):
    text = plan(TR.top_phones_by_volume(TR.flow_totals(TR.phone_counters(read_table(spark, sf001, "traffic_log")))))
    assert "TakeOrderedAndProject" in text


def test_row_deletes_use_a_join_not_a_window(spark, sf001):
    text = plan(C.apply_changes(read_table(spark, sf001, "wide_cells"), read_table(spark, sf001, "cell_mutations"),
                                read_table(spark, sf001, "cell_families")))
    assert "LeftAnti" in text
    assert "Window" not in text


def test_table_jobs_run_without_python_workers(spark, sf001):
    jobs = [
        text_jobs.term_frequency, text_jobs.inverted_index_files, text_jobs.top_terms_per_file,
        traffic_jobs.traffic_bucket_summary, traffic_jobs.traffic_top_phones, traffic_jobs.traffic_log_validation,
        order_jobs.lineitem_top3_lines, cell_jobs.cells_snapshot_as_of, cell_jobs.cells_wide_rows,
        cell_jobs.cells_count_rows, cell_jobs.cell_mutation_validation, lookup_jobs.name_lookup_job,
    ]
    for job in jobs:
        text = plan(job(spark, sf001))
        assert not any(node in text for node in PYTHON_NODES), job.__name__


def test_hash_bucket_is_computed_in_the_jvm(spark):
    df = spark.createDataFrame([("order_001",)], "order_id string")
    text = plan(O.with_order_bucket(df))
    assert "reflect" in text and not any(node in text for node in PYTHON_NODES)
    assert [r["bucket"] for r in O.with_order_bucket(df).collect()] == [2]
