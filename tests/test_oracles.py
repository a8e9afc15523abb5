"""Every table job compared with the same result stated in SQL and run by DuckDB
on the same tables.

Runs at sf0.01 and on the small table copy with nulls, repeated rows and
repeated keys.
"""

import contextlib
import io

import pytest

from quarry.plans import cell_jobs as c
from quarry.plans import lookup_jobs as l
from quarry.plans import order_jobs as o
from quarry.plans import text_jobs as t
from quarry.plans import traffic_jobs as tr
from tests.compare import diff, duck, duck_rows, spark_rows

CASES = [
    (t.word_count_job, t.WORD_COUNT_SQL),
    (t.word_count_combiner_job, t.WORD_COUNT_SQL),
    (t.word_count_print_job, t.WORD_COUNT_SQL),
    (t.word_count_length_routed_job, t.WORD_COUNT_ROUTED_SQL),
    (t.term_frequency, t.TERM_FREQUENCY_SQL),
    (t.inverted_index_job, t.INVERTED_INDEX_SQL),
    (t.inverted_index_files, t.INVERTED_INDEX_FILES_SQL),
    (t.index_word_weights_job, t.WORD_WEIGHTS_SQL),
    (t.top_terms_per_file, t.TOP_TERMS_PER_FILE_SQL),
    (t.index_term_lookup, t.INDEX_TERM_LOOKUP_SQL),
    (t.documents_word_count, t.DOCUMENTS_WORD_COUNT_SQL),
    (t.documents_inverted_index, t.DOCUMENTS_INVERTED_INDEX_SQL),
    (tr.load_flow_log, tr.LOAD_FLOW_LOG_SQL),
    (tr.traffic_log_validation, tr.TRAFFIC_LOG_VALIDATION_SQL),
    (tr.traffic_totals_job, tr.TRAFFIC_TOTALS_SQL),
    (tr.traffic_ranking_job, tr.TRAFFIC_RANKING_SQL),
    (tr.traffic_ranking_drop_ties_job, tr.TRAFFIC_RANKING_DROP_TIES_SQL),
    (tr.traffic_prefix_routed_job, tr.TRAFFIC_PREFIX_ROUTED_SQL),
    (tr.traffic_report_chain, tr.TRAFFIC_REPORT_CHAIN_SQL),
    (tr.traffic_bucket_summary, tr.TRAFFIC_BUCKET_SUMMARY_SQL),
    (tr.traffic_sessions_job, tr.TRAFFIC_SESSIONS_SQL),
    (tr.traffic_top_phones, tr.TRAFFIC_TOP_PHONES_SQL),
    (tr.traffic_host_category_totals, tr.TRAFFIC_HOST_CATEGORY_SQL),
    (tr.traffic_first_record_per_phone, tr.TRAFFIC_FIRST_RECORD_SQL),
    (o.load_order_lines, o.LOAD_ORDER_LINES_SQL),
    (o.order_lines_sorted, o.ORDER_LINES_SORTED_SQL),
    (o.order_top3_job, o.ORDER_TOP3_SQL),
    (o.lineitem_top3_lines, o.LINEITEM_TOP3_SQL),
    (o.pair_sort_job, o.PAIR_SORT_SQL),
    (c.cells_scan, c.CELLS_SCAN_SQL),
    (c.cells_scan_column, c.CELLS_SCAN_COLUMN_SQL),
    (c.cells_scan_range, c.CELLS_SCAN_RANGE_SQL),
    (c.cells_scan_select, c.CELLS_SCAN_SELECT_SQL),
    (c.cells_get_row, c.CELLS_GET_ROW_SQL),
    (c.cells_get_family, c.CELLS_GET_FAMILY_SQL),
    (c.cells_get_cell, c.CELLS_GET_CELL_SQL),
    (c.cells_count_rows, c.CELLS_COUNT_ROWS_SQL),
    (c.cells_delete_rows, c.CELLS_DELETE_ROWS_SQL),
    (c.cells_delete_cell, c.CELLS_DELETE_CELL_SQL),
    (c.cells_put, c.CELLS_PUT_SQL),
    (c.cell_mutation_validation, c.CELL_MUTATION_VALIDATION_SQL),
    (c.cells_apply_changes, c.CELLS_APPLY_CHANGES_SQL),
    (c.cells_change_report_job, c.CELLS_CHANGE_REPORT_SQL),
    (c.cells_snapshot_as_of, c.CELLS_SNAPSHOT_AS_OF_SQL),
    (c.cells_wide_rows, c.CELLS_WIDE_ROWS_SQL),
    (c.customer_to_cells, c.CUSTOMER_TO_CELLS_SQL),
    (c.cells_alter_families, c.CELLS_ALTER_FAMILIES_SQL),
    (c.cells_truncate, c.CELLS_TRUNCATE_SQL),
    (c.table_lifecycle, c.TABLE_LIFECYCLE_SQL),
    (c.namespace_lifecycle, c.NAMESPACE_LIFECYCLE_SQL),
    (l.lookup_latest_names, l.LOOKUP_LATEST_NAMES_SQL),
    (l.name_lookup_job, l.NAME_LOOKUP_SQL),
    (l.text_sink_roundtrip, l.TEXT_SINK_ROUNDTRIP_SQL),
]


@pytest.fixture(scope="module")
def duck_sf(sf001):
    return duck(sf001)


@pytest.fixture(scope="module")
def duck_odd(odd):
    return duck(odd)


def check(spark, folder, con, job, sql):
    with contextlib.redirect_stdout(io.StringIO()):
        got = spark_rows(job(spark, folder))
    want = duck_rows(con, sql)
    assert got == want, diff(want, got)


@pytest.mark.parametrize("job,sql", CASES, ids=[j.__name__ for j, _ in CASES])
def test_matches_sql_statement(spark, sf001, duck_sf, job, sql):
    check(spark, sf001, duck_sf, job, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=[j.__name__ for j, _ in CASES])
def test_matches_sql_statement_on_odd_rows(spark, odd, duck_odd, job, sql):
    check(spark, odd, duck_odd, job, sql)
