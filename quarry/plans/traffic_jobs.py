"""Traffic-log jobs: per-phone totals, rankings, prefix routing and reports.

The totals job writes its per-phone summary as ``phone<TAB>four totals`` text;
the ranking and routing jobs read that summary back, as a chain of separate
jobs would. ``traffic_report_chain`` runs all three and returns one row per
phone with its totals, rank and bucket.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import traffic as TR
from quarry.operators.ranking import first_per_key
from quarry.plans.common import materialize, output_dir, write_rejects, write_routed_text
from quarry.sources.files import text_tree_in_order
from quarry.sources.tables import read_table
from quarry.sources.text import read_lines

LOG = "traffic_log"


def _log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, LOG)


def load_flow_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid log lines as typed records; invalid ones are written aside with their reason."""
    log = _log(spark, data_dir)
    write_rejects(TR.flow_rejects(log), "traffic-rejects")
    return TR.load_flow_log(log)


def traffic_log_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every log line that the traffic jobs set aside, with the reason."""
    return TR.flow_rejects(_log(spark, data_dir))


def _totals(log: DataFrame) -> DataFrame:
    return TR.flow_totals(TR.phone_counters(log))


def _write_summary(totals: DataFrame, path: str) -> str:
    totals.select(TR.summary_line()).write.mode("errorifexists").text(path)
    return path


def _run_totals(log: DataFrame, keep: tuple[str, ...] = ("log_file", "line_no")) -> tuple[DataFrame, str]:
    """Totals per phone, with rejects and the text summary written; returns
    (totals, summary folder)."""
    write_rejects(TR.flow_rejects(log, keep=keep), "traffic-rejects")
    totals = materialize(_totals(log), "traffic-totals")
    path = _write_summary(totals, output_dir(log.sparkSession, "traffic-summary", None))
    return totals, path


def traffic_totals_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-phone sums of packets and volume, up and down, over valid lines."""
    totals, _ = _run_totals(_log(spark, data_dir))
    return totals


def _summary(spark: SparkSession, path: str) -> DataFrame:
    return TR.parse_summary_lines(read_lines(spark, path))


def _write_ranking(ranked: DataFrame, spark: SparkSession, label: str) -> str:
    """Write summary lines in rank order. The numbered rows come straight from
    ``global_position``, which leaves them range-partitioned and sorted, so the
    part files are already in rank order and no second sort is needed."""
    path = output_dir(spark, label, None)
    ranked.select(TR.summary_line()).write.mode("errorifexists").text(path)
    return path


def traffic_ranking_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every phone numbered by upstream packets descending (ties by phone),
    computed from the written summary and written in rank order."""
    _, summary = _run_totals(_log(spark, data_dir))
    ranked = TR.flow_ranking(_summary(spark, summary))
    _write_ranking(ranked, spark, "traffic-ranking-text")
    return ranked


def traffic_ranking_drop_ties_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """One phone (the smallest) per distinct upstream packet total, in rank order."""
    _, summary = _run_totals(_log(spark, data_dir))
    ranked = TR.flow_ranking_drop_ties(_summary(spark, summary))
    _write_ranking(ranked, spark, "traffic-ranking-ties-text")
    return ranked


def _write_routed(routed: DataFrame, spark: SparkSession) -> str:
    return write_routed_text(routed, TR.summary_line(), "bucket", ["phone"], output_dir(spark, "traffic-routed", None))


def traffic_prefix_routed_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The summary split into four outputs by phone prefix (135, 136, 137, other)."""
    _, summary = _run_totals(_log(spark, data_dir))
    routed = materialize(TR.with_prefix_bucket(_summary(spark, summary)), "traffic-routed-rows")
    _write_routed(routed, spark)
    return routed


def traffic_report_chain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Totals, full ranking and prefix routing, each written as its own output."""
    return _report(_log(spark, data_dir))


def traffic_report_folder(spark: SparkSession, root: str) -> DataFrame:
    """The same report from a folder tree of raw log files, hidden and nested ones included."""
    return _report(text_tree_in_order(spark, root).withColumnRenamed("rel_path", "log_file"), ("log_file", "line"))


def _report(log: DataFrame, keep: tuple[str, ...] = ("log_file", "line_no")) -> DataFrame:
    spark = log.sparkSession
    _, summary = _run_totals(log, keep)
    report = TR.with_prefix_bucket(TR.flow_ranking(_summary(spark, summary)))
    _write_ranking(report, spark, "traffic-report-ranking")
    _write_routed(report, spark)
    return report


def traffic_bucket_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per prefix bucket: number of phones and summed totals."""
    return TR.bucket_summary(TR.with_prefix_bucket(_totals(_log(spark, data_dir))))


def traffic_top_phones(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` phones with the largest up plus down volume."""
    return TR.top_phones_by_volume(_totals(_log(spark, data_dir)), n)


def traffic_host_category_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Packets and bytes per url category and phone-prefix bucket."""
    records = TR.with_prefix_bucket(TR.load_flow_log(_log(spark, data_dir)))
    sums = [F.sum(name).cast("bigint").alias(name) for name in TR.COUNTERS]
    return records.groupBy("url_category", "bucket").agg(*sums)


def traffic_sessions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each phone's traffic cut into sessions wherever it was idle for more than half an hour, with the totals of each;
    lines without a usable time are set aside like other invalid ones."""
    parsed = TR.parse_timed_lines(_log(spark, data_dir))
    write_rejects(parsed.where("reason is not null").select("log_file", "line_no", "reason"), "session-rejects")
    return TR.phone_sessions(parsed.where("reason is null"))


def traffic_first_record_per_phone(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first valid record of every phone in file and line order, unsummed, with its
    prefix bucket; each bucket is also written as an output of its own."""
    columns = ["phone", "log_file", "line_no", *TR.COUNTERS]
    records = TR.load_flow_log(_log(spark, data_dir)).select(*columns)
    first = first_per_key(records, ["phone"], ["log_file", "line_no"])
    routed = materialize(TR.with_prefix_bucket(first), "traffic-first-records")
    _write_routed(routed, spark)
    return routed.select(*columns, "bucket")


# The same results stated in SQL (DuckDB dialect); the tests compare the jobs with them.

_FIELDS_SQL = """
SELECT log_file, line_no, line,
       CASE WHEN line = '' THEN ['']
            WHEN regexp_replace(line, '\\t+$', '') = '' THEN []::VARCHAR[]
            ELSE string_split(regexp_replace(line, '\\t+$', ''), chr(9)) END AS f
FROM traffic_log
"""


def _int32_sql(e: str) -> str:
    return (f"CASE WHEN regexp_full_match(coalesce({e}, ''), '[+-]?[0-9]+') "
            f"THEN TRY_CAST(TRY_CAST({e} AS HUGEINT) AS INTEGER) END")


_PARSED_SQL = f"""
SELECT log_file, line_no, f[1] AS ts, f[2] AS phone, len(f) AS n,
       {_int32_sql('f[7]')} AS up_packets, {_int32_sql('f[8]')} AS down_packets,
       {_int32_sql('f[9]')} AS up_bytes, {_int32_sql('f[10]')} AS down_bytes
FROM ({_FIELDS_SQL})
"""

_VALID_SQL = f"""
SELECT * FROM ({_PARSED_SQL}) WHERE n >= 10 AND up_packets IS NOT NULL AND down_packets IS NOT NULL
  AND up_bytes IS NOT NULL AND down_bytes IS NOT NULL
"""

TRAFFIC_TOTALS_SQL = f"""
SELECT phone, sum(up_packets)::BIGINT AS up_packets, sum(down_packets)::BIGINT AS down_packets,
       sum(up_bytes)::BIGINT AS up_bytes, sum(down_bytes)::BIGINT AS down_bytes
FROM ({_VALID_SQL}) GROUP BY phone
"""

TRAFFIC_LOG_VALIDATION_SQL = f"""
SELECT log_file, line_no, CASE WHEN n < 10 THEN 'too_few_fields' ELSE 'bad_counter' END AS reason
FROM ({_PARSED_SQL})
WHERE n < 10 OR up_packets IS NULL OR down_packets IS NULL OR up_bytes IS NULL OR down_bytes IS NULL
"""

_BUCKET_SQL = ("CASE substr(phone, 1, 3) WHEN '135' THEN 0 WHEN '136' THEN 1 WHEN '137' THEN 2 "
               "ELSE 3 END::INTEGER")

TRAFFIC_RANKING_SQL = f"""
SELECT *, row_number() OVER (ORDER BY up_packets DESC, phone)::BIGINT AS position
FROM ({TRAFFIC_TOTALS_SQL})
"""

TRAFFIC_RANKING_DROP_TIES_SQL = f"""
SELECT phone, up_packets, down_packets, up_bytes, down_bytes,
       row_number() OVER (ORDER BY up_packets DESC)::BIGINT AS position
FROM (SELECT *, row_number() OVER (PARTITION BY up_packets ORDER BY phone) AS k
      FROM ({TRAFFIC_TOTALS_SQL})) WHERE k = 1
"""

TRAFFIC_PREFIX_ROUTED_SQL = f"SELECT *, {_BUCKET_SQL} AS bucket FROM ({TRAFFIC_TOTALS_SQL})"

TRAFFIC_REPORT_CHAIN_SQL = f"SELECT *, {_BUCKET_SQL} AS bucket FROM ({TRAFFIC_RANKING_SQL})"

TRAFFIC_BUCKET_SUMMARY_SQL = f"""
SELECT bucket, count(*)::BIGINT AS phones, sum(up_packets)::BIGINT AS up_packets,
       sum(down_packets)::BIGINT AS down_packets, sum(up_bytes)::BIGINT AS up_bytes,
       sum(down_bytes)::BIGINT AS down_bytes
FROM ({TRAFFIC_PREFIX_ROUTED_SQL}) GROUP BY bucket
"""

TRAFFIC_TOP_PHONES_SQL = f"""
SELECT position::INTEGER AS position, phone, total_bytes FROM (
  SELECT phone, (up_bytes + down_bytes)::BIGINT AS total_bytes,
         row_number() OVER (ORDER BY up_bytes + down_bytes DESC, phone) AS position
  FROM ({TRAFFIC_TOTALS_SQL})) WHERE position <= 10
"""

LOAD_FLOW_LOG_SQL = f"""
SELECT log_file, line_no,
       CASE WHEN regexp_full_match(coalesce(f[1], ''), '[+-]?[0-9]+') THEN TRY_CAST(f[1] AS BIGINT) END AS ts_ms,
       f[2] AS phone, f[3] AS station, f[4] AS ip, f[5] AS host, f[6] AS url_category,
       {_int32_sql('f[7]')} AS up_packets, {_int32_sql('f[8]')} AS down_packets,
       {_int32_sql('f[9]')} AS up_bytes, {_int32_sql('f[10]')} AS down_bytes,
       {_int32_sql('f[11]')} AS status
FROM ({_FIELDS_SQL})
WHERE len(f) >= 10 AND {_int32_sql('f[7]')} IS NOT NULL AND {_int32_sql('f[8]')} IS NOT NULL
  AND {_int32_sql('f[9]')} IS NOT NULL AND {_int32_sql('f[10]')} IS NOT NULL
"""

_BUCKET_SQL = "CASE left(phone, 3) WHEN '135' THEN 0 WHEN '136' THEN 1 WHEN '137' THEN 2 ELSE 3 END::INTEGER"

TRAFFIC_HOST_CATEGORY_SQL = f"""
SELECT url_category, {_BUCKET_SQL} AS bucket, sum(up_packets)::BIGINT AS up_packets,
       sum(down_packets)::BIGINT AS down_packets, sum(up_bytes)::BIGINT AS up_bytes, sum(down_bytes)::BIGINT AS down_bytes
FROM ({LOAD_FLOW_LOG_SQL}) GROUP BY ALL
"""

TRAFFIC_FIRST_RECORD_SQL = f"""
SELECT phone, log_file, line_no, up_packets, down_packets, up_bytes, down_bytes, {_BUCKET_SQL} AS bucket
FROM ({LOAD_FLOW_LOG_SQL})
QUALIFY row_number() OVER (PARTITION BY phone ORDER BY log_file, line_no) = 1
"""

TRAFFIC_SESSIONS_SQL = f"""
SELECT phone, min(t)::BIGINT AS start_ms, max(t)::BIGINT AS end_ms, count(*)::BIGINT AS records,
       sum(up_packets)::BIGINT AS up_packets, sum(down_packets)::BIGINT AS down_packets,
       sum(up_bytes)::BIGINT AS up_bytes, sum(down_bytes)::BIGINT AS down_bytes
FROM (SELECT *, sum(CASE WHEN t - before > {TR.IDLE_MS} THEN 1 ELSE 0 END) OVER (PARTITION BY phone ORDER BY t) AS session
      FROM (SELECT *, lag(t) OVER (PARTITION BY phone ORDER BY t) AS before
            FROM (SELECT *, ts::BIGINT AS t FROM ({_VALID_SQL}) WHERE regexp_full_match(ts, '[0-9]{{1,18}}'))))
GROUP BY phone, session
"""
