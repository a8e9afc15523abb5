"""Mobile traffic log: parsing, per-phone totals, ranking and prefix routing.

A log line has eleven TAB-separated fields: ts_ms, phone, station, ip, host,
url_category, up_packets, down_packets, up_bytes, down_bytes, status. The
packet and byte counters (fields 6-9) must be signed 32-bit integers written as
an optional sign and ASCII digits; other fields are carried unchecked. Sums are
64-bit, so they never wrap.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.functions.parse import evaluate_once, fields_without_trailing_empties, parse_int32, parse_int64
from quarry.operators.ranking import global_position, top_n

COUNTERS = ["up_packets", "down_packets", "up_bytes", "down_bytes"]
_TEXT_FIELDS = ["phone", "station", "ip", "host", "url_category"]
MIN_FIELDS = 10

# Phone prefixes that get their own output, in bucket order; others go to the last bucket.
PHONE_PREFIXES = ["135", "136", "137"]

# Idle time that ends a session, in milliseconds.
IDLE_MS = 30 * 60 * 1000


def parse_flow_lines(log: DataFrame, line_col: str = "line", keep: Sequence[str] = ("log_file", "line_no")) -> DataFrame:
    """Typed fields of every log line plus ``reason`` (null for a valid line).

    ``reason`` is ``too_few_fields`` when fewer than ten fields remain after
    dropping trailing empty ones, else ``bad_counter`` when a counter is not a
    32-bit integer.
    """
    fields = fields_without_trailing_empties(F.col(line_col), "\t")
    parsed = evaluate_once(log, keep, fields, "_f")
    f = F.col("_f")
    counters = {name: parse_int32(F.get(f, 6 + i)) for i, name in enumerate(COUNTERS)}
    bad_counter = None
    for c in counters.values():
        bad_counter = c.isNull() if bad_counter is None else (bad_counter | c.isNull())
    reason = F.when(F.size(f) < MIN_FIELDS, F.lit("too_few_fields")).when(bad_counter, F.lit("bad_counter"))
    return parsed.select(
        *keep,
        parse_int64(F.get(f, 0)).alias("ts_ms"),
        *[F.get(f, 1 + i).alias(name) for i, name in enumerate(_TEXT_FIELDS)],
        *[c.alias(name) for name, c in counters.items()],
        parse_int32(F.get(f, 10)).alias("status"),
        reason.alias("reason"),
    )


def load_flow_log(log: DataFrame, line_col: str = "line", keep: Sequence[str] = ("log_file", "line_no")) -> DataFrame:
    """Valid log lines as typed records (repeated lines kept)."""
    return parse_flow_lines(log, line_col, keep).where(F.col("reason").isNull()).drop("reason")


def flow_rejects(log: DataFrame, line_col: str = "line", keep: Sequence[str] = ("log_file", "line_no")) -> DataFrame:
    """The lines set aside, with ``reason``."""
    return (
        parse_flow_lines(log, line_col, keep)
        .where(F.col("reason").isNotNull())
        .select(*keep, "reason")
    )


def parse_timed_lines(log: DataFrame, keep: Sequence[str] = ("log_file", "line_no")) -> DataFrame:
    """``ts_ms``, ``phone``, the counters and ``reason`` of every line; unlike in ``parse_flow_lines``, a line without a
    time of 1 to 18 digits is invalid too (``bad_time``)."""
    f = F.col("_f")
    parsed = evaluate_once(log, keep, fields_without_trailing_empties(F.col("line"), "\t"), "_f")
    counters = [parse_int32(F.get(f, 6 + i)).alias(name) for i, name in enumerate(COUNTERS)]
    time = F.when(F.get(f, 0).rlike(r"\A[0-9]{1,18}\z"), parse_int64(F.get(f, 0))).alias("ts_ms")
    typed = parsed.select(*keep, F.size(f).alias("fields"), time, F.get(f, 1).alias("phone"), *counters)
    bad_counter = F.exists(F.array(*COUNTERS), lambda c: c.isNull())
    reason = (
        F.when(F.col("fields") < MIN_FIELDS, "too_few_fields").when(bad_counter, "bad_counter").when(F.col("ts_ms").isNull(), "bad_time")
    )
    return typed.withColumn("reason", reason).drop("fields")


def phone_sessions(records: DataFrame, idle_ms: int = IDLE_MS) -> DataFrame:
    """Each phone's records cut wherever nothing happened for more than ``idle_ms``.

    One row per session: ``phone``, ``start_ms``, ``end_ms``, ``records`` and the summed counters. Records within
    one ``idle_ms`` long stretch of the clock are always of one session, so they are added up first, in every
    task. However many records a phone has, only one row per stretch is left of it to be put in order.
    """
    sums = [F.sum(F.col(name).cast("bigint")).alias(name) for name in COUNTERS]
    stretches = records.groupBy("phone", F.floor(F.col("ts_ms") / idle_ms).alias("stretch")).agg(
        F.min("ts_ms").alias("start_ms"), F.max("ts_ms").alias("end_ms"), F.count(F.lit(1)).alias("records"), *sums
    )
    in_time = Window.partitionBy("phone").orderBy("start_ms")
    idle = F.col("start_ms") - F.lag("end_ms").over(in_time)
    numbered = stretches.withColumn("cut", F.when(idle > idle_ms, 1).otherwise(0)).withColumn("session", F.sum("cut").over(in_time))
    return (
        numbered.groupBy("phone", "session")
        .agg(F.min("start_ms").alias("start_ms"), F.max("end_ms").alias("end_ms"), *[F.sum(c).alias(c) for c in ("records", *COUNTERS)])
        .drop("session")
    )


def phone_counters(log: DataFrame, line_col: str = "line") -> DataFrame:
    """``phone`` and the four counters of each valid line (the minimal parse for totals)."""
    fields = fields_without_trailing_empties(F.col(line_col), "\t")
    f = F.col("_f")
    counters = [parse_int32(F.get(f, 6 + i)).alias(name) for i, name in enumerate(COUNTERS)]
    parsed = evaluate_once(log, [], fields, "_f").where(F.size(f) >= MIN_FIELDS).select(
        F.get(f, 1).alias("phone"), *counters
    )
    ok = None
    for name in COUNTERS:
        ok = F.col(name).isNotNull() if ok is None else (ok & F.col(name).isNotNull())
    return parsed.where(ok)


def flow_totals(records: DataFrame) -> DataFrame:
    """Per-phone sums of the four counters as BIGINT."""
    return records.groupBy("phone").agg(*[F.sum(F.col(c).cast("bigint")).alias(c) for c in COUNTERS])


def prefix_bucket(phone: Column, prefixes: Sequence[str] = PHONE_PREFIXES) -> Column:
    """Index of the prefix ``phone`` starts with (its first three characters), else len(prefixes)."""
    head = F.substring(phone, 1, 3)
    expr = None
    for i, p in enumerate(prefixes):
        expr = F.when(head == p, F.lit(i)) if expr is None else expr.when(head == p, F.lit(i))
    return expr.otherwise(F.lit(len(prefixes))).cast("int")


def with_prefix_bucket(totals: DataFrame, prefixes: Sequence[str] = PHONE_PREFIXES) -> DataFrame:
    return totals.withColumn("bucket", prefix_bucket(F.col("phone"), prefixes))


def flow_ranking(totals: DataFrame) -> DataFrame:
    """All phones numbered by ``up_packets`` descending, ties by phone ascending."""
    return global_position(totals, [F.col("up_packets").desc(), F.col("phone").asc()])


def flow_ranking_drop_ties(totals: DataFrame) -> DataFrame:
    """One phone per distinct ``up_packets`` total (the smallest phone), numbered
    by ``up_packets`` descending."""
    rest = [c for c in COUNTERS if c != "up_packets"]
    kept = totals.groupBy("up_packets").agg(F.min(F.struct("phone", *rest)).alias("_k"))
    flat = kept.select(F.col("_k.phone").alias("phone"), "up_packets", *[F.col(f"_k.{c}").alias(c) for c in rest])
    return global_position(flat.select("phone", *COUNTERS), [F.col("up_packets").desc()])


def bucket_summary(routed: DataFrame) -> DataFrame:
    """Per bucket: number of phones and the sums of the four totals."""
    return routed.groupBy("bucket").agg(
        F.count(F.lit(1)).alias("phones"), *[F.sum(c).cast("bigint").alias(c) for c in COUNTERS]
    )


def top_phones_by_volume(totals: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` phones with the largest up plus down volume."""
    volume = totals.select("phone", (F.col("up_bytes") + F.col("down_bytes")).alias("total_bytes"))
    ranked = top_n(volume, [F.col("total_bytes").desc(), F.col("phone").asc()], n)
    return ranked.select("position", "phone", "total_bytes")


def summary_line() -> Column:
    """``phone<TAB>up_packets<TAB>down_packets<TAB>up_bytes<TAB>down_bytes``."""
    return F.concat_ws("\t", F.col("phone"), *[F.col(c).cast("string") for c in COUNTERS]).alias("line")


def parse_summary_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Read the per-phone summary text back: phone and four BIGINT totals."""
    f = F.split(F.col(line_col), "\t", -1)
    return lines.select(F.get(f, 0).alias("phone"), *[F.get(f, 1 + i).cast("bigint").alias(c) for i, c in enumerate(COUNTERS)])
