"""Per-phone traffic totals over a stream of log lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from quarry.operators import traffic as TR
from quarry.streaming.sinks import latest_log, start_append, start_batches

TOTALS_SCHEMA = "phone string, up_packets bigint, down_packets bigint, up_bytes bigint, down_bytes bigint"


def start_traffic_totals(log: DataFrame, path: str, checkpoint: str, available_now: bool = True,
                         snapshot_every: int | None = 10) -> StreamingQuery:
    """Keep 64-bit totals per phone over valid lines; each micro-batch writes the
    phones it changed to a ``BatchLog`` at ``path``."""
    totals = TR.flow_totals(TR.phone_counters(log))
    log_out = latest_log(path, ["phone"], snapshot_every)
    return start_batches(totals, log_out.write, checkpoint, "update", available_now)


def start_traffic_rejects(log: DataFrame, path: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Append the invalid lines (log_file, line_no, reason) as they arrive."""
    return start_append(TR.flow_rejects(log), path, checkpoint, available_now)


def read_traffic_totals(spark: SparkSession, path: str) -> DataFrame:
    return latest_log(path, ["phone"]).latest(spark, ["phone"], TOTALS_SCHEMA)
