"""Streaming word counts.

* ``start_running_counts``: one output row per token in arrival order (seq,
  then position in the line) with the word's running count. Every micro-batch
  numbers its tokens per word with the skew-safe numbering, adds the totals the
  earlier batches left, and stores the new totals; all of it in Spark SQL.
* ``start_word_totals``: a running total per word (no expiry) kept in Spark's
  state store and emitted as updates every micro-batch; with ``dedupe_key``
  redelivered lines (same key) count once, also across restarts, because the
  seen keys live in the checkpointed state.
"""

from __future__ import annotations

from typing import TextIO

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quarry.functions.text import space_tokens
from quarry.operators.ranking import rank_within_groups
from quarry.streaming.sinks import BatchLog, latest_log, start_batches

RUNNING_SCHEMA = "word string, running_count bigint, seq bigint"
TOTALS_SCHEMA = "word string, total bigint"


class RunningCounts:
    """Output rows and per-word totals of a running count, one folder per batch."""

    def __init__(self, path: str, snapshot_every: int | None = 10):
        self.rows = BatchLog(f"{path.rstrip('/')}/rows")
        self.totals = latest_log(f"{path.rstrip('/')}/totals", ["word"], snapshot_every)

    def merge_batch(self, lines: DataFrame, batch_id: int) -> None:
        spark = lines.sparkSession
        tokens = lines.select("seq", F.posexplode(space_tokens("line")).alias("pos", "word"))
        ranked = rank_within_groups(tokens, ["word"], ["seq", "pos"], name="k")
        before = self.totals.latest(spark, ["word"], TOTALS_SCHEMA, before=batch_id)
        seen = ranked.join(before, "word", "left").withColumn("seen", F.coalesce("total", F.lit(0)))
        self.rows.write(seen.select("word", (F.col("seen") + F.col("k")).alias("running_count"), "seq"), batch_id)
        batch_totals = seen.groupBy("word").agg((F.max("seen") + F.max("k")).alias("total"))
        self.totals.write(batch_totals, batch_id)

    def read(self, spark: SparkSession) -> DataFrame:
        return self.rows.read(spark, RUNNING_SCHEMA).drop("batch_id")


def start_running_counts(lines: DataFrame, path: str, checkpoint: str, available_now: bool = True,
                         snapshot_every: int | None = 10) -> StreamingQuery:
    """Number every token of a stream of (seq, line) rows with its word's running count."""
    counts = RunningCounts(path, snapshot_every)
    return start_batches(lines.select("seq", "line"), counts.merge_batch, checkpoint, "append", available_now)


def read_running_counts(spark: SparkSession, path: str) -> DataFrame:
    """``word``, ``running_count``, ``seq`` written by ``start_running_counts``."""
    return RunningCounts(path).read(spark)


def word_totals(lines: DataFrame, dedupe_key: str | None = None) -> DataFrame:
    """Streaming ``word``, ``count`` (update mode) for lines with ``line``."""
    if dedupe_key:
        lines = lines.dropDuplicates([dedupe_key])
    words = lines.select(F.explode(space_tokens("line")).alias("word"))
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def start_word_totals(
    lines: DataFrame,
    path: str,
    checkpoint: str,
    dedupe_key: str | None = None,
    out: TextIO | None = None,
    available_now: bool = True,
    snapshot_every: int | None = 10,
) -> StreamingQuery:
    """Keep totals per word; every micro-batch writes the updated totals to a
    ``BatchLog`` at ``path`` and, when ``out`` is given, prints them there as
    ``(word,count)`` lines, streamed to the driver one partition at a time."""
    log = latest_log(path, ["word"], snapshot_every)

    def handle(updates: DataFrame, batch_id: int) -> None:
        log.write(updates, batch_id)
        if out is not None:
            written = log.read(updates.sparkSession, "word string, count bigint").where(F.col("batch_id") == batch_id)
            for row in written.toLocalIterator():
                out.write(f"({row['word']},{row['count']})\n")
            out.flush()

    return start_batches(word_totals(lines, dedupe_key), handle, checkpoint, "update", available_now)


def read_word_totals(spark: SparkSession, path: str) -> DataFrame:
    """The current total of every word from a ``start_word_totals`` output."""
    return latest_log(path, ["word"]).latest(spark, ["word"], "word string, count bigint")
