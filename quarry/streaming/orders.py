"""The three highest-priced lines of every order, kept up to date over a stream.

Every micro-batch validates its lines (invalid ones are written aside with
their reason), takes the current top lines of the orders it touches from the
earlier batches, and keeps the top ``n`` of both with the same partial-limit
window as the batch job. Ties are broken by (log_file, line_no), so the result
does not depend on arrival order or batch boundaries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quarry.operators import orders as O
from quarry.streaming.sinks import BatchLog, latest_log, start_batches

LINE_COLUMNS = ["order_id", "price", "line", "log_file", "line_no"]
TOP_SCHEMA = "order_id string, price double, line string, log_file string, line_no bigint, position int"
REJECT_SCHEMA = "log_file string, line_no bigint, line string, reason string"


class LiveTopLines:
    def __init__(self, path: str, n: int = O.TOP_LINES, snapshot_every: int | None = 10):
        self.top = latest_log(f"{path.rstrip('/')}/top", ["order_id"], snapshot_every)
        self.rejects = BatchLog(f"{path.rstrip('/')}/rejects")
        self.n = n

    def merge_batch(self, log: DataFrame, batch_id: int) -> None:
        spark = log.sparkSession
        parsed = O.parse_order_lines(log)
        self.rejects.write(parsed.where(F.col("reason").isNotNull()).select("log_file", "line_no", "line", "reason"), batch_id)
        fresh = parsed.where(F.col("reason").isNull()).select(*LINE_COLUMNS)
        touched = fresh.select("order_id").distinct()
        held = self.top.latest(spark, ["order_id"], TOP_SCHEMA, before=batch_id).join(touched, "order_id", "left_semi")
        candidates = held.select(*LINE_COLUMNS).unionByName(fresh)
        self.top.write(O.top_lines_per_order(candidates, self.n), batch_id)

    def read(self, spark: SparkSession) -> DataFrame:
        """Current top lines of every order with their hash bucket."""
        current = self.top.latest(spark, ["order_id"], TOP_SCHEMA)
        return O.with_order_bucket(current.select("order_id", "position", "price", "line"))

    def read_rejects(self, spark: SparkSession) -> DataFrame:
        return self.rejects.read(spark, REJECT_SCHEMA).drop("batch_id")


def start_order_top(log: DataFrame, path: str, checkpoint: str, available_now: bool = True,
                    snapshot_every: int | None = 10) -> StreamingQuery:
    """Keep the top lines of every order over a stream of raw order lines."""
    live = LiveTopLines(path, snapshot_every=snapshot_every)
    return start_batches(log.select("log_file", "line_no", "line"), live.merge_batch, checkpoint, "append", available_now)


def read_order_top(spark: SparkSession, path: str) -> DataFrame:
    return LiveTopLines(path).read(spark)
