"""Sinks shared by the streaming jobs.

``BatchLog`` is a folder with one sub-folder per micro-batch
(``batch_id=N``). A batch is written with overwrite, so a batch replayed after
a restart replaces its own files and is never counted twice. For update-mode
aggregations each batch holds the new values of the keys it changed, and the
current table is the row of each key from its latest batch. A batch that
builds on earlier state reads only the batches before its own id, so replaying
it reproduces the same output.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

BATCH = "batch_id"


class BatchLog:
    """Per-batch folders plus optional snapshots.

    With ``snapshot_every`` and ``compact``, every ``snapshot_every``-th batch
    also writes ``compact`` of everything up to it into ``_snapshots/upto=N``
    (a folder Spark's reader of the log skips). Reads then start from the newest
    snapshot before the requested batch and add only the batches after it, so
    the work per micro-batch does not grow with the age of the stream. Older
    batch folders are left in place.
    """

    def __init__(self, path: str, snapshot_every: int | None = None,
                 compact: Callable[[DataFrame], DataFrame] | None = None):
        self.path = path.rstrip("/")
        self.snapshot_every = snapshot_every
        self.compact = compact

    def write(self, df: DataFrame, batch_id: int) -> None:
        df.write.mode("overwrite").parquet(f"{self.path}/{BATCH}={batch_id}")
        every = self.snapshot_every
        if every and self.compact is not None and batch_id > 0 and batch_id % every == 0:
            ddl = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema.fields)
            rows = self.read(df.sparkSession, ddl, before=batch_id + 1)
            self.compact(rows).write.mode("overwrite").parquet(f"{self.path}/_snapshots/upto={batch_id}")

    def _newest_snapshot(self, before: int | None) -> int | None:
        from pyarrow import fs as pafs

        from quarry.sources.files import filesystem

        fsys, inner = filesystem(f"{self.path}/_snapshots")
        try:
            infos = fsys.get_file_info(pafs.FileSelector(inner, recursive=False))
        except (FileNotFoundError, OSError):
            return None
        done = []
        for info in infos:
            name = info.path.rsplit("/", 1)[-1]
            if info.type == pafs.FileType.Directory and name.startswith("upto="):
                upto = int(name[len("upto="):])
                marker = fsys.get_file_info(f"{info.path}/_SUCCESS")
                if marker.type == pafs.FileType.File and (before is None or upto < before):
                    done.append(upto)
        return max(done) if done else None

    def read(self, spark: SparkSession, schema: str, before: int | None = None) -> DataFrame:
        """All rows written so far (with ``batch_id``); with ``before``, only those
        of earlier batches. A log that has no batch yet reads as empty."""
        full = f"{schema}, {BATCH} bigint"
        snap = self._newest_snapshot(before) if self.compact is not None else None
        if before is None or snap is None:
            rows = self._batches(spark, full, [self.path])
            rows = rows if before is None else rows.where(F.col(BATCH) < before)
            rows = rows if snap is None else rows.where(F.col(BATCH) > snap)
        else:
            # Batch ids have no gaps, so the folders after the snapshot are known by name.
            rows = self._batches(spark, full, [f"{self.path}/{BATCH}={i}" for i in range(snap + 1, before)])
        if snap is None:
            return rows
        base = spark.read.schema(schema).parquet(f"{self.path}/_snapshots/upto={snap}")
        return rows.unionByName(base.withColumn(BATCH, F.lit(snap).cast("bigint")))

    def _batches(self, spark: SparkSession, schema: str, paths: list[str]) -> DataFrame:
        """Rows of some batch folders; only a log that doesn't exist yet counts as empty."""
        if not paths:
            return spark.createDataFrame([], schema)
        try:
            return spark.read.schema(schema).option("basePath", self.path).parquet(*paths)
        except AnalysisException as error:
            if paths != [self.path] or error.getCondition() != "PATH_NOT_FOUND":
                raise
            return spark.createDataFrame([], schema)

    def latest(self, spark: SparkSession, key: Sequence[str], schema: str, before: int | None = None) -> DataFrame:
        """The rows of each key from the latest batch that wrote the key (before
        batch ``before`` when given)."""
        return latest_rows(self.read(spark, schema, before), key)


def latest_rows(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """The rows of each key that carry its highest ``batch_id`` (without that column)."""
    newest = rows.groupBy(*key).agg(F.max(BATCH).alias("_newest"))
    return (
        rows.join(newest, [*key], "inner")
        .where(F.col(BATCH) == F.col("_newest"))
        .drop(BATCH, "_newest")
    )


def latest_log(path: str, key: Sequence[str], snapshot_every: int | None = 10) -> BatchLog:
    """A ``BatchLog`` of per-key updates whose snapshots keep each key's latest rows."""
    return BatchLog(path, snapshot_every, lambda rows: latest_rows(rows, key))


def start_batches(
    stream: DataFrame,
    handle: Callable[[DataFrame, int], None],
    checkpoint: str,
    output_mode: str = "update",
    available_now: bool = True,
    name: str | None = None,
) -> StreamingQuery:
    """Start ``stream`` with ``handle(batch_df, batch_id)`` for every micro-batch.

    With ``available_now`` the query processes what is available (in as many
    micro-batches as the source limits allow) and stops; otherwise it runs until
    stopped.
    """
    writer = stream.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint).foreachBatch(handle)
    if name:
        writer = writer.queryName(name)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="5 seconds")
    return writer.start()


def start_append(
    stream: DataFrame, path: str, checkpoint: str, available_now: bool = True, partition_by: Sequence[str] = ()
) -> StreamingQuery:
    """Append ``stream`` to a Parquet folder; the file sink's log makes every
    micro-batch land exactly once, also across restarts."""
    writer = stream.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="5 seconds")
    return writer.start(path)


