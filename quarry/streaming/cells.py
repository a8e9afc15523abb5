"""Applying the wide-column change log as a stream.

The state of a cell (its highest put and highest delete) and of a row (its
highest row delete) are maxima, so merging is order-free and idempotent:
applying a micro-batch twice, in another order, or after a late record with an
old version gives the same table. Each micro-batch validates its records,
writes the invalid ones aside, and merges its valid ones into the stored table
as a state delta in a ``BatchLog``; ``read_cells`` folds the stored base and
all deltas into the current cells; every ``snapshot_every`` batches the folded
state is stored as a snapshot that later reads start from.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quarry.operators import cells as C
from quarry.streaming.sinks import BatchLog, start_batches

STATE_SCHEMA = ("table_name string, rowkey string, family string, qualifier string, "
                "_put struct<version: bigint, value: string>, _del bigint")
ROW_SCHEMA = "table_name string, rowkey string, _rdel bigint"


class StreamedCellTable:
    """A cell table stored as a base state plus one state delta per micro-batch."""

    def __init__(self, root: str, snapshot_every: int | None = 10):
        self.root = root.rstrip("/")
        self.cell_log = BatchLog(f"{self.root}/cell_state", snapshot_every,
                                 lambda rows: C.merge_cell_state(rows.drop("batch_id")))
        self.row_log = BatchLog(f"{self.root}/row_deletes", snapshot_every,
                                lambda rows: C.merge_row_deletes(rows.drop("batch_id")))
        self.rejects = BatchLog(f"{self.root}/rejects")

    def write_base(self, cells: DataFrame) -> None:
        """Store the starting cells as the base state (batch -1)."""
        empty = cells.sparkSession.createDataFrame(
            [], "change_id bigint, table_name string, rowkey string, family string, "
                "qualifier string, value string, version bigint, op string")
        self.cell_log.write(C.cell_state(cells.select(*C.CELL_COLUMNS), empty), -1)
        self.row_log.write(C.row_deletes(empty), -1)

    def merge_batch(self, changes: DataFrame, families: DataFrame, batch_id: int) -> None:
        """Validate one micro-batch and store its state delta (replacing any earlier attempt)."""
        checked = C.validate_changes(changes, families).persist()
        try:
            self.rejects.write(checked.where(F.col("reason").isNotNull()).select("change_id", "reason"), batch_id)
            valid = checked.where(F.col("reason").isNull()).drop("reason")
            no_cells = valid.select(*C.CELL_COLUMNS).limit(0)
            self.cell_log.write(C.cell_state(no_cells, valid), batch_id)
            self.row_log.write(C.row_deletes(valid), batch_id)
        finally:
            checked.unpersist()

    def read_cells(self, spark: SparkSession) -> DataFrame:
        """The current cells: the merged state of the base and every stored delta."""
        state = C.merge_cell_state(self.cell_log.read(spark, STATE_SCHEMA).drop("batch_id"))
        rows = C.merge_row_deletes(self.row_log.read(spark, ROW_SCHEMA).drop("batch_id"))
        return C.visible_cells(state, rows)

    def read_rejects(self, spark: SparkSession) -> DataFrame:
        return self.rejects.read(spark, "change_id bigint, reason string").drop("batch_id").dropDuplicates(["change_id"])


def start_cell_changes(
    changes: DataFrame, families: DataFrame, table: StreamedCellTable, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Merge every micro-batch of the change stream into ``table``."""
    fams = families.select("table_name", "family").distinct()

    def handle(batch: DataFrame, batch_id: int) -> None:
        table.merge_batch(batch, fams, batch_id)

    return start_batches(changes, handle, checkpoint, "append", available_now)
