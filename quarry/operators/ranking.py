"""Ordering, numbering and top-N operators that stay distributed.

A ``row_number()`` window without ``partitionBy`` moves every row into one
task, and one over a heavily skewed group moves that whole group into one
task. The helpers here number rows through a range-partitioned sort instead:
each task numbers its own slice and a table of at most one row per partition
(a size fixed by the partition count, so it is safe to broadcast) supplies the
offsets.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.session import reliable_checkpoint

_PID = "_q_pid"
_MID = "_q_mid"
_LOCAL = "_q_local"
_COUNT = "_q_n"
_CARRY = "_q_carry"


def _cols(cols: Sequence[Column | str]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def _partitions(df: DataFrame, num_partitions: int | None) -> int:
    if num_partitions:
        return num_partitions
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def global_position(
    df: DataFrame,
    order: Sequence[Column | str],
    name: str = "position",
    num_partitions: int | None = None,
    distinct: bool = False,
) -> DataFrame:
    """Add ``name`` = 1..n following ``order``, which must be a total order.

    Rows are range-partitioned on ``order`` and sorted inside each partition;
    ``monotonically_increasing_id`` then counts rows within a partition and a
    broadcast table of per-partition counts turns that into a global position.
    The result keeps the range partitioning and order, so writing it yields
    files whose concatenation in name order is sorted. With ``distinct``,
    duplicate rows are removed first.
    """
    order_cols = _cols(order)
    if distinct:
        # Dedupe first: its partial aggregation drops copies inside each map task,
        # so a row repeated very often never reaches one range partition in bulk.
        df = df.distinct()
    ranged = df.repartitionByRange(_partitions(df, num_partitions), *order_cols)
    # The range bounds come from sampling; the checkpoint fixes one partitioning
    # for both the counts and the numbered rows.
    tagged = reliable_checkpoint(
        ranged.sortWithinPartitions(*order_cols)
        .withColumn(_PID, F.spark_partition_id())
        .withColumn(_MID, F.monotonically_increasing_id())
    )
    counts = tagged.groupBy(_PID).agg(F.count(F.lit(1)).alias(_COUNT))
    before = Window.orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(_PID, F.coalesce(F.sum(_COUNT).over(before), F.lit(0)).alias(_CARRY))
    local = F.col(_MID) - F.shiftleft(F.col(_PID).cast("bigint"), 33)
    return (
        tagged.join(F.broadcast(offsets), _PID)
        .withColumn(name, F.col(_CARRY) + local + 1)
        .drop(_PID, _MID, _CARRY)
    )


def rank_within_groups(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[Column | str],
    name: str = "position",
    num_partitions: int | None = None,
) -> DataFrame:
    """Add ``name`` = 1..k inside each group following ``order`` (a total order
    within the group), without sending a large group to a single task.

    Rows are range-partitioned on (group, order), so a hot group is spread over
    consecutive partitions. Each (partition, group) slice is numbered by a
    window, and a broadcast table holding, for the first group of each
    partition, the number of its rows in earlier partitions corrects the
    numbers. That table has at most one row per partition.
    """
    return running_total_within_groups(df, group, order, F.lit(1), name, num_partitions)


def running_total_within_groups(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[Column | str],
    value: Column,
    name: str,
    num_partitions: int | None = None,
) -> DataFrame:
    """Add ``name`` = running sum of ``value`` inside each group following
    ``order`` (current row included), spreading large groups over many tasks
    as ``rank_within_groups`` does."""
    group = list(group)
    order_cols = _cols(order)
    # The range bounds come from sampling; the checkpoint fixes one partitioning
    # for both the slice totals and the running sums.
    ranged = reliable_checkpoint(
        df.repartitionByRange(_partitions(df, num_partitions), *_cols(group), *order_cols)
        .withColumn(_PID, F.spark_partition_id())
        .withColumn(_COUNT, value)
    )
    upto = Window.partitionBy(_PID, *group).orderBy(*order_cols).rowsBetween(Window.unboundedPreceding, 0)
    numbered = ranged.withColumn(_LOCAL, F.sum(_COUNT).over(upto))
    slices = ranged.groupBy(_PID, *group).agg(F.sum(_COUNT).alias(_COUNT))
    earlier = Window.partitionBy(*group).orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)
    carry = (
        slices.withColumn(_CARRY, F.sum(_COUNT).over(earlier))
        .where(F.col(_CARRY).isNotNull())
        .select(F.col(_PID).alias("_q_c_pid"), F.col(_CARRY),
                *[F.col(c).alias(f"_q_c_{i}") for i, c in enumerate(group)])
    )
    cond = F.col(_PID) == F.col("_q_c_pid")
    for i, c in enumerate(group):
        cond = cond & F.col(c).eqNullSafe(F.col(f"_q_c_{i}"))
    return (
        numbered.join(F.broadcast(carry), cond, "left")
        .withColumn(name, F.col(_LOCAL) + F.coalesce(F.col(_CARRY), F.lit(0)))
        .drop(_PID, _LOCAL, _CARRY, _COUNT, "_q_c_pid", *[f"_q_c_{i}" for i in range(len(group))])
    )


def top_n_per_group(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[Column | str],
    n: int,
    name: str = "position",
) -> DataFrame:
    """Keep the first ``n`` rows of each group following ``order``, numbered 1..n.

    Spark plans this as a partial ``WindowGroupLimit`` before the shuffle and a
    final one after it, so at most ``n`` rows per group leave each map task and
    a skewed group costs no more than any other.
    """
    w = Window.partitionBy(*group).orderBy(*_cols(order))
    return df.withColumn(name, F.row_number().over(w)).where(F.col(name) <= n)


def top_n(df: DataFrame, order: Sequence[Column | str], n: int, name: str = "position") -> DataFrame:
    """The first ``n`` rows following ``order``, numbered 1..n.

    ``orderBy().limit()`` runs as a per-task top-n and a merge of n rows per
    task, so only ``n`` rows per task ever move.
    """
    order_cols = _cols(order)
    head = df.orderBy(*order_cols).limit(n)
    return head.withColumn(name, F.row_number().over(Window.orderBy(*order_cols)).cast("int"))


def first_per_key(df: DataFrame, key: Sequence[str], order: Sequence[Column | str]) -> DataFrame:
    """One row per ``key``: the first following ``order`` (nothing is summed).

    Planned like ``top_n_per_group`` with n = 1, so every map task forwards at
    most one row per key.
    """
    return top_n_per_group(df, key, order, 1).drop("position")
