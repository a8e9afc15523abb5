"""Exchange of large numbers of 64-bit keys between tasks, many per row.

A task that has hashed its texts deals the keys into buckets; each row then holds all
keys of one bucket as packed arrays. Spark shuffles the rows by bucket, and one group of
rows has every occurrence of its keys. Rows stay few while the work stays in NumPy.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.plans.common import materialize

# What a row takes besides its text, in bytes.
ROW_BYTES = 64
# Rows of a few numbers each that are sent to every executor at most.
BROADCAST_ROWS = 1_000_000


def sent_if_small(stored: DataFrame) -> DataFrame:
    """``stored``, a written table of narrow rows, marked for a broadcast join if it is small.

    The larger side of the join, often whole texts, then stays where it is. Beyond
    ``BROADCAST_ROWS`` rows both sides are shuffled.
    """
    return F.broadcast(stored) if stored.count() <= BROADCAST_ROWS else stored


def in_homes(rows: DataFrame, homes: int, home_bytes: int) -> DataFrame:
    """``rows`` (``id``, ``text``) with a ``home``, a number below ``homes``.

    Homes get about equally much text, whatever ids and texts repeat. Rows with the same id and text
    go to one home unless they exceed ``home_bytes``; such copies are written with a number each, which
    spreads them and stays the same when a task runs again.
    """
    rows = rows.withColumn("digest", F.xxhash64("id", "text"))
    weight = F.sum(F.coalesce(F.octet_length("text"), F.lit(0)) + ROW_BYTES)
    sizes = rows.groupBy("digest").agg(weight.alias("bytes"), F.count(F.lit(1)).alias("copies"))
    # At most one digest for each home's worth of text.
    crowded = materialize(sizes.where((F.col("copies") > 1) & (F.col("bytes") > home_bytes)).select("digest"), "crowded-texts")
    spread = F.col("digest")
    if not crowded.isEmpty():
        copies = rows.join(F.broadcast(crowded), "digest", "left_semi").withColumn("copy", F.monotonically_increasing_id())
        others = rows.join(F.broadcast(crowded), "digest", "left_anti").withColumn("copy", F.lit(0).cast("long"))
        rows, spread = others.unionByName(materialize(copies, "copied-texts")), F.xxhash64("digest", "copy")
    return rows.select("id", "text", F.pmod(spread, F.lit(homes)).cast("int").alias("home"))


def bucket_of(keys: np.ndarray, buckets: int) -> np.ndarray:
    """Bucket of each key, by its upper half; the lower half tells keys of a bucket apart."""
    return ((keys >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).astype(np.int64)


def deal(keys: np.ndarray, buckets: int, columns: dict[str, np.ndarray]) -> pa.RecordBatch:
    """Rows of ``bucket`` and packed ``columns``, whose values keep their order."""
    place = bucket_of(keys, buckets)
    order = np.argsort(place, kind="stable")
    filled, first = np.unique(place[order], return_index=True)
    ends = np.append(first, len(keys))
    arrays = [pa.array(filled.astype(np.int32))]
    for values in columns.values():
        offsets = (ends * values.dtype.itemsize).astype(np.int32)
        data = np.ascontiguousarray(values[order])
        arrays.append(pa.BinaryArray.from_buffers(pa.binary(), len(filled), [None, pa.py_buffer(offsets), pa.py_buffer(data)]))
    return pa.RecordBatch.from_arrays(arrays, names=["bucket", *columns])


def by_home(homes: np.ndarray, keys: np.ndarray, name: str) -> pa.Table:
    """A row for each ``home``, with its 64-bit ``keys`` packed in the column ``name``."""
    order = np.argsort(homes, kind="stable")
    first = starts_of(homes[order])
    ends = np.append(first, len(homes))
    packed = pa.BinaryArray.from_buffers(
        pa.binary(), len(first), [None, pa.py_buffer((ends * 8).astype(np.int32)), pa.py_buffer(np.ascontiguousarray(keys[order]))]
    )
    return pa.table({"home": pa.array(homes[order][first].astype(np.int32)), name: packed})


def collected(group: pa.Table, column: str, kind: str) -> np.ndarray:
    """All values of a packed column of a group of rows."""
    parts = [np.frombuffer(x.as_buffer(), dtype=kind) for chunk in group[column].chunks for x in chunk if x.is_valid]
    return np.concatenate(parts) if parts else np.zeros(0, dtype=kind)


def starts_of(sorted_values: np.ndarray) -> np.ndarray:
    """Where each run of equal values starts."""
    if not len(sorted_values):
        return np.zeros(0, dtype=np.int64)
    return np.flatnonzero(np.concatenate([[True], sorted_values[1:] != sorted_values[:-1]]))


def member(values: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Which ``values`` are among ``known``."""
    if not len(known):
        return np.zeros(len(values), dtype=bool)
    known = np.sort(known)
    return known[np.minimum(np.searchsorted(known, values), len(known) - 1)] == values


def sliding(values: np.ndarray, size: int, lower=np.minimum) -> np.ndarray:
    """``lower`` over every ``size`` consecutive values."""
    span = 1
    while span * 2 <= size:
        values, span = lower(values[:-span], values[span:]), span * 2
    return lower(values[: len(values) - (size - span)], values[size - span :]) if size > span else values


def repeats(values: np.ndarray) -> np.ndarray:
    """Values that occur more than once."""
    values = np.sort(values)
    return np.unique(values[1:][values[1:] == values[:-1]])
