"""Id-to-name registry: the last write for an id wins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_names(writes: DataFrame) -> DataFrame:
    """``id``, ``name`` of the highest ``seq`` (stored as written, even null), ``writes``."""
    return writes.groupBy("id").agg(
        F.max(F.struct("seq", "name")).alias("_last"), F.count(F.lit(1)).alias("writes")
    ).select("id", F.col("_last.name").alias("name"), "writes")


def lookup_names(probes: DataFrame, writes: DataFrame) -> DataFrame:
    """``probe_id``, ``id``, ``name`` for every probe; null for unknown or null ids.

    A left join on id: adaptive execution broadcasts the registry when it is
    small and splits hot probe ids otherwise.
    """
    registry = latest_names(writes).select("id", "name")
    return probes.select("probe_id", "id").join(registry, "id", "left").select("probe_id", "id", "name")
