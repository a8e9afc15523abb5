"""Exactly-once landing of a redelivering stream, and stream-static lookups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from quarry.operators.lookup import latest_names
from quarry.plans.common import materialize
from quarry.streaming.sinks import start_append


def start_ingest(stream: DataFrame, key: Sequence[str], path: str, checkpoint: str,
                 available_now: bool = True) -> StreamingQuery:
    """Append each distinct ``key`` once to ``path``.

    Seen keys are kept in the checkpointed state, so a copy that arrives in a
    later micro-batch, or after a restart, is dropped; the file sink commits each
    micro-batch exactly once.
    """
    return start_append(stream.dropDuplicates(list(key)), path, checkpoint, available_now)


def start_probe_lookup(probes: DataFrame, writes: DataFrame, path: str, checkpoint: str,
                       available_now: bool = True) -> StreamingQuery:
    """Answer streaming probes (probe_id, id) from the registry of ``writes``.

    The registry (last write per id) is computed once and written to the shared
    folder, so each micro-batch joins against stored files instead of
    re-aggregating the writes.
    """
    registry = materialize(latest_names(writes).select("id", "name"), "name-registry")
    answers = probes.select("probe_id", "id").join(registry, "id", "left").select("probe_id", "id", "name")
    return start_append(answers, path, checkpoint, available_now)
