"""Approximate aggregates with bounded memory.

* Distinct counts use Spark's HyperLogLog++ (``approx_count_distinct``); the
  estimate depends only on the set of values, never on row order.
* Quantiles use Spark's ``percentile_approx`` (a Greenwald-Khanna summary).
* Heavy hitters use Misra-Gries summaries: every task keeps at most ``k``
  counters, summaries merge by adding counters and subtracting the (k+1)-th
  largest, and every estimate is below the true count by at most N / (k + 1).
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.session import reliable_checkpoint, ship_package


def approx_distinct(df: DataFrame, col: str, group: Sequence[str] = (), rsd: float = 0.01, name: str = "approx") -> DataFrame:
    """HyperLogLog++ estimate of distinct ``col`` values (per ``group``), as DOUBLE."""
    agg = F.approx_count_distinct(col, rsd).cast("double").alias(name)
    return df.groupBy(*group).agg(agg)


def approx_quantiles(
    df: DataFrame, col: str, probs: Sequence[float], names: Sequence[str], group: Sequence[str] = (), accuracy: int = 10000
) -> DataFrame:
    """Approximate quantiles of ``col`` (values of the data) per ``group``, as DOUBLE.

    The rank error is at most n / ``accuracy``.
    """
    q = F.percentile_approx(col, list(probs), accuracy)
    out = df.groupBy(*group).agg(q.alias("_q"))
    return out.select(*group, *[F.col("_q")[i].cast("double").alias(n) for i, n in enumerate(names)])


def _reduce(counters: pd.Series, k: int) -> pd.Series:
    """Misra-Gries reduction: subtract the (k+1)-th largest count, keep positive counters."""
    if len(counters) <= k:
        return counters
    cut = counters.nlargest(k + 1).iloc[-1]
    kept = counters[counters > cut] - cut
    return kept


def _summarise(k: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counters = pd.Series(dtype="int64")
        total = 0
        for batch in batches:
            items = batch["item"]
            total += len(items)
            counters = _reduce(counters.add(items.value_counts(), fill_value=0).astype("int64"), k)
        yield pd.DataFrame({"item": list(counters.index) + [None],
                            "c": list(counters.values) + [0],
                            "n": [0] * len(counters) + [total]})
    return run


def heavy_hitters(items: DataFrame, col: str, k: int) -> tuple[DataFrame, DataFrame]:
    """Misra-Gries summary of ``col``: (``item``, ``est_count``) and a one-row total ``n``.

    Each task summarises its partition in Arrow batches with at most ``k``
    counters; the per-task summaries (k rows each) are summed per item and
    reduced once more with the (k+1)-th largest merged count.
    """
    ship_package(items.sparkSession)
    summaries = reliable_checkpoint(
        items.select(F.col(col).alias("item")).mapInPandas(_summarise(k), "item string, c long, n long")
    )
    total = summaries.agg(F.sum("n").alias("n"))
    merged = summaries.where(F.col("c") > 0).groupBy("item").agg(F.sum("c").alias("c"))
    # The (k+1)-th largest merged count: a top-(k+1) over the merged summaries.
    top = merged.orderBy(F.col("c").desc()).limit(k + 1).agg(
        F.count(F.lit(1)).alias("m"), F.min("c").alias("low")
    ).first()
    cut = int(top["low"]) if top["m"] > k else 0
    est = merged.select("item", (F.col("c") - F.lit(cut)).alias("est_count")).where(F.col("est_count") > 0)
    return est, total
