"""Whitening of embeddings, with covariances from sums of squares alone.

Entries are quantised to integers. The tasks add up exact squares of centred values, for every dimension and
for the sum of every pair of dimensions. The variance of a sum is both variances plus twice the covariance, so
differences of these totals give all cross-covariances. The matrix, as large as the number of dimensions, is then decomposed.

Values are centred on the integer next to their mean, which keeps the squares small; what the rounding
leaves is taken off afterwards, in exact integers.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.plans.common import materialize
from quarry.session import ship_package
from quarry.sources.tables import read_table

SCALE, SHIFT = 64, 1_000_000
# Larger entries are taken for damage.
LARGEST = 2.0**40
# Squares of sums of two smaller values add up within 64 bits over a block of rows.
_SMALL = 1 << 24
_BLOCK = 2048
# Directions with less than this share of the largest variance count as having none.
_NO_VARIANCE = 1e-13


@dataclass(frozen=True)
class Whitening:
    """What was fitted: number and sums of the distinct vectors, and directions by falling variance."""

    count: int
    sums: list[int]
    variances: np.ndarray
    components: np.ndarray
    explained: np.ndarray

    def project(self, x: np.ndarray) -> np.ndarray:
        """Whitened coordinates of the rows of ``x``; NaN in directions without variance."""
        centre, rest = _centre(self.count, self.sums)
        varies = self.variances > _NO_VARIANCE * self.variances[0]
        centred = (x - centre) - np.array(rest, dtype=np.float64) / self.count
        return centred @ self.components / np.sqrt(np.where(varies, self.variances, np.nan))


def _centre(count: int, sums: list[int]) -> tuple[np.ndarray, list[int]]:
    """The integer next to each mean, and ``count`` times what the mean exceeds it by."""
    centre = [(2 * s + count) // (2 * count) for s in sums]
    return np.array(centre, dtype=np.int64), [s - count * c for s, c in zip(sums, centre, strict=True)]


def quantise(embeddings: DataFrame, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """Columns ``id`` and ``x``, the entries as long integers, written to the shared folder.

    Vectors are left out if they are null or empty, hold null, non-finite or huge entries (over ``LARGEST``), or are not as
    long as most of the others (of two equally frequent lengths, the smaller one counts).
    """
    rows = embeddings.select(F.col(key).alias("id"), F.col(vector).cast("array<double>").alias("v"))
    rows = rows.where((F.size("v") > 0) & F.forall("v", lambda c: F.coalesce(F.abs(c) < LARGEST, F.lit(False))))
    rows = materialize(rows.select("id", F.transform("v", lambda c: F.floor(c * SCALE) + SHIFT).alias("x")), "quantised-vectors")
    length = rows.groupBy(F.size("x").alias("length")).count().orderBy(F.desc("count"), "length").first()
    return rows.where(F.size("x") == length.length) if length else rows


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Record batches in blocks of rows, each with its vectors as a matrix."""
    for batch in batches:
        for at in range(0, batch.num_rows, _BLOCK):
            part = batch.slice(at, _BLOCK)
            yield part, part.column("x").flatten().to_numpy(zero_copy_only=False).reshape(part.num_rows, -1)


def _totals(vectors: DataFrame, add: Callable[[np.ndarray], np.ndarray], kind: str = "decimal(38,0)") -> list:
    """Sums over all blocks of the numbers that ``add`` makes of each; exact for the default kind."""
    number, arrow = (float, pa.float64()) if kind == "double" else (lambda t: Decimal(int(t)), pa.decimal128(38, 0))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for _, x in _blocks(batches):
            total = total + add(x).astype(object)
        if not isinstance(total, int):
            values = pa.array([number(t) for t in total], arrow)
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(values))), values], names=["place", "total"])

    found = vectors.select("x").mapInArrow(run, f"place long, total {kind}").groupBy("place").agg(F.sum("total").alias("total"))
    return [row.total for row in sorted(found.collect())]


def _covariances(vectors: DataFrame, count: int, sums: list[int]) -> np.ndarray:
    """Covariance matrix of the distinct ``vectors``, with divisor ``count``."""
    centre, rest = _centre(count, sums)
    size = len(sums)
    pairs = [(i, j) for i in range(size) for j in range(i + 1, size)]

    def squares(x: np.ndarray) -> np.ndarray:
        u = x - centre
        if len(u) and np.abs(u).max() >= _SMALL:
            u = u.astype(object)
        return np.concatenate([np.square(u).sum(axis=0), *(np.square(u[:, i + 1 :] + u[:, i : i + 1]).sum(axis=0) for i in range(size - 1))])

    totals = [int(t) for t in _totals(vectors, squares)]
    # From here on all variances are exact and count^2 times too large.
    single = [count * t - r * r for t, r in zip(totals, rest, strict=False)]
    out = np.diag([s / count**2 for s in single])
    for (i, j), t in zip(pairs, totals[size:], strict=True):
        both = count * t - (rest[i] + rest[j]) ** 2
        out[i, j] = out[j, i] = (both - single[i] - single[j]) / (2 * count**2)
    return out


def fit(quantised: DataFrame, components: int = 16) -> tuple[Whitening, float] | None:
    """The first principal directions of the distinct vectors of ``quantised``, and how far whitening them is from exact.

    That error is the largest absolute entry of the whitened vectors' covariance matrix minus the identity, over
    directions with variance. Without vectors the result is None.
    """
    ship_package(quantised.sparkSession)
    distinct = materialize(quantised.select("x").distinct(), "distinct-vectors")
    count = distinct.count()
    if not count:
        return None
    sums = [int(t) for t in _totals(distinct, lambda x: x.sum(axis=0))]
    matrix = _covariances(distinct, count, sums)
    variances, directions = np.linalg.eigh(matrix)
    first = np.argsort(-variances, kind="stable")[:components]
    kept, whole = np.maximum(variances[first], 0.0), np.trace(matrix)
    model = Whitening(count, sums, kept, directions[:, first], kept / whole if whole > 0 else kept)

    def moments(x: np.ndarray) -> np.ndarray:
        w = model.project(x)
        return np.append(w.T @ w, w.sum(axis=0))

    found = np.array(_totals(distinct, moments, "double")) / count
    means = found[len(first) ** 2 :]
    error = np.abs(found[: len(first) ** 2].reshape(len(first), -1) - np.outer(means, means) - np.eye(len(first)))
    return model, float(np.max(error, where=np.isfinite(error), initial=0.0))


def whiten(quantised: DataFrame, model: Whitening) -> DataFrame:
    """``id``, ``deviation`` and ``whitened`` of every row.

    ``deviation`` is ``count`` squared times the squared distance from the mean, exactly (null from 10**38 on). ``whitened`` has a double for
    each component, null where the fitted vectors do not vary.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.array(model.sums, dtype=object)
        for part, x in _blocks(batches):
            exact = np.square(x.astype(object) * model.count - sums).sum(axis=1)
            deviation = pa.array([Decimal(d) if d < 10**38 else None for d in exact], pa.decimal128(38, 0))
            offsets = pa.array(np.arange(part.num_rows + 1) * len(model.variances), pa.int32())
            whitened = pa.ListArray.from_arrays(offsets, pa.array(model.project(x).ravel(), from_pandas=True))
            yield pa.RecordBatch.from_arrays([part.column("id"), deviation, whitened], names=["id", "deviation", "whitened"])

    kind = quantised.schema["id"].dataType.simpleString()
    return quantised.select("id", "x").mapInArrow(run, f"id {kind}, deviation decimal(38,0), whitened array<double>")


def whitened_components(embeddings: DataFrame, components: int = 16, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """One row for each usable vector and component, the most telling component first.

    Columns: ``vec_id``, ``component`` (from 1), ``n`` (distinct quantised vectors, which alone are fitted), ``deviation`` (exact; null where a
    long cannot hold it), ``whitened`` (null for a component without variance), ``explained`` (the component's share of the
    variance) and ``identity_error``. Unusable vectors, as ``quantise`` tells them, have no row. Rows with null or repeated
    ids are rows like others; vectors with fewer dimensions than ``components`` have a component for each dimension. An empty
    table gives an empty result, and further columns are ignored.
    """
    quantised = quantise(embeddings, key, vector)
    fitted = fit(quantised, components)
    if fitted is None:
        model, error = Whitening(0, [], *[np.zeros(0)] * 3), 0.0
        rows = quantised.select("id", F.lit(None).cast("decimal(38,0)").alias("deviation"), F.array().cast("array<double>").alias("whitened"))
    else:
        model, error = fitted
        rows = whiten(quantised, model)
    explained = F.array(*map(F.lit, model.explained.tolist())).cast("array<double>")
    return rows.select("id", F.expr("try_cast(deviation as long)").alias("deviation"), F.posexplode("whitened").alias("place", "whitened")).select(
        F.col("id").alias(key),
        (F.col("place") + 1).alias("component"),
        F.lit(model.count).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.get(explained, F.col("place")).alias("explained"),
        F.lit(error).alias("identity_error"),
    )


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The embedding table on its sixteen strongest directions, each with unit variance."""
    return whitened_components(read_table(spark, data_dir, "embeddings"))
