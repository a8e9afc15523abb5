"""Importance resampling of documents towards a target collection.

Both collections are reduced to counts of hashed word runs. A run that is more frequent in the
target than in the documents has a positive gain, and a document's weight is the sum of the gains of
its runs. Adding Gumbel noise that depends on the document's id alone and keeping the highest sums
draws documents without replacement, in proportion to the exponential of their weights.

Words come from bytes: one table of 256 entries lower-cases A-Z and blanks all separators in UTF-8 text,
``bytes.split`` yields the words, and ``zlib.crc32`` started from a run's hash gives that of the run with one more word.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.hashing import slices
from quarry.operators.ranking import global_position
from quarry.plans.common import materialize
from quarry.session import ship_package
from quarry.sources.tables import read_table

# Digits, lower-case letters and all bytes of non-ASCII characters stay; other bytes part words.
_PLAIN = bytes(c if c >= 0x80 or chr(c).isalnum() else 0x20 for c in range(256)).lower()
# Words of a very long text are listed piece by piece of about this many bytes.
PIECE = 1 << 20


def run_hashes(text: bytes, longest: int = 1, piece: int = PIECE) -> Iterator[tuple[int, list[int]]]:
    """For each piece of a text, its number of words and the crc32 of every run of up to ``longest`` words that ends in it.

    A run's hash is that of its words joined by one space. Pieces end between words, and runs reach across them.
    """
    plain = text.translate(_PLAIN)
    start, before = 0, []
    while start < len(plain):
        end = plain.find(b" ", start + piece)
        end = len(plain) if end < 0 else end
        new = plain[start:end].split()
        words = before + new
        runs = list(map(crc32, words))
        hashes = runs[len(before) :]
        if longest > 1:
            spaced = [b" " + w for w in words]
            for size in range(2, longest + 1):
                runs = list(map(crc32, spaced[size - 1 :], runs))
                hashes += runs[max(0, len(before) - size + 1) :]
            before = words[1 - longest :]
        yield len(new), hashes
        start = end


def count_runs(texts: DataFrame, text: str = "text", longest: int = 1, buckets: int = 10_000) -> np.ndarray:
    """How many word runs of all texts fall into each bucket. Null texts have none."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: Counter[int] = Counter()
        for batch in slices(batches, "text"):
            seen: Counter[int] = Counter()
            for value in batch.column("text").cast(pa.binary()).to_pylist():
                for _, hashes in run_hashes(value or b"", longest):
                    seen.update(hashes)
            for code, n in seen.items():
                totals[code % buckets] += n
        yield pa.RecordBatch.from_pydict({"bucket": pa.array(totals.keys(), pa.int32()), "n": pa.array(totals.values(), pa.int64())})

    ship_package(texts.sparkSession)
    counted = texts.select(F.col(text).alias("text")).mapInArrow(count, "bucket int, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    out = np.zeros(buckets, dtype=np.int64)
    for row in counted.collect():  # one row for each bucket at most
        out[row.bucket] = row.n
    return out


def bucket_gains(documents: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's smoothed share in the target to that in the documents, rounded down."""
    buckets, all_documents, all_target = len(documents), float(documents.sum()), float(target.sum())
    return np.array(
        [
            math.floor(1000 * math.log((t + 1.0) * (all_documents + buckets) / ((s + 1.0) * (all_target + buckets))))
            for s, t in zip(documents.tolist(), target.tolist(), strict=True)
        ],
        dtype=np.int64,
    )


def weigh(documents: DataFrame, gains: np.ndarray, longest: int = 1, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id``, ``n_words``, ``n_features`` (word runs) and ``weight`` (sum of their gains) of every row."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            found = np.zeros((3, batch.num_rows), dtype=np.int64)
            for i, value in enumerate(batch.column("text").cast(pa.binary()).to_pylist()):
                for words, hashes in run_hashes(value or b"", longest):
                    found[:, i] += words, len(hashes), gains[np.array(hashes, dtype=np.int64) % len(gains)].sum()
            yield pa.RecordBatch.from_arrays([batch.column("id"), *map(pa.array, found)], names=["id", "n_words", "n_features", "weight"])

    ship_package(documents.sparkSession)
    rows = documents.select(F.col(key).alias("id"), F.col(text).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(add, f"id {kind}, n_words long, n_features long, weight long").withColumnRenamed("id", key)


def resample(
    documents: DataFrame,
    target: DataFrame,
    percent: int = 10,
    least_words: int = 20,
    longest: int = 1,
    buckets: int = 10_000,
    seed: int = 2024,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Draw ``percent`` of the documents of at least ``least_words`` words, most of them like the texts of ``target``.

    One row per row of ``documents``: ``doc_id``, ``n_features`` (runs of up to ``longest`` words, repeats
    counted), ``weight``, ``score`` (weight plus noise, in thousandths) and ``rank``, which numbers the drawn rows from
    the highest score on, ties by id, and is null for the others.

    Null and empty texts have no words, weight 0 and are never drawn. Rows with a null id share the noise of an
    empty id and come before others of the same score; so do rows of a repeated id, each of which is a
    row of its own. An empty ``target`` or an empty table of documents is valid. Texts of any length are read
    whole, in pieces. Further columns are ignored, whatever their names.
    """
    counts = [count_runs(table, text, longest, buckets) for table in (documents, target)]
    weighed = weigh(documents, bucket_gains(*counts), longest, key, text)
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(key).cast("string"), F.lit(""))), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    scored = materialize(weighed.withColumn("score", F.col("weight") + F.floor(-1000 * F.log(-F.log(uniform)))), "document-weights")

    enough = F.col("n_words") >= least_words
    drawn = percent * scored.where(enough).count() // 100
    ranked = global_position(scored.where(enough), [F.desc("score"), F.asc(key)], "rank")
    ranked = ranked.withColumn("rank", F.when(F.col("rank") <= drawn, F.col("rank")))
    others = scored.where(~enough).withColumn("rank", F.lit(None).cast("long"))
    return ranked.unionByName(others).select(key, "n_features", "weight", "score", "rank")


def documents_like_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """A tenth of the documents, drawn towards the word distribution of the benchmark texts."""
    return resample(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
