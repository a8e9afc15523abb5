"""Remove passages that repeat earlier ones, by doubling the length of repeated windows.

Windows of a quarter of the final length are sampled so that every full window contains
one. Those that occur once cannot be part of a repeat and are dropped; only around
the others is the doubled length looked at, and so on up to the final length. Most of a
corpus drops out at the first length, where one window in several is looked at.

A passage that occurs in very many documents is passed on once per task and length.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.dealing import bucket_of, by_home, collected, deal, in_homes, member, sliding, starts_of
from quarry.llm.hashing import Roller, mix, slices, text_buffer, words
from quarry.session import ship_package
from quarry.sources.tables import read_table

WINDOW = 20
# Texts are worked on in groups of about this size.
HOME_BYTES = 8 << 20
BYTES_PER_BUCKET = 32 << 20
_SLICE = 2 << 20
_WORD, _RUN, _CHECK = Roller(31), Roller(32), Roller(33)


class _Words:
    """Word hashes of a group of texts, and the places where a full window fits."""

    def __init__(self, group: pa.Table, length: int) -> None:
        hashes, counts = [], []
        for batch in slices(group.to_batches(), "text", _SLICE):
            data, ends = text_buffer(batch.column("text"))
            starts, stops, before = words(data, ends)
            hashes.append(_WORD.runs(_WORD.sums(data), starts, stops))
            counts.append(np.diff(before))
        hashes = np.concatenate([np.zeros(0, np.uint64), *hashes])
        self.counts = np.concatenate([np.zeros(0, np.int64), *counts])
        self.length = length
        self.sums = _RUN.sums(hashes)
        self.hashes = hashes
        left = np.repeat(np.cumsum(self.counts), self.counts) - np.arange(len(hashes))
        self.at = np.flatnonzero(left >= length)
        text = np.repeat(np.arange(len(self.counts)), self.counts)
        self.row = text[self.at]
        self.doc = np.concatenate([np.zeros(0, np.int64), group["id"].to_numpy()])[self.row]

    def windows(self, some: np.ndarray | None = None) -> np.ndarray:
        at = self.at if some is None else self.at[some]
        return _RUN.runs(self.sums, at, at + self.length)

    def second(self, some: np.ndarray) -> np.ndarray:
        """Another hash of some windows, independent of the first."""
        at = self.at[some]
        return _CHECK.runs(_CHECK.sums(self.hashes), at, at + self.length)

    def samples(self) -> np.ndarray:
        """For each window the lowest hash of the half-length windows in it."""
        half = self.length // 2
        if not len(self.at):
            return np.zeros(0, np.uint64)
        places = np.arange(len(self.hashes) - half + 1)
        low = sliding(_RUN.runs(self.sums, places, places + half), self.length - half + 1)
        # Lowest hashes are small numbers: mixing spreads them over all buckets.
        return mix(low[self.at])


def _code(keys: np.ndarray, buckets: int) -> np.ndarray:
    return (bucket_of(keys, buckets).astype(np.uint64) << np.uint64(32)) | (keys & np.uint64(0xFFFFFFFF))


def _owned(keys: np.ndarray, docs: np.ndarray) -> np.ndarray:
    return mix(keys ^ mix(docs.astype(np.uint64)))


_ANSWER = "home int, codes binary"


def _sample(length: int, buckets: int):
    """Sampled half-length windows of a group of texts, each once."""

    def run(group: pa.Table) -> pa.Table:
        keys = np.unique(_Words(group, length).samples())
        home = np.full(len(keys), group["home"][0].as_py(), dtype=np.int32)
        return pa.Table.from_batches([deal(keys, buckets, {"keys": keys.astype(np.uint32), "homes": home})])

    return run


def _repeated(group: pa.Table) -> pa.Table:
    """Sampled windows that more than one group of texts has."""
    keys, homes = collected(group, "keys", "<u4"), collected(group, "homes", "<i4")
    _, back, count = np.unique(keys, return_inverse=True, return_counts=True)
    again = count[back] > 1
    bucket = np.uint64(group["bucket"][0].as_py()) << np.uint64(32)
    return by_home(homes[again], keys[again].astype(np.uint64) | bucket, "codes")


def _extend(length: int, buckets: int):
    """Full windows around repeated samples, each once with its first document."""

    def run(texts: pa.Table, answers: pa.Table) -> pa.Table:
        if not texts.num_rows or not answers.num_rows:
            return _NOTHING
        group = _Words(texts, length)
        some = np.flatnonzero(member(_code(group.samples(), buckets), collected(answers, "codes", "<u8")))
        keys, docs = group.windows(some), group.doc[some]
        order = np.lexsort((docs, keys))
        first = np.sort(order[starts_of(keys[order])])
        home = np.full(len(first), texts["home"][0].as_py(), dtype=np.int32)
        columns = {"keys": keys[first], "docs": docs[first], "homes": home}
        return pa.Table.from_batches([deal(group.second(some[first]), buckets, columns)])

    return run


_NOTHING = pa.table(
    {
        "bucket": pa.array([], pa.int32()),
        "keys": pa.array([], pa.binary()),
        "docs": pa.array([], pa.binary()),
        "homes": pa.array([], pa.binary()),
    }
)


def _later(group: pa.Table) -> pa.Table:
    """Windows of documents that are not the first to have them."""
    keys, docs, homes = collected(group, "keys", "<u8"), collected(group, "docs", "<i8"), collected(group, "homes", "<i4")
    order = np.lexsort((docs, keys))
    run = starts_of(keys[order])
    lowest = np.repeat(docs[order[run]], np.diff(np.append(run, len(keys))))
    late = order[docs[order] > lowest]
    return by_home(homes[late], _owned(keys[late], docs[late]), "codes")


def _remove(length: int):
    def run(texts: pa.Table, answers: pa.Table) -> pa.Table:
        if not texts.num_rows:
            return pa.table({"id": pa.array([], pa.int64()), "text": pa.array([], pa.string()), "n_words": pa.array([], pa.int64()), "n_removed": pa.array([], pa.int64())})
        group = _Words(texts, length)
        keys = group.windows()
        order = np.lexsort((group.doc, keys))
        run, rows = starts_of(keys[order]), group.row[order]
        lowest = np.repeat(group.doc[order[run]], np.diff(np.append(run, len(keys))))
        # Earlier are smaller ids and places further up in the same row, not other rows of the same id.
        again = np.zeros(len(keys), dtype=bool)
        again[1:] = rows[1:] == rows[:-1]
        again[run] = False
        late = np.zeros(len(keys), dtype=bool)
        late[order] = again | (group.doc[order] > lowest)
        pending = np.flatnonzero(~late)
        late[pending] = member(_owned(keys[pending], group.doc[pending]), collected(answers, "codes", "<u8"))
        cover = np.zeros(len(group.hashes) + 1, dtype=np.int64)
        cover[group.at[late]] += 1
        cover[group.at[late] + length] -= 1
        gone = np.cumsum(cover[:-1]) > 0
        kept, at = [], 0
        for batch in slices(texts.to_batches(), "text", _SLICE):
            data, ends = text_buffer(batch.column("text"))
            starts, stops, before = words(data, ends)
            kept.append(_join(data, ends, starts, stops, before, ~gone[at : at + len(starts)]))
            at += len(starts)
        text = np.repeat(np.arange(len(group.counts)), group.counts)
        removed = np.bincount(text[gone], minlength=len(group.counts))
        return pa.table({"id": texts["id"], "text": pa.chunked_array(kept, pa.string()), "n_words": group.counts, "n_removed": removed})

    return run


def _join(data, ends, starts, stops, before, keep) -> pa.Array:
    """Kept words of each text, one space between them."""
    text = np.repeat(np.arange(len(ends) - 1), np.diff(before))[keep]
    starts, stops = starts[keep], stops[keep]
    last = np.append(text[1:] != text[:-1], True) if len(text) else np.zeros(0, dtype=bool)
    data = np.append(data, np.uint8(0x20))
    data[stops[~last]] = 0x20
    edge = np.zeros(len(data) + 1, dtype=np.int32)
    edge[starts] += 1
    np.add.at(edge, stops + ~last, -1)
    inside = np.cumsum(edge[:-1]) > 0
    offsets = np.concatenate([[0], np.cumsum(inside)])[ends].astype(np.int32)
    return pa.StringArray.from_buffers(len(ends) - 1, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(data[inside])))


def remove_repeated_passages(
    documents: DataFrame, length: int = WINDOW, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Every document without the words of passages that start earlier in the corpus.

    A window is ``length`` consecutive words (runs of characters other than ASCII white
    space) of one document. Each word that lies in a window whose words also start earlier,
    in a document with a smaller key or further up in the same one, is removed. Windows are
    judged on the input. Keys are integers.

    Returns ``key``, ``text`` (kept words, one space between them), ``n_words`` and
    ``n_removed``. Null and empty texts have no words and an empty ``text``. Rows with a null key
    come before all others. Of rows with equal keys none is earlier than another. An empty
    table gives an empty result.
    """
    spark = documents.sparkSession
    ship_package(spark)
    rows = documents.select(F.coalesce(F.col(key).cast("long"), F.lit(-(1 << 63))).alias("id"), F.col(text).alias("text"))
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    homes = max(1, size // HOME_BYTES)
    buckets = max(int(spark.conf.get("spark.sql.shuffle.partitions")), size // BYTES_PER_BUCKET)
    # All three steps group the texts in the same way, which Spark shuffles once.
    grouped = in_homes(rows, homes, HOME_BYTES).groupBy("home")
    sampled = grouped.applyInArrow(_sample(length, buckets), "bucket int, keys binary, homes binary")
    repeated = sampled.groupBy("bucket").applyInArrow(_repeated, _ANSWER)
    extended = grouped.cogroup(repeated.groupBy("home")).applyInArrow(
        _extend(length, buckets), "bucket int, keys binary, docs binary, homes binary"
    )
    later = extended.groupBy("bucket").applyInArrow(_later, _ANSWER)
    kept = grouped.cogroup(later.groupBy("home")).applyInArrow(
        _remove(length), "id long, text string, n_words long, n_removed long"
    )
    return kept.select(F.when(F.col("id") != -(1 << 63), F.col("id")).alias(key), F.col("text"), "n_words", "n_removed")


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document repeats earlier text, and a digest of the rest."""
    kept = remove_repeated_passages(read_table(spark, data_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
