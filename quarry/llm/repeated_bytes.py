"""Remove long byte strings that occur more than once, by prefix-free parsing.

Rolling hashes set triggers that depend on nearby text alone: wherever the same text
stands, it is cut in the same places. The pieces, each reaching a full string length into
the next, are the phrases of a dictionary, and every string of that length lies in exactly
one phrase. A phrase that occurs twice therefore settles all its strings at once. Strings in
different phrases can only be equal if the phrases have the same trigger; where a trigger
has several phrases, which happens at the edges of repeated text, the dictionary's strings
are compared one by one, each phrase being looked at in one place.

Strings are compared by 64-bit hashes: among ``n`` of them, about ``n * n / 2**65`` pairs of
different strings are expected to be taken for equal.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.dealing import by_home, collected, deal, in_homes, member, repeats, sliding, starts_of
from quarry.llm.hashing import Roller, mix, slices, text_buffer
from quarry.session import ship_package
from quarry.sources.tables import read_table

LENGTH = 200
# Texts are worked on in groups of about this size.
HOME_BYTES = 4 << 20
BYTES_PER_BUCKET = 32 << 20
_SLICE = 1 << 20
_ROLL = Roller(41)
_PHRASE, _STRING, _LEAD = np.uint64(0x5DEECE66D), np.uint64(0x2545F4914F6CDD1D), np.uint64(0x9FB21C651E98DF25)


class _Parse:
    """Phrases of a group of texts: first and last string start, trigger and hash."""

    def __init__(self, group: pa.Table, length: int) -> None:
        self.length, self.batches = length, list(slices(group.to_batches(), "text", _SLICE))
        gram = length // 2
        parts, triggers, base = [], [], 0
        for batch in self.batches:
            data, ends = text_buffer(batch.column("text"))
            fits = np.repeat(ends[1:], np.diff(ends)) - np.arange(len(data)) >= length
            at = np.flatnonzero(fits)
            if len(at):
                sums = _ROLL.sums(data)
                places = np.arange(len(data) - gram + 1)
                grams = _ROLL.runs(sums, places, places + gram)
                lowest = sliding(grams, length - gram + 1)
                first = np.flatnonzero(np.concatenate([[True], (lowest[at[1:]] != lowest[at[:-1]]) | (np.diff(at) > 1)]))
                start, last = at[first], at[np.append(first[1:], len(at)) - 1]
                parts.append((start + base, last + base, mix(lowest[start]), mix(_ROLL.runs(sums, start, last + length) ^ _PHRASE)))
                # Lowest hashes are small numbers: mixing spreads them over all buckets.
                # A trigger is a gram that is the lowest of some string; equal ones all count.
                lowest = np.where(fits[: len(lowest)], lowest, np.uint64(0))
                pad = np.zeros(length - gram, dtype=np.uint64)
                reach = sliding(np.concatenate([pad, lowest, pad]), length - gram + 1, np.maximum)
                triggers.append(mix(grams[reach[: len(grams)] == grams]))
            base += len(data)
        self.size = base
        none = np.zeros(0, np.uint64)
        self.start, self.last = (np.concatenate([np.zeros(0, np.int64), *(p[i] for p in parts)]) for i in (0, 1))
        self.trigger, self.phrase = (np.concatenate([none, *(p[i] for p in parts)]) for i in (2, 3))
        self.triggers = np.concatenate([none, *triggers])

    def marks(self) -> tuple[np.ndarray, np.ndarray]:
        """Each trigger once, with its phrase, or 0 if it has several or holds repeats itself."""
        order = np.lexsort((self.phrase, self.trigger))
        first = starts_of(self.trigger[order])
        last = np.append(first[1:], len(order)) - 1
        keys, mark = self.trigger[order[first]], self.phrase[order[first]]
        places = np.sort(self.triggers)
        count = np.searchsorted(places, keys, side="right") - np.searchsorted(places, keys)
        mark[(mark != self.phrase[order[last]]) | (count > last - first + 1)] = 0
        return keys, mark

    def settle(self, known: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Phrases that are repeated as a whole, and those whose strings are to be compared.

        ``known`` are phrases that other groups of texts have too, with a second key for
        those that this group compares on behalf of all, and triggers with several phrases.
        """
        elsewhere = member(self.phrase, known)
        whole = elsewhere | member(self.phrase, repeats(self.phrase))
        leads = member(mix(self.phrase ^ _LEAD), known) | ~elsewhere
        once = np.zeros(len(whole), dtype=bool)
        once[np.unique(self.phrase, return_index=True)[1]] = True
        return whole, member(self.trigger, known) & (~whole | leads & once)

    def strings(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Start and hash of every string in some phrases."""
        count = (self.last - self.start + 1)[phrases]
        start = np.repeat(self.start[phrases] - np.cumsum(count) + count, count) + np.arange(int(count.sum()))
        hashes, base = [np.zeros(0, np.uint64)], 0
        for batch in self.batches:
            data, _ = text_buffer(batch.column("text"))
            own = start[slice(*np.searchsorted(start, (base, base + len(data))))] - base
            if len(own):
                hashes.append(mix(_ROLL.runs(_ROLL.sums(data), own, own + self.length) ^ _STRING))
            base += len(data)
        return start, np.concatenate(hashes)


_DEALT = "bucket int, keys binary, marks binary, home int"
_ANSWER = "home int, keys binary"


def _dealt(keys: np.ndarray, buckets: int, home: int, marks: np.ndarray | None = None) -> pa.Table:
    batch = deal(keys, buckets, {"keys": keys} if marks is None else {"keys": keys, "marks": marks})
    table = pa.Table.from_batches([batch])
    if marks is None:
        table = table.append_column("marks", pa.nulls(len(table), pa.binary()))
    return table.append_column("home", pa.array(np.full(len(table), home, dtype=np.int32)))


def _phrases(length: int, buckets: int):
    def run(texts: pa.Table) -> pa.Table:
        parse, home = _Parse(texts, length), texts["home"][0].as_py()
        keys, marks = parse.marks()
        return pa.concat_tables([_dealt(keys, buckets, home, marks), _dealt(np.unique(parse.phrase), buckets, home)])

    return run


def _shared(group: pa.Table) -> pa.Table:
    """For each group of texts, its keys that need attention.

    Without marks these are keys that another group has too, and a second key for the first
    group that has them. With marks they are keys whose marks differ or are 0.
    """
    if group["bucket"][0].as_py() < 0:
        return group.select(["home", "keys"])
    homes, found = [], []
    for marked in (False, True):
        rows = group.filter(pc.is_valid(group["marks"]) if marked else pc.is_null(group["marks"]))
        keys = collected(rows, "keys", "<u8")
        home = np.repeat(rows["home"].to_numpy(), pc.binary_length(rows["keys"]).to_numpy() // 8)
        marks = collected(rows, "marks", "<u8")
        order = np.lexsort((marks, keys)) if marked else np.argsort(keys, kind="stable")
        first = starts_of(keys[order])
        size = np.diff(np.append(first, len(keys)))
        if marked:
            low, high = marks[order[first]], marks[order[first + size - 1]]
            again = (low != high) | (low == 0)
        else:
            again = size > 1
            lead = order[first[again]]
            homes.append(home[lead])
            found.append(mix(keys[lead] ^ _LEAD))
        some = order[np.repeat(again, size)]
        homes.append(home[some])
        found.append(keys[some])
    return by_home(np.concatenate(homes), np.concatenate(found), "keys")


def _edges(length: int, buckets: int):
    """Strings of phrases at the edges of repeats; what is known goes along."""

    def run(texts: pa.Table, answers: pa.Table) -> pa.Table:
        if not texts.num_rows:
            return _dealt(np.zeros(0, np.uint64), 1, 0)
        home, known = texts["home"][0].as_py(), collected(answers, "keys", "<u8")
        parse = _Parse(texts, length)
        _, keys = parse.strings(np.flatnonzero(parse.settle(known)[1]))
        carried = pa.table(
            {
                "bucket": pa.array([-1 - home], pa.int32()),
                "keys": [known.tobytes()],
                "marks": pa.nulls(1, pa.binary()),
                "home": pa.array([home], pa.int32()),
            }
        )
        return pa.concat_tables([_dealt(np.unique(keys), buckets, home), carried])

    return run


def _cut(length: int):
    def run(texts: pa.Table, answers: pa.Table) -> pa.Table:
        known = collected(answers, "keys", "<u8")
        parse = _Parse(texts, length)
        whole, edge = parse.settle(known)
        start, keys = parse.strings(np.flatnonzero(edge))
        start = start[member(keys, known) | member(keys, repeats(keys))]
        cover = np.zeros(parse.size + 1, dtype=np.int32)
        np.add.at(cover, np.concatenate([parse.start[whole], start]), 1)
        np.add.at(cover, np.concatenate([parse.last[whole], start]) + length, -1)
        gone = np.cumsum(cover[:-1]) > 0
        rows, base = [], 0
        for batch in parse.batches:
            data, ends = text_buffer(batch.column("text"))
            own = gone[base : base + len(data)]
            base += len(data)
            opens = own & ~np.concatenate([[False], own[:-1]])[: len(own)]
            edges = ends[:-1][ends[:-1] < len(own)]
            opens[edges] = own[edges]
            removed, spans = (np.diff(np.concatenate([[0], np.cumsum(x)])[ends]) for x in (own, opens))
            offsets = (ends - np.concatenate([[0], np.cumsum(own)])[ends]).astype(np.int32)
            kept = pa.BinaryArray.from_buffers(
                pa.binary(), batch.num_rows, [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(data[~own]))]
            )
            rows.append(
                pa.RecordBatch.from_arrays(
                    [batch.column("id"), kept, pa.array(np.diff(ends)), pa.array(removed), pa.array(spans)],
                    names=["id", "kept", "n_bytes", "n_removed", "n_spans"],
                )
            )
        return pa.Table.from_batches(rows, _RESULT)

    return run


_RESULT = pa.schema(
    [("id", pa.int64()), ("kept", pa.binary()), ("n_bytes", pa.int64()), ("n_removed", pa.int64()), ("n_spans", pa.int64())]
)


def remove_repeated_strings(documents: DataFrame, length: int = LENGTH, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Every document without the bytes of strings that also start anywhere else.

    Texts are taken as UTF-8. Each byte covered by a string of ``length`` bytes that starts at
    another place too, in any document or the same one, is removed; the first occurrence is no
    exception. Strings don't reach across documents, may overlap, and are judged on the input.

    Returns ``key``, ``kept`` (remaining bytes; cuts may fall inside a character), ``n_bytes``,
    ``n_removed`` and ``n_spans`` (runs of removed bytes). Null and empty texts have no bytes. Every row
    counts as a document of its own, also with a null or repeated key. An empty table gives an
    empty result.
    """
    spark = documents.sparkSession
    ship_package(spark)
    rows = documents.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"))
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    homes = max(1, size // HOME_BYTES)
    buckets = max(int(spark.conf.get("spark.sql.shuffle.partitions")), size // BYTES_PER_BUCKET)
    # All three steps group the texts in the same way, which Spark shuffles once.
    texts = in_homes(rows, homes, HOME_BYTES).groupBy("home")
    phrases = texts.applyInArrow(_phrases(length, buckets), _DEALT)
    shared = phrases.groupBy("bucket").applyInArrow(_shared, _ANSWER)
    edges = texts.cogroup(shared.groupBy("home")).applyInArrow(_edges(length, buckets), _DEALT)
    settled = edges.groupBy("bucket").applyInArrow(_shared, _ANSWER)
    kept = texts.cogroup(settled.groupBy("home")).applyInArrow(
        _cut(length), "id long, kept binary, n_bytes long, n_removed long, n_spans long"
    )
    return kept.withColumnRenamed("id", key)


def documents_without_repeated_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many bytes of every document occur elsewhere too, and a digest of the rest."""
    kept = remove_repeated_strings(read_table(spark, data_dir, "documents"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
