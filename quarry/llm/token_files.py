"""Token ids of a corpus as binary files with fast access to single documents.

A token file holds the ids of many documents, each compressed by itself with a
zstandard dictionary that all files of a data set share:

    8 bytes   ``QTOKENS1``
    32 bytes  SHA-256 of the dictionary
    frames    one zstandard frame per document: little-endian unsigned ids,
              2 bytes each if the vocabulary has at most 65,536 entries, else 4
    index     per document 8 bytes each: id, 1 if the id is null, end of its frame,
              number of ids
    24 bytes  number of documents, start of the index, bytes per id

Reading one document takes the index and one frame. A data set is a folder with its
dictionary, its files and a Parquet manifest that lists the valid files in id order;
files that a failed task attempt left are not in the manifest.
"""

from __future__ import annotations

import hashlib
import os
import struct
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.hashing import slices, text_buffer
from quarry.llm.tokens import PieceEncoder
from quarry.session import new_output_dir, ship_package
from quarry.sources.files import filesystem
from quarry.sources.tables import read_table

MAGIC = b"QTOKENS1"
DICTIONARY_BYTES = 64 << 10
# The dictionary is fitted on the first ids of this many documents at most.
DICTIONARY_DOCUMENTS = 500
DICTIONARY_CHARACTERS = 2000
MANIFEST = "path string, first_id long, documents long, tokens long"
_encoders: dict[str, PieceEncoder] = {}


def _encoder(path: str) -> PieceEncoder:
    if path not in _encoders:
        _encoders[path] = PieceEncoder(path)
    return _encoders[path]


def _codec(dictionary: bytes):
    import zstandard

    return zstandard.ZstdCompressionDict(dictionary) if dictionary else None


class TokenFileWriter:
    """Writes documents one after another; memory holds the index only."""

    def __init__(self, path: str, dictionary: bytes, vocabulary: int) -> None:
        import zstandard

        self.kind = np.dtype("<u2" if vocabulary <= 1 << 16 else "<u4")
        files, inner = filesystem(path)
        files.create_dir(inner.rsplit("/", 1)[0], recursive=True)
        self.out = files.open_output_stream(inner)
        self.out.write(MAGIC + hashlib.sha256(dictionary).digest())
        self.squeeze = zstandard.ZstdCompressor(level=3, dict_data=_codec(dictionary))
        self.at = len(MAGIC) + 32
        self.index: list[tuple[int, int, int, int]] = []

    def add(self, doc_id: int | None, ids: np.ndarray) -> None:
        frame = self.squeeze.compress(ids.astype(self.kind).tobytes())
        self.out.write(frame)
        self.at += len(frame)
        self.index.append((doc_id or 0, doc_id is None, self.at, len(ids)))

    def close(self) -> None:
        self.out.write(np.array(self.index, dtype="<i8").reshape(-1, 4).tobytes())
        self.out.write(struct.pack("<3q", len(self.index), self.at, self.kind.itemsize))
        self.out.close()


class TokenFile:
    """Reads one token file, whole or by document."""

    def __init__(self, path: str, dictionary: bytes) -> None:
        import zstandard

        files, inner = filesystem(path)
        self.source = files.open_input_file(inner)
        size = self.source.size()
        count, start, width = struct.unpack("<3q", self.source.read_at(24, size - 24))
        head = self.source.read_at(len(MAGIC) + 32, 0)
        if head != MAGIC + hashlib.sha256(dictionary).digest():
            raise ValueError(f"{path} is no token file of this dictionary")
        self.kind = np.dtype(f"<u{width}")
        index = np.frombuffer(self.source.read_at(32 * count, start), dtype="<i8").reshape(-1, 4)
        self.doc_ids, self.null, self.ends, self.counts = index.T
        self.starts = np.concatenate([[len(head)], self.ends[:-1]]).astype(np.int64) if count else self.ends
        self.expand = zstandard.ZstdDecompressor(dict_data=_codec(dictionary))

    def tokens(self, place: int) -> np.ndarray:
        """Ids of the document at ``place`` in the file."""
        start, end = int(self.starts[place]), int(self.ends[place])
        raw = self.expand.decompress(self.source.read_at(end - start, start))
        return np.frombuffer(raw, dtype=self.kind).astype("<u4")

    def find(self, doc_id: int) -> np.ndarray:
        """Ids of document ``doc_id``; KeyError if the file has no such document."""
        places = np.flatnonzero((self.doc_ids == doc_id) & (self.null == 0))
        if not len(places):
            raise KeyError(doc_id)
        return self.tokens(int(places[0]))


def train_dictionary(documents: DataFrame, tokenizer_file: str, text: str = "text") -> bytes:
    """A zstandard dictionary for serialized ids, from a bounded sample.

    It sees the first ``DICTIONARY_CHARACTERS`` characters of ``DICTIONARY_DOCUMENTS``
    documents. The sample affects file size alone. With too little text for a
    dictionary the result is empty and files are compressed without one.
    """
    import zstandard

    rows = documents.select(F.substring(text, 1, DICTIONARY_CHARACTERS)).limit(DICTIONARY_DOCUMENTS).collect()
    encoder = PieceEncoder(tokenizer_file)
    width = "<u2" if encoder.tokenizer.get_vocab_size() <= 1 << 16 else "<u4"
    data, ends = text_buffer(pa.array([r[0] for r in rows], pa.string()))
    ids, counts = encoder.encode(data, ends)
    samples = [x.astype(width).tobytes() for x in np.split(ids, np.cumsum(counts)[:-1]) if len(x)]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except (zstandard.ZstdError, ValueError):
        return b""


def write_token_files(
    documents: DataFrame, folder: str, tokenizer_file: str, end_id: int = 2, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Encode every text and write token files under ``folder``; returns the manifest.

    Files follow each other in ascending ``key`` order. Each document ends with
    ``end_id``; null and empty texts consist of it alone. Rows with a null key come first,
    rows with the same key stay side by side. An empty table gives an empty manifest.
    """
    spark = documents.sparkSession
    ship_package(spark)
    dictionary = train_dictionary(documents, tokenizer_file, text)
    files, inner = filesystem(folder)
    files.create_dir(inner, recursive=True)
    with files.open_output_stream(f"{inner}/dictionary") as out:
        out.write(dictionary)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(tokenizer_file)
        writer, path, tokens = None, "", 0
        for batch in slices(batches, "text", 1 << 20):
            if writer is None:
                path = f"{folder}/{uuid.uuid4().hex}.tokens"
                writer = TokenFileWriter(path, dictionary, encoder.tokenizer.get_vocab_size())
            ids, counts = encoder.encode(*text_buffer(batch.column("text")))
            at = 0
            for doc_id, count in zip(batch.column("key").to_pylist(), counts.tolist(), strict=True):
                writer.add(doc_id, np.append(ids[at : at + count], np.uint32(end_id)))
                at += count
                tokens += count + 1
        if writer is not None:
            writer.close()
            first = writer.index[0]
            yield pa.RecordBatch.from_pydict(
                {
                    "path": pa.array([path]),
                    "first_id": pa.array([None if first[1] else first[0]], pa.int64()),
                    "documents": pa.array([len(writer.index)], pa.int64()),
                    "tokens": pa.array([tokens], pa.int64()),
                }
            )

    ordered = documents.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"))
    ordered = ordered.repartitionByRange("key").sortWithinPartitions("key")
    # Written once, so that later reads of the manifest don't write the files again.
    ordered.mapInArrow(write, MANIFEST).write.mode("errorifexists").parquet(f"{folder}/manifest")
    return spark.read.schema(MANIFEST).parquet(f"{folder}/manifest")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Digest of every document of a token data set, read back from its files.

    Columns: doc_id, start (ids of all documents before it), n_tokens and ids_crc32
    (CRC-32 of the ids as little-endian unsigned 32-bit integers).
    """
    ship_package(spark)
    files, inner = filesystem(folder)
    with files.open_input_stream(f"{inner}/dictionary") as source:
        dictionary = source.read()
    manifest = spark.read.schema(MANIFEST).parquet(f"{folder}/manifest")
    # One row per file, not per document, meets in this window.
    order = Window.orderBy(F.col("first_id").asc_nulls_first(), "path")
    before = F.sum("tokens").over(order.rowsBetween(Window.unboundedPreceding, -1))
    placed = manifest.select("path", F.coalesce(before, F.lit(0)).alias("start"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                tokens = TokenFile(row["path"], dictionary)
                starts = row["start"] + np.cumsum(tokens.counts) - tokens.counts
                sums = [zlib.crc32(tokens.tokens(i).tobytes()) for i in range(len(starts))]
                yield pa.RecordBatch.from_pydict(
                    {
                        "doc_id": pa.array(tokens.doc_ids, mask=tokens.null.astype(bool)),
                        "start": pa.array(starts),
                        "n_tokens": pa.array(tokens.counts),
                        "ids_crc32": pa.array(sums, pa.int64()),
                    }
                )

    spread = placed.repartition(max(manifest.count(), 1), "path")
    return spread.mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")


def corpus_token_files(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write the corpus as token files and read every document back.

    ``tokenizer_dir`` holds ``byte_bpe_50k.json``; by default TOKENIZER_DIR names it.
    """
    tokenizer = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    folder = new_output_dir(spark, "token-files")
    write_token_files(read_table(spark, data_dir, "documents"), folder, tokenizer)
    return read_token_files(spark, folder)
