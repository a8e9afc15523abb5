"""Toxic documents and the sentences that make them so, learned from labels of whole documents.

A document is a bag of sentences, each with a chance of its own to be toxic; the document is toxic
unless none of them is (noisy-or). A small chance, the same for all documents, covers what no sentence explains. Only documents have labels. Fitting that model to them decides which
sentences, and which words in them, to blame. A word counts with its first letters too, so
that other forms of a known word are found.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.hashing import slices
from quarry.plans.common import materialize
from quarry.session import ship_package
from quarry.sources.tables import read_table

# At most about so many labelled documents of each label are learned from.
MOST_LABELLED = 25_000
# Likelihood ratio from which on a word is taken to speak for the label.
LEAST_EVIDENCE = 20.0
# ... if it is also this many times as frequent in documents with the label as in others.
LEAST_LIFT = 3.0
_BUCKETS = 1 << 18
_PREFIXES = range(4, 9)
_SENTENCE = re.compile(r"[^\s.!?。！？][^\n.!?。！？]*")
_WORD = re.compile(r"[^\W\d_]+")
_MOST_WORDS = 1 << 20
_INTS = pa.list_(pa.int32())


@dataclass(frozen=True)
class ToxicityModel:
    """Log-odds of a sentence: ``bias``, plus the weights of its distinct words' features.

    Sentences without a feature that has a weight are harmless. ``leak`` is the log-odds of a document of only such sentences.
    """

    bias: float
    leak: float
    features: np.ndarray
    weights: np.ndarray


def word_features(word: str) -> list[int]:
    """Hashes of a word and of its first letters."""
    return [crc32(f"{word}>".encode()) % _BUCKETS, *(crc32(word[:n].encode()) % _BUCKETS for n in _PREFIXES if n <= len(word))]


class _Known(dict):
    """What a function gives for each word met so far."""

    def __init__(self, function) -> None:
        super().__init__()
        self.function = function

    def __missing__(self, word: str):
        if len(self) >= _MOST_WORDS:
            self.clear()
        self[word] = value = self.function(word)
        return value


def _words(text: str) -> set[str]:
    return set(_WORD.findall(text.lower()))


def labelled_sample(documents: DataFrame, labels: DataFrame, most: int = MOST_LABELLED, key: str = "doc_id", label: str = "toxic") -> DataFrame:
    """``text``, ``label`` and ``weight`` of about ``most`` documents of each label, or of all if there are fewer.

    The sample is drawn from the labels, so that only its rows are sent to the texts. Weights restore the labels' true shares.
    Rows with a null id or label are left out; an id with both labels counts as labelled 1.
    """
    known = labels.where(F.col(key).isNotNull() & F.col(label).isin(0, 1)).groupBy(F.col(key).alias("id")).agg(F.max(label).cast("int").alias("label"))
    share = {row.label: min(1.0, most / row["count"]) for row in known.groupBy("label").count().collect()}
    rate = F.when(F.col("label") == 1, share.get(1, 1.0)).otherwise(share.get(0, 1.0))
    drawn = known.where(F.pmod(F.xxhash64(F.lit("sample"), "id"), F.lit(1 << 30)) < rate * (1 << 30)).withColumn("weight", 1 / rate)
    texts = documents.select(F.col(key).alias("id"), F.col("text"))
    return texts.join(F.broadcast(drawn), "id").select("text", "label", "weight")


def _telling(sample: DataFrame, least: float) -> np.ndarray:
    """Features that documents of label 1 have far more often than others, and not by chance, as the likelihood ratio of their counts tells."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, found = _Known(word_features), np.zeros((2, _BUCKETS))
        for batch in slices(batches, "text"):
            for text, label in zip(batch.column("text").to_pylist(), batch.column("label").to_pylist(), strict=True):
                found[label, list({f for word in _words(text or "") for f in known[word]})] += 1
        some = np.flatnonzero(found.any(axis=0))
        yield pa.RecordBatch.from_arrays([pa.array(some), *map(pa.array, found[:, some])], names=["feature", "no", "yes"])

    found = sample.mapInArrow(count, "feature long, no double, yes double").groupBy("feature").agg(F.sum("no").alias("no"), F.sum("yes").alias("yes"))
    sizes = {row.label: row["count"] for row in sample.groupBy("label").count().collect()}
    counts = found.toArrow()  # one row for each bucket at most
    feature, no, yes = (counts[c].to_numpy() for c in counts.column_names)
    without, having = sizes.get(0, 0), sizes.get(1, 0)
    cells = [no, yes, without - no, having - yes, np.full(len(no), without + having)]
    margins = [no + yes, without + having - no - yes, np.full(len(no), without), np.full(len(no), having)]
    entropy = [x * np.log(np.maximum(x, 1)) for x in (*cells, *margins)]
    ratio = 2 * (sum(entropy[:5]) - sum(entropy[5:]))
    return np.sort(feature[(ratio >= least) & (yes * without > LEAST_LIFT * no * having)])


def fit(sample: DataFrame, least: float = LEAST_EVIDENCE, steps: int = 200) -> ToxicityModel:
    """Fit the sentence model to ``text``, ``label`` (0 or 1) and ``weight`` of a bounded sample of documents.

    Null texts count as empty. Without rows of label 1 every score is next to 0.
    """
    ship_package(sample.sparkSession)
    sample = materialize(sample, "labelled-documents")
    features = _telling(sample, least)

    def reduce(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        telling = {f: i for i, f in enumerate(features.tolist())}
        known = _Known(lambda word: [telling[f] for f in word_features(word) if f in telling])
        for batch in slices(batches, "text"):
            sizes, places = [], []
            for text in batch.column("text").to_pylist():
                found = [[i for word in _words(s) for i in known[word]] for s in _SENTENCE.findall(text or "")]
                sizes.append([len(f) for f in found if f])
                places.append([i for f in found for i in f])
            yield pa.RecordBatch.from_arrays(
                [batch.column("label"), batch.column("weight"), pa.array(sizes, _INTS), pa.array(places, _INTS)],
                names=["label", "weight", "sizes", "places"],
            )

    rows = sample.mapInArrow(reduce, "label int, weight double, sizes array<int>, places array<int>")
    return _learn(rows.toArrow(), features, steps)


def _learn(rows: pa.Table, features: np.ndarray, steps: int) -> ToxicityModel:
    """Weights by gradient descent on the noisy-or likelihood, with Adam's step sizes."""
    label, weight = (rows[c].to_numpy().astype(np.float64) for c in ("label", "weight"))
    if not (label * weight).any():
        return ToxicityModel(-30.0, -30.0, features, np.zeros(len(features)))
    sizes = rows["sizes"].combine_chunks()
    document = np.repeat(np.arange(len(label)), pc.list_value_length(sizes).to_numpy())
    sentence = np.repeat(np.arange(len(document)), sizes.flatten().to_numpy())
    place = rows["places"].combine_chunks().flatten().to_numpy()

    weight /= weight.sum()
    values = np.append(np.zeros(len(features)), [-3.0, -3.0])
    mean, square = np.zeros_like(values), np.zeros_like(values)
    for step in range(1, steps + 1):
        chance = _chance(values[-2] + np.bincount(sentence, values[place], len(document)))
        leak = _chance(values[-1])
        clean = (1 - leak) * np.exp(np.bincount(document, np.log1p(-chance), len(label)))
        pull = weight * np.where(label > 0, -clean / np.maximum(1 - clean, 1e-12), 1.0)
        slope = pull[document] * chance
        gradient = np.append(np.bincount(place, slope[sentence], len(features)), [slope.sum(), pull.sum() * leak])
        gradient[:-2] += 1e-5 * values[:-2]
        mean, square = 0.9 * mean + 0.1 * gradient, 0.99 * square + 0.01 * gradient**2
        values -= 0.2 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return ToxicityModel(float(values[-2]), float(values[-1]), features, values[:-2])


def _chance(odds: np.ndarray | float) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(odds, -30, 30)))


def score(documents: DataFrame, model: ToxicityModel, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id``, ``score`` and ``toxic_sentences`` of every row.

    ``score`` is the chance that the text is toxic. For texts with a score of 0.5 or more, ``toxic_sentences`` has the places (``start``, ``end``, in characters, end exclusive) and own
    scores of the sentences to blame: the most toxic one and those at least half as toxic; for other texts it is empty.

    Null and empty texts have the lowest score, as have all texts without a telling word. Each row is judged by its own text, which is read whole; repeated or null ids
    don't matter. Further columns are ignored, and an empty table gives an empty result.
    """
    spans = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("score", pa.float64())]))

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = dict(zip(model.features.tolist(), model.weights.tolist(), strict=True))
        known, leak = _Known(lambda word: sum(weights.get(f, 0.0) for f in word_features(word))), _chance(model.leak)
        for batch in slices(batches, "text"):
            scores, blamed = np.zeros(batch.num_rows), []
            for row, value in enumerate(batch.column("text").to_pylist()):
                value, found = value or "", []
                if any(map(known.__getitem__, _words(value))):
                    found = [(m.span(), sum(map(known.__getitem__, _words(m[0])))) for m in _SENTENCE.finditer(value)]
                    found = [(span, _chance(model.bias + odds)) for span, odds in found if odds]
                chance = np.array([c for _, c in found])
                scores[row] = 1 - (1 - leak) * np.exp(np.log1p(-chance).sum())
                blamed.append([(*span, c) for span, c in found if scores[row] >= 0.5 and c >= chance.max() / 2])
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(scores), pa.array(blamed, spans)], names=["id", "score", "toxic_sentences"])

    ship_package(documents.sparkSession)
    rows = documents.select(F.col(key).alias("id"), F.col(text).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    schema = f"id {kind}, score double, toxic_sentences array<struct<start: int, end: int, score: double>>"
    return rows.mapInArrow(judge, schema).withColumnRenamed("id", key)


def held_out(doc_id: Column) -> Column:
    """A fixed fifth of the ids, kept from training to measure accuracy."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 5 == 0, F.lit(False))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, by a model of the labelled documents not held out."""
    documents, labels = (read_table(spark, data_dir, name) for name in ("documents", "labels"))
    model = fit(labelled_sample(documents, labels.where(~held_out(F.col("doc_id")))))
    return score(documents, model).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "toxic_sentences"
    )
