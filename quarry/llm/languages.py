"""Language identification of whole texts, with spans for mixed-language text.

Words (runs of letters) get a score per language from letter trigrams. The script of a
word rules out languages that don't use it. A Viterbi path over the words, which pays a
penalty for every change of language, then labels spans; the language with most letters
is that of the text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.llm.hashing import slices, text_buffer
from quarry.session import ship_package
from quarry.sources.tables import read_table

UNDETERMINED = "und"
# Beyond this many labelled documents, the classifier is fitted on a sample of about that size.
TRAINING_DOCUMENTS = 20_000
# The sample has about this many documents of every language at least, or all that there are.
LEAST_PER_LANGUAGE = 100
SWITCH_PENALTY = 12.0
_BUCKETS = 1 << 17
_SLICE = 1 << 18

# First code points of blocks of letters and the script that each block belongs to.
SCRIPTS = [
    (0x0000, "latin"),
    (0x0370, "greek"),
    (0x0400, "cyrillic"),
    (0x0530, "armenian"),
    (0x0590, "hebrew"),
    (0x0600, "arabic"),
    (0x0900, "devanagari"),
    (0x0980, "indic"),
    (0x0E00, "thai"),
    (0x0E80, "asian"),
    (0x10A0, "georgian"),
    (0x1100, "hangul"),
    (0x1200, "african"),
    (0x1E00, "latin"),
    (0x1F00, "greek"),
    (0x2000, "symbols"),
    (0x3040, "kana"),
    (0x3100, "han"),
    (0xAC00, "hangul"),
    (0xD800, "symbols"),
    (0xF900, "han"),
    (0xFB00, "symbols"),
    (0x20000, "han"),
]
_SCRIPT_NAMES = sorted({name for _, name in SCRIPTS})
_SCRIPT_FIRST = np.array([first for first, _ in SCRIPTS])
_SCRIPT_ID = np.array([_SCRIPT_NAMES.index(name) for _, name in SCRIPTS])
_LETTER = np.zeros(256, dtype=bool)
_LETTER[ord("a") : ord("z") + 1] = True
_LETTER[0x80:] = True


@dataclass
class LanguageModel:
    languages: list[str]
    weights: np.ndarray  # language x trigram bucket: log-probability
    scripts: np.ndarray  # language x script: whether the language uses it


@dataclass
class Words:
    """Runs of letters of several lower-cased texts."""

    starts: np.ndarray
    letters: np.ndarray  # bytes of each word
    before: np.ndarray  # number of words before each text
    trigrams: np.ndarray  # bucket of the trigram around each letter byte
    first: np.ndarray  # place of each word's first trigram
    script: np.ndarray
    plain: np.ndarray  # whether each word starts with an ASCII letter


def read_words(column: pa.Array) -> Words:
    data, ends = text_buffer(pc.utf8_lower(column))
    letter = _LETTER[data]
    plain = np.where(letter, data, np.uint8(0x20)).astype(np.uint32)
    edge = np.zeros(len(data) + 1, dtype=bool)
    edge[ends] = True
    inside = letter[1:] & letter[:-1] & ~edge[1:-1] if len(data) else np.zeros(0, dtype=bool)
    starts = np.flatnonzero(letter & ~np.concatenate([[False], inside])[: len(data)])
    stops = np.flatnonzero(letter & ~np.concatenate([inside, [False]])[: len(data)]) + 1
    left = np.concatenate([[0x20], plain[:-1]])[: len(data)].astype(np.uint32)
    right = np.concatenate([plain[1:], [0x20]])[: len(data)].astype(np.uint32)
    left[starts] = 0x20
    right[stops - 1] = 0x20
    code = (left << 16) | (plain << 8) | right
    bucket = ((code * np.uint32(2654435761)) >> np.uint32(15)).astype(np.int32)
    places = np.flatnonzero(letter)
    lead = data[starts].astype(np.int64)
    tail = [data[np.minimum(starts + i, len(data) - 1)].astype(np.int64) & 0x3F for i in (1, 2, 3)] if len(data) else [lead] * 3
    point = np.select(
        [lead < 0x80, lead < 0xE0, lead < 0xF0],
        [lead, (lead & 0x1F) << 6 | tail[0], (lead & 0x0F) << 12 | tail[0] << 6 | tail[1]],
        (lead & 0x07) << 18 | tail[0] << 12 | tail[1] << 6 | tail[2],
    )
    script = _SCRIPT_ID[np.searchsorted(_SCRIPT_FIRST, point, side="right") - 1]
    letters = stops - starts
    return Words(starts, letters, np.searchsorted(starts, ends), bucket[places], np.cumsum(letters) - letters, script, lead < 0x80)


def fit(documents: DataFrame, text: str = "text", lang: str = "lang", most: int = TRAINING_DOCUMENTS) -> LanguageModel:
    """Learn every language of the labelled rows, however rare.

    Of more than ``most`` rows a sample is read: about ``most`` rows of the whole table, and of rare
    languages as many as an equal share of ``most`` allows, or all. Rows without a letter or
    without a language teach nothing. With no labelled row at all the model has no language.
    """
    ship_package(documents.sparkSession)
    labelled = documents.select(F.col(text).alias("text"), F.col(lang).alias("lang")).where(
        F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")
    )
    known = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    total = sum(known.values())
    sample = labelled
    if total > most:
        share = max(most / len(known), LEAST_PER_LANGUAGE)
        sample = labelled.sampleBy("lang", {name: min(1.0, max(most / total, share / n)) for name, n in known.items()}, seed=7)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, tuple[np.ndarray, np.ndarray]] = {}
        for batch in slices(batches, "text", _SLICE):
            names = np.array(batch.column("lang").to_pylist(), dtype=object)
            for name in set(names):
                words = read_words(batch.column("text").filter(pa.array(names == name)))
                grams, scripts = totals.setdefault(name, (np.zeros(_BUCKETS), np.zeros(len(_SCRIPT_NAMES))))
                grams += np.bincount(words.trigrams, minlength=_BUCKETS)
                scripts += np.bincount(words.script, minlength=len(_SCRIPT_NAMES))
        for name, (grams, scripts) in totals.items():
            yield pa.RecordBatch.from_pydict(
                {"lang": [name], "grams": [grams.astype("<f4").tobytes()], "scripts": [scripts.astype("<f4").tobytes()]}
            )

    # A few tasks count the bounded sample, so that few count tables reach the driver.
    rows = sample.repartition(8).mapInArrow(count, "lang string, grams binary, scripts binary").collect()
    languages = sorted({r.lang for r in rows})
    weights = np.full((len(languages), _BUCKETS), 0.2)
    scripts = np.zeros((len(languages), len(_SCRIPT_NAMES)))
    for r in rows:
        weights[languages.index(r.lang)] += np.frombuffer(r.grams, "<f4")
        scripts[languages.index(r.lang)] += np.frombuffer(r.scripts, "<f4")
    weights = np.log(weights / weights.sum(axis=1, keepdims=True)).astype(np.float32)
    return LanguageModel(languages, weights, scripts >= 0.01 * scripts.sum(axis=1, keepdims=True))


def _scores(words: Words, model: LanguageModel) -> np.ndarray:
    """Word x language: summed trigram log-probabilities, less the best language's."""
    if not len(words.starts):
        return np.zeros((0, len(model.languages)))
    scores = np.stack([np.add.reduceat(w[words.trigrams], words.first) for w in model.weights], axis=1).astype(np.float64)
    uses = model.scripts[:, words.script].T
    scores[~uses] = -1e4
    scores -= scores.max(axis=1, keepdims=True)
    return np.where(uses.any(axis=1, keepdims=True), np.maximum(scores, -50.0), 0.0)


def _path(scores: np.ndarray, penalty: float) -> np.ndarray:
    """Languages of the words of one text on the best path."""
    total = np.zeros(scores.shape[1])
    came = np.empty(scores.shape, dtype=np.int32)
    own = np.arange(scores.shape[1])
    for i, word in enumerate(scores):
        best = int(total.argmax())
        change = total < total[best] - penalty
        came[i] = np.where(change, best, own)
        total = np.where(change, total[best] - penalty, total) + word
    path = np.empty(len(scores), dtype=np.int32)
    at = int(total.argmax())
    for i in range(len(scores) - 1, -1, -1):
        path[i] = at
        at = came[i, at]
    return path


def label_words(words: Words, model: LanguageModel, penalty: float = SWITCH_PENALTY) -> tuple[np.ndarray, np.ndarray]:
    """Language of every word, and whether the language uses the word's script."""
    scores = _scores(words, model)
    texts = len(words.before) - 1
    text = np.repeat(np.arange(texts), np.diff(words.before))
    sums = np.stack([np.bincount(text, weights=s, minlength=texts) for s in scores.T], axis=1)
    main = sums.argmax(axis=1)
    labels = main[text].astype(np.int32)
    # One language is the best path unless another gains more than a switch somewhere.
    lead = scores - np.take_along_axis(scores, main[text][:, None], axis=1)
    mixed = np.zeros(texts, dtype=bool)
    for gain in lead.T:
        run = np.cumsum(gain)
        run -= np.concatenate([[0.0], run])[words.before[:-1]][text]
        low = np.minimum.accumulate(np.minimum(run - gain, 0) - text * 1e9) + text * 1e9
        mixed[text[run - low > penalty]] = True
    for i in np.flatnonzero(mixed):
        part = slice(words.before[i], words.before[i + 1])
        labels[part] = _path(scores[part], penalty)
    return labels, model.scripts[labels, words.script]


def identify(documents: DataFrame, model: LanguageModel, text: str = "text", penalty: float = SWITCH_PENALTY) -> DataFrame:
    """Language of every row of ``documents``.

    Columns: ``row`` (the whole input row as a struct, so that no name can clash), ``lang_pred``, ``score`` (share of the letters that lie in spans of that
    language and in a script it uses, 0 to 1), ``known`` (the same share for all languages together) and ``lang_spans``, the spans as structs of
    ``lang`` and ``words`` in text order.

    Texts that are null or have no letter, and all texts if the model has no language,
    are ``und`` with score 0 and no spans. Of languages with equally many letters the first in
    alphabetical order is taken. Rows are neither dropped nor merged.
    """
    spark = documents.sparkSession
    ship_package(spark)
    shared = spark.sparkContext.broadcast(model)

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        names = np.array([*known.languages, UNDETERMINED], dtype=object)
        for batch in slices(batches, "text", _SLICE):
            words = read_words(batch.column("text"))
            rows = batch.num_rows
            lang, score, told = np.full(rows, len(known.languages)), np.zeros(rows), np.zeros(rows)
            spans = [[] for _ in range(rows)]
            if known.languages:
                labels, fits = label_words(words, known)
                text_of = np.repeat(np.arange(rows), np.diff(words.before))
                share = np.zeros((rows, len(known.languages)))
                sure = np.zeros_like(share)
                np.add.at(share, (text_of, labels), words.letters)
                np.add.at(sure, (text_of, labels), words.letters * fits)
                some = np.flatnonzero(share.any(axis=1))
                wide = [i for i in some if not _has_letter(batch.column("text")[int(i)], words, i)]
                some = np.setdiff1d(some, wide)
                lang[some] = share[some].argmax(axis=1)
                score[some] = sure[some, lang[some]] / share[some].sum(axis=1)
                told[some] = sure[some].sum(axis=1) / share[some].sum(axis=1)
                cut = np.flatnonzero(np.diff(labels, prepend=-1) | np.diff(text_of, prepend=-1)) if len(labels) else []
                sizes = np.diff(np.append(cut, len(labels)))
                for at, size in zip(cut, sizes, strict=True):
                    if lang[text_of[at]] < len(known.languages):
                        spans[text_of[at]].append({"lang": names[labels[at]], "words": int(size)})
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("row"),
                    pa.array(names[lang], pa.string()),
                    pa.array(score),
                    pa.array(told),
                    pa.array(spans, pa.list_(pa.struct([("lang", pa.string()), ("words", pa.int64())]))),
                ],
                names=["row", "lang_pred", "score", "known", "lang_spans"],
            )

    rows = documents.select(F.struct(*(F.col(f"`{c}`") for c in documents.columns)).alias("row"), F.col(text).alias("text"))
    found = [("lang_pred", "string"), ("score", "double"), ("known", "double"), ("lang_spans", "array<struct<lang: string, words: long>>")]
    schema = T.StructType([rows.schema["row"], *(T.StructField(name, T.DataType.fromDDL(kind)) for name, kind in found)])
    return rows.mapInArrow(label, schema)


def _has_letter(text: pa.Scalar, words: Words, i: int) -> bool:
    """Whether a text has a letter: certain if a word starts with an ASCII letter, else looked up."""
    return bool(words.plain[words.before[i] : words.before[i + 1]].any()) or any(map(str.isalpha, text.as_py()))


def held_out(doc_id: Column) -> Column:
    """A fixed quarter of the ids, kept from training to measure accuracy."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 4 == 2, F.lit(False))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document, by a model of the documents not held out."""
    documents = read_table(spark, data_dir, "documents")
    model = fit(documents.where(~held_out(F.col("doc_id"))))
    found = identify(documents.select("doc_id", "text"), model)
    return found.select("row.doc_id", held_out(F.col("row.doc_id")).alias("held_out"), "lang_pred", "score", "lang_spans")
