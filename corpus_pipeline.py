"""From raw documents to sampled training segmentations, in five stages.

Each stage is a function of ``(spark, docs, sf_dir)``: ``docs`` is what the stage before kept and
``sf_dir`` the folder of input tables. All stages but the last return the columns of
``documents``. ``run`` writes every stage's result as Parquet into the shared folder and reads it
back for the next one, so that a lost executor costs one stage's tasks at most.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.dealing import sent_if_small
from quarry.llm.decontaminate import find_leaks
from quarry.llm.languages import UNDETERMINED, fit, identify
from quarry.llm.sampled_pieces import sample_segmentations
from quarry.llm.secrets import find_secrets, redact
from quarry.llm.shingle_join import similar_documents
from quarry.plans.common import materialize
from quarry.sources.tables import read_table

# Least share of a document's letters that must lie in text of known languages.
LEAST_LANGUAGE_SHARE = 0.3


def unused(name: str, docs: DataFrame) -> str:
    """``name``, changed until ``docs`` has no such column."""
    while name.lower() in map(str.lower, docs.columns):
        name += "_"
    return name


def numbered(docs: DataFrame, name: str) -> DataFrame:
    """``docs`` with a number of its own for every row, written so that the numbers stay."""
    return materialize(docs.withColumn(name, F.monotonically_increasing_id()), "numbered-documents")


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents in one or several languages that the labelled documents have.

    Documents without letters (null and empty ones too), or mostly in scripts of no such language, go. Without any
    labelled document none stays.
    """
    found = identify(docs, fit(docs))
    return found.where((F.col("lang_pred") != UNDETERMINED) & (F.col("known") >= LEAST_LANGUAGE_SHARE)).select("row.*")


def one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies: the one with the smallest id.

    Every row is a document of its own. Null ids come last, and of rows with equal ids one stays. Documents without
    words have no copies.
    """
    row = unused("row", docs)
    rows = numbered(docs, row)
    near = similar_documents(rows, key=row, numbered=True).where("n_links > 0").select(F.col(row).alias("row"), "component_id")
    near = materialize(near, "near-copies")
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row")).alias("first")
    kept = rows.select(F.col(row).alias("row"), "doc_id").join(sent_if_small(near), "row").groupBy("component_id").agg(first)
    further = materialize(near.join(kept.select("first.row"), "row", "left_anti").select("row"), "further-copies")
    return _without(rows, row, further).select(*docs.columns)


def _without(rows: DataFrame, row: str, dropped: DataFrame) -> DataFrame:
    """``rows`` whose number is not in ``dropped``, a written table of the column ``row``."""
    return rows.join(sent_if_small(dropped.select(F.col("row").alias(row))), row, "left_anti")


def without_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold an item of the benchmark.

    Every row is judged by its own text, also with a null or repeated id. With an empty benchmark all stay.
    """
    row = unused("row", docs)
    rows = numbered(docs, row)
    leaks = find_leaks(rows, read_table(spark, sf_dir, "benchmark"), key=row).select(F.col("doc_id").alias("row")).distinct()
    return _without(rows, row, materialize(leaks, "leaks")).select(*docs.columns)


def without_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials by a mark; documents stay, those without text unchanged."""
    spans = unused("secrets", docs)
    found = find_secrets(docs, into=spans).withColumn("text", redact("text", spans))
    return found.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def segmentations(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sampled segmentations of every document; TOKENIZER_DIR names the model's folder."""
    return sample_segmentations(docs, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


STAGES = [
    ("language", known_language),
    ("near_copies", one_per_group),
    ("benchmark", without_benchmark),
    ("secrets", without_secrets),
    ("segmentations", segmentations),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), f"corpus-{name}")
    return docs
