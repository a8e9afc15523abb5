"""Word-count and inverted-index jobs over text lines.

``corpus_lines`` holds one row per line of a tree of text files (``path``,
``line_no``, ``line``); ``documents`` holds whole multi-line texts.
"""

from __future__ import annotations

import sys
from typing import TextIO

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import text as T
from quarry.operators.ranking import top_n_per_group
from quarry.plans.common import materialize, output_dir, write_routed_text, write_sorted_text
from quarry.sources.files import text_tree
from quarry.sources.tables import read_table

CORPUS = "corpus_lines"


def _corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, CORPUS)


def _count_line():
    return F.concat(F.col("word"), F.lit("\t"), F.col("count").cast("string"))


def word_count_job(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Count single-space tokens over all lines and write ``word<TAB>count``
    lines sorted by word into a new folder (which must not exist)."""
    return _count_words(_corpus(spark, data_dir), output)


def _count_words(lines: DataFrame, output: str | None) -> DataFrame:
    counts = materialize(T.word_count(lines), "word-counts")
    write_sorted_text(counts, _count_line(), ["word"], output_dir(lines.sparkSession, "word-count-text", output))
    return counts


def word_count_combiner_job(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Word count with partial counts summed per task before the final sum.

    The per-task partial sums are Spark's partial aggregate inside
    ``word_count``; ``merge_partial_counts`` then re-sums the merged partial
    counts, which leaves them unchanged and needs no further shuffle because the
    counts are already partitioned by word.
    """
    partial = T.word_count(_corpus(spark, data_dir))
    counts = materialize(T.merge_partial_counts(partial), "word-counts-combined")
    write_sorted_text(counts, _count_line(), ["word"], output_dir(spark, "word-count-combined-text", output))
    return counts


def word_count_length_routed_job(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Word count routed to two outputs: words of five or more UTF-16 units to
    bucket 0, shorter ones to bucket 1, each sorted by word."""
    routed = materialize(T.with_length_bucket(T.word_count(_corpus(spark, data_dir))), "word-counts-routed")
    write_routed_text(routed, _count_line(), "bucket", ["word"], output_dir(spark, "word-count-routed-text", output))
    return routed


def print_word_counts(counts: DataFrame, out: TextIO | None = None) -> int:
    """Print one ``(word,count)`` line per word.

    Rows are streamed to the driver one partition at a time
    (``toLocalIterator``), so the driver never holds the whole result.
    """
    out = out or sys.stdout
    n = 0
    for row in counts.orderBy("word").toLocalIterator():
        out.write(f"({row['word']},{row['count']})\n")
        n += 1
    out.flush()
    return n


def word_count_print_job(spark: SparkSession, data_dir: str, out: TextIO | None = None) -> DataFrame:
    """Word count whose result is printed line by line on the driver's console."""
    counts = materialize(T.word_count(_corpus(spark, data_dir)), "word-counts-printed")
    print_word_counts(counts, out)
    return counts


def _corpus_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.lines_by_base_name(_corpus(spark, data_dir))


def term_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """``file``, ``word``, ``tf`` over the corpus (file = base name of the path)."""
    return T.term_frequency(_corpus_files(spark, data_dir))


def inverted_index_job(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """For each word, every file holding it with the count there; also writes one
    printable index line per word into a new folder."""
    index = materialize(T.inverted_index(T.term_frequency(_corpus_files(spark, data_dir))), "inverted-index")
    T.index_lines(index).write.mode("errorifexists").text(output_dir(spark, "inverted-index-text", output))
    return index


def index_folder(spark: SparkSession, root: str) -> DataFrame:
    """Inverted index of every text file under ``root`` (hidden files included),
    files identified by base name."""
    return T.inverted_index(T.term_frequency(T.lines_by_base_name(text_tree(spark, root))))


def index_word_weights_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every word of every file with its count there, the number of files that have it, and how telling it is."""
    lines = _corpus_files(spark, data_dir)
    tf = materialize(T.term_frequency(lines), "term-frequencies")
    return T.word_weights(tf, lines.select("file").distinct().count())


def word_count_folder(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """``word_count_job`` over every file of a folder tree, hidden and nested ones included."""
    return _count_words(text_tree(spark, root), output)


def inverted_index_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each word, the sorted base names of the files holding it."""
    return T.inverted_index_files(T.term_frequency(_corpus_files(spark, data_dir)))


def top_terms_per_file(spark: SparkSession, data_dir: str, n: int = 3) -> DataFrame:
    """The ``n`` most frequent words of each file, ties by word."""
    tf = T.term_frequency(_corpus_files(spark, data_dir))
    top = top_n_per_group(tf, ["file"], [F.col("tf").desc(), F.col("word").asc()], n)
    return top.select("file", F.col("position").cast("int").alias("position"), "word", "tf")


# Words looked up by the registered lookup query: common, rare, non-ASCII and absent ones.
LOOKUP_WORDS = ["bimeam", "faina", "İstem", "数据", "absentword"]


def index_term_lookup(spark: SparkSession, data_dir: str, words: list[str] | None = None) -> DataFrame:
    """Postings (word, file, tf) of the query words."""
    return T.term_lookup(_corpus_files(spark, data_dir), words or LOOKUP_WORDS)


def documents_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word count over ``documents``, each text split into lines first."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return T.word_count(T.document_lines(docs))


def documents_inverted_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inverted index over ``documents``; each document is the file ``file_<doc_id>``."""
    docs = read_table(spark, data_dir, "documents")
    named = docs.select(F.concat(F.lit("file_"), F.col("doc_id").cast("string")).alias("file"), "text")
    return T.inverted_index(T.document_term_frequency(named))


# The same results stated in SQL (DuckDB dialect), used by the tests as an independent
# statement of each result. Tables are views named after the input tables.

_SPACE_TOKENS_SQL = """
CASE WHEN {c} = '' THEN ['']
     WHEN rtrim({c}, ' ') = '' THEN []::VARCHAR[]
     ELSE string_split(rtrim({c}, ' '), ' ') END"""

_WS = "[ \\t\\n\\x0B\\f\\r]"
_WHITESPACE_TOKENS_SQL = (
    "CASE WHEN {c} = '' THEN [''] "
    f"WHEN regexp_replace({{c}}, '{_WS}+$', '') = '' THEN []::VARCHAR[] "
    f"ELSE regexp_split_to_array(regexp_replace({{c}}, '{_WS}+$', ''), '{_WS}+') END"
)

WORD_COUNT_SQL = f"""
SELECT word, count(*)::BIGINT AS count
FROM (SELECT unnest({_SPACE_TOKENS_SQL.format(c='line')}) AS word FROM corpus_lines)
GROUP BY word
"""

WORD_COUNT_ROUTED_SQL = f"""
SELECT word, count(*)::BIGINT AS count,
       CASE WHEN length(word) + length(regexp_replace(word, '[^\\x{{10000}}-\\x{{10FFFF}}]', '', 'g')) >= 5
            THEN 0 ELSE 1 END::INTEGER AS bucket
FROM (SELECT unnest({_SPACE_TOKENS_SQL.format(c='line')}) AS word FROM corpus_lines)
GROUP BY word
"""

TERM_FREQUENCY_SQL = f"""
SELECT file, word, count(*)::BIGINT AS tf
FROM (SELECT regexp_replace(path, '^.*/', '') AS file,
             unnest({_WHITESPACE_TOKENS_SQL.format(c='line')}) AS word
      FROM corpus_lines)
GROUP BY file, word
"""

WORD_WEIGHTS_SQL = f"""
SELECT file, word, tf, df, tf * ln((SELECT count(DISTINCT regexp_replace(path, '^.*/', '')) FROM corpus_lines) / df) AS weight
FROM (SELECT *, count(*) OVER (PARTITION BY word) AS df FROM ({TERM_FREQUENCY_SQL}))
"""

INVERTED_INDEX_SQL = f"""
SELECT word, list({{'file': file, 'tf': tf}} ORDER BY file) AS postings
FROM ({TERM_FREQUENCY_SQL}) GROUP BY word
"""

INVERTED_INDEX_FILES_SQL = f"""
SELECT word, list(file ORDER BY file) AS files, count(*)::INTEGER AS file_count
FROM ({TERM_FREQUENCY_SQL}) GROUP BY word
"""

TOP_TERMS_PER_FILE_SQL = f"""
SELECT file, position::INTEGER AS position, word, tf FROM (
  SELECT *, row_number() OVER (PARTITION BY file ORDER BY tf DESC, word) AS position
  FROM ({TERM_FREQUENCY_SQL})) WHERE position <= 3
"""

INDEX_TERM_LOOKUP_SQL = f"""
SELECT word, file, tf FROM ({TERM_FREQUENCY_SQL})
WHERE word IN ('bimeam', 'faina', 'İstem', '数据', 'absentword')
"""

_DOCUMENT_LINES_SQL = """
SELECT doc_id, unnest(CASE WHEN text = '' THEN []::VARCHAR[]
       ELSE regexp_split_to_array(regexp_replace(text, '(\\r\\n|\\r|\\n)$', ''), '\\r\\n|\\r|\\n') END) AS line
FROM documents WHERE text IS NOT NULL
"""

DOCUMENTS_WORD_COUNT_SQL = f"""
SELECT word, count(*)::BIGINT AS count
FROM (SELECT unnest({_SPACE_TOKENS_SQL.format(c='line')}) AS word FROM ({_DOCUMENT_LINES_SQL}))
GROUP BY word
"""

DOCUMENTS_INVERTED_INDEX_SQL = f"""
SELECT word, list({{'file': file, 'tf': tf}} ORDER BY file) AS postings FROM (
  SELECT file, word, count(*)::BIGINT AS tf FROM (
    SELECT 'file_' || doc_id::VARCHAR AS file, unnest({_WHITESPACE_TOKENS_SQL.format(c='line')}) AS word
    FROM ({_DOCUMENT_LINES_SQL}))
  GROUP BY file, word)
GROUP BY word
"""
