"""Word counts, per-file term frequencies and inverted indexes.

Every count is a ``groupBy`` whose partial aggregate runs inside each map task
(Spark's combiner), so a very frequent word costs one partial row per task in
the shuffle, not one row per occurrence.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.functions.hashing import utf16_length
from quarry.functions.parse import evaluate_once
from quarry.functions.text import base_name, space_tokens, split_text_lines, whitespace_tokens


def space_split_words(lines: DataFrame, line_col: str = "line", keep: Sequence[str] = ()) -> DataFrame:
    """One row per single-space token of each line: ``word`` (plus ``keep``)."""
    return lines.select(*keep, F.explode(space_tokens(line_col)).alias("word"))


def whitespace_split_words(lines: DataFrame, line_col: str = "line", keep: Sequence[str] = ()) -> DataFrame:
    """One row per whitespace-run token of each line: ``word`` (plus ``keep``)."""
    return lines.select(*keep, F.explode(whitespace_tokens(line_col)).alias("word"))

# Words with at least one row in this many are treated as common.
COMMON_WORDS = 1000


def word_count(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """``word``, ``count``: occurrences of each single-space token."""
    return (
        space_split_words(lines, line_col)
        .groupBy("word")
        .agg(F.count(F.lit(1)).alias("count"))
    )


def merge_partial_counts(partials: DataFrame, count_col: str = "count") -> DataFrame:
    """Sum partial ``word``/``count`` rows into totals.

    The merge is a sum, so it may be applied to any split of the input, to its
    own output, or to counts produced by earlier runs.
    """
    return partials.groupBy("word").agg(F.sum(count_col).cast("bigint").alias("count"))


def length_bucket(word: Column, min_length: int = 5) -> Column:
    """0 when ``word`` has at least ``min_length`` UTF-16 units, else 1."""
    return F.when(utf16_length(word) >= min_length, F.lit(0)).otherwise(F.lit(1)).cast("int")


def with_length_bucket(counts: DataFrame, min_length: int = 5) -> DataFrame:
    """Add ``bucket`` routing long words to 0 and short ones to 1."""
    return counts.withColumn("bucket", length_bucket(F.col("word"), min_length))


def document_lines(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Split multi-line documents into ``doc_id``, ``line`` rows (CRLF, CR or LF)."""
    return documents.select(id_col, F.explode(split_text_lines(text_col)).alias("line"))


def lines_by_base_name(lines: DataFrame, path_col: str = "path", line_col: str = "line") -> DataFrame:
    """``file`` (base name of the path), ``line``."""
    return lines.select(base_name(path_col).alias("file"), F.col(line_col).alias("line"))


def term_frequency(file_lines: DataFrame, file_col: str = "file", line_col: str = "line") -> DataFrame:
    """``file``, ``word``, ``tf``: whitespace-token occurrences per file.

    This flat table is the form of the index that scales: its rows are spread
    over all tasks however common a word is.
    """
    return (
        whitespace_split_words(file_lines.withColumnRenamed(file_col, "file"), line_col, keep=["file"])
        .groupBy("file", "word")
        .agg(F.count(F.lit(1)).alias("tf"))
    )


def document_term_frequency(documents: DataFrame, file_col: str = "file", text_col: str = "text") -> DataFrame:
    """``file``, ``word``, ``tf`` for whole texts with one row per file.

    All words of a file are in its row, so they are counted there: equal words are neighbours
    in the sorted tokens. Nothing is shuffled.
    """
    lines = split_text_lines(F.coalesce(F.col(text_col), F.lit("")))
    tokens = F.array_sort(F.flatten(F.transform(lines, whitespace_tokens)))
    starts = F.expr("filter(sequence(0, size(tokens) - 1), i -> i = 0 or tokens[i] <> tokens[i - 1])")
    counts = F.expr(
        "transform(starts, (s, i) -> struct(tokens[s] as word, "
        "cast(coalesce(get(starts, i + 1), size(tokens)) - s as bigint) as tf))"
    )
    sorted_tokens = evaluate_once(documents, [F.col(file_col).alias("file")], tokens, "tokens").where("size(tokens) > 0")
    runs = evaluate_once(sorted_tokens, ["file", "tokens"], starts, "starts")
    return runs.select("file", F.inline(counts))


def word_weights(tf: DataFrame, files: int) -> DataFrame:
    """``tf`` (``file``, ``word``, ``tf``) with ``df``, the number of files that have the word, and ``weight`` = tf * ln(files / df).

    ``tf`` is read twice, so it should be a stored table; ``files`` counts all files, those without words included. The
    most common words are sent to where their rows are: at most ``COMMON_WORDS`` words can each have that share of all rows.
    Only words below it are joined by a shuffle, so no task gets all rows of a very common word.
    """
    counts = tf.groupBy("word").agg(F.count(F.lit(1)).alias("df"))
    least = tf.count() / COMMON_WORDS
    common = F.broadcast(counts.where(F.col("df") >= least))
    rare = tf.join(common, "word", "left_anti").join(counts.where(F.col("df") < least), "word")
    weight = F.col("tf") * F.log(F.lit(files) / F.col("df"))
    return tf.join(common, "word").unionByName(rare).select("file", "word", "tf", "df", weight.alias("weight"))


def term_lookup(file_lines: DataFrame, words: Sequence[str], file_col: str = "file", line_col: str = "line") -> DataFrame:
    """``word``, ``file``, ``tf`` for the query ``words`` only.

    Tokens are filtered before they are counted, so only matching tokens reach
    the shuffle.
    """
    tokens = whitespace_split_words(file_lines.withColumnRenamed(file_col, "file"), line_col, keep=["file"])
    return (
        tokens.where(F.col("word").isin(list(words)))
        .groupBy("word", "file")
        .agg(F.count(F.lit(1)).alias("tf"))
    )


def inverted_index(tf: DataFrame) -> DataFrame:
    """``word``, ``postings`` = sorted array of (file, tf) from a term-frequency table.

    The array of a word holds one entry per file containing it; the partial
    ``collect_list`` runs in every map task before the shuffle.
    """
    return tf.groupBy("word").agg(
        F.sort_array(F.collect_list(F.struct(F.col("file"), F.col("tf")))).alias("postings")
    )


def inverted_index_files(tf: DataFrame) -> DataFrame:
    """``word``, ``files`` (sorted base names), ``file_count`` from a term-frequency table."""
    return tf.groupBy("word").agg(
        F.sort_array(F.collect_list("file")).alias("files"),
        F.count(F.lit(1)).cast("int").alias("file_count"),
    )


def index_lines(index: DataFrame) -> DataFrame:
    """Printable index lines: ``"word",{[file,tf],[file,tf],...}``."""
    entries = F.transform("postings", lambda p: F.format_string("[%s,%d]", p["file"], p["tf"]))
    return index.select(
        F.format_string('"%s",{%s}', F.col("word"), F.array_join(entries, ",")).alias("line")
    )
