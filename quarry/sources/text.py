"""Plain-text input and output.

Jobs write ``key<TAB>value`` lines (the key alone when the value is null) with
Spark's text writer, which adds no header, quoting or escaping.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.text import base_name


def text_scan(spark: SparkSession, path: str, recursive: bool = False, order: bool = False) -> DataFrame:
    """Lines of a file or of every file in a folder: ``path``, ``line``.

    With ``order``, ``block`` (first byte of the split that has the line) and ``place`` (growing within the split) are added.

    Spark's text reader handles LF, CRLF and a missing final newline. With
    ``recursive`` nested folders are read too. ``path`` is the decoded file path.
    """
    reader = spark.read
    if recursive:
        reader = reader.option("recursiveFileLookup", "true")
    df = reader.text(path)
    extra = [F.col("_metadata.file_block_start").alias("block"), F.monotonically_increasing_id().alias("place")] if order else []
    # _metadata.file_path is a URI with percent-encoded characters.
    return df.select(F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B"))).alias("path"),
                     *extra, F.col("value").alias("line"))


def text_scan_by_file(spark: SparkSession, path: str) -> DataFrame:
    """Lines of every file under ``path`` recursively, tagged with the base name: ``file``, ``line``."""
    return text_scan(spark, path, recursive=True).select(base_name("path").alias("file"), "line")


def key_value_line(key: Column, value: Column) -> Column:
    """``key<TAB>value``, or ``key`` alone when ``value`` is null."""
    return F.when(value.isNull(), key.cast("string")).otherwise(
        F.concat(key.cast("string"), F.lit("\t"), value.cast("string"))
    )


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines of text that a job wrote, as ``line``. Only LF ends a line: a CR is part of its text."""
    return spark.read.option("lineSep", "\n").text(path).withColumnRenamed("value", "line")
