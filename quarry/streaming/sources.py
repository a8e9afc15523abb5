"""Streaming sources: socket lines and folders of files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def socket_lines(spark: SparkSession, host: str, port: int) -> DataFrame:
    """Lines read from a TCP socket as ``line`` (not replayable: use for live feeds only)."""
    return (
        spark.readStream.format("socket").option("host", host).option("port", port).load()
        .select(F.col("value").alias("line"))
    )


def text_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Lines of every text file landing in ``path`` as ``line``."""
    reader = spark.readStream
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.text(path).select(F.col("value").alias("line"))
