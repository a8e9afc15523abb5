"""Helpers shared by the jobs: materialising results and writing text outputs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.session import new_output_dir


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` as Parquet into a new folder of the shared working folder and
    read it back.

    The written table cuts the lineage: later actions (the text outputs, the
    caller's own) start from it instead of recomputing the plan, and it survives
    the loss of an executor.
    """
    spark = df.sparkSession
    path = new_output_dir(spark, label)
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def write_sorted_text(df: DataFrame, line: Column, order: Sequence[Column | str], path: str) -> str:
    """Write one ``line`` per row into ``path``, globally sorted by ``order``.

    ``orderBy`` range-partitions the rows, so part files are sorted and their
    concatenation in name order is the whole sorted output.
    """
    df.orderBy(*order).select(line.alias("value")).write.mode("errorifexists").text(path)
    return path


def write_routed_text(
    df: DataFrame, line: Column, bucket: str, order: Sequence[Column | str], path: str
) -> str:
    """Write one folder ``bucket=N`` per bucket value, each sorted by ``order``.

    A bucket without rows produces no folder.
    """
    (
        df.orderBy(F.col(bucket), *order)
        .select(line.alias("value"), F.col(bucket))
        .write.mode("errorifexists")
        .partitionBy(bucket)
        .text(path)
    )
    return path


def write_rejects(df: DataFrame, label: str) -> str:
    """Write set-aside records (with their reason) as Parquet into a new folder."""
    path = new_output_dir(df.sparkSession, label)
    df.write.mode("errorifexists").parquet(path)
    return path


def output_dir(spark: SparkSession, label: str, path: str | None) -> str:
    return path if path else new_output_dir(spark, label)
