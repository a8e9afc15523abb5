"""Find benchmark items inside documents, with SQL functions alone.

An item counts as leaked when enough of its word shingles occur in a document, however
long the document is. Candidates come from MinHash sketches: an item is represented by its
lowest shingle hashes, and every one of them lies in a document with the probability that is
the containment sought. Items are partitioned by size, because the sketch of a short
item reaches higher into the hash range than that of a long one. Each partition is searched on its own, with only
those shingles of a document that lie within the partition's reach. Candidates are then verified by the
exact containment of shingles.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from quarry.plans.common import materialize
from quarry.sources.tables import read_table

WIDTH = 5
CONTAINMENT = 0.8
SKETCH = 8
# Lowest sizes, in shingles, of the partitions of items.
PARTITIONS = (1, 16, 64, 256, 1024)
# ASCII characters other than letters and digits, after lower-casing, part words.
_PARTING = r"[\x00-/:-`{-\x7F]+"
# In scripts written without spaces every character is a word: Thai and Lao, Burmese, Khmer, kana, and Han.
_UNSPACED = r"([\u0E00-\u0EFF\u1000-\u109F\u1780-\u17FF\u3040-\u30FF\u3400-\u4DBF\u4E00-\u9FFF\uF900-\uFAFF\x{20000}-\x{3FFFF}])"


def split_words(text: Column) -> Column:
    """Lower-cased words: runs of letters and digits, or single characters in scripts written without spaces."""
    spaced = F.when(text.rlike(_UNSPACED), F.regexp_replace(text, _UNSPACED, " $1 ")).otherwise(text)
    return F.filter(F.split(F.lower(spaced), _PARTING), lambda w: w != "")


def shingles(text: Column, width: int = WIDTH) -> Column:
    """Distinct hashes of all runs of ``width`` words; none for shorter texts.

    Case and punctuation don't matter.
    """
    words = F.transform(split_words(text), lambda w: F.xxhash64(w))
    runs = F.transform(
        F.array(words),
        lambda w: F.transform(
            F.slice(w, 1, F.greatest(F.size(w) - (width - 1), F.lit(0))),
            lambda first, i: F.xxhash64(first, *(F.get(w, i + k) for k in range(1, width))),
        ),
    )
    return F.coalesce(F.array_distinct(F.element_at(runs, 1)), F.array().cast("array<bigint>"))


def short_items(benchmark: DataFrame, text: str = "text") -> DataFrame:
    """Rows of ``benchmark`` that have too few words to be told from ordinary text, and are not searched for."""
    return benchmark.where(F.coalesce(F.size(split_words(F.col(text))), F.lit(0)) < WIDTH)


def find_leaks(
    documents: DataFrame,
    benchmark: DataFrame,
    containment: float = CONTAINMENT,
    key: str = "doc_id",
    text: str = "text",
    item: str = "item_id",
    item_text: str = "text",
) -> DataFrame:
    """Pairs of a document and a benchmark item that it holds.

    Columns: ``doc_id``, ``item_id`` and ``containment``, the share of the item's shingles that the
    document has, from ``containment`` up to 1. Items and documents of fewer than five words, or
    without text, are in no pair; ``short_items`` lists such items. Texts are read whole, and other columns, whatever
    their names, are ignored. Rows with equal keys count as one document whose texts are
    judged one by one; rows with a null key are in no pair. Empty tables give an empty result.
    """
    items = (
        benchmark.select(F.col(item).alias("item_id"), shingles(F.col(item_text)).alias("wanted"))
        .where("size(wanted) > 0 and item_id is not null")
        # Of a short item, so many hashes that a document with enough of its shingles has one of them for certain.
        .withColumn("sketched", F.least(F.lit(SKETCH), F.floor(F.size("wanted") * (1 - containment) + 1e-9).cast("int") + 1))
        .withColumn("sketch", F.slice(F.array_sort("wanted"), F.lit(1), F.col("sketched")))
        .withColumn("partition", F.size(F.filter(F.array(*map(F.lit, PARTITIONS)), lambda least: least <= F.size("wanted"))))
    )
    items = materialize(items, "benchmark-sketches")
    # One number per partition of sizes.
    reach = items.groupBy("partition").agg(F.max(F.array_max("sketch")).alias("reach")).collect()
    if not reach:
        reach = [Row(partition=0, reach=-(1 << 63))]

    rows = documents.select(F.col(key).alias("doc_id"), F.col(text).alias("text")).where(F.col(key).isNotNull())
    reaches = F.array(*(F.struct(F.lit(r.partition).alias("partition"), F.lit(r.reach).alias("reach")) for r in reach))
    probes = F.transform(reaches, lambda r: F.struct(r["partition"].alias("partition"), F.filter("held", lambda h: h <= r["reach"]).alias("low")))
    low = (
        rows.select("doc_id", F.explode(F.array(shingles(F.col("text")))).alias("held"))
        .select("doc_id", F.inline(probes))
        .select("doc_id", "partition", F.explode("low").alias("hash"))
    )
    sketches = items.select("item_id", "partition", "sketched", F.explode("sketch").alias("hash"))
    candidates = (
        low.join(sketches, ["partition", "hash"])
        .groupBy("doc_id", "item_id")
        .agg(F.count(F.lit(1)).alias("hits"), F.first("sketched").alias("sketched"))
        .where("hits >= sketched / 4")
        .select("doc_id", "item_id")
    )
    candidates = materialize(candidates, "leak-candidates")
    suspects = rows.join(candidates.select("doc_id").distinct(), "doc_id", "left_semi")
    compared = (
        suspects.select("doc_id", shingles(F.col("text")).alias("held"))
        .join(candidates, "doc_id")
        .join(items.select("item_id", "wanted"), "item_id")
        .select("doc_id", "item_id", (F.size(F.array_intersect("wanted", "held")) / F.size("wanted")).alias("containment"))
    )
    found = compared.where(F.col("containment") >= containment)
    return found.groupBy("doc_id", "item_id").agg(F.max("containment").alias("containment"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold items of the benchmark."""
    return find_leaks(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
