"""Approximate answers in bounded memory: distinct counts, heavy hitters and
quantiles over the corpus and the traffic log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import sketches as S
from quarry.operators import text as T
from quarry.operators import traffic as TR
from quarry.sources.tables import read_table

# HyperLogLog++ relative standard deviation: about 1%, well inside a 5% error budget.
DISTINCT_RSD = 0.01


def approx_distinct_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated number of distinct single-space tokens of the corpus."""
    words = T.space_split_words(read_table(spark, data_dir, "corpus_lines"))
    return S.approx_distinct(words, "word", rsd=DISTINCT_RSD, name="distinct_words")


def approx_distinct_phones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated number of distinct phones with valid log lines, per prefix bucket."""
    records = TR.phone_counters(read_table(spark, data_dir, "traffic_log"))
    routed = TR.with_prefix_bucket(records.select("phone"))
    return S.approx_distinct(routed, "phone", group=["bucket"], rsd=DISTINCT_RSD, name="phones")


def approx_traffic_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate 50th, 90th and 99th percentile of per-phone volume (up plus down bytes) per bucket."""
    totals = TR.flow_totals(TR.phone_counters(read_table(spark, data_dir, "traffic_log")))
    volume = TR.with_prefix_bucket(totals).select("bucket", (F.col("up_bytes") + F.col("down_bytes")).alias("volume"))
    return S.approx_quantiles(volume, "volume", [0.5, 0.9, 0.99], ["p50", "p90", "p99"], group=["bucket"])


# Heavy hitters: words holding at least REPORT_SHARE of all tokens are always
# reported, words below HALF that share never are. With K counters per summary
# every estimate is below the true count by at most N / (K + 1).
REPORT_SHARE = 0.005
HEAVY_HITTER_COUNTERS = 5000


def approx_top_words(spark: SparkSession, data_dir: str, share: float = REPORT_SHARE,
                     k: int = HEAVY_HITTER_COUNTERS) -> DataFrame:
    """Words with an approximate count of at least ``share`` of all tokens.

    Estimates never exceed the true count and fall short by at most N/(k+1), so
    reporting estimates at or above ``share * N - N/(k+1)`` keeps every word
    whose true share is at least ``share`` and no word below ``share`` minus
    twice the error.
    """
    words = T.space_split_words(read_table(spark, data_dir, "corpus_lines"))
    est, total = S.heavy_hitters(words, "word", k)
    n = float(total.first()["n"] or 0)
    threshold = n * share - n / (k + 1)
    return est.where(F.col("est_count") >= threshold).select(
        F.col("item").alias("word"), F.col("est_count").cast("double").alias("est_count")
    )
