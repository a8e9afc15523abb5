"""Allow and block lists for crawled URLs, by host suffix and path prefix.

Every URL is expanded into the expressions that could name it: each suffix of its
host at a dot, joined with each prefix of its path. Expressions meet the rules in an
equi-join on a short hash prefix; the full digest then confirms the match and the
longest rule decides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.sources.tables import read_table

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"
# Hex digits of the digest that the join compares first.
PREFIX_DIGITS = 8

CRAWL_RULES = [
    ("org/", "allow"),
    ("example.org/es/", "block"),
    ("example.org/en/1", "block"),
    ("com/fr/", "allow"),
    ("com/de/", "block"),
]


def url_host(url: Column) -> Column:
    """Text between the first ``://`` and the next ``/``, ``?`` or ``#``, A-Z lower-cased."""
    return F.translate(F.coalesce(F.regexp_extract(url, _PARTS, 1), F.lit("")), UPPER, LOWER)


def url_path(url: Column) -> Column:
    """What follows the host, up to ``?`` or ``#``."""
    return F.coalesce(F.regexp_extract(url, _PARTS, 2), F.lit(""))


def _digest(expression: Column) -> Column:
    return F.sha2(expression, 256)


def _rule_table(rules: DataFrame) -> DataFrame:
    """Rules with their shape (labels of the host, length of the path) and digests.

    A rule listed with both verdicts blocks.
    """
    host = F.translate(F.substring_index("rule", "/", 1), UPPER, LOWER)
    path = F.expr("substring(rule, length(substring_index(rule, '/', 1)) + 1)")
    return (
        rules.where(F.col("rule").isNotNull() & F.col("verdict").isin("allow", "block"))
        .groupBy("rule")
        .agg(F.max("verdict").alias("rule_verdict"))
        .select(
            "rule",
            "rule_verdict",
            F.size(F.split(host, r"\.")).alias("labels"),
            F.length(path).alias("path_length"),
            _digest(F.concat(host, path)).alias("digest"),
        )
    )


def judge_urls(
    pages: DataFrame, rules: DataFrame, key: str = "page_id", url: str = "url", otherwise: str = "allow"
) -> DataFrame:
    """One row per row of ``pages``: ``key``, host, path, rule and verdict.

    ``rules`` has the columns ``rule`` (``host/path-prefix``) and ``verdict`` (``allow``
    or ``block``). A rule holds for its host and all subdomains when the path starts
    with the rule's path. The longest rule wins; of equally long ones that with more
    host labels, then ``block``. Without a matching rule ``rule`` is null and the
    verdict is ``otherwise``.

    A null URL and one without ``://`` have empty host and path and match nothing.
    Repeated rows and null keys stay as they are, an empty table gives an empty result,
    and further columns of ``pages`` are ignored, whatever their names.
    """
    listed = _rule_table(rules)
    # Shapes are few however long the lists are: hosts have at most 127 labels.
    shapes = listed.select("labels", "path_length").distinct().collect()
    rows = (
        pages.select(F.col(key).alias("page"), url_host(F.col(url)).alias("host"), url_path(F.col(url)).alias("path"))
        .groupBy("page", "host", "path")
        .agg(F.count(F.lit(1)).alias("copies"))
    )
    expressions = [
        F.when(
            (F.size(F.split("host", r"\.")) >= s.labels) & (F.length("path") >= s.path_length),
            F.concat(F.substring_index("host", ".", -s.labels), F.substring("path", 1, s.path_length)),
        )
        for s in shapes
    ]
    expanded = rows.withColumn(
        "expression", F.explode_outer(F.array_compact(F.array(*expressions)) if expressions else F.array(F.lit("")))
    ).withColumn("url_digest", _digest(F.col("expression")))
    near = F.substring("url_digest", 1, PREFIX_DIGITS) == F.substring("digest", 1, PREFIX_DIGITS)
    matched = expanded.join(listed, near, "left")
    best = matched.groupBy("page", "host", "path").agg(
        F.max("copies").alias("copies"),
        F.max(
            F.when(
                F.col("url_digest") == F.col("digest"), F.struct(F.length("rule"), "labels", "rule_verdict", "rule")
            )
        ).alias("best"),
    )
    return best.select(
        F.col("page").alias(key),
        "host",
        "path",
        F.col("best.rule").alias("rule"),
        F.coalesce("best.rule_verdict", F.lit(otherwise)).alias("verdict"),
        F.explode(F.sequence(F.lit(1).cast("long"), "copies")).alias("_copy"),
    ).drop("_copy")


def page_url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdict of the crawl's allow and block list for every page."""
    rules = spark.createDataFrame(CRAWL_RULES, "rule string, verdict string")
    return judge_urls(read_table(spark, data_dir, "pages"), rules)
