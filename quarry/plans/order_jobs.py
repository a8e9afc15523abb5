"""Order-line jobs: parsing, per-order ordering, top lines per order with their
hash bucket, and the sorted distinct pair job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import orders as O
from quarry.operators.ranking import top_n_per_group
from quarry.plans.common import materialize, output_dir, write_rejects
from quarry.sources.files import text_tree_in_order
from quarry.sources.tables import read_table

LOG = "order_log"


def _log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, LOG)


def load_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid order lines as (log_file, line_no, order_id, goods_id, price, line);
    invalid ones are written aside with their reason."""
    log = _log(spark, data_dir)
    write_rejects(O.order_rejects(log), "order-rejects")
    return O.load_order_lines(log)


def order_lines_sorted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every valid line numbered within its order by price descending, ties by input order."""
    ranked = O.order_lines_sorted(O.load_order_lines(_log(spark, data_dir)))
    return ranked.select("order_id", "position", "price", "line")


def order_top3_job(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """The three highest-priced raw lines of each order with their hash bucket;
    each bucket is written as its own output of raw lines, grouped by order with
    price descending."""
    return _write_top3(_log(spark, data_dir), O.INPUT_ORDER, output)


def order_top3_folder(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """``order_top3_job`` over every order file of a folder tree, hidden and nested ones included.

    Lines of equal price rank by the file's relative path and their place in it. Large files are read in splits.
    """
    return _write_top3(text_tree_in_order(spark, root), ("rel_path", "block", "place"), output)


def _write_top3(log: DataFrame, input_order: tuple[str, ...], output: str | None) -> DataFrame:
    write_rejects(O.order_rejects(log, input_order), "order-rejects")
    top = O.top_lines_per_order(O.load_order_lines(log, input_order), tiebreak=input_order)
    result = materialize(O.with_order_bucket(top).select("order_id", "position", "price", "line", "bucket"), "order-top3")
    path = output_dir(log.sparkSession, "order-top3-text", output)
    (
        result.orderBy("bucket", "order_id", "position")
        .select(F.col("line").alias("value"), "bucket")
        .write.mode("errorifexists")
        .partitionBy("bucket")
        .text(path)
    )
    return result


def lineitem_top3_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top three lines per order on ``lineitem`` (order_<orderkey>, goods_<partkey>,
    extended price), ties by goods id, with the three-way order hash bucket."""
    items = read_table(spark, data_dir, "lineitem").select("l_orderkey", "l_partkey", "l_extendedprice").where(
        F.col("l_partkey").isNotNull() & F.col("l_extendedprice").isNotNull()
    )
    lines = items.select(
        "l_orderkey",
        F.concat(F.lit("goods_"), F.col("l_partkey").cast("string")).alias("goods_id"),
        F.col("l_extendedprice").alias("price"),
    )
    # Rank within the numeric order key (one order id per key); the order id
    # text is only built for the kept lines.
    top = top_n_per_group(lines, ["l_orderkey"], [F.col("price").desc(), F.col("goods_id").asc()], O.TOP_LINES)
    named = top.select(
        F.concat(F.lit("order_"), F.col("l_orderkey").cast("string")).alias("order_id"),
        F.col("position").cast("int").alias("position"), "goods_id", "price",
    )
    return O.with_order_bucket(named).select("order_id", "position", "goods_id", "price", "bucket")


def pair_sort_job(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Distinct valid (word, num) pairs numbered by word then num; invalid lines
    are written aside and the pairs are written one ``word num`` line each in
    position order."""
    return _sort_pairs(read_table(spark, data_dir, "pair_lines"), output)


def pair_sort_folder(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """``pair_sort_job`` over every file of a folder tree, hidden and nested ones included."""
    return _sort_pairs(text_tree_in_order(spark, root).withColumnRenamed("rel_path", "log_file"), output)


def _sort_pairs(lines: DataFrame, output: str | None) -> DataFrame:
    parsed = O.parse_pairs(lines)
    write_rejects(parsed.where(F.col("reason").isNotNull()).select("log_file", "line", "reason"), "pair-rejects")
    # The numbered pairs are range-partitioned and sorted, so the part files are
    # written in position order without another sort.
    ranked = O.sort_distinct_pairs(parsed.where(F.col("reason").isNull()))
    ranked.select(O.pair_line()).write.mode("errorifexists").text(output_dir(lines.sparkSession, "pairs-text", output))
    return ranked.select("word", "num", "position")


# The same results stated in SQL (DuckDB dialect); the tests compare the jobs with them.

# Java String.hashCode over UTF-16 code units, folded modulo 2^32.
_JAVA_HASH_SQL = """
list_reduce(
  flatten(list_transform(string_split({c}, ''), lambda ch:
    CASE WHEN unicode(ch) > 65535
         THEN [55296 + ((unicode(ch) - 65536) >> 10), 56320 + ((unicode(ch) - 65536) & 1023)]
         ELSE [unicode(ch)] END)),
  lambda acc, u: (acc * 31 + u) % 4294967296, 0::BIGINT)"""


def _bucket_sql(c: str) -> str:
    return f"((CASE WHEN {c} = '' THEN 0 ELSE {_JAVA_HASH_SQL.format(c=c)} END) & 2147483647) % 3"


_ORDER_FIELDS_SQL = """
SELECT log_file, line_no, line,
       CASE WHEN line = '' THEN ['']
            WHEN rtrim(line, ' ') = '' THEN []::VARCHAR[]
            ELSE string_split(rtrim(line, ' '), ' ') END AS f
FROM order_log
"""

_VALID_ORDER_SQL = f"""
SELECT log_file, line_no, f[1] AS order_id, f[2] AS goods_id, CAST(f[3] AS DOUBLE) AS price, line
FROM ({_ORDER_FIELDS_SQL})
WHERE len(f) >= 3 AND regexp_full_match(f[3], '[+-]?[0-9]+(\\.[0-9]+)?([eE][+-]?[0-9]+)?')
"""

LOAD_ORDER_LINES_SQL = _VALID_ORDER_SQL

ORDER_LINES_SORTED_SQL = f"""
SELECT order_id, row_number() OVER (PARTITION BY order_id ORDER BY price DESC, log_file, line_no)::INTEGER AS position,
       price, line
FROM ({_VALID_ORDER_SQL})
"""

ORDER_TOP3_SQL = f"""
SELECT order_id, position, price, line, {_bucket_sql('order_id')}::INTEGER AS bucket
FROM ({ORDER_LINES_SORTED_SQL}) WHERE position <= 3
"""

LINEITEM_TOP3_SQL = f"""
SELECT order_id, position::INTEGER AS position, goods_id, price, {_bucket_sql('order_id')}::INTEGER AS bucket FROM (
  SELECT 'order_' || l_orderkey::VARCHAR AS order_id, 'goods_' || l_partkey::VARCHAR AS goods_id,
         l_extendedprice AS price,
         row_number() OVER (PARTITION BY l_orderkey ORDER BY l_extendedprice DESC, 'goods_' || l_partkey::VARCHAR) AS position
  FROM lineitem WHERE l_partkey IS NOT NULL AND l_extendedprice IS NOT NULL)
WHERE position <= 3
"""

PAIR_SORT_SQL = """
SELECT word, num, row_number() OVER (ORDER BY word, num)::BIGINT AS position FROM (
  SELECT DISTINCT f[1] AS word, TRY_CAST(TRY_CAST(f[2] AS HUGEINT) AS INTEGER) AS num FROM (
    SELECT CASE WHEN line = '' THEN [''] WHEN rtrim(line, ' ') = '' THEN []::VARCHAR[]
                ELSE string_split(rtrim(line, ' '), ' ') END AS f FROM pair_lines)
  WHERE len(f) >= 2 AND regexp_full_match(f[2], '[+-]?[0-9]+')
    AND TRY_CAST(TRY_CAST(f[2] AS HUGEINT) AS INTEGER) IS NOT NULL)
"""
