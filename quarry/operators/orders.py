"""Order lines (``order_id goods_id price``) and ``word number`` pairs.

Order lines are split at every single space with trailing empty fields
dropped, so padding with several spaces leaves empty fields and makes a line
invalid. The price must be written as a plain or exponent decimal. Pairs are
split the same way and need a 32-bit integer as their second field.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.functions.hashing import java_hash_bucket
from quarry.functions.parse import evaluate_once, fields_without_trailing_empties, parse_decimal, parse_int32
from quarry.functions.text import space_tokens
from quarry.operators.ranking import global_position, rank_within_groups, top_n_per_group

ORDER_BUCKETS = 3
TOP_LINES = 3
INPUT_ORDER = ("log_file", "line_no")


def parse_order_lines(log: DataFrame, line_col: str = "line", keep: Sequence[str] = INPUT_ORDER) -> DataFrame:
    """Every line with ``order_id``, ``goods_id``, ``price``, the raw ``line`` and
    ``reason`` (null when valid): ``too_few_fields`` or ``bad_price``."""
    f = F.col("_f")
    parsed = evaluate_once(log.withColumn("line", F.col(line_col)), [*keep, "line"],
                           fields_without_trailing_empties(F.col(line_col), " "), "_f")
    price = parse_decimal(F.get(f, 2))
    reason = F.when(F.size(f) < 3, F.lit("too_few_fields")).when(price.isNull(), F.lit("bad_price"))
    return parsed.select(
        *keep,
        F.get(f, 0).alias("order_id"),
        F.get(f, 1).alias("goods_id"),
        price.alias("price"),
        "line",
        reason.alias("reason"),
    )


def load_order_lines(log: DataFrame, keep: Sequence[str] = INPUT_ORDER) -> DataFrame:
    """Valid order lines: ``keep`` columns, order_id, goods_id, price, line."""
    return parse_order_lines(log, keep=keep).where(F.col("reason").isNull()).drop("reason")


def order_rejects(log: DataFrame, keep: Sequence[str] = INPUT_ORDER) -> DataFrame:
    """Invalid order lines with ``reason``."""
    return parse_order_lines(log, keep=keep).where(F.col("reason").isNotNull()).select(*keep, "line", "reason")


def with_order_bucket(df: DataFrame, buckets: int = ORDER_BUCKETS, key: str = "order_id") -> DataFrame:
    """Add ``bucket`` = (Java hashCode of the key & MAX_INT) % buckets."""
    return df.withColumn("bucket", java_hash_bucket(F.col(key), buckets))


def top_lines_per_order(
    lines: DataFrame, n: int = TOP_LINES, tiebreak: Sequence[str] = INPUT_ORDER
) -> DataFrame:
    """The ``n`` highest-priced lines of each order, numbered 1..n, ties by ``tiebreak``."""
    order = [F.col("price").desc(), *[F.col(c).asc() for c in tiebreak]]
    return top_n_per_group(lines, ["order_id"], order, n).withColumn(
        "position", F.col("position").cast("int")
    )


def order_lines_sorted(lines: DataFrame, tiebreak: Sequence[str] = INPUT_ORDER) -> DataFrame:
    """Every line numbered inside its order by price descending, ties by ``tiebreak``.

    Uses the skew-safe numbering, because one order may hold a large share of
    all lines.
    """
    order = [F.col("price").desc(), *[F.col(c).asc() for c in tiebreak]]
    return rank_within_groups(lines, ["order_id"], order).withColumn(
        "position", F.col("position").cast("int")
    )


def parse_pairs(pair_lines: DataFrame, line_col: str = "line", keep: Sequence[str] = ("log_file",)) -> DataFrame:
    """``word``, ``num`` and ``reason`` (null when valid) for each ``word number`` line."""
    f = F.col("_f")
    parsed = evaluate_once(pair_lines.withColumn("line", F.col(line_col)), [*keep, "line"],
                           space_tokens(F.col(line_col)), "_f")
    num = parse_int32(F.get(f, 1))
    reason = F.when(F.size(f) < 2, F.lit("too_few_fields")).when(num.isNull(), F.lit("bad_number"))
    return parsed.select(*keep, "line", F.get(f, 0).alias("word"), num.alias("num"), reason.alias("reason"))


def sort_distinct_pairs(pairs: DataFrame) -> DataFrame:
    """Distinct (word, num) numbered by word ascending then num ascending."""
    return global_position(pairs.select("word", "num"), ["word", "num"], distinct=True)


def pair_line(word: str = "word", num: str = "num"):
    """``word num`` text of a pair."""
    return F.concat_ws(" ", F.col(word), F.col(num).cast("string")).alias("line")
