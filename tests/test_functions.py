"""Column expressions: tokenizers, line splitting, strict parsers, Java hashing."""

import pytest
from pyspark.sql import functions as F

from quarry.functions import (
    base_name,
    java_hash_bucket,
    parse_decimal,
    parse_int32,
    space_tokens,
    split_text_lines,
    utf16_length,
    whitespace_tokens,
)
from quarry.functions import parse
from quarry.functions.parse import fields_without_trailing_empties


def one_col(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    return [r[0] for r in df.select(expr(F.col("s"))).collect()]


TOKEN_CASES = [
    ("a  b", ["a", "", "b"], ["a", "b"]),
    (" a", ["", "a"], ["", "a"]),
    ("a  ", ["a"], ["a"]),
    ("", [""], [""]),
    ("  ", [], []),
    ("a\tb", ["a\tb"], ["a", "b"]),
    ("a　b", ["a　b"], ["a　b"]),
    ("a\x0bb\x0c", ["a\x0bb\x0c"], ["a", "b"]),
    ("\t", ["\t"], []),
    ("x \t y", ["x", "\t", "y"], ["x", "y"]),
]


def test_space_tokens_follow_single_space_split(spark):
    got = one_col(spark, [c[0] for c in TOKEN_CASES], space_tokens)
    assert got == [c[1] for c in TOKEN_CASES]


def test_whitespace_tokens_split_on_ascii_whitespace_runs(spark):
    got = one_col(spark, [c[0] for c in TOKEN_CASES], whitespace_tokens)
    assert got == [c[2] for c in TOKEN_CASES]


def test_split_text_lines(spark):
    texts = ["a\r\nb\rc\nd", "a\n", "a\n\n", "", "\n", "one", "x\r\n"]
    got = one_col(spark, texts, split_text_lines)
    assert got == [["a", "b", "c", "d"], ["a"], ["a", ""], [], [""], ["one"], ["x"]]
    assert one_col(spark, [None], split_text_lines) == [None]


def test_tab_fields_drop_trailing_empties(spark):
    got = one_col(spark, ["a\tb\t\t", "\t\t", "", "\ta"], lambda c: fields_without_trailing_empties(c, "\t"))
    assert got == [["a", "b"], [], [""], ["", "a"]]


def test_strict_int32(spark):
    values = ["7", "+7", "-7", "007", " 20", "2147483647", "2147483648", "-2147483648", "3.0", "0x1F", "", "-", None]
    got = one_col(spark, values, parse_int32)
    assert got == [7, 7, -7, 7, None, 2147483647, None, -2147483648, None, None, None, None, None]


def test_strict_decimal(spark):
    values = ["87", "87.5", "1.759E3", "-2", "n/a", "12,50,00", "", "1e", ".5", "5."]
    got = one_col(spark, values, parse_decimal)
    assert got == [87.0, 87.5, 1759.0, -2.0, None, None, None, None, None, None]


def test_utf16_length_counts_surrogate_pairs(spark):
    got = one_col(spark, ["\U0001d11enote", "\U0001f600", "", "hello", "学生"], utf16_length)
    assert got == [6, 2, 0, 5, 2]


@pytest.mark.parametrize(
    "order_id,bucket",
    # Known buckets of these ids: (hashCode & MAX_INT) % 3.
    [("order_001", 2), ("order_002", 0), ("order_003", 1), ("order_004", 2), ("order_005", 0), ("order_006", 1)],
)
def test_java_hash_bucket_matches_known_buckets(spark, order_id, bucket):
    assert one_col(spark, [order_id], lambda c: java_hash_bucket(c, 3)) == [bucket]


def test_java_hash_of_non_bmp_and_empty(spark):
    def java_hash(s: str) -> int:
        h = 0
        data = s.encode("utf-16-be")
        for i in range(0, len(data), 2):
            h = (31 * h + int.from_bytes(data[i:i + 2], "big")) & 0xFFFFFFFF
        return h

    values = ["", "\U0001d11enote", "学生", "a" * 200, "order_0000000512"]
    got = one_col(spark, values, lambda c: java_hash_bucket(c, 1_000_003))
    assert got == [(java_hash(v) & 0x7FFFFFFF) % 1_000_003 for v in values]


def test_base_name(spark):
    assert one_col(spark, ["/a/b/c.txt", "c", "/x/"], base_name) == ["c.txt", "c", ""]


def test_numbers_before_a_line_break_are_rejected(spark):
    df = spark.createDataFrame([("20\r",), ("87.5\r",), ("5\n",), ("20",)], "f string")
    got = df.select(parse.parse_int32(F.col("f")), parse.parse_int64(F.col("f")), parse.parse_decimal(F.col("f"))).collect()
    assert [tuple(r) for r in got] == [(None, None, None)] * 3 + [(20, 20, 20.0)]


def test_batches_of_long_texts_stay_small(spark):
    import pyarrow as pa

    from quarry.session import BATCH_CONF, ship_package

    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_pydict({"size": [batch.nbytes]})

    session = spark.newSession()
    session.conf.unset(BATCH_CONF)
    ship_package(session)
    texts = session.range(0, 2000, 1, 1).selectExpr("repeat(cast(id % 10 as string), 10000) as text")
    found = [r[0] for r in texts.mapInArrow(sizes, "size long").collect()]
    assert sum(found) >= 20_000_000 and max(found) < 5_000_000
    # A size that the session has set stays.
    session.conf.set(BATCH_CONF, "1m")
    ship_package(session)
    assert session.conf.get(BATCH_CONF) == "1m"
