"""Property tests: tokenizers and field splitting against a direct statement of
Java's ``String.split`` rules, on random strings with awkward characters."""

import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from quarry.functions import space_tokens, whitespace_tokens
from quarry.functions.parse import fields_without_trailing_empties

ALPHABET = ["a", "B", "é", " ", "\t", "\x0b", "\x0c", "\r", "\n", "　", " ", "\U0001d11e", ","]


def java_split(s: str, pattern: str) -> list[str]:
    """``s.split(pattern)`` in Java: trailing empty strings removed, no match gives [s]."""
    if s == "":
        return [""]
    parts = re.split(pattern, s)
    while parts and parts[-1] == "":
        parts.pop()
    return parts


lines = st.lists(st.text(alphabet=st.sampled_from(ALPHABET), max_size=12), min_size=1, max_size=40)
SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def spark_column(spark, values, expr):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, s string")
    return [r[0] for r in df.orderBy("i").select(expr(F.col("s"))).collect()]


@SETTINGS
@given(values=lines)
def test_space_tokens_equal_java_split_on_space(spark, values):
    assert spark_column(spark, values, space_tokens) == [java_split(v, " ") for v in values]


@SETTINGS
@given(values=lines)
def test_whitespace_tokens_equal_java_split_on_whitespace_runs(spark, values):
    expected = [java_split(v, "[ \t\n\x0b\x0c\r]+") for v in values]
    assert spark_column(spark, values, whitespace_tokens) == expected


@SETTINGS
@given(values=lines)
def test_tab_fields_equal_java_split_on_tab(spark, values):
    got = spark_column(spark, values, lambda c: fields_without_trailing_empties(c, "\t"))
    assert got == [java_split(v, "\t") for v in values]


def java_hash(s: str) -> int:
    """Java ``String.hashCode`` over UTF-16 code units, as an unsigned 32-bit value."""
    data = s.encode("utf-16-be")
    h = 0
    for i in range(0, len(data), 2):
        h = (31 * h + int.from_bytes(data[i:i + 2], "big")) & 0xFFFFFFFF
    return h


@SETTINGS
@given(values=st.lists(st.text(max_size=30), min_size=1, max_size=40))
def test_java_hash_bucket_matches_utf16_definition(spark, values):
    from quarry.functions import java_hash_bucket

    got = spark_column(spark, values, lambda c: java_hash_bucket(c, 3))
    assert got == [(java_hash(v) & 0x7FFFFFFF) % 3 for v in values]


def reader_lines(text: str) -> list[str]:
    """Lines as a line reader returns them: ends at LF, CR or CRLF; a final
    terminator adds no empty line; an empty text has none."""
    if text == "":
        return []
    parts = re.split("\r\n|\r|\n", text)
    if parts[-1] == "":
        parts.pop()
    return parts


@SETTINGS
@given(values=st.lists(st.text(alphabet=st.sampled_from(["a", " ", "\r", "\n", "\t", "é"]), max_size=15), min_size=1, max_size=40))
def test_split_text_lines_matches_a_line_reader(spark, values):
    from quarry.functions import split_text_lines

    assert spark_column(spark, values, split_text_lines) == [reader_lines(v) for v in values]
