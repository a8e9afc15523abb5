"""Column expressions shared by the operators. All are built-in Spark SQL
expressions, so they run inside the JVM and take part in code generation."""

from quarry.functions.hashing import java_string_hash, java_hash_bucket, utf16_length
from quarry.functions.parse import (
    DECIMAL_PATTERN,
    INT_PATTERN,
    fields_without_trailing_empties,
    parse_decimal,
    parse_int32,
    parse_int64,
)
from quarry.functions.text import (
    ASCII_WHITESPACE,
    base_name,
    space_tokens,
    split_text_lines,
    whitespace_tokens,
)

__all__ = [
    "ASCII_WHITESPACE",
    "DECIMAL_PATTERN",
    "INT_PATTERN",
    "base_name",
    "fields_without_trailing_empties",
    "java_hash_bucket",
    "java_string_hash",
    "parse_decimal",
    "parse_int32",
    "parse_int64",
    "space_tokens",
    "split_text_lines",
    "utf16_length",
    "whitespace_tokens",
]
