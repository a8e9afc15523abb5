"""Tokenizers and path helpers.

Two tokenizers are provided because the jobs count words in two ways:

* ``space_tokens`` splits at every single space (U+0020). Trailing spaces are
  dropped first, so ``"a  "`` gives ``["a"]``; leading or doubled spaces give
  empty tokens; an empty line gives one empty token and a line made only of
  spaces gives none. TAB and every other character stay inside tokens.
* ``whitespace_tokens`` splits at runs of the six ASCII whitespace characters
  (space, TAB, LF, VT, FF, CR) with the same rules for empty, blank, leading
  and trailing input. Non-ASCII spaces such as U+00A0 and U+3000 are token
  characters.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The six ASCII whitespace characters, as a Java regular-expression class.
ASCII_WHITESPACE = "[ \\t\\n\\x0B\\f\\r]"



def _no_strings() -> Column:
    return F.array().cast("array<string>")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def space_tokens(line: Column | str) -> Column:
    """Array of the tokens of ``line`` split at every single space."""
    line = _col(line)
    trimmed = F.rtrim(line)  # rtrim removes U+0020 only
    return (
        F.when(line == "", F.array(F.lit("")))
        .when(trimmed == "", _no_strings())
        .otherwise(F.split(trimmed, " ", -1))
    )


def whitespace_tokens(line: Column | str) -> Column:
    """Array of the tokens of ``line`` split at runs of ASCII whitespace."""
    line = _col(line)
    stripped = F.regexp_replace(line, ASCII_WHITESPACE + "+\\z", "")
    return (
        F.when(line == "", F.array(F.lit("")))
        .when(stripped == "", _no_strings())
        .otherwise(F.split(stripped, ASCII_WHITESPACE + "+", -1))
    )


def split_text_lines(text: Column | str) -> Column:
    """Array of the lines of a multi-line text.

    Lines end at CRLF, CR or LF. A final terminator does not start an extra
    empty line, an empty text has no lines and a null text gives null (which
    ``explode`` turns into no rows).
    """
    text = _col(text)
    parts = F.split(text, "\\r\\n|\\r|\\n", -1)
    last_is_empty = F.element_at(parts, -1) == ""
    lines = F.when(last_is_empty, F.slice(parts, 1, F.size(parts) - 1)).otherwise(parts)
    return F.when(text == "", _no_strings()).otherwise(lines)


def base_name(path: Column | str) -> Column:
    """Text after the last '/' of a path."""
    return F.substring_index(_col(path), "/", -1)
