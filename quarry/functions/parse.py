"""Strict parsers for positional text records.

Log lines are split the way a Java ``String.split`` does: at every separator,
with trailing empty fields dropped. Numbers are accepted only in the exact
written forms below; anything else is a bad field rather than a silently
coerced value (Spark's own casts would trim spaces, for instance).
"""

from __future__ import annotations

import re

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# An optional sign followed by ASCII digits only. (\z ends the text; $ would allow a line break.)
INT_PATTERN = "^[+-]?[0-9]+\\z"
# An optional sign, digits, an optional fraction and an optional exponent.
DECIMAL_PATTERN = "^[+-]?[0-9]+(\\.[0-9]+)?([eE][+-]?[0-9]+)?\\z"


def fields_without_trailing_empties(line: Column, sep: str) -> Column:
    """Split ``line`` at every ``sep`` and drop trailing empty fields.

    An empty line gives one empty field; a line made only of separators gives
    none.
    """
    quoted = re.escape(sep)
    if len(sep) == 1:
        stripped = F.rtrim(line, F.lit(sep))
    else:
        stripped = F.regexp_replace(line, f"(?:{quoted})+\\z", "")
    return (
        F.when(line == "", F.array(F.lit("")))
        .when(stripped == "", F.array().cast("array<string>"))
        .otherwise(F.split(stripped, quoted, -1))
    )


def parse_int32(field: Column) -> Column:
    """``field`` as INT when it is a sign and digits within 32-bit range, else null."""
    return F.when(field.rlike(INT_PATTERN), field.try_cast("int"))


def parse_int64(field: Column) -> Column:
    """``field`` as BIGINT when it is a sign and digits within 64-bit range, else null."""
    return F.when(field.rlike(INT_PATTERN), field.try_cast("bigint"))


def parse_decimal(field: Column) -> Column:
    """``field`` as DOUBLE when written as a plain or exponent decimal, else null."""
    return F.when(field.rlike(DECIMAL_PATTERN), field.try_cast("double"))


def evaluate_once(df: DataFrame, keep: Sequence[str], expr: Column, name: str) -> DataFrame:
    """``keep`` columns plus ``expr`` as ``name``, computed once per row.

    Catalyst pushes filters below projections by substituting the projected
    expressions into them, so a filter on values derived from a parsed line
    would parse the line again for every use. A generator is not
    crossed that way: routing the value through ``inline`` of a one-element
    array computes it exactly once and later filters read the result.
    """
    return df.select(*keep, F.inline(F.array(F.struct(expr.alias(name)))))
