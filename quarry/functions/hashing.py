"""String measures in UTF-16 code units, as Java defines them.

Bucket assignment and length routing follow Java's string model: a character
above U+FFFF counts as two units. Both expressions work on the UTF-16BE
encoding of the string, so they stay built-in SQL (no Python per row).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_TWO_POW_32 = 4294967296


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utf16_length(s: Column | str) -> Column:
    """Number of UTF-16 code units of ``s``."""
    return (F.octet_length(F.encode(_col(s), "UTF-16BE")) / 2).cast("int")


def java_string_hash(s: Column | str) -> Column:
    """Java's ``String.hashCode`` as an unsigned 32-bit value in a BIGINT.

    h = sum(c_i * 31^(n-1-i)) over the UTF-16 code units c_i, modulo 2^32. The
    JDK computes it: ``reflect`` calls the static ``java.util.Objects.hashCode``
    on the string inside the executor JVM, which is exact for every string
    (characters above U+FFFF count as two units) and far cheaper than folding
    over the units with a higher-order function.
    """
    signed = F.call_function("reflect", F.lit("java.util.Objects"), F.lit("hashCode"), _col(s)).cast("bigint")
    return F.pmod(signed, F.lit(_TWO_POW_32))


def java_hash_bucket(s: Column | str, buckets: int) -> Column:
    """``(s.hashCode() & Integer.MAX_VALUE) % buckets`` as an INT."""
    return (F.pmod(java_string_hash(s).bitwiseAND(F.lit(0x7FFFFFFF)), F.lit(buckets))).cast("int")
