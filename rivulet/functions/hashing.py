"""Partition routing by a 32-bit string hash.

Producers route a record to partition ``abs(h % n)`` where ``h`` is the
classic polynomial string hash ``h = 31 * h + unit`` over the UTF-16 code
units of the key, wrapped to a signed 32-bit integer, and ``%`` truncates
toward zero.  Spark's own ``hash`` is a different function, so the hash is
built from native expressions: the text is encoded as UTF-16BE, cut into
4-hex-digit code units and folded with ``aggregate`` in 64-bit arithmetic
reduced modulo 2^32 at each step (no overflow under ANSI mode).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_TWO_32 = 4294967296
_TWO_31 = 2147483648


def utf16_units(text: Column) -> Column:
    """Array of the UTF-16 code units of ``text`` as BIGINT."""
    hex_text = F.hex(F.encode(text, "UTF-16BE"))
    chunks = F.regexp_extract_all(hex_text, F.lit("([0-9A-F]{4})"), 1)
    return F.transform(chunks, lambda u: F.conv(u, 16, 10).cast("bigint"))


def java_string_hash(text: Column) -> Column:
    """The signed 32-bit polynomial string hash of ``text`` (0 for '')."""
    unsigned = F.aggregate(
        utf16_units(text),
        F.lit(0).cast("bigint"),
        lambda h, u: F.pmod(h * 31 + u, F.lit(_TWO_32)),
    )
    return F.when(unsigned >= _TWO_31, unsigned - _TWO_32).otherwise(unsigned)


def partition_for_hash(h: Column, n: int) -> Column:
    """``abs(h % n)`` with truncating remainder, as an INT."""
    return F.abs(h % F.lit(n)).cast("int")


def partition_for_key(text: Column, n: int) -> Column:
    """Output partition of a string key; null key gives null."""
    return partition_for_hash(java_string_hash(text), n)
