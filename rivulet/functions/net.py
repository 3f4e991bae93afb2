"""IPv4 address arithmetic."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_PART = r"^-?[0-9]+\z"


def ip_to_long_unchecked(ip: Column) -> Column:
    """Fold dotted parts into a number: ``n = (n << 8) | part`` in 64 bits.

    The text is split on '.', trailing empty parts are dropped and every part
    must be an optional '-' followed by decimal digits, else the result is
    null.  Parts are not range-checked ('300.1.2.3' gives 5033230851).
    """
    parts = F.split(F.regexp_replace(ip, r"\.+$", ""), r"\.", -1)
    parts = F.when(ip == "", F.array(F.lit(""))).when(
        F.regexp_replace(ip, r"\.+$", "") == "", F.array().cast("array<string>")
    ).otherwise(parts)
    numbers = F.transform(parts, lambda p: F.when(p.rlike(_PART), p).try_cast("bigint"))
    all_numeric = F.forall(numbers, lambda x: x.isNotNull())
    folded = F.aggregate(
        numbers, F.lit(0).cast("bigint"), lambda n, x: F.shiftleft(n, 8).bitwiseOR(x)
    )
    return F.when(all_numeric, folded)


_IPV4 = r"^([0-9]+)\.([0-9]+)\.([0-9]+)\.([0-9]+)\z"


def ipv4_number(ip: Column) -> Column:
    """``a*2^24 + b*2^16 + c*2^8 + d`` for strict dotted-quad text, else null.

    Exactly four dot-separated decimal parts, each 0 to 255, and no spaces.
    """
    parts = [F.regexp_extract(ip, _IPV4, i).try_cast("bigint") for i in range(1, 5)]
    ok = ip.rlike(_IPV4)
    for p in parts:
        ok = ok & p.isNotNull() & (p <= 255)
    number = parts[0] * 16777216 + parts[1] * 65536 + parts[2] * 256 + parts[3]
    return F.when(ok, number)

