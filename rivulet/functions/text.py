"""Text functions, also registered for use from SQL."""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

EXCERPT_FUNCTION = "excerpt"


def excerpt(text: Column, begin: int, end: int) -> Column:
    """Characters ``begin .. end - 1`` counted from 0, clipped to the text.

    Zero-based and end-exclusive; positions past the text are clipped, so a
    short text gives ''.  Spark strings index by Unicode code point.
    """
    return F.substring(text, begin + 1, max(end - begin, 0))


def register_text_functions(spark: SparkSession) -> None:
    """Register ``excerpt(s, begin, end)`` as a SQL function of the session.

    It is a SQL-bodied function, so Catalyst inlines it and it stays inside
    whole-stage code generation (no Python worker).
    """
    spark.sql(
        f"CREATE OR REPLACE TEMPORARY FUNCTION {EXCERPT_FUNCTION}(s STRING, b INT, e INT) "
        "RETURNS STRING RETURN substring(s, b + 1, greatest(e - b, 0))"
    )


def is_decimal_at_least(text: Column, threshold: int) -> Column:
    """True when ``text`` is a decimal integer >= ``threshold``; false otherwise."""
    return F.coalesce(
        text.rlike(r"^[+-]?[0-9]+\z") & (text.try_cast("double") >= threshold), F.lit(False)
    )
