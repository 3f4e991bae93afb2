"""Shared setup for jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rivulet.session import use_utc
from rivulet.sources.tables import read_table


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read a table with the session pinned to UTC, as every job expects."""
    use_utc(spark)
    return read_table(spark, root, name)
