"""Table readers.

Tables are parquet folders or files named ``<root>/<name>.parquet``.  Readers
return lazy DataFrames, so Catalyst prunes columns and pushes filters into the
parquet scan; callers select the columns they need.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Batch read of table ``name`` under ``root``."""
    return spark.read.parquet(table_path(root, name))


def table_schema(spark: SparkSession, root: str, name: str) -> StructType:
    return read_table(spark, root, name).schema


def stream_table(
    spark: SparkSession, root: str, name: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Replay table ``name`` as a stream with its stored schema.

    A folder of parquet files streams file by file; a single parquet file is
    streamed from its folder through ``pathGlobFilter``, so nothing is copied.
    """
    import os

    path = table_path(root, name)
    reader = spark.readStream.schema(table_schema(spark, root, name))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if os.path.isdir(path) or "://" in path:
        return reader.parquet(path)
    folder, file_name = os.path.split(path)
    return reader.option("pathGlobFilter", file_name).parquet(folder)
