"""Table writers.

Batch writes are idempotent (overwrite) or keyed by a batch id, so a
micro-batch that is replayed after a failure writes the same files again
instead of adding duplicates.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

OVERWRITE_MODE = "spark.sql.sources.partitionOverwriteMode"


def overwrite_table(df: DataFrame, table_name: str) -> None:
    """Replace the contents of catalog table ``table_name`` (created when missing)."""
    spark = df.sparkSession
    if spark.catalog.tableExists(table_name):
        df.write.mode("overwrite").insertInto(table_name, overwrite=True)
    else:
        df.write.mode("overwrite").saveAsTable(table_name)


def append_batch(df: DataFrame, path: str, batch_id: int, partition_by: Sequence[str] = ()) -> None:
    """Write one micro-batch under ``path/batch_id=N``; a replay overwrites it."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(f"{path}/batch_id={batch_id}")


def batch_log(rows: DataFrame, path: str) -> DataFrame:
    """All batches of rows like ``rows`` written below ``path``, with their ``batch_id``.

    The schema is given, not read: a log of empty batches only has no files to read it from.
    """
    schema = StructType([*rows.schema.fields, StructField("batch_id", IntegerType())])
    return rows.sparkSession.read.schema(schema).parquet(path)


def latest_batches(log: DataFrame, keys: Sequence[str]) -> DataFrame:
    """For each value of ``keys`` the rows of the last batch that has it, without their ``batch_id``."""
    latest = log.groupBy(*keys).agg(F.max("batch_id").alias("_latest"))
    latest = latest.select(*[F.col(k).alias(f"_k_{k}") for k in keys], "_latest")
    cond = [log[k].eqNullSafe(latest[f"_k_{k}"]) for k in keys]
    return log.join(latest, cond).where(F.col("batch_id") == F.col("_latest")).drop("batch_id", "_latest", *[f"_k_{k}" for k in keys])


def commit_ready_partitions(
    spark: SparkSession,
    data_path: str,
    commits_path: str,
    batch_id: int,
    partitions: DataFrame,
    watermark_col: str,
) -> None:
    """Record partitions whose commit time has passed the watermark.

    ``partitions`` has the partition columns, ``commit_at`` (when a partition
    is complete) and the current watermark.  Ready partitions are appended
    to the commit log (one row per partition and batch, written in parallel by
    the executors).
    """
    ready = partitions.where(F.col("commit_at") <= F.col(watermark_col))
    ready.withColumn("committed_batch", F.lit(batch_id)).write.mode("overwrite").parquet(
        f"{commits_path}/batch_id={batch_id}"
    )


def publish_partitions(rows: DataFrame, table_name: str, partition_by: Sequence[str]) -> None:
    """Put whole partitions into a catalog table, replacing those of the same values.

    ``rows`` ends with the partition columns.  Other partitions stay as they are, so a
    repeated call changes nothing.  Spark adds the catalog entries, and the
    table's success file once all are written.
    """
    spark = rows.sparkSession
    if not spark.catalog.tableExists(table_name):
        rows.write.partitionBy(*partition_by).saveAsTable(table_name)
        return
    # Inserting into a catalog table takes the mode from the session only.
    before = spark.conf.get(OVERWRITE_MODE)
    spark.conf.set(OVERWRITE_MODE, "dynamic")
    try:
        rows.write.insertInto(table_name, overwrite=True)
    finally:
        spark.conf.set(OVERWRITE_MODE, before)
