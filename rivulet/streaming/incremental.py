"""Incremental recomputation of keyed results from a stream.

Some results depend on all rows of a key at once - day-to-date totals that a
late row changes, the version in force at an order's time, a cumulative
window series - and cannot be kept by Spark's built-in streaming operators.
They are kept with three replay-safe steps per micro-batch:

1. the batch's rows are appended to an input log under the batch id,
   partitioned by a column derived from the key (a day, a hash bucket);
2. the keys the batch touched are recomputed from the log: only the log
   partitions the batch touched are read (partition pruning; the list of
   touched partition values is bounded by the partitioning, not the data),
   then a semi-join keeps the touched keys;
3. the recomputed rows are written to an upsert log under the batch id.

A replayed batch overwrites its own folders, so nothing is written twice.
``current`` resolves the upsert log: for every key, the rows of the latest
batch that recomputed it.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rivulet.sinks.tables import append_batch, batch_log, latest_batches


class CachedDimension:
    """A dimension re-read at most once per ``ttl_seconds``.

    The loaded copy is persisted, so micro-batches within the TTL join a
    cached snapshot (staleness up to the TTL) instead of re-reading the
    source each time.
    """

    def __init__(self, load: Callable[[], DataFrame], ttl_seconds: float = 60.0) -> None:
        self.load = load
        self.ttl_seconds = ttl_seconds
        self._frame: DataFrame | None = None
        self._loaded_at = 0.0

    def get(self) -> DataFrame:
        now = time.monotonic()
        if self._frame is None or now - self._loaded_at >= self.ttl_seconds:
            if self._frame is not None:
                self._frame.unpersist()
            self._frame = self.load().persist()
            self._loaded_at = now
        return self._frame


def incremental_stream(
    stream: DataFrame,
    keys: Sequence[str],
    recompute: Callable[[DataFrame], DataFrame],
    output: str,
    checkpoint: str,
    prepare: Callable[[DataFrame], DataFrame] | None = None,
    trigger: dict | None = None,
    partition_col: str | None = None,
) -> StreamingQuery:
    """Keep ``recompute(rows of touched keys)`` current as ``stream`` arrives.

    ``prepare`` maps each micro-batch before it is logged (for example a
    dimension lookup); ``recompute`` must return rows carrying the ``keys``
    columns.  ``partition_col`` (a column of the prepared rows that is a
    function of the key) partitions the log so a batch reads only the
    partitions it touched.  Writes ``<output>/log`` and ``<output>/upserts``.
    """
    log_path = f"{output}/log"
    keys = list(keys)

    def write(batch: DataFrame, batch_id: int) -> None:
        rows = prepare(batch) if prepare is not None else batch
        append_batch(rows, log_path, batch_id, [partition_col] if partition_col else ())
        log = batch_log(rows, log_path)
        touched = log.where(F.col("batch_id") == batch_id).select(*keys).distinct()
        upto = log.where(F.col("batch_id") <= batch_id)
        if partition_col:
            parts = [
                r[0]
                for r in log.where(F.col("batch_id") == batch_id).select(partition_col).distinct().collect()
            ]
            upto = upto.where(F.col(partition_col).isin(parts))
        affected = upto.join(touched, _null_safe(upto, touched, keys), "left_semi").drop("batch_id")
        append_batch(recompute(affected), f"{output}/upserts", batch_id)

    writer = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write)
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()


def current(spark: SparkSession, output: str, keys: Sequence[str]) -> DataFrame:
    """Resolved upserts: for each key, the rows from the latest batch that wrote it."""
    return latest_batches(spark.read.parquet(f"{output}/upserts"), keys)


def _null_safe(left: DataFrame, right: DataFrame, keys: Sequence[str]):
    """Join condition on ``keys`` where nulls match nulls (a null name is a value)."""
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(right[k])
        cond = c if cond is None else cond & c
    return cond
