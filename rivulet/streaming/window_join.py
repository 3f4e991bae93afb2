"""Window joins on streams that late rows revise.

The rows of each key and window stay in keyed state.  When the watermark passes a window's end, all
of them are handed to the batch join; a row that comes later, however late, has its key's window
joined again, so a row first sent as unmatched is corrected.  ``latest_joined`` reads
the last result of every key and window.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle

from rivulet.operators.joins import window_join
from rivulet.session import use_utc
from rivulet.sinks.tables import append_batch, latest_batches
from rivulet.streaming.revised_windows import ROCKSDB_PROVIDER

HELD = "side STRING, row STRING"
DUE = f"closes_ms LONG, name STRING, {HELD}"
JSON_OPTIONS = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}


class WindowRows(StatefulProcessor):
    """Keyed by a window's end and a name; emits all rows held when the window closes or gets late ones."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.held = handle.getListState("held", HELD)

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        for batch in rows:
            self.held.appendList(list(batch[["side", "row"]].itertuples(index=False, name=None)))
        # The timer of a window that has closed is due at the end of this batch.
        self.handle.registerTimer(int(key[0]))
        return iter([])

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        due = pd.DataFrame([tuple(row) for row in self.held.get()], columns=["side", "row"])
        due.insert(0, "name", key[1])
        due.insert(0, "closes_ms", int(key[0]))
        yield due

    def close(self) -> None:
        pass


def _side(df: DataFrame, side: str, key: str, time: Column, size: str) -> DataFrame:
    return df.select(
        time.alias("_time"),
        # Rows without a time match nothing: they are sent at once.
        F.coalesce(F.unix_millis(F.window(time, size).end), F.lit(0)).alias("closes_ms"),
        # Missing names match nothing, so each side has a group of its own for them.
        F.coalesce(F.concat(F.lit("="), key), F.lit(side)).alias("name"),
        F.lit(side).alias("side"),
        F.to_json(F.struct(*df.columns), JSON_OPTIONS).alias("row"),
    )


def window_join_stream(
    left: DataFrame,
    right: DataFrame,
    left_key: str,
    right_key: str,
    left_time: Column,
    right_time: Column,
    size: str,
    how: str,
    output: str,
    checkpoint: str,
    delay: str = "10 seconds",
) -> StreamingQuery:
    """``rivulet.operators.joins.window_join`` of two streams, written by batch; see ``latest_joined``.

    State holds every row for good, in RocksDB.
    """
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    spark = use_utc(left.sparkSession)
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB_PROVIDER)
    both = _side(left, "left", left_key, left_time, size).unionByName(_side(right, "right", right_key, right_time, size))
    # The watermark sets the timers only: without its column, no late row is thrown away.
    keyed = both.withWatermark("_time", delay).drop("_time")
    due = keyed.groupBy("closes_ms", "name").transformWithStateInPandas(
        statefulProcessor=WindowRows(), outputStructType=DUE, outputMode="Append", timeMode="EventTime"
    )

    def rows_of(batch: DataFrame, side: str, schema) -> DataFrame:
        group = F.concat_ws(" ", "closes_ms", "name").alias(f"_{side}_group")
        row = F.from_json("row", schema, JSON_OPTIONS).alias("_row")
        return batch.where(F.col("side") == side).select(row, group).select("_row.*", f"_{side}_group")

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        joined = window_join(
            rows_of(batch, "left", left.schema), rows_of(batch, "right", right.schema),
            left_key, right_key, left_time, right_time, size, how,
        )
        groups = [c for c in ("_left_group", "_right_group") if c in joined.columns]
        append_batch(joined.withColumn("_group", F.coalesce(*groups)).drop(*groups), output, batch_id)
        batch.unpersist()

    return due.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write).start()


def latest_joined(spark: SparkSession, output: str) -> DataFrame:
    """The joined rows as they stand after the batches written so far."""
    return latest_batches(spark.read.parquet(output), ["_group"]).drop("_group")
