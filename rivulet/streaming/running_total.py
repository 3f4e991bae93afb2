"""Per-account running totals on a stream, right whatever order payments arrive in.

Keyed state holds an account's payments of one hour, so a busy account is spread over many tasks and a
late payment changes the totals of its own hour only.  The hours before are added when the
totals are read: there is one sum for each account and hour.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle

from rivulet.sinks.tables import append_batch, latest_batches
from rivulet.streaming.revised_windows import ROCKSDB_PROVIDER

HOUR_US = 3_600_000_000
TOTALS = "id LONG, hour LONG, micros LONG, total LONG"


class HourTotals(StatefulProcessor):
    """Keyed by account and hour; emits the total since the hour began for every instant where it changed."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.paid = handle.getMapState("paid", "micros LONG", "money LONG")
        self.last = handle.getValueState("last", "micros LONG, total LONG")

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        new = pd.concat([batch.groupby("micros")["money"].sum() for batch in rows]).groupby(level=0).sum()
        last, total = self.last.get() if self.last.exists() else (-np.inf, 0)
        sums = new
        if new.index[0] <= last:
            held = {micros: money for (micros,), (money,) in self.paid.iterator()}
            sums = pd.Series(held, dtype="int64").add(new, fill_value=0).astype("int64").sort_index()
            total = 0
        for micros in new.index:
            self.paid.updateValue((int(micros),), (int(sums[micros]),))
        totals = sums.cumsum() + total
        self.last.update((int(totals.index[-1]), int(totals.iloc[-1])))
        changed = totals[totals.index >= new.index[0]]
        yield pd.DataFrame({"id": key[0], "hour": key[1], "micros": changed.index, "total": changed.to_numpy()})

    def close(self) -> None:
        pass


def running_total_stream(payments: DataFrame, output: str, checkpoint: str) -> StreamingQuery:
    """Keep the totals of ``payments`` (``id, row_time, money``, of which only the money may be null) in ``output``."""
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    payments.sparkSession.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB_PROVIDER)
    micros = F.unix_micros("row_time")
    paid = payments.select(
        "id", F.floor(micros / HOUR_US).alias("hour"), micros.alias("micros"), F.coalesce("money", F.lit(0)).cast("long").alias("money")
    )
    totals = paid.groupBy("id", "hour").transformWithStateInPandas(
        statefulProcessor=HourTotals(), outputStructType=TOTALS, outputMode="Append", timeMode="None"
    )
    writer = totals.writeStream.option("checkpointLocation", checkpoint)
    return writer.foreachBatch(lambda batch, batch_id: append_batch(batch, output, batch_id)).start()


def with_running_totals(payments: DataFrame, output: str) -> DataFrame:
    """``id, row_time, money, running_total`` of the ``payments`` that the stream has read so far."""
    totals = latest_batches(payments.sparkSession.read.parquet(output), ["id", "hour", "micros"])
    earlier = Window.partitionBy("id").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = totals.groupBy("id", "hour").agg(F.max_by("total", "micros").alias("_hour"))
    before = hours.select("id", "hour", F.coalesce(F.sum("_hour").over(earlier), F.lit(0)).alias("_before"))
    running = totals.join(before, ["id", "hour"]).select(
        "id", F.timestamp_micros("micros").alias("row_time"), (F.col("total") + F.col("_before")).alias("running_total")
    )
    return payments.select("id", "row_time", "money").join(running, ["id", "row_time"])
