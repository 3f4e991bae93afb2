"""Rankings of event-time windows that late rows revise.

A ranking is emitted when the watermark passes its window's end.  The window's totals stay in
keyed state, so a row that comes later, however late, counts as well: the window
is ranked again at the end of the batch that brought it.  ``latest_rankings`` reads the last
ranking of each window from the output.

The watermark only sets the timers.  Its column is dropped before the stateful step, which
would otherwise throw late rows away.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle

from rivulet.plans.bids import WINDOW, timed_bids
from rivulet.session import use_utc
from rivulet.sinks.tables import append_batch, latest_batches

WINDOW_MS = 10 * 60 * 1000
ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
SUM_COLUMNS = "window_start_ms LONG, supplier STRING, price DOUBLE, cnt LONG"
RANKING = "window_start_ms LONG, supplier_id STRING, price DOUBLE, cnt LONG, rownum LONG"


def supplier_sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Sums of each window and supplier within a batch of bids, so that few rows are shuffled."""
    for bids in batches:
        sums = bids.groupby(["window_start_ms", "supplier"])["price"].agg(price=lambda p: p.sum(min_count=1), cnt="size")
        yield sums.reset_index()


class SupplierTotals(StatefulProcessor):
    """Keyed by window start; holds each supplier's total and number of bids."""

    def __init__(self, n: int) -> None:
        self.n = n

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.totals = handle.getMapState("totals", "supplier STRING", "price DOUBLE, cnt LONG")

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        for sums in rows:
            for supplier, price, cnt in zip(sums["supplier"], sums["price"], sums["cnt"], strict=True):
                old_price, old_cnt = self.totals.getValue((supplier,)) if self.totals.containsKey((supplier,)) else (None, 0)
                known = [float(p) for p in (old_price, price) if not pd.isna(p)]
                self.totals.updateValue((supplier,), (sum(known) if known else None, int(old_cnt + cnt)))
        # The timer of a window that has closed is due at the end of this batch.
        self.handle.registerTimer(int(key[0]) + WINDOW_MS)
        return iter([])

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        rows = [(supplier, price, cnt) for (supplier,), (price, cnt) in self.totals.iterator()]
        best = sorted(rows, key=lambda r: (r[1] is None, -(r[1] or 0), r[0]))[: self.n]
        names, prices, counts = zip(*best, strict=True)
        yield pd.DataFrame(
            {
                "window_start_ms": int(key[0]),
                # Names carry a mark, as a missing one cannot be a key of the state.
                "supplier_id": [name[1:] if name else None for name in names],
                "price": pd.Series(prices, dtype=float),
                "cnt": counts,
                "rownum": range(1, len(best) + 1),
            }
        )

    def close(self) -> None:
        pass


def top_suppliers_stream(bids: DataFrame, delay: str = "1 minute", n: int = 3) -> DataFrame:
    """Rankings of suppliers by summed price for each 10-minute window, whole ones again after late bids.

    State holds one row for each window and supplier, for good.
    """
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    timed = timed_bids(bids).withWatermark("bid_time", delay)
    keyed = timed.select(
        F.unix_millis(F.window(F.col("bid_time"), WINDOW).start).alias("window_start_ms"),
        F.coalesce(F.concat(F.lit("="), "supplier_id"), F.lit("")).alias("supplier"),
        "price",
    )
    ranked = (
        keyed.mapInPandas(supplier_sums, SUM_COLUMNS)
        .groupBy("window_start_ms")
        .transformWithStateInPandas(
            statefulProcessor=SupplierTotals(n), outputStructType=RANKING, outputMode="Append", timeMode="EventTime"
        )
    )
    return ranked.select(
        F.timestamp_millis("window_start_ms").alias("window_start"),
        F.timestamp_millis(F.col("window_start_ms") + WINDOW_MS).alias("window_end"),
        "supplier_id",
        "price",
        "cnt",
        "rownum",
    )


def write_rankings(ranked: DataFrame, output: str, checkpoint: str) -> StreamingQuery:
    """Keep every batch of rankings under its batch id; read them with ``latest_rankings``."""
    spark = use_utc(ranked.sparkSession)
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB_PROVIDER)
    writer = ranked.writeStream.option("checkpointLocation", checkpoint)
    return writer.foreachBatch(lambda batch, batch_id: append_batch(batch, output, batch_id)).start()


def latest_rankings(spark: SparkSession, output: str) -> DataFrame:
    """The last ranking of each window."""
    return latest_batches(spark.read.parquet(output), ["window_start"])
