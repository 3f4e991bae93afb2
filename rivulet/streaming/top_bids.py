"""The two highest bids of every 10-minute window, on a stream, in bounded state.

Keyed by window start, the state holds at most ``n`` bids - the best so far
by price (descending, nulls last), then supplier, item and bid-time text.  An
event-time timer at the window's end emits the window's ranking once the
watermark passes it.  The state stays, ``n`` rows per window whatever the bid
volume, so a late bid that belongs among the best has the whole ranking emitted again.

Bids are cut down to the best of each window where they are read, so the task
that keeps a busy window receives a few bids from each of the others.
"""

from __future__ import annotations

import json
import sys
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle

from rivulet.plans.bids import WINDOW, timed_bids

OUTPUT_SCHEMA = (
    "window_start_ms LONG, window_end_ms LONG, bid_time_us LONG, price DOUBLE, item STRING, "
    "supplier_id STRING, bidtime STRING, rn LONG"
)
STATE_SCHEMA = "best STRING"
WINDOW_MS = 10 * 60 * 1000
BID_COLUMNS = ["window_start_ms", "bid_time_us", "price", "item", "supplier_id", "bidtime"]


def best_bids(bids: pd.DataFrame, n: int) -> pd.DataFrame:
    """The ``n`` best bids of each window, best first."""
    named = bids.sort_values(["supplier_id", "item", "bidtime"], na_position="first")
    ranked = named.sort_values("price", ascending=False, na_position="last", kind="stable")
    return ranked.groupby("window_start_ms").head(n)


def contenders(batches: Iterator[pd.DataFrame], n: int) -> Iterator[pd.DataFrame]:
    """The bids of each batch that can still win."""
    for bids in batches:
        yield best_bids(bids, n)


class TopBidsProcessor(StatefulProcessor):
    def __init__(self, n: int = 2) -> None:
        self.n = n

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.state = handle.getValueState("top", STATE_SCHEMA)

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        old = self.state.get()[0] if self.state.exists() else None
        held = [pd.DataFrame(json.loads(old))] if old else []
        best = json.dumps(best_bids(pd.concat([*held, *(batch[BID_COLUMNS] for batch in rows)]), self.n).to_dict("records"))
        if best != old:
            self.state.update((best,))
            # The timer of a window that has closed is due at the end of this batch.
            self.handle.registerTimer(int(key[0]) + WINDOW_MS)
        return iter([])

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        best = json.loads(self.state.get()[0])
        window_start = int(key[0])
        yield pd.DataFrame({
            "window_start_ms": [window_start] * len(best),
            "window_end_ms": [window_start + WINDOW_MS] * len(best),
            "bid_time_us": [b["bid_time_us"] for b in best],
            "price": [b["price"] for b in best],
            "item": [b["item"] for b in best],
            "supplier_id": [b["supplier_id"] for b in best],
            "bidtime": [b["bidtime"] for b in best],
            "rn": list(range(1, len(best) + 1)),
        })

    def close(self) -> None:
        pass


def top_bids_stream(bids: DataFrame, delay: str = "1 minute", n: int = 2) -> DataFrame:
    """Streaming ``window_start, window_end, bid_time, price, item, supplier_id, rn``, whole rankings at a time.

    ``bids`` has the text columns of the bids table (for example parsed from a
    CSV topic with ``rivulet.sources.payloads.csv_fields``).
    """
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    # The watermark sets the timers only: without its column, no late bid is thrown away.
    keyed = timed_bids(bids).withWatermark("bid_time", delay).select(
        F.unix_millis(F.window("bid_time", WINDOW).start).alias("window_start_ms"),
        F.unix_micros("bid_time").alias("bid_time_us"),
        "price",
        "item",
        "supplier_id",
        "bidtime",
    )
    few = keyed.mapInPandas(lambda batches: contenders(batches, n), keyed.schema)
    ranked = few.groupBy("window_start_ms").transformWithStateInPandas(
        statefulProcessor=TopBidsProcessor(n),
        outputStructType=OUTPUT_SCHEMA,
        outputMode="Append",
        timeMode="EventTime",
    )
    return ranked.select(
        F.timestamp_millis("window_start_ms").alias("window_start"),
        F.timestamp_millis("window_end_ms").alias("window_end"),
        F.timestamp_micros("bid_time_us").alias("bid_time"),
        "price",
        "item",
        "supplier_id",
        "rn",
    )
