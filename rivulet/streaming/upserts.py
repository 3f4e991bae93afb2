"""The current value of every key of an upsert log, as the log streams in.

Keyed state holds the last record of a key from each topic partition (nearly always one), so a
batch costs as much as the keys it brings, and records delivered again or out of order change nothing.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle

from rivulet.streaming.revised_windows import ROCKSDB_PROVIDER

RECORDS = "id LONG, partition INT, offset LONG, micros LONG, value BINARY"
CURRENT = "id LONG, micros LONG, value BINARY"


def last_records(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The last record of each id and partition within a batch, so that few rows of a busy id are shuffled."""
    for records in batches:
        yield records.sort_values("offset").drop_duplicates(["id", "partition"], keep="last")


class LatestValue(StatefulProcessor):
    """Keyed by id; emits the id's value whenever another record becomes the current one."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.last = handle.getMapState("last", "partition INT", "offset LONG, micros LONG, value BINARY")

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        held = {partition: tuple(record) for (partition,), record in self.last.iterator()}
        before = _current(held)
        for records in last_records(rows):
            for partition, offset, micros, value in records.drop(columns="id").itertuples(index=False):
                if partition not in held or held[partition][0] < offset:
                    held[partition] = (int(offset), int(micros), value)
                    self.last.updateValue((int(partition),), held[partition])
        now = _current(held)
        if now != before:
            _, micros, value = held[now[1]]
            yield pd.DataFrame({"id": [key[0]], "micros": [micros], "value": [value]})

    def close(self) -> None:
        pass


def _current(held: dict[int, tuple]) -> tuple | None:
    """Time, partition and offset of the record that counts: the latest, ties to the higher partition."""
    return max(((micros, partition, offset) for partition, (offset, micros, _) in held.items()), default=None)


def latest_values(records: DataFrame) -> DataFrame:
    """Streaming ``id, timestamp, value`` of each id whose value was replaced; a null value is a delete.

    ``records`` has ``id, partition, offset, timestamp, value``, of which only the value may be null.
    """
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    records.sparkSession.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB_PROVIDER)
    timed = records.select("id", "partition", "offset", F.unix_micros("timestamp").alias("micros"), "value")
    latest = (
        timed.mapInPandas(last_records, RECORDS)
        .groupBy("id")
        .transformWithStateInPandas(
            statefulProcessor=LatestValue(), outputStructType=CURRENT, outputMode="Append", timeMode="None"
        )
    )
    return latest.select("id", F.timestamp_micros("micros").alias("timestamp"), "value")
