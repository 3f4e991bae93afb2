"""Drop copies of records on streams, however late a broker delivers them again.

The offsets seen of each topic partition are kept as bits, in blocks of ``BLOCK`` offsets that are
compressed: a block without gaps takes a few dozen bytes, and any other at most a bit for
each offset.  Blocks are the keys of the state, so a busy partition is spread over many tasks.
"""

from __future__ import annotations

import sys
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle

from rivulet.streaming.revised_windows import ROCKSDB_PROVIDER

BLOCK = 1 << 14


class NewOffsets(StatefulProcessor):
    """Keyed by topic, partition and block; passes on the first record of every offset."""

    def __init__(self, columns: list[str]) -> None:
        self.columns = columns

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.seen = handle.getValueState("seen", "bits BINARY")

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        packed = zlib.decompress(self.seen.get()[0]) if self.seen.exists() else bytes(BLOCK // 8)
        bits = np.unpackbits(np.frombuffer(packed, np.uint8))
        found = []
        for records in rows:
            places = records["offset"].to_numpy() % BLOCK
            new = (bits[places] == 0) & ~records["offset"].duplicated().to_numpy()
            bits[places] = 1
            found.append(records.loc[new, self.columns])
        self.seen.update((zlib.compress(np.packbits(bits).tobytes()),))
        return iter(found)

    def close(self) -> None:
        pass


def new_records(records: DataFrame) -> DataFrame:
    """The stream ``records`` without those whose topic, partition and offset (never null) came before."""
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    records.sparkSession.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB_PROVIDER)
    blocks = records.withColumn("_block", F.floor(F.col("offset") / BLOCK))
    return blocks.groupBy("topic", "partition", "_block").transformWithStateInPandas(
        statefulProcessor=NewOffsets(records.columns),
        outputStructType=records.schema,
        outputMode="Append",
        timeMode="None",
    )
