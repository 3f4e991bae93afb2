"""Copies of records are dropped on streams, with little state."""

import datetime as dt

import pandas as pd

from rivulet.streaming.seen_records import BLOCK, NewOffsets, new_records

NOON = dt.datetime(2024, 3, 4, 12, 0, 0, 123456)
SCHEMA = "topic string, partition int, offset long, key binary, value binary, timestamp timestamp, timestamp_type int"


class Value:
    """State of one key, as the processor uses it."""

    def __init__(self):
        self.value = None

    def getValueState(self, name, schema):
        return self

    def exists(self):
        return self.value is not None

    def get(self):
        return self.value

    def update(self, value):
        self.value = value


def test_a_million_records_in_order_need_little_state():
    size = 0
    for start in range(0, 1_000_000, BLOCK):
        state, processor = Value(), NewOffsets(["offset"])
        processor.init(state)
        offsets = pd.DataFrame({"offset": range(start, start + BLOCK)})
        assert sum(map(len, processor.handleInputRows(None, iter([offsets[:100], offsets[50:]]), None))) == BLOCK
        assert sum(map(len, processor.handleInputRows(None, iter([offsets]), None))) == 0
        size += len(state.value[0])
    assert size < 5_000


def test_copies_in_later_batches_and_after_a_restart(spark, tmp_path):
    big = 2**60
    batches = [
        [("a", 0, 1, None, b"x", NOON, 0), ("a", 0, 1, None, b"x", NOON, 0), ("a", 1, 1, b"k", None, None, None)],
        [("a", 0, 1, None, b"x", NOON, 0), ("a", 0, BLOCK + 1, None, b"y", NOON, 0), ("b", 0, big + 1, b"", b"", NOON, 0)],
        [("b", 0, big + 1, b"", b"", NOON, 0), ("b", 0, big, b"", b"", NOON, 0), ("a", 1, 1, b"k", None, None, None)],
    ]
    found = []
    for rows in batches:
        spark.createDataFrame(rows, SCHEMA).coalesce(1).write.mode("append").parquet(f"{tmp_path}/in")
        stream = new_records(spark.readStream.schema(SCHEMA).parquet(f"{tmp_path}/in"))
        query = (
            stream.writeStream.option("checkpointLocation", f"{tmp_path}/checkpoint")
            .trigger(availableNow=True)
            .foreachBatch(lambda batch, _: found.extend(map(tuple, batch.collect())))
            .start()
        )
        query.awaitTermination()
    plain = [tuple(bytes(v) if isinstance(v, bytearray) else v for v in row) for row in found]
    assert sorted(plain, key=repr) == sorted({row for rows in batches for row in rows}, key=repr)
