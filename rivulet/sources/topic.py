"""Broker-record envelopes.

An envelope is any DataFrame with a broker consumer's columns
``(topic, partition, offset, key, value, timestamp)``: a live Kafka stream, a
replayed log table, or a file.  ``(topic, partition, offset)`` names a record;
a broker may deliver a record twice as an exact copy, so jobs that count
records collapse copies first.  Jobs whose result is unchanged by copies
(maximum, minimum, latest-by-offset) skip that shuffle.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from datetime import datetime, timedelta, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.sources.tables import read_table, stream_table

RECORD_ID = ["topic", "partition", "offset"]


def topic_records(
    spark: SparkSession,
    root: str,
    topics: Iterable[str],
    distinct: bool = True,
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Records of ``topics`` from the broker log table under ``root``.

    The topic filter is pushed into the parquet scan and only ``columns``
    (plus the record id) are read.  With ``distinct`` the copies of a record
    are collapsed: one shuffle on the record, evenly spread whatever the
    payload keys are.
    """
    df = read_table(spark, root, "topic_log").where(F.col("topic").isin(list(topics)))
    if columns is not None:
        df = df.select(*RECORD_ID, *[c for c in columns if c not in RECORD_ID])
    return distinct_records(df) if distinct else df


def stream_topic_records(spark: SparkSession, root: str, topics: Iterable[str]) -> DataFrame:
    """The broker log table replayed as a stream, filtered to ``topics``."""
    return stream_table(spark, root, "topic_log").where(F.col("topic").isin(list(topics)))


def broker_options(servers: str, topics: Iterable[str], start: datetime | None = None) -> dict[str, str]:
    """Options for Spark's ``kafka`` source, batch or stream, from the first record stamped at or after ``start``.

    The start is found for each partition; one without such a record is read from its end.  A stream that
    has a checkpoint goes on from the offsets saved there instead.  Without ``start``, all records are read.
    """
    options = {"kafka.bootstrap.servers": servers, "subscribe": ",".join(topics)}
    if start is None:
        return {**options, "startingOffsets": "earliest"}
    millis = -((datetime(1970, 1, 1, tzinfo=timezone.utc) - start) // timedelta(milliseconds=1))
    return {**options, "startingTimestamp": str(millis), "startingOffsetsByTimestampStrategy": "latest"}


def distinct_records(df: DataFrame) -> DataFrame:
    """Collapse re-delivered copies of a record.

    Copies of a record are exact, so a ``distinct`` over any projection that
    keeps the record id collapses them.  It is a hash aggregate on the whole
    row with no aggregate buffers; ``dropDuplicates`` on the id would have to
    carry binary payloads in ``first`` buffers and fall back to a sort.
    """
    return df.distinct()


def utf8_text(col: Column | str) -> Column:
    """Bytes decoded as UTF-8, invalid sequences replaced by U+FFFD."""
    return F.make_valid_utf8(F.col(col).cast("string") if isinstance(col, str) else col.cast("string"))


def is_utf8(col: Column | str) -> Column:
    """True when the bytes are valid UTF-8 (null for null)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.is_valid_utf8(c.cast("string"))


def records_from_time(df: DataFrame, start_time: str) -> DataFrame:
    """Records at or after, per partition, the first offset stamped >= ``start_time``.

    This is a consumer's start-by-timestamp: each partition starts at its
    smallest offset whose timestamp reaches the start time, and every later
    offset is read, even records stamped earlier.  The start offsets are one
    row per (topic, partition), a size bounded by the topic layout rather than
    by the data, so the join back is broadcast.
    """
    starts = (
        df.where(F.col("timestamp") >= F.lit(start_time).cast("timestamp"))
        .groupBy("topic", "partition")
        .agg(F.min("offset").alias("_start_offset"))
    )
    return (
        df.join(F.broadcast(starts), ["topic", "partition"])
        .where(F.col("offset") >= F.col("_start_offset"))
        .drop("_start_offset")
    )


def compact_upsert_log(df: DataFrame, key: Column, key_name: str = "key") -> DataFrame:
    """Current state of an upsert log: the last record per key, deletes removed.

    Within a partition the last record of a key is its highest offset; across
    partitions the latest timestamp among those last records wins, ties to the
    higher partition.  A null value is a delete.  Both steps are
    ``max_by``-style aggregates, so a hot key is combined map-side and never
    gathers its history in one task; copies of a record change nothing.
    Returns ``key_name, partition, offset, timestamp, value``.
    """
    per_partition = (
        df.select(key.alias(key_name), "partition", "offset", "timestamp", "value")
        .where(F.col(key_name).isNotNull())
        .groupBy(key_name, "partition")
        .agg(F.max_by(F.struct("offset", "timestamp", "value"), F.col("offset")).alias("_last"))
    )
    latest = per_partition.groupBy(key_name).agg(
        F.max_by(
            F.struct("partition", "_last.offset", "_last.timestamp", "_last.value"),
            F.struct("_last.timestamp", "partition"),
        ).alias("_cur")
    )
    return latest.select(key_name, "_cur.partition", "_cur.offset", "_cur.timestamp", "_cur.value").where(
        F.col("value").isNotNull()
    )
