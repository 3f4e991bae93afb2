"""Order pay timeout on a stream, with event-time timers.

State holds two times per order: its earliest create and its earliest payment.
Once event time is past the payment deadline, the order is reported, and the
rule of the batch job turns the two times into its status.  The order in which
events arrive therefore makes no difference.  A time that first becomes known
after the report corrects it, however late: both times stay in the state store for good.

Times outside the years 1970 to 9999, such as milliseconds taken for seconds, neither move event
time nor wait for it: such orders are reported at once.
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

from rivulet.plans.orders import PAID, PAY_TIMEOUT_SECONDS, order_status, parse_order_events, rejected_order_lines
from rivulet.session import scratch_path, use_utc
from rivulet.sinks.tables import append_batch
from rivulet.sources.tables import stream_table

REPORT_SCHEMA = "order_id LONG, created LONG, paid LONG, emitted_ms LONG"
STATE_SCHEMA = "order_id ARRAY<LONG>, created ARRAY<LONG>, paid ARRAY<LONG>, reported ARRAY<BOOLEAN>, timer LONG"
#: Groups of orders in the state. A checkpoint only fits the number it was written with.
BUCKETS = 1 << 14
LAST_TIME = 253_402_300_799
ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def due_ms(created: int | None, paid: int | None) -> int:
    """When to report an order, in milliseconds of event time."""
    start = paid if created is None else created
    return (start + PAY_TIMEOUT_SECONDS) * 1000 if 0 <= start <= LAST_TIME else 1


def reports(found: list[tuple[int, int | None, int | None, int]]) -> Iterator[pd.DataFrame]:
    if found:
        columns = zip(["order_id", "created", "paid", "emitted_ms"], zip(*found, strict=True), strict=True)
        yield pd.DataFrame({name: pd.array(values, "Int64") for name, values in columns})


class OrderTimes(StatefulProcessor):
    """Keyed by bucket; input rows carry an ``order_id``, a ``time`` in seconds, and whether it is one of payment."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.orders = handle.getValueState("orders", STATE_SCHEMA)

    def load(self) -> tuple[dict[int, tuple[int | None, int | None, bool]], int | None]:
        """Created, paid and reported of each order in the bucket, and the timer that is set."""
        if not self.orders.exists():
            return {}, None
        ids, created, paid, reported, timer = self.orders.get()
        return dict(zip(ids, zip(created, paid, reported, strict=True), strict=True)), timer

    def save(self, orders: dict[int, tuple[int | None, int | None, bool]], timer: int | None) -> None:
        """Store the orders and set the timer to the first of those still to be reported."""
        due = min((due_ms(created, paid) for created, paid, reported in orders.values() if not reported), default=None)
        if due != timer:
            if timer is not None:
                self.handle.deleteTimer(timer)
            if due is not None:
                self.handle.registerTimer(due)
        self.orders.update((list(orders), *map(list, zip(*orders.values(), strict=True)), due))

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        orders, timer = self.load()
        changed = set()
        for batch in rows:
            for order, is_payment, time in zip(*(batch[c].tolist() for c in ("order_id", "is_payment", "time")), strict=True):
                old = created, paid, reported = orders.get(order, (None, None, False))
                if is_payment:
                    paid = time if paid is None else min(paid, time)
                else:
                    created = time if created is None else min(created, time)
                if (created, paid, reported) != old:
                    changed.add(order)
                    orders[order] = created, paid, reported
        if changed:
            self.save(orders, timer)
        now = timerValues.getCurrentWatermarkInMs()
        return reports([(order, *orders[order][:2], now) for order in changed if orders[order][2]])

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        orders, _ = self.load()
        now = max(timerValues.getCurrentWatermarkInMs(), expiredTimerInfo.getExpiryTimeInMs())
        found = []
        for order, (created, paid, reported) in orders.items():
            due = due_ms(created, paid)
            if not reported and due <= now:
                found.append((order, created, paid, due))
        orders.update((order, (created, paid, True)) for order, created, paid, _ in found)
        self.save(orders, None)
        return reports(found)

    def close(self) -> None:
        pass


def order_timeout_stream(lines: DataFrame, delay: str = "1 hour") -> DataFrame:
    """Streaming outcomes from a stream of order-log lines (column ``line``)."""
    # Ship the handler by value so executors need not have this package installed.
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    events = parse_order_events(lines).where(F.col("valid") & F.col("event_type").isin("create", "pay"))
    clock = F.when(F.col("time").between(0, LAST_TIME), F.col("time")).otherwise(0)
    return (
        # The watermark sets the timers only: without its column, no late event is thrown away.
        events.withColumn("event_time", F.timestamp_seconds(clock))
        .withWatermark("event_time", delay)
        .select(
            F.pmod(F.xxhash64("order_id"), F.lit(BUCKETS)).alias("bucket"),
            "order_id",
            (F.col("event_type") == "pay").alias("is_payment"),
            "time",
        )
        .groupBy("bucket")
        .transformWithStateInPandas(
            statefulProcessor=OrderTimes(),
            outputStructType=REPORT_SCHEMA,
            outputMode="Append",
            timeMode="EventTime",
        )
        .select("order_id", order_status(F.col("created"), F.col("paid"), PAY_TIMEOUT_SECONDS).alias("status"), F.timestamp_millis("emitted_ms").alias("emitted_at"))
    )


def order_timeout_outputs_stream(lines: DataFrame, output: str, checkpoint: str) -> list[StreamingQuery]:
    """Two queries that sort the order log into ``<output>/main``, ``side`` and ``rejected``.

    Paid orders go to ``main`` and other outcomes to ``side``; lines that do not
    parse go to ``rejected``.  Both resume from their folder below ``checkpoint``.
    """
    spark = use_utc(lines.sparkSession)
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB_PROVIDER)

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        append_batch(batch.where(F.col("status") == PAID), f"{output}/main", batch_id)
        append_batch(batch.where(F.col("status") != PAID), f"{output}/side", batch_id)
        batch.unpersist()

    outcomes = order_timeout_stream(lines).writeStream.option("checkpointLocation", f"{checkpoint}/outcomes")
    rejected = rejected_order_lines(lines).writeStream.option("checkpointLocation", f"{checkpoint}/rejected")
    return [outcomes.foreachBatch(write).start(), rejected.format("parquet").option("path", f"{output}/rejected").start()]


def run_order_timeout_stream(
    spark: SparkSession, root: str, output: str | None = None, checkpoint: str | None = None
) -> DataFrame:
    """Run the order-timeout stream over the stored order log until it is drained.

    Output and checkpoint default to fresh folders under ``spark.checkpoint.dir``.
    Returns the emitted outcomes read back from the output folder.
    """
    use_utc(spark)
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB_PROVIDER)
    output = output or scratch_path(spark, "order-timeout-out")
    checkpoint = checkpoint or scratch_path(spark, "order-timeout-ckpt")
    query = (
        order_timeout_stream(stream_table(spark, root, "order_log"))
        .writeStream.format("parquet")
        .option("path", output)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return spark.read.schema("order_id LONG, status STRING, emitted_at TIMESTAMP").parquet(output)
