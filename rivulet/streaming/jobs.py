"""Stream forms of jobs whose Spark plan runs natively on streams.

Each ``*_stream`` function maps a streaming input to a streaming output (or
starts a query with a ``foreachBatch`` writer when a step is batch-only, such
as ranking).  The batch jobs in ``rivulet.plans`` compute the same results
over stored tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rivulet.plans.order_flow import minute_partition_rows, parsed_orders
from rivulet.sinks.tables import append_batch, batch_log, commit_ready_partitions, publish_partitions
from rivulet.session import use_utc
from rivulet.streaming.revised_windows import top_suppliers_stream, write_rankings
from rivulet.streaming.seen_records import new_records
from rivulet.streaming.window_join import window_join_stream

ORDER_FLOW = "order_flow"


def window_top_suppliers_stream(
    bids_stream: DataFrame, output: str, checkpoint: str, delay: str = "1 minute", n: int = 3
) -> StreamingQuery:
    """Rank suppliers per 10-minute window as each window closes, and again when late bids change it.

    Each ranking is written under its batch id; ``latest_rankings`` gives the last one of each window.
    """
    return write_rankings(top_suppliers_stream(bids_stream, delay, n), output, checkpoint)


def orders_topic_to_table_stream(
    records: DataFrame,
    table_path: str,
    rejects_path: str,
    checkpoint: str,
    roll_every: str = "10 seconds",
    topic: str = ORDER_FLOW,
) -> StreamingQuery:
    """Append the valid order records of a topic to a table; rejected ones go aside.

    Re-delivered copies are dropped by record id however late they come, and no
    record is dropped for being late.  The sink is
    a file sink keyed by the checkpoint: after a restart no batch is written
    twice.  Files roll with the trigger interval.
    """
    parsed = parsed_orders(new_records(records.where(F.col("topic") == topic)))

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        append_batch(
            batch.where("valid").select("partition", "offset", "id", "product_count", "one_price"),
            table_path,
            batch_id,
        )
        append_batch(
            batch.where(~F.col("valid")).select("topic", "partition", "offset", "value"), rejects_path, batch_id
        )
        batch.unpersist()

    return (
        parsed.writeStream.option("checkpointLocation", checkpoint)
        .trigger(processingTime=roll_every)
        .foreachBatch(write)
        .start()
    )


def orders_to_minute_partitions_stream(
    records: DataFrame,
    table_path: str,
    commits_path: str,
    checkpoint: str,
    delay: str = "1 minute",
    published: str | None = None,
) -> StreamingQuery:
    """Write valid order_flow rows partitioned by (minute, order_id) and commit them.

    Committed partitions also go to the catalog table ``published``, if one is
    named, which therefore holds finished partitions only.  A late row
    publishes its partition again, with all rows so far.

    A partition is committed once the watermark (largest broker time seen
    minus ``delay``) passes its minute start plus one minute.  The largest
    event time seen is kept in a progress log beside the commit log, so it
    survives restarts.  Each batch commits its own partitions that are
    already due (late rows) and the earlier pending partitions that came due
    since the previous watermark; the pending log is partitioned by minute,
    so only the minutes between the two watermarks are read.
    """
    spark: SparkSession = records.sparkSession
    use_utc(spark)
    valid = (
        parsed_orders(new_records(records.where(F.col("topic") == ORDER_FLOW)))
        .where("valid")
    )
    progress_path = f"{commits_path}_progress"
    pending_path = f"{commits_path}_pending"
    commit_at = F.to_timestamp("minute", "yyyy-MM-dd_HH:mm") + F.expr("INTERVAL 1 MINUTE")

    def watermark_through(last_batch: int):
        value = (
            spark.read.parquet(progress_path)
            .where(F.col("batch_id") <= last_batch)
            .agg(F.max("max_event"))
            .first()[0]
        )
        return None if value is None else value - _interval(delay)

    def write(batch: DataFrame, batch_id: int) -> None:
        rows = minute_partition_rows(batch)
        append_batch(rows, table_path, batch_id, ["minute", "order_id"])
        append_batch(rows.select("minute", "order_id").distinct(), pending_path, batch_id, ["minute"])
        # The largest event time so far lives in a progress log (one row per
        # batch), so a restarted query resumes with it; a replayed batch
        # rewrites its own rows.
        append_batch(batch.agg(F.max("timestamp").alias("max_event")), progress_path, batch_id)
        now = watermark_through(batch_id)
        before = watermark_through(batch_id - 1) if batch_id > 0 else None
        if now is None:
            return
        pending = batch_log(rows.select("minute", "order_id"), pending_path).where(F.col("batch_id") <= batch_id)
        if before is not None:
            # Minute labels sort like time: prune to minutes that can have come due.
            pending = pending.where(
                (F.col("batch_id") == batch_id) | (F.col("minute") >= F.date_format(F.lit(before), "yyyy-MM-dd_HH:mm"))
            )
        due = commit_at <= F.lit(now)
        newly_due = F.lit(True) if before is None else (commit_at > F.lit(before))
        ready = pending.where(due & ((F.col("batch_id") == batch_id) | newly_due))
        ready = ready.select("minute", "order_id").distinct().withColumn("commit_at", commit_at)
        commit_ready_partitions(
            spark, table_path, commits_path, batch_id, ready.withColumn("watermark", F.lit(now)), "watermark"
        )
        if published:
            first, last = ready.agg(F.min("minute"), F.max("minute")).first()
            # The table is partitioned by minute: only the folders of minutes that are due are read.
            so_far = batch_log(rows, table_path).where((F.col("batch_id") <= batch_id) & F.col("minute").between(first, last))
            finished = so_far.join(ready, ["minute", "order_id"], "left_semi").select(rows.columns)
            publish_partitions(finished, published, ["minute", "order_id"])

    return (
        valid.writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(write)
        .start()
    )


def _interval(text: str):
    """A Python timedelta for an interval text such as '1 minute' or '10 seconds'."""
    import datetime as dt

    amount, unit = text.split()
    unit = unit.rstrip("s")
    return dt.timedelta(**{f"{unit}s": float(amount)})


def goods_lookup_stream(
    records: DataFrame,
    read_goods,
    output: str,
    checkpoint: str,
    message_format: str = "parquet",
) -> StreamingQuery:
    """Enrich goods_orders_a records with the goods dimension as it is when each batch runs.

    ``read_goods()`` returns the dimension; it is called for every
    micro-batch, so a change to goods applies to records processed after it.
    Each batch is written as space-separated messages
    (``id goods_id goods_name goods_count price_total``) plus the joined
    columns, under its batch id so a replay rewrites it.
    """
    from rivulet.plans.goods import TOPIC_A, enrich_with_goods, goods_messages
    from rivulet.sources.payloads import with_goods_fields

    facts = with_goods_fields(new_records(records.where(F.col("topic") == TOPIC_A))).where("valid")

    def write(batch: DataFrame, batch_id: int) -> None:
        goods = read_goods().select("goods_id", "goods_name", "dt")
        joined = enrich_with_goods(batch, goods).select(
            "partition", "offset", "dt", "id", "goods_id", "goods_name", "goods_count", "price_total"
        )
        joined.persist()
        append_batch(joined, f"{output}/rows", batch_id)
        goods_messages(joined).write.mode("overwrite").format(message_format).save(
            f"{output}/messages/batch_id={batch_id}"
        )
        joined.unpersist()

    return facts.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write).start()


def hit_window_counts_stream(hits: DataFrame, delay: str = "5 seconds", size: str = "10 seconds") -> DataFrame:
    """Per-user click counts per 10 s window behind a bounded watermark (append mode).

    Clicks whose window has closed when they arrive are dropped by Spark's
    watermark; windows are emitted once they close.
    """
    timed = hits.withColumn("event_time", F.timestamp_millis("timestamp")).withWatermark("event_time", delay)
    w = F.window("event_time", size)
    return timed.groupBy("user", w.alias("w")).agg(F.count(F.lit(1)).alias("clicks")).select(
        "user", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "clicks"
    )


def decode_topic_stream(
    records: DataFrame,
    topic: str,
    decode,
    reject,
    output: str,
    checkpoint: str,
) -> StreamingQuery:
    """Decode a topic as a stream: typed rows to ``<output>/rows``, the rest aside.

    ``decode(batch)`` returns the typed rows and ``reject(batch)`` the
    records that do not parse; each batch logs how many it set aside.
    Copies of a record are dropped however late they come.  The checkpoint
    makes a restart resume after the last written batch.
    """
    import logging

    log = logging.getLogger("rivulet.streaming")
    source = new_records(records.where(F.col("topic") == topic))

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        append_batch(decode(batch), f"{output}/rows", batch_id)
        rejected = reject(batch)
        append_batch(rejected, f"{output}/rejected", batch_id)
        count = batch.sparkSession.read.parquet(f"{output}/rejected/batch_id={batch_id}").count()
        if count:
            log.warning("%s batch %d: %d records did not parse and were set aside", topic, batch_id, count)
        batch.unpersist()

    return source.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write).start()


def distinct_ips_stream(logs: DataFrame, delay: str = "1 minute") -> DataFrame:
    """Exact distinct client addresses per arrival minute, emitted as each minute closes.

    Streams have no distinct count, so two windowed aggregates are chained in
    append mode: the first collapses each (minute, address) once, the second
    counts addresses per minute, timed by ``window_time`` of the first.
    State holds the addresses of open minutes only.
    """
    per_address = (
        logs.withWatermark("arrival_time", delay)
        .groupBy(F.window("arrival_time", "1 minute").alias("w"), "client_ip")
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    per_minute = per_address.groupBy(F.window(F.window_time("w"), "1 minute").alias("m")).agg(
        F.count(F.lit(1)).alias("ip_addresses")
    )
    return per_minute.select(
        F.col("m.start").alias("window_start"), F.col("m.end").alias("window_end"), "ip_addresses"
    )


def hit_access_window_join_stream(
    hits: DataFrame, logs: DataFrame, output: str, checkpoint: str, how: str = "inner", delay: str = "10 seconds"
) -> StreamingQuery:
    """Clicks joined with server-log lines by user and 10 s window, as windows close and after late rows.

    ``how`` is ``inner``, ``full`` or ``left_semi``.  Read the result with ``latest_joined``.
    """
    clicks = hits.select(
        "user", "url", F.col("timestamp").alias("hit_ms"), F.timestamp_millis("timestamp").alias("hit_time")
    )
    lines = logs.select("userid", "request_line", "log_time")
    return window_join_stream(
        clicks, lines, "user", "userid", F.col("hit_time"), F.col("log_time"), "10 seconds", how, output, checkpoint, delay
    )


def order_shipment_join_stream(orders: DataFrame, shipments: DataFrame) -> DataFrame:
    """Every shipment with its order, as a stream-stream inner join with no time bound.

    Without a time bound both sides stay in the join state for good (a
    shipment may come any time after its order, or before it); the state
    grows with the number of orders and shipments.
    """
    o = orders.select(F.col("id").alias("order_id"), "order_time")
    s = shipments.select(F.col("id").alias("shipment_id"), F.col("order_id").alias("s_order_id"), "shipment_time")
    return o.join(s, o["order_id"] == s["s_order_id"]).select("order_id", "shipment_id", "order_time", "shipment_time")
