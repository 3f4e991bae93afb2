"""Stream forms that keep a result for each key: recomputed for the keys touched, or held in state."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rivulet.plans.goods import TOPIC_A, day_to_date_totals
from rivulet.plans.order_flow import ORDER_FLOW, ORDER_INFO, enrich_orders, order_id_key, parsed_orders
from rivulet.plans.payments import cumulative_alerts_of_steps
from rivulet.session import use_utc
from rivulet.sinks.tables import append_batch
from rivulet.sources.payloads import split_user_source, with_goods_fields
from rivulet.sources.topic import utf8_text
from rivulet.streaming.day_totals import day_steps
from rivulet.streaming.incremental import CachedDimension, current, incremental_stream
from rivulet.streaming.seen_records import new_records
from rivulet.streaming.upserts import latest_values


# Hash buckets of order ids partitioning the as-of stream's log.
ID_BUCKETS = 256


def goods_cumulative_stream(
    records: DataFrame,
    load_goods: Callable[[], DataFrame],
    output: str,
    checkpoint: str,
    topics: tuple[str, ...] = (TOPIC_A,),
    ttl_seconds: float = 60.0,
) -> StreamingQuery:
    """Day-to-date per-minute goods totals per (id, goods_id, goods_name), upserted.

    Facts are looked up against current goods (``dt = 1``) through a cache
    re-read at most once per ``ttl_seconds``.  A late fact recomputes its
    key's day, so totals count every fact however late it arrives.  With
    ``topics=(TOPIC_A, TOPIC_B)`` both topics are merged into one stream.
    """
    use_utc(records.sparkSession)
    goods = CachedDimension(lambda: load_goods().where(F.col("dt") == 1).select("goods_id", "goods_name"), ttl_seconds)
    facts = with_goods_fields(new_records(records.where(F.col("topic").isin(list(topics))))).where("valid")

    def prepare(batch: DataFrame) -> DataFrame:
        joined = batch.join(goods.get(), ["goods_id"])
        return joined.select("id", "goods_id", "goods_name", "goods_count", "price_total", "timestamp").withColumn(
            "day", F.to_date("timestamp")
        )

    def recompute(rows: DataFrame) -> DataFrame:
        return day_to_date_totals(rows.drop("day")).withColumn("day", F.to_date("window_start"))

    return incremental_stream(
        facts, ["id", "goods_id", "goods_name", "day"], recompute, output, checkpoint, prepare=prepare,
        partition_col="day",
    )


def payment_alerts_stream(payments: DataFrame, output: str, checkpoint: str) -> StreamingQuery:
    """Day-to-date payment windows, written anew for the days each batch touches.

    Rows are upserted per day to ``<output>/upserts``; each batch also writes its alert rows
    (``alert`` set) to ``<output>/alerts`` under its batch id.
    """
    use_utc(payments.sparkSession)

    def write(steps: DataFrame, batch_id: int) -> None:
        windows = cumulative_alerts_of_steps(steps).withColumn("day", F.to_date("window_start")).persist()
        append_batch(windows, f"{output}/upserts", batch_id)
        append_batch(windows.where("alert"), f"{output}/alerts", batch_id)
        windows.unpersist()

    return day_steps(payments).writeStream.option("checkpointLocation", checkpoint).foreachBatch(write).start()


def order_asof_stream(records: DataFrame, output: str, checkpoint: str) -> StreamingQuery:
    """Orders enriched with the version in force at their time, upserted by id.

    Both topics stream in together; each batch logs facts and versions keyed
    by order id, and the ids it touched are recomputed: the latest fact per
    id, as-of joined to that id's versions (a null value deletes).
    """
    use_utc(records.sparkSession)
    both = new_records(records.where(F.col("topic").isin(ORDER_FLOW, ORDER_INFO)))
    user_name, order_source = split_user_source(utf8_text("value"))

    def prepare(batch: DataFrame) -> DataFrame:
        orders = parsed_orders(batch.where(F.col("topic") == ORDER_FLOW)).where("valid")
        facts = orders.select(
            F.lit("fact").alias("kind"), "id", "timestamp", "partition", "offset", "product_count", "one_price",
            F.lit(None).cast("string").alias("user_name"), F.lit(None).cast("string").alias("order_source"),
            F.lit(None).cast("boolean").alias("deleted"),
        )
        versions = batch.where(F.col("topic") == ORDER_INFO).select(
            F.lit("version").alias("kind"), order_id_key().alias("id"), "timestamp", "partition", "offset",
            F.lit(None).cast("int").alias("product_count"), F.lit(None).cast("double").alias("one_price"),
            user_name.alias("user_name"), order_source.alias("order_source"), F.col("value").isNull().alias("deleted"),
        ).where(F.col("id").isNotNull())
        return facts.unionByName(versions).withColumn("id_bucket", F.pmod(F.xxhash64("id"), F.lit(ID_BUCKETS)))

    def recompute(rows: DataFrame) -> DataFrame:
        from rivulet.operators.ranking import keep_last

        rows = rows.drop("id_bucket")
        facts = rows.where(F.col("kind") == "fact").select("id", "timestamp", "partition", "offset", "product_count", "one_price")
        latest = keep_last(facts, ["id"], [F.col("timestamp"), F.col("partition"), F.col("offset")])
        versions = rows.where(F.col("kind") == "version").select(
            "id", F.col("timestamp").alias("update_time"), "partition", "offset", "user_name", "order_source", "deleted"
        )
        return enrich_orders(latest, versions).select(
            "id", "user_name", "order_source", "product_count", "one_price", "total_price"
        )

    return incremental_stream(both, ["id"], recompute, output, checkpoint, prepare=prepare, partition_col="id_bucket")


def order_info_stream(records: DataFrame, output: str, checkpoint: str) -> StreamingQuery:
    """Keep the current order_info table as its upsert log streams in.

    The last record per id wins (highest offset in a partition, then latest timestamp across
    partitions).  Each batch writes the ids it changed to ``<output>/upserts``; a delete is a
    tombstone row, so resolving the upserts (``current_order_info``) drops the id.
    """
    use_utc(records.sparkSession)
    keyed = records.where(F.col("topic") == ORDER_INFO).select(
        order_id_key().alias("id"), "partition", "offset", "timestamp", "value"
    )
    user_name, order_source = split_user_source(utf8_text("value"))
    changed = latest_values(keyed.where(F.col("id").isNotNull())).select(
        "id",
        user_name.alias("user_name"),
        order_source.alias("order_source"),
        F.col("timestamp").alias("update_time"),
        F.col("value").isNull().alias("deleted"),
    )
    writer = changed.writeStream.option("checkpointLocation", checkpoint)
    return writer.foreachBatch(lambda batch, batch_id: append_batch(batch, f"{output}/upserts", batch_id)).start()


def current_order_info(spark: SparkSession, output: str) -> DataFrame:
    """The order_info table as of the batches written so far (deleted ids absent)."""
    return current(spark, output, ["id"]).where(~F.col("deleted")).drop("deleted")
