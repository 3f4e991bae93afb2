"""Standalone jobs: ``python -m rivulet.cli <job> --input ROOT --output PATH``.

``--input`` is a folder of tables (``<name>.parquet``); ``--output`` is the
folder (or, for ``url-lists``, the catalog table, and for message jobs the topic) the job writes.
Batch jobs replace their output, but message jobs add to it; stream jobs keep a checkpoint under ``--checkpoint``
(default: a folder under ``spark.checkpoint.dir`` named for the job and its
output) and resume from it.
"""

from __future__ import annotations

import argparse
import hashlib

from pyspark.sql import functions as F

from rivulet.plans.app_events import app_events_partition_by_account
from rivulet.plans.bids import window_top_suppliers
from rivulet.plans.broker import word_pair_cte_concat
from rivulet.plans.clicks import hit_url_lists_overwrite
from rivulet.plans.goods import goods_messages, goods_orders_snapshot_join
from rivulet.plans.orders import PAID, order_pay_timeout, rejected_order_lines
from rivulet.session import build_session, checkpoint_root
from rivulet.sinks.tables import overwrite_table
from rivulet.sinks.topic import write_messages
from rivulet.sources.tables import read_table, stream_table
from rivulet.sources.topic import stream_topic_records
from rivulet.streaming.jobs import orders_topic_to_table_stream, window_top_suppliers_stream
from rivulet.streaming.order_timeout import order_timeout_outputs_stream


def default_checkpoint(spark, args) -> str:
    """The same folder whenever the same job writes the same output, so a restart resumes."""
    output = hashlib.sha256(f"{args.topic}\n{args.output}".encode()).hexdigest()[:16]
    return f"{checkpoint_root(spark)}/{args.job}-{output}"


def run_order_timeout(spark, args) -> None:
    """Paid orders to ``<output>/main``, other outcomes to ``<output>/side``, malformed lines to ``<output>/rejected``."""
    if args.stream:
        checkpoint = args.checkpoint or default_checkpoint(spark, args)
        for query in order_timeout_outputs_stream(stream_table(spark, args.input, "order_log"), args.output, checkpoint):
            query.awaitTermination()
        return
    outcomes = order_pay_timeout(spark, args.input).persist()
    outcomes.where(F.col("status") == PAID).write.mode("overwrite").parquet(f"{args.output}/main")
    outcomes.where(F.col("status") != PAID).write.mode("overwrite").parquet(f"{args.output}/side")
    outcomes.unpersist()
    rejected_order_lines(read_table(spark, args.input, "order_log")).write.mode("overwrite").parquet(f"{args.output}/rejected")


def run_window_top_suppliers(spark, args) -> None:
    if args.stream:
        checkpoint = args.checkpoint or default_checkpoint(spark, args)
        query = window_top_suppliers_stream(stream_table(spark, args.input, "bids"), args.output, checkpoint)
        query.awaitTermination()
    else:
        window_top_suppliers(spark, args.input).write.mode("overwrite").parquet(args.output)


def run_orders_topic_to_table(spark, args) -> None:
    checkpoint = args.checkpoint or default_checkpoint(spark, args)
    records = stream_topic_records(spark, args.input, [args.topic])
    query = orders_topic_to_table_stream(records, args.output, f"{args.output}_rejected", checkpoint, topic=args.topic)
    query.awaitTermination()


def run_url_lists(spark, args) -> None:
    overwrite_table(hit_url_lists_overwrite(spark, args.input, args.source_table), args.output)


def message_options(args, compression: str | None = None) -> dict[str, str]:
    """Options of the message writer; files take ``--output`` as their folder, a broker as the topic."""
    named = dict(option.split("=", 1) for option in args.option)
    if args.format != "kafka":
        named.setdefault("path", args.output)
    if compression:
        named.setdefault("kafka.compression.type" if args.format == "kafka" else "compression", compression)
    return named


def run_word_pairs(spark, args) -> None:
    """The joined pair of each word line as a message."""
    value = F.col("w2").cast("binary").alias("value")
    pairs = word_pair_cte_concat(spark, args.input).select(F.lit(args.output).alias("topic"), value)
    write_messages(pairs, message_options(args), args.format)


def run_goods_orders(spark, args) -> None:
    """Goods orders with their goods' names as space-separated messages."""
    messages = goods_messages(goods_orders_snapshot_join(spark, args.input)).withColumn("topic", F.lit(args.output))
    write_messages(messages, message_options(args), args.format)


def run_app_events(spark, args) -> None:
    """App events, compressed, in partitions by account; the broker chooses where there is no account."""
    events = app_events_partition_by_account(spark, args.input)
    messages = events.select(F.lit(args.output).alias("topic"), F.col("out_partition").alias("partition"), "value")
    write_messages(messages, message_options(args, "lz4"), args.format)


JOBS = {
    "app-events-by-account": run_app_events,
    "goods-orders": run_goods_orders,
    "word-pairs": run_word_pairs,
    "order-timeout": run_order_timeout,
    "window-top-suppliers": run_window_top_suppliers,
    "orders-topic-to-table": run_orders_topic_to_table,
    "url-lists": run_url_lists,
}


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="rivulet")
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("--input", required=True, help="folder of input tables")
    parser.add_argument("--output", required=True, help="output folder or table")
    parser.add_argument("--checkpoint", help="checkpoint folder for stream jobs")
    parser.add_argument("--topic", default="order_flow", help="topic for orders-topic-to-table")
    parser.add_argument("--source-table", help="catalog table for url-lists")
    parser.add_argument("--stream", action="store_true", help="run the stream form where there is one")
    parser.add_argument("--format", default="kafka", help="where message jobs write: kafka, or a file format")
    parser.add_argument("--option", action="append", default=[], help="name=value for the message writer, repeatable")
    parser.add_argument("--master", help="Spark master, e.g. local[8]")
    args = parser.parse_args(argv)
    spark = build_session(f"rivulet-{args.job}", args.master)
    JOBS[args.job](spark, args)


if __name__ == "__main__":
    main()
