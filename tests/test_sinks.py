"""Writers: key-value hash, topic messages, table overwrite, partition commits."""

import json
import os
import tempfile
import uuid

from pyspark.sql import functions as F

from rivulet.plans.broker import word_pairs_to_kv_hash
from rivulet.sinks.tables import overwrite_table
from rivulet.sinks.topic import to_messages, write_kv_hash, write_messages


class FileHashClient:
    """A stand-in key-value client for the test: each HSET appends a JSON line to a file."""

    def __init__(self, folder: str) -> None:
        self.path = os.path.join(folder, f"{uuid.uuid4().hex}.jsonl")
        self.handle = open(self.path, "a")

    def hset(self, name, field, value):
        self.handle.write(json.dumps([name, field, value]) + "\n")

    def close(self):
        self.handle.close()


def test_kv_hash_holds_latest_value_per_field(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    folder = tempfile.mkdtemp(prefix="run-")
    pairs = word_pairs_to_kv_hash(spark, root)
    write_kv_hash(pairs, "words", lambda: FileHashClient(folder))
    stored = {}
    for name in os.listdir(folder):
        with open(os.path.join(folder, name)) as handle:
            for line in handle:
                hash_name, field, value = json.loads(line)
                assert hash_name == "words"
                stored[field] = value
    assert stored == {r.field: r.value for r in pairs.collect()}


def test_messages_round_trip(spark):
    folder = tempfile.mkdtemp(prefix="run-")
    rows = spark.createDataFrame([(1, "a b", None), (2, "c", 2.5)], "id long, name string, price double")
    write_messages(to_messages(rows, "out-topic"), {"path": f"{folder}/m"}, fmt="parquet")
    back = sorted(r.value.decode() for r in spark.read.parquet(f"{folder}/m").collect())
    assert back == ["1 a b null", "2 c 2.5"]


def test_overwrite_table_replaces_contents(spark):
    name = f"overwrite_{uuid.uuid4().hex[:8]}"
    first = spark.createDataFrame([(1, "x")], "k int, v string")
    second = spark.createDataFrame([(2, "y"), (3, "z")], "k int, v string")
    overwrite_table(first, name)
    overwrite_table(second, name)
    overwrite_table(second, name)
    assert sorted(tuple(r) for r in spark.table(name).collect()) == [(2, "y"), (3, "z")]
    spark.sql(f"DROP TABLE {name}")


def test_minute_partition_stream_commits_ready_partitions(spark, data_dir):
    from rivulet.plans.order_flow import orders_topic_to_minute_partitions
    from rivulet.streaming.jobs import orders_to_minute_partitions_stream

    root = os.path.join(data_dir, "sf0.001")
    folder = tempfile.mkdtemp(prefix="run-")
    # Two files streamed one per batch, so the second batch brings rows due and late (made-up split).
    log = spark.read.parquet(os.path.join(root, "topic_log.parquet"))
    log.where(F.col("offset") % 3 == 0).write.parquet(f"{folder}/in/a")
    log.where(F.col("offset") % 3 != 0).write.parquet(f"{folder}/in/b")
    stream = spark.readStream.schema(log.schema).option("maxFilesPerTrigger", 1).parquet(f"{folder}/in/*")
    q = orders_to_minute_partitions_stream(
        stream.where(F.col("topic") == "order_flow"), f"{folder}/t", f"{folder}/commits", f"{folder}/ckpt", published="finished_orders"
    )
    q.processAllAvailable()
    q.stop()
    table = spark.read.parquet(f"{folder}/t").select("product_count", "one_price", "minute", "order_id")
    expected = orders_topic_to_minute_partitions(spark, root)
    assert sorted(map(tuple, table.collect())) == sorted(map(tuple, expected.collect()))
    commits = spark.read.parquet(f"{folder}/commits").select("minute", "order_id", "watermark")
    # Each partition is committed once, and exactly those due at the final watermark are.
    assert commits.count() == commits.select("minute", "order_id").distinct().count()
    final_wm = commits.agg(F.max("watermark")).first()[0]
    due = expected.select("minute", "order_id").distinct().where(
        F.to_timestamp("minute", "yyyy-MM-dd_HH:mm") + F.expr("INTERVAL 1 MINUTE") <= F.lit(final_wm)
    )
    assert sorted(map(tuple, commits.select("minute", "order_id").collect())) == sorted(map(tuple, due.collect()))
    # The catalog lists exactly the finished partitions, each with all its rows.
    assert spark.sql("SHOW PARTITIONS finished_orders").count() == commits.count()
    finished = expected.join(due, ["minute", "order_id"]).select(expected.columns)
    assert sorted(map(tuple, spark.table("finished_orders").collect())) == sorted(map(tuple, finished.collect()))
    spark.sql("DROP TABLE finished_orders")


def test_message_jobs_write_their_rows(spark, data_dir, tmp_path, monkeypatch):
    from rivulet import cli
    from rivulet.plans.app_events import app_events_partition_by_account
    from rivulet.plans.broker import word_pair_cte_concat
    from rivulet.plans.goods import goods_orders_snapshot_join

    monkeypatch.setattr(cli, "build_session", lambda name, master: spark)
    root = os.path.join(data_dir, "odd")

    def written(job, *options):
        cli.main([job, "--input", root, "--output", f"{tmp_path}/{job}", "--format", "parquet", *options])
        return spark.read.parquet(f"{tmp_path}/{job}")

    def same(left, right):
        return left.exceptAll(right).isEmpty() and right.exceptAll(left).isEmpty()

    pairs = written("word-pairs").select(F.col("value").cast("string"))
    assert same(pairs, word_pair_cte_concat(spark, root).select("w2"))

    fields = ["id", "goods_id", "goods_name", "goods_count", "price_total"]
    orders = goods_orders_snapshot_join(spark, root).select(to_text(fields))
    assert same(written("goods-orders").select(F.col("value").cast("string")), orders)

    events = written("app-events-by-account").select("partition", "value")
    assert same(events, app_events_partition_by_account(spark, root).select("out_partition", "value"))
    assert all(".lz4" in name for name in os.listdir(f"{tmp_path}/app-events-by-account") if name.startswith("part-"))


def to_text(fields):
    return F.array_join(F.array(*[F.col(f).cast("string") for f in fields]), " ", "null")


def test_broker_options_start_at_a_time():
    import datetime as dt

    from rivulet.sources.topic import broker_options

    start = dt.datetime(2024, 3, 7, 2, tzinfo=dt.timezone(dt.timedelta(hours=2)))
    assert broker_options("host:9092", ["a", "b"], start) == {
        "kafka.bootstrap.servers": "host:9092",
        "subscribe": "a,b",
        "startingTimestamp": "1709769600000",
        "startingOffsetsByTimestampStrategy": "latest",
    }
    assert broker_options("host:9092", ["a"])["startingOffsets"] == "earliest"
