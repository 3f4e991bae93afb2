"""Stream forms equal the batch jobs over the same stored input."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from tests.oracle import _norm
from rivulet.plans.order_flow import orders_topic_to_table
from rivulet.plans.orders import order_pay_timeout
from rivulet.sources.tables import stream_table
from rivulet.sources.topic import stream_topic_records
from rivulet.streaming.jobs import orders_topic_to_table_stream, window_top_suppliers_stream
from rivulet.streaming.order_timeout import run_order_timeout_stream


def _rows(df):
    return sorted((_norm(tuple(r)) for r in df.collect()), key=repr)


def test_orders_topic_to_table_stream_survives_restart(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    out = tempfile.mkdtemp(prefix="run-")
    ckpt = os.path.join(out, "ckpt")
    for _ in range(2):
        # The second start resumes from the checkpoint and must add nothing.
        q = orders_topic_to_table_stream(
            stream_topic_records(spark, root, ["order_flow"]), f"{out}/table", f"{out}/rejected", ckpt
        )
        q.processAllAvailable()
        q.stop()
    got = spark.read.parquet(f"{out}/table").drop("batch_id")
    assert _rows(got) == _rows(orders_topic_to_table(spark, root))
    rejected = spark.read.parquet(f"{out}/rejected").count()
    # Valid rows plus rejected records equal the distinct order_flow records.
    total = (
        spark.read.parquet(os.path.join(root, "topic_log.parquet"))
        .where("topic = 'order_flow'").select("partition", "offset").distinct().count()
    )
    assert got.count() + rejected == total


def _bids_in_two_batches(spark, root, folder):
    """The stored bids, every third one hours late, and a last made-up bid that closes all windows."""
    bids = spark.read.parquet(f"{root}/bids.parquet")
    late = F.pmod(F.xxhash64(*bids.columns), F.lit(3)) == 0
    last = bids.limit(1).withColumn("bidtime", F.lit("2031-01-01 00:00"))
    for i, part in enumerate([bids.where(~late), bids.where(late), last]):
        part.coalesce(1).write.parquet(f"{folder}/part-{i}")
        yield spark.readStream.schema(bids.schema).parquet(f"{folder}/part-*")


def test_a_bid_two_hours_late_changes_its_window(spark, tmp_path):
    from rivulet.streaming.revised_windows import latest_rankings

    schema = "bidtime string, price double, item string, supplier_id string"
    rankings = []
    for i, bid in enumerate([("2024-03-04 10:01", 4.0, "a", "s1"), ("2024-03-04 12:20", 1.0, "a", "s1"), ("2024-03-04 10:02", None, "b", None), ("2024-03-04 10:09", 5.0, "b", "s2")]):
        spark.createDataFrame([bid], schema).coalesce(1).write.parquet(str(tmp_path / f"in-{i}"))
        bids = spark.readStream.schema(schema).parquet(str(tmp_path / "in-*"))
        q = window_top_suppliers_stream(bids, str(tmp_path / "out"), str(tmp_path / "checkpoint"))
        q.processAllAvailable()
        q.stop()
        rankings.append([(r.rownum, r.supplier_id, r.price, r.cnt) for r in latest_rankings(spark, str(tmp_path / "out")).orderBy("window_start", "rownum").collect()])
    first = (1, "s1", 4.0, 1)
    assert rankings == [[], [first], [first, (2, None, None, 1)], [(1, "s2", 5.0, 1), (2, "s1", 4.0, 1), (3, None, None, 1)]]


def test_order_timeout_stream_outcomes(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    streamed = run_order_timeout_stream(spark, root)
    batch = {r.order_id: r.status for r in order_pay_timeout(spark, root).collect()}
    last = {r.order_id: r.status for r in streamed.orderBy("emitted_at").collect()}
    # Orders whose deadline the log's end has not passed are still open.
    assert len(last) > 0.5 * len(batch)
    assert all(batch[order] == status for order, status in last.items())


def test_order_timeout_stream_ignores_arrival_order(spark, tmp_path):
    from rivulet.streaming.order_timeout import order_timeout_stream

    # Made-up lines; each list arrives as a batch of its own.
    batches = [
        ["1,pay,t,5000", "2,create,,1000", "3,pay,t,1500", "4,pay,t,1000"],
        ["1,create,,1000", "2,pay,t,1100", "3,create,,1000", "5,create,,2000"],
        ["9,create,,9000"],
        ["5,pay,t,8999", "9,pay,t,9001"],
        ["8,create,,99000"],
    ]
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    lines, out = tmp_path / "lines", str(tmp_path / "out")
    lines.mkdir()
    for i, batch in enumerate(batches):
        (lines / f"{i}.txt").write_text("\n".join(batch))
        stream = spark.readStream.text(str(lines)).withColumnRenamed("value", "line")
        query = order_timeout_stream(stream, delay="4500 seconds").writeStream.option("checkpointLocation", str(tmp_path / "c"))
        query.format("parquet").option("path", out).trigger(availableNow=True).start().awaitTermination()
    got = {r.order_id: r.status for r in spark.read.parquet(out).orderBy("emitted_at").collect()}
    want = {1: "paid_late", 2: "paid", 3: "paid", 4: "paid_without_create", 5: "paid_late", 9: "paid"}
    assert got == want


def test_order_timeout_stream_keeps_orders_in_groups(spark, tmp_path, monkeypatch):
    from rivulet.streaming import order_timeout

    monkeypatch.setattr(order_timeout, "BUCKETS", 4)
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", order_timeout.ROCKSDB_PROVIDER)
    # Made-up lines: 300 orders, every third paid in time; the last line moves event time, so that all but its order are due.
    lines = [f"{i},create,,{1000 + i}" for i in range(300)] + [f"{i},pay,t,{1100 + i}" for i in range(0, 300, 3)]
    (tmp_path / "lines").mkdir()
    (tmp_path / "lines" / "0.txt").write_text("\n".join([*lines, "999,create,,90000"]))
    stream = order_timeout.order_timeout_stream(spark.readStream.text(str(tmp_path / "lines")).withColumnRenamed("value", "line"))
    query = stream.writeStream.option("checkpointLocation", str(tmp_path / "c")).format("parquet").option("path", str(tmp_path / "out"))
    query = query.trigger(availableNow=True).start()
    query.awaitTermination()
    got = {(r.order_id, r.status, r.emitted_at.timestamp()) for r in spark.read.parquet(str(tmp_path / "out")).collect()}
    assert got == {(i, "timeout" if i % 3 else "paid", 1900 + i) for i in range(300)}
    # A value and the entries of a timer for each group, not for each order.
    assert max(p["stateOperators"][0]["numRowsTotal"] for p in query.recentProgress) <= 4 * 4


def test_orders_paid_days_later_and_absurd_times(spark, tmp_path):
    from rivulet.plans.orders import classify_orders, parse_order_events
    from rivulet.streaming.order_timeout import order_timeout_stream

    # Made-up lines; each list arrives as a batch of its own.
    hour, huge = 3600, 2**63 - 1
    batches = [
        ["1,create,,1000", f"2,create,,{huge}", f"3,pay,t,{huge}", "4,create,,1700000000000000", "5,create,,1000"],
        [f"6,create,,{30 * hour}"],
        [f"7,create,,{60 * hour}"],
        [f"1,pay,t,{1000 + 32 * hour}", "5,pay,t,1100", "2,pay,t,5"],
        [f"8,create,,{90 * hour}"],
    ]
    want = {1: "paid_late", 2: "paid", 3: "paid_without_create", 4: "timeout", 5: "paid", 6: "timeout", 7: "timeout", 8: "timeout"}
    lines, out = tmp_path / "lines", str(tmp_path / "out")
    lines.mkdir()
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    for i, batch in enumerate(batches):
        (lines / f"{i}.txt").write_text("\n".join(batch))
        stream = order_timeout_stream(spark.readStream.text(str(lines)).withColumnRenamed("value", "line"))
        query = stream.writeStream.option("checkpointLocation", str(tmp_path / "c")).format("parquet").option("path", out)
        query.trigger(availableNow=True).start().awaitTermination()
    seen = {r.order_id: r.status for r in spark.read.parquet(out).orderBy("emitted_at").collect()}
    whole = spark.read.text(str(lines)).withColumnRenamed("value", "line")
    assert {r.order_id: r.status for r in classify_orders(parse_order_events(whole)).collect()} == want
    assert seen == {order: status for order, status in want.items() if order != 8}


def test_goods_lookup_stream_equals_batch_and_rereads_dimension(spark, data_dir):
    from rivulet.plans.goods import goods_orders_lookup_join
    from rivulet.sources.tables import read_table
    from rivulet.streaming.jobs import goods_lookup_stream

    root = os.path.join(data_dir, "sf0.001")
    out = tempfile.mkdtemp(prefix="run-")
    reads = []

    def read_goods():
        reads.append(1)
        return read_table(spark, root, "goods")

    q = goods_lookup_stream(stream_topic_records(spark, root, ["goods_orders_a"]), read_goods, out, f"{out}/ckpt")
    q.processAllAvailable()
    q.stop()
    got = spark.read.parquet(f"{out}/rows").drop("batch_id")
    assert _rows(got) == _rows(goods_orders_lookup_join(spark, root))
    assert len(reads) >= 1
    messages = spark.read.parquet(f"{out}/messages")
    assert messages.count() == got.count()


def test_hit_window_counts_stream_counts_closed_windows(spark, tmp_path):
    from rivulet.streaming.jobs import hit_window_counts_stream

    hits = [("A", 1000), ("A", 9999), ("A", 10000), ("B", 2000), ("B", 60000)]
    spark.createDataFrame(hits, "user string, timestamp long").write.parquet(str(tmp_path / "in"))
    q = (
        hit_window_counts_stream(spark.readStream.schema("user string, timestamp long").parquet(str(tmp_path / "in")))
        .writeStream.format("memory").queryName("hit_counts_test").outputMode("append").start()
    )
    q.processAllAvailable()
    q.stop()
    got = {(r.user, r.window_start.second, r.clicks) for r in spark.table("hit_counts_test").collect()}
    assert got == {("A", 0, 2), ("A", 10, 1), ("B", 0, 1)}


def test_running_total_stream_keeps_totals_across_batches(spark):
    import datetime as dt

    from rivulet.streaming.running_total import running_total_stream, with_running_totals

    folder = tempfile.mkdtemp(prefix="run-")
    t0 = dt.datetime(2024, 3, 4)
    batches = [
        [(1, t0 + dt.timedelta(seconds=100), 2), (2, t0 + dt.timedelta(seconds=100), 3)],
        [(1, t0 + dt.timedelta(seconds=102), 3), (2, t0 + dt.timedelta(seconds=102), 9), (2, t0 + dt.timedelta(seconds=102), None)],
    ]
    schema = "id LONG, row_time TIMESTAMP, money LONG"
    out = f"{folder}/out"
    ckpt = f"{folder}/ckpt"
    for i, rows in enumerate(batches):
        spark.createDataFrame(rows, schema).write.parquet(f"{folder}/in/part{i}")
        # Each batch runs as its own query start, resuming from the checkpoint.
        q = running_total_stream(spark.readStream.schema(schema).parquet(f"{folder}/in/*"), out, ckpt)
        q.processAllAvailable()
        q.stop()
    totals = with_running_totals(spark.read.parquet(f"{folder}/in/*"), out)
    got = sorted(((r.id, int((r.row_time - t0).total_seconds()), r.money, r.running_total)
                  for r in totals.collect()), key=repr)
    expected = [(1, 100, 2, 2), (2, 100, 3, 3), (1, 102, 3, 5), (2, 102, 9, 12), (2, 102, None, 12)]
    assert got == sorted(expected, key=repr)


def test_running_total_stream_corrects_totals_after_late_payments(spark, data_dir):
    from rivulet.plans.payments import running_total_per_key
    from rivulet.streaming.running_total import running_total_stream, with_running_totals

    root = os.path.join(data_dir, "sf0.001")
    folder = tempfile.mkdtemp(prefix="run-")
    stream = _two_part_stream(spark, root, "payments", F.pmod(F.xxhash64("row_time", "money"), F.lit(2)) == 0, folder)
    q = running_total_stream(stream, f"{folder}/out", f"{folder}/ckpt")
    q.processAllAvailable()
    q.stop()
    totals = with_running_totals(spark.read.parquet(f"{folder}/in/*"), f"{folder}/out")
    assert _rows(totals) == _rows(running_total_per_key(spark, root))


def test_population_stream_equals_batch_and_retracts(spark, data_dir):
    from rivulet.plans.moves import city_current_population, top_cities_per_state
    from rivulet.streaming.populations import population_stream, populations, top_cities

    root = os.path.join(data_dir, "sf0.001")
    out = tempfile.mkdtemp(prefix="run-")
    q = population_stream(stream_table(spark, root, "moves", max_files_per_trigger=1), out, f"{out}/ckpt")
    q.processAllAvailable()
    q.stop()
    assert _rows(populations(spark, out)) == _rows(city_current_population(spark, root))
    assert _rows(top_cities(spark, out)) == _rows(top_cities_per_state(spark, root))


def test_population_stream_moves_lower_old_city(spark):
    import datetime as dt

    from rivulet.streaming.populations import population_stream, populations

    folder = tempfile.mkdtemp(prefix="run-")
    t0 = dt.datetime(2024, 3, 4)
    schema = "id LONG, city STRING, state STRING, arrival_time TIMESTAMP"
    batches = [
        [(1, "Ara", "S1", t0), (2, "Ara", "S1", t0), (3, "Bel", "S1", t0)],
        # Person 1 moves to Bel; person 2 reports an older arrival, which changes nothing.
        [(1, "Bel", "S1", t0 + dt.timedelta(hours=1)), (2, "Cor", "S1", t0 - dt.timedelta(hours=1))],
    ]
    for i, rows in enumerate(batches):
        spark.createDataFrame(rows, schema).write.parquet(f"{folder}/in/part{i}")
        q = population_stream(spark.readStream.schema(schema).parquet(f"{folder}/in/*"), f"{folder}/out", f"{folder}/ckpt")
        q.processAllAvailable()
        q.stop()
    pops = {(r.city, r.state): r.population for r in populations(spark, f"{folder}/out").collect()}
    assert pops == {("Ara", "S1"): 1, ("Bel", "S1"): 2}
    changes = spark.read.parquet(f"{folder}/out/top_changes").collect()
    last = max(r.batch_id for r in changes)
    changes = [r for r in changes if r.batch_id == last]
    assert {(r.city, r.population, r.op) for r in changes} == {("Ara", 2, "-"), ("Bel", 1, "-"), ("Bel", 2, "+"), ("Ara", 1, "+")}


def test_url_rank_stream_equals_batch_and_retracts_leader(spark, data_dir):
    import datetime as dt

    from rivulet.plans.clicks import top_urls_per_user
    from rivulet.streaming.rankings import current_top_urls, url_rank_stream

    root = os.path.join(data_dir, "sf0.001")
    out = tempfile.mkdtemp(prefix="run-")
    q = url_rank_stream(stream_table(spark, root, "web_hits"), out, f"{out}/ckpt")
    q.processAllAvailable()
    q.stop()
    assert _rows(current_top_urls(spark, out)) == _rows(top_urls_per_user(spark, root))

    folder = tempfile.mkdtemp(prefix="run-")
    schema = "user STRING, url STRING, timestamp LONG, ingest_time TIMESTAMP"
    t0 = dt.datetime(2024, 3, 4)
    batches = [[("A", "x", 1, t0), ("A", "x", 2, t0), ("A", "y", 3, t0)],
               [("A", "z", 4, t0), ("A", "z", 5, t0), ("A", "z", 6, t0)]]
    for i, rows in enumerate(batches):
        spark.createDataFrame(rows, schema).write.parquet(f"{folder}/in/part{i}")
        q = url_rank_stream(spark.readStream.schema(schema).parquet(f"{folder}/in/*"), f"{folder}/out", f"{folder}/ckpt")
        q.processAllAvailable()
        q.stop()
    changes = spark.read.parquet(f"{folder}/out/top_changes")
    last = changes.agg(F.max("batch_id")).first()[0]
    got = {(r.url, r.times_cast, r.rn, r.op) for r in changes.where(changes.batch_id == last).collect()}
    # z takes the lead; x drops to second and y falls out of the top two.
    assert got == {("x", 2, 1, "-"), ("y", 1, 2, "-"), ("z", 3, 1, "+"), ("x", 2, 2, "+")}


def _two_part_stream(spark, root, table, split, folder):
    """The table written as two files (made-up split for the test) and streamed one file per batch."""
    df = spark.read.parquet(os.path.join(root, f"{table}.parquet"))
    df.where(split).write.parquet(f"{folder}/in/a")
    df.where(~split).write.parquet(f"{folder}/in/b")
    return spark.readStream.schema(df.schema).option("maxFilesPerTrigger", 1).parquet(f"{folder}/in/*")


def test_payment_alerts_stream_equals_batch(spark, data_dir):
    from rivulet.plans.payments import payment_cumulative_alerts
    from rivulet.streaming.incremental import current
    from rivulet.streaming.keyed_jobs import payment_alerts_stream

    root = os.path.join(data_dir, "sf0.001")
    folder = tempfile.mkdtemp(prefix="run-")
    # Payers have payments in both batches, some of them earlier in the second.
    split = F.pmod(F.xxhash64("row_time", "money"), F.lit(2)) == 0
    stream = _two_part_stream(spark, root, "payments", split, folder)
    q = payment_alerts_stream(stream, f"{folder}/out", f"{folder}/ckpt")
    q.processAllAvailable()
    q.stop()
    got = current(spark, f"{folder}/out", ["day"]).drop("day")
    assert _rows(got) == _rows(payment_cumulative_alerts(spark, root))
    # Alerts are emitted per batch and revised by later batches; both batches
    # touch every day here, so the last batch's alerts are the final ones.
    alerts = spark.read.parquet(f"{folder}/out/alerts")
    last = alerts.agg(F.max("batch_id")).first()[0]
    final = alerts.where(F.col("batch_id") == last).drop("batch_id", "day")
    assert _rows(final) == _rows(payment_cumulative_alerts(spark, root).where("alert"))


def test_goods_cumulative_stream_equals_batch(spark, data_dir):
    from rivulet.plans.goods import goods_union_cumulative_totals
    from rivulet.sources.tables import read_table
    from rivulet.streaming.incremental import current
    from rivulet.streaming.keyed_jobs import goods_cumulative_stream

    root = os.path.join(data_dir, "sf0.001")
    folder = tempfile.mkdtemp(prefix="run-")
    stream = _two_part_stream(spark, root, "topic_log", F.col("offset") % 2 == 0, folder)
    q = goods_cumulative_stream(stream, lambda: read_table(spark, root, "goods"), f"{folder}/out", f"{folder}/ckpt",
                                topics=("goods_orders_a", "goods_orders_b"))
    q.processAllAvailable()
    q.stop()
    got = current(spark, f"{folder}/out", ["id", "goods_id", "goods_name", "day"]).drop("day")
    assert _rows(got) == _rows(goods_union_cumulative_totals(spark, root))


def test_order_asof_stream_equals_batch(spark, data_dir):
    from rivulet.plans.order_flow import order_flow_asof_enrich
    from rivulet.streaming.incremental import current
    from rivulet.streaming.keyed_jobs import order_asof_stream

    root = os.path.join(data_dir, "sf0.001")
    folder = tempfile.mkdtemp(prefix="run-")
    stream = _two_part_stream(spark, root, "topic_log", F.col("offset") % 2 == 0, folder)
    q = order_asof_stream(stream, f"{folder}/out", f"{folder}/ckpt")
    q.processAllAvailable()
    q.stop()
    assert _rows(current(spark, f"{folder}/out", ["id"])) == _rows(order_flow_asof_enrich(spark, root))


def test_decode_topic_stream_equals_batch_after_restart(spark, data_dir):
    from rivulet.plans.app_events import app_events_decode, decode_app_events, rejected_app_events
    from rivulet.streaming.jobs import decode_topic_stream

    root = os.path.join(data_dir, "odd")
    folder = tempfile.mkdtemp(prefix="run-")
    stream = _two_part_stream(spark, root, "topic_log", F.col("offset") % 2 == 0, folder)
    for _ in range(2):
        q = decode_topic_stream(stream, "app_events", decode_app_events, rejected_app_events, f"{folder}/out", f"{folder}/ckpt")
        q.processAllAvailable()
        q.stop()
    rows = spark.read.parquet(f"{folder}/out/rows").drop("batch_id")
    assert _rows(rows) == _rows(app_events_decode(spark, root))


def test_order_info_stream_equals_compacted_table(spark, data_dir):
    from rivulet.plans.order_flow import order_info_compacted
    from rivulet.streaming.keyed_jobs import current_order_info, order_info_stream

    root = os.path.join(data_dir, "odd")
    folder = tempfile.mkdtemp(prefix="run-")
    stream = _two_part_stream(spark, root, "topic_log", F.col("offset") % 2 == 0, folder)
    q = order_info_stream(stream, f"{folder}/out", f"{folder}/ckpt")
    q.processAllAvailable()
    q.stop()
    assert _rows(current_order_info(spark, f"{folder}/out")) == _rows(order_info_compacted(spark, root))


def test_order_info_stream_takes_the_last_record_whatever_comes_first(spark, tmp_path):
    import datetime as dt

    from rivulet.plans.order_flow import ORDER_INFO
    from rivulet.streaming.keyed_jobs import current_order_info, order_info_stream

    schema = "topic STRING, partition INT, offset LONG, key BINARY, value BINARY, timestamp TIMESTAMP"
    t0 = dt.datetime(2024, 3, 4)

    def record(partition, offset, key, value, minutes):
        return (ORDER_INFO, partition, offset, key, value, t0 + dt.timedelta(minutes=minutes))

    batches = [
        [record(0, 5, b"1", b"ann web", 5), record(0, 6, b"2", b"bob app", 6), record(0, 7, b"3", b"cem app", 7)],
        # An old record and a copy change nothing; 2 is deleted; 3 has a later record in another partition.
        [record(0, 4, b"1", b"old web", 9), record(0, 5, b"1", b"ann web", 5), record(0, 8, b"2", None, 8),
         record(1, 1, b"3", b"dua web", 8), record(1, 2, b"x", b"eve web", 8)],
        [record(0, 9, b"3", b"fay app", 7), record(0, 10, b"4", None, 9)],
    ]
    for i, rows in enumerate(batches):
        spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/in/part{i}")
        records = spark.readStream.schema(schema).parquet(f"{tmp_path}/in/*")
        query = order_info_stream(records, f"{tmp_path}/out", f"{tmp_path}/checkpoint")
        query.processAllAvailable()
        query.stop()
    now = {(r.id, r.user_name, r.order_source) for r in current_order_info(spark, f"{tmp_path}/out").collect()}
    assert now == {(1, "ann", "web"), (3, "dua", "web")}
    written = spark.read.parquet(f"{tmp_path}/out/upserts").groupBy("id").count().collect()
    assert {r.id: r["count"] for r in written} == {1: 1, 2: 2, 3: 2, 4: 1}


def test_relay_stream_routes_like_batch(spark, data_dir):
    from rivulet.plans.broker import RELAY_TOPICS, relay_messages, topic_relay_route

    root = os.path.join(data_dir, "sf0.001")
    q = (
        relay_messages(stream_topic_records(spark, root, RELAY_TOPICS).dropDuplicates(["topic", "partition", "offset"]))
        .writeStream.format("memory").queryName("relay_test").outputMode("append").start()
    )
    q.processAllAvailable()
    q.stop()
    batch = topic_relay_route(spark, root).select(
        F.col("out_topic").alias("topic"), F.col("out_partition").alias("partition"), "key", "value"
    )
    assert _rows(spark.table("relay_test")) == _rows(batch)


def test_order_shipment_join_stream_equals_batch(spark, data_dir):
    from rivulet.plans.orders import order_shipment_regular_join
    from rivulet.streaming.jobs import order_shipment_join_stream

    root = os.path.join(data_dir, "sf0.001")
    q = (
        order_shipment_join_stream(stream_table(spark, root, "shop_orders"), stream_table(spark, root, "shipments"))
        .writeStream.format("memory").queryName("order_ship_test").outputMode("append").start()
    )
    q.processAllAvailable()
    q.stop()
    assert _rows(spark.table("order_ship_test")) == _rows(order_shipment_regular_join(spark, root))


RECORD_SCHEMA = "topic string, partition int, offset long, key binary, value binary, timestamp timestamp, timestamp_type int"


def _record_batches(spark, folder, batches):
    """A stream of made-up broker records: one file, and so one batch, at a time."""
    import datetime

    for i, batch in enumerate(batches):
        rows = [
            (topic, 0, offset, None, bytearray(value.encode()), datetime.datetime(2024, 3, day), 0)
            for topic, offset, value, day in batch
        ]
        spark.createDataFrame(rows, RECORD_SCHEMA).coalesce(1).write.mode("append").parquet(folder)
        yield i, spark.readStream.schema(RECORD_SCHEMA).parquet(folder)


def test_order_table_keeps_late_records_and_drops_late_copies(spark, tmp_path):
    batches = [
        [("orders", 1, "1 2 3.5", 9), ("order_flow", 7, "7 7 7", 9)],
        [("orders", 2, "2 2 3.5", 6), ("orders", 3, "bad", 6)],
        [("orders", 4, "4 2 3.5", 14), ("orders", 1, "1 2 3.5", 9)],
        [("orders", 2, "2 2 3.5", 6)],
    ]
    table, rejected = str(tmp_path / "table"), str(tmp_path / "rejected")
    for _, records in _record_batches(spark, str(tmp_path / "in"), batches):
        query = orders_topic_to_table_stream(records, table, rejected, str(tmp_path / "checkpoint"), "0 seconds", "orders")
        query.processAllAvailable()
        query.stop()
    assert sorted(r.id for r in spark.read.parquet(table).collect()) == [1, 2, 4]
    assert [r.offset for r in spark.read.parquet(rejected).collect()] == [3]


def test_keyed_stream_starts_with_a_batch_of_other_topics(spark, tmp_path):
    from rivulet.streaming.incremental import current
    from rivulet.streaming.keyed_jobs import goods_cumulative_stream

    goods = spark.createDataFrame([(5, "tea", 1)], "goods_id int, goods_name string, dt int")
    batches = [[("order_flow", 1, "1 2 3.5", 5)], [("goods_orders_a", 1, "1 5 2 3.5", 5)]]
    out = str(tmp_path / "out")
    for _, records in _record_batches(spark, str(tmp_path / "in"), batches):
        query = goods_cumulative_stream(records, lambda: goods, out, str(tmp_path / "checkpoint"))
        query.processAllAvailable()
        query.stop()
    assert {r.goods_name for r in current(spark, out, ["id", "goods_id", "goods_name", "day"]).collect()} == {"tea"}


def test_a_name_ranks_before_names_that_extend_it():
    from rivulet.streaming.populations import _rank_key

    assert _rank_key(1, "York", "A") > _rank_key(1, "Yorkton", "A")
    assert _rank_key(1, "York", "A") > _rank_key(1, "York", "AB") > _rank_key(1, "York", None)


def test_best_bids_order_ties_and_nulls():
    import pandas as pd

    from rivulet.streaming.top_bids import BID_COLUMNS, best_bids, contenders

    bids = pd.DataFrame(
        [(0, 1, 5.0, "b", "s2", "t"), (0, 2, 5.0, "a", "s2", "t"), (0, 3, 5.0, "z", None, "t"), (0, 9, None, "a", "s1", "t"), (7, 4, None, "a", "s1", "t")],
        columns=BID_COLUMNS,
    )
    assert best_bids(bids, 2)["bid_time_us"].tolist() == [3, 2, 4]
    (kept,) = contenders(iter([bids]), 2)
    assert sorted(kept["bid_time_us"]) == [2, 3, 4]


def test_order_timeout_outputs_resume(spark, tmp_path):
    from rivulet.streaming.order_timeout import order_timeout_outputs_stream

    # Made-up lines; each list arrives in a run of its own.
    batches = [["1,create,,1000", "1,pay,t,1100", "2,create,,1000", "not an order"], ["3,create,,99000"], ["also not"]]
    lines, out = tmp_path / "lines", str(tmp_path / "out")
    lines.mkdir()
    for i, batch in enumerate(batches):
        (lines / f"{i}.txt").write_text("\n".join(batch))
        stream = spark.readStream.text(str(lines)).withColumnRenamed("value", "line")
        for query in order_timeout_outputs_stream(stream, out, str(tmp_path / "checkpoint")):
            query.processAllAvailable()
            query.stop()
    found = {name: spark.read.parquet(f"{out}/{name}").collect() for name in ("main", "side", "rejected")}
    assert [r.order_id for r in found["main"]] == [1]
    assert [(r.order_id, r.status) for r in found["side"]] == [(2, "timeout")]
    assert sorted(r.line for r in found["rejected"]) == ["also not", "not an order"]
