"""Operators on the worked fixture cases and against brute force."""

import datetime as dt
import random

import pytest

from pyspark.sql import functions as F

from rivulet.operators.joins import asof_join, interval_join, range_lookup, window_join
from rivulet.operators.ordered import max_before, running_sum
from rivulet.operators.windows import cumulative_windows
from rivulet.plans.orders import classify_orders, parse_order_events

T0 = dt.datetime(2024, 3, 4)


def test_cumulative_windows_fixture(spark):
    rows = [(T0 + dt.timedelta(seconds=1), "a", 10), (T0 + dt.timedelta(seconds=5), "a", 5),
            (T0 + dt.timedelta(seconds=16), "b", 1)]
    df = spark.createDataFrame(rows, "t timestamp, id string, money long")
    out = cumulative_windows(df, [], "t", 5, 20, [("money", "s")], distinct_of="id", distinct_alias="ids")
    got = sorted((int((r.window_end - T0).total_seconds()), r.s, r.ids) for r in out.collect())
    assert got == [(5, 10, 1), (10, 15, 1), (15, 15, 1), (20, 16, 2)]


def test_cumulative_windows_brute_force(spark):
    rng = random.Random(7)
    rows = [(T0 + dt.timedelta(seconds=rng.randrange(0, 3 * 86400)), rng.choice("xyz"), rng.choice([None, 1, 2, 5]))
            for _ in range(300)]
    df = spark.createDataFrame(rows, "t timestamp, k string, v long")
    step, period = 3600, 86400
    got = {(r.k, r.window_end): r.s for r in cumulative_windows(df, ["k"], "t", step, period, [("v", "s")]).collect()}
    expected = {}
    for k in "xyz":
        mine = [(t, v) for t, kk, v in rows if kk == k]
        for day in range(3):
            start = T0 + dt.timedelta(days=day)
            in_day = [(t, v) for t, v in mine if start <= t < start + dt.timedelta(days=1)]
            if not in_day:
                continue
            first = min(t for t, _ in in_day)
            for n in range(1, period // step + 1):
                end = start + dt.timedelta(seconds=n * step)
                if end <= first:
                    continue
                vals = [v for t, v in in_day if t < end and v is not None]
                expected[(k, end)] = sum(vals) if vals else None
    assert got == expected


def test_cumulative_windows_are_filled_in_by_all_shuffle_partitions(spark):
    rows = [(n, T0 + dt.timedelta(seconds=n % 60), 1) for n in range(400)]
    df = spark.createDataFrame(rows, "id long, t timestamp, v long")
    out = cumulative_windows(df, ["id"], "t", 60, 86400, [("v", "s")])
    parts = out.groupBy(F.spark_partition_id().alias("part")).count().collect()
    assert sum(r["count"] for r in parts) == 400 * 1440
    assert len(parts) == int(spark.conf.get("spark.sql.shuffle.partitions"))


def test_asof_join_fixture(spark):
    versions = spark.createDataFrame(
        [(1, T0 + dt.timedelta(seconds=10), "x", False), (1, T0 + dt.timedelta(seconds=20), "y", False),
         (1, T0 + dt.timedelta(seconds=30), None, True)],
        "id long, vt timestamp, name string, deleted boolean",
    ).withColumn("p", F.lit(0)).withColumn("o", F.monotonically_increasing_id())
    facts = spark.createDataFrame([(1, T0 + dt.timedelta(seconds=s)) for s in (5, 10, 25, 30)] + [(2, T0)], "id long, ft timestamp")
    out = asof_join(facts, versions, "id", "ft", "vt", ["name"], ["p", "o"], "deleted", bucket_seconds=15)
    got = sorted((r.id, int((r.ft - T0).total_seconds()), r.name) for r in out.collect())
    assert got == [(1, 5, None), (1, 10, "x"), (1, 25, "y"), (1, 30, None), (2, 0, None)]


@pytest.mark.parametrize("seconds,count", [(60, None), (None, 7), (None, 50)])
def test_asof_join_brute_force(spark, seconds, count):
    rng = random.Random(3)
    vrows = [(rng.randrange(3), T0 + dt.timedelta(seconds=rng.randrange(1000)), f"v{i}", rng.random() < 0.2, rng.randrange(2), i)
             for i in range(120)]
    frows = [(rng.randrange(4), T0 + dt.timedelta(seconds=rng.randrange(1000)), i) for i in range(150)]
    versions = spark.createDataFrame(vrows, "id long, vt timestamp, name string, deleted boolean, p long, o long")
    facts = spark.createDataFrame(frows, "id long, ft timestamp, fid long")
    out = asof_join(facts, versions, "id", "ft", "vt", ["name"], ["p", "o"], "deleted",
                    bucket_seconds=seconds, buckets=count)
    got = sorted((r.fid, r.name) for r in out.collect())
    expected = []
    for k, ft, fid in frows:
        cands = [v for v in vrows if v[0] == k and v[1] <= ft]
        best = max(cands, key=lambda v: (v[1], v[4], v[5])) if cands else None
        expected.append((fid, None if best is None or best[3] else best[2]))
    assert got == sorted(expected)


def test_interval_join_bounds(spark):
    orders = spark.createDataFrame([(1, T0)], "oid long, ot timestamp")
    ships = spark.createDataFrame(
        [(10, 1, T0), (11, 1, T0 + dt.timedelta(days=3)), (12, 1, T0 + dt.timedelta(days=3, milliseconds=1)),
         (13, 1, T0 - dt.timedelta(seconds=1))],
        "sid long, soid long, st timestamp",
    )
    out = interval_join(orders, ships, orders["oid"] == ships["soid"], F.col("ot"),
                        F.col("st") - F.expr("INTERVAL 3 DAYS"), F.col("st"))
    assert sorted(r.sid for r in out.collect()) == [10, 11]


@pytest.mark.parametrize("width,parts", [(3, None), (None, 3), (None, 16)])
def test_running_sum_fixture_and_ties(spark, width, parts):
    rows = [(1, 100, 2), (1, 102, 3), (2, 100, 3), (2, 102, 9), (3, 5, None), (3, 5, 4), (3, 9, None)]
    df = spark.createDataFrame(rows, "k long, t long, v long")
    out = running_sum(df, "k", "t", "v", "total", bucket_width=width, partitions=parts)
    got = sorted((tuple(r) for r in out.collect()), key=repr)
    assert got == sorted([(1, 100, 2, 2), (1, 102, 3, 5), (2, 100, 3, 3), (2, 102, 9, 12),
                          (3, 5, None, 4), (3, 5, 4, 4), (3, 9, None, 4)], key=repr)


def test_running_sum_hot_key_brute_force(spark):
    rng = random.Random(17)
    # One key holds most rows, with repeated instants.
    rows = [(0 if rng.random() < 0.6 else rng.randrange(1, 6), rng.randrange(200), rng.choice([None, 1, 2, 7]))
            for _ in range(400)]
    df = spark.createDataFrame(rows, "k long, t long, v long")
    got = sorted((tuple(r) for r in running_sum(df, "k", "t", "v", "total", partitions=12).collect()), key=repr)
    expected = sorted(((k, t, v, sum(x or 0 for kk, tt, x in rows if kk == k and tt <= t)) for k, t, v in rows), key=repr)
    assert got == expected


@pytest.mark.parametrize("width,parts", [(7, None), (None, 5), (None, 40)])
def test_max_before_brute_force(spark, width, parts):
    rng = random.Random(11)
    rows = [(rng.randrange(50), rng.randrange(1000)) for _ in range(200)]
    df = spark.createDataFrame(rows, "arrival long, v long")
    out = max_before(df, "arrival", F.col("v"), "m", bucket_width=width, partitions=parts)
    got = sorted((tuple(r) for r in out.collect()), key=repr)
    expected = sorted(((a, v, max([w for b, w in rows if b < a], default=None)) for a, v in rows), key=repr)
    assert got == expected


def test_order_timeout_edges(spark):
    # Made-up order log lines for the test.
    lines = ["1,create,,1000", "1,pay,t,1899", "2,create,,1000", "2,pay,t,1900", "3,create,,1000",
             "4,pay,t,1000", "5,modify,,1000", "6,CREATE,,10", "6,create,,5000", "6,pay,t,20"]
    df = spark.createDataFrame([(x,) for x in lines], "line string")
    got = {r.order_id: r.status for r in classify_orders(parse_order_events(df)).collect()}
    assert got == {1: "paid", 2: "paid_late", 3: "timeout", 4: "paid_without_create", 6: "paid"}


def test_window_join_fixture(spark):
    left = spark.createDataFrame([("1", "a", 1000), ("2", "b", 2000), ("3", "c", 2500), ("4", "d", 3000), ("5", "e", 12000)],
                                 "f0 string, f1 string, f2 long").withColumn("t", F.timestamp_millis("f2"))
    right = spark.createDataFrame([("1", "bj", 1000), ("2", "sh", 2000), ("4", "xa", 2600), ("5", "yn", 12000)],
                                  "k string, v string, ms long").withColumn("rt", F.timestamp_millis("ms"))
    inner = window_join(left, right, "f0", "k", F.col("t"), F.col("rt"), "10 seconds")
    semi = window_join(left, right, "f0", "k", F.col("t"), F.col("rt"), "10 seconds", "left_semi")
    full = window_join(left, right, "f0", "k", F.col("t"), F.col("rt"), "10 seconds", "full")
    assert sorted(r.f0 for r in inner.collect()) == ["1", "2", "4", "5"]
    assert sorted(r.f0 for r in semi.collect()) == ["1", "2", "4", "5"]
    assert sorted((r.f0, r.k) for r in full.collect()) == [("1", "1"), ("2", "2"), ("3", None), ("4", "4"), ("5", "5")]


def test_range_lookup_brute_force(spark):
    rng = random.Random(5)
    bounds = sorted(rng.sample(range(0, 2**31, 997), 40))
    ranges = [(f"r{i}", bounds[i], bounds[i] + rng.randrange(0, bounds[i + 1] - bounds[i]))
              for i in range(0, 38, 2)] + [("wide", 2**31 + 5, 2**31 + 3 * 65536)]
    points = [rng.randrange(0, 2**32) for _ in range(200)] + [r[1] for r in ranges] + [r[2] for r in ranges]
    rdf = spark.createDataFrame(ranges, "address string, start_ip long, end_ip long")
    pdf = spark.createDataFrame([(p,) for p in points], "p long")
    got = sorted(((r.p, r.address) for r in range_lookup(pdf, F.col("p"), rdf, "start_ip", "end_ip", ["address"]).collect()), key=repr)
    expected = sorted(((p, next((a for a, s, e in ranges if s <= p <= e), None)) for p in points), key=repr)
    assert got == expected


def test_changelog_chunks_cover_every_count(spark, data_dir):
    import os

    from tests.oracle import diff

    from rivulet.plans.clicks import USER_HIT_CHANGELOG_SQL, user_hit_changelog

    root = os.path.join(data_dir, "sf0.001")
    # A chunk of 3 splits every busy user's messages over many chunks.
    assert diff(user_hit_changelog(spark, root, chunk=3), root, USER_HIT_CHANGELOG_SQL) is None


def test_lateness_clock_jump_fixture(spark):
    from rivulet.operators.lateness import audit_lateness

    base = 1617160286
    rows = [("k", i, (base + i + (10**9 if i % 6 == 0 else 0)) * 1000) for i in range(1, 13)]
    df = spark.createDataFrame(rows, "key string, i long, t long")
    audited = audit_lateness(df, "i", F.col("t"), 6000, "bounded", delay_ms=5000)
    kept = audited.where(~F.col("window_closed"))
    windows = sorted(sorted(r.items) for r in kept.groupBy(F.floor(F.col("t") / 6000)).agg(F.collect_list("i").alias("items")).collect())
    assert windows == [[1, 2, 3], [4, 5], [6], [12]]
    assert sorted(r.i for r in audited.where("window_closed").collect()) == [7, 8, 9, 10, 11]


def test_lateness_in_order_previous_policy(spark):
    from rivulet.operators.lateness import audit_lateness

    rows = [("u", i, t) for i, t in enumerate([1000, 1999, 2000, 2100, 2130])]
    df = spark.createDataFrame(rows, "user string, i long, ts long")
    audited = audit_lateness(df, "i", F.col("ts"), 1000, "previous")
    assert not any(r.is_late for r in audited.collect())


def test_lateness_arrival_lag_and_punctuated(spark):
    from rivulet.operators.lateness import audit_lateness

    rows = [(0, 1000, 5000, False), (1, 9000, 6000, True), (2, 4000, 7000, False), (3, 8999, 8000, False)]
    df = spark.createDataFrame(rows, "i long, t long, arrival long, mark boolean")
    lag = {r.i: (r.watermark, r.is_late) for r in audit_lateness(df, "i", F.col("t"), 1000, "arrival_lag",
                                                                     lag_ms=2000, arrival_ms=F.col("arrival")).collect()}
    assert lag == {0: (3000, True), 1: (4000, False), 2: (5000, True), 3: (6000, False)}
    punct = {r.i: r.watermark for r in audit_lateness(df, "i", F.col("t"), 1000, "punctuated", marker=F.col("mark")).collect()}
    assert punct == {0: None, 1: None, 2: 9000, 3: 9000}
