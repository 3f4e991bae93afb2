"""Visits, moves, histories and record quality over rows written by hand, with their edge values."""

import datetime as dt

from rivulet.operators.ordered import frequent_key_buckets, with_neighbours
from rivulet.plans.moves import migrations
from rivulet.plans.order_flow import version_history
from rivulet.plans.topic_quality import daily_quality
from rivulet.plans.visits import VISIT_GAP_MS, funnel, visit_clicks
from pyspark.sql import functions as F

DAY = dt.date(1970, 1, 1)
NOON = dt.datetime(2024, 3, 4, 12)


def clicks(spark, rows):
    df = spark.createDataFrame(rows, "user string, url string, timestamp long")
    return df.withColumn("ingest_time", F.timestamp_millis("timestamp"))


def test_visits_end_after_more_than_the_gap(spark):
    rows = [("a", "x?1", 0), ("a", "x?1", 0), ("a", None, VISIT_GAP_MS), ("a", "y", 2 * VISIT_GAP_MS + 1), ("b", "x", 5)]
    found = {(r["user"], r["page"]): (r["entry"], r["exit"]) for r in visit_clicks(clicks(spark, rows)).collect()}
    assert found == {("a", "x"): (True, False), ("a", None): (False, True), ("a", "y"): (True, True), ("b", "x"): (True, True)}


def test_copies_of_clicks_count_once(spark):
    rows = [("robot", None, 7)] * 2000 + [("robot", "x", 7)] * 3 + [("robot", "x", i) for i in range(8, 600)]
    rows += [(f"u{i}", url, 5) for i in range(300) for url in ("y", "y", None, None)]
    found = visit_clicks(clicks(spark, rows)).groupBy("page").agg(F.count("*"), F.count_if("entry"), F.count_if("exit"))
    assert {tuple(r) for r in found.collect()} == {("x", 593, 1, 1), (None, 301, 0, 300), ("y", 300, 300, 0)}


def test_visits_of_no_clicks(spark):
    assert visit_clicks(clicks(spark, [])).count() == 0


def test_funnel_needs_its_stages_in_order(spark):
    visits = {
        "whole": ["/prod.html", "./cart.html?id=1", "order.html"],
        "cart first": ["cart.html", "prod.html", "order.html"],
        "order before cart": ["prod.html", "order.html", "cart.html"],
        "again": ["order.html", "prod.html", "cart.html", "x", "order.html", "cart.html"],
        "none": [None, "//prod.html", "cart.html", "order.html"],
    }
    rows = [(user, url, i) for user, urls in visits.items() for i, url in enumerate(urls)]
    assert [tuple(r) for r in funnel(visit_clicks(clicks(spark, rows))).collect()] == [(DAY, 5, 4, 3, 2, 0.4)]


def test_neighbours_across_buckets(spark):
    rows = [("hot", i) for i in range(500)] + [("cold", 7), ("cold", 400)]
    df = spark.createDataFrame(rows, "k string, n long")
    for buckets in ({"bucket_width": 10}, {"partitions": 16}, {"partitions": 1}):
        found = {
            (r["k"], r["n"]): (r["previous"] and r["previous"]["n"], r["next"] and r["next"]["n"])
            for r in with_neighbours(df, ["k"], "n", [], F.struct("n"), **buckets).collect()
        }
        expected = {("hot", i): (i - 1 if i else None, i + 1 if i < 499 else None) for i in range(500)}
        assert found == expected | {("cold", 7): (None, 400), ("cold", 400): (7, None)}


def test_only_keys_with_many_rows_are_split(spark):
    df = spark.range(3000).selectExpr("if(id % 3 = 0, 'hot', 'k' || id) as k", "id as n").coalesce(1)
    parts = frequent_key_buckets(df, ["k"], "n", None, 10, df).groupBy("k").agg(F.count_distinct("_b").alias("parts"))
    found = {r["k"]: r["parts"] for r in parts.collect()}
    assert found["hot"] == 10
    assert sum(n > 0 for n in found.values()) <= 10


def test_moves_between_states(spark):
    rows = [(1, "b", "S", 0), (1, "a", "T", 0), (1, "c", None, 1), (1, "c", None, 1), (1, "d", None, 2), (1, "a", "T", 3), (1, "c", None, 4), (2, "a", "T", 9)]
    df = spark.createDataFrame([(i, c, s, NOON + dt.timedelta(hours=h)) for i, c, s, h in rows], "id long, city string, state string, arrival_time timestamp")
    found = sorted(tuple(r)[1:] for r in migrations(df).collect() if r["from_state"])
    assert found == [("T", None, 2, 1)]
    assert migrations(df).count() == 2


def test_history_of_versions(spark):
    rows = [(0, "u", "web"), (1, "u", "web"), (2, "u", None), (3, None, None), (4, None, None), (5, "u", None)]
    at = [NOON + dt.timedelta(hours=h) for h in range(6)]
    df = spark.createDataFrame(
        [(7, at[h], 0, h, u, s, u is None) for h, u, s in rows * 2],
        "id long, update_time timestamp, partition int, offset long, user_name string, order_source string, deleted boolean",
    )
    found = sorted(map(tuple, version_history(df).collect()))
    assert found == [(7, at[0], at[2], "u", "web"), (7, at[2], at[3], "u", None), (7, at[5], None, "u", None)]


def test_quality_of_records(spark):
    minute = dt.timedelta(minutes=1)
    rows = [
        ("word_lines", 0, 1, None, b"a,b", NOON),
        ("word_lines", 0, 1, None, b"a,b", NOON),
        ("word_lines", 0, 5, None, b"a,,", NOON - minute),
        ("word_lines", 0, 9, None, None, NOON - minute - dt.timedelta(microseconds=1)),
        ("word_lines", 1, 9, None, b"\xff,b", NOON - 9 * minute),
        ("order_info", 0, 1, b"x1", b"u web", NOON),
        ("order_info", 0, 2, None, None, NOON),
        ("other", 0, 1, None, b"", NOON),
    ]
    df = spark.createDataFrame(rows, "topic string, partition int, offset long, key binary, value binary, timestamp timestamp")
    day = NOON.date()
    assert sorted(map(tuple, daily_quality(df).collect())) == [
        ("order_info", day, 2, 0, 1, 1, 0),
        ("other", day, 1, 0, 0, 0, 0),
        ("word_lines", day, 4, 1, 1, 1, 1),
    ]
