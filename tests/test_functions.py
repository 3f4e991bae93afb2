"""Column functions on small hand-built inputs, odd values included."""

import datetime as dt

from pyspark.sql import functions as F

from rivulet.functions.hashing import java_string_hash, partition_for_key
from rivulet.functions.json import json_path
from rivulet.functions.net import ip_to_long_unchecked, ipv4_number
from rivulet.functions.text import excerpt, register_text_functions
from rivulet.sources.payloads import (
    decode_app_event,
    json_object,
    parse_goods_line,
    parse_order_event_line,
    parse_order_line,
    split_drop_trailing_empty,
)


def _java_hash(s: str) -> int:
    h = 0
    for unit in s.encode("utf-16-be").hex(" ", 2).split() if s else []:
        h = (31 * h + int(unit, 16)) & 0xFFFFFFFF
    return h - (1 << 32) if h >= 1 << 31 else h


def test_java_string_hash_known_values(spark):
    texts = ["", "hello", "polygenelubricants", "\U0001F600", "é-ü", "be8cce5c-96b3-4417-32ca-48c87efe98be"]
    df = spark.createDataFrame([(t,) for t in texts] + [(None,)], "s string")
    got = {r.s: (r.h, r.p) for r in df.select("s", java_string_hash(F.col("s")).alias("h"), partition_for_key(F.col("s"), 6).alias("p")).collect()}
    assert got[""][0] == 0
    assert got["hello"][0] == 99162322
    assert got["polygenelubricants"][0] == -2147483648
    assert got["\U0001F600"][0] == 1772899
    for t in texts:
        assert got[t][0] == _java_hash(t)
        assert got[t][1] == abs(int(_java_hash(t) % 6 if _java_hash(t) >= 0 else -((-_java_hash(t)) % 6)))
    assert got[None] == (None, None)


def test_ip_to_long_unchecked(spark):
    cases = {
        "1.2.3.4": 16909060,
        "255.255.255.255": 4294967295,
        "300.1.2.3": 5033230851,
        "10.0.0": 655360,
        "10.0.0.": 655360,
        "": None,
        "-": None,
        " 1.2.3.4": None,
        "::1": None,
        "1.-2.3.4": (1 << 24) | (-2 << 16) | (3 << 8) | 4 if False else None,
    }
    df = spark.createDataFrame([(k,) for k in cases], "ip string")
    got = {r.ip: r.n for r in df.select("ip", ip_to_long_unchecked(F.col("ip")).alias("n")).collect()}
    for k in ["1.2.3.4", "255.255.255.255", "300.1.2.3", "10.0.0", "10.0.0.", "", "-", " 1.2.3.4", "::1"]:
        assert got[k] == cases[k], k
    # A negative part folds with sign extension, as a 64-bit shift-and-or does.
    n = 0
    for part in [1, -2, 3, 4]:
        n = ((n << 8) | part)
    assert got["1.-2.3.4"] == n


def test_strict_ipv4_number(spark):
    df = spark.createDataFrame([("10.77.3.18",), ("256.1.1.1",), ("1.2.3",), ("1.2.3.4 ",), ("",), (None,)], "ip string")
    got = [r.n for r in df.select(ipv4_number(F.col("ip")).alias("n")).collect()]
    assert got == [10 * 2**24 + 77 * 2**16 + 3 * 256 + 18, None, None, None, None, None]


def test_excerpt_inline_and_sql(spark):
    df = spark.createDataFrame([("GET /index.html HTTP/1.1",), ("abcdefgh",), ("abcde",), ("",)], "s string")
    inline = [r.e for r in df.select(excerpt(F.col("s"), 5, 12).alias("e")).collect()]
    assert inline == ["index.h", "fgh", "", ""]
    register_text_functions(spark)
    df.createOrReplaceTempView("excerpt_input")
    sql = [r.e for r in spark.sql("SELECT excerpt(s, 5, 12) AS e FROM excerpt_input").collect()]
    assert sql == inline


def test_order_line_validity(spark):
    values = [b"4711 3 12.50", b"4711  3 12.50", b"4711,3,12.50", b" 1 2 3.0", b"1 2 NaN", b"1 -3 1.00",
              b"99999999999 2 3", b"1 99999999999 3", b"", None, b"\xff 1 2"]
    df = spark.createDataFrame([(v,) for v in values], "value binary")
    got = [tuple(r) for r in df.select(parse_order_line(F.col("value")).alias("o")).select("o.*").collect()]
    assert [g[0] for g in got] == [True, False, False, False, False, True, True, False, False, False, False]
    assert got[0][1:] == (4711, 3, 12.5)


def test_goods_line_validity(spark):
    df = spark.createDataFrame([(b"1 7 2 3.5",), (b"1 7 2",), (b"1 x7 2 3.5",)], "value binary")
    got = [r.valid for r in df.select(parse_goods_line(F.col("value")).alias("g")).select("g.valid").collect()]
    assert got == [True, False, False]


def test_order_event_line(spark):
    lines = ["1,create,,100", " 2 , PAY ,tx, 200 ", "order_id,event_type,tx_id,timestamp", "", "3,pay,tx", "4,pay,tx,abc"]
    df = spark.createDataFrame([(x,) for x in lines], "line string")
    got = [tuple(r) for r in df.select(parse_order_event_line(F.col("line")).alias("e")).select("e.valid", "e.order_id", "e.event_type", "e.time").collect()]
    assert got[0] == (True, 1, "create", 100)
    assert got[1] == (True, 2, "pay", 200)
    assert [g[0] for g in got[2:]] == [False, False, False, False]


def test_split_drop_trailing_empty(spark):
    df = spark.createDataFrame([("A,B,C",), (",b",), ("a",), ("a,",), ("",), (",,",), ("a,,b,",)], "s string")
    got = [r.p for r in df.select(split_drop_trailing_empty(F.lower("s")).alias("p")).collect()]
    assert got == [["a", "b", "c"], ["", "b"], ["a"], ["a"], [""], [], ["a", "", "b"]]


def test_json_paths(spark):
    doc = (b'{"id":1238123899121,"obj":{"time1":"12:12:43Z","lg":2324342345},"arr":[{"f1":"a","f2":134}],'
           b'"mapinmap":{"inner_map":{"key":234}}}')
    df = spark.createDataFrame([(doc,), (b"[1,2]",), (b'{"a":1} trailing',), (b'{"a":',)], "value binary")
    obj = json_object(F.col("value"))
    rows = df.select(
        json_path(obj, "mapinmap.inner_map.key", "bigint").alias("k"),
        json_path(obj, "obj.lg", "bigint").alias("lg"),
        json_path(obj, "obj.nope", "string").alias("nope"),
        json_path(obj, "arr.0", "string").alias("a0"),
        obj.isNotNull().alias("is_obj"),
    ).collect()
    assert tuple(rows[0]) == (234, 2324342345, None, None, True)
    assert [r.is_obj for r in rows] == [True, False, False, False]


def test_app_event_decode_types(spark):
    # Made-up events for the test: numbers where strings belong, digit strings for c_time.
    values = [
        b'{"account_id":"a1","client_ip":1,"action":"like","c_time":"1709510826"}',
        b'{"account_id":"a2","action":null,"c_time":1709510826.5,"extra":true}',
        b'{"account_id":"a3","c_time":"17x"',
        b"\xff\xfe",
    ]
    df = spark.createDataFrame([(v,) for v in values], "value binary")
    got = df.select(decode_app_event(json_object(F.col("value"))).alias("e")).collect()
    assert got[0].e.account_id == "a1" and got[0].e.client_ip is None and got[0].e.c_time == 1709510826
    assert got[1].e.action is None and got[1].e.c_time is None
    assert got[2].e is None and got[3].e is None


def test_csv_topic_payloads(spark):
    from rivulet.sources.payloads import csv_fields, delimited_lines

    df = spark.createDataFrame([(b"2020-04-15 08:05,4.0,C,supplier1",), (b"x,y,z",), (None,)], "value binary")
    schema = "bidtime STRING, price DOUBLE, item STRING, supplier_id STRING"
    got = [r.b for r in df.select(csv_fields(F.col("value"), schema).alias("b")).collect()]
    assert tuple(got[0]) == ("2020-04-15 08:05", 4.0, "C", "supplier1")
    assert got[1].price is None and got[1].item == "z"
    lines = spark.createDataFrame([("1 a",), ("2 b",)], "value string")
    assert [tuple(r) for r in delimited_lines(lines, "n INT, s STRING", " ").collect()] == [(1, "a"), (2, "b")]
