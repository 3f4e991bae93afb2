"""Payload parsers on edge values, with expected results written by hand."""

import datetime

import pytest
from pyspark.sql import functions as F

from rivulet.functions.net import ip_to_long_unchecked, ipv4_number
from rivulet.functions.text import is_decimal_at_least
from rivulet.plans.nested import decode_nested
from rivulet.sources.payloads import (
    json_object,
    parse_goods_line,
    parse_order_line,
    split_drop_trailing_empty,
    with_goods_fields,
)


def each(spark, column, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    return [r[0] for r in df.orderBy("i").select(column(F.col("v"))).collect()]


def test_order_and_goods_lines(spark):
    bytes_of = lambda parse: lambda v: parse(v.cast("binary")).valid
    assert each(spark, bytes_of(parse_order_line), ["1 2 3.5", "1 2 3.5\n", "1 2 1.5E2", "1 2  3"]) == [True, False, False, False]
    assert each(spark, bytes_of(parse_goods_line), ["1 2 3 1.5E2", "1 2 3 4\n", "1 2 3 1E999"]) == [True, False, False]


def test_fields_of_odd_goods_orders(spark):
    # Made up for this test: the last values are broken on purpose.
    values = [b"+1 -2 3 .5", b"1 99999999999 3 4.", b"1 2 3 1e999", b"1 2 3", b"1  2 3 4", b"1 2 3 4 ", b"\xff 2 3 4", b"", None, None]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, value binary")
    found = [tuple(r) for r in with_goods_fields(df).orderBy("i").drop("i", "value").collect()]
    empty = (False, None, None, None, None)
    assert found == [(True, 1, -2, 3, 0.5), (False, 1, None, 3, 4.0), (False, 1, 2, 3, float("inf")), *[empty] * 7]


def test_goods_orders_are_matched_once(spark):
    df = spark.createDataFrame([(b"1 2 3 4",)], "value binary")
    facts = with_goods_fields(df).where("valid and goods_count > 2").drop("valid", "value")
    plan = facts._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("RLIKE") == 1 and "regexp_extract" not in plan


def test_only_empty_fields_at_the_very_end_are_dropped(spark):
    values = ["a,b,", "a,b,\n", "c,,\n", ",,", "", "a"]
    assert each(spark, split_drop_trailing_empty, values) == [["a", "b"], ["a", "b", "\n"], ["c", "", "\n"], [], [""], ["a"]]


def test_addresses_and_numbers(spark):
    assert each(spark, ipv4_number, ["1.2.3.4", "1.2.3.4\n"]) == [16909060, None]
    assert each(spark, ip_to_long_unchecked, ["0.1.0", "0.1.0\n"]) == [256, None]
    assert each(spark, lambda v: is_decimal_at_least(v, 400), ["404", "404\n"]) == [True, False]


@pytest.mark.parametrize(
    ("text", "whole"),
    [
        ('{"a":1}', True),
        (' {"a":{}}\n', True),
        ("{}", True),
        ('{"a":1} {"b":2}', False),
        ('{"a":1},{"b":2}', False),
        ('{"a":1}}', False),
        ('{"a":1},"end of value"', False),
        ('{"a":1', False),
        ("[{}]", False),
        ("", False),
    ],
)
def test_one_whole_json_object(spark, text, whole):
    assert each(spark, lambda v: json_object(v.cast("binary")).isNotNull(), [text]) == [whole]


def test_nested_fields_keep_their_types(spark):
    values = [
        '{"id":1,"name":"a","date":"2024-02-03","timestamp":"2024-02-03T04:05:06Z","arr":[{"f1":"x","f2":2},3],'
        '"obj":{"str":"s","lg":5000000000},"map":{"k":1,"t":"x"},"mapinmap":{"inner_map":{"key":7}}}',
        '{"id":"1","name":5,"date":"14/10/1990","timestamp":"12:30:00","arr":{},"obj":[],"map":3,"mapinmap":{"a":1}}',
        '{"timestamp":1700000000,"date":null}',
    ]
    df = spark.createDataFrame([(0, i, bytearray(v.encode())) for i, v in enumerate(values)], "partition int, offset long, value binary")
    full, wrong, bare = (r.asDict(recursive=True) for r in decode_nested(df).orderBy("offset").collect())
    assert (full["id"], full["name"], full["date"]) == (1, "a", datetime.date(2024, 2, 3))
    assert full["timestamp"] is not None
    assert full["arr"] == [{"f1": "x", "f2": 2}, None]
    assert full["obj"] == {"time1": None, "str": "s", "lg": 5_000_000_000}
    assert (full["map"], full["mapinmap"]) == ({"k": 1, "t": None}, {"inner_map": {"key": 7}})
    assert {k: v for k, v in wrong.items() if v is not None} == {"partition": 0, "offset": 1, "mapinmap": {"a": None}}
    assert bare["timestamp"] is bare["date"] is None
