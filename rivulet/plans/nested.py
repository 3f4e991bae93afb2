"""Jobs over the ``nested_events`` topic: JSON with structs, arrays and maps."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.functions.json import json_path
from rivulet.session import use_utc
from rivulet.sources.payloads import json_object, parse_once
from rivulet.sources.topic import topic_records

TOPIC = "nested_events"

# Dotted paths extracted by nested_json_paths: (output column, path, type).
PATHS = [
    ("inner_key", "mapinmap.inner_map.key", "bigint"),
    ("obj_lg", "obj.lg", "bigint"),
    ("obj_time1", "obj.time1", "string"),
    ("obj_nope", "obj.nope", "string"),
    ("arr_0", "arr.0", "string"),
]

OBJ_FIELDS = [("time1", "string"), ("str", "string"), ("lg", "bigint")]
ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
ISO_INSTANT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}(:[0-9]{2}([.][0-9]+)?)?(Z|[+-][0-9]{2}:?[0-9]{2})?\z"


def of_kind(node: Column, kind: str) -> Column:
    """Whether a variant holds a JSON value of this kind."""
    return F.schema_of_variant(node).startswith(kind)


def decode_nested(records: DataFrame) -> DataFrame:
    """Typed rows with the fixed nested schema; non-objects are dropped.

    A field that is missing, null or of another JSON type is null while the rest
    of the row is kept: a number is no text, and a time of day is no timestamp.
    """
    parsed = parse_once(records.select("partition", "offset", "value"), json_object(F.col("value")), "_j")
    obj = F.col("_j")
    day, instant = (json_path(obj, name, "string") for name in ("date", "timestamp"))
    nested = F.struct(*(json_path(obj, f"obj.{name}", kind).alias(name) for name, kind in OBJ_FIELDS))
    items = F.try_variant_get(obj, "$.arr", "array<variant>")
    item = lambda v: F.when(
        of_kind(v, "OBJECT"), F.struct(json_path(v, "f1", "string").alias("f1"), json_path(v, "f2", "int").alias("f2"))
    )
    numbers = lambda node, kind: F.transform_values(
        F.try_variant_get(node, "$", "map<string,variant>"),
        lambda _, v: F.when(of_kind(v, "BIGINT"), F.try_variant_get(v, "$", kind)),
    )
    outer = F.try_variant_get(obj, "$.mapinmap", "map<string,variant>")
    return parsed.where(obj.isNotNull()).select(
        "partition",
        "offset",
        json_path(obj, "id", "bigint").alias("id"),
        json_path(obj, "name", "string").alias("name"),
        F.when(day.rlike(ISO_DATE), day).try_cast("date").alias("date"),
        F.when(of_kind(F.variant_get(obj, "$.obj", "variant"), "OBJECT"), nested).alias("obj"),
        F.transform(items, item).alias("arr"),
        json_path(obj, "time", "string").alias("time"),
        F.when(instant.rlike(ISO_INSTANT), instant).try_cast("timestamp").alias("timestamp"),
        numbers(F.variant_get(obj, "$.map", "variant"), "bigint").alias("map"),
        F.transform_values(outer, lambda _, v: numbers(v, "int")).alias("mapinmap"),
    )


def nested_events_decode(spark: SparkSession, root: str) -> DataFrame:
    """Decode nested JSON messages into typed rows."""
    use_utc(spark)
    return decode_nested(topic_records(spark, root, [TOPIC], columns=["value"]))


def nested_json_paths(spark: SparkSession, root: str) -> DataFrame:
    """Values at dotted object paths of nested JSON messages (null when missing)."""
    use_utc(spark)
    records = topic_records(spark, root, [TOPIC], columns=["value"])
    parsed = parse_once(records.select("partition", "offset", "value"), json_object(F.col("value")), "_j")
    return parsed.where(F.col("_j").isNotNull()).select(
        "partition", "offset", *[json_path(F.col("_j"), p, t).alias(c) for c, p, t in PATHS]
    )


NESTED_JSON_PATHS_SQL = """
WITH r AS (
  SELECT DISTINCT ON ("partition", "offset") "partition", "offset", decode(value) AS s
  FROM topic_log WHERE topic = 'nested_events' AND value IS NOT NULL
), j AS (SELECT "partition", "offset", TRY_CAST(s AS JSON) AS j FROM r WHERE json_valid(s) AND json_type(TRY_CAST(s AS JSON)) = 'OBJECT')
SELECT "partition", "offset",
  CASE WHEN json_type(j, '$.mapinmap.inner_map.key') IN ('BIGINT', 'UBIGINT')
       THEN TRY_CAST(j->>'$.mapinmap.inner_map.key' AS BIGINT) END AS inner_key,
  CASE WHEN json_type(j, '$.obj.lg') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(j->>'$.obj.lg' AS BIGINT) END AS obj_lg,
  CASE WHEN json_type(j, '$.obj.time1') = 'VARCHAR' THEN j->>'$.obj.time1' END AS obj_time1,
  CASE WHEN json_type(j, '$.obj.nope') = 'VARCHAR' THEN j->>'$.obj.nope' END AS obj_nope,
  CAST(NULL AS VARCHAR) AS arr_0
FROM j
"""

NESTED_EVENTS_DECODE_SQL = """
WITH r AS (
  SELECT DISTINCT ON ("partition", "offset") "partition", "offset", decode(value) AS s
  FROM topic_log WHERE topic = 'nested_events' AND value IS NOT NULL
), j AS (SELECT "partition", "offset", TRY_CAST(s AS JSON) AS j FROM r WHERE json_valid(s) AND json_type(TRY_CAST(s AS JSON)) = 'OBJECT')
SELECT "partition", "offset",
  TRY_CAST(j->>'$.id' AS BIGINT) AS id,
  j->>'$.name' AS name,
  CASE WHEN regexp_full_match(j->>'$.date', '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(j->>'$.date' AS DATE) END AS date,
  CASE WHEN json_type(j, '$.obj') = 'OBJECT' THEN struct_pack(
    time1 := j->>'$.obj.time1', str := j->>'$.obj.str', lg := TRY_CAST(j->>'$.obj.lg' AS BIGINT)) END AS obj,
  CASE WHEN json_type(j, '$.arr') = 'ARRAY' THEN
    [struct_pack(f1 := e->>'$.f1', f2 := TRY_CAST(e->>'$.f2' AS INTEGER)) FOR e IN json_extract(j, '$.arr[*]')] END AS arr,
  j->>'$.time' AS time,
  timezone('UTC', TRY_CAST(j->>'$.timestamp' AS TIMESTAMPTZ)) AS "timestamp",
  CASE WHEN json_type(j, '$.map') = 'OBJECT' THEN json_transform(j->'$.map', '"MAP(VARCHAR, BIGINT)"') END AS map,
  CASE WHEN json_type(j, '$.mapinmap') = 'OBJECT'
       THEN json_transform(j->'$.mapinmap', '"MAP(VARCHAR, MAP(VARCHAR, INTEGER))"') END AS mapinmap
FROM j
"""
