"""Jobs over the ``app_events`` topic: flat JSON events keyed by account."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rivulet.functions.hashing import java_string_hash, partition_for_hash
from rivulet.functions.json import top_level_keys
from rivulet.session import use_utc
from rivulet.sources.payloads import decode_app_event, json_object, parse_once
from rivulet.sources.topic import distinct_records, topic_records

TOPIC = "app_events"
OUTPUT_PARTITIONS = 6

DECODED_COLUMNS = [
    "partition",
    "offset",
    "account_id",
    "client_ip",
    "client_info",
    "action",
    "gpm",
    "c_time",
    "udata",
    "position",
    "network",
    "p_dt",
]


def decode_app_events(records: DataFrame) -> DataFrame:
    """Typed app events from envelopes; records that do not parse are dropped."""
    parsed = parse_once(records.select("partition", "offset", "value"), json_object(F.col("value")), "_j")
    decoded = parse_once(parsed.where(F.col("_j").isNotNull()), decode_app_event(F.col("_j")), "_e")
    return decoded.select("partition", "offset", *[F.col(f"_e.{c}").alias(c) for c in DECODED_COLUMNS[2:]])


def rejected_app_events(records: DataFrame) -> DataFrame:
    """Envelopes whose value is not a complete JSON object in valid UTF-8."""
    return records.where(json_object(F.col("value")).isNull()).select("topic", "partition", "offset", "value")


def app_events_decode(spark: SparkSession, root: str) -> DataFrame:
    """Decode flat JSON app events into typed rows, dropping unparseable records."""
    use_utc(spark)
    return decode_app_events(topic_records(spark, root, [TOPIC], columns=["value"]))


def app_action_hourly_counts(spark: SparkSession, root: str) -> DataFrame:
    """Events and distinct accounts per action and hour of event time (c_time).

    Copies of a record are collapsed after decoding, when only the counted fields are left to shuffle.
    """
    use_utc(spark)
    decoded = decode_app_events(topic_records(spark, root, [TOPIC], distinct=False, columns=["value"]))
    # Times outside the years 1 to 9999 are no timestamps.
    timed = decoded.where(F.col("c_time").between(-62_135_596_800, 253_402_300_799))
    events = distinct_records(timed.select("partition", "offset", "action", "account_id", "c_time"))
    hourly = events.withColumn("window_start", F.window(F.timestamp_seconds("c_time"), "1 hour").start)
    return hourly.groupBy("window_start", "action").agg(
        F.count(F.lit(1)).alias("events"), F.count_distinct("account_id").alias("accounts")
    )


def retention(events: DataFrame) -> DataFrame:
    """For accounts first seen on the same UTC day, how many are active on that and each later day.

    ``events`` has ``account_id`` and ``c_time`` in epoch seconds; times outside the years 1 to 9999 do not count.
    """
    timed = events.where(F.col("account_id").isNotNull() & F.col("c_time").between(-62_135_596_800, 253_402_300_799))
    active = timed.select("account_id", F.floor(F.col("c_time") / 86_400).cast("int").alias("day")).distinct()
    cohorts = active.withColumn("first", F.min("day").over(Window.partitionBy("account_id")))
    counts = cohorts.groupBy("first", (F.col("day") - F.col("first")).alias("day_number")).agg(F.count("*").alias("accounts"))
    # Every account is active on its first day.
    size = F.max(F.when(F.col("day_number") == 0, F.col("accounts"))).over(Window.partitionBy("first"))
    return counts.withColumn("cohort_size", size).select(
        F.date_from_unix_date("first").alias("cohort_day"),
        "day_number",
        "accounts",
        "cohort_size",
        (F.col("accounts") / F.col("cohort_size")).alias("share"),
    )


def account_daily_retention(spark: SparkSession, root: str) -> DataFrame:
    """How many of each day's new app accounts come back on each later day."""
    return retention(app_events_decode(spark, root))


def app_events_dynamic_json(spark: SparkSession, root: str) -> DataFrame:
    """Which records parse as schemaless JSON objects, and their top-level keys."""
    use_utc(spark)
    records = topic_records(spark, root, [TOPIC], columns=["value"])
    keyed = parse_once(records, top_level_keys(F.col("value")), "_keys")
    return keyed.select(
        "partition",
        "offset",
        F.col("_keys").isNotNull().alias("valid"),
        F.col("_keys").alias("field_names"),
    )


def account_partition(obj: Column, n: int = OUTPUT_PARTITIONS) -> Column:
    """Output partition from the hash of a parsed JSON object's ``account_id``.

    A string hashes with the 32-bit polynomial string hash; an integer that
    fits in 32 bits hashes to itself; anything else gives null.
    """
    node = F.variant_get(obj, "$.account_id", "variant")
    kind = F.schema_of_variant(node)
    as_int = F.when(kind == "BIGINT", F.variant_get(node, "$", "bigint"))
    h = (
        F.when(kind == "STRING", java_string_hash(F.variant_get(node, "$", "string")))
        .when(as_int.between(-2147483648, 2147483647), as_int)
    )
    return partition_for_hash(h, n)


def app_events_partition_by_account(spark: SparkSession, root: str) -> DataFrame:
    """Route app-event records to output partitions by their account_id hash."""
    use_utc(spark)
    records = topic_records(spark, root, [TOPIC], columns=["value"])
    parsed = parse_once(records, json_object(F.col("value")), "_j")
    return parsed.select("partition", "offset", account_partition(F.col("_j")).alias("out_partition"), "value")


APP_EVENTS_DECODE_SQL = """
WITH r AS (
  SELECT DISTINCT ON (topic, "partition", "offset") "partition", "offset", value
  FROM topic_log WHERE topic = 'app_events' AND value IS NOT NULL
), t AS (
  SELECT "partition", "offset", TRY(decode(value)) AS s FROM r
), j AS (
  SELECT "partition", "offset", TRY_CAST(s AS JSON) AS j FROM t
  WHERE s IS NOT NULL AND json_valid(s) AND json_type(TRY_CAST(s AS JSON)) = 'OBJECT'
    AND rtrim(s, E' \\t\\n\\r') LIKE '%}'
)
SELECT "partition", "offset",
""" + ",\n".join(
    f"  CASE WHEN json_type(j, '$.{f}') = 'VARCHAR' THEN j->>'$.{f}' END AS {f}"
    if f != "c_time"
    else "  CASE WHEN json_type(j, '$.c_time') IN ('BIGINT','UBIGINT') THEN TRY_CAST(j->>'$.c_time' AS BIGINT)"
    " WHEN json_type(j, '$.c_time') = 'VARCHAR' AND regexp_full_match(j->>'$.c_time', '[0-9]+')"
    " THEN TRY_CAST(j->>'$.c_time' AS BIGINT) END AS c_time"
    for f in DECODED_COLUMNS[2:]
) + "\nFROM j"

APP_ACTION_HOURLY_COUNTS_SQL = f"""
WITH d AS ({APP_EVENTS_DECODE_SQL})
SELECT time_bucket(INTERVAL 1 HOUR, to_timestamp(c_time)::TIMESTAMPTZ AT TIME ZONE 'UTC') AS window_start,
       action, count(*) AS events, count(DISTINCT account_id) AS accounts
FROM d WHERE c_time IS NOT NULL GROUP BY ALL
"""

__all__ = [
    "app_events_decode",
    "app_action_hourly_counts",
    "app_events_dynamic_json",
    "app_events_partition_by_account",
]

APP_EVENTS_DYNAMIC_JSON_SQL = """
WITH r AS (
  SELECT DISTINCT ON (topic, "partition", "offset") "partition", "offset", TRY(decode(value)) AS s
  FROM topic_log WHERE topic = 'app_events'
), v AS (
  SELECT "partition", "offset", s,
    coalesce(s IS NOT NULL AND json_valid(s) AND json_type(TRY_CAST(s AS JSON)) = 'OBJECT'
             AND rtrim(s, E' \\t\\n\\r') LIKE '%}', false) AS valid
  FROM r
)
SELECT "partition", "offset", valid, CASE WHEN valid THEN list_sort(json_keys(TRY_CAST(s AS JSON))) END AS field_names FROM v
"""

APP_EVENTS_PARTITION_BY_ACCOUNT_SQL = """
WITH r AS (
  SELECT DISTINCT ON (topic, "partition", "offset") "partition", "offset", value, TRY(decode(value)) AS s
  FROM topic_log WHERE topic = 'app_events'
), j AS (
  SELECT *, CASE WHEN s IS NOT NULL AND json_valid(s) AND json_type(TRY_CAST(s AS JSON)) = 'OBJECT'
                  AND rtrim(s, E' \\t\\n\\r') LIKE '%}' THEN TRY_CAST(s AS JSON) END AS j FROM r
), h AS (
  SELECT "partition", "offset", value,
    CASE WHEN json_type(j, '$.account_id') = 'VARCHAR' THEN
           list_reduce(list_prepend(0::BIGINT, [unicode(c)::BIGINT FOR c IN string_split(j->>'$.account_id', '')]),
                       lambda h, u: (h * 31 + u) % 4294967296)
         WHEN json_type(j, '$.account_id') IN ('BIGINT', 'UBIGINT')
              AND TRY_CAST(j->>'$.account_id' AS BIGINT) BETWEEN -2147483648 AND 2147483647
           THEN TRY_CAST(j->>'$.account_id' AS BIGINT) END AS u,
    json_type(j, '$.account_id') = 'VARCHAR' AS is_text
  FROM j
)
SELECT "partition", "offset",
  abs((CASE WHEN is_text AND u >= 2147483648 THEN u - 4294967296 ELSE u END) % 6)::INTEGER AS out_partition, value
FROM h
"""

ACCOUNT_DAILY_RETENTION_SQL = f"""
WITH a AS (
  SELECT DISTINCT account_id, CAST(floor(c_time / 86400.0) AS INTEGER) AS day FROM ({APP_EVENTS_DECODE_SQL}) e
  WHERE account_id IS NOT NULL AND c_time BETWEEN -62135596800 AND 253402300799
), f AS (
  SELECT account_id, min(day) AS first FROM a GROUP BY 1
), n AS (
  SELECT first, count(*) AS cohort_size FROM f GROUP BY 1
)
SELECT DATE '1970-01-01' + first AS cohort_day, day - first AS day_number, count(*) AS accounts, any_value(cohort_size) AS cohort_size,
  count(*) / any_value(cohort_size) AS share
FROM a JOIN f USING (account_id) JOIN n USING (first) GROUP BY first, day
"""
