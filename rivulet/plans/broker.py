"""Jobs over raw broker records: relaying, word lines, reading from a time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.functions.hashing import partition_for_key
from rivulet.session import use_utc
from rivulet.sources.payloads import split_drop_trailing_empty
from rivulet.sources.topic import records_from_time, topic_records, utf8_text

RELAY_TOPICS = ["app_events", "order_info"]
RELAY_PREFIX = "relay-"
RELAY_PARTITIONS = 6
WORD_TOPIC = "word_lines"
ORDER_FLOW = "order_flow"
READ_FROM = "2024-03-07 00:00:00"


def relay_route(records: DataFrame, prefix: str = RELAY_PREFIX, n: int = RELAY_PARTITIONS) -> DataFrame:
    """Each record's output topic ``prefix + UPPER(topic)`` and partition from its key's hash."""
    return records.select(
        "topic",
        "partition",
        "offset",
        F.concat(F.lit(prefix), F.upper("topic")).alias("out_topic"),
        "key",
        "value",
        partition_for_key(utf8_text("key"), n).alias("out_partition"),
    )


def relay_messages(records: DataFrame, prefix: str = RELAY_PREFIX, n: int = RELAY_PARTITIONS) -> DataFrame:
    """Records as broker-sink rows: ``topic`` (the output topic), ``partition``, ``key``, ``value``.

    A broker writer (``format("kafka")``) routes each row to its topic and
    partition; it works the same on a stream of several source topics.
    """
    routed = relay_route(records, prefix, n)
    return routed.select(
        F.col("out_topic").alias("topic"), F.col("out_partition").alias("partition"), "key", "value"
    )


def topic_relay_route(spark: SparkSession, root: str) -> DataFrame:
    """Relay app_events and order_info records to per-source topics, keyed partitions."""
    use_utc(spark)
    return relay_route(topic_records(spark, root, RELAY_TOPICS, columns=["key", "value"]))


def word_pairs_w2(spark: SparkSession, records: DataFrame) -> DataFrame:
    """First two comma fields joined by a bar plus '-w2', as chained named steps."""
    return spark.sql(
        """
        WITH lines AS (
          SELECT `partition`, `offset`, make_valid_utf8(CAST(value AS STRING)) AS line FROM {records}
        ), fields AS (
          SELECT `partition`, `offset`, split(line, ',', -1) AS f FROM lines
        ), pairs AS (
          SELECT `partition`, `offset`, get(f, 0) AS s1, get(f, 1) AS s2 FROM fields
        )
        SELECT `partition`, `offset`, concat(s1, '|', s2, '-w2') AS w2 FROM pairs
        """,
        records=records,
    )


def word_pair_cte_concat(spark: SparkSession, root: str) -> DataFrame:
    """Join the first two fields of each word line by a bar with a '-w2' suffix."""
    use_utc(spark)
    return word_pairs_w2(spark, topic_records(spark, root, [WORD_TOPIC], columns=["value"]))


def word_pairs(records: DataFrame) -> DataFrame:
    """Lower-cased ``(field, value)`` pairs of word lines with a ``valid`` flag.

    Lines with fewer than two fields after dropping trailing empty ones are
    not valid (rejected).
    """
    parts = split_drop_trailing_empty(F.lower(utf8_text("value")))
    return records.select(
        "topic",
        "partition",
        "offset",
        "timestamp",
        "value",
        F.coalesce(F.size(parts) >= 2, F.lit(False)).alias("valid"),
        F.get(parts, 0).alias("field"),
        F.get(parts, 1).alias("pair_value"),
    )


def latest_pairs(pairs: DataFrame) -> DataFrame:
    """One entry per field: the value of its latest record (timestamp, partition, offset)."""
    return (
        pairs.where("valid")
        .groupBy("field")
        .agg(F.max_by("pair_value", F.struct("timestamp", "partition", "offset")).alias("value"))
    )


def word_pairs_to_kv_hash(spark: SparkSession, root: str) -> DataFrame:
    """The key-value hash built from word-line pairs, latest write per field winning.

    Copies of a record change nothing in a latest-wins aggregate, so the
    records are not de-duplicated first.
    """
    use_utc(spark)
    return latest_pairs(word_pairs(topic_records(spark, root, [WORD_TOPIC], distinct=False)))


def topic_values_from_time(spark: SparkSession, root: str, start: str = READ_FROM) -> DataFrame:
    """order_flow values as text, per partition from the first offset stamped >= start."""
    use_utc(spark)
    records = topic_records(spark, root, [ORDER_FLOW], distinct=False, columns=["timestamp", "value"])
    started = records_from_time(records, start).distinct()
    return started.select("partition", "offset", utf8_text("value").alias("value"))


TOPIC_RELAY_ROUTE_SQL = """
WITH RECURSIVE r AS (
  SELECT DISTINCT ON (topic, "partition", "offset") topic, "partition", "offset", key, value
  FROM topic_log WHERE topic IN ('app_events', 'order_info')
)
SELECT topic, "partition", "offset", 'relay-' || upper(topic) AS out_topic, key, value,
  CASE WHEN key IS NULL THEN NULL ELSE abs(
    (list_reduce(list_prepend(0::BIGINT, [unicode(c)::BIGINT FOR c IN string_split(decode(key), '')]),
                 lambda h, u: (h * 31 + u) % 4294967296)
     - CASE WHEN list_reduce(list_prepend(0::BIGINT, [unicode(c)::BIGINT FOR c IN string_split(decode(key), '')]),
                 lambda h, u: (h * 31 + u) % 4294967296) >= 2147483648 THEN 4294967296 ELSE 0 END) % 6)::INTEGER END
  AS out_partition
FROM r
"""

WORD_PAIR_CTE_CONCAT_SQL = """
WITH r AS (
  SELECT DISTINCT ON (topic, "partition", "offset") "partition", "offset", decode(value) AS s
  FROM topic_log WHERE topic = 'word_lines'
)
SELECT "partition", "offset",
  CASE WHEN len(string_split(s, ',')) >= 2
       THEN string_split(s, ',')[1] || '|' || string_split(s, ',')[2] || '-w2' END AS w2
FROM r
"""

WORD_PAIRS_TO_KV_HASH_SQL = """
WITH r AS (
  SELECT "timestamp", "partition", "offset", lower(decode(value)) AS s
  FROM topic_log WHERE topic = 'word_lines' AND value IS NOT NULL
), p AS (
  SELECT *, string_split(regexp_replace(s, ',+$', ''), ',') AS parts FROM r
  WHERE regexp_replace(s, ',+$', '') <> ''
)
SELECT parts[1] AS field, arg_max(parts[2], ("timestamp", "partition", "offset")) AS value
FROM p WHERE len(parts) >= 2 GROUP BY parts[1]
"""

TOPIC_VALUES_FROM_TIME_SQL = """
WITH r AS (
  SELECT DISTINCT ON ("partition", "offset") "partition", "offset", "timestamp", value
  FROM topic_log WHERE topic = 'order_flow'
), s AS (
  SELECT "partition", min("offset") AS start FROM r
  WHERE "timestamp" >= TIMESTAMPTZ '2024-03-07 00:00:00+00' GROUP BY "partition"
)
SELECT r."partition", r."offset", decode(r.value) AS value
FROM r JOIN s ON r."partition" = s."partition" AND r."offset" >= s.start
"""
