"""A daily report on the records of every topic: how many came, came again, were empty, malformed or late."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.operators.ordered import max_before
from rivulet.plans import app_events, broker, goods, nested, order_flow
from rivulet.plans.common import table
from rivulet.sources.payloads import json_object, parse_goods_line, parse_order_line, split_drop_trailing_empty
from rivulet.sources.topic import RECORD_ID, utf8_text

LATE_MICROS = 60 * 1_000_000


def malformed(topic: Column, value: Column) -> Column:
    """Whether a value that is not null does not parse as its topic's records do; any value of other topics is fine."""
    return F.coalesce(
        F.when(value.isNull(), False)
        .when(topic == order_flow.ORDER_FLOW, ~parse_order_line(value)["valid"])
        .when(topic.isin(goods.TOPIC_A, goods.TOPIC_B), ~parse_goods_line(value)["valid"])
        .when(topic.isin(app_events.TOPIC, nested.TOPIC), json_object(value).isNull())
        .when(topic == broker.WORD_TOPIC, F.size(split_drop_trailing_empty(utf8_text(value))) < 2)
        .when(topic == order_flow.ORDER_INFO, order_flow.order_id_key().isNull()),
        F.lit(False),
    )


def daily_quality(records: DataFrame) -> DataFrame:
    """Counts per topic and UTC day of the records' timestamps; only ``redelivered`` counts copies.

    A record is late if one with a smaller offset in its partition is stamped over a minute later.
    """
    checked = records.select(
        *RECORD_ID,
        F.unix_micros("timestamp").alias("micros"),
        F.col("value").isNull().alias("empty"),
        malformed(F.col("topic"), F.col("value")).alias("malformed"),
    )
    distinct = checked.groupBy(*checked.columns).agg(F.count(F.lit(1)).alias("deliveries"))
    known = max_before(distinct, "offset", F.col("micros"), "latest", keys=["topic", "partition"], bounds_source=records)
    return known.groupBy("topic", F.to_date(F.timestamp_micros("micros")).alias("day")).agg(
        F.count(F.lit(1)).alias("records"),
        F.sum(F.col("deliveries") - 1).alias("redelivered"),
        F.count_if("empty").alias("null_values"),
        F.count_if("malformed").alias("malformed"),
        F.count_if(F.col("latest") - F.col("micros") > LATE_MICROS).alias("late"),
    )


def topic_daily_quality(spark: SparkSession, root: str) -> DataFrame:
    """Records, copies, empty, malformed and late records of every topic and day."""
    return daily_quality(table(spark, root, "topic_log"))


TOPIC_DAILY_QUALITY_SQL = f"""
WITH r AS (
  SELECT topic, "partition", "offset", any_value("timestamp") AS t, any_value(key) AS key, any_value(value) AS value, count(*) AS n
  FROM topic_log GROUP BY 1, 2, 3
), good AS (
  SELECT 'order_flow' AS topic, "partition", "offset" FROM ({order_flow.ORDERS_TOPIC_TO_TABLE_SQL})
  UNION ALL SELECT topic, "partition", "offset" FROM ({goods.VALID_GOODS_ORDERS_SQL})
  UNION ALL SELECT 'app_events', "partition", "offset" FROM ({app_events.APP_EVENTS_DYNAMIC_JSON_SQL}) WHERE valid
  UNION ALL SELECT 'nested_events', "partition", "offset" FROM ({nested.NESTED_EVENTS_DECODE_SQL})
  UNION ALL SELECT topic, "partition", "offset" FROM r WHERE topic = 'word_lines'
    AND regexp_matches(TRY(decode(value)), '^[^,]*,.*[^,]', 's')
  UNION ALL SELECT topic, "partition", "offset" FROM r WHERE topic = 'order_info'
    AND regexp_full_match(TRY(decode(key)), '[+-]?[0-9]+') AND TRY_CAST(TRY(decode(key)) AS BIGINT) IS NOT NULL
), c AS (
  SELECT r.*, good.topic IS NULL AS bad,
    max(t) OVER (PARTITION BY r.topic, r."partition" ORDER BY r."offset" ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS latest
  FROM r LEFT JOIN good ON good.topic = r.topic AND good."partition" = r."partition" AND good."offset" = r."offset"
)
SELECT topic, CAST(timezone('UTC', t) AS DATE) AS day, count(*) AS records, sum(n - 1)::BIGINT AS redelivered,
  count(*) FILTER (WHERE value IS NULL) AS null_values, count(*) FILTER (WHERE value IS NOT NULL AND bad) AS malformed,
  count(*) FILTER (WHERE t < latest - INTERVAL 1 MINUTE) AS late
FROM c GROUP BY 1, 2
"""
