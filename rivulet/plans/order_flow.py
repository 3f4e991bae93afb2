"""Jobs over the ``order_flow`` and ``order_info`` topics.

``order_flow`` carries order facts as ``id product_count one_price`` text;
``order_info`` is an upsert log of order versions keyed by the order id, where
a null value deletes the order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.functions.time import minute_label
from rivulet.operators.joins import asof_join
from rivulet.operators.ordered import with_neighbours
from rivulet.operators.ranking import keep_last
from rivulet.session import use_utc
from rivulet.sources.payloads import split_user_source, with_order_fields
from rivulet.sources.topic import compact_upsert_log, distinct_records, topic_records, utf8_text

ORDER_FLOW = "order_flow"
ORDER_INFO = "order_info"


def parsed_orders(records: DataFrame) -> DataFrame:
    """order_flow envelopes with parsed fields and a ``valid`` flag."""
    return with_order_fields(records)


def valid_orders(spark: SparkSession, root: str) -> DataFrame:
    """Distinct, valid order_flow records with their broker time.

    Copies are collapsed after parsing, so only parsed fields are shuffled.
    """
    records = topic_records(spark, root, [ORDER_FLOW], distinct=False, columns=["timestamp", "value"])
    valid = parsed_orders(records).where("valid")
    return distinct_records(valid.select("partition", "offset", "timestamp", "id", "product_count", "one_price"))


def rejected_orders(records: DataFrame) -> DataFrame:
    """order_flow envelopes that do not parse, kept with their record ids."""
    return parsed_orders(records).where(~F.col("valid")).select("topic", "partition", "offset", "value")


def order_flow_rejects(spark: SparkSession, root: str) -> DataFrame:
    """order_flow records set aside by the order table job: ``partition, offset, value``.

    With the valid rows they make up every distinct order_flow record.
    """
    use_utc(spark)
    records = topic_records(spark, root, [ORDER_FLOW], columns=["value"])
    return rejected_orders(records).select("partition", "offset", "value")


def orders_topic_to_table(spark: SparkSession, root: str) -> DataFrame:
    """Valid order_flow rows as appended to the order table."""
    use_utc(spark)
    return valid_orders(spark, root).select("partition", "offset", "id", "product_count", "one_price")


def minute_partition_rows(orders: DataFrame) -> DataFrame:
    """Order rows with their ``minute`` (UTC, broker time) and ``order_id`` partition columns."""
    return orders.select(
        "product_count",
        "one_price",
        minute_label(F.col("timestamp")).alias("minute"),
        F.col("id").alias("order_id"),
    )


def orders_topic_to_minute_partitions(spark: SparkSession, root: str) -> DataFrame:
    """Contents of the order table partitioned by broker-time minute and order id."""
    use_utc(spark)
    return minute_partition_rows(valid_orders(spark, root))


def order_id_key(key_col: str = "key"):
    """The record key as an order id: UTF-8 decimal text, else null."""
    text = utf8_text(key_col)
    return F.when(text.rlike(r"^[+-]?[0-9]+\z"), text).try_cast("bigint")


def order_info_compacted(spark: SparkSession, root: str) -> DataFrame:
    """The current order_info table: last record per id wins, null values delete."""
    use_utc(spark)
    records = topic_records(spark, root, [ORDER_INFO], distinct=False)
    current = compact_upsert_log(records, order_id_key(), "id")
    user_name, order_source = split_user_source(utf8_text("value"))
    return current.select(
        "id",
        user_name.alias("user_name"),
        order_source.alias("order_source"),
        F.col("timestamp").alias("update_time"),
    )


def order_versions(spark: SparkSession, root: str) -> DataFrame:
    """order_info records as versions: id, time, tie-breaks, payload and delete flag.

    Copies of a record are harmless to an as-of lookup, so no de-duplication.
    """
    records = topic_records(spark, root, [ORDER_INFO], distinct=False)
    user_name, order_source = split_user_source(utf8_text("value"))
    return records.select(
        order_id_key().alias("id"),
        F.col("timestamp").alias("update_time"),
        "partition",
        "offset",
        user_name.alias("user_name"),
        order_source.alias("order_source"),
        F.col("value").isNull().alias("deleted"),
    ).where(F.col("id").isNotNull())


def version_history(versions: DataFrame) -> DataFrame:
    """From when to when each order had which user and source; ``valid_to`` is null for what still holds.

    Versions that change nothing lengthen the row before them, and a delete ends it.  Of
    versions at one time, that with the largest partition, then offset, counts.
    """
    fields = ["user_name", "order_source", "deleted"]
    latest = versions.groupBy("id", F.unix_micros("update_time").alias("micros")).agg(
        F.max_by(F.struct(*fields), F.struct("partition", "offset")).alias("version")
    )
    same = F.col("previous").eqNullSafe(F.col("version"))
    times = versions.select("id", F.unix_micros("update_time").alias("micros"))
    near = with_neighbours(latest, ["id"], "micros", [], F.col("version"), bounds_source=times)
    changes = near.where(~same).select(latest.columns)
    return (
        with_neighbours(changes, ["id"], "micros", [], F.struct("micros"), bounds_source=times)
        .where(~F.col("version.deleted"))
        .select(
            "id",
            F.timestamp_micros("micros").alias("valid_from"),
            F.timestamp_micros("next.micros").alias("valid_to"),
            "version.user_name",
            "version.order_source",
        )
    )


def order_info_history(spark: SparkSession, root: str) -> DataFrame:
    """The upsert log of order versions as a history table."""
    use_utc(spark)
    return version_history(order_versions(spark, root))


def record_times(spark: SparkSession, root: str) -> DataFrame:
    """Record times of both order topics: one pruned column, for bucket bounds."""
    records = topic_records(spark, root, [ORDER_FLOW, ORDER_INFO], distinct=False, columns=["timestamp"])
    return records.select(F.col("timestamp").alias("_t"))


def enrich_orders(orders: DataFrame, versions: DataFrame, time_sample: DataFrame | None = None) -> DataFrame:
    """Orders with the version in force at their broker time, and total_price.

    ``time_sample`` (column ``_t``) sets the as-of join's time buckets.
    """
    enriched = asof_join(
        orders,
        versions,
        key="id",
        fact_time="timestamp",
        version_time="update_time",
        version_cols=["user_name", "order_source"],
        version_order=["partition", "offset"],
        deleted_col="deleted",
        time_sample=time_sample,
    )
    return enriched.withColumn("total_price", F.col("product_count") * F.col("one_price"))


def order_flow_asof_enrich(spark: SparkSession, root: str) -> DataFrame:
    """Final contents of the order table upserted by id with as-of enriched facts.

    Only each id's latest fact survives the upsert, so facts are reduced to
    one per id before the as-of join.
    """
    use_utc(spark)
    latest = keep_last(
        valid_orders(spark, root), ["id"], [F.col("timestamp"), F.col("partition"), F.col("offset")]
    )
    return enrich_orders(latest, order_versions(spark, root), record_times(spark, root)).select(
        "id", "user_name", "order_source", "product_count", "one_price", "total_price"
    )


def order_flow_daily_revenue_by_source(spark: SparkSession, root: str) -> DataFrame:
    """Daily order count and revenue per order source in force at each order's time."""
    use_utc(spark)
    enriched = enrich_orders(valid_orders(spark, root), order_versions(spark, root), record_times(spark, root))
    return enriched.groupBy(F.to_date("timestamp").alias("day"), "order_source").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("total_price").alias("revenue")
    )


_VALID_ORDERS_SQL = """
SELECT DISTINCT ON ("partition", "offset") "partition", "offset", "timestamp",
  TRY_CAST(string_split(decode(value), ' ')[1] AS BIGINT) AS id,
  TRY_CAST(string_split(decode(value), ' ')[2] AS INTEGER) AS product_count,
  TRY_CAST(string_split(decode(value), ' ')[3] AS DOUBLE) AS one_price
FROM topic_log
WHERE topic = 'order_flow' AND value IS NOT NULL
  AND regexp_full_match(decode(value), '[+-]?[0-9]+ [+-]?[0-9]+ [+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)')
  AND TRY_CAST(string_split(decode(value), ' ')[1] AS BIGINT) IS NOT NULL
  AND TRY_CAST(string_split(decode(value), ' ')[2] AS INTEGER) IS NOT NULL
"""

ORDERS_TOPIC_TO_TABLE_SQL = f"""
SELECT "partition", "offset", id, product_count, one_price FROM ({_VALID_ORDERS_SQL})
"""

ORDERS_TOPIC_TO_MINUTE_PARTITIONS_SQL = f"""
SELECT product_count, one_price, strftime(timezone('UTC', "timestamp"), '%Y-%m-%d_%H:%M') AS minute,
  id AS order_id FROM ({_VALID_ORDERS_SQL})
"""

_VERSIONS_SQL = """
SELECT TRY_CAST(decode(key) AS BIGINT) AS id, "timestamp" AS update_time, "partition", "offset",
  string_split(decode(value), ' ')[1] AS user_name,
  CASE WHEN len(string_split(decode(value), ' ')) >= 2 THEN string_split(decode(value), ' ')[2] END
    AS order_source,
  value IS NULL AS deleted
FROM topic_log
WHERE topic = 'order_info' AND key IS NOT NULL AND regexp_full_match(decode(key), '[+-]?[0-9]+')
"""

ORDER_INFO_HISTORY_SQL = f"""
WITH v AS (
  SELECT DISTINCT ON (id, update_time) * FROM ({_VERSIONS_SQL}) ORDER BY id, update_time, "partition" DESC, "offset" DESC
), c AS (
  SELECT *, row_number() OVER w = 1 OR deleted <> lag(deleted) OVER w OR user_name IS DISTINCT FROM lag(user_name) OVER w
    OR order_source IS DISTINCT FROM lag(order_source) OVER w AS changed
  FROM v WINDOW w AS (PARTITION BY id ORDER BY update_time)
), h AS (
  SELECT *, lead(update_time) OVER (PARTITION BY id ORDER BY update_time) AS ends FROM c WHERE changed
)
SELECT id, timezone('UTC', update_time) AS valid_from, timezone('UTC', ends) AS valid_to, user_name, order_source
FROM h WHERE NOT deleted
"""

ORDER_INFO_COMPACTED_SQL = f"""
WITH v AS ({_VERSIONS_SQL}),
last_in_partition AS (
  SELECT * FROM v QUALIFY row_number() OVER (PARTITION BY id, "partition" ORDER BY "offset" DESC) = 1
),
last AS (
  SELECT * FROM last_in_partition
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY update_time DESC, "partition" DESC) = 1
)
SELECT id, user_name, order_source, timezone('UTC', update_time) AS update_time FROM last WHERE NOT deleted
"""

_ENRICHED_SQL = f"""
WITH f AS ({_VALID_ORDERS_SQL}), v AS ({_VERSIONS_SQL}),
m AS (
  SELECT f.*, v.user_name, v.order_source, v.deleted,
    row_number() OVER (PARTITION BY f."partition", f."offset"
                       ORDER BY v.update_time DESC NULLS LAST, v."partition" DESC, v."offset" DESC) AS rk
  FROM f LEFT JOIN v ON v.id = f.id AND v.update_time <= f."timestamp"
)
SELECT "partition", "offset", "timestamp", id, product_count, one_price,
  CASE WHEN NOT coalesce(deleted, true) THEN user_name END AS user_name,
  CASE WHEN NOT coalesce(deleted, true) THEN order_source END AS order_source,
  product_count * one_price AS total_price
FROM m WHERE rk = 1
"""

ORDER_FLOW_ASOF_ENRICH_SQL = f"""
WITH e AS ({_ENRICHED_SQL})
SELECT id, user_name, order_source, product_count, one_price, total_price FROM e
QUALIFY row_number() OVER (PARTITION BY id ORDER BY "timestamp" DESC, "partition" DESC, "offset" DESC) = 1
"""

ORDER_FLOW_DAILY_REVENUE_BY_SOURCE_SQL = f"""
WITH e AS ({_ENRICHED_SQL})
SELECT CAST(timezone('UTC', "timestamp") AS DATE) AS day, order_source, count(*) AS orders,
  sum(total_price) AS revenue
FROM e GROUP BY ALL
"""

ORDER_FLOW_REJECTS_SQL = f"""
WITH r AS (SELECT DISTINCT "partition", "offset", value FROM topic_log WHERE topic = 'order_flow')
SELECT r."partition", r."offset", r.value FROM r
ANTI JOIN ({_VALID_ORDERS_SQL}) v ON v."partition" = r."partition" AND v."offset" = r."offset"
"""
