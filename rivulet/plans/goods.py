"""Jobs over the goods-order topics and the goods dimension.

``goods_orders_a`` and ``goods_orders_b`` carry ``id goods_id goods_count
price_total`` text.  The goods dimension has one row per ``(goods_id, dt)``
snapshot, ``dt = 1`` being current; Spark broadcasts it as long as its bytes
stay below ``spark.sql.autoBroadcastJoinThreshold``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.operators.ranking import top_n
from rivulet.operators.windows import cumulative_windows
from rivulet.plans.common import table
from rivulet.session import use_utc
from rivulet.sources.payloads import with_goods_fields
from rivulet.sources.topic import distinct_records, topic_records

TOPIC_A = "goods_orders_a"
TOPIC_B = "goods_orders_b"
CURRENT_DT = 1
GOODS_COLUMNS = ["id", "goods_id", "goods_count", "price_total"]


def goods_facts(spark: SparkSession, root: str, topics: list[str]) -> DataFrame:
    """Distinct, valid goods-order records of ``topics``.

    Copies are collapsed after parsing, so only parsed fields are shuffled and
    filters on them run before the shuffle.
    """
    records = topic_records(spark, root, topics, distinct=False, columns=["timestamp", "value"])
    return distinct_records(with_goods_fields(records).where("valid").drop("valid", "value"))


def current_goods(spark: SparkSession, root: str) -> DataFrame:
    """The goods dimension as it stands now (``dt = 1``)."""
    return table(spark, root, "goods").where(F.col("dt") == CURRENT_DT).select("goods_id", "goods_name")


def goods_count_sums(spark: SparkSession, root: str) -> DataFrame:
    """Total ordered count and number of valid records per goods id, both topics."""
    use_utc(spark)
    facts = goods_facts(spark, root, [TOPIC_A, TOPIC_B])
    return facts.groupBy("goods_id").agg(
        F.sum("goods_count").cast("bigint").alias("goods_count"), F.count(F.lit(1)).alias("orders")
    )


def large_goods_orders(spark: SparkSession, root: str) -> DataFrame:
    """Valid goods-order records buying at least eight items."""
    use_utc(spark)
    facts = goods_facts(spark, root, [TOPIC_A, TOPIC_B])
    return facts.where(F.col("goods_count") >= 8).select(
        "topic", "partition", "offset", *GOODS_COLUMNS
    )


def enrich_with_goods(facts: DataFrame, goods: DataFrame) -> DataFrame:
    """Inner join on goods_id: one row per (fact, goods row), facts without a match dropped."""
    return facts.join(goods, "goods_id")


def goods_orders_snapshot_join(spark: SparkSession, root: str) -> DataFrame:
    """goods_orders_a facts joined to every goods snapshot row of their goods id."""
    use_utc(spark)
    facts = goods_facts(spark, root, [TOPIC_A])
    goods = table(spark, root, "goods").select("goods_id", "goods_name", "dt")
    joined = enrich_with_goods(facts, goods)
    return joined.select(
        "partition", "offset", "dt", "id", "goods_id", "goods_name", "goods_count", "price_total"
    )


def goods_orders_lookup_join(spark: SparkSession, root: str) -> DataFrame:
    """Facts enriched from the dimension as it stands when they are processed.

    In a batch run the dimension is read when the job runs, so this equals the
    snapshot join; the streaming form re-reads it for every micro-batch.
    """
    return goods_orders_snapshot_join(spark, root)


def goods_messages(joined: DataFrame) -> DataFrame:
    """Joined rows as space-separated messages ``id goods_id name count total``."""
    text = F.concat_ws(
        " ",
        F.col("id").cast("string"),
        F.col("goods_id").cast("string"),
        F.coalesce(F.col("goods_name"), F.lit("null")),
        F.col("goods_count").cast("string"),
        F.col("price_total").cast("string"),
    )
    return joined.select(F.lit(None).cast("binary").alias("key"), text.cast("binary").alias("value"))


def goods_hourly_top_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Top three goods by revenue in every hour, both topics, current goods names.

    Facts are summed per (hour, goods_id) before the dimension join, so the
    join and the ranking see one row per goods and hour.
    """
    use_utc(spark)
    facts = goods_facts(spark, root, [TOPIC_A, TOPIC_B])
    hourly = facts.groupBy(F.window("timestamp", "1 hour").start.alias("window_start"), "goods_id").agg(
        F.sum("price_total").alias("revenue"), F.sum("goods_count").alias("items")
    )
    named = enrich_with_goods(hourly, current_goods(spark, root)).groupBy(
        "window_start", "goods_id", "goods_name"
    ).agg(F.sum("revenue").alias("revenue"), F.sum("items").cast("bigint").alias("items"))
    ranked = top_n(
        named, ["window_start"], [F.col("revenue").desc(), F.col("goods_id").asc()], 3
    )
    return ranked.select(
        "window_start", F.col("rn").cast("int").alias("rn"), "goods_id", "goods_name", "revenue", "items"
    )


def goods_day_to_date(facts: DataFrame, goods: DataFrame) -> DataFrame:
    """Day-to-date goods counts and amounts per (id, goods_id, goods_name), every minute."""
    return day_to_date_totals(enrich_with_goods(facts, goods))


def day_to_date_totals(enriched: DataFrame) -> DataFrame:
    """Per-minute day-to-date totals of facts already carrying their goods_name."""
    totals = cumulative_windows(
        enriched,
        keys=["id", "goods_id", "goods_name"],
        time_col="timestamp",
        step_seconds=60,
        period_seconds=86_400,
        sums=[("goods_count", "goods_count"), ("price_total", "price_total")],
    )
    return totals.select(
        "id",
        "goods_id",
        "goods_name",
        "window_start",
        "window_end",
        F.col("goods_count").cast("bigint").alias("goods_count"),
        "price_total",
    )


def goods_cumulative_totals(spark: SparkSession, root: str) -> DataFrame:
    """Day-to-date per-minute totals of goods_orders_a per order and goods."""
    use_utc(spark)
    return goods_day_to_date(goods_facts(spark, root, [TOPIC_A]), current_goods(spark, root))


def goods_union_cumulative_totals(spark: SparkSession, root: str) -> DataFrame:
    """Day-to-date per-minute totals over both goods topics merged.

    The merge keeps every record of both topics (equal payloads in the two
    topics both count); one scan of both topics gives exactly that, with one
    de-duplication shuffle instead of one per topic.
    """
    use_utc(spark)
    return goods_day_to_date(goods_facts(spark, root, [TOPIC_A, TOPIC_B]), current_goods(spark, root))


_GOODS_FACTS_SQL = """
SELECT DISTINCT ON (topic, "partition", "offset") topic, "partition", "offset", "timestamp",
  TRY_CAST(string_split(decode(value), ' ')[1] AS BIGINT) AS id,
  TRY_CAST(string_split(decode(value), ' ')[2] AS INTEGER) AS goods_id,
  TRY_CAST(string_split(decode(value), ' ')[3] AS INTEGER) AS goods_count,
  TRY_CAST(string_split(decode(value), ' ')[4] AS DOUBLE) AS price_total
FROM topic_log
WHERE topic IN ({topics}) AND value IS NOT NULL
  AND regexp_full_match(decode(value),
        '[+-]?[0-9]+ [+-]?[0-9]+ [+-]?[0-9]+ [+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)')
  AND TRY_CAST(string_split(decode(value), ' ')[1] AS BIGINT) IS NOT NULL
  AND TRY_CAST(string_split(decode(value), ' ')[2] AS INTEGER) IS NOT NULL
  AND TRY_CAST(string_split(decode(value), ' ')[3] AS INTEGER) IS NOT NULL
"""
VALID_GOODS_ORDERS_SQL = _BOTH = _GOODS_FACTS_SQL.format(topics="'goods_orders_a', 'goods_orders_b'")
_A = _GOODS_FACTS_SQL.format(topics="'goods_orders_a'")

GOODS_COUNT_SUMS_SQL = f"""
SELECT goods_id, sum(goods_count)::BIGINT AS goods_count, count(*) AS orders FROM ({_BOTH}) GROUP BY goods_id
"""

LARGE_GOODS_ORDERS_SQL = f"""
SELECT topic, "partition", "offset", id, goods_id, goods_count, price_total FROM ({_BOTH}) WHERE goods_count >= 8
"""

GOODS_ORDERS_SNAPSHOT_JOIN_SQL = f"""
SELECT f."partition", f."offset", g.dt, f.id, f.goods_id, g.goods_name, f.goods_count, f.price_total
FROM ({_A}) f JOIN goods g ON g.goods_id = f.goods_id
"""

GOODS_ORDERS_LOOKUP_JOIN_SQL = GOODS_ORDERS_SNAPSHOT_JOIN_SQL

GOODS_HOURLY_TOP_REVENUE_SQL = f"""
WITH j AS (
  SELECT time_bucket(INTERVAL 1 HOUR, timezone('UTC', f."timestamp")) AS window_start,
         f.goods_id, g.goods_name, f.price_total, f.goods_count
  FROM ({_BOTH}) f JOIN goods g ON g.goods_id = f.goods_id AND g.dt = 1
), a AS (
  SELECT window_start, goods_id, goods_name, sum(price_total) AS revenue, sum(goods_count)::BIGINT AS items
  FROM j GROUP BY ALL
)
SELECT window_start, rn::INTEGER AS rn, goods_id, goods_name, revenue, items FROM (
  SELECT *, row_number() OVER (PARTITION BY window_start ORDER BY revenue DESC, goods_id) AS rn FROM a
) WHERE rn <= 3
"""

_CUMULATIVE_SQL = """
WITH j AS (
  SELECT f.id, f.goods_id, g.goods_name, timezone('UTC', f."timestamp") AS t, f.goods_count, f.price_total
  FROM ({facts}) f JOIN goods g ON g.goods_id = f.goods_id AND g.dt = 1
), firsts AS (
  SELECT id, goods_id, goods_name, date_trunc('day', t) AS d, min(date_diff('minute', date_trunc('day', t), t)) AS m0
  FROM j GROUP BY ALL
), w AS (
  SELECT id, goods_id, goods_name, d + INTERVAL (k) MINUTE AS window_end, d
  FROM firsts, range(1, 1441) r(k) WHERE k > m0
)
SELECT w.id, w.goods_id, w.goods_name, w.d AS window_start, w.window_end,
  sum(j.goods_count)::BIGINT AS goods_count, sum(j.price_total) AS price_total
FROM w JOIN j ON j.id = w.id AND j.goods_id = w.goods_id AND j.goods_name IS NOT DISTINCT FROM w.goods_name
  AND j.t >= w.d AND j.t < w.window_end
GROUP BY ALL
"""

GOODS_CUMULATIVE_TOTALS_SQL = _CUMULATIVE_SQL.format(facts=_A)
GOODS_UNION_CUMULATIVE_TOTALS_SQL = _CUMULATIVE_SQL.format(facts=_BOTH)
