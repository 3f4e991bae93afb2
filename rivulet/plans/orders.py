"""Jobs over the order event log and over shop orders with their shipments."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.functions.time import whole_days_between
from rivulet.operators.joins import interval_join
from rivulet.plans.common import table
from rivulet.sources.payloads import parse_order_event_line

PAY_TIMEOUT_SECONDS = 900
INTERVAL_DAYS = 3

# Order outcomes.
PAID = "paid"
PAID_LATE = "paid_late"
PAID_WITHOUT_CREATE = "paid_without_create"
TIMEOUT = "timeout"


def parse_order_events(lines: DataFrame) -> DataFrame:
    """Order log lines with parsed fields and a ``valid`` flag."""
    return lines.withColumn("_e", parse_order_event_line(F.col("line"))).select(
        "line", "_e.valid", "_e.order_id", "_e.event_type", "_e.tx_id", "_e.time"
    )


def rejected_order_lines(lines: DataFrame) -> DataFrame:
    """Order log lines that do not parse: column ``line``."""
    return parse_order_events(lines).where(~F.col("valid")).select("line")


def order_status(created: Column, paid: Column, timeout: int) -> Column:
    """The outcome of an order created and paid at these times, either of which may be null.

    Times may be any 64-bit integers, so they are compared with room to spare.
    """
    deadline = created.cast("decimal(20,0)") + timeout
    return (
        F.when(paid.cast("decimal(20,0)") < deadline, PAID)
        .when(created.isNotNull() & paid.isNotNull(), PAID_LATE)
        .when(paid.isNotNull(), PAID_WITHOUT_CREATE)
        .otherwise(TIMEOUT)
    )


def classify_orders(events: DataFrame, timeout_seconds: int = PAY_TIMEOUT_SECONDS) -> DataFrame:
    """Outcome per order from its earliest create and earliest pay.

    Without timers firing mid-stream (a batch run over the whole log), an
    order is ``paid`` when paid strictly before create + timeout,
    ``paid_late`` when paid at or after it, ``paid_without_create`` when
    there is no create and ``timeout`` when there is no pay.  Repeated lines
    change nothing.  One combined aggregate per order: a hot order never
    gathers its lines in one task.
    """
    typed = events.where(F.col("valid") & F.col("event_type").isin("create", "pay"))
    per_order = typed.groupBy("order_id").agg(
        F.min(F.when(F.col("event_type") == "create", F.col("time"))).alias("c"),
        F.min(F.when(F.col("event_type") == "pay", F.col("time"))).alias("p"),
    )
    return per_order.select("order_id", order_status(F.col("c"), F.col("p"), timeout_seconds).alias("status"))


def order_pay_timeout(spark: SparkSession, root: str) -> DataFrame:
    """Each order classified as paid, paid late, paid without create, or timed out."""
    return classify_orders(parse_order_events(table(spark, root, "order_log")))


def order_pay_timeout_stream_timers(spark: SparkSession, root: str) -> DataFrame:
    """Outcomes as emitted by event-time timers when the log is streamed.

    Runs the keyed-state stream over the order log (see
    ``rivulet.streaming.order_timeout``) to completion and returns what it
    emitted: ``order_id, status, emitted_at``.  A payment that arrives after
    its order was reported as ``timeout`` corrects it to ``paid_late``.
    """
    from rivulet.streaming.order_timeout import run_order_timeout_stream

    return run_order_timeout_stream(spark, root)


def orders_with_shipments(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    orders = table(spark, root, "shop_orders").select(F.col("id").alias("order_id"), "order_time")
    shipments = table(spark, root, "shipments").select(
        F.col("id").alias("shipment_id"), F.col("order_id").alias("s_order_id"), "shipment_time"
    )
    return orders, shipments


def order_shipment_regular_join(spark: SparkSession, root: str) -> DataFrame:
    """Every shipment with its order, no time bound."""
    orders, shipments = orders_with_shipments(spark, root)
    joined = orders.join(shipments, orders["order_id"] == shipments["s_order_id"])
    return joined.select("order_id", "shipment_id", "order_time", "shipment_time")


def order_shipment_interval_join(spark: SparkSession, root: str) -> DataFrame:
    """Orders paired with shipments made 0 to 3 days after them, with whole days between."""
    orders, shipments = orders_with_shipments(spark, root)
    joined = interval_join(
        orders,
        shipments,
        orders["order_id"] == shipments["s_order_id"],
        F.col("order_time"),
        F.col("shipment_time") - F.expr(f"INTERVAL {INTERVAL_DAYS} DAYS"),
        F.col("shipment_time"),
    )
    return joined.select(
        "order_id",
        "shipment_id",
        "order_time",
        "shipment_time",
        whole_days_between(F.col("order_time"), F.col("shipment_time")).alias("day_diff"),
    )


def shipping_by_day(orders: DataFrame, shipments: DataFrame) -> DataFrame:
    """Per UTC day of ``order_time``, how soon orders had their first shipment at or after that time."""
    after = (orders["order_id"] == shipments["s_order_id"]) & (shipments["shipment_time"] >= orders["order_time"])
    first = orders.join(shipments, after, "left").groupBy("order_id", "order_time").agg(F.min("shipment_time").alias("shipped"))
    micros = F.unix_micros("shipped") - F.unix_micros("order_time")
    soon = micros <= INTERVAL_DAYS * 24 * 3600 * 1_000_000
    return first.groupBy(F.to_date("order_time").alias("day")).agg(
        F.count("*").alias("orders"),
        F.count_if(soon).alias(f"shipped_in_{INTERVAL_DAYS}_days"),
        F.count_if(~soon).alias("shipped_later"),
        F.count_if(F.col("shipped").isNull()).alias("not_shipped"),
        (F.avg(micros) / 3_600_000_000).alias("mean_hours"),
    )


def order_shipping_daily(spark: SparkSession, root: str) -> DataFrame:
    """Per order day, orders shipped within three days, later or not at all, and the mean hours to the first shipment."""
    return shipping_by_day(*orders_with_shipments(spark, root))


ORDER_SHIPPING_DAILY_SQL = """
WITH f AS (
  SELECT o.id, o.order_time AS t,
    (SELECT min(s.shipment_time) FROM shipments s WHERE s.order_id = o.id AND s.shipment_time >= o.order_time) AS shipped
  FROM (SELECT DISTINCT id, order_time FROM shop_orders) o
)
SELECT CAST(timezone('UTC', t) AS DATE) AS day, count(*) AS orders,
  count(*) FILTER (WHERE shipped <= t + INTERVAL 3 DAY) AS shipped_in_3_days,
  count(*) FILTER (WHERE shipped > t + INTERVAL 3 DAY) AS shipped_later,
  count(*) FILTER (WHERE shipped IS NULL) AS not_shipped,
  avg(epoch_us(shipped) - epoch_us(t)) / 3600000000 AS mean_hours
FROM f GROUP BY 1
"""

ORDER_PAY_TIMEOUT_SQL = r"""
WITH p AS (
  SELECT string_split(line, ',') AS f FROM order_log
), e AS (
  SELECT TRY_CAST(trim(f[1]) AS BIGINT) AS order_id, lower(trim(f[2])) AS event_type,
    TRY_CAST(trim(f[4]) AS BIGINT) AS t
  FROM p WHERE len(f) = 4 AND regexp_full_match(trim(f[1]), '[+-]?[0-9]+') AND regexp_full_match(trim(f[4]), '[+-]?[0-9]+')
), o AS (
  SELECT order_id, min(t) FILTER (WHERE event_type = 'create') AS c, min(t) FILTER (WHERE event_type = 'pay') AS pay
  FROM e WHERE event_type IN ('create', 'pay') AND order_id IS NOT NULL AND t IS NOT NULL GROUP BY order_id
)
SELECT order_id, CASE WHEN c IS NOT NULL AND pay IS NOT NULL AND pay < c + 900 THEN 'paid'
  WHEN c IS NOT NULL AND pay IS NOT NULL THEN 'paid_late'
  WHEN pay IS NOT NULL THEN 'paid_without_create' ELSE 'timeout' END AS status
FROM o
"""

ORDER_SHIPMENT_REGULAR_JOIN_SQL = """
SELECT o.id AS order_id, s.id AS shipment_id, timezone('UTC', o.order_time) AS order_time,
  timezone('UTC', s.shipment_time) AS shipment_time
FROM shop_orders o JOIN shipments s ON s.order_id = o.id
"""

ORDER_SHIPMENT_INTERVAL_JOIN_SQL = """
SELECT o.id AS order_id, s.id AS shipment_id, timezone('UTC', o.order_time) AS order_time,
  timezone('UTC', s.shipment_time) AS shipment_time,
  ((epoch_us(s.shipment_time) - epoch_us(o.order_time)) // 86400000000)::INTEGER AS day_diff
FROM shop_orders o JOIN shipments s ON s.order_id = o.id
  AND o.order_time BETWEEN s.shipment_time - INTERVAL 3 DAY AND s.shipment_time
"""
