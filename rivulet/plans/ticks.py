"""Jobs over ``ticks``: price ticks per symbol, ``id`` rising in arrival order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.operators.ordered import max_before
from rivulet.operators.patterns import (
    SKIP_NEXT_ROW,
    SKIP_PAST_LAST,
    SKIP_TO_FIRST,
    SKIP_TO_LAST,
    match_head_middle_tail,
    match_run_pattern,
)
from rivulet.plans.common import table

LOW_PRICE = 19
WITHIN_SECONDS = 120
COLLECT_WINDOW = "6 seconds"
COLLECT_DELAY_SECONDS = 5


def ticks(spark: SparkSession, root: str) -> DataFrame:
    return table(spark, root, "ticks")


def tick_price_increment(spark: SparkSession, root: str) -> DataFrame:
    """Every tick mapped to its price plus one."""
    return ticks(spark, root).select("id", (F.col("price") + 1).alias("price_plus_one"))


def symbol_avg_per_2s(spark: SparkSession, root: str) -> DataFrame:
    """Mean price and tick count per symbol and 2-second window."""
    w = F.window("rowtime", "2 seconds")
    return ticks(spark, root).groupBy("symbol", w.alias("w")).agg(
        F.avg("price").alias("avg_price"), F.count(F.lit(1)).alias("cnt")
    ).select("symbol", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "avg_price", "cnt")


def audit_window_lateness(df: DataFrame, window: str, delay_seconds: int) -> DataFrame:
    """Ticks with their window and ``dropped``: the watermark had passed the window.

    The watermark before a tick is the largest rowtime among ticks with a
    smaller id (arrival order) minus the delay; a tick is dropped when that
    watermark reaches its window's end minus one millisecond.
    """
    w = F.window("rowtime", window)
    with_max = max_before(df, "id", F.unix_micros("rowtime"), "_max_before")
    windowed = with_max.withColumn("window_start", w.start).withColumn("window_end", w.end)
    watermark = F.col("_max_before") - delay_seconds * 1_000_000
    dropped = F.coalesce(watermark >= F.unix_micros("window_end") - 1000, F.lit(False))
    return windowed.withColumn("dropped", dropped).drop("_max_before")


def collect_windows(kept: DataFrame) -> DataFrame:
    """Count and ordered elements of kept ticks per symbol and window."""
    grouped = kept.groupBy("symbol", "window_start", "window_end").agg(
        F.count(F.lit(1)).alias("cnt"),
        F.sort_array(F.collect_list(F.struct("rowtime", "id", "price"))).alias("_e"),
    )
    return grouped.select(
        "symbol",
        "window_start",
        "window_end",
        "cnt",
        F.transform("_e", lambda e: F.struct(e["id"].alias("id"), e["price"].alias("price"), e["rowtime"].alias("rowtime"))).alias("elements"),
    )


def symbol_window_collect(spark: SparkSession, root: str) -> DataFrame:
    """Per symbol and 6 s window: count and list of ticks that were not late.

    ``dropped_late_ticks`` gives the ticks set aside.
    """
    audited = audit_window_lateness(ticks(spark, root), COLLECT_WINDOW, COLLECT_DELAY_SECONDS)
    return collect_windows(audited.where(~F.col("dropped")))


def dropped_late_ticks(spark: SparkSession, root: str) -> DataFrame:
    """Ticks that arrived after their 6 s window had closed under a 5 s delay.

    The side output of ``symbol_window_collect``: ``id, symbol, price,
    rowtime, window_start, window_end``.
    """
    audited = audit_window_lateness(ticks(spark, root), COLLECT_WINDOW, COLLECT_DELAY_SECONDS)
    return audited.where("dropped").select("id", "symbol", "price", "rowtime", "window_start", "window_end")


def _run_matches(spark: SparkSession, root: str, strategy: str) -> DataFrame:
    return match_run_pattern(
        ticks(spark, root),
        key="symbol",
        time_col="rowtime",
        tiebreak="id",
        is_e1=F.col("price") < LOW_PRICE,
        value_col="price",
        id_col="id",
        strategy=strategy,
        within_seconds=WITHIN_SECONDS,
    )


def price_match_skip_next_row(spark: SparkSession, root: str) -> DataFrame:
    """Runs of ticks below 19 closed by one at or above 19; a match starts at every row."""
    m = _run_matches(spark, root, SKIP_NEXT_ROW)
    return m.select(
        "symbol", F.col("first_id").alias("id"), F.col("avg_value").alias("avg_price"),
        F.col("start_time").alias("start_tstamp"), F.col("end_time").alias("end_tstamp"),
    )


def price_match_skip_past_last(spark: SparkSession, root: str) -> DataFrame:
    """Non-overlapping runs below 19 closed by a tick at or above 19."""
    m = _run_matches(spark, root, SKIP_PAST_LAST)
    return m.select(
        "symbol", F.col("last_id").alias("id"), F.col("avg_value").alias("avg_price"),
        F.col("start_time").alias("start_tstamp"), F.col("last_e1_time").alias("last_e1_tstamp"),
        F.col("end_time").alias("end_tstamp"),
    )


def price_match_skip_to_first(spark: SparkSession, root: str) -> DataFrame:
    """Any tick, then ticks below 19 and a closing tick; resume at the first low tick."""
    m = _run_matches(spark, root, SKIP_TO_FIRST)
    return m.select(
        "symbol", F.col("first_id").alias("id"), F.col("avg_value").alias("avg_price"),
        F.col("start_time").alias("start_tstamp"), F.col("last_e1_time").alias("last_e1_tstamp"),
        F.col("end_time").alias("end_tstamp"),
    )


def price_match_skip_to_last(spark: SparkSession, root: str) -> DataFrame:
    """Any tick, then the longest run below 19 and a closing tick; resume at the last low tick."""
    m = _run_matches(spark, root, SKIP_TO_LAST)
    return m.select(
        "symbol", F.col("last_id").alias("id"), F.col("avg_value").alias("avg_price"),
        F.col("start_time").alias("start_tstamp"), F.col("last_e1_time").alias("last_e1_tstamp"),
        F.col("end_time").alias("end_tstamp"),
    )


def price_match_optional_middle(spark: SparkSession, root: str) -> DataFrame:
    """A tick at 25, any ticks strictly between 10 and 19, then a tick at exactly 19."""
    price = F.col("price")
    m = match_head_middle_tail(
        ticks(spark, root),
        key="symbol",
        time_col="rowtime",
        tiebreak="id",
        is_head=price == 25,
        is_middle=(price > 10) & (price < 19),
        is_tail=price == 19,
        within_seconds=WITHIN_SECONDS,
    )
    return m.select(
        "symbol", "id", "price", F.col("rowtime").alias("start_tstamp"), F.col("end_time").alias("end_tstamp")
    )


TICK_PRICE_INCREMENT_SQL = "SELECT id, price + 1 AS price_plus_one FROM ticks"

SYMBOL_AVG_PER_2S_SQL = """
SELECT symbol, make_timestamp((epoch_us(rowtime) // 2000000) * 2000000) AS window_start,
  make_timestamp((epoch_us(rowtime) // 2000000) * 2000000 + 2000000) AS window_end,
  avg(price) AS avg_price, count(*) AS cnt
FROM ticks GROUP BY ALL
"""

SYMBOL_WINDOW_COLLECT_SQL = """
WITH a AS (
  SELECT *, (epoch_us(rowtime) // 6000000) * 6000000 AS ws,
    max(epoch_us(rowtime)) OVER (ORDER BY id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 5000000 AS wm
  FROM ticks
)
SELECT symbol, make_timestamp(ws) AS window_start, make_timestamp(ws + 6000000) AS window_end, count(*) AS cnt,
  list(struct_pack(id := id, price := price, rowtime := timezone('UTC', rowtime)) ORDER BY rowtime, id) AS elements
FROM a WHERE NOT coalesce(wm >= ws + 6000000 - 1000, false) GROUP BY ALL
"""

DROPPED_LATE_TICKS_SQL = """
WITH a AS (
  SELECT *, (epoch_us(rowtime) // 6000000) * 6000000 AS ws,
    max(epoch_us(rowtime)) OVER (ORDER BY id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 5000000 AS wm
  FROM ticks
)
SELECT id, symbol, price, timezone('UTC', rowtime) AS rowtime, make_timestamp(ws) AS window_start,
  make_timestamp(ws + 6000000) AS window_end
FROM a WHERE coalesce(wm >= ws + 6000000 - 1000, false)
"""
