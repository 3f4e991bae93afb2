"""Jobs over ``payments``: account id, money and event time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.operators.ordered import running_sum
from rivulet.operators.windows import cumulative_windows
from rivulet.plans.common import table

ALERT_THRESHOLD = 10_000
STEP_SECONDS = 5
DAY_SECONDS = 86_400


def payments(spark: SparkSession, root: str) -> DataFrame:
    return table(spark, root, "payments")


def running_totals(df: DataFrame) -> DataFrame:
    """Per payment, the account's total money paid at or before its time."""
    timed = df.withColumn("_t", F.unix_micros("row_time"))
    out = running_sum(timed, "id", "_t", "money", "running_total")
    return out.select("id", "row_time", "money", "running_total")


def running_total_per_key(spark: SparkSession, root: str) -> DataFrame:
    """Every payment with its account's running total (rows at one instant share it)."""
    return running_totals(payments(spark, root))


def cumulative_alerts(df: DataFrame) -> DataFrame:
    """Day-to-date totals and distinct payers every 5 s, with the >10,000 alert flag."""
    windows = cumulative_windows(
        df,
        keys=[],
        time_col="row_time",
        step_seconds=STEP_SECONDS,
        period_seconds=DAY_SECONDS,
        sums=[("money", "sum_money")],
        distinct_of="id",
        distinct_alias="count_distinct_id",
    )
    return with_alerts(windows)


def cumulative_alerts_of_steps(steps: DataFrame) -> DataFrame:
    """The same from sums of 5 s steps (``step_time, money, payers``), each payer counted in one step a day."""
    sums = [("money", "sum_money"), ("payers", "count_distinct_id")]
    return with_alerts(cumulative_windows(steps, [], "step_time", STEP_SECONDS, DAY_SECONDS, sums))


def with_alerts(windows: DataFrame) -> DataFrame:
    total = F.coalesce(F.col("sum_money"), F.lit(0)).cast("bigint")
    return windows.select(
        "window_start",
        "window_end",
        F.unix_millis("window_end").alias("window_end_ms"),
        total.alias("sum_money"),
        F.col("count_distinct_id").cast("bigint").alias("count_distinct_id"),
        (total > ALERT_THRESHOLD).alias("alert"),
    )


def payment_cumulative_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Day-to-date payment totals and distinct payers every 5 s, flagged over 10,000."""
    return cumulative_alerts(payments(spark, root))


RUNNING_TOTAL_PER_KEY_SQL = """
SELECT id, timezone('UTC', row_time) AS row_time, money,
  coalesce(sum(money) OVER (PARTITION BY id ORDER BY row_time RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 0)::BIGINT
    AS running_total
FROM payments
"""

PAYMENT_CUMULATIVE_ALERTS_SQL = """
WITH p AS (SELECT id, money, timezone('UTC', row_time) AS t, date_trunc('day', timezone('UTC', row_time)) AS d FROM payments),
days AS (SELECT d, min(epoch_us(t) - epoch_us(d)) // 5000000 AS s0 FROM p GROUP BY d),
w AS (SELECT d, d + to_microseconds((k * 5000000)::BIGINT) AS window_end FROM days, range(1, 17281) r(k) WHERE k > s0)
SELECT w.d AS window_start, w.window_end, epoch_ms(w.window_end) AS window_end_ms,
  coalesce(sum(p.money), 0)::BIGINT AS sum_money, count(DISTINCT p.id) AS count_distinct_id,
  coalesce(sum(p.money), 0) > 10000 AS alert
FROM w JOIN p ON p.d = w.d AND p.t < w.window_end GROUP BY ALL
"""
