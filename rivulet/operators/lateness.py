"""Which rows arrive behind the watermark, under several watermark policies.

A stream's watermark is advanced by the rows that arrived before; what a
micro-batch engine drops depends on when it advances, so the audit computes
the deterministic answer from an arrival order: for every row, the
watermark it meets on arrival, whether the row is late, and whether its
window had already closed (a late row is lost only then).

Policies (``wm`` is the watermark before a row):

* ``bounded``: largest event time among earlier arrivals minus ``delay_ms``.
* ``previous``: each row moves the watermark to its event time minus 1 ms,
  never backwards - the bounded policy with a 1 ms delay.
* ``arrival_lag``: the arrival clock minus ``lag_ms`` (processing-time lag).
* ``punctuated``: only marker rows advance it, to their event time minus
  ``delay_ms``.

The running maxima use ``max_before``: quantile buckets of the arrival
order and a prefix over one row per bucket, never a single task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rivulet.operators.ordered import max_before

POLICIES = ("bounded", "previous", "arrival_lag", "punctuated")


def with_watermark_before(
    df: DataFrame,
    arrival_order: str,
    event_ms: Column,
    policy: str = "bounded",
    delay_ms: int = 0,
    lag_ms: int = 0,
    arrival_ms: Column | None = None,
    marker: Column | None = None,
    out_col: str = "watermark",
) -> DataFrame:
    """Add ``out_col``: the watermark (epoch ms) each row meets on arrival."""
    if policy == "bounded":
        return max_before(df, arrival_order, event_ms, "_m").withColumn(out_col, F.col("_m") - delay_ms).drop("_m")
    if policy == "previous":
        return max_before(df, arrival_order, event_ms, "_m").withColumn(out_col, F.col("_m") - 1).drop("_m")
    if policy == "arrival_lag":
        if arrival_ms is None:
            raise ValueError("arrival_lag needs arrival_ms")
        return df.withColumn(out_col, arrival_ms - lag_ms)
    if policy == "punctuated":
        if marker is None:
            raise ValueError("punctuated needs a marker column")
        marked = F.when(marker, event_ms)
        return max_before(df, arrival_order, marked, "_m").withColumn(out_col, F.col("_m") - delay_ms).drop("_m")
    raise ValueError(f"unknown policy {policy}; use one of {POLICIES}")


def audit_lateness(
    df: DataFrame,
    arrival_order: str,
    event_ms: Column,
    window_ms: int,
    policy: str = "bounded",
    **policy_args,
) -> DataFrame:
    """Rows with ``watermark``, ``is_late`` and ``window_closed`` (nulls give false).

    ``window_closed`` is true when the watermark has reached the end of the
    row's epoch-aligned tumbling window minus 1 ms, i.e. the window was
    already emitted and the row is dropped.
    """
    audited = with_watermark_before(df, arrival_order, event_ms, policy, **policy_args)
    window_end = F.floor(event_ms / window_ms).cast("bigint") * window_ms + window_ms
    wm = F.col("watermark")
    return audited.withColumn("is_late", F.coalesce(event_ms < wm, F.lit(False))).withColumn(
        "window_closed", F.coalesce(wm >= window_end - 1, F.lit(False))
    )
