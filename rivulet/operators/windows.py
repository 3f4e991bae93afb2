"""Tumbling and cumulative event-time windows.

Windows are half-open ``[start, end)`` and aligned to the epoch.  Tumbling
windows use Spark's ``window`` so the same code runs on streams with a
watermark.  Cumulative windows are computed by slicing, never by copying a
row into each window it belongs to.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rivulet.session import spread


def tumble_millis(ms: Column, size_ms: int) -> tuple[Column, Column]:
    """Window bounds (as epoch ms) of an epoch-millisecond time."""
    start = F.floor(ms / size_ms).cast("bigint") * size_ms
    return start, start + size_ms


def cumulative_windows(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    step_seconds: int,
    period_seconds: int,
    sums: Sequence[tuple[str, str]] = (),
    distinct_of: str | None = None,
    distinct_alias: str = "distinct_count",
) -> DataFrame:
    """Cumulative windows ``[P, P + k*step)`` for ``k = 1 .. period/step``.

    ``P`` is the start of the epoch-aligned period holding a row.  For each
    key and period the result has one row per window from the first window
    that holds a row of the key through the period's last window, with the
    running sums (``sums`` is a list of ``(column, alias)``) and, when
    ``distinct_of`` is given, the running count of its distinct non-null
    values.

    Plan: aggregate per ``(key, period, slice)``; a row counts in every window
    that ends after its slice, so running sums over slices give every
    window's totals.  Windows without new rows repeat the previous totals,
    filled in by ``explode(sequence(...))`` up to the next non-empty slice.
    A distinct value is credited once, to the first slice it appears in.
    The running window is partitioned by ``(key, period)`` and holds at most
    ``period/step`` rows per partition, whatever the data volume.  Slices are
    few bytes but up to ``period/step`` result rows each, so they are spread
    over all shuffle partitions rather than merged by size into a few long tasks.
    """
    step_us = step_seconds * 1_000_000
    period_us = period_seconds * 1_000_000
    n_slices = period_seconds // step_seconds
    keys = list(keys)
    t = F.unix_micros(F.col(time_col))
    base = df.withColumn("_period", F.floor(t / period_us).cast("bigint")).withColumn(
        "_slice", (F.floor((t - F.col("_period") * period_us) / step_us)).cast("int")
    )
    group = keys + ["_period", "_slice"]
    aggs = [F.sum(c).alias(a) for c, a in sums] + [F.count(F.lit(1)).alias("_rows")]
    per_slice = base.groupBy(*group).agg(*aggs)
    if distinct_of is not None:
        first_seen = (
            base.where(F.col(distinct_of).isNotNull())
            .groupBy(*(keys + ["_period", distinct_of]))
            .agg(F.min("_slice").alias("_slice"))
            .groupBy(*group)
            .agg(F.count(F.lit(1)).alias("_new_distinct"))
        )
        per_slice = per_slice.join(first_seen, group, "left")
    per_slice = spread(per_slice, *keys, "_period")
    order = Window.partitionBy(*(keys + ["_period"])).orderBy("_slice")
    running = Window.partitionBy(*(keys + ["_period"])).orderBy("_slice").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    cols = [F.sum(a).over(running).alias(a) for _, a in sums]
    if distinct_of is not None:
        cols.append(F.coalesce(F.sum("_new_distinct").over(running), F.lit(0)).alias(distinct_alias))
    with_running = per_slice.select(
        *keys, "_period", "_slice", *cols, F.lead("_slice").over(order).alias("_next_slice")
    )
    filled = with_running.select(
        *keys,
        "_period",
        *[a for _, a in sums],
        *([distinct_alias] if distinct_of is not None else []),
        F.explode(
            F.sequence(F.col("_slice"), F.coalesce(F.col("_next_slice") - 1, F.lit(n_slices - 1)))
        ).alias("_k"),
    )
    start_us = F.col("_period") * period_us
    return filled.select(
        *keys,
        F.timestamp_micros(start_us).alias("window_start"),
        F.timestamp_micros(start_us + (F.col("_k").cast("bigint") + 1) * step_us).alias("window_end"),
        *[a for _, a in sums],
        *([distinct_alias] if distinct_of is not None else []),
    )
