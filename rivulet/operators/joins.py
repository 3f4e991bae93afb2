"""Joins: dimension lookups, window joins, interval joins, as-of joins and
range lookups.

Spark has no native as-of or range join; both are built here from
equi-joins, unions and window functions so that no plan falls back to a
nested-loop join and no hot key gathers its whole history in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def window_join(
    left: DataFrame,
    right: DataFrame,
    left_key: str,
    right_key: str,
    left_time: Column,
    right_time: Column,
    size: str,
    how: str = "inner",
) -> DataFrame:
    """Join rows with equal keys that fall in the same tumbling window.

    Each side gets its window (``window_start``/``window_end``), then the join
    is an equi-join on ``(key, window_start)``: a hash or sort-merge join,
    never a nested loop.  Null keys never match.  ``how`` is ``inner``,
    ``full``, ``left``, ``right`` or ``left_semi``.  For outer joins the
    window columns are coalesced from whichever side is present.
    """
    lw = F.window(left_time, size)
    rw = F.window(right_time, size)
    lt = left.withColumn("_lw", lw).select(
        "*", F.col("_lw.start").alias("_l_start"), F.col("_lw.end").alias("_l_end")
    ).drop("_lw")
    rt = right.withColumn("_rw", rw).select(
        "*", F.col("_rw.start").alias("_r_start"), F.col("_rw.end").alias("_r_end")
    ).drop("_rw")
    cond = (F.col(left_key) == F.col(right_key)) & (F.col("_l_start") == F.col("_r_start"))
    if how == "left_semi":
        joined = lt.join(rt.select(right_key, "_r_start"), cond, "left_semi")
        return joined.withColumnRenamed("_l_start", "window_start").withColumnRenamed(
            "_l_end", "window_end"
        )
    joined = lt.join(rt, cond, how)
    return (
        joined.withColumn("window_start", F.coalesce("_l_start", "_r_start"))
        .withColumn("window_end", F.coalesce("_l_end", "_r_end"))
        .drop("_l_start", "_l_end", "_r_start", "_r_end")
    )


def interval_join(
    left: DataFrame,
    right: DataFrame,
    on: Column,
    left_time: Column,
    lower: Column,
    upper: Column,
    how: str = "inner",
) -> DataFrame:
    """Equi-join plus ``lower <= left_time <= upper`` (bounds from the right side).

    The equality keeps the plan a hash/sort-merge join; the time bound is a
    post-join filter.  On streams both sides carry watermarks and the same
    condition bounds the join state.
    """
    return left.join(right, on & left_time.between(lower, upper), how)


def asof_join(
    facts: DataFrame,
    versions: DataFrame,
    key: str,
    fact_time: str,
    version_time: str,
    version_cols: Sequence[str],
    version_order: Sequence[str] = (),
    deleted_col: str | None = None,
    bucket_seconds: int | None = None,
    buckets: int | None = None,
    time_sample: DataFrame | None = None,
) -> DataFrame:
    """Left join each fact to the latest version of its key at or before its time.

    ``versions`` has ``key``, ``version_time``, the payload ``version_cols``,
    tie-break columns ``version_order`` (larger wins at equal times) and an
    optional boolean ``deleted_col``; a delete, or no version at all, gives
    null payload columns.  A version stamped exactly at the fact time applies.

    Plan, in two levels so a hot key never sorts its whole history in one task:

    1. Facts and versions are unioned and windowed by ``(key, time bucket)``;
       within a bucket each fact takes the last version seen so far, carried
       as one struct so a null field never inherits an older value.
    2. Facts whose bucket holds no earlier version take the last version of an
       earlier bucket.  One row per key and bucket carries it from bucket to
       bucket, and is joined back by both.

    So a fact meets one version at most, and a task sees the rows of one key in one
    bucket, or the buckets of one key.  By default buckets are quantile ranges of time over
    facts and versions together (``buckets`` of them, default the shuffle
    partition count), so each holds about the same share of all rows and a
    hot key is spread over many; ``bucket_seconds`` picks fixed-width
    buckets instead.  ``time_sample`` (a DataFrame with a timestamp column
    ``_t``, such as the raw log's record times) sets the bucket bounds
    without computing the join's inputs twice.
    """
    from rivulet.operators.ordered import order_buckets
    order_cols = list(version_order)
    payload = F.struct(
        *[F.col(c) for c in version_cols],
        (F.col(deleted_col) if deleted_col else F.lit(False)).alias("_deleted"),
    )
    fact_cols = facts.columns
    f = facts.select(
        "*",
        F.col(key).alias("_k"),
        F.col(fact_time).alias("_t"),
        F.lit(1).alias("_kind"),
        *[F.lit(None).cast("long").alias(f"_o{i}") for i in range(len(order_cols))],
        F.lit(None).cast(payload_type(versions, version_cols, deleted_col)).alias("_v"),
    )
    v = versions.select(
        F.col(key).alias("_k"),
        F.col(version_time).alias("_t"),
        F.lit(0).alias("_kind"),
        *[F.col(c).cast("long").alias(f"_o{i}") for i, c in enumerate(order_cols)],
        payload.alias("_v"),
    )
    for c in fact_cols:
        v = v.withColumn(c, F.lit(None).cast(facts.schema[c].dataType))
    both = order_buckets(
        f.unionByName(v).withColumn("_tus", F.unix_micros("_t")),
        ["_k"],
        "_tus",
        bucket_seconds * 1_000_000 if bucket_seconds else None,
        buckets,
        F.unix_micros("_t") if time_sample is not None else None,
        time_sample,
    ).drop("_tus")
    order = [F.col("_t"), F.col("_kind")] + [F.col(f"_o{i}") for i in range(len(order_cols))]
    w_in = Window.partitionBy("_k", "_b").orderBy(*order).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    fact_rows = both.withColumn("_in", F.last("_v", ignorenulls=True).over(w_in)).where(F.col("_kind") == 1)
    last_in_bucket = both.groupBy("_k", "_b").agg(
        F.max_by("_v", F.when(F.col("_kind") == 0, F.struct(*order))).alias("_last")
    )
    w_before = Window.partitionBy("_k").orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    carried = last_in_bucket.select("_k", "_b", F.last("_last", ignorenulls=True).over(w_before).alias("_before"))
    joined = fact_rows.join(carried, ["_k", "_b"], "left")
    chosen = F.coalesce(F.col("_in"), F.col("_before"))
    live = chosen.isNotNull() & ~chosen["_deleted"]
    return joined.select(
        *[F.col(c) for c in fact_cols],
        *[F.when(live, chosen[c]).alias(c) for c in version_cols],
    )


def payload_type(versions: DataFrame, version_cols: Sequence[str], deleted_col: str | None) -> str:
    fields = [f"`{c}`: {versions.schema[c].dataType.simpleString()}" for c in version_cols]
    fields.append("_deleted: boolean")
    return "struct<" + ", ".join(fields) + ">"


def range_lookup(
    df: DataFrame,
    point: Column,
    ranges: DataFrame,
    start_col: str,
    end_col: str,
    value_cols: Sequence[str],
    bucket_bits: int = 16,
) -> DataFrame:
    """Left-join each row to the inclusive range ``[start, end]`` holding ``point``.

    Ranges must be disjoint.  Each range is exploded to the ``2^bucket_bits``
    wide buckets it overlaps and the rows are equi-joined on the bucket, then
    filtered with ``between``: no nested-loop join.  For 32-bit points and
    16-bit buckets the exploded table has at most ``65,536 + ranges`` rows
    (disjoint ranges share at most their edge buckets), a bound independent
    of the facts; Spark broadcasts it when its bytes allow.
    """
    shift = bucket_bits
    exploded = ranges.select(
        F.col(start_col).alias("_rs"),
        F.col(end_col).alias("_re"),
        *[F.col(c) for c in value_cols],
        F.explode(
            F.sequence(F.shiftright(F.col(start_col), shift), F.shiftright(F.col(end_col), shift))
        ).alias("_bucket"),
    )
    probe = df.withColumn("_pt", point).withColumn("_bucket", F.shiftright(F.col("_pt"), shift))
    cond = (probe["_bucket"] == exploded["_bucket"]) & probe["_pt"].between(
        exploded["_rs"], exploded["_re"]
    )
    return probe.join(exploded, cond, "left").drop("_pt", "_bucket", "_rs", "_re")
