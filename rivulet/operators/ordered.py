"""Running aggregates over an order, without single-task partitions.

A running total per key, or a running maximum over a whole table, is
naturally a window over all earlier rows.  Done directly, a hot key (or the
whole table) lands in one task.  Both operators here split the order into
buckets: a window inside each bucket, plus a small per-bucket summary whose
prefix aggregate is joined back.

Buckets are either fixed-width ranges of the order column or, by default,
data-adaptive: the order column is cut at approximate quantiles, so every
bucket holds about the same share of all rows.  A key holding a third of all
rows is then spread over about a third of the buckets, equal order values
always share a bucket, and bucket numbers rise with the order.  The summary
has one row per (key, bucket), at most the number of buckets per key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# A key with a smaller share of all rows is never split, so at most 10,000 keys are.
LEAST_SHARE = 0.0001


def order_buckets(
    df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    bucket_width: int | None,
    partitions: int | None,
    bounds_from: Column | None = None,
    bounds_source: DataFrame | None = None,
) -> DataFrame:
    """Tag rows with ``_b``: fixed-width order ranges, or quantile ranges of the order.

    Quantile buckets cut the order column at ``n`` approximate quantiles
    (one pass, a summary of bounded size; the ``n - 1`` bounds are a list
    sized by ``n``, not by the data).  Each bucket then holds about ``1/n`` of
    all rows, so a (key, bucket) group is bounded by that share however hot
    the key is.  The bounds are computed once, so every branch of the plan
    sees the same buckets, and equal order values share a bucket.

    The bounds only need to follow the order's distribution roughly, so a
    caller whose input is expensive to compute may pass ``bounds_source``, a
    cheap DataFrame (such as one column of the raw table), with
    ``bounds_from``, the expression on it in the units of ``order_col``.
    """
    if bucket_width is not None:
        return df.withColumn("_b", F.floor(F.col(order_col) / bucket_width).cast("bigint"))
    from pyspark.ml.feature import Bucketizer

    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    probabilities = [i / n for i in range(1, n)]
    sample = df.select(F.col(order_col).alias("_q"))
    if bounds_source is not None:
        sample = bounds_source.select(bounds_from.alias("_q"))
    bounds = sample.approxQuantile("_q", probabilities, 1.0 / (4 * n)) if n > 1 else []
    splits = [float("-inf")] + sorted({float(b) for b in bounds}) + [float("inf")]
    if len(splits) < 3:  # an empty table, or one bucket
        return df.withColumn("_b", F.lit(0).cast("bigint"))
    as_double = df.withColumn("_od", F.col(order_col).cast("double"))
    bucketed = Bucketizer(splits=splits, inputCol="_od", outputCol="_bd", handleInvalid="keep").transform(as_double)
    return bucketed.withColumn("_b", F.col("_bd").cast("bigint")).drop("_od", "_bd")


def running_sum(
    df: DataFrame,
    key: str,
    order_col: str,
    value_col: str,
    out_col: str,
    bucket_width: int | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """Sum of ``value_col`` over rows of the same key with order <= this row's.

    ``order_col`` is a numeric column (e.g. epoch microseconds); rows with
    equal order share one total, and nulls add nothing (a key with no
    non-null value so far gets 0).  ``bucket_width`` (in order units) picks
    fixed-width buckets; by default buckets are balanced range partitions.
    """
    b = order_buckets(df, [key], order_col, bucket_width, partitions)
    w_in = Window.partitionBy(key, "_b").orderBy(order_col).rangeBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    within = b.withColumn("_in", F.coalesce(F.sum(value_col).over(w_in), F.lit(0)))
    totals = b.groupBy(key, "_b").agg(F.coalesce(F.sum(value_col), F.lit(0)).alias("_tot"))
    w_prev = Window.partitionBy(key).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    before = totals.select(
        key, "_b", F.coalesce(F.sum("_tot").over(w_prev), F.lit(0)).alias("_before")
    )
    return (
        within.join(before, [key, "_b"])
        .withColumn(out_col, (F.col("_in") + F.col("_before")).cast("bigint"))
        .drop("_b", "_in", "_before")
    )


def max_before(
    df: DataFrame,
    order_col: str,
    value: Column,
    out_col: str,
    bucket_width: int | None = None,
    partitions: int | None = None,
    keys: Sequence[str] = (),
    bounds_source: DataFrame | None = None,
) -> DataFrame:
    """Max of ``value`` over all rows (of equal ``keys``, never null) whose ``order_col`` is strictly smaller.

    This is a watermark as seen by each arriving row: the largest event time
    among earlier arrivals.  Inside a bucket a range frame ending just before
    the current order value handles ties; across buckets a prefix maximum
    over one row per bucket is joined back.  ``bounds_source``, a cheap DataFrame
    with ``order_col``, may set the buckets' bounds (see ``order_buckets``).
    """
    valued = df.withColumn("_v", value)
    b = order_buckets(valued, keys, order_col, bucket_width, partitions, F.col(order_col), bounds_source)
    w_in = Window.partitionBy(*keys, "_b").orderBy(order_col).rangeBetween(Window.unboundedPreceding, -1)
    within = b.withColumn("_in", F.max("_v").over(w_in))
    maxima = b.groupBy(*keys, "_b").agg(F.max("_v").alias("_bmax"))
    # One row per bucket and key: a prefix maximum over a table sized by the number
    # of buckets, not by the data volume.
    w_prev = Window.partitionBy(*keys).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    before = maxima.select(*keys, "_b", F.max("_bmax").over(w_prev).alias("_before"))
    return (
        within.join(before, [*keys, "_b"], "left")
        .withColumn(out_col, F.greatest("_in", "_before"))
        .drop("_b", "_in", "_before", "_v")
    )


def frequent_key_buckets(
    df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    bucket_width: int | None,
    partitions: int | None,
    bounds_source: DataFrame,
) -> DataFrame:
    """Tag rows with ``_b``: a range of the order for keys with many rows, null for all other keys.

    A key has many rows if they are more than one shuffle partition's share.  There are
    at most as many such keys as partitions, found by one pass without a shuffle.  A few
    others may be found with them (and keys of equal hash), which splits them needlessly.
    """
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    key = F.xxhash64(*keys)
    found = bounds_source.select(key.alias("_key")).freqItems(["_key"], max(1 / n, LEAST_SHARE)).first()[0]
    frequent = key.isin(found or [])
    ranged = order_buckets(
        df, keys, order_col, bucket_width, partitions, F.col(order_col), bounds_source.where(frequent)
    )
    return ranged.withColumn("_b", F.when(frequent, F.col("_b")))


def with_neighbours(
    df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    ties: Sequence[Column],
    value: Column,
    bucket_width: int | None = None,
    partitions: int | None = None,
    bounds_source: DataFrame | None = None,
    once: bool = False,
) -> DataFrame:
    """Add ``previous`` and ``next``: ``value`` in the rows before and after this one with the same keys.

    Rows are ordered by the numeric ``order_col``, then ``ties``; ``keys`` and ``order_col`` are never
    null.  ``value`` is a struct, so a neighbour with null fields differs from none.

    Rows are shuffled by key.  Only keys with many rows are split into buckets of the
    order; rows at the edge of a bucket take their neighbour from one row per key and
    bucket.  ``bounds_source``, a cheap DataFrame with ``keys`` and ``order_col``, may
    tell which keys those are where ``df`` is expensive to compute.

    With ``once``, equal rows count once.  ``keys`` and the order must then cover all
    columns, so that copies lie side by side after that shuffle.
    """
    source = df if bounds_source is None else bounds_source
    b = frequent_key_buckets(df, keys, order_col, bucket_width, partitions, source)
    order = [F.col(order_col), *ties]
    near = Window.partitionBy(*keys, "_b").orderBy(*order)
    often = b.where(F.col("_b").isNotNull())
    if once:
        # A row with very many copies has a key with many rows; these copies must not meet in one task.
        b = b.where(F.col("_b").isNull()).unionByName(often.distinct())
    # Shuffled before any column is added for the windows.
    within = b.repartition(*keys, "_b")
    if once:
        first = F.row_number().over(near) == F.rank().over(near)
        within = within.withColumn("_first_copy", first).where("_first_copy")
    within = within.withColumn("_value", value).select(
        *df.columns, "_b", F.lag("_value").over(near).alias("_lag"), F.lead("_value").over(near).alias("_lead")
    )
    position = F.struct(*order)
    edges = often.groupBy(*keys, "_b").agg(
        F.min_by(value, position).alias("_first"), F.max_by(value, position).alias("_last")
    )
    far = Window.partitionBy(*keys).orderBy("_b")
    beyond = edges.select(
        *keys, "_b", F.lag("_last").over(far).alias("_before"), F.lead("_first").over(far).alias("_after")
    )
    return within.join(beyond, [*keys, "_b"], "left").select(
        *df.columns, F.coalesce("_lag", "_before").alias("previous"), F.coalesce("_lead", "_after").alias("next")
    )
