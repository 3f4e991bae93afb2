"""Row-pattern matching over ordered rows, as window functions.

Patterns are sequences of consecutive rows per partition key, ordered by a
time column and a tie-break, with a limit on a match's time span.  Five
after-match strategies are provided for the pattern ``e1+ e2`` (where ``e2``
is exactly "not ``e1``"), with and without a leading any-row ``e0``, and one
for ``e1 e2* e3``.

Because every match ends within ``within`` of its first row, the rows are
cut into time buckets: each bucket is processed together with the rows of the
preceding ``within`` (a halo), and a match is reported by the bucket that
holds its last row.  Partitions are therefore ``(key, bucket)``; buckets are
cut at quantiles of time, so each holds about the same share of all rows and
a hot key is spread over many tasks.  The halo adds the rows of ``within``
before each bucket's start.

The run-based strategies use two facts: after the rows are ordered, the
count of non-``e1`` rows strictly before a row numbers the "run groups" -
each group is a maximal run of ``e1`` rows followed by the row that closes
it - and a run's matches need only per-group aggregates and suffix sums.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SKIP_NEXT_ROW = "skip_next_row"
SKIP_PAST_LAST = "skip_past_last"
SKIP_TO_FIRST = "skip_to_first"
SKIP_TO_LAST = "skip_to_last"

#: Buckets span at least so many match limits, so few rows lie in a halo however many buckets are asked for.
MIN_BUCKET_LIMITS = 8


def spaced(bounds: list[float], gap: float) -> list[float]:
    """The bounds in order, without those closer than ``gap`` to the one kept before."""
    kept: list[float] = []
    for bound in sorted(bounds):
        if not kept or bound - kept[-1] >= gap:
            kept.append(bound)
    return kept


def _with_buckets(
    df: DataFrame,
    time_col: str,
    within_seconds: int,
    bucket_seconds: int | None,
    buckets: int | None = None,
) -> DataFrame:
    """Rows tagged with their home bucket, plus halo copies for later buckets.

    A row at time ``t`` is copied into every bucket from the one holding
    ``t`` to the one holding ``t + within``, so each bucket also sees the
    ``within`` before its start.  Buckets are fixed ``bucket_seconds`` ranges
    or, by default, ranges cut at approximate quantiles of the time column
    (``buckets`` of them at most, default the shuffle partition count), so each
    holds about the same share of all rows and a hot key is spread over many.
    """
    t = F.unix_micros(F.col(time_col))
    reach = t + within_seconds * 1_000_000
    if bucket_seconds is not None:
        bucket_us = bucket_seconds * 1_000_000
        home = F.floor(t / bucket_us).cast("bigint")
        last = F.floor(reach / bucket_us).cast("bigint")
        tagged = df.withColumn("_home", home).withColumn("_last", last)
    else:
        from pyspark.ml.feature import Bucketizer

        n = buckets or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        probabilities = [i / n for i in range(1, n)]
        times = df.select(t.alias("_q"))
        bounds = times.approxQuantile("_q", probabilities, 1.0 / (4 * n)) if n > 1 else []
        splits = [float("-inf"), *spaced(bounds, MIN_BUCKET_LIMITS * within_seconds * 1e6), float("inf")]
        timed = df.withColumn("_tq", t.cast("double")).withColumn("_rq", reach.cast("double"))
        tagged = Bucketizer(
            splitsArray=[splits, splits], inputCols=["_tq", "_rq"], outputCols=["_hq", "_lq"]
        ).transform(timed)
        tagged = tagged.withColumn("_home", F.col("_hq").cast("bigint")).withColumn(
            "_last", F.col("_lq").cast("bigint")
        ).drop("_tq", "_rq", "_hq", "_lq")
    return tagged.withColumn("_bucket", F.explode(F.sequence("_home", "_last"))).withColumn(
        "_is_home", F.col("_bucket") == F.col("_home")
    ).drop("_last")


def match_run_pattern(
    df: DataFrame,
    key: str,
    time_col: str,
    tiebreak: str,
    is_e1: Column,
    value_col: str,
    id_col: str,
    strategy: str,
    within_seconds: int = 120,
    bucket_seconds: int | None = None,
    buckets: int | None = None,
) -> DataFrame:
    """Matches of ``e1+ e2`` (or ``e0 e1+ e2``) with ``e2 = not e1``.

    Returns one row per match: ``key, first_id, last_id, avg_value,
    start_time (first e1), last_e1_time, end_time (e2)``.

    * ``skip_next_row``: every e1 row r followed by e1 rows and an e2 gives a
      match r..e2 if ``e2 - r < within``.
    * ``skip_to_first``: as above, but r needs a preceding row e0 and the
      span is measured from e0.
    * ``skip_past_last``: per run closed by an e2, the longest suffix with
      ``e2 - first < within``.
    * ``skip_to_last``: per run closed by an e2, the longest suffix whose
      preceding row e0 exists and has ``e2 - e0 < within``.
    """
    within_us = within_seconds * 1_000_000
    rows = _with_buckets(df.withColumn("_e1", is_e1), time_col, within_seconds, bucket_seconds, buckets)
    part = [key, "_bucket"]
    ordered = Window.partitionBy(*part).orderBy(time_col, tiebreak)
    rows = rows.withColumn("_t", F.unix_micros(F.col(time_col))).withColumn(
        "_prev_t", F.lag("_t").over(ordered)
    ).withColumn(
        "_grp",
        F.coalesce(
            F.sum(F.when(~F.col("_e1"), 1).otherwise(0)).over(
                ordered.rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ),
    )
    group = Window.partitionBy(key, "_bucket", "_grp")
    closer = F.when(~F.col("_e1"), F.struct("_t", "_is_home"))
    rows = rows.withColumn("_close", F.max(closer).over(group)).where(
        F.col("_e1") & F.col("_close").isNotNull()
    )
    end_t = F.col("_close._t")
    close_home = F.col("_close._is_home")

    if strategy in (SKIP_NEXT_ROW, SKIP_TO_FIRST):
        suffix = group.orderBy(F.col("_t").desc(), F.col(tiebreak).desc()).rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        last_e1 = F.max(F.struct("_t", tiebreak)).over(group)
        out = rows.select(
            key,
            F.col(id_col).alias("first_id"),
            last_e1[tiebreak].alias("last_id"),
            (F.sum(value_col).over(suffix) / F.count(value_col).over(suffix)).alias("avg_value"),
            F.col(time_col).alias("start_time"),
            F.timestamp_micros(last_e1["_t"]).alias("last_e1_time"),
            F.timestamp_micros(end_t).alias("end_time"),
            close_home.alias("_keep"),
            (end_t - (F.col("_t") if strategy == SKIP_NEXT_ROW else F.col("_prev_t"))).alias("_span"),
        )
        return out.where(F.col("_keep") & (F.col("_span") < within_us)).drop("_keep", "_span")

    if strategy == SKIP_PAST_LAST:
        member = end_t - F.col("_t") < within_us
    elif strategy == SKIP_TO_LAST:
        member = F.col("_prev_t").isNotNull() & (end_t - F.col("_prev_t") < within_us)
    else:
        raise ValueError(f"unknown strategy {strategy}")
    picked = rows.where(member & close_home)
    return picked.groupBy(key, "_bucket", "_grp").agg(
        F.min_by(F.col(id_col), F.struct("_t", tiebreak)).alias("first_id"),
        F.max_by(F.col(id_col), F.struct("_t", tiebreak)).alias("last_id"),
        F.avg(value_col).alias("avg_value"),
        F.min(time_col).alias("start_time"),
        F.max(time_col).alias("last_e1_time"),
        F.timestamp_micros(F.first(end_t)).alias("end_time"),
    ).drop("_bucket", "_grp")


def match_head_middle_tail(
    df: DataFrame,
    key: str,
    time_col: str,
    tiebreak: str,
    is_head: Column,
    is_middle: Column,
    is_tail: Column,
    within_seconds: int = 120,
    bucket_seconds: int | None = None,
    buckets: int | None = None,
) -> DataFrame:
    """Matches of ``head middle* tail`` over consecutive rows.

    Each head row whose next non-middle row is a tail within ``within``
    gives one match (matching resumes at the row after the head).  Heads and
    tails must not be middles.  Returns the head row's columns plus
    ``end_time`` (the tail's time).
    """
    rows = _with_buckets(
        df.withColumn("_head", is_head).withColumn("_mid", is_middle).withColumn("_tail", is_tail),
        time_col,
        within_seconds,
        bucket_seconds,
        buckets,
    ).where(~F.col("_mid"))
    ordered = Window.partitionBy(key, "_bucket").orderBy(time_col, tiebreak)
    nxt = F.lead(F.struct(F.col(time_col).alias("t"), F.col("_tail").alias("tail"), "_is_home")).over(
        ordered
    )
    found = rows.withColumn("_next", nxt).where(
        F.col("_head")
        & F.col("_next.tail")
        & F.col("_next._is_home")
        & (F.unix_micros("_next.t") - F.unix_micros(time_col) < within_seconds * 1_000_000)
    )
    return found.withColumn("end_time", F.col("_next.t")).drop(
        "_head", "_mid", "_tail", "_next", "_home", "_bucket", "_is_home"
    )
