"""Jobs over ``web_hits``: page clicks with event time in epoch milliseconds
(``timestamp``) and arrival time (``ingest_time``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.functions.time import floor_to_second_ms, java_timestamp_text
from rivulet.operators.lateness import audit_lateness
from rivulet.operators.ranking import keep_first, top_n
from rivulet.operators.windows import tumble_millis
from rivulet.plans.common import table

HITS = "web_hits"
LATE_DELAY_MS = 5_000
WINDOW_MS = 10_000
# Counts generated per task by user_hit_changelog.
CHANGELOG_CHUNK = 100_000


def hits(spark: SparkSession, root: str) -> DataFrame:
    return table(spark, root, HITS)


def hit_time_epoch_convert(spark: SparkSession, root: str) -> DataFrame:
    """Click times as epoch ms, timestamp, whole second ms and whole second timestamp."""
    ts = hits(spark, root).select("timestamp").distinct()
    second_ms = floor_to_second_ms(F.col("timestamp"))
    return ts.select(
        "timestamp",
        F.timestamp_millis("timestamp").alias("event_time"),
        second_ms.alias("second_ms"),
        F.timestamp_seconds((second_ms / 1000).cast("bigint")).alias("event_second"),
    )


def click_lines(df: DataFrame) -> DataFrame:
    """Text lines per click: Mary adds a clicks line, Bob his name twice, all an Event line."""
    url_text = F.coalesce(F.col("url"), F.lit("null"))
    event = F.concat(
        F.lit("Event{user='"),
        F.col("user"),
        F.lit("', url='"),
        url_text,
        F.lit("', timestamp="),
        java_timestamp_text(F.col("timestamp")),
        F.lit("}"),
    )
    lines = (
        F.when(F.col("user") == "Mary", F.array(F.concat(F.col("user"), F.lit(" - clicks - "), url_text), event))
        .when(F.col("user") == "Bob", F.array(F.col("user"), F.col("user"), event))
        .otherwise(F.array(event))
    )
    return df.select(F.explode(lines).alias("line"))


def hit_lines_flatmap(spark: SparkSession, root: str) -> DataFrame:
    """Every click's text lines (a flat-map; repeated rows emit again)."""
    return click_lines(hits(spark, root))


def late_audit(df: DataFrame, delay_ms: int = LATE_DELAY_MS, window_ms: int = WINDOW_MS) -> DataFrame:
    """Watermark seen by each click, whether it is late and whether its window closed.

    The watermark before a row is the largest event time among rows that
    arrived strictly earlier, minus the delay (the bounded policy of
    ``rivulet.operators.lateness``).
    """
    arrived = df.withColumn("_arrival", F.unix_micros("ingest_time"))
    audited = audit_lateness(arrived, "_arrival", F.col("timestamp"), window_ms, "bounded", delay_ms=delay_ms)
    return audited.select("user", "timestamp", "ingest_time", "watermark", "is_late", "window_closed", "url")


def hit_late_audit(spark: SparkSession, root: str) -> DataFrame:
    """Per click: watermark (5 s delay), is_late and whether its 10 s window had closed."""
    return late_audit(hits(spark, root)).drop("url")


def hit_window_counts_with_drops(spark: SparkSession, root: str) -> DataFrame:
    """Per-user 10 s click counts, dropping clicks whose window had closed on arrival.

    A click is dropped when the watermark (largest earlier event time minus
    5 s) had passed its window's end: the result of a streaming windowed count
    with a bounded watermark, computed deterministically from arrival order.
    Returns ``user, window_start, window_end, clicks, dropped`` where
    ``dropped`` counts the late clicks the window lost.
    """
    audited = late_audit(hits(spark, root))
    start, end = tumble_millis(F.col("timestamp"), WINDOW_MS)
    return audited.groupBy(
        "user", F.timestamp_millis(start).alias("window_start"), F.timestamp_millis(end).alias("window_end")
    ).agg(
        F.count(F.when(~F.col("window_closed"), 1)).alias("clicks"),
        F.count(F.when(F.col("window_closed"), 1)).alias("dropped"),
    ).where(F.col("clicks") > 0)


def url_lists(df: DataFrame) -> DataFrame:
    """Per user, the sorted list and the sorted set of clicked (non-null) URLs.

    Clicks are first counted per (user, url), combined map-side, so the
    shuffle carries distinct pairs rather than every click; the list is then
    rebuilt by repeating each url by its count.
    """
    counted = df.groupBy("user", "url").agg(F.count(F.lit(1)).alias("_n"))
    per_user = counted.groupBy("user").agg(
        F.sort_array(F.collect_list(F.when(F.col("url").isNotNull(), F.struct("url", "_n")))).alias("_u")
    )
    return per_user.select(
        "user",
        F.flatten(F.transform("_u", lambda e: F.array_repeat(e["url"], e["_n"].cast("int")))).alias("url_list"),
        F.transform("_u", lambda e: e["url"]).alias("url_set"),
    )


def hit_url_lists_overwrite(spark: SparkSession, root: str, source_table: str | None = None) -> DataFrame:
    """Per-user URL lists and sets read through the catalog.

    ``source_table`` names a catalog table; by default the clicks under
    ``root`` are registered as a temporary view and read back by name.
    """
    if source_table is None:
        source_table = "web_hits_catalog"
        hits(spark, root).createOrReplaceTempView(source_table)
    return url_lists(spark.table(source_table))


def user_first_hit(spark: SparkSession, root: str) -> DataFrame:
    """Each user's first click by arrival (ties: smaller timestamp, then url, nulls last)."""
    df = hits(spark, root).select("user", "url", "timestamp", "ingest_time")
    first = keep_first(
        df, ["user"], [F.col("ingest_time"), F.col("timestamp"), F.col("url").isNull(), F.col("url")]
    )
    return first.select("user", "url", "timestamp", "ingest_time")


def top_urls_per_user(spark: SparkSession, root: str) -> DataFrame:
    """Each user's two most clicked URLs (null url is its own group)."""
    counts = hits(spark, root).groupBy("user", "url").agg(F.count(F.lit(1)).alias("times_cast"))
    ranked = top_n(
        counts,
        ["user"],
        [F.col("times_cast").desc(), F.col("url").asc_nulls_last()],
        2,
    )
    return ranked.select("user", "url", "times_cast", F.col("rn").cast("int").alias("rn"))


def user_hit_changelog(spark: SparkSession, root: str, chunk: int = CHANGELOG_CHUNK) -> DataFrame:
    """Changelog of the per-user count of non-null URLs: +I, then -U/+U pairs.

    In arrival order the first row emits ``+I`` with 1 or 0 (url null), and
    every later non-null url moves the count by one.  The messages are thus
    fixed by two per-user aggregates - the number of non-null urls ``n`` and
    whether the first row has one, ``f`` - and are generated as ``+I f``,
    ``-U f..n-1`` and ``+U f+1..n``.  No ordered scan of a user's rows is
    needed, so a hot user costs one combined aggregate.

    A hot user still has ``2n`` messages.  They are generated in chunks of
    ``chunk`` counts: the chunk rows (a handful per user) are spread over the
    cluster by a small shuffle before each chunk is expanded, so no task
    generates more than ``2 * chunk`` messages.
    """
    df = hits(spark, root)
    per_user = df.groupBy("user").agg(
        F.count("url").alias("_n"),
        F.min_by(
            F.col("url").isNotNull(), F.struct(F.col("ingest_time"), F.col("url").isNull())
        ).alias("_first_has_url"),
    ).select("user", F.col("_first_has_url").cast("bigint").alias("_f"), "_n")
    f, n = F.col("_f"), F.col("_n")
    # Chunk -1 carries the +I message; chunks 0.. carry the -U/+U pairs.
    last_chunk = F.when(n > f, F.floor((n - 1 - f) / chunk)).otherwise(F.lit(-1)).cast("bigint")
    chunks = per_user.select("user", "_f", "_n", F.explode(F.sequence(F.lit(-1).cast("bigint"), last_chunk)).alias("_c"))
    first_k = f + F.col("_c") * chunk
    pairs = F.transform(
        F.sequence(first_k, F.least(first_k + (chunk - 1), n - 1)),
        lambda k: F.array(
            F.struct(F.lit("-U").alias("op"), k.alias("cnt")),
            F.struct(F.lit("+U").alias("op"), (k + 1).alias("cnt")),
        ),
    )
    messages = F.when(
        F.col("_c") < 0, F.array(F.struct(F.lit("+I").alias("op"), f.alias("cnt")))
    ).otherwise(F.flatten(pairs))
    spread = chunks.repartition("user", "_c")
    return spread.select("user", F.explode(messages).alias("_m")).select("user", "_m.op", "_m.cnt")


HIT_TIME_EPOCH_CONVERT_SQL = """
SELECT DISTINCT "timestamp", make_timestamp("timestamp" * 1000) AS event_time,
  (floor("timestamp" / 1000) * 1000)::BIGINT AS second_ms,
  make_timestamp((floor("timestamp" / 1000) * 1000000)::BIGINT) AS event_second
FROM web_hits
"""

HIT_LINES_FLATMAP_SQL = """
WITH e AS (
  SELECT user, url, 'Event{user=''' || user || ''', url=''' || coalesce(url, 'null') || ''', timestamp='
    || strftime(make_timestamp("timestamp" * 1000), '%Y-%m-%d %H:%M:%S') || '.'
    || coalesce(nullif(rtrim(lpad(((("timestamp" % 1000) + 1000) % 1000)::VARCHAR, 3, '0'), '0'), ''), '0')
    || '}' AS ev
  FROM web_hits
)
SELECT line FROM (
  SELECT unnest(CASE WHEN user = 'Mary' THEN [user || ' - clicks - ' || coalesce(url, 'null'), ev]
                     WHEN user = 'Bob' THEN [user, user, ev] ELSE [ev] END) AS line FROM e
)
"""

_AUDIT_SQL = """
WITH a AS (
  SELECT user, "timestamp", ingest_time, url,
    max("timestamp") OVER (ORDER BY ingest_time RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW EXCLUDE GROUP)
      - 5000 AS watermark
  FROM web_hits
)
SELECT user, "timestamp", timezone('UTC', ingest_time) AS ingest_time, watermark,
  coalesce("timestamp" < watermark, false) AS is_late,
  coalesce(watermark >= (floor("timestamp" / 10000) * 10000 + 10000) - 1, false) AS window_closed, url
FROM a
"""

HIT_LATE_AUDIT_SQL = f"""
SELECT user, "timestamp", ingest_time, watermark, is_late, window_closed FROM ({_AUDIT_SQL})
"""

HIT_WINDOW_COUNTS_WITH_DROPS_SQL = f"""
SELECT user, make_timestamp((floor("timestamp" / 10000) * 10000)::BIGINT * 1000) AS window_start,
  make_timestamp((floor("timestamp" / 10000) * 10000 + 10000)::BIGINT * 1000) AS window_end,
  count(*) FILTER (WHERE NOT window_closed) AS clicks, count(*) FILTER (WHERE window_closed) AS dropped
FROM ({_AUDIT_SQL}) GROUP BY ALL HAVING count(*) FILTER (WHERE NOT window_closed) > 0
"""

HIT_URL_LISTS_OVERWRITE_SQL = """
SELECT user, coalesce(list_sort(list(url) FILTER (WHERE url IS NOT NULL)), []) AS url_list,
  coalesce(list_sort(list(DISTINCT url) FILTER (WHERE url IS NOT NULL)), []) AS url_set
FROM web_hits GROUP BY user
"""

USER_FIRST_HIT_SQL = """
SELECT user, url, "timestamp", timezone('UTC', ingest_time) AS ingest_time FROM web_hits
QUALIFY row_number() OVER (PARTITION BY user ORDER BY ingest_time, "timestamp", url NULLS LAST) = 1
"""

TOP_URLS_PER_USER_SQL = """
SELECT user, url, times_cast, rn::INTEGER AS rn FROM (
  SELECT user, url, count(*) AS times_cast,
    row_number() OVER (PARTITION BY user ORDER BY count(*) DESC, url NULLS LAST) AS rn
  FROM web_hits GROUP BY user, url
) WHERE rn <= 2
"""

USER_HIT_CHANGELOG_SQL = """
WITH o AS (
  SELECT user, url, row_number() OVER (PARTITION BY user ORDER BY ingest_time, url IS NULL) AS i,
    count(url) OVER (PARTITION BY user ORDER BY ingest_time, url IS NULL
                     ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS c
  FROM web_hits
)
SELECT user, '+I' AS op, c AS cnt FROM o WHERE i = 1
UNION ALL SELECT user, '-U', c - 1 FROM o WHERE i > 1 AND url IS NOT NULL
UNION ALL SELECT user, '+U', c FROM o WHERE i > 1 AND url IS NOT NULL
"""
