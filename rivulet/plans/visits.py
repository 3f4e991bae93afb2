"""Jobs over visits: a user's page clicks with no gap of more than 30 minutes between them.

A visit may be as long as its user's history, as robots' visits are, so users with many
clicks are split over several tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.operators.joins import asof_join
from rivulet.operators.ordered import with_neighbours
from rivulet.plans.clicks import hits
from rivulet.session import stored

VISIT_GAP_MS = 30 * 60 * 1000
STAGES = {"product": "prod.html", "cart": "cart.html", "order": "order.html"}


def visit_clicks(clicks: DataFrame) -> DataFrame:
    """Distinct clicks with ``day``, ``page`` (the url before its query) and whether each is an ``entry`` or ``exit``."""
    columns = ["user", "url", "timestamp", "ingest_time"]
    clicks = clicks.select(*columns, F.col("url").isNull().alias("no_url"))
    ties = [F.col("ingest_time"), F.col("no_url"), F.col("url")]
    near = with_neighbours(clicks, ["user"], "timestamp", ties, F.struct("timestamp"), once=True)
    apart = lambda earlier, later: F.coalesce(later - earlier > VISIT_GAP_MS, F.lit(True))
    return near.select(
        *columns,
        F.to_date(F.timestamp_millis("timestamp")).alias("day"),
        F.substring_index("url", "?", 1).alias("page"),
        apart(F.col("previous.timestamp"), F.col("timestamp")).alias("entry"),
        apart(F.col("timestamp"), F.col("next.timestamp")).alias("exit"),
    )


def page_daily_traffic(spark: SparkSession, root: str) -> DataFrame:
    """Views, visitors, entries, exits and bounces of every page and UTC day; clicks without a url are a page too."""
    return visit_clicks(hits(spark, root)).groupBy("day", "page").agg(
        F.count(F.lit(1)).alias("page_views"),
        F.count_distinct("user").alias("visitors"),
        F.count_if("entry").alias("entries"),
        F.count_if("exit").alias("exits"),
        F.count_if(F.col("entry") & F.col("exit")).alias("bounces"),
    )


def funnel(clicks: DataFrame) -> DataFrame:
    """Per day on which visits start, how many reach a product page, then the cart, then an order."""
    entries = clicks.where("entry").select(
        F.col("user").alias("visitor"), F.timestamp_millis("timestamp").alias("start"), "day"
    )
    page = F.regexp_replace("page", r"^\.?/", "")
    steps = clicks.where(page.isin(list(STAGES.values()))).select(
        "user",
        page.alias("page"),
        F.timestamp_millis("timestamp").alias("at"),
        F.struct("timestamp", "ingest_time", "url").alias("place"),
    )
    versions = entries.select(F.col("visitor").alias("user"), F.col("start").alias("since"), "start")
    times = clicks.select(F.timestamp_millis("timestamp").alias("_t"))
    placed = asof_join(steps, versions, "user", "at", "since", ["start"], time_sample=times)

    def place(pick: Column, stage: str) -> Column:
        return pick(F.when(F.col("page") == STAGES[stage], F.col("place")))

    # An order counts if a cart lies between the first product page and the last order.
    visits = placed.groupBy("user", "start").agg(
        place(F.min, "product").alias("product"), place(F.max, "cart").alias("cart"), place(F.max, "order").alias("order")
    )
    between = F.col("place").between(F.col("product"), F.col("order"))
    ordered = placed.where(F.col("page") == STAGES["cart"]).join(visits, ["user", "start"]).where(between)
    reached = visits.where("product is not null").select(
        F.to_date("start").alias("day"),
        F.explode(F.array(F.lit("product"), F.when(F.col("cart") > F.col("product"), "cart"))).alias("stage"),
    )
    orders = ordered.select("user", "start").distinct().select(F.to_date("start").alias("day"), F.lit("order").alias("stage"))
    every = entries.select("day", F.lit("visit").alias("stage")).unionByName(reached).unionByName(orders)
    count = lambda stage: F.count_if(F.col("stage") == stage)
    return every.groupBy("day").agg(
        count("visit").alias("visits"),
        *(count(stage).alias(f"{stage}_visits") for stage in STAGES),
        (count("order") / count("visit")).alias("conversion"),
    )


def visit_purchase_funnel(spark: SparkSession, root: str) -> DataFrame:
    """How many visits of each day get from a product page to the cart and on to an order."""
    # Several steps read the clicks, so visits are worked out once and written.
    return funnel(stored(visit_clicks(hits(spark, root)), "visit-clicks"))


_VISIT_CLICKS_SQL = """
SELECT *, CAST(make_timestamp("timestamp" * 1000) AS DATE) AS day, string_split(url, '?')[1] AS page,
  coalesce("timestamp" - lag("timestamp") OVER w > 1800000, true) AS entry,
  coalesce(lead("timestamp") OVER w - "timestamp" > 1800000, true) AS leaves
FROM (SELECT DISTINCT "user", url, "timestamp", ingest_time FROM web_hits)
WINDOW w AS (PARTITION BY "user" ORDER BY "timestamp", ingest_time, url NULLS LAST)
"""

PAGE_DAILY_TRAFFIC_SQL = f"""
SELECT day, page, count(*) AS page_views, count(DISTINCT "user") AS visitors, count(*) FILTER (WHERE entry) AS entries,
  count(*) FILTER (WHERE leaves) AS exits, count(*) FILTER (WHERE entry AND leaves) AS bounces
FROM ({_VISIT_CLICKS_SQL}) GROUP BY day, page
"""

VISIT_PURCHASE_FUNNEL_SQL = f"""
WITH c AS (
  SELECT *, regexp_replace(page, '^[.]?/', '') AS p,
    row_number() OVER (PARTITION BY "user" ORDER BY "timestamp", ingest_time, url NULLS LAST) AS n,
    sum(entry::INT) OVER (PARTITION BY "user" ORDER BY "timestamp", ingest_time, url NULLS LAST ROWS UNBOUNDED PRECEDING) AS visit
  FROM ({_VISIT_CLICKS_SQL})
), a AS (
  SELECT "user", visit, min(day) AS day, min(n) FILTER (WHERE p = 'prod.html') AS product FROM c GROUP BY 1, 2
), b AS (
  SELECT a.*, (SELECT min(n) FROM c WHERE c."user" = a."user" AND c.visit = a.visit AND p = 'cart.html' AND n > product) AS cart FROM a
), o AS (
  SELECT b.*, (SELECT min(n) FROM c WHERE c."user" = b."user" AND c.visit = b.visit AND p = 'order.html' AND n > cart) AS ordered FROM b
)
SELECT day, count(*) AS visits, count(product) AS product_visits, count(cart) AS cart_visits, count(ordered) AS order_visits,
  count(ordered) / count(*) AS conversion
FROM o GROUP BY day
"""
