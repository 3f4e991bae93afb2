"""Jobs over ``moves``: arrivals of people in cities."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.operators.ordered import with_neighbours
from rivulet.operators.ranking import top_n
from rivulet.plans.common import table


def current_places(moves: DataFrame) -> DataFrame:
    """Each person's latest arrival (ties: smallest city, then state, nulls last).

    A ``min_by`` over a descending time key: one combined aggregate per
    person, no per-person sort.
    """
    order = F.struct(
        (-F.unix_micros("arrival_time")).alias("t"),
        F.col("city").alias("c"),
        F.col("state").isNull().alias("sn"),
        F.col("state").alias("s"),
    )
    picked = moves.groupBy("id").agg(F.min_by(F.struct("city", "state"), order).alias("_p"))
    return picked.select("id", "_p.city", "_p.state")


def city_populations(moves: DataFrame) -> DataFrame:
    return current_places(moves).groupBy("city", "state").agg(F.count(F.lit(1)).alias("population"))


def city_current_population(spark: SparkSession, root: str) -> DataFrame:
    """Number of people whose latest arrival is in each (city, state)."""
    return city_populations(table(spark, root, "moves"))


def top_cities_per_state(spark: SparkSession, root: str) -> DataFrame:
    """The two most populous cities of every state (ties: city ascending)."""
    pops = city_populations(table(spark, root, "moves")).where(F.col("state").isNotNull())
    ranked = top_n(pops, ["state"], [F.col("population").desc(), F.col("city")], 2)
    return ranked.select("state", "city", "population")


def migrations(moves: DataFrame) -> DataFrame:
    """Moves from state to state per UTC day, and how many people made them; no state is a state of its own.

    Of a person's arrivals at one instant, that with the smallest city, then state (nulls last), counts.
    """
    first = F.min_by(F.struct("state"), F.struct("city", F.col("state").isNull(), "state"))
    arrivals = moves.groupBy("id", F.unix_micros("arrival_time").alias("micros")).agg(first.alias("to"))
    times = moves.select("id", F.unix_micros("arrival_time").alias("micros"))
    moved = with_neighbours(arrivals, ["id"], "micros", [], F.col("to"), bounds_source=times).where(
        F.col("previous").isNotNull() & ~F.col("previous.state").eqNullSafe(F.col("to.state"))
    )
    day = F.to_date(F.timestamp_micros("micros"))
    return moved.groupBy(day.alias("day"), F.col("previous.state").alias("from_state"), F.col("to.state").alias("to_state")).agg(
        F.count(F.lit(1)).alias("moves"), F.count_distinct("id").alias("people")
    )


def state_migration_daily(spark: SparkSession, root: str) -> DataFrame:
    """How many people moved from each state to each other state, by day."""
    return migrations(table(spark, root, "moves"))


STATE_MIGRATION_DAILY_SQL = """
WITH a AS (
  SELECT DISTINCT ON (id, arrival_time) id, arrival_time, state FROM moves ORDER BY id, arrival_time, city, state NULLS LAST
), p AS (
  SELECT *, lag(state) OVER w AS from_state, row_number() OVER w AS n FROM a WINDOW w AS (PARTITION BY id ORDER BY arrival_time)
)
SELECT CAST(timezone('UTC', arrival_time) AS DATE) AS day, from_state, state AS to_state, count(*) AS moves, count(DISTINCT id) AS people
FROM p WHERE n > 1 AND state IS DISTINCT FROM from_state GROUP BY 1, 2, 3
"""

_CURRENT_SQL = """
SELECT id, city, state FROM moves
QUALIFY row_number() OVER (PARTITION BY id ORDER BY arrival_time DESC, city, state NULLS LAST) = 1
"""

CITY_CURRENT_POPULATION_SQL = f"""
SELECT city, state, count(*) AS population FROM ({_CURRENT_SQL}) GROUP BY city, state
"""

TOP_CITIES_PER_STATE_SQL = f"""
SELECT state, city, population FROM (
  SELECT state, city, count(*) AS population,
    row_number() OVER (PARTITION BY state ORDER BY count(*) DESC, city) AS rn
  FROM ({_CURRENT_SQL}) WHERE state IS NOT NULL GROUP BY city, state
) WHERE rn <= 2
"""
