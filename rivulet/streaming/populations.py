"""City populations on a stream of moves, with signed updates.

Spark passes no retractions between streaming operators, so the change is made explicit: a
keyed-state handler per person keeps the person's current place (latest arrival; ties to the
smallest city, then state, nulls last) and, when a batch changes it, emits ``-1`` for the old
place and ``+1`` for the new one.  A second one per state adds them up and ranks its cities.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle

from rivulet.streaming.ranked_counts import current_counts, current_ranking, ranked_counts, write_ranked_counts

DELTA_SCHEMA = "city STRING, state STRING, delta LONG"
PLACE_SCHEMA = "arrival_us LONG, city STRING, state STRING"


def _rank_key(arrival_us: int, city: str, state: str | None) -> tuple:
    # Larger is better: latest arrival, then smallest city, then smallest state with nulls last.
    # The closing 1 puts a name before those that extend it.
    return (arrival_us, (*(-ord(c) for c in city), 1), state is not None, (*(-ord(c) for c in state or ""), 1))


class LatestPlaceProcessor(StatefulProcessor):
    """Keyed by person id; input rows carry ``arrival_us``, ``city``, ``state``."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.place = handle.getValueState("place", PLACE_SCHEMA)

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        old = self.place.get() if self.place.exists() else None
        best = old
        for batch in rows:
            for arrival, city, state in zip(batch["arrival_us"], batch["city"], batch["state"]):
                state = None if pd.isna(state) else state
                candidate = (int(arrival), city, state)
                if best is None or _rank_key(*candidate) > _rank_key(*best):
                    best = candidate
        if best is None or (old is not None and tuple(best) == tuple(old)):
            return
        self.place.update(best)
        cities, states, deltas = [best[1]], [best[2]], [1]
        if old is not None and (old[1], old[2]) != (best[1], best[2]):
            cities.insert(0, old[1])
            states.insert(0, old[2])
            deltas.insert(0, -1)
        elif old is not None:
            return
        yield pd.DataFrame({"city": cities, "state": states, "delta": deltas})

    def close(self) -> None:
        pass


def place_deltas(moves: DataFrame) -> DataFrame:
    """Streaming ``city, state, delta`` (+1 / -1) as people's current places change."""
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    return (
        moves.select("id", F.unix_micros("arrival_time").alias("arrival_us"), "city", "state")
        .groupBy("id")
        .transformWithStateInPandas(
            statefulProcessor=LatestPlaceProcessor(),
            outputStructType=DELTA_SCHEMA,
            outputMode="Append",
            timeMode="None",
        )
    )


def population_stream(moves: DataFrame, output: str, checkpoint: str, n: int = 2) -> StreamingQuery:
    """Run the population stream.

    Writes ``<output>/counts`` (new populations by batch) and ``<output>/top_changes``: by batch,
    the cities leaving the top of their state (``op = '-'``) and entering it or changing (``'+'``).
    """
    changes = place_deltas(moves).withColumnRenamed("delta", "change")
    return write_ranked_counts(ranked_counts(changes, "state", "city", "population", n), output, checkpoint)


def populations(spark: SparkSession, output: str) -> DataFrame:
    """Current population per (city, state)."""
    return current_counts(spark, output, "state", "city", "population").select("city", "state", "population")


def top_cities(spark: SparkSession, output: str) -> DataFrame:
    """The most populous cities of every state, as they stand; people without a state are left out."""
    return current_ranking(spark, output).where(F.col("state").isNotNull()).select("state", "city", "population")
