"""Counts of items in groups on a stream, with the top of each group kept up to date by retractions.

The counts and the last ranking of a group lie in keyed state, so a batch costs as much as the
groups and items that it changes, however long the stream has run.  All items of a group are
looked through only when one of its ranked items has lost.
"""

from __future__ import annotations

import heapq
import json
import sys
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle

from rivulet.sinks.tables import append_batch, latest_batches
from rivulet.streaming.revised_windows import ROCKSDB_PROVIDER

CHANGES = "group STRING, item STRING, change LONG"
UPDATES = "group STRING, item STRING, count LONG, rn INT, op STRING"


def summed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """One change for each item within a batch, so that few rows of a busy group are shuffled."""
    for changes in batches:
        yield changes.groupby(["group", "item"], as_index=False)["change"].sum()


class RankedCounts(StatefulProcessor):
    """Keyed by group; emits new counts (``=``) and what leaves (``-``) and enters (``+``) the ranking."""

    def __init__(self, n: int) -> None:
        self.n = n

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.counts = handle.getMapState("counts", "item STRING", "count LONG")
        self.ranking = handle.getValueState("ranking", "items STRING")

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        changes = pd.concat(list(rows)).groupby("item")["change"].sum()
        changed = {}
        for item, change in changes[changes != 0].items():
            held = self.counts.getValue((item,))
            changed[item] = int(change + (held[0] if held else 0))
            if changed[item]:
                self.counts.updateValue((item,), (changed[item],))
            else:
                self.counts.removeKey((item,))
        before = json.loads(self.ranking.get()[0]) if self.ranking.exists() else []
        if any(changed.get(item, count) < count for item, count in before):
            rivals = {item: count for (item,), (count,) in self.counts.iterator()}
        else:
            rivals = {**dict(before), **changed}
        # A missing name is the empty one here, and comes last.
        best = heapq.nsmallest(self.n, rivals.items(), key=lambda r: (-r[1], r[0] == "", r[0]))
        after = [[item, int(count)] for item, count in best if count]
        if after != before:
            self.ranking.update((json.dumps(after),))
        old_places, new_places = ({(*row, rn) for rn, row in enumerate(r, 1)} for r in (before, after))
        updates = [(item, count, None, "=") for item, count in changed.items()]
        updates += [(*place, "-") for place in sorted(old_places - new_places)]
        updates += [(*place, "+") for place in sorted(new_places - old_places)]
        if updates:
            frame = pd.DataFrame(updates, columns=["item", "count", "rn", "op"]).astype({"rn": "Int32"})
            frame.insert(0, "group", key[0])
            yield frame

    def close(self) -> None:
        pass


def _marked(name: str) -> Column:
    # Names carry a mark, as a missing one cannot be a key of the state.
    return F.coalesce(F.concat(F.lit("="), F.col(name)), F.lit(""))


def _unmarked(name: str) -> Column:
    return F.when(F.col(name) != "", F.expr(f"substr({name}, 2)"))


def ranked_counts(changes: DataFrame, group: str, item: str, count: str, n: int) -> DataFrame:
    """Streaming ``group, item, count, rn, op`` (the first three named as given) from the ``change`` of counts.

    Ranked by count, then item (a missing one last).  A missing group is a group of its own.
    """
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    changes.sparkSession.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB_PROVIDER)
    marked = changes.select(_marked(group).alias("group"), _marked(item).alias("item"), "change")
    updates = (
        marked.mapInPandas(summed, CHANGES)
        .groupBy("group")
        .transformWithStateInPandas(
            statefulProcessor=RankedCounts(n), outputStructType=UPDATES, outputMode="Append", timeMode="None"
        )
    )
    return updates.select(_unmarked("group").alias(group), _unmarked("item").alias(item), F.col("count").alias(count), "rn", "op")


def write_ranked_counts(updates: DataFrame, output: str, checkpoint: str) -> StreamingQuery:
    """Write new counts to ``<output>/counts`` and changes of rankings to ``<output>/top_changes``, by batch."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        append_batch(batch.where("op = '='").drop("rn", "op"), f"{output}/counts", batch_id)
        append_batch(batch.where("op <> '='"), f"{output}/top_changes", batch_id)
        batch.unpersist()

    return updates.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write).start()


def current_counts(spark: SparkSession, output: str, group: str, item: str, count: str) -> DataFrame:
    """The counts after the batches written so far, without those that fell to 0."""
    return latest_batches(spark.read.parquet(f"{output}/counts"), [group, item]).where(F.col(count) != 0)


def current_ranking(spark: SparkSession, output: str) -> DataFrame:
    """The rankings after the batches written so far: all rows that entered and have not left."""
    changes = spark.read.parquet(f"{output}/top_changes").drop("batch_id")
    rows = [c for c in changes.columns if c != "op"]
    here = F.sum(F.when(F.col("op") == "+", 1).otherwise(-1))
    return changes.groupBy(*rows).agg(here.alias("_here")).where("_here > 0").drop("_here")
