"""Day-to-date payment totals and distinct payers on a stream, from sums of five-second steps in keyed state.

A batch costs as much as its payments and the steps of the days that it touches (17,280 a day at most), however
many payments those days have.  A late payment corrects every window after it.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle

from rivulet.plans.payments import DAY_SECONDS, STEP_SECONDS
from rivulet.streaming.revised_windows import ROCKSDB_PROVIDER

PAID = "day INT, id LONG, step INT, money LONG"
STEPS = "day INT, step INT, money LONG, payers LONG"


def summed(keys: list[str], values: list[str]):
    """Sums within each batch of rows, so that few rows of a busy key are shuffled."""

    def sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            yield rows.groupby(keys, as_index=False)[values].sum()

    return sums


class FirstPayments(StatefulProcessor):
    """Keyed by day and account; counts the account as a payer in the first step that it paid in."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.first = handle.getValueState("first", "step INT")

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        money = pd.concat(list(rows)).groupby("step")["money"].sum()
        steps = pd.DataFrame({"day": key[0], "step": money.index, "money": money.to_numpy(), "payers": 0})
        first = int(money.index[0])
        old = self.first.get()[0] if self.first.exists() else None
        if old is None or first < old:
            self.first.update((first,))
            steps.loc[0, "payers"] = 1
            if old is not None:
                steps.loc[len(steps)] = [key[0], old, 0, -1]
        yield steps

    def close(self) -> None:
        pass


class DaySteps(StatefulProcessor):
    """Keyed by day; emits all steps of a day that changed."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.steps = handle.getMapState("steps", "step INT", "money LONG, payers LONG")

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        held = {step: values for (step,), values in self.steps.iterator()}
        changes = pd.concat(list(rows)).groupby("step")[["money", "payers"]].sum()
        for step, money, payers in changes.itertuples(name=None):
            old_money, old_payers = held.get(step, (0, 0))
            held[step] = (int(old_money + money), int(old_payers + payers))
            self.steps.updateValue((int(step),), held[step])
        yield pd.DataFrame([(key[0], step, *values) for step, values in held.items()], columns=["day", "step", "money", "payers"])

    def close(self) -> None:
        pass


def day_steps(payments: DataFrame) -> DataFrame:
    """Streaming ``step_time, money, payers`` of all steps of each day that a batch changed.

    ``payments`` has ``id``, ``row_time`` (neither null) and ``money``; a payer counts in one step a day.
    """
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    payments.sparkSession.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB_PROVIDER)
    seconds = F.floor(F.unix_micros("row_time") / 1_000_000)
    paid = payments.select(
        F.floor(seconds / DAY_SECONDS).cast("int").alias("day"),
        "id",
        F.floor(F.pmod(seconds, F.lit(DAY_SECONDS)) / STEP_SECONDS).cast("int").alias("step"),
        F.coalesce(F.col("money").cast("long"), F.lit(0)).alias("money"),
    )
    options = {"outputStructType": STEPS, "outputMode": "Append", "timeMode": "None"}
    payers = (
        paid.mapInPandas(summed(["day", "id", "step"], ["money"]), PAID)
        .groupBy("day", "id")
        .transformWithStateInPandas(statefulProcessor=FirstPayments(), **options)
    )
    steps = (
        payers.mapInPandas(summed(["day", "step"], ["money", "payers"]), STEPS)
        .groupBy("day")
        .transformWithStateInPandas(statefulProcessor=DaySteps(), **options)
    )
    start = F.col("day").cast("long") * DAY_SECONDS + F.col("step") * STEP_SECONDS
    return steps.select(F.timestamp_seconds(start).alias("step_time"), "money", "payers")
