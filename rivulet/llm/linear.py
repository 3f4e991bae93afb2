"""Logistic regression on the hashed words of a bounded sample of labelled texts."""

from __future__ import annotations

import functools
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rivulet.llm.hashing import scramble, word_hashes

#: Words hash into this many features.
FEATURES = 1 << 20
#: A feature is used if it occurs in so many texts and its link with the label is so many standard deviations from chance.
LEAST_TEXTS = 4
LEAST_LINK = 4.0

IS_LETTER = np.array([48 <= c <= 57 or 65 <= c <= 90 or 97 <= c <= 122 or c >= 128 for c in range(256)])
IS_SYMBOL = np.array([not IS_LETTER[c] and 32 < c < 127 for c in range(256)])


def array_rows(column: pa.ChunkedArray) -> list[np.ndarray]:
    """The arrays of a list column, without copies of their values."""
    return [
        part
        for chunk in column.chunks
        for part in np.split(chunk.values.to_numpy(), chunk.offsets.to_numpy())[1:-1]
    ]


def feature(hashes: np.ndarray) -> np.ndarray:
    return np.unique(hashes & np.uint64(FEATURES - 1)).astype(np.int32)


def word_features(text: bytes | None) -> np.ndarray:
    return feature(word_hashes(text or b"", IS_LETTER))


@functools.lru_cache(maxsize=100_000)
def named_feature(name: str) -> np.ndarray:
    return word_hashes(name.encode(), np.ones(256, bool))


def named_features(names: list[str]) -> np.ndarray:
    return feature(np.concatenate([named_feature(n) for n in names]))


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


@dataclass
class Model:
    """A weight for each feature.  Most are zero, so only the others are sent to other processes."""

    bias: float
    weights: np.ndarray

    def __getstate__(self) -> tuple[float, np.ndarray, np.ndarray]:
        used = np.flatnonzero(self.weights).astype(np.int32)
        return self.bias, used, self.weights[used]

    def __setstate__(self, state: tuple[float, np.ndarray, np.ndarray]) -> None:
        self.bias, used, weights = state
        self.weights = np.zeros(FEATURES, np.float32)
        self.weights[used] = weights

    def logit(self, features: np.ndarray) -> float:
        return self.bias + float(self.weights[features].sum())

    def logits(self, rows: list[np.ndarray]) -> np.ndarray:
        return np.array([self.logit(r) for r in rows])


def distinct_rows(rows: list[np.ndarray], labels: np.ndarray | None = None) -> np.ndarray:
    """Numbers of the rows left when of near copies, told by their smallest feature hashes, one is kept.

    With ``labels``, one of each label is kept.
    """
    given = [None] * len(rows) if labels is None else labels.tolist()
    marks = [(label, *np.sort(scramble(r.astype(np.uint64)))[:3].tolist()) for r, label in zip(rows, given, strict=True)]
    return np.array(sorted({mark: i for i, mark in reversed(list(enumerate(marks)))}.values()), int)


def linked_features(rows: list[np.ndarray], labels: np.ndarray) -> np.ndarray:
    """Features whose share of positive texts differs clearly from the share among all texts."""
    counts, positive = np.zeros(FEATURES), np.zeros(FEATURES)
    for row, label in zip(rows, labels, strict=True):
        # The features of a row are distinct.
        counts[row] += 1
        positive[row] += label
    share = labels.mean()
    deviation = np.sqrt(np.maximum(counts * share * (1 - share), 1e-9))
    return np.flatnonzero((counts >= LEAST_TEXTS) & (np.abs(positive - counts * share) >= LEAST_LINK * deviation))


def train(
    rows: list[np.ndarray],
    labels: np.ndarray,
    swaps: list[tuple[int, int]] | None = None,
    evenness: float = 0.0,
    ridge: float = 3e-4,
    steps: int = 500,
) -> Model:
    """Fit feature weights to labels of 0 and 1, both classes counting alike however rare one is.

    Each of ``swaps`` is a pair of features, one of which replaces the other in a
    training text; ``evenness`` weighs the squared change in score that this makes,
    per training text.  With one class only the model always answers with that class,
    and without rows with one half.
    """
    weights = np.zeros(FEATURES, np.float32)
    if not len(labels) or labels.min() == labels.max():
        return Model(4.0 * (2 * float(labels[0]) - 1) if len(labels) else 0.0, weights)
    used = linked_features(rows, labels)
    share = np.where(labels == 1, 0.5 / labels.sum(), 0.5 / (1 - labels).sum())
    place = np.full(FEATURES, -1, np.int32)
    place[used] = np.arange(len(used))
    kept = [p[p >= 0] for p in (place[r] for r in rows)]
    columns, owners = np.concatenate(kept), np.repeat(np.arange(len(rows)), [len(k) for k in kept])
    pairs = place[np.array(swaps or [], int).reshape(-1, 2)]
    # An unused feature has weight 0: the last, fixed place.
    pairs[pairs < 0] = len(used)
    w, first, second, rate = np.zeros(len(used) + 2), 0.0, 0.0, 0.05
    for step in range(1, steps + 1):
        error = share * (sigmoid(w[-1] + np.bincount(owners, w[columns], len(rows))) - labels)
        slope = np.zeros_like(w)
        slope[: len(used)] = np.bincount(columns, error[owners], len(used)) + ridge * w[: len(used)]
        change = evenness * 2 * (w[pairs[:, 0]] - w[pairs[:, 1]]) / len(rows)
        np.add.at(slope, pairs[:, 0], change)
        np.add.at(slope, pairs[:, 1], -change)
        slope[-1], slope[-2] = error.sum(), 0.0
        first, second = 0.9 * first + 0.1 * slope, 0.99 * second + 0.01 * slope**2
        w -= rate * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-8)
        w[-2] = 0.0
    weights[used] = w[: len(used)]
    return Model(float(w[-1]), weights)


def bounded_sample(ids: DataFrame, id: str, rows: int) -> DataFrame:
    """The same ``rows`` rows each time, chosen by the hash of their id."""
    return ids.orderBy(F.xxhash64(id), id).limit(rows)


def auc(scores: np.ndarray, labels: np.ndarray) -> float:
    """The chance that a positive row scores above a negative one."""
    ranks = pd.Series(scores).rank().to_numpy()
    positive = labels == 1
    n = positive.sum()
    return float((ranks[positive].sum() - n * (n + 1) / 2) / max(1, n * (len(labels) - n)))
