"""Judge the quality of documents by co-training two classifiers on different views.

One view is the text's content: its words, runs of symbols and immediate repeats.
The other is the page's metadata: language, source, size and figures of its layout.
Each starts from a bounded number of labelled documents.  In every round each view labels
those of all other documents that it is sure about, and the other learns from them: it is
told how many of them, good and bad, have each feature, which takes the same room for
any number of documents.  At the end both are calibrated on labelled documents kept
apart, and their weighted evidence scores all documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.llm.hashing import scramble, word_hashes
from rivulet.llm.linear import (
    FEATURES,
    IS_LETTER,
    IS_SYMBOL,
    LEAST_LINK,
    LEAST_TEXTS,
    Model,
    array_rows,
    bounded_sample,
    distinct_rows,
    feature,
    named_features,
    sigmoid,
    train,
)
from rivulet.session import stored
from rivulet.sources.tables import read_table

#: At most this many labelled documents are learned from.
SAMPLE_ROWS = 10_000
ROUNDS = 3
#: A view labels a document for the other if it is at least this sure.
SURE = 0.95
#: One of so many labelled documents is kept for calibration.
FOLDS = 5
#: What a document without near copies counts for; its copies share as much.
COPY_WEIGHT = 1000


def share_steps(name: str, part: float, whole: float) -> str:
    """A share as one of a few steps, finer towards none."""
    return f"{name}:{int(np.ceil(4 * np.log2(1 + 15 * part / whole))) if whole else 'none'}"


def content_features(text: bytes) -> np.ndarray:
    words, symbols = word_hashes(text, IS_LETTER), word_hashes(text, IS_SYMBOL)
    repeats = int((words[1:] == words[:-1]).sum())
    shares = [
        share_steps("repeats", repeats, len(words)),
        share_steps("distinct", len(np.unique(words)), len(words)),
        share_steps("symbol runs", len(symbols), len(words)),
    ]
    return feature(np.concatenate([words, symbols, named_features(shares).astype(np.uint64)]))


def metadata_features(text: bytes, lang: str | None, source: str | None) -> np.ndarray:
    letters = np.frombuffer(text, np.uint8)
    lines = text.count(b"\n") + 1
    names = [
        f"lang:{lang}",
        f"source:{source}",
        f"size:{len(text).bit_length()}",
        share_steps("capitals", int(((letters >= 65) & (letters <= 90)).sum()), len(text)),
        share_steps("digits", int(((letters >= 48) & (letters <= 57)).sum()), len(text)),
        share_steps("symbols", int(IS_SYMBOL[letters].sum()), len(text)),
        share_steps("blanks", text.count(b" "), len(text)),
        f"line length:{(len(text) // lines).bit_length()}",
    ]
    return named_features(names)


def weigh(evidence: np.ndarray, labels: np.ndarray, prior: list[float]) -> np.ndarray:
    """Weights for the columns of ``evidence``, and an offset, that make its sum the log odds of the labels.

    They stay near ``prior`` where there are few labels.  Evidence that would count against itself is left out.
    """
    prior = np.array([*prior, 0.0])
    if not len(labels) or labels.min() == labels.max():
        return prior
    x, used = np.column_stack([evidence, np.ones(len(labels))]), np.arange(len(prior))
    while True:
        w = prior[used]
        for _ in range(50):
            p = sigmoid(x[:, used] @ w)
            slope = x[:, used].T @ (p - labels) + (w - prior[used])
            bend = (x[:, used] * (p * (1 - p))[:, None]).T @ x[:, used] + np.eye(len(used))
            w = w - np.linalg.solve(bend, slope)
        if (w[:-1] >= 0).all():
            return np.bincount(used, w, len(prior))
        used = np.delete(used, np.argmin(w[:-1]))


def odds(counts: np.ndarray) -> Model:
    """Log odds of each feature from its numbers of bad and good documents (rows); the last column counts all of them.

    Features that are no more frequent on either side than chance allows have none.
    """
    (bad, good), totals = counts[:, :-1] / COPY_WEIGHT, np.maximum(counts[:, -1:] / COPY_WEIGHT, 1)
    both, share = bad + good, totals[1] / totals.sum()
    deviation = np.sqrt(np.maximum(both * share * (1 - share), 1e-9))
    linked = (both >= LEAST_TEXTS) & (np.abs(good - both * share) >= LEAST_LINK * deviation)
    found = np.log((good + 0.5) / (totals[1] + 1)) - np.log((bad + 0.5) / (totals[0] + 1))
    return Model(0.0, np.where(linked, found, 0).astype(np.float32))


@dataclass
class View:
    """What one view learned from labelled documents, and from those that the other view was sure about."""

    taught: Model
    told: Model
    weights: np.ndarray

    def evidence(self, rows: list[np.ndarray]) -> np.ndarray:
        # Words are not independent: the mean over a document's telling features does not grow with its length.
        told = [self.told.weights[r] for r in rows]
        return np.column_stack([self.taught.logits(rows), [t.sum() / max(1, np.count_nonzero(t)) for t in told]])

    def logits(self, rows: list[np.ndarray]) -> np.ndarray:
        return self.evidence(rows) @ self.weights[:-1] + self.weights[-1]


@dataclass
class Views:
    """Both views, with the weight of each one's evidence and the common offset."""

    content: View
    metadata: View
    weights: np.ndarray

    def scores(self, content: list[np.ndarray], metadata: list[np.ndarray]) -> np.ndarray:
        evidence = np.column_stack([self.content.logits(content), self.metadata.logits(metadata)])
        return sigmoid(evidence @ self.weights[:-1] + self.weights[-1])


def count_sure(features: DataFrame, views: Views, weights: Broadcast[np.ndarray]) -> dict[str, np.ndarray]:
    """For each view, its features' numbers of bad and good documents by the labels that the other is sure about.

    ``weights`` has what a document with each mark counts for.
    """
    shared = features.sparkSession.sparkContext.broadcast(views)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        views, counts = shared.value, np.zeros((2, 2, FEATURES + 1), np.int64)
        for batch in batches:
            content, metadata = (array_rows(pa.chunked_array([batch.column(c)])) for c in ("content", "metadata"))
            weight = weights.value[batch.column("mark").to_numpy()].astype(np.int64)
            for told, (view, rows, others) in enumerate([(views.metadata, metadata, content), (views.content, content, metadata)]):
                good = sigmoid(view.logits(rows))
                for label, sure in enumerate((good <= 1 - SURE, good >= SURE)):
                    chosen = np.flatnonzero(sure)
                    if len(chosen):
                        sizes = [len(others[i]) for i in chosen]
                        np.add.at(counts[told, label], np.concatenate([others[i] for i in chosen]), np.repeat(weight[chosen], sizes))
                        counts[told, label, -1] += weight[chosen].sum()
        told, label, feature = np.nonzero(counts)
        columns = [told.astype(np.int32), label.astype(np.int32), feature.astype(np.int32), counts[told, label, feature]]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["told", "label", "feature", "n"])

    sums = features.mapInArrow(run, "told int, label int, feature int, n long").groupBy("told", "label", "feature").agg(F.sum("n").alias("n"))
    # At most four numbers for each feature, whatever the number of documents.
    found, counts = sums.toArrow(), np.zeros((2, 2, FEATURES + 1))
    counts[tuple(found[c].to_numpy() for c in ("told", "label", "feature"))] = found["n"].to_numpy()
    shared.destroy()
    return dict(zip(("content", "metadata"), counts, strict=True))


def co_train(
    content: list[np.ndarray], metadata: list[np.ndarray], labels: np.ndarray, others: DataFrame, rounds: int = ROUNDS
) -> Views:
    """Learn both views from labelled rows (1 good, 0 bad) and in ``rounds`` exchanges about all of ``others``.

    ``others`` has the features of the remaining documents: ``mark, content, metadata``.
    """
    apart = np.zeros(len(labels), bool)
    if len(labels) >= 10 * FOLDS:
        apart[::FOLDS] = True
    held = apart if apart.any() else ~apart
    rows = {"content": content, "metadata": metadata}
    held_rows = {view: [r for r, h in zip(found, held, strict=True) if h] for view, found in rows.items()}
    taught = {view: train([r for r, a in zip(found, apart, strict=True) if not a], labels[~apart]) for view, found in rows.items()}

    def combined(told: dict[str, np.ndarray]) -> Views:
        views = {v: View(taught[v], told[v], np.array([1.0, 0.0, 0.0])) for v in taught}
        for name, view in views.items():
            if view.told.weights.any():
                view.weights = weigh(view.evidence(held_rows[name]), labels[held], [1.0, 1.0])
        evidence = np.column_stack([view.logits(held_rows[name]) for name, view in views.items()])
        return Views(**views, weights=weigh(evidence, labels[held], [0.5, 0.5]))

    views = combined({v: Model(0.0, np.zeros(FEATURES, np.float32)) for v in taught})
    if not len(labels) or not rounds:
        return views
    copies = np.ones(FEATURES, np.int64)
    found = others.groupBy("mark").count().toArrow()
    copies[found["mark"].to_numpy()] = found["count"].to_numpy()
    # In a large corpus, documents that are no copies share marks too.
    copies = np.maximum(copies * FEATURES // max(FEATURES, int(copies.sum())), 1)
    # Near copies share the weight of one document.
    weights = others.sparkSession.sparkContext.broadcast(np.maximum(COPY_WEIGHT // copies, 1).astype(np.uint16))
    for _ in range(rounds):
        views = combined({v: odds(c) for v, c in count_sure(others, views, weights).items()})
    weights.destroy()
    return views


def both_views(batch: pa.RecordBatch) -> tuple[list[np.ndarray], list[np.ndarray]]:
    texts = [(t.as_py() or "").encode() for t in batch.column("text")]
    facts = zip(texts, batch.column("lang").to_pylist(), batch.column("source").to_pylist(), strict=True)
    return [content_features(t) for t in texts], [metadata_features(*f) for f in facts]


def quality_features(docs: DataFrame) -> DataFrame:
    """``doc_id``, the features of both views, and a ``mark`` that near copies share; written to shared storage."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            content, metadata = both_views(batch)
            marks = [int(scramble(c.astype(np.uint64)).min(initial=2**64 - 1)) % FEATURES for c in content]
            columns = [pa.array(marks, pa.int32()), *(pa.array(v, pa.list_(pa.int32())) for v in (content, metadata))]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns], names=["doc_id", "mark", "content", "metadata"])

    rows = docs.select(F.col("doc_id").cast("long"), "text", "lang", "source")
    return stored(rows.mapInArrow(run, "doc_id long, mark int, content array<int>, metadata array<int>"), "quality-features")


def learn_quality(features: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS, rounds: int = ROUNDS) -> Views:
    """Learn from the features of all documents, at most ``sample_rows`` of them with their labels.

    Those are chosen by the hash of their id; only their features reach Spark's driver.
    """
    known = bounded_sample(labels.where("label is not null"), "doc_id", sample_rows)
    known = known.select(F.col("doc_id").cast("long"), F.col("label").cast("double"))
    found = features.join(F.broadcast(known), "doc_id").select("label", "content", "metadata").toArrow()
    content, metadata, marks = array_rows(found["content"]), array_rows(found["metadata"]), found["label"].to_numpy()
    kept = distinct_rows(content, marks)
    others = features.join(F.broadcast(known), "doc_id", "left_anti").select("mark", "content", "metadata")
    return co_train([content[i] for i in kept], [metadata[i] for i in kept], marks[kept], others, rounds)


def fit_quality(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS, rounds: int = ROUNDS) -> Views:
    """Learn from ``docs`` (``doc_id, text, lang, source``) with ``labels`` (``doc_id, label``: 1 good, 0 bad).

    Null labels count as none.  Without labels every document scores one half.
    """
    return learn_quality(quality_features(docs), labels, sample_rows, rounds)


def score_quality(docs: DataFrame, views: Views, keep_text: bool = True) -> DataFrame:
    """``docs`` with ``quality``, the probability from 0 to 1 that a document is good.

    Needs the columns ``text``, ``lang`` and ``source``, any of which may be null; an input column
    named ``quality`` is replaced.  Without ``keep_text`` the text is left out.
    """
    shared = docs.sparkSession.sparkContext.broadcast(views)
    kept = [c for c in docs.columns if c != "quality" and (keep_text or c != "text")]
    schema = docs.select(*kept).withColumn("quality", F.lit(0.0)).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = shared.value.scores(*both_views(batch))
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), pa.array(scores, pa.float64())], names=[*kept, "quality"])

    return docs.mapInArrow(run, schema)


def quality_labels(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "labels").select("doc_id", F.col("quality").alias("label"))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """The probability that each document is of good quality, and whether it is kept."""
    features = quality_features(read_table(spark, root, "documents"))
    shared = spark.sparkContext.broadcast(learn_quality(features, quality_labels(spark, root)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            views = (array_rows(pa.chunked_array([batch.column(c)])) for c in ("content", "metadata"))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(shared.value.scores(*views))], names=["doc_id", "quality"])

    scores = features.select("doc_id", "content", "metadata").mapInArrow(run, "doc_id long, quality double")
    return scores.withColumn("kept", F.col("quality") >= 0.5)
