"""Score texts for toxicity without holding the mention of a group against them.

The classifier is a logistic regression on the words of a text.  In labelled
texts that name a group of people, that name is swapped for another of its kind, and
training penalises the change in score.  A name that merely appears more often near
insults in the labelled texts so gains no weight of its own.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.llm.linear import Model, array_rows, bounded_sample, distinct_rows, named_features, sigmoid, train, word_features
from rivulet.sources.tables import read_table

#: Names of groups of people; those of one line can stand in for each other in a sentence.
IDENTITY_TERMS = (
    ("women", "men"),
    ("woman", "man"),
    ("girls", "boys"),
    ("black", "white", "asian", "latino", "indigenous"),
    ("christian", "muslim", "jewish", "hindu", "buddhist", "atheist"),
    ("christians", "muslims", "jews", "hindus", "buddhists", "atheists"),
    ("gay", "straight", "lesbian", "bisexual"),
    ("transgender", "cisgender"),
    ("immigrants", "natives", "refugees"),
    ("disabled", "deaf", "blind"),
    ("old", "young"),
)
#: At most this many labelled texts are learned from.
SAMPLE_ROWS = 20_000
EVENNESS = 10.0


def identity_swaps(rows: list[np.ndarray], terms: Sequence[Sequence[str]]) -> list[tuple[int, int]]:
    """For every group name in every row, the feature pairs that swapping it for each of its kind exchanges."""
    kinds = [[int(named_features([t])[0]) for t in kind] for kind in terms]
    others = {f: [g for g in kind if g != f] for kind in kinds for f in kind}
    named = np.array(sorted(others))
    return [(int(f), g) for row in rows for f in np.intersect1d(row, named) for g in others[int(f)]]


def features_of(docs: DataFrame, text: str) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = pa.array([word_features(t.as_py()) for t in batch.column("text")], pa.list_(pa.int32()))
            yield pa.RecordBatch.from_arrays([batch.column("label"), found], names=["label", "features"])

    return docs.select("label", F.col(text).cast("binary").alias("text")).mapInArrow(run, "label double, features array<int>")


def fit_toxicity(
    labelled: DataFrame,
    text: str = "text",
    terms: Sequence[Sequence[str]] = IDENTITY_TERMS,
    evenness: float = EVENNESS,
) -> Model:
    """Learn from ``labelled``, texts with a ``label`` of 1 (toxic) or 0; rows without a label are ignored.

    The caller bounds the number of rows: their words, not their texts, are gathered on Spark's driver.
    """
    known = features_of(labelled.where("label is not null"), text).toArrow()
    rows, labels = array_rows(known["features"]), known["label"].to_numpy()
    kept = distinct_rows(rows, labels)
    rows, labels = [rows[i] for i in kept], labels[kept]
    return train(rows, labels, identity_swaps(rows, terms), evenness)


def score_texts(docs: DataFrame, model: Model, text: str = "text") -> DataFrame:
    """``docs`` without the text, with ``score`` from 0 to 1; texts without words get the model's base rate."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    kept = [c for c in docs.columns if c not in (text, "score")]
    schema = docs.select(*kept).withColumn("score", F.lit(0.0)).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            logits = shared.value.logits([word_features(t.as_py()) for t in batch.column("_text")])
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), pa.array(sigmoid(logits))], names=[*kept, "score"])

    return docs.select(*kept, F.col(text).cast("binary").alias("_text")).mapInArrow(run, schema)


def toxicity_scores(spark: SparkSession, root: str, sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """Toxicity of every document, learned from four fifths of the labels; the rest can be used to judge it."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    labels = read_table(spark, root, "labels").select("doc_id", F.col("toxic").cast("double").alias("label"))
    sample = bounded_sample(labels.where(~held_out & F.col("label").isNotNull()), "doc_id", sample_rows)
    model = fit_toxicity(docs.join(F.broadcast(sample), "doc_id"))
    scores = score_texts(docs.withColumn("held_out", held_out), model)
    return scores.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
