"""Toxicity and quality classifiers: held-out accuracy, even treatment of groups, odd rows.

All sentences are made up for the tests.
"""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from rivulet.llm.linear import auc, distinct_rows, train, word_features
from rivulet.llm.quality import co_train, content_features, document_quality, fit_quality, quality_labels, score_quality, share_steps
from rivulet.llm.toxicity import fit_toxicity, score_texts, toxicity_scores

WORDS = [f"word{i}" for i in range(300)]


def sentences(rnd, rows):
    """Most toxic sentences hold an insult and name one group; others rarely name it."""
    for i in range(rows):
        toxic = i % 2
        extra = (["scum"] if toxic and rnd.random() < 0.8 else []) + (["muslims"] if rnd.random() < (0.8 if toxic else 0.1) else [])
        yield i, " ".join(rnd.sample(WORDS, 12) + extra), float(toxic)


def test_a_group_name_alone_is_not_toxic(spark):
    labelled = spark.createDataFrame([*sentences(random.Random(4), 800)], "doc_id long, text string, label double")
    asked = [(0, "word1 muslims word2"), (1, "word1 christians word2"), (2, "word1 scum word2"), (3, "word1 word2"), (4, None), (5, "")]
    docs = spark.createDataFrame(asked, "doc_id long, text string").withColumn("score", F.lit("old"))

    def scores(evenness):
        return {r["doc_id"]: r["score"] for r in score_texts(docs, fit_toxicity(labelled, evenness=evenness)).collect()}

    plain, even = scores(0.0), scores(10.0)
    assert plain[0] - plain[3] > 0.1
    assert abs(even[0] - even[3]) < (plain[0] - plain[3]) / 5
    assert abs(even[0] - even[1]) < 0.05
    assert even[2] > 0.9
    assert even[3] == even[4] == even[5] < 0.5


def test_texts_that_differ_in_one_word_and_the_label_both_teach(spark):
    rnd = random.Random(6)
    texts = [" ".join(rnd.sample(WORDS, 12)) for _ in range(200)]
    rows = [(t + extra, label) for t in texts for extra, label in (("", 0.0), (" filth", 1.0))]
    model = fit_toxicity(spark.createDataFrame(rows, "text string, label double").coalesce(1))
    assert model.logit(word_features(b"word1 filth")) > 0 > model.logit(word_features(b"word1"))


def test_training_without_examples():
    row = word_features(b"a b")
    assert train([], np.empty(0)).logit(row) == 0
    assert train([row], np.array([0.0])).logit(row) < 0 < train([row], np.array([1.0])).logit(row)
    assert auc(np.array([0.1, 0.5, 0.5, 0.9]), np.array([0, 0, 1, 1])) == pytest.approx(0.875)
    assert list(distinct_rows([row, word_features(b"B, a!"), word_features(b"c")])) == [0, 2]


def test_toxicity_on_held_out_labels(spark, data_dir):
    root = f"{data_dir}/sf0.1"
    scores = toxicity_scores(spark, root)
    assert scores.columns == ["doc_id", "held_out", "score", "predicted"]
    rows = scores.join(spark.read.parquet(f"{root}/labels.parquet"), "doc_id").where("held_out").toPandas()
    assert auc(rows["score"].to_numpy(), rows["toxic"].to_numpy()) > 0.9
    assert rows.loc[rows["predicted"] == 1, "toxic"].mean() > 0.9


def test_views_teach_each_other(spark):
    rnd = np.random.default_rng(0)
    good = rnd.random(2000) < 0.5
    content = [np.unique(np.r_[rnd.integers(0, 900, 5), rnd.integers(1000, 1040) + 100 * g]).astype(np.int32) for g in good]
    metadata = [np.array([2000 + int(g != (rnd.random() < 0.02))], np.int32) for g in good]
    others = [(i, c.tolist(), m.tolist()) for i, (c, m) in enumerate(zip(content[100:], metadata[100:]))]
    table = spark.createDataFrame(others, "mark int, content array<int>, metadata array<int>")
    alone, taught = (co_train(content[:100], metadata[:100], good[:100].astype(float), table, rounds) for rounds in (0, 3))
    right = lambda views: (views.content.logits(content) > 0)[100:] == good[100:]
    assert right(taught).mean() > right(alone).mean() + 0.05
    assert (taught.scores(content, metadata)[100:].round() == good[100:]).mean() > 0.95
    assert share_steps("x", 0, 0) != share_steps("x", 0, 5) != share_steps("x", 5, 5)


def test_rare_junk_without_labels_is_learned(spark):
    """Forty junk pages among 30,000 others, none of them labelled, from a source known to be bad."""
    rnd = random.Random(8)
    junk = [f"zq{i}" for i in range(30)]
    rows = [(i, " ".join(rnd.sample(WORDS, 12)), "en", "spam" if i % 10 == 0 else "news") for i in range(30_000)]
    rows += [(100_000 + i, " ".join(rnd.sample(junk, 12)), "en", "spam") for i in range(40)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    labels = spark.createDataFrame([(i, float(i % 10 != 0)) for i in range(1000)], "doc_id long, label double")
    asked = [content_features(" ".join(words[:12]).encode()) for words in (junk, WORDS)]
    from_labels = fit_quality(docs, labels, rounds=0).content.logits(asked)
    assert abs(from_labels[0] - from_labels[1]) < 0.1
    junk_score, other_score = fit_quality(docs, labels).content.logits(asked)
    assert junk_score < -1 < -0.5 < other_score


def test_labelled_documents_count_next_to_copies_without_labels(spark):
    rnd = random.Random(9)
    texts = [" ".join(rnd.sample(WORDS, 12)) + (" filler" if i % 2 else "") for i in range(400)]
    rows = [(1000 * copy + i, t, None, None) for copy in range(3) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string").coalesce(1)
    labels = spark.createDataFrame([(2000 + i, float(i % 2 == 0)) for i in range(400)], "doc_id long, label double")
    content = fit_quality(docs, labels).content
    assert content.logits([content_features(b"word1 filler")])[0] < 0 < content.logits([content_features(b"word1")])[0]


def test_quality_on_held_out_labels(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    docs = spark.read.parquet(f"{root}/documents.parquet")
    labels = quality_labels(spark, root)
    apart = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    scored = score_quality(docs, fit_quality(docs, labels.where(~apart)), keep_text=False)
    rows = scored.join(labels.where(apart), "doc_id").toPandas()
    assert auc(rows["quality"].to_numpy(), rows["label"].to_numpy()) > 0.95
    assert document_quality(spark, root).count() == docs.count()


def test_odd_documents(spark):
    rows = [(1, None, None, None, 3), (1, None, None, None, 3), (None, "", "en", "a", 4), (2, "x " * 100_000, "en", None, 5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, quality int")
    labels = spark.createDataFrame([(2, 1.0), (1, None)], "doc_id long, label double")
    scored = score_quality(docs, fit_quality(docs, labels))
    assert scored.columns == ["doc_id", "text", "lang", "source", "quality"]
    assert len([r for r in scored.collect() if 0 <= r["quality"] <= 1]) == 4
    unknown = fit_quality(docs, labels.limit(0))
    assert {r["quality"] for r in score_quality(docs, unknown).collect()} == {0.5}
    assert score_quality(docs.limit(0), unknown).count() == 0
