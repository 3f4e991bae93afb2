"""The corpus pipeline stage by stage."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from rivulet.llm.mixing import mixed_texts, passages


def test_passages():
    piece = lambda turn, begin, end: {"pass": turn, "from_word": begin, "to_word": end}
    text = " a  b\nc d e "
    assert list(passages(text, 5, [piece(0, 2, 5), piece(0, 0, 2), piece(1, 3, 5), piece(1, 0, 1)])) == [text, "a", "d e"]


def test_mixed_texts_reach_the_targets(spark):
    rows = [(i, " ".join(f"{i}-{w}" for w in range(i % 40)), "ab"[i % 3 == 0], 7) for i in range(400)] + [(None, None, None, None)] * 2
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, n_chars int")
    out = mixed_texts(docs, block_words=16).toPandas()
    words = out.assign(n=out["text"].str.split().str.len()).groupby("source")["n"].sum()
    total = sum(len(r[1].split()) for r in rows if r[1])
    assert words["a"] == pytest.approx(total * 5 / 7, abs=1)
    assert words["b"] == pytest.approx(total * 2 / 7, abs=1)
    for doc_id, text in out[["doc_id", "text"]].itertuples(index=False):
        assert text in rows[int(doc_id)][1]


def test_stages(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    docs = spark.read.parquet(f"{root}/documents.parquet")
    labels = spark.read.parquet(f"{root}/labels.parquet")
    counts = [docs.count()]
    for name, stage in corpus_pipeline.STAGES:
        before, docs = docs, stage(spark, docs, root).cache()
        counts.append(docs.count())
        if name == "quality":
            known = docs.join(labels, "doc_id").agg(F.sum("quality"), F.count("*")).first()
            assert known[0] / known[1] > 0.98
            assert known[0] > 0.95 * labels.where("quality = 1").count()
        if name != "shards":
            assert docs.columns == before.columns
    assert counts[0] > counts[1] > counts[2] > counts[3] > 0.5 * counts[0]
    sizes = [r["count"] for r in docs.groupBy("shard").count().collect()]
    assert len(sizes) == 8
    assert max(sizes) - min(sizes) <= 1


def test_short_benchmark_items_need_more_evidence(spark, tmp_path):
    items = [("1", "the answer"), ("2", "one two three four five six seven eight nine ten eleven"), ("3", "short but whole item")]
    spark.createDataFrame(items, "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    texts = ["we sought the answer for many years", "The answer", "the answer it is", "a b one two three four five six seven eight nine ten c"]
    texts += ["it is a short but whole item", "a page about other things that cites a short but whole item once", "", None]
    docs = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")
    kept = corpus_pipeline.drop_benchmark_leaks(spark, docs, str(tmp_path))
    assert sorted(r["doc_id"] for r in kept.collect()) == [0, 5, 6, 7]


def test_odd_documents_pass_every_stage(spark, data_dir):
    rows = [(1, None, None, None, None), (1, None, None, None, None), (None, "", "en", "a", 0), (3, "good words " * 50_000, "en", "a", 5), (4, "x", "", "", -1)]
    docs = spark.createDataFrame(rows, spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet").schema)
    for table in (docs, docs.limit(0)):
        for _, stage in corpus_pipeline.STAGES:
            assert stage(spark, table, f"{data_dir}/sf0.001").count() <= 2 * len(rows)
