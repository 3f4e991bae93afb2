"""Benchmark search against a plain scan of every window."""

import random
import re

import pytest
from pyspark.sql import functions as F

from rivulet.llm.decontamination import benchmark_leaks, build_searches, find_passages, merge_spans

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def plain_words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain_search(text, items, window):
    words, hit, found = plain_words(text), set(), set()
    for item, passage in items:
        pattern = plain_words(passage)
        n = min(window, len(pattern))
        windows = {tuple(pattern[i : i + n]) for i in range(len(pattern) - n + 1)} if n else set()
        for i in range(len(words) - n + 1 if n else 0):
            if tuple(words[i : i + n]) in windows:
                hit |= set(range(i, i + n))
                found |= {str(item)} - {"None"}
    return len(words), len(hit), sorted(found)


def rows_of(found):
    return {r["id"]: (r["n_words"], sum(s["end"] - s["begin"] for s in r["spans"]), r["items"]) for r in found.collect()}


@pytest.mark.parametrize("pack_bytes", [1, 60, 1 << 20])
def test_equals_plain_search(spark, pack_bytes):
    rnd = random.Random(5)
    say = lambda n: " ".join(rnd.choice(["a", "b", "c"]) for _ in range(n))
    items = [(i, say(rnd.choice([0, 1, 2, 3, 4, 5, 9]))) for i in range(4, 12)] + [(1, None), (None, "c c c c"), (2, "b a")]
    docs = [(i, say(rnd.randint(0, 40))) for i in range(60)] + [(90, None), (91, "A-b!c,A\x00B"), (92, "")]
    found = find_passages(
        spark.createDataFrame(docs, "id long, text string"),
        spark.createDataFrame(items, "item_id long, text string"),
        window=4,
        pack_bytes=pack_bytes,
    )
    assert rows_of(found) == {i: plain_search(t, items, 4) for i, t in docs}


def test_search_jumps_and_still_finds_overlaps():
    (search,) = build_searches([("x", b"a b c d a b c d")], 4)
    assert [e for e, _ in search.ends(b"z z z a b c d a b c z".split())] == [7, 8, 9, 10]
    assert merge_spans([(5, 9), (0, 2), (2, 3), (6, 7)]) == [(0, 3), (5, 9)]


def test_odd_tables(spark):
    docs = spark.createDataFrame([(1, "Été à la mer", 7), (1, "Été à la mer", 7)], "id long, text string, n_words int")
    items = spark.createDataFrame([(5, "été à"), (5, "été à")], "item_id long, text string")
    found = find_passages(docs, items)
    assert found.columns == ["id", "text", "n_words", "spans", "items"]
    # Only A-Z are lowered: the capital letter beyond ASCII keeps its form.
    assert [r["items"] for r in found.collect()] == [[], []]
    assert [r["items"] for r in find_passages(docs.withColumn("text", F.lit("x été à")), items).collect()] == [["5"]] * 2
    assert find_passages(docs.limit(0), items).count() == 0
    assert [r["spans"] for r in find_passages(docs, items.limit(0)).collect()] == [[], []]


def test_documents_equal_plain_search(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    items = [tuple(r) for r in spark.read.parquet(f"{root}/benchmark.parquet").collect()]
    texts = dict(spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text").collect())
    got = benchmark_leaks(spark, root).collect()
    assert len(got) == len(texts)
    for r in got:
        n_words, n_hit, names = plain_search(texts[r["doc_id"]], items, 10)
        assert (r["n_words"], r["n_hit"], r["n_items"]) == (n_words, n_hit, len(names))
        assert r["contaminated"] == (n_hit > 0)
    assert any(r["contaminated"] for r in got)
