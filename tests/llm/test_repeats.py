"""Shared passages against comparing all windows of all documents."""

import random

import numpy as np
import pytest

from rivulet.llm.hashing import word_hashes
from rivulet.llm.repeats import repeated_passages, shared_passages, sliding, suffix_starts, window_hashes


def repeated_words(texts, size):
    """Words of each text inside a window of ``size`` words that another text has too."""
    owners = {}
    for i, t in texts.items():
        words = (t or "").lower().split()
        for s in range(len(words) - size + 1):
            owners.setdefault(tuple(words[s : s + size]), []).append((i, s))
    covered = {i: set() for i in texts}
    for places in owners.values():
        if len({i for i, _ in places}) > 1:
            for i, s in places:
                covered[i] |= set(range(s, s + size))
    return covered


def made_up(rnd, rows, least):
    """Random texts, some of which hold one of a few shared passages around the length limit."""
    say = lambda n: [str(rnd.randint(0, 10**6)) for _ in range(n)]
    passages = [say(rnd.randint(least - 15, least + 15)) for _ in range(12)]
    return {i: " ".join(say(rnd.randint(0, 90)) + (rnd.choice(passages) if i % 2 else []) + say(rnd.randint(0, 60))) for i in range(rows)}


def spans_of(df):
    return {r[0]: {w for s in r["spans"] for w in range(s["begin"], s["end"])} for r in df.collect()}


def test_sliding_and_window_hashes():
    x = np.random.default_rng(0).integers(0, 99, 50).astype(np.uint64)
    for n in (1, 2, 3, 7, 8, 21):
        assert list(sliding(np.minimum, x, n)) == [x[i : i + n].min() for i in range(51 - n)]
    h = window_hashes(np.r_[x[:20], x[:20]], 5)
    assert list(h[:16]) == list(h[20:])
    assert len(set(h[:16])) > 10


@pytest.mark.parametrize("least", [20, 50])
def test_every_window_holds_a_kept_suffix(least):
    words = word_hashes(" ".join(map(str, np.random.default_rng(1).integers(0, 50, 3000))).encode())
    starts, _ = suffix_starts(words, least)
    size = -(-4 * least // 5)
    # Two suffixes for each minimiser, two minimisers for each run of neighbours.
    assert len(starts) < 1.2 * 4 * len(words) / (0.4 * least + 2)
    assert all(((starts >= s) & (starts + size <= s + least)).any() for s in range(len(words) - least + 1))


@pytest.mark.parametrize("least", [20, 50])
def test_finds_all_long_passages_and_nothing_short(spark, least):
    texts = made_up(random.Random(7), 200, least)
    texts |= {900: None, 901: "", 902: "a " * 70_000, 903: texts[1], 904: texts[0]}
    df = spark.createDataFrame([*texts.items()], "doc_id long, text string").repartition(5)
    got = spans_of(repeated_passages(df, least_words=least))
    long, short = repeated_words(texts, least), repeated_words(texts, -(-4 * least // 5))
    assert {i for i, w in long.items() if w} <= set(got)
    assert all(w <= short[i] for i, w in got.items())
    assert all(len(w - got.get(i, set())) <= 2 * -(-least // 5) * (1 + len(w) // least) for i, w in long.items())


@pytest.mark.parametrize("least", [20, 50])
def test_passages_reach_to_the_word_where_texts_part(spark, least):
    rnd = random.Random(3)
    texts = made_up(rnd, 300, least)
    # Overlapping parts of one text, so that a document shares different words with different others.
    long = [str(rnd.randint(0, 10**6)) for _ in range(6 * least)]
    texts |= {1000 + i: " ".join(["x"] * (i % 3) + long[i * 3 : i * 3 + least + i]) for i in range(40)}
    df = spark.createDataFrame([*texts.items()], "doc_id long, text string").repartition(5)
    assert spans_of(repeated_passages(df, least_words=least)) == {i: w for i, w in repeated_words(texts, least).items() if w}


def test_odd_tables(spark):
    text = " ".join(map(str, range(80)))
    df = spark.createDataFrame([(None, text), (1, text), (1, text)], "doc_id long, text string")
    assert repeated_passages(df).count() == 0
    assert repeated_passages(df.limit(0)).count() == 0
    both = repeated_passages(df.union(spark.createDataFrame([(2, f"x {text}")], df.schema)))
    assert spans_of(both) == {1: set(range(80)), 2: set(range(1, 81))} or all(len(w) >= 60 for w in spans_of(both).values())


def test_documents(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    texts = dict(spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text").collect())
    got = spans_of(shared_passages(spark, root))
    assert set(got) == set(texts)
    long, short = repeated_words(texts, 50), repeated_words(texts, 40)
    assert {i for i, w in long.items() if w} <= {i for i, w in got.items() if w} <= {i for i, w in short.items() if w}
