"""Shingle similarity join against comparing every pair."""

import random
import re
from itertools import combinations

import numpy as np
import pytest

from rivulet.llm import similarity
from rivulet.llm.components import connected_components
from rivulet.llm.hashing import shingles, word_hashes
from rivulet.llm.similarity import near_copies, segment_signatures, similar_documents, similar_in_block


def plain_set(text, size):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    used = min(size, len(words))
    return {tuple(words[i : i + used]) for i in range(len(words) - used + 1)} if used else set()


def lowest(nodes, links):
    low = {n: n for n in nodes}
    while True:
        before = dict(low)
        for a, b in links:
            low[a] = low[b] = min(low[a], low[b])
        if low == before:
            return low


def plain_components(texts, size, alike):
    sets = {i: plain_set(t, size) for i, t in texts.items()}
    owners = {}
    for i, s in sets.items():
        for x in s:
            owners.setdefault(x, []).append(i)
    pairs = {p for ids in owners.values() for p in combinations(sorted(ids), 2)}
    links = [(a, b) for a, b in pairs if alike[1] * len(sets[a] & sets[b]) >= alike[0] * len(sets[a] | sets[b])]
    return {i: (len(sets[i]), c) for i, c in lowest(sets, links).items()}


def copies(rnd, count, words, change):
    """Made-up texts in groups of near copies, with words changed at random."""
    out = []
    while len(out) < count:
        base = [str(rnd.randint(0, 60)) for _ in range(rnd.randint(0, words))]
        for _ in range(rnd.randint(1, 6)):
            out.append(" ".join(str(rnd.randint(0, 60)) if rnd.random() < change else w for w in base))
    return dict(enumerate(out[:count]))


def test_shingle_hashes():
    words = word_hashes("The  the\nBÉ bÉ the".encode())
    assert len(words) == 5
    assert words[0] == words[1] == words[4] != words[2] == words[3]
    assert len(shingles(words, 3)) == 3
    assert len(shingles(words[:2], 3)) == 1
    assert len(word_hashes(b" \n")) == len(shingles(word_hashes(b""), 3)) == 0


@pytest.mark.parametrize("alike", [(90, 100), (80, 100), (1, 2)])
@pytest.mark.parametrize("share", [0, 0.1, 0.9])
def test_similar_sets_share_a_signature(alike, share):
    rnd = np.random.default_rng(3)
    frequent = rnd.random(similarity.COUNT_SLOTS) < share
    checked = 0
    for _ in range(4000):
        n = int(rnd.integers(1, 90))
        a = np.unique(rnd.integers(0, 1 << 63, n).astype(np.uint64))
        b = np.unique(np.concatenate([a[rnd.random(len(a)) > 0.07], rnd.integers(0, 1 << 63, int(n * rnd.random() * 0.2)).astype(np.uint64)]))
        common, union = len(np.intersect1d(a, b)), len(np.union1d(a, b))
        if common != union and alike[1] * common >= alike[0] * union:
            checked += 1
            assert np.intersect1d(segment_signatures(a, alike, frequent), segment_signatures(b, alike, frequent)).size
    assert checked > 100


@pytest.mark.parametrize("alike", [(90, 100), (80, 100)])
def test_block_search_connects_all_similar_sets(alike):
    texts = copies(random.Random(1), 60, 60, 0.02)
    sets = [shingles(word_hashes(t.encode()), 3) for t in texts.values()]
    got = lowest(texts, list(similar_in_block(sets, list(range(60)), alike)))
    assert got == {i: c for i, (_, c) in plain_components(texts, 3, alike).items()}


@pytest.mark.parametrize(("group_rows", "block_rows"), [(256, 1024), (2, 1024), (4, 4)])
def test_equals_comparing_all_pairs(spark, monkeypatch, group_rows, block_rows):
    monkeypatch.setattr(similarity, "GROUP_ROWS", group_rows)
    monkeypatch.setattr(similarity, "BLOCK_ROWS", block_rows)
    monkeypatch.setattr(similarity, "HUBS", 2)
    texts = copies(random.Random(2), 300, 80, 0.01)
    texts |= {900: None, 901: "", 902: " \n ", 903: "one", 904: "ONE", 905: "one two", 906: "long " * 50_000, 907: "long " * 60_000}
    df = spark.createDataFrame([*texts.items()], "doc_id long, text string")
    got = {r[0]: (r[1], r[2]) for r in similar_documents(df, words=3, alike=(90, 100)).collect()}
    assert got == plain_components(texts, 3, (90, 100))


def test_odd_tables(spark):
    df = spark.createDataFrame([(None, "a b"), (5, "a b"), (5, "c d"), (7, "c d"), (4, "a b")], "doc_id long, text string")
    assert similar_documents(df.limit(0)).count() == 0
    got = sorted(map(tuple, similar_documents(df).collect()), key=str)
    assert got == sorted([(None, 1, None), (5, 1, 4), (5, 1, 4), (7, 1, 4), (4, 1, 4)], key=str)


def test_components_of_a_long_chain(spark):
    links = [(i, i + 1) for i in range(0, 60)] + [(100, 101), (7, 7), (None, 3)]
    got = dict(connected_components(spark.createDataFrame(links, "a long, b long")).collect())
    assert got == {**dict.fromkeys(range(61), 0), 100: 100, 101: 100}


def test_documents(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    texts = dict(spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text").collect())
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in near_copies(spark, root).collect()}
    assert got == plain_components(texts, 3, (90, 100))


@pytest.mark.parametrize("alike", [(80, 100), (90, 100)])
def test_sets_with_few_shingles_in_common_share_no_signature(alike):
    """Else long texts that share a phrase here and there would all end up in one group to search."""
    rnd = np.random.default_rng(1)
    frequent = np.zeros(similarity.COUNT_SLOTS, bool)
    common = rnd.integers(0, 2**64 - 1, 60, dtype=np.uint64)
    sets = [np.unique(np.concatenate([common, rnd.integers(0, 2**64 - 1, 2940, dtype=np.uint64)])) for _ in range(40)]
    signed = [segment_signatures(s, alike, frequent) for s in sets]
    linked = sum(np.intersect1d(a, b).size > 0 for a, b in combinations(signed, 2))
    assert linked <= 2


@pytest.mark.parametrize("alike", [(80, 100), (90, 100)])
def test_frequent_shingles_do_not_make_long_sets_sign_with_single_ones(alike):
    rnd = np.random.default_rng(4)
    frequent = rnd.random(similarity.COUNT_SLOTS) < 0.1
    common = rnd.integers(0, 2**64 - 1, 60, dtype=np.uint64)
    sets = [np.unique(np.concatenate([common, rnd.integers(0, 2**64 - 1, 3940, dtype=np.uint64)])) for _ in range(40)]
    signed = [segment_signatures(s, alike, frequent) for s in sets]
    linked = sum(np.intersect1d(a, b).size > 0 for a, b in combinations(signed, 2))
    assert linked <= 40  # of 780 pairs


@pytest.mark.parametrize("alike", [(80, 100), (90, 100)])
@pytest.mark.parametrize("share", [0.1, 0.3, 0.5, 0.7, 1])
def test_long_similar_sets_share_a_signature(alike, share):
    """Also when one of them has enough signing segments by an earlier plan than the other."""
    rnd = np.random.default_rng(5)
    frequent = rnd.random(similarity.COUNT_SLOTS) < share
    for _ in range(150):
        a = np.unique(rnd.integers(0, 2**64 - 1, int(rnd.integers(100, 3000)), dtype=np.uint64))
        kept = len(a) * alike[0] // alike[1] + 1
        # What the smaller set lacks is frequent or rare, so the two differ in their share of frequent shingles.
        order = np.argsort(frequent[similarity.slots_of(a)], kind="stable")
        b = np.sort(a[order[:kept]] if rnd.random() < 0.5 else a[order[-kept:]])
        assert np.intersect1d(segment_signatures(a, alike, frequent), segment_signatures(b, alike, frequent)).size
