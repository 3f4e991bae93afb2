"""Fingerprints: equal passages have equal phrases anywhere, likeness follows the shared part, odd texts."""

import random

import numpy as np
from pyspark.sql import functions as F

from rivulet.llm.fingerprints import SLOTS, add_fingerprints, fingerprints, likeness, parsed, shared_share

WORDS = ["".join(random.Random(i).choices("etaoinshrdlu", k=2 + i % 7)) for i in range(2000)]


def prose(seed, words):
    return " ".join(random.Random(seed).choices(WORDS, k=words))


def test_a_passage_has_the_same_phrases_at_every_offset():
    passage = prose(1, 400)
    texts = [passage, *(prose(i, i)[:i] + passage + prose(50 + i, 30) for i in range(2, 40))]
    for level, (names, owners) in enumerate(parsed(texts), start=1):
        own = names[owners == 0].tolist()
        # A phrase depends on a few neighbours only, so no more than some at each end may differ.
        inner = own[8:-8]
        assert inner or level > 3
        for i in range(1, len(texts)):
            there = names[owners == i].tolist()
            assert any(there[k : k + len(inner)] == inner for k in range(len(there))), (level, i)


def test_phrases_are_short_and_shrink_every_level():
    for text in ("ab" * 5000, "a" * 5000, "abcdefgh" * 900, prose(3, 3000)):
        size = len(text)
        for names, _ in parsed([text]):
            assert 0 < len(names) <= max(1, size / 2 + 1)
            size = len(names)


def test_texts_are_parsed_alike_alone_and_together():
    texts = ["", "x", "xx", "xy", prose(4, 60), "", "é日🙂" * 40, "\x00", "x"]
    assert fingerprints(texts) == [fingerprints([t])[0] for t in texts]
    assert fingerprints([]) == []
    assert set(fingerprints(["", ""])) == {"00" * SLOTS * 3}


def test_likeness_follows_the_shared_part():
    a, b = prose(5, 1000), prose(6, 1000)
    mixed = [a[: len(a) * k // 4] + b[len(b) * k // 4 :] for k in range(5)]
    shares = shared_share(*[np.array(x) for x in (fingerprints([a] * 5), fingerprints(mixed))]).tolist()
    assert shares[4] == 1
    assert all(abs(s - k / 4) < 0.15 for k, s in enumerate(shares))


def test_odd_rows(spark):
    rows = [(1, None, "old"), (1, "", "old"), (2, "same " * 3, None), (3, "same " * 3, None), (None, "long " * 300_000, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, fingerprint string")
    found = add_fingerprints(docs)
    assert found.columns == docs.columns
    marks = [r["fingerprint"] for r in found.collect()]
    assert marks[0] == marks[1] != marks[2] == marks[3]
    both = found.select(likeness("fingerprint", "fingerprint").alias("own"), likeness("fingerprint", F.lit(marks[2])).alias("other"))
    assert {r["own"] for r in both.collect()} == {1.0}
    assert [r["other"] for r in both.collect()][:4] == [0, 0, 1, 1]
    assert add_fingerprints(docs.limit(0)).count() == 0
