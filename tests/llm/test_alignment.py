"""Token alignment against a plain version that compares every pair of tokens of a text."""

import hashlib
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from rivulet.llm import alignment
from rivulet.llm.alignment import ByteTokenizer, align_tokens, aligned_documents

FOLDER = os.environ["TOKENIZER_DIR"]
PATHS = f"{FOLDER}/byte_bpe_50k.json", f"{FOLDER}/piece_bpe_32k.model"
ODD = [
    "It's a plain text, isn't it?  Two  spaces\n\n and\ttabs ",
    "日本語のテキスト and émigré naïveté ▁ mark",
    "emoji 🙂🙃 and \x00 zero",
    "<|endoftext|> <s> </s> <unk> <0x41>",
    "aaaa" * 500,
    " ",
    "\n",
    " lead",
    "x",
    " 　wide",
    "ﬁ ligature é",
]


def plain_alignments(rows):
    """From the libraries' own token lists, all pairs of tokens checked for overlap."""
    first, second = Tokenizer.from_file(PATHS[0]), SentencePieceProcessor(model_file=PATHS[1])
    first.encode_special_tokens = True
    letters = alignment.byte_letters()
    linked = []
    for doc, text in rows:
        a = first.encode(" " + text, add_special_tokens=False) if text else None
        spelled_a = [bytes(letters[c] for c in t) for t in a.tokens] if a else []
        b = second.encode(text) if text else []
        spelled_b = [bytes([int(p[3:5], 16)]) if second.is_byte(i) else p.replace("▁", " ").encode() for i, p in zip(b, map(second.id_to_piece, b))]
        if not text or {b"".join(spelled_a), b"".join(spelled_b)} != {b" " + text.encode()}:
            linked.append((doc, 0, 0, [], ""))
            continue
        spans = []
        for ids, spelled in ((a.ids, spelled_a), (b, spelled_b)):
            ends = [sum(map(len, spelled[: i + 1])) for i in range(len(ids))]
            spans.append([(i, e - len(s), e) for i, s, e in zip(ids, spelled, ends)])
        links = [(i, j) for i, s, e in spans[0] for j, t, f in spans[1] if s < f and t < e]
        cuts = sorted({e for *_, e in spans[0]} & {e for *_, e in spans[1]})
        groups = [
            "|".join(",".join(str(i) for i, _, e in side if low < e <= high) for side in spans)
            for low, high in zip([0, *cuts], cuts)
        ]
        linked.append((doc, len(a.ids), len(b), links, ";".join(groups)))
    counts = Counter(pair for *_, links, _ in linked for pair in set(links))
    most = Counter()
    for (a, _), n in counts.items():
        most[a] = max(most[a], n)
    return sorted(
        (
            doc,
            n_a,
            n_b,
            len(groups.split(";")) if groups else 0,
            len(links),
            sum(counts[p] == most[p[0]] for p in links),
            sum(counts[p] for p in links),
            hashlib.sha256(groups.encode()).hexdigest() if groups else "",
        )
        for doc, n_a, n_b, links, groups in linked
    )


@pytest.mark.parametrize("block_links,windows", [(1, 10**6), (1, 1), (10**6, 10**6)])
def test_odd_and_stored_texts(spark, data_dir, monkeypatch, block_links, windows):
    monkeypatch.setattr(alignment, "BLOCK_LINKS", block_links)
    monkeypatch.setattr(alignment, "KNOWN_WINDOWS", windows)
    stored = spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet").where("length(text) < 3000").limit(40)
    rows = [*enumerate([*ODD, None, "", "x"]), *[(100 + i, r["text"]) for i, r in enumerate(stored.collect())], (3, "twice")]
    table = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 as id", "2 as block", "3 as links").repartition(3)
    found = align_tokens(table, *PATHS)
    columns = ["id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]
    assert sorted(map(tuple, found.select(columns).collect())) == plain_alignments(rows)


def test_very_long_texts_have_the_same_tokens():
    fast = ByteTokenizer(PATHS[0])
    for text in ODD:
        assert fast.encode(text) == fast.slow.encode(text, add_special_tokens=False).ids
    assert len(fast.encode(" " * 1_500_000)) == 1_500_000


def test_no_documents(spark):
    assert align_tokens(spark.createDataFrame([], "doc_id long, text string"), *PATHS).count() == 0


def test_documents_table(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    found = aligned_documents(spark, root)
    assert found.columns == ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]
    assert found.count() == spark.read.parquet(f"{root}/documents.parquet").count()
    assert found.agg(F.sum("n_best")).first()[0] > 0
