"""Align the tokens that two tokenizers give the same text.

Each text is tokenised whole by a byte-level BPE (A) and a sentencepiece model (B).  Where
tokens of both end at the same byte and both next tokens begin with a space, the
text is cut into windows.  Most windows are words that occur again and again, so each
window's alignment is worked out once for its tuple of token ids.

Two tokens are linked where their bytes overlap.  How many documents link two ids is
counted over the whole corpus, and looked up again for blocks of documents at a time.
"""

from __future__ import annotations

import functools
import hashlib
import json
import os
from array import array
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.session import stored
from rivulet.sources.tables import read_table

#: How byte-level BPE cuts a text before it merges bytes.
WORD_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: White-space runs of about a million characters overflow the faster library's stack.
LONG_TEXT = 500_000
#: Documents share the counts that they look up with others, up to so many links between different ids.
BLOCK_LINKS = 1_000_000
#: A task remembers at most about so many windows.
KNOWN_WINDOWS = 500_000


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in byte-level vocabularies: printable ones stand for themselves."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class ByteTokenizer:
    """A byte-level BPE from its ``tokenizers`` file; strings of special tokens are plain text."""

    def __init__(self, path: str) -> None:
        import tiktoken

        self.path = path
        with open(path, encoding="utf-8") as file:
            vocabulary = json.load(file)["model"]["vocab"]
        letters = byte_letters()
        ranks = {bytes(letters[c] for c in token): i for token, i in vocabulary.items() if set(token) <= letters.keys()}
        self.encoding = tiktoken.Encoding("byte-level", pat_str=WORD_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.bytes = [b""] * (max(vocabulary.values()) + 1)
        for token, i in ranks.items():
            self.bytes[i] = token

    @functools.cached_property
    def slow(self):
        from tokenizers import Tokenizer

        found = Tokenizer.from_file(self.path)
        found.encode_special_tokens = True
        return found

    def encode(self, text: str) -> list[int]:
        if len(text) < LONG_TEXT:
            return self.encoding.encode_ordinary(text)
        return self.slow.encode(text, add_special_tokens=False).ids


class PieceTokenizer:
    """A sentencepiece model with bytes for what its pieces do not cover."""

    def __init__(self, path: str) -> None:
        from sentencepiece import SentencePieceProcessor

        self.model = SentencePieceProcessor(model_file=path)
        self.bytes = [
            bytes([int(piece[3:5], 16)]) if self.model.is_byte(i) else piece.replace("▁", " ").encode()
            for i, piece in enumerate(self.model.id_to_piece(list(range(self.model.get_piece_size()))))
        ]

    def encode(self, text: str) -> list[int]:
        return self.model.encode(text)


class Windows(dict):
    """Numbers of windows by their ids, those of B inverted, as bytes; a new window is aligned when first asked for.

    Linked ids are numbered too.  ``links`` holds their numbers, one for each overlap, window after
    window; ``ends`` says where each window's links end.
    """

    def __init__(self, lengths_a: list[int], lengths_b: list[int]) -> None:
        self.lengths_a, self.lengths_b = lengths_a, lengths_b
        self.pairs: dict[tuple[int, int], int] = {}
        self.links, self.ends, self.groups, self.texts = array("i"), array("q", [0]), array("i"), []

    def __missing__(self, key: bytes) -> int:
        ids = np.frombuffer(key, np.int32).tolist()
        rest_a, rest_b = iter([i for i in ids if i >= 0]), iter([~i for i in ids if i < 0])
        groups, end_a, end_b = [], 0, 0
        while True:
            # The side that is behind goes on; where both end together, both do.
            both, behind = end_a == end_b, end_a < end_b
            if both:
                a, b = next(rest_a, None), next(rest_b, None)
                if a is None:
                    break
                groups.append([f"{a}", f"{b}"])
                end_a += self.lengths_a[a]
                end_b += self.lengths_b[b]
            elif behind:
                a = next(rest_a)
                groups[-1][0] += f",{a}"
                end_a += self.lengths_a[a]
            else:
                b = next(rest_b)
                groups[-1][1] += f",{b}"
                end_b += self.lengths_b[b]
            self.links.append(self.pairs.setdefault((a, b), len(self.pairs)))
        self.ends.append(len(self.links))
        self.groups.append(len(groups))
        self.texts.append(";".join(["|".join(g) for g in groups]))
        self[key] = len(self.groups) - 1
        return self[key]


@dataclass
class Aligned:
    """Tokens, groups and linked id pairs of one text."""

    n_a: int = 0
    n_b: int = 0
    n_groups: int = 0
    groups_sha256: str = ""
    links: np.ndarray = field(default_factory=lambda: np.empty(0, np.int32))


class Aligner:
    """Aligns texts, remembering their windows until ``forget``."""

    def __init__(self, a: ByteTokenizer, b: PieceTokenizer) -> None:
        self.a, self.b = a, b
        self.lengths = [np.array([len(t) for t in x.bytes]) for x in (a, b)]
        self.spaced = [np.array([t.startswith(b" ") for t in x.bytes]) for x in (a, b)]
        self.forget()

    def forget(self) -> None:
        self.windows = Windows(*(x.tolist() for x in self.lengths))

    def align(self, text: str | None) -> Aligned:
        """Texts without tokens, or whose tokens do not spell a space and the text, count as having none."""
        raw = b" " + (text or "").encode()
        b = self.b.encode(text or "")
        # The tokens of a byte-level BPE always spell the text.
        if not text or b"".join(map(self.b.bytes.__getitem__, b)) != raw:
            return Aligned()
        a, b = np.array(self.a.encode(" " + text), np.int32), np.array(b, np.int32)
        ends_a, ends_b = np.cumsum(self.lengths[0][a]), np.cumsum(self.lengths[1][b])
        shared = np.zeros(len(raw) + 1, bool)
        shared[ends_a] = True
        j = np.flatnonzero(shared[ends_b])
        i = np.searchsorted(ends_a, ends_b[j])
        cut = np.append(self.spaced[0][a[i[:-1] + 1]] & self.spaced[1][b[j[:-1] + 1]], True)
        i, j = i[cut] + 1, j[cut] + 1
        # Each window's ids of A, then those of B.
        ends, ids = i + j, np.empty(len(a) + len(b), np.int32)
        ids[np.arange(len(a)) + np.repeat(np.append(0, j[:-1]), np.diff(i, prepend=0))] = a
        ids[np.arange(len(b)) + np.repeat(i, np.diff(j, prepend=0))] = ~b
        packed, edges = ids.tobytes(), (4 * ends).tolist()
        windows = self.windows
        found = [windows[packed[begin:end]] for begin, end in zip([0, *edges], edges, strict=False)]
        mark = hashlib.sha256(";".join([windows.texts[w] for w in found]).encode()).hexdigest()
        edges, groups, links = (np.frombuffer(x, x.typecode) for x in (windows.ends, windows.groups, windows.links))
        found = np.array(found)
        sizes = edges[found + 1] - edges[found]
        place = np.repeat(edges[found + 1] - np.cumsum(sizes), sizes) + np.arange(sizes.sum())
        return Aligned(len(a), len(b), int(groups[found].sum()), mark, links[place])


@functools.lru_cache(maxsize=2)
def aligner(a: str, b: str) -> Aligner:
    return Aligner(ByteTokenizer(a), PieceTokenizer(b))


FOUND = pa.schema(
    [
        *((c, pa.int64()) for c in ("block", "id", "n_a", "n_b", "n_groups")),
        ("groups_sha256", pa.string()),
        ("links", pa.list_(pa.int32())),
        ("times", pa.list_(pa.int32())),
        *((c, pa.int32()) for c in ("link", "a", "b", "docs")),
    ]
)


def _rows(**columns) -> pa.RecordBatch:
    size = len(next(iter(columns.values())))
    return pa.RecordBatch.from_arrays(
        [pa.array(columns[f.name], f.type) if f.name in columns else pa.nulls(size, f.type) for f in FOUND], schema=FOUND
    )


def _align_all(texts: DataFrame, a: str, b: str) -> DataFrame:
    """A row for each document with its links, and for each block and linked id pair one with its number of documents."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        worker, block, held = aligner(a, b), TaskContext.get().partitionId() << 24, 0
        worker.forget()
        docs = np.zeros(0, np.int32)

        def counted() -> pa.RecordBatch:
            link = np.flatnonzero(docs)
            ids_a, ids_b = np.array(list(worker.windows.pairs), np.int32).reshape(-1, 2)[link].T
            return _rows(block=np.full(len(link), block), link=link, a=ids_a, b=ids_b, docs=docs[link])

        for batch in batches:
            for begin in range(0, len(batch), 256):
                part = batch.slice(begin, 256)
                found = [worker.align(t.as_py()) for t in part.column("text")]
                distinct = [np.unique(f.links, return_counts=True) for f in found]
                docs = np.concatenate([docs, np.zeros(len(worker.windows.pairs) - len(docs), np.int32)])
                for links, _ in distinct:
                    docs[links] += 1
                yield _rows(
                    block=np.full(len(part), block),
                    id=part.column("id"),
                    **{c: [getattr(f, c) for f in found] for c in ("n_a", "n_b", "n_groups", "groups_sha256")},
                    links=[links for links, _ in distinct],
                    times=[times for _, times in distinct],
                )
                held += sum(len(links) for links, _ in distinct)
                full = len(worker.windows) >= KNOWN_WINDOWS
                if held >= BLOCK_LINKS or full:
                    yield counted()
                    block, held, docs = block + 1, 0, np.zeros(0, np.int32)
                    if full:
                        worker.forget()
        yield counted()

    # Field types in Spark's notation are those of FOUND.
    ddl = (
        "block long, id long, n_a long, n_b long, n_groups long, groups_sha256 string, "
        "links array<int>, times array<int>, link int, a int, b int, docs int"
    )
    return stored(texts.mapInArrow(run, ddl), "alignments")


def _weigh(docs: pa.Table, known: pa.Table) -> pa.Table:
    """Of one block's documents, links whose count is their A id's highest, and the sum of all counts."""
    place = known.column("link").to_numpy()
    counts, best = (np.zeros(place.max(initial=-1) + 1, np.int64) for _ in range(2))
    counts[place], best[place] = known.column("count").to_numpy(), known.column("best").to_numpy(zero_copy_only=False)
    links, times = (docs.column(c).combine_chunks() for c in ("links", "times"))
    ends = links.offsets.to_numpy() - links.offsets[0].as_py()
    ids, often = links.flatten().to_numpy(), times.flatten().to_numpy()
    sums = [np.concatenate([[0], np.cumsum(v)])[ends] for v in (often, often * best[ids], often * counts[ids])]
    totals = {c: pa.array(np.diff(v), pa.int64()) for c, v in zip(("n_links", "n_best", "count_sum"), sums, strict=True)}
    kept = {c: docs.column(c) for c in ("id", "n_a", "n_b", "n_groups", "groups_sha256")}
    return pa.table(kept | totals)


def align_tokens(docs: DataFrame, tokenizer_a: str, tokenizer_b: str, id: str = "doc_id", text: str = "text") -> DataFrame:
    """How the tokens of each text by two tokenizers line up, one row for each input row.

    ``tokenizer_a`` is the path of a byte-level BPE, ``tokenizer_b`` that of a sentencepiece model, both
    readable on every machine.  Returns ``id, n_a, n_b`` (tokens), ``n_groups`` (cuts where both end), ``n_links``
    (pairs of tokens that overlap), ``n_best`` (links with which their A id occurs in
    the most documents), ``count_sum`` (over the links, the number of documents with the
    same one) and ``groups_sha256``.  Null and empty texts, and texts that a
    tokenizer does not give back unchanged, have zeros and an empty hash.
    """
    texts = docs.select(F.col(id).cast("long").alias("id"), F.col(text).alias("text"))
    found = _align_all(texts, tokenizer_a, tokenizer_b)
    pairs = found.where("link is not null").select("block", "link", "a", "b", "docs")
    counts = pairs.groupBy("a", "b").agg(F.sum("docs").alias("count"))
    highest = counts.groupBy(F.col("a").alias("_a")).agg(F.max("count").alias("most"))
    weighed = counts.join(highest, F.col("a") == F.col("_a")).select("a", "b", "count", (F.col("count") == F.col("most")).alias("best"))
    known = pairs.select("block", "link", "a", "b").join(weighed, ["a", "b"]).select(F.col("block").alias("part"), "link", "count", "best")
    aligned = found.where("link is null").select("block", "id", "n_a", "n_b", "n_groups", "groups_sha256", "links", "times")
    ddl = "id long, n_a long, n_b long, n_groups long, groups_sha256 string, n_links long, n_best long, count_sum long"
    return aligned.groupBy("block").cogroup(known.groupBy("part")).applyInArrow(_weigh, ddl)


def aligned_documents(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """Every document's tokens by a byte-level and a piece vocabulary, from the folder ``tokenizers`` or ``TOKENIZER_DIR``."""
    folder = tokenizers or os.environ["TOKENIZER_DIR"]
    found = align_tokens(read_table(spark, root, "documents"), f"{folder}/byte_bpe_50k.json", f"{folder}/piece_bpe_32k.model")
    return found.select(F.col("id").alias("doc_id"), "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
