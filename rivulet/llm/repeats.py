"""Find long passages that several documents share, with a sparse suffix array.

Instead of every suffix of every text, only those that start near a minimiser are
kept: of each run of neighbouring word sequences, the one whose hash is smallest.
The choice depends on the words alone, so two copies of a passage keep the same
suffixes wherever they stand.  The suffixes are sorted by their first words, and
neighbours that agree there mark a repeat.

Such a match is then extended to the left and to the right.  Every run of words that is as long
as a passage must be and holds a matching suffix is hashed whole, and these hashes are sorted and
compared in the same way.  The runs that another document has too join to passages
that end at the very word where the documents part.

Sorting happens twice: within each batch of documents, and then across all of them.  A
batch sends on only one suffix of each kind, so a passage that a third of all documents share
is not gathered in one task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.llm.hashing import scramble, word_hashes
from rivulet.sources.tables import read_table

#: Every shared passage of so many words is found.
LEAST_WORDS = 50
#: About so many word sequences are sorted at a time within a batch of documents.
SORTED_ROWS = 1 << 20

BASE = np.uint64(0x9E3779B97F4A7C15)
INVERSE = np.uint64(pow(int(BASE), -1, 1 << 64))


def window_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """A hash for each run of ``size`` words."""
    if len(words) < size:
        return np.empty(0, np.uint64)
    count = len(words)
    powers = np.cumprod(np.full(count, BASE, np.uint64))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(words * powers, dtype=np.uint64)])
    back = np.cumprod(np.full(count - size + 1, INVERSE, np.uint64))
    return scramble((sums[size:] - sums[: count - size + 1]) * back)


def sliding(pick: np.ufunc, values: np.ndarray, size: int) -> np.ndarray:
    """``pick`` (minimum or maximum) over each run of ``size`` values, by doubling."""
    reach = 1
    while reach * 2 <= size:
        values = pick(values[:-reach], values[reach:])
        reach *= 2
    return pick(values[: len(values) - (size - reach)], values[size - reach :]) if size > reach else values


def suffix_starts(words: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts of the kept suffixes, and a hash of the first ``matched_words(least)`` words of each.

    Any ``least`` words in a row hold a minimiser, and on one side of it enough of
    them for a suffix that lies within.
    """
    compared = matched_words(least)
    core = 2 * compared - least
    reach = least - core + 1
    hashes = window_hashes(words, core)
    if len(hashes) < reach:
        return np.empty(0, int), np.empty(0, np.uint64)
    lowest = sliding(np.minimum, hashes, reach)
    edge = np.zeros(reach - 1, np.uint64)
    chosen = np.flatnonzero(sliding(np.maximum, np.concatenate([edge, lowest, edge]), reach) == hashes)
    starts = np.unique(np.concatenate([chosen, chosen - (compared - core)]))
    keys = window_hashes(words, compared)
    starts = starts[(starts >= 0) & (starts < len(keys))]
    return starts, keys[starts]


def matched_words(least: int) -> int:
    """How many words two suffixes must share to count as a match: four fifths of ``least``."""
    return -(-4 * least // 5)


def shared_by_neighbours(keys: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Of rows sorted by key: whether another document has the same key, and where each key starts."""
    starts = np.flatnonzero(np.diff(keys, prepend=keys[0] ^ 1))
    differs = np.minimum.reduceat(ids, starts) < np.maximum.reduceat(ids, starts)
    return np.repeat(differs, np.diff(starts, append=len(keys))), starts


def neighbour_runs(ids: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Id, first and last start of each run of neighbouring starts in a document."""
    order = np.lexsort((starts, ids))
    ids, starts = ids[order], starts[order]
    breaks = np.flatnonzero((ids[1:] != ids[:-1]) | (starts[1:] - starts[:-1] > 1)) + 1
    first, last = np.append(0, breaks)[: len(ids)], np.append(breaks, len(ids))[: len(ids)] - 1
    return ids[first], starts[first], starts[last]


def around(first: np.ndarray, last: np.ndarray, before: int, count: int) -> np.ndarray:
    """Numbers below ``count`` that lie in a range from ``first - before`` to ``last``."""
    edges = np.zeros(count + 1, int)
    np.add.at(edges, np.clip(first - before, 0, count), 1)
    np.add.at(edges, np.clip(last + 1, 0, count), -1)
    return np.flatnonzero(np.cumsum(edges[:-1]))


def merged(first: np.ndarray, last: np.ndarray, size: int) -> list[dict[str, int]]:
    """Word ranges covered by runs of ``size`` words that start from ``first`` to ``last``."""
    order = np.argsort(first, kind="stable")
    begins, ends = first[order], np.maximum.accumulate(last[order] + size)
    breaks = np.flatnonzero(begins[1:] > ends[:-1]) + 1
    return [{"begin": int(b), "end": int(e)} for b, e in zip(begins[np.r_[0, breaks]], ends[np.r_[breaks, len(ends)] - 1], strict=True)]


def gathered(found: Iterable[tuple[int, np.ndarray, np.ndarray]]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Keys, ids and starts of several documents together, from each one's id, starts and keys."""
    held, count = [], 0
    for item in chain(found, [None]):
        if item is not None:
            held.append(item)
            count += len(item[1])
        if count and (item is None or count >= SORTED_ROWS):
            ids, starts, keys = zip(*held, strict=True)
            yield np.concatenate(keys).view(np.int64), np.repeat(np.array(ids, np.int64), [len(s) for s in starts]), np.concatenate(starts)
            held, count = [], 0


def repeated_starts(docs: DataFrame, pick: Callable[[pa.RecordBatch], Iterable[tuple[int, np.ndarray, np.ndarray]]]) -> DataFrame:
    """Where documents have a word sequence that another one has too: ``id`` and ``runs`` of neighbouring starts.

    ``pick`` gives the id of each document in a batch with starts and hashes of its sequences.
    """
    # ``last`` is negative for a sequence that is still to be compared.
    schema = pa.schema([("key", pa.int64()), ("id", pa.int64()), ("start", pa.int64()), ("last", pa.int64())])
    ddl = "key long, id long, start long, last long"

    def open_rows(keys: np.ndarray, ids: np.ndarray, starts: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([*map(pa.array, (keys, ids, starts, np.full(len(keys), -1)))], schema=schema)

    def shared_rows(ids: np.ndarray, starts: np.ndarray) -> pa.RecordBatch:
        ids, first, last = neighbour_runs(ids, starts)
        return pa.RecordBatch.from_arrays([*map(pa.array, (scramble(ids.view(np.uint64)).view(np.int64), ids, first, last))], schema=schema)

    def select(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for keys, ids, starts in gathered(pick(batch)):
                order = np.lexsort((ids, keys))
                keys, ids, starts = keys[order], ids[order], starts[order]
                shared, first = shared_by_neighbours(keys, ids)
                yield shared_rows(ids[shared], starts[shared])
                # One of each kind goes on; all sequences of a document that is alone with its kind do.
                go = ~shared
                go[first] = True
                yield open_rows(keys[go], ids[go], starts[go])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [np.empty(0, np.int64)] * 3
        for batch in chain(batches, [None]):
            if batch is not None:
                known = pc.greater_equal(batch.column("last"), 0)
                yield batch.filter(known)
                fresh = batch.filter(pc.invert(known))
                held = [np.concatenate([h, fresh.column(c).to_numpy()]) for h, c in zip(held, ("key", "id", "start"), strict=True)]
            keys, ids, starts = held
            # The last key may go on in the next batch.
            whole = len(keys) if batch is None else int(np.searchsorted(keys, keys[-1])) if len(keys) else 0
            if whole:
                shared = shared_by_neighbours(keys[:whole], ids[:whole])[0]
                yield shared_rows(ids[:whole][shared], starts[:whole][shared])
                held = [h[whole:] for h in held]

    found = docs.mapInArrow(select, ddl).repartition("key").sortWithinPartitions("key", "id").mapInArrow(compare, ddl)
    return found.groupBy("id").agg(F.collect_list(F.struct("start", "last")).alias("runs"))


def repeated_passages(docs: DataFrame, id: str = "doc_id", text: str = "text", least_words: int = LEAST_WORDS) -> DataFrame:
    """Word ranges of each document that another document repeats: ``id`` and ``spans``.

    The spans cover exactly the words that lie in a passage of at least ``least_words`` words
    that another document has too.  Words are separated by white space, and
    A-Z equal a-z.  Documents without repeats, with null or short texts or a null id are
    left out; rows with the same integer id count as one document.
    """
    before = least_words - matched_words(least_words)

    def suffixes(batch: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        for i, t in zip(batch.column("id").to_pylist(), batch.column("text"), strict=True):
            yield i, *suffix_starts(word_hashes(t.as_py() or b""), least_words)

    def extended(batch: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        for i, t, r in zip(batch.column("id").to_pylist(), batch.column("text"), batch.column("runs"), strict=True):
            keys = window_hashes(word_hashes(t.as_py() or b""), least_words)
            starts = around(*ends_of(r), before, len(keys))
            yield i, starts, keys[starts]

    def ends_of(runs: pa.ListScalar) -> tuple[np.ndarray, np.ndarray]:
        return runs.values.field("start").to_numpy(), runs.values.field("last").to_numpy()

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("begin", pa.int64()), ("end", pa.int64())]))
        for batch in batches:
            spans = [merged(*ends_of(r), least_words) for r in batch.column("runs")]
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(spans, kind)], names=["id", "spans"])

    named = docs.select(F.col(id).cast("long").alias("id"), F.col(text).cast("binary").alias("text")).where("id is not null")
    matches = repeated_starts(named, suffixes)
    found = repeated_starts(named.join(matches, "id"), extended)
    return found.mapInArrow(join, "id long, spans array<struct<begin: long, end: long>>").withColumnRenamed("id", id)


def shared_passages(spark: SparkSession, root: str) -> DataFrame:
    """For every document, the passages of 50 words or more that other documents repeat."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    found = docs.select("doc_id").join(repeated_passages(docs), "doc_id", "left")
    words = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["begin"])
    return found.select(
        "doc_id", F.coalesce(words, F.lit(0)).alias("n_repeated"), F.coalesce("spans", F.array()).alias("spans")
    )
