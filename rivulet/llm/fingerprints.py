"""Fingerprints of texts by locally consistent parsing.

A text is cut into short phrases, the phrases into phrases of phrases, and so on.  Where to
cut is decided by deterministic coin tossing: every symbol is compared with the one before it
until labels from 0 to 5 are left, and phrases begin at the largest of them.  That
depends on a few neighbours only, so equal passages are cut alike wherever they
stand, but for phrases at their ends.  The names of the phrases are therefore the same, and
a fingerprint samples them.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from rivulet.llm.hashing import multipliers, scramble

#: Levels whose phrases are sampled; a phrase has about 3 symbols of the level below it, so these have about 8, 20 and 60 characters.
LEVELS = (2, 3, 4)
#: Bytes of a fingerprint for each level.
SLOTS = 64
#: Texts are parsed together, up to about so many characters.
PARSED_CHARS = 500_000


def before(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """The value before each one; the first of a text is preceded by an invented, different one."""
    found = np.concatenate([values[:1], values[:-1]])
    found[first] = values[first] ^ values.dtype.type(1)
    return found


def tossed(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Labels for values that differ from their neighbours, so that the labels do too.

    A label names the lowest bit in which a value differs from the one before it, and that bit.
    """
    differ = values ^ before(values, first)
    lowest = np.bitwise_count((differ & -differ) - differ.dtype.type(1))
    return (2 * lowest + ((values >> lowest) & values.dtype.type(1)).astype(np.uint8)).astype(np.uint8)


def phrases(symbols: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Names of the phrases of a sequence of texts; ``first`` marks the first symbol, then phrase, of each text."""
    begins = first | (symbols != np.concatenate([symbols[:1], symbols[:-1]]))
    at = np.flatnonzero(begins)
    lengths = np.diff(at, append=len(symbols)).astype(np.uint64)
    # Equal neighbours become one symbol.
    symbols, first = np.where(lengths > 1, scramble(symbols[at] + (lengths << np.uint64(40))), symbols[at]), first[at]
    labels = tossed(symbols, first)
    for _ in range(3):
        labels = tossed(labels, first)
    rises = first | (labels > before(labels, first))
    falls = np.concatenate([first[1:] | (labels[1:] < labels[:-1]), [True]])
    cuts = first | (rises & falls)
    at = np.flatnonzero(cuts)
    lengths = np.diff(at, append=len(symbols))
    place = np.arange(len(symbols)) - np.repeat(at, lengths)
    sums = np.add.reduceat((symbols + np.uint64(1)) * multipliers(int(lengths.max()))[place], at)
    return scramble(sums + lengths.astype(np.uint64)), first[at]


def parsed(texts: Sequence[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Phrase names of each level, from the lowest, with the number of the text that each is from; without empty texts."""
    codes = [np.frombuffer(t.encode("utf-32-le"), np.uint32) for t in texts]
    sizes = np.array([len(c) for c in codes])
    owners = np.flatnonzero(sizes)
    if not len(owners):
        return
    symbols, first = np.concatenate(codes).astype(np.uint64), np.zeros(sizes.sum(), bool)
    first[(np.cumsum(sizes) - sizes)[owners]] = True
    for _ in range(max(LEVELS)):
        symbols, first = phrases(symbols, first)
        yield symbols, owners[np.cumsum(first) - 1]


def fingerprints(texts: Sequence[str]) -> list[str]:
    """A fingerprint for each text: of the phrases in each slot of a level, a byte of the smallest name, 0 without any."""
    found = np.zeros((len(LEVELS), len(texts), SLOTS), np.uint8)
    for level, (names, owners) in enumerate(parsed(texts), start=1):
        if level in LEVELS:
            least = np.full(len(texts) * SLOTS, np.iinfo(np.uint64).max)
            np.minimum.at(least, owners * SLOTS + (names % np.uint64(SLOTS)).astype(int), names // np.uint64(SLOTS))
            marks = np.where(least < np.iinfo(np.uint64).max, least % np.uint64(255) + np.uint64(1), np.uint64(0))
            found[LEVELS.index(level)] = marks.reshape(-1, SLOTS)
    return [row.tobytes().hex() for row in found.transpose(1, 0, 2)]


def add_fingerprints(docs: DataFrame, text: str = "text", name: str = "fingerprint") -> DataFrame:
    """``docs`` with the fingerprint of the column ``text``; a null text counts as empty, a column called ``name`` is replaced."""
    kept = [c for c in docs.columns if c != name]
    schema = docs.select(*kept).withColumn(name, F.lit("")).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [t or "" for t in batch.column(text).to_pylist()]
            parts = np.cumsum([len(t) for t in texts]) // PARSED_CHARS
            cuts = [0, *(np.flatnonzero(np.diff(parts)) + 1).tolist(), len(texts)]
            found = [f for a, b in zip(cuts, cuts[1:], strict=False) for f in fingerprints(texts[a:b])]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), pa.array(found, pa.string())], names=[*kept, name])

    return docs.mapInArrow(run, schema)


def shared_share(a: pd.Series, b: pd.Series) -> pd.Series:
    x, y = (np.frombuffer(bytes.fromhex("".join(s)), np.uint8).reshape(len(s), -1) for s in (a, b))
    filled = ((x > 0) | (y > 0)).sum(axis=1)
    same = ((x == y) & (x > 0)).sum(axis=1)
    # Of two texts that share half their phrases each, a third of all phrases is common to both.
    return pd.Series(np.where(filled > 0, 2 * same / np.maximum(filled + same, 1), 1.0))


def likeness(a: Column | str, b: Column | str) -> Column:
    """The share of phrases, from 0 to 1, that two fingerprinted texts have in common; 1 for equal ones."""
    return F.pandas_udf(shared_share, DoubleType())(a, b)
