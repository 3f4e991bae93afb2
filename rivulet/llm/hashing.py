"""Words and word shingles of a text as 64-bit hashes, computed with array operations."""

from __future__ import annotations

import functools

import numpy as np

#: Bytes that separate words: ASCII white space.
SEPARATORS = b"\x09\x0a\x0b\x0c\x0d\x20"
LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))
IN_WORD = np.array([c not in SEPARATORS for c in range(256)])


def scramble(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly; a different value for every input."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@functools.lru_cache(maxsize=4)
def _multipliers(count: int) -> np.ndarray:
    return scramble(np.arange(1, count + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))


def multipliers(count: int) -> np.ndarray:
    """``count`` fixed random factors, one for each position in a word or shingle."""
    return _multipliers(1 << max(8, (count - 1).bit_length()))[:count]


def word_hashes(text: bytes, in_word: np.ndarray = IN_WORD) -> np.ndarray:
    """A hash for each word of UTF-8 ``text``, with A-Z read as a-z."""
    letters = np.frombuffer(text.translate(LOWER), np.uint8)
    inside = in_word[letters]
    edges = np.flatnonzero(np.diff(inside, prepend=False, append=False))
    lengths = edges[1::2] - edges[::2]
    if not len(lengths):
        return np.empty(0, np.uint64)
    first = np.cumsum(lengths) - lengths
    place = np.arange(first[-1] + lengths[-1]) - np.repeat(first, lengths)
    factors = multipliers(int(lengths.max()))[place]
    sums = np.add.reduceat((letters[inside].astype(np.uint64) + np.uint64(1)) * factors, first)
    return scramble(sums + lengths.astype(np.uint64))


def shingles(words: np.ndarray, size: int) -> np.ndarray:
    """Sorted distinct hashes of all runs of ``size`` words; fewer words are one shorter run."""
    used = min(size, len(words))
    if not used:
        return words
    sums = np.full(len(words) - used + 1, used, np.uint64)
    for i, factor in enumerate(multipliers(used)):
        sums += words[i : len(words) - used + 1 + i] * factor
    return np.unique(scramble(sums))
