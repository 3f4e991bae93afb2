"""Find benchmark passages in documents with a multi-pattern search over words.

Every run of ``window`` consecutive words of a benchmark item is a pattern; an
item with fewer words is one shorter pattern.  The search is Wu and Manber's,
with words as symbols.  A shift table says, for the pair of words under the end
of the search window, how far the window can jump because no pattern could end
earlier.  Where the jump is zero, that pair selects a bucket of patterns, the
first pair of the window narrows it, and the words themselves are compared.

Patterns of different lengths are searched separately, so that a short item does
not shorten the jumps for all others.  The patterns reach the tasks in packs of
bounded size, with one pass over the documents for each pack.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, IntegerType, LongType, StringType, StructField, StructType

from rivulet.sources.tables import read_table

WINDOW = 10
#: Bytes of benchmark text whose patterns are held in memory at once.
PACK_BYTES = 16 << 20

#: For bytes of UTF-8: A-Z become lower case; 0-9, a-z and what is beyond ASCII stay; the rest separates words.
FOLD = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32 for c in range(256))

SPAN = StructType([StructField("begin", IntegerType()), StructField("end", IntegerType())])
FOUND = StructType(
    [StructField("n_words", LongType()), StructField("spans", ArrayType(SPAN)), StructField("items", ArrayType(StringType()))]
)

Words = list[bytes]


def words_of(text: bytes | None) -> Words:
    return (text or b"").translate(FOLD).split()


class PatternSearch:
    """Wu-Manber search for patterns of one length, in words."""

    def __init__(self, length: int, patterns: dict[tuple[bytes, ...], set[str]]) -> None:
        self.length = length
        self.patterns = patterns
        self.furthest = max(1, length - 1)
        self.shift: dict[tuple[bytes, ...], int] = {}
        self.buckets: dict[tuple[bytes, ...], set[tuple[bytes, ...]]] = defaultdict(set)
        for p in patterns:
            self.buckets[p[-2:]].add(p[:2])
            for end in range(min(2, length), length + 1):
                pair = p[max(0, end - 2) : end]
                self.shift[pair] = min(self.shift.get(pair, self.furthest), length - end)

    def ends(self, words: Words) -> Iterator[tuple[int, set[str]]]:
        """Where a pattern ends (exclusive), with the items it belongs to."""
        shift, furthest, length = self.shift, self.furthest, self.length
        if length == 1:
            yield from ((i + 1, self.patterns[(w,)]) for i, w in enumerate(words) if (w,) in self.patterns)
            return
        end, n = length, len(words)
        while end <= n:
            pair = (words[end - 2], words[end - 1])
            jump = shift.get(pair, furthest)
            if jump:
                end += jump
                continue
            start = end - length
            if (words[start], words[start + 1]) in self.buckets[pair]:
                items = self.patterns.get(tuple(words[start:end]))
                if items is not None:
                    yield end, items
            end += 1


def build_searches(benchmark: list[tuple[str | None, bytes | None]], window: int) -> list[PatternSearch]:
    by_length: dict[int, dict[tuple[bytes, ...], set[str]]] = defaultdict(lambda: defaultdict(set))
    for item, text in benchmark:
        words = words_of(text)
        length = min(window, len(words))
        for start in range(len(words) - length + 1 if length else 0):
            by_length[length][tuple(words[start : start + length])].update([] if item is None else [item])
    return [PatternSearch(length, dict(patterns)) for length, patterns in by_length.items()]


def merge_spans(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    merged: list[tuple[int, int]] = []
    for begin, end in sorted(spans):
        if merged and begin <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(end, merged[-1][1]))
        else:
            merged.append((begin, end))
    return merged


def packs(items: DataFrame, item_id: str, text: str, pack_bytes: int) -> Iterator[list[tuple[str | None, bytes | None]]]:
    """The benchmark in parts of about ``pack_bytes`` of text; at least one part, which may be empty."""
    pack, size = [], 0
    for row in items.select(F.col(item_id).cast("string"), F.col(text).cast("binary")).toLocalIterator():
        pack.append((row[0], None if row[1] is None else bytes(row[1])))
        size += len(row[1] or b"")
        if size >= pack_bytes:
            yield pack
            pack, size = [], 0
    yield pack


def find_passages(
    docs: DataFrame,
    items: DataFrame,
    text: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
    window: int = WINDOW,
    drop_text: bool = False,
    pack_bytes: int = PACK_BYTES,
) -> DataFrame:
    """``docs`` with the benchmark passages found in each text.

    Adds ``n_words``, ``spans`` (disjoint word ranges ``[begin, end)`` covered by
    patterns, in order) and ``items`` (the distinct benchmark ids found, sorted as
    strings).  Input columns with these names are replaced.  ``drop_text`` leaves
    the text out of the result.  Null or empty texts have no words and match
    nothing; benchmark items without words are no patterns; a pattern whose item
    has no id counts in ``spans`` only.
    """
    kept = [f for f in docs.schema if f.name not in FOUND.names]
    carried = docs.select(*(F.col(f"`{f.name}`") for f in kept))
    for number, pack in enumerate(packs(items, item_id, item_text, pack_bytes)):
        if number and not pack:
            break
        schema = StructType([*kept, *FOUND])
        carried = carried.mapInArrow(_search(docs.sparkSession, pack, window, text, schema, bool(number)), schema)
    return carried.drop(text) if drop_text else carried


def _search(spark: SparkSession, pack: list, window: int, text: str, schema: StructType, again: bool):
    shared = spark.sparkContext.broadcast(pack)
    out = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        searches = build_searches(shared.value, window)
        for batch in batches:
            found: dict[str, list] = {name: [] for name in FOUND.names}
            earlier = zip(batch.column("spans").to_pylist(), batch.column("items").to_pylist(), strict=True) if again else None
            for value in batch.column(text):
                words = words_of(value.as_py().encode() if value.is_valid else None)
                spans, items = [], set()
                for search in searches:
                    for end, names in search.ends(words):
                        spans.append((end - search.length, end))
                        items |= names
                if earlier:
                    old_spans, old_items = next(earlier)
                    spans += [(s["begin"], s["end"]) for s in old_spans]
                    items |= set(old_items)
                found["n_words"].append(len(words))
                found["spans"].append([{"begin": b, "end": e} for b, e in merge_spans(spans)])
                found["items"].append(sorted(items))
            columns = [
                pa.array(found[f.name], f.type) if f.name in found else batch.column(f.name).cast(f.type) for f in out
            ]
            yield pa.RecordBatch.from_arrays(columns, schema=out)

    return run


def words_hit() -> Column:
    return F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["begin"])


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """For every document, how much of it repeats benchmark items, and which."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    found = find_passages(docs, read_table(spark, root, "benchmark"), drop_text=True)
    n_hit = words_hit()
    return found.select(
        "doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (n_hit > 0).alias("contaminated"),
    )
