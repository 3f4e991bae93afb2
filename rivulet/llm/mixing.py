"""Mix sources to target weights from fixed-length blocks of words.

The words of each source are packed, document after document, into blocks of a
fixed length.  The mix is written as output shards of a fixed number of slots.
Each shard draws from a multinomial how many of its slots go to each source.
The slots of a source are numbered across shards, and slot ``k`` takes block
``permutation(k)``: a keyed pseudorandom permutation of the block numbers, new
for every pass over the source.  Blocks therefore repeat as evenly as possible,
and no step has to sort or shuffle text to randomise its order.

Random draws alone would leave each source a little above or below its target.
Slots beyond the target are cut off, and one closing shard takes what is still
missing, so every source ends within one word of its target.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rivulet.session import stored
from rivulet.sources.tables import read_table

#: What the text is cut into: runs of anything but ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (5.0, 2.0, 1.0)
#: Word positions are summed in this many parts per source, so no task holds a whole source.
PARTS = 512


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def target_sizes(sizes: Sequence[int], weights: Sequence[float], budget: float, most: float) -> list[float]:
    """Share ``budget`` by weight, no target above ``most`` times its size.

    What a capped source cannot take is shared among the others by weight,
    until none is above its cap.
    """
    targets = [0.0] * len(sizes)
    open_, left = set(range(len(sizes))), float(budget)
    while open_:
        share = left / sum(weights[i] for i in open_)
        full = {i for i in open_ if share * weights[i] >= most * sizes[i]}
        for i in full or open_:
            targets[i] = most * sizes[i] if full else share * weights[i]
        if not full:
            break
        left -= sum(targets[i] for i in full)
        open_ -= full
    return targets


def permute(index: np.ndarray, n: np.ndarray, key: np.ndarray) -> np.ndarray:
    """Position of each ``index`` under the pseudorandom permutation of ``range(n)`` that ``key`` names.

    A four-round Feistel network permutes the next larger square power of two;
    results outside ``range(n)`` are permuted again until they fall inside.
    """
    half = np.maximum(1, np.ceil(np.log2(np.maximum(n, 2)) / 2)).astype(np.uint64)
    mask = (np.uint64(1) << half) - np.uint64(1)
    out, todo = index.astype(np.uint64), np.arange(len(index))
    while len(todo):
        bits, low, k = half[todo], mask[todo], key[todo].astype(np.uint64)
        left, right = out[todo] >> bits, out[todo] & low
        for step in range(4):
            mixed = (right + k + np.uint64(step + 1)) * np.uint64(0x9E3779B97F4A7C15)
            mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
            left, right = right, left ^ ((mixed >> np.uint64(32)) & low)
        out[todo] = (left << bits) | right
        todo = todo[out[todo] >= n[todo].astype(np.uint64)]
    return out.astype(np.int64)


def word_positions(docs: DataFrame, parts: int = PARTS) -> DataFrame:
    """``docs`` with ``start``, the words of its source before each row, and ``place``, which tells equal rows apart.

    Running sums are taken inside hash parts of a source, and the parts' totals
    are summed in turn, so a source that holds most rows is still spread out.
    """
    parted = docs.withColumn("part", F.pmod(F.xxhash64("key"), F.lit(parts)))
    inside = Window.partitionBy("source_no", "part").orderBy(F.xxhash64("key", F.lit(1)), "key", "size")
    earlier = Window.partitionBy("source_no").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        parted.groupBy("source_no", "part")
        .agg(F.sum("size").alias("n"))
        .select("source_no", "part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("offset"))
    )
    running = F.sum("size").over(inside.rowsBetween(Window.unboundedPreceding, Window.currentRow)) - F.col("size")
    return (
        parted.withColumns({"running": running, "place": F.row_number().over(inside)})
        .join(offsets, ["source_no", "part"])
        .withColumn("start", F.col("running") + F.col("offset"))
        .drop("part", "running", "offset")
    )


def slots(spark: SparkSession, plan: pd.DataFrame, block_words: int, shard_slots: int, seed: int) -> DataFrame:
    """One row per slot of the mix: shard, source, pass over the source, block, and words taken from it.

    ``plan`` has a row for each source with its number, size and target.
    """
    size, target = plan["size"].to_numpy(np.int64), plan["target"].round().to_numpy(np.int64)
    blocks = -(-size // block_words)
    whole = np.where(size > 0, target // np.maximum(size, 1), 0)
    rest = target - whole * size
    wanted = whole * blocks + -(-rest // block_words)
    if not wanted.sum():
        return spark.createDataFrame([], "shard long, source_no int, pass int, block long, words long")
    shards = math.ceil(wanted.sum() / shard_slots)
    shares = wanted / wanted.sum()

    def draw(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for shard in batch["id"]:
                counts = np.random.default_rng([seed, shard]).multinomial(shard_slots, shares)
                used = np.flatnonzero(counts)
                yield pd.DataFrame({"shard": shard, "source_no": used.astype(np.int32), "n": counts[used]})

    def take(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples(index=False):
                for first in range(row.first, row.last, 1 << 16):
                    k = np.arange(first, min(first + (1 << 16), row.last))
                    s, n = row.source_no, blocks[row.source_no]
                    turn, index = k // n, k % n
                    # A last block that is not full always ends its pass.
                    full = size[s] // block_words
                    key = np.abs(turn + 1_000_003 * s + 7_919 * seed)
                    block = np.where(index < full, 0, index)
                    block[index < full] = permute(index[index < full], np.full((index < full).sum(), full), key[index < full])
                    words = np.minimum(block_words, np.where(turn < whole[s], size[s], rest[s]) - index * block_words)
                    yield pd.DataFrame(
                        {"shard": row.shard, "source_no": np.int32(s), "pass": turn.astype(np.int32), "block": block, "words": words}
                    )

    drawn = spark.range(shards).mapInPandas(draw, "shard long, source_no int, n long")
    upto = Window.partitionBy("source_no").orderBy("shard")
    limits = F.element_at(F.array(*(F.lit(int(w)) for w in wanted)), F.col("source_no") + 1)
    ends = drawn.withColumn("end", F.sum("n").over(upto)).select(
        "shard",
        "source_no",
        F.least(F.col("end") - F.col("n"), limits).alias("first"),
        F.least("end", limits).alias("last"),
    )
    reached = ends.groupBy("source_no").agg(F.max("last").alias("reached"))
    closing = (
        spark.range(len(plan))
        .select(F.col("id").cast("int").alias("source_no"))
        .join(reached, "source_no", "left")
        .select(F.lit(shards).cast("long").alias("shard"), "source_no", F.coalesce("reached", F.lit(0)).alias("first"), limits.alias("last"))
    )
    return (
        ends.unionByName(closing)
        .where("first < last")
        .repartition(min(shards + 1, 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))), "shard")
        .mapInPandas(take, "shard long, source_no int, pass int, block long, words long")
    )


def mix_sources(
    docs: DataFrame,
    weights: Sequence[float] = WEIGHTS,
    budget_share: float = 1.0,
    most: float = 3.0,
    block_words: int = 64,
    shard_slots: int = 4096,
    seed: int = 17,
) -> DataFrame:
    """Which words of which document each slot of the mix takes.

    ``docs`` has ``key``, ``source`` and ``size`` (words, long) and may have more
    columns, which are kept.  Sources in code point order, null last, get
    ``weights`` in turn and share ``budget_share`` of all words; a source gives at
    most ``most`` (a whole number) times its words, and so does each document.

    The result has one row per document and slot that takes words from it:
    ``source_size``, ``target``, ``shard``, ``pass``, ``block`` and the range ``[from_word,
    to_word)``.  A document that is not taken, or has no words, has one row where
    these last five are null.  Repeated rows are placed one by one.  The sources
    and their totals are held on Spark's driver; rows are not.
    """
    spark = docs.sparkSession
    totals = docs.groupBy("source").agg(F.sum("size").alias("size")).toPandas()
    order = sorted(range(len(totals)), key=lambda i: (totals["source"][i] is None, totals["source"][i] or ""))
    plan = totals.iloc[order].reset_index(drop=True)
    cycle = [weights[i % len(weights)] for i in range(len(plan))]
    plan["target"] = target_sizes(plan["size"].tolist(), cycle, budget_share * float(plan["size"].sum()), most)
    schema = "source string, source_size long, target double, source_no int"
    rows = [(s, int(n), float(t), i) for i, (s, n, t) in enumerate(plan.itertuples(index=False))]
    facts = F.broadcast(spark.createDataFrame(rows, schema))
    numbered = docs.join(facts, docs["source"].eqNullSafe(facts["source"])).drop(facts["source"])
    placed = word_positions(numbered)
    first, last = F.floor(F.col("start") / block_words), F.floor((F.col("start") + F.greatest("size", F.lit(1)) - 1) / block_words)
    pieces = placed.withColumn("block", F.explode(F.sequence(first, last)))
    # Slots grow with the data, and their size is unknown before they are made: never broadcast them.
    taken = slots(spark, plan, block_words, shard_slots, seed).hint("merge")
    begin = F.col("block") * block_words - F.col("start")
    joined = pieces.join(taken, ["source_no", "block"], "left").withColumns(
        {"from_word": F.greatest(begin, F.lit(0)), "to_word": F.least(begin + F.col("words"), F.col("size"))}
    )
    used = F.col("words").isNotNull() & (F.col("from_word") < F.col("to_word"))
    blank = {c: F.when(used, F.col(c)) for c in ("shard", "pass", "block", "from_word", "to_word")}
    return joined.withColumns(blank).drop("words")


def document_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words a mix of all documents by source weight takes from each document."""
    docs = read_table(spark, root, "documents").select("doc_id", "source", word_count(F.col("text")).alias("size"))
    # Three narrow columns, kept so that the texts are counted once.
    mix = mix_sources(stored(docs.withColumnRenamed("doc_id", "key"), "mix-sizes"))
    return (
        mix.groupBy("source_no", "start", "place", "key", "size", "source_size", "target")
        .agg(F.coalesce(F.sum(F.col("to_word") - F.col("from_word")), F.lit(0)).alias("taken"))
        .select(F.col("key").alias("doc_id"), "size", "source_size", "target", "taken")
    )


def passages(text: str, size: int, pieces: list[dict[str, int]]) -> Iterator[str]:
    """The passages of a text of ``size`` words that ``pieces`` take, adjoining ones together."""
    spans: list[tuple[int, int]] = []
    joined: list[list[int]] = []
    for turn, begin, end in sorted((p["pass"], p["from_word"], p["to_word"]) for p in pieces):
        if joined and joined[-1][0] == turn and joined[-1][2] == begin:
            joined[-1][2] = end
        else:
            joined.append([turn, begin, end])
    for _, begin, end in joined:
        if end - begin == size:
            yield text
        else:
            spans = spans or [m.span() for m in re.finditer(WORD, text)]
            yield text[spans[begin][0] : spans[end - 1][1]]


def mixed_texts(docs: DataFrame, text: str = "text", source: str = "source", **options) -> DataFrame:
    """The mix as texts: documents cut down, left whole or repeated as the weight of their source asks.

    Every passage taken becomes a row that keeps the document's other columns.
    Blocks that adjoin in a document are one passage, and a document taken whole
    keeps its text unchanged.  ``options`` go to ``mix_sources``.  Rows that are equal
    in all columns count as one; documents without words are not taken.
    """
    columns = docs.columns
    row = F.xxhash64(*(F.col(f"`{c}`") for c in columns))
    sizes = docs.select(row.alias("key"), F.col(source).alias("source"), word_count(F.col(text)).alias("size"))
    mix = mix_sources(stored(sizes.dropDuplicates(["key"]), "mix-sizes"), **options).where("shard is not null")
    # At most three times as many pieces as a text has blocks.
    taken = mix.groupBy(F.col("key").alias("_row"), F.col("size").alias("_size")).agg(
        F.collect_list(F.struct("pass", "from_word", "to_word")).alias("_pieces")
    )

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            facts = zip(batch.column(text), batch.column("_size").to_pylist(), batch.column("_pieces").to_pylist(), strict=True)
            found = [(i, t) for i, (value, size, pieces) in enumerate(facts) for t in passages(value.as_py(), size, pieces)]
            rows = batch.take(pa.array([i for i, _ in found], pa.int64()))
            texts = pa.array([t for _, t in found], batch.column(text).type)
            yield pa.RecordBatch.from_arrays([texts if c == text else rows.column(c) for c in columns], names=columns)

    chosen = docs.withColumn("_row", row).dropDuplicates(["_row"]).join(taken, "_row")
    return chosen.mapInArrow(cut, docs.schema)
