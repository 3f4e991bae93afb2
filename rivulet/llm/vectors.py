"""Near-duplicate embeddings by randomised-rotation binary codes.

Each vector is scaled to length one, rotated at random and kept as one sign bit per
dimension, together with its correction factor: the inner product of the vector
with its own code.  Dividing the inner product of code and query by that factor
gives an unbiased estimate of the cosine, and the spread of its error is known.
Bit counts over all pairs of a block thus give an upper confidence bound for each
cosine, and only pairs whose bound reaches the threshold are computed exactly.

Only vectors with equal labels meet.  A label of any size is dealt into blocks of bounded
size, and every block is compared with every other one of its label.
"""

from __future__ import annotations

import functools
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.llm.components import connected_components
from rivulet.llm.similarity import runs
from rivulet.session import spread, stored
from rivulet.sources.tables import read_table

BLOCK_ROWS = 1024
#: Standard deviations between the estimate and the confidence bound.
CONFIDENCE = 5.0
#: Bits per dimension to which a query is rounded.
QUERY_BITS = 6


@functools.lru_cache(maxsize=4)
def rotation(size: int) -> np.ndarray:
    return np.linalg.qr(np.random.default_rng(size).standard_normal((size, size)))[0]


def as_words(bits: np.ndarray) -> np.ndarray:
    packed = np.packbits(bits, axis=-1)
    return np.pad(packed, [(0, 0)] * (packed.ndim - 1) + [(0, -packed.shape[-1] % 8)]).view(np.uint64)


def unit(vectors: np.ndarray) -> np.ndarray:
    # Scaling by the largest component first keeps squares of extreme values finite.
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def encode(units: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sign codes, and the inner product of each rotated unit vector with its code."""
    turned = units @ rotation(units.shape[1])
    return as_words(turned > 0), np.abs(turned).sum(axis=1) / math.sqrt(units.shape[1])


def estimate(codes: np.ndarray, factors: np.ndarray, queries: np.ndarray) -> np.ndarray:
    """Estimated cosine of each query (rows, unit vectors) with each coded vector, from bit counts."""
    size = queries.shape[1]
    turned = queries @ rotation(size)
    low = turned.min(axis=1, keepdims=True)
    step = np.maximum((turned.max(axis=1, keepdims=True) - low) / (2**QUERY_BITS - 1), 1e-300)
    rounded = np.round((turned - low) / step).astype(np.int64)
    sums = np.zeros((len(queries), len(codes)))
    for bit in range(QUERY_BITS):
        plane = as_words((rounded >> bit) & 1 == 1)
        sums += np.bitwise_count(plane[:, None, :] & codes[None]).sum(axis=2, dtype=np.int32) * float(1 << bit)
    ones = np.bitwise_count(codes).sum(axis=1)
    positive = step * sums + low * ones
    total = (step * rounded + low).sum(axis=1, keepdims=True)
    return (2 * positive - total) / math.sqrt(size) / factors


def similar_pairs(units: np.ndarray, codes: np.ndarray, factors: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Pairs ``i < j`` of a block with a cosine of at least ``threshold``."""
    size = units.shape[1]
    spread = np.sqrt((1 - np.minimum(factors, 1) ** 2) * (1 - threshold**2) / max(1, size - 1)) / factors
    least = threshold - CONFIDENCE * spread - 2.0**-QUERY_BITS
    found = []
    for begin in range(0, len(units), 64):
        maybe = estimate(codes, factors, units[begin : begin + 64]) >= least
        i, j = np.nonzero(maybe)
        i += begin
        i, j = i[i < j], j[i < j]
        for part in range(0, len(i), 1 << 15):
            a, b = i[part : part + (1 << 15)], j[part : part + (1 << 15)]
            near = np.einsum("ij,ij->i", units[a], units[b]) >= threshold
            found.append(np.stack([a[near], b[near]]))
    pairs = np.concatenate([np.empty((2, 0), int), *found], axis=1)
    return pairs[0], pairs[1]


def lowest_reachable(a: np.ndarray, b: np.ndarray, size: int) -> np.ndarray:
    """For each number below ``size``, the smallest one connected to it by pairs ``(a, b)``."""
    low = np.arange(size)
    while True:
        lower = low.copy()
        np.minimum.at(lower, a, low[b])
        np.minimum.at(lower, b, low[a])
        lower = lower[lower]
        if (lower == low).all():
            return low
        low = lower


def _encoded(rows: DataFrame) -> DataFrame:
    """Code and correction factor of every vector."""
    ddl = "id long, weight long, label string, size int, vector array<double>, code binary, factor double"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch.column("size").to_numpy()
            for size in np.unique(sizes).tolist():
                part = batch.filter(pa.array(sizes == size))
                units = unit(part.column("vector").flatten().to_numpy().reshape(-1, size))
                codes, factors = encode(units)
                columns = {
                    **{c: part.column(c) for c in ("id", "weight", "label", "size")},
                    "vector": pa.array(list(units)),
                    "code": pa.array([c.tobytes() for c in codes]),
                    "factor": pa.array(factors),
                }
                yield pa.RecordBatch.from_pydict(columns)

    return rows.mapInArrow(run, ddl)


def _compare(cells: DataFrame, keys: list[str], threshold: float) -> DataFrame:
    """Of each cell, links ``(a, b)`` that connect similar vectors, and ``(a, null, n)``: ``a`` has ``n`` links."""
    out = pa.schema([("a", pa.int64()), ("b", pa.int64()), ("n", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for cell in runs(batches, keys):
            if len(cell) < 2:
                continue
            ids, weight = cell.column("id").to_numpy(), cell.column("weight").to_numpy()
            own = cell.column("own").to_numpy()
            size = cell.column("size")[0].as_py()
            units = cell.column("vector").combine_chunks().flatten().to_numpy().reshape(-1, size)
            codes = np.frombuffer(b"".join(cell.column("code").to_pylist()), np.uint64).reshape(len(ids), -1)
            i, j = similar_pairs(units, codes, cell.column("factor").to_numpy(), threshold)
            # Pairs of one block belong to the cell of that block alone.
            new = (own[i] != own[j]) | (cell.column("x")[0] == cell.column("y")[0])
            i, j = i[new], j[new]
            counts = np.bincount(i, weight[j], len(ids)) + np.bincount(j, weight[i], len(ids))
            low = lowest_reachable(i, j, len(ids))
            joined, linked = np.flatnonzero(low != np.arange(len(ids))), np.flatnonzero(counts)
            a = np.concatenate([ids[joined], ids[linked]])
            b = pa.array(np.concatenate([ids[low[joined]], ids[linked]]), mask=np.arange(len(a)) >= len(joined))
            n = np.concatenate([np.zeros(len(joined)), counts[linked]]).astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(a), b, pa.array(n)], schema=out)

    return spread(cells, *keys).sortWithinPartitions(*keys, "id").mapInArrow(run, "a long, b long, n long")


def near_vectors(
    rows: DataFrame, id: str = "vec_id", vector: str = "embedding", label: str = "label", threshold: float = 0.93
) -> DataFrame:
    """Vectors with equal labels linked by a cosine of at least ``threshold``.

    Returns ``id``, ``n_links`` (other rows linked directly) and ``component`` (the
    smallest id reachable by links, itself included), one row for each input row;
    ids are unique integers.  Equal vectors with equal labels are compared once and
    counted as often as they occur.  Rows whose label or vector is null, whose
    vector is empty or zero, or holds a null or non-finite component, link with
    nothing, and neither do vectors of different lengths.
    """
    value = F.col(vector).cast("array<double>")
    fit = F.forall(value, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False))) & F.exists(value, lambda x: x != 0)
    named = stored(
        rows.select(F.col(id).cast("long").alias("id"), F.col(label).cast("string").alias("label"), value.alias("vector"), fit.alias("fit")),
        "vectors",
    )
    usable = named.where("fit and label is not null")
    classes = stored(
        usable.groupBy("label", "vector").agg(F.min("id").alias("first"), F.count("*").alias("weight")), "vector-classes"
    )
    coded = classes.select(F.col("first").alias("id"), "weight", "label", F.size("vector").alias("size"), "vector")
    codes = stored(_encoded(coded), "vector-codes")

    placed = codes.withColumn("place", F.xxhash64("label", "size"))
    place = ["place", "label", "size"]
    blocks = placed.groupBy(*place).agg(F.ceil(F.count("*") / BLOCK_ROWS).cast("int").alias("blocks"))
    dealt = placed.join(blocks, place).withColumn("own", F.pmod(F.xxhash64("id"), "blocks").cast("int"))
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    cells = dealt.withColumn("other", other).withColumns({"x": F.least("own", "other"), "y": F.greatest("own", "other")})
    found = stored(_compare(cells.drop("other", "blocks", "label"), ["place", "x", "y"], threshold), "vector-links")

    counts = found.where("b is null").groupBy(F.col("a").alias("first")).agg(F.sum("n").alias("n"))
    components = connected_components(found.where("b is not null").select("a", "b"))
    known = (
        classes.join(counts, "first", "left")
        .join(components, F.col("first") == F.col("node"), "left")
        .select(
            F.col("label").alias("_label"),
            F.col("vector").alias("_vector"),
            (F.col("weight") - 1 + F.coalesce("n", F.lit(0))).alias("n_links"),
            F.coalesce("component", "first").alias("component"),
        )
    )
    same = F.col("fit") & (F.col("label") == F.col("_label")) & (F.col("vector") == F.col("_vector"))
    return named.join(known, same, "left").select(
        "id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component", "id").alias("component")
    )


def duplicate_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Which embeddings repeat another one of their label, and which one of each group is kept."""
    found = near_vectors(read_table(spark, root, "embeddings"))
    return found.toDF("vec_id", "n_links", "component_id").withColumn("kept", F.col("vec_id") == F.col("component_id"))
