"""Assign vectors to their nearest centroids with zone maps along a space-filling curve.

Vectors are sorted along a Hilbert curve and cut into blocks, each with a box: the smallest
and largest value of every component.  The distance from a centroid to a box bounds its
distance to all vectors inside, so a block is compared only with the centroids that can
be nearest to one of them.  All arithmetic is exact, on integers.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.session import stored
from rivulet.sources.tables import read_table

BLOCK_ROWS = 256
#: Larger components count as this large, so that squared distances fit 64 bits.
LARGEST = 2**27
#: Below this size, floating-point products and sums of a few hundred components are exact.
EXACT_FLOAT = 2**21
CURVE_BITS = 64


def hilbert_places(cells: np.ndarray, bits: int) -> np.ndarray:
    """The places of ``cells`` (rows of coordinates below ``2**bits``) along a Hilbert curve."""
    axes = [c.copy() for c in cells.astype(np.uint64).T]
    first = axes[0]
    for level in range(bits - 1, 0, -1):
        bit, below = np.uint64(1 << level), np.uint64((1 << level) - 1)
        for axis in axes:
            # Turn the part of the curve below this level: mirror the first axis or swap it with this one.
            mirrored = (axis & bit) != 0
            swap = np.where(mirrored, np.uint64(0), (first ^ axis) & below)
            first ^= np.where(mirrored, below, swap)
            if axis is not first:
                axis ^= swap
    for before, axis in zip(axes, axes[1:], strict=False):
        axis ^= before
    turn = np.zeros_like(first)
    for level in range(bits - 1, 0, -1):
        turn ^= np.where((axes[-1] >> np.uint64(level)) & np.uint64(1) == 1, np.uint64((1 << level) - 1), np.uint64(0))
    places = np.zeros_like(first)
    for level in range(bits - 1, -1, -1):
        for axis in axes:
            places = (places << np.uint64(1)) | (((axis ^ turn) >> np.uint64(level)) & np.uint64(1))
    return places


def candidates(low: np.ndarray, high: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Numbers of the centroids that can be nearest to a vector between ``low`` and ``high``."""
    inside = np.maximum(np.maximum(low - centroids, centroids - high), 0)
    across = np.maximum(np.abs(low - centroids), np.abs(high - centroids))
    return np.flatnonzero((inside**2).sum(axis=1) <= (across**2).sum(axis=1).min())


def squared_distances(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Exact squared distance of each vector (rows) to each centroid (columns)."""
    if max(np.abs(vectors).max(), np.abs(centroids).max()) < EXACT_FLOAT and vectors.shape[1] <= 512:
        v, c = vectors.astype(float), centroids.astype(float)
        return ((v**2).sum(axis=1)[:, None] - 2 * (v @ c.T) + (c**2).sum(axis=1)).astype(np.int64)
    return np.stack([((vectors - c) ** 2).sum(axis=1) for c in centroids], axis=1)


def _assigned(batches: Iterator[pa.RecordBatch], centroids: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
    """Ids, vectors, nearest centroids and distances of each block."""
    size = centroids.shape[1]
    for batch in batches:
        for ids, packed in zip(batch.column("ids"), batch.column("vectors"), strict=True):
            vectors = np.frombuffer(packed.as_py(), np.int32).astype(np.int64).reshape(-1, size)
            near = candidates(vectors.min(axis=0), vectors.max(axis=0), centroids)
            distances = squared_distances(vectors, centroids[near])
            best = distances.argmin(axis=1)
            yield ids.values, vectors, near[best], distances[np.arange(len(best)), best]


def _totals(blocks: DataFrame, centroids: np.ndarray) -> list[tuple[int, int, list[int]]]:
    """Of each cluster its number of vectors, the sum of their distances and the sum of each component."""
    count, size = centroids.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, vectors, nearest, distances in _assigned(batches, centroids):
            for cluster in np.unique(nearest).tolist():
                own = nearest == cluster
                # Distances of up to 2**62 each would overflow when summed as 64-bit integers.
                figures = [int(own.sum()), sum(distances[own].tolist()), *vectors[own].sum(axis=0).tolist()]
                yield pa.RecordBatch.from_pydict(
                    {
                        "cluster": pa.array([cluster] * len(figures), pa.int32()),
                        "figure": pa.array(range(len(figures)), pa.int32()),
                        "value": pa.array(figures, pa.decimal128(28, 0)),
                    }
                )

    sums = blocks.mapInArrow(run, "cluster int, figure int, value decimal(28,0)").groupBy("cluster", "figure").agg(F.sum("value"))
    table = [[0] * (size + 2) for _ in range(count)]
    # One number for each centroid and component, whatever the number of vectors.
    for cluster, figure, value in sums.collect():
        table[cluster][figure] = int(value)
    return [(n, inertia, components) for n, inertia, *components in table]


def _curve(points: DataFrame, size: int) -> DataFrame:
    """``points`` with their place along the curve, in cells around each component's mean."""
    used = min(size, CURVE_BITS)
    bits = min(CURVE_BITS // used, 16)
    figures = [f(F.col("vector")[i]) for i in range(used) for f in (F.avg, F.stddev_pop)]
    found = np.array([v or 0.0 for v in points.agg(*figures).first()]).reshape(-1, 2)
    mean, width = found[:, 0], np.maximum(found[:, 1], 1e-9)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = batch.column("vector").flatten().to_numpy().reshape(-1, size)[:, :used]
            cells = np.clip(((vectors - mean) / (4 * width) + 0.5) * 2**bits, 0, 2**bits - 1)
            places = (hilbert_places(cells, bits) ^ np.uint64(1 << 63)).view(np.int64)
            yield batch.append_column("place", pa.array(places))

    return points.mapInArrow(run, "id long, vector array<int>, place long")


def _blocks(points: DataFrame, size: int) -> DataFrame:
    """Vectors that lie together on the curve, packed; equal vectors are told apart by id, so none fills a task."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin in range(0, len(batch), BLOCK_ROWS):
                part = batch.slice(begin, BLOCK_ROWS)
                packed = part.column("vector").flatten().to_numpy().astype(np.int32).tobytes()
                ids = pa.array([part.column("id").to_pylist()], pa.list_(pa.int64()))
                yield pa.RecordBatch.from_arrays([ids, pa.array([packed], pa.binary())], names=["ids", "vectors"])

    dealt = _curve(points, size).repartitionByRange("place", "id").sortWithinPartitions("place", "id")
    return stored(dealt.mapInArrow(run, "ids array<long>, vectors binary"), "vector-blocks")


@dataclass
class Clusters:
    """``rows`` has ``id, cluster, distance``; the lists have an entry for each cluster."""

    rows: DataFrame
    centroids: list[list[int]]
    inertia: list[int]


def cluster_vectors(
    rows: DataFrame, id: str = "vec_id", vector: str = "embedding", size: int = 64, scale: int = 64, clusters: int = 16, rounds: int = 3
) -> Clusters:
    """Group vectors by their nearest of ``clusters`` centroids, moved ``rounds`` times to the mean of their vectors.

    Components become the integers ``floor(scale * x)``, of at most 2**27 in size.  Vectors of another
    length than ``size``, or with a null or non-finite component, are left out.  The
    first centroids are the vectors whose hashed ids come first (fewer, if there are fewer vectors); means are
    rounded down, and of equally near centroids the first counts.  A centroid without vectors stays.
    """
    value = F.col(vector).cast("array<double>")
    finite = F.forall(value, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    whole = F.transform(value, lambda x: F.floor(F.greatest(F.least(x * scale, F.lit(float(LARGEST))), F.lit(-float(LARGEST)))).cast("int"))
    kept = rows.where((F.size(value) == size) & finite)
    points = stored(kept.select(F.col(id).cast("long").alias("id"), whole.alias("vector")), "vectors")
    order = F.sha2(F.concat(F.lit("1:"), F.col("id").cast("string")), 256)
    centroids = [r["vector"] for r in points.orderBy(order, "vector").limit(clusters).collect()]
    if not centroids:
        return Clusters(points.select("id", F.lit(0).alias("cluster"), F.lit(0).cast("long").alias("distance")), [], [])

    blocks = _blocks(points, size)
    for _ in range(rounds):
        totals = _totals(blocks, np.array(centroids, np.int64))
        centroids = [[s // n for s in sums] if n else old for (n, _, sums), old in zip(totals, centroids, strict=True)]
    last = np.array(centroids, np.int64)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, _, nearest, distances in _assigned(batches, last):
            yield pa.RecordBatch.from_arrays([ids, pa.array(nearest.astype(np.int32)), pa.array(distances)], names=["id", "cluster", "distance"])

    assigned = blocks.mapInArrow(run, "id long, cluster int, distance long")
    return Clusters(assigned, centroids, [inertia for _, inertia, _ in _totals(blocks, last)])


def embedding_clusters(spark: SparkSession, root: str) -> DataFrame:
    """The cluster of every embedding, its distance to the centroid, and how tight each cluster and the whole are.

    Sums that do not fit a 64-bit integer are null.
    """
    found = cluster_vectors(read_table(spark, root, "embeddings"))
    known = [
        (i, inertia, hashlib.sha256(",".join(map(str, centroid)).encode()).hexdigest())
        for i, (centroid, inertia) in enumerate(zip(found.centroids, found.inertia, strict=True))
    ]
    fits = lambda n: n if n < 2**63 else None
    table = spark.createDataFrame([(i, fits(n), s) for i, n, s in known], "cluster int, cluster_inertia long, centroid_sha256 string")
    total = F.lit(fits(sum(found.inertia))).cast("long").alias("inertia")
    # One row for each cluster.
    joined = found.rows.join(F.broadcast(table), "cluster")
    return joined.select(F.col("id").alias("vec_id"), "cluster", "distance", "cluster_inertia", total, "centroid_sha256")
