"""Shards on a consistent-hash ring with bounded loads.

Every row hashes to a point of the ring.  Each shard owns many virtual nodes,
and a row belongs to the next virtual node clockwise.  A shard that is full
passes its overflow on to the next shard clockwise, so shard counts differ by
at most one, while most rows stay with the shard their key alone would give.

Placing rows one by one would need a single task.  Instead rows are counted per
ring point.  The ring has a fixed number of points, so these counts have a
fixed size however many rows there are.  The overflow is settled on the counts,
and each row then finds its shard from its rank inside its point.
"""

from __future__ import annotations

import hashlib
import json

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rivulet.sources.tables import read_table

RING_POINTS = 16_384
VIRTUAL_NODES = 128


def clockwise_owners(shards: int, points: int, virtual_nodes: int) -> list[list[int]]:
    """For every ring point, all shards in the order met going clockwise."""
    nodes: dict[int, int] = {}
    for shard in range(shards):
        for node in range(virtual_nodes):
            digest = hashlib.sha256(f"{shard}/{node}".encode()).digest()
            nodes.setdefault(int.from_bytes(digest[:8], "big") % points, shard)
    owners: list[list[int]] = [[] for _ in range(points)]
    met: list[int] = []
    for step in range(2 * points - 1, -1, -1):
        point = step % points
        if point in nodes:
            met = [nodes[point], *(s for s in met if s != nodes[point])]
        owners[point] = met
    missing = [s for s in range(shards) if s not in met]
    return [[*order, *missing] for order in owners]


def settle_loads(counts: dict[int, int], shards: int, owners: list[list[int]]) -> list[dict[str, int]]:
    """Ranges of ranks ``[from_rank, to_rank)`` of each point and the shard they go to.

    Shards take the rows of their own points first, then overflow from one
    shard before them, and so on.  Capacities add up to the number of rows, so
    every row finds a place and every shard ends up exactly full.
    """
    total = sum(counts.values())
    free = [total // shards + (s < total % shards) for s in range(shards)]
    filled = [0] * shards
    placed = dict.fromkeys(counts, 0)
    ranges = []
    for step in range(shards):
        for point in sorted(counts):
            shard = owners[point][step]
            take = min(counts[point] - placed[point], free[shard])
            if take:
                start = placed[point]
                ranges.append(
                    {"point": point, "from_rank": start, "to_rank": start + take, "shard": shard, "first_slot": filled[shard]}
                )
                placed[point] += take
                filled[shard] += take
                free[shard] -= take
    return ranges


def assign_shards(
    rows: DataFrame,
    key: str,
    shards: int,
    points: int = RING_POINTS,
    virtual_nodes: int = VIRTUAL_NODES,
) -> DataFrame:
    """``rows`` with ``shard`` (int) and ``slot`` (long, 0, 1, 2, ... inside each shard).

    Input columns named ``shard`` or ``slot`` are replaced.  Null keys share
    one ring point and spill over from there like any others; repeated rows
    are placed one by one; an empty input gives an empty result.
    """
    spark = rows.sparkSession
    point = F.pmod(F.xxhash64(F.col(key)), F.lit(points)).cast("int")
    counts = {r["point"]: r["n"] for r in rows.groupBy(point.alias("point")).agg(F.count("*").alias("n")).collect()}
    ranges = settle_loads(counts, shards, clockwise_owners(shards, points, virtual_nodes))
    schema = "array<struct<point int, from_rank long, to_rank long, shard int, first_slot long>>"
    # At most points x shards ranges, whatever the input: safe to broadcast.
    places = F.broadcast(spark.range(1).select(F.inline(F.from_json(F.lit(json.dumps(ranges)), schema))))
    kept = [c for c in rows.columns if c not in ("shard", "slot")]
    order = Window.partitionBy("point").orderBy("spread", "key")
    ranked = rows.select(
        F.struct(*(F.col(f"`{c}`") for c in kept)).alias("row"),
        point.alias("point"),
        F.xxhash64(F.col(key), F.lit("rank")).alias("spread"),
        F.col(key).alias("key"),
    ).withColumn("rank", F.row_number().over(order) - 1)
    inside = (F.col("rank") >= F.col("from_rank")) & (F.col("rank") < F.col("to_rank"))
    return (
        ranked.join(places, "point")
        .where(inside)
        .select("row.*", "shard", (F.col("first_slot") + F.col("rank") - F.col("from_rank")).alias("slot"))
    )


def shard_documents(spark: SparkSession, root: str, shards: int = 8) -> DataFrame:
    """Put every document into one of ``shards`` shards whose row counts differ by at most one."""
    text = F.col("text")
    docs = read_table(spark, root, "documents").select(
        "doc_id",
        (F.coalesce(F.octet_length(text), F.lit(0)) + 1).cast("long").alias("size"),
        F.crc32(F.coalesce(text, F.lit("")).cast("binary")).alias("text_crc32"),
    )
    return assign_shards(docs, "doc_id", shards).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
