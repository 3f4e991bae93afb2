"""Join documents whose sets of word shingles have a high Jaccard similarity.

1. Documents with equal sets form a class; one of each class goes on.
2. Two similar sets differ in few shingles.  If the shingles are dealt into more
   segments than that number, at least one segment is the same in both.  So
   every document gets a signature for each segment that holds several shingles, and only
   documents that share one can be similar.  No pair is lost, and neither a frequent shingle
   nor a single one in common gathers unrelated documents.
3. Documents linked by signatures form candidate groups.  In each group, a
   T-occurrence search with DivideSkip finds the documents that share enough
   shingles: the short inverted lists are merged with a heap, and what they
   leave possible is probed in the long lists by binary search.

Large groups are searched in blocks.  A few members are first compared with
all others; after that only documents outside the largest component still have
to be searched for, so a group of a million near copies costs about as many comparisons as
it has members.
"""

from __future__ import annotations

import functools
import heapq
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rivulet.llm.components import Forest, connected_components
from rivulet.llm.hashing import scramble, shingles, word_hashes
from rivulet.session import spread, stored
from rivulet.sources.tables import read_table

#: Groups of up to so many documents and shingles are searched at once.
GROUP_ROWS = 256
GROUP_SHINGLES = 2_000_000
#: Blocks of larger groups. Each block is sent out once for every block it is compared with, so fewer are better.
BLOCK_ROWS = 1024
BLOCK_SHINGLES = 4_000_000
#: Members of a large group that are compared with all others first.
HUBS = 8
#: How much a merged list element costs beside a probe; sets how many lists count as long.
MERGE_COST = 0.01

#: The most shingles that a segment needs to sign.
MOST_NEEDED = 8
#: What share of its shingles a set deals into segments, for one plan after the other; 1 is all, frequent ones included.
DEALT_SHARES = (0.96, 0.8, 0.6, 1)

#: Shingles are counted in this many slots by hash, however many there are.
COUNT_SLOTS = 1 << 21
#: The counts travel in parts of so many slots.
COUNT_PART = 1 << 14

Ratio = tuple[int, int]


def text_set(text: pa.Scalar, size: int) -> np.ndarray:
    return shingles(word_hashes(text.as_py() or b""), size)


def slots_of(items: np.ndarray) -> np.ndarray:
    return (items & np.uint64(COUNT_SLOTS - 1)).astype(np.int64)


def signed(x: np.ndarray) -> pa.Array:
    return pa.array(x.view(np.int64))


@functools.lru_cache(maxsize=16)
def size_bands(most: int) -> list[int]:
    """First sizes of bands that each reach about 1.3 times as far as the one before."""
    starts = [1]
    while starts[-1] <= most:
        starts.append(max(starts[-1] + 1, int(starts[-1] * 1.3)))
    return starts


def most_different(size: int, high: int, alike: Ratio) -> int:
    """In how many shingles a set of ``size`` can differ from a similar one of up to ``high``."""
    num, den = alike
    return (size + min(high, size * den // num)) * (den - num) // (den + num)


@functools.lru_cache(maxsize=4096)
def segment_plan(low: int, high: int, alike: Ratio, share: float = 1.0) -> tuple[int, int]:
    """Into how many segments to deal sets of ``low`` to ``high`` shingles, and how many shingles one needs to sign.

    The more shingles a signature covers, the fewer unrelated documents share it.  Segments that
    hold fewer stay silent, so the most is taken that still leaves more signing segments than
    similar sets can differ in, with two standard deviations to spare, if a ``share`` of the
    shingles is dealt.  Smaller sets that are similar to one of ``low`` shingles use the plan too.
    """
    num, den = alike
    sizes = (-(-low * num // den), low, high)

    def enough(segments: int, least: int, size: int) -> bool:
        load = share * size / segments
        silent = math.exp(-load) * sum(load**i / math.factorial(i) for i in range(least))
        return segments * (1 - silent) - 2 * math.sqrt(segments * silent * (1 - silent)) >= most_different(size, high, alike) + 1

    for least in range(MOST_NEEDED, 0, -1):
        for tenths in range(120, 4, -1):
            segments = math.ceil(10 * low / tenths)
            if all(enough(segments, least, size) for size in sizes):
                return segments, least
    return most_different(high, high, alike) + 1, 1


@functools.lru_cache(maxsize=1024)
def segment_plans(low: int, high: int, alike: Ratio) -> list[tuple[int, int, int, bool]]:
    """Number, segments, shingles needed and whether frequent shingles are dealt too, of each plan in order of use."""
    plans = [(i, *segment_plan(low, high, alike, share), share == 1) for i, share in enumerate(DEALT_SHARES)]
    return [plan for plan in plans if plan[0] == 0 or plan[2] > 1]


def segment_signatures(items: np.ndarray, alike: Ratio, frequent: np.ndarray) -> np.ndarray:
    """Hashes of which two sets share at least one if their Jaccard similarity reaches ``alike`` and they differ.

    A pair is matched in the size band of its larger set, so a set signs for every
    band that a larger partner may lie in.  Frequent shingles (see ``frequent_slots``) and
    segments of few shingles do not sign (see ``segment_plan``).  If more segments sign than
    similar sets can differ in, one of them is the same in both.  A set with fewer
    also signs by the next plan, which expects more frequent shingles; the last one deals them too, as a
    large group of near copies has no others.  So of two similar sets, both use the plan that is enough for one.
    A set for which none is enough also signs with single shingles: rare ones first, similar sets share one of the first.
    """
    num, den = alike
    n, out = len(items), []
    common = frequent[slots_of(items)]
    rare = items[~common]
    bands = size_bands(1 << max(10, (2 * n * den // num).bit_length()))
    first, last = np.searchsorted(bands, [n, n * den // num], side="right") - 1 if n else (0, -1)
    for band in range(first, last + 1):
        low, high = bands[band], bands[band + 1] - 1
        differ = most_different(n, high, alike)
        if not differ:
            continue
        for plan, segments, least, every in segment_plans(low, high, alike):
            dealt = items if every else rare
            segment = ((dealt >> np.uint64(32)) * np.uint64(segments)) >> np.uint64(32)
            starts = np.flatnonzero(np.diff(segment, prepend=np.uint64(segments)))
            signing = np.diff(starts, append=len(dealt)) >= least
            if signing.any():
                label = np.uint64((band << 36) + (plan << 32)) + segment[starts]
                out.append(scramble(np.add.reduceat(scramble(dealt), starts) + scramble(label))[signing])
            if signing.sum() > differ:
                break
        else:
            prefix = np.concatenate([rare, items[common]])[: n - -(-n * num // den) + 1]
            out.append(scramble(prefix + scramble(np.uint64([(band << 36) + (15 << 32)]))))
    return np.concatenate(out) if out else np.empty(0, np.uint64)


def star(keys: np.ndarray, nodes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each node in order of its key, the first node with the same key."""
    starts = np.flatnonzero(np.diff(keys, prepend=keys[:1] + 1)) if len(keys) else np.empty(0, int)
    return np.repeat(nodes[starts], np.diff(starts, append=len(keys))), starts


def similar_in_block(sets: list[np.ndarray], queries: list[int], alike: Ratio) -> Iterator[tuple[int, int]]:
    """Links that connect all similar sets of a block, as far as one of each pair is a query.

    T-occurrence search with DivideSkip.  A pair already connected is not compared again.
    """
    num, den = alike
    groups, count = Forest(len(sets)), len(sets)
    sizes = np.array([len(s) for s in sets])
    owners = np.repeat(np.arange(count), sizes)
    values, token = np.unique(np.concatenate(sets), return_inverse=True)
    # Every inverted list is a run of this array: token by token, owners rising.
    postings = np.sort(token * count + owners)
    starts = np.searchsorted(postings, np.arange(len(values) + 1) * count)
    offsets = np.concatenate([[0], np.cumsum(sizes)])
    for query in queries:
        size = int(sizes[query])
        if not size:
            continue
        tokens = token[offsets[query] : offsets[query + 1]]
        lengths = starts[tokens + 1] - starts[tokens]
        needed = -(-size * num // den)
        long = min(needed - 1, int(needed / (MERGE_COST * math.log2(1 + lengths.max()) + 1)))
        by_length = tokens[np.argsort(lengths, kind="stable")]
        short, probed = by_length[: size - long], by_length[size - long :]
        merged = heapq.merge(*((postings[starts[t] : starts[t + 1]] - t * count).tolist() for t in short if starts[t + 1] - starts[t] > 1))
        found: dict[int, int] = {}
        for owner in merged:
            found[owner] = found.get(owner, 0) + 1
        for other, seen in sorted(found.items(), key=lambda x: -x[1]):
            enough = -(-(size + int(sizes[other])) * num // (num + den))
            if seen < needed - long or seen + long < enough or groups.root(other) == groups.root(query):
                continue
            wanted = probed * count + other
            at = np.minimum(np.searchsorted(postings, wanted), len(postings) - 1)
            if seen + int((postings[at] == wanted).sum()) >= enough:
                groups.link(query, other)
                yield query, other


def runs(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """The rows of each key, from batches sorted by ``keys``."""
    held, last = [], None
    for batch in batches:
        columns = np.stack([batch.column(k).to_numpy() for k in keys])
        cuts = np.flatnonzero((columns[:, 1:] != columns[:, :-1]).any(axis=0)) + 1
        for begin, end in zip([0, *cuts], [*cuts, len(batch)], strict=True):
            if begin == end:
                continue
            key = tuple(columns[:, begin])
            if held and key != last:
                yield pa.Table.from_batches(held)
                held = []
            held.append(batch.slice(begin, end - begin))
            last = key
    if held:
        yield pa.Table.from_batches(held)


def _profiles(docs: DataFrame, size: int) -> DataFrame:
    """Of each document the number of its shingles and a 128-bit fingerprint of their set.

    Rows with a ``part`` hold a task's ``counts`` of documents per shingle slot instead.
    """
    schema = pa.schema([*((c, pa.int64()) for c in ("id", "n", "p", "q", "part")), ("counts", pa.binary())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(COUNT_SLOTS, np.uint32)
        for batch in batches:
            sets = [text_set(t, size) for t in batch.column("text")]
            prints = [np.array([scramble(s + np.uint64(k)).sum(dtype=np.uint64) for s in sets], np.uint64) for k in (1, 2)]
            sizes = pa.array([len(s) for s in sets], pa.int64())
            for s in sets:
                np.add.at(counts, slots_of(s), np.uint32(1))
            empty = [pa.nulls(len(sets), kind) for kind in (pa.int64(), pa.binary())]
            yield pa.RecordBatch.from_arrays([batch.column("id"), sizes, *map(signed, prints), *empty], schema=schema)
        parts = counts.reshape(-1, COUNT_PART)
        used = np.flatnonzero(parts.any(axis=1))
        empty = [pa.nulls(len(used), pa.int64())] * 4
        yield pa.RecordBatch.from_arrays([*empty, pa.array(used), pa.array([parts[i].tobytes() for i in used], pa.binary())], schema=schema)

    return docs.mapInArrow(run, "id long, n long, p long, q long, part long, counts binary")


def frequent_slots(counted: DataFrame) -> np.ndarray:
    """Which slots hold a shingle that far more documents have than chance would put there.

    ``counted`` has ``part`` and ``counts``.  The table has a fixed size, whatever the number of documents.
    """

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, counts in zip(batch.column("part").to_pylist(), batch.column("counts"), strict=True):
                sums[part] = sums.get(part, 0) + np.frombuffer(counts.as_py(), np.uint32).astype(np.int64)
        yield pa.RecordBatch.from_pydict(
            {"part": pa.array(list(sums), pa.int64()), "counts": pa.array([x.tobytes() for x in sums.values()], pa.binary())}
        )

    totals = np.zeros((COUNT_SLOTS // COUNT_PART, COUNT_PART), np.int64)
    for row in spread(counted, "part").mapInArrow(add, "part long, counts binary").collect():
        totals[row["part"]] = np.frombuffer(row["counts"], np.int64)
    mean = totals.mean()
    return totals.ravel() > mean + 6 * math.sqrt(mean) + 8


def _candidate_links(docs: DataFrame, size: int, alike: Ratio, frequent: np.ndarray) -> DataFrame:
    """Links between documents that share a segment signature, one for each document and signature at most."""
    schema = pa.schema([("key", pa.int64()), ("id", pa.int64()), ("hub", pa.int64())])
    shared = docs.sparkSession.sparkContext.broadcast(frequent)

    def links(ids: np.ndarray, hubs: np.ndarray) -> pa.RecordBatch:
        pairs = np.unique(np.stack([ids, hubs], axis=1)[ids != hubs], axis=0)
        return pa.RecordBatch.from_arrays([pa.array(scramble(pairs[:, 0].astype(np.uint64)).view(np.int64)), pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], schema=schema)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [segment_signatures(text_set(t, size), alike, shared.value) for t in batch.column("text")]
            keys = np.concatenate([*found, np.empty(0, np.uint64)]).view(np.int64)
            ids = np.repeat(batch.column("id").to_numpy(), [len(f) for f in found])
            order = np.lexsort((ids, keys))
            keys, ids = keys[order], ids[order]
            # Of documents in one batch with the same signature, one speaks for all.
            hubs, starts = star(keys, ids)
            yield pa.RecordBatch.from_arrays([pa.array(keys[starts]), pa.array(ids[starts]), pa.nulls(len(starts), pa.int64())], schema=schema)
            yield links(ids, hubs)

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last_key, last_hub = None, None
        for batch in batches:
            linked = batch.filter(batch.column("hub").is_valid())
            yield linked
            fresh = batch.filter(batch.column("hub").is_null())
            keys, ids = fresh.column("key").to_numpy(), fresh.column("id").to_numpy()
            if len(keys):
                hubs, starts = star(keys, ids)
                if last_key == keys[0]:
                    hubs = np.where(keys == last_key, last_hub, hubs)
                last_key, last_hub = keys[-1], hubs[-1]
                yield links(ids, hubs)

    ddl = "key long, id long, hub long"
    signed_docs = docs.mapInArrow(sign, ddl).repartition("key").sortWithinPartitions("key", "id")
    return signed_docs.mapInArrow(gather, ddl).select(F.col("id").alias("a"), F.col("hub").alias("b"))


def _search(cells: DataFrame, size: int, alike: Ratio) -> DataFrame:
    """Links found in cells: rows ``(group, x, y, id, query, text)``, each cell small enough for a task."""
    keys = ["group", "x", "y"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for cell in runs(batches, keys):
            ids = cell.column("id").to_numpy()
            asked = np.flatnonzero(cell.column("query").to_numpy()).tolist()
            if len(ids) < 2 or not asked:
                continue
            sets = [text_set(t, size) for t in cell.column("text")]
            found = np.array(list(similar_in_block(sets, asked, alike)), int).reshape(-1, 2)
            yield pa.RecordBatch.from_arrays([pa.array(ids[found[:, 0]]), pa.array(ids[found[:, 1]])], names=["a", "b"])

    return spread(cells, *keys).sortWithinPartitions(*keys, "id").mapInArrow(run, "a long, b long")


def _every(count: str) -> Column:
    return F.explode(F.sequence(F.lit(0), F.col(count).cast("int") - 1))


def _search_large(texts: DataFrame, size: int, alike: Ratio) -> DataFrame:
    """Links that connect the similar members of large groups, which lie in blocks ``x``.

    Every block is first searched for a few hubs.  Then only members outside their
    group's largest component are open questions; packed by ``y``, they are searched for
    in every block.
    """
    columns = ["group", "x", "y", "id", "query", "text"]
    ranked = Window.partitionBy("group").orderBy(F.xxhash64("id"), "id")
    hubs = texts.select("group", "id").withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= HUBS)
    marked = texts.join(hubs, ["group", "id"], "left").withColumn("query", F.col("rank").isNotNull())
    everywhere = marked.where("query").withColumn("x", _every("blocks"))
    cells = marked.where("not query").unionByName(everywhere).withColumn("y", F.lit(0))
    near = stored(_search(cells.select(columns), size, alike), "similar-links")

    components = connected_components(near)
    found = (
        texts.select("group", "id")
        .join(components, F.col("id") == F.col("node"), "left")
        .select("group", "id", F.coalesce("component", "id").alias("component"))
    )
    counts = found.groupBy("group", "component").agg(F.count("*").alias("n"))
    main = counts.groupBy("group").agg(F.max_by("component", F.struct("n", "component")).alias("main"))
    open_ = stored(found.join(main, "group").where("component <> main").select("group", "id"), "similar-open")
    packs = open_.groupBy("group").agg(F.ceil(F.count("*") / BLOCK_ROWS).alias("packs"))
    asked = open_.join(packs, "group").select("group", "id", F.pmod(F.xxhash64("id", F.lit(1)), "packs").cast("int").alias("pack"))
    state = texts.join(packs, "group").join(asked, ["group", "id"], "left")
    members = state.withColumn("y", _every("packs")).withColumn("query", F.coalesce(F.col("y") == F.col("pack"), F.lit(False)))
    visits = state.where("pack is not null").withColumn("at", _every("blocks")).where("at <> x")
    visits = visits.withColumns({"x": F.col("at"), "y": F.col("pack"), "query": F.lit(True)})
    cells = members.select(columns).union(visits.select(columns))
    return near.union(stored(_search(cells, size, alike), "similar-links"))


def similar_documents(docs: DataFrame, id: str = "doc_id", text: str = "text", words: int = 5, alike: Ratio = (80, 100)) -> DataFrame:
    """Groups of documents connected by a Jaccard similarity of at least ``alike`` between their word shingles.

    ``alike`` is a fraction as numerator and denominator, so the limit is exact.
    Returns ``id``, ``n_shingles`` and ``component``, the smallest id reachable
    through similar documents, itself included, with one row for each input row.
    Null, empty and blank texts have no shingles and are similar to nothing, not
    even to each other.  Ids are integers; rows with the same id count as one
    document with several texts, and a row without id belongs to no component.
    """
    source = docs.select(F.col(id).cast("long").alias("id"), F.col(text).cast("binary").alias("text"))
    named = source.where("id is not null")
    profiled = stored(_profiles(source, words), "shingle-profiles")
    frequent = frequent_slots(profiled.where("part is not null").select("part", "counts"))
    profiles = profiled.where("part is null").drop("part", "counts")
    full = profiles.where("n > 0 and id is not null")
    classes = full.groupBy("p", "q", "n").agg(F.min("id").alias("first"), F.max("id").alias("last"))
    first = stored(classes.select("p", "q", "n", "first", (F.col("first") < F.col("last")).alias("many")), "shingle-classes")
    groups = connected_components(_candidate_links(named, words, alike, frequent))
    heads = first.groupBy(F.col("first").alias("id")).agg(F.sum("n").alias("n"))
    members = heads.join(groups.select(F.col("node").alias("id"), F.col("component").alias("group")), "id")
    sizes = members.groupBy("group").agg(F.count("*").alias("rows"), F.sum("n").alias("n")).where("rows > 1")
    blocks = F.ceil(F.greatest(F.col("rows") / BLOCK_ROWS, F.col("n") / BLOCK_SHINGLES)).cast("int")
    large = (F.col("rows") > GROUP_ROWS) | (F.col("n") > GROUP_SHINGLES)
    placed = members.drop("n").join(sizes.select("group", blocks.alias("blocks"), large.alias("large")), "group")
    texts = stored(placed.join(named, "id").withColumn("x", F.pmod(F.xxhash64("id"), "blocks").cast("int")), "similar-candidates")
    small = texts.where("not large").withColumns({"y": F.lit(0), "query": F.lit(True)})
    links = stored(_search(small, words, alike), "similar-links")
    rest = texts.where("large")
    if not rest.isEmpty():
        links = links.union(_search_large(rest, words, alike))
    copies = full.join(first.where("many"), ["p", "q", "n"]).select(F.col("id").alias("a"), F.col("first").alias("b"))
    components = connected_components(links.union(copies))
    return (
        profiles.join(components, F.col("id") == F.col("node"), "left")
        .select("id", F.col("n").alias("n_shingles"), F.coalesce("component", "id").alias("component"))
    )


def near_copies(spark: SparkSession, root: str) -> DataFrame:
    """Documents connected by sharing at least nine tenths of their three-word shingles."""
    docs = read_table(spark, root, "documents")
    return similar_documents(docs, words=3, alike=(90, 100)).toDF("doc_id", "n_shingles", "component_id")
