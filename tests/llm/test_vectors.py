"""Near-duplicate embeddings against every pair's cosine."""

import numpy as np
import pytest

from rivulet.llm import vectors
from rivulet.llm.vectors import duplicate_embeddings, encode, estimate, lowest_reachable, near_vectors, similar_pairs, unit


def made_up(rows, size, labels, seed=1):
    """Groups of near copies: a random vector with a little noise on each copy."""
    rnd = np.random.default_rng(seed)
    base = rnd.standard_normal((rows // 4, size))[rnd.integers(0, rows // 4, rows)]
    return base + rnd.standard_normal((rows, size)) * rnd.uniform(0, 0.5, (rows, 1)), rnd.integers(0, labels, rows)


def plain(ids, x, labels, threshold=0.93):
    units = x / np.linalg.norm(x, axis=1, keepdims=True)
    near = (units @ units.T >= threshold) & (labels[:, None] == labels[None])
    np.fill_diagonal(near, False)
    low = lowest_reachable(*np.nonzero(near), len(ids))
    return {int(i): (int(n), int(ids[c])) for i, n, c in zip(ids, near.sum(axis=1), low, strict=True)}


def result(df):
    return {r[0]: (r[1], r[2]) for r in df.collect()}


def test_estimates_are_unbiased_and_within_their_bound():
    x, _ = made_up(800, 96, 1)
    units = unit(x)
    codes, factors = encode(units)
    true, error = units @ units.T, estimate(codes, factors, units) - units @ units.T
    spread = np.sqrt((1 - factors**2) * np.maximum(1 - true**2, 0) / 95) / factors
    assert abs(error.mean()) < 0.002
    assert (np.abs(error) <= vectors.CONFIDENCE * spread + 2.0**-vectors.QUERY_BITS).mean() > 0.99999


@pytest.mark.parametrize("size", [3, 64, 100])
def test_block_equals_all_pairs(size):
    x, _ = made_up(500, size, 1)
    units = unit(x)
    near = np.argwhere(np.triu(units @ units.T >= 0.93, 1))
    got = np.stack(similar_pairs(units, *encode(units), 0.93), axis=1)
    assert set(map(tuple, got)) == set(map(tuple, near))


@pytest.mark.parametrize("block_rows", [1024, 64, 50])
def test_equals_all_pairs(spark, monkeypatch, block_rows):
    monkeypatch.setattr(vectors, "BLOCK_ROWS", block_rows)
    x, labels = made_up(900, 16, 2)
    rows = [(i, v.tolist(), int(k)) for i, (v, k) in enumerate(zip(x, labels, strict=True))]
    got = result(near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")))
    want = plain(np.arange(900), x, labels)
    assert sum(n for n, _ in want.values()) > 500
    assert got == want


def test_large_label_loses_no_link(spark):
    """Each vector has one partner right at the threshold, in a label of many blocks."""
    rnd = np.random.default_rng(5)
    x, other = unit(rnd.standard_normal((17_000, 64))), rnd.standard_normal((17_000, 64))
    across = unit(other - (other * x).sum(axis=1, keepdims=True) * x)
    rows = [(i, v.tolist(), 0) for i, v in enumerate(np.concatenate([x, 0.9301 * x + np.sqrt(1 - 0.9301**2) * across]))]
    got = result(near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")))
    assert got == {i: (1, i % 17_000) for i in range(34_000)}


def test_odd_rows(spark):
    nan, inf = float("nan"), float("inf")
    rows = [
        (1, [1.0, 0.0], 0), (2, [2.0, 0.0], 0), (3, [2.0, 0.0], 0), (4, [1.0, 0.0], 1), (5, [1.0, 0.0], None), (6, None, 0),
        (7, [0.0, 0.0], 0), (8, [0.0, 0.0], 0), (9, [nan, 1.0], 0), (10, [inf, 1.0], 0), (11, [None, 1.0], 0), (12, [], 0),
        (13, [1.0, 0.0, 0.0], 0), (14, [1e-300, 0.0], 0), (15, [1e300, 0.0], 0), (16, [2.0, -0.0], 0),
    ]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    got = result(near_vectors(df))
    assert {i: got[i] for i in (1, 2, 3, 14, 15, 16)} == dict.fromkeys((1, 2, 3, 14, 15, 16), (5, 1))
    assert all(got[i] == (0, i) for i in (4, 5, 6, 7, 8, 9, 10, 11, 12, 13))
    assert near_vectors(df.limit(0)).count() == 0


def test_embeddings(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    table = spark.read.parquet(f"{root}/embeddings.parquet").where("label is not null").toPandas()
    x = np.stack(table["embedding"]).astype(float)
    want = plain(table["vec_id"].to_numpy(), x, table["label"].to_numpy())
    rows = duplicate_embeddings(spark, root).collect()
    got = {r["vec_id"]: (r["n_links"], r["component_id"]) for r in rows}
    assert {i: got[i] for i in want} == want
    assert all(r["kept"] == (r["vec_id"] == r["component_id"]) for r in rows)
