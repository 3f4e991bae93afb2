"""Consistent-hash shards: balance, slots, stability and odd rows."""

import pytest

from rivulet.llm.sharding import assign_shards, shard_documents


def shards_of(rows):
    return {r["id"]: r["shard"] for r in rows}


def test_counts_differ_by_at_most_one_and_slots_have_no_gaps(spark):
    rows = assign_shards(spark.range(1003), "id", 8).collect()
    assert sorted(r["id"] for r in rows) == list(range(1003))
    slots = {}
    for r in rows:
        slots.setdefault(r["shard"], []).append(r["slot"])
    assert sorted(slots) == list(range(8))
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1


def test_one_more_shard_moves_few_rows(spark):
    ids = spark.range(4000)
    before, after = (shards_of(assign_shards(ids, "id", n).collect()) for n in (8, 9))
    moved = sum(before[i] != after[i] for i in before)
    # Taking the key modulo the number of shards would move about 8 of 9 rows.
    assert moved < 0.4 * len(before)


def test_odd_rows(spark):
    rows = [(None, "a", 5), (None, "a", 5), (1, None, 5), (1, None, 5), (2, "", 6)]
    df = spark.createDataFrame(rows, "id long, text string, shard int")
    out = assign_shards(df, "id", 3)
    assert out.columns == ["id", "text", "shard", "slot"]
    got = out.collect()
    assert len(got) == 5
    assert sorted(sum(r["shard"] == s for r in got) for s in range(3)) == [1, 2, 2]
    assert assign_shards(df.limit(0), "id", 3).count() == 0


def test_plan_runs_no_python(spark, capsys):
    assign_shards(spark.range(10), "id", 2).explain()
    assert "Python" not in capsys.readouterr().out


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_documents(spark, data_dir, scale):
    root = f"{data_dir}/{scale}"
    out = shard_documents(spark, root).toPandas()
    assert len(out) == spark.read.parquet(f"{root}/documents.parquet").count()
    counts = out["shard"].value_counts()
    assert len(counts) == 8
    assert counts.max() - counts.min() <= 1
