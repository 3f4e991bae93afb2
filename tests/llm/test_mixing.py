"""Source mixing: targets, even repeats, permutations and odd rows."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from rivulet.llm.mixing import document_mix, mix_sources, permute, target_sizes


def taken_words(mix):
    pairs = mix.select("key", "source", "size", "target", (F.col("to_word") - F.col("from_word")).alias("n"))
    return pairs.groupBy("key", "source", "size", "target").agg(F.coalesce(F.sum("n"), F.lit(0)).alias("taken"))


def test_targets_reshare_what_capped_sources_cannot_take():
    assert target_sizes([100, 100, 100], [5, 2, 1], 300, 3) == pytest.approx([187.5, 75, 37.5])
    # The first source stops at 30; the rest is shared 2 to 1.
    assert target_sizes([10, 200, 90], [5, 2, 1], 300, 3) == pytest.approx([30, 180, 90])
    assert target_sizes([], [], 0, 3) == []
    assert target_sizes([0, 0], [5, 2], 0, 3) == [0, 0]


@pytest.mark.parametrize("n", [1, 2, 3, 17, 64, 1000])
def test_permutation_hits_every_index_once(n):
    a, b = (permute(np.arange(n), np.full(n, n), np.full(n, key)) for key in (1, 2))
    assert sorted(a) == sorted(b) == list(range(n))
    assert n < 17 or list(a) != list(b)


def test_sources_end_at_their_targets_and_repeat_evenly(spark):
    rows = [(i, "abc"[i % 3], (i * 7) % 400) for i in range(900)]
    got = taken_words(mix_sources(spark.createDataFrame(rows, "key long, source string, size long"), shard_slots=64)).toPandas()
    assert len(got) == 900
    assert (got["taken"] <= 3 * got["size"]).all()
    by = got.groupby("source").agg(taken=("taken", "sum"), target=("target", "first"))
    assert (by["taken"] - by["target"]).abs().max() <= 1


def test_one_block_is_never_taken_twice_in_a_pass(spark):
    rows = [(i, "a" if i % 9 else "b", 100) for i in range(200)]
    mix = mix_sources(spark.createDataFrame(rows, "key long, source string, size long"), shard_slots=32)
    used = mix.where("shard is not null").select("source", "pass", "key", "from_word")
    assert used.count() == used.distinct().count()


def test_odd_rows(spark):
    rows = [(1, None, 5), (1, None, 5), (2, "", 0), (2, "", 0), (None, "a", 3), (4, "a", 70_000)]
    df = spark.createDataFrame(rows, "key long, source string, size long").withColumn("extra", F.lit(1))
    mix = mix_sources(df)
    assert mix.groupBy("source_no", "start", "place", "key").count().count() == 6
    assert mix.select(F.sum(F.col("to_word") - F.col("from_word"))).first()[0] == pytest.approx(70_013, abs=2)
    assert mix_sources(df.limit(0)).count() == 0
    assert mix_sources(df.where("size = 0")).where("shard is not null").count() == 0


def test_documents_rerun_alike(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    first, again = (sorted(document_mix(spark, root).collect()) for _ in range(2))
    assert first == again
    assert len(first) == spark.read.parquet(f"{root}/documents.parquet").count()
