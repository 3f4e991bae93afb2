"""Prepare a training corpus: quality, near copies, benchmark leaks, source mix, shards.

Each stage takes the documents that the one before left (``doc_id, text, lang, source,
n_chars``) and the folder of the other tables.  ``run`` applies them all in order, writing
what each stage returns to shared storage, so a later failure never repeats an earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.llm.decontamination import WINDOW, find_passages, words_hit
from rivulet.llm.mixing import mixed_texts
from rivulet.llm.quality import fit_quality, quality_labels, score_quality
from rivulet.llm.sharding import assign_shards
from rivulet.llm.similarity import similar_documents
from rivulet.session import stored
from rivulet.sources.tables import read_table

#: Passages are cut at the edges of blocks of so many words; most documents are shorter and stay whole.
MIX_BLOCK_WORDS = 2048
SHARDS = 8


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are more likely bad than good; empty and null texts are judged like others."""
    views = fit_quality(docs, quality_labels(spark, sf_dir))
    return score_quality(docs, views).where("quality >= 0.5").select(docs.columns)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of documents connected by a similarity of 0.8 in five-word shingles, keep the one with the smallest id.

    Texts without words and rows without an id stay.
    """
    copies = similar_documents(docs, words=5, alike=(80, 100)).where("id <> component")
    return docs.join(copies.select(F.col("id").alias("doc_id")), "doc_id", "left_anti").select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that repeat ten words of benchmark items, or consist of them by half.

    Items of less than ten words are found as a whole.  One of a few common words occurs
    in many documents, so it alone drops only those that say little else.
    """
    found = find_passages(docs, read_table(spark, sf_dir, "benchmark"))
    clean = (words_hit() < WINDOW) & (2 * words_hit() < F.greatest("n_words", F.lit(1)))
    return found.where(clean).select(docs.columns)


def mix_by_source(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut down or repeat documents so that the sources' shares of all words follow their weights."""
    mixed = mixed_texts(docs, block_words=MIX_BLOCK_WORDS, shard_slots=1024)
    return mixed.withColumn("n_chars", F.char_length("text").cast("long")).select(docs.columns)


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add each row's shard and its place there; shards differ by at most one row."""
    return assign_shards(docs, "doc_id", SHARDS)


STAGES = [
    ("quality", keep_good_quality),
    ("near copies", keep_one_of_near_copies),
    ("benchmark leaks", drop_benchmark_leaks),
    ("source mix", mix_by_source),
    ("shards", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table ``documents`` below ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"corpus-{name.replace(' ', '-')}")
    return docs
