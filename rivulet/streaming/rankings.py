"""Top URLs per user on a stream, kept up to date with retractions.

A leader that falls out of the top is retracted: each batch writes ``op = '-'`` for rows that
left or changed, and ``'+'`` for rows that entered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rivulet.streaming.ranked_counts import current_ranking, ranked_counts, write_ranked_counts


def url_rank_stream(hits: DataFrame, output: str, checkpoint: str, n: int = 2) -> StreamingQuery:
    """Run the ranking stream; writes ``<output>/counts`` and ``<output>/top_changes``."""
    clicks = hits.select("user", "url", F.lit(1).cast("long").alias("change"))
    return write_ranked_counts(ranked_counts(clicks, "user", "url", "times_cast", n), output, checkpoint)


def current_top_urls(spark: SparkSession, output: str) -> DataFrame:
    """The ranking as it stands after the batches written so far."""
    return current_ranking(spark, output)
