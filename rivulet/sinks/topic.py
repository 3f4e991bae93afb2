"""Topic and key-value writers."""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def to_messages(df: DataFrame, topic: str | None = None, sep: str = " ") -> DataFrame:
    """Rows as ``(topic, key, value)`` messages, the value joined by ``sep``.

    Null fields print as ``null``.  ``topic`` may be omitted when the frame
    already has a ``topic`` column (per-row routing).
    """
    text = F.concat_ws(sep, *[F.coalesce(F.col(c).cast("string"), F.lit("null")) for c in df.columns if c != "topic"])
    topic_col = F.lit(topic) if topic is not None else F.col("topic")
    return df.select(topic_col.alias("topic"), F.lit(None).cast("binary").alias("key"), text.cast("binary").alias("value"))


def write_messages(messages: DataFrame, options: dict[str, str], fmt: str = "kafka") -> None:
    """Write messages with a broker writer (``format("kafka")`` with its options).

    At-least-once; compression is a producer option such as
    ``kafka.compression.type``.  Other formats (``json``, ``parquet``) take a
    ``path`` option, which is how the writers are tested without a broker.
    """
    messages.write.format(fmt).options(**options).mode("append").save()


def write_kv_hash(
    pairs: DataFrame,
    hash_name: str,
    client_factory: Callable[[], object],
    field_col: str = "field",
    value_col: str = "value",
) -> None:
    """Write ``(field, value)`` pairs into one key-value hash with ``HSET``.

    Each executor partition opens one client from ``client_factory`` and sends
    its fields; the pairs must already hold one value per field (the latest),
    so repeating the write is harmless.
    """

    def send(rows: Iterable) -> None:
        client = client_factory()
        for row in rows:
            client.hset(hash_name, row[field_col], row[value_col])
        close = getattr(client, "close", None)
        if close:
            close()

    pairs.select(field_col, value_col).foreachPartition(send)
