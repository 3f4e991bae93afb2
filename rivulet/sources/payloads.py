"""Payload parsers for broker values and log lines.

Parsers return the parsed columns plus a ``valid`` flag instead of filtering,
so a job can keep the valid rows and set the rejected ones aside with their
record ids.  Everything is a native Column expression: no Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rivulet.sources.topic import is_utf8

# Number grammars of the space-separated order payloads.
INTEGER_RE = r"[+-]?[0-9]+"
DECIMAL_RE = r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)"
DOUBLE_RE = DECIMAL_RE + r"(?:[eE][+-]?[0-9]+)?"


def _finite(c: Column) -> Column:
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) != F.lit(float("inf")))


def parse_order_line(value: Column) -> Column:
    """Parse ``id product_count one_price`` (single spaces, nothing else).

    Returns a struct ``(valid, id, product_count, one_price)``.  The value must
    be valid UTF-8 with exactly three fields; id is a 64-bit integer,
    product_count a 32-bit integer and one_price a finite decimal number.
    """
    text = value.cast("string")
    pattern = rf"^({INTEGER_RE}) ({INTEGER_RE}) ({DECIMAL_RE})\z"
    matched = is_utf8(value) & text.rlike(pattern)
    oid = F.when(matched, F.regexp_extract(text, pattern, 1)).try_cast("bigint")
    cnt = F.when(matched, F.regexp_extract(text, pattern, 2)).try_cast("int")
    price = F.when(matched, F.regexp_extract(text, pattern, 3)).try_cast("double")
    valid = F.coalesce(matched & oid.isNotNull() & cnt.isNotNull() & _finite(price), F.lit(False))
    return F.struct(
        valid.alias("valid"), oid.alias("id"), cnt.alias("product_count"), price.alias("one_price")
    )


def _goods_texts(value: Column) -> Column:
    """The four texts of a value ``id goods_id goods_count price_total``, null for any other value."""
    text = value.cast("string")
    pattern = rf"^{INTEGER_RE} {INTEGER_RE} {INTEGER_RE} {DOUBLE_RE}\z"
    return F.when(is_utf8(value) & text.rlike(pattern), F.split(text, " "))


def _goods_struct(texts: Column) -> Column:
    """``(valid, id, goods_id, goods_count, price_total)`` from the texts of a goods-order value."""
    oid = F.get(texts, 0).try_cast("bigint")
    gid = F.get(texts, 1).try_cast("int")
    cnt = F.get(texts, 2).try_cast("int")
    total = F.get(texts, 3).try_cast("double")
    return F.struct(
        (oid.isNotNull() & gid.isNotNull() & cnt.isNotNull() & _finite(total)).alias("valid"),
        oid.alias("id"),
        gid.alias("goods_id"),
        cnt.alias("goods_count"),
        total.alias("price_total"),
    )


def parse_goods_line(value: Column) -> Column:
    """Parse ``id goods_id goods_count price_total`` (single spaces).

    Returns ``(valid, id, goods_id, goods_count, price_total)`` with id a
    64-bit integer, goods_id and goods_count 32-bit integers and price_total a
    finite decimal number.
    """
    return _goods_struct(_goods_texts(value))


def with_goods_fields(df: DataFrame) -> DataFrame:
    """Add parsed goods-order columns and a ``valid`` flag to an envelope.

    The value is matched and split once; only the casts of its texts are
    repeated where a later filter refers to them.
    """
    split = parse_once(df, _goods_texts(F.col("value")), "_texts")
    return split.withColumn("_g", _goods_struct(F.col("_texts"))).select("*", "_g.*").drop("_texts", "_g")


def with_order_fields(df: DataFrame) -> DataFrame:
    """Add parsed order-flow columns and a ``valid`` flag to an envelope."""
    return parse_once(df, parse_order_line(F.col("value")), "_o").select(
        "*", "_o.valid", "_o.id", "_o.product_count", "_o.one_price"
    ).drop("_o")


def split_user_source(value_text: Column) -> tuple[Column, Column]:
    """``user_name order_source`` split on single spaces; a missing source is null."""
    parts = F.split(value_text, " ", -1)
    return F.get(parts, 0), F.get(parts, 1)


def java_trim(c: Column) -> Column:
    """Strip leading and trailing characters up to U+0020, as Java's ``trim``."""
    return F.regexp_replace(c, r"^[\x00-\x20]+|[\x00-\x20]+$", "")


# Fixed schema of an order event line: order_id,event_type,tx_id,epoch_seconds
ORDER_EVENT_FIELDS = ["order_id", "event_type", "tx_id", "time"]


def parse_order_event_line(line: Column) -> Column:
    """Parse ``order_id,event_type,tx_id,epoch_seconds`` with trimmed fields.

    Returns ``(valid, order_id, event_type, tx_id, time)``: exactly four comma
    separated fields, integer id and time.  ``event_type`` is lower-cased.
    """
    parts = F.split(line, ",", -1)
    oid_text = java_trim(F.get(parts, 0))
    time_text = java_trim(F.get(parts, 3))
    four = F.size(parts) == 4
    oid = F.when(four & oid_text.rlike(rf"^{INTEGER_RE}\z"), oid_text).try_cast("bigint")
    ts = F.when(four & time_text.rlike(rf"^{INTEGER_RE}\z"), time_text).try_cast("bigint")
    valid = F.coalesce(four & oid.isNotNull() & ts.isNotNull(), F.lit(False))
    return F.struct(
        valid.alias("valid"),
        oid.alias("order_id"),
        F.lower(java_trim(F.get(parts, 1))).alias("event_type"),
        java_trim(F.get(parts, 2)).alias("tx_id"),
        ts.alias("time"),
    )


def csv_fields(value: Column, schema: str, sep: str = ",") -> Column:
    """A delimited payload parsed with a fixed schema (DDL string) into a struct.

    Fields that do not fit their type are null; the struct is null for a null
    value.  Used for CSV topics and for text lines read with ``read.text``.
    """
    return F.from_csv(value.cast("string"), schema, {"sep": sep, "mode": "PERMISSIVE"})


def delimited_lines(lines: DataFrame, schema: str, sep: str = ",", line_col: str = "value") -> DataFrame:
    """Rows parsed from text lines (``spark.read.text`` or ``readStream.text``)."""
    return lines.select(csv_fields(F.col(line_col), schema, sep).alias("_r")).select("_r.*")


def split_drop_trailing_empty(text: Column) -> Column:
    """Split on commas and drop trailing empty fields, as Java's ``split``.

    An empty text gives one empty field, a text of only commas gives none.
    """
    stripped = F.regexp_replace(text, r",+\z", "")
    return (
        F.when(text == "", F.array(F.lit("")))
        .when(stripped == "", F.array().cast("array<string>"))
        .otherwise(F.split(stripped, ",", -1))
    )


# ---------------------------------------------------------------- JSON values

APP_EVENT_STRING_FIELDS = [
    "account_id",
    "client_ip",
    "client_info",
    "action",
    "gpm",
    "udata",
    "position",
    "network",
    "p_dt",
]


END_MARK = "end of value"


def json_object(value: Column) -> Column:
    """The value parsed as a variant when it is valid UTF-8 holding one JSON object.

    Null for invalid UTF-8, malformed or truncated JSON, trailing content, or
    a JSON document that is not an object.
    """
    text = value.cast("string")
    # The parser stops after the first value.  In a list with an end mark behind
    # the text, the mark is the second and last element only if the text is one whole value.
    listed = F.try_parse_json(F.concat(F.lit("["), text, F.lit(f',"{END_MARK}"]')))
    parsed = F.variant_get(listed, "$[0]", "variant")
    is_object = F.schema_of_variant(parsed).startswith("OBJECT")
    last = F.try_variant_get(listed, "$[2]", "variant").isNull()
    whole = last & (F.try_variant_get(listed, "$[1]", "string") == END_MARK)
    return F.when(is_utf8(value) & is_object & whole, parsed)


def parse_once(df: DataFrame, expr: Column, alias: str) -> DataFrame:
    """Add ``expr`` as column ``alias``, evaluated exactly once per row.

    Filters on columns derived from a projection are pushed below it by
    substituting the projection's expressions, so a filter on a decoded JSON
    field would re-run the JSON parse once per reference.  A one-element
    generator is opaque to that rewrite: the parse runs once, in the
    generator, and later filters stop above it.
    """
    return df.select("*", F.explode(F.array(expr)).alias(alias))


def variant_string(obj: Column, path: str) -> Column:
    """A string-typed field at ``path``; other JSON types and nulls give null."""
    node = F.variant_get(obj, path, "variant")
    return F.when(F.schema_of_variant(node) == "STRING", F.variant_get(node, "$", "string"))


def decode_app_event(obj: Column) -> Column:
    """Decode a parsed flat app-event object (see ``json_object``) into a typed struct.

    String fields are taken only when they are JSON strings; ``c_time`` is a
    JSON integer or a string of decimal digits.  Null when ``obj`` is null.
    Parse the value once into a column and pass that column, so the JSON
    text is not re-parsed for every field.
    """
    c_node = F.variant_get(obj, "$.c_time", "variant")
    c_type = F.schema_of_variant(c_node)
    c_text = F.when(c_type == "STRING", F.variant_get(c_node, "$", "string"))
    c_time = (
        F.when(c_type == "BIGINT", F.variant_get(c_node, "$", "bigint"))
        .when(c_text.rlike(r"^[0-9]+\z"), c_text.try_cast("bigint"))
    )
    fields = [variant_string(obj, f"$.{f}").alias(f) for f in APP_EVENT_STRING_FIELDS]
    return F.when(obj.isNotNull(), F.struct(*fields, c_time.alias("c_time")))
