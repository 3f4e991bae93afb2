"""JSON helpers over Spark's variant type."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from rivulet.sources.payloads import json_object


def dotted_path(path: str) -> str:
    """'a.b.c' as a variant path over object keys only ('$.a.b.c').

    Keys are quoted, so a numeric step such as 'arr.0' looks up an object key
    '0' and never an array position.
    """
    steps = "".join("['" + step.replace("'", "\\'") + "']" for step in path.split("."))
    return "$" + steps


def json_path(obj: Column, path: str, type_name: str) -> Column:
    """Value at dotted ``path`` of a parsed object, cast to ``type_name``.

    A missing key, a step through a non-object, JSON null, or a value that
    does not fit the type gives null.
    """
    node = F.variant_get(obj, dotted_path(path), "variant")
    kind = F.schema_of_variant(node)
    if type_name == "string":
        return F.when(kind == "STRING", F.variant_get(node, "$", "string"))
    if type_name in ("bigint", "int"):
        return F.when(kind == "BIGINT", F.try_variant_get(node, "$", type_name))
    return F.try_variant_get(node, "$", type_name)


def top_level_keys(value: Column) -> Column:
    """Sorted top-level keys of a JSON object value (null when not an object)."""
    obj = json_object(value)
    return F.when(obj.isNotNull(), F.sort_array(F.json_object_keys(value.cast("string"))))
