"""Manifest label text: ``{"annotations": [{"category_id": NAME}, ...]}``.

Labels arrive either as JSON or as the same structure written with single
quotes; both parse with Spark's JSON reader when single quotes are allowed.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

LABEL_SCHEMA = T.StructType(
    [
        T.StructField(
            "annotations",
            T.ArrayType(T.StructType([T.StructField("category_id", T.StringType())])),
        )
    ]
)

_JSON_OPTIONS = {"allowSingleQuotes": "true", "mode": "PERMISSIVE"}


def parse_label(text: Column | str) -> Column:
    """Parse label text into ``struct<annotations: array<struct<category_id>>>``.

    Malformed text gives null ``annotations``.
    """
    text = F.col(text) if isinstance(text, str) else text
    return F.from_json(text, LABEL_SCHEMA, _JSON_OPTIONS)


def label_classes(text: Column | str) -> Column:
    """The trimmed ``category_id`` texts in order; null when the text is null or malformed."""
    parsed = parse_label(text)
    return F.transform(parsed["annotations"], lambda a: F.trim(a["category_id"]))


def first_class(text: Column | str) -> Column:
    """The first annotation's trimmed class text (null for none or malformed)."""
    return F.try_element_at(label_classes(text), F.lit(1))


def annotation_json(name: Column) -> Column:
    """Serialise one predicted class as a manifest label."""
    quoted = F.to_json(F.array(name))  # '["NAME"]' with JSON escaping
    inner = F.regexp_extract(quoted, r"^\[(.*)\]$", 1)
    return F.concat(F.lit('{"annotations": [{"category_id": '), inner, F.lit("}]}"))
