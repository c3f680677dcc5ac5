"""JSON payload helpers on Spark's VARIANT type.

Payloads are parsed once with ``try_parse_json`` and fields are read with
``try_variant_get``. The variant keeps each value's JSON type, so a string
price can be told from a numeric one and a JSON null from a missing key.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A finite decimal number written as text: sign, digits, point and exponent.
DECIMAL_TEXT_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"

NUMERIC_VARIANT_TYPE = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL.*)$"

_INFINITY = float("inf")


def parse_object(value: Column) -> Column:
    """Variant of a payload that is exactly one JSON object, else null.

    Null text, invalid JSON, JSON that is not an object and text with
    anything but white space after the closing brace all give null. The
    parser ignores what follows a complete value, so the text is parsed as
    the first of two array items, whose second one is the text's own hash: it
    comes second only if nothing else follows the object.
    """
    mark = F.xxhash64(value)
    parsed = F.try_parse_json(F.concat(F.lit("["), value, F.lit(","), mark.cast("string"), F.lit("]")))
    payload = F.try_variant_get(parsed, "$[0]", "variant")
    alone = F.try_variant_get(parsed, "$[1]", "long") == mark
    return F.when(alone & F.schema_of_variant(payload).startswith("OBJECT"), payload)


def field(obj: Column, key: str) -> Column:
    """The value under a top-level key as a variant; SQL null when the key is absent."""
    return F.try_variant_get(obj, f"$.{key}", "variant")


def has_key(obj: Column, key: str) -> Column:
    """True when the object has the key at its top level, whatever its value."""
    return field(obj, key).isNotNull()


def json_type(value: Column) -> Column:
    """JSON type of a variant value, e.g. STRING, BIGINT, DECIMAL(3,2), VOID for null."""
    return F.schema_of_variant(value)


def is_json_null(value: Column) -> Column:
    """True when the value is present and is JSON null."""
    return F.is_variant_null(value)


def string_value(value: Column) -> Column:
    """The text of a JSON string value; null for any other type."""
    return F.when(json_type(value) == "STRING", F.try_variant_get(value, "$", "string"))


def is_finite(x: Column) -> Column:
    return ~F.isnan(x) & (F.abs(x) != F.lit(_INFINITY))


def typed_parts(value: Column, prefix: str) -> list[Column]:
    """Columns ``<prefix>_type``, ``<prefix>_text`` and ``<prefix>_num`` of a variant value.

    Select these once, then build decoded values from them with
    :func:`string_from_parts` and :func:`number_from_parts`; nested
    expressions would otherwise evaluate the variant many times per row.
    """
    return [
        json_type(value).alias(f"{prefix}_type"),
        F.try_variant_get(value, "$", "string").alias(f"{prefix}_text"),
        F.try_variant_get(value, "$", "double").alias(f"{prefix}_num"),
    ]


def string_from_parts(prefix: str) -> Column:
    """The text of a JSON string value; null for any other type."""
    return F.when(F.col(f"{prefix}_type") == "STRING", F.col(f"{prefix}_text"))


def number_from_parts(prefix: str) -> Column:
    """A JSON number, or a string holding a finite decimal number, as a double.

    The result is the nearest double to the written decimal, or null for
    NaN, infinities, empty text, commas, booleans and null. Apply
    :func:`finite_or_null` to the selected column.
    """
    kind = F.col(f"{prefix}_type")
    text = F.col(f"{prefix}_text")
    return (
        F.when(kind.rlike(NUMERIC_VARIANT_TYPE), F.col(f"{prefix}_num"))
        .when((kind == "STRING") & text.rlike(DECIMAL_TEXT_PATTERN), text.try_cast("double"))
    )


def finite_or_null(x: Column) -> Column:
    return F.when(is_finite(x), x)
