"""JSON text as Spark VARIANT values, with exact leaf semantics.

``from_json`` cannot tell a missing key from an explicit ``null``; the
variant functions can: ``try_variant_get(v, path, 'variant')`` is SQL
NULL only when the path is absent, and ``is_variant_null`` is true for a
JSON ``null``. Everything here is a JVM-side expression.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space trimmed around a JSON document: tab, line feed, vertical tab, form feed,
# carriage return, U+001C..U+001F, space, U+0085, U+00A0, U+1680, U+2000..U+200A,
# U+2028, U+2029, U+202F, U+205F and U+3000. A byte-order mark is not white space.
WHITE_SPACE = "".join(chr(c) for c in (
    0x09, 0x0A, 0x0B, 0x0C, 0x0D, 0x1C, 0x1D, 0x1E, 0x1F, 0x20, 0x85, 0xA0, 0x1680,
    *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000))

_INTEGER_TYPES = ("BIGINT", "INT", "SMALLINT", "TINYINT")


def trim_space(text: Column) -> Column:
    """Drop surrounding white space (Unicode included) from a document."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def utf8_text(value: Column) -> Column:
    """Message bytes as text; NULL for NULL or invalid UTF-8."""
    text = value.cast("string")
    return F.when(F.is_valid_utf8(text), text)


def _single_document(t: Column) -> Column:
    """True if ``t`` is exactly one JSON value (no text after it)."""
    return F.json_array_length(F.concat(F.lit("["), t, F.lit("]"))) == 1


def parse_object(text: Column) -> Column:
    """A JSON object document as VARIANT, NULL for anything else.

    The text must be exactly one JSON object, surrounding white space
    allowed; a leading byte-order mark, trailing text, arrays and scalars
    give NULL.
    """
    t = trim_space(text)
    shaped = t.startswith("{") & t.endswith("}")
    return F.when(shaped & _single_document(t), F.try_parse_json(t))


def parse_array(text: Column) -> Column:
    """A JSON array document as ``ARRAY<VARIANT>``, NULL for anything else."""
    t = trim_space(text)
    shaped = t.startswith("[") & t.endswith("]")
    v = F.when(shaped & _single_document(t), F.try_parse_json(t))
    return F.try_variant_get(v, "$", "array<variant>")


def leaf(v: Column, dotted: str) -> Column:
    """The value at a dotted path as VARIANT: SQL NULL when absent.

    A path is absent when its key is missing or when an object on the way
    is missing, JSON ``null`` or not an object.
    """
    return F.try_variant_get(v, "$." + dotted if dotted else "$", "variant")


def is_json_null(x: Column) -> Column:
    return F.coalesce(F.is_variant_null(x), F.lit(False))


def json_type(x: Column) -> Column:
    """Type name of a VARIANT value (``STRING``, ``BIGINT``, ``OBJECT<...>``...)."""
    return F.schema_of_variant(x)


def is_object(x: Column) -> Column:
    return F.coalesce(json_type(x).startswith("OBJECT"), F.lit(False))


def as_text(x: Column) -> Column:
    """A leaf as text: strings exactly, numbers as decimal text without fraction.

    Booleans, objects and arrays give their JSON text; absent or null give NULL.
    """
    t = json_type(x)
    fractional = t.isin("DOUBLE", "FLOAT") | (t.startswith("DECIMAL") & ~t.endswith(",0)"))
    return F.when(fractional, F.try_variant_get(x, "$", "bigint").cast("string")).otherwise(
        F.try_variant_get(x, "$", "string"))


def is_integer(x: Column) -> Column:
    return F.coalesce(json_type(x).isin(*_INTEGER_TYPES), F.lit(False))


def as_int(x: Column) -> Column:
    """A leaf as INT only when it is a JSON integer in range; else NULL."""
    return F.when(is_integer(x), F.try_variant_get(x, "$", "int"))


def is_string(x: Column) -> Column:
    return F.coalesce(json_type(x) == "STRING", F.lit(False))


def as_string(x: Column) -> Column:
    """A leaf as text only when it is a JSON string; else NULL."""
    return F.when(is_string(x), F.try_variant_get(x, "$", "string"))
