"""Decoding flat profiles from topic messages and dump elements.

A flat profile is a JSON object with the 13 producer fields. Text fields
keep their text exactly and a JSON number in a text field becomes its
decimal text; ``age`` is kept only when it is a JSON integer; ``dob`` and
``registered_date`` are ISO-8601 text read as UTC. A value that is NULL,
empty, invalid UTF-8, unparseable or not an object decodes to all-NULL
fields. The functions are stateless projections, so they run unchanged on
streaming DataFrames.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from profileflow.functions import jsontext as J
from profileflow.functions.once import with_computed
from profileflow.functions.profile import parse_iso_utc
from profileflow.schemas import FLAT_FIELDS, FLAT_TEXT_FIELDS

MESSAGE_COLUMNS = ["partition", "offset", "timestamp"]


def field_column(name: str) -> str:
    return "_f_" + name


def profile_object(value: Column) -> Column:
    """Message bytes as a VARIANT object, NULL when not UTF-8 JSON of an object."""
    return J.parse_object(J.utf8_text(value))


def with_fields(df: DataFrame, obj: str) -> DataFrame:
    """Add one VARIANT column per flat field of the object in column ``obj``."""
    return with_computed(df, {field_column(f): J.leaf(F.col(obj), f) for f in FLAT_FIELDS})


def typed_field(name: str) -> Column:
    """A flat field decoded to its typed value (dates as timestamps)."""
    x = F.col(field_column(name))
    if name in FLAT_TEXT_FIELDS:
        return J.as_text(x).alias(name)
    if name == "age":
        return J.as_int(x).alias(name)
    return parse_iso_utc(J.as_text(x)).alias(name)


def raw_field(name: str) -> Column:
    """A flat field as the producer wrote it (dates as their original text)."""
    x = F.col(field_column(name))
    if name == "age":
        return J.as_int(x).alias(name)
    return J.as_text(x).alias(name)


def decode_messages(messages: DataFrame, keep=MESSAGE_COLUMNS, value: str = "value",
                    fields=FLAT_FIELDS) -> DataFrame:
    """Decode each row into the typed profile event, carrying ``keep`` columns.

    Rows landed twice decode twice; see :func:`decode_distinct`.
    """
    df = with_computed(messages, {"_obj": profile_object(F.col(value))}, keep=list(keep))
    df = with_fields(df, "_obj")
    return with_computed(df, {f: typed_field(f) for f in fields}, keep=list(keep))


def decode_distinct(messages: DataFrame, keep=MESSAGE_COLUMNS, fields=FLAT_FIELDS) -> DataFrame:
    """One decoded row per message (topic, partition, offset) with ``keep`` + ``fields``.

    Copies of a message decode alike, so de-duplicating after the decode
    shuffles only the decoded columns a job needs, not the raw values.
    """
    cols = [c for c in keep if c != "topic"]
    dec = decode_messages(messages, keep=["topic", *cols], fields=fields)
    return dec.distinct().drop("topic")


def decode_raw(messages: DataFrame, keep=MESSAGE_COLUMNS, value: str = "value") -> DataFrame:
    """Decode each message into the 13 fields as sent, dates left as text."""
    df = with_computed(messages, {"_obj": profile_object(F.col(value))}, keep=list(keep))
    df = with_fields(df, "_obj")
    return with_computed(df, {f: raw_field(f) for f in FLAT_FIELDS}, keep=list(keep))


def decode_ids(messages: DataFrame, keep=MESSAGE_COLUMNS, value: str = "value") -> DataFrame:
    """The decoded id of each distinct message (cheaper than a full decode)."""
    cols = [c for c in keep if c != "topic"]
    df = with_computed(messages, {"_obj": profile_object(F.col(value))}, keep=["topic", *cols])
    ids = df.select("topic", *cols, J.as_text(J.leaf(F.col("_obj"), "id")).alias("id"))
    return ids.distinct().drop("topic")


def decode_elements(elements: DataFrame, keep, element: str = "element", raw: bool = False) -> DataFrame:
    """Decode VARIANT dump elements; a non-object element gives NULL fields."""
    df = with_computed(elements, {"_obj": F.when(J.is_object(F.col(element)), F.col(element))},
                       keep=list(keep))
    df = with_fields(df, "_obj")
    conv = raw_field if raw else typed_field
    return with_computed(df, {f: conv(f) for f in FLAT_FIELDS}, keep=list(keep))
