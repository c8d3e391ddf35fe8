"""Profile field expressions: ids, addresses, timestamps, widths."""

from __future__ import annotations

import uuid

from pyspark.sql import Column
from pyspark.sql import functions as F

from profileflow.schemas import UUID_PREFIX_LEN

# ISO-8601 date, optionally 'T' or space, time, optional fraction and optional 'Z'.
ISO_TIMESTAMP_PATTERN = r"^\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}:\d{2}(\.\d+)?Z?)?$"

# Stored text form of a timestamp: ISO-8601 UTC with milliseconds and 'Z'.
ISO_MILLIS_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'"


def derive_user_id(login_uuid: Column) -> Column:
    """The profile id: the uuid less its first 10 characters."""
    return F.substring(login_uuid, UUID_PREFIX_LEN + 1, 1 << 30)


def format_address(number: Column, street: Column, city: Column, state: Column,
                   country: Column) -> Column:
    """``NUMBER STREET, CITY, STATE, COUNTRY``; NULL parts are left out, text is not trimmed."""
    street_line = F.nullif(F.concat_ws(" ", number, street), F.lit(""))
    return F.concat_ws(", ", street_line, city, state, country)


def parse_iso_utc(text: Column) -> Column:
    """ISO-8601 text read as a UTC instant, whatever the session time zone.

    Accepts ``YYYY-MM-DD``, optionally followed by ``T`` or a space and
    ``HH:MM:SS`` with an optional fraction and an optional ``Z``. Other text,
    impossible dates and NULL give NULL.
    """
    zoned = (
        F.when(F.length(text) == 10, F.concat(text, F.lit("T00:00:00Z")))
        .when(text.endswith("Z"), text)
        .otherwise(F.concat(text, F.lit("Z")))
    )
    return F.when(text.rlike(ISO_TIMESTAMP_PATTERN), zoned.try_cast("timestamp"))


def format_iso_millis(ts: Column) -> Column:
    """A timestamp as ISO-8601 UTC text with milliseconds, e.g. 2014-02-07T11:11:28.414Z."""
    return F.date_format(ts, ISO_MILLIS_FORMAT)


def utc_year(ts: Column) -> Column:
    """Calendar year of an instant in UTC (the session is pinned to UTC)."""
    return F.year(ts).cast("int")


def n_chars(text: Column) -> Column:
    """Length in Unicode code points."""
    return F.char_length(text).cast("int")


def new_uuid4() -> Column:
    """A fresh random version-4 UUID per row (nondeterministic: write before keying)."""
    return F.expr("uuid()")


def is_uuid4(text: str) -> bool:
    """True if ``text`` is a lower-case 36-character version-4 UUID."""
    try:
        u = uuid.UUID(text)
    except (TypeError, ValueError):
        return False
    return u.version == 4 and str(u) == text
