"""The stored users table: 11 text columns keyed by ``id``."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from profileflow.functions.profile import parse_iso_utc
from profileflow.schemas import STORED_COLUMNS


def typed_users(users: DataFrame) -> DataFrame:
    """The 11 stored columns with ``registered_date`` read as a UTC timestamp.

    Both stored forms (``2014-02-07T11:11:28.414Z`` and ``2014-02-07
    11:11:28.414``) give the same instant; other text gives NULL.
    """
    return users.select(*[
        parse_iso_utc(F.col(c)).alias(c) if c == "registered_date" else F.col(c)
        for c in STORED_COLUMNS
    ])
