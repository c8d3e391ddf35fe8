"""Enforcing the users table's key and widths before a write.

A candidate row is refused, with the first reason that applies, when its
id is NULL (``null_id``), its id is over 2,250 characters
(``id_too_wide``), another stored text column is over 250 characters
(``too_wide:<column>``), its id is already stored (``already_stored``), or
an earlier candidate has the same id (``repeated``). Earliest means the
smallest value of the caller's order columns. Keeping the first candidate
per id is an aggregation, so a hot id is reduced map-side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from profileflow.functions.profile import n_chars
from profileflow.operators.ordering import first_per_key
from profileflow.schemas import COLUMN_WIDTHS, ID_WIDTH, STORED_COLUMNS, WIDTH_CHECKED_COLUMNS


def invalid_reason():
    """NULL id, over-wide id or over-wide text column (order of the checks)."""
    reason = F.when(F.col("id").isNull(), F.lit("null_id")).when(
        n_chars(F.col("id")) > ID_WIDTH, F.lit("id_too_wide"))
    for c in WIDTH_CHECKED_COLUMNS:
        if c != "id":
            reason = reason.when(n_chars(F.col(c)) > COLUMN_WIDTHS[c], F.lit("too_wide:" + c))
    return reason


def enforce_key(candidates: DataFrame, stored_ids: DataFrame, order_cols: list[str],
                provenance: list[str]) -> tuple[DataFrame, DataFrame]:
    """Split candidates into rows to append and refused rows.

    ``candidates`` hold the 11 stored columns plus ``order_cols`` and
    ``provenance`` columns. Returns ``(kept, refused)``: ``kept`` has the 11
    stored columns plus the order and provenance columns, one row per new
    id; ``refused`` has ``provenance`` + ``id`` + ``reason``.
    """
    extra = list(dict.fromkeys([*order_cols, *provenance]))
    df = candidates.select(*STORED_COLUMNS, *[c for c in extra if c not in STORED_COLUMNS])
    df = df.withColumn("_invalid", invalid_reason())
    valid = df.filter(F.col("_invalid").isNull()).drop("_invalid")
    stored = stored_ids.select("id").distinct().withColumn("_stored", F.lit(True))
    me = F.struct(*[F.col(c) for c in order_cols])
    # The verdict on an id is found with one row per id; the candidates, of which many may share an id, join once.
    firsts = first_per_key(valid, ["id"], order_cols).join(stored, "id", "left")
    kept = firsts.filter(F.col("_stored").isNull()).drop("_stored")

    flagged = valid.join(firsts.select("id", "_stored", me.alias("_first")), "id")
    reason = F.when(F.col("_stored"), F.lit("already_stored")).when(
        me != F.col("_first"), F.lit("repeated"))
    refused_valid = flagged.select(*provenance, "id", reason.alias("reason")).filter(
        F.col("reason").isNotNull())
    refused_invalid = df.filter(F.col("_invalid").isNotNull()).select(
        *provenance, "id", F.col("_invalid").alias("reason"))
    return kept, refused_invalid.unionByName(refused_valid)
