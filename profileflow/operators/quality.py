"""Data-quality checks: widths, keys, field conformance and column profiles."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from profileflow.functions import jsontext as J
from profileflow.functions.profile import ISO_TIMESTAMP_PATTERN, n_chars, parse_iso_utc
from profileflow.schemas import COLUMN_WIDTHS, FLAT_FIELDS, STORED_COLUMNS, WIDTH_CHECKED_COLUMNS

# Text that is empty or only white space (Unicode white space and U+001C..U+001F).
BLANK_PATTERN = r"(?U)^[\s\x1c-\x1f]*$"


def column_profile(df: DataFrame, columns=STORED_COLUMNS) -> DataFrame:
    """Per column: n_rows, n_null, n_blank and n_max_chars, in one aggregation pass."""
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, c in enumerate(columns):
        x = F.col(c)
        aggs += [
            F.sum(F.when(x.isNull(), 1).otherwise(0)).alias(f"_n{i}"),
            F.sum(F.when(x.isNotNull() & x.rlike(BLANK_PATTERN), 1).otherwise(0)).alias(f"_b{i}"),
            F.max(n_chars(x)).alias(f"_m{i}"),
        ]
    wide = df.agg(*aggs)
    rows = F.array(*[
        F.struct(F.lit(c).alias("column_name"),
                 F.col("_rows").cast("bigint").alias("n_rows"),
                 F.coalesce(F.col(f"_n{i}"), F.lit(0)).cast("bigint").alias("n_null"),
                 F.coalesce(F.col(f"_b{i}"), F.lit(0)).cast("bigint").alias("n_blank"),
                 F.col(f"_m{i}").cast("int").alias("n_max_chars"))
        for i, c in enumerate(columns)
    ])
    return wide.select(F.inline(rows))


def width_violations(df: DataFrame, keep: list[str], columns=WIDTH_CHECKED_COLUMNS) -> DataFrame:
    """One row per row and column whose text is wider than the table allows.

    Returns ``keep`` + ``column_name`` + ``n_chars``. Lengths count code points.
    """
    checks = F.array(*[
        F.struct(F.lit(c).alias("column_name"), n_chars(F.col(c)).alias("n_chars"),
                 F.lit(COLUMN_WIDTHS[c]).alias("width"))
        for c in columns
    ])
    over = F.filter(checks, lambda s: s["n_chars"] > s["width"])
    return (df.select(*keep, over.alias("_over")).filter(F.size("_over") > 0)
            .select(*keep, F.explode("_over").alias("_v"))
            .select(*keep, "_v.column_name", "_v.n_chars"))


def field_conformance(messages: DataFrame, value: str = "value") -> DataFrame:
    """Per flat field: n_ok, n_missing, n_null and n_wrong_type over JSON-object messages.

    ``messages`` holds the message key columns and ``value``; copies count once.
    """
    from profileflow.functions.once import with_computed
    from profileflow.operators.decode import field_column, profile_object, with_fields
    key = [c for c in messages.columns if c != value]
    df = with_computed(messages, {"_obj": profile_object(F.col(value))}, keep=key).filter(
        F.col("_obj").isNotNull())
    df = with_fields(df, "_obj")
    # Per field a state code (0 ok, 1 missing, 2 null, 3 wrong type); one row per message.
    states = []
    for i, f in enumerate(FLAT_FIELDS):
        x = F.col(field_column(f))
        states.append(F.when(x.isNull(), 1).when(J.is_json_null(x), 2)
                      .when(_type_ok(f, x), 0).otherwise(3).alias(f"s{i}"))
    df = df.select(*key, *states).distinct()
    aggs = []
    for i, _ in enumerate(FLAT_FIELDS):
        x = F.col(f"s{i}")
        aggs += [F.count(F.when(x == k, 1)).alias(f"_{p}{i}")
                 for k, p in ((0, "ok"), (1, "mi"), (2, "nu"), (3, "wr"))]
    wide = df.agg(*aggs)
    rows = F.array(*[
        F.struct(F.lit(f).alias("field"),
                 *[F.coalesce(F.col(f"_{p}{i}"), F.lit(0)).cast("bigint").alias(n)
                   for p, n in (("ok", "n_ok"), ("mi", "n_missing"), ("nu", "n_null"),
                                ("wr", "n_wrong_type"))])
        for i, f in enumerate(FLAT_FIELDS)
    ])
    return wide.select(F.inline(rows))


def _type_ok(field: str, x: Column) -> Column:
    t = J.json_type(x)
    if field == "age":
        return J.is_integer(x)
    if field == "post_code":
        number = t.isin("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT") | t.startswith(
            "DECIMAL")
        return F.coalesce(number | (t == "STRING"), F.lit(False))
    if field in ("dob", "registered_date"):
        s = J.as_string(x)
        return F.coalesce(s.rlike(ISO_TIMESTAMP_PATTERN) & parse_iso_utc(s).isNotNull(),
                          F.lit(False))
    return J.is_string(x)
