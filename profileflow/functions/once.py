"""Evaluate expensive expressions once per row.

Spark pushes a filter below a projection by copying the projected
expressions into the filter. For a parsed JSON document that means parsing
again for every test in the filter, and generated code can outgrow the JVM's
64 KB method limit. Producing the values through a one-element generator
keeps them as plain attributes: later filters and projections read the
computed value instead of recomputing it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_computed(df: DataFrame, columns: dict[str, Column], keep: list[str] | None = None) -> DataFrame:
    """``keep`` columns (all by default) plus ``columns``, each computed once per row."""
    keep = df.columns if keep is None else keep
    packed = F.array(F.struct(*[c.alias(n) for n, c in columns.items()]))
    return df.select(*keep, F.inline(packed))
