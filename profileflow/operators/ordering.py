"""Order-dependent operators that stay safe when one key holds most rows.

A window partitioned by a hot key sends all its rows to one task. These
helpers avoid that:

* :func:`first_per_key` and :func:`last_per_key` are aggregations with a
  map-side partial step (``min``/``max`` of a struct), so a hot key is
  reduced in every input partition before the shuffle.
* :func:`top_k_per_group` ranks inside salted sub-groups first; the exact
  top k of a group is always among the top k of its sub-groups.
* :func:`previous_in_group` and :func:`max_before_in_group` split each
  group into ordered buckets, solve inside a bucket, and carry the last
  row (or running maximum) of earlier buckets across on a table with one
  row per bucket.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _order_struct(order_cols: list[str]) -> Column:
    return F.struct(*[F.col(c).alias(f"_o{i}") for i, c in enumerate(order_cols)])


def first_per_key(df: DataFrame, key: list[str], order_cols: list[str],
                  value_cols: list[str] | None = None, last: bool = False) -> DataFrame:
    """The row with the smallest (or largest) ``order_cols`` per ``key``.

    Returns ``key`` + ``order_cols`` + ``value_cols``. Order columns must
    make rows unique within a key.
    """
    value_cols = [c for c in (value_cols if value_cols is not None else df.columns)
                  if c not in key and c not in order_cols]
    packed = F.struct(_order_struct(order_cols).alias("_ord"),
                      *[F.col(c) for c in order_cols + value_cols])
    agg = F.max(packed) if last else F.min(packed)
    out = df.groupBy(*key).agg(agg.alias("_row"))
    return out.select(*key, *[F.col("_row." + c).alias(c) for c in order_cols + value_cols])


def last_per_key(df: DataFrame, key: list[str], order_cols: list[str],
                 value_cols: list[str] | None = None) -> DataFrame:
    return first_per_key(df, key, order_cols, value_cols, last=True)


def top_k_per_group(df: DataFrame, group_cols: list[str], order: list[Column], k: int,
                    salt: Column, salt_buckets: int = 64, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows per group under ``order``, with ranks 1..k.

    ``salt`` is a column that spreads a group's rows (for example a hash of
    the ranked key); each (group, salt bucket) keeps its own top k, then the
    groups rank those candidates. ``order`` must be a total order.
    """
    bucket = F.pmod(F.hash(salt), F.lit(salt_buckets))
    inner = Window.partitionBy(*group_cols, bucket).orderBy(*order)
    cand = df.withColumn("_r", F.row_number().over(inner)).filter(F.col("_r") <= k).drop("_r")
    outer = Window.partitionBy(*group_cols).orderBy(*order)
    return cand.withColumn(rank_col, F.row_number().over(outer).cast("int")).filter(
        F.col(rank_col) <= k)


def previous_in_group(df: DataFrame, group_cols: list[str], order_cols: list[str],
                      value_cols: list[str], bucket: Column, prefix: str = "prev_") -> DataFrame:
    """Add ``prev_<col>`` for each value column: the values of the previous row
    of the same group in ``order_cols`` order (NULL for the first row), and
    ``has_prev``.

    ``bucket`` must be monotone in the order (for example the hour of a
    leading timestamp), so buckets are consecutive slices of each group.
    """
    ordered = [F.col(c) for c in order_cols]
    b = df.withColumn("_bucket", bucket)
    w = Window.partitionBy(*group_cols, "_bucket").orderBy(*ordered)
    vals = F.struct(*[F.col(c) for c in value_cols])
    b = b.withColumn("_prev", F.lag(vals).over(w))
    # Last row of each non-empty bucket, then the previous bucket's last row.
    last = b.groupBy(*group_cols, "_bucket").agg(
        F.max(F.struct(_order_struct(order_cols).alias("_ord"), vals.alias("_v"))).alias("_last"))
    wb = Window.partitionBy(*group_cols).orderBy("_bucket")
    carry = last.select(*group_cols, "_bucket",
                        F.lag(F.col("_last._v")).over(wb).alias("_carry"))
    joined = b.join(carry, [*group_cols, "_bucket"], "left")
    first_in_bucket = F.col("_prev").isNull()
    prev = F.when(first_in_bucket, F.col("_carry")).otherwise(F.col("_prev"))
    out = joined.withColumn("_p", prev)
    out = out.withColumn("has_prev", F.col("_p").isNotNull())
    out = out.select(*df.columns, "has_prev",
                     *[F.col("_p." + c).alias(prefix + c) for c in value_cols])
    return out


def max_before_in_group(df: DataFrame, group_cols: list[str], order_col: str, value_col: str,
                        block: Column, out_col: str = "max_before") -> DataFrame:
    """Add ``out_col``: the largest ``value_col`` among earlier rows of the group.

    ``block`` must be monotone in ``order_col`` (for example ``offset div
    100000``). Inside a block a running window is used; across blocks the
    prefix maximum is taken over one row per block.
    """
    b = df.withColumn("_block", block)
    w = (Window.partitionBy(*group_cols, "_block").orderBy(order_col)
         .rowsBetween(Window.unboundedPreceding, -1))
    b = b.withColumn("_in_block", F.max(value_col).over(w))
    per_block = b.groupBy(*group_cols, "_block").agg(F.max(value_col).alias("_bmax"))
    wb = (Window.partitionBy(*group_cols).orderBy("_block")
          .rowsBetween(Window.unboundedPreceding, -1))
    carry = per_block.select(*group_cols, "_block", F.max("_bmax").over(wb).alias("_carry"))
    out = b.join(carry, [*group_cols, "_block"], "left")
    return out.withColumn(out_col, F.greatest("_in_block", "_carry")).drop(
        "_block", "_in_block", "_carry")
