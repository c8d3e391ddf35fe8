"""Approximate aggregates: frequent items with a bounded error.

:func:`frequent_items` is a mergeable Misra-Gries summary. Every input
partition keeps at most ``capacity`` counters while it streams its Arrow
batches; when the summary overflows, the (capacity+1)-th largest count is
subtracted from all counters. Summaries of all partitions are then added
up with an ordinary aggregation. An estimate never exceeds the true count
and falls short by at most N / (capacity + 1), where N is the number of
counted rows; memory per task is bounded by ``capacity`` whatever the skew.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _prune(counts: pd.Series, capacity: int) -> pd.Series:
    if len(counts) <= capacity:
        return counts
    cut = counts.nlargest(capacity + 1).iloc[-1]
    counts = counts - cut
    return counts[counts > 0]


def _summarize(capacity: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = pd.Series(dtype="int64")
        n = 0
        for batch in batches:
            items = batch["item"].dropna()
            n += len(items)
            counts = counts.add(items.value_counts(), fill_value=0).astype("int64")
            counts = _prune(counts, capacity)
        out = pd.DataFrame({"item": counts.index.astype(str), "n_estimate": counts.values,
                            "n_rows": 0})
        total = pd.DataFrame({"item": [None], "n_estimate": [0], "n_rows": [n]})
        yield pd.concat([out, total], ignore_index=True)
    return run


def frequent_items(df: DataFrame, column: str, work: str, capacity: int = 2000) -> DataFrame:
    """Per item: ``n_estimate`` (a lower bound within N/(capacity+1)) and ``n_total`` (N).

    NULL items are not counted. The merged summary (at most ``capacity``
    items per input partition) is written under ``work``; N, one number, is
    read back from it.
    """
    summaries = df.select(F.col(column).cast("string").alias("item")).mapInPandas(
        _summarize(capacity), "item string, n_estimate long, n_rows long")
    merged = summaries.groupBy("item").agg(F.sum("n_estimate").alias("n_estimate"),
                                           F.sum("n_rows").alias("n_rows"))
    merged.write.mode("overwrite").parquet(work + "/summary")
    merged = df.sparkSession.read.parquet(work + "/summary")
    # Every partition reports its row count on the NULL item; their sum is N.
    total = merged.filter(F.col("item").isNull()).agg(F.sum("n_rows")).first()[0] or 0
    items = merged.filter(F.col("item").isNotNull()).drop("n_rows")
    return items.withColumn("n_total", F.lit(total).cast("bigint"))


def heavy_hitters(df: DataFrame, column: str, share: float, work: str,
                  capacity: int = 2000) -> DataFrame:
    """Items whose estimated count reaches ``share`` of the counted rows.

    Every item above ``share + 1/(capacity+1)`` of the rows is reported and
    no item below ``share`` is.
    """
    items = frequent_items(df, column, work, capacity)
    return items.filter(F.col("n_estimate") >= F.col("n_total") * share)
