"""Bursts of messages, and the latest event before a moment.

Messages of one minute are always less than a minute apart, so each
minute of a partition lies in a single burst. Reducing the log to its minutes
first leaves a table that grows with the time covered, not with the traffic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

GAP_SECONDS = 60


def message_bursts(messages: DataFrame) -> DataFrame:
    """``partition, first_sent, last_sent, n_messages`` per burst of a partition.

    A message that comes 60 seconds or more after the one before it opens a
    new burst. Copies of a message (equal topic, partition and offset) count once.
    """
    once = messages.select("topic", "partition", "offset", "timestamp").distinct()
    minute = F.window("timestamp", f"{GAP_SECONDS} seconds")
    minutes = once.groupBy("partition", minute.alias("_minute")).agg(
        F.min("timestamp").alias("first"), F.max("timestamp").alias("last"), F.count("*").alias("n"))
    by_time = Window.partitionBy("partition").orderBy("first")
    opens = F.col("first") >= F.lag("last").over(by_time) + F.expr(f"interval {GAP_SECONDS} seconds")
    numbered = minutes.withColumn("_opens", F.coalesce(opens, F.lit(True)).cast("int")).withColumn(
        "_burst", F.sum("_opens").over(by_time))
    return numbered.groupBy("partition", "_burst").agg(
        F.min("first").alias("first_sent"), F.max("last").alias("last_sent"),
        F.sum("n").alias("n_messages")).drop("_burst")


def with_latest_before(rows: DataFrame, time: str, events: DataFrame, event_time: str,
                       event_id: str) -> DataFrame:
    """Add ``event_id``: that of the latest event at or before ``time``, null if there is none.

    Of events at the same moment the largest id wins; events without a time do not count.
    Each day is solved by itself, and one row per day carries the latest event of earlier days
    across. ``rows`` is read twice, so stage it if it is costly.
    """
    event = F.struct(F.col(event_time).alias("at"), F.col(event_id).alias("id"))
    known = events.filter(F.col(event_time).isNotNull()).select(
        F.col(event_time).alias(time), event.alias("_event"))
    both = rows.withColumn("_row", F.lit(True)).unionByName(known, allowMissingColumns=True).withColumn(
        "_day", F.to_date(time))
    earlier_days = Window.orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    carried = both.groupBy("_day").agg(F.max("_event").alias("_last")).select(
        "_day", F.max("_last").over(earlier_days).alias("_carried"))
    so_far = F.max("_event").over(Window.partitionBy("_day").orderBy(time))
    found = both.withColumn("_today", so_far).filter("_row").join(carried, "_day")
    return found.select(*rows.columns, F.coalesce("_today", "_carried")["id"].alias(event_id))
