"""Publishing flat profiles as topic messages.

A message is one unkeyed UTF-8 JSON object with every field present,
nulls included. On a cluster with the Kafka package the frame goes to
the broker; otherwise a folder of Parquet files with the Kafka columns
stands in for the topic and can be read back as a stream.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from profileflow.session import path_exists, remove_own, stage


def encode_rows(columns: list[str]) -> Column:
    """The named columns as UTF-8 JSON bytes, null fields written as null."""
    return F.to_json(F.struct(*[F.col(c) for c in columns]),
                     {"ignoreNullFields": "false"}).cast("binary")


def to_messages(profiles: DataFrame, columns: list[str], topic: str) -> DataFrame:
    """Unkeyed messages (``key``, ``value``, ``topic``) ready for a Kafka sink."""
    return profiles.select(F.lit(None).cast("binary").alias("key"),
                           encode_rows(columns).alias("value"),
                           F.lit(topic).alias("topic"))


def publish_to_folder(messages: DataFrame, folder: str, batch_id: int | None = None) -> None:
    """Append messages to a folder standing in for the topic.

    Offsets are dense and continue behind the largest one in the folder, as a broker's
    would. With a ``batch_id`` the messages form a batch of their own, and
    publishing the same batch again replaces it.
    """
    spark = messages.sparkSession
    start = 0
    if path_exists(spark, folder):
        there = spark.read.schema("offset bigint, batch_id bigint").parquet(folder)
        other = F.lit(True) if batch_id is None else F.coalesce(F.col("batch_id") != batch_id, F.lit(True))
        start = there.filter(other).agg(F.coalesce(F.max("offset") + 1, F.lit(0))).first()[0]
    # Tasks number their own messages; what the tasks before them wrote is added once all are written.
    written = f"{folder}/_publishing-{uuid.uuid4().hex}"
    staged = stage(messages.select("key", "value", "topic", F.monotonically_increasing_id().alias("_at")), written)
    task = F.shiftright("_at", 33)
    sizes = staged.groupBy(task.alias("_task")).agg(F.min("_at").alias("_first"), F.count("*").alias("_n"))
    earlier = Window.orderBy("_task").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    sizes = sizes.select("_task", (F.sum("_n").over(earlier) - F.col("_n") - F.col("_first") + start).alias("_shift"))
    out = staged.join(F.broadcast(sizes), task == F.col("_task")).select(
        "key", "value", "topic",
        F.lit(0).alias("partition"),
        (F.col("_at") + F.col("_shift")).alias("offset"),
        F.current_timestamp().alias("timestamp"),
        F.lit(0).alias("timestampType"),
    )
    if batch_id is None:
        out.write.mode("append").parquet(folder)
    else:
        out.write.mode("overwrite").parquet(f"{folder}/batch_id={batch_id}")
    remove_own(spark, written)


def publish_to_kafka(messages: DataFrame, bootstrap_servers: str, topic: str) -> None:
    """Send messages to a Kafka-protocol broker (needs the spark-sql-kafka package)."""
    (messages.select("key", "value").write.format("kafka")
     .option("kafka.bootstrap.servers", bootstrap_servers)
     .option("topic", topic).save())
