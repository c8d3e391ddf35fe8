"""The topic consumer: decode each message, enforce widths and key, append to users.

The stream reads the topic from its earliest offset (or from committed
offsets, see :func:`resume_points`), decodes every message into the typed
profile event and hands each micro-batch to a :class:`KeyedAppender`,
which keeps per id the message with the earliest (timestamp, partition,
offset). A checkpoint folder records progress, so a restart continues
where the last batch ended and a replayed batch adds nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from profileflow.operators.decode import decode_distinct
from profileflow.schemas import STORED_COLUMNS
from profileflow.sinks.users_table import UsersTable
from profileflow.sources.topic import read_topic_stream
from profileflow.streaming.keyed_sink import KeyedAppender

ARRIVAL = ["timestamp", "partition", "offset"]
PROVENANCE = ["partition", "offset"]


def message_candidates(messages: DataFrame) -> DataFrame:
    """Typed stored columns plus arrival order for each distinct message."""
    dec = decode_distinct(messages, keep=ARRIVAL, fields=STORED_COLUMNS)
    return dec.select(*STORED_COLUMNS, *ARRIVAL)


class TopicUsersSink:
    """``foreachBatch`` target: one micro-batch of raw topic rows into the users table.

    ``on_append(appender, batch_id)`` runs after each batch is applied.
    """

    def __init__(self, spark: SparkSession, table: UsersTable, work: str, on_append=None):
        self.appender = KeyedAppender(spark, table, work, ARRIVAL, PROVENANCE)
        self.on_append = on_append

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        self.appender.process(message_candidates(batch), batch_id)
        if self.on_append is not None:
            self.on_append(self.appender, batch_id)


def run_consumer(stream: DataFrame, table: UsersTable, work: str, on_append=None,
                 available_now: bool = True) -> TopicUsersSink:
    """Consume a streaming frame with the topic's columns into ``table``.

    ``stream`` may come from :func:`read_topic_stream` (a landed folder) or
    :func:`profileflow.sources.topic.read_kafka_stream`. With
    ``available_now`` the query drains what is there and stops; otherwise it
    keeps running (``sink.query`` is the started query).
    """
    table.ensure()
    sink = TopicUsersSink(stream.sparkSession, table, work + "/sink", on_append)
    writer = (stream.writeStream.foreachBatch(sink)
              .option("checkpointLocation", work + "/checkpoint"))
    if available_now:
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
    else:
        query = writer.trigger(processingTime="10 seconds").start()
    sink.query = query
    return sink


def stream_topic_to_users(spark: SparkSession, topic_path: str, table: UsersTable, work: str,
                          max_files_per_trigger: int | None = None, on_append=None,
                          available_now: bool = True) -> TopicUsersSink:
    """Run the consumer over the topic landed at ``topic_path``; returns the sink."""
    stream = read_topic_stream(spark, topic_path, max_files_per_trigger)
    return run_consumer(stream, table, work, on_append, available_now)


def resume_points(messages: DataFrame, commits: DataFrame) -> DataFrame:
    """Per topic partition, the first offset not yet committed (0 without commits)."""
    parts = messages.select("partition").distinct()
    ends = commits.groupBy("partition").agg(F.max("end_offset").alias("resume_offset"))
    return parts.join(ends, "partition", "left").select(
        "partition", F.coalesce("resume_offset", F.lit(0)).cast("bigint").alias("resume_offset"))


def resume_offsets_json(points: DataFrame, topic: str) -> str:
    """Kafka ``startingOffsets`` JSON for the resume points (one row per partition)."""
    import json
    rows = points.collect()
    return json.dumps({topic: {str(r["partition"]): int(r["resume_offset"]) for r in rows}})


def messages_after(messages: DataFrame, points: DataFrame) -> DataFrame:
    """Messages at or after their partition's resume point.

    The points (one per topic partition) become a filter that the scan applies,
    so files and row groups before them are not read.
    """
    pending = F.lit(False)
    for partition, offset in points.select("partition", "resume_offset").collect():
        pending = pending | ((F.col("partition") == partition) & (F.col("offset") >= offset))
    return messages.filter(pending)


def new_commits(messages: DataFrame, points: DataFrame, batch_id: int) -> DataFrame:
    """Commit rows for one batch that consumed every partition up to its log end."""
    ends = messages.groupBy("partition").agg((F.max("offset") + 1).alias("end_offset"))
    df = points.join(ends, "partition", "inner")
    return df.select(F.lit(batch_id).cast("bigint").alias("batch_id"), "partition",
                     F.col("resume_offset").alias("start_offset"),
                     F.greatest("end_offset", "resume_offset").cast("bigint").alias("end_offset"),
                     F.current_timestamp().alias("committed_at"))
