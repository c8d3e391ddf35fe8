"""Profiles that a run recorded as sent but that the topic did not receive in time.

Dumps and messages are two streams, joined on the id and the time between them.
Once the hour of a send is over by the clock of both streams, the join reports it as
lost. A message can still come later than the join waits for, so :func:`lost_sends` checks
what the join did not find against the topic itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from profileflow.functions import jsontext as J
from profileflow.functions.once import with_computed
from profileflow.operators.decode import profile_object
from profileflow.sources.dumps import dump_elements

SEND = ["file_id", "run_id", "id", "written_at"]
OUTCOME_SCHEMA = "file_id bigint, run_id bigint, id string, written_at timestamp, received boolean"

# A message belongs to a send from a day before its dump (producer clocks lag) to an hour after it.
IN_TIME = ("id = _id and timestamp >= written_at - interval 24 hours "
           "and timestamp <= written_at + interval 1 hour")


def sends(dumps: DataFrame) -> DataFrame:
    """One row per dump element with an id; dumps that are not JSON arrays have none."""
    element = F.col("element")
    ids = F.when(J.is_object(element), J.as_text(J.leaf(element, "id")))
    return dump_elements(dumps, keep=("file_id", "run_id", "written_at")).select(
        "file_id", "run_id", ids.alias("id"), "written_at").filter("id is not null")


def receipts(messages: DataFrame) -> DataFrame:
    """``_id, timestamp`` of every message with an id."""
    parsed = with_computed(messages, {"_obj": profile_object(F.col("value"))}, keep=["timestamp"])
    return parsed.select(J.as_text(J.leaf(F.col("_obj"), "id")).alias("_id"), "timestamp").filter(
        "_id is not null")


def watch_sends(dumps: DataFrame, messages: DataFrame, work: str, lateness: str = "1 hour",
                available_now: bool = True) -> StreamingQuery:
    """Write the outcome of every send to ``work``/outcomes while both streams run.

    ``received`` is false for a lost send; a send has one row per message that answers it.
    ``lateness`` is how far either stream may lag behind its newest row before the join stops waiting.
    A later call with the same ``work`` goes on where this one stopped. With
    ``available_now`` the query ends when both streams are drained.
    """
    sent = sends(dumps).withWatermark("written_at", lateness)
    received = receipts(messages.withWatermark("timestamp", lateness))
    outcomes = sent.join(received, F.expr(IN_TIME), "left_outer").select(
        *SEND, F.col("_id").isNotNull().alias("received"))
    writer = outcomes.writeStream.format("parquet").option("path", f"{work}/outcomes").option(
        "checkpointLocation", f"{work}/checkpoint")
    if available_now:
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
        return query
    return writer.trigger(processingTime="1 minute").start()


def reported_lost(spark: SparkSession, work: str) -> DataFrame:
    """The sends that the running join has reported as lost so far."""
    return _outcomes(spark, work).filter("not received").select(*SEND).distinct()


def lost_sends(dumps: DataFrame, messages: DataFrame, work: str) -> DataFrame:
    """All lost sends of both landed tables, one row per dump and id.

    Sends that the join saw received are settled. The rest, reported as lost or still waiting, are
    looked up in the whole topic, so late messages clear theirs wherever batches began or ended.
    """
    settled = _outcomes(dumps.sparkSession, work).filter("received").select("file_id", "id")
    unsettled = sends(dumps).distinct().join(settled, ["file_id", "id"], "left_anti")
    return unsettled.join(receipts(messages), F.expr(IN_TIME), "left_anti").select(*SEND)


def _outcomes(spark: SparkSession, work: str) -> DataFrame:
    return spark.read.schema(OUTCOME_SCHEMA).parquet(f"{work}/outcomes")
