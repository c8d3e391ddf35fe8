"""Erasing persons from every store that holds profiles."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from profileflow.functions import jsontext as J
from profileflow.functions.elements import without_elements
from profileflow.functions.once import with_computed
from profileflow.operators.decode import profile_object
from profileflow.schemas import MESSAGE_KEY
from profileflow.sources.dumps import dump_elements
from profileflow.sources.tables import table_path

STORES = ["users", "topic_messages", "dump_files", "api_responses"]
PERSON_LENGTH = 26  # a uuid of 36 characters less the 10 that profile ids drop


def person(user_id: Column) -> Column:
    """What a person is known by in every store: the end of an id, which a whole uuid shares."""
    return F.right(user_id, F.lit(PERSON_LENGTH))


def _messages(messages: DataFrame) -> DataFrame:
    """Messages with ``_readable`` and the ``id`` of the person they hold."""
    df = with_computed(messages, {"_obj": profile_object(F.col("value"))})
    return df.select(*messages.columns, F.col("_obj").isNotNull().alias("_readable"),
                     person(J.as_text(J.leaf(F.col("_obj"), "id"))).alias("id"))


def _elements(dumps: DataFrame) -> DataFrame:
    """The person behind each dump element: ``file_id``, ``position``, ``id``."""
    return dump_elements(dumps, keep=["file_id"]).select(
        "file_id", "position", person(J.as_text(J.leaf(F.col("element"), "id"))).alias("id"))


def _results(responses: DataFrame) -> DataFrame:
    """Every person in the results of each response, once: ``response_id``, ``id``."""
    results = F.try_variant_get(J.parse_object(F.col("body")), "$.results", "array<variant>")
    return responses.select("response_id", F.explode(results).alias("_person")).select(
        "response_id", person(J.as_text(J.leaf(F.col("_person"), "login.uuid"))).alias("id")).distinct()


def holdings(tables: dict[str, DataFrame]) -> DataFrame:
    """How many records of each person every store holds: ``id``, ``store``, ``n_records``.

    Messages and responses that landed twice count once.
    """
    records = {
        "users": tables["users"].select(person(F.col("id")).alias("id")),
        "topic_messages": _messages(tables["topic_messages"]).select(*MESSAGE_KEY, "id").distinct(),
        "dump_files": _elements(tables["dump_files"]),
        "api_responses": _results(tables["api_responses"]),
    }
    return reduce(DataFrame.union, [
        df.filter("id is not null").groupBy("id").agg(F.count("*").alias("n_records")).select(
            "id", F.lit(store).alias("store"), "n_records") for store, df in records.items()])


def erase(tables: dict[str, DataFrame], requests: DataFrame, target: str) -> DataFrame:
    """Write all stores anew under ``target`` without the persons in ``requests``; report what was found.

    ``requests`` holds an ``id`` (or whole uuid) per row. Rows of users and elements of dumps
    go; messages and responses keep their row and lose their content. What cannot be searched
    (undecodable messages, dumps cut off mid-write, bodies that are no JSON object) is emptied
    too. All else stays as it is. Erasing the same persons from the new stores finds nothing.
    """
    asked = requests.select(person(F.col("id")).alias("id")).filter("id is not null").distinct()
    flagged = asked.withColumn("_asked", F.lit(True))
    users, messages, dumps, responses = (tables[store] for store in STORES)

    kept = users.withColumn("_person", person(F.col("id"))).join(
        asked.withColumnRenamed("id", "_person"), "_person", "left_anti").select(*users.columns)

    # Unreadable values go before the join, so that rows without an id, which all meet in one place, are small.
    readable = _messages(messages).withColumn("value", F.when(F.col("_readable"), F.col("value")))
    emptied = readable.join(flagged, "id", "left").withColumn(
        "value", F.when(F.col("_asked").isNull(), F.col("value"))).select(*messages.columns)

    gone = _elements(dumps).join(asked, "id", "left_semi").groupBy("file_id").agg(
        F.collect_list("position").alias("_gone"))
    cut = without_elements(F.when(F.col("_gone").isNotNull(), J.trim_space(F.col("content"))), F.col("_gone"))
    searched = dumps.withColumn("content", F.when(J.parse_array(F.col("content")).isNull(), "[]").otherwise(
        F.col("content")))
    shortened = searched.join(gone, "file_id", "left").withColumn(
        "content", F.coalesce(cut, F.col("content"))).select(*dumps.columns)

    hit = _results(responses).join(asked, "id", "left_semi").select("response_id").distinct()
    blanked = responses.withColumn("body", F.when(J.parse_object(F.col("body")).isNotNull(), F.col("body"))).join(
        hit.withColumn("_asked", F.lit(True)), "response_id", "left").withColumn(
        "body", F.when(F.col("_asked").isNull(), F.col("body"))).select(*responses.columns)

    for store, df in zip(STORES, (kept, emptied, shortened, blanked)):
        df.write.parquet(table_path(target, store))
    return holdings(tables).join(asked, "id", "left_semi").select("id", "store", "n_records")
