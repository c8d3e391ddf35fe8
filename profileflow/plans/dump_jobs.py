"""Jobs over the landed JSON dump files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from profileflow.functions import jsontext as J
from profileflow.functions.elements import leading_objects
from profileflow.operators import decode as D
from profileflow.operators.keys import enforce_key
from profileflow.operators.ordering import first_per_key
from profileflow.schemas import DEFAULT_TOPIC, FLAT_FIELDS, STORED_COLUMNS
from profileflow.session import path_exists, run_folder, stage, use_utc
from profileflow.sinks.topic import publish_to_folder, to_messages
from profileflow.sinks.users_table import UsersTable
from profileflow.sources.dumps import dump_elements, unparseable_dumps, with_parsed_content
from profileflow.sources.tables import read_table

POSITION = ["file_id", "position"]


def _dumps(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, data_dir, "dump_files")


def _element_id(e):
    return F.when(J.is_object(e), J.as_text(J.leaf(e, "id")))


def dump_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per dump file: does it parse as a JSON array, its elements, distinct ids and null ids."""
    df = with_parsed_content(_dumps(spark, data_dir).select("file_id", "run_id", "content"))
    ids = F.transform("_items", _element_id)
    parses = F.col("_items").isNotNull()
    return df.select(
        "file_id", "run_id", parses.alias("parses"),
        F.when(parses, F.size("_items")).cast("bigint").alias("n_records"),
        F.when(parses, F.size(F.array_distinct(F.filter(ids, lambda x: x.isNotNull()))))
        .cast("bigint").alias("n_ids"),
        F.when(parses, F.size(F.filter(ids, lambda x: x.isNull()))).cast("bigint")
        .alias("n_null_ids"))


def scan_dump_records(dumps: DataFrame) -> DataFrame:
    """One typed row per element of every dump whose content is a JSON array."""
    elements = dump_elements(dumps)
    return D.decode_elements(elements, keep=["file_id", "run_id", "position"])


def dump_records_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dump elements as typed flat-profile rows, with file and position.

    Files that do not parse are written to a report under the run folder.
    """
    dumps = _dumps(spark, data_dir)
    unparseable_dumps(dumps).write.parquet(run_folder(spark, "dump_records_scan") + "/unparseable")
    return scan_dump_records(dumps)


class KeyConflict(ValueError):
    """Raised by an ``on_conflict="error"`` load when an id repeats or is already stored."""


def load_dumps_into_users(spark: SparkSession, dumps: DataFrame, table: UsersTable,
                          work: str, on_conflict: str = "skip") -> DataFrame:
    """Append dump profiles to ``table``, keeping the first per id by (file_id, position).

    Refused candidates go to ``work``/quarantine with file_id, position and
    reason; unparseable files to ``work``/unparseable. With
    ``on_conflict="error"`` a repeated or already stored id fails the load
    before anything is written to the table. Returns the quarantine.
    """
    if on_conflict not in ("skip", "error"):
        raise ValueError("on_conflict must be 'skip' or 'error'")
    unparseable_dumps(dumps).write.mode("overwrite").parquet(work + "/unparseable")
    cands = scan_dump_records(dumps).select(*POSITION, *STORED_COLUMNS)
    cands.write.mode("overwrite").parquet(work + "/candidates")
    cands = spark.read.parquet(work + "/candidates")
    kept, refused = enforce_key(cands, table.ids(), POSITION, POSITION)
    refused.write.mode("overwrite").parquet(work + "/quarantine")
    quarantine = spark.read.parquet(work + "/quarantine")
    if on_conflict == "error" and quarantine.filter(
            F.col("reason").isin("repeated", "already_stored")).take(1):
        raise KeyConflict(f"key conflicts in the dumps; see {work}/quarantine")
    kept.write.mode("overwrite").parquet(work + "/kept")
    table.append(spark.read.parquet(work + "/kept"))
    return quarantine


def dump_to_users_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load dump profiles into a users table seeded from the landed users export."""
    work = run_folder(spark, "dump_to_users_load")
    table = UsersTable(spark, work + "/users")
    table.ensure(seed=read_table(spark, data_dir, "users"))
    load_dumps_into_users(spark, _dumps(spark, data_dir), table, work)
    return table.read_typed()


def _topic_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.decode_ids(read_table(spark, data_dir, "topic_messages"),
                        keep=["partition", "offset"]).select("id")


def dump_topic_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids found only in the dumps or only on the topic, with their record counts."""
    dump_ids = dump_elements(_dumps(spark, data_dir)).select(_element_id(F.col("element")).alias("id"))
    dump_n = dump_ids.filter(F.col("id").isNotNull()).groupBy("id").agg(F.count(F.lit(1)).alias("_d"))
    topic_n = _topic_ids(spark, data_dir).filter(F.col("id").isNotNull()).groupBy("id").agg(
        F.count(F.lit(1)).alias("_t"))
    df = dump_n.join(topic_n, "id", "full_outer")
    side = F.when(F.col("_t").isNull(), "dump_only").when(F.col("_d").isNull(), "topic_only")
    n = F.coalesce(F.col("_d"), F.col("_t")).cast("bigint")
    return df.select("id", side.alias("side"), n.alias("n_records")).filter(
        F.col("side").isNotNull())


def backfill_candidates(dumps: DataFrame, topic_ids: DataFrame) -> DataFrame:
    """Dump profiles whose id no topic message carries, first by (file_id, position)."""
    raw = D.decode_elements(dump_elements(dumps), keep=POSITION, raw=True)
    raw = raw.filter(F.col("id").isNotNull())
    missing = raw.join(topic_ids.filter(F.col("id").isNotNull()).distinct(), "id", "left_anti")
    first = first_per_key(missing, ["id"], POSITION, [f for f in FLAT_FIELDS if f != "id"])
    return first.select(*FLAT_FIELDS)


def topic_backfill_from_dump(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profiles lost on the way to the topic, re-published to a folder standing in for it."""
    work = run_folder(spark, "topic_backfill_from_dump")
    rows = backfill_candidates(_dumps(spark, data_dir), _topic_ids(spark, data_dir))
    rows.write.parquet(work + "/profiles")
    rows = spark.read.parquet(work + "/profiles")
    publish_to_folder(to_messages(rows, FLAT_FIELDS, DEFAULT_TOPIC), work + "/topic")
    return rows


def salvaged_elements(dumps: DataFrame) -> DataFrame:
    """The complete profiles of dumps that begin as an array but are no valid JSON.

    Gives each object that has only valid JSON before it, fields as the producer wrote them.
    The element in which a text breaks off is lost.
    """
    broken = with_parsed_content(dumps.select("file_id", "run_id", "content")).filter("_items is null").select(
        "file_id", "run_id", J.trim_space(F.col("content")).alias("content")).filter("content like '[%'")
    elements = broken.select("file_id", "run_id", F.posexplode(leading_objects("content")).alias("position", "_text"))
    elements = elements.filter("_text is not null").withColumn("element", F.try_parse_json("_text"))
    return D.decode_elements(elements, keep=["file_id", "run_id", "position"], raw=True)


def republish_lost(lost: DataFrame, folder: str) -> None:
    """Publish the first profile of each id by (file_id, position), unless the topic in ``folder`` has the id."""
    spark = lost.sparkSession
    first = first_per_key(lost, ["id"], POSITION, [f for f in FLAT_FIELDS if f != "id"])
    if path_exists(spark, folder):
        there = D.decode_ids(spark.read.parquet(folder), keep=["partition", "offset"]).select("id")
        first = first.join(there, "id", "left_anti")
    publish_to_folder(to_messages(first, FLAT_FIELDS, DEFAULT_TOPIC), folder)


def dump_salvage(spark: SparkSession, data_dir: str, topic_folder: str | None = None) -> DataFrame:
    """Profiles recovered from dumps cut off mid-write; those found nowhere else are published again.

    ``is_lost`` marks ids that neither the topic nor the users table holds. With a kept
    ``topic_folder`` a repeated call publishes nothing more.
    """
    work = run_folder(spark, "dump_salvage")
    rows = salvaged_elements(_dumps(spark, data_dir))
    known = _topic_ids(spark, data_dir).union(read_table(spark, data_dir, "users").select("id")).distinct()
    rows = stage(rows.join(known.withColumn("_known", F.lit(True)), "id", "left").select(
        "file_id", "run_id", "position", *FLAT_FIELDS,
        (F.col("id").isNotNull() & F.col("_known").isNull()).alias("is_lost")), f"{work}/salvaged")
    republish_lost(rows.filter("is_lost"), topic_folder or f"{work}/topic")
    return rows
