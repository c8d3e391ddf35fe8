"""Jobs that ingest landed API bodies: validate, flatten, publish, dump, store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from profileflow.operators import api as A
from profileflow.operators.decode import decode_messages
from profileflow.schemas import DEFAULT_TOPIC, FLAT_FIELDS, STORED_COLUMNS
from profileflow.session import run_folder, use_utc
from profileflow.sinks.dump import write_dump
from profileflow.sinks.topic import encode_rows, publish_to_folder, to_messages
from profileflow.sinks.users_table import UsersTable
from profileflow.sources.tables import read_table, table_path
from profileflow.streaming.keyed_sink import KeyedAppender


def _responses(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, data_dir, "api_responses")


def split_responses(responses: DataFrame, work: str) -> tuple[DataFrame, DataFrame]:
    """Write accepted profiles and quarantined responses under ``work``; read them back.

    Bodies are parsed once; both outputs come from one staged pass.
    """
    spark = responses.sparkSession
    df = A.classify_responses(responses)
    df = A.distinct_responses(df.select("response_id", "run_id", "fetched_at", "http_status",
                                        "reason", *A.flat_profile_columns()))
    df.write.mode("overwrite").parquet(work + "/classified")
    staged = spark.read.parquet(work + "/classified")
    accepted = staged.filter(F.col("reason").isNull()).drop("reason", "http_status")
    quarantine = staged.filter(F.col("reason").isNotNull()).select(
        "response_id", "run_id", "http_status", "reason")
    return accepted, quarantine


def hourly_fetch_publish(spark: SparkSession, data_dir: str, work: str | None = None) -> DataFrame:
    """Validate and flatten landed bodies, publish each profile, write the dump.

    Accepted profiles are published as unkeyed JSON messages to a folder
    standing in for the topic and written as the run's JSON dump (replacing
    the previous one); rejected bodies are quarantined with their reason.
    """
    work = work or run_folder(spark, "hourly_fetch_publish")
    accepted, quarantine = split_responses(_responses(spark, data_dir), work)
    quarantine.write.mode("overwrite").parquet(work + "/quarantine")
    publish_to_folder(to_messages(accepted, FLAT_FIELDS, DEFAULT_TOPIC), work + "/topic")
    write_dump(accepted.select(*FLAT_FIELDS), work + "/dump")
    return accepted.select("response_id", *FLAT_FIELDS)


def compact_profiles_with_new_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seven-field compact profiles, each with a fresh random UUID; written before use."""
    work = run_folder(spark, "compact_profiles_with_new_ids")
    A.compact_profiles(_responses(spark, data_dir)).write.parquet(work + "/compact")
    return spark.read.parquet(work + "/compact")


class ApiUsersSink:
    """``foreachBatch`` target: newly landed responses through to the users table."""

    def __init__(self, spark: SparkSession, table: UsersTable, work: str):
        self.spark = spark
        self.work = work
        self.appender = KeyedAppender(spark, table, work + "/sink", ["fetched_at", "response_id"],
                                      ["response_id"])

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        part = f"batch_id={batch_id}"
        accepted, quarantine = split_responses(batch, f"{self.work}/stage/{part}")
        quarantine.write.mode("overwrite").parquet(f"{self.work}/quarantine/{part}")
        # Publish, then consume what was published: the value is what the topic carries.
        msgs = accepted.select("response_id", "fetched_at",
                               encode_rows(FLAT_FIELDS).alias("value"))
        msgs.write.mode("overwrite").parquet(f"{self.work}/published/{part}")
        published = self.spark.read.parquet(f"{self.work}/published/{part}")
        publish_to_folder(published.select(F.lit(None).cast("binary").alias("key"), "value",
                                           F.lit(DEFAULT_TOPIC).alias("topic")),
                          f"{self.work}/topic", batch_id)
        dec = decode_messages(published, keep=["response_id", "fetched_at"])
        self.appender.process(dec.select(*STORED_COLUMNS, "fetched_at", "response_id"), batch_id)


def stream_api_to_users(spark: SparkSession, responses_path: str, table: UsersTable, work: str,
                        max_files_per_trigger: int | None = None) -> ApiUsersSink:
    """Drain the landed responses at ``responses_path`` into ``table`` (checkpointed)."""
    from profileflow.sources.topic import stream_glob
    schema = spark.read.parquet(responses_path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    sink = ApiUsersSink(spark, table, work)
    query = (reader.parquet(stream_glob(responses_path)).writeStream.foreachBatch(sink)
             .option("checkpointLocation", work + "/checkpoint")
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return sink


def api_to_users_end_to_end(spark: SparkSession, data_dir: str, work: str | None = None) -> DataFrame:
    """Landed API bodies into a users table seeded from the export, as one incremental job."""
    use_utc(spark)
    work = work or run_folder(spark, "api_to_users_end_to_end")
    table = UsersTable(spark, work + "/users")
    table.ensure(seed=read_table(spark, data_dir, "users"))
    stream_api_to_users(spark, table_path(data_dir, "api_responses"), table, work)
    return table.read_typed()
