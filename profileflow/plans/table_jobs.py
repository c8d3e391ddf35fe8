"""Jobs that create, rewrite, merge or export the users table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from profileflow.functions.profile import format_iso_millis, parse_iso_utc, utc_year
from profileflow.operators.keys import invalid_reason
from profileflow.operators.ordering import last_per_key
from profileflow.schemas import STORED_COLUMNS, STORED_SCHEMA
from profileflow.session import run_folder, use_utc
from profileflow.sinks.users_table import UsersTable
from profileflow.sources.tables import read_table
from profileflow.sources.users import typed_users
from profileflow.streaming.topic_to_users import ARRIVAL, message_candidates


def users_table_ensure(spark: SparkSession, data_dir: str, work: str | None = None) -> DataFrame:
    """Create the users table from the landed export if absent; return its stored rows.

    The table records its key and widths for later writers; an existing
    table and its rows are left untouched, so running twice changes nothing.
    """
    work = work or run_folder(spark, "users_table_ensure")
    table = UsersTable(spark, work + "/users")
    table.ensure(seed=read_table(spark, data_dir, "users"))
    table.ensure(seed=read_table(spark, data_dir, "users"))
    return table.read()


def merge_latest(messages: DataFrame, table: UsersTable, work: str) -> None:
    """Upsert: per id the valid message with the latest (timestamp, partition, offset) wins."""
    cands = message_candidates(messages).withColumn("_invalid", invalid_reason())
    valid = cands.filter(F.col("_invalid").isNull()).drop("_invalid")
    latest = last_per_key(valid, ["id"], ARRIVAL).select(*STORED_COLUMNS)
    latest.write.mode("overwrite").parquet(work + "/latest")
    table.upsert(table.spark.read.parquet(work + "/latest"), work + "/staging")


def users_merge_latest(spark: SparkSession, data_dir: str, work: str | None = None) -> DataFrame:
    """Upsert the topic into users so each id holds its most recent valid profile."""
    use_utc(spark)
    work = work or run_folder(spark, "users_merge_latest")
    table = UsersTable(spark, work + "/users")
    table.ensure(seed=read_table(spark, data_dir, "users"))
    merge_latest(read_table(spark, data_dir, "topic_messages"), table, work)
    return table.read_typed()


def export_json(users: DataFrame, folder: str) -> None:
    """Write users as JSON Lines, non-ASCII unescaped, nulls kept, replacing the folder.

    registered_date is written as ISO-8601 UTC with milliseconds and 'Z'.
    """
    out = users.select(*[
        format_iso_millis(parse_iso_utc(F.col(c))).alias(c) if c == "registered_date"
        else F.col(c) for c in STORED_COLUMNS])
    out.write.mode("overwrite").option("ignoreNullFields", "false").json(folder)


def users_export_json(spark: SparkSession, data_dir: str, work: str | None = None) -> DataFrame:
    """Export users as JSON Lines and return the export read back."""
    use_utc(spark)
    folder = (work or run_folder(spark, "users_export_json")) + "/export"
    export_json(read_table(spark, data_dir, "users"), folder)
    return spark.read.schema(STORED_SCHEMA).json(folder)


def write_by_year(users: DataFrame, folder: str) -> None:
    """Rewrite users as Parquet partitioned by UTC registration year (NULL years kept)."""
    typed = typed_users(users).withColumn("reg_year", utc_year(F.col("registered_date")))
    # Rebalanced by year: few files each. Static, so years no longer present go too.
    (typed.hint("rebalance", "reg_year").write.mode("overwrite")
     .option("partitionOverwriteMode", "static").partitionBy("reg_year").parquet(folder))


def read_year(spark: SparkSession, folder: str, year: int | None) -> DataFrame:
    """Rows of one registration year; partition pruning reads only that folder."""
    df = spark.read.parquet(folder)
    cond = F.col("reg_year").isNull() if year is None else F.col("reg_year") == year
    return df.filter(cond)


def users_parquet_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users rewritten as columnar files partitioned by registration year, read back."""
    use_utc(spark)
    folder = run_folder(spark, "users_parquet_by_year") + "/by_year"
    write_by_year(read_table(spark, data_dir, "users"), folder)
    df = spark.read.parquet(folder)
    return df.select(*STORED_COLUMNS, F.col("reg_year").cast("int"))
