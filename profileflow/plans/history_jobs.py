"""Users over time: every version of a profile, distinct users of any period, and where users live."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from profileflow.operators.decode import decode_ids
from profileflow.operators.keys import invalid_reason
from profileflow.operators.ordering import previous_in_group
from profileflow.schemas import STORED_COLUMNS
from profileflow.session import path_exists, run_folder, stage, use_utc
from profileflow.sources.tables import read_table
from profileflow.sources.users import typed_users
from profileflow.streaming.topic_to_users import ARRIVAL, message_candidates

# Theta sketches of 2^16 entries: a standard error of 0.4%, also of the two ranges an overlap is taken of.
SKETCH_SIZE = 16


def profile_versions(messages: DataFrame, users: DataFrame, work: str) -> DataFrame:
    """Every version of each user's profile with the time span in which it held, written under ``work``.

    A valid message that differs from the id's previous one opens a version; ``valid_to`` is null for
    the current one. Stored ``users`` without a valid message have one version of unknown start.
    A hot id is split by time: within an hour its messages are compared and counted, and only
    totals and last rows are carried from hour to hour.
    """
    rows = message_candidates(messages).withColumn("_invalid", invalid_reason()).filter("_invalid is null")
    rows = stage(rows.drop("_invalid"), f"{work}/valid")
    hour = F.floor(F.unix_seconds("timestamp") / 3600)
    values = [c for c in STORED_COLUMNS if c != "id"]
    compared = previous_in_group(rows, ["id"], ARRIVAL, values, bucket=hour)
    same = F.col("has_prev")
    for c in values:
        same = same & F.col(c).eqNullSafe(F.col(f"prev_{c}"))
    opened = stage(compared.filter(~same).select(*STORED_COLUMNS, *ARRIVAL, hour.alias("_hour")), f"{work}/opened")
    earlier = Window.partitionBy("id").orderBy("_hour").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = opened.groupBy("id", "_hour").agg(F.count("*").alias("_n")).select(
        "id", "_hour", (F.sum("_n").over(earlier) - F.col("_n")).alias("_before"))
    within = F.row_number().over(Window.partitionBy("id", "_hour").orderBy(*ARRIVAL))
    numbered = opened.withColumn("_place", within).join(before, ["id", "_hour"]).select(
        *STORED_COLUMNS, (F.col("_place") + F.col("_before")).cast("int").alias("version"),
        F.col("timestamp").alias("valid_from"))
    numbered = stage(numbered, f"{work}/numbered")
    following = numbered.select("id", (F.col("version") - 1).alias("version"), F.col("valid_from").alias("valid_to"))
    unknown = typed_users(users).join(numbered.select("id").distinct(), "id", "left_anti").select(
        *STORED_COLUMNS, F.lit(1).alias("version"), F.lit(None).cast("timestamp").alias("valid_from"),
        F.lit(None).cast("timestamp").alias("valid_to"))
    versions = numbered.join(following, ["id", "version"], "left").select(*unknown.columns)
    return stage(versions.unionByName(unknown), f"{work}/versions")


def users_as_of(versions: DataFrame, moment: dt.datetime) -> DataFrame:
    """The users as they were at ``moment``: one row per id known by then."""
    at = F.lit(moment)
    known = F.col("valid_from").isNull() | (F.col("valid_from") <= at)
    return versions.filter(known & (F.col("valid_to").isNull() | (F.col("valid_to") > at))).select(*STORED_COLUMNS)


def users_version_history(spark: SparkSession, data_dir: str, work: str | None = None) -> DataFrame:
    """Every version of each user's profile, so that reports can be run as of any past moment."""
    use_utc(spark)
    return profile_versions(read_table(spark, data_dir, "topic_messages"), read_table(spark, data_dir, "users"),
                            work or run_folder(spark, "users_version_history"))


class DailyUsers:
    """Daily summaries of the users seen, from which any range of days can be counted.

    A summary is a Theta sketch of the day's distinct ids. Sketches of several days merge into that of the
    whole range, in which an id counts once, and two ranges can be intersected.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def add(self, messages: DataFrame) -> None:
        """Summarise ``messages``, one row per day among them.

        Other days are not touched. A day that gets messages in several loads has a summary from each, which are
        merged when read, so adding the same messages again changes no figure.
        """
        ids = decode_ids(messages, keep=["timestamp", "partition", "offset"]).filter("id is not null")
        ids.groupBy(F.to_date("timestamp").alias("day")).agg(
            F.theta_sketch_agg("id", SKETCH_SIZE).alias("users")).write.mode("append").parquet(self.folder)

    def summaries(self) -> DataFrame:
        """``day, users``: one sketch per day."""
        if not path_exists(self.spark, self.folder):
            return self.spark.createDataFrame([], "day date, users binary")
        return self.spark.read.schema("day date, users binary").parquet(self.folder).groupBy("day").agg(
            F.theta_union_agg("users", SKETCH_SIZE).alias("users"))

    def between(self, first: dt.date, last: dt.date) -> int:
        """About how many distinct users were seen from ``first`` to ``last``, both included."""
        days = self.summaries().filter(F.col("day").between(first, last))
        return int(days.agg(F.coalesce(F.theta_sketch_estimate(F.theta_union_agg("users", SKETCH_SIZE)),
                                       F.lit(0))).first()[0])

    def trailing(self) -> DataFrame:
        """Per day with users: those of the 1, 7 and 30 days up to it, and those of the last 7 seen in the 7 before."""
        days = self.summaries()
        age = F.explode(F.sequence(F.lit(0), F.lit(29))).alias("age")
        reaching = days.select("day", "users", age).select(
            F.date_add("day", F.col("age")).alias("day"), "age", "users").join(days.select("day"), "day", "left_semi")

        def users(oldest: int, newest: int = 0) -> Column:
            return F.theta_union_agg(F.when(F.col("age").between(newest, oldest), F.col("users")), SKETCH_SIZE)

        wide = reaching.groupBy("day").agg(users(0).alias("d1"), users(6).alias("d7"), users(29).alias("d30"),
                                           users(13, 7).alias("before"))
        return wide.select(
            "day", F.theta_sketch_estimate("d1").alias("users_1d"), F.theta_sketch_estimate("d7").alias("users_7d"),
            F.theta_sketch_estimate("d30").alias("users_30d"),
            F.coalesce(F.theta_sketch_estimate(F.theta_intersection("d7", "before")), F.lit(0)).cast(
                "bigint").alias("returning_7d"))


def distinct_users_any_period(spark: SparkSession, data_dir: str, work: str | None = None) -> DataFrame:
    """Distinct users of the 1, 7 and 30 days up to each day, and returning ones, from daily summaries alone."""
    use_utc(spark)
    daily = DailyUsers(spark, (work or run_folder(spark, "distinct_users_any_period")) + "/daily")
    daily.add(read_table(spark, data_dir, "topic_messages"))
    return daily.trailing()


def address_parts(address: Column) -> dict[str, Column]:
    """``street``, ``city``, ``state`` and ``country`` of a stored address, whose last three commas separate them.

    An address with fewer separators gives null in all four, a part printed as None gives null.
    """
    parts = F.split(address, ", ")
    whole = F.size(parts) > 3
    last = {name: F.when(whole, F.try_element_at(parts, F.lit(-place)))
            for place, name in enumerate(("country", "state", "city"), 1)}
    named = {name: F.when(part != "None", part) for name, part in reversed(last.items())}
    street = F.when(whole, F.array_join(F.slice(parts, F.lit(1), F.greatest(F.size(parts) - 3, F.lit(0))), ", "))
    return {"street": street, **named}


def users_with_address_parts(spark: SparkSession, data_dir: str, work: str | None = None) -> DataFrame:
    """The stored users with street, city, state and country as columns, written for reports to group by."""
    use_utc(spark)
    users = typed_users(read_table(spark, data_dir, "users")).select(*STORED_COLUMNS)
    return stage(users.withColumns(address_parts(F.col("address"))),
                 (work or run_folder(spark, "users_with_address_parts")) + "/users")
