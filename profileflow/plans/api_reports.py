"""Jobs over the landed API responses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from profileflow.functions.profile import parse_iso_utc, utc_year
from profileflow.operators import api as A
from profileflow.operators.ages import whole_years_between
from profileflow.operators.body_shapes import field_history
from profileflow.operators.ordering import top_k_per_group
from profileflow.operators.reports import share_of_total
from profileflow.schemas import API_LEAVES
from profileflow.session import run_folder, use_utc
from profileflow.sources.tables import read_table


def _responses(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, data_dir, "api_responses")


def registrations_from_api_bodies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted API profiles per UTC registration year, straight from the landed bodies."""
    prof = A.accepted_profiles(_responses(spark, data_dir), keep=("response_id",),
                               fields=["registered_date"])
    reg = parse_iso_utc(F.col("registered_date"))
    return (prof.select(reg.alias("_reg")).filter(F.col("_reg").isNotNull())
            .groupBy(utc_year(F.col("_reg")).alias("year"))
            .agg(F.count(F.lit(1)).alias("n_users")))


def api_body_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every landed response the flattening rejects, with the first failing reason."""
    return A.quarantined_responses(_responses(spark, data_dir))


def reject_summary_per_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run: responses, accepted ones and rejected ones by reason."""
    df = A.distinct_responses(A.classify_responses(_responses(spark, data_dir)).select(
        "response_id", "run_id", "reason"))
    reason = F.col("reason")
    return df.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("n_responses"),
        F.count(F.when(reason.isNull(), 1)).alias("n_accepted"),
        *[F.count(F.when(reason == r, 1)).alias(f"n_{r}") for r in A.REJECT_REASONS],
    )


def api_field_presence(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each of the 17 leaves read: responses where it is present, null or absent."""
    return A.leaf_presence(_responses(spark, data_dir))


def users_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted responses and distinct ids per country."""
    prof = _with_country(spark, data_dir, ["id"]).filter(F.col("country").isNotNull())
    return prof.groupBy("country").agg(
        F.count_distinct("id").alias("n_users"),
        F.count(F.lit(1)).alias("n_responses"))


def _with_country(spark: SparkSession, data_dir: str, fields: list[str]) -> DataFrame:
    return A.accepted_profiles(_responses(spark, data_dir), keep=("response_id",),
                               extra={"country": "location.country"}, fields=fields)


def gender_share_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct ids per (country, gender) and their share within the country."""
    prof = _with_country(spark, data_dir, ["id", "gender"]).filter(
        F.col("country").isNotNull() & F.col("gender").isNotNull())
    counts = prof.groupBy("country", "gender").agg(F.count_distinct("id").alias("n_users"))
    return share_of_total(counts, partition=["country"]).select(
        "country", "gender", "n_users", "share")


def top_post_codes_per_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three post codes with the most distinct ids in each country."""
    prof = _with_country(spark, data_dir, ["id", "post_code"]).filter(
        F.col("country").isNotNull() & F.col("post_code").isNotNull())
    counts = prof.groupBy("country", "post_code").agg(F.count_distinct("id").alias("n_users"))
    top = top_k_per_group(counts, ["country"],
                          [F.col("n_users").desc(), F.col("post_code").asc()], 3,
                          salt=F.col("post_code"))
    return top.select("country", "rank", "post_code", "n_users")


def approx_distinct_post_codes_per_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct post codes per country (HyperLogLog++, 1% standard error)."""
    prof = _with_country(spark, data_dir, ["post_code"]).filter(F.col("country").isNotNull())
    return prof.groupBy("country").agg(
        F.approx_count_distinct("post_code", 0.01).cast("bigint").alias("n_codes_estimate"),
        F.count(F.lit(1)).alias("n_responses"))


def age_dob_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted profiles whose supplied age differs from the age computed at fetch time."""
    prof = A.accepted_profiles(_responses(spark, data_dir), keep=("response_id", "fetched_at"),
                               fields=["id", "dob", "age"])
    df = prof.select("response_id", "id", parse_iso_utc(F.col("dob")).alias("dob"),
                     "fetched_at", F.col("age").alias("supplied_age"))
    df = df.filter(F.col("supplied_age").isNotNull() & F.col("dob").isNotNull())
    df = df.withColumn("computed_age", whole_years_between(F.col("dob"), F.col("fetched_at")))
    return df.filter(F.col("supplied_age") != F.col("computed_age")).select(
        "response_id", "id", "dob", "fetched_at", "supplied_age", "computed_age")


def http_errors_per_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Responses, errors (status other than 200) and error rate per UTC hour of fetch."""
    df = A.distinct_responses(_responses(spark, data_dir).select(
        "response_id", "fetched_at", "http_status"))
    out = df.groupBy(F.date_trunc("hour", "fetched_at").alias("hour")).agg(
        F.count(F.lit(1)).alias("n_responses"),
        F.count(F.when(F.col("http_status") != 200, 1)).alias("n_errors"))
    return out.withColumn("error_rate", F.col("n_errors") / F.col("n_responses"))


def late_landing_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC day of fetch: responses, those landed over an hour late, and the worst delay."""
    df = A.distinct_responses(_responses(spark, data_dir).select(
        "response_id", "fetched_at", "landed_at"))
    delay_us = F.unix_micros("landed_at") - F.unix_micros("fetched_at")
    df = df.select(F.to_date("fetched_at").alias("day"), delay_us.alias("_d"))
    return df.groupBy("day").agg(
        F.count(F.lit(1)).alias("n_responses"),
        F.count(F.when(F.col("_d") > 3600 * 1_000_000, 1)).alias("n_late"),
        F.floor(F.max("_d") / 1_000_000).cast("bigint").alias("max_delay_s"))


def api_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every field and type the API's bodies hold, with its first and last day."""
    return field_history(_responses(spark, data_dir), [f"results[].{leaf}" for leaf in API_LEAVES],
                         run_folder(spark, "api_schema_drift"))
