"""Reports over the stored users table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from profileflow.operators import reports as R
from profileflow.operators.quality import column_profile
from profileflow.session import run_folder, use_utc
from profileflow.sources.tables import read_table
from profileflow.sources.users import typed_users


def _users(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, data_dir, "users")


def total_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of rows in users, nulls included."""
    return R.total_users(_users(spark, data_dir).select("id"))


def gender_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users per stored gender and each gender's share of users with a known gender."""
    return R.gender_distribution(_users(spark, data_dir)).select("gender", "n_users", "share")


def post_code_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users per post code, compared as exact text."""
    return R.post_code_frequency(_users(spark, data_dir))


def top_post_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten post codes with the most users; ties go to the lower code."""
    return R.top_post_codes(_users(spark, data_dir))


def registrations_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users per UTC year of registration."""
    return R.registrations_by_year(_users(spark, data_dir))


def registrations_by_year_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users per (registration year, stored gender); NULL gender is its own group."""
    return R.registrations_by_year_gender(_users(spark, data_dir)).select(
        "year", "gender", "n_users")


def registrations_per_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users per UTC calendar month of registration, as 'YYYY-MM'."""
    return R.registrations_per_month(_users(spark, data_dir))


def cumulative_registrations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registrations per year with the running total up to that year."""
    return R.cumulative_registrations(_users(spark, data_dir))


def users_dashboard_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total, gender split, top ten post codes and registrations per year, one long result.

    The table is read once; the per-figure counts are written to the run
    folder and the four figures are cut from that small table.
    """
    return R.dashboard_report(_users(spark, data_dir),
                              staging=run_folder(spark, "users_dashboard_report") + "/counts")


def users_scan_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored row, registered_date parsed to a UTC timestamp."""
    return typed_users(_users(spark, data_dir))


def users_column_null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per stored column: rows, NULLs, blank text and the longest value in code points."""
    return column_profile(_users(spark, data_dir))


def encode_user_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each stored user as one UTF-8 JSON message value, null fields kept."""
    from profileflow.sinks.topic import encode_rows
    users = _users(spark, data_dir)
    return users.select("id", encode_rows(users.columns).alias("value"))

