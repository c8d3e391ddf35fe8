"""Dashboard figures over the users table.

Counts compare text exactly (no trimming or case folding) and drop NULL
keys, as a frequency count does. Ranked lists order by count descending,
then key ascending in code-point order, so a tie at the cut goes to the
lower key. Registration dates are read as UTC from either stored form.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from profileflow.functions.profile import parse_iso_utc, utc_year

TOP_K = 10


def with_registration(users: DataFrame, col: str = "registered_date") -> DataFrame:
    """Add ``_reg`` (UTC timestamp) parsed from the stored text."""
    return users.withColumn("_reg", parse_iso_utc(F.col(col)))


def total_users(users: DataFrame) -> DataFrame:
    return users.agg(F.count(F.lit(1)).alias("total_users"))


def share_of_total(counts: DataFrame, n_col: str = "n_users", partition: list[str] | None = None,
                   out: str = "share") -> DataFrame:
    """``n / sum(n)`` over the (already aggregated) rows, rounded to 6 places."""
    w = Window.partitionBy(*(partition or []))
    return counts.withColumn(out, F.round(F.col(n_col) / F.sum(n_col).over(w), 6))


def gender_distribution(users: DataFrame) -> DataFrame:
    counts = (users.filter(F.col("gender").isNotNull()).groupBy("gender")
              .agg(F.count(F.lit(1)).alias("n_users")))
    return share_of_total(counts)


def post_code_frequency(users: DataFrame) -> DataFrame:
    return (users.filter(F.col("post_code").isNotNull()).groupBy("post_code")
            .agg(F.count(F.lit(1)).alias("n_users")))


def ranked_top(counts: DataFrame, key: str, n_col: str = "n_users", k: int = TOP_K) -> DataFrame:
    """The first ``k`` rows by ``n_col`` desc, ``key`` asc, with ``rank`` 1..k."""
    top = counts.orderBy(F.col(n_col).desc(), F.col(key).asc()).limit(k)
    w = Window.orderBy(F.col(n_col).desc(), F.col(key).asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), key, n_col)


def top_post_codes(users: DataFrame, k: int = TOP_K) -> DataFrame:
    return ranked_top(post_code_frequency(users), "post_code", k=k)


def registrations_by_year(users: DataFrame) -> DataFrame:
    df = with_registration(users).filter(F.col("_reg").isNotNull())
    return df.groupBy(utc_year(F.col("_reg")).alias("year")).agg(
        F.count(F.lit(1)).alias("n_users"))


def registrations_by_year_gender(users: DataFrame) -> DataFrame:
    df = with_registration(users).filter(F.col("_reg").isNotNull())
    return df.groupBy(utc_year(F.col("_reg")).alias("year"), "gender").agg(
        F.count(F.lit(1)).alias("n_users"))


def registrations_per_month(users: DataFrame) -> DataFrame:
    df = with_registration(users).filter(F.col("_reg").isNotNull())
    return df.groupBy(F.date_format("_reg", "yyyy-MM").alias("month")).agg(
        F.count(F.lit(1)).alias("n_users"))


def cumulative_registrations(users: DataFrame) -> DataFrame:
    """Per year, registrations and the running total; the window runs over one row per year."""
    per_year = registrations_by_year(users)
    w = Window.orderBy("year").rowsBetween(Window.unboundedPreceding, 0)
    return per_year.withColumn("total_to_date", F.sum("n_users").over(w).cast("bigint"))


def dashboard_report(users: DataFrame, k: int = TOP_K, staging: str | None = None) -> DataFrame:
    """All dashboard figures as one long result: ``metric, label, n_users, share``.

    One scan and one aggregation produce the gender, post-code and year
    counts together (each row feeds every figure). With ``staging`` the
    counts are written there and the figures read that small table, so the
    users table is scanned once.
    """
    base = with_registration(users).select(
        "gender", "post_code",
        F.when(F.col("_reg").isNotNull(), utc_year(F.col("_reg")).cast("string")).alias("year"))
    # Rows feed every set; a set keeps only rows whose key is not NULL.
    exploded = base.select(F.explode(F.array(
        F.struct(F.lit("total_users").alias("metric"), F.lit(None).cast("string").alias("label")),
        F.struct(F.lit("gender").alias("metric"), F.col("gender").alias("label")),
        F.struct(F.lit("top_post_code").alias("metric"), F.col("post_code").alias("label")),
        F.struct(F.lit("registration_year").alias("metric"), F.col("year").alias("label")),
    )).alias("g")).select("g.metric", "g.label")
    exploded = exploded.filter((F.col("metric") == "total_users") | F.col("label").isNotNull())
    counts = exploded.groupBy("metric", "label").agg(F.count(F.lit(1)).alias("n_users"))
    if staging is not None:
        from profileflow.session import stage
        counts = stage(counts, staging)

    total = counts.filter(F.col("metric") == "total_users").agg(
        F.coalesce(F.sum("n_users"), F.lit(0)).cast("bigint").alias("n_users")).select(
        F.lit("total_users").alias("metric"), F.lit(None).cast("string").alias("label"),
        "n_users", F.lit(None).cast("double").alias("share"))
    gender = share_of_total(counts.filter(F.col("metric") == "gender")).select(
        "metric", "label", "n_users", "share")
    codes = ranked_top(counts.filter(F.col("metric") == "top_post_code"), "label", k=k).select(
        F.lit("top_post_code").alias("metric"), "label", "n_users",
        F.lit(None).cast("double").alias("share"))
    years = counts.filter(F.col("metric") == "registration_year").select(
        "metric", "label", "n_users", F.lit(None).cast("double").alias("share"))
    return total.unionByName(gender).unionByName(codes).unionByName(years)
