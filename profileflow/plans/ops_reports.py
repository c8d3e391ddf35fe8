"""Operational reports across the ingest steps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from profileflow.operators import api as A
from profileflow.operators import decode as D
from profileflow.operators.ordering import first_per_key
from profileflow.plans.topic_reports import profile_change_history
from profileflow.session import use_utc
from profileflow.sources.tables import read_table

ARRIVAL = ["timestamp", "partition", "offset"]


def ingest_funnel_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC day: responses fetched and accepted, messages sent, and ids first seen.

    Shows where profiles drop out between the API and the topic. Days
    come from fetched_at for responses and from the message timestamp for
    the topic; an id counts on the day of its first arrival.
    """
    use_utc(spark)
    resp = A.distinct_responses(A.classify_responses(read_table(spark, data_dir, "api_responses"))
                                .select("response_id", "fetched_at", "reason"))
    per_resp = resp.groupBy(F.to_date("fetched_at").alias("day")).agg(
        F.count(F.lit(1)).alias("n_responses"),
        F.count(F.when(F.col("reason").isNull(), 1)).alias("n_accepted"))
    dec = D.decode_distinct(read_table(spark, data_dir, "topic_messages"), keep=ARRIVAL,
                            fields=["id"])
    per_msg = dec.groupBy(F.to_date("timestamp").alias("day")).agg(
        F.count(F.lit(1)).alias("n_messages"))
    firsts = first_per_key(dec.filter(F.col("id").isNotNull()), ["id"], ARRIVAL, [])
    per_new = firsts.groupBy(F.to_date("timestamp").alias("day")).agg(
        F.count(F.lit(1)).alias("n_new_ids"))
    df = per_resp.join(per_msg, "day", "full_outer").join(per_new, "day", "full_outer")
    zero = [F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
            for c in ("n_responses", "n_accepted", "n_messages", "n_new_ids")]
    return df.select("day", *zero)


def changed_fields_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per profile field: how many re-sent messages changed it, and for how many ids."""
    changes = profile_change_history(spark, data_dir)
    per_field = changes.select("id", F.explode("changed").alias("field"))
    return per_field.groupBy("field").agg(F.count(F.lit(1)).alias("n_changes"),
                                          F.count_distinct("id").alias("n_ids"))


def users_dashboard_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """The dashboard figures per country, from accepted API profiles.

    Each id counts once, with its earliest accepted response (fetched_at,
    then response_id). Per country: the total of ids, the gender split
    with shares, the ten post codes with most ids (ties to the lower code)
    and ids per registration year. Columns: country, metric, label,
    n_users, share.
    """
    from profileflow.functions.profile import parse_iso_utc, utc_year
    from profileflow.operators.ordering import top_k_per_group
    from profileflow.operators.reports import TOP_K, share_of_total
    use_utc(spark)
    prof = A.accepted_profiles(read_table(spark, data_dir, "api_responses"),
                               keep=("response_id", "fetched_at"),
                               fields=["id", "gender", "post_code", "registered_date"],
                               extra={"country": "location.country"})
    firsts = first_per_key(prof, ["id"], ["fetched_at", "response_id"],
                           ["country", "gender", "post_code", "registered_date"])
    firsts = firsts.filter(F.col("country").isNotNull())
    reg = parse_iso_utc(F.col("registered_date"))
    base = firsts.select("country", "gender", "post_code",
                         F.when(reg.isNotNull(), utc_year(reg).cast("string")).alias("year"))
    pairs = base.select("country", F.explode(F.array(
        F.struct(F.lit("total_users").alias("metric"), F.lit(None).cast("string").alias("label")),
        F.struct(F.lit("gender").alias("metric"), F.col("gender").alias("label")),
        F.struct(F.lit("top_post_code").alias("metric"), F.col("post_code").alias("label")),
        F.struct(F.lit("registration_year").alias("metric"), F.col("year").alias("label")),
    )).alias("g")).select("country", "g.metric", "g.label")
    pairs = pairs.filter((F.col("metric") == "total_users") | F.col("label").isNotNull())
    counts = pairs.groupBy("country", "metric", "label").agg(F.count(F.lit(1)).alias("n_users"))
    no_share = F.lit(None).cast("double").alias("share")
    total = counts.filter(F.col("metric") == "total_users").select(
        "country", "metric", "label", "n_users", no_share)
    gender = share_of_total(counts.filter(F.col("metric") == "gender"),
                            partition=["country"]).select("country", "metric", "label",
                                                          "n_users", "share")
    codes = top_k_per_group(counts.filter(F.col("metric") == "top_post_code"), ["country"],
                            [F.col("n_users").desc(), F.col("label").asc()], TOP_K,
                            salt=F.col("label")).select("country", "metric", "label", "n_users",
                                                        no_share)
    years = counts.filter(F.col("metric") == "registration_year").select(
        "country", "metric", "label", "n_users", no_share)
    return total.unionByName(gender).unionByName(codes).unionByName(years)
