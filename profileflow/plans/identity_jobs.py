"""Identity resolution and gender inference over the topic's profiles."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from profileflow.operators import identity as I
from profileflow.operators import names as N
from profileflow.operators.decode import decode_distinct
from profileflow.operators.ordering import first_per_key
from profileflow.session import run_folder, stage, use_utc
from profileflow.sources.tables import read_table
from profileflow.sources.users import typed_users

ARRIVAL = ["timestamp", "partition", "offset"]
MERGED_FIELDS = ["id", "first_name", "last_name", "gender", "address", "post_code", "email",
                 "username", "registered_date", "phone", "picture"]


def _profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    msgs = read_table(spark, data_dir, "topic_messages")
    return decode_distinct(msgs, keep=ARRIVAL).filter(F.col("id").isNotNull())


def identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids sharing an e-mail, phone or username, directly or through a chain."""
    work = run_folder(spark, "identity_clusters")
    return I.clusters(_profiles(spark, data_dir).select("id", "email", "phone", "username"), work)


def identity_golden_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """One merged best profile per identity cluster (latest non-null value per field)."""
    work = run_folder(spark, "identity_golden_record")
    profiles = stage(_profiles(spark, data_dir).select(*MERGED_FIELDS, *ARRIVAL),
                     work + "/profiles")
    members = I.clusters(profiles.select("id", "email", "phone", "username"), work)
    members.write.parquet(work + "/members")
    members = spark.read.parquet(work + "/members")
    stored = typed_users(read_table(spark, data_dir, "users"))
    return I.golden_records(profiles.select(*MERGED_FIELDS, *ARRIVAL), members, stored,
                            MERGED_FIELDS, ARRIVAL)


def gender_from_first_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict gender from the first name for ids whose gender is null.

    Each id counts once, with its first arrival. The hold-out accuracy (ids
    ending in 0 or 1 left out of training) is written beside the
    predictions as ``holdout.json``.
    """
    firsts = first_per_key(_profiles(spark, data_dir), ["id"], ARRIVAL, ["first_name", "gender"])
    work = run_folder(spark, "gender_from_first_name")
    firsts.write.parquet(work + "/first_arrivals")
    firsts = spark.read.parquet(work + "/first_arrivals")
    held = F.substring(F.col("id"), -1, 1).isin("0", "1")
    accuracy = N.holdout_accuracy(firsts, held)
    model = N.train(firsts)
    targets = firsts.filter(F.col("gender").isNull() & F.col("first_name").isNotNull())
    preds = N.predict(model, targets)
    preds.write.parquet(work + "/predictions")
    spark.createDataFrame([(json.dumps({"holdout_accuracy": accuracy}),)], "value string") \
        .coalesce(1).write.text(work + "/holdout.json")
    return spark.read.parquet(work + "/predictions")
