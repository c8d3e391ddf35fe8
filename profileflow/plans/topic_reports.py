"""Jobs over the topic's messages.

Every job first reduces rows landed twice to one message per
(topic, partition, offset), then decodes the flat profile.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from profileflow.operators import decode as D
from profileflow.operators.ordering import first_per_key, max_before_in_group, previous_in_group
from profileflow.operators.quality import field_conformance, width_violations
from profileflow.operators.sketches import heavy_hitters
from profileflow.schemas import FLAT_FIELDS, MESSAGE_KEY, WIDTH_CHECKED_COLUMNS
from profileflow.session import run_folder, stage, use_utc
from profileflow.sources.tables import read_table

ARRIVAL = ["timestamp", "partition", "offset"]
HOUR_S = 3600


def _messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The landed topic rows (copies included; jobs de-duplicate what they project)."""
    use_utc(spark)
    return read_table(spark, data_dir, "topic_messages")


def _decoded(spark: SparkSession, data_dir: str, fields=FLAT_FIELDS,
             keep=D.MESSAGE_COLUMNS) -> DataFrame:
    """One decoded row per distinct message, with only ``keep`` + ``fields``."""
    return D.decode_distinct(_messages(spark, data_dir), keep=keep, fields=fields)


def _first_arrivals(decoded: DataFrame, values: list[str]) -> DataFrame:
    """Per non-null id, the listed fields of its earliest (timestamp, partition, offset)."""
    return first_per_key(decoded.filter(F.col("id").isNotNull()), ["id"], ARRIVAL, values)


def topic_decode_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct message decoded to the typed profile event."""
    return _decoded(spark, data_dir)


def age_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct ids per supplied age, each id counted with the age of its first arrival."""
    firsts = _first_arrivals(_decoded(spark, data_dir, ["id", "age"]), ["age"])
    return firsts.filter(F.col("age").isNotNull()).groupBy("age").agg(
        F.count(F.lit(1)).alias("n_users"))


def approx_distinct_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct ids (HyperLogLog++, 1% standard error) and exact message count."""
    msgs = D.decode_ids(_messages(spark, data_dir))
    return msgs.agg(F.approx_count_distinct("id", 0.01).cast("bigint").alias("n_ids_estimate"),
                    F.count(F.lit(1)).alias("n_messages"))


def approx_age_quantiles(spark: SparkSession, data_dir: str,
                         quantiles=(0.25, 0.5, 0.75, 0.9, 0.99)) -> DataFrame:
    """Quartiles and upper percentiles of the supplied age (rank error 1/10000 of n)."""
    ages = _decoded(spark, data_dir, ["age"]).select("age").filter(F.col("age").isNotNull())
    qs = F.array(*[F.lit(q) for q in quantiles])
    est = ages.agg(F.percentile_approx("age", qs, 10000).alias("_ages"))
    return est.select(F.inline(F.arrays_zip(qs.alias("q"), F.col("_ages").alias("age")))).select(
        F.col("q").cast("double"), F.col("age").cast("int"))


def approx_top_post_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Post codes above 1% of messages with a post code, from one bounded-memory pass."""
    codes = _decoded(spark, data_dir, ["post_code"]).select("post_code")
    hh = heavy_hitters(codes, "post_code", share=0.0095,
                       work=run_folder(spark, "approx_top_post_codes"), capacity=2000)
    return hh.select(F.col("item").alias("post_code"), F.col("n_estimate").cast("bigint"))


def column_width_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decoded messages whose stored text fields exceed the table's widths."""
    dec = _decoded(spark, data_dir, [c for c in FLAT_FIELDS if c in WIDTH_CHECKED_COLUMNS],
                   keep=["partition", "offset"])
    out = width_violations(dec, ["partition", "offset", "id"])
    return out.select("partition", "offset", "column_name", "n_chars", "id")


def primary_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages the stored key refuses: null id, id already stored, or a repeat of an earlier arrival."""
    dec = stage(_decoded(spark, data_dir, ["id"]).select(*ARRIVAL, "id"),
                run_folder(spark, "primary_key_violations") + "/decoded")
    stored = read_table(spark, data_dir, "users").select("id").withColumn("_stored", F.lit(True))
    me = F.struct(*[F.col(c) for c in ARRIVAL])
    # One row per id meets the stored ids; the messages, of which many may share an id, join once.
    firsts = _first_arrivals(dec, []).select("id", me.alias("_first")).join(stored, "id", "left")
    reason = F.when(F.col("_stored"), "already_stored").when(me != F.col("_first"), "repeated")
    refused = dec.join(firsts, "id").select("partition", "offset", "id", reason.alias("reason")).filter(
        F.col("reason").isNotNull())
    return refused.union(dec.filter("id is null").select("partition", "offset", "id", F.lit("null_id")))


def message_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids carried by two or more messages: counts, distinct payloads and time span."""
    dec = D.decode_ids(_messages(spark, data_dir), keep=[*ARRIVAL, "value"])
    # A digest stands for the value, so that the shuffle carries 32 bytes of it.
    dec = dec.filter(F.col("id").isNotNull()).withColumn("value", F.unhex(F.sha2("value", 256)))
    out = dec.groupBy("id").agg(
        F.count(F.lit(1)).alias("n_messages"),
        F.count_distinct("value").alias("n_distinct_values"),
        F.min("timestamp").alias("first_seen"),
        F.max("timestamp").alias("last_seen"),
        F.min(F.struct(*[F.col(c) for c in ARRIVAL])).alias("_first"))
    return out.filter(F.col("n_messages") >= 2).select(
        "id", "n_messages", "n_distinct_values", "first_seen", "last_seen",
        F.col("_first.partition").alias("first_partition"),
        F.col("_first.offset").alias("first_offset"))


def message_field_conformance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per flat field: messages where it is fine, missing, null or of the wrong type."""
    out = field_conformance(_messages(spark, data_dir).select(*MESSAGE_KEY, "value"))
    return out.select("field", "n_ok", "n_missing", "n_null", "n_wrong_type")


def messages_per_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages and distinct ids per UTC hour of message time."""
    dec = D.decode_ids(_messages(spark, data_dir))
    return dec.groupBy(F.date_trunc("hour", "timestamp").alias("hour")).agg(
        F.count(F.lit(1)).alias("n_messages"), F.count_distinct("id").alias("n_ids"))


def post_code_integer_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Post codes an integer-typed field would lose (not digits) or alter (leading zero)."""
    codes = _decoded(spark, data_dir, ["post_code"]).select("post_code").filter(
        F.col("post_code").isNotNull())
    counts = codes.groupBy("post_code").agg(F.count(F.lit(1)).alias("n_messages"))
    pc = F.col("post_code")
    reason = (F.when((pc == "") | pc.rlike("[^0-9]"), "not_numeric")
              .when((F.length(pc) > 1) & pc.startswith("0"), "leading_zero"))
    return counts.select("post_code", reason.alias("reason"), "n_messages").filter(
        F.col("reason").isNotNull())


def profile_change_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """For repeated ids, each message whose fields differ from the id's previous message."""
    dec = stage(_decoded(spark, data_dir).filter(F.col("id").isNotNull()),
                run_folder(spark, "profile_change_history") + "/decoded")
    values = list(FLAT_FIELDS)
    # Minute buckets: a hot id is split into one group per minute of its messages,
    # and the carry table holds at most one row per (id, minute).
    minute = F.floor(F.unix_seconds("timestamp") / 60)
    withprev = previous_in_group(dec, ["id"], ARRIVAL, values, bucket=minute)
    diffs = F.array(*[F.when(~F.col(f).eqNullSafe(F.col("prev_" + f)), F.lit(f)) for f in values])
    changed = F.filter(diffs, lambda x: x.isNotNull())
    out = withprev.filter(F.col("has_prev")).select("id", "partition", "offset", "timestamp",
                                                    changed.alias("changed"))
    return out.filter(F.size("changed") > 0)


def replay_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows landed twice and messages whose bytes repeat another message."""
    use_utc(spark)
    raw = read_table(spark, data_dir, "topic_messages").select("topic", "partition", "offset",
                                                               "value")
    # Copies are identical rows, so grouping by key and value is grouping by key.
    # A digest stands for the value, so that the shuffle carries 32 bytes of it.
    raw = raw.withColumn("value", F.unhex(F.sha2("value", 256)))
    per_msg = raw.groupBy("topic", "partition", "offset", "value").agg(
        F.count(F.lit(1)).alias("_copies"))
    out = per_msg.agg(
        F.coalesce(F.sum("_copies"), F.lit(0)).cast("bigint").alias("n_rows"),
        F.count(F.lit(1)).alias("n_messages"),
        F.count(F.when(F.col("value").isNull(), 1)).alias("n_null_values"),
        F.count_distinct("value").alias("n_distinct_values"))
    return out.withColumn("n_replays", F.col("n_messages") - F.col("n_null_values")
                          - F.col("n_distinct_values"))


def late_message_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages whose timestamp trails an earlier message of their partition by over an hour."""
    msgs = _messages(spark, data_dir).select("topic", "partition", "offset", "timestamp").distinct()
    block = F.floor(F.col("offset") / 100_000)
    df = max_before_in_group(msgs, ["topic", "partition"], "offset", "timestamp", block,
                             out_col="max_earlier")
    lag_us = F.unix_micros("max_earlier") - F.unix_micros("timestamp")
    return df.filter(lag_us > HOUR_S * 1_000_000).select(
        "partition", "offset", "timestamp", "max_earlier",
        F.floor(lag_us / 1_000_000).cast("bigint").alias("lag_s"))


def topic_partition_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per topic partition: end of log, committed offset, lag and last commit time."""
    msgs = _messages(spark, data_dir).select("partition", "offset").groupBy("partition").agg(
        (F.max("offset") + 1).alias("log_end"))
    commits = read_table(spark, data_dir, "consumer_commits").groupBy("partition").agg(
        F.max("end_offset").alias("_committed"), F.max("committed_at").alias("last_commit_at"))
    df = msgs.join(commits, "partition", "left")
    committed = F.coalesce(F.col("_committed"), F.lit(0)).cast("bigint")
    return df.select("partition", "log_end", committed.alias("committed"),
                     (F.col("log_end") - committed).alias("lag"), "last_commit_at")


def topic_table_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids on the topic never stored in users, and stored ids no message carries."""
    ids = D.decode_ids(_messages(spark, data_dir)).filter(F.col("id").isNotNull())
    topic = ids.groupBy("id").agg(F.count(F.lit(1)).alias("_n"))
    stored = read_table(spark, data_dir, "users").select("id", F.lit(True).alias("_stored"))
    df = topic.join(stored, "id", "full_outer")
    side = (F.when(F.col("_stored").isNull(), "topic_only")
            .when(F.col("_n").isNull(), "table_only"))
    return df.select("id", side.alias("side"),
                     F.coalesce(F.col("_n"), F.lit(0)).cast("bigint").alias("n_messages")).filter(
        F.col("side").isNotNull())
