"""Jobs over the scheduler's runs and the consumer's commit log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from profileflow.operators import api as A
from profileflow.operators.bursts import message_bursts, with_latest_before
from profileflow.session import run_folder, stage, use_utc
from profileflow.sources.dumps import with_parsed_content
from profileflow.sources.tables import read_table


def _runs(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, data_dir, "ingest_runs")


def hourly_slots(runs: DataFrame) -> DataFrame:
    """Every whole UTC hour from the first to the last logical_date, one row each."""
    span = runs.agg(F.min("logical_date").alias("_lo"), F.max("logical_date").alias("_hi"))
    return span.select(F.explode(F.sequence(F.date_trunc("hour", "_lo"), F.col("_hi"),
                                            F.expr("INTERVAL 1 HOUR"))).alias("slot"))


def _slot_runs(runs: DataFrame) -> DataFrame:
    per_slot = runs.groupBy(F.col("logical_date").alias("slot")).agg(
        F.count(F.lit(1)).alias("n_runs"),
        F.max(F.when(F.col("state") == "success", 1).otherwise(0)).alias("_ok"))
    return hourly_slots(runs).join(per_slot, "slot", "left").select(
        "slot", F.coalesce("n_runs", F.lit(0)).cast("bigint").alias("n_runs"),
        F.coalesce("_ok", F.lit(0)).alias("_ok"))


def missing_run_slots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly slots the scheduler skipped (0 runs) or ran more than once."""
    return _slot_runs(_runs(spark, data_dir)).filter(F.col("n_runs") != 1).select("slot", "n_runs")


def run_failure_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maximal stretches of consecutive hourly slots without a successful run.

    The runs table is one row per scheduler run (fixed size), so the
    ordered windows here run over a bounded number of slots.
    """
    slots = _slot_runs(_runs(spark, data_dir))
    bad = slots.filter(F.col("_ok") == 0)
    idx = F.floor(F.unix_seconds("slot") / 3600)
    island = idx - F.row_number().over(Window.orderBy("slot"))
    bad = bad.withColumn("_island", island)
    return bad.groupBy("_island").agg(
        F.min("slot").alias("first_slot"), F.max("slot").alias("last_slot"),
        F.count(F.lit(1)).alias("n_slots"),
        F.count(F.when(F.col("n_runs") == 0, 1)).alias("n_missing")).drop("_island")


def run_ingest_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run: state, duration, responses landed and accepted, dumps and dump records."""
    runs = _runs(spark, data_dir)
    resp = A.distinct_responses(A.classify_responses(
        read_table(spark, data_dir, "api_responses")).select("response_id", "run_id", "reason"))
    per_run = resp.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("_resp"), F.count(F.when(F.col("reason").isNull(), 1)).alias("_acc"))
    dumps = with_parsed_content(read_table(spark, data_dir, "dump_files").select("run_id",
                                                                                   "content"))
    per_dump = dumps.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("_files"),
        F.sum(F.coalesce(F.size("_items"), F.lit(0))).alias("_recs"))
    df = runs.join(per_run, "run_id", "left").join(per_dump, "run_id", "left")
    dur = F.floor((F.unix_micros("ended_at") - F.unix_micros("started_at")) / 1_000_000)
    return df.select("run_id", "logical_date", "run_type", "state",
                     dur.cast("bigint").alias("duration_s"), _zero("_resp").alias("n_responses"),
                     _zero("_acc").alias("n_accepted"), _zero("_files").alias("n_dump_files"),
                     _zero("_recs").alias("n_dump_records"))


def _zero(c: str):
    return F.coalesce(F.col(c), F.lit(0)).cast("bigint")


def commit_offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Anomalies in the consumer's commit log: conflicts, gaps, overlaps, inverted ranges."""
    use_utc(spark)
    commits = read_table(spark, data_dir, "consumer_commits").select(
        "batch_id", "partition", "start_offset", "end_offset").distinct()
    per_batch = commits.groupBy("partition", "batch_id").agg(
        F.count(F.lit(1)).alias("_ranges"), F.min("start_offset").alias("start_offset"),
        F.max("end_offset").alias("end_offset"))
    w = Window.partitionBy("partition").orderBy("batch_id")
    seq = per_batch.withColumn("_prev_end", F.lag("end_offset").over(w))
    conflict = seq.filter(F.col("_ranges") > 1).select(
        "partition", "batch_id", F.lit("conflict").alias("kind"),
        F.lit(None).cast("bigint").alias("expected_start"), "start_offset")
    clean = seq.filter(F.col("_ranges") == 1)
    step = clean.filter(F.col("_prev_end").isNotNull() & (F.col("start_offset") != F.col("_prev_end")))
    step = step.select("partition", "batch_id",
                       F.when(F.col("start_offset") > F.col("_prev_end"), "gap")
                       .otherwise("overlap").alias("kind"),
                       F.col("_prev_end").alias("expected_start"), "start_offset")
    inverted = commits.filter(F.col("start_offset") > F.col("end_offset")).select(
        "partition", "batch_id", F.lit("inverted").alias("kind"),
        F.lit(None).cast("bigint").alias("expected_start"), "start_offset")
    return conflict.unionByName(step).unionByName(inverted).dropDuplicates(
        ["partition", "batch_id", "kind"])


def producer_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each burst of messages per partition, with the last run that had started by its end."""
    runs = _runs(spark, data_dir).select("run_id", "started_at")
    bursts = stage(message_bursts(read_table(spark, data_dir, "topic_messages")),
                   run_folder(spark, "producer_bursts"))
    return with_latest_before(bursts, "last_sent", runs, "started_at", "run_id")
