"""The ten most common post codes among distinct ids, maintained as the topic streams.

Each id counts once, with the post code of its earliest (timestamp,
partition, offset). State lives in two folders of per-batch changes: ``ids``
(the winning arrival of each id that changed in a batch) and ``codes``
(signed count changes per post code). A batch reads the winners of
earlier batches, so an earlier arrival seen late moves its id from the old
code to the new one, and the result does not depend on batch boundaries.
Changes are written per batch id with overwrite, so replays and restarts
resume the counts exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from profileflow.operators.decode import decode_distinct
from profileflow.operators.ordering import first_per_key
from profileflow.operators.reports import ranked_top
from profileflow.session import path_exists
from profileflow.sources.topic import read_topic_stream

ARRIVAL = ["timestamp", "partition", "offset"]


class TopCodesState:
    def __init__(self, spark: SparkSession, work: str):
        self.spark = spark
        self.work = work.rstrip("/")

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = self.spark
        dec = decode_distinct(batch, keep=ARRIVAL, fields=["id", "post_code"]).filter(
            F.col("id").isNotNull())
        firsts = first_per_key(dec, ["id"], ARRIVAL, ["post_code"]).select(
            "id", "post_code", F.struct(*[F.col(c) for c in ARRIVAL]).alias("_key"))
        ids_path = self.work + "/ids"
        if path_exists(spark, ids_path):
            prev = spark.read.parquet(ids_path).filter(F.col("batch_id") < batch_id).join(
                firsts.select("id"), "id", "left_semi")
            prev = first_per_key(prev, ["id"], ["_key"], ["post_code"]).select(
                "id", F.col("_key").alias("_prev_key"), F.col("post_code").alias("_prev_code"))
            df = firsts.join(prev, "id", "left")
            wins = F.col("_prev_key").isNull() | (F.col("_key") < F.col("_prev_key"))
            changed = df.filter(wins)
        else:
            changed = firsts.withColumn("_prev_key", F.lit(None)).withColumn(
                "_prev_code", F.lit(None).cast("string"))
        changed = changed.select("id", "post_code", "_key", "_prev_code")
        stage = f"{self.work}/stage/batch_id={batch_id}"
        changed.write.mode("overwrite").parquet(stage)
        changed = spark.read.parquet(stage)
        changed.select("id", "post_code", "_key").write.mode("overwrite").parquet(
            f"{ids_path}/batch_id={batch_id}")
        plus = changed.filter(F.col("post_code").isNotNull()).select("post_code", F.lit(1).alias("d"))
        minus = changed.filter(F.col("_prev_code").isNotNull()).select(
            F.col("_prev_code").alias("post_code"), F.lit(-1).alias("d"))
        plus.unionByName(minus).groupBy("post_code").agg(F.sum("d").alias("n_users")).write.mode(
            "overwrite").parquet(f"{self.work}/codes/batch_id={batch_id}")

    def counts(self) -> DataFrame:
        df = self.spark.read.parquet(self.work + "/codes")
        return df.groupBy("post_code").agg(F.sum("n_users").cast("bigint").alias("n_users")).filter(
            F.col("n_users") > 0)

    def top(self, k: int = 10) -> DataFrame:
        return ranked_top(self.counts(), "post_code", k=k)


def stream_top_post_codes(spark: SparkSession, topic_path: str, work: str,
                          max_files_per_trigger: int | None = None) -> TopCodesState:
    state = TopCodesState(spark, work + "/state")
    q = (read_topic_stream(spark, topic_path, max_files_per_trigger).writeStream
         .foreachBatch(state).option("checkpointLocation", work + "/checkpoint")
         .trigger(availableNow=True).start())
    q.awaitTermination()
    return state
