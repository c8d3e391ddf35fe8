"""Dashboard figures kept current while the topic streams into users.

The figures are additive counts per (metric, label): the total, each
gender, each post code and each registration year. They start from one
pass over the table as it stands and then change only by the rows each
micro-batch actually wrote: appended rows add, a replaced row subtracts
its old values and adds its new ones. Each batch's change is written to
its own ``batch_id=N`` folder with overwrite, so a replayed batch leaves
the figures as they were. The report sums the changes; the table is never
rescanned.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from profileflow.functions.profile import parse_iso_utc, utc_year
from profileflow.operators.reports import TOP_K, ranked_top, share_of_total
from profileflow.session import is_complete
from profileflow.sinks.users_table import UsersTable
from profileflow.streaming.keyed_sink import KeyedAppender


def figure_counts(rows: DataFrame, sign: int = 1) -> DataFrame:
    """Signed counts per (metric, label) contributed by stored-text ``rows``."""
    reg = parse_iso_utc(F.col("registered_date"))
    base = rows.select("gender", "post_code",
                       F.when(reg.isNotNull(), utc_year(reg).cast("string")).alias("year"))
    pairs = base.select(F.explode(F.array(
        F.struct(F.lit("total_users").alias("metric"), F.lit(None).cast("string").alias("label")),
        F.struct(F.lit("gender").alias("metric"), F.col("gender").alias("label")),
        F.struct(F.lit("top_post_code").alias("metric"), F.col("post_code").alias("label")),
        F.struct(F.lit("registration_year").alias("metric"), F.col("year").alias("label")),
    )).alias("g")).select("g.*")
    pairs = pairs.filter((F.col("metric") == "total_users") | F.col("label").isNotNull())
    return pairs.groupBy("metric", "label").agg((F.count(F.lit(1)) * sign).alias("n_users"))


class RunningFigures:
    """Figure changes per batch under ``work``/figures; see :func:`report`."""

    def __init__(self, spark: SparkSession, work: str):
        self.spark = spark
        self.path = work.rstrip("/") + "/figures"

    def start(self, table: UsersTable) -> None:
        """Record the figures of the table as it stands (batch -1), once."""
        opening = self.path + "/batch_id=-1"
        if not is_complete(self.spark, opening):
            figure_counts(table.read()).write.mode("overwrite").parquet(opening)

    def update(self, appender: KeyedAppender, batch_id: int) -> None:
        added, new, old = appender.batch_changes(batch_id)
        delta = figure_counts(added)
        if new is not None:
            delta = delta.unionByName(figure_counts(new)).unionByName(figure_counts(old, -1))
        delta.groupBy("metric", "label").agg(F.sum("n_users").alias("n_users")).write.mode(
            "overwrite").parquet(f"{self.path}/batch_id={batch_id}")

    def counts(self) -> DataFrame:
        df = self.spark.read.parquet(self.path)
        return df.groupBy("metric", "label").agg(F.sum("n_users").cast("bigint").alias("n_users"))

    def report(self, k: int = TOP_K) -> DataFrame:
        """The dashboard rows (metric, label, n_users, share) from the summed changes."""
        counts = self.counts()
        live = counts.filter(F.col("n_users") > 0)
        total = counts.filter(F.col("metric") == "total_users").agg(
            F.coalesce(F.sum("n_users"), F.lit(0)).cast("bigint").alias("n_users")).select(
            F.lit("total_users").alias("metric"), F.lit(None).cast("string").alias("label"),
            "n_users", F.lit(None).cast("double").alias("share"))
        gender = share_of_total(live.filter(F.col("metric") == "gender")).select(
            "metric", "label", "n_users", "share")
        codes = ranked_top(live.filter(F.col("metric") == "top_post_code"), "label", k=k).select(
            F.lit("top_post_code").alias("metric"), "label", "n_users",
            F.lit(None).cast("double").alias("share"))
        years = live.filter(F.col("metric") == "registration_year").select(
            "metric", "label", "n_users", F.lit(None).cast("double").alias("share"))
        return total.unionByName(gender).unionByName(codes).unionByName(years)
