"""The whole hourly cycle on one kept state: fetch, publish, dump, load, clean up.

The state is a folder with the topic's stand-in, the users table and a ledger with one
row per finished run. A call takes up every landed run that the ledger does not
list, however many hours that is, and handles them together: what each run adds follows
from the order of the runs, so none has to wait for the one before it.

The steps of a call can be stopped anywhere. Publishing replaces the batch of an earlier attempt.
The ledger is written before the new rows are stored; if they did not all reach the table, its size
falls short of the ledger's total, and the next call stores the rest from the staged rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from profileflow.operators.decode import decode_messages
from profileflow.operators.keys import invalid_reason
from profileflow.operators.ordering import first_per_key
from profileflow.plans.ingest_jobs import split_responses
from profileflow.schemas import DEFAULT_TOPIC, FLAT_FIELDS, STORED_COLUMNS
from profileflow.session import path_exists, remove_own, run_folder, stage, use_utc
from profileflow.sinks.topic import encode_rows, publish_to_folder
from profileflow.sinks.users_table import UsersTable
from profileflow.sources.tables import read_table

ARRIVAL = ["run_id", "fetched_at", "response_id"]
LEDGER = ("run_id bigint, n_accepted bigint, n_too_wide bigint, n_added bigint, n_known bigint, "
          "total_users bigint")


class HourlyCycles:
    """Hourly runs on the state kept in ``folder``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self.table = UsersTable(spark, f"{self.folder}/users")

    def ledger(self) -> DataFrame:
        """One row per finished run, and the ``cycle`` (call) that finished it."""
        path = f"{self.folder}/ledger"
        if not path_exists(self.spark, path):
            return self.spark.createDataFrame([], f"{LEDGER}, cycle int")
        return self.spark.read.schema(f"{LEDGER}, cycle int").parquet(path)

    def _staging(self, cycle: int) -> str:
        return f"{self.folder}/staging/cycle={cycle}"

    def _store(self, added: DataFrame) -> None:
        """Append those of the ``added`` rows that the table does not hold yet."""
        self.table.append(added.join(self.table.ids_near(added), "id", "left_anti"))

    def run(self, responses: DataFrame, seed: DataFrame | None = None, up_to: int | None = None) -> DataFrame:
        """Finish all runs in ``responses`` that the ledger lacks, up to run ``up_to``; return the ledger.

        ``seed`` fills the users table when it is first created. Runs take effect by ascending
        number. A response that lands after its run was finished is left out.
        """
        self.table.ensure(seed)
        stored = self.table.read().count()
        cycle, total = self.ledger().agg(F.max("cycle"), F.max("total_users")).first()
        if cycle is not None and stored < total:
            self._store(self.spark.read.parquet(f"{self._staging(cycle)}/added"))
            stored = total
        cycle = 0 if cycle is None else cycle + 1
        pending = responses.join(self.ledger().select("run_id"), "run_id", "left_anti")
        if up_to is not None:
            pending = pending.filter(F.col("run_id") <= up_to)
        if pending.isEmpty():
            return self.ledger()

        staging = self._staging(cycle)
        accepted, quarantined = split_responses(pending, staging)
        # Rows for the table are decoded from the very messages that are published.
        messages = stage(accepted.select(*ARRIVAL, encode_rows(FLAT_FIELDS).alias("value")), f"{staging}/messages")
        publish_to_folder(messages.select(F.lit(None).cast("binary").alias("key"), "value",
                                          F.lit(DEFAULT_TOPIC).alias("topic")), f"{self.folder}/topic", cycle)
        # One dump per run: a folder of JSON lines.
        accepted.select("run_id", *FLAT_FIELDS).hint("rebalance", "run_id").write.mode("overwrite").option(
            "ignoreNullFields", "false").partitionBy("run_id").json(f"{staging}/dumps")
        typed = stage(decode_messages(messages, keep=ARRIVAL).select(*STORED_COLUMNS, *ARRIVAL).withColumn(
            "_invalid", invalid_reason()), f"{staging}/typed")
        first = first_per_key(typed.filter("_invalid is null").drop("_invalid"), ["id"], ARRIVAL)
        added = stage(first.join(self.table.ids_near(first), "id", "left_anti"), f"{staging}/added")

        runs = accepted.select("run_id").union(quarantined.select("run_id")).distinct()
        counts = typed.groupBy("run_id").agg(F.count("*").alias("n_accepted"), F.count("_invalid").alias("n_too_wide"))
        new = added.groupBy("run_id").agg(F.count("*").alias("n_added"))
        n = [F.coalesce(c, F.lit(0)).alias(c) for c in ("n_accepted", "n_too_wide", "n_added")]
        # One row per run, so this window stays small.
        so_far = Window.orderBy("run_id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
        (runs.join(counts, "run_id", "left").join(new, "run_id", "left").select("run_id", *n).select(
            "run_id", "n_accepted", "n_too_wide", "n_added",
            (F.col("n_accepted") - F.col("n_too_wide") - F.col("n_added")).alias("n_known"),
            (F.sum("n_added").over(so_far) + stored).alias("total_users"))
         .coalesce(1).write.mode("overwrite").parquet(f"{self.folder}/ledger/cycle={cycle}"))
        self._store(added)
        remove_own(self.spark, staging)
        return self.ledger()


def hourly_cycle_per_run(spark: SparkSession, data_dir: str, work: str | None = None) -> DataFrame:
    """Carry out the hourly cycle for every landed run and report what each added to the users table.

    With a kept ``work`` folder a later call continues there: it publishes and adds only what
    runs landed since have brought.
    """
    use_utc(spark)
    cycles = HourlyCycles(spark, work or run_folder(spark, "hourly_cycle_per_run"))
    return cycles.run(read_table(spark, data_dir, "api_responses"), read_table(spark, data_dir, "users")).drop("cycle")
