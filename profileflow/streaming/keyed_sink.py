"""Replay-safe keyed appends into the users table, one micro-batch at a time.

``foreachBatch`` is at-least-once: after a failure Spark runs the same
batch id again. Every output of batch ``N`` therefore lands in its own
``batch_id=N`` folder written with overwrite, and the table only ever
receives rows whose id it does not hold, so a replay adds nothing.

The result must not depend on where batch boundaries fall. Per id the
candidate with the smallest order key wins, and a later batch can carry
an earlier candidate for an id this sink appended before (a late
message, a response landed days after its fetch). The sink keeps the
winning order key of every id it wrote (``arrivals``) and replaces the
stored row when an earlier candidate turns up. Rows that were in the
table before the sink wrote them are never replaced.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from profileflow.operators.keys import enforce_key
from profileflow.schemas import STORED_COLUMNS
from profileflow.session import is_complete, path_exists
from profileflow.sinks.users_table import UsersTable


class KeyedAppender:
    """Appends candidates to ``table`` under the key and width rules.

    ``order_cols`` rank candidates of one id (smallest wins);
    ``provenance`` columns identify a candidate in the quarantine. Each
    batch's decisions are one table under ``work``/decisions, split by
    batch id: one row per refused candidate (with its reason) and per
    winning id (``append`` or ``replace``). The arrivals state, the
    quarantine and the appended rows are all read from it.
    """

    def __init__(self, spark: SparkSession, table: UsersTable, work: str,
                 order_cols: list[str], provenance: list[str]):
        self.spark = spark
        self.table = table
        self.work = work.rstrip("/")
        self.order_cols = order_cols
        self.provenance = provenance

    def _path(self, kind: str) -> str:
        return f"{self.work}/{kind}"

    def _batch_path(self, kind: str, batch_id: int) -> str:
        return f"{self._path(kind)}/batch_id={batch_id}"

    def decisions(self) -> DataFrame | None:
        if not path_exists(self.spark, self._path("decisions")):
            return None
        return self.spark.read.parquet(self._path("decisions"))

    def arrivals(self) -> DataFrame | None:
        """Per id written by this sink: its order key and the batch that wrote it."""
        d = self.decisions()
        if d is None:
            return None
        return d.filter(F.col("_action").isin("append", "replace")).select("id", "_key",
                                                                           "batch_id")

    def quarantine(self) -> DataFrame | None:
        """Refused candidates: provenance, id, reason and batch_id."""
        d = self.decisions()
        if d is None:
            return None
        return d.filter(F.col("reason").isNotNull()).select(*self.provenance, "id", "reason",
                                                            "batch_id")

    def appended(self) -> DataFrame | None:
        d = self.decisions()
        if d is None:
            return None
        return d.filter(F.col("_action") == "append").select(*STORED_COLUMNS, "batch_id")

    def process(self, candidates: DataFrame, batch_id: int) -> None:
        """Apply one batch of candidates (11 stored columns + order + provenance)."""
        spark = self.spark
        order = self.order_cols
        # Stage the batch: it is read several times below.
        staged = self._batch_path("staging", batch_id)
        extra = [c for c in dict.fromkeys([*order, *self.provenance]) if c not in STORED_COLUMNS]
        candidates.select(*STORED_COLUMNS, *extra).write.mode("overwrite").parquet(staged)
        cands = spark.read.parquet(staged)

        # Only the batch's ids matter: narrow the table and the state to them first.
        batch_ids = cands.select("id").filter(F.col("id").isNotNull()).distinct()
        arrivals = self.arrivals()
        stored = self.table.ids_near(batch_ids).join(batch_ids, "id", "left_semi")
        foreign = stored
        done = prev = None
        if arrivals is not None:
            # Earlier batches only (partition pruning keeps this batch's folder unread).
            prev = arrivals.filter(F.col("batch_id") < batch_id).join(batch_ids, "id", "left_semi")
            mine = prev.select("id")
            own = arrivals.filter(F.col("batch_id") == batch_id).select("id")
            if own.take(1):
                # A replay of this batch: remember, before its decisions are rewritten,
                # which ids its first attempt already appended.
                done_path = self._batch_path("replayed", batch_id)
                own.join(stored, "id", "left_semi").write.mode("overwrite").parquet(done_path)
                done = spark.read.parquet(done_path)
                mine = mine.unionByName(done)
                done = done.withColumn("_done", F.lit(True))
            # Ids this sink wrote are not "stored by someone else".
            foreign = stored.join(mine.distinct(), "id", "left_anti")
        kept, refused = enforce_key(cands, foreign, order, self.provenance)
        kept = kept.withColumn("_key", F.struct(*[F.col(c) for c in order]))
        if prev is not None:
            prev = prev.groupBy("id").agg(F.min("_key").alias("_prev_key"))
            kept = kept.join(prev, "id", "left")
        else:
            kept = kept.withColumn("_prev_key", F.lit(None))
        has_prev = F.col("_prev_key").isNotNull()
        action = (F.when(has_prev & (F.col("_key") >= F.col("_prev_key")), "repeated")
                  .when(has_prev, "replace").otherwise("append"))
        kept = kept.withColumn("_action", action).drop("_prev_key").withColumn(
            "reason", F.when(F.col("_action") == "repeated", F.lit("repeated")))
        refused = refused.withColumn("_action", F.lit("refused"))
        decided = kept.unionByName(refused, allowMissingColumns=True)
        out = self._batch_path("decisions", batch_id)
        decided.write.mode("overwrite").parquet(out)
        decided = spark.read.parquet(out)

        fresh = decided.filter(F.col("_action") == "append").select(*STORED_COLUMNS)
        if done is not None:
            fresh = fresh.join(done, "id", "left_anti")
        self.table.append(fresh)
        replace = decided.filter(F.col("_action") == "replace").select(*STORED_COLUMNS)
        if replace.take(1):
            # Keep the rows being replaced (first attempt only) for running reports.
            old = self._batch_path("replaced_old", batch_id)
            if not is_complete(spark, old):
                self.table.read().join(replace.select("id"), "id", "left_semi").write.mode(
                    "overwrite").parquet(old)
            self.table.upsert(replace, self._path("staging"))

    def batch_changes(self, batch_id: int) -> tuple[DataFrame, DataFrame | None, DataFrame | None]:
        """Rows batch ``batch_id`` appended, rows it wrote over, and the rows they replaced."""
        decided = self.spark.read.parquet(self._batch_path("decisions", batch_id))
        added = decided.filter(F.col("_action") == "append").select(*STORED_COLUMNS)
        new = old = None
        if path_exists(self.spark, self._batch_path("replaced_old", batch_id)):
            new = decided.filter(F.col("_action") == "replace").select(*STORED_COLUMNS)
            old = self.spark.read.parquet(self._batch_path("replaced_old", batch_id))
        return added, new, old
