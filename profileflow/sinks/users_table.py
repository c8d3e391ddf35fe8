"""The keyed users table: 11 text columns, primary key ``id``.

The table is a Parquet folder split into ``id_bucket`` partitions by a
hash of ``id``. Appends add files to the buckets their rows hash to; an
upsert rewrites only the buckets whose ids changed (dynamic partition
overwrite), so replacing a few rows never rewrites the whole table. A
small spec beside the data records the key, the column widths and the
bucket count. Parquet has no constraints, so appends and upserts check
their rows against both and refuse them as a whole before writing.

A writer may be killed at any point. A table gets its name only once it is
complete. An upsert notes where its new buckets are staged before it
touches the old ones, and the next writer finishes what the note is about.
One writer at a time is assumed.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from profileflow.functions.profile import parse_iso_utc
from profileflow.operators.keys import invalid_reason
from profileflow.schemas import COLUMN_WIDTHS, STORED_COLUMNS, STORED_SCHEMA
from profileflow.session import child_names, is_complete, path_exists, publish_folder, remove_own

BUCKET = "id_bucket"
SPEC_DIR = "_spec"
UPSERTS_DIR = "_upserts"
DEFAULT_BUCKETS = 16

# Stored text form of registered_date for rows written here (lossless to microseconds).
STORED_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'"


def stored_text(rows: DataFrame) -> DataFrame:
    """The 11 stored columns as text; a timestamp registered_date becomes ISO text."""
    cols = []
    for c in STORED_COLUMNS:
        if c == "registered_date" and isinstance(rows.schema[c].dataType, T.TimestampType):
            cols.append(F.date_format(F.col(c), STORED_TIMESTAMP_FORMAT).alias(c))
        else:
            cols.append(F.col(c).cast("string").alias(c))
    return rows.select(*cols)


class UsersTable:
    """A users table at ``path`` (any Hadoop file system path)."""

    def __init__(self, spark: SparkSession, path: str, n_buckets: int = DEFAULT_BUCKETS):
        self.spark = spark
        self.path = path.rstrip("/")
        self._n_buckets = n_buckets

    # -- layout ---------------------------------------------------------
    @property
    def spec_path(self) -> str:
        return f"{self.path}/{SPEC_DIR}"

    def exists(self) -> bool:
        return path_exists(self.spark, self.spec_path)

    def spec(self) -> dict:
        row = self.spark.read.text(self.spec_path).first()
        return json.loads(row[0])

    @property
    def n_buckets(self) -> int:
        return int(self.spec()["n_buckets"]) if self.exists() else self._n_buckets

    def _with_bucket(self, rows: DataFrame) -> DataFrame:
        """Rows with their bucket, gathered by bucket so that each gets few new files.

        Adaptive execution splits large buckets over several tasks.
        """
        return stored_text(rows).withColumn(BUCKET, self._bucket_of()).hint("rebalance", BUCKET)

    # -- create ---------------------------------------------------------
    def ensure(self, seed: DataFrame | None = None) -> bool:
        """Create the table if absent, from ``seed`` rows or empty; True if created.

        The seed is held to the table's rules like any other rows. An existing
        table and its rows are left untouched, but for an upsert that was
        cut short and is finished now; data at the path that is no table of this kind is refused.
        """
        if self.exists():
            self.finish_upserts()
            return False
        if path_exists(self.spark, self.path):
            raise ValueError(f"{self.path} holds data but no table spec; it was left as it is")
        if seed is not None:
            self._check(seed)
        rows = seed if seed is not None else self.spark.createDataFrame([], STORED_SCHEMA)
        parent, name = self.path.rsplit("/", 1)
        new = f"{parent}/_creating-{name}-{uuid.uuid4().hex}"
        self._with_bucket(rows).write.partitionBy(BUCKET).parquet(new)
        spec = {"columns": STORED_COLUMNS, "key": "id", "widths": COLUMN_WIDTHS,
                "n_buckets": self._n_buckets, "bucket_column": BUCKET}
        self._write_text(json.dumps(spec), f"{new}/{SPEC_DIR}")
        publish_folder(self.spark, new, self.path)
        return True

    def _write_text(self, text: str, folder: str) -> None:
        self.spark.createDataFrame([(text,)], "value string").coalesce(1).write.mode("overwrite").text(folder)

    # -- read -----------------------------------------------------------
    def read(self) -> DataFrame:
        """The 11 stored text columns."""
        schema = T.StructType(STORED_SCHEMA.fields + [T.StructField(BUCKET, T.IntegerType())])
        return self.spark.read.schema(schema).parquet(self.path).select(*STORED_COLUMNS)

    def read_typed(self) -> DataFrame:
        """The stored rows with registered_date read as a UTC timestamp."""
        return self.read().withColumn("registered_date", parse_iso_utc(F.col("registered_date")))

    def ids(self) -> DataFrame:
        return self.read().select("id")

    def _bucket_of(self, col: str = "id"):
        return F.pmod(F.xxhash64(col), F.lit(self.n_buckets)).cast("int")

    def buckets_of(self, ids: DataFrame) -> list[int]:
        """The bucket numbers ``ids`` hash to (at most ``n_buckets`` values)."""
        return sorted(r[0] for r in ids.select(self._bucket_of().alias("b")).distinct().collect())

    def _read_buckets(self, buckets: list[int]) -> DataFrame:
        schema = T.StructType(STORED_SCHEMA.fields + [T.StructField(BUCKET, T.IntegerType())])
        df = self.spark.read.schema(schema).parquet(self.path)
        return df.filter(F.col(BUCKET).isin(buckets))

    def ids_near(self, ids: DataFrame) -> DataFrame:
        """Stored ids in the buckets of ``ids``: only those folders are read."""
        return self._read_buckets(self.buckets_of(ids)).select("id")

    # -- write ----------------------------------------------------------
    def _check(self, rows: DataFrame) -> None:
        """Raise ValueError if a row is over-wide, has no id, or shares its id with another."""
        bad = stored_text(rows).withColumn("_reason", invalid_reason()).filter("_reason is not null").first()
        if bad:
            raise ValueError(f"row {bad['id']!r} breaks the table's rules: {bad['_reason']}")
        twice = rows.groupBy("id").count().filter("count > 1").first()
        if twice:
            raise ValueError(f"id {twice['id']!r} occurs {twice['count']} times")

    def append(self, rows: DataFrame) -> None:
        """Append new ids in one write; refused rows or a failed write leave the table as it was."""
        self.finish_upserts()
        self._check(rows)
        known = self.ids_near(rows).join(rows.select("id"), "id", "left_semi").first()
        if known:
            raise ValueError(f"id {known['id']!r} is stored already")
        self._with_bucket(rows).write.mode("append").partitionBy(BUCKET).parquet(self.path)

    def upsert(self, rows: DataFrame, staging_root: str) -> None:
        """Replace stored rows by id with ``rows`` (one per id) and add new ids.

        Only the buckets holding an id of ``rows`` are rewritten. The new
        bucket contents are first written to a staging folder under
        ``staging_root`` (a table cannot be overwritten while it is read)
        and stay there until the table holds them.
        """
        self.finish_upserts()
        self._check(rows)
        new = self._with_bucket(rows)
        # Only the touched buckets are read (partition pruning) and rewritten.
        old = self._read_buckets(self.buckets_of(rows))
        kept = old.join(new.select("id"), "id", "left_anti")
        name = f"upsert-{uuid.uuid4().hex}"
        staging = f"{staging_root.rstrip('/')}/{name}"
        merged = kept.select(*STORED_COLUMNS, BUCKET).unionByName(new)
        merged.hint("rebalance", BUCKET).write.partitionBy(BUCKET).parquet(staging)
        note = f"{self.path}/{UPSERTS_DIR}/{name}"
        self._write_text(staging, f"{note}/begun")
        self._replace_buckets(staging)
        remove_own(self.spark, note)
        remove_own(self.spark, staging)

    def _replace_buckets(self, staging: str) -> None:
        """Overwrite the buckets found in ``staging``; doing so again changes nothing."""
        schema = T.StructType(STORED_SCHEMA.fields + [T.StructField(BUCKET, T.IntegerType())])
        (self.spark.read.schema(schema).parquet(staging).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy(BUCKET).parquet(self.path))

    def finish_upserts(self) -> None:
        """Complete an upsert whose writer was killed while it replaced buckets.

        Its note and staging folder are kept, marked as finished.
        """
        notes = f"{self.path}/{UPSERTS_DIR}"
        if not path_exists(self.spark, notes):
            return
        for name in child_names(self.spark, notes):
            begun, finished = f"{notes}/{name}/begun", f"{notes}/{name}/finished"
            if is_complete(self.spark, begun) and not is_complete(self.spark, finished):
                self._replace_buckets(self.spark.read.text(begun).first()[0])
                self._write_text("", finished)
