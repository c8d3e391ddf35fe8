"""The users table in a relational database over JDBC.

Needs the database's JDBC driver on the classpath. Rows must already pass
:mod:`profileflow.operators.keys`: a ``VARCHAR`` overflow or a duplicate
key fails the whole write. Writes go in batches, one transaction per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from profileflow.schemas import COLUMN_WIDTHS, STORED_COLUMNS
from profileflow.sinks.users_table import stored_text


def column_types() -> str:
    """``createTableColumnTypes`` for the 11 stored columns with their widths."""
    return ", ".join(f"{c} VARCHAR({COLUMN_WIDTHS[c]})" for c in STORED_COLUMNS)


def append_users(rows: DataFrame, url: str, table: str, properties: dict,
                 batch_size: int = 5000) -> None:
    """Append checked rows to ``table`` (created with the stored widths if absent)."""
    (stored_text(rows).write.mode("append")
     .option("batchsize", batch_size)
     .option("createTableColumnTypes", column_types())
     .jdbc(url, table, properties=properties))


def read_users(spark: SparkSession, url: str, table: str, properties: dict,
               num_partitions: int = 1) -> DataFrame:
    """Read the stored users, split into ``num_partitions`` ranges of id hash.

    Each partition issues its own query with a predicate on a hash of the
    key, so large tables are read in parallel.
    """
    if num_partitions <= 1:
        return spark.read.jdbc(url, table, properties=properties)
    predicates = [f"MOD(ABS(HASHTEXT(id)), {num_partitions}) = {i}"
                  for i in range(num_partitions)]
    return spark.read.jdbc(url, table, predicates=predicates, properties=properties)
