"""JSON dump files: one landed row per file, ``content`` an indented JSON array.

A dump cut off mid-write is not a JSON array and yields no elements;
``[]`` yields none. The array is parsed JVM-side and exploded with its
0-based position, so each file's elements are spread over the cluster
like any other rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from profileflow.functions import jsontext as J


def with_parsed_content(dumps: DataFrame, content: str = "content") -> DataFrame:
    """Add ``_items`` (ARRAY<VARIANT>, NULL when the content is not a JSON array)."""
    return dumps.withColumn("_items", J.parse_array(F.col(content)))


def dump_elements(dumps: DataFrame, keep=("file_id", "run_id")) -> DataFrame:
    """One row per array element: ``keep`` columns, ``position`` and ``element`` (VARIANT)."""
    df = with_parsed_content(dumps.select(*keep, "content"))
    return df.select(*keep, F.posexplode("_items").alias("position", "element")).withColumn(
        "position", F.col("position").cast("int"))


def unparseable_dumps(dumps: DataFrame) -> DataFrame:
    """Dump files whose content is not a JSON array (for example cut off mid-write)."""
    df = with_parsed_content(dumps.select("file_id", "run_id", "written_at", "content"))
    return df.filter(F.col("_items").isNull()).select("file_id", "run_id", "written_at")


def read_dump_folder(spark, path: str) -> DataFrame:
    """Dump files on a file system as rows ``file``, ``position``, ``element`` (VARIANT).

    A file holding one JSON array (the indented dumps of older runs) gives
    its elements; a JSON Lines file (what :func:`profileflow.sinks.dump.write_dump`
    writes) gives one element per non-blank line. A file cut off mid-write
    gives no elements.
    """
    files = spark.read.text(path, wholetext=True).select(
        F.input_file_name().alias("file"), F.col("value").alias("content"))
    items = J.parse_array(F.col("content"))
    lines = F.filter(F.split(F.col("content"), "\n"), lambda x: J.trim_space(x) != "")
    as_lines = F.transform(lines, lambda x: J.parse_object(x))
    df = files.select("file", F.when(items.isNotNull(), items).otherwise(
        F.when(J.trim_space(F.col("content")).startswith("{"), as_lines)).alias("_items"))
    return df.select("file", F.posexplode("_items").alias("position", "element")).filter(
        F.col("element").isNotNull()).withColumn("position", F.col("position").cast("int"))
