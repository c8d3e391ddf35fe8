"""Fixity audit of WARC archives with Merkle trees.

Two replicas of an archive should hold the same records at the same offsets. Each
replica's records are hashed, the hashes of neighbouring offset ranges are
combined into a tree, and only the roots are compared at first. The audit then descends into
the branches that differ, so the records themselves are compared only in
the ranges that hold a fault or lie behind a change of length. There they are matched by
their id, so records that merely moved are no faults.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from profileflow.session import stage

ARCHIVE_BYTES = 1 << 28
RANGE_BYTES = 1 << 16
FANOUT = 16


def warc_record(record_id: Column, uri: Column, payload: Column) -> Column:
    """A WARC/1.1 resource record as text; a null payload or address counts as empty."""
    body = F.coalesce(payload, F.lit(""))
    return F.concat(
        F.lit("WARC/1.1\r\nWARC-Type: resource\r\nWARC-Record-ID: <urn:record:"),
        F.coalesce(record_id.cast("string"), F.lit("")), F.lit(">\r\nWARC-Target-URI: "),
        F.coalesce(uri, F.lit("")), F.lit("\r\nContent-Type: text/html\r\nContent-Length: "),
        F.octet_length(body).cast("string"), F.lit("\r\n\r\n"), body, F.lit("\r\n\r\n"))


def archive_count(pages: DataFrame, archive_bytes: int = ARCHIVE_BYTES) -> int:
    """How many archives of about ``archive_bytes`` the ``html`` of all pages fills."""
    return 1 + (pages.agg(F.sum(F.octet_length("html").cast("bigint"))).first()[0] or 0) // archive_bytes


def place_records(records: DataFrame, archives: int) -> DataFrame:
    """``archive, offset, record_id, length, hash`` for ``record_id, record`` rows: what the audit needs.

    Records are dealt over ``archives`` files by a hash of their id and lie there in the order of
    their id, null first. Repeated rows are records of their own.
    """
    hashed = records.select(F.pmod(F.xxhash64("record_id"), F.lit(archives)).cast("int").alias("archive"), "record_id",
                            F.octet_length("record").cast("bigint").alias("length"), F.sha2("record", 256).alias("hash"))
    order = Window.partitionBy("archive").orderBy("record_id", "hash").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    return hashed.select("archive", (F.sum("length").over(order) - F.col("length")).alias("offset"),
                         "record_id", "length", "hash")


def merkle_levels(hashes: DataFrame, work: str) -> list[DataFrame]:
    """The tree's levels from ``archive, node, hash`` of offset ranges up to one root per archive.

    A leaf stands for the records that start in a range of ``RANGE_BYTES``;
    every other node for ``FANOUT`` neighbouring nodes, so no node gathers much.
    """
    leaf = F.struct("offset", "length", "hash")
    join = lambda parts: F.sha2(F.to_json(F.sort_array(F.collect_list(parts))), 256).alias("hash")
    levels = [stage(hashes.groupBy("archive", F.floor(F.col("offset") / RANGE_BYTES).alias("node")).agg(join(leaf)),
                    f"{work}/level=0")]
    while (levels[-1].agg(F.max("node")).first()[0] or 0) > 0:
        parent = F.floor(F.col("node") / FANOUT).alias("node")
        levels.append(stage(levels[-1].groupBy("archive", parent).agg(join(F.struct("node", "hash"))),
                            f"{work}/level={len(levels)}"))
    return levels


def _differing(a: DataFrame, b: DataFrame) -> DataFrame:
    """``archive, node`` where two levels differ or one lacks the node."""
    other = b.withColumnRenamed("hash", "other")
    return a.join(other, ["archive", "node"], "full").filter(~F.col("hash").eqNullSafe(F.col("other"))).select(
        "archive", "node")


def _faults(first: DataFrame, second: DataFrame) -> DataFrame:
    """Records of two replicas that are not in both, matched by id; equal ids are paired in order."""
    def numbered(records: DataFrame, keys: list[str], side: str) -> DataFrame:
        nth = F.row_number().over(Window.partitionBy("archive", *keys).orderBy("offset"))
        return records.withColumn("nth", nth).withColumn("side", F.lit(side))

    # Equal records of both sides cancel out.
    both = numbered(first, ["record_id", "hash"], "a").union(numbered(second, ["record_id", "hash"], "b"))
    alone = both.groupBy("archive", "record_id", "hash", "nth").agg(
        F.count("*").alias("n"), F.min("side").alias("side"), F.min("offset").alias("offset")).filter("n = 1")
    pair = F.row_number().over(Window.partitionBy("archive", "record_id", "side").orderBy("offset"))
    fault = F.when(F.count("*") == 2, "changed").when(F.min("side") == "a", "missing").otherwise("extra")
    return alone.withColumn("pair", pair).groupBy("archive", "record_id", "pair").agg(
        F.min_by("offset", "side").alias("offset"), fault.alias("fault")).select(
        "archive", "offset", "record_id", "fault")


def audit(first: DataFrame, second: DataFrame, work: str) -> DataFrame:
    """The records in which two replicas differ: ``archive, offset, record_id, fault``.

    ``offset`` is that in the first replica, if it has the record.

    Both inputs have the columns of :func:`place_records`. ``fault`` is
    ``changed``, ``missing`` (only in the first replica) or ``extra`` (only in the second).
    Equal replicas, and two empty ones, give no rows.
    """
    hashes = [stage(r, f"{work}/{name}/records") for r, name in ((first, "a"), (second, "b"))]
    trees = [merkle_levels(h, f"{work}/{name}") for h, name in zip(hashes, "ab")]
    height = min(map(len, trees))
    # Trees of different height are compared from the lower one's root on.
    suspect = _differing(trees[0][height - 1], trees[1][height - 1])
    for level in range(height - 2, -1, -1):
        parents = suspect.select("archive", F.col("node").alias("_parent"))
        within = [t[level].join(parents, (t[level]["archive"] == parents["archive"])
                                & (F.floor(t[level]["node"] / FANOUT) == parents["_parent"]), "left_semi")
                  for t in trees]
        suspect = stage(_differing(*within), f"{work}/suspect={level}")
    ranges = suspect.select(F.col("archive").alias("_archive"), F.col("node").alias("_node"))
    return _faults(*(h.join(ranges, (F.col("archive") == F.col("_archive"))
                            & (F.floor(F.col("offset") / RANGE_BYTES) == F.col("_node")), "left_semi") for h in hashes))
