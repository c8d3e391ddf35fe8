"""Near-duplicate detection with SimHash fingerprints compared exactly.

Every fingerprint is compared with every other that can lie within the
radius: fingerprints are dealt into tiles by the number of ones in each
quarter of their bits. One differing bit changes one of those four counts
by one, so tiles whose counts differ by more than the radius in total hold
no link and their pair is skipped; the others are compared with exclusive-or and bit
counts. A pair of tiles reports links enough to connect what it connects,
not every pair.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from profileflow.operators.components import connected_components
from profileflow.llm.text import whole_row
from profileflow.session import run_folder, stage

QUARTER_BITS = 16
TILE_SIZE = 2048
HASH_SEED = 42


def simhash(text: str | None, shingle: int) -> int:
    """64-bit SimHash of the ``shingle``-word runs of ``text``, ASCII lower-cased.

    A bit is set if it is set in over half of the shingles' hashes. A shorter
    text is one shingle; null, empty and blank texts give 0.
    """
    tokens = (text or "").encode().lower().split()
    if not tokens:
        return 0
    joined = memoryview(b" ".join(tokens))
    ends = np.cumsum(np.fromiter(map(len, tokens), np.int64, len(tokens)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    n = max(1, len(tokens) - shingle + 1)
    ones = np.zeros(64, np.int64)
    digest = xxhash.xxh64_intdigest
    # In steps, so that a very long text needs little memory.
    for at in range(0, n, 65536):
        upto = min(n, at + 65536)
        last = ends[at + shingle - 1:upto + shingle - 1] if len(tokens) >= shingle else ends[-1:]
        hashes = np.fromiter(
            (digest(joined[a:b], HASH_SEED) for a, b in zip(starts[at:upto].tolist(), last.tolist())),
            np.uint64, upto - at)
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, shingle: int) -> DataFrame:
    """``doc_id, digest, fp`` per row of ``docs``: the text's hash and its SimHash, as signed 64-bit numbers."""
    @F.pandas_udf("bigint")
    def fingerprint(texts: pd.Series) -> pd.Series:
        values = np.fromiter((simhash(t, shingle) for t in texts), np.uint64, len(texts))
        return pd.Series(values.view(np.int64))

    return docs.select("doc_id", F.xxhash64("text").alias("digest"), fingerprint("text").alias("fp"))


def link_tiles(left: np.ndarray, right: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect all fingerprints of two tiles which chains of close pairs connect.

    Returns two arrays of the same length. At most one link per fingerprint:
    each is linked to the smallest fingerprint that it reaches.
    """
    near = np.empty((len(left), len(right)), bool)
    # Of a signed number, the bits of the absolute value would be counted.
    bits, others = left.view(np.uint64), right.view(np.uint64)
    for i in range(0, len(left), 256):
        near[i:i + 256] = np.bitwise_count(bits[i:i + 256, None] ^ others[None, :]) <= radius
    rows, columns = np.flatnonzero(near.any(axis=1)), np.flatnonzero(near.any(axis=0))
    if not len(rows):
        return left[:0], left[:0]
    near, left, right = near[np.ix_(rows, columns)], left[rows], right[columns]
    most = np.iinfo(np.int64).max
    a, b = left.copy(), right.copy()
    while True:
        new_b = np.minimum(b, np.where(near, a[:, None], most).min(axis=0))
        new_a = np.minimum(a, np.where(near, new_b[None, :], most).min(axis=1))
        if (new_a == a).all() and (new_b == b).all():
            break
        a, b = new_a, new_b
    nodes, roots = np.concatenate((left, right)), np.concatenate((a, b))
    keep = nodes != roots
    return nodes[keep], roots[keep]


def _neighbour_offsets(radius: int) -> list[tuple[int, ...]]:
    """Differences of the four counts within ``radius``, one of each opposite pair, and zero."""
    steps = product(range(-radius, radius + 1), repeat=4)
    return [s for s in steps if sum(map(abs, s)) <= radius and s >= (0, 0, 0, 0)]


def close_links(distinct: DataFrame, radius: int, work: str) -> DataFrame:
    """Links ``a, b`` connecting the fingerprints ``fp`` that chains of close pairs connect.

    ``distinct`` has one row per fingerprint. A tile with more than
    ``TILE_SIZE`` fingerprints is split, and all pairs of its parts are compared.
    """
    quarters = [F.bit_count(F.shiftrightunsigned("fp", QUARTER_BITS * q).bitwiseAND(
        F.lit((1 << QUARTER_BITS) - 1))).cast("int") for q in range(4)]
    keyed = distinct.select("fp", sum(((q * F.lit(32 ** i)) for i, q in enumerate(quarters)),
                                      F.lit(0)).alias("tile"))
    sizes = keyed.groupBy("tile").agg(F.ceil(F.count("*") / TILE_SIZE).cast("int").alias("parts"))
    dealt = keyed.join(sizes, "tile").withColumn("part", F.pmod(F.xxhash64("fp"), F.col("parts")).cast("int"))
    tiles = stage(dealt.groupBy("tile", "part").agg(F.collect_list("fp").alias("fps")), f"{work}/tiles")
    offsets = F.array(*[F.lit(sum(d * 32 ** i for i, d in enumerate(s))) for s in _neighbour_offsets(radius)])
    left = tiles.select(F.col("tile").alias("tile_a"), F.col("part").alias("part_a"), F.col("fps").alias("left"),
                        F.explode(offsets).alias("step"))
    right = tiles.select(F.col("tile").alias("tile_b"), F.col("part").alias("part_b"), F.col("fps").alias("right"))
    met = left.join(right, F.col("tile_a") + F.col("step") == F.col("tile_b")).filter(
        (F.col("step") != 0) | (F.col("part_a") <= F.col("part_b"))).select("left", "right")

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [link_tiles(np.asarray(a, np.int64), np.asarray(b, np.int64), radius)
                     for a, b in zip(batch["left"], batch["right"])]
            yield pd.DataFrame({"a": np.concatenate([f[0] for f in found] or [np.empty(0, np.int64)]),
                                "b": np.concatenate([f[1] for f in found] or [np.empty(0, np.int64)])})

    return met.mapInPandas(compare, "a bigint, b bigint").distinct()


def _grouped(docs: DataFrame, work: str, shingle: int, radius: int) -> DataFrame:
    """The rows of :func:`fingerprints` with their ``component``, a fingerprint, and ``component_id``."""
    marked = stage(fingerprints(docs, shingle), f"{work}/fingerprints")
    distinct = marked.groupBy("fp").agg(F.min("doc_id").alias("least"))
    links = close_links(distinct.select("fp"), radius, work)
    parts = stage(connected_components(links, f"{work}/components"), f"{work}/parts")
    named = distinct.join(parts, F.col("fp") == F.col("node"), "left").select(
        "fp", "least", F.coalesce("component", "fp").alias("component"))
    names = named.groupBy("component").agg(F.min("least").alias("component_id"))
    return marked.join(named.join(names, "component").select("fp", "component", "component_id"), "fp")


def near_duplicates(docs: DataFrame, work: str, shingle: int = 3, radius: int = 3) -> DataFrame:
    """``doc_id, fp, component_id`` per row of ``docs``.

    Documents whose fingerprints differ in at most ``radius`` bits are
    linked; ``component_id`` is the smallest id that links reach. Texts
    without words (null, empty, blank) share fingerprint 0 and are linked
    like any other. Repeated rows each get a row; a null id never names a
    component unless all of it is null. Other columns are ignored.
    """
    return _grouped(docs, work, shingle, radius).select("doc_id", "fp", "component_id")


def keep_one_per_group(docs: DataFrame, work: str, shingle: int = 3, radius: int = 3) -> DataFrame:
    """``docs`` without near copies: of each group, a row with the smallest id stays.

    Of repeated rows with that id, one stays. Ids may be null or repeat in other groups,
    and further columns may have any name.
    """
    first = _grouped(docs, work, shingle, radius).groupBy("component").agg(F.min(F.struct(
        F.col("doc_id").isNull().alias("none"), F.col("doc_id").alias("_id"), F.col("digest").alias("_of"))).alias("x"))
    keyed = docs.select(whole_row(docs).alias("row"), F.col("doc_id").alias("id"), F.xxhash64("text").alias("digest"))
    kept = keyed.join(first.select("x._id", "x._of"), F.col("id").eqNullSafe(F.col("_id"))
                      & (F.col("digest") == F.col("_of")), "left_semi")
    return kept.dropDuplicates(["id", "digest"]).select("row.*")


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint and group of near copies of every document."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    found = near_duplicates(docs, run_folder(spark, "simhash"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")
