"""Document fingerprints: bottom-k sketches of shingle hashes.

A sketch keeps the k smallest distinct hashes of a text's word shingles. Two
sketches merge into the sketch of the union, so a long text or a whole
collection can be sketched in parts, and they estimate resemblance,
containment and the number of distinct shingles without the texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from profileflow.llm.text import let, window_hashes, words

SHINGLE_WORDS = 5
SKETCH_SIZE = 128


def sketch(text: Column, k: int = SKETCH_SIZE, shingle: int = SHINGLE_WORDS) -> Column:
    """The ``k`` smallest distinct shingle hashes of ``text``, ascending.

    A text shorter than a shingle is one shingle of all its words; a text
    without words, or a null, has an empty sketch.
    """
    def hashes(w: Column) -> Column:
        return F.when((F.size(w) > 0) & (F.size(w) < shingle), F.array(F.xxhash64(w))).otherwise(
            window_hashes(w, shingle))

    return F.slice(F.sort_array(F.array_distinct(let(words(text), hashes))), 1, k)


def merge(a: Column, b: Column, k: int = SKETCH_SIZE) -> Column:
    """The sketch of the union of what two sketches stand for."""
    return F.slice(F.sort_array(F.array_union(a, b)), 1, k)


def merge_all(sketches: DataFrame, keys: list[str], column: str, k: int = SKETCH_SIZE) -> DataFrame:
    """One merged ``column`` per group of ``keys``, however large the group.

    Every hash is first reduced to one row per group, and ranges of hash
    values are cut to ``k`` each before they meet, so no task gathers a group.
    """
    values = sketches.select(*keys, F.explode(column).alias("_h")).distinct()
    near = Window.partitionBy(*keys, F.pmod("_h", F.lit(1024))).orderBy("_h")
    least = values.withColumn("_n", F.row_number().over(near)).filter(F.col("_n") <= k)
    return least.groupBy(*keys).agg(F.slice(F.sort_array(F.collect_list("_h")), 1, k).alias(column))


def resemblance(a: Column, b: Column, k: int = SKETCH_SIZE) -> Column:
    """Estimated Jaccard similarity of two texts' shingles; 1 for two empty sketches."""
    def share(union: Column) -> Column:
        both = F.size(F.array_intersect(union, F.array_intersect(a, b)))
        return F.when(F.size(union) == 0, F.lit(1.0)).otherwise(both / F.size(union))

    return let(merge(a, b, k), share)


def distinct_shingles(a: Column, k: int = SKETCH_SIZE) -> Column:
    """Estimated number of distinct shingles; exact below ``k``."""
    span = (F.element_at(a, -1).cast("double") + F.lit(2.0 ** 63)) / F.lit(2.0 ** 64)
    return F.when(F.size(a) < k, F.size(a).cast("double")).otherwise((k - 1) / span)


def containment(a: Column, b: Column, k: int = SKETCH_SIZE) -> Column:
    """Estimated share of ``a``'s shingles that ``b`` has too; 1 if ``a`` is empty."""
    shared = resemblance(a, b, k) * distinct_shingles(merge(a, b, k), k)
    return F.when(F.size(a) == 0, F.lit(1.0)).otherwise(
        F.least(F.lit(1.0), shared / distinct_shingles(a, k)))


def as_text(a: Column) -> Column:
    """A sketch as text: the leading 32 bits of each hash in hexadecimal."""
    return F.array_join(F.transform(a, lambda h: F.lpad(F.hex(F.shiftrightunsigned(h, 32)), 8, "0")), "")


def with_next(docs: DataFrame, key: str, columns: dict[str, Column], ranges: int) -> DataFrame:
    """``docs`` and ``columns``, with ``next_<name>`` of the row next in descending ``key`` order.

    After the last row comes the first. Rows are dealt out by ranges of the
    key with about equally many rows (from approximate quantiles), and the
    first row of each range is also sent to the range before it, so
    neighbours always meet without a global sort. Null keys come last; equal
    keys are ordered by the hash of their row.
    """
    spark = docs.sparkSession
    k = F.coalesce(F.col(key), F.lit(-(1 << 63)))
    at = F.array(*[F.lit(i / ranges) for i in range(1, ranges + 1)])
    bounds = sorted(set(docs.select(F.percentile_approx(k, at, F.lit(10000))).first()[0] or []))[:-1]
    edges = F.array(*[F.lit(b) for b in bounds]).cast("array<bigint>")
    steps = F.array(*[F.lit(1 << i) for i in reversed(range(len(bounds).bit_length() or 1))])
    # Binary search: the number of bounds below the key.
    place = F.aggregate(steps, F.lit(0), lambda low, step: F.when(
        F.coalesce(F.get(edges, low + step - 1) < k, F.lit(False)), low + step).otherwise(low))
    # One row per range: its first key, and the range that this key follows.
    heads = sorted(docs.select(place.alias("r"), k.alias("k")).groupBy("r").agg(F.max("k")).collect())
    before = [(head, heads[(i + 1) % len(heads)][0]) for i, (_, head) in enumerate(heads)]
    sent = F.broadcast(spark.createDataFrame(before, "_head bigint, _also int"))
    own = F.struct(place.alias("range"), F.lit(False).alias("copy"))
    also = F.struct(F.col("_also").alias("range"), F.lit(True).alias("copy"))
    dealt = docs.join(sent, k == F.col("_head"), "left").select(*docs.columns, F.explode(
        F.when(F.col("_also").isNull(), F.array(own)).otherwise(F.array(own, also))).alias("_to"))
    dealt = dealt.select(*docs.columns, "_to.*").repartition("range").select(
        "*", *[c.alias(name) for name, c in columns.items()])
    order = Window.partitionBy("range").orderBy("copy", F.col(key).desc_nulls_last(),
                                                F.xxhash64(*docs.columns))
    names = [*docs.columns, *columns]
    return dealt.select("copy", *names, *[F.lead(n).over(order).alias(f"next_{n}") for n in names]
                        ).filter(~F.col("copy")).drop("copy")


def edited_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of every document and of an edited version, with their likeness.

    ``kept_in_edited`` estimates the share of the document's shingles that the edited version still has,
    ``n_shingles`` how many different ones the document has.
    The edited version replaces the second half of a text by the beginning
    of the next document in descending id order.
    """
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select(
        "doc_id", F.coalesce("text", F.lit("")).alias("text"))
    ranges = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    both = with_next(docs, "doc_id", {"sketch": sketch(F.col("text"))}, ranges)
    n = F.length("text")
    half = F.floor(n / 2).cast("int")
    edited = F.concat(F.left("text", n - half), F.left("next_text", half))
    both = both.select("doc_id", n.cast("bigint").alias("n_chars"), edited.alias("edited"),
                       "sketch", "next_sketch")
    both = both.withColumn("edited_sketch", sketch(F.col("edited")))
    return both.select(
        "doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"),
        as_text(F.col("sketch")).alias("fingerprint"),
        as_text(F.col("edited_sketch")).alias("edited_fingerprint"),
        resemblance(F.col("sketch"), F.col("edited_sketch")).alias("near_edited"),
        resemblance(F.col("sketch"), F.col("next_sketch")).alias("near_next"),
        containment(F.col("sketch"), F.col("edited_sketch")).alias("kept_in_edited"),
        distinct_shingles(F.col("sketch")).alias("n_shingles"))
