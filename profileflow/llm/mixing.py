"""Mixing sources to target weights in fixed-length blocks.

Every source's documents are laid end to end and cut into blocks of a fixed
number of words. The mix is a run of output shards with a fixed number of
slots; each shard draws how many slots every source gets, and a source's
slots are filled from its blocks in pseudorandom order, pass after pass.
A block is joined by its index, so nothing has to be shuffled by source and
a source holding most of the corpus is spread like any other.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from profileflow.llm.text import WHITE_SPACE, count_words, let, whole_row
from profileflow.session import run_folder, stage

ORDER_BUCKETS = 4096


@dataclass(frozen=True)
class MixPlan:
    """Weights by rank of the source, the size of the mix and its blocks.

    ``weights`` repeat over the sources in code-point order, null last. The
    mix holds ``share`` times all words; no source is used more than
    ``max_passes`` times over.
    """

    weights: tuple[int, ...] = (5, 2, 1)
    share: float = 1.5
    max_passes: int = 2
    block_words: int = 32
    shard_slots: int = 4096
    seed: int = 7


def source_targets(sizes: DataFrame, plan: MixPlan = MixPlan()) -> DataFrame:
    """``source, source_size, target`` from one ``source, source_size`` row per source.

    The mix is shared out by weight; a source whose share is above its limit
    gets the limit, and what it leaves is shared among the others. In order
    of limit per weight, the limited sources come first, so one running
    total finds them.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    by_limit = Window.orderBy("ratio", F.col("source").asc_nulls_last())
    before = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    after = by_limit.rowsBetween(0, Window.unboundedFollowing)
    everything = by_limit.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    weight = F.get(F.array(*[F.lit(float(w)) for w in plan.weights]),
                   (F.row_number().over(by_name) - 1) % len(plan.weights))
    ranked = sizes.withColumn("weight", weight).withColumn(
        "most", F.col("source_size") * F.lit(float(plan.max_passes))).withColumn(
        "ratio", F.col("most") / F.col("weight"))
    level = (plan.share * F.sum("source_size").over(everything)
             - F.coalesce(F.sum("most").over(before), F.lit(0.0))) / F.sum("weight").over(after)
    levelled = ranked.withColumn("level", level)
    # The first source that is not limited sets the level of all after it.
    free = F.min(F.when(F.col("ratio") >= F.col("level"), F.struct("ratio", "level"))).over(everything)
    return levelled.withColumn("free", free["level"]).select(
        "source", "source_size",
        F.least("most", F.coalesce(F.col("weight") * F.col("free"), "most")).alias("target"))


def _positions(rows: DataFrame) -> DataFrame:
    """``rows`` with ``start``: words of the same source in the documents before.

    Documents are ordered by a hash of their id. Running totals are taken in
    ranges of that hash and then shifted by the total of the ranges before,
    so a large source is no single window; the result does not depend on how
    the input is partitioned.
    """
    order = F.xxhash64(F.lit("order"), "doc_id")
    rows = rows.withColumn("_h", order).withColumn("_range", F.shiftright("_h", 52))
    within = Window.partitionBy("source", "_range").orderBy("_h", "doc_id", "size", "row").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    ranges = rows.groupBy("source", "_range").agg(F.sum("size").alias("_sum"))
    earlier = Window.partitionBy("source").orderBy("_range").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    ranges = ranges.select(F.col("source").alias("_s"), F.col("_range").alias("_r"),
                           (F.sum("_sum").over(earlier) - F.col("_sum")).alias("_before"))
    own = rows.withColumn("_own", F.sum("size").over(within) - F.col("size"))
    return own.join(ranges, F.col("source").eqNullSafe(F.col("_s")) & (F.col("_range") == F.col("_r"))
                    ).withColumn("start", F.col("_own") + F.col("_before")).drop(
        "_h", "_range", "_s", "_r", "_own", "_before")


def _dealt(rows: DataFrame, *keys: str) -> DataFrame:
    """``rows`` over all shuffle partitions, however few they are: each is about to become many."""
    return rows.repartition(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys)


def draw_counts(targets: DataFrame, plan: MixPlan = MixPlan()) -> DataFrame:
    """``shard, source, n, first``: slots of each source in each output shard.

    Counts are a multinomial draw by systematic resampling: the shard's slots
    are equally spaced points with one random offset, and each falls into the
    source whose share of the unit interval holds it. The expected counts are
    the multinomial's, and a shard is never off by a whole slot, so small
    sources still meet their target. ``first`` is the number of slots the
    source had in earlier shards.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    upto = by_name.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    everything = by_name.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    shares = targets.filter("target > 0").select(
        "source", F.sum("target").over(upto).alias("high"),
        F.sum("target").over(everything).alias("all")).withColumn(
        "low", F.coalesce(F.lag("high").over(by_name), F.lit(0.0)))
    slots = F.ceil(F.col("all") / plan.block_words)
    shards = F.ceil(slots / plan.shard_slots)
    # One row per source becomes one per shard, then one per slot: deal them out first.
    drawn = _dealt(shares, "source").select("*", slots.alias("slots"), F.explode(
        F.sequence(F.lit(0).cast("bigint"), shards - 1)).alias("shard"))
    size = F.least(F.lit(plan.shard_slots), F.col("slots") - F.col("shard") * plan.shard_slots)
    offset = F.pmod(F.xxhash64(F.lit(plan.seed), "shard"), F.lit(1 << 30)) / F.lit(float(1 << 30))
    point = lambda edge: F.floor(size * F.col(edge) / F.col("all") + offset)
    drawn = drawn.select("shard", "source", (point("high") - point("low")).alias("n"))
    earlier = Window.partitionBy("source").orderBy("shard").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    return drawn.withColumn("first", F.sum("n").over(earlier) - F.col("n")).filter("n > 0")


def permuted(index: Column, size: Column, source: Column, seed: int) -> Column:
    """A pseudorandom permutation of 0..size-1, its own for every source.

    Multiplying by a prime above ``size`` and adding an offset, modulo
    ``size``, meets every index once.
    """
    primes = F.array(*[F.lit(p).cast("decimal(19,0)") for p in
                       (1000000000000037, 1414213562373113, 1618033988749901, 2236067977499803)])
    pick = F.xxhash64(F.lit(seed), source)
    factor = F.get(primes, F.pmod(pick, F.lit(4)).cast("int"))
    offset = F.pmod(F.xxhash64(pick), size)
    return F.pmod(index.cast("decimal(19,0)") * factor + offset, size.cast("decimal(19,0)")).cast("bigint")


def mix(docs: DataFrame, work: str, plan: MixPlan = MixPlan(),
        row: Column | None = None) -> tuple[DataFrame, DataFrame]:
    """The documents with their target, and the pieces of them that the mix takes.

    The first table has one row per row of ``docs``: ``row`` (its number),
    ``doc_id``, ``source``, ``size`` (words; 0 for null or empty text),
    ``source_size`` and ``target``. The second has ``row, begin, words,
    times``: words ``begin .. begin + words`` of the document stand ``times``
    times in the mix. Repeated rows count each; other columns of ``docs``
    are ignored. Reruns give the same mix. Rows are numbered here unless
    ``row`` is a number that they already carry.
    """
    row = F.monotonically_increasing_id() if row is None else row
    sized = stage(docs.select(row.alias("row"), "doc_id", "source",
                              count_words(F.col("text")).alias("size")), f"{work}/sizes")
    sizes = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = stage(source_targets(sizes, plan), f"{work}/targets")
    b = F.lit(plan.block_words)

    # Slots per block: a source with n slots goes n / blocks times over its blocks.
    blocks = targets.select(F.col("source").alias("_s"), F.ceil(F.col("source_size") / b).alias("_blocks"))
    drawn = draw_counts(targets, plan).join(blocks,
                                            F.col("source").eqNullSafe(F.col("_s")))
    slot = _dealt(drawn, "source", "shard").select("source", "_blocks", F.explode(
        F.sequence(F.col("first"), F.col("first") + F.col("n") - 1)).alias("slot"))
    slot = slot.filter(F.col("slot") < plan.max_passes * F.col("_blocks"))
    taken = slot.select("source", permuted(F.col("slot") % F.col("_blocks"), F.col("_blocks"),
                                           F.col("source"), plan.seed).alias("block")
                        ).groupBy("source", "block").agg(F.count("*").alias("times"))

    placed = _positions(sized).filter("size > 0")
    end = F.col("start") + F.col("size")
    parts = placed.select("row", "source", "start", "size", F.explode(
        F.sequence(F.floor(F.col("start") / b), F.floor((end - 1) / b))).alias("block"))
    low = F.greatest(F.col("start"), F.col("block") * b)
    high = F.least(end, (F.col("block") + 1) * b)
    parts = parts.select("row", "source", "block", (low - F.col("start")).alias("begin"),
                         (high - low).alias("words"))
    # There is a row per block of the mix, but its size is estimated from the few rows of the targets:
    # without the hint it may be broadcast, whole, through the driver.
    t = taken.select(F.col("source").alias("_s"), F.col("block").alias("_b"), "times").hint("merge")
    pieces = parts.join(t, (F.col("block") == F.col("_b")) & F.col("source").eqNullSafe(F.col("_s"))
                        ).select("row", "begin", "words", "times")
    t = targets.select(F.col("source").alias("_s"), "source_size", "target")
    return sized.join(t, F.col("source").eqNullSafe(F.col("_s"))).drop("_s"), pieces


def mixed_documents(docs: DataFrame, work: str, plan: MixPlan = MixPlan()) -> DataFrame:
    """The mix as documents, with the columns of ``docs``.

    A document used twice gives two rows with its id; one that is partly
    used keeps the words taken, in order and with the white space behind
    them. ``n_chars``, where present, follows the new text. Documents that
    the mix leaves out, and those without words, are gone.
    """
    numbered = stage(docs.select(whole_row(docs).alias("given"), F.monotonically_increasing_id().alias("_row")),
                     f"{work}/numbered")
    _, pieces = mix(numbered.select("_row", "given.doc_id", "given.source", "given.text"), work, plan, F.col("_row"))
    each = pieces.select("row", "begin", "words", F.explode(
        F.sequence(F.lit(1), F.col("times").cast("int"))).alias("pass"))
    taken = each.groupBy(F.col("row").alias("_taken_row"), "pass").agg(
        F.sum("words").alias("_taken"),
        F.sort_array(F.collect_list(F.struct("begin", "words"))).alias("_pieces")).drop("pass")
    # A word with the white space behind it.
    spaced = F.split(F.ltrim(F.col("given.text"), F.lit(WHITE_SPACE)), r"(?<=[ \t-\r])(?=[^ \t-\r])")
    part = let(spaced, lambda w: F.when(F.size(w) == F.col("_taken"), F.col("given.text")).otherwise(
        F.array_join(F.flatten(F.transform("_pieces", lambda p: F.slice(
            w, (p["begin"] + 1).cast("int"), p["words"].cast("int")))), "")))
    out = numbered.join(taken, F.col("_row") == F.col("_taken_row")).select("given", part.alias("part"))
    new = {"text": F.col("part"), "n_chars": F.length("part").cast("bigint")}
    return out.select(*[new.get(c, F.col("given").getField(c)).alias(c) for c in docs.columns])


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a 150% mix of all sources takes, and its source's target."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    sized, pieces = mix(docs, run_folder(spark, "source_mixture"))
    taken = pieces.groupBy("row").agg(F.sum(F.col("words") * F.col("times")).alias("taken"))
    return sized.join(taken, "row", "left").select(
        "doc_id", "size", "source_size", "target",
        F.coalesce("taken", F.lit(0).cast("bigint")).alias("taken"))
