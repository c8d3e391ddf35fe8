"""Quality rules from how often lines recur across the documents of a host.

Navigation bars, cookie notices and footers repeat on many documents of one
host. Each line is normalised (ASCII letters lower-cased, digits masked, white space
collapsed) and hashed; a line found in too many different documents of its
host is boilerplate and is removed, and a document that loses most of its
words that way is rejected. Exact copies of a text count as one document, so
a page mirrored many times is not mistaken for boilerplate.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from profileflow.llm.text import ascii_lower, let, window_hashes, words
from profileflow.session import run_folder, stage

SYMBOLS = "[#*$%&|<>]"
REPEAT_WINDOW = 8


@dataclass(frozen=True)
class LineLimits:
    """When a line is boilerplate and when a document is depleted.

    A line is boilerplate if it stands in over ``min_documents`` different
    documents of its host. The more documents a host has, the more of them share a line by
    chance: beyond ``host_documents`` the limit grows with the fourth root of their number.
    A document is depleted if boilerplate held over ``max_removed`` of its words.
    """

    min_documents: int = 20
    host_documents: int = 400
    max_removed: float = 0.7


def _lines(text: Column) -> Column:
    """The lines of ``text`` that hold a word."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), "\n"),
                    lambda line: F.trim(line, F.lit(" \t\x0b\f\r")) != "")


def line_hash(line: Column) -> Column:
    """Hash of a line's normalised form: ASCII lower case, digits as 0, single spaces."""
    tidy = F.regexp_replace(F.trim(ascii_lower(line), F.lit(" \t\x0b\f\r")), r"[ \t-\r]+", " ")
    return F.xxhash64(F.regexp_replace(tidy, "[0-9]+", "0"))


def repeated_window_words(tokens: Column, width: int = REPEAT_WINDOW) -> Column:
    """Words inside windows of ``width`` words that occur twice or more in ``tokens``."""
    def covered(hashes: Column) -> Column:
        by_hash = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

        def starts(s: Column) -> Column:
            same = lambda x, k: F.coalesce(x["h"] == F.get(s, k)["h"], F.lit(False))
            return F.sort_array(F.transform(
                F.filter(s, lambda x, k: same(x, k - 1) | same(x, k + 1)), lambda x: x["i"]))

        def total(p: Column) -> Column:
            reach = F.transform(p, lambda x, k: F.least(F.coalesce(F.get(p, k + 1) - x, F.lit(width)),
                                                        F.lit(width)))
            return F.aggregate(reach, F.lit(0), lambda a, b: a + b)

        return let(let(by_hash, starts), total)

    return let(window_hashes(tokens, width), lambda h: F.when(
        F.size(F.array_distinct(h)) == F.size(h), F.lit(0)).otherwise(covered(h))).cast("bigint")


def text_statistics(text: Column) -> Column:
    """Struct of n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words.

    A null text counts as empty: all five are zero.
    """
    whole = F.coalesce(text, F.lit(""))
    counts = let(words(text), lambda w: F.struct(
        F.size(w).cast("bigint").alias("n_words"),
        F.length(F.array_join(w, "")).cast("bigint").alias("word_chars"),
        repeated_window_words(w).alias("n_repeat_words")))
    symbols = F.length(whole) - F.length(F.regexp_replace(whole, SYMBOLS, ""))
    dup_lines = let(_lines(text), lambda x: F.size(x) - F.size(F.array_distinct(x)))
    return let(counts, lambda c: F.struct(
        c["n_words"].alias("n_words"), c["word_chars"].alias("word_chars"),
        symbols.cast("bigint").alias("n_symbols"), dup_lines.cast("bigint").alias("n_dup_lines"),
        c["n_repeat_words"].alias("n_repeat_words")))


def boilerplate_lines(lines: DataFrame, limits: LineLimits = LineLimits()) -> DataFrame:
    """Distinct ``host, line`` above the limits, from ``host, line, document`` rows.

    Hosts compare null-safe: documents without a host form one host. Both
    counts are pre-aggregated, so one very common line or host is no hot spot.
    """
    seen = lines.select("host", "line", "document").distinct()
    per_line = seen.groupBy("host", "line").agg(F.count("*").alias("n"))
    hosts = (lines.select("host", "document").distinct()
             .groupBy("host").agg(F.count("*").alias("n_host")))
    above = per_line.filter(F.col("n") > limits.min_documents).alias("l").join(
        hosts.alias("h"), F.col("l.host").eqNullSafe(F.col("h.host")))
    grown = F.pow(F.greatest(F.lit(1.0), F.col("n_host") / limits.host_documents), 0.25)
    return above.filter(F.col("n") > limits.min_documents * grown).select("l.host", "l.line")


def judge_documents(docs: DataFrame, work: str, limits: LineLimits = LineLimits(),
                    host: str = "source") -> DataFrame:
    """One row per row of ``docs``: its statistics, lines removed and verdict.

    Columns: ``doc_id``, those of :func:`text_statistics`, ``n_common_lines``,
    ``n_removed_words`` and ``depleted``. Null or empty texts have no lines
    and are never depleted; repeated rows are each judged; other columns of
    ``docs`` are ignored. Statistics and line hashes are staged under
    ``work``, so the texts are read and split once.
    """
    per_line = F.transform(_lines(F.col("text")), lambda x: F.struct(
        line_hash(x).alias("line"), F.size(words(x)).alias("n")))
    staged = stage(docs.select(
        F.monotonically_increasing_id().alias("row"), "doc_id", F.col(host).alias("host"),
        F.xxhash64("text").alias("document"), text_statistics(F.col("text")).alias("stats"),
        per_line.alias("lines")), f"{work}/statistics")
    lines = staged.select("row", "host", "document", F.explode("lines").alias("x")).select(
        "row", "host", "document", F.col("x.line").alias("line"), F.col("x.n").alias("n"))
    common = boilerplate_lines(lines, limits)
    hit = lines.alias("a").join(common.alias("b"), (F.col("a.line") == F.col("b.line"))
                                & F.col("a.host").eqNullSafe(F.col("b.host")))
    removed = hit.groupBy("a.row").agg(F.count("*").alias("n_common_lines"),
                                       F.sum("a.n").alias("n_removed_words"))
    zero = F.lit(0).cast("bigint")
    out = staged.join(removed, "row", "left").select(
        "doc_id", "stats.*", F.coalesce("n_common_lines", zero).alias("n_common_lines"),
        F.coalesce("n_removed_words", zero).alias("n_removed_words"))
    return out.withColumn("depleted",
                          F.col("n_removed_words") > limits.max_removed * F.col("n_words"))


def remove_lines(docs: DataFrame, common: DataFrame, work: str, host: str = "source") -> DataFrame:
    """``docs`` with the boilerplate lines of their host cut from ``text``.

    Lines are rejoined in order with line feeds; a text of which nothing is
    left becomes empty, a null text stays null. ``common`` is the result of
    :func:`boilerplate_lines`; the numbered rows are staged under ``work``.
    """
    keyed = stage(docs.withColumn("_row", F.monotonically_increasing_id()), f"{work}/numbered")
    lines = keyed.select("_row", F.col(host).alias("_host"),
                         F.posexplode(F.split("text", "\n")).alias("_at", "_line"))
    kept = lines.join(common, (line_hash(F.col("_line")) == common["line"])
                      & F.col("_host").eqNullSafe(common["host"]), "left_anti")
    texts = kept.groupBy("_row").agg(F.sort_array(F.collect_list(F.struct("_at", "_line"))).alias("_kept"))
    text = F.array_join(F.transform("_kept", lambda x: x["_line"]), "\n")
    joined = keyed.join(texts, "_row", "left")
    return joined.withColumn("text", F.when(F.col("text").isNotNull(), F.coalesce(text, F.lit("")))
                             ).select(*docs.columns)


def line_frequency_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text statistics and keep-or-drop verdict for every document.

    Documents under 20 words, or with over 30% of their words in repeated
    8-word windows, fail outright; the rest go if boilerplate lines of their
    source held most of their words.
    """
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    judged = judge_documents(docs, run_folder(spark, "line_frequency"))
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"), (~failed & ~F.col("depleted")).alias("kept"),
        "n_common_lines", "n_removed_words")
