"""License scans by diagonal voting.

Licence phrases and notices are templates: word sequences with a label. All
runs of k words of a document are hashed and joined to the positions where a
template has the same run. Hits of one template lie on a diagonal (document
position minus template position); a diagonal collects votes, diagonals that
lie next to each other (a word added or left out) are merged, and a span is
reported only if its hits cover enough of the template word for word.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from profileflow.llm.text import ascii_lower, let, pieces

# Anything in ASCII that is no digit and no lower-case letter separates words.
SEPARATORS = "".join(map(chr, [*range(0x30), *range(0x3A, 0x61), *range(0x7B, 0x80)]))
SEPARATOR_RUN = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"

PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

# Wording of common public licences and their usual notices, with SPDX-like labels.
NOTICES = {
    "mit-text": """permission is hereby granted free of charge to any person obtaining a copy of this
        software and associated documentation files the software to deal in the software without
        restriction including without limitation the rights to use copy modify merge publish
        distribute sublicense and or sell copies of the software""",
    "apache-2.0": "licensed under the apache license version 2 0",
    "gpl-3.0": "licensed under the gnu general public license version 3",
    "gpl-2.0": "licensed under the gnu general public license version 2",
    "gpl-notice": """this program is free software you can redistribute it and or modify it under the terms
        of the gnu general public license as published by the free software foundation""",
    "lgpl": "under the terms of the gnu lesser general public license",
    "mpl-2.0": "this source code form is subject to the terms of the mozilla public license v 2 0",
    "bsd": """redistribution and use in source and binary forms with or without modification are
        permitted provided that the following conditions are met""",
    "isc": """permission to use copy modify and or distribute this software for any purpose with or
        without fee is hereby granted""",
    "cc-by-4.0": "licensed under cc by 4 0",
    "cc-by-sa-4.0": "licensed under cc by sa 4 0",
    "cc-by-nc-4.0": "licensed under cc by nc 4 0",
    "cc-by-4.0-notice": "licensed under a creative commons attribution 4 0 international license",
}


@dataclass(frozen=True)
class VotingRules:
    """Runs of ``phrase_run`` words find phrases, runs of ``notice_run`` words notices.

    Diagonals of one notice at most ``gap`` apart are merged; a notice needs
    ``coverage`` of its words covered by hits.
    """

    phrase_run: int = 2
    notice_run: int = 4
    gap: int = 2
    coverage: float = 0.8


def _template_runs(spark: SparkSession, templates: list[tuple[str, str, bool]], run: int) -> DataFrame:
    """``hash, template, at, word, length``: every run of ``run`` words of the templates."""
    rows = []
    for number, (words, label, whole) in enumerate(templates):
        tokens = re.findall(r"[0-9a-z]+", words)
        if len(tokens) < run:
            raise ValueError(f"template {words!r} has fewer than {run} words")
        rows += [(number, label, whole, at, len(tokens), tokens[at:at + run])
                 for at in range(len(tokens) - run + 1)]
    table = spark.createDataFrame(
        rows, "template int, label string, whole boolean, at int, length int, run array<string>")
    return table.select(F.xxhash64("run").alias("hash"), F.struct(
        "template", "label", "whole", "at", "length", F.col("run")[0].alias("word")).alias("hit"))


def scan(docs: DataFrame, phrases: dict[str, str] = PHRASES, notices: dict[str, str] = NOTICES,
         rules: VotingRules = VotingRules()) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``n_words`` and ``spans``.

    ``spans`` lists structs of ``first`` and ``last`` word (from 0), ``label``,
    ``phrase`` (true for a phrase, which must match word for word) and
    ``share`` of the template covered. Null and empty texts have no words
    and no spans. Templates are few and fixed, so they are broadcast; only hits
    and one row per document are shuffled.
    """
    spark = docs.sparkSession
    short = _template_runs(spark, [(p, label, True) for p, label in phrases.items()], rules.phrase_run)
    long = _template_runs(spark, [(n, label, False) for label, n in notices.items()], rules.notice_run)
    tokens = pieces(ascii_lower(F.col("text")), SEPARATOR_RUN, SEPARATORS)
    # One element per word and one behind the last, which stands for the document.
    runs = let(tokens, lambda w: F.transform(F.sequence(F.lit(1), F.size(w) + 1), lambda i: F.struct(
        F.get(w, i - 1).alias("word"),
        F.when(i + (rules.phrase_run - 1) <= F.size(w),
               F.xxhash64(F.slice(w, i, rules.phrase_run))).alias("short"),
        F.when(i + (rules.notice_run - 1) <= F.size(w),
               F.xxhash64(F.slice(w, i, rules.notice_run))).alias("long"))))
    # Rows are numbered below the explode, else its output rows would be.
    at = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text").select(
        "row", "doc_id", F.posexplode(runs).alias("pos", "run"))
    at = at.select("row", "doc_id", "pos", "run.*")
    short, long = (F.broadcast(t.groupBy("hash").agg(F.collect_list("hit").alias(name))
                               .withColumnRenamed("hash", "_" + name))
                   for t, name in ((short, "phrase_hits"), (long, "notice_hits")))
    met = at.join(short, F.col("short") == F.col("_phrase_hits"), "left").join(
        long, F.col("long") == F.col("_notice_hits"), "left")
    met = met.filter(F.col("word").isNull() | F.col("phrase_hits").isNotNull()
                     | F.col("notice_hits").isNotNull())
    none = F.array().cast(met.schema["phrase_hits"].dataType)
    hits = met.select("row", "doc_id", "pos", "word", F.explode_outer(F.concat(
        F.coalesce("phrase_hits", none), F.coalesce("notice_hits", none))).alias("hit"))
    hits = hits.filter(F.col("word").isNull() | (F.col("word") == F.col("hit.word")))
    # Votes per diagonal; the row of the document itself has no template.
    size = F.when(F.col("hit.whole"), rules.phrase_run).otherwise(rules.notice_run)
    diagonals = hits.groupBy("row", "doc_id", "hit.template", "hit.label", "hit.whole", "hit.length",
                             (F.col("pos") - F.coalesce("hit.at", F.lit(0))).alias("diagonal"),
                             size.alias("run")).agg(
        F.count("*").alias("votes"), F.min("hit.at").alias("first_at"), F.max("hit.at").alias("last_at"))
    one = Window.partitionBy("row", "template").orderBy("diagonal")
    apart = F.col("diagonal") - F.lag("diagonal").over(one)
    new = F.when(F.col("whole") | apart.isNull() | (apart > rules.gap), 1).otherwise(0)
    merged = diagonals.withColumn("group", F.sum(new).over(one)).groupBy(
        "row", "doc_id", "template", "label", "whole", "length", "group").agg(
        F.min(F.col("diagonal") + F.col("first_at")).alias("first"),
        F.max(F.col("diagonal") + F.col("last_at") + F.col("run") - 1).alias("last"),
        F.max("diagonal").alias("end"),
        # Words covered: runs on one diagonal overlap, so votes + run - 1 if they are neighbours.
        F.sum(F.least(F.col("votes") + F.col("run") - 1, F.col("last_at") - F.col("first_at") + F.col("run"))
              ).alias("covered"))
    share = F.least(F.lit(1.0), F.col("covered") / F.col("length"))
    good = F.when(F.col("whole"), F.col("covered") == F.col("length")).otherwise(share >= rules.coverage)
    span = F.when(F.col("template").isNotNull() & good, F.struct(
        F.col("first").cast("bigint").alias("first"), F.col("last").cast("bigint").alias("last"),
        "label", F.col("whole").alias("phrase"), share.alias("share")))
    return merged.groupBy("row", "doc_id").agg(
        F.max(F.when(F.col("template").isNull(), F.col("end"))).cast("bigint").alias("n_words"),
        F.sort_array(F.collect_list(span)).alias("spans")).drop("row")


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence phrases and notices in every document, with a score from 0 to 1.

    The score is the largest covered share of any template; a phrase alone
    gives 1.
    """
    found = scan(spark.read.parquet(f"{data_dir}/documents.parquet"))
    base = F.filter("spans", lambda s: s["phrase"])
    labels = lambda spans: F.array_join(F.array_sort(F.array_distinct(
        F.transform(spans, lambda s: s["label"]))), ",")
    return found.select(
        "doc_id", "n_words", F.size(base).cast("bigint").alias("n_base"),
        F.array_min(F.transform(base, lambda s: s["first"])).alias("first_word"),
        F.array_max(F.transform(base, lambda s: s["first"])).alias("last_word"),
        labels(base).alias("base_labels"), labels(F.col("spans")).alias("labels"),
        F.coalesce(F.array_max(F.transform("spans", lambda s: s["share"])), F.lit(0.0)).alias("score"))
