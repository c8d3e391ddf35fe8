"""Personal data: fixed formats first, then identifiers found by their context.

E-mail addresses, IP addresses, payment cards and phone numbers have formats
of their own and are the seeds. The words in front of a seed are a lexical
pattern ("reach me at", "account number is"). Patterns and the identifiers that
follow them form a graph, which is scored in rounds: a pattern is trusted as
far as what follows it is known to be personal, an unknown identifier as far as its
best pattern. Trusted patterns then mark identifiers no format covers.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from profileflow.llm.text import whole_row
from profileflow.session import run_folder, stage

KINDS = ("email", "ip", "card", "phone", "id")

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
_DOTTED = re.compile(r"[0-9]+(?:\.[0-9]+)*")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_DIGITS = re.compile(r"[0-9]+")
_IDENTIFIER = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789_-")


@dataclass(frozen=True)
class PatternRules:
    """A pattern is the ``words`` words before an identifier.

    It is trusted if it introduces ``min_seeds`` different known entities or
    more and at least ``min_trust`` of all identifiers behind it are personal.
    Known are entities of fixed format and, from the next round on, identifiers
    that score ``min_trust``; so ``rounds`` bounds how far patterns lead to others.
    """

    words: int = 3
    min_seeds: int = 3
    min_trust: float = 0.8
    rounds: int = 3


def _luhn(digits: str) -> bool:
    total = sum(map(int, digits[-1::-2])) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def fixed_formats(text: str) -> list[tuple[int, int, int]]:
    """``start, kind, end`` of every entity with a fixed format; kind indexes :data:`KINDS`.

    Per kind, matches are leftmost and do not overlap; one whose numbers do
    not check out is dropped. Each search takes time linear in the text.
    """
    found, done, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            done = domain.end()
            found.append((start, 0, done))
        at = text.find("@", max(at + 1, done))
    for run in _DOTTED.finditer(text):
        if run[0].count(".") < 3:
            continue
        start, parts = run.start(), run[0].split(".")
        for i in range(0, len(parts) - 3, 4):
            four = parts[i:i + 4]
            end = start + sum(map(len, four)) + 3
            if all(len(p.lstrip("0")) <= 3 and int(p[-3:]) <= 255 for p in four):
                found.append((start, 1, end))
            start = end + 1
    for m in _CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 12 <= len(digits) <= 19 and _luhn(digits):
            found.append((m.start(), 2, m.end()))
    if "+" in text:
        for m in _PHONE.finditer(text):
            if 9 <= sum(map(str.isdigit, m[0])) <= 15:
                found.append((m.start(), 3, m.end()))
    return sorted(found)


def identifiers(text: str, known: list[tuple[int, int, int]]) -> list[tuple[int, int]]:
    """Spans of tokens of 6 to 64 characters with digits that no entity of ``known`` touches."""
    found, done, i = [], 0, 0
    by_start = sorted((s, e) for s, _, e in known)
    for m in _DIGITS.finditer(text):
        start, end = m.span()
        if start < done:
            continue
        while start > done and text[start - 1] in _IDENTIFIER:
            start -= 1
        while end < len(text) and text[end] in _IDENTIFIER:
            end += 1
        done = end
        while i < len(by_start) and by_start[i][1] <= start:
            i += 1
        if 6 <= end - start <= 64 and not (i < len(by_start) and by_start[i][0] < end):
            found.append((start, end))
    return found


def _pattern(text: str, start: int, words: int) -> str | None:
    """The ``words`` words before ``start``, lower-cased, digits masked; None if there are fewer."""
    before = text[max(0, start - 32 * words):start].lower().split()[-words:]
    return re.sub("[0-9]+", "0", " ".join(before)) if len(before) == words else None


def _examine(docs: DataFrame, rules: PatternRules) -> DataFrame:
    """Per row of ``docs``: its key, entities of fixed format, and identifiers with their pattern."""
    def examine(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            known, seen = [], []
            for text in batch["text"]:
                text = text or ""
                own = fixed_formats(text)
                known.append([{"start": s, "kind": k, "end": e} for s, k, e in own])
                spans = [(s, e, True) for s, _, e in own] + [(s, e, False) for s, e in identifiers(text, own)]
                seen.append([{"pattern": p, "value": text[s:e].lower(), "seed": seed, "start": s, "end": e}
                             for s, e, seed in spans if (p := _pattern(text, s, rules.words))])
            yield pd.DataFrame({"doc_id": batch["doc_id"], "digest": batch["digest"],
                                "known": known, "seen": seen})

    # Ids pass as text, since pandas would round large numbers beside a null.
    return docs.select(F.col("doc_id").cast("string"), F.xxhash64("text").alias("digest"), "text").mapInPandas(
        examine, "doc_id string, digest bigint, known array<struct<start:bigint,kind:int,end:bigint>>, "
                 "seen array<struct<pattern:string,value:string,seed:boolean,start:bigint,end:bigint>>").withColumn(
        "doc_id", F.col("doc_id").cast("bigint"))


def trusted_patterns(seen: DataFrame, work: str, rules: PatternRules = PatternRules()) -> DataFrame:
    """Patterns to trust, from ``pattern, value, seed`` rows, with their ``trust``.

    The graph has one edge per pattern and value, however often they meet.
    Every round first scores patterns, then values, and is written under
    ``work``.
    """
    edges = stage(seen.groupBy("pattern", "value").agg(F.max("seed").alias("seed")), f"{work}/edges")
    scored = edges.withColumn("score", F.col("seed").cast("double"))
    for i in range(rules.rounds):
        patterns = stage(scored.groupBy("pattern").agg(
            F.avg("score").alias("trust"), F.count_if(F.col("score") >= rules.min_trust).alias("known")
        ).filter((F.col("known") >= rules.min_seeds) & (F.col("trust") > 0)), f"{work}/patterns={i}")
        best = edges.filter(~F.col("seed")).join(patterns, "pattern").groupBy("value").agg(
            F.max("trust").alias("best"))
        scored = edges.join(best, "value", "left").select("pattern", "value", "seed", F.when(
            F.col("seed"), 1.0).otherwise(F.coalesce("best", F.lit(0.0))).alias("score"))
    return patterns.filter(F.col("trust") >= rules.min_trust).select("pattern", "trust")


def find_personal_data(docs: DataFrame, work: str, rules: PatternRules = PatternRules()) -> DataFrame:
    """``doc_id, digest, spans`` per row of ``docs``; digest is the hash of its text.

    ``spans`` lists ``start, kind, end`` in order, in code points, end
    exclusive; kind indexes :data:`KINDS`, of which the last are identifiers found by
    their context. Null and empty texts have none; repeated rows get a row each.
    """
    examined = stage(_examine(docs, rules).withColumn("row", F.monotonically_increasing_id()),
                     f"{work}/examined")
    seen = examined.select("row", F.explode("seen").alias("s")).select("row", "s.*")
    trusted = trusted_patterns(seen, work, rules)
    new = seen.filter(~F.col("seed")).join(trusted, "pattern").groupBy("row").agg(F.collect_set(F.struct(
        "start", F.lit(len(KINDS) - 1).alias("kind"), "end")).alias("new"))
    return examined.join(new, "row", "left").select("doc_id", "digest", F.sort_array(F.concat(
        "known", F.coalesce("new", F.array().cast(examined.schema["known"].dataType)))).alias("spans"))


def redact(docs: DataFrame, work: str, rules: PatternRules = PatternRules()) -> DataFrame:
    """``docs`` with every piece of personal data replaced by its kind in brackets.

    All rows and columns stay, whatever their names; ``n_chars``, where present, follows the new text.
    """
    found = find_personal_data(docs, work, rules).filter(F.size("spans") > 0).select(
        F.col("doc_id").alias("_id"), F.col("digest").alias("_digest"), F.col("spans").alias("_spans")
    ).dropDuplicates(["_id", "_digest"])

    @F.pandas_udf("string")
    def mask(texts: pd.Series, spans: pd.Series) -> pd.Series:
        out = []
        for text, own in zip(texts, spans):
            if own is not None:
                parts, done = [], 0
                for s in own:
                    if s["start"] >= done:
                        parts += [text[done:s["start"]], f"[{KINDS[s['kind']].upper()}]"]
                    done = max(done, s["end"])
                text = "".join([*parts, text[done:]])
            out.append(text)
        return pd.Series(out, dtype=object)

    rows = docs.select(whole_row(docs).alias("row"))
    joined = rows.join(found, F.col("row.doc_id").eqNullSafe(F.col("_id"))
                       & (F.xxhash64("row.text") == F.col("_digest")), "left")
    new = {"text": F.col("masked"), "n_chars": F.length("masked").cast("bigint")}
    return joined.select("row", mask("row.text", "_spans").alias("masked")).select(
        *[new.get(c, F.col("row").getField(c)).alias(c) for c in docs.columns])


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and positions of the personal data in every document."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    found = find_personal_data(docs, run_folder(spark, "personal_data"))
    kinds = F.array(*[F.lit(k) for k in KINDS])
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.get(kinds, s["kind"]), s["start"], s["end"])), ",")
    base = F.filter("spans", lambda s: s["kind"] < len(KINDS) - 1)
    counts = [F.size(F.filter("spans", lambda s: s["kind"] == i)).cast("bigint").alias(f"n_{kind}")
              for i, kind in enumerate(KINDS[:-1])]
    return found.select("doc_id", *counts, F.sha2(listed(base), 256).alias("base_sha256"),
                        listed("spans").alias("spans"))
