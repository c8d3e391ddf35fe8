"""Removal of word windows that an earlier document holds too.

Documents are dealt into parts. What repeats within a part is settled there. To find what repeats
across parts without sending every window around, each part first sends a count-min sketch of
its windows: one wide row of counters, stored as the list of those that are not zero.
The merged sketches may overestimate how many parts hold a window, but never underestimate
it. A second pass groups exactly only the windows estimated to lie in several parts.
Both passes answer each part with what concerns its own windows, so nothing is broadcast.

As the sketch is stored by its entries, making its row wider costs nothing; a second row would double it.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import compress

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from profileflow.llm.wordcodes import mix, word_codes

WINDOW = 13
PART_CHARS = 1 << 23
# Counters of a sketch per block; a block gathers the windows of about PARTS_PER_BLOCK parts.
COUNTERS = np.uint64(1 << 28)
PARTS_PER_BLOCK = 4
NO_ID = np.iinfo(np.int64).max


def _pack(ascending: np.ndarray) -> bytes:
    """Whole numbers as differences, byte by byte: small ones leave runs of zeros for the shuffle to compress."""
    return np.diff(ascending.astype(np.int64), prepend=0).view(np.uint8).reshape(-1, 8).T.tobytes()


def _unpack(packed: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(packed, np.uint8).reshape(8, -1).T).view(np.int64).ravel().cumsum()


@dataclass
class Part:
    """The documents of one part in order of their id, and the groups of equal windows in them.

    ``at`` numbers the windows by their first word. ``group`` gives each window's group; per group there are the
    two halves of its key, the first window and the smallest document id.
    """

    docs: pd.DataFrame
    texts: list[bytes]
    counts: np.ndarray
    owner: np.ndarray
    at: np.ndarray
    group: np.ndarray
    key: np.ndarray
    key2: np.ndarray
    first: np.ndarray
    least: np.ndarray

    @classmethod
    def of(cls, docs: pd.DataFrame, width: int) -> Part:
        number = [NO_ID if i is None else int(i) for i in docs["doc_id"]]
        docs = docs.assign(number=number).sort_values(["number", "text"], ignore_index=True)
        texts, ids = [t.encode() for t in docs["text"]], docs["number"].to_numpy(np.int64)
        codes, counts = word_codes(texts)
        ends = np.cumsum(counts)
        n = max(0, len(codes) - width + 1)
        key, key2 = np.zeros(n, np.uint64), np.zeros(n, np.uint64)
        for i in range(width):
            key = key * np.uint64(0x9E3779B97F4A7C15) + codes[i:i + n]
            key2 = key2 * np.uint64(0xD6E8FEB86659FD93) + codes[i:i + n]
        doc = np.repeat(np.arange(len(texts)), counts)[:n]
        at = np.flatnonzero(np.arange(n) + width <= ends[doc])
        key, key2, owner = mix(key[at]), mix(key2[at]) >> np.uint64(32), ids[doc[at]]
        order = np.argsort(key)
        key, key2 = key[order], key2[order]
        new = np.ones(len(at), bool)
        new[1:] = (key[1:] != key[:-1]) | (key2[1:] != key2[:-1])
        heads = np.flatnonzero(new)
        group = np.empty(len(at), np.int64)
        group[order] = np.cumsum(new) - 1
        least = np.minimum.reduceat(owner[order], heads) if len(heads) else owner
        first = np.minimum.reduceat(order, heads) if len(heads) else order
        return cls(docs, texts, counts, owner, at, group, key[heads], key2[heads], first, least)

    def counters(self, blocks: int) -> np.ndarray:
        """The counter of the sketch that each group of windows falls on; blocks follow each other."""
        return (self.key >> np.uint64(32)) % np.uint64(blocks) * COUNTERS + self.key % COUNTERS


def _by_block(counters: np.ndarray, blocks: int) -> Iterator[tuple[int, slice]]:
    """The blocks that ascending ``counters`` fall in, and where."""
    edges = np.searchsorted(counters, np.arange(blocks + 1, dtype=np.uint64) * COUNTERS)
    for block in np.flatnonzero(np.diff(edges)).tolist():
        yield block, slice(edges[block], edges[block + 1])


def _answers(rows: pd.DataFrame, sizes: list[int], concerned: np.ndarray, values: np.ndarray) -> pd.DataFrame:
    """One row per part: those of its ``values`` that are ``concerned``."""
    edges = np.cumsum([0, *sizes])
    packed = [_pack(values[i:j][concerned[i:j]]) for i, j in zip(edges, edges[1:])]
    return pd.DataFrame({"part": rows["part"], "found": packed})[[len(p) > 0 for p in packed]]


def _estimate(rows: pd.DataFrame) -> pd.DataFrame:
    """Merge one block of all sketches; answer each part with its counters above one."""
    own = [_unpack(c) for c in rows["counters"]]
    counters = np.concatenate(own)
    _, which, times = np.unique(counters, return_inverse=True, return_counts=True)
    return _answers(rows, list(map(len, own)), times[which] > 1, counters)


def _compare(rows: pd.DataFrame) -> pd.DataFrame:
    """Group windows of many parts by their keys; answer each part with those that a smaller id holds."""
    at = [_unpack(a) for a in rows["at"]]
    owner = np.concatenate([_unpack(o) for o in rows["owner"]])
    key, key2 = (np.frombuffer(b"".join(rows[c]), t) for c, t in (("key", "<u8"), ("key2", "<u4")))
    order = np.lexsort((key2, key))
    new = np.ones(len(order), bool)
    new[1:] = (np.diff(key[order]) != 0) | (np.diff(key2[order]) != 0)
    least = np.minimum.reduceat(owner[order], np.flatnonzero(new))
    beaten = np.empty(len(order), bool)
    beaten[order] = owner[order] > least[np.cumsum(new) - 1]
    return _answers(rows, list(map(len, at)), beaten, np.concatenate(at))


def remove_repeats(docs: DataFrame, width: int = WINDOW) -> DataFrame:
    """``doc_id, text, n_words, n_removed``: texts without the windows that a document of smaller id holds.

    A window is ``width`` neighbouring words of one text. Every word that such a repeated window covers is
    removed; the others are joined by one space. Windows are judged on the given texts, not on what is left of
    them. Null texts have no words. Null ids count as the largest, and equal ones leave each other alone, so of
    repeated rows all stay. Other columns are not kept.
    """
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    chars = rows.agg(F.sum(F.length("text"))).first()[0] or 0
    # Larger parts for very large corpora, as each part sends something to each block.
    parts = 1 + int(chars / max(PART_CHARS, math.sqrt(25 * chars)))
    blocks = 1 + parts // PARTS_PER_BLOCK
    part = F.pmod(F.xxhash64(F.coalesce("doc_id", F.xxhash64("text"))), F.lit(parts)).cast("int")
    # The same exchange serves all three passes. Ids are text there, since pandas would round large numbers beside a null.
    dealt = rows.select(F.col("doc_id").cast("string"), "text", part.alias("part")).repartition("part")

    def sketch(docs: pd.DataFrame) -> pd.DataFrame:
        counters = np.unique(Part.of(docs, width).counters(blocks))
        return pd.DataFrame([(b, docs["part"].iloc[0], _pack(counters[own]))
                             for b, own in _by_block(counters, blocks)], columns=["block", "part", "counters"])

    def candidates(docs: pd.DataFrame, found: pd.DataFrame) -> pd.DataFrame:
        columns = ["block", "part", "key", "key2", "owner", "at"]
        if docs.empty or found.empty:
            return pd.DataFrame([], columns=columns)
        part = Part.of(docs, width)
        counters = part.counters(blocks)
        some = np.flatnonzero(np.isin(counters, np.concatenate([_unpack(f) for f in found["found"]]).astype(np.uint64)))
        # By block, and in each by place, so that places and ids ascend.
        some = some[np.lexsort((part.first[some], counters[some] // COUNTERS))]
        return pd.DataFrame([
            (b, docs["part"].iloc[0], part.key[i].astype("<u8").tobytes(), part.key2[i].astype("<u4").tobytes(),
             _pack(part.least[i]), _pack(part.first[i]))
            for b, own in _by_block(counters[some] // COUNTERS * COUNTERS, blocks) for i in [some[own]]], columns=columns)

    def remove(docs: pd.DataFrame, found: pd.DataFrame) -> pd.DataFrame:
        if docs.empty:
            return pd.DataFrame([], columns=["doc_id", "text", "n_words", "n_removed"])
        part = Part.of(docs, width)
        beaten = np.zeros(len(part.key), bool)
        for f in found["found"]:
            beaten[part.group[_unpack(f)]] = True
        again = part.at[beaten[part.group] | (part.owner > part.least[part.group])]
        change = np.zeros(part.counts.sum() + 1, np.int64)
        change[again] += 1
        np.add.at(change, again + width, -1)
        keep, end, out = np.cumsum(change) == 0, np.cumsum(part.counts), []
        for text, n, e in zip(part.texts, part.counts.tolist(), end.tolist()):
            words, own = text.split(), keep[e - n:e]
            left = int(own.sum())
            out.append((b" ".join(words if left == n else compress(words, own.tolist())).decode(), n, n - left))
        result = pd.DataFrame(out, columns=["text", "n_words", "n_removed"])
        result.insert(0, "doc_id", part.docs["doc_id"].array)
        return result

    repeated = dealt.groupBy("part").applyInPandas(sketch, "block int, part int, counters binary").groupBy(
        "block").applyInPandas(_estimate, "part int, found binary")
    beaten = dealt.groupBy("part").cogroup(repeated.groupBy("part")).applyInPandas(
        candidates, "block int, part int, key binary, key2 binary, owner binary, at binary").groupBy(
        "block").applyInPandas(_compare, "part int, found binary")
    return dealt.groupBy("part").cogroup(beaten.groupBy("part")).applyInPandas(
        remove, "doc_id string, text string, n_words bigint, n_removed bigint").withColumn(
        "doc_id", F.col("doc_id").cast("bigint"))


def without_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's words that are left without passages of 13 words an earlier document holds."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return remove_repeats(docs).select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
