"""Mixture-controlled packing of token streams into fixed-length windows.

Every source is a queue of tokens. Deficit round-robin serves the queue that
is furthest behind its share, one token at a time, so every window of the
output holds the sources in their target proportions. What a queue is owed
after any number of tokens follows from the shares alone (its j-th token is
due at (j + 1/2) / share), so deficits carry across windows and partitions
without tasks handing anything on: each task works out the windows its documents fall
into, cuts the documents there and knows their place.
"""

from __future__ import annotations

import json
import os
import re
import unicodedata
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from profileflow.session import run_folder, stage

WINDOW = 2048
MAX_QUEUES = 64
END_OF_DOCUMENT = 1
STEP_WINDOWS = 16_384
STEP_ROWS = 256
STEP_CHARS = 1 << 19
WHITE_SPACE = re.compile(r"[ \t-\r]")
LONG_PIECE = re.compile(r"[^ \t-\r]{500}")


def _steps(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The batches in steps of few rows, so that a worker holds the results of few documents."""
    for batch in batches:
        for i in range(0, len(batch), STEP_ROWS):
            yield batch.iloc[i:i + STEP_ROWS]


@lru_cache(maxsize=1)
def _kinds() -> np.ndarray:
    """For every code point: 0 white space, 1 letter, 2 number, 3 anything else."""
    def kind(code: int) -> int:
        char = chr(code)
        # Python alone takes the four separators from U+001C on for white space.
        if char.isspace() and not 28 <= code < 32:
            return 0
        return {"L": 1, "N": 2}.get(unicodedata.category(char)[0], 3)

    return np.fromiter(map(kind, range(0x110000)), np.uint8, 0x110000)


def spaced(text: str) -> str:
    """``text`` in lower case as its pieces, each with one space behind it.

    Pieces are runs of letters, single numbers, runs of other marks, and a
    few English endings with their apostrophe.
    """
    if not text.isascii():
        # Every sigma gets the same lower case, wherever it stands.
        text = unicodedata.normalize("NFC", text).replace("\u03a3", "\u03c3")
    chars = np.frombuffer((text.lower() + "\n\n\n").encode("utf-32-le", "surrogatepass"), "<u4")
    kinds = _kinds()[chars]
    ends = (kinds[:-1] != kinds[1:]) | (kinds[:-1] == 2)
    quotes = np.flatnonzero(chars[:-3] == ord("'"))
    quotes = quotes[(quotes == 0) | (kinds[quotes - 1] != 3)]
    if len(quotes):
        first, second = chars[quotes + 1], chars[quotes + 2]
        for ending in ("s", "t", "m", "d", "re", "ve", "ll"):
            own = first == ord(ending[0])
            if len(ending) == 2:
                own &= second == ord(ending[1])
            ends[quotes[own]] = False
            ends[quotes[own] + len(ending)] = True
    keep = kinds[:-1] != 0
    ends &= keep
    behind = np.cumsum(keep.astype(np.int64) + ends)
    out = np.full(int(behind[-1]), ord(" "), "<u4")
    out[(behind - 1 - ends)[keep]] = chars[:-1][keep]
    return out.tobytes().decode("utf-32-le", "surrogatepass")


class Encoder:
    """Token ids of texts for a byte-pair tokenizer that drops white space and ignores case.

    Pieces of text (:func:`spaced`) are encoded by the vocabulary's ranks, which
    takes equally long for words seen before and new ones and keeps nothing in memory. Texts
    that hold special tokens or an extremely long piece are left to the tokenizer itself.
    """

    def __init__(self, tokenizer_file: str):
        import tiktoken
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        settings = json.loads(self.tokenizer.to_str())
        self.special = [t["content"] for t in settings["added_tokens"]]
        # Byte-level vocabularies write printable bytes as themselves, the rest from U+0100 on.
        printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
        other = sorted(set(range(256)).difference(printable))
        byte = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(other)}
        # Pairs merge by rank, which here is the id. The space behind a piece stands for its
        # end: it joins the last byte before anything else merges.
        suffix, ranks = settings["model"]["end_of_word_suffix"], {}
        for token, number in settings["model"]["vocab"].items():
            ranks[bytes(byte[c] for c in token.removesuffix(suffix)) + b" " * token.endswith(suffix)] = number
        self.ranks = tiktoken.Encoding("pieces", pat_str="[^ ]+ ", mergeable_ranks=ranks, special_tokens={})

    def encode(self, text: str) -> bytes:
        """The ids of ``text`` as little-endian unsigned 32-bit numbers."""
        if any(token in text for token in self.special) or LONG_PIECE.search(text):
            return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
        # White space always ends a piece, so long texts are encoded in steps.
        out, at = [], 0
        while at < len(text):
            space = WHITE_SPACE.search(text, at + STEP_CHARS)
            end = space.end() if space else len(text)
            out.append(self.ranks.encode_to_numpy(spaced(text[at:end])).astype("<u4").tobytes())
            at = end
        return b"".join(out)


@lru_cache(maxsize=1)
def _encoder(tokenizer_file: str) -> Encoder:
    """Kept while a worker process tokenizes, which may be many tasks."""
    return Encoder(tokenizer_file)


def served(tokens: np.ndarray, lengths: np.ndarray, shares: np.ndarray) -> np.ndarray:
    """Tokens taken from every queue once ``tokens`` have been taken in total.

    One row per entry of ``tokens``, one column per queue of ``lengths``
    tokens. The tokens taken are those due first; ties go to the first queue.
    """
    low, high = np.zeros(len(tokens)), np.full(len(tokens), (lengths / shares).max() + 1)
    count = lambda due: np.minimum(lengths, np.floor(due[:, None] * shares + 0.5)).astype(np.int64)
    # The same steps for the same queues, so that all tasks agree on every window.
    for _ in range(int(np.log2(high[:1].sum() * shares.max() + 1)) + 3):
        middle = (low + high) / 2
        over = count(middle).sum(axis=1) >= tokens
        high, low = np.where(over, middle, high), np.where(over, low, middle)
    taken = count(low)
    # A few tokens due at the same moment are left: take them one by one.
    while (short := np.flatnonzero(taken.sum(axis=1) < tokens)).size:
        due = np.where(taken[short] < lengths, (taken[short] + 0.5) / shares, np.inf)
        taken[short, due.argmin(axis=1)] += 1
    return taken


class Schedule:
    """Where each queue's tokens go, for queues of ``lengths`` tokens."""

    def __init__(self, lengths: np.ndarray, shares: np.ndarray, window: int):
        self.lengths, self.shares, self.window = lengths, shares, window
        self.total = int(lengths.sum())

    def _near(self, queue: np.ndarray, place: np.ndarray, slack: int) -> np.ndarray:
        """Window of the token at ``place`` of each queue, if ``slack`` more tokens came before it."""
        due = (place + 0.5) / self.shares[queue]
        served_by_then = sum(np.minimum(n, np.floor(due * share + 0.5))
                             for n, share in zip(self.lengths, self.shares)).astype(np.int64)
        return (served_by_then + slack).clip(0, self.total - 1) // self.window

    def cut(self, queue: np.ndarray, start: np.ndarray, length: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
        """The pieces of documents that lie at ``start`` of their queues, in order.

        Yields arrays: number of the document, begin in it, length, window and offset there.
        """
        # Tokens due at one moment are served in some order: look that far around.
        slack = 2 * len(self.lengths) + 2
        first, last = self._near(queue, start, -slack), self._near(queue, start + length - 1, slack)
        upto = np.cumsum(last - first + 1)
        for at in range(0, int(upto[-1]), STEP_WINDOWS):
            k = np.arange(at, min(at + STEP_WINDOWS, int(upto[-1])))
            doc = np.searchsorted(upto, k, side="right")
            number, own = last[doc] - (upto[doc] - 1 - k), (np.arange(len(k)), queue[doc])
            edges, where = np.unique(np.concatenate((number, number + 1)), return_inverse=True)
            taken = served(np.minimum(edges * self.window, self.total), self.lengths, self.shares)
            before, after = taken[where[:len(k)]], taken[where[len(k):]]
            begin = np.maximum(before[own], start[doc])
            size = np.minimum(after[own], (start + length)[doc]) - begin
            offset = ((after - before).cumsum(axis=1) - after)[own] + begin
            keep = size > 0
            yield tuple(column[keep] for column in (doc, begin - start[doc], size, number, offset))


def _narrow(ids: bytes) -> bytes:
    """32-bit numbers as 16-bit ones if they all fit, as those of most vocabularies do."""
    numbers = np.frombuffer(ids, "<u4")
    return ids if len(ids) and numbers.max() >> 16 else numbers.astype("<u2").tobytes()


def _wide(ids: bytes, tokens: int) -> bytes:
    """The 32-bit numbers that :func:`_narrow` was given."""
    return ids if len(ids) == 4 * tokens else np.frombuffer(ids, "<u2").astype("<u4").tobytes()


def tokenize(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """``doc_id, source, part, place, tokens, ids`` per row of ``docs``.

    ``ids`` are the token ids as little-endian unsigned numbers of 16 bits, or of 32 if one needs them, with
    the end-of-document id behind them; ``part`` numbers the task and
    ``place`` the row in it. Null texts count as empty.
    """
    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # one task runs per core already
        encoder, place = _encoder(tokenizer_file), 0
        part = TaskContext.get().partitionId()
        end = np.array([END_OF_DOCUMENT], "<u4").tobytes()
        for batch in _steps(batches):
            out = [encoder.encode(text or "") + end for text in batch["text"]]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "source": batch["source"], "part": part,
                                "place": range(place, place + len(out)),
                                "tokens": [len(x) // 4 for x in out], "ids": list(map(_narrow, out))})
            place += len(out)

    # Ids pass as text, since pandas would round large numbers beside a null.
    return docs.select(F.col("doc_id").cast("string"), "source", "text").mapInPandas(
        encode, "doc_id string, source string, part int, place bigint, tokens bigint, ids binary")


def _with_start(rows: DataFrame, queue: str, step: str, order: list[str]) -> DataFrame:
    """``rows`` with ``start``, the tokens before each in its ``queue``: totals per step, then within each."""
    totals = rows.groupBy(queue, step).agg(F.sum("tokens").alias("_n"))
    earlier = Window.partitionBy(queue).orderBy(step).rowsBetween(Window.unboundedPreceding, 0)
    totals = totals.select(F.col(queue).alias("_of"), F.col(step).alias("_step"),
                           (F.sum("_n").over(earlier) - F.col("_n")).alias("_before"))
    within = Window.partitionBy(queue, step).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    return rows.withColumn("_own", F.sum("tokens").over(within) - F.col("tokens")).join(
        totals, F.col(queue).eqNullSafe(F.col("_of")) & (F.col(step) == F.col("_step"))).withColumn(
        "start", F.col("_own") + F.col("_before")).drop("_of", "_step", "_before", "_own")


def _by_due_position(small: DataFrame, sums: DataFrame, weights: dict[str | None, float],
                     total: float | None) -> DataFrame:
    """``small`` with ``due``, when a queue of its source alone would serve it, and ``step``, its range of that.

    Shares are the sources' lengths ``n`` in ``sums``, or ``weights`` of ``total`` tokens if given.
    """
    share = sums.select(F.col("source").alias("_source"), F.col("n").cast("double").alias("_share"))
    if total is not None:
        given = small.sparkSession.createDataFrame(
            [(s, float(w)) for s, w in weights.items()], "_name string, _weight double")
        share = share.join(given, F.col("_source").eqNullSafe(F.col("_name")), "left").select(
            "_source", F.greatest(F.coalesce("_weight", F.lit(0.0)) * total, F.lit(1.0)).alias("_share"))
    # Every source is due at another point of its documents, or all with a single one would meet halfway.
    point = F.pmod(F.xxhash64("source"), F.lit(1 << 20)) / (1 << 20)
    placed = _with_start(small, "source", "part", ["place"]).join(
        share, F.col("source").eqNullSafe(F.col("_source")))
    return placed.select("part", "place", "tokens", (
        (F.col("start") + point * F.col("tokens")) / F.col("_share")).alias("due")).repartitionByRange(
        "due", "part", "place").withColumn("step", F.spark_partition_id())


def pack(docs: DataFrame, tokenizer_file: str, work: str, window: int = WINDOW,
         weights: dict[str | None, float] | None = None) -> DataFrame:
    """One row per piece of a document: where it starts and which window holds it.

    Columns: ``doc_id, start, length, ids_crc32, doc_tokens, sequence_id,
    offset``. All windows but the last are full. ``weights`` are the target
    proportions by source; by default those of the corpus, so all queues end
    together. The ``MAX_QUEUES - 1`` largest sources have a queue each. The
    rest share one, in which whole documents follow each other as their own
    sources' queues would serve them; it keeps its share until all of them end. Repeated rows and null ids are packed like any others; an empty table gives none.
    """
    spark = docs.sparkSession
    encoded = stage(tokenize(docs, tokenizer_file), f"{work}/tokens")
    sums = encoded.groupBy("source").agg(F.sum("tokens").alias("n"))
    top = sums.orderBy(F.desc("n"), F.asc_nulls_last("source")).limit(MAX_QUEUES - 1)
    top = [r["source"] for r in top.collect()]
    names = spark.createDataFrame([(s, i) for i, s in enumerate(top)], "_source string, _queue int")
    placed = encoded.select("source", "part", "place", "tokens").join(
        F.broadcast(names), F.col("source").eqNullSafe(F.col("_source")), "left").select(
        "source", "part", "place", "tokens", F.coalesce("_queue", F.lit(len(top))).alias("queue"))
    lengths = np.zeros(len(top) + 1, np.int64)
    for r in placed.groupBy("queue").agg(F.sum("tokens").alias("n")).collect():
        lengths[r["queue"]] = r["n"]
    shares = lengths.astype(float)
    if weights:
        shares = np.array([weights.get(s, 0.0) for s in top] + [sum(
            w for s, w in weights.items() if s not in top)]) * lengths.sum()
    shares = np.maximum(shares, 1.0)
    # A queue of its own holds the tasks' documents in order, the shared one those due first.
    ordered = placed.filter(F.col("queue") < len(top)).select(
        "part", "place", "tokens", "queue", F.col("part").alias("step"), F.lit(0.0).alias("due"))
    if lengths[-1]:
        small = placed.filter(F.col("queue") == len(top)).drop("queue")
        total = float(lengths.sum()) if weights else None
        due = stage(_by_due_position(small, sums, weights or {}, total), f"{work}/shared")
        ordered = ordered.union(due.select("part", "place", "tokens", F.lit(len(top)), "step", "due"))
    starts = _with_start(ordered, "queue", "step", ["due", "part", "place"]).select(
        "part", "place", "queue", "start")

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        _encoder.cache_clear()  # a worker process may have kept it from tokenizing
        schedule = Schedule(lengths, shares, window)
        for batch in _steps(batches):
            own_id, own_tokens = batch["doc_id"].array, batch["tokens"].array
            ids = list(map(_wide, batch["ids"], batch["tokens"]))
            for doc, begin, length, number, offset in schedule.cut(
                    *(batch[c].to_numpy(np.int64) for c in ("queue", "start", "tokens"))):
                crc = [zlib.crc32(ids[d][i:j]) for d, i, j in zip(
                    doc.tolist(), (4 * begin).tolist(), (4 * (begin + length)).tolist())]
                yield pd.DataFrame({"doc_id": own_id[doc], "start": begin, "length": length, "ids_crc32": crc,
                                    "doc_tokens": own_tokens[doc], "sequence_id": number, "offset": offset})

    return encoded.join(starts, ["part", "place"]).select(
        "doc_id", "tokens", "ids", "queue", "start").mapInPandas(
        cut, "doc_id string, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint, "
             "sequence_id bigint, offset bigint").withColumn("doc_id", F.col("doc_id").cast("bigint"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into windows of 2,048 tokens, one row per piece.

    The vocabulary file is read from the folder named by ``TOKENIZER_DIR``.
    """
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"),
                run_folder(spark, "packing"))
