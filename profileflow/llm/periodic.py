"""Periodic runs of words: boilerplate that repeats itself back to back.

A run is a stretch of words that repeats with some period, at least twice over, and cannot
be extended. Runs are found by block convolution. At every dyadic
scale the text is cut into blocks. The sum of squared differences between a block and
every place in the window behind it is one convolution, computed exactly with a
number-theoretic transform; where it is zero the block occurs again, and the
distance is a candidate period, which is then extended word by word.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from profileflow.llm.wordcodes import mix, steps, word_codes

MIN_WORDS = 12
# A prime 15 * 2^27 + 1 with a generator of its multiplicative group: transforms of up to 2^27 numbers.
PRIME, GENERATOR = 2013265921, 31
MODULUS = np.uint64(PRIME)
STEP_NUMBERS = 1 << 20


@lru_cache(maxsize=64)
def _roots(half: int, inverse: bool) -> np.ndarray:
    """The first ``half`` powers of a root of unity of order ``2 * half``."""
    root = pow(GENERATOR, (PRIME - 1) // (2 * half), PRIME)
    root, powers = pow(root, -1, PRIME) if inverse else root, np.ones(1, np.uint64)
    while len(powers) < half:
        powers = np.concatenate((powers, powers * np.uint64(pow(root, len(powers), PRIME)) % MODULUS))
    return powers


def _transform(rows: np.ndarray) -> np.ndarray:
    """Number-theoretic transform of every row, in bit-reversed order."""
    half = rows.shape[1] // 2
    while half:
        pairs = rows.reshape(len(rows), -1, 2, half)
        a, b = pairs[:, :, 0], pairs[:, :, 1]
        rows = np.stack(((a + b) % MODULUS, (a + MODULUS - b) * _roots(half, False) % MODULUS), axis=2)
        half //= 2
    return rows.reshape(len(rows), -1)


def _invert(rows: np.ndarray) -> np.ndarray:
    """The rows whose :func:`_transform` is ``rows``."""
    size, half = rows.shape[1], 1
    while half < size:
        pairs = rows.reshape(len(rows), -1, 2, half)
        a, b = pairs[:, :, 0], pairs[:, :, 1] * _roots(half, True) % MODULUS
        rows = np.stack(((a + b) % MODULUS, (a + MODULUS - b) % MODULUS), axis=2)
        half *= 2
    return rows.reshape(len(rows), -1) * np.uint64(pow(size, -1, PRIME)) % MODULUS


def occurrences(values: np.ndarray, blocks: np.ndarray, size: int, low: int, high: int) -> tuple[np.ndarray, np.ndarray]:
    """Where blocks of ``size`` values occur again ``low`` to ``high`` places further on.

    Returns begin and distance of each. ``values`` are below the prime and reach ``high + size``
    beyond the last of ``blocks``, which holds begins. ``4 * size`` bounds ``high - low + 2 * size``.
    The sum of squares is taken modulo the prime, so no occurrence is missed and a wrong one is rare.
    """
    starts, distances = [], []
    width, n = high - low + size, 4 * size
    for i in range(0, len(blocks), max(1, STEP_NUMBERS // n)):
        begin = blocks[i:i + max(1, STEP_NUMBERS // n)]
        block = values[begin[:, None] + np.arange(size)]
        window = values[begin[:, None] + low + np.arange(width)]
        spectra = [np.zeros((len(begin), n), np.uint64) for _ in range(2)]
        spectra[0][:, :size], spectra[1][:, :width] = block[:, ::-1], window
        both = _invert(_transform(spectra[0]) * _transform(spectra[1]) % MODULUS)[:, size - 1:width]
        squares = np.zeros((len(begin), width + 1), np.uint64)
        np.cumsum(window * window % MODULUS, axis=1, out=squares[:, 1:])
        total = squares[:, size:] - squares[:, :-size] + (block * block % MODULUS).sum(axis=1)[:, None]
        row, distance = np.nonzero((total + 2 * (MODULUS - both)) % MODULUS == 0)
        starts.append(begin[row])
        distances.append(distance + low)
    return np.concatenate(starts), np.concatenate(distances)


def _extend(codes: np.ndarray, period: int, shortest: int) -> np.ndarray:
    """``start, end, period`` of all stretches that ``period`` repeats twice and nothing extends."""
    same = np.zeros(len(codes) - period + 2, bool)
    same[1:-1] = codes[:-period] == codes[period:]
    edges = np.flatnonzero(same[1:] != same[:-1]).reshape(-1, 2)
    edges[:, 1] += period
    edges = edges[edges[:, 1] - edges[:, 0] >= max(shortest, 2 * period)]
    return np.column_stack((edges, np.full(len(edges), period)))


def find_runs(codes: np.ndarray, longest: int, shortest: int = MIN_WORDS) -> np.ndarray:
    """``start, end, period`` of every run in ``codes``, by start and period.

    ``codes`` may hold several texts of up to ``longest`` words with a code between them that occurs once.
    ``shortest`` is at least 5. A run of period q and at least 2q and ``shortest`` words holds an aligned block of
    size b and its repetition wherever 2b - 1 <= q, so each scale looks for periods from there to the next.
    """
    n = len(codes)
    order = np.argsort(codes, kind="stable")
    gap, same = np.full(n, n), codes[order[1:]] == codes[order[:-1]]
    gap[order[:-1][same]] = np.diff(order)[same]
    # The longest run known to cover a word: later scales need not find it by a multiple of its period.
    reach, known_period = np.zeros(n, np.int64), np.ones(n, np.int64)
    values, found, size, low = None, [np.empty((0, 3), np.int64)], 2, 1
    while low <= longest // 2:
        high = 4 * size - 2
        # A block can only occur again where all its words do: gap becomes the largest one of each block.
        gap = gap[:len(gap) // 2 * 2].reshape(-1, 2).max(axis=1)
        blocks = np.flatnonzero(gap <= high) * size
        # Deep inside a run of short period, a block occurs again at its multiples only.
        blocks = blocks[(reach[blocks] < blocks + size + high) | (size < 2 * known_period[blocks])]
        if len(blocks):
            if values is None or len(values) < n + high + size:
                values = np.zeros(n + 4 * (high + size), np.uint64)
                values[:n] = mix(codes) % MODULUS
            start, distance = occurrences(values, blocks, size, low, high)
            known = (start + size + distance <= reach[start]) & (distance % known_period[start] == 0)
            for period in np.unique(distance[~known]).tolist():
                if period >= n:
                    break
                runs = _extend(codes, period, shortest)
                found.append(runs)
                for a, b, _ in runs[runs[:, 1] - runs[:, 0] > 4 * size].tolist():
                    longer = np.flatnonzero(reach[a:b] < b) + a
                    reach[longer], known_period[longer] = b, period
        size, low = 2 * size, high + 1
    runs = np.concatenate(found)
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    # The smallest period of a stretch comes first; its multiples are no runs of their own.
    new = np.ones(len(runs), bool)
    new[1:] = (runs[1:, :2] != runs[:-1, :2]).any(axis=1)
    runs = runs[new]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def collapse_runs(docs: DataFrame, shortest: int = MIN_WORDS) -> DataFrame:
    """Every document's ``runs`` and its ``collapsed`` text, in which each run keeps one period.

    Returns ``doc_id, n_words, runs, collapsed``; ``runs`` has ``start`` (word number from 0), ``length`` and
    ``period``, by start and period. The collapsed text joins the words left by one space. A null text has no
    words. Rows are treated one by one, so null and repeated ids and repeated rows make no difference; other columns are not kept.
    """
    def work(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in steps(batches):
            texts = [(t or "").encode() for t in batch["text"]]
            codes, counts = word_codes(texts)
            # One code between texts that occurs nowhere else, so no run crosses it.
            begin = np.cumsum(counts + 1) - counts - 1
            line = np.arange(len(codes) + len(texts), dtype=np.uint64)
            own = np.ones(len(line), bool)
            own[begin + counts] = False
            line[own] = codes
            runs = find_runs(line, int(counts.max()), shortest)
            drop = np.zeros(len(line) + 1, np.int64)
            np.add.at(drop, runs[:, 0] + runs[:, 2], 1)
            np.add.at(drop, runs[:, 1], -1)
            keep = np.cumsum(drop) == 0
            edges = np.searchsorted(runs[:, 0], [*begin, len(line)]).tolist()
            out = []
            for text, at, n, i, j in zip(texts, begin.tolist(), counts.tolist(), edges, edges[1:]):
                words = text.split()
                if i < j:
                    words = [w for w, stays in zip(words, keep[at:at + n].tolist()) if stays]
                own_runs = runs[i:j]
                out.append((n, own_runs[:, 0] - at, own_runs[:, 1] - own_runs[:, 0], own_runs[:, 2],
                            b" ".join(words).decode()))
            result = pd.DataFrame(out, columns=["n_words", "start", "length", "period", "collapsed"])
            result.insert(0, "doc_id", batch["doc_id"].array)
            yield result

    # As text, since pandas would round large numbers beside a null.
    found = docs.select(F.col("doc_id").cast("string"), "text").mapInPandas(
        work, "doc_id string, n_words bigint, start array<bigint>, length array<bigint>, "
              "period array<bigint>, collapsed string")
    return found.select(F.col("doc_id").cast("bigint"), "n_words", F.arrays_zip("start", "length", "period").alias("runs"), "collapsed")
