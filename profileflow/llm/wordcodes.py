"""Words of many texts as arrays of 64-bit codes, for numpy code inside tasks.

A word is a run of anything but the six ASCII white-space characters.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd

STEP_CHARS = 1 << 20
MULTIPLIERS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F], np.uint64)
# For a word's last piece of k bytes: the bits of its first k bytes.
MASKS = np.array([(1 << 8 * k) - 1 for k in range(9)], np.uint64)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every bit of ``h`` over all 64."""
    h = (h ^ (h >> np.uint64(32))) * MULTIPLIERS[0]
    h = (h ^ (h >> np.uint64(29))) * MULTIPLIERS[1]
    return h ^ (h >> np.uint64(32))


def word_codes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """A code for every word of all texts, in order, and the number of words of each text.

    Equal words have equal codes; different ones differ but for a chance of 2^-64 a pair.
    """
    raw = b" " + b"\n".join(texts) + bytes(9).replace(b"\0", b" ")
    chars = np.frombuffer(raw, np.uint8)
    space = (chars == 32) | ((chars >= 9) & (chars <= 13))
    edges = np.flatnonzero(space[1:] != space[:-1]) + 1
    starts, sizes = edges[::2], edges[1::2] - edges[::2]
    ends = np.cumsum([len(t) + 1 for t in texts]) if texts else np.zeros(0, np.int64)
    counts = np.diff(np.searchsorted(starts, ends + 1), prepend=0)
    # Eight bytes from any position on.
    pieces = np.ndarray(len(raw) - 7, "<u8", raw, strides=(1,))
    codes = mix(pieces[starts] & MASKS[np.minimum(sizes, 8)] ^ sizes.astype(np.uint64) * MULTIPLIERS[1])
    long, at = np.flatnonzero(sizes > 8), 8
    while len(long):
        piece = pieces[starts[long] + at] & MASKS[np.minimum(sizes[long] - at, 8)]
        codes[long] = mix(codes[long] + piece * MULTIPLIERS[0])
        at += 8
        long = long[sizes[long] > at]
    return codes, counts


def steps(batches: Iterator[pd.DataFrame], column: str = "text") -> Iterator[pd.DataFrame]:
    """The batches in steps of few characters, or of one row if that is longer."""
    for batch in batches:
        step = batch[column].str.len().fillna(0).cumsum() // STEP_CHARS
        for _, rows in batch.groupby(step.to_numpy(), sort=False):
            yield rows
