"""Averaged subword embeddings with a linear softmax, in numpy.

A text is a bag of character n-grams that do not cross words; each n-gram
hashes to an embedding, the bag's embeddings are averaged and a linear layer gives one logit
per class. Words never seen share their n-grams with words that were.
Embeddings and layer are trained jointly by stochastic gradient descent.
For scoring they are multiplied out once, so a text costs one table
lookup per n-gram.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np

# Long texts are scored in steps of this many characters.
STEP = 1 << 18


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """For every code point, whether it is a letter or digit."""
    return np.fromiter((chr(c).isalnum() for c in range(0x110000)), bool, 0x110000)


def codes(text: str) -> np.ndarray:
    """Code points of the lower-cased text between two zeros; zero for all but letters and digits."""
    raw = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), "<u4")
    out = np.zeros(len(raw) + 2, np.uint32)
    out[1:-1] = raw * _letters()[raw]
    return out


def ngrams(c: np.ndarray, sizes: tuple[int, ...], buckets: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Per n-gram size: start positions in ``c`` and bucket of every n-gram within one word.

    The zero before and behind a word belongs to it, so prefixes and suffixes differ from
    the same letters inside a word.
    """
    h = c * np.uint32(0x9E3779B1)
    inner = np.ones(len(c), bool)
    for n in range(2, max(sizes) + 1):
        if len(c) < n:
            return
        h = (h[:len(c) - n + 1] ^ (h[:len(c) - n + 1] >> np.uint32(15))) * np.uint32(0x85EBCA77) + c[n - 1:]
        inner = inner[:len(h)]
        if n > 2:
            inner = inner & (c[n - 2:len(c) - 1] != 0)
        if n in sizes:
            at = np.flatnonzero(inner & ((c[:len(h)] != 0) | (c[n - 1:] != 0)) if n == 2 else inner)
            x = h[at]
            yield at, (x ^ (x >> np.uint32(13))) & np.uint32(buckets - 1)


@dataclass
class SubwordModel:
    """Embeddings, linear layer and the n-gram sizes they were trained with."""

    embeddings: np.ndarray
    layer: np.ndarray
    bias: np.ndarray
    sizes: tuple[int, ...]

    @classmethod
    def new(cls, classes: int, sizes: tuple[int, ...], buckets: int, width: int, seed: int) -> SubwordModel:
        random = np.random.default_rng(seed)
        return cls(random.normal(0, 0.1, (buckets, width)).astype(np.float32),
                   random.normal(0, 0.3, (width, classes)).astype(np.float32),
                   np.zeros(classes, np.float32), sizes)

    def table(self) -> np.ndarray:
        """What each bucket adds to the logits."""
        return self.embeddings @ self.layer

    def scorer(self) -> Scorer:
        return Scorer(self.table(), self.bias, self.sizes)

    def bag(self, c: np.ndarray) -> np.ndarray:
        """Buckets of all n-grams of ``c``."""
        found = [b for _, b in ngrams(c, self.sizes, len(self.embeddings))]
        return np.concatenate(found) if found else np.empty(0, np.uint32)

    def step(self, bags: list[np.ndarray], labels: np.ndarray, rate: float) -> None:
        """One gradient step of the mean cross-entropy over ``bags``."""
        counts = np.array([max(1, len(b)) for b in bags], np.float32)
        owner = np.repeat(np.arange(len(bags)), [len(b) for b in bags])
        ids = np.concatenate(bags)
        # Equal n-grams of a bag are summed first: one row per bag and bucket.
        key, times = np.unique(owner * np.int64(len(self.embeddings)) + ids, return_counts=True)
        owner, ids = np.divmod(key, len(self.embeddings))
        weight = (times / counts[owner]).astype(np.float32)[:, None]
        mean = np.zeros((len(bags), self.layer.shape[0]), np.float32)
        np.add.at(mean, owner, self.embeddings[ids] * weight)
        logits = mean @ self.layer + self.bias
        p = np.exp(logits - logits.max(axis=1, keepdims=True))
        p /= p.sum(axis=1, keepdims=True)
        p[np.arange(len(bags)), labels] -= 1
        back = p @ self.layer.T
        self.layer -= rate * mean.T @ p / len(bags)
        self.bias -= rate * p.mean(axis=0)
        np.add.at(self.embeddings, ids, -rate * back[owner] * weight)


@dataclass
class Scorer:
    """A trained model multiplied out: what each n-gram bucket adds to the logits."""

    table: np.ndarray
    bias: np.ndarray
    sizes: tuple[int, ...]

    def _steps(self, text: str) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Offset in the text, and start and bucket of the n-grams, in steps of bounded size."""
        for at in range(0, max(1, len(text)), STEP):
            # Neighbouring steps overlap, so n-grams across a cut count, once.
            begin = max(0, at - max(self.sizes))
            c = codes(text[begin:at + STEP + max(self.sizes)])
            for starts, buckets in ngrams(c, self.sizes, len(self.table)):
                if len(text) > STEP:
                    own = (starts >= at - begin) & (starts < at - begin + STEP)
                    starts, buckets = starts[own], buckets[own]
                yield begin, starts, buckets

    def logits(self, text: str) -> np.ndarray:
        """Logits of the whole text as one bag."""
        total, n = np.zeros(self.table.shape[1]), 0
        for _, _, buckets in self._steps(text):
            total += self.table[buckets].sum(axis=0)
            n += len(buckets)
        return total / max(1, n) + self.bias

    def window_margins(self, text: str, window: int) -> np.ndarray:
        """Logit of class 1 over class 0 in half-overlapping windows of ``window`` characters."""
        half = window // 2
        n = -(-(len(text) + 2) // half)
        margin = self.table[:, 1] - self.table[:, 0]
        total, count = np.zeros(n), np.zeros(n)
        for begin, starts, buckets in self._steps(text):
            if len(starts):
                at = (starts + begin) // half
                low = at[0]
                total[low:at[-1] + 1] += np.bincount(at - low, margin[buckets])
                count[low:at[-1] + 1] += np.bincount(at - low)
        if n > 1:
            total, count = total[:-1] + total[1:], count[:-1] + count[1:]
        return total / np.maximum(count, window) + self.bias[1] - self.bias[0]
