"""Column expressions shared by the text operators.

White space is always the six ASCII characters space, tab, line feed,
vertical tab, form feed and carriage return; a word is a run of anything else.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WHITE_SPACE = " \t\n\x0b\f\r"
WHITE_SPACE_RUN = r"[ \t-\r]+"
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` applied to ``value``, which is evaluated once per row.

    The optimizer may copy a column's expression into every place that uses
    it; inside a lambda that would repeat it for every array element.
    """
    return F.get(F.transform(F.array(value), body), F.lit(0))


def pieces(text: Column, separators: str, strip: str) -> Column:
    """``text`` split at runs matching the pattern ``separators``; no empty pieces.

    ``strip`` lists the separator characters. A null text has no pieces.
    """
    trimmed = F.trim(F.coalesce(text, F.lit("")), F.lit(strip))
    return let(trimmed, lambda t: F.when(t == "", F.array().cast("array<string>"))
               .otherwise(F.split(t, separators)))


def words(text: Column) -> Column:
    """The words of ``text`` in order; null has none."""
    return pieces(text, WHITE_SPACE_RUN, WHITE_SPACE)


def count_words(text: Column) -> Column:
    """Number of words (bigint)."""
    return F.size(words(text)).cast("bigint")


def ascii_lower(text: Column) -> Column:
    """``text`` with only A-Z lower-cased."""
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(
        F.translate(text, UPPER, UPPER.lower()))


def window_hashes(tokens: Column, width: int) -> Column:
    """64-bit hash of every run of ``width`` neighbouring elements of ``tokens``."""
    last = F.size(tokens) - F.lit(width)
    return F.when(last >= 0, F.transform(
        F.sequence(F.lit(1), last + 1), lambda i: F.xxhash64(F.slice(tokens, i, width)))
    ).otherwise(F.array().cast("array<bigint>"))


def whole_row(docs: DataFrame) -> Column:
    """All columns of ``docs`` in one, so that columns added beside it can have any name."""
    return F.struct(*[F.col(f"`{c}`") for c in docs.columns])


def random_piece(text: Column, chars: int) -> Column:
    """A piece of ``chars`` characters from anywhere in ``text``, the same one each time; all of a shorter text."""
    spare = F.length(text) - F.lit(chars)
    return F.when(spare > 0, F.substring(text, F.pmod(F.xxhash64(text), spare).cast("int") + 1, F.lit(chars))).otherwise(text)
