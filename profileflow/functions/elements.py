"""The elements of a JSON array as they stand in its text.

Parsed values lose their original spelling, and a text that breaks off does
not parse at all. These functions find the elements in the text itself, so a
cut-off array gives up its complete ones and an array can lose some elements
while the others keep every character.

Whole files pass through them, so they take rows in Spark's small pickled
batches: an Arrow batch holds thousands of rows, whatever their length.
"""

from __future__ import annotations

import json
import re

from pyspark.sql import functions as F
from pyspark.sql import types as T

_SPACE = re.compile(r"[ \t\n\r]*")


def _refuse(constant: str):
    raise ValueError(f"{constant} is not JSON")


# Numbers stay text: only their place matters, and long ones need no conversion.
_DECODER = json.JSONDecoder(parse_int=str, parse_float=str, parse_constant=_refuse)


def element_spans(text: str) -> list[tuple[int, int]]:
    """Start and end of each element of the array that ``text`` begins with, up to the first fault.

    The start includes white space before the element.
    """
    spans, at = [], 1
    while text.startswith("["):
        try:
            _, end = _DECODER.raw_decode(text, _SPACE.match(text, at).end())
        except (ValueError, RecursionError):
            break
        spans.append((at, end))
        at = _SPACE.match(text, end).end()
        if not text.startswith(",", at):
            break
        at += 1
    return spans


@F.udf(T.ArrayType(T.StringType()), useArrow=False)
def leading_objects(text: str | None) -> list[str | None]:
    """The elements before an array's first fault: objects as text, anything else as NULL."""
    elements = [text[start:end].strip() for start, end in element_spans(text or "")]
    return [e if e.startswith("{") else None for e in elements]


@F.udf(T.StringType(), useArrow=False)
def without_elements(text: str | None, positions: list[int] | None) -> str | None:
    """A valid array less the elements at ``positions``; the others keep their text. NULL gives NULL."""
    if text is None:
        return None
    spans, gone = element_spans(text), set(positions)
    kept = ",".join(text[start:end] for i, (start, end) in enumerate(spans) if i not in gone)
    return "[" + kept + text[spans[-1][1]:]
