"""Which fields and types JSON bodies hold, and since when.

Bodies nest to any depth, which SQL functions cannot follow, so a small Arrow
function lists each body's leaves. Most bodies share one of few shapes: they are
counted by shape, and only the shapes are split into fields.
"""

from __future__ import annotations

import json

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from profileflow.functions import jsontext as J
from profileflow.session import stage


def leaves(document: str) -> list[str]:
    """``type path`` of every leaf of a JSON object, sorted, each once.

    A path joins keys with ``.`` and marks each array entered with ``[]``. Empty
    objects and arrays are leaves; an empty document has none.
    """
    found = set()
    pending = [(None, json.loads(document, strict=False, parse_int=float))]
    while pending:
        path, value = pending.pop()
        if isinstance(value, dict) and (value or path is None):
            pending.extend((key if path is None else f"{path}.{key}", v) for key, v in value.items())
        elif isinstance(value, list) and value:
            pending.extend((path + "[]", v) for v in value)
        else:
            kind = ("null" if value is None else "boolean" if isinstance(value, bool)
                    else "string" if isinstance(value, str) else "object" if isinstance(value, dict)
                    else "array" if isinstance(value, list) else "number")
            found.add(f"{kind} {path}".encode("utf-8", "replace").decode())
    return sorted(found)


@F.pandas_udf(T.ArrayType(T.StringType()))
def _leaves(documents: pd.Series) -> pd.Series:
    return documents.map(leaves)


def field_history(bodies: DataFrame, read_paths: list[str], work: str) -> DataFrame:
    """``path, type, is_read, first_day, last_day, n_responses`` for every field seen.

    ``bodies`` holds ``response_id, fetched_at, body``; copies of a response count once, and bodies
    that are not JSON objects do not count. ``is_read`` marks paths listed in ``read_paths``.
    """
    document = F.when(J.parse_object(F.col("body")).isNotNull(), J.trim_space(F.col("body")))
    objects = bodies.select("response_id", F.to_date("fetched_at").alias("day"),
                            document.alias("document")).filter("document is not null")
    parsed = objects.select("response_id", "day", _leaves("document").alias("leaves"))
    parsed = stage(parsed.withColumn("shape", F.sha2(F.to_json("leaves"), 256)), f"{work}/shapes")
    counted = parsed.select("response_id", "day", "shape").distinct().groupBy("shape").agg(
        F.count("*").alias("n"), F.min("day").alias("first"), F.max("day").alias("last"))
    shapes = parsed.select("shape", "leaves").dropDuplicates(["shape"])
    fields = counted.join(shapes, "shape").select("n", "first", "last", F.explode("leaves").alias("leaf"))
    kind = F.substring_index("leaf", " ", 1)
    path = F.expr("substring(leaf, instr(leaf, ' ') + 1)")
    return fields.groupBy(path.alias("path"), kind.alias("type")).agg(
        F.min("first").alias("first_day"), F.max("last").alias("last_day"),
        F.sum("n").alias("n_responses")).select(
        "path", "type", F.col("path").isin(read_paths).alias("is_read"), "first_day", "last_day", "n_responses")
