"""Gender from first names: per-name and per-suffix counts with back-off.

Training counts labelled first names at several levels: the whole
(lower-cased) name and its last 3, 2 and 1 characters. A prediction uses
the most specific level whose key was seen at least ``min_support`` times
with a clear majority, else the overall majority label. Training and
prediction are aggregations and joins, so they scale with the data and a
frequent name is reduced map-side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from profileflow.functions.jsontext import trim_space

LABELS = ("female", "male")
SUFFIX_LENGTHS = (3, 2, 1)
MIN_SUPPORT = 3


def name_keys(first_name: Column) -> Column:
    """ARRAY<STRUCT<level, key>>: level 0 is the whole name, then suffixes, most specific first."""
    s = F.lower(trim_space(first_name))
    keys = [F.struct(F.lit(0).alias("level"), s.alias("key"))]
    for i, k in enumerate(SUFFIX_LENGTHS, start=1):
        keys.append(F.when(F.char_length(s) >= k, F.struct(
            F.lit(i).alias("level"), F.substring(s, -k, k).alias("key"))))
    return F.filter(F.array(*keys), lambda x: x.isNotNull())


def train(labelled: DataFrame) -> DataFrame:
    """Counts per (level, key) from rows with ``first_name`` and ``gender`` in LABELS."""
    rows = labelled.filter(F.col("gender").isin(*LABELS) & F.col("first_name").isNotNull())
    keys = rows.select("gender", F.explode(name_keys(F.col("first_name"))).alias("k"))
    return keys.groupBy(F.col("k.level").alias("level"), F.col("k.key").alias("key")).agg(
        F.count(F.when(F.col("gender") == "female", 1)).alias("n_female"),
        F.count(F.when(F.col("gender") == "male", 1)).alias("n_male"))


def majority_label(model: DataFrame) -> str:
    """The more frequent label overall (from the whole-name level)."""
    row = model.filter(F.col("level") == 0).agg(
        F.coalesce(F.sum("n_female"), F.lit(0)).alias("f"),
        F.coalesce(F.sum("n_male"), F.lit(0)).alias("m")).first()
    return "male" if row["m"] > row["f"] else "female"


def predict(model: DataFrame, targets: DataFrame, min_support: int = MIN_SUPPORT) -> DataFrame:
    """``id, first_name, predicted_gender`` for targets with a non-null first_name."""
    prior = majority_label(model)
    t = targets.filter(F.col("first_name").isNotNull()).select("id", "first_name")
    keys = t.select("id", F.explode(name_keys(F.col("first_name"))).alias("k")).select(
        "id", F.col("k.level").alias("level"), F.col("k.key").alias("key"))
    usable = model.filter((F.col("n_female") + F.col("n_male") >= min_support)
                          & (F.col("n_female") != F.col("n_male")))
    votes = keys.join(usable, ["level", "key"], "inner").select(
        "id", F.struct("level", F.when(F.col("n_female") > F.col("n_male"), "female")
                       .otherwise("male").alias("label")).alias("v"))
    best = votes.groupBy("id").agg(F.min("v").alias("v"))
    out = t.join(best, "id", "left")
    return out.select("id", "first_name",
                      F.coalesce(F.col("v.label"), F.lit(prior)).alias("predicted_gender"))


def holdout_accuracy(labelled: DataFrame, held_out: Column, min_support: int = MIN_SUPPORT) -> float:
    """Train without the ``held_out`` rows and score predictions on them."""
    rows = labelled.filter(F.col("gender").isin(*LABELS) & F.col("first_name").isNotNull())
    model = train(rows.filter(~held_out))
    test = rows.filter(held_out)
    pred = predict(model, test, min_support).join(test.select("id", "gender"), "id")
    row = pred.agg(F.avg((F.col("predicted_gender") == F.col("gender")).cast("double"))).first()
    return float(row[0]) if row[0] is not None else float("nan")
