"""People born on one day whose names are at most two edits apart.

Cut a name into three parts: two edits leave one of them whole, and it stands in
the other name, moved by two characters at most. So every name is listed under its
own parts and looked up under the few pieces where such a part could stand, and
those who meet there are compared.

Where very many names share a part, comparing them would take too long. These names
are matched by patterns: two names are that close exactly if both fit a pattern with two
blanks, each standing for one character or none. The smallest id of a pattern answers for
all who share it, so no pairs are compared, however many people give the same date of birth.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from profileflow.session import run_folder, stage

MAX_NAME = 501  # the widest first and last name the users table takes, and the space between
_BLANK = "\x01"


def _blanked(text: Column, spot: Column) -> Column:
    """``text`` with a blank before character spot/2 (even spots) or in its place (odd ones)."""
    return F.overlay(text, F.lit(_BLANK), F.floor(spot / 2).cast("int") + 1, (spot % 2).cast("int"))


def _patterns(name: Column) -> Column:
    """Hashes of all patterns with two blanks that ``name`` fits."""
    def second(spot: Column) -> Column:
        once = _blanked(name, spot)
        after = F.sequence(2 * (F.floor(spot / 2).cast("int") + 1), 2 * F.char_length(once))
        return F.transform(after, lambda other: F.xxhash64(_blanked(once, other)))
    return F.flatten(F.transform(F.sequence(F.lit(0), 2 * F.char_length(name)), second))


def _piece_key(length: Column, part: int, moved: int) -> Column:
    """Key of the piece of ``name`` where part 0, 1 or 2 of a name of ``length`` characters stands, ``moved`` along."""
    start = F.floor(length * part / 3).cast("int")
    size = F.floor(length * (part + 1) / 3).cast("int") - start
    start = start + moved
    inside = (length >= 0) & (start >= 0) & (start + size <= F.char_length("name"))
    return F.when(inside, F.xxhash64("born", length, F.lit(part), F.substring(F.col("name"), start + 1, size)))


def _keyed(names: DataFrame, keys: list[Column]) -> DataFrame:
    """``row, key`` for each of ``keys`` that is not null."""
    return names.select("row", F.explode(F.array(*keys)).alias("key")).filter("key is not null")


def _compared(names: DataFrame, listed: DataFrame, sought: DataFrame) -> DataFrame:
    """``id, similar_id, distance`` of close names that meet under a key."""
    met = listed.join(sought.withColumnRenamed("row", "other"), "key").filter("row <> other").select(
        F.least("row", "other").alias("row"), F.greatest("row", "other").alias("other")).distinct()
    mine = names.select("row", F.col("similar_id").alias("_a"), F.col("name").alias("_mine"))
    theirs = names.select(F.col("row").alias("other"), F.col("similar_id").alias("_b"), F.col("name").alias("_theirs"))
    return met.join(mine, "row").join(theirs, "other").select(
        F.greatest("_a", "_b").alias("id"), F.least("_a", "_b").alias("similar_id"),
        F.levenshtein("_mine", "_theirs").alias("distance")).filter("distance <= 2")


def _matched(names: DataFrame) -> DataFrame:
    """``id, similar_id, distance`` of close names that fit one pattern."""
    # Every name becomes some hundred rows, so adaptive execution must not gather the names before.
    spread = names.repartition(int(names.sparkSession.conf.get("spark.sql.shuffle.partitions")), "similar_id")
    # Few different names fit one pattern, so these windows stay small.
    fits = spread.select("born", F.col("similar_id").alias("id"), F.explode(_patterns(F.col("name"))).alias("pattern"))
    first = F.min("id").over(Window.partitionBy("born", "pattern"))
    near = fits.withColumn("similar_id", first).filter("similar_id < id").groupBy("id").agg(
        F.min("similar_id").alias("similar_id"))
    mine = names.select(F.col("similar_id").alias("id"), F.col("name").alias("_mine"))
    theirs = names.select("similar_id", F.col("name").alias("_theirs"))
    return near.join(mine, "id").join(theirs, "similar_id").select(
        "id", "similar_id", F.levenshtein("_mine", "_theirs").alias("distance")).filter("distance <= 2")


def similar_names(people: DataFrame, most_compared: int = 1000) -> DataFrame:
    """``id, similar_id, distance`` for each person with a similar one of a smaller id.

    ``people`` has unique ``id``, ``name`` and ``born`` (a date); rows with a null are left out, and
    so are names of over 501 characters, whose patterns would be too many. ``similar_id`` is one
    similar person, and ``distance`` the least number of characters to insert, delete or replace.
    Names that share a part with more than ``most_compared`` others are matched by patterns.
    """
    work = run_folder(people.sparkSession, "similar_names")
    known = stage(people.select("id", "name", "born").dropna().filter(F.char_length("name") <= MAX_NAME),
                  f"{work}/known")
    names = stage(known.groupBy("born", "name").agg(F.min("id").alias("similar_id")).withColumn(
        "row", F.monotonically_increasing_id()), f"{work}/names")
    same = known.join(names, ["born", "name"]).filter("similar_id < id").select(
        "id", "similar_id", F.lit(0).alias("distance"))

    length = F.char_length("name")
    listed = _keyed(names, [_piece_key(length, part, 0) for part in range(3)])
    # The other name is up to two characters shorter. Its first part stands at the start,
    # its last one at the end, and the middle one no further than one edit moves it from either.
    sought = _keyed(names, [_piece_key(length - less, part, moved) for less in range(3) for part, moved in (
        (0, 0), *((1, m) for m in range(max(-1, less - 1), 2)), (2, less))])
    crowded = stage(listed.groupBy("key").count().filter(F.col("count") > most_compared).select("key"),
                    f"{work}/crowded")
    crowd = listed.union(sought).join(crowded, "key", "left_semi").select("row").distinct()
    near = _compared(names, listed.join(crowded, "key", "left_anti"), sought).union(
        _matched(names.join(crowd, "row", "left_semi")))
    best = near.groupBy("id").agg(F.min(F.struct("similar_id", "distance")).alias("_best"))
    return same.union(best.select("id", "_best.similar_id", "_best.distance"))
