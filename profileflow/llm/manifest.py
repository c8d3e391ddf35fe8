"""A Merkle manifest of a dataset: one root for all rows, and a proof for each.

Rows are hashed into leaves, which are ordered within their group. Every three
neighbouring nodes have a parent, up to one root per group, and the groups' roots
have parents up to the root of the dataset. A row can later be checked against
the root with nothing but the siblings on its way up.

The tree is built in aligned blocks of neighbouring nodes. A block keeps
each of its levels as one string of hexadecimal digests: fixed-width substrings are hashed into
the next level, and the substrings beside a node are its siblings. The blocks'
tops are the nodes of the next round, so no task ever holds more than a block.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from profileflow.llm.text import let
from profileflow.session import stage

DIGEST = 64
FANOUT = 3
BLOCK_LEVELS = 5
BLOCK = FANOUT ** BLOCK_LEVELS
POWERS = [FANOUT ** level for level in range(BLOCK_LEVELS)]


def leaf_hash(*values: Column) -> Column:
    """SHA-256 of the values in order, each as its byte count, a colon and its text; a null is a dash."""
    text = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(
        F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in text]), 256)


def _parents(level: Column) -> Column:
    """The level above: one digest for every ``FANOUT`` digests of ``level``."""
    width = FANOUT * DIGEST
    last = F.floor((F.length(level) - 1) / width).cast("int")
    return F.array_join(F.transform(F.sequence(F.lit(0), last), lambda i: F.sha2(
        F.substring(level, i * width + 1, F.lit(width)), 256)), "")


def _blocks(nodes: DataFrame) -> DataFrame:
    """``_group, _n, _rank, _levels, _top``: the levels of every block of ``_group, _n, _rank, _hash``."""
    own = F.array_join(F.sort_array(F.collect_list(F.struct("_rank", "_hash")))["_hash"], "")
    # A group of up to one block is done once a single node is left.
    steps = F.size(F.filter(F.array(*map(F.lit, POWERS)), lambda power: power < F.col("_n")))
    start = F.array("_own").cast("array<string>")
    levels = F.aggregate(F.slice(F.array(*map(F.lit, POWERS)), F.lit(1), steps), start, lambda done, _: F.concat(
        done, F.array(let(F.element_at(done, -1), _parents))).cast("array<string>"))
    return nodes.groupBy("_group", "_n", F.floor(F.col("_rank") / BLOCK).alias("_block")).agg(
        own.alias("_own")).select("_group", "_n", F.col("_block").alias("_rank"), levels.alias("_levels")).withColumn(
        "_top", F.element_at("_levels", -1))


def _siblings(levels: Column, place: Column) -> Column:
    """``left, right`` digests beside the node at ``place`` and its ancestors, per level of a block."""
    def beside(level: Column, height: Column) -> Column:
        def cut(node: Column) -> Column:
            nth = node % FANOUT
            return F.struct(
                F.substring(level, (node - nth) * DIGEST + 1, nth * DIGEST).alias("left"),
                F.substring(level, (node + 1) * DIGEST + 1, (FANOUT - 1 - nth) * DIGEST).alias("right"))
        return let(F.floor(place / F.get(F.array(*map(F.lit, POWERS)), height)).cast("int"), cut)

    return F.transform(F.slice(levels, F.lit(1), F.size(levels) - 1), beside)


def _with_path(rows: DataFrame, blocks: DataFrame) -> DataFrame:
    """``rows`` with ``_path`` to the group's root and ``_root``; both are null for rows below no block."""
    above = blocks.select(F.col("_group").alias("_of"), F.col("_rank").alias("_block"),
                          F.col("_levels").alias("_near"), F.col("_path").alias("_far"), "_root")
    place = (F.col("_rank") % BLOCK).cast("int")
    return rows.join(above, (F.col("_group") == F.col("_of")) & (F.floor(F.col("_rank") / BLOCK) == F.col("_block")),
                     "left").withColumn("_path", F.concat(_siblings(F.col("_near"), place), "_far")).drop(
        "_of", "_block", "_near", "_far")


def _tree(nodes: DataFrame, work: str) -> DataFrame:
    """The lowest blocks over ``_group, _n, _rank, _hash`` with the ``_path`` and ``_root`` above them."""
    rounds = []
    while True:
        rounds.append(stage(_blocks(nodes), f"{work}/round={len(rounds)}"))
        if (rounds[-1].agg(F.max("_n")).first()[0] or 0) <= BLOCK:
            break
        nodes = rounds[-1].filter(F.col("_n") > BLOCK).select(
            "_group", F.ceil(F.col("_n") / BLOCK).alias("_n"), "_rank", F.col("_top").alias("_hash"))
    none = F.array().cast("array<struct<left:string,right:string>>")
    blocks = rounds.pop().withColumns({"_path": none, "_root": F.col("_top")})
    while rounds:
        blocks = _with_path(rounds.pop(), blocks).withColumns({
            "_path": F.coalesce("_path", none), "_root": F.coalesce("_root", "_top")})
    return blocks


def _ranked(rows: DataFrame, order: list[str], work: str) -> DataFrame:
    """``rows`` with ``_rank`` from 0 within their ``_group`` and the group's size ``_n``.

    Ranges of groups and order are sorted apart and only their sizes are added up, so a large
    group is spread over many tasks.
    """
    at = F.monotonically_increasing_id()
    placed = stage(rows.repartitionByRange("_group", *order).sortWithinPartitions("_group", *order).withColumn(
        "_at", at).withColumn("_part", F.shiftright("_at", 33)), work)
    group = Window.partitionBy("_of")
    earlier = group.orderBy("_in").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    sizes = placed.groupBy(F.col("_group").alias("_of"), F.col("_part").alias("_in")).agg(
        F.min("_at").alias("_first"), F.count("*").alias("_size")).select(
        "_of", "_in", "_first", (F.sum("_size").over(earlier) - F.col("_size")).alias("_before"),
        F.sum("_size").over(group).alias("_n"))
    return placed.join(sizes, (F.col("_group") == F.col("_of")) & (F.col("_part") == F.col("_in"))).withColumn(
        "_rank", F.col("_at") - F.col("_first") + F.col("_before")).drop("_at", "_part", "_of", "_in", "_first", "_before")


def prove(leaves: DataFrame, work: str, group: str = "source", key: str = "doc_id") -> DataFrame:
    """``leaves`` with the ``subroot`` of their group, the ``root`` of all, and the ``path`` between.

    ``leaf`` holds the rows' hashes (:func:`leaf_hash`); leaves ascend by
    ``key``, null first, then by hash, so repeated rows and keys have a place each. A null group
    is one of its own and comes first. ``path`` has the siblings ``left`` and
    ``right`` of a node per level, from the leaf up. Other columns are kept
    whatever their names; columns named like the three results are replaced. No rows give none.
    """
    # A letter before its name keeps a group apart from the null one, and in order.
    own = F.coalesce(F.concat(F.lit("s"), F.col(group).cast("string")), F.lit(""))
    rows = stage(leaves.select(own.alias("_group"), F.col(key).alias("_key"), F.col("leaf").alias("_hash"),
                               F.struct(*[F.col(f"`{c}`") for c in leaves.columns]).alias("_row")), f"{work}/leaves")
    ranked = _ranked(rows, ["_key", "_hash"], f"{work}/ordered")
    blocks = stage(_tree(ranked.select("_group", "_n", "_rank", "_hash"), f"{work}/groups"), f"{work}/paths")
    groups = blocks.filter(F.col("_rank") == 0).select(
        F.lit("").alias("_group"), F.col("_group").alias("_name"), F.col("_root").alias("_hash"))
    groups = _ranked(groups, ["_name"], f"{work}/names")
    top = _tree(groups.select("_group", "_n", "_rank", "_hash"), f"{work}/top")
    tops = _with_path(groups, top).select("_name", F.col("_path").alias("_up"), F.col("_root").alias("_all"))
    proved = _with_path(ranked, blocks).join(tops, F.col("_group") == F.col("_name"))
    kept = [F.col("_row").getField(c).alias(c) for c in leaves.columns if c not in ("subroot", "root", "path")]
    return proved.select(*kept, F.col("_root").alias("subroot"), F.col("_all").alias("root"),
                         F.concat("_path", "_up").alias("path"))


def fold(leaf: Column, path: Column) -> Column:
    """The root that ``leaf`` and the siblings on its ``path`` lead to."""
    return F.aggregate(path, leaf, lambda node, beside: F.sha2(
        F.concat(beside["left"], node, beside["right"]), 256))


def proof_hash(path: Column) -> Column:
    """One SHA-256 over all siblings of a ``path``, from the leaf up and from left to right."""
    return F.sha2(F.array_join(F.transform(path, lambda s: F.concat(s["left"], s["right"])), ""), 256)
