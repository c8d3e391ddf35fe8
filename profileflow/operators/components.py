"""Connected components of a graph of any size and shape.

Edges are rewritten until every node points at the smallest node of its
component, alternating two steps: every node links its larger neighbours to
the smallest node it knows (large star), then its smaller neighbours too
(small star). Distances at least halve, so a chain of n nodes takes about
log n rounds. Neighbours are never gathered: a node with very many of them
is one pre-aggregated minimum, which is broadcast to their edges.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from profileflow.session import stage

HUB = 100_000  # neighbours


def _large_star(edges: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the smallest node it knows; edges have a > b."""
    # A node without a smaller neighbour is itself the smallest it knows, and its edges stay.
    least = edges.groupBy(F.col("a").alias("n")).agg(F.min("b").alias("m"))
    # Nodes with very many neighbours are few: theirs are looked up where the edges lie, not gathered in one task.
    hubs = edges.groupBy("b").count().filter(F.col("count") > HUB).select("b")
    known = F.broadcast(hubs.join(least, F.col("b") == F.col("n"), "left").select("b", "m"))
    near = edges.join(known, "b")
    far = edges.join(F.broadcast(hubs), "b", "left_anti").join(least, F.col("b") == F.col("n"), "left")
    return near.select("a", F.coalesce("m", "b").alias("b")).union(
        far.select("a", F.coalesce("m", "b").alias("b"))).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them; edges have a > b."""
    least = edges.groupBy(F.col("a").alias("n")).agg(F.min("b").alias("m"))
    down = edges.join(least, F.col("a") == F.col("n")).filter("b > m").select("b", "m")
    return down.union(least.select("n", "m")).toDF("a", "b").distinct()


def connected_components(edges: DataFrame, work: str) -> DataFrame:
    """``node, component`` for every node of ``edges``; component is its smallest node.

    ``edges`` has two columns of one orderable type; direction, loops and
    repeats do not matter, and rows with a null are ignored. Each round is a
    table under ``work``, so a lost executor costs one round at most.
    """
    given = edges.toDF("a", "b").dropna()
    nodes_alone = given.filter("a = b").select("a")
    pairs = given.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    now = stage(pairs.distinct(), f"{work}/round=0")
    mark = F.struct(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")))
    before, i = None, 0
    while True:
        state = now.select(mark).first()[0]
        if state == before:
            break
        before, i = state, i + 1
        now = stage(_small_star(_large_star(now)), f"{work}/round={i}")
    roots = now.select("b").distinct().select("b", F.col("b").alias("c"))
    found = now.union(roots)
    alone = nodes_alone.distinct().join(found.select("a"), "a", "left_anti")
    return found.union(alone.select("a", F.col("a").alias("c"))).toDF("node", "component")
