"""Identity resolution: ids linked by a shared e-mail, phone or username.

Links form a graph of ids and attribute values, whose connected
components are the clusters. A value shared by a huge number of ids is one
pre-aggregated key; no pairs of ids are ever generated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from profileflow.functions.jsontext import trim_space
from profileflow.operators.components import connected_components
from profileflow.session import stage


def identity_links(profiles: DataFrame) -> DataFrame:
    """Distinct (id, value) links; e-mails compare trimmed and lower-cased, nulls and empties never link."""
    email = F.lower(trim_space(F.col("email")))
    vals = F.array(
        F.when(email != "", F.concat(F.lit("e:"), email)),
        F.when(F.col("phone") != "", F.concat(F.lit("p:"), F.col("phone"))),
        F.when(F.col("username") != "", F.concat(F.lit("u:"), F.col("username"))),
    )
    links = profiles.filter(F.col("id").isNotNull()).select("id", F.explode(vals).alias("value"))
    return links.filter(F.col("value").isNotNull()).distinct()


def connected_ids(links: DataFrame, work: str) -> DataFrame:
    """Per linked id, ``label``: the smallest id of its connected component.

    Ids are numbered, and each is linked to the lowest number among those who share
    a value with it, so labelling handles pairs of numbers instead of texts. Every round
    of labelling is a table under ``work``.
    """
    links = stage(links, f"{work}/links")
    numbers = stage(links.select("id").distinct().withColumn("node", F.monotonically_increasing_id()),
                    f"{work}/numbers")
    shared = stage(links.join(numbers, "id").select("value", "node"), f"{work}/shared")
    lowest = shared.groupBy("value").agg(F.min("node").alias("low"))
    edges = shared.join(lowest, "value").select("node", "low")
    found = stage(connected_components(edges, work).join(numbers, "node").select("id", "component"), f"{work}/found")
    labels = found.groupBy("component").agg(F.min("id").alias("label"))
    return found.join(labels, "component").select("id", "label")


def clusters(profiles: DataFrame, work: str) -> DataFrame:
    """``id, cluster_id, cluster_size`` for ids in clusters of two or more."""
    labels = connected_ids(identity_links(profiles), work)
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("cluster_size"))
    out = labels.join(sizes.filter(F.col("cluster_size") >= 2), "label")
    return out.select("id", F.col("label").alias("cluster_id"), "cluster_size")


def golden_records(profiles: DataFrame, members: DataFrame, stored: DataFrame,
                   fields: list[str], order_cols: list[str]) -> DataFrame:
    """One merged profile per cluster.

    Each field takes its most recent non-null value among the cluster's
    messages (by ``order_cols``), falling back to the stored row of the
    cluster's primary id. The primary id is the smallest stored id of the
    cluster, else the cluster id. All steps aggregate by cluster, so a
    large cluster is reduced map-side.
    """
    order = F.struct(*[F.col(c) for c in order_cols])
    df = profiles.join(members, "id")
    latest = df.groupBy("cluster_id").agg(
        F.first("cluster_size").alias("cluster_size"),
        F.max(F.col(order_cols[0])).alias("last_seen"),
        *[F.max_by(F.col(f), F.when(F.col(f).isNotNull(), order)).alias(f) for f in fields])
    stored_members = members.join(stored.select("id"), "id", "left_semi")
    per_cluster = stored_members.groupBy("cluster_id").agg(
        F.count(F.lit(1)).alias("n_stored"), F.min("id").alias("_primary"))
    out = latest.join(per_cluster, "cluster_id", "left")
    base = stored.select(F.col("id").alias("_primary"),
                         *[F.col(f).alias("_s_" + f) for f in fields if f != "id"])
    out = out.join(base, "_primary", "left")
    return out.select(
        "cluster_id",
        F.coalesce("_primary", "cluster_id").alias("primary_id"),
        "cluster_size",
        F.coalesce("n_stored", F.lit(0)).cast("bigint").alias("n_stored"),
        *[F.coalesce(F.col(f), F.col("_s_" + f)).alias(f) for f in fields if f != "id"],
        "last_seen")
