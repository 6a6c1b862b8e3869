"""Iterative graph computations as DataFrame joins and grouped aggregates.

Every round is a join of an edge list with a per-node table and a grouped
``min`` or ``sum`` (partial aggregation before the shuffle, so a node with a
huge degree is combined map-side). Each round's table is cut from its lineage
with ``checkpoint()``, so plans stay small and a lost executor only recomputes
one round. Convergence is checked with one small aggregate per round; nothing
but that row reaches the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """(id, component): the smallest vertex id reachable from each vertex.

    ``vertices`` has a column ``id``; ``edges`` has ``src`` and ``dst``
    (undirected). Vertices without edges are their own component.
    """
    linked = component_labels(edges)
    return vertices.select("id").distinct().join(linked, "id", "left").select(
        "id", F.coalesce("component", "id").alias("component")
    )


def component_labels(edges: DataFrame) -> DataFrame:
    """(id, component) for every vertex that has an edge to another vertex.

    Alternates two steps until the links stop changing. In the first, each
    vertex hands its larger neighbours to the smallest vertex it knows; in
    the second, its smaller ones. Every component ends as a star around its
    smallest id. Distances shrink by a factor each time, so the number of
    rounds follows the logarithm of the longest chain and needs no limit. No
    vertex ever gathers its neighbours: both steps are a grouped ``min`` and
    an equi-join, which adaptive execution splits for vertices of high degree.
    """
    links = edges.where(F.col("src") != F.col("dst")).select(
        F.greatest("src", "dst").alias("u"), F.least("src", "dst").alias("v")
    ).distinct().checkpoint()
    before = _fingerprint(links)
    while before[0]:
        both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        smallest = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        lifted = both.where(F.col("v") > F.col("u")).join(smallest, "u").select(
            F.col("v").alias("u"), F.col("m").alias("v")
        ).distinct()
        smallest = lifted.groupBy("u").agg(F.min("v").alias("m"))
        links = lifted.join(smallest, "u").where(F.col("v") != F.col("m")).select(
            F.col("v").alias("u"), F.col("m").alias("v")
        ).unionByName(smallest.select("u", F.col("m").alias("v"))).distinct().checkpoint()
        after = _fingerprint(links)
        if after == before:
            break
        before = after
    return links.select(F.col("u").alias("id"), F.col("v").alias("component")).unionByName(
        links.select(F.col("v").alias("id"), F.col("v").alias("component")).distinct()
    )


def _fingerprint(links: DataFrame) -> tuple[int, int]:
    """Row count and an order-free digest of a set of links."""
    digest = F.bit_xor(F.xxhash64("u", "v"))
    row = links.agg(F.count(F.lit(1)), F.coalesce(digest, F.lit(0))).first()
    return row[0], row[1]


def bipartite_components(
    edges: DataFrame,
    left: str,
    right: str,
    right_ids: DataFrame | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Components of a two-sided graph, labelled by the smallest ``right`` id.

    ``edges`` links ``left`` nodes (e.g. members) to ``right`` nodes (e.g.
    groups); the two id spaces may overlap. ``right_ids`` lists right nodes
    that may have no edges. The right nodes of one left node are linked to
    the smallest of them, never to each other. Returns (right nodes with
    ``component``, left nodes with ``component``).
    """
    e = edges.select(F.col(left).alias("l"), F.col(right).alias("r")).distinct().checkpoint()
    first = e.groupBy("l").agg(F.min("r").alias("first"))
    nodes = e.select(F.col("r").alias("id"))
    if right_ids is not None:
        nodes = nodes.unionByName(right_ids.select(F.col(right).alias("id")))
    labels = connected_components(
        nodes, e.join(first, "l").select(F.col("r").alias("src"), F.col("first").alias("dst"))
    ).checkpoint()
    return (
        labels.select(F.col("id").alias(right), "component"),
        first.join(labels, F.col("first") == F.col("id")).select(F.col("l").alias(left), "component"),
    )


def shared_member_pagerank(
    memberships: DataFrame,
    member: str,
    group: str,
    groups: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-6,
) -> DataFrame:
    """Weighted PageRank of groups whose edge weights count shared members.

    The weight of groups a != b is the number of distinct members in both;
    ``W(u)`` is the total weight of u. Weights are never materialised as
    group pairs (a member in many groups would produce the square of that
    many pairs). Instead, with ``x(u) = rank(u) / W(u)``:

        sum_u rank(u) * w(u, v) / W(u) = sum_{m in v} S(m) - |v| * x(v),
        S(m) = sum_{u containing m} x(u),
        W(u) = sum_{m in u} (deg(m) - 1)

    so each round is two joins with the membership list and two grouped sums.
    Groups with W = 0 spread their rank evenly over all N groups. Stops when
    the largest relative change of a rank is below ``tolerance``.
    """
    edges = memberships.select(F.col(member).alias("m"), F.col(group).alias("g")).where(
        F.col("m").isNotNull()
    ).distinct()
    deg = edges.groupBy("m").agg(F.count(F.lit(1)).alias("deg"))
    edges = edges.join(deg, "m").checkpoint()
    node_ids = groups.select(F.col(group).alias("g")).distinct()
    per_group = edges.groupBy("g").agg(
        F.count(F.lit(1)).alias("size"), F.sum(F.col("deg") - 1).alias("w_total")
    )
    nodes = node_ids.join(per_group, "g", "left").select(
        "g",
        F.coalesce("size", F.lit(0)).cast("double").alias("size"),
        F.coalesce("w_total", F.lit(0)).cast("double").alias("w_total"),
    )
    n = nodes.count()
    if n == 0:
        return nodes.select(F.col("g").alias(group), F.lit(0.0).alias("rank"))
    state = nodes.withColumn("rank", F.lit(1.0 / n)).checkpoint()
    while True:
        x = state.select("g", F.when(F.col("w_total") > 0, F.col("rank") / F.col("w_total")).otherwise(0.0).alias("x"))
        s = edges.join(x, "g").groupBy("m").agg(F.sum("x").alias("s"))
        inflow = edges.join(s, "m").groupBy("g").agg(F.sum("s").alias("inflow"))
        dangling = state.where(F.col("w_total") == 0).select(F.coalesce(F.sum("rank"), F.lit(0.0))).scalar()
        new_rank = (1 - damping) / n + damping * (
            F.coalesce(F.col("inflow"), F.lit(0.0))
            - F.col("size") * F.when(F.col("w_total") > 0, F.col("rank") / F.col("w_total")).otherwise(0.0)
            + dangling / n
        )
        nxt = state.join(inflow, "g", "left").select(
            "g", "size", "w_total", new_rank.alias("rank"), F.col("rank").alias("old")
        ).checkpoint()
        delta = nxt.select(F.max(F.abs(F.col("rank") - F.col("old")) / F.col("rank"))).first()[0]
        state = nxt.drop("old")
        if delta is not None and delta < tolerance:
            return state.select(F.col("g").alias(group), "rank")
