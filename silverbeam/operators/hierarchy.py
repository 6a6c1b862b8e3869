"""Root of every node in a parent-pointer hierarchy, by pointer doubling.

Each round joins the node table with itself so that every unfinished node
jumps to its ancestor's ancestor: after ``r`` rounds a node has followed
``2**r`` parent links. Chains of length ``L`` finish in ``ceil(log2 L)``
rounds, so a hierarchy of ``N`` nodes needs at most ``ceil(log2 N) + 1``
rounds whatever its shape. Nodes still unfinished after that lie on, or lead
into, a cycle. Lineage is cut with ``checkpoint()`` every round.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def resolve_roots(
    nodes: DataFrame,
    node: str,
    parent: str,
    root_name: str = "root_id",
    depth_name: str = "depth",
    broken_name: str = "broken",
) -> DataFrame:
    """One row per ``node``: its root, the steps to it, and whether the chain is broken.

    A chain ends at a node with NULL parent (its root, not broken) or at a
    node whose parent is not in the table (that node is the root, broken).
    A chain that revisits a node gives NULL root and depth, broken true.
    """
    spark = nodes.sparkSession
    base = nodes.select(F.col(node).alias("n"), F.col(parent).alias("p")).dropDuplicates(["n"])
    known = base.select(F.col("n").alias("p"), F.lit(True).alias("p_known"))
    start = base.join(known, "p", "left").select(
        "n",
        F.when(F.col("p").isNull() | F.col("p_known").isNull(), F.col("n")).otherwise(F.col("p")).alias("a"),
        F.when(F.col("p").isNull() | F.col("p_known").isNull(), 0).otherwise(1).alias("d"),
        (F.col("p").isNull() | F.col("p_known").isNull()).alias("done"),
        (F.col("p").isNotNull() & F.col("p_known").isNull()).alias("broken"),
    )
    state = start.checkpoint()
    total = state.count()
    rounds = math.ceil(math.log2(max(total, 2))) + 1
    for _ in range(rounds):
        if state.where(~F.col("done")).limit(1).count() == 0:
            break
        ahead = state.select(
            F.col("n").alias("a"),
            F.col("a").alias("a2"),
            F.col("d").alias("d2"),
            F.col("done").alias("done2"),
            F.col("broken").alias("broken2"),
        )
        moved = state.join(ahead, "a", "left")
        state = moved.select(
            "n",
            F.when(F.col("done"), F.col("a")).otherwise(F.col("a2")).alias("a"),
            F.when(F.col("done"), F.col("d")).otherwise(F.col("d") + F.col("d2")).alias("d"),
            F.when(F.col("done"), True).otherwise(F.col("done2")).alias("done"),
            F.when(F.col("done"), F.col("broken")).otherwise(F.col("broken2")).alias("broken"),
        ).checkpoint()
    return state.select(
        F.col("n").alias(node),
        F.when(F.col("done"), F.col("a")).alias(root_name),
        F.when(F.col("done"), F.col("d")).cast("int").alias(depth_name),
        (F.col("broken") | ~F.col("done")).alias(broken_name),
    )
