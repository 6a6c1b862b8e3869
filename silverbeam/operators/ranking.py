"""Consecutive ranks over a whole table without gathering it in one task.

A global ``row_number()`` window has no partition key, so Spark evaluates it
in a single task. Instead the table is sorted (range-partitioned, so each
partition holds one contiguous slice of the order) and checkpointed so its
partitions are fixed; the row count of every partition gives each partition
its starting offset (a table with one row per partition), and rows are
numbered within their own partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def consecutive_rank(df: DataFrame, order: Sequence[Column], name: str = "rank") -> DataFrame:
    """``df`` with ``name`` = 1, 2, ... in the given total order."""
    order = list(order)
    ordered = df.orderBy(*order).withColumn("__pid", F.spark_partition_id()).checkpoint()
    sizes = ordered.groupBy("__pid").agg(F.count(F.lit(1)).alias("__n"))
    before = Window.orderBy("__pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("__pid", F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__offset"))
    within = Window.partitionBy("__pid").orderBy(*order)
    return (
        ordered.join(offsets, "__pid")
        .withColumn(name, F.col("__offset") + F.row_number().over(within))
        .drop("__pid", "__offset")
    )
