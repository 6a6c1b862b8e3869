"""What changed between two states of a keyed table, and applying it again.

Both states are laid over each other and grouped by key, so a key may be NULL,
each state is shuffled once, and no join has to deal with missing sides.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ADDED, REMOVED, CHANGED = "added", "removed", "changed"


def _overlay(sides: dict[str, DataFrame], keys: Sequence[str]) -> DataFrame:
    """One row per key, with the other columns of each side as a struct, NULL where the side lacks the key."""
    rows = None
    for name, df in sides.items():
        values = F.struct(*[F.col(c) for c in df.columns if c not in keys])
        side = df.select(*keys, values.alias(name))
        rows = side if rows is None else rows.unionByName(side, allowMissingColumns=True)
    return rows.groupBy(*keys).agg(*[F.first(name, ignorenulls=True).alias(name) for name in sides])


def table_changes(old: DataFrame, new: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows added, removed or changed from ``old`` to ``new``, two tables with the same columns and one row per key.

    Columns: the keys, ``change``, and every other column twice, as ``old_<name>``
    and ``new_<name>``, NULL where that side lacks the row. NULL equals only NULL.
    Equal rows are left out.
    """
    values = [c for c in old.columns if c not in keys]
    change = (
        F.when(F.col("old").isNull(), ADDED)
        .when(F.col("new").isNull(), REMOVED)
        .when(~F.col("old").eqNullSafe(F.col("new")), CHANGED)
    )
    both = _overlay({"old": old, "new": new.select(*old.columns)}, keys).withColumn("change", change)
    return both.where("change IS NOT NULL").select(
        *keys, "change", *[F.col(f"{side}.{c}").alias(f"{side}_{c}") for c in values for side in ("old", "new")]
    )


def apply_changes(old: DataFrame, changes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The table that ``old`` becomes by ``changes``, the result of :func:`table_changes`."""
    values = [c for c in old.columns if c not in keys]
    news = changes.select(*keys, "change", *[F.col(f"new_{c}").alias(c) for c in values])
    both = _overlay({"old": old, "new": news}, keys)
    kept = both.where(F.col("new").isNull() | (F.col("new.change") != REMOVED))
    return kept.select(*keys, *[F.when(F.col("new").isNull(), F.col(f"old.{c}")).otherwise(F.col(f"new.{c}")).alias(c) for c in values])
