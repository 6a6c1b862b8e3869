"""First-seen cohorts: who appeared first where, and when.

The reports all answer "how many entities were first seen in each place in
each period?". They are two grouped aggregations:

1. :func:`first_seen` – the earliest time per (place keys, entity). A grouped
   ``min`` plans as a partial aggregate before the shuffle and a final one
   after it, so repeated rows and hot keys are combined map-side.
2. :func:`count_by` – per (place keys, period), the number of non-NULL
   entities among those first-seen pairs. Also partial + final.

Rules kept on purpose: "first" is per place (an entity seen in two places
counts in both); the minimum is taken before the year (a distinct count per
year would differ); NULL keys are grouping values; NULL entities are not
counted, so a group may report 0.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from silverbeam.functions.calendar import as_timestamp
from silverbeam.functions.filters import exclude_values


def first_seen(
    df: DataFrame,
    by: Sequence[str],
    entity: str = "member_id",
    ts: str = "joined",
) -> DataFrame:
    """Earliest non-NULL ``ts`` per (``by``..., ``entity``); NULL if all are NULL."""
    keys = [*by, entity]
    return (
        df.select(*keys, as_timestamp(df, ts).alias(ts))
        .groupBy(*keys)
        .agg(F.min(ts).alias(ts))
    )


def count_by(df: DataFrame, by: Sequence[str], col: str, name: str) -> DataFrame:
    """Number of non-NULL ``col`` values per ``by`` group."""
    return df.groupBy(*by).agg(F.count(col).alias(name))


def new_entities(
    df: DataFrame,
    by: Sequence[str],
    entity: str = "member_id",
    ts: str = "joined",
    exclude: Mapping[str, Iterable[str]] | None = None,
    count_name: str = "new_members",
    year_name: str = "anio",
    month_name: str | None = None,
) -> DataFrame:
    """Count entities by the period of their first ``ts`` in each ``by`` place.

    ``exclude`` maps grouping keys to literal values to drop (``NOT IN``
    semantics). Exclusion on grouping keys commutes with the minimum, so it is
    applied first and Catalyst pushes it into the scan.
    """
    by = list(by)
    if exclude:
        unknown = set(exclude) - set(by)
        if unknown:
            raise ValueError(f"exclusions must name grouping keys, not {sorted(unknown)}")
        df = exclude_values(df, exclude)
    firsts = first_seen(df, by, entity, ts)
    periods = {year_name: F.year(ts)}
    if month_name:
        periods[month_name] = F.month(ts)
    return count_by(firsts.withColumns(periods), [*by, *periods], entity, count_name)
