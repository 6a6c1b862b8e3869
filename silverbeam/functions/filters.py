"""Exact exclusion of literal values."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def exclude_values(df: DataFrame, exclusions: Mapping[str, Iterable[str]]) -> DataFrame:
    """Drop rows whose column value is in the given literal list.

    Semantics follow SQL ``col NOT IN (...)``: matching is exact and
    case-sensitive, tests on several columns are joined by AND, and a row
    whose tested column is NULL is dropped as well. An empty list means no
    filter for that column; NULL list members are rejected because they would
    make ``NOT IN`` drop every row.

    Apply it to grouping keys only: there it commutes with the grouped
    minimum, so Catalyst may push it down to the scan.
    """
    tests = []
    for column, values in exclusions.items():
        values = list(values)
        if not values:
            continue
        if any(v is None for v in values):
            raise ValueError(f"NULL in the exclusion list of {column!r}")
        tests.append(F.col(column).isNotNull() & ~F.col(column).isin(values))
    if not tests:
        return df
    return df.where(reduce(lambda a, b: a & b, tests))
