"""Calendar parts of join times."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType


def as_timestamp(df: DataFrame, name: str) -> Column:
    """The column ``name`` as a timestamp.

    Text times (as JSON inference leaves them) are converted with ``try_cast``
    so a malformed value becomes NULL instead of failing the job, and the
    minimum is then taken over times, not over text.
    """
    if isinstance(df.schema[name].dataType, StringType):
        return F.col(name).try_cast("timestamp_ntz")
    return F.col(name)


def with_calendar(
    df: DataFrame,
    ts: str,
    year_name: str = "anio",
    month_name: str | None = None,
) -> DataFrame:
    """Append the calendar year (and optionally month, 1 to 12) of ``ts``."""
    cols = {year_name: F.year(ts)}
    if month_name:
        cols[month_name] = F.month(ts)
    return df.withColumns(cols)
