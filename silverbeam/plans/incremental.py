"""Incremental maintenance of keyed tables from repeated or late deliveries.

* Membership per (member, group): first and last join, last visit.
* Events per event_id: the current version (later versions win; a stale
  version arriving late changes nothing).

Both are merges with idempotent reductions (see ``operators.merge``), so
the stored table equals a single merge of everything delivered, whatever the
batching, order or redelivery.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from silverbeam.operators.merge import merge_batch, read_merged
from silverbeam.operators.versions import current_versions, event_preference

MEMBERSHIP_KEY = ["member_id", "group_id"]
MEMBERSHIP_COLUMNS = [*MEMBERSHIP_KEY, "first_joined", "last_joined", "last_visited"]
EVENT_COLUMNS = ["event_id", "group_id", "event_time", "status", "yes_rsvp_count", "updated"]


def membership_rows(members: DataFrame) -> DataFrame:
    """Membership export rows in the shape of the stored membership table."""
    return members.where(F.col("member_id").isNotNull()).select(
        *MEMBERSHIP_KEY,
        F.col("joined").alias("first_joined"),
        F.col("joined").alias("last_joined"),
        F.col("visited").alias("last_visited"),
    )


def reduce_memberships(rows: DataFrame) -> DataFrame:
    return rows.groupBy(*MEMBERSHIP_KEY).agg(
        F.min("first_joined").alias("first_joined"),
        F.max("last_joined").alias("last_joined"),
        F.max("last_visited").alias("last_visited"),
    )


def merge_membership_batch(spark: SparkSession, path: str, members_batch: DataFrame) -> None:
    """Upsert one delivery of membership export rows into the table at ``path``."""
    merge_batch(spark, path, membership_rows(members_batch), reduce_memberships, MEMBERSHIP_COLUMNS)


def merged_memberships(spark: SparkSession, path: str) -> DataFrame:
    """All memberships merged into the table at ``path``, one row each."""
    return read_merged(spark, path, reduce_memberships)


def reduce_events(rows: DataFrame) -> DataFrame:
    return current_versions(rows, "event_id", event_preference(), columns=EVENT_COLUMNS[1:])


def merge_event_batch(spark: SparkSession, path: str, events_batch: DataFrame) -> None:
    """Upsert one delivery of event versions into the table at ``path``."""
    merge_batch(spark, path, events_batch, reduce_events, EVENT_COLUMNS)


def merged_events(spark: SparkSession, path: str) -> DataFrame:
    """The current version of every event merged into the table at ``path``."""
    return read_merged(spark, path, reduce_events)


# --------------------------------------------------------------------------
# The same results in plain SQL over the full tables, for cross-checking.
# --------------------------------------------------------------------------

MEMBERS_INCREMENTAL_MERGE_SQL = """
SELECT member_id, group_id, min(joined) AS first_joined, max(joined) AS last_joined,
       max(visited) AS last_visited
FROM members WHERE member_id IS NOT NULL GROUP BY member_id, group_id
"""

CURRENT_EVENTS_SQL = """
SELECT event_id, group_id, event_time, status, yes_rsvp_count, updated FROM (
  SELECT *, row_number() OVER (PARTITION BY event_id
         ORDER BY updated DESC, yes_rsvp_count DESC NULLS LAST, status ASC) AS rn
  FROM group_events) WHERE rn = 1
"""

DAILY_JOINS_BY_CITY_SQL = """
SELECT city, CAST(joined AS DATE) AS join_date, count(*) AS joins
FROM members WHERE joined IS NOT NULL GROUP BY 1, 2
"""
