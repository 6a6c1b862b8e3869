"""Reports and clean-up jobs over the membership export."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from silverbeam.operators.changes import table_changes
from silverbeam.sinks.tables import write_table
from silverbeam.sources.tables import read_named, read_table
from silverbeam.workspace import scratch_folder


def member_activity_summary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per member: rows, groups, cities, first join and last visit."""
    members = read_named(spark, tables_dir, "members")
    return (
        members.where(F.col("member_id").isNotNull())
        .groupBy("member_id")
        .agg(
            F.count(F.lit(1)).alias("row_count"),
            F.countDistinct("group_id").alias("group_count"),
            F.countDistinct("city").alias("city_count"),
            F.min("joined").alias("first_joined"),
            F.max("visited").alias("last_visited"),
        )
    )


def latest_joins(members: DataFrame) -> DataFrame:
    """(member_id, group_id, joined): each membership of an export with its latest known join."""
    return members.where("member_id IS NOT NULL").groupBy("member_id", "group_id").agg(F.max("joined").alias("joined"))


def membership_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Memberships added, removed or joined at another time between two deliveries of the export."""
    return table_changes(latest_joins(old), latest_joins(new), ["member_id", "group_id"])


def group_membership_stats_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Size and join span of every group seen in the export, with its name."""
    members = read_named(spark, tables_dir, "members")
    groups = read_named(spark, tables_dir, "community_groups").select("group_id", "group_name")
    stats = members.groupBy("group_id").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.countDistinct("member_id").alias("distinct_members"),
        F.min("joined").alias("first_join"),
        F.max("joined").alias("last_join"),
    )
    return stats.join(groups, "group_id", "left").select(
        "group_id", "group_name", "row_count", "distinct_members", "first_join", "last_join"
    )


def data_quality_profile(df: DataFrame) -> DataFrame:
    """Per column: all rows, NULL rows and distinct non-NULL values.

    One aggregation pass; distinct counts compare text byte for byte and
    doubles by value (Spark normalises -0.0 and NaN in grouping).
    """
    aggs = [F.count(F.lit(1)).alias("__rows")]
    for c in df.columns:
        aggs.append(F.count(F.col(c)).alias(f"__nn_{c}"))
        aggs.append(F.countDistinct(F.col(c)).alias(f"__d_{c}"))
    wide = df.agg(*aggs)
    entries = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.col("__rows").alias("row_count"),
            (F.col("__rows") - F.col(f"__nn_{c}")).alias("null_count"),
            F.col(f"__d_{c}").alias("distinct_count"),
        )
        for c in df.columns
    ]
    return wide.select(F.explode(F.array(*entries)).alias("p")).select("p.*")


def data_quality_profile_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, NULLs and distinct values of every column of the membership export."""
    return data_quality_profile(read_named(spark, tables_dir, "members"))


def members_distinct(members: DataFrame) -> DataFrame:
    """Exact repeated rows removed (NULL equals NULL; rows differing anywhere stay)."""
    return members.dropDuplicates()


def members_distinct_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the de-duplicated export as a clean bronze table and read it back."""
    members = read_named(spark, tables_dir, "members")
    path = os.path.join(scratch_folder(spark, "bronze"), "members_distinct")
    write_table(members_distinct(members), path)
    return read_table(spark, path)


# Validity window of join times: from 2002-01-01 to 2027-01-01 (inclusive bounds).
JOINED_EARLIEST = "2002-01-01 00:00:00"
JOINED_LATEST = "2027-01-01 00:00:00"


def failure_reason() -> Column:
    """First failing rule of a membership row, or NULL when all pass."""
    joined = F.col("joined")
    return (
        F.when(F.col("member_id").isNull(), "missing_member_id")
        .when(joined.isNull(), "missing_joined")
        .when(
            (joined < F.lit(JOINED_EARLIEST).cast("timestamp_ntz"))
            | (joined > F.lit(JOINED_LATEST).cast("timestamp_ntz")),
            "joined_out_of_range",
        )
        .when(F.col("visited").isNotNull() & (F.col("visited") < joined), "visited_before_joined")
        .when(F.coalesce((F.col("lat") == 0) & (F.col("lon") == 0), F.lit(False)), "zero_coordinates")
    )


def validate_members(members: DataFrame, valid_path: str, quarantine_path: str) -> DataFrame:
    """Write valid rows and quarantined rows (with reason) to two tables.

    Returns the count of rows per reason (NULL reason = valid), read from the
    stored tables, so valid plus quarantined equals the input row count.
    """
    tagged = members.withColumn("reason", failure_reason())
    write_table(tagged.where(F.col("reason").isNull()).drop("reason"), valid_path)
    write_table(
        tagged.where(F.col("reason").isNotNull()).select(
            "member_id", "group_id", "joined", "visited", "reason"
        ),
        quarantine_path,
    )
    spark = members.sparkSession
    valid = read_table(spark, valid_path).select(F.lit(None).cast("string").alias("reason"))
    bad = read_table(spark, quarantine_path).select("reason")
    return valid.unionByName(bad).groupBy("reason").agg(F.count(F.lit(1)).alias("rows"))


def members_validate_quarantine_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantined membership rows with the first rule they fail.

    The valid rows, the quarantined rows and the row count per reason are
    stored as three tables side by side (``members_valid``,
    ``members_quarantine``, ``members_quarantine_counts``).
    """
    members = read_named(spark, tables_dir, "members")
    root = scratch_folder(spark, "validate")
    quarantine = os.path.join(root, "members_quarantine")
    counts = validate_members(members, os.path.join(root, "members_valid"), quarantine)
    write_table(counts, os.path.join(root, "members_quarantine_counts"))
    return read_table(spark, quarantine)


# --------------------------------------------------------------------------
# The same results in plain SQL, for cross-checking with another engine.
# --------------------------------------------------------------------------

MEMBER_ACTIVITY_SUMMARY_SQL = """
SELECT member_id, count(*) AS row_count, count(DISTINCT group_id) AS group_count,
       count(DISTINCT city) AS city_count, min(joined) AS first_joined, max(visited) AS last_visited
FROM members WHERE member_id IS NOT NULL GROUP BY member_id
"""

GROUP_MEMBERSHIP_STATS_SQL = """
SELECT m.group_id, g.group_name, m.row_count, m.distinct_members, m.first_join, m.last_join
FROM (SELECT group_id, count(*) AS row_count, count(DISTINCT member_id) AS distinct_members,
             min(joined) AS first_join, max(joined) AS last_join
      FROM members GROUP BY group_id) m
LEFT JOIN community_groups g ON m.group_id = g.group_id
"""

MEMBERS_DISTINCT_SQL = "SELECT DISTINCT * FROM members"

MEMBERS_VALIDATE_QUARANTINE_SQL = """
SELECT member_id, group_id, joined, visited, reason FROM (
  SELECT *, CASE
    WHEN member_id IS NULL THEN 'missing_member_id'
    WHEN joined IS NULL THEN 'missing_joined'
    WHEN joined < TIMESTAMP '2002-01-01 00:00:00' OR joined > TIMESTAMP '2027-01-01 00:00:00'
      THEN 'joined_out_of_range'
    WHEN visited IS NOT NULL AND visited < joined THEN 'visited_before_joined'
    WHEN lat = 0 AND lon = 0 THEN 'zero_coordinates'
  END AS reason FROM members)
WHERE reason IS NOT NULL
"""

# One statement per membership column.
DATA_QUALITY_PROFILE_SQL = """
SELECT 'member_id' AS column_name, count(*) AS row_count, count(*) - count(member_id) AS null_count, count(DISTINCT member_id) AS distinct_count FROM members
UNION ALL
SELECT 'member_name' AS column_name, count(*) AS row_count, count(*) - count(member_name) AS null_count, count(DISTINCT member_name) AS distinct_count FROM members
UNION ALL
SELECT 'bio' AS column_name, count(*) AS row_count, count(*) - count(bio) AS null_count, count(DISTINCT bio) AS distinct_count FROM members
UNION ALL
SELECT 'city' AS column_name, count(*) AS row_count, count(*) - count(city) AS null_count, count(DISTINCT city) AS distinct_count FROM members
UNION ALL
SELECT 'country' AS column_name, count(*) AS row_count, count(*) - count(country) AS null_count, count(DISTINCT country) AS distinct_count FROM members
UNION ALL
SELECT 'hometown' AS column_name, count(*) AS row_count, count(*) - count(hometown) AS null_count, count(DISTINCT hometown) AS distinct_count FROM members
UNION ALL
SELECT 'joined' AS column_name, count(*) AS row_count, count(*) - count(joined) AS null_count, count(DISTINCT joined) AS distinct_count FROM members
UNION ALL
SELECT 'lat' AS column_name, count(*) AS row_count, count(*) - count(lat) AS null_count, count(DISTINCT lat) AS distinct_count FROM members
UNION ALL
SELECT 'link' AS column_name, count(*) AS row_count, count(*) - count(link) AS null_count, count(DISTINCT link) AS distinct_count FROM members
UNION ALL
SELECT 'lon' AS column_name, count(*) AS row_count, count(*) - count(lon) AS null_count, count(DISTINCT lon) AS distinct_count FROM members
UNION ALL
SELECT 'member_status' AS column_name, count(*) AS row_count, count(*) - count(member_status) AS null_count, count(DISTINCT member_status) AS distinct_count FROM members
UNION ALL
SELECT 'state' AS column_name, count(*) AS row_count, count(*) - count(state) AS null_count, count(DISTINCT state) AS distinct_count FROM members
UNION ALL
SELECT 'visited' AS column_name, count(*) AS row_count, count(*) - count(visited) AS null_count, count(DISTINCT visited) AS distinct_count FROM members
UNION ALL
SELECT 'group_id' AS column_name, count(*) AS row_count, count(*) - count(group_id) AS null_count, count(DISTINCT group_id) AS distinct_count FROM members
"""
