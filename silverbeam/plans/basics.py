"""The building blocks of the cohort reports, each as a small job over the
membership export: projection, derived columns, exclusions, subqueries,
session views, grouping by position, sorting, calendar parts and casts.

They show how each step is written with Spark (DataFrame calls or Spark
SQL) and are checked one by one against the same statement in plain SQL.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from silverbeam.functions.calendar import with_calendar
from silverbeam.functions.filters import exclude_values
from silverbeam.operators.cohorts import count_by, first_seen
from silverbeam.plans.cohort_reports import CITY_TABLE, LOCATION_EXCLUSIONS, new_members_by_city
from silverbeam.plans.refresh import SERVED_COLUMNS
from silverbeam.sinks.catalog import publish_table
from silverbeam.sinks.tables import write_table
from silverbeam.sources.tables import read_named
from silverbeam.workspace import scratch_folder


def project_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five columns the cohort reports use."""
    return read_named(spark, tables_dir, "members").select("country", "state", "city", "member_id", "joined")


def derive_columns_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Members with the calendar year and month of their join appended."""
    members = read_named(spark, tables_dir, "members").select("member_id", "city", "joined")
    return with_calendar(members, "joined", "anio", "mes")


def year_of_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Calendar year of every join time."""
    members = read_named(spark, tables_dir, "members")
    return members.select("member_id", "joined", F.year("joined").alias("anio"))


def month_of_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Calendar month (1 to 12) of every join time."""
    members = read_named(spark, tables_dir, "members")
    return members.select("member_id", "joined", F.month("joined").alias("mes"))


def exclude_values_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows whose state is not 'ca' and city not 'Chicago Park' (NULLs dropped)."""
    members = read_named(spark, tables_dir, "members").select("member_id", "state", "city", "joined")
    return exclude_values(members, LOCATION_EXCLUSIONS)


def count_by_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Non-NULL members per city (repeats counted)."""
    return count_by(read_named(spark, tables_dir, "members"), ["city"], "member_id", "members")


def sort_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First joins per city and member, sorted by city then member, NULLs first."""
    return first_seen(read_named(spark, tables_dir, "members"), ["city"]).orderBy("city", "member_id")


def _with_view(spark: SparkSession, tables_dir: str) -> str:
    name = f"members_{uuid.uuid4().hex[:8]}"
    read_named(spark, tables_dir, "members").createOrReplaceTempView(name)
    return name


def derived_table_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """New members per location and year, counted in SQL from a table of first joins that exists only in the query."""
    return spark.sql(
        """
        SELECT country, state, city, year(first_join) AS anio, count(member_id) AS cont_members
        FROM (SELECT country, state, city, member_id, min(joined) AS first_join
              FROM {members}
              WHERE state <> 'ca' AND city <> 'Chicago Park'
              GROUP BY ALL)
        GROUP BY ALL
        ORDER BY ALL
        """,
        members=read_named(spark, tables_dir, "members"),
    )


def group_by_ordinal_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Earliest join per city and member with the keys named by position."""
    source = _with_view(spark, tables_dir)
    return spark.sql(f"SELECT city, member_id, min(joined) AS joined FROM {source} GROUP BY 1, 2")


def temp_view_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stacked session views, one replaced by a new definition, read back as a DataFrame."""
    source = _with_view(spark, tables_dir)
    first, counts = f"{source}_first", f"{source}_counts"
    spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW {first} AS SELECT city, member_id FROM {source}")
    spark.sql(
        f"""CREATE OR REPLACE TEMPORARY VIEW {first} AS
            SELECT city, member_id, min(joined) AS joined FROM {source} GROUP BY city, member_id"""
    )
    spark.sql(
        f"""CREATE OR REPLACE TEMPORARY VIEW {counts} AS
            SELECT city, year(joined) AS anio, count(member_id) AS cont_members
            FROM {first} GROUP BY city, year(joined)"""
    )
    return spark.table(counts)


def cast_columns_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Values as text and as integers; text that is not a number becomes NULL."""
    members = read_named(spark, tables_dir, "members")
    return members.select(
        "member_id",
        F.col("group_id").cast("string").alias("group_text"),
        F.col("group_id").cast("string").try_cast("int").alias("group_int"),
        F.col("state").try_cast("int").alias("state_int"),
    )


def external_table_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the city report, then expose it as a typed serving table in a new
    namespace and read it through the catalog."""
    members = read_named(spark, tables_dir, "members")
    root = scratch_folder(spark, "external")
    path = os.path.join(root, CITY_TABLE)
    write_table(new_members_by_city(members), path)
    database = f"serving_{os.path.basename(root).replace('-', '_')}"
    return publish_table(spark, database, CITY_TABLE, path, SERVED_COLUMNS[CITY_TABLE])


# --------------------------------------------------------------------------
# The same results in plain SQL, for cross-checking with another engine.
# --------------------------------------------------------------------------

PROJECT_SQL = "SELECT country, state, city, member_id, joined FROM members"

DERIVE_COLUMNS_SQL = """
SELECT member_id, city, joined, CAST(year(joined) AS INTEGER) AS anio,
       CAST(month(joined) AS INTEGER) AS mes
FROM members
"""

YEAR_OF_SQL = "SELECT member_id, joined, CAST(year(joined) AS INTEGER) AS anio FROM members"

MONTH_OF_SQL = "SELECT member_id, joined, CAST(month(joined) AS INTEGER) AS mes FROM members"

EXCLUDE_VALUES_SQL = """
SELECT member_id, state, city, joined FROM members
WHERE state NOT IN ('ca') AND city NOT IN ('Chicago Park')
"""

COUNT_BY_SQL = "SELECT city, count(member_id) AS members FROM members GROUP BY city"

SORT_SQL = """
SELECT city, member_id, min(joined) AS joined FROM members GROUP BY city, member_id
ORDER BY city NULLS FIRST, member_id NULLS FIRST
"""

DERIVED_TABLE_SQL = """
SELECT country, state, city, CAST(year(joined) AS INTEGER) AS anio, count(member_id) AS cont_members
FROM (SELECT country, state, city, member_id, min(joined) AS joined
      FROM members GROUP BY country, state, city, member_id)
WHERE state NOT IN ('ca') AND city NOT IN ('Chicago Park')
GROUP BY 1, 2, 3, 4
"""

GROUP_BY_ORDINAL_SQL = "SELECT city, member_id, min(joined) AS joined FROM members GROUP BY 1, 2"

TEMP_VIEW_SQL = """
SELECT city, CAST(year(joined) AS INTEGER) AS anio, count(member_id) AS cont_members
FROM (SELECT city, member_id, min(joined) AS joined FROM members GROUP BY city, member_id)
GROUP BY 1, 2
"""

CAST_COLUMNS_SQL = """
SELECT member_id, CAST(group_id AS VARCHAR) AS group_text,
       CAST(CAST(group_id AS VARCHAR) AS INTEGER) AS group_int,
       TRY_CAST(state AS INTEGER) AS state_int
FROM members
"""

EXTERNAL_TABLE_SQL = """
SELECT city, CAST(year(joined) AS INTEGER) AS anio, count(member_id) AS count_member
FROM (SELECT city, member_id, min(joined) AS joined FROM members GROUP BY city, member_id)
GROUP BY 1, 2
"""
