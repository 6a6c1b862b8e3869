"""First-join cohort reports over the membership export.

The three stored silver tables:

* ``members_usuarios_ciudad_aux3`` – members by city and year of first join
  in that city (DataFrame route, sorted).
* ``members_aux3_filtros`` – the same rows built through named session views
  in SQL, count named ``cont_members``. Despite the name it has no filter.
* ``usuarios_anuales_por_ciudad`` – by country, state, city and year, without
  state ``'ca'`` and city ``'Chicago Park'`` (exact matches), sorted. It is
  written to the same location its serving table reads.

Plus variants of the same cohort logic (by month, group, country, category,
cleaned place names, running totals, a rollup and top-k reports).

Functions named ``*_job`` take ``(spark, tables_dir)`` where ``tables_dir``
holds one Parquet table per name (``members.parquet`` …) and return the
report; the others are DataFrame-to-DataFrame transforms.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from silverbeam.functions.text import clean_place
from silverbeam.operators.cohorts import first_seen, new_entities
from silverbeam.sinks.tables import write_table
from silverbeam.sources.tables import read_named, read_table
from silverbeam.workspace import scratch_folder

# Names of the stored silver tables (also the served table names).
CITY_TABLE = "members_usuarios_ciudad_aux3"
CITY_SQL_TABLE = "members_aux3_filtros"
LOCATION_TABLE = "usuarios_anuales_por_ciudad"

# Exact values the location report leaves out: state 'ca' and city 'Chicago Park'.
LOCATION_EXCLUSIONS = {"state": ["ca"], "city": ["Chicago Park"]}


# --------------------------------------------------------------------------
# The three silver reports
# --------------------------------------------------------------------------


def new_members_by_city(members: DataFrame) -> DataFrame:
    """(city, anio, count_member) sorted by city, anio with NULLs first."""
    return new_entities(members, ["city"], count_name="count_member").orderBy("city", "anio")


def new_members_by_city_sql(spark: SparkSession, members: DataFrame, prefix: str = "") -> DataFrame:
    """The city report in SQL, unsorted, through two session views.

    ``<prefix>member_start_years`` has the year in which each member first
    joined in each city, ``<prefix>city_intake`` counts them. Both stay
    defined and can be read back with ``spark.table``.
    """
    years, intake = f"{prefix}member_start_years", f"{prefix}city_intake"
    spark.sql(
        "SELECT city, member_id, year(min(joined)) AS anio FROM {members} GROUP BY ALL", members=members
    ).createOrReplaceTempView(years)
    spark.sql(f"SELECT city, anio, count(member_id) AS cont_members FROM {years} GROUP BY ALL").createOrReplaceTempView(intake)
    return spark.table(intake)


def new_members_by_location(members: DataFrame) -> DataFrame:
    """(country, state, city, anio, cont_members) with the exclusions, sorted."""
    return new_entities(
        members,
        ["country", "state", "city"],
        exclude=LOCATION_EXCLUSIONS,
        count_name="cont_members",
    ).orderBy("country", "state", "city", "anio")


def build_silver(
    spark: SparkSession, members: DataFrame, silver_root: str, on_step=None, table_format: str = "parquet"
) -> dict[str, str]:
    """Write the three silver tables under ``silver_root``; return name -> path.

    The earliest join per (country, state, city, member) is computed once –
    the only aggregation over all membership rows – and checkpointed; the
    three reports are derived from it (the city reports take the minimum
    over country and state, which gives the same earliest join per city and
    member). ``on_step`` (optional) is called with ``"silver:<name>"``
    before each write.
    """
    prefix = f"silver_{uuid.uuid4().hex[:8]}_"
    places = first_seen(members, ["country", "state", "city"]).checkpoint()
    reports = {
        CITY_TABLE: new_members_by_city(places),
        CITY_SQL_TABLE: new_members_by_city_sql(spark, places, prefix),
        LOCATION_TABLE: new_members_by_location(places),
    }
    paths = {}
    for name, report in reports.items():
        if on_step is not None:
            on_step(f"silver:{name}")
        path = os.path.join(silver_root, name)
        write_table(report, path, table_format)
        paths[name] = path
    return paths


def _store_and_read(spark: SparkSession, report: DataFrame, name: str) -> DataFrame:
    path = os.path.join(scratch_folder(spark, "silver"), name)
    write_table(report, path)
    return read_table(spark, path)


def new_members_by_city_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the city report as silver ``members_usuarios_ciudad_aux3``; return it sorted."""
    members = read_named(spark, tables_dir, "members")
    stored = _store_and_read(spark, new_members_by_city(members), CITY_TABLE)
    return stored.orderBy("city", "anio")


def new_members_by_city_sql_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the SQL-view city report as silver ``members_aux3_filtros``."""
    members = read_named(spark, tables_dir, "members")
    report = new_members_by_city_sql(spark, members, f"q_{uuid.uuid4().hex[:8]}_")
    return _store_and_read(spark, report, CITY_SQL_TABLE)


def new_members_by_location_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the location report as silver ``usuarios_anuales_por_ciudad``; return it sorted."""
    members = read_named(spark, tables_dir, "members")
    stored = _store_and_read(spark, new_members_by_location(members), LOCATION_TABLE)
    return stored.orderBy("country", "state", "city", "anio")


# --------------------------------------------------------------------------
# Intermediate tables, previews and top-k
# --------------------------------------------------------------------------


def first_seen_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(city, member_id, joined): earliest join per city and member."""
    return first_seen(read_named(spark, tables_dir, "members"), ["city"])


def top_k_job(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """First ``k`` rows of the sorted city report (planned as a top-k, no full sort)."""
    return new_members_by_city(read_named(spark, tables_dir, "members")).limit(k)


def preview_job(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """Any ``n`` rows of the membership export, for a quick look."""
    return read_named(spark, tables_dir, "members").limit(n)


# --------------------------------------------------------------------------
# Variants of the cohort
# --------------------------------------------------------------------------


def new_members_by_city_month_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(city, anio, mes, new_members): first joins per city by year and month."""
    members = read_named(spark, tables_dir, "members")
    return new_entities(members, ["city"], month_name="mes")


def new_members_by_group_year_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(group_id, anio, new_members): first joins per group by year."""
    return new_entities(read_named(spark, tables_dir, "members"), ["group_id"])


def new_members_by_country_year_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(country, anio, new_members): first joins anywhere in a country by year."""
    return new_entities(read_named(spark, tables_dir, "members"), ["country"])


def cumulative_members_by_city(city_report: DataFrame) -> DataFrame:
    """Running total of ``count_member`` per city over the years (NULL years left out).

    The window runs over the small report (cities x years), not over members.
    """
    w = Window.partitionBy("city").orderBy("anio").rowsBetween(Window.unboundedPreceding, 0)
    return (
        city_report.where(F.col("anio").isNotNull())
        .select(
            "city",
            "anio",
            F.col("count_member").alias("new_members"),
            F.sum("count_member").over(w).alias("total_members"),
        )
    )


def cumulative_members_by_city_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running total of first-time members per city over the years."""
    members = read_named(spark, tables_dir, "members")
    return cumulative_members_by_city(new_entities(members, ["city"], count_name="count_member"))


def new_members_rollup_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First-join counts at city, state, country and overall level per year.

    City-level counts are computed once; coarser levels are sums of those rows
    via ``ROLLUP`` over the small city-level table, labelled with
    ``grouping_id`` so NULL place values stay distinct from subtotals.
    """
    members = read_named(spark, tables_dir, "members")
    city_level = new_entities(members, ["country", "state", "city"])
    rolled = city_level.rollup("anio", "country", "state", "city").agg(
        F.sum("new_members").alias("new_members"), F.grouping_id().alias("gid")
    )
    level = (
        F.when(F.col("gid") == 0, "city")
        .when(F.col("gid") == 1, "state")
        .when(F.col("gid") == 3, "country")
        .when(F.col("gid") == 7, "all")
    )
    return rolled.where(F.col("gid") != 15).select(
        level.alias("level"),
        "country",
        "state",
        "city",
        "anio",
        F.col("new_members").cast("bigint").alias("new_members"),
    )


def new_members_by_clean_city_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First-join counts per cleaned (country, state, city) and year.

    Members are first reduced to their earliest join per place as written, and
    each distinct place is cleaned once.
    """
    place = ["country", "state", "city"]
    members = first_seen(read_named(spark, tables_dir, "members"), place)
    written = members.select(F.struct(*place).alias("written")).distinct()
    cleaned = written.select("written", *[clean_place(f"written.{c}").alias(c) for c in place])
    joins = members.select(F.struct(*place).alias("written"), "member_id", "joined").join(cleaned, "written")
    return new_entities(joins, place)


def new_members_by_category_year_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First-join counts per group category and year.

    Members are first reduced to their earliest join per (group, member), which
    removes repeats before the join to the group table; the join itself lets
    the planner broadcast the group table when its statistics are small and
    falls back to a shuffle join (with adaptive skew splitting) otherwise.
    """
    members = read_named(spark, tables_dir, "members")
    groups = read_named(spark, tables_dir, "community_groups").select("group_id", "category_id")
    categories = read_named(spark, tables_dir, "categories").select(
        "category_id", F.col("name").alias("category_name")
    )
    per_group = first_seen(members, ["group_id"])
    with_category = per_group.join(groups, "group_id", "left").select(
        "category_id", "member_id", "joined"
    )
    counts = new_entities(with_category, ["category_id"])
    return counts.join(categories, "category_id", "left").select(
        "category_id", "category_name", "anio", "new_members"
    )


def top_groups_by_new_members_job(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` groups with most first-time members in each year.

    ``row_number() <= k`` over a window lets Spark insert a partial per-year
    limit before the shuffle, so each year's partition receives at most ``k``
    rows per map task.
    """
    per_year = new_entities(read_named(spark, tables_dir, "members"), ["group_id"]).where(
        F.col("anio").isNotNull()
    )
    w = Window.partitionBy("anio").orderBy(F.desc("new_members"), F.asc("group_id"))
    return (
        per_year.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("anio", "rank", "group_id", "new_members")
    )


def top_cities_per_country_job(spark: SparkSession, tables_dir: str, k: int = 3) -> DataFrame:
    """The ``k`` places with most first-time members per country and year."""
    places = new_entities(
        read_named(spark, tables_dir, "members"), ["country", "state", "city"]
    ).where(F.col("anio").isNotNull())
    w = Window.partitionBy("country", "anio").orderBy(
        F.desc("new_members"), F.asc_nulls_first("city"), F.asc_nulls_first("state")
    )
    return (
        places.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("country", "anio", "rank", "state", "city", "new_members")
    )


def member_retention_by_cohort_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of members still visiting 365 days after their first join, by join year."""
    members = read_named(spark, tables_dir, "members")
    per_member = (
        members.where(F.col("member_id").isNotNull())
        .groupBy("member_id")
        .agg(F.min("joined").alias("first_joined"), F.max("visited").alias("last_visited"))
        .where(F.col("first_joined").isNotNull())
    )
    retained = F.coalesce(
        F.col("last_visited") >= F.col("first_joined") + F.expr("INTERVAL 365 DAYS"), F.lit(False)
    )
    return (
        per_member.groupBy(F.year("first_joined").alias("anio"))
        .agg(
            F.count(F.lit(1)).alias("members"),
            F.count(F.when(retained, 1)).alias("retained"),
        )
        .withColumn("retained_share", F.col("retained") / F.col("members"))
    )


def new_groups_by_city_year_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups created per (country, city) and year: the cohort of groups.

    Group ids are unique in the group table, so each group counts once, in the
    year of its ``created`` time.
    """
    groups = read_named(spark, tables_dir, "community_groups")
    return new_entities(groups, ["country", "city"], entity="group_id", ts="created", count_name="new_groups")


def rejoin_rate_by_group_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per group: distinct members, members who joined it at more than one
    distinct time (rejoins), and their share.

    Exact repeated rows do not make a rejoin; only a later, different join
    time of the same member and group does.
    """
    members = read_named(spark, tables_dir, "members").where(
        F.col("member_id").isNotNull() & F.col("joined").isNotNull()
    )
    joins = members.groupBy("group_id", "member_id").agg(F.countDistinct("joined").alias("times"))
    return (
        joins.groupBy("group_id")
        .agg(
            F.count(F.lit(1)).alias("members"),
            F.count(F.when(F.col("times") > 1, 1)).alias("rejoiners"),
        )
        .withColumn("rejoin_share", F.col("rejoiners") / F.col("members"))
    )


def active_members_by_city_month_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Members whose latest visit in a city falls in each year and month.

    The activity counterpart of the first-join cohort: per (city, member) the
    latest non-NULL visit, counted by its calendar year and month. Cities are
    taken as stored (NULL is a value); members without any visit there are
    left out.
    """
    members = read_named(spark, tables_dir, "members").where(
        F.col("member_id").isNotNull() & F.col("visited").isNotNull()
    )
    last = members.groupBy("city", "member_id").agg(F.max("visited").alias("visited"))
    return last.groupBy(
        "city", F.year("visited").alias("anio"), F.month("visited").alias("mes")
    ).agg(F.count(F.lit(1)).alias("active_members"))


def group_cohort_retention_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per group and year of first join: members, and the share still visiting
    one, two and three years (of 365 days) after their first join to the group.

    Per (group, member): first join = earliest non-NULL ``joined``, last visit
    = latest non-NULL ``visited`` of that membership; members without a join
    time are left out, and a missing last visit counts as not retained.
    """
    members = read_named(spark, tables_dir, "members").where(F.col("member_id").isNotNull())
    per_pair = (
        members.groupBy("group_id", "member_id")
        .agg(F.min("joined").alias("first_joined"), F.max("visited").alias("last_visited"))
        .where(F.col("first_joined").isNotNull())
    )

    def kept(years: int):
        limit = F.col("first_joined") + F.expr(f"INTERVAL {365 * years} DAYS")
        return F.count(F.when(F.col("last_visited") >= limit, 1)) / F.count(F.lit(1))

    return per_pair.groupBy("group_id", F.year("first_joined").alias("anio")).agg(
        F.count(F.lit(1)).alias("members"),
        kept(1).alias("share_1y"),
        kept(2).alias("share_2y"),
        kept(3).alias("share_3y"),
    )


# --------------------------------------------------------------------------
# The same results in plain SQL, for cross-checking with another engine.
# Each statement reads tables registered under their own names.
# --------------------------------------------------------------------------

NEW_MEMBERS_BY_CITY_SQL = """
SELECT city, CAST(year(joined) AS INTEGER) AS anio, count(member_id) AS count_member
FROM (SELECT city, member_id, min(joined) AS joined FROM members GROUP BY city, member_id)
GROUP BY 1, 2
"""

NEW_MEMBERS_BY_CITY_SQL_SQL = """
SELECT city, CAST(year(joined) AS INTEGER) AS anio, count(member_id) AS cont_members
FROM (SELECT city, member_id, min(joined) AS joined FROM members GROUP BY city, member_id)
GROUP BY 1, 2
"""

NEW_MEMBERS_BY_LOCATION_SQL = """
SELECT country, state, city, CAST(year(joined) AS INTEGER) AS anio,
       count(member_id) AS cont_members
FROM (SELECT country, state, city, member_id, min(joined) AS joined
      FROM members GROUP BY country, state, city, member_id)
WHERE state NOT IN ('ca') AND city NOT IN ('Chicago Park')
GROUP BY 1, 2, 3, 4
"""

FIRST_SEEN_SQL = """
SELECT city, member_id, min(joined) AS joined FROM members GROUP BY city, member_id
"""

TOP_K_SQL = """
SELECT city, CAST(year(joined) AS INTEGER) AS anio, count(member_id) AS count_member
FROM (SELECT city, member_id, min(joined) AS joined FROM members GROUP BY city, member_id)
GROUP BY 1, 2
ORDER BY city NULLS FIRST, anio NULLS FIRST
LIMIT 10
"""

NEW_MEMBERS_BY_CITY_MONTH_SQL = """
SELECT city, CAST(year(joined) AS INTEGER) AS anio, CAST(month(joined) AS INTEGER) AS mes,
       count(member_id) AS new_members
FROM (SELECT city, member_id, min(joined) AS joined FROM members GROUP BY city, member_id)
GROUP BY 1, 2, 3
"""

NEW_MEMBERS_BY_GROUP_YEAR_SQL = """
SELECT group_id, CAST(year(joined) AS INTEGER) AS anio, count(member_id) AS new_members
FROM (SELECT group_id, member_id, min(joined) AS joined FROM members GROUP BY group_id, member_id)
GROUP BY 1, 2
"""

NEW_MEMBERS_BY_COUNTRY_YEAR_SQL = """
SELECT country, CAST(year(joined) AS INTEGER) AS anio, count(member_id) AS new_members
FROM (SELECT country, member_id, min(joined) AS joined FROM members GROUP BY country, member_id)
GROUP BY 1, 2
"""

CUMULATIVE_MEMBERS_BY_CITY_SQL = """
WITH c AS (
  SELECT city, CAST(year(joined) AS INTEGER) AS anio, count(member_id) AS new_members
  FROM (SELECT city, member_id, min(joined) AS joined FROM members GROUP BY city, member_id)
  GROUP BY 1, 2)
SELECT city, anio, new_members,
       CAST(sum(new_members) OVER (PARTITION BY city ORDER BY anio
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS total_members
FROM c WHERE anio IS NOT NULL
"""

NEW_MEMBERS_ROLLUP_SQL = """
WITH p AS (
  SELECT country, state, city, CAST(year(joined) AS INTEGER) AS anio,
         count(member_id) AS n
  FROM (SELECT country, state, city, member_id, min(joined) AS joined
        FROM members GROUP BY country, state, city, member_id)
  GROUP BY 1, 2, 3, 4)
SELECT 'city' AS level, country, state, city, anio, CAST(n AS BIGINT) AS new_members FROM p
UNION ALL
SELECT 'state', country, state, NULL, anio, CAST(sum(n) AS BIGINT) FROM p GROUP BY country, state, anio
UNION ALL
SELECT 'country', country, NULL, NULL, anio, CAST(sum(n) AS BIGINT) FROM p GROUP BY country, anio
UNION ALL
SELECT 'all', NULL, NULL, NULL, anio, CAST(sum(n) AS BIGINT) FROM p GROUP BY anio
"""

NEW_MEMBERS_BY_CATEGORY_YEAR_SQL = """
WITH f AS (
  SELECT g.category_id, m.member_id, min(m.joined) AS joined
  FROM members m LEFT JOIN community_groups g ON m.group_id = g.group_id
  GROUP BY g.category_id, m.member_id),
c AS (
  SELECT category_id, CAST(year(joined) AS INTEGER) AS anio, count(member_id) AS new_members
  FROM f GROUP BY 1, 2)
SELECT c.category_id, k.name AS category_name, c.anio, c.new_members
FROM c LEFT JOIN categories k ON c.category_id = k.category_id
"""

TOP_GROUPS_BY_NEW_MEMBERS_SQL = """
WITH c AS (
  SELECT group_id, CAST(year(joined) AS INTEGER) AS anio, count(member_id) AS new_members
  FROM (SELECT group_id, member_id, min(joined) AS joined FROM members GROUP BY group_id, member_id)
  GROUP BY 1, 2),
r AS (
  SELECT anio, CAST(row_number() OVER (PARTITION BY anio ORDER BY new_members DESC, group_id)
         AS INTEGER) AS rank, group_id, new_members
  FROM c WHERE anio IS NOT NULL)
SELECT * FROM r WHERE rank <= 10
"""

TOP_CITIES_PER_COUNTRY_SQL = """
WITH c AS (
  SELECT country, state, city, CAST(year(joined) AS INTEGER) AS anio,
         count(member_id) AS new_members
  FROM (SELECT country, state, city, member_id, min(joined) AS joined
        FROM members GROUP BY country, state, city, member_id)
  GROUP BY 1, 2, 3, 4),
r AS (
  SELECT country, anio,
         CAST(row_number() OVER (PARTITION BY country, anio ORDER BY new_members DESC,
              city ASC NULLS FIRST, state ASC NULLS FIRST) AS INTEGER) AS rank,
         state, city, new_members
  FROM c WHERE anio IS NOT NULL)
SELECT * FROM r WHERE rank <= 3
"""

MEMBER_RETENTION_BY_COHORT_SQL = """
WITH p AS (
  SELECT member_id, min(joined) AS first_joined, max(visited) AS last_visited
  FROM members WHERE member_id IS NOT NULL GROUP BY member_id)
SELECT CAST(year(first_joined) AS INTEGER) AS anio, count(*) AS members,
       count(*) FILTER (WHERE last_visited >= first_joined + INTERVAL 365 DAY) AS retained,
       count(*) FILTER (WHERE last_visited >= first_joined + INTERVAL 365 DAY) / count(*) AS retained_share
FROM p WHERE first_joined IS NOT NULL
GROUP BY 1
"""

NEW_GROUPS_BY_CITY_YEAR_SQL = """
SELECT country, city, CAST(year(created) AS INTEGER) AS anio, count(group_id) AS new_groups
FROM (SELECT country, city, group_id, min(created) AS created FROM community_groups
      GROUP BY country, city, group_id)
GROUP BY 1, 2, 3
"""

REJOIN_RATE_BY_GROUP_SQL = """
WITH j AS (SELECT group_id, member_id, count(DISTINCT joined) AS times FROM members
           WHERE member_id IS NOT NULL AND joined IS NOT NULL GROUP BY group_id, member_id)
SELECT group_id, count(*) AS members, count(*) FILTER (WHERE times > 1) AS rejoiners,
       count(*) FILTER (WHERE times > 1) / count(*) AS rejoin_share
FROM j GROUP BY group_id
"""

NEW_MEMBERS_BY_CLEAN_CITY_SQL = """
WITH c AS (
  SELECT NULLIF(lower(trim(regexp_replace(nfc_normalize(country), '\\s+', ' ', 'g'))), '') AS country,
         NULLIF(lower(trim(regexp_replace(nfc_normalize(state), '\\s+', ' ', 'g'))), '') AS state,
         NULLIF(lower(trim(regexp_replace(nfc_normalize(city), '\\s+', ' ', 'g'))), '') AS city,
         member_id, joined
  FROM members),
f AS (SELECT country, state, city, member_id, min(joined) AS joined FROM c
      GROUP BY country, state, city, member_id)
SELECT country, state, city, CAST(year(joined) AS INTEGER) AS anio, count(member_id) AS new_members
FROM f GROUP BY 1, 2, 3, 4
"""

ACTIVE_MEMBERS_BY_CITY_MONTH_SQL = """
SELECT city, CAST(year(visited) AS INTEGER) AS anio, CAST(month(visited) AS INTEGER) AS mes,
       count(*) AS active_members
FROM (SELECT city, member_id, max(visited) AS visited FROM members
      WHERE member_id IS NOT NULL AND visited IS NOT NULL GROUP BY city, member_id)
GROUP BY 1, 2, 3
"""

GROUP_COHORT_RETENTION_SQL = """
WITH p AS (
  SELECT group_id, member_id, min(joined) AS first_joined, max(visited) AS last_visited
  FROM members WHERE member_id IS NOT NULL GROUP BY group_id, member_id)
SELECT group_id, CAST(year(first_joined) AS INTEGER) AS anio, count(*) AS members,
       count(*) FILTER (WHERE last_visited >= first_joined + INTERVAL 365 DAY) / count(*) AS share_1y,
       count(*) FILTER (WHERE last_visited >= first_joined + INTERVAL 730 DAY) / count(*) AS share_2y,
       count(*) FILTER (WHERE last_visited >= first_joined + INTERVAL 1095 DAY) / count(*) AS share_3y
FROM p WHERE first_joined IS NOT NULL
GROUP BY 1, 2
"""
