"""Reports over topics followed by groups and members."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from silverbeam.operators.hierarchy import resolve_roots
from silverbeam.operators.search import search, without_tags, write_index
from silverbeam.sources.tables import read_named
from silverbeam.workspace import scratch_folder


def group_text_search_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Index the names and descriptions of all groups, and list the ten groups that match each topic's name best."""
    text = F.concat_ws(" ", F.coalesce("group_name", F.lit("")), F.coalesce("description", F.lit("")))
    groups = read_named(spark, tables_dir, "community_groups").select(F.col("group_id").alias("id"), without_tags(text).alias("text"))
    path = scratch_folder(spark, "search")
    write_index(groups, path)
    topics = read_named(spark, tables_dir, "topics").select(F.col("topic_id").alias("query"), F.col("topic_name").alias("text"))
    return search(spark, path, topics).select(F.col("query").alias("topic_id"), "rank", F.col("id").alias("group_id"), "score")


def topic_popularity_by_city_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Members following each topic per city they live in (distinct members).

    Both sides are reduced to distinct pairs before the join, so repeated
    membership rows and repeated follows never multiply.
    """
    members = read_named(spark, tables_dir, "members")
    follows = read_named(spark, tables_dir, "member_topics")
    topics = read_named(spark, tables_dir, "topics").select("topic_id", "topic_name")
    lives = (
        members.where(F.col("member_id").isNotNull() & F.col("city").isNotNull())
        .select("member_id", "city")
        .distinct()
    )
    follows = follows.select("member_id", "topic_id").distinct()
    counts = lives.join(follows, "member_id").groupBy("city", "topic_id").agg(
        F.count(F.lit(1)).alias("followers")
    )
    return counts.join(topics, "topic_id", "left").select("city", "topic_id", "topic_name", "followers")


def group_topic_profile_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sorted distinct topics of each group and how many are missing from the topic list.

    The per-group array is bounded by the size of the (fixed) topic list plus
    unknown ids actually followed, not by the number of rows.
    """
    follows = read_named(spark, tables_dir, "group_topics").select("group_id", "topic_id").distinct()
    known = read_named(spark, tables_dir, "topics").select("topic_id", F.lit(True).alias("known"))
    return (
        follows.join(known, "topic_id", "left")
        .groupBy("group_id")
        .agg(
            F.array_sort(F.collect_list("topic_id")).alias("topic_ids"),
            F.count(F.lit(1)).alias("topic_count"),
            F.count(F.when(F.col("known").isNull(), 1)).alias("unknown_topics"),
        )
    )


def topic_root_closure_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Root topic and depth of every topic, flagging broken chains and cycles."""
    topics = read_named(spark, tables_dir, "topics")
    return resolve_roots(
        topics, "topic_id", "main_topic_id", root_name="root_topic_id"
    ).select("topic_id", "root_topic_id", "depth", "broken")


# --------------------------------------------------------------------------
# The same results in plain SQL, for cross-checking with another engine.
# --------------------------------------------------------------------------

TOPIC_POPULARITY_BY_CITY_SQL = """
WITH lives AS (SELECT DISTINCT member_id, city FROM members
               WHERE member_id IS NOT NULL AND city IS NOT NULL),
     f AS (SELECT DISTINCT member_id, topic_id FROM member_topics),
     c AS (SELECT city, topic_id, count(*) AS followers FROM lives JOIN f USING (member_id)
           GROUP BY city, topic_id)
SELECT c.city, c.topic_id, t.topic_name, c.followers
FROM c LEFT JOIN topics t ON c.topic_id = t.topic_id
"""

GROUP_TOPIC_PROFILE_SQL = """
WITH f AS (SELECT DISTINCT group_id, topic_id FROM group_topics)
SELECT f.group_id, list_sort(list(f.topic_id)) AS topic_ids, count(*) AS topic_count,
       count(*) FILTER (WHERE t.topic_id IS NULL) AS unknown_topics
FROM f LEFT JOIN topics t ON f.topic_id = t.topic_id
GROUP BY f.group_id
"""

TOPIC_ROOT_CLOSURE_SQL = """
WITH RECURSIVE walk(start_id, cur, steps, path_ids) AS (
  SELECT topic_id, topic_id, 0, [topic_id] FROM topics
  UNION ALL
  SELECT w.start_id, t.main_topic_id, w.steps + 1, list_append(w.path_ids, t.main_topic_id)
  FROM walk w JOIN topics t ON t.topic_id = w.cur
  WHERE t.main_topic_id IS NOT NULL
    AND t.main_topic_id IN (SELECT topic_id FROM topics)
    AND NOT list_contains(w.path_ids, t.main_topic_id)
),
last AS (
  SELECT start_id, arg_max(cur, steps) AS cur, max(steps) AS steps FROM walk GROUP BY start_id
)
SELECT l.start_id AS topic_id,
  CASE WHEN t.main_topic_id IS NULL OR t.main_topic_id NOT IN (SELECT topic_id FROM topics)
       THEN l.cur END AS root_topic_id,
  CASE WHEN t.main_topic_id IS NULL OR t.main_topic_id NOT IN (SELECT topic_id FROM topics)
       THEN CAST(l.steps AS INTEGER) END AS depth,
  (t.main_topic_id IS NOT NULL) AS broken
FROM last l JOIN topics t ON t.topic_id = l.cur
"""

GROUP_TEXT_SEARCH_SQL = r"""
WITH texts AS (
    SELECT group_id, regexp_extract_all(lower(nfc_normalize(regexp_replace(
               coalesce(group_name, '') || ' ' || coalesce(description, ''), '<[^>]*>', ' ', 'g'))), '[\p{L}\p{Nd}]+') AS words
    FROM community_groups),
corpus AS (SELECT count(*) AS texts, avg(len(words)) AS mean_length FROM texts),
postings AS (SELECT word, group_id, length, count(*) AS f
             FROM (SELECT group_id, len(words) AS length, unnest(words) AS word FROM texts) GROUP BY ALL),
known AS (SELECT word, count(*) AS n FROM postings GROUP BY word),
asked AS (SELECT DISTINCT topic_id, unnest(regexp_extract_all(lower(nfc_normalize(topic_name)), '[\p{L}\p{Nd}]+')) AS word FROM topics),
scores AS (SELECT topic_id, group_id, round(sum(ln(1 + (texts - n + 0.5) / (n + 0.5)) * 2.2 * f
                      / (f + 1.2 * (0.25 + 0.75 * length / mean_length))), 6) AS score
           FROM asked JOIN postings USING (word) JOIN known USING (word), corpus GROUP BY ALL)
SELECT topic_id, row_number() OVER (PARTITION BY topic_id ORDER BY score DESC, group_id) AS rank, group_id, score
FROM scores QUALIFY rank <= 10
"""
