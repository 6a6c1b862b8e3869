"""Reports on the network of groups linked by shared members, and on places:
communities, centrality, overlapping and similar groups, duplicate venues
and the nearest listed city of each membership row."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from silverbeam.operators.graph import bipartite_components, connected_components, shared_member_pagerank
from silverbeam.operators.nearest import nearest_target, pairs_within
from silverbeam.operators.similarity import minhash_similar_pairs, overlap_pairs
from silverbeam.sources.tables import read_named

# Venues closer than this (km) with the same country, city and name are one place.
VENUE_MATCH_KM = 0.1


def member_group_components_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Connected communities of groups linked through shared members."""
    members = read_named(spark, tables_dir, "members")
    links = members.where(F.col("member_id").isNotNull()).select("member_id", "group_id")
    all_groups = members.select("group_id").distinct()
    groups, people = bipartite_components(links, "member_id", "group_id", right_ids=all_groups)
    sizes = groups.groupBy("component").agg(F.count(F.lit(1)).alias("component_groups"))
    reach = people.groupBy("component").agg(F.count(F.lit(1)).alias("component_members"))
    return (
        groups.join(sizes, "component")
        .join(reach, "component", "left")
        .select(
            "group_id",
            F.col("component").alias("component_id"),
            "component_groups",
            F.coalesce("component_members", F.lit(0)).alias("component_members"),
        )
    )


def group_rank_shared_members_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weighted PageRank of groups over the shared-member graph."""
    members = read_named(spark, tables_dir, "members")
    return shared_member_pagerank(members, "member_id", "group_id", members.select("group_id"))


def group_member_overlap_job(spark: SparkSession, tables_dir: str, min_shared: int = 3) -> DataFrame:
    """Group pairs sharing at least ``min_shared`` members, with Jaccard similarity."""
    members = read_named(spark, tables_dir, "members")
    pairs = overlap_pairs(members, "group_id", "member_id", min_shared)
    return pairs.select(
        F.col("a").alias("group_a"),
        F.col("b").alias("group_b"),
        F.col("shared").alias("shared_members"),
        "jaccard",
    )


def similar_groups_minhash_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group pairs with similar member sets (Jaccard >= 0.5) found by MinHash LSH."""
    members = read_named(spark, tables_dir, "members")
    pairs = minhash_similar_pairs(members, "group_id", "member_id", threshold=0.5, min_size=5)
    return pairs.select(
        F.col("a").alias("group_a"), F.col("b").alias("group_b"), F.col("jaccard").alias("approx_jaccard")
    )


def venue_dedup(venues: DataFrame, radius_km: float = VENUE_MATCH_KM) -> DataFrame:
    """(venue_id, canonical_venue_id, cluster_size) over transitive matches.

    Venues match when country is equal, city is equal ignoring case, names are
    equal after lower-casing, trimming and collapsing white space, and they
    are within ``radius_km``. Matching is blocked on those keys and on a
    spatial grid, so only nearby same-named venues are ever compared.
    """
    keyed = venues.select(
        "venue_id",
        "lat",
        "lon",
        F.col("country").alias("k_country"),
        F.lower(F.col("city")).alias("k_city"),
        F.lower(F.trim(F.regexp_replace(F.col("venue_name"), r"(?U)\s+", " "))).alias("k_name"),
    )
    matches = pairs_within(keyed, "venue_id", "lat", "lon", radius_km, ["k_country", "k_city", "k_name"])
    comps = connected_components(
        venues.select(F.col("venue_id").alias("id")),
        matches.select(F.col("a").alias("src"), F.col("b").alias("dst")),
    )
    sizes = comps.groupBy("component").agg(F.count(F.lit(1)).alias("cluster_size"))
    return comps.join(sizes, "component").select(
        F.col("id").alias("venue_id"), F.col("component").alias("canonical_venue_id"), "cluster_size"
    )


def venue_dedup_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Canonical venue id and cluster size of every venue entered more than once."""
    return venue_dedup(read_named(spark, tables_dir, "venues"))


def members_nearest_city_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nearest listed city of every membership row with real coordinates."""
    members = read_named(spark, tables_dir, "members")
    cities = read_named(spark, tables_dir, "cities")
    located = members.where(
        F.col("lat").isNotNull() & F.col("lon").isNotNull() & ~((F.col("lat") == 0) & (F.col("lon") == 0))
    ).select("member_id", "group_id", "lat", "lon")
    nearest = nearest_target(located, cities, "city_id", "latitude", "longitude")
    return located.join(nearest, ["lat", "lon"]).select(
        "member_id", "group_id", "lat", "lon", "city_id", "distance_km"
    )


def venue_events_by_year_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events held per canonical venue and year of the event's start.

    Duplicate venue entries are first resolved to their canonical id, so a
    place entered twice counts its events once, together. Uses the current
    version of each event and leaves out cancelled and online events.
    """
    from silverbeam.plans.event_reports import current_events

    events = read_named(spark, tables_dir, "group_events")
    canonical = venue_dedup(read_named(spark, tables_dir, "venues")).select("venue_id", "canonical_venue_id")
    cur = current_events(events, ["venue_id", "event_time", "status", "yes_rsvp_count", "updated"])
    held = cur.where((F.col("status") != "cancelled") & F.col("venue_id").isNotNull())
    return (
        held.join(canonical, "venue_id")
        .groupBy("canonical_venue_id", F.year("event_time").alias("anio"))
        .agg(F.count(F.lit(1)).alias("events"), F.countDistinct("venue_id").alias("venue_ids"))
    )


# --------------------------------------------------------------------------
# The same results in plain SQL (brute force), for cross-checking.
# --------------------------------------------------------------------------

GROUP_MEMBER_OVERLAP_SQL = """
WITH e AS (SELECT DISTINCT group_id, member_id FROM members WHERE member_id IS NOT NULL),
n AS (SELECT group_id, count(*) AS sz FROM e GROUP BY group_id),
p AS (SELECT x.group_id AS group_a, y.group_id AS group_b, count(*) AS shared_members
      FROM e x JOIN e y ON x.member_id = y.member_id AND x.group_id < y.group_id
      GROUP BY 1, 2 HAVING count(*) >= 3)
SELECT p.group_a, p.group_b, p.shared_members,
       p.shared_members / (na.sz + nb.sz - p.shared_members) AS jaccard
FROM p JOIN n na ON na.group_id = p.group_a JOIN n nb ON nb.group_id = p.group_b
"""

MEMBER_GROUP_COMPONENTS_SQL = """
WITH RECURSIVE e AS (SELECT DISTINCT member_id, group_id FROM members WHERE member_id IS NOT NULL),
gg AS (SELECT DISTINCT x.group_id AS a, y.group_id AS b FROM e x JOIN e y USING (member_id)),
reach(g, r) AS (
  SELECT DISTINCT group_id, group_id FROM members
  UNION
  SELECT reach.g, gg.b FROM reach JOIN gg ON reach.r = gg.a),
comp AS (SELECT g AS group_id, min(r) AS component_id FROM reach GROUP BY g),
sizes AS (SELECT component_id, count(*) AS component_groups FROM comp GROUP BY component_id),
mem AS (SELECT c.component_id, count(DISTINCT e.member_id) AS component_members
        FROM e JOIN comp c USING (group_id) GROUP BY c.component_id)
SELECT c.group_id, c.component_id, s.component_groups, coalesce(m.component_members, 0) AS component_members
FROM comp c JOIN sizes s USING (component_id) LEFT JOIN mem m USING (component_id)
"""

MEMBERS_NEAREST_CITY_SQL = """
WITH p AS (SELECT member_id, group_id, lat, lon FROM members
           WHERE lat IS NOT NULL AND lon IS NOT NULL AND NOT (lat = 0 AND lon = 0)),
d AS (SELECT DISTINCT p.lat, p.lon, c.city_id,
        2 * 6371.0 * asin(least(1.0, sqrt(
          pow(sin((radians(c.latitude) - radians(p.lat)) / 2), 2) +
          cos(radians(p.lat)) * cos(radians(c.latitude)) *
          pow(sin((radians(c.longitude) - radians(p.lon)) / 2), 2)))) AS dist
      FROM (SELECT DISTINCT lat, lon FROM p) p, cities c),
b AS (SELECT lat, lon, arg_min(city_id, (dist, city_id)) AS city_id, min(dist) AS distance_km
      FROM d GROUP BY lat, lon)
SELECT p.member_id, p.group_id, p.lat, p.lon, b.city_id, b.distance_km
FROM p JOIN b ON p.lat = b.lat AND p.lon = b.lon
"""

_VENUE_COMPONENTS_CTE = """
WITH RECURSIVE v AS (
  SELECT venue_id, country, lower(city) AS c,
         lower(trim(regexp_replace(venue_name, '\\s+', ' ', 'g'))) AS n, lat, lon
  FROM venues),
m AS (
  SELECT a.venue_id AS a, b.venue_id AS b
  FROM v a JOIN v b ON a.country = b.country AND a.c = b.c AND a.n = b.n AND a.venue_id <> b.venue_id
  WHERE 2 * 6371.0 * asin(least(1.0, sqrt(
          pow(sin((radians(b.lat) - radians(a.lat)) / 2), 2) +
          cos(radians(a.lat)) * cos(radians(b.lat)) *
          pow(sin((radians(b.lon) - radians(a.lon)) / 2), 2)))) <= 0.1),
reach(id, r) AS (
  SELECT venue_id, venue_id FROM venues
  UNION
  SELECT reach.id, m.b FROM reach JOIN m ON reach.r = m.a),
comp AS (SELECT id AS venue_id, min(r) AS canonical_venue_id FROM reach GROUP BY id)
"""

VENUE_DEDUP_SQL = _VENUE_COMPONENTS_CTE + """,
sizes AS (SELECT canonical_venue_id, count(*) AS cluster_size FROM comp GROUP BY canonical_venue_id)
SELECT venue_id, canonical_venue_id, cluster_size FROM comp JOIN sizes USING (canonical_venue_id)
"""

VENUE_EVENTS_BY_YEAR_SQL = _VENUE_COMPONENTS_CTE + """,
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY event_id
         ORDER BY updated DESC, yes_rsvp_count DESC NULLS LAST, status ASC) AS rn
  FROM group_events),
cur AS (SELECT * FROM ranked WHERE rn = 1 AND status <> 'cancelled' AND venue_id IS NOT NULL)
SELECT comp.canonical_venue_id, CAST(year(cur.event_time) AS INTEGER) AS anio,
       count(*) AS events, count(DISTINCT cur.venue_id) AS venue_ids
FROM cur JOIN comp ON cur.venue_id = comp.venue_id
GROUP BY 1, 2
"""
