"""Reports on groups and those who run them: reach, growth, and events against the members at the time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from silverbeam.operators.cohorts import first_seen
from silverbeam.operators.versions import current_versions, history_preference
from silverbeam.plans.event_reports import current_events
from silverbeam.sources.tables import read_named


def held_events(events: DataFrame, columns: list[str]) -> DataFrame:
    """Current versions of the events that are not cancelled."""
    return current_events(events, [*columns, "status"]).where("status <> 'cancelled'").drop("status")


def first_group_joins(members: DataFrame) -> DataFrame:
    """(group_id, member_id, joined): each member's first known join of each group."""
    return first_seen(members.where("member_id IS NOT NULL"), ["group_id"]).where("joined IS NOT NULL")


def organizer_overview_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per organizer: groups, distinct members over all of them, events held and yes-RSVPs."""
    groups = read_named(spark, tables_dir, "community_groups").where("organizer_member_id IS NOT NULL")
    groups = groups.select("organizer_member_id", "group_id").distinct()
    # Repeated pairs are dropped before the join, so a very large group arrives as its members, not its rows.
    people = read_named(spark, tables_dir, "members").where("member_id IS NOT NULL").select("group_id", "member_id").distinct()
    reached = groups.join(people, "group_id").groupBy("organizer_member_id").agg(F.countDistinct("member_id").alias("member_count"))
    events = held_events(read_named(spark, tables_dir, "group_events"), ["group_id", "yes_rsvp_count"])
    events = events.groupBy("group_id").agg(F.count("*").alias("events"), F.sum("yes_rsvp_count").alias("yes_rsvps"))
    run = groups.join(events, "group_id", "left").groupBy("organizer_member_id").agg(
        F.count("*").alias("group_count"), F.sum("events").alias("events"), F.sum("yes_rsvps").alias("yes_rsvps")
    )
    zero = F.lit(0)
    return run.join(reached, "organizer_member_id", "left").select(
        "organizer_member_id", "group_count",
        *[F.coalesce(c, zero).cast("bigint").alias(c) for c in ("member_count", "events", "yes_rsvps")],
    )


def rsvps_by_category_month_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events held and their yes-RSVPs per group category and local calendar month."""
    events = held_events(read_named(spark, tables_dir, "group_events"), ["group_id", "event_time", "utc_offset", "yes_rsvp_count"])
    local = F.expr("timestampadd(MILLISECOND, utc_offset, event_time)")
    counts = events.groupBy("group_id", F.year(local).alias("anio"), F.month(local).alias("mes")).agg(
        F.count("*").alias("events"), F.sum("yes_rsvp_count").alias("yes_rsvps")
    )
    groups = read_named(spark, tables_dir, "community_groups").select("group_id", "category_id")
    categories = read_named(spark, tables_dir, "categories").select("category_id", F.col("name").alias("category_name"))
    months = counts.join(groups, "group_id", "left").groupBy("category_id", "anio", "mes").agg(
        F.sum("events").alias("events"), F.coalesce(F.sum("yes_rsvps"), F.lit(0)).alias("yes_rsvps")
    )
    return months.join(categories, "category_id", "left").select("category_id", "category_name", "anio", "mes", "events", "yes_rsvps")


def group_growth_curve_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct members of each group so far, by month since the group was created."""
    groups = read_named(spark, tables_dir, "community_groups").select("group_id", "created")

    def months(time: str):
        return F.year(time) * 12 + F.month(time)

    joins = first_group_joins(read_named(spark, tables_dir, "members"))
    counts = joins.groupBy("group_id", months("joined").alias("month")).agg(F.count("*").alias("new_members"))
    so_far = Window.partitionBy("group_id").orderBy("month_no")
    return counts.join(groups, "group_id").select("group_id", (F.col("month") - months("created")).alias("month_no"), "new_members").withColumn(
        "total_members", F.sum("new_members").over(so_far)
    )


def event_reach(events: DataFrame, members: DataFrame) -> DataFrame:
    """Yes-RSVPs of each event held against the members its group had when it began.

    Joins are counted in two steps: up to the day before, from one total per
    group and day, and then within the day. So no task has to go through all
    joins of a very large group.
    """
    preference = F.struct(history_preference().alias("version"), F.col("group_id").alias("smallest_group"))
    current = current_versions(events, "event_id", preference, ["group_id", "event_time", "status", "yes_rsvp_count"])
    held = current.where("status <> 'cancelled'").select("event_id", "group_id", "event_time", "yes_rsvp_count", F.col("event_time").alias("time"))
    joins = first_group_joins(members).select("group_id", F.col("joined").alias("time"), F.lit(1).alias("joins"))
    both = held.unionByName(joins, allowMissingColumns=True).withColumn("day", F.to_date("time"))
    days = both.groupBy("group_id", "day").agg(F.sum("joins").alias("joins"))
    earlier = Window.partitionBy("group_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = days.select("group_id", "day", F.coalesce(F.sum("joins").over(earlier), F.lit(0)).alias("before"))
    today = F.coalesce(F.sum("joins").over(Window.partitionBy("group_id", "day").orderBy("time")), F.lit(0))
    found = both.withColumn("today", today).where("event_id IS NOT NULL").join(days, ["group_id", "day"])
    found = found.withColumn("members_then", F.col("before") + F.col("today"))
    share = F.when(F.col("members_then") > 0, F.col("yes_rsvp_count") / F.col("members_then"))
    return found.select("event_id", "group_id", "event_time", "yes_rsvp_count", "members_then", share.alias("yes_share"))


def event_reach_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per event held: yes-RSVPs, the members its group had when it began, and their share."""
    return event_reach(read_named(spark, tables_dir, "group_events"), read_named(spark, tables_dir, "members"))


def next_groups(members: DataFrame) -> DataFrame:
    """Which group members joined after each group, how many did, and the median days between the two first joins.

    ``next_group_id`` is null for members who joined no further group. Waits
    are ranked within each whole day and days by their totals, so the median of
    a very frequent step is exact though no task has to sort all of its waits.
    """
    path = Window.partitionBy("member_id").orderBy("joined", "group_id")
    wait = (F.lead("joined").over(path) - F.col("joined")).cast("interval second").cast("decimal(18, 6)")
    steps = first_group_joins(members).select(
        "group_id", F.lead("group_id").over(path).alias("next_group_id"), (wait * 1_000_000).cast("long").alias("wait")
    ).withColumn("day", F.expr("wait DIV 86400000000"))
    step = ["group_id", "next_group_id"]
    days = steps.groupBy(*step, "day").agg(F.count("*").alias("n"))
    counts = days.groupBy(*step).agg(F.sum("n").alias("members"))
    shares = counts.withColumn("share", F.col("members") / F.sum("members").over(Window.partitionBy("group_id")))
    whole = Window.partitionBy(*step)
    days = days.where("next_group_id IS NOT NULL").select(
        *step, "day", (F.sum("n").over(whole.orderBy("day")) - F.col("n")).alias("before"), F.sum("n").over(whole).alias("total")
    )
    # Only the days that hold a middle wait are looked into.
    days = days.withColumn("until", F.lead("before", 1).over(whole.orderBy("day")))
    days = days.where("before <= total DIV 2 AND coalesce(until, total) >= (total + 1) DIV 2").drop("until")
    place = F.col("before") + F.row_number().over(Window.partitionBy(*step, "day").orderBy("wait"))
    middle = steps.join(days, [*step, "day"]).withColumn("place", place).where("place IN ((total + 1) DIV 2, total DIV 2 + 1)")
    medians = middle.groupBy(*step).agg(F.avg(F.col("wait") / 86_400e6).alias("median_days"))
    return shares.join(medians, step, "left").select(*step, "members", "share", "median_days")


def next_group_joined_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per group: the groups its members joined next, how many did, and how soon."""
    return next_groups(read_named(spark, tables_dir, "members"))


# --------------------------------------------------------------------------
# The same reports in plain SQL, for cross-checking with another engine.
# --------------------------------------------------------------------------

_HELD = """
held AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY event_id
         ORDER BY updated DESC, yes_rsvp_count DESC NULLS LAST, status, event_time DESC, group_id) AS place
         FROM group_events) WHERE place = 1 AND status <> 'cancelled')"""

_FIRST_JOINS = """
first_joins AS (SELECT group_id, member_id, min(joined) AS joined FROM members
                WHERE member_id IS NOT NULL AND joined IS NOT NULL GROUP BY ALL)"""

ORGANIZER_OVERVIEW_SQL = f"""
WITH {_HELD},
run AS (SELECT DISTINCT organizer_member_id, group_id FROM community_groups WHERE organizer_member_id IS NOT NULL)
SELECT organizer_member_id, count(*) AS group_count,
       (SELECT count(DISTINCT member_id) FROM members JOIN run r USING (group_id)
        WHERE r.organizer_member_id = o.organizer_member_id) AS member_count,
       (SELECT count(*) FROM held JOIN run r USING (group_id) WHERE r.organizer_member_id = o.organizer_member_id) AS events,
       (SELECT CAST(coalesce(sum(yes_rsvp_count), 0) AS BIGINT) FROM held JOIN run r USING (group_id)
        WHERE r.organizer_member_id = o.organizer_member_id) AS yes_rsvps
FROM run o GROUP BY organizer_member_id
"""

RSVPS_BY_CATEGORY_MONTH_SQL = f"""
WITH {_HELD},
local AS (SELECT group_id, yes_rsvp_count, event_time + to_milliseconds(utc_offset) AS t FROM held)
SELECT g.category_id, any_value(c.name) AS category_name, year(t) AS anio, month(t) AS mes, count(*) AS events,
       CAST(coalesce(sum(yes_rsvp_count), 0) AS BIGINT) AS yes_rsvps
FROM local LEFT JOIN community_groups g USING (group_id) LEFT JOIN categories c ON c.category_id = g.category_id
GROUP BY g.category_id, year(t), month(t)
"""

GROUP_GROWTH_CURVE_SQL = f"""
WITH {_FIRST_JOINS},
months AS (SELECT group_id, (year(joined) - year(created)) * 12 + month(joined) - month(created) AS month_no,
                  count(*) AS new_members
           FROM first_joins JOIN community_groups USING (group_id) GROUP BY ALL)
SELECT *, CAST(sum(new_members) OVER (PARTITION BY group_id ORDER BY month_no) AS BIGINT) AS total_members FROM months
"""

EVENT_REACH_SQL = f"""
WITH {_HELD}, {_FIRST_JOINS},
reach AS (SELECT event_id, group_id, event_time, yes_rsvp_count,
                 (SELECT count(*) FROM first_joins f WHERE f.group_id = h.group_id AND f.joined <= h.event_time) AS members_then
          FROM held h)
SELECT *, yes_rsvp_count / nullif(members_then, 0) AS yes_share FROM reach
"""

NEXT_GROUP_JOINED_SQL = f"""
WITH {_FIRST_JOINS},
steps AS (SELECT group_id, lead(group_id) OVER path AS next_group_id,
                 (epoch_us(lead(joined) OVER path) - epoch_us(joined)) / 86400e6 AS days
          FROM first_joins WINDOW path AS (PARTITION BY member_id ORDER BY joined, group_id))
SELECT group_id, next_group_id, count(*) AS members, count(*) / sum(count(*)) OVER (PARTITION BY group_id) AS share,
       median(days) AS median_days
FROM steps GROUP BY group_id, next_group_id
"""
