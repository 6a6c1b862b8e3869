"""Reports over the event export: current versions, RSVP figures, fees,
local times and typed fields of the semi-structured ``extras`` text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from silverbeam.functions.fields import extract_fields
from silverbeam.functions.timefmt import format_local_time, utc_to_zone
from silverbeam.operators.versions import current_versions, event_preference, history_preference, version_history
from silverbeam.sources.tables import read_named

CURRENT_COLUMNS = ["group_id", "event_time", "status", "yes_rsvp_count", "updated"]


def current_events(events: DataFrame, columns=None, count_versions: str | None = None) -> DataFrame:
    """Current version of each ``event_id`` (greatest ``updated``, then greatest
    ``yes_rsvp_count``, then first ``status``)."""
    return current_versions(
        events, "event_id", event_preference(), columns=columns, count_versions=count_versions
    )


def events_latest_version_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per event: its current version and how many distinct versions it has."""
    events = read_named(spark, tables_dir, "group_events")
    return current_events(events, CURRENT_COLUMNS, count_versions="versions")


def event_history_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every version of every event, with the time from which and until which it was valid."""
    events = read_named(spark, tables_dir, "group_events")
    return version_history(events, "event_id", "updated", history_preference(), ["event_time", "status", "yes_rsvp_count"])


def event_rsvp_stats_by_group_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per group: events held, cancelled, and RSVP figures of events not cancelled."""
    events = read_named(spark, tables_dir, "group_events")
    cur = current_events(events, ["group_id", "status", "yes_rsvp_count", "updated"])
    held = F.col("status") != "cancelled"
    yes_held = F.when(held, F.col("yes_rsvp_count"))
    return cur.groupBy("group_id").agg(
        F.count(F.lit(1)).alias("events"),
        F.count(F.when(~held, 1)).alias("cancelled"),
        F.coalesce(F.sum(yes_held), F.lit(0)).cast("bigint").alias("total_yes"),
        F.max(yes_held).alias("max_yes"),
        F.avg(yes_held).alias("avg_yes"),
    )


def events_by_city_month_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events held per venue city and local calendar month (time + UTC offset)."""
    events = read_named(spark, tables_dir, "group_events")
    venues = read_named(spark, tables_dir, "venues").select("venue_id", "country", "city")
    cur = current_events(events, ["venue_id", "event_time", "utc_offset", "status", "yes_rsvp_count", "updated"])
    local = F.expr("timestampadd(MILLISECOND, utc_offset, event_time)")
    return (
        cur.where(F.col("status") != "cancelled")
        .join(venues, "venue_id", "left")
        .withColumn("local_time", local)
        .groupBy("country", "city", F.year("local_time").alias("anio"), F.month("local_time").alias("mes"))
        .agg(F.count("event_id").alias("events"))
    )


def event_local_times_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each event's start as wall-clock time in its group's time zone."""
    events = read_named(spark, tables_dir, "group_events")
    groups = read_named(spark, tables_dir, "community_groups").select("group_id", "timezone")
    cur = current_events(events, ["group_id", "event_time", "status", "yes_rsvp_count", "updated"])
    joined = cur.join(groups, "group_id", "left")
    local = F.when(F.col("timezone").isNotNull(), utc_to_zone("event_time", F.col("timezone")))
    return joined.select("event_id", "timezone", local.alias("local_time"))


def events_fee_summary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fee figures per currency over the current version of paid events."""
    events = read_named(spark, tables_dir, "group_events")
    cur = current_events(events, ["fee", "status", "yes_rsvp_count", "updated"])
    paid = cur.where(F.col("fee").isNotNull() & F.col("fee.amount").isNotNull())
    return paid.groupBy(F.upper(F.trim(F.col("fee.currency"))).alias("currency")).agg(
        F.count(F.lit(1)).alias("paid_events"),
        F.count(F.when(F.col("fee.required"), 1)).alias("required_events"),
        F.min("fee.amount").alias("min_amount"),
        F.max("fee.amount").alias("max_amount"),
        F.avg("fee.amount").alias("avg_amount"),
    )


# Fields read from the ``extras`` JSON text of events: column -> (field path, type).
EXTRAS_FIELDS = {
    "photo_count": ("photo_count", "int"),
    "series_id": ("series.id", "bigint"),
    "rating_average": ("rating.average", "double"),
}


def extract_fields_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed columns from the ``extras`` JSON of every event row."""
    events = read_named(spark, tables_dir, "group_events")
    return extract_fields(events, "extras", EXTRAS_FIELDS, keep=["event_id", "updated"])


def extract_event_props_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Field ``k`` and an absent field of the event stream's ``props`` JSON, as int."""
    events = read_named(spark, tables_dir, "events")
    spec = {"k": ("k", "int"), "missing": ("absent_field", "int")}
    return extract_fields(events, "props", spec, keep=["event_id"])


def format_event_times_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Event stream times as Bogota local text, e.g. ``Dec-31 22:04:05``."""
    events = read_named(spark, tables_dir, "events")
    return events.select("event_id", "ts", format_local_time("ts").alias("local_text"))


def format_local_time_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group event start times as Bogota local text."""
    events = read_named(spark, tables_dir, "group_events")
    return events.select(
        "event_id", "updated", "event_time", format_local_time("event_time").alias("local_text")
    )


# --------------------------------------------------------------------------
# The same results in plain SQL, for cross-checking with another engine.
# --------------------------------------------------------------------------

_CURRENT_EVENTS_CTE = """
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY event_id
         ORDER BY updated DESC, yes_rsvp_count DESC NULLS LAST, status ASC) AS rn
  FROM group_events),
cur AS (SELECT * FROM ranked WHERE rn = 1)
"""

EVENTS_LATEST_VERSION_SQL = _CURRENT_EVENTS_CTE + """,
v AS (SELECT event_id, count(*) AS versions FROM (SELECT DISTINCT * FROM group_events) GROUP BY event_id)
SELECT cur.event_id, group_id, event_time, status, yes_rsvp_count, updated, versions
FROM cur JOIN v ON cur.event_id = v.event_id
"""

EVENT_RSVP_STATS_BY_GROUP_SQL = _CURRENT_EVENTS_CTE + """
SELECT group_id, count(*) AS events,
       count(*) FILTER (WHERE status = 'cancelled') AS cancelled,
       CAST(coalesce(sum(yes_rsvp_count) FILTER (WHERE status <> 'cancelled'), 0) AS BIGINT) AS total_yes,
       max(yes_rsvp_count) FILTER (WHERE status <> 'cancelled') AS max_yes,
       avg(yes_rsvp_count) FILTER (WHERE status <> 'cancelled') AS avg_yes
FROM cur GROUP BY group_id
"""

EVENTS_BY_CITY_MONTH_SQL = _CURRENT_EVENTS_CTE + """,
l AS (SELECT cur.event_id, v.country, v.city,
             cur.event_time + to_milliseconds(cur.utc_offset) AS local_time
      FROM cur LEFT JOIN venues v ON cur.venue_id = v.venue_id
      WHERE cur.status <> 'cancelled')
SELECT country, city, CAST(year(local_time) AS INTEGER) AS anio,
       CAST(month(local_time) AS INTEGER) AS mes, count(event_id) AS events
FROM l GROUP BY 1, 2, 3, 4
"""

EVENTS_FEE_SUMMARY_SQL = _CURRENT_EVENTS_CTE + """
SELECT upper(trim(fee.currency)) AS currency, count(*) AS paid_events,
       count(*) FILTER (WHERE fee.required) AS required_events,
       min(fee.amount) AS min_amount, max(fee.amount) AS max_amount, avg(fee.amount) AS avg_amount
FROM cur WHERE fee IS NOT NULL AND fee.amount IS NOT NULL
GROUP BY 1
"""

EVENT_LOCAL_TIMES_SQL = _CURRENT_EVENTS_CTE + """
SELECT cur.event_id, g.timezone,
  CASE WHEN g.timezone IS NOT NULL THEN timezone(g.timezone, timezone('UTC', cur.event_time)) END AS local_time
FROM cur LEFT JOIN community_groups g ON cur.group_id = g.group_id
"""

FORMAT_EVENT_TIMES_SQL = """
SELECT event_id, ts,
       strftime(timezone('America/Bogota', timezone('UTC', ts)), '%b-%d %H:%M:%S') AS local_text
FROM events
"""

FORMAT_LOCAL_TIME_SQL = """
SELECT event_id, updated, event_time,
       strftime(timezone('America/Bogota', timezone('UTC', event_time)), '%b-%d %H:%M:%S') AS local_text
FROM group_events
"""


def _json_number_sql(text: str, path: str, sql_type: str, integral: bool) -> str:
    """SQL reading a JSON number at ``path`` as ``sql_type``; NULL for other JSON types.

    Integer columns take integers, and fractions only when they are whole.
    """
    value = f"json_extract({text}, '{path}')"
    kind = f"json_type({text}, '{path}')"
    if not integral:
        return (
            f"CASE WHEN json_valid({text}) AND {kind} IN ('UBIGINT', 'BIGINT', 'DOUBLE') "
            f"THEN TRY_CAST({value} AS {sql_type}) END"
        )
    as_double = f"CAST({value} AS DOUBLE)"
    return (
        f"CASE WHEN json_valid({text}) AND ({kind} IN ('UBIGINT', 'BIGINT') "
        f"OR ({kind} = 'DOUBLE' AND {as_double} = floor({as_double}))) "
        f"THEN TRY_CAST({as_double} AS {sql_type}) END"
    )


EXTRACT_FIELDS_SQL = f"""
SELECT event_id, updated,
  {_json_number_sql("extras", "$.photo_count", "INTEGER", True)} AS photo_count,
  CASE WHEN json_valid(extras) AND json_type(extras, '$.series.id') IN ('UBIGINT', 'BIGINT')
       THEN TRY_CAST(json_extract(extras, '$.series.id') AS BIGINT) END AS series_id,
  {_json_number_sql("extras", "$.rating.average", "DOUBLE", False)} AS rating_average
FROM group_events
"""

EXTRACT_EVENT_PROPS_SQL = f"""
SELECT event_id,
  {_json_number_sql("props", "$.k", "INTEGER", True)} AS k,
  {_json_number_sql("props", "$.absent_field", "INTEGER", True)} AS missing
FROM events
"""

EVENT_HISTORY_SQL = """
WITH versions AS (
  SELECT *, row_number() OVER (PARTITION BY event_id, updated
         ORDER BY yes_rsvp_count DESC NULLS LAST, status, event_time DESC) AS place
  FROM group_events)
SELECT event_id, updated AS valid_from, lead(updated) OVER later AS valid_to,
       lead(updated) OVER later IS NULL AS is_current, event_time, status, yes_rsvp_count
FROM versions WHERE place = 1 WINDOW later AS (PARTITION BY event_id ORDER BY updated)
"""
