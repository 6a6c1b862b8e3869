"""Event versions, topic hierarchies, JSON fields, local times, member
reports, and SQL cross-checks on the shared tables."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from silverbeam.functions.fields import extract_fields
from silverbeam.functions.timefmt import format_local_time, utc_to_zone
from silverbeam.operators.hierarchy import resolve_roots
from silverbeam.plans import event_reports as er
from silverbeam.plans import member_reports as mr
from silverbeam.plans import topic_reports as tr
from silverbeam.plans.event_reports import current_events
from tests.compare import assert_same_rows

EVENT_SCHEMA = "event_id string, group_id bigint, status string, yes_rsvp_count int, updated timestamp_ntz"


def T(s):
    return dt.datetime.fromisoformat(s)


def test_current_version_preference(spark):
    # Made-up event versions: e1 has a later edit; e2 ties on updated and yes
    # count, so the alphabetically first status wins; e3 ties on updated and a
    # NULL yes count loses.
    rows = [
        ("e1", 1, "upcoming", 5, T("2020-01-01 00:00:00")),
        ("e1", 1, "past", 3, T("2020-02-01 00:00:00")),
        ("e2", 2, "upcoming", 7, T("2020-01-01 00:00:00")),
        ("e2", 2, "cancelled", 7, T("2020-01-01 00:00:00")),
        ("e3", 3, "past", None, T("2020-01-01 00:00:00")),
        ("e3", 3, "upcoming", 1, T("2020-01-01 00:00:00")),
        ("e3", 3, "upcoming", 1, T("2020-01-01 00:00:00")),
    ]
    df = spark.createDataFrame(rows, EVENT_SCHEMA)
    got = {r.event_id: (r.status, r.yes_rsvp_count, r.versions) for r in current_events(
        df, ["group_id", "status", "yes_rsvp_count", "updated"], count_versions="versions").collect()}
    assert got == {"e1": ("past", 3, 2), "e2": ("cancelled", 7, 2), "e3": ("upcoming", 1, 2)}


def test_extract_fields_exact_names_and_number_types(spark):
    # Made-up JSON texts covering case-different names, strings, nulls and nesting.
    texts = [
        ('{"photo_count": 8, "series": {"id": 687}, "rating": {"average": 4.5}}',),
        ('{"Photo_Count": "21", "photo_count": "9"}',),
        ('{"photo_count": null, "rating": {"average": "high"}}',),
        ('{"photo_count": 3.5, "series": {"id": 12345678901}}',),
        ("[1, 2]",),
        ("not json",),
        (None,),
    ]
    df = spark.createDataFrame(texts, "extras string")
    out = extract_fields(df, "extras", er.EXTRAS_FIELDS).collect()
    assert [(r.photo_count, r.series_id, r.rating_average) for r in out] == [
        (8, 687, 4.5),
        (None, None, None),
        (None, None, None),
        (None, 12345678901, None),
        (None, None, None),
        (None, None, None),
        (None, None, None),
    ]


def test_bogota_notice_format(spark):
    df = spark.createDataFrame([(T("2023-01-01 03:04:05"),), (None,)], "ts timestamp_ntz")
    got = [r.t for r in df.select(format_local_time("ts").alias("t")).collect()]
    assert got == ["Dec-31 22:04:05", None]


def test_zone_conversion_follows_daylight_rules(spark):
    df = spark.createDataFrame(
        [(T("2021-01-15 12:00:00"), "America/New_York"), (T("2021-07-15 12:00:00"), "America/New_York")],
        "ts timestamp_ntz, tz string",
    )
    got = [r.t for r in df.select(utc_to_zone("ts", F.col("tz")).alias("t")).collect()]
    assert got == [T("2021-01-15 07:00:00"), T("2021-07-15 08:00:00")]


def test_hierarchy_roots_depths_broken_chains_and_cycles(spark):
    # Made-up topic tree: 1 <- 2 <- 3; 4 points at missing 99; 5 <-> 6 cycle; 7 -> 5.
    rows = [(1, None), (2, 1), (3, 2), (4, 99), (5, 6), (6, 5), (7, 5), (8, 8)]
    df = spark.createDataFrame(rows, "topic_id bigint, main_topic_id bigint")
    got = {r.topic_id: (r.root_id, r.depth, r.broken) for r in resolve_roots(df, "topic_id", "main_topic_id").collect()}
    assert got == {
        1: (1, 0, False),
        2: (1, 1, False),
        3: (1, 2, False),
        4: (4, 0, True),
        5: (None, None, True),
        6: (None, None, True),
        7: (None, None, True),
        8: (None, None, True),
    }


def test_long_chain_resolves_in_log_rounds(spark):
    n = 300
    rows = [(i, i - 1 if i > 0 else None) for i in range(n)]
    df = spark.createDataFrame(rows, "topic_id bigint, main_topic_id bigint")
    got = {r.topic_id: (r.root_id, r.depth) for r in resolve_roots(df, "topic_id", "main_topic_id").collect()}
    assert got[n - 1] == (0, n - 1) and got[0] == (0, 0)


def test_validation_reasons_in_rule_order(spark):
    # Made-up membership rows, one per rule, plus a valid one.
    t = T("2010-01-01 00:00:00")
    rows = [
        (None, 1, None, None, 0.0, 0.0),
        (1, 1, None, None, 1.0, 1.0),
        (2, 1, T("1970-01-01 00:00:00"), None, 1.0, 1.0),
        (3, 1, t, T("2009-01-01 00:00:00"), 1.0, 1.0),
        (4, 1, t, None, 0.0, 0.0),
        (5, 1, t, T("2011-01-01 00:00:00"), None, 0.0),
    ]
    df = spark.createDataFrame(rows, "member_id bigint, group_id bigint, joined timestamp_ntz, visited timestamp_ntz, lat double, lon double")
    got = [r.reason for r in df.select(mr.failure_reason().alias("reason")).collect()]
    assert got == [
        "missing_member_id", "missing_joined", "joined_out_of_range",
        "visited_before_joined", "zero_coordinates", None,
    ]


def test_quarantine_plus_valid_equals_input(spark, data_root, tmp_dir):
    odd = os.path.join(data_root, "odd")
    members = spark.read.parquet(os.path.join(odd, "members.parquet"))
    counts = mr.validate_members(members, os.path.join(tmp_dir, "valid"), os.path.join(tmp_dir, "bad"))
    assert sum(r.rows for r in counts.collect()) == members.count()


def test_distinct_is_idempotent(spark, data_root):
    odd = os.path.join(data_root, "odd")
    members = spark.read.parquet(os.path.join(odd, "members.parquet"))
    once = mr.members_distinct(members)
    assert once.count() == mr.members_distinct(once).count() < members.count()


def test_quality_profile_counts(spark):
    df = spark.createDataFrame([(1, "a", 0.0), (1, "A", -0.0), (None, "a ", None)], "k bigint, s string, d double")
    got = {r.column_name: (r.row_count, r.null_count, r.distinct_count) for r in mr.data_quality_profile(df).collect()}
    assert got == {"k": (3, 1, 1), "s": (3, 0, 3), "d": (3, 1, 1)}


@pytest.mark.parametrize(
    "job, sql",
    [
        (er.events_latest_version_job, er.EVENTS_LATEST_VERSION_SQL),
        (er.event_rsvp_stats_by_group_job, er.EVENT_RSVP_STATS_BY_GROUP_SQL),
        (er.events_by_city_month_job, er.EVENTS_BY_CITY_MONTH_SQL),
        (er.events_fee_summary_job, er.EVENTS_FEE_SUMMARY_SQL),
        (er.event_local_times_job, er.EVENT_LOCAL_TIMES_SQL),
        (er.format_event_times_job, er.FORMAT_EVENT_TIMES_SQL),
        (er.format_local_time_job, er.FORMAT_LOCAL_TIME_SQL),
        (mr.member_activity_summary_job, mr.MEMBER_ACTIVITY_SUMMARY_SQL),
        (mr.group_membership_stats_job, mr.GROUP_MEMBERSHIP_STATS_SQL),
        (mr.members_distinct_job, mr.MEMBERS_DISTINCT_SQL),
        (mr.members_validate_quarantine_job, mr.MEMBERS_VALIDATE_QUARANTINE_SQL),
        (tr.topic_popularity_by_city_job, tr.TOPIC_POPULARITY_BY_CITY_SQL),
        (tr.group_topic_profile_job, tr.GROUP_TOPIC_PROFILE_SQL),
        (tr.topic_root_closure_job, tr.TOPIC_ROOT_CLOSURE_SQL),
    ],
)
def test_reports_match_sql(spark, data_root, job, sql):
    sf = os.path.join(data_root, "sf0.01")
    assert_same_rows(job(spark, sf), sql, sf)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_field_profile_and_clean_place_reports_match_sql(spark, data_root, folder):
    from silverbeam.plans import cohort_reports as cr
    from silverbeam.plans import landing

    tables = os.path.join(data_root, folder)
    for job, sql in (
        (er.extract_fields_job, er.EXTRACT_FIELDS_SQL),
        (er.extract_event_props_job, er.EXTRACT_EVENT_PROPS_SQL),
        (landing.file_manifest_job, landing.FILE_MANIFEST_SQL),
        (mr.data_quality_profile_job, mr.DATA_QUALITY_PROFILE_SQL),
        (cr.new_members_by_clean_city_job, cr.NEW_MEMBERS_BY_CLEAN_CITY_SQL),
    ):
        assert_same_rows(job(spark, tables), sql, tables)
