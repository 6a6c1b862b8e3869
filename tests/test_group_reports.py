"""Reports on groups and organizers, against SQL and small made-up groups."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from silverbeam.plans import group_reports as reports
from tests.compare import assert_same_rows

REPORTS = {
    reports.organizer_overview_job: reports.ORGANIZER_OVERVIEW_SQL,
    reports.rsvps_by_category_month_job: reports.RSVPS_BY_CATEGORY_MONTH_SQL,
    reports.group_growth_curve_job: reports.GROUP_GROWTH_CURVE_SQL,
    reports.event_reach_job: reports.EVENT_REACH_SQL,
    reports.next_group_joined_job: reports.NEXT_GROUP_JOINED_SQL,
}


@pytest.mark.parametrize("job", REPORTS, ids=lambda job: job.__name__)
def test_reports_equal_sql(spark, data_root, job):
    tables = os.path.join(data_root, "sf0.01")
    assert_same_rows(job(spark, tables), REPORTS[job], tables)


def test_members_at_the_moment_of_an_event(spark):
    def day(d, hour=12):
        return dt.datetime(2020, 1, d, hour)

    joins = [(1, 7, day(1)), (2, 7, day(3)), (2, 7, day(9)), (3, 7, day(3, 13)), (None, 7, day(1)), (4, 8, day(1)), (5, 7, None)]
    members = spark.createDataFrame(joins, "member_id long, group_id long, joined timestamp_ntz")
    rows = [("a", 7, day(3), 4), ("b", 7, day(3, 11), None), ("c", 7, day(5), 6), ("d", 9, day(5), 1), ("e", 7, day(1, 0), 2)]
    events = spark.createDataFrame(
        [(*r, "past", day(1)) for r in rows + rows], "event_id string, group_id long, event_time timestamp_ntz, yes_rsvp_count int, status string, updated timestamp_ntz"
    )
    found = {r.event_id: (r.members_then, r.yes_share) for r in reports.event_reach(events, members).collect()}
    assert found == {"a": (2, 2.0), "b": (1, None), "c": (3, 2.0), "d": (0, None), "e": (0, None)}


def test_next_groups_of_members_with_known_waits(spark):
    start = dt.datetime(2020, 1, 1)
    waits = {1: 0, 2: 30, 3: 31, 4: 500, 5: 500, 6: 47}  # hours between joining group 7 and group 8
    joins = [row for m, hours in waits.items() for row in ((m, 7, start), (m, 8, start + dt.timedelta(hours=hours)))]
    joins += [(1, 7, start + dt.timedelta(days=900)), (9, 7, start), (9, 9, None), (None, 8, start), joins[0]]
    members = spark.createDataFrame(joins, "member_id long, group_id long, joined timestamp_ntz")
    found = {(r.group_id, r.next_group_id): (r.members, r.share, r.median_days) for r in reports.next_groups(members).collect()}
    assert found == {
        (7, 8): (6, pytest.approx(6 / 7), pytest.approx((31 + 47) / 2 / 24)), (7, None): (1, pytest.approx(1 / 7), None), (8, None): (6, 1.0, None),
    }
    assert reports.next_groups(members.limit(0)).collect() == []
