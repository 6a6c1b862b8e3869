"""Version histories, changes between deliveries, and references between tables, against plain Python."""

from __future__ import annotations

import datetime as dt
import os
import random
from collections import Counter, defaultdict

import pytest

from silverbeam.operators.changes import apply_changes, table_changes
from silverbeam.plans.dataset_checks import BROKEN_REFERENCES_SQL, broken_references_job
from silverbeam.plans.event_reports import EVENT_HISTORY_SQL, event_history_job, events_latest_version_job
from silverbeam.plans.member_reports import latest_joins, membership_changes
from tests.compare import assert_same_rows


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_reports_equal_sql(spark, data_root, folder):
    tables = os.path.join(data_root, folder)
    assert_same_rows(event_history_job(spark, tables), EVENT_HISTORY_SQL, tables)
    assert_same_rows(broken_references_job(spark, tables), BROKEN_REFERENCES_SQL, tables)


def test_intervals_of_an_event_equal_a_plain_loop(spark, data_root):
    tables = os.path.join(data_root, "odd")
    times = defaultdict(set)
    for row in spark.read.parquet(f"{tables}/group_events.parquet").select("event_id", "updated").collect():
        times[row.event_id].add(row.updated)
    expected = set()
    for event, found in times.items():
        ordered = sorted(found)
        expected |= {(event, a, b, b is None) for a, b in zip(ordered, [*ordered[1:], None])}
    history = event_history_job(spark, tables)
    rows = [tuple(r) for r in history.select("event_id", "valid_from", "valid_to", "is_current").collect()]
    assert len(rows) == len(expected) and set(rows) == expected
    latest = events_latest_version_job(spark, tables).select("event_id", "updated", "status", "yes_rsvp_count").collect()
    current = history.where("is_current").select("event_id", "valid_from", "status", "yes_rsvp_count").collect()
    assert sorted(map(tuple, current), key=str) == sorted(map(tuple, latest), key=str)


def test_changes_equal_a_plain_loop_and_apply_again(spark):
    rng = random.Random(4)
    # Made-up tables of one row per key, NULL keys and values among them.
    states = []
    for _ in range(2):
        keys = {(rng.choice([None, *range(12)]), rng.choice([None, "a", "b"])) for _ in range(25)}
        states.append({key: (rng.choice([None, 1, 2]), rng.choice([None, "x"])) for key in keys})
    old, new = ([(*key, *values) for key, values in state.items()] for state in states)
    schema = "id int, kind string, n int, change string"
    frames = [spark.createDataFrame(rows, schema.replace("change", "text")).repartition(3) for rows in (old, new)]
    changes = table_changes(*frames, ["id", "kind"])
    expected = set()
    for key in states[0].keys() | states[1].keys():
        before, after = (state.get(key) for state in states)
        if before != after:
            change = "added" if before is None else "removed" if after is None else "changed"
            (n, text), (new_n, new_text) = before or (None, None), after or (None, None)
            expected.add((*key, change, n, new_n, text, new_text))
    assert {tuple(r) for r in changes.collect()} == expected and expected
    assert {tuple(r) for r in apply_changes(frames[0], changes, ["id", "kind"]).collect()} == set(new)
    assert table_changes(frames[0], frames[0], ["id", "kind"]).isEmpty()


def test_membership_changes_lead_from_one_delivery_to_the_next(spark, data_root):
    members = spark.read.parquet(os.path.join(data_root, "odd", "members.parquet"))
    old, new = members.where("joined < '2020-01-01' OR group_id % 2 = 0"), members.where("group_id % 5 > 0")
    changes = membership_changes(old, new.unionAll(new).repartition(7))
    after = apply_changes(latest_joins(old), changes, ["member_id", "group_id"])
    assert Counter(map(tuple, after.collect())) == Counter(map(tuple, latest_joins(new).collect()))
    assert {r.change for r in changes.select("change").distinct().collect()} >= {"added", "removed"}


def test_latest_join_ignores_missing_times(spark):
    day = dt.datetime(2020, 1, 1)
    rows = [(1, 5, None), (1, 5, day), (2, 5, None), (None, 5, day)]
    frame = spark.createDataFrame(rows, "member_id long, group_id long, joined timestamp_ntz")
    assert {tuple(r) for r in latest_joins(frame).collect()} == {(1, 5, day), (2, 5, None)}
