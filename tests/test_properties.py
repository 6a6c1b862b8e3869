"""Laws of the cohort reports on generated membership rows, checked against a
brute-force computation in Python."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from silverbeam.plans import cohort_reports as cr
from tests.compare import rows_of_spark

SCHEMA = "member_id bigint, country string, state string, city string, joined timestamp_ntz"

# Generated values include NULLs, case and space variants and the excluded values.
members = st.sampled_from([None, 1, 2, 3, 4])
countries = st.sampled_from([None, "us", "US"])
states = st.sampled_from([None, "ca", "CA", "NY"])
cities = st.sampled_from([None, "Chicago", "Chicago Park", " Chicago Park", "chicago"])
times = st.sampled_from(
    [None, dt.datetime(1970, 1, 1), dt.datetime(2010, 12, 31, 23, 59, 59), dt.datetime(2011, 1, 1), dt.datetime(2031, 5, 5)]
)
rows = st.lists(st.tuples(members, countries, states, cities, times), min_size=0, max_size=25)


def brute_force(data, keys):
    first = {}
    for m, country, state, city, joined in data:
        place = {"country": country, "state": state, "city": city}
        k = (tuple(place[c] for c in keys), m)
        if k not in first:
            first[k] = joined
        elif joined is not None and (first[k] is None or joined < first[k]):
            first[k] = joined
    counts = defaultdict(int)
    for (place, m), joined in first.items():
        key = (*place, joined.year if joined else None)
        counts[key] += 0 if m is None else 1
    return counts


def _sorted(items):
    return sorted(items, key=lambda r: tuple((v is None, str(v)) for v in r))


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows)
def test_city_report_matches_brute_force_and_sql_route(spark, data):
    df = spark.createDataFrame(data, SCHEMA)
    want = _sorted((*k, v) for k, v in brute_force(data, ["city"]).items())
    got = rows_of_spark(cr.new_members_by_city(df))
    assert _sorted(got) == want
    assert _sorted(rows_of_spark(cr.new_members_by_city_sql(spark, df, "prop_"))) == want
    doubled = df.unionByName(df)
    assert _sorted(rows_of_spark(cr.new_members_by_city(doubled))) == want


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows)
def test_location_report_matches_brute_force(spark, data):
    df = spark.createDataFrame(data, SCHEMA)
    counts = brute_force(data, ["country", "state", "city"])
    want = _sorted(
        (*k, v) for k, v in counts.items()
        if k[1] is not None and k[2] is not None and k[1] != "ca" and k[2] != "Chicago Park"
    )
    assert _sorted(rows_of_spark(cr.new_members_by_location(df))) == want
