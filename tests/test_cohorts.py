"""Cohort reports: a hand-made golden table, laws, and SQL cross-checks."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from silverbeam.operators.cohorts import first_seen, new_entities
from silverbeam.plans import cohort_reports as cr
from tests.compare import assert_same_rows, rows_of_spark

MEMBERS_SCHEMA = "member_id bigint, country string, state string, city string, joined timestamp_ntz"


def T(s):
    return dt.datetime.fromisoformat(s) if s else None


# Made-up membership rows: member 1 rejoins and is in two cities; member 2 is
# in two same-named cities of different states; members 3 to 7 exercise the
# exclusions; the last four rows have NULL times and a NULL member.
GOLDEN = [
    (1, "us", "NY", "Albany", "2010-05-01 10:00:00"),
    (1, "us", "NY", "Albany", "2012-01-01 00:00:00"),
    (1, "us", "IL", "Chicago", "2013-03-01 00:00:00"),
    (2, "us", "NY", "Albany", "2010-12-31 23:59:59"),
    (2, "us", "GA", "Albany", "2011-01-01 00:00:00"),
    (3, "us", "ca", "Fresno", "2011-06-01 00:00:00"),
    (4, "us", "CA", "Fresno", "2011-07-01 00:00:00"),
    (5, "us", "CA", "Chicago Park", "2014-01-01 00:00:00"),
    (6, "us", None, "Chicago", "2013-08-01 00:00:00"),
    (7, "us", "NY", None, "2015-01-01 00:00:00"),
    (8, "us", "IL", "Chicago", None),
    (None, "us", "IL", "Chicago", "2016-01-01 00:00:00"),
    (9, "us", "IL", "Chicago", None),
    (9, "us", "IL", "Chicago", "2013-09-01 00:00:00"),
]

EXPECTED_CITY = [
    (None, 2015, 1),
    ("Albany", 2010, 2),
    ("Chicago", None, 1),
    ("Chicago", 2013, 3),
    ("Chicago", 2016, 0),
    ("Chicago Park", 2014, 1),
    ("Fresno", 2011, 2),
]

EXPECTED_LOCATION = [
    ("us", "CA", "Fresno", 2011, 1),
    ("us", "GA", "Albany", 2011, 1),
    ("us", "IL", "Chicago", None, 1),
    ("us", "IL", "Chicago", 2013, 2),
    ("us", "IL", "Chicago", 2016, 0),
    ("us", "NY", "Albany", 2010, 2),
]


@pytest.fixture(scope="module")
def golden(spark):
    return spark.createDataFrame([(a, b, c, d, T(e)) for a, b, c, d, e in GOLDEN], MEMBERS_SCHEMA)


def test_city_report_golden_in_order(golden):
    got = [tuple(r) for r in cr.new_members_by_city(golden).collect()]
    assert got == EXPECTED_CITY


def test_city_sql_report_equals_dataframe_route(spark, golden):
    got = rows_of_spark(cr.new_members_by_city_sql(spark, golden, "golden_"))
    assert got == rows_of_spark(cr.new_members_by_city(golden))
    assert spark.table("golden_member_start_years").count() == 11
    assert cr.new_members_by_city_sql(spark, golden, "golden_").columns == ["city", "anio", "cont_members"]


def test_location_report_golden_in_order(golden):
    got = [tuple(r) for r in cr.new_members_by_location(golden).collect()]
    assert got == EXPECTED_LOCATION


def test_repeats_and_order_change_nothing(spark, golden):
    doubled = golden.unionByName(golden).orderBy(F.rand(3))
    assert rows_of_spark(cr.new_members_by_city(doubled)) == rows_of_spark(cr.new_members_by_city(golden))
    assert rows_of_spark(cr.new_members_by_location(doubled)) == rows_of_spark(
        cr.new_members_by_location(golden)
    )


def test_counts_sum_to_distinct_city_member_pairs(golden):
    total = sum(r.count_member for r in cr.new_members_by_city(golden).collect())
    pairs = golden.where(F.col("member_id").isNotNull()).select("city", "member_id").distinct().count()
    assert total == pairs


def test_exclusions_must_name_grouping_keys(golden):
    with pytest.raises(ValueError):
        new_entities(golden, ["city"], exclude={"state": ["ca"]})


def test_text_times_are_cast_not_compared_as_text(spark):
    # Made-up rows with join times as text; '2010-...' sorts after '2009-...' both ways,
    # but '9 ...' would win a text minimum.
    df = spark.createDataFrame(
        [(1, "A", "2010-01-01 00:00:00"), (1, "A", "2009-05-01 00:00:00"), (1, "A", "not a time")],
        "member_id bigint, city string, joined string",
    )
    row = first_seen(df, ["city"]).first()
    assert row.joined == dt.datetime(2009, 5, 1)


@pytest.mark.parametrize(
    "job, sql",
    [
        (cr.new_members_by_city_job, cr.NEW_MEMBERS_BY_CITY_SQL),
        (cr.new_members_by_city_sql_job, cr.NEW_MEMBERS_BY_CITY_SQL_SQL),
        (cr.new_members_by_location_job, cr.NEW_MEMBERS_BY_LOCATION_SQL),
        (cr.first_seen_job, cr.FIRST_SEEN_SQL),
        (cr.top_k_job, cr.TOP_K_SQL),
        (cr.new_members_by_city_month_job, cr.NEW_MEMBERS_BY_CITY_MONTH_SQL),
        (cr.new_members_by_group_year_job, cr.NEW_MEMBERS_BY_GROUP_YEAR_SQL),
        (cr.new_members_by_country_year_job, cr.NEW_MEMBERS_BY_COUNTRY_YEAR_SQL),
        (cr.cumulative_members_by_city_job, cr.CUMULATIVE_MEMBERS_BY_CITY_SQL),
        (cr.new_members_rollup_job, cr.NEW_MEMBERS_ROLLUP_SQL),
        (cr.new_members_by_category_year_job, cr.NEW_MEMBERS_BY_CATEGORY_YEAR_SQL),
        (cr.top_groups_by_new_members_job, cr.TOP_GROUPS_BY_NEW_MEMBERS_SQL),
        (cr.top_cities_per_country_job, cr.TOP_CITIES_PER_COUNTRY_SQL),
        (cr.member_retention_by_cohort_job, cr.MEMBER_RETENTION_BY_COHORT_SQL),
        (cr.new_groups_by_city_year_job, cr.NEW_GROUPS_BY_CITY_YEAR_SQL),
        (cr.rejoin_rate_by_group_job, cr.REJOIN_RATE_BY_GROUP_SQL),
        (cr.active_members_by_city_month_job, cr.ACTIVE_MEMBERS_BY_CITY_MONTH_SQL),
        (cr.group_cohort_retention_job, cr.GROUP_COHORT_RETENTION_SQL),
    ],
)
def test_reports_match_sql_on_odd_rows(spark, data_root, job, sql):
    odd = os.path.join(data_root, "odd")
    assert_same_rows(job(spark, odd), sql, odd)


def test_top_k_is_the_sorted_prefix(spark, data_root):
    sf = os.path.join(data_root, "sf0.01")
    full = [tuple(r) for r in cr.new_members_by_city_job(spark, sf).collect()]
    top = [tuple(r) for r in cr.top_k_job(spark, sf).collect()]
    assert top == full[:10]


def test_city_month_sums_to_city_year(spark, data_root):
    sf = os.path.join(data_root, "sf0.01")
    months = cr.new_members_by_city_month_job(spark, sf).groupBy("city", "anio").agg(
        F.sum("new_members").alias("n")
    )
    years = cr.new_members_by_city_job(spark, sf).select("city", "anio", F.col("count_member").alias("n"))
    assert rows_of_spark(months) == rows_of_spark(years)


def test_clean_city_ignores_case_spaces_and_unicode_form(spark):
    from silverbeam.functions.text import clean_place

    # Made-up place names: one city spelled five ways (one with a decomposed
    # accent), and a blank name.
    names = ["  São   Paulo ", "SÃO PAULO", "são paulo", "Sa\u0303o\tPaulo", "sa\u0303o paulo", "   "]
    df = spark.createDataFrame([(n,) for n in names], "city string")
    cleaned = {r.c for r in df.select(clean_place("city").alias("c")).collect()}
    assert cleaned == {None, "são paulo"}
